import html
import random
import re
from itertools import product

import pytest

from plantledger.llm import queries
from plantledger.llm.main_text import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from plantledger.llm.min_cut import min_cut_source_side
from plantledger.llm.tables import read_table
from tests.llm.corpus import generate_text

# All pages and reader comments here are made up for the tests.
FIRST, SECOND, COMMENT, TEASER = (
    generate_text(n, size) + "." for n, size in enumerate([60, 40, 90, 25])
)
BODY = f"<p>{FIRST}</p><p>Short.</p><h2>Part two</h2><ul><li>one<li>two</ul><p>{SECOND}"
ARTICLE = "\n\n".join(["The title", FIRST, "Short.", "Part two", "one", "two", SECOND])
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
COMMENTS = f"<div><div>reader</div><div><p>{COMMENT}</p></div></div>" * 4

LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Site</a></h1><nav>{LINKS}</nav></header><main><article>
        <header><h1>The title</h1></header>{BODY}<footer>Filed under things</footer></article>
        <section id="comments"><article><p>{COMMENT * 5}</p></article></section></main>
        <aside><p>{TEASER}</p></aside><footer>&copy; Site</footer>""",
    "named": f"""<div class="cookie-bar"><p>{TEASER}</p></div><div class="page with-sidebar">
        <div class="post"><h1>The title</h1><div class="text">{BODY}</div>
        <div class="shareBox">Tell a friend</div></div><div class="sidebar">{TEASER}</div></div>
        <div id="comments">{COMMENTS}</div>""",
    "unnamed": f"""<div><ul>{LINKS}</ul></div><div><div><h1>The title</h1>{BODY}</div>
        <div>{COMMENTS}</div></div><div><div>{TEASER}</div></div><div>&copy; Site</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>The title</h1>{BODY}<tr><td>Contact us</table>""",
    "wrapped in a form": f"""<form><div><h1>The title</h1>{BODY}</div></form>
        <form><label>{TEASER}</label><button>Send</button></form>""",
    "interrupted": "<article><h1>The title</h1>"
    + BODY.replace(
        "<h2>", f'<div class="ad">{TEASER}</div><p hidden>No</p><ul>{LINKS}</ul><h2>'
    ),
    "a category in the article's class": f"""<nav>{LINKS}</nav><main>
        <article class="post category-social"><h2>The title</h2>{BODY}</article></main>""",
    "a body that has comments": f"""<article><h1>The title</h1>
        <div class="entry-content has-comments">{BODY}</div></article>
        <div id="comments">{COMMENTS}</div>""",
    "a body without a sidebar": f'<h1>The title</h1><div class="content no-sidebar">{BODY}</div>',
    "all text in a widget": f'<nav>{LINKS}</nav><div class="widget"><h2>The title</h2>{BODY}</div>',
    **{
        f"a section on {topic}": f"<article><h1>The title</h1>{BODY}</section></article>".replace(
            "<h2>", f'<section id="{topic}"><h2>'
        )
        for topic in ("binary-search", "related-work")
    },
    "a table's header row": f"<article><h1>The title</h1>{BODY}</article>".replace(
        "<ul><li>one<li>two</ul>",
        '<table><tr class="header"><td>one<tr><td>two</table>',
    ),
    "partly named boxes": f"""<article><h1>The title</h1>{BODY}
        <div class="related-posts"><ul>{LINKS}</ul></div></article>""".replace(
        "<h2>", f'<div class="inline-ad">{TEASER}</div><h2>'
    ),
    "comments as nested articles": f"""<article><h1>The title</h1>{BODY}
        <section><h3>Two thoughts</h3>{f"<article><p>{COMMENT}</p></article>" * 2}</section>""",
    "comments named in German": f"""<article><h1>The title</h1>{BODY}
        <div id="kommentare"><p>{COMMENT}</p></div></article>""",
    "comments under an unknown name": f"""<article><h1>The title</h1>{BODY}
        <div id="yorumlar"><h3>Four thoughts</h3>{COMMENTS}</div></article>""",
}


@pytest.fixture(scope="module")
def trained(spark, sample):
    return fit_block_classifier(read_table(spark, sample, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout, trained):
    page = f"<html><head><title>The title | Site</title></head><body>{LAYOUTS[layout]}"
    assert (
        extract_page_text(page, BlockClassifier())
        == extract_page_text(page, trained)
        == ARTICLE
    )


def test_handles_markup_entities_and_whitespace():
    page = """<!DOCTYPE html><script>let a = "</p><p>no";</script><style>p {}</style><!-- <p>no -->
        <article><P title="a > b">Fish &amp;amp; ch<b>ips</b>,\n\t 1 < 2 &lt;b&gt; &#x1F600;<br>more
        <br> <br>See <a href=x>this</a>.<p><b>Unclosed"""
    expected = "Fish &amp; chips, 1 < 2 <b> \U0001f600 more\n\nSee this.\n\nUnclosed"
    assert extract_page_text(page, BlockClassifier()) == expected


def test_link_block_is_dropped_alone_but_kept_between_content_blocks():
    link = '<p><a href="/x">Source</a></p>'
    assert extract_page_text(f"<article>{link}</article>", BlockClassifier()) == ""
    extracted = extract_page_text(
        f"<article><p>{FIRST}</p>{link}<p>{SECOND}</p></article>", BlockClassifier()
    )
    assert extracted == f"{FIRST}\n\nSource\n\n{SECOND}"


@pytest.mark.parametrize("seed", range(20))
def test_min_cut_minimises_cost_then_source_side_size(seed):
    rng = random.Random(seed)
    terminal_weights = [rng.randint(-5, 5) for _ in range(9)]
    edges = [(*rng.sample(range(9), 2), rng.randint(0, 4)) for _ in range(14)]

    def cost(labels):
        unary_cost = sum(
            abs(log_odds)
            for log_odds, label in zip(terminal_weights, labels)
            if label != (log_odds > 0)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(min_cut_source_side(terminal_weights, edges)) == min(
        product([False, True], repeat=9), key=cost
    )


def test_extracts_articles_from_sample_pages(spark, sample):
    pages_df = read_table(spark, sample, "pages")
    for row in (
        queries.html_extraction(spark, sample)
        .join(pages_df, "page_id", "right")
        .collect()
    ):
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]+>", article)
        ]
        assert row.text == "\n\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)


def test_edge_case_rows(spark):
    deeply_nested_html = "<div>" * 20_000 + "<p>Deep down here.</p>" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (None, FIRST),
        (None, FIRST),
        (4, deeply_nested_html),
    ]
    pages_df = spark.createDataFrame(
        [(*row, 0, 1) for row in rows], "id long, html string, text int, size int"
    )
    result = (
        extract_main_text(pages_df, fit_block_classifier(pages_df))
        .orderBy("id")
        .collect()
    )
    assert [row.text for row in result] == [
        FIRST,
        FIRST,
        "",
        "",
        "",
        "\n\n".join(["Deep down here."] * 20_000),
    ]
    assert extract_main_text(
        pages_df.limit(0), fit_block_classifier(pages_df.limit(0))
    ).isEmpty()
