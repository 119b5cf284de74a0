import random
import re
from collections import Counter
from itertools import combinations

from plantledger.llm.line_templates import drop_template_lines
from plantledger.llm.tables import BROADCAST_BYTES_CONF
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)


def mask_tokens(line):
    masked = [None if re.search(r"[0-9@/]", token) else token for token in line.split()]
    return masked if any(masked) else line.split()


def naive_learned_templates(lines, min_support):
    def token_keys(tokens):
        leaf = len(tokens), *tokens[:2]
        return [
            leaf,
            leaf,
            *((leaf, *indexed_token) for indexed_token in enumerate(tokens[2:])),
        ]

    short_lines = [
        (line, mask_tokens(line)) for line in lines if 2 < len(line.split()) <= 24
    ]
    branch_counts = Counter((len(tokens), tokens[0]) for _, tokens in short_lines)
    support = Counter(
        key for _, tokens in short_lines for key in set(token_keys(tokens))
    )
    for line, tokens in short_lines:
        median = sorted(support[key] for key in token_keys(tokens))[len(tokens) // 2]
        constants = [
            key
            for key in token_keys(tokens)
            if support[key] >= max(min_support, median / 2)
        ]
        is_branch_majority = all(
            2 * support[key] > branch_counts[len(tokens), tokens[0]]
            for key in constants
        )
        if median >= min_support and (len(constants) >= 5 or is_branch_majority):
            yield line, [tuple(constants)]


def naive_templates(line, learned_templates):
    yield from learned_templates.get(line, [])
    tokens, masked = line.split(), mask_tokens(line)
    prefix_len = min(len(tokens), 2)
    boundaries = [
        prefix_len + (len(tokens) - prefix_len) * step // 5 for step in range(6)
    ]
    for segments in combinations(range(5), 2) if tokens else []:
        wildcard_positions = {
            i
            for segment in segments
            for i in range(boundaries[segment], boundaries[segment + 1])
        }
        template = [
            None if i in wildcard_positions else token for i, token in enumerate(masked)
        ]
        yield tuple(template if sum(map(bool, template)) >= 5 else masked)


def test_variable_fields_are_generalised(spark):
    def make_page(n):
        name, topic = (
            generate_text((field, n), 3).replace(" ", "") for field in ("name", "topic")
        )
        byline = f"Posted by {name} in the section {topic} of this site"
        return f"Page {n} of 12\n{generate_text(n, 30)}\n\n{byline}"

    docs_df = documents(spark, [(n, make_page(n)) for n in range(12)])
    rows_by_id = collect_by_id(drop_template_lines(docs_df, count_as="count"))
    assert all(
        (row.text, row["count"]) == (generate_text(n, 30) + "\n", 2)
        for n, row in rows_by_id.items()
    )
    keep_first_rows = collect_by_id(drop_template_lines(docs_df, keep_first=True))
    assert (keep_first_rows[0].text, keep_first_rows[1].text) == (
        make_page(0),
        rows_by_id[1].text,
    )


def test_learns_short_line_templates_and_keeps_prose_with_shared_prefix(spark):
    def make_prose(n):
        prefix = "It was" if n < 12 else f"It {generate_text(n, 1)}"
        return f"{generate_text(n, 12)}\n{prefix} {generate_text(-n, 2)}"

    def make_page(n):
        a, b, c = (generate_text((field, n), 3).replace(" ", "") for field in "abc")
        byline = f"This story {a} wrote for the {b} desk was edited by {c}"
        return f"Written by {a}\n{make_prose(n)}\nShare this on {b} now\n{byline}"

    rows_by_id = collect_by_id(
        drop_template_lines(documents(spark, [(n, make_page(n)) for n in range(40)]))
    )
    assert [rows_by_id[n].text for n in range(40)] == [make_prose(n) for n in range(40)]


def test_matches_naive_template_counting(spark, setting):
    setting(BROADCAST_BYTES_CONF, 0)
    rng = random.Random(1)
    tokens = ["a", "b", "é", "7", "x/y"]
    lines = [" ".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(2400)]
    lines_by_doc = {n: lines[n::300] for n in range(300)}
    learned_templates = dict(naive_learned_templates(lines, 4))
    templates = {line: list(naive_templates(line, learned_templates)) for line in lines}
    doc_counts = Counter(
        t
        for doc_lines in lines_by_doc.values()
        for t in {t for x in doc_lines for t in templates[x]}
    )
    expected = {
        n: "\n".join(
            line
            for line in doc_lines
            if all(doc_counts[t] < 4 for t in templates[line])
        )
        for n, doc_lines in lines_by_doc.items()
    }
    docs_df = documents(
        spark, [(n, "\n".join(doc_lines)) for n, doc_lines in lines_by_doc.items()]
    )
    assert {
        n: row.text for n, row in collect_by_id(drop_template_lines(docs_df, 4)).items()
    } == expected


def test_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (1, "only here, but often\n" * 50)]
    docs_df = documents(spark, rows)
    cleaned_df = drop_template_lines(docs_df, min_docs=2)
    assert cleaned_df.columns == docs_df.columns
    expected = Counter((n, "" if n == 9003 else text, "lines") for n, text in rows)
    assert (
        Counter(map(tuple, cleaned_df.select("doc_id", "text", "lines").collect()))
        == expected
    )


def test_empty_table(spark):
    assert drop_template_lines(documents(spark, [])).isEmpty()
