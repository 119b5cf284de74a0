"""Extract the main text of web pages by minimum-cut labelling.

A classifier assigns each block of a page its log odds of being content, which become the block's
capacity from the source or to the sink. Consecutive blocks and DOM siblings are connected by edges
whose capacity decreases with tree distance. The minimum cut is the labelling that best satisfies
both terms, so a short line gets the same label as the surrounding article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, make_valid_utf8

from plantledger.llm.arrays import chunks
from plantledger.llm.furniture import BOILERPLATE_THRESHOLD, score_boilerplate
from plantledger.llm.html_blocks import Block, Element, Page
from plantledger.llm.min_cut import min_cut_source_side
from plantledger.llm.tables import map_batches, sample_distinct, text_or_empty

# Log-odds adjustments for a block's position and markup, added to the classifier's score.
IN_CONTAINER = 3.5
OUTSIDE_CONTAINER = -2.5
IN_ARTICLE = 1.0
HEADLINE = 20.0
IN_FURNITURE = -14.0
ALL_LINKS = -4.5
STOCK_NOTICE = -4.0

# Penalty for assigning different labels to adjacent siblings.
SMOOTHNESS = 1.5

_MAX_CLASSIFIER_ODDS = 2.0
_PRIOR_BLOCKS = 20
_MAX_TREE_DISTANCE = 12
_CAPACITY_SCALE = 100
_HEADLINE_BONUS = 4

_NOTICE_LENGTH = 200
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies|^advertisement|^sponsored", re.IGNORECASE
)
_TEXT_SECTION_TAGS = set(
    "section blockquote pre figure ul ol li dl dd thead tbody p".split()
)


@dataclass(frozen=True)
class BlockClassifier:
    """Scores a block as content based on its length, sentence ending and link density.

    ``counts`` maps each feature tuple to its observed (content, total) block counts. These update
    a prior that favours long, unlinked sentences. Unseen feature tuples use the prior alone.
    """

    counts: Mapping[tuple[int, bool, bool], tuple[int, int]] = field(
        default_factory=dict
    )

    def log_odds(self, block: Block) -> float:
        """Return the clipped log odds that the block is content, based on its text features."""
        size, is_sentence, is_linked = features = _block_features(block)
        prior = 1 / (1 + math.exp(4.5 - 0.6 * size - is_sentence + 2 * is_linked))
        content_count, total_count = self.counts.get(features, (0, 0))
        posterior = (content_count + _PRIOR_BLOCKS * prior) / (
            total_count + _PRIOR_BLOCKS
        )
        return max(
            -_MAX_CLASSIFIER_ODDS,
            min(math.log(posterior / (1 - posterior)), _MAX_CLASSIFIER_ODDS),
        )


def fit_block_classifier(pages: DataFrame, sample_pages: int = 5000) -> BlockClassifier:
    """Fit a classifier on about ``sample_pages`` pages, using their markup as weak labels.

    Blocks in ``article`` or ``main`` are labelled as content, and those in menus, footers and
    similar elements as boilerplate. The classifier also applies to pages without such markup.
    """
    columns = ["size", "is_sentence", "is_linked", "is_content"]

    def extract_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "html"):
            if examples := [
                row
                for page in chunk["html"].to_pylist()
                for row in _extract_training_examples(page)
            ]:
                yield pa.record_batch(list(zip(*examples)), columns)

    sample_df = sample_distinct(
        pages.select(make_valid_utf8(text_or_empty("html")).alias("html")), sample_pages
    )
    schema = "size long, is_sentence boolean, is_linked boolean, is_content boolean"
    grouped = map_batches(sample_df, extract_examples, schema).groupBy(*columns[:-1])
    counts = grouped.agg(count_if("is_content"), count("*")).collect()
    return BlockClassifier({row[:3]: row[3:] for row in counts})


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column containing each page's main text.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined in page order with a blank line. Null, empty and all-boilerplate pages produce
    an empty string, and tied blocks are excluded. Rows are processed independently. Other columns
    pass through, but an existing ``text`` column is overwritten. A prose page needs about five
    times its size in memory, and a tag-heavy page a few hundred bytes per tag.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            texts = [
                extract_page_text(html, classifier)
                for html in chunk["text"].to_pylist()
            ]
            column_index = chunk.schema.get_field_index("text")
            yield chunk.set_column(column_index, "text", pa.array(texts, pa.string()))

    html_df = pages.withColumn("text", make_valid_utf8(text_or_empty("html"))).drop(
        "html"
    )
    return map_batches(html_df, extract_batches, html_df.schema)


def extract_page_text(html: str, classifier: BlockClassifier) -> str:
    """Return the joined text of the page's blocks that the minimum cut labels as content."""
    page = Page(html)
    boilerplate_scores = score_boilerplate(page)
    boilerplate = _get_boilerplate_elements(boilerplate_scores)
    container = _find_content_container(page, boilerplate)
    headline = _find_headline(page, container, boilerplate)
    log_odds = [
        classifier.log_odds(block)
        + _markup_odds(block, container)
        + IN_FURNITURE * boilerplate_scores[block.element]
        + HEADLINE * (block is headline)
        for block in page.blocks
    ]
    content_mask = min_cut_source_side(
        [round(x * _CAPACITY_SCALE) for x in log_odds],
        _build_smoothness_edges(page.blocks),
    )
    return "\n\n".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def _extract_training_examples(html: str) -> Iterator[tuple[int, bool, bool, bool]]:
    """Yield the features and content label of each block that can be labelled from the markup."""
    page = Page(html)
    boilerplate = _get_boilerplate_elements(score_boilerplate(page))
    for block in page.blocks:
        if block.element in boilerplate or block.element.in_article:
            yield *_block_features(block), block.element not in boilerplate


def _get_boilerplate_elements(scores: Mapping[Element, float]) -> set[Element]:
    return {
        element for element, score in scores.items() if score >= BOILERPLATE_THRESHOLD
    }


def _block_features(block: Block) -> tuple[int, bool, bool]:
    return (
        min(len(block.text).bit_length(), 10),
        block.is_sentence,
        block.link_share > 0.5,
    )


def _markup_odds(block: Block, container: set[Element]) -> float:
    is_notice = len(block.text) < _NOTICE_LENGTH and bool(
        _NOTICE_PATTERN.search(block.text)
    )
    return (
        (IN_CONTAINER if block.element in container else OUTSIDE_CONTAINER)
        + IN_ARTICLE * block.element.in_article
        + ALL_LINKS * block.link_share
        + STOCK_NOTICE * is_notice
    )


def _find_content_container(page: Page, boilerplate: set[Element]) -> set[Element]:
    """Return the element that most directly encloses the most prose, plus its descendants."""
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    block_counts = Counter(block.element for block in page.blocks)
    for element in reversed(page.elements[1:]):
        block_counts[element.parent] += block_counts[element]

    text_scores, with_headline = Counter(), set()
    for block in blocks:
        ancestor = block.element.box
        while (
            ancestor.parent and block_counts[ancestor] == 1 and not ancestor.is_article
        ):
            ancestor = ancestor.parent
        for weight, element in ((1, ancestor), (0.5, ancestor.parent or ancestor)):
            text_scores[element] += weight * len(block.text) * (1 - block.link_share)
        if block.element.box.tag == "h1":
            with_headline.add(ancestor)
    if not text_scores:
        return set()

    best = max(
        text_scores,
        key=lambda e: text_scores[e]
        * _HEADLINE_BONUS ** ((e in with_headline) + e.in_article),
    )
    subtree = {_find_enclosing_article(best, page)}
    subtree.update(element for element in page.elements if element.parent in subtree)
    return subtree


def _find_enclosing_article(node: Element, page: Page) -> Element:
    """Return the enclosing article, falling back to the element that ``node`` is a section of."""
    ancestor = node
    while ancestor and not ancestor.is_article:
        ancestor = ancestor.parent
    if ancestor:
        return ancestor
    while node.tag in _TEXT_SECTION_TAGS:
        node = node.parent
    sibling_classes = [
        element.style_class
        for element in page.elements
        if element.parent is node.parent
    ]
    return (
        node.parent
        if node.style_class and sibling_classes.count(node.style_class) > 1
        else node
    )


def _find_headline(
    page: Page, container: set[Element], boilerplate: set[Element]
) -> Block | None:
    """Return the article's ``h1``, if any. It may be in a header or just outside the container."""

    def score_heading(block: Block) -> int:
        element = block.element
        bonus = 2 * element.in_article + (element in container)
        penalty = (element in boilerplate) + element.in_link
        return bonus + page.title.startswith(block.text) - penalty

    headings = [block for block in page.blocks if block.element.box.tag == "h1"]
    best = max(reversed(headings), key=score_heading, default=None)
    return (
        best if best and score_heading(best) >= (best.element in boilerplate) else None
    )


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges between consecutive blocks and to each non-adjacent next sibling."""
    for index, (block, next_block) in enumerate(pairwise(blocks)):
        distance = max(_tree_distance(block.element.box, next_block.element.box), 2)
        yield index, index + 1, round(
            SMOOTHNESS * _CAPACITY_SCALE * (2 / distance) ** 2
        )
    last_child: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        sibling_index = last_child.get(block.element.box.parent, index)
        if sibling_index < index - 1:
            yield sibling_index, index, round(SMOOTHNESS * _CAPACITY_SCALE / 2)
        last_child[block.element.box.parent] = index


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance
