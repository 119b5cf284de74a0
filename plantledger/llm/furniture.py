"""Score how likely each HTML element is to be boilerplate rather than article content.

Tags such as ``nav`` are definitive. Id, class and role names are only hints: ``related`` marks a
box of links, but ``related-work`` may be a chapter, and ``has-comments`` the article itself. Prose
therefore discounts a partial name match, and a name alone never removes a page's only text.
Reader comments are also detected by their structure, regardless of their names.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from plantledger.llm.html_blocks import (
    HEADING_TAGS,
    LANDMARK_TAGS,
    Block,
    Element,
    Page,
)

# Elements that score at or above this threshold are treated as boilerplate.
BOILERPLATE_THRESHOLD = 0.5

# Keywords in ids, classes and roles that indicate boilerplate.
_HEADER_NAMES = set("header masthead banner topbar logo".split())
_BOILERPLATE_NAMES = _HEADER_NAMES | set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar skip "
    "footer contentinfo copyright sidebar aside complementary widget related recommended trending "
    "notice alert cookie cookies consent gdpr dialog modal popup disclaimer "
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored "
    "form search login signup subscribe newsletter share sharing social "
    "reply replies respond disqus".split()
)
_COMMENT_NAME_PATTERN = re.compile(
    r"[ck]omm?ent(?:s|[io]|aires?|ar(?:e|er|ios?|ze?)?)?"
)

# Words that only describe position or shape, and are ignored when matching names.
_LAYOUT_NAMES = set(
    "box bar wrap wrapper container area block panel section list item links slot unit "
    "site main global top bottom left right inner outer".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Names on these tags describe a heading, a table or the whole page, not a page region.
_NAME_EXEMPT_TAGS = HEADING_TAGS | set("html body thead tr th".split())

# Scores for an undiscounted partial name match and for a thread of posts with bylines.
_PARTIAL_NAME, _THREAD = 0.85, 0.75

# This many characters of prose halve the score of a partial name match. Being a section carries
# three times that weight in the discount, and starting with a heading twice that weight.
_HALVING_PROSE = 400
_SECTION_WEIGHT = 3
_HEADING_WEIGHT = 2

_BYLINE_LENGTH = 60


def score_boilerplate(page: Page) -> dict[Element, float]:
    """Return each element's boilerplate score, from 0 to 1: the maximum over it and its ancestors."""
    layout = _Layout(page)
    name_ratios = {
        element: _boilerplate_name_ratio(element, layout) for element in page.elements
    }
    base_scores = {
        e: float(e.tag in LANDMARK_TAGS or ratio == 1)
        for e, ratio in name_ratios.items()
    }
    if not any(map(_is_body_text, _get_content_blocks(page, base_scores))):
        base_scores |= dict.fromkeys(layout.only_text_holders(), 0.0)

    content_blocks = _get_content_blocks(page, base_scores)
    prose_lengths = _count_prose_by_element(page, content_blocks)
    scores = dict(base_scores)
    for element, ratio in name_ratios.items():
        if (
            0 < ratio < 1
            and 2 * prose_lengths[element] <= prose_lengths[page.elements[0]]
        ):
            scores[element] = max(
                scores[element],
                _discount_partial_name_score(element, prose_lengths[element], layout),
            )
    for element, score in layout.comments(_get_content_blocks(page, scores)):
        scores[element] = max(scores[element], score)
    return _propagate_scores(page, scores)


class _Layout:
    """Index of each element's ``first`` and ``last`` block, and the page's wrapper elements."""

    def __init__(self, page: Page) -> None:
        self.page, self.first, self.last = page, {}, {}
        self.wrappers = {e for e in page.elements if e.is_main or e.tag == "h1"}
        for index, block in enumerate(page.blocks):
            self.first.setdefault(block.element, index)
            self.last[block.element] = index
        for element in reversed(page.elements[1:]):
            parent = element.parent
            if element in self.wrappers:
                self.wrappers.add(parent)
            if element in self.first:
                first = self.first[element]
                last = self.last[element]
                self.first[parent] = min(first, self.first.get(parent, first))
                self.last[parent] = max(last, self.last.get(parent, last))

    def opens_with_heading(self, element: Element) -> bool:
        return element in self.first and _is_heading(
            self.page.blocks[self.first[element]]
        )

    def only_text_holders(self) -> list[Element]:
        """Return non-landmark elements with most of the prose (the article's, if one is marked)."""
        page = self.page
        has_article = any(element.in_article for element in page.elements)
        prose_lengths = _count_prose_by_element(
            page, [b for b in page.blocks if b.element.in_article == has_article]
        )
        half_total = prose_lengths[page.elements[0]] / 2
        return [
            e
            for e in page.elements
            if prose_lengths[e] > half_total and e.tag not in LANDMARK_TAGS
        ]

    def comments(self, blocks: list[Block]) -> list[tuple[Element, float]]:
        """Return the elements that look like reader comments, with their scores.

        These are articles nested in another article after its text begins, and threads at the end
        of the text: two or more sibling divs of one class that each start or end with a byline.
        """
        body_block_ids = set(map(id, filter(_is_body_text, blocks)))
        body_indices = [
            index
            for index, block in enumerate(self.page.blocks)
            if id(block) in body_block_ids
        ]
        matches, threads = [], defaultdict(list)
        for element in (
            e
            for e in self.page.elements
            if body_indices and self.first.get(e, 0) > body_indices[0]
        ):
            outer_article = element.parent.article
            if (
                element.tag == "article"
                and outer_article
                and self.first[outer_article] <= body_indices[0]
            ):
                matches.append((element, 1.0))
            elif element.tag == "div" and self._is_signed(element):
                threads[element.parent, element.style_class].append(element)
        for (parent, _), thread in threads.items():
            if len(thread) > 1 and self.last[thread[-1]] >= body_indices[-1]:
                matches += [(post, _THREAD) for post in thread]
        # Score the container too, so that the heading above the comments is removed with them.
        containers = [
            (post.parent, score)
            for post, score in matches
            if self._follows_heading(post)
        ]
        return matches + containers

    def _follows_heading(self, post: Element) -> bool:
        blocks_before = self.first[post] - self.first[post.parent]
        return blocks_before == 1 and self.opens_with_heading(post.parent)

    def _is_signed(self, element: Element) -> bool:
        boundary_blocks = [
            self.page.blocks[indices[element]] for indices in (self.first, self.last)
        ]
        is_byline = [
            len(block.text) < _BYLINE_LENGTH
            and not (block.is_sentence or _is_heading(block))
            for block in boundary_blocks
        ]
        return is_byline[0] != is_byline[1] and not _is_heading(boundary_blocks[0])


def _boilerplate_name_ratio(element: Element, layout: _Layout) -> float:
    """Return the highest fraction of boilerplate keywords in any one of the element's names."""
    ratios = [0.0, float(element.tag == "form" and element not in layout.wrappers)]
    for name in element.names if element.tag not in _NAME_EXEMPT_TAGS else ():
        words = [
            w
            for w in map(str.lower, _NAME_WORD_PATTERN.findall(name))
            if w not in _LAYOUT_NAMES
        ]
        if element in layout.wrappers:
            ratios.append(float(bool(words) and _HEADER_NAMES.issuperset(words)))
        elif words:
            matches = [
                word in _BOILERPLATE_NAMES or _COMMENT_NAME_PATTERN.fullmatch(word)
                for word in words
            ]
            ratios.append(sum(map(bool, matches)) / len(words))
    return max(ratios)


def _discount_partial_name_score(
    element: Element, prose_length: float, layout: _Layout
) -> float:
    discount = (
        (prose_length / _HALVING_PROSE) ** 2
        + _SECTION_WEIGHT * (element.tag in ("section", "article"))
        + _HEADING_WEIGHT * layout.opens_with_heading(element)
    )
    return _PARTIAL_NAME / (1 + discount)


def _propagate_scores(page: Page, scores: dict[Element, float]) -> dict[Element, float]:
    propagated = dict(scores)
    for element in page.elements[1:]:
        propagated[element] = max(scores[element], propagated[element.parent])
    return propagated


def _get_content_blocks(page: Page, scores: dict[Element, float]) -> list[Block]:
    propagated = _propagate_scores(page, scores)
    return [
        block
        for block in page.blocks
        if propagated[block.element] < BOILERPLATE_THRESHOLD
    ]


def _count_prose_by_element(page: Page, blocks: list[Block]) -> Counter[Element]:
    prose_lengths: Counter[Element] = Counter()
    for block in blocks:
        prose_lengths[block.element] += len(block.text) * (1 - block.link_share)
    for element in reversed(page.elements[1:]):
        prose_lengths[element.parent] += prose_lengths[element]
    return prose_lengths


def _is_heading(block: Block) -> bool:
    return block.element.box.tag in HEADING_TAGS


def _is_body_text(block: Block) -> bool:
    is_prose = block.is_sentence or block.element.in_article
    return is_prose and block.link_share < 0.5 and not _is_heading(block)
