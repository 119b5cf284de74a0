"""Parse possibly malformed HTML into text blocks that reference their containing elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# HTML tag names, grouped by role.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_NON_RENDERED_TAGS = set(
    "template svg canvas object audio video select button datalist".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = set("b i u s em strong font big small sub sup tt mark".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
LANDMARK_TAGS = set("nav menu header footer aside dialog".split())
_BLOCK_TAGS = (
    HEADING_TAGS
    | LANDMARK_TAGS
    | set(
        "html head body main article section div p pre blockquote address center hr hgroup figure "
        "figcaption details summary form fieldset legend ul ol li dl dt dd "
        "table caption thead tbody tfoot tr th td".split()
    )
)
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "th": ("p", "th", "td"),
    "td": ("p", "th", "td"),
    "tr": ("p", "th", "td", "tr"),
    "body": ("head",),
}

_TAG_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_ATTRIBUTES = ("id", "class", "role")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


class Element:
    """An HTML element, with properties derived from its own markup and from its ancestors."""

    def __init__(
        self, tag: str, attributes: str = "", parent: Element | None = None
    ) -> None:
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        self.tag = tag
        self.parent = parent
        self.style_class = attrs.get("class", "")
        self.names = [
            name
            for key in _NAME_ATTRIBUTES
            if key in attrs
            for name in attrs[key].split()
        ]
        self.depth = parent.depth + 1 if parent else 0
        self.box = self if tag in _BLOCK_TAGS else parent.box
        self.is_main = tag == "main" or attrs.get("role") == "main"
        self.is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
        self.article = self if tag == "article" else parent and parent.article
        self.in_article = self.is_main or self.is_article
        self.in_link = tag == "a" and "href" in attrs
        self.is_hidden = (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or ("style" in attrs and bool(_HIDDEN_STYLE_PATTERN.search(attrs["style"])))
        )
        if parent:
            self.in_article |= parent.in_article
            self.in_link |= parent.in_link
            self.is_hidden |= parent.is_hidden


@dataclass
class Block:
    """Text between block-level tags, with its containing element and link density."""

    text: str
    element: Element
    link_share: float

    @property
    def is_sentence(self) -> bool:
        """Whether the text ends with sentence-ending punctuation."""
        return self.text[-1] in ".!?…。"


class Page:
    """A parsed page: its ``title``, and its ``blocks`` and ``elements`` in document order."""

    def __init__(self, markup: str) -> None:
        self.title = ""
        self.blocks: list[Block] = []
        self.elements = [Element("html")]
        self._top = self.elements[0]
        self._open: Counter[str] = Counter()
        self._runs: list[tuple[str, Element]] = []
        self._after_break = False

        pos = 0
        while tag_match := _TAG_PATTERN.search(markup, pos):
            self._add_text(markup[pos : tag_match.start()])
            pos = tag_match.end()
            tag = (tag_match[2] or "").lower()
            if tag_match[1]:
                self._close(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not tag_match[3].endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(markup, pos)
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        html.unescape(markup[pos : end_match.start()]).split()
                    )
                pos = end_match.end()
            elif tag and tag not in _RAW_TEXT_END_PATTERNS:
                self._start(tag, tag_match[3])
        self._add_text(markup[pos:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self._add_text(" ")
            self._after_break = True
        while tag in _BLOCK_TAGS and self._top.box.tag in _IMPLIED_END_TAGS.get(
            tag, ("p",)
        ):
            self._close(self._top.box.tag)
        is_self_closing = tag in _VOID_TAGS or (
            tag in _NON_RENDERED_TAGS and attributes.endswith("/")
        )
        if not is_self_closing and tag not in _FORMATTING_TAGS:
            self._top = Element(tag, attributes, self._top)
            self._open[tag] += 1
            self.elements.append(self._top)

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        remaining_open = self._open[tag] - 1
        while self._open[tag] > max(remaining_open, 0):
            self._open[self._top.tag] -= 1
            self._top = self._top.parent

    def _add_text(self, markup: str) -> None:
        if markup and not self._top.is_hidden:
            self._runs.append((html.unescape(markup), self._top))
            self._after_break &= markup.isspace()

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        nonblank_runs = [(len(text), element) for text, element in runs if text.strip()]
        if nonblank_runs:
            text = " ".join("".join(text for text, _ in runs).split())
            link_length = sum(
                length for length, element in nonblank_runs if element.in_link
            )
            container = (
                nonblank_runs[0][1]
                if nonblank_runs[0][1] is nonblank_runs[-1][1]
                else nonblank_runs[0][1].box
            )
            self.blocks.append(
                Block(
                    text,
                    container,
                    link_length / sum(length for length, _ in nonblank_runs),
                )
            )
