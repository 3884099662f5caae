"""Parse possibly malformed HTML into elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
_INVISIBLE_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
# Open elements that each start tag implicitly closes. Any block-level tag also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")

_HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
# Split names on digits and camelCase boundaries, keeping the schema.org property articleBody whole.
_NAME_SPLIT_PATTERN = re.compile(r"\d+|(?<=[a-z]{2})(?=[A-Z][a-z])(?!Body)")
_UNCLOSED_MARKUP_PATTERN = re.compile("<[a-zA-Z/!?]")
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element. ``names`` holds its class, id, role and itemprop, lowercased, no digits."""

    tag: str = ""
    parent: "Element | None" = field(default=None, repr=False)
    names: str = ""
    is_unseen: bool = False


class Block(NamedTuple):
    """Contiguous text directly inside an element, with its link count and anchor text length."""

    element: Element
    text: str
    links: int
    link_chars: int


class Page(HTMLParser):
    """A parsed page, with its ``elements`` (root first) and text ``blocks`` in document order.

    Inline tags create no element unless they are hidden or their names match ``name_pattern``.
    """

    def __init__(self, source: str, name_pattern: re.Pattern):
        super().__init__()
        self.elements = [Element()]
        self.blocks: list[Block] = []
        self._notable_names = name_pattern
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._links = self._link_chars = 0
        self.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", source))
        if not _UNCLOSED_MARKUP_PATTERN.match(self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self._pieces.append(" " if tag in ("br", "hr") else "")
            return
        attributes = dict(attrs)
        names = " ".join(
            attributes[name] for name in _NAMING_ATTRIBUTES if attributes.get(name)
        )
        names = _NAME_SPLIT_PATTERN.sub("-", names).lower()
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_invisible = tag in _INVISIBLE_TAGS or is_hidden
        if tag in _INLINE_TAGS and not (
            is_invisible or self._open[tag] or self._notable_names.search(names)
        ):
            if tag == "a" and "href" in attributes:
                self._in_link = True
                self._links += 1
            return
        self._end_block()
        if tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS:
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
        self._current = Element(tag, self._current, names, is_invisible)
        self.elements.append(self._current)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag in _INLINE_TAGS and tag != "a"
        if self._open[tag]:
            self._end_block()
            while self._leave() != tag:
                pass
        elif tag not in _INLINE_TAGS and tag not in _VOID_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        self._pieces.append(data)
        if self._in_link:
            self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def _leave(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._current, text, self._links, self._link_chars)
            )
        self._pieces.clear()
        self._links = self._link_chars = 0
