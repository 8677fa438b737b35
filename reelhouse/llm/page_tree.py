"""Parse a web page into a tree of block elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from reelhouse.llm.markup import BLOCK_TAGS, BREAK_TAGS, parse_attributes, plain, tags

HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

# Inline elements whose text is not prose.
CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)

_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_PAGE_TAGS = frozenset(("html", "head", "body"))

# Start tags mapped to the open elements they implicitly close when end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead"),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """An HTML element spanning the page's blocks from ``first`` to ``end`` (exclusive)."""

    __slots__ = ("end", "first", "hidden", "names", "parent", "role", "tag")

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None
    ) -> None:
        self.tag, self.parent = tag, parent
        self.names = f"{attributes.get('class', '')} {attributes.get('id', '')}".strip()
        self.role = (attributes.get("role") or attributes.get("itemprop", "")).lower()
        self.hidden = _is_hidden(attributes)
        self.first = self.end = 0

    def holds(self, block_index: int) -> bool:
        return self.first <= block_index < self.end


class Block(NamedTuple):
    """Text between block boundaries. ``unlinked`` is the number of characters outside links."""

    text: str
    unlinked: int
    element: Element


class PageTree:
    """A parsed page's ``elements`` and ``blocks`` in document order. The first element is the root.

    Inline tags are flattened to their text, except for controls, hidden elements, and elements
    outside running text for which ``is_standalone`` returns true.
    """

    def __init__(self, html: str, is_standalone: Callable[[Element], bool]) -> None:
        self._stands_apart = is_standalone
        self.elements = [Element("body", {}, None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pending: list[str] = []
        self._linked = 0
        in_link = False
        for name, attributes, raw_content, text in tags(html):
            if name in ("a", "/a"):
                in_link = name == "a" and "href" in attributes.lower()
            elif name.startswith("/"):
                in_link = not self._end(name[1:]) and in_link
            elif name and raw_content is None:
                self._start(name, attributes)
            if text:
                self._pending.append(text)
                self._linked += len(plain(text)) + 1 if in_link else 0
        while self._current is not None:
            self._close()

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in BREAK_TAGS:
            self._end_block()
        elif tag in BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (open_tag := self._current.tag) == "p" or open_tag in tags_to_close:
                self._close()
            self._enter(tag, attribute_text)
        elif tag in _VOID_TAGS or tag in _PAGE_TAGS or attribute_text.endswith("/"):
            return
        elif tag in CONTROL_TAGS or self._open[tag]:
            self._enter(tag, attribute_text)
        elif attribute_text:
            inline = Element(tag, parse_attributes(attribute_text), self._current)
            in_running_text = self._open["pre"] or self._current.tag in ("p", *HEADINGS)
            if inline.hidden or (not in_running_text and self._stands_apart(inline)):
                self._enter(tag, attribute_text)

    def _end(self, tag: str) -> bool:
        """Close the innermost open ``tag`` and its descendants; return whether one was open."""
        remaining = self._open[tag] - 1
        if remaining < 0 and tag in ("p", "br"):
            self._end_block()
        while self._open[tag] > max(remaining, 0):
            self._close()
        return remaining >= 0

    def _enter(self, tag: str, attribute_text: str) -> None:
        self._end_block()
        attributes = parse_attributes(attribute_text) if attribute_text else {}
        self._current = Element(tag, attributes, self._current)
        self._current.first = len(self.blocks)
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self) -> None:
        self._end_block()
        self._current.end = len(self.blocks)
        self._open[self._current.tag] -= 1
        self._current = self._current.parent

    def _end_block(self) -> None:
        if self._pending:
            if text := plain("".join(self._pending)):
                self.blocks.append(
                    Block(text, max(len(text) - self._linked, 0), self._current)
                )
            self._pending, self._linked = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and _HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
        )
    )
