"""Tokenize HTML into tags and text in linear time, even when it is malformed."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

# Elements that start a new text block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
BREAK_TAGS = frozenset(("br", "hr"))

_ATTRIBUTES = r"""((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>])"
    rf"{_ATTRIBUTES}(?<!/)>(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+){_ATTRIBUTES}>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# Character references beyond the Unicode range. Python rejects integers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")


def tags(html: str) -> Iterator[tuple[str, str, str | None, str]]:
    """Yield each tag's name, attribute text and raw content, and the text up to the next tag.

    Names are lowercased, and end tag names start with a slash. The start of the page, comments and
    declarations have an empty name. Only elements whose content is not markup, such as scripts and
    the title, have raw content; each is yielded as a single tag.
    """
    parts = _MARKUP.split(html)
    yield "", "", None, parts[0]
    for raw_name, raw_attributes, raw_content, name, attributes, text in zip(
        *[iter(parts[1:])] * 6
    ):
        if name:
            yield name.lower(), attributes, None, text
        else:
            yield (raw_name or "").lower(), raw_attributes or "", raw_content, text


def parse_attributes(text: str) -> dict[str, str]:
    """Return a tag's decoded attributes by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE.findall(text))
    return {
        key.lower(): _decode_entities(double or single or unquoted)
        for key, double, single, unquoted in matches
    }


def plain(text: str) -> str:
    """Decode character references, then trim and collapse whitespace."""
    return " ".join(_decode_entities(text).split())


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )
