"""Normalize chat records of any layout into canonical turns using schema fingerprints.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. It selects
a :class:`Layout`, which declares where to find the turns. To support another dataset, add a
layout; :func:`count_by_fingerprint` shows which fingerprints still lack one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import Any, NamedTuple

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import (
    BatchFunction,
    to_batch_function,
    sanitize_text,
    with_computed_columns,
)

_OUTPUT_SCHEMA = (
    "fingerprint string, field_paths array<string>, layout string,"
    " turns array<struct<role: string, text: string>>, problem string"
)
_SCHEMA_CACHE_SIZE = 4096


class Turn(NamedTuple):
    """Extraction rule for one turn, with a fixed ``role`` or one read from ``role_path``.

    Values at the ``text`` paths are joined with a blank line, skipping null and empty ones.
    An ``optional`` turn is dropped if its text is empty.
    """

    text: Sequence[str]
    role: str = ""
    role_path: str | None = None
    optional: bool = False


class Each(NamedTuple):
    """Rule that extracts ``turns`` from each list element, using paths relative to the element."""

    path: str
    turns: Sequence[Turn]


class Layout(NamedTuple):
    """Extraction rules for records with all ``required`` paths. ``roles`` remaps role names."""

    name: str
    required: Sequence[str]
    parts: Sequence[Turn | Each]
    roles: Mapping[str, str] = {}


_SYSTEM_TURN = Turn(["system", "system_prompt"], "system", optional=True)
_MESSAGE_TURN = Turn(["content", "content[].text"], role_path="role")


def _build_prompt_response_layout(
    name: str, prompt_paths: Sequence[str], response_path: str
) -> Layout:
    history = Each("history[]", [Turn(["[0]"], "user"), Turn(["[1]"], "assistant")])
    parts = [
        _SYSTEM_TURN,
        history,
        Turn(prompt_paths, "user"),
        Turn([response_path], "assistant"),
    ]
    return Layout(name, [prompt_paths[0], response_path], parts)


# Common layouts of published chat and instruction datasets.
LAYOUTS = (
    Layout(
        "messages",
        ["messages[].role"],
        [_SYSTEM_TURN, Each("messages[]", [_MESSAGE_TURN])],
    ),
    Layout(
        "speakers",
        ["conversations[].from", "conversations[].value"],
        [_SYSTEM_TURN, Each("conversations[]", [Turn(["value"], role_path="from")])],
        {"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "contents",
        ["contents[].role", "contents[].parts"],
        [
            Turn(["system_instruction.parts[].text"], "system", optional=True),
            Each("contents[]", [Turn(["parts[].text"], role_path="role")]),
        ],
        {"model": "assistant"},
    ),
    Layout(
        "preference",
        ["chosen[].role"],
        [_SYSTEM_TURN, Each("chosen[]", [_MESSAGE_TURN])],
    ),
    _build_prompt_response_layout("instruction", ["instruction", "input"], "output"),
    _build_prompt_response_layout(
        "instruction_context", ["instruction", "context"], "response"
    ),
    _build_prompt_response_layout("prompt_completion", ["prompt"], "completion"),
    _build_prompt_response_layout("prompt_response", ["prompt"], "response"),
    _build_prompt_response_layout("question_answer", ["question"], "answer"),
)


def normalize_chats(
    records: DataFrame,
    *,
    json_column: str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``fingerprint``, ``field_paths``, ``layout``, ``turns`` and ``problem`` to JSON records.

    ``pinned`` maps fingerprints to layout names. Otherwise, a layout matches if the record has all
    of its required paths, and the match with the most required paths is used (the first on ties).
    Values, key order and list lengths do not affect the fingerprint.

    A null text or role becomes an empty string, and non-string values are serialized as JSON. No
    rows are dropped: on failure, ``turns`` is null and ``problem`` is ``malformed`` (null or not a
    JSON object) or ``unknown_layout`` (no matching layout). Rows are processed independently, with
    no length limit. Existing columns are preserved unless named above. Empty input gives empty
    output.
    """
    by_name = {layout.name: layout for layout in layouts}
    by_fingerprint = {
        fingerprint: by_name[name] for fingerprint, name in (pinned or {}).items()
    }

    def resolve_layout(paths: frozenset[str]) -> tuple[str, list[str], Layout | None]:
        sorted_paths = sorted(map(_as_text, paths))
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted_paths).encode())
        candidates = (layout for layout in layouts if paths.issuperset(layout.required))
        best_match = max(
            candidates, key=lambda layout: len(layout.required), default=None
        )
        return fingerprint, sorted_paths, by_fingerprint.get(fingerprint, best_match)

    def make_batch_fn() -> BatchFunction:
        resolve_layout_cached = lru_cache(_SCHEMA_CACHE_SIZE)(resolve_layout)

        def normalize_record(text: str) -> tuple:
            record = _parsed(text)
            if record is None:
                return None, None, None, None, "malformed"
            fingerprint, paths, layout = resolve_layout_cached(field_paths(record))
            if layout is None:
                return fingerprint, paths, None, None, "unknown_layout"
            return (
                fingerprint,
                paths,
                layout.name,
                list(_extract_turns(record, layout.parts, layout)),
                None,
            )

        return to_batch_function(normalize_record)

    return with_computed_columns(
        records, sanitize_text(json_column), _OUTPUT_SCHEMA, make_batch_fn
    )


def count_by_fingerprint(normalized_df: DataFrame) -> DataFrame:
    """Count ``records`` per fingerprint in the output of :func:`normalize_chats`."""
    grouped = normalized_df.groupBy("fingerprint", "field_paths", "layout", "problem")
    return grouped.agg(F.count("*").alias("records"))


def field_paths(record: dict[str, Any]) -> frozenset[str]:
    """Return the paths of all keys at any depth, using ``[]`` for list elements."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            children = [
                (f"{path}.{key}" if path else key, item) for key, item in value.items()
            ]
            paths.update(child_path for child_path, _ in children)
            stack += children
        elif isinstance(value, list):
            stack += [(f"{path}[]", item) for item in value]
    return frozenset(paths)


def _parsed(text: str) -> dict[str, Any] | None:
    try:
        record = json.loads(text)
    except (ValueError, RecursionError):
        return None
    return record if isinstance(record, dict) else None


def _extract_turns(
    node: Any, parts: Sequence[Turn | Each], layout: Layout
) -> Iterator[tuple[str, str]]:
    for part in parts:
        if isinstance(part, Each):
            for element in _resolve_path(node, part.path):
                yield from _extract_turns(element, part.turns, layout)
            continue
        values = (value for path in part.text for value in _resolve_path(node, path))
        text = "\n\n".join(
            filter(None, (_as_text(v) for v in values if not isinstance(v, list)))
        )
        role_values = (
            _resolve_path(node, part.role_path) if part.role_path else [part.role]
        )
        role = "".join(map(_as_text, role_values))
        if text or not part.optional:
            yield layout.roles.get(role, role), text


def _resolve_path(node: Any, path: str) -> list[Any]:
    """Return the values at ``path``. ``[]`` selects all list elements; ``[n]`` selects index n."""
    nodes = [node]
    for segment in filter(None, path.replace("[", ".[").split(".")):
        if segment.startswith("["):
            index = segment[1:-1]
            selector = slice(int(index), int(index) + 1) if index else slice(None)
            nodes = [
                item
                for node in nodes
                if isinstance(node, list)
                for item in node[selector]
            ]
        else:
            nodes = [
                node[segment]
                for node in nodes
                if isinstance(node, dict) and segment in node
            ]
    return nodes


def _as_text(value: Any) -> str:
    """Convert a value to text. Lone surrogates, allowed in JSON but not UTF-8, become ``?``."""
    if value is None:
        return ""
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return text if text.isascii() else text.encode("utf-8", "replace").decode()
