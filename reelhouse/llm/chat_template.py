"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import (
    to_batch_function,
    sanitize_text,
    with_computed_columns,
)

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``after_role``, text and ``closing``.

    Text is escaped to prevent turn injection: a backslash is inserted after the first character of
    each opening or closing marker, and existing backslashes are doubled. Roles are percent-encoded.
    """

    def __init__(
        self, opening: str = "### ", after_role: str = ":\n", closing: str = "</turn>\n"
    ) -> None:
        markers = [opening.strip(), closing.strip()]
        if any(len(marker) < 2 or "\\" in marker for marker in markers):
            raise ValueError("a marker needs two characters or more, and no backslash")
        if any(
            closing.startswith(closing[offset:]) for offset in range(1, len(closing))
        ):
            raise ValueError("the closing marker must not end as it begins")
        if quote(after_role[:1], safe="%") == after_role[:1]:
            raise ValueError("what follows the role must not look like a part of it")
        self.opening = opening
        self.after_role = after_role
        self.closing = closing
        patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
        )
        self._to_escape = re.compile("|".join((r"\\", *patterns)))
        prefix, sep, suffix = map(re.escape, (opening, after_role, closing))
        self._turn = re.compile(
            rf"{prefix}([\w%.~-]*){sep}(.*?){suffix}", re.ASCII | re.DOTALL
        )

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def render(
        self,
        turns: Iterable[tuple[str, str]],
        loss_roles: Sequence[str],
        loss_on_closing: bool,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and its loss spans as code point offsets."""
        parts, spans, position = [], [], 0
        for role, text in turns:
            header = self.opening + quote(role, safe="") + self.after_role
            body = self.escape(text)
            start = position + len(header)
            position = start + len(body) + len(self.closing)
            parts += (header, body, self.closing)
            if role in loss_roles:
                spans.append(
                    (start, position if loss_on_closing else start + len(body))
                )
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[tuple[str, str]] | None:
        """Parse rendered text into turns, or return None if it does not match the template."""
        turns, position = [], 0
        while match := self._turn.match(formatted, position):
            turns.append((unquote(match[1]), self.unescape(match[2])))
            position = match.end()
        return turns if position == len(formatted) else None


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    chats: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    turns_column: str = "turns",
    loss_roles: Sequence[str] = ("assistant",),
    loss_on_closing: bool = False,
) -> DataFrame:
    """Add ``formatted`` text and ``loss_spans`` columns from each row's (role, text) turns.

    Each span is a zero-based ``[start, end)`` range of code points covering the text of a turn
    whose role is in ``loss_roles``, plus its closing marker if ``loss_on_closing`` is set. A null
    turn list gives nulls, and an empty list gives an empty string. Null turns, roles and texts are
    treated as empty, and text is never truncated. Rows are processed independently. Existing
    columns are preserved unless named like an output column. Empty input gives empty output.
    """

    def render_chat(turns: list[dict[str, str | None] | None] | None) -> tuple:
        if turns is None:
            return None, None
        pairs = (
            (turn["role"] or "", turn["text"] or "") if turn else ("", "")
            for turn in turns
        )
        return template.render(pairs, loss_roles, loss_on_closing)

    schema = "formatted string, loss_spans array<struct<start: long, end: long>>"
    return with_computed_columns(
        chats, F.col(turns_column), schema, lambda: to_batch_function(render_chat)
    )


def parse_formatted_chats(
    chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Recover ``turns`` and the unescaped ``loss_text`` from ``formatted`` and ``loss_spans``.

    Used to audit an export. Both outputs are null if the text is null or does not match the
    template.
    """

    def parse_chat(row: dict) -> tuple:
        text, spans = row["formatted"], row["loss_spans"]
        if spans is None or (turns := template.parse(text)) is None:
            return None, None
        loss_segments = (text[span["start"] : span["end"]] for span in spans)
        return turns, "".join(map(template.unescape, loss_segments))

    source = F.struct(sanitize_text("formatted").alias("formatted"), "loss_spans")
    schema = "turns array<struct<role: string, text: string>>, loss_text string"
    return with_computed_columns(
        chats, source, schema, lambda: to_batch_function(parse_chat)
    )
