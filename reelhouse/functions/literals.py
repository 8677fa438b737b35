"""Helpers for rendering Python values as SQL."""

from __future__ import annotations

from collections.abc import Mapping


def literal_sql(value: str | int) -> str:
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lookup_sql(
    expression: str, labels: Mapping[str, str] | Mapping[int, str], default: str
) -> str:
    """Build a SQL CASE that maps ``expression`` to its label, or to the ``default`` expression."""
    branches = " ".join(
        f"WHEN {literal_sql(value)} THEN {literal_sql(label)}"
        for value, label in labels.items()
    )
    return f"CASE {expression} {branches} ELSE {default} END"
