"""Date and timestamp helpers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_date_shape_sql(expression: str) -> str:
    """Return SQL that checks for ``YYYY-MM-DD`` in ASCII digits, without validating the date."""
    return f"(length({expression}) = 10 AND {expression} RLIKE '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"


def parse_date_sql(expression: str) -> str:
    """Return SQL that strictly parses a ``YYYY-MM-DD`` date, yielding null if it is invalid.

    A plain cast is too lenient: it accepts '1994' as a date, trims spaces and allows year 0.
    """
    return (
        f"CASE WHEN {has_date_shape_sql(expression)} AND {expression} >= '0001' "
        f"THEN try_cast({expression} AS DATE) END"
    )


def parse_date(column: str) -> Column:
    return F.expr(parse_date_sql(column))


def decade(date_col: Column | str) -> Column:
    year = F.year(date_col).cast("bigint")
    return year - year % 10


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(date_col, F.weekday(date_col))


def utc_instant(timestamp_col: str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to a ``TIMESTAMP``, regardless of the session time zone.

    A cast would shift or merge timestamps around a daylight saving transition.
    """
    epoch_seconds = (
        f"CAST({timestamp_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(18, 6))"
    )
    return F.timestamp_seconds(F.expr(epoch_seconds))


def previous_month(as_of_date: date) -> tuple[date, date]:
    """Return the start (inclusive) and end (exclusive) of the previous calendar month."""
    end = as_of_date.replace(day=1)
    return (end - timedelta(days=1)).replace(day=1), end
