"""Merge-on-read support for applying change sets to a table's base data.

Each change set is a folder of full rows and tombstones. For every key it contains, its rows
supersede all earlier ones. The merge is written in SQL so that catalog views can reuse it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOMBSTONE_COLUMN = "_removed"

_KEYS_PER_BLOCK_BITS = 16
_MAX_BLOCKS = 4_096
_MAX_RANGES = 32


def latest_changes_sql(changes: Sequence[str], key_columns: Sequence[str]) -> str:
    """Build SQL selecting each key's rows from the last relation in ``changes`` containing it."""
    if len(changes) == 1:
        return f"SELECT * FROM {changes[0]}"
    keys = _column_list_sql(key_columns)
    unioned = " UNION ALL ".join(
        f"SELECT *, {i} AS _turn FROM {relation}" for i, relation in enumerate(changes)
    )
    latest = f"SELECT {keys}, max(_turn) AS _turn FROM ({unioned}) GROUP BY {keys}"
    return f"SELECT * EXCEPT (_turn) FROM ({unioned}) SEMI JOIN ({latest}) USING ({keys}, _turn)"


def merged_sql(
    base: str,
    changes: Sequence[str],
    key_columns: Sequence[str],
    columns: Sequence[str],
) -> str:
    """Build the merge-on-read SQL. The anti-join uses plain scans so AQE can split skewed keys."""
    keys = _column_list_sql(key_columns)
    projection = _column_list_sql(columns)
    changed_keys = " UNION ALL ".join(
        f"SELECT {keys} FROM {relation}" for relation in changes
    )
    return (
        f"SELECT {projection} FROM {base} ANTI JOIN ({changed_keys}) USING ({keys}) UNION ALL "
        f"SELECT {projection} FROM ({latest_changes_sql(changes, key_columns)}) WHERE NOT {TOMBSTONE_COLUMN}"
    )


def build_key_range_filter(keys: DataFrame, column: str) -> Column:
    """Build a predicate of a few ranges covering all integer ``keys``, for Parquet data skipping."""
    key = F.col(column)
    blocks = keys.dropna(subset=column).groupBy(F.shiftright(key, _KEYS_PER_BLOCK_BITS))
    ranges = sorted(
        row[1:] for row in blocks.agg(F.min(key), F.max(key)).take(_MAX_BLOCKS + 1)
    )
    if not 0 < len(ranges) <= _MAX_BLOCKS:
        return F.lit(bool(ranges))
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(ranges)]
    return reduce(
        or_,
        (
            key.between(ranges[start][0], ranges[end - 1][1])
            for start, end in zip(splits, splits[1:])
        ),
    )


def _column_list_sql(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)
