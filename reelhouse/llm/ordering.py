"""Seeded row ordering within groups that may be heavily skewed.

Rows are assigned to slices by hash. Per-slice row counts give each slice's offset within its group,
so numbering rows takes one shuffle and never puts a whole group in one task. Sampling the first
rows of each group does not require shuffling them: a hash cutoff is enough.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.skew import lookup_join, rows_per_task
from reelhouse.scratch import materialize_counted

_MIN_SLICES = 128


def assign_hash_slices(
    df: DataFrame, key: Sequence[Column], seed: int, count: int
) -> DataFrame:
    """Add ``lot``, a seeded hash of the row's key, and the ``slice`` that contains it.

    ``count`` is the table's size as an equivalent number of narrow rows. A slice is a hash range,
    so the order does not depend on the number of slices.
    """
    num_slices = max(math.ceil(count / rows_per_task(df.sparkSession)), _MIN_SLICES)
    hashed_df = df.withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 1)
    )
    return hashed_df.withColumn("slice", F.expr(f"lot DIV {2**63 // num_slices + 1}"))


def count_rows_per_slice(sliced_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count each group's ``rows`` per slice, with the total of preceding slices as ``before``."""
    counts_df = sliced_df.groupBy(*group_keys, "slice").agg(F.count("*").alias("rows"))
    running_total = F.sum("rows").over(Window.partitionBy(*group_keys).orderBy("slice"))
    return counts_df.withColumn("before", running_total - F.col("rows"))


def with_positions(
    sliced_df: DataFrame, counts_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the other ``counts_df`` columns.

    Group columns must not be null. Rows with the same key are ordered arbitrarily.
    """
    slice_keys = [*group_keys, "slice"]
    row_number = F.row_number().over(Window.partitionBy(*slice_keys).orderBy("lot"))
    numbered_df = sliced_df.withColumn("position", row_number - 1).join(
        counts_df, slice_keys
    )
    return numbered_df.withColumn("position", F.col("before") + F.col("position"))


def with_cutoffs(
    quotas_df: DataFrame,
    sliced_df: DataFrame,
    counts_df: DataFrame,
    group_keys: Sequence[str],
) -> DataFrame:
    """Add each group's ``cutoff``, the hash of the last row within its ``quota``.

    ``tied`` is the number of rows with that hash, and ``places`` is the quota remaining for them.
    A quota of 0 gets a cutoff below all hashes. ``quotas_df`` is read twice.
    """
    slice_keys = [*group_keys, "slice"]
    remaining = F.col("places")
    slice_quotas_df = counts_df.join(quotas_df, list(group_keys)).withColumn(
        "places", F.expr("quota - before")
    )
    last_slices_df = slice_quotas_df.filter(remaining.between(1, F.col("rows"))).select(
        *slice_keys, "places"
    )
    hash_counts_df = (
        sliced_df.groupBy(*slice_keys, "lot")
        .agg(F.count("*").alias("tied"))
        .join(last_slices_df, slice_keys)
    )
    rows_before = F.sum("tied").over(
        Window.partitionBy(*slice_keys).orderBy("lot")
    ) - F.col("tied")
    last_hashes_df = hash_counts_df.withColumn(
        "places", remaining - rows_before
    ).filter(remaining.between(1, F.col("tied")))
    cutoffs_df = last_hashes_df.select(
        *group_keys, F.col("lot").alias("cutoff"), "tied", "places"
    )
    return quotas_df.join(cutoffs_df, list(group_keys), "left").fillna(
        {"cutoff": -1, "tied": 0, "places": 0}
    )


def with_sample_flag(
    sliced_df: DataFrame, cutoffs_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Flag sampled rows as ``drawn`` and add the columns of the materialized ``cutoffs_df``.

    Only rows tied at the cutoff that outnumber the remaining quota are ranked, in separate slices.
    """
    flagged_df = lookup_join(sliced_df, cutoffs_df, group_keys).withColumn(
        "drawn", F.expr("lot <= cutoff")
    )
    if cutoffs_df.filter("places < tied").isEmpty():
        return flagged_df
    needs_tiebreak = F.expr("lot = cutoff AND places < tied")
    # Generated ids can change when a task is rerun, so materialize them first.
    with_ids_df = flagged_df.filter(needs_tiebreak).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    ties_df, count = materialize_counted(with_ids_df)
    rehashed_df = assign_hash_slices(ties_df, [F.col("serial")], 0, count)
    ranked_df = with_positions(
        rehashed_df, count_rows_per_slice(rehashed_df, group_keys), group_keys
    )
    resolved_df = ranked_df.withColumn("drawn", F.col("position") < F.col("places"))
    return flagged_df.filter(~needs_tiebreak).unionByName(
        resolved_df.select(flagged_df.columns)
    )


def unpack_row_struct(df: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Select the ``row`` struct's fields and ``new_columns``, which replace same-named fields."""
    fields = df.schema["row"].dataType.names
    retained_columns = [
        F.col("row")[name].alias(name)
        for name in fields
        if name.lower() not in new_columns
    ]
    return df.select(
        *retained_columns, *(column.alias(name) for name, column in new_columns.items())
    )
