from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.llm.ordering import (
    assign_hash_slices,
    count_rows_per_slice,
    with_cutoffs,
    with_sample_flag,
    with_positions,
)
from reelhouse.scratch import materialize
from tests.llm.support import create_df, records
from tests.support import assert_rows, get_physical_plan


def test_positions_are_contiguous_and_independent_of_slice_count(spark):
    df = spark.range(600).withColumn("is_rare", F.col("id") % 6 == 0)

    def collect_with_positions(row_count):
        sliced_df = assign_hash_slices(df, [F.col("id")], seed=3, count=row_count)
        numbered_df = with_positions(
            sliced_df, count_rows_per_slice(sliced_df, ["is_rare"]), ["is_rare"]
        )
        return sorted(
            records(numbered_df), key=lambda row: (row["is_rare"], row["position"])
        )

    coarse_rows = collect_with_positions(600)
    fine_rows = collect_with_positions(10**11)
    assert len({row["slice"] for row in coarse_rows}) < len(
        {row["slice"] for row in fine_rows}
    )
    assert [row["position"] for row in coarse_rows] == [*range(500), *range(100)]
    assert [row["id"] for row in coarse_rows] == [row["id"] for row in fine_rows]


def test_sampling_flags_first_positions_without_shuffle(spark):
    df = spark.range(2000).withColumn("kind", F.col("id") % 4)
    quotas = [0, 1, 217, 500]
    sliced_df = assign_hash_slices(df, [F.col("id")], seed=3, count=2000)
    slice_counts = count_rows_per_slice(sliced_df, ["kind"])
    quotas_df = create_df(spark, "kind long, quota long", enumerate(quotas))
    flagged_df = with_sample_flag(
        sliced_df,
        materialize(with_cutoffs(quotas_df, sliced_df, slice_counts, ["kind"])),
        ["kind"],
    )
    numbered_rows = records(with_positions(sliced_df, slice_counts, ["kind"]))
    expected = [
        (row["id"], row["position"] < quotas[row["kind"]]) for row in numbered_rows
    ]
    assert_rows(flagged_df.select("id", "drawn"), expected)
    assert "hashpartitioning" not in get_physical_plan(flagged_df)
