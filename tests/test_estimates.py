"""Tests comparing approximate counts with exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.analytics import estimates
from reelhouse.sinks.warehouse import SILVER


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark, warehouse):
    entries_df = spark.range(600_000).select(
        F.lit("popular").alias("list_name"),
        F.expr("date_add(DATE '2026-07-01', CAST(id % 2 AS INT))").alias(
            "snapshot_date"
        ),
        (F.col("id") * 2**40).alias("id"),
    )
    sketch_table = warehouse.table(SILVER, "summaries")
    for _ in range(2):
        estimates.write_daily_sketches(sketch_table, entries_df)
    assert sketch_table.read().agg(
        F.count("*"), F.max(F.length("ids")) < 10_000
    ).first() == (2, True)
    latest_row = (
        estimates.estimate_reach(sketch_table.read())
        .orderBy(F.desc("snapshot_date"))
        .first()
    )
    assert latest_row.week_estimate == pytest.approx(600_000, rel=0.05)
