"""Value tests: range checks on amounts and ratings, and release date validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import has_date_shape_sql, parse_date
from reelhouse.inputs import open_tables
from reelhouse.sinks.warehouse import QUARANTINE, Warehouse
from reelhouse.sources.schemas import HOT_LISTS, LIST_ENTRY_SCHEMA
from reelhouse.sources.tables import Tables, union_all


class ValueRange(NamedTuple):
    """The inclusive bounds of a column. Null is always allowed."""

    column: str
    lowest: int
    highest: int | None = None

    def is_broken(self) -> Column:
        below_min = F.col(self.column) < self.lowest
        return (
            below_min
            if self.highest is None
            else below_min | (F.col(self.column) > self.highest)
        )


RATING_RANGE = ValueRange("vote_average", 0, 10)
RANGES = {
    "raw_movies": (RATING_RANGE, ValueRange("budget", 0), ValueRange("revenue", 0)),
    **{f"raw_{list_name}": (RATING_RANGE,) for list_name in HOT_LISTS},
}
DATED_TABLES = ("raw_movies", *(f"raw_{list_name}" for list_name in HOT_LISTS))


def find_range_violations(
    table_name: str, df: DataFrame, ranges: Sequence[ValueRange]
) -> DataFrame:
    """Return one row per out-of-range value, in one scan that allows Parquet predicate pushdown."""
    violations = [
        F.when(
            rule.is_broken(),
            F.struct(
                F.lit(rule.column).alias("column_name"),
                F.col("id").alias("movie_id"),
                F.col(rule.column).cast("double").alias("bad_value"),
                F.when(F.col(rule.column) < rule.lowest, "below")
                .otherwise("above")
                .alias("side"),
            ),
        )
        for rule in ranges
    ]
    invalid_df = df.filter(reduce(or_, (rule.is_broken() for rule in ranges)))
    return invalid_df.select(
        F.lit(table_name).alias("table_name"),
        F.inline(F.array_compact(F.array(*violations))),
    )


def count_range_violations(
    tables: Tables, table_names: Sequence[str]
) -> dict[str, int]:
    """Count the rows with an out-of-range value in each of the given bronze tables."""
    counts_df = union_all(
        tables.read(name)
        .filter(reduce(or_, (rule.is_broken() for rule in RANGES[name])))
        .select(F.lit(name).alias("table_name"), F.count("*"))
        for name in table_names
    )
    return dict(counts_df.collect())


def rows_with_bad_dates(tables: Tables) -> DataFrame:
    """Return rows with an unparseable release date, which silver would silently set to null."""
    raw_date = F.col("release_date")
    reason = (
        F.when(raw_date == "", "empty")
        .when(F.expr(has_date_shape_sql("release_date")), "impossible")
        .otherwise("format")
    )
    combined_df = union_all(
        tables.read(name).select(
            F.lit(name).alias("table_name"), *LIST_ENTRY_SCHEMA.names
        )
        for name in DATED_TABLES
    )
    invalid_df = combined_df.filter(
        raw_date.isNotNull() & parse_date("release_date").isNull()
    )
    return invalid_df.withColumn("reason", reason)


def quarantine_bad_dates(warehouse: Warehouse, tables: Tables) -> DataFrame:
    """Quarantine rows with an invalid release date and count them by table and raw value."""
    description = "Rows whose release date is not a real day."
    quarantined_df = warehouse.publish(
        QUARANTINE, "bad_dates", rows_with_bad_dates(tables), description
    )
    return quarantined_df.groupBy(
        "table_name", F.col("release_date").alias("raw_value"), "reason"
    ).agg(F.count("*").alias("row_count"), F.count_distinct("id").alias("movie_count"))


def dq_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ratings outside 0 to 10 and negative budgets or revenues, one row per violation."""
    tables = open_tables(spark, data_dir)
    return union_all(
        find_range_violations(name, tables.read(name), ranges)
        for name, ranges in RANGES.items()
    )


def dq_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable release date strings, with the failure reason and occurrence counts."""
    return quarantine_bad_dates(
        Warehouse.temporary(spark), open_tables(spark, data_dir)
    )
