"""Data quality tests on the published gold tables, to catch issues visible on the dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.defaults import AS_OF_DATE
from reelhouse.inputs import open_tables
from reelhouse.plans.build import Severity, WarehouseBuild
from reelhouse.plans.gold import Mart, published_marts
from reelhouse.quality.values import ValueRange
from reelhouse.sinks.warehouse import GOLD, OPERATIONS, Warehouse
from reelhouse.sources.tables import union_all

AMOUNT_COLUMNS = (
    "budget",
    "revenue",
    "avg_budget",
    "avg_revenue",
    "total_revenue",
    "total_box_office",
)
METRIC_RANGES = (
    ValueRange("avg_rating", 0, 10),
    *(ValueRange(column, 0) for column in AMOUNT_COLUMNS),
)


def run_table_tests(mart: Mart, df: DataFrame) -> DataFrame:
    """Test a gold table's key and metrics in a single scan, returning one row per test."""
    checks = {("not_null", column): F.col(column).isNull() for column in mart.key}
    for rule in METRIC_RANGES:
        if rule.column in df.columns:
            checks["in_range", rule.column] = rule.is_broken()
    counts_df = df.groupBy(*(mart.key if mart.unique_key else ())).agg(
        F.count("*").alias("copies"),
        *(
            F.count_if(is_invalid).alias("_".join(test))
            for test, is_invalid in checks.items()
        ),
    )

    failure_counts = {test: F.col("_".join(test)) for test in checks}
    if mart.unique_key:
        key_not_null = F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in mart.key)
        )
        duplicate_count = F.when(key_not_null & (F.col("copies") > 1), F.col("copies"))
        failure_counts["unique", ",".join(mart.key)] = duplicate_count
    result_structs = [
        F.struct(
            F.lit(test_name).alias("test_name"),
            F.lit(column_name).alias("column_name"),
            _total(F.col("copies")).alias("row_count"),
            _total(failure_count).alias("failing_rows"),
        )
        for (test_name, column_name), failure_count in failure_counts.items()
    ]
    results_df = counts_df.agg(F.array(*result_structs).alias("tests"))
    return results_df.select(F.lit(mart.name).alias("model"), F.inline("tests"))


def audit_gold(warehouse: Warehouse) -> DataFrame:
    """Test the current version of every published gold table and publish the results."""
    marts = published_marts(warehouse)
    results_df = union_all(
        run_table_tests(mart, warehouse.table(GOLD, mart.name).read()) for mart in marts
    )
    report_df = results_df.withColumn("passed", F.col("failing_rows") == 0).coalesce(1)
    return warehouse.publish(
        OPERATIONS, "gold_tests", report_df, "Tests of the gold tables."
    )


def _total(count: Column) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))


def dq_gold_tables(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Build gold and test for non-null, unique keys, in-range ratings and non-negative amounts."""
    warehouse = Warehouse.temporary(spark)
    WarehouseBuild(warehouse, open_tables(spark, data_dir), as_of, Severity.WARN).run()
    return audit_gold(warehouse)
