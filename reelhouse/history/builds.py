"""Row-level diffs of the dashboard's gold tables between consecutive builds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from reelhouse.defaults import AS_OF_DATE, MONTHLY_RUN_DATE
from reelhouse.inputs import open_tables
from reelhouse.jobs.upserts import import_table, upsert_changed
from reelhouse.plans.build import Severity, WarehouseBuild
from reelhouse.plans.gold import Mart, published_marts
from reelhouse.session import map_concurrently, run_concurrently
from reelhouse.sinks.bronze import BronzeLayer
from reelhouse.sinks.warehouse import GOLD, OPERATIONS, Warehouse
from reelhouse.sources.documents import ENDPOINTS, Endpoint
from reelhouse.sources.tables import OverlayTables, union_all

# Means of the same values can differ from the 14th digit on because summation order varies.
FLOAT_TOLERANCE = 1e-13


def diff_table(mart: Mart, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the added, removed and changed keys of a gold table, with the changed columns.

    Old rows are weighted -1 and new rows +1, so unchanged values cancel out in a single
    aggregation. Unlike a join, this also handles duplicate keys.
    """
    signed_df = old_df.withColumn("_sign", F.lit(-1)).unionByName(
        new_df.withColumn("_sign", F.lit(1))
    )
    value_fields = [field for field in new_df.schema if field.name not in mart.key]
    changed_columns = F.concat_ws(
        ",", *(F.when(_column_differs(field), field.name) for field in value_fields)
    )
    change_type = (
        F.when(F.min("_sign") == 1, "added")
        .when(F.max("_sign") == -1, "removed")
        .when(changed_columns != "", "changed")
    )
    diff_df = signed_df.groupBy(*mart.key).agg(
        change_type.alias("change_type"), changed_columns.alias("changed")
    )
    return diff_df.filter(F.col("change_type").isNotNull()).select(
        F.lit(mart.name).alias("model"),
        F.to_json(F.struct(*mart.key), {"ignoreNullFields": "false"}).alias("row_key"),
        "change_type",
        F.when(F.col("change_type") == "changed", F.col("changed")).alias(
            "changed_columns"
        ),
    )


def _column_differs(field: StructField) -> Column:
    """Return an aggregate that is true if a key's old and new rows differ in ``field``."""
    value, sign = F.col(field.name), F.col("_sign")
    if not isinstance(field.dataType, DoubleType):
        return F.sum(sign * F.xxhash64(value).cast("decimal(19,0)")) != 0
    exceeds_tolerance = F.abs(F.sum(sign * value)) > FLOAT_TOLERANCE * (
        1 + F.sum(F.abs(value))
    )
    return exceeds_tolerance | (F.sum(F.when(value.isNotNull(), sign)) != 0)


def publish_changes(warehouse: Warehouse) -> DataFrame:
    """Publish the diff of each gold table against its previous version.

    All rows of a table's first version are reported as added.
    """

    def diff_mart(mart: Mart) -> DataFrame:
        table = warehouse.table(GOLD, mart.name)
        new_df = table.read()
        previous_version = table.version().number - 1
        return diff_table(
            mart,
            table.read(previous_version) if previous_version else new_df.limit(0),
            new_df,
        )

    description = "Rows of the gold tables that differ from their version before."
    changes_df = union_all(map(diff_mart, published_marts(warehouse)))
    return warehouse.publish(OPERATIONS, "gold_changes", changes_df, description)


def gold_refresh_impact(
    spark: SparkSession,
    data_dir: str,
    run_date: date = MONTHLY_RUN_DATE,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Dry-run a month's upserts in a temporary warehouse and list the affected gold rows."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def refresh_endpoint(endpoint: Endpoint) -> None:
        import_table(warehouse, endpoint, tables.read(endpoint.bronze_table))
        files = tables.read(endpoint.files_table)
        upsert_changed(
            warehouse, endpoint, tables.read("movie_changes"), files, run_date
        )

    run_concurrently(
        spark,
        WarehouseBuild(warehouse, tables, as_of, Severity.WARN).run,
        lambda: map_concurrently(spark, refresh_endpoint, ENDPOINTS),
    )
    cold_tables = (endpoint.bronze_table for endpoint in ENDPOINTS)
    refreshed_tables = OverlayTables(tables, BronzeLayer(warehouse), cold_tables)
    WarehouseBuild(warehouse, refreshed_tables, as_of, Severity.WARN).run()
    return publish_changes(warehouse)
