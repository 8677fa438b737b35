"""Daily loads, backfills and reloads of the hot lists."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.defaults import LAST_PAGE
from reelhouse.functions.json_text import with_rejection_reason
from reelhouse.inputs import open_tables
from reelhouse.plans.catalog import register_loaded_tables
from reelhouse.scratch import materialize, new_scratch_dir, scratch_scope
from reelhouse.session import cached, map_concurrently, run_concurrently
from reelhouse.sinks.bronze import LIST_TABLES, BronzeLayer
from reelhouse.sinks.warehouse import Warehouse
from reelhouse.sources import responses
from reelhouse.sources.landing import JSON_OPTIONS, LandingZone
from reelhouse.sources.schemas import HOT_LISTS, LIST_ENTRY_SCHEMA
from reelhouse.sources.tables import collect_distinct_dates, union_all


@scratch_scope()
def land_pages(
    pages: DataFrame,
    landing: LandingZone,
    warehouse: Warehouse,
    days: Sequence[date],
    last_page: int = LAST_PAGE,
) -> None:
    """Flatten valid page responses for ``days`` into dated files and quarantine invalid ones."""
    validated_df = responses.validate_pages(
        pages.filter(F.col("snapshot_date").isin(*days)), last_page
    )
    materialized_df = materialize(validated_df)
    entries = responses.explode_page_entries(materialized_df)
    rejected_df = responses.rejected_pages(materialized_df)
    quarantine = BronzeLayer(warehouse).rejected_pages()
    run_concurrently(
        warehouse.spark,
        lambda: quarantine.replace_partitions(
            rejected_df, covering=[(day,) for day in days]
        ),
        lambda: landing.land_hot_lists(entries),
    )


def load_hot_lists(
    landing: LandingZone,
    warehouse: Warehouse,
    days: Sequence[date],
    require_id: bool = False,
) -> list[str]:
    """Load the landed lists for ``days`` into bronze and return the names of the lists found.

    Each day is a partition, so a rerun overwrites it. Malformed lines are quarantined. With
    ``require_id``, so are entries without a film id, which would fail the silver tests.
    """
    paths_by_list = landing.hot_list_files(days)
    if paths_by_list:
        _load_list_files(landing, warehouse, paths_by_list, require_id)
    register_loaded_tables(warehouse, *LIST_TABLES)
    return list(paths_by_list)


def _load_list_files(
    landing: LandingZone,
    warehouse: Warehouse,
    paths_by_list: dict[str, dict[date, str]],
    require_id: bool,
) -> None:
    lines = union_all(
        landing.read_hot_list(paths.values()).withColumn("list_name", F.lit(name))
        for name, paths in paths_by_list.items()
    )
    reason = F.when(F.col("entry").isNull(), "malformed")
    if require_id:
        reason = reason.when(F.col("entry.id").isNull(), "no_id")
    validated_df = with_rejection_reason(lines, reason, "line_text").select(
        "list_name",
        *(f"entry.{name}" for name in LIST_ENTRY_SCHEMA.names),
        "snapshot_date",
        F.coalesce("entry.loaded_at", "landed_at").alias("loaded_at"),
        "reason",
        "line_text",
    )
    bronze = BronzeLayer(warehouse)
    with cached(validated_df) as cached_df:
        valid_df = cached_df.filter("reason IS NULL")
        rejected_df = cached_df.filter("reason IS NOT NULL")

        def write_list(list_name: str) -> None:
            list_df = valid_df.filter(F.col("list_name") == list_name)
            bronze.hot(list_name).replace_partitions(list_df, rebalance=False)

        partitions = [
            (name, day) for name, days in paths_by_list.items() for day in days
        ]
        run_concurrently(
            warehouse.spark,
            lambda: map_concurrently(warehouse.spark, write_list, paths_by_list),
            lambda: bronze.rejected_entries().replace_partitions(
                rejected_df, covering=partitions
            ),
        )


def run_daily_load(
    pages: DataFrame,
    landing: LandingZone,
    warehouse: Warehouse,
    run_date: date,
    require_id: bool = False,
) -> None:
    """Land the page responses for ``run_date`` as dated files and load them into bronze."""
    land_pages(pages, landing, warehouse, [run_date])
    load_hot_lists(landing, warehouse, [run_date], require_id)


def backfill_days(
    pages: DataFrame,
    landing: LandingZone,
    warehouse: Warehouse,
    require_id: bool = False,
) -> None:
    """Run the daily load for every snapshot date in ``pages`` in a single pass."""
    days = collect_distinct_dates(pages, "snapshot_date")
    land_pages(pages, landing, warehouse, days)
    load_hot_lists(landing, warehouse, days, require_id)


def write_hot_lists(
    warehouse: Warehouse, entries: DataFrame, require_id: bool = False
) -> None:
    """Overwrite each list's date partitions present in ``entries``, leaving the rest untouched.

    With ``require_id``, entries without a film id are quarantined instead.
    """
    if require_id:
        entry_json = F.to_json(
            F.struct(*LIST_ENTRY_SCHEMA.names, "loaded_at"), JSON_OPTIONS
        )
        annotated_df = entries.withColumns(
            {"reason": F.lit("no_id"), "line_text": entry_json}
        )
        BronzeLayer(warehouse).rejected_entries().replace_partitions(
            annotated_df.filter("id IS NULL")
        )
        entries = entries.filter("id IS NOT NULL")

    def write_list(list_name: str) -> None:
        list_df = entries.filter(F.col("list_name") == list_name)
        BronzeLayer(warehouse).hot(list_name).replace_partitions(list_df)

    map_concurrently(warehouse.spark, write_list, HOT_LISTS)
    register_loaded_tables(warehouse, *LIST_TABLES)


def reload_days(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Reprocess all days in ``pages`` in one batch and return the lists and dates overwritten."""
    entries = materialize(
        responses.explode_page_entries(responses.validate_pages(pages))
    )
    write_hot_lists(warehouse, entries)
    return entries.select("list_name", "snapshot_date").distinct()


def daily_hot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load for each day of page responses and return the bronze hot list entries."""
    landing = LandingZone(spark, new_scratch_dir(spark, "landing"))
    warehouse = Warehouse.temporary(spark)
    backfill_days(open_tables(spark, data_dir).read("list_pages"), landing, warehouse)
    return (
        BronzeLayer(warehouse)
        .hot_lists()
        .select("list_name", "snapshot_date", *LIST_ENTRY_SCHEMA.names)
    )


def hot_day_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload days into existing hot lists and report each partition's outcome and metrics.

    The reload runs twice to demonstrate that it is idempotent.
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    write_hot_lists(warehouse, tables.hot_lists())
    reload_days(tables.read("list_pages"), warehouse)
    reloaded_df = reload_days(tables.read("list_pages"), warehouse)

    key_cols = ["list_name", "snapshot_date"]
    existing_df = tables.hot_lists().select(*key_cols).distinct()
    entries = BronzeLayer(warehouse).hot_lists()
    metrics_df = entries.groupBy(*key_cols).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_movies"),
        F.sum("popularity").alias("popularity_sum"),
    )
    flagged_df = metrics_df.join(
        reloaded_df.withColumn("reloaded", F.lit(True)), key_cols, "left"
    ).join(existing_df.withColumn("existed", F.lit(True)), key_cols, "left")
    outcome = (
        F.when(F.col("reloaded").isNull(), "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("added")
    )
    return flagged_df.select(
        *key_cols, outcome.alias("outcome"), *metrics_df.columns[2:]
    )
