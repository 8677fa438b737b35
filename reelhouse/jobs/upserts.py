"""Incremental monthly refresh: upsert only the films flagged by the change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.defaults import MONTHLY_RUN_DATE
from reelhouse.functions.dates import previous_month
from reelhouse.functions.lists import director_values, entry_count
from reelhouse.inputs import open_tables
from reelhouse.plans.catalog import register_loaded_tables
from reelhouse.scratch import materialize, scratch_scope
from reelhouse.session import run_concurrently
from reelhouse.sinks.bronze import BronzeLayer
from reelhouse.sinks.partitioned import PartitionedTable
from reelhouse.sinks.warehouse import OPERATIONS, Warehouse
from reelhouse.sources.documents import CREDITS, MOVIES, Endpoint
from reelhouse.sources.schemas import BIGINT, DATE, STRING, record
from reelhouse.sources.tables import collect_distinct_dates

UNAPPLIED_CHANGE_SCHEMA = record(
    endpoint=STRING, load_date=DATE, id=BIGINT, reason=STRING
)


def get_changed_ids(notices: DataFrame, run_date: date) -> DataFrame:
    """Return ids changed in the calendar month before ``run_date``, regardless of arrival time."""
    start, end = (F.lit(day).cast("timestamp_ntz") for day in previous_month(run_date))
    in_month = (F.col("changed_at") >= start) & (F.col("changed_at") < end)
    return notices.filter(in_month & F.col("id").isNotNull()).select("id").distinct()


def unapplied_changes(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of changed films left stale by a missing or invalid refetched file."""
    partition_by = ("endpoint", "load_date")
    return warehouse.partitioned(
        OPERATIONS, "unapplied_changes", UNAPPLIED_CHANGE_SCHEMA, *partition_by
    )


def import_table(warehouse: Warehouse, endpoint: Endpoint, df: DataFrame) -> None:
    """Overwrite a cold table with externally loaded rows. Their unknown ``load_date`` is null."""
    imported_df = df.withColumn("load_date", F.lit(None).cast("date"))
    BronzeLayer(warehouse).cold(endpoint.bronze_table).replace(imported_df)
    register_loaded_tables(warehouse, endpoint.bronze_table)


@scratch_scope()
def upsert_changed(
    warehouse: Warehouse,
    endpoint: Endpoint,
    notices: DataFrame,
    files: DataFrame,
    run_date: date,
) -> None:
    """Upsert the refetched document for each changed film, replacing all of its existing rows.

    Only those documents are written, and they never overwrite a later fetch. Every invalid file for
    ``run_date`` is quarantined, flagged or not. Reports are overwritten before the table is
    published, so it is safe to rerun after a failure at any point, or with corrected files.
    """
    bronze = BronzeLayer(warehouse)
    unapplied_table = unapplied_changes(warehouse)
    changed_ids = get_changed_ids(notices, run_date).selectExpr(
        "id AS file_id", "true AS flagged"
    )
    fetched = files.filter(F.col("load_date") == run_date).join(
        changed_ids, "file_id", "full"
    )
    checked = endpoint.check(fetched.withColumn("load_date", F.lit(run_date)))
    checked = materialize(checked.filter("flagged OR reason IS NOT NULL"))
    flagged = checked.filter("flagged")
    has_body = F.col("body").isNotNull()
    stale_films = endpoint.rejected(flagged).withColumns(
        {
            "id": F.col("file_id"),
            "reason": F.when(has_body, F.col("reason")).otherwise("missing"),
        }
    )
    rejected = endpoint.rejected(checked).filter(has_body)
    partitions = [(endpoint.name, run_date)]
    run_concurrently(
        warehouse.spark,
        lambda: unapplied_table.replace_partitions(stale_films, covering=partitions),
        lambda: bronze.rejected_files().replace_partitions(
            rejected, covering=partitions
        ),
    )
    last_applied = max(
        str(run_date), bronze.cold(endpoint.bronze_table).label("load_date") or ""
    )
    bronze.merge_documents(endpoint, endpoint.accepted(flagged), load_date=last_applied)
    warehouse.show(
        unapplied_table, "Changed films whose refetched file was missing or unusable."
    )
    register_loaded_tables(warehouse, endpoint.bronze_table)


def apply_pending_upserts(
    warehouse: Warehouse,
    endpoint: Endpoint,
    notices: DataFrame,
    files: DataFrame,
    max_loads: int | None = None,
) -> list[date]:
    """Apply loads newer than the last applied one, oldest first, and return their dates.

    Each load creates one table version. ``max_loads`` caps the run; the next run resumes there.
    """
    last_applied = BronzeLayer(warehouse).cold(endpoint.bronze_table).label("load_date")
    if last_applied:
        files = files.filter(F.col("load_date") > date.fromisoformat(last_applied))
    pending_dates = collect_distinct_dates(files, "load_date")
    for load_date in pending_dates[:max_loads]:
        upsert_changed(warehouse, endpoint, notices, files, load_date)
    return pending_dates[:max_loads]


def changed_movies_upsert(
    spark: SparkSession, data_dir: str, run_date: date = MONTHLY_RUN_DATE
) -> DataFrame:
    """Upsert one month's changes into a copy of the film table and report each row's outcome."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    movies = tables.read("raw_movies")
    import_table(warehouse, MOVIES, movies)
    upsert_changed(
        warehouse,
        MOVIES,
        tables.read("movie_changes"),
        tables.read("movie_files"),
        run_date,
    )

    columns = [
        "id",
        "title",
        "release_date",
        "budget",
        "revenue",
        "runtime",
        "vote_count",
    ]
    bronze_movies = BronzeLayer(warehouse).read("raw_movies")
    films = bronze_movies.select(
        *columns, "popularity", entry_count("genres").alias("genre_count"), "load_date"
    )
    existing_ids = movies.select("id", F.lit("updated").alias("outcome")).distinct()
    unchanged = films.filter(F.col("load_date").isNull()).withColumn(
        "outcome", F.lit("kept")
    )
    upserted = films.filter(F.col("load_date").isNotNull()).join(
        existing_ids, "id", "left"
    )
    return unchanged.unionByName(upserted.fillna({"outcome": "inserted"})).drop(
        "load_date"
    )


def changed_credits_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all monthly changes into a copy of the credits table, stopping and resuming once."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    changes = tables.read("movie_changes")
    files = tables.read("credit_files")
    import_table(warehouse, CREDITS, tables.read("raw_credits"))
    apply_pending_upserts(warehouse, CREDITS, changes, files, max_loads=1)
    apply_pending_upserts(warehouse, CREDITS, changes, files)

    director_count = F.array_size(director_values("crew_members", "id"))
    return (
        BronzeLayer(warehouse)
        .read("raw_credits")
        .select(
            "id",
            F.col("load_date").alias("source_date"),
            entry_count("cast_members").alias("cast_count"),
            entry_count("crew_members").alias("crew_count"),
            F.coalesce(director_count, F.lit(0)).cast("bigint").alias("director_count"),
            F.get("cast_members.id", 0).alias("lead_actor_id"),
        )
    )
