"""Monthly full refresh of the cold tables: details and credits for popular films."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.defaults import MONTHLY_RUN_DATE, POPULARITY_THRESHOLD
from reelhouse.functions.lists import entry_count
from reelhouse.inputs import open_tables
from reelhouse.plans.catalog import register_loaded_tables
from reelhouse.scratch import new_scratch_dir
from reelhouse.session import cached, map_concurrently, run_concurrently
from reelhouse.sinks.bronze import DOCUMENT_TABLES, BronzeLayer
from reelhouse.sinks.versioned import Version
from reelhouse.sinks.warehouse import OPERATIONS, Warehouse
from reelhouse.sources import exports
from reelhouse.sources.documents import ENDPOINTS, Endpoint
from reelhouse.sources.landing import LandingZone
from reelhouse.sources.tables import Tables


def publish_worklist(
    landing: LandingZone,
    warehouse: Warehouse,
    min_popularity: float = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Publish the films to fetch, reading only the latest export. Fails if no export exists."""
    films = exports.worklist(landing.read_exports(latest_only=True), min_popularity)
    return warehouse.publish(
        OPERATIONS, "worklist", films, "Films popular enough to fetch."
    )


def refresh_cold_tables(
    landing: LandingZone,
    warehouse: Warehouse,
    run_date: date,
    min_popularity: float = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Overwrite ``raw_movies`` and ``raw_credits`` with one fetch and return its worklist.

    Invalid files are quarantined, and a film's details and credits load independently. Both tables
    are fully staged before either is published. If no files have landed for ``run_date``, the job
    fails instead of publishing empty tables.
    """
    bronze = BronzeLayer(warehouse)
    worklist = publish_worklist(landing, warehouse, min_popularity)
    landing.require_documents(run_date)
    worklist_ids = worklist.select(F.col("movie_id").alias("id"))

    def stage_documents(endpoint: Endpoint) -> Version:
        with cached(
            endpoint.check(landing.read_documents(endpoint, run_date))
        ) as checked:
            documents = endpoint.accepted(checked).join(worklist_ids, "id", "left_semi")
            rejected = endpoint.rejected(checked)
            partitions = [(endpoint.name, run_date)]
            staged_version, _ = run_concurrently(
                warehouse.spark,
                lambda: bronze.cold(endpoint.bronze_table).stage(documents),
                lambda: bronze.rejected_files().replace_partitions(
                    rejected, covering=partitions
                ),
            )
        return staged_version

    versions = map_concurrently(warehouse.spark, stage_documents, ENDPOINTS)
    for endpoint, staged_version in zip(ENDPOINTS, versions, strict=True):
        bronze.cold(endpoint.bronze_table).publish(
            staged_version, load_date=str(run_date)
        )
    register_loaded_tables(warehouse, *DOCUMENT_TABLES)
    return worklist


def land_documents(landing: LandingZone, tables: Tables) -> None:
    """Write all film and credit documents from the source response tables to the landing zone."""
    map_concurrently(
        landing.spark,
        lambda endpoint: landing.land_documents(
            endpoint, tables.read(endpoint.files_table)
        ),
        ENDPOINTS,
    )


def export_worklist(
    spark: SparkSession, data_dir: str, min_popularity: float = POPULARITY_THRESHOLD
) -> DataFrame:
    """Land the id exports as gzip files and return the worklist for the latest export."""
    landing = LandingZone(spark, new_scratch_dir(spark, "landing"))
    landing.land_exports(open_tables(spark, data_dir).read("id_export_lines"))
    return exports.worklist(landing.read_exports(latest_only=True), min_popularity)


def monthly_cold_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = MONTHLY_RUN_DATE,
    min_popularity: float = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Land and load one monthly fetch, then summarise the bronze data for each worklist film."""
    tables = open_tables(spark, data_dir)
    landing = LandingZone(spark, new_scratch_dir(spark, "landing"))
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        lambda: landing.land_exports(tables.read("id_export_lines")),
        lambda: land_documents(landing, tables),
    )
    worklist = refresh_cold_tables(landing, warehouse, run_date, min_popularity)

    bronze = BronzeLayer(warehouse)
    details = bronze.read("raw_movies").select(
        F.col("id").alias("movie_id"),
        "title",
        "release_date",
        "budget",
        "revenue",
        entry_count("genres").alias("genre_count"),
    )
    credits = bronze.read("raw_credits").select(
        F.col("id").alias("movie_id"),
        entry_count("cast_members").alias("cast_count"),
        entry_count("crew_members").alias("crew_count"),
    )
    films = worklist.join(details, "movie_id", "left").join(credits, "movie_id", "left")
    return films.select(
        "movie_id",
        F.col("genre_count").isNotNull().alias("has_details"),
        F.col("cast_count").isNotNull().alias("has_credits"),
        *details.columns[1:],
        *credits.columns[1:],
    )
