"""Compaction of the one-document-per-film landing zone into a typed, columnar archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.lists import entry_count
from reelhouse.functions.numbers import floor_div
from reelhouse.inputs import open_tables
from reelhouse.sinks.partitioned import PartitionedTable
from reelhouse.sinks.warehouse import BRONZE, Warehouse
from reelhouse.sources.documents import MOVIES, Endpoint
from reelhouse.sources.schemas import BIGINT, DATE, TABLE_SCHEMAS, record

IDS_PER_RANGE = 100_000


def archive_documents(
    warehouse: Warehouse,
    endpoint: Endpoint,
    files: DataFrame,
    ids_per_range: int = IDS_PER_RANGE,
) -> PartitionedTable:
    """Compact valid documents into a few size-limited files per (load date, id range) partition."""
    schema = record(
        TABLE_SCHEMAS[endpoint.bronze_table], load_date=DATE, id_range=BIGINT
    )
    table_name = f"{endpoint.name}_archive"
    archive = warehouse.partitioned(BRONZE, table_name, schema, "load_date", "id_range")
    id_range = floor_div(F.col("id"), ids_per_range)
    archive.replace_partitions(endpoint.usable(files).withColumn("id_range", id_range))
    warehouse.show(archive, "The usable documents of every fetch.")
    return archive


def movie_files_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all landed film documents and return per-partition metrics."""
    files = open_tables(spark, data_dir).read("movie_files")
    archive = archive_documents(Warehouse.temporary(spark), MOVIES, files)
    return (
        archive.read()
        .groupBy("load_date", "id_range")
        .agg(
            F.count("*").alias("movie_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum(entry_count("genres")).alias("genre_entries"),
            F.sum(entry_count("production_companies")).alias("company_entries"),
            F.sum(F.coalesce(F.length("overview"), F.lit(0))).alias("overview_chars"),
        )
    )
