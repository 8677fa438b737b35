"""Archive and delete delisted films from bronze. Regular loads never purge them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.inputs import open_tables
from reelhouse.jobs.daily import write_hot_lists
from reelhouse.jobs.upserts import import_table
from reelhouse.operators.skew import broadcast_if_few_rows
from reelhouse.plans.catalog import register_loaded_tables
from reelhouse.session import map_concurrently
from reelhouse.sinks.bronze import DOCUMENT_TABLES, LIST_TABLES, BronzeLayer
from reelhouse.sinks.partitioned import PartitionedTable
from reelhouse.sinks.versioned import VersionedTable
from reelhouse.sinks.warehouse import ARCHIVE, OPERATIONS, Warehouse
from reelhouse.sources.documents import ENDPOINTS
from reelhouse.sources.exports import get_exported_films
from reelhouse.sources.schemas import BIGINT, DATE, TABLE_SCHEMAS, record
from reelhouse.sources.tables import collect_distinct_dates, union_all

FILM_TABLES = (*DOCUMENT_TABLES, *LIST_TABLES)

# A film must be absent from this many consecutive exports, so one malformed line cannot purge it.
MISSED_EXPORTS = 2


def find_delisted_ids(
    lines: DataFrame, missed_exports: int = MISSED_EXPORTS
) -> DataFrame:
    """Return previously exported ids that are in none of the latest ``missed_exports`` exports."""
    latest = (
        lines.select("file_name")
        .distinct()
        .orderBy(F.desc("file_name"))
        .limit(missed_exports)
    )
    films = (
        get_exported_films(lines)
        .groupBy("id")
        .agg(F.max("file_name").alias("last_seen"))
    )
    return films.filter(
        F.col("last_seen") < latest.agg(F.min("file_name")).scalar()
    ).select("id")


def get_purge_archive(warehouse: Warehouse, name: str) -> PartitionedTable:
    """Return the archive of full rows purged from a bronze table, partitioned by purge number."""
    if name in LIST_TABLES:
        schema = record(TABLE_SCHEMAS[name], purge=BIGINT)
        return warehouse.partitioned(ARCHIVE, name, schema, "purge", "snapshot_date")
    schema = record(TABLE_SCHEMAS[name], load_date=DATE, purge=BIGINT)
    return warehouse.partitioned(ARCHIVE, name, schema, "purge")


def purge_films(warehouse: Warehouse, ids: DataFrame) -> None:
    """Move all rows matching ``ids`` from the bronze film tables to their archives.

    The ids are logged first, and rows are archived before they are deleted. An interrupted purge
    is completed by the next one, which should run before these films are loaded again.
    """
    purge_log = warehouse.table(OPERATIONS, "purged_films")
    if purge_log.label("is_open"):
        _execute_purge(warehouse, purge_log)
    purge_log.replace(ids, is_open=True)
    _execute_purge(warehouse, purge_log)


def _execute_purge(warehouse: Warehouse, purge_log: VersionedTable) -> None:
    """Run the logged purge. Retries preserve archive partitions whose rows are already deleted."""
    bronze = BronzeLayer(warehouse)
    purge_version = purge_log.version()
    ids = purge_log.rows(purge_version)
    ids = broadcast_if_few_rows(ids, ids.count())

    def archive_and_delete(name: str) -> None:
        table = bronze.table(name)
        archive = get_purge_archive(warehouse, name)
        rows_to_purge = table.read().join(ids, "id", "left_semi")
        archive.replace_partitions(
            rows_to_purge.withColumn("purge", F.lit(purge_version.number))
        )
        warehouse.show(archive, "Rows of films that the source no longer lists.")
        archived_rows = archive.read_partitions([purge_version.number])
        if archived_rows.isEmpty():
            return
        if name in LIST_TABLES:
            snapshot_dates = collect_distinct_dates(archived_rows, "snapshot_date")
            retained_rows = table.read_partitions(snapshot_dates).join(
                ids, "id", "left_anti"
            )
            table.replace_partitions(
                retained_rows, covering=[(day,) for day in snapshot_dates]
            )
        else:
            purge_ids = archived_rows.select("id").distinct()
            table.upsert(
                rows_to_purge.limit(0),
                ["id"],
                removed=purge_ids,
                **table.version().labels,
            )

    loaded_tables = [name for name in FILM_TABLES if bronze.table(name).exists()]
    map_concurrently(warehouse.spark, archive_and_delete, loaded_tables)
    purge_log.publish(purge_version, is_open=False)
    register_loaded_tables(warehouse, *loaded_tables)


def delisted_films_purge(
    spark: SparkSession, data_dir: str, missed_exports: int = MISSED_EXPORTS
) -> DataFrame:
    """Purge delisted films from copies of the bronze tables and count kept and archived rows."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for endpoint in ENDPOINTS:
        import_table(warehouse, endpoint, tables.read(endpoint.bronze_table))
    write_hot_lists(warehouse, tables.hot_lists())
    purge_films(
        warehouse, find_delisted_ids(tables.read("id_export_lines"), missed_exports)
    )

    bronze = BronzeLayer(warehouse)
    all_rows = union_all(
        table.read().selectExpr(
            f"'{name}' AS table_name", "id AS movie_id", f"{is_kept} AS kept"
        )
        for name in FILM_TABLES
        for table, is_kept in (
            (bronze.table(name), True),
            (get_purge_archive(warehouse, name), False),
        )
    )
    return all_rows.groupBy("table_name", "movie_id").agg(
        F.count_if("kept").alias("kept_rows"),
        F.count_if(~F.col("kept")).alias("archived_rows"),
    )
