"""Remove null and duplicate ids from the cold tables, since they fail the build's data tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.lists import entry_count
from reelhouse.inputs import open_tables
from reelhouse.jobs.upserts import import_table
from reelhouse.operators.skew import HotKeys, salted_join
from reelhouse.plans.catalog import register_loaded_tables
from reelhouse.scratch import materialize, materialize_counted, scratch_scope
from reelhouse.session import map_concurrently
from reelhouse.sinks.bronze import BronzeLayer
from reelhouse.sinks.partitioned import PartitionedTable
from reelhouse.sinks.warehouse import QUARANTINE, Warehouse
from reelhouse.sources.documents import ENDPOINTS, MOVIES, Endpoint
from reelhouse.sources.schemas import BIGINT, DATE, STRING, TABLE_SCHEMAS, record
from reelhouse.sources.tables import union_all


def removed_rows(warehouse: Warehouse, endpoint: Endpoint) -> PartitionedTable:
    """Return the table of distinct rows removed from each ``version``, counted in ``copies``."""
    audit_fields = {
        "load_date": DATE,
        "reason": STRING,
        "copies": BIGINT,
        "version": BIGINT,
    }
    schema = record(TABLE_SCHEMAS[endpoint.bronze_table], **audit_fields)
    return warehouse.partitioned(
        QUARANTINE, f"removed_{endpoint.name}", schema, "version"
    )


@scratch_scope()
def repair_table(warehouse: Warehouse, endpoint: Endpoint) -> int:
    """Deduplicate a cold table by film id and return the number of ids repaired.

    All null ids count as one. Removed rows are quarantined as ``no_id``, ``copy`` (identical to the
    retained row) or ``conflict`` (different from it). They are written before the table is
    replaced, so an interrupted run loses no data. A valid table is left unchanged.
    """
    table = BronzeLayer(warehouse).cold(endpoint.bronze_table)
    df, version = table.read(), table.version()
    is_null_id = F.col("id").isNull()
    counts = df.groupBy("id").count()
    invalid_ids, id_count = materialize_counted(
        counts.filter(is_null_id | (F.col("count") > 1)).select("id")
    )
    if not id_count:
        return 0

    hot_ids = HotKeys.find(df, "id")
    affected_rows = hot_ids.join(df, invalid_ids, "left_semi").unionByName(
        df.filter(is_null_id)
    )
    variants = materialize(
        affected_rows.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    )
    sort_key = F.struct(
        _dedup_priority(endpoint).alias("freshness"), "copies", *df.columns
    )
    best_per_id = (
        variants.filter(~is_null_id).groupBy("id").agg(F.max(sort_key).alias("best"))
    )
    is_best = sort_key.eqNullSafe(F.col("best"))
    classified = materialize(
        salted_join(variants, best_per_id, "id", "left").select(
            *df.columns,
            F.when(is_null_id, "no_id")
            .when(is_best, "copy")
            .otherwise("conflict")
            .alias("reason"),
            (F.col("copies") - is_best.cast("int")).alias("copies"),
        )
    )

    removed = classified.filter(F.col("copies") > 0).withColumn(
        "version", F.lit(version.number)
    )
    removed_rows(warehouse, endpoint).replace_partitions(removed)
    valid_rows = hot_ids.join(df.filter(~is_null_id), invalid_ids, "left_anti")
    deduplicated_rows = classified.filter(F.col("reason") == "copy").select(*df.columns)
    table.replace(valid_rows.unionByName(deduplicated_rows), **version.labels)
    warehouse.show(removed_rows(warehouse, endpoint), "Rows that a repair took out.")
    register_loaded_tables(warehouse, endpoint.bronze_table)
    return id_count


def _dedup_priority(endpoint: Endpoint) -> Column:
    """Return a recency proxy (highest is kept): votes only grow, and credits fill in over time."""
    if endpoint is MOVIES:
        return F.col("vote_count")
    return entry_count("cast_members") + entry_count("crew_members")


def cold_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair copies of the film and credit tables and count removed rows by film and reason."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def import_and_repair(endpoint: Endpoint) -> DataFrame:
        import_table(warehouse, endpoint, tables.read(endpoint.bronze_table))
        repair_table(warehouse, endpoint)
        table_name = F.lit(endpoint.bronze_table).alias("table_name")
        removed = removed_rows(warehouse, endpoint).read()
        return removed.select(
            table_name, F.col("id").alias("movie_id"), "reason", "copies"
        )

    removals = union_all(map_concurrently(spark, import_and_repair, ENDPOINTS))
    grouped = removals.groupBy("table_name", "movie_id", "reason")
    return grouped.agg(F.sum("copies").alias("removed_rows"))
