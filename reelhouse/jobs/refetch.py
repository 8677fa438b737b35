"""Plan an incremental fetch of missing or stale documents."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.defaults import AS_OF_DATE, POPULARITY_THRESHOLD
from reelhouse.inputs import open_tables
from reelhouse.sinks.warehouse import OPERATIONS, Warehouse
from reelhouse.sources import exports
from reelhouse.sources.documents import ENDPOINTS
from reelhouse.sources.tables import Tables, union_all


def find_documents_to_fetch(
    worklist: DataFrame, tables: Tables, as_of: date
) -> DataFrame:
    """Return the worklist documents to fetch, based on data received by the end of ``as_of``.

    A document is included if no valid copy has landed, or if the film changed on or after its
    latest valid fetch date. Same-day changes count because they may have followed the request.
    """
    cutoff = F.lit(as_of + timedelta(days=1)).cast("timestamp_ntz")
    valid_docs = union_all(
        endpoint.usable(
            tables.read(endpoint.files_table).filter(F.col("landed_at") < cutoff)
        ).select(F.lit(endpoint.name).alias("endpoint"), "id", "load_date")
        for endpoint in ENDPOINTS
    )
    names = [endpoint.name for endpoint in ENDPOINTS]
    max_dates = (
        F.max(F.when(valid_docs.endpoint == name, valid_docs.load_date))
        for name in names
    )
    last_fetches = valid_docs.groupBy("id").agg(*max_dates).toDF("movie_id", *names)
    changes = tables.read("movie_changes").filter(F.col("received_at") < cutoff)
    last_changes = (
        changes.groupBy("id").agg(F.max("changed_at")).toDF("movie_id", "last_change")
    )

    films = worklist.join(last_fetches, "movie_id", "left").join(
        last_changes, "movie_id", "left"
    )
    id_columns = ["movie_id", "popularity", "last_change"]
    documents = films.unpivot(id_columns, names, "endpoint", "last_fetched")
    is_stale = F.col("last_change").cast("date") >= F.col("last_fetched")
    reason = F.when(F.col("last_fetched").isNull(), "never_fetched").when(
        is_stale, "changed"
    )
    return documents.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def publish_fetch_plan(
    warehouse: Warehouse,
    tables: Tables,
    as_of: date,
    min_popularity: float = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Publish the fetch plan for popular films in the latest export on or before ``as_of``."""
    latest_export = exports.get_latest_export(
        tables.read("id_export_lines"), up_to=as_of
    )
    plan = find_documents_to_fetch(
        exports.worklist(latest_export, min_popularity), tables, as_of
    )
    return warehouse.publish(
        OPERATIONS, "refetch_plan", plan, "Documents to fetch next."
    )


def refetch_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF_DATE,
    min_popularity: float = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Publish which details and credits to fetch next, to avoid refetching the whole worklist."""
    tables = open_tables(spark, data_dir)
    return publish_fetch_plan(Warehouse.temporary(spark), tables, as_of, min_popularity)
