"""Streaming upserts of movie and credits documents into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.inputs import open_tables
from reelhouse.plans.catalog import register_loaded_tables
from reelhouse.scratch import materialize, scratch_scope
from reelhouse.session import run_concurrently
from reelhouse.sinks.bronze import REJECTED_FILE_SCHEMA, BronzeLayer
from reelhouse.sinks.warehouse import OPERATIONS, QUARANTINE, Warehouse
from reelhouse.sources.documents import MOVIES, Endpoint
from reelhouse.sources.schemas import BIGINT, record
from reelhouse.streaming.feeds import process_available, replay


class CurrentDocumentUpsert:
    """Upserts each movie's most recently fetched document into bronze, regardless of arrival order.

    The target is the table that batch loads write and silver views read. Each micro-batch reads
    only the IDs and dates of its own movies and writes only their documents. A narrow side table
    tracks the file count per movie; it is written last and labelled with the batch ID.
    """

    def __init__(self, warehouse: Warehouse, endpoint: Endpoint) -> None:
        name = f"streamed_{endpoint.name}"
        self._bronze = BronzeLayer(warehouse)
        self._endpoint = endpoint
        self._counts = warehouse.table(OPERATIONS, name)
        self._checkpoint = warehouse.folder(OPERATIONS, f"checkpoints/{name}")
        quarantine_schema = record(REJECTED_FILE_SCHEMA, batch=BIGINT)
        self.quarantine = warehouse.partitioned(
            QUARANTINE, name, quarantine_schema, "batch"
        )

    def run(self, files_df: DataFrame) -> None:
        process_available(files_df, self.add_batch, self._checkpoint)

    @scratch_scope()
    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self._counts.label("batch")
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        warehouse = self._bronze.warehouse
        endpoint = self._endpoint
        checked_df = materialize(endpoint.check(batch_df))
        rejected_df = endpoint.rejected(checked_df).withColumn("batch", F.lit(batch_id))
        valid_df = endpoint.accepted(checked_df)
        latest_df = valid_df.groupBy("id").agg(
            F.max_by(F.struct("*"), "load_date").alias("document")
        )
        run_concurrently(
            warehouse.spark,
            lambda: self.quarantine.replace_partitions(rejected_df),
            lambda: self._bronze.merge_documents(
                endpoint, latest_df.select("document.*")
            ),
        )
        warehouse.show(
            self.quarantine, "Streamed files that are no document of their film."
        )
        register_loaded_tables(warehouse, endpoint.bronze_table)

        versions_df = valid_df.selectExpr("id", "1L AS versions_seen")
        if last_batch_id is not None:
            versions_df = versions_df.unionByName(
                self._counts.lookup(valid_df.select("id"))
            )
        counts_df = versions_df.groupBy("id").agg(
            F.sum("versions_seen").alias("versions_seen")
        )
        self._counts.upsert(counts_df, ["id"], batch=batch_id)

    def read(self) -> DataFrame:
        """Return the bronze row and valid file count for each streamed movie."""
        return self._bronze.read(self._endpoint.bronze_table).join(
            self._counts.read(), "id"
        )


def stream_movie_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay movie files into a current-state table. Stale files never overwrite newer data."""
    job = CurrentDocumentUpsert(Warehouse.temporary(spark), MOVIES)
    replay(open_tables(spark, data_dir).read("movie_files"), "landed_at", job.run)
    return job.read().select(
        F.col("id").alias("movie_id"),
        "load_date",
        "title",
        "release_date",
        "budget",
        "revenue",
        "runtime",
        "vote_count",
        "popularity",
        "versions_seen",
    )
