"""File-based streaming sources and helpers for replaying stored tables through them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from reelhouse.files import Folder
from reelhouse.scratch import new_scratch_dir
from reelhouse.session import map_concurrently
from reelhouse.sources.tables import SourceTables, Tables, union_all

# Session config key that caps the input size of a micro-batch, so a backlog is processed in chunks.
BYTES_PER_BATCH = "spark.reelhouse.bytesPerBatch"
DEFAULT_BYTES_PER_BATCH = 64 * 2**30


def create_file_stream_reader(
    spark: SparkSession, schema: StructType
) -> DataStreamReader:
    max_bytes = spark.conf.get(BYTES_PER_BATCH, str(DEFAULT_BYTES_PER_BATCH))
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)


class ParquetFeed:
    """A folder of Parquet files that is read as a stream."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def deliver(self, df: DataFrame) -> None:
        df.select(*self.schema.names).write.mode("append").parquet(self.folder.path)

    def stream(self) -> DataFrame:
        return create_file_stream_reader(self.spark, self.schema).parquet(
            self.folder.path
        )


class GrowingTables(SourceTables):
    """Reads each table's ``<table>.parquet`` subfolder as a stream."""

    def feed(self, name: str) -> ParquetFeed:
        location = self.locate(name)
        return ParquetFeed(self.spark, location.path, location.schema)

    def read(self, name: str) -> DataFrame:
        return self.feed(name).stream()


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split a DataFrame into roughly equal batches with consecutive, disjoint arrival time ranges.

    Always returns ``num_batches`` batches; some are empty if the rows cannot be split any further.
    """
    split_points = _compute_split_points(df.select(arrival_col), num_batches)
    return [
        df.filter(predicate)
        for predicate in _build_range_filters(arrival_col, split_points)
    ]


def replay(
    df: DataFrame,
    arrival_col: str,
    job: Callable[[DataFrame], None],
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job from a stored table in arrival order.

    The job runs to completion after each batch is written, so every run after the first resumes
    from the job's checkpoint, just like a scheduled run.
    """
    spark = df.sparkSession
    feed = ParquetFeed(spark, new_scratch_dir(spark, "feed"), df.schema)
    for batch_df in split_by_arrival_time(df, arrival_col, num_batches):
        feed.deliver(batch_df)
        job(feed.stream())


def replay_tables(
    tables: Tables,
    arrival_cols: Mapping[str, str],
    job: Callable[[GrowingTables], None],
    num_batches: int = 3,
) -> None:
    """Like :func:`replay`, with one feed per table, split on its column in ``arrival_cols``."""
    arrivals_df = union_all(
        tables.read(name).select(arrival_cols[name]).toDF("at") for name in arrival_cols
    )
    spark = arrivals_df.sparkSession
    split_points = _compute_split_points(arrivals_df, num_batches)
    feeds = GrowingTables(spark, new_scratch_dir(spark, "feeds"))

    def append_to_feed(table_filter: tuple[str, Column]) -> None:
        name, predicate = table_filter
        feeds.feed(name).deliver(tables.read(name).filter(predicate))

    for predicates in zip(
        *(
            _build_range_filters(column, split_points)
            for column in arrival_cols.values()
        )
    ):
        map_concurrently(spark, append_to_feed, zip(arrival_cols, predicates))
        job(feeds)


def process_available(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: Folder,
) -> None:
    """Pass all available data to ``process_batch`` in micro-batches, then stop.

    After a failure, the last micro-batch is retried with the same rows and batch ID.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint.path
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def _compute_split_points(arrivals_df: DataFrame, num_batches: int) -> list[str]:
    fractions = [i / num_batches for i in range(1, num_batches)]
    quantiles = F.percentile_approx(arrivals_df[0], fractions, 100).cast(
        "array<string>"
    )
    return arrivals_df.agg(quantiles).first()[0] or ["9999-12-31"] * len(fractions)


def _build_range_filters(arrival_col: str, split_points: list[str]) -> list[Column]:
    arrived_by = [
        F.col(arrival_col) <= F.lit(ts).cast("timestamp_ntz") for ts in split_points
    ]
    return [
        ~prev & curr
        for prev, curr in pairwise([F.lit(False), *arrived_by, F.lit(True)])
    ]
