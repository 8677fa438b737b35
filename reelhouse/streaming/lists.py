"""Streaming jobs for the hot lists: bronze ingestion, deduplication and running aggregates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.analytics.films import get_film_genres
from reelhouse.analytics.hot_lists import filter_entries_with_movie_id, latest_entry
from reelhouse.files import Folder, Journal
from reelhouse.functions.numbers import partial_mean
from reelhouse.inputs import open_tables
from reelhouse.plans.catalog import register_loaded_tables
from reelhouse.scratch import materialize, new_scratch_dir, scratch_scope
from reelhouse.session import session_with_defaults
from reelhouse.sinks.bronze import LIST_TABLES, BronzeLayer
from reelhouse.sinks.warehouse import GOLD, OPERATIONS, SILVER, Warehouse
from reelhouse.sources.landing import JSON_OPTIONS
from reelhouse.sources.schemas import (
    DATE,
    HOT_FIELDS,
    HOT_LIST_SCHEMA,
    HOT_LISTS,
    LIST_ENTRY_SCHEMA,
    STRING,
    record,
)
from reelhouse.sources.tables import collect_distinct_dates
from reelhouse.streaming.feeds import (
    create_file_stream_reader,
    split_by_arrival_time,
    process_available,
    replay,
)

LANDED_ENTRY_SCHEMA = record(HOT_LIST_SCHEMA, list_name=STRING, loaded_on=DATE)
SNAPSHOT_ENTRY_SCHEMA = record(LIST_ENTRY_SCHEMA, snapshot_date=DATE)
WINDOW_DAYS = 7

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class HotListAppender:
    """Appends streamed entries exactly once to the tables that the daily load writes.

    Each micro-batch is staged, recorded in a journal, then moved into its date partitions. A retry
    after the journal write moves only the files that are still staged.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._bronze = BronzeLayer(warehouse)
        self._checkpoint = warehouse.folder(OPERATIONS, f"checkpoints/{name}")
        self._journal = Journal(self._checkpoint / "appends")

    def run(self, entries_df: DataFrame) -> None:
        process_available(entries_df, self.add_batch, self._checkpoint)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._journal.last_number() <= batch_id:
            staging_subdir = f"staged/{uuid.uuid4().hex}"
            partition_cols = ("list_name", "snapshot_date")
            # Without rebalancing, every task would write a small file per date in its late rows.
            rebalanced_df = batch_df.select("list_name", *HOT_LIST_SCHEMA.names).hint(
                "rebalance", *partition_cols
            )
            rebalanced_df.write.partitionBy(*partition_cols).parquet(
                (self._checkpoint / staging_subdir).path
            )
            self._journal.write(batch_id + 1, {"folder": staging_subdir})
        staging_dir = self._checkpoint / self._journal.read(batch_id + 1)["folder"]
        for list_name in HOT_LISTS:
            self._bronze.hot(list_name).take_over(
                staging_dir / f"list_name={list_name}"
            )
        register_loaded_tables(self._bronze.warehouse, *LIST_TABLES)


class HotListIngest:
    """Appends each JSON Lines file that lands in ``inbox`` to bronze."""

    def __init__(self, inbox: Folder, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._inbox = inbox

    def land(self, entries_df: DataFrame) -> None:
        """Append entries to the inbox as JSON Lines, partitioned by list and arrival date."""
        dated_df = entries_df.withColumn("loaded_on", F.col("loaded_at").cast("date"))
        writer = dated_df.hint("rebalance", "list_name", "loaded_on").write.options(
            **JSON_OPTIONS
        )
        writer.partitionBy("list_name", "loaded_on").mode("append").json(
            self._inbox.path
        )

    def run(self) -> None:
        # Cap listing parallelism; otherwise Spark launches one task per date partition to list it.
        spark = self._warehouse.spark
        parallelism = str(spark.sparkContext.defaultParallelism)
        reader = create_file_stream_reader(
            session_with_defaults(spark, {_LISTING_PARALLELISM_KEY: parallelism}),
            LANDED_ENTRY_SCHEMA,
        )
        entries_df = reader.options(**JSON_OPTIONS).json(
            self._inbox.path, mode="FAILFAST"
        )
        HotListAppender(self._warehouse, "hot_list_inbox").run(entries_df)

    def read(self) -> DataFrame:
        return BronzeLayer(self._warehouse).hot_lists()


class ListEntryDeduplicator:
    """Deduplicates one list's entries and appends the new ones to silver.

    Duplicates can arrive arbitrarily late, so a watermark could never evict deduplication state.
    Instead, each micro-batch is compared with the target table, reading only the date partitions
    it has rows for. This also makes batch retries idempotent.
    """

    def __init__(self, warehouse: Warehouse, list_name: str) -> None:
        name = f"{list_name}_entries"
        self._warehouse = warehouse
        self._table = warehouse.partitioned(
            SILVER, name, SNAPSHOT_ENTRY_SCHEMA, "snapshot_date"
        )
        self._checkpoint = warehouse.folder(OPERATIONS, f"checkpoints/{name}")

    def run(self, entries_df: DataFrame) -> None:
        process_available(
            entries_df.select(*SNAPSHOT_ENTRY_SCHEMA.names),
            self.add_batch,
            self._checkpoint,
        )
        self._warehouse.show(self._table, "The distinct entries of a hot list.")

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._table.read_partitions(
            collect_distinct_dates(batch_df, "snapshot_date")
        )
        incoming_df = batch_df.select(
            *SNAPSHOT_ENTRY_SCHEMA.names, F.lit(True).alias("is_new")
        )
        combined_df = incoming_df.unionByName(
            existing_df.withColumn("is_new", F.lit(False))
        )
        deduped_df = combined_df.groupBy(*SNAPSHOT_ENTRY_SCHEMA.names).agg(
            F.bool_and("is_new").alias("is_new")
        )
        self._table.append(deduped_df.filter("is_new"))

    def read(self) -> DataFrame:
        return self._table.read()


class HotFieldsUpsert:
    """Maintains one row per movie with its latest hot fields and cumulative list metrics.

    Each micro-batch is merged with the existing rows for its movies, and only those are upserted.
    The table is labelled with the batch ID so that retries are not double-counted.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._table = warehouse.table(SILVER, "hot_fields")
        self._checkpoint = warehouse.folder(OPERATIONS, "checkpoints/hot_fields")

    def run(self, entries_df: DataFrame) -> None:
        process_available(entries_df, self.add_batch, self._checkpoint)
        if self._table.exists():
            self._warehouse.show(self._table, "Each listed film's newest hot fields.")

    @scratch_scope()
    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self._table.label("batch")
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        initial_metrics = {
            "first_seen": F.col("snapshot_date"),
            "peak_popularity": F.col("popularity"),
            "entry_count": F.lit(1),
        }
        movies_df = materialize(
            _merge_film_records(
                filter_entries_with_movie_id(batch_df).withColumns(initial_metrics)
            )
        )
        if last_batch_id is not None:
            movies_df = _merge_film_records(
                movies_df.unionByName(self._table.lookup(movies_df.select("movie_id")))
            )
        self._table.upsert(movies_df, ["movie_id"], batch=batch_id)

    def read(self) -> DataFrame:
        date_cols = ("first_seen", F.col("snapshot_date").alias("last_seen"))
        movies_df = self._table.read()
        return movies_df.select(
            "movie_id", *HOT_FIELDS, *date_cols, "peak_popularity", "entry_count"
        )


def _merge_film_records(records_df: DataFrame) -> DataFrame:
    """Aggregate to one row per movie, with its latest entry and metrics over all its records."""
    movies_df = records_df.groupBy("movie_id").agg(
        latest_entry().alias("newest"),
        F.min("first_seen").alias("first_seen"),
        F.max("peak_popularity").alias("peak_popularity"),
        F.sum("entry_count").alias("entry_count"),
    )
    return movies_df.select("movie_id", "newest.*", *movies_df.columns[2:])


class GenreWeekWindows:
    """Aggregates entry counts and popularity per genre over seven-day windows that slide daily.

    Each micro-batch is pre-aggregated by movie and date before the genre join, then by genre and
    date before being exploded into windows. The sums are added to the gold table, which is labelled
    with the batch ID so that retries are not double-counted. Windows always accept late data.
    """

    def __init__(self, warehouse: Warehouse, movie_genres_df: DataFrame) -> None:
        self._warehouse = warehouse
        self._genres = movie_genres_df
        self._table = warehouse.table(GOLD, "genre_week_windows")
        self._checkpoint = warehouse.folder(
            OPERATIONS, "checkpoints/genre_week_windows"
        )

    def run(self, entries_df: DataFrame) -> None:
        popularity_df = entries_df.select("id", "snapshot_date", "popularity")
        process_available(popularity_df, self.add_batch, self._checkpoint)
        if self._table.exists():
            self._warehouse.show(
                self._table, "Trending entries by genre over sliding weeks."
            )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self._table.label("batch")
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        movie_daily_df = (
            filter_entries_with_movie_id(batch_df)
            .groupBy("movie_id", "snapshot_date")
            .agg(
                F.count("*").alias("entry_count"),
                *partial_mean("popularity"),
                F.max("popularity").alias("peak_popularity"),
            )
        )
        genre_daily_df = _aggregate_genre_metrics(
            movie_daily_df.join(self._genres, "movie_id"), "snapshot_date"
        )
        window_starts = F.sequence(
            F.date_sub("snapshot_date", WINDOW_DAYS - 1), "snapshot_date"
        )
        windows_df = genre_daily_df.withColumn(
            "window_start", F.explode(window_starts)
        ).drop("snapshot_date")
        if last_batch_id is not None:
            windows_df = windows_df.unionByName(self._table.read())
        self._table.replace(
            _aggregate_genre_metrics(windows_df, "window_start"), batch=batch_id
        )

    def read(self) -> DataFrame:
        avg_popularity = F.try_divide("popularity_sum", "popularity_count").alias(
            "avg_popularity"
        )
        windows_df = self._table.read()
        return windows_df.select(
            "window_start",
            "genre_name",
            "entry_count",
            avg_popularity,
            "peak_popularity",
        )


def _aggregate_genre_metrics(metrics_df: DataFrame, date_col: str) -> DataFrame:
    additive_cols = ("entry_count", "popularity_sum", "popularity_count")
    sum_exprs = (F.sum(name).alias(name) for name in additive_cols)
    peak_expr = F.max("peak_popularity").alias("peak_popularity")
    return metrics_df.groupBy(date_col, "genre_name").agg(*sum_exprs, peak_expr)


def stream_hot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the hot lists in two batches, ingesting after each, and return the bronze rows."""
    inbox = Folder(spark, new_scratch_dir(spark, "inbox"))
    job = HotListIngest(inbox, Warehouse.temporary(spark))
    for batch_df in split_by_arrival_time(
        open_tables(spark, data_dir).hot_lists(), "loaded_at", 2
    ):
        job.land(batch_df)
        job.run()
    return job.read()


def stream_trending_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trending feed into silver, dropping duplicates from reruns and redeliveries."""
    job = ListEntryDeduplicator(Warehouse.temporary(spark), "trending")
    replay(open_tables(spark, data_dir).read("raw_trending"), "loaded_at", job.run)
    return job.read()


def stream_hot_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the three hot lists into a table of each movie's current hot fields."""
    job = HotFieldsUpsert(Warehouse.temporary(spark))
    entries_df = (
        open_tables(spark, data_dir)
        .hot_lists()
        .drop("list_name", "title", "release_date")
    )
    replay(entries_df, "loaded_at", job.run)
    return job.read()


def stream_genre_week_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trending feed into per-genre metrics over seven-day sliding windows."""
    tables = open_tables(spark, data_dir)
    movie_genres_df = materialize(
        get_film_genres(tables.read("raw_movies"), tables.read("raw_genres"))
    )
    job = GenreWeekWindows(Warehouse.temporary(spark), movie_genres_df)
    entries_df = tables.read("raw_trending").select(
        "id", "snapshot_date", "popularity", "loaded_at"
    )
    replay(entries_df, "loaded_at", job.run)
    return job.read()
