"""Tests for streaming job guarantees: restart recovery, idempotent replays and bounded state."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from reelhouse.files import Folder
from reelhouse.session import create_literal_df
from reelhouse.sinks.bronze import BronzeLayer
from reelhouse.sinks.versioned import VersionedTable
from reelhouse.sinks.warehouse import OPERATIONS, SILVER, Warehouse
from reelhouse.sources.documents import MOVIES
from reelhouse.sources.schemas import (
    BIGINT,
    CHANGE_NOTICE_SCHEMA,
    HOT_LIST_SCHEMA,
    LANDED_FILE_SCHEMA,
    STRING,
    record,
)
from reelhouse.sources.tables import SourceTables
from reelhouse.streaming.feeds import (
    BYTES_PER_BATCH,
    ParquetFeed,
    GrowingTables,
    split_by_arrival_time,
)
from reelhouse.streaming.films import CurrentDocumentUpsert
from reelhouse.streaming.lists import (
    HotFieldsUpsert,
    ListEntryDeduplicator,
    GenreWeekWindows,
    HotListAppender,
    HotListIngest,
)
from reelhouse.streaming.sessions import ChangeBurstSessionizer, FetchPairing
from tests.support import assert_rows, table

DAY = date(2026, 7, 1)
ENTRY = {
    "id": 1,
    "popularity": 2.0,
    "snapshot_date": DAY,
    "loaded_at": datetime(2026, 7, 1, 6),
}


def at(**offset) -> datetime:
    return datetime(2026, 7, 1) + timedelta(**offset)


def fail_once_after_writing(job):
    """Make the job's next micro-batch fail after writing its output but before Spark commits it."""
    original_add_batch = job.add_batch

    def write_then_fail(batch_df, batch_id):
        original_add_batch(batch_df, batch_id)
        job.add_batch = original_add_batch
        raise OSError("lost")

    job.add_batch = write_then_fail


def run_with_a_replayed_batch(job, feed, first_batch_df, second_batch_df):
    feed.deliver(first_batch_df)
    job.run(feed.stream())
    feed.deliver(second_batch_df)
    fail_once_after_writing(job)
    with pytest.raises(StreamingQueryException):
        job.run(feed.stream())
    job.run(feed.stream())


def test_split_by_arrival_time_orders_batches_and_preserves_row_count(spark, odd_dir):
    notices_df = SourceTables(spark, odd_dir).read("movie_changes")
    batch_stats = [
        batch_df.agg(F.min("received_at"), F.max("received_at"), F.count("*")).first()
        for batch_df in split_by_arrival_time(notices_df, "received_at", 4)
    ]
    assert all(
        earlier[1] < later[0] for earlier, later in zip(batch_stats, batch_stats[1:])
    )
    assert sum(stats[2] for stats in batch_stats) == notices_df.count()


def test_ingest_is_noop_without_new_files(spark, warehouse, tmp_path):
    ingest = HotListIngest(Folder(spark, str(tmp_path / "inbox")), warehouse)
    entries_df = table(spark, "raw_trending", ENTRY, ENTRY).withColumn(
        "list_name", F.lit("popular")
    )
    ingest.land(entries_df)
    ingest.run()
    ingest.run()
    assert ingest.read().count() == 2
    ingest.land(entries_df)
    ingest.run()
    assert ingest.read().count() == 4


def test_append_is_exactly_once_after_failure_between_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    job = HotListAppender(warehouse, "test")
    original_move_to = Folder.move_to
    daily_entries = ({**ENTRY, "snapshot_date": DAY + timedelta(n)} for n in range(2))
    entries_df = table(spark, "raw_popular", *daily_entries).withColumn(
        "list_name", F.lit("popular")
    )
    feed = ParquetFeed(spark, str(tmp_path), entries_df.schema)
    run_with_a_replayed_batch(job, feed, entries_df, entries_df)

    def move_then_fail(*args):
        original_move_to(*args)
        raise OSError("lost")

    feed.deliver(entries_df)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "move_to", move_then_fail)
        job.run(feed.stream())
    job.run(feed.stream())
    daily_counts_df = (
        BronzeLayer(warehouse).read("raw_popular").groupBy("snapshot_date").count()
    )
    assert_rows(daily_counts_df, [(DAY, 3), (DAY + timedelta(1), 3)])


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BYTES_PER_BATCH, "1")
    feed = ParquetFeed(session, str(tmp_path), HOT_LIST_SCHEMA)
    warehouse = Warehouse.temporary(session)
    for _ in range(3):
        feed.deliver(table(session, "raw_trending", ENTRY))
    HotFieldsUpsert(warehouse).run(feed.stream())
    hot_fields_table = warehouse.table(SILVER, "hot_fields")
    assert (
        hot_fields_table.label("batch"),
        hot_fields_table.read().first().entry_count,
    ) == (2, 3)


def test_replayed_batch_does_not_duplicate_list_entries(spark, warehouse, tmp_path):
    job = ListEntryDeduplicator(warehouse, "trending")
    late_duplicate = {**ENTRY, "loaded_at": at(days=900)}
    second_batch_df = table(
        spark, "raw_trending", late_duplicate, {**late_duplicate, "id": None}
    )
    feed = ParquetFeed(spark, str(tmp_path), HOT_LIST_SCHEMA)
    run_with_a_replayed_batch(
        job, feed, table(spark, "raw_trending", ENTRY), second_batch_df
    )
    assert_rows(job.read().select("id"), [(1,), (None,)])


def test_replayed_late_rows_count_once_and_do_not_overwrite_newer_values(
    spark, warehouse, tmp_path
):
    job = HotFieldsUpsert(warehouse)
    late_entry = {
        **ENTRY,
        "popularity": 9.0,
        "snapshot_date": date(2026, 6, 1),
        "loaded_at": at(days=3),
    }
    batches = (table(spark, "raw_trending", row) for row in (ENTRY, late_entry))
    run_with_a_replayed_batch(
        job, ParquetFeed(spark, str(tmp_path), HOT_LIST_SCHEMA), *batches
    )
    assert_rows(job.read(), [(1, 2.0, None, None, date(2026, 6, 1), DAY, 9.0, 2)])


def test_replayed_batch_is_not_double_counted_in_windows(spark, warehouse, tmp_path):
    genres_df = create_literal_df(
        spark, [(1, "Drama")], record(movie_id=BIGINT, genre_name=STRING)
    )
    job = GenreWeekWindows(warehouse, genres_df)
    batches = (
        table(spark, "raw_trending", {**ENTRY, "popularity": p}) for p in (2.0, 4.0)
    )
    run_with_a_replayed_batch(
        job, ParquetFeed(spark, str(tmp_path), HOT_LIST_SCHEMA), *batches
    )
    assert_rows(
        job.read(), [(DAY - timedelta(n), "Drama", 2, 3.0, 4.0) for n in range(7)]
    )


def test_late_stale_document_counts_once_and_malformed_files_are_quarantined(
    spark, warehouse, tmp_path
):
    def make_landed_file(month: int, body: str) -> dict:
        return {
            "file_id": 1,
            "load_date": date(2026, month, 1),
            "landed_at": at(),
            "body": body,
        }

    job = CurrentDocumentUpsert(warehouse, MOVIES)
    first_batch_df = table(
        spark, "movie_files", make_landed_file(6, json.dumps({"id": 1}))
    )
    # The July file is corrupted on purpose.
    late_files = [
        make_landed_file(5, json.dumps({"id": 1, "title": "May"})),
        make_landed_file(7, '{"id": 1'),
    ]
    feed = ParquetFeed(spark, str(tmp_path), LANDED_FILE_SCHEMA)
    run_with_a_replayed_batch(
        job, feed, first_batch_df, table(spark, "movie_files", *late_files)
    )
    films_df = job.read().select("load_date", "title", "versions_seen")
    assert_rows(films_df, [(date(2026, 6, 1), None, 2)])
    assert_rows(
        job.quarantine.read().select("reason", "body"), [("malformed", '{"id": 1')]
    )


def test_late_notice_merges_sessions_that_close_after_watermark(
    spark, warehouse, tmp_path
):
    job = ChangeBurstSessionizer(warehouse)
    feed = ParquetFeed(spark, str(tmp_path), CHANGE_NOTICE_SCHEMA)

    def process_notices(*notices):
        feed.deliver(create_literal_df(spark, notices, CHANGE_NOTICE_SCHEMA))
        job.run(feed.stream())

    clock_skewed_notice = (2, at(days=400), at(hours=1))
    process_notices((1, at(), at()), (1, at(hours=1), at(hours=1)), clock_skewed_notice)
    process_notices((1, at(minutes=30), at(days=7, minutes=30)))
    assert job.bursts.finished().isEmpty()
    process_notices((3, at(days=8), at(days=8)))
    assert_rows(
        job.bursts.finished(), [(1, at(), at(hours=1), 3, at(days=7, minutes=30))]
    )
    assert_rows(job.bursts.finished_and_open().select("movie_id"), [(1,), (2,), (3,)])


def test_late_credits_update_details_only_outcomes(
    spark, warehouse, tmp_path, monkeypatch
):
    job = FetchPairing(warehouse)
    feeds = GrowingTables(spark, str(tmp_path))

    def land_files(table_name, *arrivals):
        files = [
            {"file_id": n, "load_date": DAY, "landed_at": at(hours=h)}
            for n, h in arrivals
        ]
        feeds.feed(table_name).deliver(table(spark, table_name, *files))

    def read_outcomes():
        table_name = f"{warehouse.namespace(OPERATIONS)}.fetch_pairing"
        return spark.table(table_name).select("movie_id", "outcome")

    land_files("movie_files", (1, 0), (2, 0), (3, 0), (4, 24))
    land_files("credit_files")
    job.run(feeds)
    assert_rows(read_outcomes(), [(film, "details_only") for film in (1, 2, 3)])
    assert_rows(job.films.still_open().select("movie_id"), [(4,)])

    land_files("credit_files", (1, 1), (2, 1.01), (5, 0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        # Fail after writing the closed sessions but before writing the open ones.
        patch.setattr(VersionedTable, "replace", None)
        job.run(feeds)
    job.run(feeds)
    job.films.close()
    unmatched_rows = [
        (2, "credits_only"),
        (5, "credits_only"),
        *((n, "details_only") for n in (2, 3, 4)),
    ]
    assert_rows(read_outcomes(), [(1, "paired"), *unmatched_rows])
    assert job.films.still_open().isEmpty()

    warehouse.compact()
    land_files("credit_files", (4, 23.5))
    job.run(feeds)
    assert len(warehouse.table(OPERATIONS, "fetch_pairing").version().upserts) == 1
    assert_rows(job.read().filter("movie_id = 4").select("outcome"), [("paired",)])
