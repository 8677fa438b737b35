"""Tests for scheduled load jobs: reruns, out-of-order runs and failure recovery.

All documents are synthetic, and some are deliberately malformed.
"""

from __future__ import annotations

import gzip
import json
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from reelhouse.jobs import (
    compaction,
    daily,
    historical,
    monthly,
    refetch,
    repair,
    upserts,
)
from reelhouse.sinks.bronze import BronzeLayer
from reelhouse.sinks.versioned import VersionedTable
from reelhouse.sinks.warehouse import Warehouse
from reelhouse.sources import exports
from reelhouse.sources.documents import CREDITS, MOVIES
from reelhouse.sources.landing import LandingZone, NothingLandedError
from reelhouse.sources.tables import SourceTables
from tests.support import assert_rows, collect_sorted_rows, table, write_tables

JUNE, JULY = date(2026, 6, 1), date(2026, 7, 1)


def local(folder) -> Path:
    return Path(urlparse(folder.path).path)


def write_landing_file(landing, name: str, *lines: dict | str) -> None:
    """Write a file to the landing zone without Spark, simulating an external fetcher."""
    path = local(landing.root) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    text = "\n".join(
        line if isinstance(line, str) else json.dumps(line) for line in lines
    )
    path.write_bytes(
        gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    )


def page(
    response_id: int,
    snapshot_date: date,
    *movie_ids: int | None,
    list_name="trending",
    number=1,
) -> dict:
    payload = {
        "page": number,
        "total_pages": 2,
        "results": [{"id": movie_id} for movie_id in movie_ids],
    }
    return {
        "response_id": response_id,
        "list_name": list_name,
        "snapshot_date": snapshot_date,
        "fetched_at": datetime(2026, 7, 1, 6),
        "body": json.dumps(payload),
    }


def make_landed_file_row(file_id: int, load_date: date, **document) -> dict:
    body = json.dumps({"id": file_id, **document})
    return {
        "file_id": file_id,
        "load_date": load_date,
        "landed_at": datetime.min,
        "body": body,
    }


def test_setup_reads_plain_and_gzip_exports_and_quarantines_invalid_lines(
    landing, warehouse
):
    write_landing_file(
        landing,
        "movie_ids/movie_ids_2026_07_03.json",
        {"id": 1},
        "",
        '{"id": 2',
        {"id": 1},
    )
    write_landing_file(
        landing,
        "movie_ids/movie_ids_2026_07_04.json.gz",
        {"id": 3, "popularity": 4},
        {},
        "  ",
    )
    write_landing_file(landing, "genres/genres.json", {"id": 18, "name": "Ação"})
    for _ in range(2):
        historical.load_history(landing, warehouse)
    bronze, older_file, newer_file = BronzeLayer(warehouse), *(
        f"movie_ids_2026_07_0{d}.json" for d in (3, 4)
    )
    ids_df = bronze.read("raw_movie_ids").select("file_name", "id", "popularity")
    assert_rows(
        ids_df, [(older_file, 1, None), (older_file, 1, None), (newer_file, 3, 4.0)]
    )
    assert_rows(bronze.read("raw_genres"), [(18, "Ação")])
    expected_rejects = [
        (older_file, "malformed", '{"id": 2'),
        (newer_file, "no_id", "{}"),
    ]
    assert_rows(bronze.rejected_lines().read(), expected_rejects)


def test_reads_latest_genre_list_even_if_empty(spark, landing):
    write_landing_file(landing, "genres/genres.json", {"id": 1, "name": "Drama"})
    landing.land_genres(table(spark, "raw_genres", {"id": 2}))
    assert_rows(landing.read_genres(), [(2, None)])
    landing.land_genres(table(spark, "raw_genres"))
    assert_rows(landing.read_genres(), [])


def test_worklist_reads_only_latest_export(landing):
    write_landing_file(
        landing, "movie_ids/2026-07-03.json.gz", {"id": 1, "popularity": 99}
    )
    lines = [{"id": 2, "popularity": 10}, {"id": 3, "popularity": 9.9}, {"id": 4}]
    write_landing_file(
        landing, "movie_ids/2026-07-04.json.gz", *lines, {"id": 2, "popularity": 50}
    )
    latest_df = landing.read_exports(latest_only=True)
    assert [Path(file).name for file in latest_df.inputFiles()] == [
        "2026-07-04.json.gz"
    ]
    assert_rows(exports.worklist(latest_df), [(2, 10.0, None, 2, "2026-07-04.json")])
    assert exports.worklist(latest_df, popularity_floor=0).count() == 3


def test_single_gzip_export_is_parsed_in_parallel_and_preserves_line_order(
    strained_spark, tmp_path
):
    landing = LandingZone(strained_spark, str(tmp_path))
    movies = ({"id": n % 2, "popularity": 500 - n} for n in range(400))
    write_landing_file(landing, "movie_ids/ids.json.gz", *movies)
    lines_df = landing.read_exports()
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 1
    worklist_df = exports.worklist(lines_df).select(
        "movie_id", "popularity", "line_count"
    )
    assert_rows(worklist_df, [(0, 500.0, 200), (1, 499.0, 200)])


def test_monthly_refresh_overwrites_bronze_from_per_movie_files(landing, warehouse):
    write_landing_file(
        landing,
        "movie_ids/ids.json",
        *({"id": movie_id, "popularity": 20} for movie_id in (1, 2, 3)),
    )
    write_landing_file(
        landing, "movies/2026-06-01/3.json", {"id": 3, "title": "Only in June"}
    )
    write_landing_file(
        landing,
        "movies/2026-07-01/1.json",
        json.dumps({"id": 1, "title": "Indented"}, indent=2),
    )
    write_landing_file(landing, "movies/2026-07-01/2.json", "<html>")
    write_landing_file(
        landing, "movies/2026-07-01/9.json", {"id": 9, "title": "Not on the worklist"}
    )
    write_landing_file(
        landing, "credits/2026-07-01/2.json", {"id": 2, "cast": [{"id": 5}]}
    )
    for run_date in (JUNE, JULY, JULY):
        monthly.refresh_cold_tables(landing, warehouse, run_date)
    bronze = BronzeLayer(warehouse)
    assert_rows(bronze.read("raw_movies").select("id", "title"), [(1, "Indented")])
    assert_rows(bronze.read("raw_credits").select("id", "cast_members.id"), [(2, [5])])
    assert_rows(
        bronze.rejected_files().read(),
        [("movies", JULY, 2, "malformed", None, "<html>")],
    )


def test_monthly_refresh_without_documents_leaves_bronze_unchanged(landing, warehouse):
    write_landing_file(landing, "movie_ids/ids.json", {"id": 1, "popularity": 20})
    write_landing_file(landing, "movies/2026-06-01/1.json", {"id": 1})
    monthly.refresh_cold_tables(landing, warehouse, JUNE)
    with pytest.raises(NothingLandedError, match="2026-07-01"):
        monthly.refresh_cold_tables(landing, warehouse, JULY)
    assert BronzeLayer(warehouse).read("raw_movies").count() == 1


def test_failed_monthly_refresh_publishes_neither_table(
    landing, warehouse, monkeypatch
):
    write_landing_file(landing, "movie_ids/ids.json", {"id": 1, "popularity": 20})
    write_landing_file(landing, "movies/2026-06-01/1.json", {"id": 1, "title": "June"})
    write_landing_file(landing, "movies/2026-07-01/1.json", {"id": 1, "title": "July"})
    monthly.refresh_cold_tables(landing, warehouse, JUNE)
    original_stage = VersionedTable.stage

    def fail_on_credits(self, df):
        if "cast_members" in df.columns:
            raise OSError("disk full")
        return original_stage(self, df)

    monkeypatch.setattr(VersionedTable, "stage", fail_on_credits)
    with pytest.raises(OSError, match="disk full"):
        monthly.refresh_cold_tables(landing, warehouse, JULY)
    assert_rows(BronzeLayer(warehouse).read("raw_movies").select("title"), [("June",)])


def test_daily_load_is_idempotent_and_quarantines_invalid_pages(
    spark, landing, warehouse
):
    responses = [page(1, JULY, 5, 5), page(1, JULY, 5, 5), page(2, JULY, 6, number=3)]
    pages_df = table(spark, "list_pages", *responses, page(3, JUNE, 7))
    for _ in range(2):
        daily.run_daily_load(pages_df, landing, warehouse, JULY)
    bronze = BronzeLayer(warehouse)
    assert_rows(
        bronze.read("raw_trending").select("id", "snapshot_date"),
        [(5, JULY), (5, JULY)],
    )
    rejected_df = bronze.rejected_pages().read().select("response_id", "reason")
    assert_rows(rejected_df, [(2, "page_out_of_range")])


def test_small_daily_load_writes_one_file_regardless_of_shuffle_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    landing = LandingZone(session, str(tmp_path))
    warehouse = Warehouse.temporary(session)
    pages_df = table(session, "list_pages", *(page(n, JULY, n) for n in range(40)))
    daily.run_daily_load(pages_df, landing, warehouse, JULY)
    stored_df = BronzeLayer(warehouse).read("raw_trending")
    assert (stored_df.count(), len(stored_df.inputFiles())) == (40, 1)


def test_loads_list_file_by_date_and_rejects_missing_ids_when_required(
    landing, warehouse
):
    write_landing_file(
        landing,
        "popular/2026-07-01.json",
        {"id": 1, "adult": False},
        "",
        {"title": "?"},
        "{",
    )
    write_landing_file(landing, "popular/2026-06-01.json", {"id": 2})
    assert daily.load_hot_lists(landing, warehouse, [JULY], require_id=True) == [
        "popular"
    ]
    bronze = BronzeLayer(warehouse)
    assert_rows(
        bronze.read("raw_popular").selectExpr("id", "loaded_at IS NULL"), [(1, False)]
    )
    assert_rows(
        bronze.rejected_entries().read().select("reason"), [("malformed",), ("no_id",)]
    )


def test_write_hot_lists_quarantines_missing_ids_when_required(spark, warehouse):
    entries = (
        {"id": movie_id, "title": "Dawn", "snapshot_date": JULY}
        for movie_id in (1, None)
    )
    popular_df = table(spark, "raw_popular", *entries).selectExpr(
        "*", "'popular' AS list_name"
    )
    daily.write_hot_lists(warehouse, popular_df, require_id=True)
    bronze = BronzeLayer(warehouse)
    assert_rows(bronze.read("raw_popular").select("id"), [(1,)])
    assert_rows(
        bronze.rejected_entries().read(),
        [("popular", JULY, "no_id", '{"title":"Dawn"}')],
    )


def test_reload_overwrites_only_affected_date_partitions(spark, warehouse):
    daily.reload_days(
        table(spark, "list_pages", page(1, JUNE, 1), page(2, JULY, 2)), warehouse
    )
    trending_table = BronzeLayer(warehouse).hot("trending")
    june_mtimes = {
        f: f.stat().st_mtime_ns
        for f in local(trending_table.folder).glob("*=2026-06-01/*")
    }
    daily.reload_days(
        table(spark, "list_pages", page(3, JULY, 3), page(4, JUNE)), warehouse
    )
    assert_rows(
        trending_table.read().select("id", "snapshot_date"), [(1, JUNE), (3, JULY)]
    )
    assert june_mtimes and june_mtimes == {
        file: file.stat().st_mtime_ns for file in june_mtimes
    }


def test_upsert_is_idempotent_and_reports_unapplied_changes(spark, warehouse):
    existing_rows = [
        {"id": 1, "title": "Old", "budget": 5},
        {"id": 1},
        {"id": 2, "title": "Kept"},
    ]
    upserts.import_table(warehouse, MOVIES, table(spark, "raw_movies", *existing_rows))
    timestamps = {
        "changed_at": datetime(2026, 6, 30, 23, 59),
        "received_at": datetime(2026, 7, 9),
    }
    changes_df = table(
        spark,
        "movie_changes",
        *({"id": movie_id, **timestamps} for movie_id in (1, 2, 3)),
    )
    truncated_file = {**make_landed_file_row(3, JULY), "body": "{"}
    files_df = table(
        spark, "movie_files", make_landed_file_row(1, JULY, title="New"), truncated_file
    )
    for _ in range(2):
        upserts.upsert_changed(warehouse, MOVIES, changes_df, files_df, JULY)
        movies_df = (
            BronzeLayer(warehouse).read("raw_movies").select("id", "title", "budget")
        )
        assert_rows(movies_df, [(1, "New", None), (2, "Kept", None)])
    unapplied_df = upserts.unapplied_changes(warehouse).read().select("id", "reason")
    assert_rows(unapplied_df, [(2, "missing"), (3, "malformed")])


def test_upsert_quarantines_invalid_files_without_change_events_and_retry_clears_errors(
    spark, warehouse
):
    upserts.import_table(warehouse, CREDITS, table(spark, "raw_credits"))
    changes_df = table(
        spark, "movie_changes", {"id": 1, "changed_at": datetime(2026, 6, 9)}
    )
    valid_files = [make_landed_file_row(movie_id, JULY) for movie_id in (1, 2)]
    attempts = [
        ([{**file, "body": "{"} for file in valid_files], [1, 2], [1], []),
        (valid_files, [], [], [1]),
    ]
    for files, *expected in attempts:
        files_df = table(spark, "credit_files", *files)
        upserts.upsert_changed(warehouse, CREDITS, changes_df, files_df, JULY)
        actual_dfs = [
            BronzeLayer(warehouse).rejected_files().read().select("file_id"),
            upserts.unapplied_changes(warehouse).read().select("id"),
            BronzeLayer(warehouse).read("raw_credits").select("id"),
        ]
        assert [
            [movie_id for (movie_id,) in collect_sorted_rows(df)] for df in actual_dfs
        ] == expected


def test_out_of_order_upsert_backfills_without_overwriting_newer_rows(spark, warehouse):
    upserts.import_table(warehouse, MOVIES, table(spark, "raw_movies"))
    changes = [
        {"id": n, "changed_at": datetime(2026, m, 9)}
        for n, m in [(1, 5), (2, 5), (1, 6)]
    ]
    files = [
        make_landed_file_row(movie_id, day, title=str(day))
        for movie_id in (1, 2)
        for day in (JUNE, JULY)
    ]
    changes_df = table(spark, "movie_changes", *changes)
    files_df = table(spark, "movie_files", *files)
    for run_date in (JULY, JUNE):
        upserts.upsert_changed(warehouse, MOVIES, changes_df, files_df, run_date)
    movies_table = BronzeLayer(warehouse).cold("raw_movies")
    assert_rows(
        movies_table.read().select("id", "title"), [(1, str(JULY)), (2, str(JUNE))]
    )
    assert movies_table.label("load_date") == str(JULY)


def test_successful_daily_retry_clears_quarantine_tables(spark, landing, warehouse):
    bronze = BronzeLayer(warehouse)
    for line, page_number, rejected_count in (("{", 3, 1), ({"id": 1}, 1, 0)):
        write_landing_file(landing, "popular/2026-07-01.json", line)
        pages_df = table(spark, "list_pages", page(1, JULY, 5, number=page_number))
        daily.run_daily_load(pages_df, landing, warehouse, JULY)
        assert [
            quarantine.read().count()
            for quarantine in bronze.quarantines("raw_popular")
        ] == [rejected_count] * 2


def test_pending_upserts_resume_from_saved_state(spark, warehouse):
    upserts.import_table(warehouse, CREDITS, table(spark, "raw_credits"))
    changes = [{"id": 1, "changed_at": datetime(2026, month, 9)} for month in (5, 6)]
    changes_df = table(spark, "movie_changes", *changes)
    files_df = table(
        spark,
        "credit_files",
        make_landed_file_row(1, JULY),
        make_landed_file_row(1, JUNE),
    )
    runs = [
        upserts.apply_pending_upserts(warehouse, CREDITS, changes_df, files_df, limit)
        for limit in (1, None, None)
    ]
    assert runs == [[JUNE], [JULY], []]
    credits_table = BronzeLayer(warehouse).cold("raw_credits")
    assert [
        collect_sorted_rows(credits_table.read(n).select("load_date")) for n in (2, 3)
    ] == [[(JUNE,)], [(JULY,)]]
    initial_version, june_version, july_version = (
        credits_table.version(number) for number in (1, 2, 3)
    )
    assert (
        initial_version.contents == june_version.contents == july_version.contents
        and len(july_version.upserts) == 2
    )


def test_repair_keeps_latest_row_and_records_removed_rows(spark, warehouse):
    latest = {"id": 1, "vote_count": 9, "genres": [None]}
    stale = {"id": 1, "title": "No votes yet"}
    movies_df = table(
        spark, "raw_movies", latest, latest, stale, stale, stale, {"id": 2}, {}, {}
    )
    upserts.import_table(warehouse, MOVIES, movies_df)
    movies_table = BronzeLayer(warehouse).cold("raw_movies")
    movies_table.replace(movies_table.read(), load_date=str(JUNE))

    assert [repair.repair_table(warehouse, MOVIES) for _ in range(2)] == [2, 0]
    assert_rows(movies_table.read().select("id", "vote_count"), [(1, 9), (2, None)])
    assert (movies_table.version().number, movies_table.label("load_date")) == (
        3,
        str(JUNE),
    )
    removed_df = (
        repair.removed_rows(warehouse, MOVIES)
        .read()
        .select("reason", "title", "copies")
    )
    assert_rows(
        removed_df,
        [("copy", None, 1), ("conflict", "No votes yet", 3), ("no_id", None, 2)],
    )


def test_refetch_plan_ignores_data_received_after_run_date(spark, warehouse, tmp_path):
    movie_ids = range(1, 6)
    lines = (json.dumps({"id": movie_id, "popularity": 10}) for movie_id in movie_ids)
    end_of_run_date = datetime(2026, 7, 1, 23, 59)
    next_day = datetime(2026, 7, 2)
    changes = [
        (2, datetime(2026, 5, 31), end_of_run_date),
        (3, datetime(2026, 6, 1), end_of_run_date),
    ]
    data_dir = write_tables(
        tmp_path,
        id_export_lines=[
            {"file_name": "ids.json", "line_no": n, "line_text": s}
            for n, s in enumerate(lines)
        ],
        movie_files=[make_landed_file_row(movie_id, JUNE) for movie_id in movie_ids],
        credit_files=[
            *(make_landed_file_row(movie_id, JULY) for movie_id in movie_ids[1:]),
            {**make_landed_file_row(1, JULY), "landed_at": next_day},
        ],
        movie_changes=[
            {"id": movie_id, "changed_at": changed_at, "received_at": received_at}
            for movie_id, changed_at, received_at in [
                *changes,
                (4, end_of_run_date, next_day),
            ]
        ],
    )
    plan_df = refetch.publish_fetch_plan(warehouse, SourceTables(spark, data_dir), JULY)
    expected = [(1, "credits", "never_fetched"), (3, "movies", "changed")]
    assert_rows(plan_df.select("movie_id", "endpoint", "reason"), expected)


def test_refetch_plan_uses_latest_export_as_of_run_date(spark, tmp_path):
    lines = [
        {
            "file_name": f"movie_ids_2026_{day}.json",
            "line_no": 1,
            "line_text": json.dumps(movie),
        }
        for n, day in enumerate(("04_30", "05_31", "06_30"))
        for movie in [{"id": n, "popularity": 10}]
    ]
    plan_df = refetch.refetch_plan(
        spark, write_tables(tmp_path, id_export_lines=lines), JUNE
    )
    assert_rows(plan_df.select("movie_id").distinct(), [(1,)])


def test_compaction_writes_one_file_per_small_partition(spark, warehouse):
    documents = [
        make_landed_file_row(movie_id, JULY) for movie_id in range(99_980, 100_020)
    ]
    files_df = table(spark, "movie_files", *documents).repartition(8)
    for _ in range(2):
        archive = compaction.archive_documents(warehouse, MOVIES, files_df)
    partitions = [
        file.parent.name for file in local(archive.folder).glob("*/*/*.parquet")
    ]
    assert (sorted(partitions), archive.read().count()) == (
        ["id_range=0", "id_range=1"],
        40,
    )
