"""Tests for a persistent warehouse: catalog, quality gate, schema evolution and movie purges.

All documents are synthetic, and some are deliberately malformed.
"""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from reelhouse.jobs import daily, evolving, historical, purge, upserts
from reelhouse.jobs.end_to_end import compute_catalog_metrics, warehouse_follows_loads
from reelhouse.plans import catalog
from reelhouse.plans.build import Severity, WarehouseBuild
from reelhouse.plans.gate import gold_publish_gate
from reelhouse.quality.profiles import profile_columns, warehouse_data_dictionary
from reelhouse.sinks.versioned import VersionedTable
from reelhouse.sinks.warehouse import Warehouse
from reelhouse.sources.documents import MOVIES
from reelhouse.sources.schemas import MOVIE_SCHEMA
from reelhouse.sources.tables import SourceTables
from reelhouse.streaming.to_gold import stream_to_gold
from tests.support import assert_rows, collect_sorted_rows, table, write_tables
from tests.test_jobs import (
    JULY,
    JUNE,
    make_landed_file_row,
    local,
    page,
    write_landing_file,
)

FILM = {
    "id": 1,
    "release_date": "1999-03-31",
    "budget": 3,
    "revenue": 13,
    "genres": [{"id": 1}],
}
GENRES = [{"id": 1, "name": "Ação"}, {"id": 2, "name": "Drama"}]
MOVIE_CHANGES = [
    {"id": 1, "changed_at": datetime(2026, 6, 9), "received_at": datetime(2026, 6, 9)}
]


def make_export_rows(export_date: str, *movie_ids: int) -> list[dict]:
    lines = enumerate(
        json.dumps({"id": movie_id, "popularity": 10}) for movie_id in movie_ids
    )
    return [
        {"file_name": f"movie_ids_{export_date}.json", "line_no": n, "line_text": s}
        for n, s in lines
    ]


def by_name(warehouse, table_name: str):
    return warehouse.spark.table(warehouse.prefix + table_name)


def test_loads_are_visible_in_bronze_and_silver_without_build(spark, tmp_path):
    vote_counts = {(1, JUNE): 1, (2, JUNE): 20, (1, JULY): 300, (2, JULY): 4000}
    data_dir = write_tables(
        tmp_path,
        id_export_lines=make_export_rows("2026_06_30", 1, 2, 2),
        genre_responses=[
            {"fetched_at": datetime.max, "body": json.dumps({"genres": GENRES})}
        ],
        movie_files=[
            make_landed_file_row(*file_key, vote_count=count)
            for file_key, count in vote_counts.items()
        ],
        list_pages=[page(1, JUNE, 1, None), page(2, JULY, 1, 2)],
        movie_changes=MOVIE_CHANGES,
    )
    metrics = {
        row[:2]: row[2:] for row in warehouse_follows_loads(spark, data_dir).collect()
    }
    assert [sum(stage == n for stage, _ in metrics) for n in range(1, 7)] == [
        3,
        11,
        16,
        16,
        16,
        16,
    ]
    assert (metrics[1, "raw_movie_ids"], metrics[1, "stg_genres"]) == (
        (3, 2, None),
        (2, 2, None),
    )
    assert [metrics[n, "stg_movies"][2] for n in range(2, 7)] == [
        21,
        21,
        320,
        320,
        4300,
    ]
    assert [metrics[n, "stg_trending"][:2] for n in (3, 4, 5)] == [
        (2, 1),
        (2, 1),
        (4, 2),
    ]
    assert (
        metrics[3, "raw_now_playing"] == metrics[2, "stg_credits_cast"] == (0, 0, None)
    )


def test_reregistered_catalog_has_same_tables_and_rows(spark, landing, warehouse):
    write_landing_file(landing, "movie_ids/movie_ids_2026_06_30.json", {"id": 1}, "{")
    write_landing_file(landing, "genres/genres.json", *GENRES)
    historical.load_history(landing, warehouse)
    catalog.enable_all_models(warehouse)
    upserts.import_table(warehouse, MOVIES, table(spark, "raw_movies", FILM))
    files_df = table(
        spark, "movie_files", make_landed_file_row(1, JULY, spoken_languages=[{}, {}])
    )
    upserts.upsert_changed(
        warehouse, MOVIES, table(spark, "movie_changes", *MOVIE_CHANGES), files_df, JULY
    )
    responses = page(1, JULY, 5, list_name="now_playing"), page(2, JULY, number=9)
    daily.run_daily_load(
        table(spark, "list_pages", *responses), landing, warehouse, JULY
    )

    reopened = Warehouse(
        spark.newSession(), warehouse.root.path, f"later_{warehouse.prefix}"
    )
    catalog.register_all_tables(reopened)
    assert collect_sorted_rows(
        compute_catalog_metrics(reopened)
    ) == collect_sorted_rows(compute_catalog_metrics(warehouse))
    expected_counts = {"silver.stg_movie_languages": 2, "silver.stg_now_playing": 1}
    expected_counts |= {
        "quarantine.export_lines": 1,
        "quarantine.list_pages": 1,
        "quarantine.documents": 0,
    }
    for instance in (warehouse, reopened):
        assert {
            name: by_name(instance, name).count() for name in expected_counts
        } == expected_counts


def test_streamed_entries_and_genre_updates_propagate_to_trending_table(
    spark, tmp_path
):
    base_entry = {
        "snapshot_date": JULY,
        "loaded_at": datetime(2026, 7, 1),
        "title": "streamed",
    }
    file_specs = [(1, JULY, 2, 2), (2, JULY, 1, 3), (1, JUNE, 1, 4)]
    data_dir = write_tables(
        tmp_path,
        raw_movies=[FILM, FILM],
        raw_genres=GENRES,
        list_pages=[page(1, JULY, 1)],
        raw_trending=[{**base_entry, "id": movie_id} for movie_id in (1, 2, 3)],
        movie_files=[
            {
                **make_landed_file_row(movie_id, load_date, genres=[{"id": genre_id}]),
                "landed_at": datetime(2026, 7, landed_day),
            }
            for movie_id, load_date, genre_id, landed_day in file_specs
        ],
    )
    trending_df = stream_to_gold(spark, data_dir).select(
        "movie_id", "title", "genre_name"
    )
    assert_rows(
        trending_df,
        [(1, None, "Drama"), (1, "streamed", "Drama"), (2, "streamed", "Action")],
    )


def test_schema_drift_preserves_new_and_type_changed_fields(spark, warehouse):
    drifted_fields = {
        "title": 1984,
        "runtime": "90",
        "budget": 7,
        "revenue": 0.5,
        "Title": " é\n",
        "genres": [{"id": 1, "name": "Drama", "main": True}, "Noir", None],
        "status": {"code": [[1.0000000005], 1e40]},
        "a/b~": {"": False, "none": None, "empty": [{}]},
    }
    files = [
        make_landed_file_row(1, JUNE, tagline="Go"),
        make_landed_file_row(1, JULY, **drifted_fields),
    ]
    files_df = table(
        spark,
        "movie_files",
        *files,
        {**make_landed_file_row(2, JULY), "body": '{"id": "2"}'},
    )
    documents_table = evolving.get_full_documents_table(warehouse, MOVIES)
    evolving.load_whole_documents(warehouse, MOVIES, files_df, JUNE)
    june_files = set(local(documents_table.folder).glob("*/*.parquet"))
    for _ in range(2):
        evolving.load_whole_documents(warehouse, MOVIES, files_df, JULY)

    assert june_files < set(local(documents_table.folder).glob("*/*.parquet"))
    typed_df = by_name(warehouse, "bronze.whole_movies").selectExpr(
        *("title", "runtime", "budget", "revenue", "genres.name"),
        *("extra_fields['/tagline']::string", "extra_fields['/revenue']::double"),
    )
    july_row = (None, None, 7, None, ["Drama", None, None], None, 0.5)
    assert_rows(typed_df, [(None, None, None, None, None, "Go", None), july_row])
    assert_rows(
        by_name(warehouse, "quarantine.whole_movies").select("body"), [('{"id": "2"}',)]
    )
    assert_rows(
        evolving.undeclared_values(documents_table.read(), MOVIES).drop("movie_id"),
        [
            (JUNE, "/tagline", "string", "Go", None),
            (JULY, "/title", "number", None, Decimal("1984.000000000")),
            (JULY, "/runtime", "string", "90", None),
            (JULY, "/Title", "string", " é\n", None),
            (JULY, "/genres/0/main", "boolean", "true", None),
            (JULY, "/genres/1", "string", "Noir", None),
            (JULY, "/status/code/0/0", "number", None, Decimal("1.000000001")),
            (JULY, "/status/code/1", "number", None, None),
            (JULY, "/a~1b~0/", "boolean", "false", None),
        ],
    )


def find_schema_mismatches(value, data_type, path=""):
    """Recursively yield the paths of values that do not conform to ``data_type``."""
    if isinstance(value, dict):
        field_types = (
            {f.name: f.dataType for f in data_type}
            if isinstance(data_type, StructType)
            else {}
        )
        for key, item in value.items():
            yield from find_schema_mismatches(
                item, field_types.get(key), f"{path}/{key}"
            )
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_schema_mismatches(
                item, getattr(data_type, "elementType", None), f"{path}/{index}"
            )
    elif value is not None:
        expected_type = {str: StringType, bool: BooleanType}.get(
            type(value), NumericType
        )
        if not isinstance(data_type, expected_type):
            yield path


def test_full_document_load_matches_reference_parsers(spark, warehouse, sample_dir):
    files_df = (
        SourceTables(spark, sample_dir)
        .read("movie_files")
        .filter(f"load_date = '{JULY}'")
    )
    evolving.load_whole_documents(warehouse, MOVIES, files_df, JULY)
    stored_df = (
        evolving.get_full_documents_table(warehouse, MOVIES).read().drop("extra_fields")
    )
    assert_rows(stored_df, collect_sorted_rows(MOVIES.usable(files_df)))
    bodies = collect_sorted_rows(
        files_df.join(stored_df, files_df.file_id == stored_df.id).select("id", "body")
    )
    expected = [
        (n, path)
        for n, body in bodies
        for path in find_schema_mismatches(json.loads(body), MOVIE_SCHEMA)
    ]
    undeclared_df = evolving.undeclared_values(
        evolving.get_full_documents_table(warehouse, MOVIES).read(), MOVIES
    )
    assert expected
    assert_rows(undeclared_df.select("movie_id", "field_path"), expected)


def test_failed_gold_or_range_check_retains_previous_version(spark, tmp_path):
    invalid_movie = {
        **FILM,
        "vote_average": 11.0,
        "release_date": "2001-04-01",
        "runtime": 90,
    }
    data_dir = write_tables(
        tmp_path,
        raw_movies=[FILM, {**FILM, "id": 2}, {**FILM, "id": 2}],
        raw_genres=GENRES,
        movie_changes=MOVIE_CHANGES,
        movie_files=[make_landed_file_row(1, JULY, **invalid_movie)],
    )
    runs = {row[:2]: row[2:] for row in gold_publish_gate(spark, data_dir).collect()}

    def get_run_history(name):
        return [runs[run, f"mart_{name}"] for run in (1, 2, 3)]

    assert len(runs) == 36
    expected = {
        "movie_financials": [("published", 2, 1, 3), ("rejected", 2, 1, 3)],
        "genre_performance": [("published", 0, 1, 1), *[("skipped", None, 1, 1)] * 2],
        "release_seasonality": [("published", 0, 1, 1), ("rejected", 1, 1, 1)],
        "runtime_evolution": [("published", 0, 1, 0), ("published", 0, 2, 1)],
        "trending_now": [("published", 0, run, 0) for run in (1, 2, 3)],
    }
    for name, outcomes in expected.items():
        assert [outcome[:4] for outcome in get_run_history(name)][
            : len(outcomes)
        ] == outcomes
    assert get_run_history("runtime_evolution")[2] == ("skipped", None, 2, 1, 1)


def test_rejected_first_version_is_not_published_and_fails_build(
    spark, warehouse, tmp_path
):
    movies = [{**FILM, "revenue": -1}]
    tables = SourceTables(
        spark, write_tables(tmp_path, raw_movies=movies, raw_genres=GENRES)
    )
    options = {
        "range_severity": Severity.WARN,
        "gold_severity": Severity.ERROR,
        "all_models": True,
    }
    assert not WarehouseBuild(warehouse, tables, JULY, **options).run().succeeded
    assert not spark.catalog.tableExists(
        f"{warehouse.prefix}gold.mart_budget_over_time"
    )
    assert by_name(warehouse, "gold.mart_all_hot_lists").isEmpty()
    report_df = by_name(warehouse, "operations.build_report").filter("bad_rows > 0")
    rejected_models = ("mart_budget_over_time", "mart_release_seasonality")
    expected = [
        ("failed", "stg_movies", "built"),
        *(("failed", m, "rejected") for m in rejected_models),
    ]
    assert_rows(report_df.select("run_status", "model", "status"), expected)


def test_interrupted_purge_recovers_without_data_loss_or_duplicates(
    spark, warehouse, monkeypatch
):
    lines = (
        make_export_rows("1", 1, 2, 3)
        + make_export_rows("2", 2)
        + make_export_rows("3", 3)
    )
    delisted_ids_df = purge.find_delisted_ids(table(spark, "id_export_lines", *lines))
    movies = [FILM, FILM, *({"id": movie_id} for movie_id in (2, 3, 4, None))]
    upserts.import_table(warehouse, MOVIES, table(spark, "raw_movies", *movies))
    pages_df = table(
        spark, "list_pages", page(1, JUNE, 1, 1), page(2, JULY, 1, 2, None)
    )
    daily.reload_days(pages_df, warehouse)

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        # Fail after purging the list and archiving the movies, but before deleting them.
        patch.setattr(VersionedTable, "upsert", None)
        purge.purge_films(warehouse, delisted_ids_df)
    for _ in range(2):
        purge.purge_films(warehouse, delisted_ids_df)
        remaining_df = by_name(warehouse, "silver.stg_movies").select("movie_id")
        assert_rows(remaining_df, [(2,), (3,), (4,), (None,)])
        assert_rows(
            by_name(warehouse, "silver.stg_trending").select("movie_id"),
            [(2,), (None,)],
        )
        assert_rows(
            by_name(warehouse, "archive.raw_movies").select("genres.id"), [([1],)] * 2
        )
        archived_df = by_name(warehouse, "archive.raw_trending").select(
            "id", "snapshot_date"
        )
        assert_rows(archived_df, [(1, JUNE), (1, JUNE), (1, JULY)])


def test_data_dictionary_profiles_all_columns_including_empty_models(spark, tmp_path):
    movies = [
        {**FILM, "title": ""},
        {"id": 2, "title": "é"},
        {"id": 2, "title": "Z"},
        {},
    ]
    rows = warehouse_data_dictionary(
        spark, write_tables(tmp_path, raw_movies=movies)
    ).collect()
    profiles = {row[:2]: row[2:] for row in rows}
    assert len({model for model, _ in profiles}) == 21
    release_date = "1999-03-31"
    assert profiles["stg_movies", "movie_id"] == (
        "bigint",
        4,
        1,
        1.0,
        2.0,
        None,
        None,
        2,
    )
    assert profiles["stg_movies", "title"] == ("string", 4, 1, None, None, "", "é", 3)
    assert profiles["stg_movies", "release_date"] == (
        "date",
        4,
        3,
        None,
        None,
        release_date,
        release_date,
        1,
    )
    assert profiles["stg_trending", "popularity"] == (
        "decimal(38,9)",
        0,
        0,
        None,
        None,
        None,
        None,
        0,
    )
    assert profiles["mart_budget_over_time", "avg_budget"] == (
        "double",
        1,
        0,
        3,
        3,
        None,
        None,
        None,
    )


def test_approx_distinct_count_is_within_tolerance(spark):
    df = spark.range(600_000).selectExpr("string(id % 200000) AS name")
    assert profile_columns(df).first().distinct_estimate == pytest.approx(
        200_000, rel=0.03
    )
