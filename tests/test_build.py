"""Tests for gold metrics on handcrafted data and for the build that validates and publishes them."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from reelhouse.dictionary import COLUMN_DESCRIPTIONS
from reelhouse.plans import gold, marts, silver
from reelhouse.plans.build import Severity, WarehouseBuild
from reelhouse.plans.incremental import BudgetByDecade
from reelhouse.sinks.versioned import MissingTableError, VersionedTable
from reelhouse.sinks.warehouse import GOLD, OPERATIONS, SILVER, Warehouse
from reelhouse.sources.tables import SourceTables
from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
    write_tables,
)

AS_OF = date(2026, 7, 4)
FILM = {
    "id": 1,
    "release_date": "1999-03-31",
    "budget": 3,
    "revenue": 13,
    "genres": [{"id": 1}],
}


@pytest.fixture
def clean(spark, tmp_path):
    tables = {"raw_movies": [FILM], "raw_genres": [{"id": 1, "name": "Ação"}]}
    return SourceTables(spark, write_tables(tmp_path / "clean", **tables))


def test_duplicate_film_counts_four_times_due_to_join_fanout(spark):
    movies_df = table(spark, "raw_movies", FILM, FILM)
    financials_df = marts.movie_financials(silver.MOVIES.rows(movies_df))
    assert_rows(
        financials_df.select("profit", "roi").distinct(), [(10, Decimal("3.333333333"))]
    )
    genres_df = silver.GENRES.rows(
        table(spark, "raw_genres", {"id": 1, "name": "Ação"})
    )
    performance_df = marts.genre_performance(
        financials_df, silver.MOVIE_GENRES.rows(movies_df), genres_df
    )
    assert_rows(performance_df, [("Action", 4, 3.0, 13.0, 10.0, 3.333333333)])


def test_actor_thresholds_are_inclusive_except_vote_count(spark):
    hit_film = {
        "vote_count": 101,
        "vote_average": 7.5,
        "popularity": 50.0,
        "release_date": "2021-07-04",
    }
    below_threshold = [
        {"vote_average": 7.49},
        {"popularity": 49.9},
        {"release_date": "2021-07-03"},
    ]
    films = [
        {**hit_film, **overrides, "id": i}
        for i, overrides in enumerate([{}, *below_threshold, {"vote_count": 100}])
    ]
    same_name_actors = [
        {"id": 8, "name": "Ana", "gender": 1},
        {"id": 9, "name": "Ana", "gender": 1},
    ]
    credits = [{"id": film["id"], "cast_members": same_name_actors} for film in films]
    movies_df = silver.MOVIES.rows(table(spark, "raw_movies", *films))
    cast_df = silver.CAST.rows(table(spark, "raw_credits", *credits))
    assert_rows(
        marts.actor_performance(movies_df, cast_df, AS_OF), [("Ana", "Female", 8, 6, 4)]
    )
    by_id_df = marts.actor_performance(
        movies_df, cast_df, date(2026, 7, 3), group_by=["actor_id"]
    )
    assert_rows(by_id_df, [(8, 4, 3, 3), (9, 4, 3, 3)])


def test_decimal_overflow_becomes_null(spark):
    raw_df = table(
        spark, "raw_trending", {"popularity": 1e30, "vote_average": 0.1234567895}
    )
    typed_df = silver.TRENDING.rows(raw_df).select("popularity", "vote_average")
    assert_rows(typed_df, [(None, Decimal("0.123456790"))])


def test_trending_now_can_include_now_playing(spark, clean):
    now_playing_df = silver.NOW_PLAYING.rows(table(spark, "raw_now_playing", {"id": 1}))
    inputs = [model.read(clean) for model in gold.TRENDING_NOW.inputs]
    result_df = marts.trending_now(*inputs, now_playing=now_playing_df)
    assert_rows(result_df, [(1, None, None, "Action", "Now Playing")])


@pytest.mark.parametrize(
    "mart", [m for m in gold.MARTS if m.order], ids=lambda mart: mart.name
)
def test_marts_are_sorted_in_dashboard_order(spark, warehouse, sample_dir, mart):
    mart_df = gold.refresh_mart(warehouse, SourceTables(spark, sample_dir), mart, AS_OF)
    rows = mart_df.select(*mart.order).collect()
    expected = list(rows)
    for column, descending in reversed(mart.order.items()):
        expected.sort(
            key=lambda row, c=column: (row[c] is not None, row[c]), reverse=descending
        )
    assert rows == expected


def test_scans_use_nested_schema_pruning_and_predicate_pushdown(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    tables = SourceTables(session, sample_dir)
    plan = get_physical_plan(gold.build_from_bronze(gold.DEMOGRAPHICS_BY_GENRE, tables))
    assert "cast_members:array<struct<id:bigint,gender:int>>" in plan
    assert "genres:array<struct<id:bigint>>" in plan
    plan = get_physical_plan(gold.build_from_bronze(gold.MOVIE_FINANCIALS, tables))
    assert "GreaterThan(budget,0)" in plan and "Exchange" not in plan


def test_successful_build_publishes_views_and_tables_with_comments(
    spark, warehouse, clean
):
    assert WarehouseBuild(warehouse, clean, AS_OF).run().succeeded
    layers = ((SILVER, silver.BUILD_MODELS, "VIEW"), (GOLD, gold.MARTS, "EXTERNAL"))
    for layer, models, table_type in layers:
        catalog_tables = spark.catalog.listTables(warehouse.namespace(layer))
        actual = {
            (t.name, t.description, t.tableType)
            for t in catalog_tables
            if not t.isTemporary
        }
        assert actual == {
            (model.name, model.description, table_type) for model in models
        }
        for model in models:
            for column in spark.table(
                f"{warehouse.namespace(layer)}.{model.name}"
            ).schema:
                assert column.metadata["comment"] == COLUMN_DESCRIPTIONS[column.name]
    top_genres_df = spark.table(f"{warehouse.namespace(GOLD)}.mart_genre_by_decade")
    assert_rows(top_genres_df.select("decade", "top_genre"), [(1990, "Action")])


def test_failed_data_test_leaves_downstream_tables_unchanged(
    spark, warehouse, clean, tmp_path
):
    WarehouseBuild(warehouse, clean, AS_OF).run()
    sources_with_duplicates = SourceTables(
        spark, write_tables(tmp_path / "doubled", raw_movies=[FILM, FILM])
    )
    result = WarehouseBuild(warehouse, sources_with_duplicates, AS_OF).run()

    assert (result.succeeded, result.failed) == (False, {"stg_movies"})
    assert result.built == [gold.DEMOGRAPHICS_BY_GENRE, gold.TRENDING_NOW]
    assert (
        spark.table(f"{warehouse.namespace(GOLD)}.mart_movie_financials").count() == 1
    )
    failures_df = (
        warehouse.table(OPERATIONS, "test_report").read().filter("outcome != 'pass'")
    )
    assert_rows(failures_df, [(2, AS_OF, "stg_movies", "movie_id", 2, 0, 1, "error")])
    report_df = warehouse.table(OPERATIONS, "build_report").read()
    assert_rows(report_df.select("run_status").distinct(), [("failed",)])


def test_missing_source_directory_does_not_truncate_gold(
    spark, warehouse, clean, tmp_path
):
    WarehouseBuild(warehouse, clean, AS_OF).build(gold.MOVIE_FINANCIALS)
    with pytest.raises(MissingTableError, match="raw_movies"):
        WarehouseBuild(
            warehouse, SourceTables(spark, tmp_path / "mistyped"), AS_OF
        ).run()
    assert spark.table(f"{warehouse.namespace(SILVER)}.stg_movies").count() == 1
    assert (
        spark.table(f"{warehouse.namespace(GOLD)}.mart_movie_financials").count() == 1
    )


def test_resume_rebuilds_only_marts_pending_in_the_same_build(spark, warehouse, clean):
    WarehouseBuild(warehouse, clean, AS_OF).run()
    WarehouseBuild(warehouse, clean, AS_OF, Severity.WARN).build(gold.MOVIE_FINANCIALS)
    reopened = Warehouse(spark, warehouse.root.path, "reopened_")
    WarehouseBuild(reopened, clean, AS_OF, resume=True).run()
    run_ids = [reopened.table(GOLD, mart.name).label("run") for mart in gold.MARTS]
    assert run_ids == [2] + [3] * 11
    assert spark.table("reopened_gold.mart_movie_financials").count() == 1


def test_incremental_refresh_recovers_from_failure_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    load_date = date(2026, 7, 1)
    updated_body = json.dumps(
        {**FILM, "release_date": "2001-01-01", "budget": 7, "revenue": None}
    )
    landed_file = {
        "file_id": 1,
        "load_date": load_date,
        "landed_at": datetime(2026, 7, 1),
        "body": updated_body,
    }
    files_df = table(spark, "movie_files", landed_file)
    budgets = BudgetByDecade(warehouse)
    budgets.start(table(spark, "raw_movies", FILM, FILM, {**FILM, "id": None}))

    def fail_upsert(*_, **__):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "upsert", fail_upsert)
        with pytest.raises(OSError, match="stopped"):
            budgets.apply(files_df, load_date)
    histories = []
    for _ in range(2):
        budgets.apply(files_df, load_date)
        histories.append(collect_sorted_rows(budgets.history()))
    assert (
        histories
        == [[(load_date, 1990, 0, 3.0, 13.0), (load_date, 2000, 1, 7.0, None)]] * 2
    )
