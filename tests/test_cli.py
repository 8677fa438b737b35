"""Tests for the CLI commands, run in the order of a fresh installation."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from reelhouse import cli
from reelhouse.reports import all_reports
from reelhouse.scratch import get_checkpoint_dir
from reelhouse.streaming import lists
from tests.support import assert_rows, write_tables


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "create_session", lambda: spark)

    def run_command(*args) -> tuple[int, str]:
        exit_code = cli.main([str(arg) for arg in args])
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_jobs_populate_queryable_warehouse(spark, run, sample_dir, tmp_path):
    table_args = ("--tables", sample_dir)
    landing_args = ("--landing", tmp_path / "landing")
    warehouse_args = ("--warehouse", tmp_path / "warehouse", "--prefix", "cli_")
    commands = [
        ("land", *table_args, *landing_args),
        ("setup", *landing_args, *warehouse_args),
        ("monthly", *landing_args, *warehouse_args, "--date", "2026-06-01"),
        (
            "daily",
            *table_args,
            *landing_args,
            *warehouse_args,
            "--date",
            "2026-07-03",
            "--require-id",
        ),
        ("build", *warehouse_args, "--date", "2026-07-03"),
    ]
    assert [run(*command)[0] for command in commands] == [0] * len(commands)
    first_day_count = spark.table("cli_gold.mart_trending_now").count()

    assert (
        "raw_movies: applied 2026-07-01"
        in run("changes", *table_args, *warehouse_args)[1]
    )
    next_day_args = ("--date", "2026-07-04")
    assert (
        run(
            "daily",
            *table_args,
            *landing_args,
            *warehouse_args,
            *next_day_args,
            "--require-id",
        )[0]
        == 0
    )
    assert run("build", *warehouse_args, *next_day_args)[0] == 0
    assert 0 < first_day_count < spark.table("cli_gold.mart_trending_now").count()

    assert "mart_trending_now" in run("diff", *warehouse_args)[1]
    assert (
        spark.table("cli_operations.gold_changes")
        .filter("change_type = 'added'")
        .count()
        > 0
    )

    publish_args = ("--tables", warehouse_args[1], "--publish", *warehouse_args[1:])
    assert run("report", "hot_lists_latest", *publish_args)[0] == 0
    snapshot_dates_df = (
        spark.table("cli_reports.hot_lists_latest").select("snapshot_date").distinct()
    )
    assert_rows(snapshot_dates_df, [(date(2026, 7, 4),)])

    assert (
        run("archive", *landing_args, *warehouse_args, "--date", "2026-06-01")[0] == 0
    )
    assert list(
        tmp_path.glob(
            "warehouse/bronze/credits_archive/load_date=2026-06-01/id_range=*"
        )
    )
    assert (
        run(
            "archive", *landing_args, *warehouse_args, "--date", "2026-06-01", "--whole"
        )[0]
        == 0
    )
    assert (
        not spark.table("cli_bronze.whole_credits")
        .filter("size(cast_members) > 0")
        .isEmpty()
    )
    assert run("purge", *landing_args, *warehouse_args)[0] == 0
    assert "bronze.raw_movies" in run("compact", *warehouse_args)[1]
    assert [
        run(command, *warehouse_args)[0] for command in ("extend", "dictionary")
    ] == [0, 0]
    documented_models_df = (
        spark.table("cli_operations.data_dictionary").select("model").distinct()
    )
    assert documented_models_df.count() == 23
    output = run("plan", *table_args, *warehouse_args, *next_day_args)[1]
    assert (
        f"{spark.table('cli_operations.refetch_plan').count()} documents are due"
        in output
    )


def test_repair_unblocks_build_of_imported_tables(spark, run, tmp_path):
    movie = {"id": 1, "budget": 3, "revenue": 13}
    credits = [{"cast_members": [{"id": 5}]}]
    tables_dir = write_tables(
        tmp_path / "tables", raw_movies=[movie, movie], raw_credits=credits
    )
    warehouse_args = ("--warehouse", tmp_path / "warehouse", "--prefix", "adopted_")
    build_args = ("build", *warehouse_args, "--date", "2026-07-04")
    commands = [
        ("adopt", "--tables", tables_dir, *warehouse_args),
        build_args,
        ("repair", *warehouse_args),
        build_args,
    ]
    assert [run(*command)[0] for command in commands] == [0, 1, 0, 0]
    assert spark.table("adopted_gold.mart_movie_financials").count() == 1
    assert run("audit", *warehouse_args) == (0, "")

    new_catalog_args = ("sql", *warehouse_args[:2], "--prefix", "new_")
    query = "SELECT roi FROM new_gold.mart_movie_financials JOIN new_silver.stg_movies USING (%s)"
    assert "3.333333333" in run(*new_catalog_args, query % "movie_id")[1]
    assert run(*new_catalog_args, query % "mistyped")[0] == 1


def test_command_exits_nonzero_on_failed_checks_or_missing_files(
    run, sample_dir, tmp_path
):
    warehouse_args = (
        "--warehouse",
        tmp_path,
        "--prefix",
        "dirty_",
        "--date",
        "2026-07-04",
    )
    exit_code, output = run("build", "--tables", sample_dir, *warehouse_args)
    assert (
        exit_code == 1 and "skipped: mart_movie_financials needs stg_movies" in output
    )
    exit_code, output = run("daily", "--landing", tmp_path / "nothing", *warehouse_args)
    assert exit_code == 1 and "no hot list of 2026-07-04" in output
    exit_code, output = run("build", "--tables", tmp_path / "mistyped", *warehouse_args)
    assert exit_code == 1 and "raw_movies was not found" in output


def test_reports_can_be_listed_and_exported(spark, run, sample_dir, tmp_path):
    assert len(run("list")[1].splitlines()) == len(all_reports())
    output_dir = tmp_path / "genres"
    run(
        "report",
        "stg_genres",
        "--tables",
        sample_dir,
        "--output",
        output_dir,
        "--format",
        "json",
    )
    assert (
        spark.read.json(str(output_dir))
        .filter("genre_name = 'Science Fiction'")
        .count()
        == 1
    )


def test_report_accepts_settings_from_command_line(run, tmp_path):
    movie = {
        "id": 1,
        "release_date": "1999-03-31",
        "vote_average": 8.25,
        "vote_count": 5,
    }
    report_args = (
        "report",
        "ratings_min_votes",
        "--tables",
        write_tables(tmp_path, raw_movies=[movie]),
    )
    assert "8.25" not in run(*report_args)[1]
    assert "8.25" in run(*report_args, "--set", "min_votes=5")[1]
    for invalid_setting in ("min_votes=few", "votes=5"):
        with pytest.raises(SystemExit):
            run(*report_args, "--set", invalid_setting)
