from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelhouse import scratch
from reelhouse.files import Folder, Journal
from reelhouse.session import create_literal_df, run_concurrently, session_with_defaults
from reelhouse.sinks import versioned
from reelhouse.sinks.partitioned import PartitionedTable
from reelhouse.sinks.versioned import MissingTableError
from reelhouse.sinks.warehouse import GOLD, Warehouse
from reelhouse.sources.schemas import BIGINT, STRING, record
from tests.support import assert_rows, get_physical_plan

FILM_SCHEMA = record(id=BIGINT, title=STRING)


def films(spark, *rows):
    return create_literal_df(spark, rows, FILM_SCHEMA)


def test_reading_unpublished_table_raises(spark, warehouse):
    table = warehouse.table(GOLD, "films")
    table.stage(films(spark, (1, "staged")))
    with pytest.raises(MissingTableError):
        table.read()


def test_failed_write_preserves_previous_version(spark, warehouse):
    table = warehouse.table(GOLD, "films")
    table.replace(films(spark, (1, "old")))
    failing_expr = F.raise_error(F.lit("made to fail")).cast("string")
    with pytest.raises(PySparkException, match="made to fail"):
        table.replace(table.read().withColumn("title", failing_expr))
    assert_rows(table.read(), [(1, "old")])


def test_replacing_table_from_itself_retains_old_versions(spark, warehouse):
    table = warehouse.table(GOLD, "films")
    table.replace(films(spark, (1, "old")))
    first_version_path = table.locate().path
    table.replace(table.read().withColumn("title", F.upper("title")), note="second")
    assert_rows(table.read(), [(1, "OLD")])
    assert_rows(table.read(1), [(1, "old")])
    assert (table.label("note"), table.unused_folders()) == (
        "second",
        [first_version_path],
    )


@pytest.mark.parametrize(("folded_at_once", "folders"), [(2, 2), (3, 3), (9, 5)])
def test_upsert_results_are_independent_of_compaction(
    spark, warehouse, monkeypatch, folded_at_once, folders
):
    monkeypatch.setattr(versioned, "FOLDED_AT_ONCE", folded_at_once)
    table = warehouse.table(GOLD, "films")
    table.replace(
        films(spark, (1, "a"), (1, "c"), (None, "no id"), (2, "b"), (2, "b"), (5, "e"))
    )
    table.upsert(films(spark), ["id"], removed=films(spark, (5, None), (1, None)))
    for change in [(1, "first"), (3, "new"), (1, None), (4, "last")]:
        table.upsert(films(spark, change), ["id"])
    expected = [(1, None), (None, "no id"), (2, "b"), (2, "b"), (3, "new"), (4, "last")]
    table_name = warehouse.show(table, "Films.")
    assert_rows(table.read(), expected)
    assert_rows(spark.table(table_name), expected)
    assert len(table.version().upserts) == folders
    assert warehouse.compact() == ["gold.films"]
    assert_rows(spark.read.parquet(table.locate().path), expected)
    assert_rows(spark.table(table_name), expected)


def test_upsert_is_atomic_and_writes_only_changed_rows(spark, warehouse):
    table = warehouse.table(GOLD, "films")
    table.replace(spark.range(0, 4000, 1, 4).selectExpr("id", "'old' AS title"))
    files_before = set(table.read().inputFiles())
    with pytest.raises(PySparkException, match="made to fail"):
        table.upsert(
            spark.sql("SELECT 7L id, string(raise_error('made to fail')) title"), ["id"]
        )
    assert_rows(table.read().groupBy("title").count(), [("old", 4000)])
    table.upsert(films(spark, (7, "new")), ["id"])
    files_after = set(table.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*(files_after - files_before)).count() == 1
    )
    assert_rows(table.read().groupBy("title").count(), [("old", 3999), ("new", 1)])


def test_lookup_pushes_down_key_range_filters(spark, warehouse):
    table = warehouse.table(GOLD, "films")
    table.replace(
        spark.range(-50 * 10**6, 50 * 10**6, 10**5).selectExpr("id", "'old' AS title")
    )
    table.upsert(films(spark, (0, "new")), ["id"])
    ids = range(-40 * 10**6, 40 * 10**6, 10**6)
    matched_df = table.lookup(
        films(spark, *((n, None) for n in (*ids, None, 5))).select("id")
    )
    assert "PushedFilters: [Or(" in get_physical_plan(matched_df)
    assert_rows(matched_df, [(n, "old" if n else "new") for n in ids])
    assert_rows(table.lookup(films(spark).select("id")), [])


def test_journal_rejects_duplicate_record_number(spark, tmp_path):
    journal = Journal(Folder(spark, str(tmp_path)))
    journal.write(1, {"by": "first ✓"})
    with pytest.raises(FileExistsError):
        journal.write(1, {"by": "second"})
    assert (journal.last_number(), journal.read(1)) == (1, {"by": "first ✓"})


def test_journal_finds_last_record_number_at_any_length(spark, tmp_path):
    journal = Journal(Folder(spark, str(tmp_path / "with space")))
    for number in range(1, 19):
        assert journal.last_number() == number - 1
        journal.write(number, {})


def test_partition_overwrite_preserves_other_partitions_and_limits_rows_per_file(
    spark, tmp_path
):
    table = PartitionedTable(
        Folder(spark, str(tmp_path)), FILM_SCHEMA, ("title",), max_rows_per_file=2
    )
    table.replace_partitions(films(spark, (1, "a"), (2, "b")))
    untouched_files = set(tmp_path.glob("title=a/*.parquet"))
    table.replace_partitions(films(spark, (3, "b"), (4, "b"), (5, "b")))
    assert_rows(table.read(), [(1, "a"), (3, "b"), (4, "b"), (5, "b")])
    assert_rows(table.read_partitions(["a", "z"]), [(1, "a")])
    assert set(tmp_path.glob("title=a/*.parquet")) == untouched_files
    assert len(list(tmp_path.glob("title=b/*.parquet"))) == 2


def test_catalog_reflects_data_and_schema_changes(spark, warehouse):
    table_name = f"{warehouse.namespace(GOLD)}.films"
    warehouse.publish(GOLD, "films", films(spark, (1, "a")), "First.")
    warehouse.publish(GOLD, "films", films(spark, (2, "b")), "It's the second.")
    assert_rows(spark.table(table_name), [(2, "b")])
    assert spark.catalog.getTable(table_name).description == "It's the second."
    warehouse.publish(GOLD, "films", films(spark, (3, "c")).drop("title"), "Narrower.")
    assert_rows(spark.table(table_name), [(3,)])
    assert_rows(warehouse.table(GOLD, "films").read(2), [(2, "b")])


def test_publish_does_not_overwrite_existing_managed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE theirs_gold")
    films(spark, (1, "theirs")).write.saveAsTable("theirs_gold.films")
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse(spark, str(tmp_path), "theirs_").publish(
            GOLD, "films", films(spark), "Ours."
        )
    assert_rows(spark.table("theirs_gold.films"), [(1, "theirs")])


def test_namespace_uses_layer_name_or_default(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), default_layer="sandbox")
    assert (warehouse.namespace(" gold "), warehouse.namespace(None)) == (
        "gold",
        "sandbox",
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    file, *_ = scratch.materialize(films(spark, (1, "a"))).inputFiles()
    assert Path(urlparse(file).path).is_relative_to(
        spark.conf.get(scratch.CHECKPOINT_DIR)
    )


@pytest.mark.parametrize("count", [0, 3])
def test_materialize_counted_returns_written_row_count(spark, count):
    materialized_df, row_count = scratch.materialize_counted(
        spark.range(9).distinct().filter(f"id < {count}")
    )
    assert row_count == materialized_df.count() == count


def test_job_cleans_up_only_its_own_scratch_tables(spark):
    existing_df = scratch.materialize(films(spark, (1, "a")))
    scratch_files = []

    @scratch.releases_scratch
    def run_job():
        intermediate_df = scratch.materialize(existing_df)
        scratch_files.extend(
            Path(urlparse(file).path) for file in intermediate_df.inputFiles()
        )
        return intermediate_df

    assert_rows(run_job().union(existing_df), [(1, "a")] * 2)
    assert scratch_files and not any(file.exists() for file in scratch_files)


def test_scratch_scope_cleans_up_tables_from_concurrent_steps(spark):
    def run_step():
        return scratch.materialize(films(spark, (1, "a")))

    with scratch.scratch_scope():
        dfs = run_concurrently(spark, run_step, scratch.releases_scratch(run_step))
        scratch_files = [
            Path(urlparse(file).path) for df in dfs for file in df.inputFiles()
        ]
        assert_rows(dfs[0].union(dfs[1]), [(1, "a")] * 2)
    assert scratch_files and not any(file.exists() for file in scratch_files)


def test_session_config_overrides_defaults(strained_spark):
    defaults = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.reelhouse.unset": "default",
    }
    session = session_with_defaults(strained_spark, defaults)
    assert list(map(session.conf.get, defaults)) == ["America/Los_Angeles", "default"]
    assert strained_spark.conf.get("spark.reelhouse.unset", None) is None


def test_cluster_without_shared_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.reelhouse.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.get_checkpoint_dir(spark)


def test_run_concurrently_raises_after_remaining_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
