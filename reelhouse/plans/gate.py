"""Exercise the quality gate that validates new gold versions before they reach the dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelhouse.defaults import AS_OF_DATE, MONTHLY_RUN_DATE
from reelhouse.inputs import open_tables
from reelhouse.jobs.upserts import import_table, upsert_changed
from reelhouse.plans.build import (
    BuildResult,
    Severity,
    WarehouseBuild,
    compute_published_metrics,
)
from reelhouse.scratch import materialize
from reelhouse.session import create_literal_df
from reelhouse.sinks.bronze import BronzeLayer
from reelhouse.sinks.warehouse import GOLD, Warehouse
from reelhouse.sources.documents import MOVIES
from reelhouse.sources.schemas import BIGINT, STRING, record
from reelhouse.sources.tables import OverlayTables, Tables, union_all

_OUTCOME_SCHEMA = record(
    run_no=BIGINT, model=STRING, status=STRING, bad_rows=BIGINT, served_run=BIGINT
)


def summarize_served_tables(warehouse: Warehouse, result: BuildResult) -> DataFrame:
    """Return each gold table's build status and the metrics of its currently served version."""
    served_runs = {
        mart.name: warehouse.table(GOLD, mart.name).label("run")
        for mart in result.marts
    }
    statuses = {
        m.name: result.status(m).replace("built", "published") for m in result.marts
    }
    outcomes = [
        (result.run, name, status, result.bad_rows.get(name), served_runs[name])
        for name, status in statuses.items()
    ]
    metrics_df = union_all(compute_published_metrics(warehouse, result.marts))
    summary_df = create_literal_df(warehouse.spark, outcomes, _OUTCOME_SCHEMA).join(
        metrics_df, "model"
    )
    return summary_df.select(*_OUTCOME_SCHEMA.names, "row_count", "counted")


def gold_publish_gate(
    spark: SparkSession,
    data_dir: str,
    run_date: date = MONTHLY_RUN_DATE,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Build gold, upsert a month of changes, then rebuild twice with increasingly strict tests.

    The result shows which version of each table is served after each run.
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def run_build(
        bronze: Tables, range_severity: Severity, gold_severity: Severity
    ) -> DataFrame:
        severities = {"range_severity": range_severity, "gold_severity": gold_severity}
        result = WarehouseBuild(
            warehouse, bronze, as_of, Severity.WARN, **severities
        ).run()
        return materialize(summarize_served_tables(warehouse, result))

    first_df = run_build(tables, Severity.WARN, Severity.WARN)
    import_table(warehouse, MOVIES, tables.read("raw_movies"))
    changes_df = tables.read("movie_changes")
    files_df = tables.read("movie_files")
    upsert_changed(warehouse, MOVIES, changes_df, files_df, run_date)
    refreshed = OverlayTables(tables, BronzeLayer(warehouse), ["raw_movies"])
    second_df = run_build(refreshed, Severity.WARN, Severity.ERROR)
    return union_all(
        [first_df, second_df, run_build(refreshed, Severity.ERROR, Severity.ERROR)]
    )
