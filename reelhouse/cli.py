"""The command line: one command per scheduled job, and others to run any report or query."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelhouse.defaults import POPULARITY_THRESHOLD
from reelhouse.history.builds import publish_changes
from reelhouse.jobs import (
    compaction,
    daily,
    evolving,
    historical,
    monthly,
    purge,
    refetch,
    repair,
    upserts,
)
from reelhouse.plans import catalog, silver
from reelhouse.plans.build import Severity, WarehouseBuild
from reelhouse.quality.gold_tables import audit_gold
from reelhouse.quality.profiles import publish_data_dictionary
from reelhouse.reports import all_reports, default_settings, parse_settings, summary
from reelhouse.scratch import scratch_scope
from reelhouse.session import create_session
from reelhouse.sinks.bronze import BronzeLayer
from reelhouse.sinks.versioned import MissingTableError
from reelhouse.sinks.warehouse import REPORTS, Warehouse
from reelhouse.sources.documents import ENDPOINTS
from reelhouse.sources.landing import LandingZone, NothingLandedError
from reelhouse.sources.tables import SourceTables
from reelhouse.streaming.feeds import GrowingTables
from reelhouse.streaming.live import STREAMS

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status for the scheduler."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command is None:
        return _list_reports()
    if options.command is _report:
        try:
            options.settings = parse_settings(all_reports()[options.name], options.set)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelhouse").setLevel(logging.INFO)
    try:
        with scratch_scope():
            return options.command(create_session(), options) or 0
    except (NothingLandedError, MissingTableError, AnalysisException) as error:
        print(f"reelhouse: {error}", file=sys.stderr)
        return 1


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write tables of source answers to the landing zone: exports, genres and documents."""
    landing = LandingZone(spark, options.landing)
    tables = SourceTables(spark, options.tables)
    historical.land_setup(landing, tables)
    monthly.land_documents(landing, tables)


def _setup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the id exports and the genre list into bronze."""
    historical.load_history(
        LandingZone(spark, options.landing), _warehouse(spark, options)
    )


def _monthly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the bronze films and credits with the documents fetched on a date."""
    landing = LandingZone(spark, options.landing)
    warehouse = _warehouse(spark, options)
    monthly.refresh_cold_tables(
        landing, warehouse, options.date, options.popularity_floor
    )


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take over bronze tables that were loaded elsewhere."""
    tables = SourceTables(spark, options.tables)
    warehouse = _warehouse(spark, options)
    for endpoint in ENDPOINTS:
        upserts.import_table(warehouse, endpoint, tables.read(endpoint.bronze_table))
    historical.import_genres(warehouse, tables.read("raw_genres"))
    daily.write_hot_lists(warehouse, tables.hot_lists(), options.require_id)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Leave one row per film in the bronze films and credits, and quarantine the others."""
    for endpoint in ENDPOINTS:
        ids = repair.repair_table(_warehouse(spark, options), endpoint)
        print(f"{endpoint.bronze_table}: repaired {ids} ids")


def _purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move the films that the latest id exports no longer list from bronze to the archive."""
    lines = LandingZone(spark, options.landing).read_exports()
    purge.purge_films(
        _warehouse(spark, options),
        purge.find_delisted_ids(lines, options.missed_exports),
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the tables that have pending upserts, so that readers need not merge them."""
    print(f"compacted {', '.join(_warehouse(spark, options).compact()) or 'nothing'}")


def _extend(spark: SparkSession, options: argparse.Namespace) -> None:
    """From now on also publish the languages bridge, the now-playing list and its gold table."""
    catalog.enable_all_models(_warehouse(spark, options))


def _dictionary(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the type, nulls, range and distinct values of every silver and gold column."""
    warehouse = _warehouse(spark, options)
    catalog.register_all_tables(warehouse)
    print(f"described {publish_data_dictionary(warehouse).count()} columns")


def _plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the documents that the next fetch has to ask for."""
    tables = SourceTables(spark, options.tables)
    warehouse = _warehouse(spark, options)
    due = refetch.publish_fetch_plan(
        warehouse, tables, options.date, options.popularity_floor
    )
    print(f"{due.count()} documents are due")


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the documents fetched on a date into the typed archive."""
    landing = LandingZone(spark, options.landing)
    warehouse = _warehouse(spark, options)
    landing.require_documents(options.date)
    for endpoint in ENDPOINTS:
        files = landing.read_documents(endpoint, options.date)
        if options.whole:
            evolving.load_whole_documents(warehouse, endpoint, files, options.date)
        else:
            compaction.archive_documents(warehouse, endpoint, files)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over the files that arrived since its last run, then stop."""
    STREAMS[options.name](
        GrowingTables(spark, options.tables), _warehouse(spark, options)
    )


def _changes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert the films that the change feed flagged, for every fetch not yet applied."""
    tables = SourceTables(spark, options.tables)
    warehouse = _warehouse(spark, options)
    for endpoint in ENDPOINTS:
        files = tables.read(endpoint.files_table)
        applied = upserts.apply_pending_upserts(
            warehouse, endpoint, tables.read("movie_changes"), files
        )
        print(
            f"{endpoint.bronze_table}: applied {', '.join(map(str, applied)) or 'nothing'}"
        )


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one day of the hot lists into bronze."""
    landing = LandingZone(spark, options.landing)
    warehouse = _warehouse(spark, options)
    if options.tables:
        pages = SourceTables(spark, options.tables).read("list_pages")
        daily.land_pages(pages, landing, warehouse, [options.date])
    if not daily.load_hot_lists(landing, warehouse, [options.date], options.require_id):
        raise NothingLandedError(
            f"no hot list of {options.date} has landed in {landing.root.path}"
        )


def _build(spark: SparkSession, options: argparse.Namespace) -> int:
    """Publish and test silver, then replace the gold tables. Fails if a test blocked any."""
    warehouse = _warehouse(spark, options)
    result = WarehouseBuild(
        warehouse,
        (
            SourceTables(spark, options.tables)
            if options.tables
            else BronzeLayer(warehouse)
        ),
        options.date,
        options.severity,
        options.resume,
        range_severity=options.range_severity,
        gold_severity=options.gold_severity,
        all_models=catalog.has_all_models(warehouse),
    ).run()
    for test in result.tests:
        if not test.passed:
            found = f"{test.null_keys} null and {test.repeated_keys or 0} repeated keys"
            print(f"{options.severity}: {test.model}.{test.column_name} has {found}")
    for model, rows in sorted(result.bad_rows.items()):
        if rows:
            is_error = model in result.failed | result.rejected
            print(
                f"{Severity.ERROR if is_error else Severity.WARN}: {model} has {rows} bad rows"
            )
    for mart, models in result.blocked.items():
        print(f"skipped: {mart} needs {', '.join(models)}")
    print(f"run {result.run}: {len(result.built)} gold tables are up to date")
    return 0 if result.succeeded else 1


def _audit(spark: SparkSession, options: argparse.Namespace) -> int:
    """Test the keys and figures of the published gold tables. Fails if any test does."""
    failures = audit_gold(_warehouse(spark, options)).filter("NOT passed").collect()
    for test in sorted(failures):
        print(
            f"{test.model}.{test.column_name}: {test.failing_rows} rows fail {test.test_name}"
        )
    return 1 if failures else 0


def _diff(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the gold rows that differ from their table's version before, and count them."""
    changes = (
        publish_changes(_warehouse(spark, options))
        .groupBy("model", "change_type")
        .count()
    )
    for model, change_type, keys in sorted(changes.collect()):
        print(f"{model}: {keys} {change_type}")


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report over source tables or a warehouse, and show, export or publish its rows."""
    report = all_reports()[options.name]
    rows = report(spark, options.tables, **options.settings)
    if options.warehouse:
        _warehouse(spark, options).publish(REPORTS, options.name, rows, summary(report))
    else:
        _show_or_export(rows, options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query over a warehouse's tables and views, and show or export its rows."""
    warehouse = _warehouse(spark, options)
    catalog.register_all_tables(warehouse)
    if options.tables:
        silver.publish_views(
            warehouse, SourceTables(spark, options.tables), silver.ALL_MODELS
        )
    _show_or_export(spark.sql(options.query), options)


def _show_or_export(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.format(options.format).option("header", True).save(options.output)
    else:
        rows.show(truncate=40)


def _list_reports() -> int:
    for name, report in sorted(all_reports().items()):
        settings = "".join(
            f" [{key}={value}]" for key, value in default_settings(report).items()
        )
        print(f"{name:32}{summary(report)}{settings}")
    return 0


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = {
        "landing": {"help": "root of the landing zone"},
        "warehouse": {"help": "root of the warehouse"},
        "tables": {"help": "folder of <table>.parquet source tables"},
        "date": {
            "help": "the day to run for, as YYYY-MM-DD",
            "type": date.fromisoformat,
        },
        "prefix": {"help": "prefix of the catalog namespaces", "default": ""},
        "require-id": {
            "help": "quarantine hot list entries without id",
            "action": "store_true",
        },
        "output": {"help": "a new folder to write the rows to"},
        "format": {"choices": ("parquet", "json", "csv"), "default": "parquet"},
    }

    def add(command: Command, *required: str) -> argparse.ArgumentParser:
        name = command.__name__.strip("_")
        purpose = inspect.getdoc(command)
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=command)
        for option in required:
            options.add_argument(f"--{option}", required=True, **shared[option])
        if "warehouse" in required:
            options.add_argument("--prefix", **shared["prefix"])
        return options

    add(_land, "tables", "landing")
    add(_setup, "landing", "warehouse")
    options = add(_monthly, "landing", "warehouse", "date")
    options.add_argument("--popularity-floor", type=float, default=POPULARITY_THRESHOLD)
    add(_adopt, "tables", "warehouse").add_argument(
        "--require-id", **shared["require-id"]
    )
    add(_repair, "warehouse")
    options = add(_purge, "landing", "warehouse")
    options.add_argument("--missed-exports", type=int, default=purge.MISSED_EXPORTS)
    for command in (_compact, _extend, _dictionary):
        add(command, "warehouse")
    options = add(_plan, "tables", "warehouse", "date")
    options.add_argument("--popularity-floor", type=float, default=POPULARITY_THRESHOLD)
    options = add(_archive, "landing", "warehouse", "date")
    options.add_argument(
        "--whole", action="store_true", help="also keep new and retyped fields"
    )
    add(_stream, "tables", "warehouse").add_argument("name", choices=list(STREAMS))
    add(_changes, "tables", "warehouse")
    options = add(_daily, "landing", "warehouse", "date")
    options.add_argument(
        "--tables", help="first flatten the day's list_pages of this folder"
    )
    options.add_argument("--require-id", **shared["require-id"])
    options = add(_build, "warehouse", "date")
    options.add_argument(
        "--tables", help="read bronze from this folder instead of the warehouse"
    )
    options.add_argument(
        "--severity", type=Severity, choices=list(Severity), default="error"
    )
    for tests in ("range", "gold"):
        options.add_argument(
            f"--{tests}-severity", type=Severity, choices=list(Severity)
        )
    options.add_argument(
        "--resume", action="store_true", help="keep what the last build finished"
    )
    add(_audit, "warehouse")
    add(_diff, "warehouse")
    options = add(_report, "tables")
    options.add_argument("name", choices=sorted(all_reports()), metavar="NAME")
    options.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    target = options.add_mutually_exclusive_group()
    target.add_argument("--output", **shared["output"])
    target.add_argument(
        "--publish", dest="warehouse", help="a warehouse to keep the rows in"
    )
    options.add_argument("--prefix", **shared["prefix"])
    options.add_argument("--format", **shared["format"])
    options = add(_sql, "warehouse")
    options.add_argument(
        "query", help="such as 'SELECT * FROM gold.mart_budget_over_time'"
    )
    options.add_argument(
        "--tables", help="read bronze from this folder instead of the warehouse"
    )
    options.add_argument("--output", **shared["output"])
    options.add_argument("--format", **shared["format"])
    commands.add_parser("list", help="List the reports.").set_defaults(command=None)
    return parser
