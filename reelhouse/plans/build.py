"""Daily transform: publish and test the silver models, then rebuild the unblocked gold tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.defaults import AS_OF_DATE
from reelhouse.files import Journal
from reelhouse.inputs import open_tables
from reelhouse.plans import gold, silver
from reelhouse.plans.gold import Mart
from reelhouse.plans.silver import SilverModel
from reelhouse.quality.gold_rules import count_bad_rows
from reelhouse.quality.keys import KeyTestResult, run_key_tests
from reelhouse.quality.values import count_range_violations
from reelhouse.session import create_literal_df, map_concurrently, run_concurrently
from reelhouse.sinks.versioned import Version
from reelhouse.sinks.warehouse import GOLD, OPERATIONS, SILVER, Warehouse
from reelhouse.sources.schemas import BIGINT, DATE, STRING, record
from reelhouse.sources.tables import Tables, union_all

TEST_REPORT_SCHEMA = record(
    run=BIGINT,
    as_of=DATE,
    model=STRING,
    column_name=STRING,
    row_count=BIGINT,
    null_keys=BIGINT,
    repeated_keys=BIGINT,
    outcome=STRING,
)
BUILD_REPORT_SCHEMA = record(
    run=BIGINT,
    as_of=DATE,
    run_status=STRING,
    model=STRING,
    layer=STRING,
    status=STRING,
    blocked_by=STRING,
    bad_rows=BIGINT,
)

# Silver models that expose range-tested columns.
_RANGE_TESTED_MODELS = (
    silver.MOVIES,
    silver.TRENDING,
    silver.POPULAR,
    silver.NOW_PLAYING,
)


class Severity(StrEnum):
    """Whether a test failure blocks the affected gold tables or is only reported."""

    ERROR = "error"
    WARN = "warn"


@dataclass(frozen=True)
class BuildResult:
    """Test results and model statuses for a build run.

    ``failed`` holds the silver models and ``rejected`` the gold tables that failed a test at error
    severity. ``blocked`` maps each skipped table to its failed or rejected dependencies.
    ``bad_rows`` holds the violation counts from the range and gold tests, regardless of severity.
    """

    run: int
    marts: tuple[Mart, ...]
    tests: list[KeyTestResult]
    failed: set[str]
    blocked: dict[str, list[str]]
    bad_rows: dict[str, int]
    rejected: set[str] = field(default_factory=set)

    @property
    def succeeded(self) -> bool:
        return not self.failed and not self.rejected

    @property
    def built(self) -> list[Mart]:
        return [mart for mart in self.marts if self.status(mart) == "built"]

    def status(self, mart: Mart) -> str:
        if mart.name in self.blocked:
            return "skipped"
        return "rejected" if mart.name in self.rejected else "built"


class WarehouseBuild:
    """A single build run. The constructor publishes the silver views and records the run.

    Each gold table is labelled with the run that published it. With ``resume``, the run continues
    the latest build for its as-of date and reuses the tables that build already published.

    ``severity`` applies to the key tests. Bronze range tests and tests of new gold versions run
    only if ``range_severity`` and ``gold_severity``, respectively, are set. Skipped and rejected
    tables keep their previous version. ``all_models`` adds the languages bridge table, the
    now-playing list and its gold table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        bronze: Tables,
        as_of: date,
        severity: Severity = Severity.ERROR,
        resume: bool = False,
        *,
        range_severity: Severity | None = None,
        gold_severity: Severity | None = None,
        all_models: bool = False,
    ) -> None:
        self.warehouse = warehouse
        self.as_of = as_of
        self.severity = Severity(severity)
        self.range_severity = range_severity
        self.gold_severity = gold_severity
        self.models = silver.ALL_MODELS if all_models else silver.BUILD_MODELS
        self.marts = (*gold.MARTS, gold.ALL_HOT_LISTS) if all_models else gold.MARTS
        self.views = silver.publish_views(warehouse, bronze, self.models)
        self._bronze = bronze
        run_log = Journal(warehouse.folder(OPERATIONS, f"runs/{as_of}"))
        last_run = run_log.last_number()
        self.run_number = last_run + 1
        self.began_in = (
            run_log.read(last_run)["began_in"]
            if resume and last_run
            else self.run_number
        )
        run_log.write(
            self.run_number, {"began_in": self.began_in, "severity": self.severity}
        )

    def run(self) -> BuildResult:
        """Test silver, build gold and write the reports. Test failures do not raise."""
        spark = self.warehouse.spark
        key_tests = run_key_tests(self._bronze, self.models)
        range_violations = self._run_range_tests()
        failed = set()
        if self.severity == Severity.ERROR:
            failed |= {test.model for test in key_tests if not test.passed}
        if self.range_severity == Severity.ERROR:
            failed |= {model for model, count in range_violations.items() if count}
        blockers = {
            mart.name: sorted(mart.silver_models() & failed) for mart in self.marts
        }
        blocked = {name: models for name, models in blockers.items() if models}
        result = BuildResult(
            self.run_number, self.marts, key_tests, failed, blocked, range_violations
        )

        root_marts = [mart for mart in result.built if not _depends_on_gold(mart)]
        run_concurrently(
            spark,
            lambda: self._report_tests(result),
            lambda: map_concurrently(
                spark, lambda m: self._build_tree(m, result), root_marts
            ),
        )
        self._report_build(result)
        return result

    def is_finished(self, mart: Mart) -> bool:
        version = self.warehouse.table(GOLD, mart.name).version()
        labels = version.labels if version else {}
        return labels.get("as_of") == str(self.as_of) and labels["run"] >= self.began_in

    def stage(self, mart: Mart) -> Version:
        """Write a new version of a gold table without publishing it."""
        return self.warehouse.table(GOLD, mart.name).stage(
            mart.rows(self._read, self.as_of)
        )

    def build(self, mart: Mart) -> int | None:
        """Publish a gold table, unless this build already published it or its test rejects it.

        Returns the bad row count, or ``None`` if the table was not tested.
        """
        table = self.warehouse.table(GOLD, mart.name)
        bad_row_count = None
        if not self.is_finished(mart):
            staged_version = self.stage(mart)
            if self.gold_severity:
                bad_row_count = count_bad_rows(mart, table.rows(staged_version))
            if self._rejects(bad_row_count):
                return bad_row_count
            labels = {"as_of": str(self.as_of), "run": self.run_number}
            table.publish(staged_version, description=mart.description, **labels)
        self.warehouse.register(GOLD, mart.name, table.locate(), mart.description)
        return bad_row_count

    def _rejects(self, bad_row_count: int | None) -> bool:
        return bool(bad_row_count) and self.gold_severity == Severity.ERROR

    def _run_range_tests(self) -> dict[str, int]:
        """Count the out-of-range rows in the bronze source of each range-tested model."""
        if not self.range_severity:
            return {}
        models = [model for model in _RANGE_TESTED_MODELS if model in self.models]
        counts = count_range_violations(
            self._bronze, [model.source for model in models]
        )
        return {model.name: counts[model.source] for model in models}

    def _build_tree(self, mart: Mart, result: BuildResult) -> None:
        """Build a mart, then its downstream marts.

        Assumes that each downstream mart has no other gold input and no dependents of its own.
        """
        if (bad_row_count := self.build(mart)) is not None:
            result.bad_rows[mart.name] = bad_row_count
        dependents = [other for other in result.built if mart in other.inputs]
        if self._rejects(bad_row_count):
            result.rejected.add(mart.name)
            result.blocked.update(
                {dependent.name: [mart.name] for dependent in dependents}
            )
        else:
            map_concurrently(
                self.warehouse.spark, lambda m: self._build_tree(m, result), dependents
            )

    def _read(self, model: SilverModel | Mart) -> DataFrame:
        if isinstance(model, Mart):
            return self.warehouse.table(GOLD, model.name).read()
        return self.views[model.name]

    def _report_tests(self, result: BuildResult) -> None:
        rows = [
            (
                result.run,
                self.as_of,
                *test,
                "pass" if test.passed else str(self.severity),
            )
            for test in result.tests
        ]
        report_df = create_literal_df(
            self.warehouse.spark, rows, TEST_REPORT_SCHEMA
        ).coalesce(1)
        self.warehouse.publish(
            OPERATIONS, "test_report", report_df, "Key tests of the last build."
        )

    def _report_build(self, result: BuildResult) -> None:
        run_metadata = (
            result.run,
            self.as_of,
            "succeeded" if result.succeeded else "failed",
        )
        model_statuses = [
            *(
                (v, SILVER, "failed" if v in result.failed else "built")
                for v in self.views
            ),
            *((mart.name, GOLD, result.status(mart)) for mart in result.marts),
        ]
        blockers = {name: ",".join(models) for name, models in result.blocked.items()}
        rows = [
            (
                *run_metadata,
                name,
                layer,
                status,
                blockers.get(name),
                result.bad_rows.get(name),
            )
            for name, layer, status in model_statuses
        ]
        report_df = create_literal_df(
            self.warehouse.spark, rows, BUILD_REPORT_SCHEMA
        ).coalesce(1)
        self.warehouse.publish(
            OPERATIONS, "build_report", report_df, "Outcome of the last build."
        )


def _depends_on_gold(mart: Mart) -> bool:
    return any(isinstance(model, Mart) for model in mart.inputs)


def compute_table_metrics(name: str, df: DataFrame) -> DataFrame:
    """Return a table's ``row_count`` and, as ``counted``, the sum of its movie or credit counts."""
    count_cols = [
        column for column in ("total_movies", "total_actors") if column in df.columns
    ]
    sum_expr = f"sum({count_cols[0]})" if count_cols else "CAST(NULL AS BIGINT)"
    return df.selectExpr(
        f"'{name}' AS model", "count(*) AS row_count", f"{sum_expr} AS counted"
    )


def compute_published_metrics(
    warehouse: Warehouse, marts: Iterable[Mart]
) -> list[DataFrame]:
    return [
        compute_table_metrics(mart.name, warehouse.table(GOLD, mart.name).read())
        for mart in marts
    ]


def build_summary(warehouse: Warehouse, result: BuildResult) -> DataFrame:
    """Join the stored build report with metrics for every model the run published."""
    test_report_df = warehouse.table(OPERATIONS, "test_report").read()
    metrics_df = test_report_df.select(
        "model", "row_count", "null_keys", "repeated_keys"
    )
    for mart_metrics_df in compute_published_metrics(warehouse, result.built):
        metrics_df = metrics_df.unionByName(mart_metrics_df, allowMissingColumns=True)
    if not result.built:
        metrics_df = metrics_df.withColumn("counted", F.lit(None).cast("bigint"))
    return (
        warehouse.table(OPERATIONS, "build_report")
        .read()
        .join(metrics_df, "model", "left")
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Build with blocking tests and report each model's status and blocking dependencies."""
    warehouse = Warehouse.temporary(spark)
    result = WarehouseBuild(warehouse, open_tables(spark, data_dir), as_of).run()
    summary_df = build_summary(warehouse, result)
    return summary_df.select("model", "layer", "status", "blocked_by", "row_count")


def warehouse_build_warn_only(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Build all models despite test failures and report row, null key and duplicate key counts."""
    warehouse = Warehouse.temporary(spark)
    result = WarehouseBuild(
        warehouse, open_tables(spark, data_dir), as_of, Severity.WARN
    ).run()
    summary_df = build_summary(warehouse, result)
    return summary_df.select(
        "model", "layer", "row_count", "counted", "null_keys", "repeated_keys"
    )


def warehouse_build_resume(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Simulate a build interrupted between staging and publishing a table, then resume it.

    The result shows which run published each gold table.
    """
    warehouse = Warehouse.temporary(spark)
    bronze = open_tables(spark, data_dir)
    interrupted_build = WarehouseBuild(warehouse, bronze, as_of, Severity.WARN)
    interrupted_build.build(gold.MOVIE_FINANCIALS)
    interrupted_build.stage(gold.GENRE_PERFORMANCE)

    WarehouseBuild(warehouse, bronze, as_of, Severity.WARN, resume=True).run()
    runs = [
        (mart.name, warehouse.table(GOLD, mart.name).label("run"))
        for mart in gold.MARTS
    ]
    runs_df = create_literal_df(
        spark, runs, record(model=STRING, published_in_run=BIGINT)
    )
    return runs_df.join(
        union_all(compute_published_metrics(warehouse, gold.MARTS)), "model"
    )
