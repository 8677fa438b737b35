"""Incrementally refresh the budget-by-decade table from refetched movies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import decade, parse_date
from reelhouse.inputs import open_tables
from reelhouse.scratch import materialize
from reelhouse.session import run_concurrently
from reelhouse.sinks.warehouse import GOLD, OPERATIONS, Warehouse
from reelhouse.sources.documents import MOVIES
from reelhouse.sources.tables import collect_distinct_dates

_SUM_COLUMNS = (
    "row_count",
    "movie_count",
    "budget_sum",
    "revenue_count",
    "revenue_sum",
)


class BudgetByDecade:
    """Exact per-decade totals after each batch, backed by a ledger of per-movie contributions.

    A refresh subtracts the old ledger rows of the refetched movies and adds their new ones. The
    totals are published before the ledger, and both are labelled with the load date. If a run
    fails between the two writes, the retry still sees the old ledger and only needs to upsert it.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._ledger = warehouse.table(OPERATIONS, "budget_ledger")
        self._totals = warehouse.table(GOLD, "budget_totals")

    def start(self, movies: DataFrame) -> None:
        """Reinitialize from a full movies table. The baseline totals have a null ``load_date``."""
        self._ledger.replace(_ledger_rows(movies).filter(F.col("decade").isNotNull()))
        totals_df = _sum_contributions(_contributions(self._ledger.read(), 1))
        self._totals.replace(
            totals_df.withColumn("load_date", F.lit(None).cast("date"))
        )

    def apply(self, files_df: DataFrame, load_date: date) -> None:
        """Apply one batch's valid files. No-op unless it is newer than the last applied batch."""
        batch_date = str(load_date)
        if batch_date <= (self._ledger.label("load_date") or ""):
            return
        documents_df = MOVIES.usable(files_df.filter(F.col("load_date") == load_date))
        updates_df = materialize(_ledger_rows(documents_df))
        last_batch_date = self._totals.label("load_date")
        if last_batch_date != batch_date:
            totals_df = self._totals.read()
            current_df = totals_df.filter(
                F.col("load_date").eqNullSafe(F.lit(last_batch_date).cast("date"))
            )
            replaced_df = self._ledger.lookup(updates_df.select("id"))
            deltas_df = _contributions(updates_df, 1).unionByName(
                _contributions(replaced_df, -1)
            )
            new_totals_df = _sum_contributions(
                current_df.drop("load_date").unionByName(deltas_df)
            )
            snapshot_df = new_totals_df.withColumn("load_date", F.lit(load_date))
            self._totals.replace(
                totals_df.unionByName(snapshot_df), load_date=batch_date
            )
        self._ledger.upsert(updates_df, ["id"], load_date=batch_date)

    def history(self) -> DataFrame:
        """Return a snapshot of the table for each applied load date."""
        return (
            self._totals.read()
            .filter(F.col("load_date").isNotNull())
            .selectExpr(
                "load_date",
                "decade",
                "movie_count AS total_movies",
                "CAST(budget_sum AS DOUBLE) / row_count AS avg_budget",
                "try_divide(CAST(revenue_sum AS DOUBLE), revenue_count) AS avg_revenue",
            )
        )


def _ledger_rows(movies: DataFrame) -> DataFrame:
    """Select each movie's budget and revenue, with a null ``decade`` if excluded from totals."""
    decade_col = F.when(F.col("budget") > 0, decade(parse_date("release_date")))
    return movies.select("id", decade_col.alias("decade"), "budget", "revenue")


def _contributions(ledger_df: DataFrame, sign: int) -> DataFrame:
    return ledger_df.filter(F.col("decade").isNotNull()).selectExpr(
        "decade",
        f"{sign} AS row_count",
        f"IF(id IS NULL, 0, {sign}) AS movie_count",
        f"{sign} * CAST(budget AS DECIMAL(19, 0)) AS budget_sum",
        f"IF(revenue IS NULL, 0, {sign}) AS revenue_count",
        f"{sign} * CAST(coalesce(revenue, 0) AS DECIMAL(19, 0)) AS revenue_sum",
    )


def _sum_contributions(df: DataFrame) -> DataFrame:
    totals_df = df.groupBy("decade").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    return totals_df.filter(F.col("row_count") > 0)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute average budget and revenue by decade after each monthly batch."""
    tables = open_tables(spark, data_dir)
    files_df = tables.read("movie_files")
    table = BudgetByDecade(Warehouse.temporary(spark))
    _, load_dates = run_concurrently(
        spark,
        lambda: table.start(tables.read("raw_movies")),
        lambda: collect_distinct_dates(files_df, "load_date"),
    )
    for load_date in load_dates:
        table.apply(files_df, load_date)
    return table.history()
