"""End-to-end pipeline runs: setup, monthly and daily loads, with or without the build."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.defaults import AS_OF_DATE, MONTHLY_RUN_DATE
from reelhouse.functions.dates import previous_month
from reelhouse.inputs import open_tables
from reelhouse.jobs import daily, historical, monthly, upserts
from reelhouse.plans import silver
from reelhouse.plans.build import (
    BuildResult,
    WarehouseBuild,
    build_summary,
    compute_table_metrics,
)
from reelhouse.scratch import new_scratch_dir
from reelhouse.session import create_literal_df, run_concurrently
from reelhouse.sinks.bronze import BRONZE_TABLES, BronzeLayer
from reelhouse.sinks.warehouse import BRONZE, SILVER, Warehouse
from reelhouse.sources.documents import MOVIES
from reelhouse.sources.landing import LandingZone
from reelhouse.sources.schemas import BIGINT, STRING, record
from reelhouse.sources.tables import Tables, collect_distinct_dates, union_all

_STAGE_METRICS_SCHEMA = record(
    stage=BIGINT,
    table_name=STRING,
    row_count=BIGINT,
    distinct_ids=BIGINT,
    vote_total=BIGINT,
)


def run_all_jobs(
    source_tables: Tables,
    landing: LandingZone,
    warehouse: Warehouse,
    run_date: date,
    as_of: date,
) -> BuildResult:
    """Build the bronze, silver and gold layers from tables of source responses.

    List entries without a film id are quarantined, since they would block the trending table.
    """
    _land_cold_data(source_tables, landing)
    historical.load_history(landing, warehouse)
    monthly.refresh_cold_tables(landing, warehouse, run_date)
    daily.backfill_days(
        source_tables.read("list_pages"), landing, warehouse, require_id=True
    )
    return WarehouseBuild(warehouse, BronzeLayer(warehouse), as_of).run()


def landing_to_gold(
    spark: SparkSession,
    data_dir: str,
    run_date: date = MONTHLY_RUN_DATE,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Populate an empty warehouse from source responses and return metrics per table and view."""
    landing = LandingZone(spark, new_scratch_dir(spark, "landing"))
    warehouse = Warehouse.temporary(spark)
    result = run_all_jobs(
        open_tables(spark, data_dir), landing, warehouse, run_date, as_of
    )

    bronze = BronzeLayer(warehouse)
    bronze_metrics_df = union_all(
        compute_table_metrics(name, bronze.read(name)) for name in BRONZE_TABLES
    )
    metrics_dfs = [
        bronze_metrics_df.withColumn("layer", F.lit(BRONZE)),
        build_summary(warehouse, result),
    ]
    columns = (F.col("model").alias("table_name"), "layer", "row_count", "counted")
    return union_all(df.select(*columns) for df in metrics_dfs)


def compute_catalog_metrics(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct ids and votes for each bronze table and silver view in the catalog."""
    keys = {(BRONZE, name): "id" for name in BRONZE_TABLES}
    keys |= {(SILVER, model.name): model.key for model in silver.ALL_MODELS}
    metrics_dfs = []
    for (layer, name), key in keys.items():
        qualified_name = f"`{warehouse.namespace(layer)}`.{name}"
        if warehouse.spark.catalog.tableExists(qualified_name):
            df = warehouse.spark.table(qualified_name)
            votes_expr = (
                "try_sum(vote_count)" if "vote_count" in df.columns else "bigint(NULL)"
            )
            metrics_df = df.selectExpr(
                f"'{name}'", "count(*)", f"count(DISTINCT {key})", votes_expr
            )
            metrics_dfs.append(metrics_df.toDF(*_STAGE_METRICS_SCHEMA.names[1:]))
    return union_all(metrics_dfs)


def warehouse_follows_loads(
    spark: SparkSession, data_dir: str, run_date: date = MONTHLY_RUN_DATE
) -> DataFrame:
    """Run two months of loads without a build, collecting bronze and silver metrics after each."""
    source_tables = open_tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    landing = LandingZone(spark, new_scratch_dir(spark, "landing"))
    _land_cold_data(source_tables, landing)
    pages, change_events, files = map(
        source_tables.read, ("list_pages", "movie_changes", "movie_files")
    )
    days = collect_distinct_dates(pages, "snapshot_date")

    def load_days(batch_days: list[date]) -> None:
        daily.land_pages(pages, landing, warehouse, batch_days)
        daily.load_hot_lists(landing, warehouse, batch_days)

    stages = (
        lambda: historical.load_history(landing, warehouse),
        lambda: monthly.refresh_cold_tables(
            landing, warehouse, previous_month(run_date)[0]
        ),
        lambda: load_days(days[:1]),
        lambda: upserts.upsert_changed(
            warehouse, MOVIES, change_events, files, run_date
        ),
        lambda: load_days(days[1:]),
        lambda: monthly.refresh_cold_tables(landing, warehouse, run_date),
    )
    stage_metrics = []
    for stage_number, run_stage in enumerate(stages, 1):
        run_stage()
        stage_metrics += [
            (stage_number, *row) for row in compute_catalog_metrics(warehouse).collect()
        ]
    return create_literal_df(spark, stage_metrics, _STAGE_METRICS_SCHEMA)


def _land_cold_data(source_tables: Tables, landing: LandingZone) -> None:
    run_concurrently(
        landing.spark,
        lambda: historical.land_setup(landing, source_tables),
        lambda: monthly.land_documents(landing, source_tables),
    )
