"""Data dictionary of silver and gold column profiles, for dashboard authors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, NumericType, StringType, StructField

from reelhouse.defaults import AS_OF_DATE
from reelhouse.functions.literals import literal_sql
from reelhouse.inputs import open_tables
from reelhouse.plans import gold, silver
from reelhouse.plans.build import Severity, WarehouseBuild
from reelhouse.sinks.versioned import MissingTableError
from reelhouse.sinks.warehouse import GOLD, OPERATIONS, SILVER, Warehouse
from reelhouse.sources.tables import union_all

# HyperLogLog sketches with 2^14 registers typically have under 1% error and use a few kilobytes.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's type, null count, range and approximate distinct count in one scan."""
    profiles_sql = ", ".join(map(_profile_sql, df.schema))
    return df.selectExpr(f"array({profiles_sql}) AS profiles").select(
        F.inline("profiles")
    )


def publish_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Profile every silver and gold model in the catalog and overwrite the data dictionary."""
    spark, profile_dfs = warehouse.spark, []
    for layer, models in (
        (SILVER, silver.ALL_MODELS),
        (GOLD, (*gold.MARTS, gold.ALL_HOT_LISTS)),
    ):
        for model in models:
            name = f"`{warehouse.namespace(layer)}`.{model.name}"
            if spark.catalog.tableExists(name):
                metadata = {
                    "model": model.name,
                    "layer": layer,
                    "description": model.description,
                }
                metadata_cols = (
                    F.lit(value).alias(column) for column, value in metadata.items()
                )
                profile_dfs.append(
                    profile_columns(spark.table(name)).select(*metadata_cols, "*")
                )
    if not profile_dfs:
        raise MissingTableError(f"no model has been published in {warehouse.root.path}")
    description = "Every column of silver and gold, with its type, nulls and range."
    return warehouse.publish(
        OPERATIONS, "data_dictionary", union_all(profile_dfs), description
    )


def _profile_sql(field: StructField) -> str:
    column = f"`{field.name}`"
    data_type = field.dataType

    def min_max_sql(suffix: str, cast_type: str, is_applicable: bool) -> str:
        exprs = {
            agg: f"{agg}({column})" if is_applicable else "NULL"
            for agg in ("min", "max")
        }
        return ", ".join(
            f"CAST({expr} AS {cast_type}) AS {agg}_{suffix}"
            for agg, expr in exprs.items()
        )

    sketch = f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_SKETCH_BITS})"
    distinct_count = (
        "NULL"
        if isinstance(data_type, DoubleType)
        else f"hll_sketch_estimate({sketch})"
    )
    return f"""struct(
        {literal_sql(field.name)} AS column_name,
        {literal_sql(field.metadata.get("comment", ""))} AS column_description,
        {literal_sql(data_type.simpleString())} AS data_type,
        count(*) AS row_count,
        count(*) - count({column}) AS null_count,
        {min_max_sql("number", "DOUBLE", isinstance(data_type, NumericType))},
        {min_max_sql("text", "STRING", isinstance(data_type, StringType | DateType))},
        CAST({distinct_count} AS BIGINT) AS distinct_estimate
    )"""


def warehouse_data_dictionary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Build silver and gold, and publish each column's type, range, null and distinct counts."""
    warehouse = Warehouse.temporary(spark)
    WarehouseBuild(warehouse, open_tables(spark, data_dir), as_of, Severity.WARN).run()
    return publish_data_dictionary(warehouse).drop(
        "layer", "description", "column_description"
    )
