"""Key tests: not-null, uniqueness, referential integrity and id-to-name consistency."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.inputs import open_tables
from reelhouse.operators.skew import HotKeys
from reelhouse.plans import silver
from reelhouse.plans.silver import SilverModel
from reelhouse.scratch import materialize
from reelhouse.sources.schemas import HOT_LISTS
from reelhouse.sources.tables import Tables, union_all


class KeyTestResult(NamedTuple):
    """Key test results for one model. ``repeated_keys`` is None if duplicates are allowed."""

    model: str
    column_name: str
    row_count: int
    null_keys: int
    repeated_keys: int | None

    @property
    def passed(self) -> bool:
        return not self.null_keys and not self.repeated_keys


def null_keys(model: SilverModel, df: DataFrame) -> DataFrame:
    """Return one row with the model's row count and null key count, without shuffling by key."""
    return df.selectExpr(
        *_model_label_exprs(model),
        "count(*) AS row_count",
        f"count(*) - count({model.key}) AS null_count",
    )


def repeated_keys(model: SilverModel, df: DataFrame) -> DataFrame:
    """Return duplicate key values. Null keys are left to the not-null test."""
    counts_df = df.filter(F.col(model.key).isNotNull()).groupBy(model.key).count()
    return counts_df.filter(F.col("count") > 1).selectExpr(
        *_model_label_exprs(model), f"{model.key} AS key_value", "count AS occurrences"
    )


def run_key_tests(bronze: Tables, models: Sequence[SilverModel]) -> list[KeyTestResult]:
    """Test the models' keys in a single Spark query that scans each bronze table once."""
    metrics_df = union_all(
        _compute_key_metrics(
            bronze.read(source), [model for model in models if model.source == source]
        )
        for source in dict.fromkeys(model.source for model in models)
    )
    return [KeyTestResult(*row) for row in metrics_df.collect()]


def _compute_key_metrics(
    source_df: DataFrame, models: Sequence[SilverModel]
) -> DataFrame:
    """Compute key metrics per model of one bronze table, using array sizes to avoid exploding."""
    row_counts = [
        F.expr(f"sum({model.rows_per_source_row()}) AS {model.name}")
        for model in models
    ]
    group_cols = ["id"] if any(model.unique_key for model in models) else []
    counts_df = source_df.groupBy(F.isnull("id").alias("no_key"), *group_cols).agg(
        *row_counts
    )
    tests_sql = ", ".join(f"""struct(
            {", ".join(_model_label_exprs(model))},
            coalesce(sum({model.name}), 0) AS row_count,
            coalesce(sum(if(no_key, {model.name}, 0)), 0) AS null_keys,
            if({model.unique_key}, count_if(NOT no_key AND {model.name} > 1), NULL) AS repeated_keys
        )""" for model in models)
    return counts_df.selectExpr(f"array({tests_sql}) AS tests").selectExpr(
        "inline(tests)"
    )


def _model_label_exprs(model: SilverModel) -> tuple[str, str]:
    return f"'{model.name}' AS model", f"'{model.key}' AS column_name"


def find_orphan_keys(tables: Tables) -> DataFrame:
    """Find ids with no matching movie, credits or genre, which an inner join would drop."""
    movies_df, credits_df = (
        tables.read(name).select("id") for name in ("raw_movies", "raw_credits")
    )
    movie_refs_df = union_all(
        tables.read(f"raw_{name}").select(
            F.lit(f"{name}_without_movie").alias("check_name"), "id"
        )
        for name in (*HOT_LISTS, "credits")
    )
    genre_refs_df = tables.read("raw_movies").select(F.explode("genres.id").alias("id"))
    checks = [
        (movie_refs_df, movies_df),
        (
            movies_df.withColumn("check_name", F.lit("movie_without_credits")),
            credits_df,
        ),
        (
            genre_refs_df.withColumn("check_name", F.lit("unknown_genre")),
            tables.read("raw_genres"),
        ),
    ]
    return union_all(
        _count_unmatched_ids(child_df, parent_df) for child_df, parent_df in checks
    )


def _count_unmatched_ids(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    counts_df = (
        child_df.filter(F.col("id").isNotNull()).groupBy("check_name", "id").count()
    )
    return counts_df.join(parent_df.select("id").distinct(), "id", "left_anti").select(
        "check_name", F.col("id").alias("missing_id"), F.col("count").alias("row_count")
    )


def find_name_collisions(
    cast_df: DataFrame, directors_df: DataFrame, companies_df: DataFrame
) -> DataFrame:
    """Find names with multiple ids and ids with multiple names in the silver bridge tables.

    The gold tables group by name, so they merge the former and split the latter.
    """
    entity_dfs = {
        "actor": cast_df.select("actor_id", "actor_name"),
        "director": directors_df.select("crew_id", "crew_name"),
        "company": companies_df.select("company_id", "company_name"),
    }
    entries_df = union_all(
        df.toDF("entity_id", "name").withColumn("entity", F.lit(entity))
        for entity, df in entity_dfs.items()
    )
    grouped = entries_df.dropna().groupBy("entity", "entity_id", "name")
    pairs_df = materialize(grouped.agg(F.count("*").alias("entry_count")))

    report_df = pairs_df
    for key_col, count_col in (("name", "ids_with_name"), ("entity_id", "names_of_id")):
        counts_df = pairs_df.groupBy("entity", key_col).agg(
            F.count("*").alias(count_col)
        )
        hot_keys = HotKeys.find(pairs_df, "entity", key_col)
        report_df = hot_keys.join(
            report_df, counts_df.filter(F.col(count_col) > 1), "left"
        )
    collisions_df = report_df.dropna(
        how="all", subset=["ids_with_name", "names_of_id"]
    ).fillna(1)
    return collisions_df.select(
        "entity", "entity_id", "name", "ids_with_name", "names_of_id", "entry_count"
    )


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report movie and genre ids that fail their model's uniqueness test."""
    tables = open_tables(spark, data_dir)
    unique_key_models = [model for model in silver.BUILD_MODELS if model.unique_key]
    return union_all(
        repeated_keys(model, model.read(tables)) for model in unique_key_models
    )


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null key test on each silver model in the build, returning one row per model."""
    tables = open_tables(spark, data_dir)
    report_df = union_all(
        null_keys(model, model.read(tables)) for model in silver.BUILD_MODELS
    )
    return report_df.withColumn("passed", F.col("null_count") == 0)


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan ids, which are dropped from the gold tables because they have no join match."""
    return find_orphan_keys(open_tables(spark, data_dir))


def dq_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actors, directors and companies that grouping by name incorrectly merges or splits."""
    tables = open_tables(spark, data_dir)
    bridge_models = (silver.CAST, silver.DIRECTORS, silver.COMPANIES)
    return find_name_collisions(*(model.read(tables) for model in bridge_models))
