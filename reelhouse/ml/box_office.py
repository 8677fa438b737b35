"""Forecast box office revenue from pre-release features."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.analytics.films import get_films_with_release_date
from reelhouse.inputs import open_tables
from reelhouse.ml.features import (
    FILM_INPUT_COLUMNS,
    NUMERIC_FEATURES,
    DEFAULT_FEATURE_LIMITS,
    TRAINING_CUTOFF_DATE,
    FeatureLimits,
    clamp,
    build_ridge_pipeline,
    with_film_features,
)
from reelhouse.scratch import materialize, new_scratch_dir

# The logarithm of the largest amount that a revenue column can hold.
MAX_LOG_REVENUE = 43.0


def train_revenue_model(
    films_df: DataFrame, model_path: str, limits: FeatureLimits = DEFAULT_FEATURE_LIMITS
) -> bool:
    """Fit a log-revenue model on films with positive revenue and save it to ``model_path``.

    The path must not already exist. Returns False without saving if there are no such films.
    """
    labelled_df = films_df.filter(F.col("revenue") > 0)
    if labelled_df.isEmpty():
        return False
    training_df = with_film_features(labelled_df, limits).withColumn(
        "label", F.log("revenue")
    )
    build_ridge_pipeline(NUMERIC_FEATURES, limits.tag_buckets, penalty=0.005).fit(
        training_df
    ).save(model_path)
    return True


def score_revenue(
    films_df: DataFrame,
    model_path: str,
    limits: FeatureLimits = DEFAULT_FEATURE_LIMITS,
    max_log_revenue: float = MAX_LOG_REVENUE,
) -> DataFrame:
    """Add ``predicted_revenue`` using a saved model. Pass the same ``limits`` as in training."""
    scored_df = PipelineModel.load(model_path).transform(
        with_film_features(films_df, limits)
    )
    predicted_revenue = F.exp(clamp(F.col("prediction"), 0.0, max_log_revenue))
    return scored_df.select(
        *films_df.columns, predicted_revenue.alias("predicted_revenue")
    )


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    training_ends: date = TRAINING_CUTOFF_DATE,
    min_budget: int = DEFAULT_FEATURE_LIMITS.min_budget,
    max_hours: float = DEFAULT_FEATURE_LIMITS.max_hours,
    tag_buckets: int = DEFAULT_FEATURE_LIMITS.tag_buckets,
) -> DataFrame:
    """Train on films released before ``training_ends`` and predict revenue for the rest.

    Only films with a positive budget are included.
    """
    budgeted_df = get_films_with_release_date(
        open_tables(spark, data_dir).read("raw_movies")
    ).filter("budget > 0")
    films_df = materialize(
        budgeted_df.select("movie_id", "revenue", *FILM_INPUT_COLUMNS)
    )
    is_training = F.col("release_date") < training_ends
    model_path = new_scratch_dir(spark, "revenue_model")
    limits = FeatureLimits(min_budget, max_hours, tag_buckets)
    if train_revenue_model(films_df.filter(is_training), model_path, limits):
        scored_df = score_revenue(films_df.filter(~is_training), model_path, limits)
    else:
        scored_df = films_df.filter(~is_training).withColumn(
            "predicted_revenue", F.lit(None).cast("double")
        )
    return scored_df.select("movie_id", "revenue", "predicted_revenue")
