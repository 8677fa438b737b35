"""Pre-release film features for linear models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.lists import distinct_values

# Models train on films released before this date and score the rest.
TRAINING_CUTOFF_DATE = date(2020, 1, 1)

FILM_INPUT_COLUMNS = (
    "release_date",
    "budget",
    "runtime",
    "original_language",
    "genre_ids",
    "country_codes",
)
NUMERIC_FEATURES = ("log_budget", "has_budget", "hours", "has_runtime")


class FeatureLimits(NamedTuple):
    """Outlier thresholds for numeric features and the number of hash buckets for tags.

    A budget below ``min_budget`` is assumed to be a typo or in millions, and is treated as missing.
    """

    min_budget: int = 10_000
    max_hours: float = 4.0
    tag_buckets: int = 512


DEFAULT_FEATURE_LIMITS = FeatureLimits()


def with_film_features(
    films_df: DataFrame, limits: FeatureLimits = DEFAULT_FEATURE_LIMITS
) -> DataFrame:
    """Add ``NUMERIC_FEATURES`` and categorical ``tags`` derived from ``FILM_INPUT_COLUMNS``."""
    has_budget = F.coalesce(F.col("budget") >= limits.min_budget, F.lit(False))
    has_runtime = F.coalesce(F.col("runtime") > 0, F.lit(False))
    hours = F.least(F.col("runtime") / 60, F.lit(limits.max_hours))
    tags = F.concat(
        _build_tags("genre", F.col("genre_ids")),
        _build_tags("country", F.col("country_codes")),
        _build_tags("language", F.array(F.lower("original_language"))),
        _build_tags("month", F.array(F.month("release_date"))),
    )
    return films_df.withColumns(
        {
            "log_budget": F.when(has_budget, F.log("budget")).otherwise(0.0),
            "has_budget": has_budget.cast("double"),
            "hours": F.when(has_runtime, hours).otherwise(0.0),
            "has_runtime": has_runtime.cast("double"),
            "tags": tags,
        }
    )


def build_ridge_pipeline(
    numeric_columns: Sequence[str], tag_buckets: int, penalty: float = 0.02
) -> Pipeline:
    """Build a ridge regression pipeline for ``label`` on ``numeric_columns`` and hashed ``tags``.

    The feature dimension is fixed, so the normal equations take one pass over any number of rows.
    """
    return Pipeline(
        stages=[
            HashingTF(inputCol="tags", outputCol="tag_counts", numFeatures=tag_buckets),
            VectorAssembler(
                inputCols=[*numeric_columns, "tag_counts"], outputCol="features"
            ),
            LinearRegression(regParam=penalty, solver="normal", standardization=False),
        ]
    )


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    return F.greatest(F.lit(lower_bound), F.least(value, F.lit(upper_bound)))


def _build_tags(prefix: str, values: Column) -> Column:
    string_values = distinct_values(values).cast("array<string>")
    return F.transform(
        string_values, lambda value: F.concat(F.lit(f"{prefix}="), value)
    )
