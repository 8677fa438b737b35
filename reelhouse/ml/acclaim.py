"""Predict the probability that a film is highly rated from its contributors and attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.analytics.films import get_films_with_release_date
from reelhouse.defaults import HIGH_RATING, MIN_VOTES
from reelhouse.functions.lists import distinct_values
from reelhouse.functions.numbers import partial_mean
from reelhouse.inputs import open_tables
from reelhouse.ml.features import (
    NUMERIC_FEATURES,
    DEFAULT_FEATURE_LIMITS,
    TRAINING_CUTOFF_DATE,
    FeatureLimits,
    clamp,
    build_ridge_pipeline,
    with_film_features,
)
from reelhouse.operators.skew import salted_join
from reelhouse.plans import silver
from reelhouse.scratch import materialize, releases_scratch
from reelhouse.sources.tables import union_all

CONTRIBUTOR_TYPES = ("director", "actor", "company")

# Smooth target encodings with this many average-rated films to limit the effect of one outlier.
PRIOR_FILMS = 2.0

# With this scale factor, the logistic function approximates the normal CDF to within 0.01.
_NORMAL_TO_LOGISTIC = 1.702


@releases_scratch
def acclaim_probabilities(
    films: DataFrame,
    credits: DataFrame,
    training_ends: date,
    limits: FeatureLimits = DEFAULT_FEATURE_LIMITS,
) -> DataFrame:
    """Predict the high-rating probability of rated films released on or after ``training_ends``.

    The model regresses on the rating itself, which is more informative than a binary label. The
    training RMSE is then used to convert each prediction into a probability.
    """
    rated_df = films.filter(
        (F.col("vote_count") > MIN_VOTES) & F.col("vote_average").isNotNull()
    )
    is_training = F.col("release_date") < training_ends
    examples_df = materialize(
        with_film_features(rated_df, limits).select(
            "movie_id",
            "company_ids",
            "tags",
            *NUMERIC_FEATURES,
            (F.col("vote_average") >= HIGH_RATING).alias("highly_rated"),
            F.when(is_training, clamp(F.col("vote_average"), 0.0, 10.0)).alias("label"),
        )
    )
    (mean_rating,) = examples_df.agg(F.avg("label")).first()
    if mean_rating is None:
        return examples_df.select(
            "movie_id", "highly_rated", F.lit(0.5).alias("probability")
        )

    encodings_df = _target_encode_contributors(examples_df, credits, mean_rating)
    features_df = materialize(
        examples_df.join(encodings_df, "movie_id", "left").fillna(
            0.0, list(CONTRIBUTOR_TYPES)
        )
    )
    pipeline = build_ridge_pipeline(
        [*NUMERIC_FEATURES, *CONTRIBUTOR_TYPES], limits.tag_buckets
    )
    model = pipeline.fit(features_df.filter("label IS NOT NULL"))
    rmse = max(model.stages[-1].summary.rootMeanSquaredError, 0.1)
    z_score = (F.col("prediction") - HIGH_RATING) / rmse
    probability = 1 / (1 + F.exp(-_NORMAL_TO_LOGISTIC * z_score))
    scored_df = model.transform(features_df.filter("label IS NULL"))
    return scored_df.select(
        "movie_id", "highly_rated", probability.alias("probability")
    )


def _target_encode_contributors(
    examples_df: DataFrame, credits: DataFrame, mean_rating: float
) -> DataFrame:
    """Compute each film's average leave-one-out target encoding per contributor type.

    A contributor's encoding is the smoothed mean deviation of their other training films from
    ``mean_rating``. Excluding the film's own rating prevents target leakage.
    """
    ids_by_type = {
        "director": silver.DIRECTORS.rows(credits).select("movie_id", "crew_id"),
        "actor": silver.CAST.rows(credits).select("movie_id", "actor_id"),
        "company": examples_df.select(
            "movie_id", F.explode(distinct_values("company_ids"))
        ),
    }
    contributors_df = union_all(
        df.select(F.lit(kind), "*").toDF("kind", "movie_id", "maker_id")
        for kind, df in ids_by_type.items()
    )
    deviations_df = examples_df.select(
        "movie_id", (F.col("label") - mean_rating).alias("excess")
    )
    contributions_df = materialize(
        salted_join(contributors_df.dropna(), deviations_df, "movie_id").distinct()
    )
    contributor_key = ["kind", "maker_id"]
    totals_df = contributions_df.groupBy(*contributor_key).agg(*partial_mean("excess"))
    leave_one_out_sum = F.coalesce("excess_sum", F.lit(0.0)) - F.coalesce(
        "excess", F.lit(0.0)
    )
    leave_one_out_count = F.col("excess_count") - F.col("excess").isNotNull().cast(
        "int"
    )
    encoding = leave_one_out_sum / (leave_one_out_count + PRIOR_FILMS)
    agg_exprs = (
        F.avg(F.when(F.col("kind") == kind, encoding)).alias(kind)
        for kind in CONTRIBUTOR_TYPES
    )
    return (
        salted_join(contributions_df, totals_df, contributor_key)
        .groupBy("movie_id")
        .agg(*agg_exprs)
    )


def acclaim_forecast(
    spark: SparkSession,
    data_dir: str,
    training_ends: date = TRAINING_CUTOFF_DATE,
    min_budget: int = DEFAULT_FEATURE_LIMITS.min_budget,
    max_hours: float = DEFAULT_FEATURE_LIMITS.max_hours,
    tag_buckets: int = DEFAULT_FEATURE_LIMITS.tag_buckets,
) -> DataFrame:
    """Return each recent film's predicted probability of a high rating and its actual outcome."""
    tables = open_tables(spark, data_dir)
    films = get_films_with_release_date(tables.read("raw_movies"))
    limits = FeatureLimits(min_budget, max_hours, tag_buckets)
    return acclaim_probabilities(
        films, tables.read("raw_credits"), training_ends, limits
    )
