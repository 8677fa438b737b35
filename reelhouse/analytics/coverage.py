"""Measure the sampling bias that fetching only popular films introduces into the dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.analytics.films import get_all_films, rating_with_min_votes
from reelhouse.defaults import POPULARITY_THRESHOLD
from reelhouse.functions.dates import decade
from reelhouse.functions.numbers import partial_mean, weighted_mean
from reelhouse.inputs import open_tables
from reelhouse.plans.marts import is_other_language
from reelhouse.sources.exports import get_exported_films, get_latest_export

CANDIDATE_POPULARITY_THRESHOLDS = (1.0, 2.0, 5.0, POPULARITY_THRESHOLD, 20.0, 50.0)


def compare_popularity_thresholds(
    films: DataFrame,
    export: DataFrame,
    thresholds: Sequence[float] = CANDIDATE_POPULARITY_THRESHOLDS,
) -> DataFrame:
    """Compare metrics for films that meet each popularity threshold with all films, by decade.

    A film's popularity is its maximum in ``export``; films missing from the export meet no
    threshold. Films are pre-aggregated by the highest threshold met before exploding by threshold.
    """
    max_popularity = F.max(F.coalesce("popularity", F.lit(0.0))).alias("popularity")
    film_popularity = (
        get_exported_films(export)
        .groupBy(F.col("id").alias("movie_id"))
        .agg(max_popularity)
    )
    metrics = {
        "avg_budget": F.when(F.col("budget") > 0, F.col("budget")),
        "avg_rating": rating_with_min_votes(),
        "other_language_share": is_other_language(),
    }
    candidates = F.lit(sorted({float(threshold) for threshold in thresholds}))
    thresholds_met = F.filter(
        candidates, lambda threshold: F.col("popularity") >= threshold
    )
    buckets = (
        films.join(film_popularity, "movie_id", "left")
        .withColumns(metrics)
        .groupBy(
            decade("release_date").alias("decade"),
            F.array_max(thresholds_met).alias("highest"),
        )
        .agg(
            F.count("*").alias("films"),
            *(expr for name in metrics for expr in partial_mean(name)),
        )
    )

    meets_threshold = F.when(
        F.col("highest") >= F.col("popularity_floor"), 1
    ).otherwise(0)
    return (
        buckets.withColumn("popularity_floor", F.explode(candidates))
        .groupBy("popularity_floor", "decade")
        .agg(
            F.sum(F.col("films") * meets_threshold).alias("kept_movies"),
            F.sum("films").alias("all_movies"),
            *(weighted_mean(name, meets_threshold).alias(name) for name in metrics),
            *(weighted_mean(name).alias(f"{name}_all") for name in metrics),
        )
    )


def popularity_floor_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each popularity threshold biases budgets, ratings and language share by decade."""
    tables = open_tables(spark, data_dir)
    export = get_latest_export(tables.read("id_export_lines"))
    return compare_popularity_thresholds(
        get_all_films(tables.read("raw_movies")).dropna(subset="release_date"), export
    )
