"""Box office reports on outliers and the distribution of return on investment (ROI)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.analytics.films import (
    has_financials,
    explode_by_genre,
    profit,
    roi,
    get_unique_films,
)
from reelhouse.inputs import open_tables
from reelhouse.operators.ranking import exact_quantiles, top_n_per_group
from reelhouse.scratch import materialize

QUARTILES = {"roi_p25": 0.25, "roi_median": 0.5, "roi_p75": 0.75}


def rank_films_by_financials(films: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` films by each of budget, revenue, profit and ROI, including ties.

    Ranks are computed on distinct values, so tied films stay distributed however many there are.
    """
    financials = films.filter(has_financials()).select(
        "movie_id", "title", "budget", "revenue"
    )
    # Rank amounts as integers because doubles lose precision for large values.
    zero_ratio = F.lit(0.0)
    zero_amount = F.lit(0).cast("bigint")
    unpivoted = materialize(financials).select(
        "movie_id",
        "title",
        F.stack(
            F.lit(4),
            *(F.lit("budget"), "budget", zero_ratio),
            *(F.lit("revenue"), "revenue", zero_ratio),
            *(F.lit("profit"), profit(), zero_ratio),
            *(F.lit("roi"), zero_amount, roi()),
        ).alias("metric", "amount", "ratio"),
    )
    key_cols = ["metric", "amount", "ratio"]
    order = [F.desc("amount"), F.desc("ratio")]
    top_values = top_n_per_group(
        unpivoted.groupBy(*key_cols).count(), ["metric"], order, limit, "place"
    )
    preceding_window = (
        Window.partitionBy("metric")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1
    ranks = top_values.select(*key_cols, rank.alias("metric_rank")).filter(
        F.col("metric_rank") <= limit
    )
    # Safe to broadcast: at most ``limit`` rows per metric.
    return unpivoted.join(F.broadcast(ranks), key_cols).select(
        "metric",
        "movie_id",
        "title",
        (F.col("amount") + F.col("ratio")).alias("metric_value"),
        "metric_rank",
    )


def compute_roi_distribution(films: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute exact ROI quartiles, pooled ROI and the share of profitable films per genre."""
    film_genres = materialize(
        explode_by_genre(films.filter(has_financials()), genres, "budget", "revenue")
    )
    quartiles = exact_quantiles(
        film_genres.withColumn("roi", roi()), ["genre_name"], "roi", QUARTILES
    )
    total_profit, total_budget = (
        F.sum(amount.cast("decimal(19,0)")).cast("double")
        for amount in (profit(), film_genres.budget)
    )
    totals = film_genres.groupBy("genre_name").agg(
        F.count("*").alias("total_movies"),
        (total_profit / total_budget).alias("pooled_roi"),
        (F.count_if(profit() > 0) / F.count("*")).alias("profitable_share"),
    )
    return totals.join(quartiles, "genre_name").select(
        "genre_name", "total_movies", *QUARTILES, "pooled_roi", "profitable_share"
    )


def financial_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten films by each of budget, revenue, profit and ROI."""
    return rank_films_by_financials(
        get_unique_films(open_tables(spark, data_dir).read("raw_movies"))
    )


def roi_spread_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ROI by genre using statistics that are robust to low-budget outliers."""
    tables = open_tables(spark, data_dir)
    return compute_roi_distribution(
        get_unique_films(tables.read("raw_movies")), tables.read("raw_genres")
    )
