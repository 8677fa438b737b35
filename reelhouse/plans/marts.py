"""Transformations that compute the twelve dashboard marts from silver models.

Each mart is logically a join of silver models on the movie id, so every duplicate of a movie
matches the child rows of all its duplicates. A row-level join would grow quadratically for a
heavily duplicated key. The movie side is therefore pre-aggregated to sums and counts per movie, and
joined row counts are derived by multiplication. This gives the same results at linear cost.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelhouse.defaults import HIGH_RATING, MIN_VOTES
from reelhouse.functions.dates import decade
from reelhouse.functions.labels import ENGLISH_GENDERS, LIST_LABELS, month_name
from reelhouse.functions.numbers import (
    NUMERIC,
    exact_ratio,
    mean,
    partial_mean,
    weighted_mean,
)
from reelhouse.operators.ranking import top_n_per_group
from reelhouse.operators.skew import broadcast_if_small, fan_out_join, salted_join
from reelhouse.sources.tables import union_all

# Original languages excluded when measuring the growth of other markets.
PRIMARY_LANGUAGES = ("en", "pt")


def is_other_language(home_languages: Sequence[str] = PRIMARY_LANGUAGES) -> Column:
    """Return whether the original language is outside ``home_languages``, or null if unknown."""
    return ~F.col("original_language").isin(*home_languages)


def movie_financials(movies: DataFrame) -> DataFrame:
    """Compute profit and return on investment (ROI) for movies with a known budget and revenue."""
    budget = F.col("budget")
    revenue = F.col("revenue")
    profit = revenue.cast("bigint") - budget.cast("bigint")
    return movies.filter((budget > 0) & (revenue > 0)).select(
        "movie_id",
        "title",
        "release_date",
        "budget",
        "revenue",
        profit.cast(NUMERIC).alias("profit"),
        exact_ratio(profit, budget).alias("roi"),
    )


def genre_performance(
    financials: DataFrame, movie_genres: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute average budget, revenue, profit and ROI by genre."""
    metrics = ("budget", "revenue", "profit", "roi")
    per_movie_df = _aggregate_per_film(
        financials, *(agg for metric in metrics for agg in partial_mean(metric))
    )
    joined_df = _join_genre_names(
        salted_join(movie_genres, per_movie_df, "movie_id"), genres
    )
    return joined_df.groupBy("genre_name").agg(
        F.sum("copies").alias("total_movies"),
        *(weighted_mean(metric).alias(f"avg_{metric}") for metric in metrics),
    )


def company_performance(
    financials: DataFrame, companies: DataFrame, min_movies: int = 5
) -> DataFrame:
    """Compute revenue and average ROI for each company name with at least ``min_movies`` movies."""
    per_movie_df = _aggregate_per_film(
        financials, F.sum("revenue").alias("revenue"), *partial_mean("roi")
    )
    joined_df = salted_join(
        companies.select("movie_id", "company_name"), per_movie_df, "movie_id"
    )
    totals_df = joined_df.groupBy("company_name").agg(
        F.sum("copies").alias("total_movies"),
        F.sum("revenue").alias("total_revenue"),
        weighted_mean("roi").alias("avg_roi"),
    )
    return totals_df.filter(F.col("total_movies") >= min_movies)


def director_performance(
    financials: DataFrame,
    movies: DataFrame,
    directors: DataFrame,
    min_movies: int = 3,
    group_by: str = "crew_name",
) -> DataFrame:
    """Compute rating, box office and average ROI for directors with at least ``min_movies`` movies.

    Directors with the same name are grouped together unless ``group_by`` is ``crew_id``.
    """
    returns_df = _aggregate_per_film(
        financials, F.sum("revenue").alias("revenue"), *partial_mean("roi")
    )
    ratings_df = _aggregate_per_film(movies, *partial_mean("vote_average"))
    per_movie_df = returns_df.join(
        ratings_df.withColumnRenamed("copies", "rated_copies"), "movie_id"
    )
    joined_df = salted_join(
        directors.select("movie_id", group_by), per_movie_df, "movie_id"
    )
    totals_df = joined_df.groupBy(
        F.col(group_by).alias(group_by.replace("crew", "director"))
    ).agg(
        F.sum(F.col("copies") * F.col("rated_copies")).alias("total_movies"),
        weighted_mean("vote_average", "copies").alias("avg_rating"),
        F.sum(F.col("revenue") * F.col("rated_copies"))
        .cast(NUMERIC)
        .alias("total_box_office"),
        weighted_mean("roi", "rated_copies").alias("avg_roi"),
    )
    return totals_df.filter(F.col("total_movies") >= min_movies)


def actor_performance(
    movies: DataFrame,
    cast: DataFrame,
    as_of: date,
    votes_above: int = MIN_VOTES,
    high_rating: float = HIGH_RATING,
    high_popularity: float = 50.0,
    recent_years: int = 5,
    min_movies: int = 3,
    group_by: Sequence[str] = ("actor_name", "gender"),
) -> DataFrame:
    """Count each actor's credits in highly rated movies and in recent popular movies.

    Actors with the same name can be grouped together unless ``group_by`` includes ``actor_id``.
    """
    is_recent = F.col("release_date") >= F.add_months(F.lit(as_of), -12 * recent_years)
    per_movie_df = _aggregate_per_film(
        movies.filter(F.col("vote_count") > votes_above),
        F.count_if(F.col("vote_average") >= high_rating).alias("highly_rated"),
        F.count_if((F.col("popularity") >= high_popularity) & is_recent).alias(
            "popular_recent"
        ),
    )
    joined_df = salted_join(
        cast.select("movie_id", *group_by), per_movie_df, "movie_id"
    )
    totals_df = joined_df.groupBy(*group_by).agg(
        F.sum("copies").alias("total_movies"),
        F.sum("highly_rated").alias("highly_rated_movies"),
        F.sum("popular_recent").alias("popular_recent_movies"),
    )
    return totals_df.filter(F.col("total_movies") >= min_movies)


def demographics_by_genre(
    cast: DataFrame,
    movie_genres: DataFrame,
    genres: DataFrame,
    genders: Sequence[str] = ENGLISH_GENDERS,
) -> DataFrame:
    """Count acting credits (not distinct actors) by genre and gender label.

    The cast is pivoted to one row per movie with a count per gender, null if that gender is absent.
    """
    credit_flag = F.col("actor_id").isNotNull().cast("int")
    count_exprs = (
        F.sum(F.when(F.col("gender") == label, credit_flag)).alias(label)
        for label in genders
    )
    per_movie_df = cast.groupBy("movie_id").agg(*count_exprs)
    joined_df = _join_genre_names(
        salted_join(movie_genres, per_movie_df, "movie_id"), genres
    )
    wide_df = joined_df.groupBy("genre_name").agg(
        *(F.sum(label).alias(label) for label in genders)
    )
    totals_df = wide_df.unpivot("genre_name", list(genders), "gender", "total_actors")
    return totals_df.filter(F.col("total_actors").isNotNull())


def country_performance(
    movies: DataFrame,
    countries: DataFrame,
    home_languages: Sequence[str] = PRIMARY_LANGUAGES,
) -> DataFrame:
    """Count movies by production country and year, in total and outside ``home_languages``."""
    year = F.year("release_date").cast("bigint").alias("release_year")
    foreign_count = F.count_if(is_other_language(home_languages))
    per_movie_df = _aggregate_per_film(
        _filter_dated_movies(movies), foreign_count.alias("foreign"), by=[year]
    )
    country_counts_df = _count_by_film_and_name(countries, "country_name")
    return (
        per_movie_df.join(country_counts_df, "movie_id")
        .groupBy("release_year", "country_name")
        .agg(
            F.sum(F.col("copies") * F.col("listings")).alias("total_movies"),
            F.sum(F.col("foreign") * F.col("listings")).alias("non_us_pt_movies"),
        )
    )


def budget_over_time(movies: DataFrame) -> DataFrame:
    """Compute average budget and revenue by decade for movies with a known budget."""
    return _group_by_decade(movies.filter(F.col("budget") > 0)).agg(
        F.count("movie_id").alias("total_movies"),
        mean("budget").alias("avg_budget"),
        mean("revenue").alias("avg_revenue"),
    )


def runtime_evolution(movies: DataFrame) -> DataFrame:
    """Compute average runtime by decade for movies with a known runtime."""
    return _group_by_decade(movies.filter(F.col("runtime") > 0)).agg(
        mean("runtime").alias("avg_runtime_minutes"),
        F.count("movie_id").alias("total_movies"),
    )


def release_seasonality(movies: DataFrame) -> DataFrame:
    """Aggregate releases, revenue, popularity and rating by calendar month across all years."""
    month = F.month("release_date").cast("bigint").alias("release_month")
    return (
        _filter_dated_movies(movies)
        .groupBy(month)
        .agg(
            month_name(F.col("release_month")).alias("month_name_en"),
            F.count("movie_id").alias("total_movies"),
            mean("revenue").alias("avg_revenue"),
            mean("popularity").alias("avg_popularity"),
            mean("vote_average").alias("avg_rating"),
        )
    )


def genre_by_decade(
    movies: DataFrame, movie_genres: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return the genre with the most distinct movies per decade, breaking ties alphabetically."""
    per_movie_df = _aggregate_per_film(
        _filter_dated_movies(movies),
        *partial_mean("popularity"),
        *partial_mean("vote_average"),
        by=[decade("release_date").alias("decade")],
    )
    genre_counts_df = _count_by_film_and_name(
        _join_genre_names(movie_genres, genres), "genre_name"
    )
    joined_df = per_movie_df.join(genre_counts_df, "movie_id")
    totals_df = joined_df.groupBy("decade", F.col("genre_name").alias("top_genre")).agg(
        F.count("*").alias("total_movies"),
        weighted_mean("popularity", "listings").alias("avg_popularity"),
        weighted_mean("vote_average", "listings").alias("avg_rating"),
    )
    order_by = [F.desc("total_movies"), F.asc_nulls_last("top_genre")]
    return top_n_per_group(totals_df, ["decade"], order_by, 1, "place").drop("place")


def trending_now(
    trending: DataFrame,
    popular: DataFrame,
    movie_genres: DataFrame,
    genres: DataFrame,
    now_playing: DataFrame | None = None,
) -> DataFrame:
    """Return one row per hot list entry and genre. Movies without a known genre are dropped."""
    labelled_dfs = zip(
        LIST_LABELS.values(), (trending, popular, now_playing), strict=True
    )
    entries_df = union_all(
        df.select("movie_id", "title", "popularity", F.lit(label).alias("list_type"))
        for label, df in labelled_dfs
        if df is not None
    )
    genre_names_df = _join_genre_names(movie_genres, genres).select(
        "movie_id", "genre_name"
    )
    enriched_df = fan_out_join(entries_df, genre_names_df, "movie_id")
    return enriched_df.select(
        "movie_id", "title", "popularity", "genre_name", "list_type"
    )


def _filter_dated_movies(movies: DataFrame) -> DataFrame:
    return movies.filter(F.col("release_date").isNotNull())


def _group_by_decade(movies: DataFrame) -> GroupedData:
    return _filter_dated_movies(movies).groupBy(decade("release_date").alias("decade"))


def _aggregate_per_film(
    df: DataFrame, *agg_exprs: Column, by: Sequence[Column] = ()
) -> DataFrame:
    """Group by movie id and ``by``, computing ``agg_exprs`` and the row count as ``copies``."""
    return df.groupBy("movie_id", *by).agg(F.count("*").alias("copies"), *agg_exprs)


def _join_genre_names(df: DataFrame, genres: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(genres), "genre_id")


def _count_by_film_and_name(df: DataFrame, name_col: str) -> DataFrame:
    """Count rows per movie id and ``name_col`` value as ``listings``."""
    return df.groupBy("movie_id", name_col).agg(F.count("*").alias("listings"))
