"""Shared definitions of films, genres, actors and directors for the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.defaults import MIN_VOTES
from reelhouse.functions.dates import parse_date
from reelhouse.functions.lists import distinct_values
from reelhouse.operators.skew import HotKeys, broadcast_if_few_rows, broadcast_if_small
from reelhouse.plans import silver
from reelhouse.scratch import materialize_counted


def filter_unique_ids(df: DataFrame) -> DataFrame:
    """Return the rows whose ``movie_id`` is non-null and unique.

    Rows that share an id may conflict, so all are dropped. Only the ids are shuffled to find them.
    """
    films = df.filter(F.col("movie_id").isNotNull())
    duplicate_ids = (
        films.groupBy("movie_id").count().filter("count > 1").select("movie_id")
    )
    return films.join(
        broadcast_if_few_rows(*materialize_counted(duplicate_ids)),
        "movie_id",
        "left_anti",
    )


def deduplicate_by_vote_count(movies: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``movie_id``, ``vote_count`` and ``columns`` from each film's latest row.

    Vote counts only increase, so the latest row has the highest. ``columns`` break ties, in order.
    """
    grouped = movies.filter(F.col("id").isNotNull()).groupBy(
        F.col("id").alias("movie_id")
    )
    latest = grouped.agg(F.max(F.struct("vote_count", *columns)).alias("row"))
    return latest.select("movie_id", "row.*")


def get_all_films(movies: DataFrame) -> DataFrame:
    """Deduplicate to one row per film, with its metrics, production countries and companies."""
    return deduplicate_by_vote_count(
        movies,
        parse_date("release_date").alias("release_date"),
        "original_language",
        "budget",
        "revenue",
        "vote_average",
        F.array_sort(distinct_values("production_countries.iso_3166_1")).alias(
            "country_codes"
        ),
        F.array_sort(distinct_values("production_companies.id")).alias("company_ids"),
    )


def get_unique_films(movies: DataFrame) -> DataFrame:
    """Return films whose id occurs once, with parsed release dates and arrays reduced to keys."""
    films = movies.select(
        F.col("id").alias("movie_id"),
        parse_date("release_date").alias("release_date"),
        F.col("genres.id").alias("genre_ids"),
        F.col("production_companies.id").alias("company_ids"),
        F.col("production_countries.iso_3166_1").alias("country_codes"),
        "title",
        "overview",
        "original_language",
        "budget",
        "revenue",
        "runtime",
        "vote_average",
        "vote_count",
    )
    return filter_unique_ids(films)


def get_films_with_release_date(movies: DataFrame) -> DataFrame:
    return get_unique_films(movies).filter(F.col("release_date").isNotNull())


def has_financials() -> Column:
    return (F.col("budget") > 0) & (F.col("revenue") > 0)


def profit() -> Column:
    return F.col("revenue") - F.col("budget")


def roi() -> Column:
    """Return profit divided by budget, or null unless budget and revenue are both positive."""
    return F.when(has_financials(), profit() / F.col("budget"))


def rating_with_min_votes(min_votes: int = MIN_VOTES) -> Column:
    """Return the rating if the film has at least ``min_votes`` votes, otherwise null."""
    return F.when(F.col("vote_count") >= min_votes, F.col("vote_average"))


def genre_names(genres: DataFrame) -> DataFrame:
    """Return a lookup table of genres with an English name. Several ids may share a name."""
    return broadcast_if_small(
        silver.GENRES.rows(genres).filter(F.col("genre_name").isNotNull())
    )


def explode_by_genre(
    films: DataFrame, genres: DataFrame, *columns: str | Column
) -> DataFrame:
    """Explode ``genre_ids`` into one row per film and distinct genre name, keeping ``columns``."""
    exploded = films.withColumn("genre_id", F.explode("genre_ids"))
    with_genre_names = exploded.join(genre_names(genres), "genre_id")
    return with_genre_names.select("movie_id", "genre_name", *columns).distinct()


def get_film_genres(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the distinct (``movie_id``, ``genre_name``) pairs across all rows of each film."""
    films = movies.select(
        F.col("id").alias("movie_id"), F.col("genres.id").alias("genre_ids")
    )
    return explode_by_genre(films.filter(F.col("movie_id").isNotNull()), genres)


def roles(credits: DataFrame) -> DataFrame:
    """Return the distinct (``movie_id``, ``actor_id``) pairs."""
    return _get_acting_credits(credits).distinct()


def get_film_directors(credits: DataFrame) -> DataFrame:
    """Return the distinct (``movie_id``, ``director_id``) pairs."""
    return _get_directing_credits(credits).distinct()


def join_actors(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Join films to their distinct actor ids. Assumes ``films`` has few rows per ``movie_id``."""
    return join_distinct_entries(films, _get_acting_credits(credits))


def join_directors(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Join films to their distinct director ids. Assumes ``films`` has few rows per ``movie_id``."""
    return join_distinct_entries(films, _get_directing_credits(credits))


def join_distinct_entries(films: DataFrame, entries: DataFrame) -> DataFrame:
    """Join films to deduplicated ``entries``, detecting hot keys before the distinct's shuffle."""
    return HotKeys.find(entries, "movie_id").join(entries.distinct(), films)


def _get_acting_credits(credits: DataFrame) -> DataFrame:
    return silver.CAST.rows(credits).select("movie_id", "actor_id").dropna()


def _get_directing_credits(credits: DataFrame) -> DataFrame:
    directors = silver.DIRECTORS.rows(credits)
    return directors.select("movie_id", F.col("crew_id").alias("director_id")).dropna()
