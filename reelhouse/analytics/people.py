"""Actor and director metrics, keyed by person id because names are not unique."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.analytics.films import (
    get_films_with_release_date,
    join_directors,
    explode_by_genre,
    roi,
    roles,
    filter_unique_ids,
    rating_with_min_votes,
    get_unique_films,
)
from reelhouse.defaults import HIGH_RATING, MIN_VOTES
from reelhouse.functions.dates import decade
from reelhouse.functions.labels import FEMALE, MALE, NON_BINARY
from reelhouse.functions.numbers import partial_mean, sum_positive
from reelhouse.inputs import open_tables
from reelhouse.operators.crowds import join_deferring_hot_keys
from reelhouse.operators.skew import salted_join
from reelhouse.plans import silver
from reelhouse.scratch import materialize, releases_scratch
from reelhouse.session import run_concurrently


def summarize_actor_careers(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each actor's most frequent name and career metrics, counting each film once."""
    is_highly_rated = (F.col("vote_count") > MIN_VOTES) & (
        F.col("vote_average") >= HIGH_RATING
    )
    facts = films.select(
        "movie_id", "release_date", "revenue", is_highly_rated.alias("acclaimed")
    )
    cast = silver.CAST.rows(credits).select("movie_id", "actor_id", "actor_name")
    actor_credits = salted_join(
        cast.filter(F.col("actor_id").isNotNull()), facts, "movie_id"
    )
    # Grouping sets produce (actor, film) and (actor, name) rows in one pass. Columns outside a
    # row's grouping set are null, so each aggregate below only sees rows of the relevant set.
    by_film = ["actor_id", *facts.columns]
    by_name = ["actor_id", "actor_name"]
    credit_counts = actor_credits.groupingSets(
        [by_film, by_name], *by_film, "actor_name"
    ).agg(F.count("*").alias("entries"))
    name_order = F.when(
        F.col("actor_name").isNotNull(), F.struct(-F.col("entries"), "actor_name")
    )
    return credit_counts.groupBy("actor_id").agg(
        F.min(name_order)["actor_name"].alias("actor_name"),
        F.count("movie_id").alias("total_movies"),
        F.count_if("acclaimed").alias("highly_rated_movies"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
        sum_positive("revenue").alias("total_box_office"),
    )


def compute_director_track_records(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each directed film with metrics over its director's strictly earlier films.

    Running totals are computed over daily aggregates. This bounds each window partition by the
    number of release dates and excludes same-day releases from each other's metrics.
    """
    facts = films.select(
        "movie_id",
        "release_date",
        rating_with_min_votes().alias("rating"),
        roi().alias("roi"),
    )
    director_films = materialize(join_directors(facts, credits))
    release_keys = ["director_id", "release_date"]
    daily_totals = director_films.groupBy(*release_keys).agg(
        F.count("*").alias("films"), *partial_mean("rating"), *partial_mean("roi")
    )
    director_window = Window.partitionBy("director_id").orderBy("release_date")
    preceding = director_window.rowsBetween(Window.unboundedPreceding, -1)

    def prior_mean(name: str) -> Column:
        total = F.sum(f"{name}_sum").over(preceding)
        count = F.sum(f"{name}_count").over(preceding)
        return F.try_divide(total, count)

    days_since_last = F.date_diff(
        "release_date", F.lag("release_date").over(director_window)
    )
    prior_stats = daily_totals.select(
        *release_keys,
        F.coalesce(F.sum("films").over(preceding), F.lit(0)).alias("prior_movies"),
        days_since_last.cast("bigint").alias("days_since_last"),
        prior_mean("rating").alias("prior_avg_rating"),
        prior_mean("roi").alias("prior_avg_roi"),
    )
    joined = salted_join(
        director_films.select(*release_keys, "movie_id"), prior_stats, release_keys
    )
    return joined.select("director_id", "movie_id", *prior_stats.columns[1:])


@releases_scratch
def partnerships(
    films: DataFrame, credits: DataFrame, min_movies: int = 3
) -> DataFrame:
    """Return metrics for director-actor pairs that share at least ``min_movies`` films.

    A qualifying pair still shares a film after excluding any ``min_movies - 1`` of the director's
    films. Films with the largest casts (hot keys) can therefore be skipped during candidate
    generation and joined only to the candidate pairs from the remaining films.
    """
    facts = films.select("movie_id", "revenue", rating_with_min_votes().alias("rating"))

    # People with fewer than min_movies films cannot qualify, so filter them out before the join.
    def filter_by_min_movies(person_credits: DataFrame, role: str) -> DataFrame:
        df = materialize(person_credits)
        movie_counts = df.groupBy(f"{role}_id").agg(
            F.count("*").alias(f"{role}_movies")
        )
        eligible = movie_counts.filter(F.col(f"{role}_movies") >= min_movies)
        return materialize(salted_join(df, eligible, f"{role}_id"))

    directors, cast = run_concurrently(
        films.sparkSession,
        lambda: filter_by_min_movies(join_directors(facts, credits), "director"),
        lambda: filter_by_min_movies(roles(credits), "actor"),
    )
    max_deferred = min_movies - 1
    joined, deferred = join_deferring_hot_keys(
        directors, cast, "movie_id", "director_id", max_deferred
    )
    if deferred is not None:
        candidate_pairs = materialize(
            joined.select("director_id", "actor_id").distinct()
        )
        deferred_candidates = salted_join(candidate_pairs, deferred, "director_id")
        joined = joined.unionByName(
            deferred_candidates.join(cast, ["movie_id", "actor_id"])
        )
    pairs = (
        joined.filter(F.col("actor_id") != F.col("director_id"))
        .groupBy("director_id", "actor_id")
        .agg(
            F.count("*").alias("shared_movies"),
            sum_positive("revenue").alias("total_box_office"),
            F.avg("rating").alias("avg_rating"),
            (F.count("*") / F.max("director_movies")).alias("director_share"),
        )
    )
    return pairs.filter(F.col("shared_movies") >= min_movies)


def compute_gender_trend(
    films: DataFrame, credits: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute the gender distribution of casts and first-billed roles by genre and decade."""
    genders = F.col("cast_members.gender")
    codes = {"female": FEMALE, "male": MALE, "non_binary": NON_BINARY}

    def count_gender_credits(code: int) -> Column:
        return F.array_size(F.filter(genders, lambda gender: gender == code))

    cast_counts = filter_unique_ids(
        credits.select(
            F.col("id").alias("movie_id"),
            F.array_size(genders).alias("everyone"),
            (F.get(genders, 0) == FEMALE).alias("female_lead"),
            *(count_gender_credits(code).alias(name) for name, code in codes.items()),
        )
    )
    film_genres = explode_by_genre(
        films, genres, decade("release_date").alias("decade")
    )
    unknown_count = (
        F.col("everyone") - F.col("female") - F.col("male") - F.col("non_binary")
    )
    return (
        film_genres.join(cast_counts.filter(F.col("everyone") > 0), "movie_id")
        .groupBy("genre_name", "decade")
        .agg(
            F.count("*").alias("total_movies"),
            *(F.sum(name).alias(f"{name}_credits") for name in codes),
            F.sum(unknown_count).alias("unknown_credits"),
            (F.sum("female") / F.sum("everyone")).alias("female_share"),
            (F.count_if("female_lead") / F.count("*")).alias("female_lead_share"),
        )
    )


def actor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each actor's total and highly rated film counts, active years and box office."""
    tables = open_tables(spark, data_dir)
    return summarize_actor_careers(
        get_unique_films(tables.read("raw_movies")), tables.read("raw_credits")
    )


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report point-in-time director metrics as of each film's release."""
    tables = open_tables(spark, data_dir)
    return compute_director_track_records(
        get_films_with_release_date(tables.read("raw_movies")),
        tables.read("raw_credits"),
    )


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recurring director-actor partnerships."""
    tables = open_tables(spark, data_dir)
    return partnerships(
        get_unique_films(tables.read("raw_movies")), tables.read("raw_credits")
    )


def cast_gender_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of women in casts and lead roles by genre and decade."""
    tables = open_tables(spark, data_dir)
    films = get_films_with_release_date(tables.read("raw_movies"))
    return compute_gender_trend(
        films, tables.read("raw_credits"), tables.read("raw_genres")
    )
