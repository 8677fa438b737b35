"""Predict a genre from the plot overview, so films without one can appear in genre tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.analytics.films import get_unique_films
from reelhouse.functions.lists import distinct_values
from reelhouse.inputs import open_tables
from reelhouse.ml.features import TRAINING_CUTOFF_DATE
from reelhouse.operators.skew import salted_join
from reelhouse.scratch import materialize, materialize_counted, releases_scratch

# Smooth each word's lift with this many average films to limit the effect of rare words.
PRIOR_FILMS = 8

# Broadcast the word lift table if it has at most this many cells (rows times columns).
MAX_BROADCAST_LIFTS = 8_000_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@releases_scratch
def suggest_genres(
    films: DataFrame, genres: DataFrame, training_ends: date
) -> DataFrame:
    """Train on labelled films released before ``training_ends`` and predict a genre for the rest.

    A genre's score is its prior plus the lift of each distinct word in the overview, where lift is
    how much more frequent the genre is among films with that word. Unlike naive Bayes, a film's
    genres do not compete in training. The model is a table, so it keeps the full vocabulary.
    """
    # The genre list is small and fixed, and the model has one column per genre.
    valid_genre_ids = genres.agg(F.collect_set("id").alias("ids")).scalar()
    known_genres = F.array_intersect(distinct_values("genre_ids"), valid_genre_ids)
    words = F.regexp_extract_all(F.lower(F.upper("overview")), F.lit(_WORD_PATTERN), 0)
    has_genre = F.array_size("known") > 0
    is_training = F.coalesce(
        has_genre & (F.col("release_date") < training_ends), F.lit(False)
    )
    overviews_df = films.filter(F.col("overview") != "").withColumn(
        "known", known_genres
    )
    examples_df = materialize(
        overviews_df.select(
            "movie_id",
            "known",
            F.array_distinct(words).alias("words"),
            has_genre.alias("has_genre"),
            is_training.alias("learnable"),
        )
    )
    training_df = examples_df.filter("learnable")
    inference_df = examples_df.filter("NOT learnable")
    priors = _genre_priors(training_df)
    if not priors:
        null_genre = F.lit(None).cast("bigint")
        return inference_df.select(
            "movie_id", "has_genre", null_genre.alias("suggested_genre_id")
        )

    film_words_df = inference_df.select(
        "movie_id", "has_genre", F.explode_outer("words").alias("word")
    )
    film_lifts_df = with_word_lifts(film_words_df, _word_lifts(training_df, priors))
    scores_sql = ", ".join(
        f"struct({prior}D + coalesce(sum(lift_{i}), 0) AS score, {genre_id}L AS genre_id)"
        for i, (genre_id, prior) in enumerate(priors.items())
    )
    top_genre = F.expr(f"array_max(array({scores_sql})).genre_id")
    return film_lifts_df.groupBy("movie_id", "has_genre").agg(
        top_genre.alias("suggested_genre_id")
    )


def with_word_lifts(film_words_df: DataFrame, lifts_df: DataFrame) -> DataFrame:
    """Left-join the lifts by word, using a broadcast join if they fit and a salted join otherwise.

    Broadcasting allows per-film sums to be partially aggregated before the shuffle.
    """
    lifts_df, vocabulary_size = materialize_counted(lifts_df)
    if vocabulary_size * len(lifts_df.columns) <= MAX_BROADCAST_LIFTS:
        return film_words_df.join(F.broadcast(lifts_df), "word", "left")
    return salted_join(film_words_df, lifts_df, "word", "left")


def _genre_priors(training_df: DataFrame) -> dict[int, float]:
    """Return the fraction of training films labelled with each observed genre."""
    film_genres_df = training_df.select(
        F.posexplode("known").alias("position", "genre_id")
    )
    counts_df = film_genres_df.groupBy("genre_id").agg(
        F.count("*"), F.count_if(F.col("position") == 0)
    )
    genre_counts = counts_df.collect()
    film_count = sum(first_genre_count for _, _, first_genre_count in genre_counts)
    return {genre_id: count / film_count for genre_id, count, _ in sorted(genre_counts)}


def _word_lifts(training_df: DataFrame, priors: Mapping[int, float]) -> DataFrame:
    """Compute the smoothed lift, P(genre | word) - P(genre), for each word and genre."""
    flag_exprs = (
        f"array_contains(known, {genre_id}L) AS has_{i}"
        for i, genre_id in enumerate(priors)
    )
    lift_exprs = (
        F.expr(
            f"(count_if(has_{i}) - count(*) * {prior}D) / (count(*) + {PRIOR_FILMS}) lift_{i}"
        )
        for i, prior in enumerate(priors.values())
    )
    labelled_df = training_df.selectExpr("words", *flag_exprs)
    return (
        labelled_df.withColumn("word", F.explode("words"))
        .groupBy("word")
        .agg(*lift_exprs)
    )


def genre_suggestion(
    spark: SparkSession, data_dir: str, training_ends: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Suggest a genre for films with an overview that are unlabelled or past the training cutoff."""
    tables = open_tables(spark, data_dir)
    films = get_unique_films(tables.read("raw_movies"))
    return suggest_genres(films, tables.read("raw_genres"), training_ends)
