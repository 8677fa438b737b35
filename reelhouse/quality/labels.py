"""Audits of dashboard display values: genre labels, movie titles and release dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.analytics.films import deduplicate_by_vote_count
from reelhouse.analytics.hot_lists import filter_entries_with_movie_id
from reelhouse.functions.labels import ENGLISH_GENRES, english_genre_sql
from reelhouse.functions.literals import lookup_sql
from reelhouse.inputs import open_tables
from reelhouse.plans import silver

# Cold (slowly changing) fields that also appear in the hot lists.
LISTED_COLD_FIELDS = ("title", "release_date")


def find_genre_label_issues(
    genres_df: DataFrame, movie_genres_df: DataFrame
) -> DataFrame:
    """Return each genre with its movie entry count and its first ``issue``, if any.

    Translation requires an exact match, so a label that differs in case or whitespace appears on
    the dashboard as a separate genre. ``suggested_name`` translates the normalized label.
    """
    translations = {label.lower(): english for label, english in ENGLISH_GENRES.items()}
    labels_df = genres_df.selectExpr(
        "id AS genre_id",
        "name AS label",
        f"{english_genre_sql('name')} AS genre_name",
        f"{lookup_sql('lower(trim(name))', translations, 'NULL')} AS meant",
    )
    counts_df = movie_genres_df.groupBy("genre_id").agg(
        F.count("*").alias("entry_count")
    )
    suggested_name = F.nullif("meant", "genre_name")
    issue = (
        F.when(F.coalesce(F.trim("label"), F.lit("")) == "", "unnamed")
        .when(suggested_name.isNotNull(), "untranslated")
        .when(F.count("*").over(Window.partitionBy("genre_name")) > 1, "shared_name")
        .when(F.col("entry_count") == 0, "unused")
    )
    usage_df = labels_df.join(counts_df, "genre_id", "left").fillna({"entry_count": 0})
    return usage_df.withColumns(
        {"issue": issue, "suggested_name": suggested_name}
    ).drop("meant")


def find_stale_cold_fields(movies_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Find stored titles and release dates that differ from the movie's latest hot list entry.

    The lists are ingested daily, so they reveal updates weeks before the next fetch, including
    updates missing from the change feed. Null or empty list values are ignored.
    """
    fields = LISTED_COLD_FIELDS
    latest_entry = F.max(F.struct("snapshot_date", "loaded_at", *fields)).alias(
        "listed"
    )
    latest_entries_df = (
        filter_entries_with_movie_id(entries_df).groupBy("movie_id").agg(latest_entry)
    )
    deduped_movies_df = deduplicate_by_vote_count(movies_df, *fields)
    stack_args = (
        arg for name in fields for arg in (F.lit(name), name, f"listed.{name}")
    )
    comparison_df = deduped_movies_df.join(latest_entries_df, "movie_id").select(
        "movie_id",
        F.stack(F.lit(len(fields)), *stack_args).alias(
            "field_name", "stored_value", "listed_value"
        ),
        F.col("listed.snapshot_date").alias("listed_on"),
    )
    return comparison_df.filter(
        "listed_value != '' AND NOT listed_value <=> stored_value"
    )


def dq_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unnamed, untranslated, duplicate or unused genres, with affected movie counts."""
    tables = open_tables(spark, data_dir)
    return find_genre_label_issues(
        tables.read("raw_genres"), silver.MOVIE_GENRES.read(tables)
    )


def dq_stale_cold_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report movies whose stored title or release date no longer matches the hot lists."""
    tables = open_tables(spark, data_dir)
    return find_stale_cold_fields(tables.read("raw_movies"), tables.hot_lists())
