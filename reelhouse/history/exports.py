"""Differences between successive id exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.defaults import POPULARITY_THRESHOLD
from reelhouse.inputs import open_tables
from reelhouse.operators.ranking import calendar_steps
from reelhouse.sources.exports import get_exported_films


def diff_exports(
    lines: DataFrame, popularity_threshold: float = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return the films that were added, removed or crossed the popularity threshold per export.

    Each line is emitted twice: as the new value for its own export and as the old value for the
    next. A single aggregation then replaces a full outer join per pair of exports.
    """
    popularity = F.coalesce("popularity", F.lit(0.0))
    null_double = F.lit(None).cast("double")
    current_file = F.when(F.col("previous").isNotNull(), F.col("file_name"))
    stacked_df = (
        get_exported_films(lines)
        .join(calendar_steps(lines, "file_name"), "file_name")
        .select(
            F.col("id").alias("movie_id"),
            F.stack(
                F.lit(2),
                current_file,
                null_double,
                popularity,
                "next",
                popularity,
                null_double,
            ).alias("file_name", "old", "new"),
        )
    )
    comparison_df = (
        stacked_df.filter(F.col("file_name").isNotNull())
        .groupBy("file_name", "movie_id")
        .agg(F.max("old").alias("old_popularity"), F.max("new").alias("new_popularity"))
    )
    old = F.col("old_popularity")
    new = F.col("new_popularity")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when((old < popularity_threshold) & (new >= popularity_threshold), "rose")
        .when((old >= popularity_threshold) & (new < popularity_threshold), "fell")
    )
    changes_df = comparison_df.select(
        "file_name", "movie_id", change_type.alias("change_type"), old, new
    )
    return changes_df.filter(F.col("change_type").isNotNull())


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report film additions, removals and popularity threshold crossings between exports."""
    return diff_exports(open_tables(spark, data_dir).read("id_export_lines"))
