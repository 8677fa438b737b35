"""Full movie ID exports: one JSON line per movie."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.defaults import POPULARITY_THRESHOLD
from reelhouse.functions.json_text import (
    is_blank,
    with_json_object,
    with_rejection_reason,
)
from reelhouse.sources.schemas import EXPORT_LINE_SCHEMA


def validate_export_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate non-blank lines, adding their fields and a rejection ``reason``."""
    parsed = with_json_object(
        lines.filter(~is_blank("line_text")), "line_text", EXPORT_LINE_SCHEMA, "film"
    )
    reason = F.when(F.col("film").isNull(), "malformed").when(
        F.col("film.id").isNull(), "no_id"
    )
    return with_rejection_reason(parsed, reason, "line_text").select(
        *lines.columns, "film.*", "reason"
    )


def get_exported_films(lines: DataFrame) -> DataFrame:
    """Return the parsed export records that have a movie ID."""
    return (
        validate_export_lines(lines)
        .filter(F.col("reason").isNull())
        .drop("line_text", "reason")
    )


def get_latest_export(lines: DataFrame, up_to: date | None = None) -> DataFrame:
    """Return the lines of the latest export. File names embed the date and sort chronologically.

    If ``up_to`` is given, exports dated after it are ignored.
    """
    file_names = lines.select("file_name")
    if up_to is not None:
        export_date = F.regexp_extract("file_name", r"\d{4}_\d\d_\d\d", 0)
        file_names = file_names.distinct().filter(
            export_date <= up_to.isoformat().replace("-", "_")
        )
    latest_file_name = file_names.agg(F.max("file_name").alias("newest")).scalar()
    return lines.filter(F.col("file_name") == latest_file_name)


def worklist(
    lines: DataFrame, popularity_floor: float = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return the movies to fetch: those in an export that meet the popularity threshold.

    Deduplicates by movie ID, keeping the first qualifying line. Missing popularity is treated
    as 0. ``line_no`` may be of any orderable type.
    """
    popular = get_exported_films(lines).filter(
        F.coalesce("popularity", F.lit(0.0)) >= popularity_floor
    )
    first_line = F.min_by(F.struct("popularity", "original_title"), "line_no")
    movies = popular.groupBy("file_name", F.col("id").alias("movie_id")).agg(
        first_line.alias("first_line"), F.count("*").alias("line_count")
    )
    return movies.select("movie_id", "first_line.*", "line_count", "file_name")
