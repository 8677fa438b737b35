"""Parsers for API responses that wrap a list: hot list pages and the genre list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.defaults import LAST_PAGE
from reelhouse.functions.json_text import (
    is_blank,
    with_json_object,
    with_rejection_reason,
)
from reelhouse.sources.schemas import GENRE_LIST_SCHEMA, LIST_PAGE_SCHEMA


def validate_pages(pages: DataFrame, max_page: int = LAST_PAGE) -> DataFrame:
    """Deduplicate and parse page responses, adding ``answer`` and a rejection ``reason``.

    Only rejected responses retain their ``body``.
    """
    page = F.col("answer.page")
    total_pages = F.col("answer.total_pages")
    reason = (
        F.when(is_blank("body"), "empty")
        .when(F.col("answer").isNull(), "malformed")
        .when(page.isNull() | total_pages.isNull(), "not_a_page")
        .when(
            ~page.between(1, F.least(total_pages, F.lit(max_page))), "page_out_of_range"
        )
    )
    deduplicated = pages.dropDuplicates(["response_id"])
    parsed = with_json_object(deduplicated, "body", LIST_PAGE_SCHEMA, "answer")
    return with_rejection_reason(parsed, reason, "body")


def explode_page_entries(validated: DataFrame) -> DataFrame:
    """Explode valid pages into one row per entry, using the page's fetch time as ``loaded_at``."""
    return validated.filter(F.col("reason").isNull()).select(
        "list_name",
        F.inline("answer.results"),
        "snapshot_date",
        F.col("fetched_at").alias("loaded_at"),
    )


def rejected_pages(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull()).drop("answer")


def get_latest_genres(responses: DataFrame) -> DataFrame:
    """Return the genres from the latest parseable response, or no rows if it has no genre list."""
    parsed = with_json_object(responses, "body", GENRE_LIST_SCHEMA, "answer")
    valid_responses = parsed.filter(F.col("answer").isNotNull())
    return (
        valid_responses.orderBy(F.desc("fetched_at"))
        .limit(1)
        .select(F.inline("answer.genres"))
    )
