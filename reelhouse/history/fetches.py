"""Change history of film documents across monthly fetches.

A film has at most one document per fetch, so each window partition has at most one row per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reelhouse.functions.lists import director_values, distinct_values
from reelhouse.inputs import open_tables
from reelhouse.operators.skew import salted_join
from reelhouse.sinks.warehouse import SILVER, Warehouse
from reelhouse.sources.documents import CREDITS, MOVIES
from reelhouse.sources.schemas import HOT_FIELDS, MOVIE_SCHEMA

COLD_FIELDS = ("title", "release_date", "budget", "revenue", "runtime", "status")

_FETCH_KEY = ("movie_id", "load_date")


def build_film_versions(
    documents: DataFrame, fields: Sequence[str] = COLD_FIELDS
) -> DataFrame:
    """Build an SCD Type 2 history of ``fields`` for each film. ``valid_to`` is exclusive."""
    films_df = documents.select(F.col("id").alias("movie_id"), "load_date", *fields)
    tracked_values = F.struct(*fields)
    has_changed = ~tracked_values.eqNullSafe(
        F.lag(tracked_values).over(_fetch_window())
    )
    return (
        films_df.withColumn("differs", has_changed)
        .filter("differs")
        .select(
            "movie_id",
            F.row_number().over(_fetch_window()).cast("bigint").alias("version_no"),
            F.col("load_date").alias("valid_from"),
            F.lead("load_date").over(_fetch_window()).alias("valid_to"),
            *fields,
        )
    )


def compute_change_rates(documents: DataFrame) -> DataFrame:
    """Compute, per fetch and field, the share of refetched films changed since their last fetch."""
    fields = [name for name in MOVIE_SCHEMA.names if name != "id"]
    change_flags = (~F.col(name).eqNullSafe(_previous_value(name)) for name in fields)
    comparison_df = documents.withColumnRenamed("id", "movie_id").select(
        "load_date", _previous_value("load_date").isNotNull(), *change_flags
    )
    counts_df = (
        comparison_df.toDF("load_date", "refetched", *fields)
        .filter("refetched")
        .groupBy("load_date")
        .agg(
            F.count("*").alias("refetched_movies"),
            *(F.count_if(f).alias(f) for f in fields),
        )
    )
    unpivoted_df = counts_df.unpivot(
        counts_df.columns[:2], fields, "field_name", "changed_movies"
    )
    return unpivoted_df.withColumns(
        {
            "change_rate": F.col("changed_movies") / F.col("refetched_movies"),
            "is_hot_field": F.col("field_name").isin(*HOT_FIELDS),
        }
    )


def find_financial_corrections(
    documents: DataFrame, change_events: DataFrame
) -> DataFrame:
    """Return each budget or revenue change with the count of change events between its fetches."""
    comparison_df = documents.withColumnRenamed("id", "movie_id").select(
        "movie_id",
        "load_date",
        _previous_value("load_date").alias("previous_date"),
        _previous_value("budget").alias("old_budget"),
        F.col("budget").alias("new_budget"),
        _previous_value("revenue").alias("old_revenue"),
        F.col("revenue").alias("new_revenue"),
    )
    is_unchanged = F.expr("old_budget <=> new_budget AND old_revenue <=> new_revenue")
    corrections_df = comparison_df.filter(
        F.col("previous_date").isNotNull() & ~is_unchanged
    )

    # Pre-aggregate to limit skew: even the most edited film has only one row per day to join.
    daily_edits_df = change_events.groupBy(
        "id", F.col("changed_at").cast("date").alias("day")
    ).agg(F.count_distinct("changed_at").alias("edits"))
    join_condition = F.expr(
        "id = movie_id AND day >= previous_date AND day < load_date"
    )
    audit_df = (
        corrections_df.join(daily_edits_df, join_condition, "left")
        .groupBy(*corrections_df.columns)
        .agg(F.coalesce(F.sum("edits"), F.lit(0)).alias("notice_count"))
    )
    return audit_df.withColumn("unannounced", F.col("notice_count") == 0)


def diff_credits(documents: DataFrame) -> DataFrame:
    """Return the actors and directors added or removed between consecutive credits documents."""
    ids_by_role = {
        "actor": distinct_values("cast_members.id"),
        "director": distinct_values(director_values("crew_members", "id")),
    }
    films_df = documents.select("id", "load_date", *ids_by_role.values()).toDF(
        *_FETCH_KEY, *ids_by_role
    )
    comparison_df = films_df.select(
        "*",
        _previous_value("load_date").alias("previous_date"),
        *(_previous_value(role).alias(f"old_{role}") for role in ids_by_role),
    ).filter(F.col("previous_date").isNotNull())
    differences = [
        F.struct(
            F.lit(role).alias("credit_role"),
            F.lit(change_type).alias("change_type"),
            F.array_except(left_col, right_col).alias("person_ids"),
        )
        for role in ids_by_role
        for change_type, left_col, right_col in (
            ("added", role, f"old_{role}"),
            ("removed", f"old_{role}", role),
        )
    ]
    changes_df = comparison_df.select(
        *_FETCH_KEY, "previous_date", F.inline(F.array(*differences))
    )
    person_id = F.explode("person_ids").alias("person_id")
    return changes_df.select(
        *_FETCH_KEY, "credit_role", person_id, "change_type", "previous_date"
    )


def join_details_as_of(
    entries: DataFrame, documents: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Join hot list entries to ``fields`` of the latest document landed as of their snapshot date.

    A document is valid from the day it becomes available until any later fetch does. These
    intervals do not overlap, so each entry matches at most one and the large side needs no ranking.
    """
    details_df = documents.select(
        F.col("id").alias("movie_id"),
        "load_date",
        F.greatest("load_date", F.col("landed_at").cast("date")).alias("known_from"),
        *fields,
    )
    later_fetches = _fetch_window().rowsBetween(1, Window.unboundedFollowing)
    intervals_df = details_df.withColumn(
        "known_until", F.min("known_from").over(later_fetches)
    )
    day = F.col("snapshot_date")
    in_interval = (day >= F.col("known_from")) & F.coalesce(
        day < F.col("known_until"), F.lit(True)
    )
    joined_df = salted_join(
        entries, intervals_df, "movie_id", "left", where=in_interval
    )
    return joined_df.select(
        *entries.columns, F.col("load_date").alias("details_date"), *fields
    )


def _fetch_window() -> WindowSpec:
    return Window.partitionBy("movie_id").orderBy("load_date")


def _previous_value(column: str) -> Column:
    return F.lag(column).over(_fetch_window())


def movie_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the versions of each film's cold fields with their validity intervals."""
    files = open_tables(spark, data_dir).read("movie_files")
    versions_df = build_film_versions(MOVIES.only(*COLD_FIELDS).usable(files))
    description = "Versions of the cold film fields over the monthly fetches."
    return Warehouse.temporary(spark).publish(
        SILVER, "movie_versions", versions_df, description
    )


def field_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's change rate between fetches, to check that cold fields rarely change."""
    return compute_change_rates(
        MOVIES.usable(open_tables(spark, data_dir).read("movie_files"))
    )


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile financial corrections against the change feed.

    Incremental refreshes miss any correction that has no change event.
    """
    tables = open_tables(spark, data_dir)
    documents = MOVIES.only("budget", "revenue").usable(tables.read("movie_files"))
    return find_financial_corrections(documents, tables.read("movie_changes"))


def credit_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actors and directors added to or removed from films between monthly fetches."""
    return diff_credits(
        CREDITS.usable(open_tables(spark, data_dir).read("credit_files"))
    )


def trending_as_of_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trending entries with point-in-time film details to reproduce past dashboards."""
    tables = open_tables(spark, data_dir)
    trending_df = tables.read("raw_trending")
    entries = trending_df.select(
        F.col("id").alias("movie_id"), "snapshot_date", "popularity"
    )
    fields = ("budget", "revenue", "status")
    documents = MOVIES.only(*fields).usable(tables.read("movie_files"), "landed_at")
    return join_details_as_of(entries, documents, fields)
