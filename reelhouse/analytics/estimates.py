"""Approximate aggregations that use mergeable sketches to avoid shuffling every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.analytics.films import get_films_with_release_date, genre_names
from reelhouse.defaults import POPULARITY_THRESHOLD
from reelhouse.functions.dates import decade
from reelhouse.inputs import open_tables
from reelhouse.operators.skew import salted_join
from reelhouse.plans import silver
from reelhouse.sinks.versioned import VersionedTable
from reelhouse.sinks.warehouse import SILVER, Warehouse
from reelhouse.sources.exports import get_exported_films

# 2^13 HyperLogLog (HLL) registers give a standard error of about 1.2% at 4 KB per sketch.
SKETCH_PRECISION = 13
# The quantile rank error is at most 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000

PERMILLES = (500, 750, 900, 950, 990, 999)
REACH_WINDOW_DAYS = {"day_estimate": 1, "week_estimate": 7, "month_estimate": 30}


def estimate_distinct_actors(
    films: DataFrame, credits: DataFrame, genres: DataFrame
) -> DataFrame:
    """Estimate the number of distinct actors by genre, decade and gender.

    HLL sketches ignore duplicates, so multiple roles and repeated genres need no deduplication.
    """
    cast = silver.CAST.rows(credits).select("movie_id", "actor_id", "gender").dropna()
    film_attributes = films.select(
        "movie_id", "genre_ids", decade("release_date").alias("decade")
    )
    actor_genres = salted_join(cast, film_attributes, "movie_id").withColumn(
        "genre_id", F.explode("genre_ids")
    )
    actor_estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg("actor_id", SKETCH_PRECISION)
    )
    return (
        actor_genres.join(genre_names(genres), "genre_id")
        .groupBy("genre_name", "decade", "gender")
        .agg(actor_estimate.alias("actor_estimate"))
    )


def estimate_popularity_quantiles(
    export_lines: DataFrame,
    permilles: Sequence[int] = PERMILLES,
    threshold: float = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Estimate popularity quantiles per export file and count the lines that meet ``threshold``."""
    probabilities = [permille / 1000 for permille in permilles]
    export_stats = (
        get_exported_films(export_lines)
        .filter(F.col("popularity").isNotNull())
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("popularity") >= threshold).alias("at_floor_count"),
            F.percentile_approx("popularity", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    return export_stats.select("*", F.posexplode("estimates")).select(
        "file_name",
        F.lit(list(permilles))[F.col("pos")].cast("bigint").alias("permille"),
        "line_count",
        "at_floor_count",
        F.col("col").alias("popularity_estimate"),
    )


def write_daily_sketches(table: VersionedTable, entries: DataFrame) -> None:
    """Upsert one HLL sketch of film ids per list and snapshot date."""
    key_cols = ["list_name", "snapshot_date"]
    grouped = entries.filter(F.col("id").isNotNull()).groupBy(*key_cols)
    id_sketch = F.hll_sketch_agg("id", SKETCH_PRECISION)
    table.upsert(
        grouped.agg(F.count("*").alias("entry_count"), id_sketch.alias("ids")), key_cols
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate rolling distinct film counts at each snapshot date, per list and for ``all``.

    Each daily sketch is merged into every window that covers it, so no list entries are read.
    """
    with_rollup = sketches.withColumn(
        "list_name", F.explode(F.array("list_name", F.lit("all")))
    )
    max_age = max(REACH_WINDOW_DAYS.values()) - 1
    exploded = with_rollup.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max_age)))
    )

    def estimate_distinct(days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("ids")))
        )

    window_end = F.date_add("snapshot_date", "age").alias("snapshot_date")
    estimates = exploded.groupBy("list_name", window_end).agg(
        F.sum(F.when(F.col("age") == 0, F.col("entry_count"))).alias("entry_count"),
        *(
            estimate_distinct(days).alias(name)
            for name, days in REACH_WINDOW_DAYS.items()
        ),
    )
    return estimates.filter(F.col("entry_count").isNotNull())


def approx_actors_by_genre_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct actor counts, rather than credit counts, by genre and decade."""
    tables = open_tables(spark, data_dir)
    films = get_films_with_release_date(tables.read("raw_movies"))
    return estimate_distinct_actors(
        films, tables.read("raw_credits"), tables.read("raw_genres")
    )


def approx_export_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's popularity quantiles, to choose a threshold that fits a fetch budget."""
    return estimate_popularity_quantiles(
        open_tables(spark, data_dir).read("id_export_lines")
    )


def approx_list_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of the hot lists and estimate reach from the sketches alone."""
    sketch_table = Warehouse.temporary(spark).table(SILVER, "list_summaries")
    write_daily_sketches(sketch_table, open_tables(spark, data_dir).hot_lists())
    return estimate_reach(sketch_table.read())
