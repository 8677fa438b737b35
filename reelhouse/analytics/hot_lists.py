"""Reports on the hot lists.

A single promoted film can heavily skew a list, so each report first aggregates the entries to
one row per film and day. Per-film window partitions are then bounded by the number of days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.analytics.films import get_film_genres, join_actors
from reelhouse.defaults import AS_OF_DATE
from reelhouse.functions.dates import week_start
from reelhouse.functions.labels import list_label
from reelhouse.functions.lists import concat_distinct_names
from reelhouse.inputs import open_tables
from reelhouse.operators.ranking import calendar_steps, add_row_numbers, top_n_per_group
from reelhouse.operators.skew import lookup_join, salted_join
from reelhouse.sinks.warehouse import GOLD, Warehouse
from reelhouse.sources.schemas import HOT_FIELDS, HOT_LISTS
from reelhouse.sources.tables import Tables, union_all

WINDOW_DAYS = {"week": 7, "month": 30}


def filter_entries_with_movie_id(entries: DataFrame) -> DataFrame:
    """Rename ``id`` to ``movie_id`` and drop entries where it is null."""
    return entries.withColumnRenamed("id", "movie_id").filter(
        F.col("movie_id").isNotNull()
    )


def aggregate_daily_popularity(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the maximum popularity and any ``extra_aggs`` per film and day."""
    grouped = filter_entries_with_movie_id(entries).groupBy("movie_id", "snapshot_date")
    return grouped.agg(F.max("popularity").alias("popularity"), *extra_aggs)


def latest_entry() -> Column:
    """Aggregate to the latest entry by snapshot date and load time, breaking ties by its values."""
    return F.max(
        F.struct(
            "snapshot_date", "loaded_at", "popularity", "vote_count", "vote_average"
        )
    )


def overlay_hot_fields(movies: DataFrame, entries: DataFrame) -> DataFrame:
    """Update each film with the non-null hot fields of its latest entry and add ``hot_date``."""
    valid_entries = filter_entries_with_movie_id(entries).select(
        "movie_id", "snapshot_date", "loaded_at", *HOT_FIELDS
    )
    # Taking the max of a struct requires a sort, so filter to each film's latest date first.
    latest_dates = valid_entries.groupBy("movie_id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    candidates = lookup_join(
        valid_entries, latest_dates, latest_dates.columns, "left_semi"
    )
    latest_entries = candidates.groupBy("movie_id").agg(latest_entry().alias("hot"))
    films = salted_join(
        movies.withColumnRenamed("id", "movie_id"), latest_entries, "movie_id", "left"
    )
    updates = {field: F.coalesce(f"hot.{field}", field) for field in HOT_FIELDS}
    return films.withColumns({**updates, "hot_date": F.col("hot.snapshot_date")}).drop(
        "hot"
    )


def current_charts(tables: Tables) -> DataFrame:
    """Rank the films in each list's latest snapshot, returning one row each with their genres."""
    latest_snapshots = union_all(
        _filter_latest_snapshot(tables.hot_lists([name])) for name in HOT_LISTS
    )
    films = (
        filter_entries_with_movie_id(latest_snapshots)
        .groupBy(
            list_label("list_name").alias("list_type"), "movie_id", "snapshot_date"
        )
        .agg(F.min("title").alias("title"), F.max("popularity").alias("popularity"))
    )
    film_genres = get_film_genres(tables.read("raw_movies"), tables.read("raw_genres"))
    genres = film_genres.groupBy("movie_id").agg(
        concat_distinct_names("genre_name").alias("genre_names")
    )
    charts = add_row_numbers(films, ["list_type"], _popularity_order(), "list_rank")
    return charts.join(genres, "movie_id", "left").select(
        *charts.columns, F.coalesce("genre_names", F.lit("")).alias("genre_names")
    )


def _filter_latest_snapshot(entries: DataFrame) -> DataFrame:
    latest_date = entries.agg(F.max("snapshot_date").alias("latest")).scalar()
    return entries.filter(F.col("snapshot_date") == latest_date)


def get_daily_top_films(entries: DataFrame, limit: int = 1000) -> DataFrame:
    """Return each day's most popular films across all lists, with a membership flag per list."""
    membership_flags = [
        F.bool_or(F.col("list_name") == name).alias(f"in_{name}") for name in HOT_LISTS
    ]
    films = aggregate_daily_popularity(entries, *membership_flags)
    top_films = top_n_per_group(
        films, ["snapshot_date"], _popularity_order(), limit, "day_rank"
    )
    return top_films.select("snapshot_date", "movie_id", "day_rank", *films.columns[2:])


def get_weekly_and_monthly_top_films(
    entries: DataFrame, film_genres: DataFrame, as_of: date, limit: int = 10
) -> DataFrame:
    """Return the most popular films per list and genre for the week and month ending ``as_of``."""
    snapshot_date = F.col("snapshot_date")
    recent_entries = filter_entries_with_movie_id(entries).filter(
        snapshot_date.between(
            F.date_sub(F.lit(as_of), max(WINDOW_DAYS.values()) - 1), F.lit(as_of)
        )
        & F.col("popularity").isNotNull()
    )
    time_spans = F.explode(
        F.create_map(*(F.lit(value) for item in WINDOW_DAYS.items() for value in item))
    )
    age = F.date_diff(F.lit(as_of), snapshot_date).alias("age")
    films = (
        recent_entries.select("*", age, time_spans.alias("time_span", "days"))
        .filter(F.col("age") < F.col("days"))
        .groupBy("time_span", list_label("list_name").alias("list_type"), "movie_id")
        .agg(
            F.max("popularity").alias("peak_popularity"),
            _count_distinct_days("age").alias("days_listed"),
        )
    )
    group_cols = ["time_span", "list_type", "genre_name"]
    order = [F.desc("peak_popularity"), "movie_id"]
    top_films = top_n_per_group(
        films.join(film_genres, "movie_id"), group_cols, order, limit, "genre_rank"
    )
    return top_films.select(
        *group_cols, "genre_rank", "movie_id", "peak_popularity", "days_listed"
    )


def compute_rank_changes(entries: DataFrame) -> DataFrame:
    """Rank one list's films per day and compare each rank with the previous ranked snapshot."""
    valid_entries = filter_entries_with_movie_id(entries).filter(
        F.col("popularity").isNotNull()
    )
    ranked = add_row_numbers(
        aggregate_daily_popularity(valid_entries),
        ["snapshot_date"],
        _popularity_order(),
        "day_rank",
    )
    film_window = Window.partitionBy("movie_id").orderBy("snapshot_date")
    last_seen = F.lag("snapshot_date").over(film_window)
    previous_rank = F.when(
        last_seen == F.col("previous"), F.lag("day_rank").over(film_window)
    )
    with_previous_rank = ranked.join(
        calendar_steps(valid_entries, "snapshot_date"), "snapshot_date"
    ).withColumns({"last_seen": last_seen, "previous_rank": previous_rank})
    places_gained = F.col("previous_rank") - F.col("day_rank")
    movement = (
        F.when(F.col("last_seen").isNull(), "new")
        .when(places_gained.isNull(), "returned")
        .when(places_gained > 0, "up")
        .when(places_gained < 0, "down")
        .otherwise("same")
    )
    return with_previous_rank.select(
        "snapshot_date",
        "movie_id",
        "popularity",
        "day_rank",
        "previous_rank",
        places_gained.alias("places_gained"),
        movement.alias("movement"),
    )


def compute_streaks(entries: DataFrame) -> DataFrame:
    """Find each film's streaks on a list. Days with no snapshot of the list do not end a streak."""
    key_cols = ["list_name", "movie_id"]
    grouped = filter_entries_with_movie_id(entries).groupBy(*key_cols, "snapshot_date")
    daily_entries = grouped.agg(F.max("popularity").alias("popularity")).join(
        calendar_steps(entries, "snapshot_date", ["list_name"]),
        ["list_name", "snapshot_date"],
    )
    # Gaps and islands: the snapshot number minus the film's row number is constant in a streak.
    days_missed = F.col("step") - F.row_number().over(
        Window.partitionBy(*key_cols).orderBy("step")
    )
    streaks = daily_entries.withColumn("days_missed", days_missed).groupBy(
        *key_cols, "days_missed"
    )
    return streaks.agg(
        F.min("snapshot_date").alias("start_date"),
        F.max("snapshot_date").alias("end_date"),
        F.count("*").alias("days_listed"),
        F.max("popularity").alias("peak_popularity"),
        F.bool_or(F.col("next").isNull()).alias("ongoing"),
    ).drop("days_missed")


def momentum(entries: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compute each film's daily popularity relative to its trailing mean, and its votes gained."""
    valid_entries = entries.filter(F.col("popularity").isNotNull())
    films = aggregate_daily_popularity(
        valid_entries, F.max("vote_count").alias("vote_count")
    )
    film_window = Window.partitionBy("movie_id").orderBy("day_no")
    lookback_window = film_window.rangeBetween(-lookback_days, -1)
    preceding_window = film_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_mean = F.avg("popularity").over(lookback_window)
    previous_votes = F.last("vote_count", ignorenulls=True).over(preceding_window)
    return films.withColumn("day_no", F.unix_date("snapshot_date")).select(
        *films.columns,
        F.count("*").over(lookback_window).alias("prior_days"),
        prior_mean.alias("prior_mean"),
        F.try_divide("popularity", prior_mean).alias("momentum"),
        (F.col("vote_count") - previous_votes).alias("votes_gained"),
    )


def compute_weekly_actor_exposure(
    entries: DataFrame, credits: DataFrame, limit: int = 100
) -> DataFrame:
    """Rank each week's top actors by their films' total days listed. Multiple roles count once."""
    week = week_start("snapshot_date").alias("week_start")
    grouped = filter_entries_with_movie_id(entries).groupBy("movie_id", week)
    films = grouped.agg(
        _count_distinct_days("weekday(snapshot_date)").alias("days"),
        F.count("*").alias("entries"),
    )
    actors = (
        join_actors(films, credits)
        .groupBy("week_start", "actor_id")
        .agg(
            F.sum("days").alias("film_days"),
            F.sum("entries").alias("list_entries"),
            F.count("*").alias("movie_count"),
        )
    )
    order = [F.desc("film_days"), F.desc("list_entries"), "actor_id"]
    top_actors = top_n_per_group(actors, ["week_start"], order, limit, "week_rank")
    return top_actors.select("week_start", "actor_id", "week_rank", *actors.columns[2:])


def _popularity_order() -> list[Column]:
    return [F.desc_nulls_last("popularity"), F.asc("movie_id")]


def _count_distinct_days(day_number: str) -> Column:
    """Count distinct day numbers (0 to 63) with a bitmask to avoid a distinct count's shuffle."""
    return F.expr(f"bit_count(bit_or(shiftleft(1L, {day_number})))").cast("bigint")


def hot_fields_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the film table with the latest popularity, rating and votes from the hot lists."""
    tables = open_tables(spark, data_dir)
    movies = tables.read("raw_movies").select(
        "id", "title", "budget", "revenue", *HOT_FIELDS
    )
    films = overlay_hot_fields(movies, tables.hot_lists())
    description = "Films with the hot fields of their newest list entry."
    return Warehouse.temporary(spark).publish(
        GOLD, "movies_current", films, description
    )


def hot_lists_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current trending, popular and now-playing charts."""
    charts = current_charts(open_tables(spark, data_dir))
    description = "The latest day of each hot list, ranked."
    return Warehouse.temporary(spark).publish(
        GOLD, "current_charts", charts, description
    )


def hot_daily_top_thousand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's 1,000 most popular films across the three lists."""
    return get_daily_top_films(open_tables(spark, data_dir).hot_lists())


def hot_week_month_top(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Report the top ten trending and popular films per genre for the trailing week and month."""
    tables = open_tables(spark, data_dir)
    film_genres = get_film_genres(tables.read("raw_movies"), tables.read("raw_genres"))
    return get_weekly_and_monthly_top_films(
        tables.hot_lists(["trending", "popular"]), film_genres, as_of
    )


def trending_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily trending ranks with rank changes, new entries and re-entries."""
    return compute_rank_changes(open_tables(spark, data_dir).read("raw_trending"))


def hot_list_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report films' streaks on the hot lists, such as their time in theatres."""
    return compute_streaks(open_tables(spark, data_dir).hot_lists())


def hot_popularity_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which films are gaining or losing popularity each day."""
    return momentum(open_tables(spark, data_dir).hot_lists())


def trending_actors_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's top 100 actors by exposure on the trending list."""
    tables = open_tables(spark, data_dir)
    return compute_weekly_actor_exposure(
        tables.read("raw_trending"), tables.read("raw_credits")
    )
