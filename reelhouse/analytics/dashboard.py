"""Tables that back the dashboard's filters and film pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.analytics.films import (
    get_films_with_release_date,
    get_film_genres,
    genre_names,
    join_distinct_entries,
    explode_by_genre,
    roles,
    rating_with_min_votes,
    get_unique_films,
)
from reelhouse.defaults import MIN_VOTES
from reelhouse.functions.dates import decade
from reelhouse.functions.lists import distinct_values, concat_distinct_names
from reelhouse.functions.numbers import (
    NUMERIC,
    partial_mean,
    sum_positive,
    weighted_mean,
)
from reelhouse.inputs import open_tables
from reelhouse.operators.ranking import top_n_per_group
from reelhouse.plans import silver
from reelhouse.sinks.warehouse import GOLD, Warehouse
from reelhouse.sources.tables import Tables, union_all

MAX_LEAD_ACTORS = 3


def build_filter_cube(films: DataFrame, genres: DataFrame) -> DataFrame:
    """Aggregate films by every combination of decade, genre and country, where null means all.

    ``CUBE`` over exploded arrays would count a film once per genre in the all-genres rollup.
    Instead, each dimension gets an extra null value for its rollup. Films with identical
    dimension values are pre-aggregated before the explode.
    """
    dimensions = ["decade", "genre_ids", "country_codes"]
    pre_aggregated = (
        films.withColumns(
            {
                "decade": decade("release_date"),
                "genre_ids": F.array_sort(distinct_values("genre_ids")),
                "country_codes": F.array_sort(distinct_values("country_codes")),
                "rating": rating_with_min_votes(),
            }
        )
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("films"),
            sum_positive("budget").alias("budget"),
            sum_positive("revenue").alias("revenue"),
            *partial_mean("rating"),
        )
    )
    exploded = pre_aggregated.withColumn(
        "genre_id", _explode_with_null(F.col("genre_ids"))
    )
    with_genre_names = exploded.join(genre_names(genres), "genre_id", "left").filter(
        F.col("genre_id").isNull() | F.col("genre_name").isNotNull()
    )
    cube_rows = (
        with_genre_names.select(*pre_aggregated.columns, "genre_name")
        .distinct()
        .withColumn("country_iso", _explode_with_null(F.col("country_codes")))
        .withColumn("decade_or_all", _explode_with_null(F.array("decade")))
    )
    return cube_rows.groupBy(
        F.col("decade_or_all").alias("decade"), "genre_name", "country_iso"
    ).agg(
        F.sum("films").alias("total_movies"),
        F.sum("budget").cast(NUMERIC).alias("total_budget"),
        F.sum("revenue").cast(NUMERIC).alias("total_revenue"),
        weighted_mean("rating").alias("avg_rating"),
    )


def _explode_with_null(values: Column) -> Column:
    return F.explode(F.concat(values, F.array(F.lit(None))))


def build_film_profiles(tables: Tables) -> DataFrame:
    """Build one wide row per film, aggregating each input to film level before joining."""
    movies = tables.read("raw_movies")
    credits = tables.read("raw_credits")
    directors = silver.DIRECTORS.rows(credits).select("movie_id", "crew_name").dropna()
    trending_by_film = tables.read("raw_trending").groupBy(
        F.col("id").alias("movie_id")
    )
    film_aggregates = [
        get_film_genres(movies, tables.read("raw_genres"))
        .groupBy("movie_id")
        .agg(concat_distinct_names("genre_name").alias("genre_names")),
        directors.groupBy("movie_id").agg(
            concat_distinct_names("crew_name").alias("director_names")
        ),
        _get_lead_actors(credits),
        roles(credits).groupBy("movie_id").agg(F.count("*").alias("cast_size")),
        trending_by_film.agg(F.count_distinct("snapshot_date").alias("trending_days")),
    ]
    year = F.year("release_date").cast("bigint").alias("release_year")
    profiles = get_unique_films(movies).select("movie_id", "title", year)
    for aggregate in film_aggregates:
        profiles = profiles.join(aggregate, "movie_id", "left")
    name_defaults = dict.fromkeys(("genre_names", "director_names", "lead_actors"), "")
    return profiles.fillna({**name_defaults, "cast_size": 0, "trending_days": 0})


def _get_lead_actors(credits: DataFrame) -> DataFrame:
    """Return each film's top-billed distinct actor names, across all of its credit rows."""
    # Slicing early is safe: a name outside its row's top distinct names cannot lead the film.
    names = F.col("names")
    top_billed = F.slice(distinct_values(names), 1, MAX_LEAD_ACTORS)
    cast_lists = credits.select(
        F.col("id").alias("movie_id"), F.col("cast_members.name").alias("names")
    )
    billing_positions = (
        cast_lists.filter(F.col("movie_id").isNotNull())
        .select("movie_id", "names", F.explode(top_billed).alias("name"))
        .groupBy("movie_id", "name")
        .agg(F.min(F.array_position(names, F.col("name"))).alias("position"))
    )
    leads = top_n_per_group(
        billing_positions, ["movie_id"], ["position", "name"], MAX_LEAD_ACTORS, "place"
    )
    sorted_names = F.sort_array(F.collect_list(F.struct("place", "name")))["name"]
    return leads.groupBy("movie_id").agg(
        F.array_join(sorted_names, "|").alias("lead_actors")
    )


def compute_rating_breakdowns(tables: Tables, min_votes: int = MIN_VOTES) -> DataFrame:
    """Average ratings by month, decade and genre, and director, with and without ``min_votes``."""
    rated_films = get_unique_films(tables.read("raw_movies")).filter(
        F.col("vote_average").isNotNull()
    )
    with_release_date = rated_films.filter(F.col("release_date").isNotNull())
    vote_cols = ("vote_average", "vote_count")
    film_genres = explode_by_genre(
        with_release_date, tables.read("raw_genres"), "release_date", *vote_cols
    )
    director_names = (
        silver.DIRECTORS.read(tables).select("movie_id", "crew_name").dropna()
    )
    film_directors = join_distinct_entries(
        rated_films.select("movie_id", *vote_cols), director_names
    )
    breakdowns = {
        "month": (with_release_date, F.month("release_date"), F.lit("")),
        "decade_genre": (film_genres, decade("release_date"), F.col("genre_name")),
        "director": (film_directors, F.lit(0), F.col("crew_name")),
    }
    breakdown_rows = union_all(
        films.select(
            F.lit(breakdown).alias("breakdown"),
            period.cast("bigint").alias("period_no"),
            label.alias("label"),
            *vote_cols,
        )
        for breakdown, (films, period, label) in breakdowns.items()
    )
    rating_stats = breakdown_rows.groupBy("breakdown", "period_no", "label").agg(
        F.count(rating_with_min_votes(min_votes)).alias("rated_movies"),
        F.avg(rating_with_min_votes(min_votes)).alias("avg_rating"),
        F.count("*").alias("all_movies"),
        F.avg("vote_average").alias("avg_rating_all"),
    )
    return rating_stats.filter(F.col("rated_movies") > 0)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish totals for the decade, genre and country filters without double-counting films."""
    tables = open_tables(spark, data_dir)
    cube = build_filter_cube(
        get_films_with_release_date(tables.read("raw_movies")),
        tables.read("raw_genres"),
    )
    description = "Totals by decade, genre and country; null means all."
    return Warehouse.temporary(spark).publish(GOLD, "dashboard_cube", cube, description)


def movie_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per film with its genres, directors, lead actors and trending day count."""
    profiles = build_film_profiles(open_tables(spark, data_dir))
    description = "One wide row per film."
    return Warehouse.temporary(spark).publish(
        GOLD, "movie_profiles", profiles, description
    )


def ratings_min_votes(
    spark: SparkSession, data_dir: str, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Report mean ratings filtered by ``min_votes`` alongside the gold tables' unfiltered means."""
    return compute_rating_breakdowns(open_tables(spark, data_dir), min_votes)
