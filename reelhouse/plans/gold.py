"""Gold table definitions: inputs, descriptions and dashboard sort order."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelhouse.defaults import AS_OF_DATE
from reelhouse.inputs import open_tables
from reelhouse.operators.ranking import sort_parquet_table
from reelhouse.plans import marts, silver
from reelhouse.plans.silver import SilverModel
from reelhouse.sinks.versioned import MissingTableError
from reelhouse.sinks.warehouse import GOLD, Warehouse
from reelhouse.sources.tables import Tables

ASC, DESC = False, True


@dataclass(frozen=True)
class Mart:
    """A gold table. ``compute`` takes one DataFrame per input, plus the as-of date if ``dated``.

    ``key`` defines the table's grain and is expected to be unique when ``unique_key`` is set.
    """

    name: str
    description: str
    compute: Callable[..., DataFrame]
    inputs: tuple[SilverModel | Mart, ...]
    key: tuple[str, ...]
    unique_key: bool = True
    order: Mapping[str, bool] = field(default_factory=dict)
    dated: bool = False

    def rows(
        self, read_model: Callable[[SilverModel | Mart], DataFrame], as_of: date
    ) -> DataFrame:
        input_dfs = [read_model(model) for model in self.inputs]
        return (
            self.compute(*input_dfs, as_of) if self.dated else self.compute(*input_dfs)
        )

    def silver_models(self) -> set[str]:
        """Return the names of all upstream silver models, including transitive dependencies."""
        return {
            name
            for model in self.inputs
            for name in (
                model.silver_models() if isinstance(model, Mart) else [model.name]
            )
        }

    def presented(self, stored_df: DataFrame) -> DataFrame:
        """Sort the stored table in dashboard order.

        Tables are stored unsorted because files do not preserve row order.
        """
        return sort_parquet_table(stored_df, self.order) if self.order else stored_df


MOVIE_FINANCIALS = Mart(
    "mart_movie_financials",
    "Profit and return on investment of each film with a known budget and revenue.",
    marts.movie_financials,
    (silver.MOVIES,),
    key=("movie_id",),
)
GENRE_PERFORMANCE = Mart(
    "mart_genre_performance",
    "Average budget, revenue, profit and return by genre.",
    marts.genre_performance,
    (MOVIE_FINANCIALS, silver.MOVIE_GENRES, silver.GENRES),
    key=("genre_name",),
    order={"avg_roi": DESC},
)
COMPANY_PERFORMANCE = Mart(
    "mart_company_performance",
    "Revenue and average return of production companies with at least five films.",
    marts.company_performance,
    (MOVIE_FINANCIALS, silver.COMPANIES),
    key=("company_name",),
    order={"avg_roi": DESC},
)
DIRECTOR_PERFORMANCE = Mart(
    "mart_director_performance",
    "Rating, box office and average return of directors with at least three films.",
    marts.director_performance,
    (MOVIE_FINANCIALS, silver.MOVIES, silver.DIRECTORS),
    key=("director_name",),
    order={"avg_roi": DESC},
)
ACTOR_PERFORMANCE = Mart(
    "mart_actor_performance",
    "Credits of each actor in highly rated films and in popular films of the last five years.",
    marts.actor_performance,
    (silver.MOVIES, silver.CAST),
    key=("actor_name", "gender"),
    order={"popular_recent_movies": DESC, "highly_rated_movies": DESC},
    dated=True,
)
DEMOGRAPHICS_BY_GENRE = Mart(
    "mart_demographics_by_genre",
    "Acting credits by genre and gender.",
    marts.demographics_by_genre,
    (silver.CAST, silver.MOVIE_GENRES, silver.GENRES),
    key=("genre_name", "gender"),
    order={"genre_name": ASC, "total_actors": DESC},
)
COUNTRY_PERFORMANCE = Mart(
    "mart_country_performance",
    "Films per country and year, with the number in neither English nor Portuguese.",
    marts.country_performance,
    (silver.MOVIES, silver.COUNTRIES),
    key=("release_year", "country_name"),
    order={"release_year": DESC, "total_movies": DESC},
)
BUDGET_OVER_TIME = Mart(
    "mart_budget_over_time",
    "Average budget and revenue by decade.",
    marts.budget_over_time,
    (silver.MOVIES,),
    key=("decade",),
    order={"decade": DESC},
)
RUNTIME_EVOLUTION = Mart(
    "mart_runtime_evolution",
    "Average running time by decade.",
    marts.runtime_evolution,
    (silver.MOVIES,),
    key=("decade",),
    order={"decade": DESC},
)
RELEASE_SEASONALITY = Mart(
    "mart_release_seasonality",
    "Releases, revenue, popularity and rating by calendar month.",
    marts.release_seasonality,
    (silver.MOVIES,),
    key=("release_month",),
    order={"release_month": ASC},
)
GENRE_BY_DECADE = Mart(
    "mart_genre_by_decade",
    "The most produced genre of each decade.",
    marts.genre_by_decade,
    (silver.MOVIES, silver.MOVIE_GENRES, silver.GENRES),
    key=("decade",),
    order={"decade": DESC},
)
TRENDING_NOW = Mart(
    "mart_trending_now",
    "Trending and popular list entries with the genres of their films.",
    marts.trending_now,
    (silver.TRENDING, silver.POPULAR, silver.MOVIE_GENRES, silver.GENRES),
    key=("list_type", "movie_id", "genre_name"),
    unique_key=False,
    order={"popularity": DESC},
)
ALL_HOT_LISTS = Mart(
    "mart_all_hot_lists",
    "Trending, popular and now-playing list entries with the genres of their films.",
    marts.trending_now,
    (*TRENDING_NOW.inputs, silver.NOW_PLAYING),
    key=TRENDING_NOW.key,
    unique_key=False,
    order=TRENDING_NOW.order,
)

# Marts in the daily build, in dependency order.
MARTS = (
    MOVIE_FINANCIALS,
    GENRE_PERFORMANCE,
    COMPANY_PERFORMANCE,
    DIRECTOR_PERFORMANCE,
    ACTOR_PERFORMANCE,
    DEMOGRAPHICS_BY_GENRE,
    COUNTRY_PERFORMANCE,
    BUDGET_OVER_TIME,
    RUNTIME_EVOLUTION,
    RELEASE_SEASONALITY,
    GENRE_BY_DECADE,
    TRENDING_NOW,
)


def published_marts(warehouse: Warehouse) -> list[Mart]:
    """Return the daily marts with a published version. A mart blocked in every run has none."""
    published = [mart for mart in MARTS if warehouse.table(GOLD, mart.name).version()]
    if not published:
        raise MissingTableError(
            f"no gold table has been published in {warehouse.root.path}"
        )
    return published


def build_from_bronze(
    model: SilverModel | Mart, bronze: Tables, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Build a model as a single query plan over bronze, without storing intermediate models."""
    if isinstance(model, SilverModel):
        return model.read(bronze)
    return model.rows(lambda source: build_from_bronze(source, bronze, as_of), as_of)


def refresh_mart(
    warehouse: Warehouse, bronze: Tables, mart: Mart, as_of: date
) -> DataFrame:
    """Rebuild and publish a gold table directly from bronze, and return it in dashboard order."""
    mart_df = build_from_bronze(mart, bronze, as_of)
    return mart.presented(warehouse.publish(GOLD, mart.name, mart_df, mart.description))


def _refresh_in_temp_warehouse(
    spark: SparkSession, data_dir: str, mart: Mart, as_of: date = AS_OF_DATE
) -> DataFrame:
    return refresh_mart(
        Warehouse.temporary(spark), open_tables(spark, data_dir), mart, as_of
    )


def mart_movie_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish profit and return on investment (ROI) per movie."""
    return _refresh_in_temp_warehouse(spark, data_dir, MOVIE_FINANCIALS)


def mart_genre_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish average budget, revenue, profit and ROI by genre."""
    return _refresh_in_temp_warehouse(spark, data_dir, GENRE_PERFORMANCE)


def mart_company_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish total revenue and average ROI by production company."""
    return _refresh_in_temp_warehouse(spark, data_dir, COMPANY_PERFORMANCE)


def mart_director_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish average rating, total box office and average ROI by director."""
    return _refresh_in_temp_warehouse(spark, data_dir, DIRECTOR_PERFORMANCE)


def mart_actor_performance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Publish each actor's credit counts in highly rated movies and in recent popular movies."""
    return _refresh_in_temp_warehouse(spark, data_dir, ACTOR_PERFORMANCE, as_of)


def mart_demographics_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish acting credit counts by genre and gender."""
    return _refresh_in_temp_warehouse(spark, data_dir, DEMOGRAPHICS_BY_GENRE)


def mart_country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish movie counts by production country and release year."""
    return _refresh_in_temp_warehouse(spark, data_dir, COUNTRY_PERFORMANCE)


def mart_budget_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish average budget and revenue by decade."""
    return _refresh_in_temp_warehouse(spark, data_dir, BUDGET_OVER_TIME)


def mart_runtime_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish average movie runtime by decade."""
    return _refresh_in_temp_warehouse(spark, data_dir, RUNTIME_EVOLUTION)


def mart_release_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish release counts and average revenue, popularity and rating by calendar month."""
    return _refresh_in_temp_warehouse(spark, data_dir, RELEASE_SEASONALITY)


def mart_genre_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the genre with the most movies in each decade."""
    return _refresh_in_temp_warehouse(spark, data_dir, GENRE_BY_DECADE)


def mart_trending_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trending and popular movies with their genres."""
    return _refresh_in_temp_warehouse(spark, data_dir, TRENDING_NOW)


def mart_all_hot_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trending, popular and now-playing movies with their genres."""
    return _refresh_in_temp_warehouse(spark, data_dir, ALL_HOT_LISTS)
