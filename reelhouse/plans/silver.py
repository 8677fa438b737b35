"""Silver models: bronze rows renamed, cast and flattened, published as catalog views.

Models never drop or deduplicate rows. Duplicate and null keys are left to the data quality tests.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.dates import parse_date_sql
from reelhouse.functions.labels import (
    DIRECTOR_JOB,
    PORTUGUESE_GENDERS,
    english_genre_sql,
    gender_label_sql,
)
from reelhouse.functions.literals import literal_sql
from reelhouse.functions.numbers import numeric_sql
from reelhouse.inputs import open_tables
from reelhouse.sinks.warehouse import BRONZE, SILVER, Warehouse
from reelhouse.sources.schemas import TABLE_SCHEMAS
from reelhouse.sources.tables import Tables


@dataclass(frozen=True)
class SilverModel:
    """A projection over each row of ``source``, or each element of its array column ``entries``.

    ``only`` is a ``(field, value)`` equality filter on the array elements. ``key`` holds the
    source id; it is tested for nulls, and also for uniqueness if ``unique_key`` is set.
    """

    name: str
    description: str
    source: str
    columns: Mapping[str, str]
    entries: str | None = None
    only: tuple[str, str] | None = None
    key: str = "movie_id"
    unique_key: bool = False

    def sql(self, relation: str) -> str:
        """Return the model's SQL query over ``relation``."""
        for projection in self._unnesting():
            relation = f"(SELECT {', '.join(projection)} FROM {relation})"
        return f"SELECT {', '.join(self._selection())} FROM {relation} WHERE {self._condition()}"

    def rows(self, df: DataFrame) -> DataFrame:
        """Apply the model to any DataFrame with the columns of its bronze table."""
        for projection in self._unnesting():
            df = df.selectExpr(*projection)
        return df.filter(self._condition()).selectExpr(*self._selection())

    def read(self, tables: Tables) -> DataFrame:
        return self.rows(tables.read(self.source))

    def rows_per_source_row(self) -> str:
        """Return a SQL expression for the output row count per bronze row, without exploding."""
        if not self.entries:
            return "1"
        if self.only:
            field, value = self.only
            array_expr = (
                f"filter({self.entries}.{field}, value -> value = {literal_sql(value)})"
            )
        else:
            array_expr = f"{self.entries}.{self._fields()[0]}"
        return f"coalesce(array_size({array_expr}), 0)"

    def _fields(self) -> list[str]:
        return TABLE_SCHEMAS[self.source][self.entries].dataType.elementType.names

    def _condition(self) -> str:
        return (
            f"{_entry(self.only[0])} = {literal_sql(self.only[1])}"
            if self.only
            else "true"
        )

    def _unnesting(self) -> list[list[str]]:
        """Return the projections that flatten a bronze row into one row per array element.

        Unnesting field by field lets Parquet column pruning skip the fields that a downstream
        query does not use. Exploding the structs would read every field.
        """
        if not self.entries:
            return []
        fields = self._fields()
        return [
            ["id", *(f"{self.entries}.{name} AS entry_{name}" for name in fields)],
            ["*", f"posexplode(entry_{fields[0]}) AS (entry_no, first_field)"],
        ]

    def _selection(self) -> list[str]:
        return [f"{expr} AS `{name}`" for name, expr in self.columns.items()]


def _entry(field: str) -> str:
    return f"entry_{field}[entry_no]"


MOVIES = SilverModel(
    "stg_movies",
    "Film attributes, typed.",
    "raw_movies",
    {
        "movie_id": "id",
        "title": "title",
        "original_title": "original_title",
        "original_language": "original_language",
        "release_date": parse_date_sql("release_date"),
        "budget": numeric_sql("budget"),
        "revenue": numeric_sql("revenue"),
        "runtime": "runtime",
        "vote_average": numeric_sql("vote_average"),
        "vote_count": "vote_count",
        "popularity": numeric_sql("popularity"),
        "status": "status",
    },
    unique_key=True,
)
GENRES = SilverModel(
    "stg_genres",
    "The genres with their English names.",
    "raw_genres",
    {"genre_id": "id", "genre_name": english_genre_sql("name")},
    key="genre_id",
    unique_key=True,
)
MOVIE_GENRES = SilverModel(
    "stg_movie_genres",
    "One row per film and genre listed for it.",
    "raw_movies",
    {"movie_id": "id", "genre_id": _entry("id")},
    entries="genres",
)
CAST = SilverModel(
    "stg_credits_cast",
    "One row per acting credit.",
    "raw_credits",
    {
        "movie_id": "id",
        "actor_id": _entry("id"),
        "actor_name": _entry("name"),
        "gender": gender_label_sql(_entry("gender")),
        "character": _entry("character"),
    },
    entries="cast_members",
)
DIRECTORS = SilverModel(
    "stg_credits_crew",
    "One row per directing credit.",
    "raw_credits",
    {
        "movie_id": "id",
        "crew_id": _entry("id"),
        "crew_name": _entry("name"),
        "gender": gender_label_sql(_entry("gender"), PORTUGUESE_GENDERS),
        "job": _entry("job"),
    },
    entries="crew_members",
    only=("job", DIRECTOR_JOB),
)
COMPANIES = SilverModel(
    "stg_movie_companies",
    "One row per film and production company.",
    "raw_movies",
    {
        "movie_id": "id",
        "company_id": _entry("id"),
        "company_name": _entry("name"),
        "origin_country": _entry("origin_country"),
    },
    entries="production_companies",
)
COUNTRIES = SilverModel(
    "stg_movie_countries",
    "One row per film and production country.",
    "raw_movies",
    {
        "movie_id": "id",
        "country_iso": _entry("iso_3166_1"),
        "country_name": _entry("name"),
    },
    entries="production_countries",
)
LANGUAGES = SilverModel(
    "stg_movie_languages",
    "One row per film and language spoken in it.",
    "raw_movies",
    {
        "movie_id": "id",
        "language_iso": _entry("iso_639_1"),
        "language_name": _entry("name"),
    },
    entries="spoken_languages",
)

_LIST_COLUMNS = {
    "movie_id": "id",
    "title": "title",
    "popularity": numeric_sql("popularity"),
    "vote_average": numeric_sql("vote_average"),
    "vote_count": "vote_count",
    "release_date": parse_date_sql("release_date"),
}
TRENDING = SilverModel(
    "stg_trending",
    "Every entry read from the trending list.",
    "raw_trending",
    _LIST_COLUMNS,
)
POPULAR = SilverModel(
    "stg_popular",
    "Every entry read from the popular list.",
    "raw_popular",
    _LIST_COLUMNS,
)
NOW_PLAYING = SilverModel(
    "stg_now_playing",
    "Every entry read from the theatre list.",
    "raw_now_playing",
    _LIST_COLUMNS,
)

# Upstream dependencies of the gold tables, published and tested by the daily build.
BUILD_MODELS = (
    MOVIES,
    GENRES,
    MOVIE_GENRES,
    CAST,
    DIRECTORS,
    COMPANIES,
    COUNTRIES,
    TRENDING,
    POPULAR,
)
ALL_MODELS = (*BUILD_MODELS, LANGUAGES, NOW_PLAYING)

SOURCE_DESCRIPTION = "Rows as the source sent them."


def publish_view(warehouse: Warehouse, model: SilverModel, source_table: str) -> str:
    """Publish a model as a view over ``source_table`` and return its fully qualified name."""
    query = model.sql(source_table)
    return warehouse.create_view(
        SILVER, model.name, model.columns, query, model.description
    )


def publish_views(
    warehouse: Warehouse, bronze: Tables, models: tuple[SilverModel, ...] = BUILD_MODELS
) -> dict[str, DataFrame]:
    """Register the models' bronze tables in the catalog and publish a view for each model."""
    sources = {
        name: warehouse.register(BRONZE, name, bronze.locate(name), SOURCE_DESCRIPTION)
        for name in dict.fromkeys(model.source for model in models)
    }
    views = {
        model.name: publish_view(warehouse, model, sources[model.source])
        for model in models
    }
    return {name: warehouse.spark.table(view) for name, view in views.items()}


def _published(spark: SparkSession, data_dir: str, model: SilverModel) -> DataFrame:
    views = publish_views(
        Warehouse.temporary(spark), open_tables(spark, data_dir), (model,)
    )
    return views[model.name]


def stg_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie attributes with decimal amounts; invalid release dates become null."""
    return _published(spark, data_dir, MOVIES)


def stg_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre dimension, with Portuguese labels translated to English."""
    return _published(spark, data_dir, GENRES)


def stg_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between movies and genres."""
    return _published(spark, data_dir, MOVIE_GENRES)


def stg_credits_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return acting credits with an English gender label."""
    return _published(spark, data_dir, CAST)


def stg_credits_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return directing credits with a Portuguese gender label."""
    return _published(spark, data_dir, DIRECTORS)


def stg_movie_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between movies and production companies."""
    return _published(spark, data_dir, COMPANIES)


def stg_movie_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between movies and production countries."""
    return _published(spark, data_dir, COUNTRIES)


def movie_languages_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between movies and spoken languages."""
    return _published(spark, data_dir, LANGUAGES)


def stg_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily snapshots of the trending list, with typed columns."""
    return _published(spark, data_dir, TRENDING)


def stg_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily snapshots of the popular list, with typed columns."""
    return _published(spark, data_dir, POPULAR)


def stg_now_playing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily snapshots of the now-playing list, with typed columns."""
    return _published(spark, data_dir, NOW_PLAYING)
