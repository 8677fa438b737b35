"""One-time initial load of the id exports and the genre list into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.inputs import open_tables
from reelhouse.plans.catalog import register_loaded_tables
from reelhouse.scratch import new_scratch_dir
from reelhouse.session import cached, run_concurrently
from reelhouse.sinks.bronze import BronzeLayer
from reelhouse.sinks.warehouse import Warehouse
from reelhouse.sources import exports, responses
from reelhouse.sources.landing import LandingZone
from reelhouse.sources.schemas import EXPORT_LINE_SCHEMA
from reelhouse.sources.tables import Tables


def load_history(landing: LandingZone, warehouse: Warehouse) -> None:
    """Overwrite ``raw_movie_ids`` with all exports and ``raw_genres`` with the latest genre list.

    Lines that do not identify a film are quarantined with their export's file name.
    """
    bronze = BronzeLayer(warehouse)
    genres_df = landing.read_genres()
    is_rejected = F.col("reason").isNotNull()
    with cached(
        exports.validate_export_lines(landing.read_exports().drop("line_no"))
    ) as validated_df:
        films_df = validated_df.filter(~is_rejected).select(
            "file_name", *EXPORT_LINE_SCHEMA.names
        )
        rejected_df = validated_df.filter(is_rejected).select(
            "file_name", "reason", "line_text"
        )
        run_concurrently(
            warehouse.spark,
            lambda: bronze.cold("raw_movie_ids").replace(films_df),
            lambda: bronze.rejected_lines().replace(rejected_df),
            lambda: bronze.cold("raw_genres").replace(genres_df),
        )
    register_loaded_tables(warehouse, "raw_movie_ids", "raw_genres")


def import_genres(warehouse: Warehouse, genres_df: DataFrame) -> None:
    """Overwrite ``raw_genres`` with an externally loaded genre list."""
    BronzeLayer(warehouse).cold("raw_genres").replace(genres_df)
    register_loaded_tables(warehouse, "raw_genres")


def land_setup(landing: LandingZone, tables: Tables) -> None:
    """Land the id exports and the latest valid genre list from tables of source responses."""
    run_concurrently(
        landing.spark,
        lambda: landing.land_exports(tables.read("id_export_lines")),
        lambda: landing.land_genres(
            responses.get_latest_genres(tables.read("genre_responses"))
        ),
    )


def historical_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the id exports and the genre list, and return both bronze tables."""
    landing = LandingZone(spark, new_scratch_dir(spark, "landing"))
    warehouse = Warehouse.temporary(spark)
    land_setup(landing, open_tables(spark, data_dir))
    load_history(landing, warehouse)

    bronze = BronzeLayer(warehouse)
    films_df = bronze.read("raw_movie_ids").selectExpr(
        "'raw_movie_ids' AS bronze_table",
        "file_name",
        "id",
        "original_title AS name",
        "popularity",
    )
    genres_df = bronze.read("raw_genres").selectExpr(
        "'raw_genres' AS bronze_table", "id", "name"
    )
    return films_df.unionByName(genres_df, allowMissingColumns=True)
