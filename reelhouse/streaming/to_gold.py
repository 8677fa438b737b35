"""Build the gold trending table from a warehouse fed by both batch loads and streams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelhouse.defaults import AS_OF_DATE
from reelhouse.inputs import open_tables
from reelhouse.jobs import daily, historical, upserts
from reelhouse.plans import gold
from reelhouse.scratch import new_scratch_dir
from reelhouse.session import run_concurrently
from reelhouse.sinks.bronze import LIST_TABLES, BronzeLayer
from reelhouse.sinks.warehouse import GOLD, Warehouse
from reelhouse.sources.documents import MOVIES
from reelhouse.sources.landing import LandingZone
from reelhouse.sources.tables import Tables
from reelhouse.streaming.feeds import replay_tables
from reelhouse.streaming.films import CurrentDocumentUpsert
from reelhouse.streaming.lists import HotListAppender


def refresh_trending(
    feeds: Tables, warehouse: Warehouse, as_of: date = AS_OF_DATE
) -> None:
    """Stream new list entries and movie documents into bronze, then publish the trending table.

    The table is rebuilt from bronze because a movie's new genres also apply to its earlier entries.
    """
    run_concurrently(
        warehouse.spark,
        lambda: HotListAppender(warehouse, "hot_list_tables").run(feeds.hot_lists()),
        lambda: CurrentDocumentUpsert(warehouse, MOVIES).run(
            feeds.read(MOVIES.files_table)
        ),
    )
    gold.refresh_mart(warehouse, BronzeLayer(warehouse), gold.TRENDING_NOW, as_of)


def stream_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load a warehouse, replay the lists and movie files, and return the trending table."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    landing = LandingZone(spark, new_scratch_dir(spark, "landing"))
    run_concurrently(
        spark,
        lambda: upserts.import_table(warehouse, MOVIES, tables.read("raw_movies")),
        lambda: historical.import_genres(warehouse, tables.read("raw_genres")),
        lambda: daily.backfill_days(tables.read("list_pages"), landing, warehouse),
    )
    arrival_cols = {
        **dict.fromkeys(LIST_TABLES, "loaded_at"),
        MOVIES.files_table: "landed_at",
    }
    replay_tables(
        tables, arrival_cols, lambda feeds: refresh_trending(feeds, warehouse)
    )
    return gold.TRENDING_NOW.presented(
        warehouse.table(GOLD, gold.TRENDING_NOW.name).read()
    )
