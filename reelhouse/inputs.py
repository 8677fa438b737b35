"""Report inputs: a directory of source tables, or a warehouse maintained by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelhouse.sinks.bronze import BRONZE_TABLES, BronzeLayer
from reelhouse.sinks.warehouse import BRONZE, Warehouse
from reelhouse.sources.tables import OverlayTables, SourceTables, Tables


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables in ``data_dir``, including the current bronze tables if it is a warehouse."""
    source_tables = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, data_dir)
    return (
        OverlayTables(source_tables, BronzeLayer(warehouse), BRONZE_TABLES)
        if BRONZE in warehouse.root
        else source_tables
    )
