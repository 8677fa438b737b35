"""Sync the catalog with bronze loads so that silver views expose new rows without a build."""

from __future__ import annotations

from functools import partial

from reelhouse.plans import silver
from reelhouse.session import run_concurrently
from reelhouse.sinks.bronze import BRONZE_TABLES, BronzeLayer
from reelhouse.sinks.warehouse import SILVER, Warehouse

_ALL_MODELS_MARKER = "_all_models"


def register_loaded_tables(warehouse: Warehouse, *names: str) -> None:
    """Register the bronze tables' current versions, quarantine tables and silver views."""
    bronze = BronzeLayer(warehouse)
    models = silver.ALL_MODELS if has_all_models(warehouse) else silver.BUILD_MODELS

    def register_table_and_views(name: str) -> None:
        source = warehouse.show(bronze.table(name), silver.SOURCE_DESCRIPTION)
        for model in models:
            if model.source == name:
                silver.publish_view(warehouse, model, source)

    quarantines = {
        table.folder.path: table for name in names for table in bronze.quarantines(name)
    }
    run_concurrently(
        warehouse.spark,
        *(partial(register_table_and_views, name) for name in names),
        *(
            partial(warehouse.show, table, "What a load refused.")
            for table in quarantines.values()
        ),
    )


def register_all_tables(warehouse: Warehouse) -> None:
    """Register all warehouse tables in a session whose catalog does not contain them yet."""
    warehouse.register_published()
    bronze = BronzeLayer(warehouse)
    register_loaded_tables(
        warehouse, *(name for name in BRONZE_TABLES if bronze.table(name).exists())
    )


def enable_all_models(warehouse: Warehouse) -> None:
    """Publish the languages bridge table and the now-playing list, now and on future loads."""
    if not has_all_models(warehouse):
        (warehouse.root / SILVER).create_text(_ALL_MODELS_MARKER, "")
    register_all_tables(warehouse)


def has_all_models(warehouse: Warehouse) -> bool:
    return _ALL_MODELS_MARKER in warehouse.root / SILVER
