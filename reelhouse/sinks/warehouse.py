"""Warehouse layout: one folder and one catalog namespace per layer."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from contextlib import suppress
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelhouse.dictionary import COLUMN_DESCRIPTIONS
from reelhouse.files import Folder
from reelhouse.functions.literals import literal_sql
from reelhouse.scratch import new_scratch_dir
from reelhouse.sinks.changes import merged_sql
from reelhouse.sinks.partitioned import PartitionedTable
from reelhouse.sinks.versioned import MissingTableError, VersionedTable
from reelhouse.sources.tables import TableLocation

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
QUARANTINE = "quarantine"
OPERATIONS = "operations"
REPORTS = "reports"
ARCHIVE = "archive"
LAYERS = (BRONZE, SILVER, GOLD, QUARANTINE, OPERATIONS, REPORTS, ARCHIVE)

# Metadata file in a table's folder, used to recreate its catalog entry.
_CATALOG_ENTRY_FILE = "_entry.json"


class Warehouse:
    """Tables stored under ``root`` and registered in the catalog as ``<prefix><layer>.<table>``.

    The files are the source of truth; catalog entries are external and can be rebuilt from them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        default_layer: str = BRONZE,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.prefix = prefix
        self.default_layer = default_layer

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, prefixed to avoid name collisions."""
        return cls(
            spark, new_scratch_dir(spark, "warehouse"), f"run_{uuid.uuid4().hex[:12]}_"
        )

    def namespace(self, layer: str | None) -> str:
        """Return a layer's namespace. Models without a layer use the default layer."""
        return self.prefix + self._layer(layer)

    def folder(self, layer: str | None, name: str) -> Folder:
        return self.root / f"{self._layer(layer)}/{name}"

    def table(self, layer: str | None, name: str) -> VersionedTable:
        return VersionedTable(self.folder(layer, name))

    def partitioned(
        self, layer: str | None, name: str, schema: StructType, *partition_by: str
    ) -> PartitionedTable:
        return PartitionedTable(self.folder(layer, name), schema, partition_by)

    def publish(
        self,
        layer: str | None,
        name: str,
        rows: DataFrame,
        description: str,
        **labels: Any,
    ) -> DataFrame:
        """Overwrite a table, register it in the catalog and return the published data."""
        table = self.table(layer, name)
        table.replace(rows, description=description, **labels)
        return self.spark.table(self.register(layer, name, table.locate(), description))

    def show(self, table: PartitionedTable | VersionedTable, description: str) -> str:
        """Register a warehouse table's current state and save metadata for catalog rebuilds."""
        layer, name = table.folder.path.split("/")[-2:]
        location = table.locate()
        if _CATALOG_ENTRY_FILE not in table.folder:
            entry = {
                "description": description,
                "schema": location.schema.jsonValue(),
                "partition_by": location.partition_by,
            }
            with suppress(FileExistsError):
                table.folder.create_text(_CATALOG_ENTRY_FILE, json.dumps(entry))
        return self.register(layer, name, location, description)

    def register(
        self, layer: str | None, name: str, location: TableLocation, description: str
    ) -> str:
        """Register existing files as an external table and return its qualified name.

        Spark reads a table with a missing folder as empty, so a mistyped path would silently empty
        all downstream tables. Only a partitioned table may lack a folder, until its first load.
        A table with pending changes is registered as a merge-on-read view.
        """
        folder = Folder(self.spark, location.path)
        if not location.partition_by and not folder.exists():
            raise MissingTableError(f"{name} was not found at {folder.path}")
        table = self._full_name(layer, name)
        table_type = self._entry_kind(table)
        if location.changes:
            if table_type == "EXTERNAL":
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            base, *changes = map(_files_sql, (folder.path, *location.changes))
            query = merged_sql(base, changes, location.key, location.schema.names)
            return self.create_view(
                layer, name, location.schema.names, query, description
            )

        path = literal_sql(folder.path)
        comment = literal_sql(description)
        # The catalog lists partition columns last.
        fields = sorted(
            location.schema, key=lambda field: field.name in location.partition_by
        )
        columns = {field.name: field.dataType.simpleString() for field in fields}
        if table_type == "EXTERNAL" and self.spark.table(table).dtypes == list(
            columns.items()
        ):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {path}")
            self.spark.sql(f"COMMENT ON TABLE {table} IS {comment}")
        else:
            if table_type:
                self.spark.sql(
                    f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} IF EXISTS {table}"
                )
            columns_ddl = ", ".join(_column_sql(*column) for column in columns.items())
            partition_columns = ", ".join(location.partition_by)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet "
                + (
                    f"PARTITIONED BY ({partition_columns}) "
                    if partition_columns
                    else ""
                )
                + f"LOCATION {path} COMMENT {comment}"
            )
        if location.partition_by and folder.exists():
            self.spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
        return table

    def register_published(self) -> None:
        """Rebuild the catalog entries of all tables registered through ``publish`` or ``show``."""
        for layer in LAYERS:
            for name in (self.root / layer).names():
                table = self.table(layer, name)
                if _CATALOG_ENTRY_FILE in table.folder:
                    entry = json.loads(table.folder.read_text(_CATALOG_ENTRY_FILE))
                    if partition_by := entry["partition_by"]:
                        schema = StructType.fromJson(entry["schema"])
                        table = self.partitioned(layer, name, schema, *partition_by)
                    self.register(layer, name, table.locate(), entry["description"])
                elif description := table.label("description"):
                    self.register(layer, name, table.locate(), description)

    def compact(self) -> list[str]:
        """Compact all tables with pending upserts and return their names."""
        names = [
            (layer, name) for layer in LAYERS for name in (self.root / layer).names()
        ]
        versions = {name: self.table(*name).version() for name in names}
        pending = [
            name for name, version in versions.items() if version and version.upserts
        ]
        for name in pending:
            self.table(*name).compact()
        self.register_published()
        return [".".join(name) for name in pending]

    def create_view(
        self,
        layer: str | None,
        name: str,
        columns: Iterable[str],
        query: str,
        description: str,
    ) -> str:
        """Create or replace a catalog view and return its qualified name."""
        view = self._full_name(layer, name)
        columns_ddl = ", ".join(map(_column_sql, columns))
        comment = literal_sql(description)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} ({columns_ddl}) COMMENT {comment} AS {query}"
        )
        return view

    def _entry_kind(self, table: str) -> str | None:
        """Return the table type, or None if absent. Reject managed tables, which we never own."""
        if not self.spark.catalog.tableExists(table):
            return None
        table_type = self.spark.catalog.getTable(table).tableType
        if table_type not in ("EXTERNAL", "VIEW"):
            raise ValueError(f"{table} exists and does not belong to this warehouse")
        return table_type

    def _full_name(self, layer: str | None, name: str) -> str:
        namespace = self.namespace(layer)
        if not self.spark.catalog.databaseExists(namespace):
            location = literal_sql((self.root / self._layer(layer)).path)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION {location}"
            )
        return f"`{namespace}`.`{name}`"

    def _layer(self, layer: str | None) -> str:
        return self.default_layer if layer is None else layer.strip()


def _files_sql(path: str) -> str:
    return f"parquet.`{path.replace('`', '``')}`"


def _column_sql(name: str, kind: str = "") -> str:
    """Build the DDL for a table or view column, with its comment from the data dictionary."""
    description = COLUMN_DESCRIPTIONS.get(name)
    return f"`{name}` {kind}" + (
        f" COMMENT {literal_sql(description)}" if description else ""
    )
