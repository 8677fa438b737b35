"""The warehouse's bronze layer and its quarantine tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sinks.partitioned import PartitionedTable
from reelhouse.sinks.versioned import VersionedTable
from reelhouse.sinks.warehouse import BRONZE, QUARANTINE, Warehouse
from reelhouse.sources.documents import ENDPOINTS, Endpoint
from reelhouse.sources.schemas import (
    BIGINT,
    DATE,
    HOT_LIST_SCHEMA,
    HOT_LISTS,
    LANDED_PAGE_SCHEMA,
    STRING,
    record,
)
from reelhouse.sources.tables import TableLocation, Tables

DOCUMENT_TABLES = tuple(endpoint.bronze_table for endpoint in ENDPOINTS)
LIST_TABLES = tuple(f"raw_{list_name}" for list_name in HOT_LISTS)
BRONZE_TABLES = ("raw_movie_ids", "raw_genres", *DOCUMENT_TABLES, *LIST_TABLES)

REJECTED_FILE_SCHEMA = record(
    endpoint=STRING,
    load_date=DATE,
    file_id=BIGINT,
    reason=STRING,
    body_id=BIGINT,
    body=STRING,
)
REJECTED_PAGE_SCHEMA = record(LANDED_PAGE_SCHEMA, reason=STRING)
REJECTED_ENTRY_SCHEMA = record(
    list_name=STRING, snapshot_date=DATE, reason=STRING, line_text=STRING
)


class BronzeLayer(Tables):
    """Cold tables are overwritten or upserted by movie ID; hot lists are partitioned by day."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def cold(self, name: str) -> VersionedTable:
        return self.warehouse.table(BRONZE, name)

    def hot(self, list_name: str) -> PartitionedTable:
        return self.warehouse.partitioned(
            BRONZE, f"raw_{list_name}", HOT_LIST_SCHEMA, "snapshot_date"
        )

    def table(self, name: str) -> PartitionedTable | VersionedTable:
        return (
            self.hot(name.removeprefix("raw_"))
            if name in LIST_TABLES
            else self.cold(name)
        )

    def locate(self, name: str) -> TableLocation:
        return self.table(name).locate()

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def merge_documents(
        self, endpoint: Endpoint, documents: DataFrame, **labels: Any
    ) -> None:
        """Upsert materialized documents by movie ID, skipping any older than the existing rows.

        Requires one document per movie. Existing labels are preserved unless overridden.
        """
        table = self.cold(endpoint.bronze_table)
        if version := table.version():
            existing = table.lookup(documents.select("id")).groupBy("id")
            joined = documents.join(
                existing.agg(F.max("load_date").alias("stored")), "id", "left"
            )
            documents = joined.filter("stored IS NULL OR stored <= load_date").drop(
                "stored"
            )
            labels = {**version.labels, **labels}
        table.upsert(documents, ["id"], **labels)

    def quarantines(self, name: str) -> list[PartitionedTable | VersionedTable]:
        """Return the quarantine tables that hold a bronze table's rejected records."""
        if name in LIST_TABLES:
            return [self.rejected_pages(), self.rejected_entries()]
        if name in DOCUMENT_TABLES:
            return [self.rejected_files()]
        return [self.rejected_lines()] if name == "raw_movie_ids" else []

    def rejected_lines(self) -> VersionedTable:
        return self.warehouse.table(QUARANTINE, "export_lines")

    def rejected_files(self) -> PartitionedTable:
        partition_by = ("endpoint", "load_date")
        return self.warehouse.partitioned(
            QUARANTINE, "documents", REJECTED_FILE_SCHEMA, *partition_by
        )

    def rejected_pages(self) -> PartitionedTable:
        return self.warehouse.partitioned(
            QUARANTINE, "list_pages", REJECTED_PAGE_SCHEMA, "snapshot_date"
        )

    def rejected_entries(self) -> PartitionedTable:
        partition_by = ("list_name", "snapshot_date")
        return self.warehouse.partitioned(
            QUARANTINE, "list_entries", REJECTED_ENTRY_SCHEMA, *partition_by
        )
