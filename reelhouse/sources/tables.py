"""Access input tables by name, independent of their storage location."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.sources.schemas import HOT_LISTS, TABLE_SCHEMAS


class TableLocation(NamedTuple):
    """Metadata needed to read a Parquet table or register it in the catalog.

    ``changes`` lists delta folders, oldest first, whose rows replace those in ``path`` by ``key``.
    """

    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    changes: tuple[str, ...] = ()
    key: tuple[str, ...] = ()


class Tables(ABC):
    """Interface to the input tables used by models and reports."""

    @abstractmethod
    def locate(self, name: str) -> TableLocation: ...

    @abstractmethod
    def read(self, name: str) -> DataFrame: ...

    def hot_lists(self, names: Iterable[str] = HOT_LISTS) -> DataFrame:
        """Union the given hot lists, tagging each row with its ``list_name``."""
        return union_all(
            self.read(f"raw_{name}").select(F.lit(name).alias("list_name"), "*")
            for name in names
        )


class SourceTables(Tables):
    """Reads from a folder with one ``<table>.parquet`` file or subfolder per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def locate(self, name: str) -> TableLocation:
        return TableLocation(f"{self.folder}/{name}.parquet", TABLE_SCHEMAS[name])

    def read(self, name: str) -> DataFrame:
        location = self.locate(name)
        return self.spark.read.schema(location.schema).parquet(location.path)


class OverlayTables(Tables):
    """Reads the tables in ``names`` from ``overlay`` and all others from ``base``."""

    def __init__(self, base: Tables, overlay: Tables, names: Iterable[str]) -> None:
        self._base = base
        self._holders = dict.fromkeys(names, overlay)

    def locate(self, name: str) -> TableLocation:
        return self._holders.get(name, self._base).locate(name)

    def read(self, name: str) -> DataFrame:
        return (
            self._holders.get(name, self._base)
            .read(name)
            .select(*TABLE_SCHEMAS[name].names)
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return a column's distinct non-null dates, sorted. Low cardinality makes collecting safe."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())
