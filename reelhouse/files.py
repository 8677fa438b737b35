"""Helpers for Hadoop-compatible file systems: HDFS, object stores and local disk.

This module only reads and writes small metadata files and never deletes anything.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A fully qualified directory path. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._file_system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._location = self._file_system.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def __contains__(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted child names, excluding hidden entries as Spark does."""
        if not self.exists():
            return []
        children = self._file_system.listStatus(self._location)
        names = (child.getPath().getName() for child in children)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(
                self._java("org.apache.commons.io.IOUtils").toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if name in self or not self._file_system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def move_to(self, target: Folder, name: str) -> None:
        """Move a child to ``target`` on the same file system, unless it already exists there."""
        if not target.exists():
            self._file_system.mkdirs(target._location)
        if not (
            name in target
            or self._file_system.rename(self._child(name), target._child(name))
        ):
            raise OSError(f"{self.path}/{name} could not be moved to {target.path}")

    def _child(self, name: str) -> Any:
        return self._location.suffix(f"/{name}")

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark.sparkContext._jvm, class_name)


class Journal:
    """An append-only log of small, immutable JSON records, numbered consecutively from 1."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def last_number(self) -> int:
        """Return the latest record number, or 0 if the journal is empty.

        Streams append a record per batch, so use exponential search instead of listing every file.
        """

        def is_missing(number: int) -> bool:
            return self._name(number) not in self._folder

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, number: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(self._name(number)))

    def write(self, number: int, record: dict[str, Any]) -> None:
        self._folder.create_text(self._name(number), json.dumps(record))

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"
