"""The landing zone: raw API responses as JSON files, one folder per endpoint and date.

A fetcher writing individual files (left) and a Spark job writing part files in parallel (right)
produce different layouts. The readers support both::

    movie_ids/movie_ids_2026_06_30.json[.gz]   movie_ids/file_name=movie_ids_2026_06_30.json/part-*
    genres/genres.json                         genres/landing=0000000001/part-*
    movies/2026-07-01/550.json                 movies/load_date=2026-07-01/part-*
    credits/2026-07-01/550.json                credits/load_date=2026-07-01/part-*
    trending/2026-07-04.json                   lists/list_name=trending/snapshot_date=.../part-*
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from reelhouse.files import Folder
from reelhouse.functions.json_text import is_blank, with_json_object
from reelhouse.operators.skew import estimate_input_tasks
from reelhouse.session import create_literal_df
from reelhouse.sources.documents import ENDPOINTS, Endpoint
from reelhouse.sources.schemas import (
    GENRE_SCHEMA,
    HOT_LISTS,
    LANDED_FILE_SCHEMA,
    LANDED_LINE_SCHEMA,
    LIST_ENTRY_SCHEMA,
    TIMESTAMP,
    record,
)

# Spark's default format would truncate timestamps to milliseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

MAX_LINES_PER_PART = 2_000_000

_LANDED_ENTRY_SCHEMA = record(LIST_ENTRY_SCHEMA, loaded_at=TIMESTAMP)


class NothingLandedError(FileNotFoundError):
    """Raised when required files are missing from the landing zone."""


class LandingZone:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    def land_exports(self, lines: DataFrame, compression: str = "gzip") -> None:
        """Write each ID export as part files in line order, since gzip files are not splittable."""
        sort_columns = ("file_name", "line_no")
        sorted_lines = lines.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        writer = _dynamic_overwrite_writer(
            sorted_lines.select("file_name", "line_text"), "file_name"
        )
        writer = writer.option("maxRecordsPerFile", MAX_LINES_PER_PART)
        writer.text((self.root / "movie_ids").path, compression=compression)

    def read_exports(self, latest_only: bool = False) -> DataFrame:
        """Read landed exports as ``file_name``, an orderable ``line_no`` and ``line_text``.

        Each gzip file is decompressed by a single task. If that would leave cores idle, the lines
        are repartitioned before parsing.
        """
        folder = self.root / "movie_ids"
        paths_by_name = {
            child.removeprefix("file_name=").removesuffix(
                ".gz"
            ): f"{folder.path}/{child}"
            for child in folder.names()
        }
        paths = [
            paths_by_name[name]
            for name in sorted(paths_by_name)
            if name.endswith(".json")
        ]
        if not paths:
            raise NothingLandedError(f"no id export has landed in {folder.path}")
        raw_df = self.spark.read.text(
            paths[-1:] if latest_only else paths, recursiveFileLookup=True
        )
        lines = raw_df.select(_export_name(), _line_position(), "value").toDF(
            *LANDED_LINE_SCHEMA.names
        )
        num_gzip_files = sum(file.endswith(".gz") for file in raw_df.inputFiles())
        parallelism = self.spark.sparkContext.defaultParallelism
        if 0 < num_gzip_files < min(parallelism, estimate_input_tasks(raw_df)):
            return lines.repartition(parallelism, "line_no")
        return lines

    def land_genres(self, genres: DataFrame) -> None:
        """Write the genre list as JSON Lines to a new folder, preserving earlier snapshots."""
        folder = self.root / "genres"
        genres.write.json((folder / f"landing={len(folder.names()) + 1:010d}").path)

    def read_genres(self) -> DataFrame:
        """Read the most recently landed genre list."""
        folder = self.root / "genres"
        for name in reversed(folder.names()):
            if name.endswith(".json") or (folder / name / "_SUCCESS").exists():
                return self.spark.read.schema(GENRE_SCHEMA).json(
                    (folder / name).path, mode="FAILFAST"
                )
        raise NothingLandedError(f"no genre list has landed in {folder.path}")

    def land_documents(self, endpoint: Endpoint, files: DataFrame) -> None:
        """Write documents partitioned by ``load_date``, many per file, with bodies unmodified."""
        writer = _dynamic_overwrite_writer(files, "load_date")
        writer.options(**JSON_OPTIONS).json((self.root / endpoint.name).path)

    def require_documents(self, load_date: date) -> None:
        """Raise an error if no endpoint has landed documents for ``load_date``."""
        folders = (
            f
            for endpoint in ENDPOINTS
            for f in self._document_folders(endpoint, load_date)
        )
        if not any(folder.exists() for folder in folders):
            raise NothingLandedError(
                f"no document of {load_date} has landed in {self.root.path}"
            )

    def read_documents(self, endpoint: Endpoint, load_date: date) -> DataFrame:
        """Read the raw documents for ``load_date`` without listing files for other dates.

        Spark skips zero-byte files, so they are treated as missing.
        """
        load_date_col = F.lit(load_date).alias("load_date")
        spark_folder, fetcher_folder = self._document_folders(endpoint, load_date)
        if spark_folder.exists():
            reader = self.spark.read.schema(LANDED_FILE_SCHEMA).options(**JSON_OPTIONS)
            documents = reader.json(spark_folder.path, mode="FAILFAST")
            return documents.select("file_id", load_date_col, "landed_at", "body")
        if fetcher_folder.exists():
            raw_df = self.spark.read.text(
                fetcher_folder.path, wholetext=True, pathGlobFilter="*.json"
            )
            file_id = F.substring_index("_metadata.file_name", ".", 1).try_cast(
                "bigint"
            )
            return raw_df.select(
                file_id.alias("file_id"),
                load_date_col,
                _modified_at("landed_at"),
                raw_df.value.alias("body"),
            )
        return create_literal_df(self.spark, [], LANDED_FILE_SCHEMA)

    def _document_folders(
        self, endpoint: Endpoint, load_date: date
    ) -> tuple[Folder, Folder]:
        folder = self.root / endpoint.name
        return folder / f"load_date={load_date}", folder / str(load_date)

    def land_hot_lists(self, entries: DataFrame) -> None:
        """Write hot list entries as JSON Lines, partitioned by list name and snapshot date."""
        df = entries.select(*_LANDED_ENTRY_SCHEMA.names, "list_name", "snapshot_date")
        writer = _dynamic_overwrite_writer(df, "list_name", "snapshot_date")
        writer.options(**JSON_OPTIONS).json((self.root / "lists").path)

    def hot_list_files(self, days: Iterable[date]) -> dict[str, dict[date, str]]:
        """Return the paths of snapshots landed for ``days``, keyed by list name and then date."""
        paths_by_list: dict[str, dict[date, str]] = {}
        for list_name, day in product(HOT_LISTS, days):
            candidates = (
                f"lists/list_name={list_name}/snapshot_date={day}",
                f"{list_name}/{day}.json",
            )
            if name := next((name for name in candidates if name in self.root), None):
                paths_by_list.setdefault(list_name, {})[
                    day
                ] = f"{self.root.path}/{name}"
        return paths_by_list

    def read_hot_list(self, paths: Iterable[str]) -> DataFrame:
        """Read and parse a hot list's snapshot files. ``entry`` is null for malformed lines."""
        snapshot_date = (
            F.left(_source_file_name(), F.lit(10)).cast("date").alias("snapshot_date")
        )
        lines = self.spark.read.text(list(paths), recursiveFileLookup=True).select(
            F.col("value").alias("line_text"), snapshot_date, _modified_at("landed_at")
        )
        non_blank_lines = lines.filter(~is_blank("line_text"))
        return with_json_object(
            non_blank_lines, "line_text", _LANDED_ENTRY_SCHEMA, "entry"
        )


def _dynamic_overwrite_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_by)


def _source_file_name() -> Column:
    """Return the file name or, for a part file, its path starting at the last partition value."""
    file_name = F.col("_metadata.file_name")
    path_suffix = F.substring_index("_metadata.file_path", "=", -1)
    return F.when(file_name.startswith("part-"), path_suffix).otherwise(file_name)


def _export_name() -> Column:
    return F.concat(F.substring_index(_source_file_name(), ".json", 1), F.lit(".json"))


def _line_position() -> Column:
    """Return a sort key that preserves an export's line order. Longer part numbers sort later."""
    file_name = F.col("_metadata.file_name")
    return F.struct(
        F.octet_length(file_name).alias("digits"),
        file_name.alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )


def _modified_at(alias: str) -> Column:
    local_time = F.col("_metadata.file_modification_time").cast(TIMESTAMP)
    return F.convert_timezone(None, F.lit("UTC"), local_time).alias(alias)
