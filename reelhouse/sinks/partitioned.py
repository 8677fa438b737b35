"""Tables loaded in whole partitions, such as daily hot list snapshots."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from reelhouse.files import Folder
from reelhouse.session import create_literal_df
from reelhouse.sources.tables import TableLocation

logger = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 2_000_000


class PartitionedTable:
    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partition_by: tuple[str, ...],
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by
        self.max_rows_per_file = max_rows_per_file

    def exists(self) -> bool:
        return self.folder.exists()

    def locate(self) -> TableLocation:
        return TableLocation(self.folder.path, self.schema, self.partition_by)

    def read(self) -> DataFrame:
        spark = self.folder.spark
        if not self.folder.exists():
            return create_literal_df(spark, [], self.schema)
        return (
            spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .select(*self.schema.names)
        )

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the top-level partitions matching ``values`` without listing files in the others."""
        spark = self.folder.spark
        requested = {f"{self.partition_by[0]}={value}" for value in values}
        paths = [
            f"{self.folder.path}/{name}"
            for name in self.folder.names()
            if name in requested
        ]
        if not paths:
            return create_literal_df(spark, [], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def replace_partitions(
        self,
        df: DataFrame,
        rebalance: bool = True,
        covering: Iterable[Sequence[object]] = (),
    ) -> None:
        """Overwrite only the partitions present in ``df``, so reruns are idempotent.

        ``covering`` lists the values of partitions to truncate if ``df`` has no rows for them.
        Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        Input that was read partition by partition can skip that shuffle.
        """
        covered_partitions = [self._partition(values) for values in covering]
        files_before = [partition.names() for partition in covered_partitions]
        writer = self._writer(df, rebalance).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.folder.path)
        for partition, files in zip(covered_partitions, files_before):
            if files and files == partition.names():
                empty_df = create_literal_df(self.folder.spark, [], self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.mode("overwrite").parquet(partition.path)
        logger.info("replaced partitions of %s", self.folder.path)

    def take_over(self, staging_folder: Folder) -> None:
        """Move staged files into the table. Both must use the same single partition column.

        Each file is either staged or in the table, so retrying after a failure adds no duplicates.
        """
        for partition in staging_folder.names():
            if partition not in self.folder:
                staging_folder.move_to(self.folder, partition)
                continue
            source = staging_folder / partition
            target = self.folder / partition
            for file in source.names():
                source.move_to(target, file)

    def append(self, df: DataFrame) -> None:
        self._writer(df, rebalance=True).mode("append").parquet(self.folder.path)

    def _partition(self, values: Sequence[object]) -> Folder:
        partition_spec = zip(self.partition_by, values, strict=True)
        return self.folder / "/".join(
            f"{column}={value}" for column, value in partition_spec
        )

    def _writer(self, df: DataFrame, rebalance: bool) -> DataFrameWriter:
        df = df.select(*self.schema.names)
        if rebalance:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.option("maxRecordsPerFile", self.max_rows_per_file)
        return writer.partitionBy(*self.partition_by)
