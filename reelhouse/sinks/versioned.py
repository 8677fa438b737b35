"""Versioned tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new rows, so a failed job loses the data
and a job cannot read the table it overwrites. Here each write goes to a new folder, which a small
journal entry then commits as the next version. An upsert writes only the changed rows; full
rewrites are left to compaction, which runs separately from loads.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.files import Folder, Journal
from reelhouse.sinks.changes import (
    TOMBSTONE_COLUMN,
    build_key_range_filter,
    merged_sql,
    latest_changes_sql,
)
from reelhouse.sources.tables import TableLocation

logger = logging.getLogger(__name__)

# Tiered compaction fan-in: this many change sets in one tier are merged into one in the next.
# This limits both the number of folders readers scan and write amplification.
FOLDED_AT_ONCE = 8


class MissingTableError(LookupError):
    """Raised when a required table has not been written or has no published version."""


@dataclass(frozen=True)
class Version:
    """A table snapshot: the base folder ``contents`` plus the ordered change sets in ``upserts``.

    ``turns`` is the number of upserts those change sets represent.

    ``labels`` identify the run or batch that produced the version. They are committed atomically
    with the data, so a restarted job can use them as a checkpoint.
    """

    contents: str
    schema: dict[str, Any]
    upserts: Sequence[str] = ()
    key: Sequence[str] = ()
    turns: int = 0
    number: int = 0
    labels: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A versioned Parquet table. Concurrent writers are not supported."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._journal = Journal(folder / "versions")

    def version(self, number: int | None = None) -> Version | None:
        """Return the given version (default: latest), or None if nothing has been published."""
        number = number or self._journal.last_number()
        return Version(**self._journal.read(number)) if number else None

    def exists(self) -> bool:
        return self.version() is not None

    def label(self, name: str) -> Any:
        """Return a label from the latest version, or None if the label or version is missing."""
        version = self.version()
        return version.labels.get(name) if version else None

    def read(self, number: int | None = None) -> DataFrame:
        return self.rows(self._published(number))

    def rows(self, version: Version) -> DataFrame:
        """Read a published or staged version."""
        if not version.upserts:
            return self._scan(version, version.contents)
        base, *changes = (
            f"{{in_{name}}}" for name in (version.contents, *version.upserts)
        )
        columns = StructType.fromJson(version.schema).names
        return self._query(version, merged_sql(base, changes, version.key, columns))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return rows matching the materialized integer ``keys``, scanning only their ranges."""
        (column,) = keys.columns
        candidates = self.read().filter(build_key_range_filter(keys, column))
        return candidates.join(keys, column, "left_semi")

    def locate(self) -> TableLocation:
        """Return the storage location of the latest version."""
        version = self._published()
        schema = StructType.fromJson(version.schema)
        changes = map(self._path, version.upserts)
        return TableLocation(
            self._path(version.contents), schema, (), (*changes,), (*version.key,)
        )

    def stage(self, rows: DataFrame) -> Version:
        """Write ``rows`` to a new folder that is invisible to readers until published."""
        folder_name = uuid.uuid4().hex
        rows.write.parquet(self._path(folder_name))
        return Version(folder_name, rows.schema.toNullable().jsonValue())

    def publish(self, staged: Version, **labels: Any) -> None:
        self._commit(staged, self._journal.last_number() + 1, labels)

    def replace(self, rows: DataFrame, **labels: Any) -> None:
        self.publish(self.stage(rows), **labels)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        removed: DataFrame | None = None,
        onto: int | None = None,
        **labels: Any,
    ) -> None:
        """Delete existing rows whose key is in ``rows`` or ``removed``, then insert ``rows``.

        Existing files are not read or rewritten, except to periodically compact change sets.
        ``key`` must be the same in every upsert. ``onto`` is the parent version (default: latest).
        """
        last_number = self._journal.last_number()
        if not last_number:
            self._commit(self.stage(rows.sortWithinPartitions(*key)), 1, labels)
            return
        current = self._published(onto or last_number)
        changes = rows.to(StructType.fromJson(current.schema)).withColumn(
            TOMBSTONE_COLUMN, F.lit(False)
        )
        if removed is not None:
            tombstones = removed.select(*key, F.lit(True).alias(TOMBSTONE_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        upserts = [
            *current.upserts,
            self.stage(changes.sortWithinPartitions(*key)).contents,
        ]
        next_version = replace(
            current, upserts=upserts, key=list(key), turns=current.turns + 1
        )
        tier_writes = next_version.turns
        while tier_writes % FOLDED_AT_ONCE == 0:
            to_compact = [f"{{in_{name}}}" for name in upserts[-FOLDED_AT_ONCE:]]
            compacted = self._query(next_version, latest_changes_sql(to_compact, key))
            upserts[-FOLDED_AT_ONCE:] = [
                self.stage(_cluster_by_key(compacted, key)).contents
            ]
            tier_writes //= FOLDED_AT_ONCE
        self._commit(next_version, last_number + 1, labels)

    def compact(self) -> None:
        """Rewrite the table as a single folder sorted by key, if it has pending upserts."""
        current = self._published()
        if current.upserts:
            staged = self.stage(_cluster_by_key(self.rows(current), current.key))
            self._commit(staged, current.number + 1, current.labels)

    def unused_folders(self) -> list[str]:
        """List data folders unreferenced by the latest version, for a retention policy to expire."""
        current = self._published()
        unused = set((self.folder / "data").names()) - {
            current.contents,
            *current.upserts,
        }
        return sorted(self._path(name) for name in unused)

    def _commit(self, staged: Version, number: int, labels: dict[str, Any]) -> None:
        self._journal.write(
            number, asdict(replace(staged, number=number, labels=labels))
        )
        logger.info("published version %d of %s", number, self.folder.path)

    def _published(self, number: int | None = None) -> Version:
        version = self.version(number)
        if version is None:
            raise MissingTableError(
                f"no table has been published in {self.folder.path}"
            )
        return version

    def _path(self, name: str) -> str:
        return f"{self.folder.path}/data/{name}"

    def _scan(self, version: Version, name: str) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if name != version.contents:
            schema.add(TOMBSTONE_COLUMN, "boolean")
        return self.folder.spark.read.schema(schema).parquet(self._path(name))

    def _query(self, version: Version, sql: str) -> DataFrame:
        """Run SQL with each ``{in_<name>}`` placeholder bound to that data folder of the version."""
        names = (version.contents, *version.upserts)
        return self.folder.spark.sql(
            sql, **{f"in_{n}": self._scan(version, n) for n in names}
        )


def _cluster_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sort by key, then by row hash so that a skewed key can be split across tasks."""
    return rows.orderBy(*key, F.hash(*rows.columns))
