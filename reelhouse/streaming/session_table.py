"""Table-backed stream sessionization that never drops late events.

Spark's session windows drop events behind the watermark, so a lagging feed loses rows. Here the
watermark only determines when a session moves from the small open-sessions table to the
finished-sessions table. A late event still reopens the sessions it affects.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.functions.dates import utc_instant
from reelhouse.functions.numbers import floor_div
from reelhouse.scratch import materialize, scratch_scope
from reelhouse.session import create_literal_df
from reelhouse.sinks.warehouse import OPERATIONS, Warehouse
from reelhouse.sources.tables import union_all
from reelhouse.streaming.feeds import process_available

# Timestamps in table labels are epoch microseconds. This sentinel precedes any real timestamp.
_MIN_TIMESTAMP_MICROS = -(2**62)
_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class SessionSpec:
    """Defines sessions of events that share a ``key`` and are at most ``gap`` apart.

    ``patience`` is the watermark delay. ``span`` names the session start and end columns in
    ``schema``. ``figures`` maps each metric column to the aggregate function that merges it, and
    ``derived`` maps the remaining columns to SQL expressions.
    """

    name: str
    description: str
    schema: StructType
    key: Sequence[str]
    span: tuple[str, str]
    figures: Mapping[str, Callable[[str], Column]]
    gap: timedelta
    patience: timedelta
    derived: Mapping[str, str] = field(default_factory=dict)


class SessionTable:
    """Stores open and finished sessions in separate tables.

    The open table is committed last; its labels record the batch ID and finished table version.
    """

    def __init__(self, warehouse: Warehouse, kind: SessionSpec) -> None:
        self._warehouse = warehouse
        self._kind = kind
        self._first, self._last = kind.span
        self._gap = kind.gap // _MICROSECOND
        self._finished = warehouse.table(OPERATIONS, kind.name)
        self._open = warehouse.table(OPERATIONS, f"open_{kind.name}")
        self._checkpoint = warehouse.folder(OPERATIONS, f"checkpoints/{kind.name}")

    def run(self, events_df: DataFrame) -> None:
        """Sessionize new events. Requires key, metric, ``event_time`` and ``arrival`` columns."""
        process_available(events_df, self.add_batch, self._checkpoint)
        self._show()

    @scratch_scope()
    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._state()
        if batch_id <= state["batch"]:
            return
        # Events in a gap-sized bucket share a session, so hot keys aggregate before the shuffle.
        time_bucket = floor_div(
            _to_epoch_micros("event_time"), max(self._gap, 1)
        ).alias("slot")
        intervals_df = batch_df.withColumns(
            dict.fromkeys(self._kind.span, F.col("event_time"))
        )
        by_bucket = intervals_df.groupBy(*self._kind.key, time_bucket)
        partials_df = materialize(
            by_bucket.agg(*self._merges(), F.max("arrival").alias("arrival"))
        )
        min_event_time, max_arrival = partials_df.agg(
            F.min(_to_epoch_micros(self._first)), F.max(_to_epoch_micros("arrival"))
        ).first()
        if max_arrival is None:
            return

        session_dfs = [partials_df, self.still_open()]
        reopened_df = None
        if min_event_time - self._gap < state["finished_before"]:
            late_df = partials_df.filter(
                _to_epoch_micros(self._first) - self._gap < state["finished_before"]
            )
            recent_df = self.finished().filter(
                F.col(self._last) >= _micros_to_timestamp(min_event_time - self._gap)
            )
            reopened_df = materialize(
                recent_df.join(late_df, list(self._kind.key), "left_semi")
            )
            session_dfs.append(reopened_df)
        sessions_df = materialize(self._merged(session_dfs))

        watermark = max(
            state["horizon"],
            max_arrival - self._kind.patience // _MICROSECOND - self._gap,
        )
        self._store(
            sessions_df,
            watermark,
            reopened_df,
            {**state, "batch": batch_id, "horizon": watermark},
        )

    def close(self) -> None:
        """Finalize all open sessions, e.g. at the end of a feed. Later events may reopen them."""
        open_df = self.still_open()
        (max_end_time,) = open_df.agg(F.max(_to_epoch_micros(self._last))).first()
        if max_end_time is not None:
            self._store(open_df, max_end_time + 1, None, self._state())
            self._show()

    def finished(self) -> DataFrame:
        version = self._state()["version"]
        return self._finished.read(version) if version else self._nothing()

    def still_open(self) -> DataFrame:
        return self._open.read() if self._open.exists() else self._nothing()

    def finished_and_open(self) -> DataFrame:
        return self.finished().unionByName(self.still_open())

    def _state(self) -> dict[str, Any]:
        """Return the last committed state.

        A newer version of the finished table is a compaction if its stamp matches the open
        table's. Otherwise it comes from a failed attempt and is ignored.
        """
        if (open_version := self._open.version()) is None:
            return {
                "batch": -1,
                "horizon": _MIN_TIMESTAMP_MICROS,
                "finished_before": _MIN_TIMESTAMP_MICROS,
                "version": 0,
            }
        finished_version = self._finished.version()
        if finished_version.labels["stamp"] == open_version.labels["stamp"]:
            return {**open_version.labels, "version": finished_version.number}
        return open_version.labels

    def _merges(self) -> list[Column]:
        agg_funcs = {self._first: F.min, self._last: F.max, **self._kind.figures}
        return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def _merged(self, session_dfs: Sequence[DataFrame]) -> DataFrame:
        """Merge partial sessions that share a key and are at most one gap apart.

        Each key has only a few rows per time bucket, so the time range bounds its window partition.
        """
        spec = self._kind
        partials_df = union_all(
            df.select(*spec.key, *spec.span, *spec.figures) for df in session_dfs
        )
        key_window = Window.partitionBy(*spec.key).orderBy(*spec.span)
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        idle_micros = _to_epoch_micros(self._first) - F.max(
            _to_epoch_micros(self._last)
        ).over(preceding_window)
        flagged_df = partials_df.withColumn("begins", idle_micros > self._gap)
        numbered_df = flagged_df.withColumn(
            "session", F.count_if("begins").over(key_window)
        )
        sessions_df = numbered_df.groupBy(*spec.key, "session").agg(*self._merges())
        derived_cols = {name: F.expr(sql) for name, sql in spec.derived.items()}
        return sessions_df.withColumns(derived_cols).select(*spec.schema.names)

    def _store(
        self,
        sessions_df: DataFrame,
        cutoff: int,
        reopened_df: DataFrame | None,
        state: dict[str, Any],
    ) -> None:
        """Write sessions ending before ``cutoff`` to the finished table and keep the rest open."""
        is_finished = _to_epoch_micros(self._last) < cutoff
        finished_df = sessions_df.filter(is_finished)
        key_cols = [*self._kind.key, self._first]
        commit_id = state["stamp"] = uuid.uuid4().hex
        if state["version"]:
            self._finished.upsert(
                finished_df,
                key_cols,
                removed=reopened_df,
                onto=state["version"],
                stamp=commit_id,
            )
        else:
            self._finished.replace(finished_df, stamp=commit_id)
        state["version"] = self._finished.version().number
        state["finished_before"] = max(state["finished_before"], cutoff)
        self._open.replace(sessions_df.filter(~is_finished), **state)

    def _show(self) -> None:
        if self._finished.exists():
            self._warehouse.show(self._finished, self._kind.description)

    def _nothing(self) -> DataFrame:
        return create_literal_df(self._warehouse.spark, [], self._kind.schema)


def _to_epoch_micros(column: str) -> Column:
    return F.unix_micros(utc_instant(column))


def _micros_to_timestamp(micros: int) -> Column:
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 MICROSECOND * {micros}L"
    )
