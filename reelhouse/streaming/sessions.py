"""Sessionization jobs: group edits into bursts and pair each movie's details and credits files."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.inputs import open_tables
from reelhouse.sinks.warehouse import Warehouse
from reelhouse.sources.documents import CREDITS, MOVIES
from reelhouse.sources.schemas import BIGINT, DATE, STRING, TIMESTAMP, record
from reelhouse.sources.tables import Tables
from reelhouse.streaming.feeds import replay, replay_tables
from reelhouse.streaming.session_table import SessionSpec, SessionTable

CHANGE_BURST_SPEC = SessionSpec(
    "change_bursts",
    "Finished bursts of edits, after each of which a film is due for a refetch.",
    record(
        movie_id=BIGINT,
        first_change=TIMESTAMP,
        last_change=TIMESTAMP,
        notice_count=BIGINT,
        last_received=TIMESTAMP,
    ),
    key=["movie_id"],
    span=("first_change", "last_change"),
    figures={"notice_count": F.sum, "last_received": F.max},
    gap=timedelta(minutes=30),
    patience=timedelta(days=7),
)
FETCH_PAIRING_SPEC = SessionSpec(
    "fetch_pairing",
    "Each film's details and credits files of a fetch, or one of them that stayed alone.",
    record(
        movie_id=BIGINT,
        load_date=DATE,
        outcome=STRING,
        details_at=TIMESTAMP,
        credits_at=TIMESTAMP,
        first_landed=TIMESTAMP,
        last_landed=TIMESTAMP,
    ),
    key=["movie_id", "load_date"],
    span=("first_landed", "last_landed"),
    figures={"details_at": F.min, "credits_at": F.min},
    gap=timedelta(hours=1),
    patience=timedelta(0),
    derived={
        "outcome": "CASE WHEN credits_at IS NULL THEN 'details_only'"
        " WHEN details_at IS NULL THEN 'credits_only' ELSE 'paired' END"
    },
)


class ChangeBurstSessionizer:
    """Sessionizes change events into bursts. Finished bursts form the refetch queue.

    Events received more than ``max_delay`` after the change are dropped.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        gap: timedelta = CHANGE_BURST_SPEC.gap,
        max_delay: timedelta = CHANGE_BURST_SPEC.patience,
    ) -> None:
        self.bursts = SessionTable(
            warehouse, replace(CHANGE_BURST_SPEC, gap=gap, patience=max_delay)
        )
        self._max_delay = max_delay

    def run(self, changes_df: DataFrame) -> None:
        delay = F.col("received_at") - F.col("changed_at")
        on_time_df = changes_df.filter(
            F.col("id").isNotNull() & (delay <= F.lit(self._max_delay))
        )
        self.bursts.run(
            on_time_df.selectExpr(
                "id AS movie_id",
                "changed_at AS event_time",
                "received_at AS arrival",
                "1L AS notice_count",
                "received_at AS last_received",
            )
        )


class FetchPairing:
    """Pairs each movie's details file with its credits file and reports unmatched files.

    Either feed advances the watermark, so unmatched files are reported even while one endpoint is
    down. If its files were only delayed, paired rows replace the unmatched ones once they arrive.
    """

    def __init__(
        self, warehouse: Warehouse, patience: timedelta = FETCH_PAIRING_SPEC.gap
    ) -> None:
        self.films = SessionTable(warehouse, replace(FETCH_PAIRING_SPEC, gap=patience))

    def run(self, feeds: Tables) -> None:
        """Process new files from both endpoint streams without reading their bodies."""
        details_df, credits_df = (
            feeds.read(endpoint.files_table).selectExpr(
                "file_id AS movie_id",
                "load_date",
                *(
                    f"landed_at AS {name}"
                    for name in ("event_time", "arrival", landed_at_col)
                ),
            )
            for endpoint, landed_at_col in (
                (MOVIES, "details_at"),
                (CREDITS, "credits_at"),
            )
        )
        self.films.run(details_df.unionByName(credits_df, allowMissingColumns=True))

    def read(self, settled_only: bool = False) -> DataFrame:
        """Return one row per pair or unmatched file. ``settled_only`` excludes open sessions."""
        pairings_df = (
            self.films.finished() if settled_only else self.films.finished_and_open()
        )
        return pairings_df.drop(*FETCH_PAIRING_SPEC.span)


def stream_change_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed into bursts of edits, so that a movie is refetched once per burst."""
    job = ChangeBurstSessionizer(Warehouse.temporary(spark))
    replay(open_tables(spark, data_dir).read("movie_changes"), "received_at", job.run)
    return job.bursts.finished_and_open()


def stream_fetch_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the details and credits feeds and flag movies that are missing either file."""
    job = FetchPairing(Warehouse.temporary(spark))
    arrival_cols = dict.fromkeys((MOVIES.files_table, CREDITS.files_table), "landed_at")
    replay_tables(open_tables(spark, data_dir), arrival_cols, job.run)
    job.films.close()
    return job.read(settled_only=True)
