"""Registry of named streaming jobs, wired to their file-based sources."""

from __future__ import annotations

from collections.abc import Callable

from reelhouse.analytics.films import get_film_genres
from reelhouse.files import Folder
from reelhouse.sinks.bronze import BronzeLayer
from reelhouse.sinks.warehouse import Warehouse
from reelhouse.sources.documents import ENDPOINTS
from reelhouse.sources.schemas import HOT_LISTS
from reelhouse.streaming import lists, sessions
from reelhouse.streaming.feeds import GrowingTables
from reelhouse.streaming.films import CurrentDocumentUpsert
from reelhouse.streaming.to_gold import refresh_trending

INBOX = "hot_list_inbox"


def _run_hot_list_ingest(feeds: GrowingTables, warehouse: Warehouse) -> None:
    lists.HotListIngest(Folder(feeds.spark, feeds.folder) / INBOX, warehouse).run()


def _run_list_dedup(feeds: GrowingTables, warehouse: Warehouse) -> None:
    for list_name in HOT_LISTS:
        lists.ListEntryDeduplicator(warehouse, list_name).run(
            feeds.read(f"raw_{list_name}")
        )


def _run_hot_fields_upsert(feeds: GrowingTables, warehouse: Warehouse) -> None:
    lists.HotFieldsUpsert(warehouse).run(feeds.hot_lists())


def _run_genre_windows(feeds: GrowingTables, warehouse: Warehouse) -> None:
    bronze = BronzeLayer(warehouse)
    movie_genres_df = get_film_genres(
        bronze.read("raw_movies"), bronze.read("raw_genres")
    )
    lists.GenreWeekWindows(warehouse, movie_genres_df).run(feeds.read("raw_trending"))


def _run_document_upsert(feeds: GrowingTables, warehouse: Warehouse) -> None:
    for endpoint in ENDPOINTS:
        CurrentDocumentUpsert(warehouse, endpoint).run(feeds.read(endpoint.files_table))


def _run_fetch_pairing(feeds: GrowingTables, warehouse: Warehouse) -> None:
    sessions.FetchPairing(warehouse).run(feeds)


def _close_fetch_pairing(feeds: GrowingTables, warehouse: Warehouse) -> None:
    _run_fetch_pairing(feeds, warehouse)
    sessions.FetchPairing(warehouse).films.close()


def _run_change_bursts(feeds: GrowingTables, warehouse: Warehouse) -> None:
    sessions.ChangeBurstSessionizer(warehouse).run(feeds.read("movie_changes"))


# Each job processes the files added since its last run, updates its tables and stops.
STREAMS: dict[str, Callable[[GrowingTables, Warehouse], None]] = {
    "ingest": _run_hot_list_ingest,
    "sightings": _run_list_dedup,
    "hot-fields": _run_hot_fields_upsert,
    "genre-windows": _run_genre_windows,
    "documents": _run_document_upsert,
    "trending": refresh_trending,
    "pairing": _run_fetch_pairing,
    "pairing-end": _close_fetch_pairing,
    "bursts": _run_change_bursts,
}
