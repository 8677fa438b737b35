"""Small synthetic inputs and hand-computed expected results for each report.

Some JSON bodies and export lines are intentionally malformed.
"""

from __future__ import annotations

import json
from datetime import date, datetime
from typing import NamedTuple

MAY, JUNE, JULY = (date(2026, month, 1) for month in (5, 6, 7))
DAY_1, DAY_2, DAY_3, DAY_4 = (date(2026, 7, day) for day in (1, 2, 3, 4))


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    rows: list[tuple]


def at_noon(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, 12)


def entry(movie_id: int | None, day: date, popularity: float | None, **fields) -> dict:
    metadata = {"snapshot_date": day, "loaded_at": at_noon(day)}
    return {"id": movie_id, "popularity": popularity, **metadata, **fields}


def make_landed_file_row(movie_id: int, day: date, **document) -> dict:
    body = json.dumps({"id": movie_id, **document})
    return {
        "file_id": movie_id,
        "load_date": day,
        "landed_at": at_noon(day),
        "body": body,
    }


def make_export_rows(day: str, *lines: tuple[int, float | None] | str) -> list[dict]:
    serialized_lines = (
        (
            line
            if isinstance(line, str)
            else json.dumps(dict(zip(("id", "popularity"), line)))
        )
        for line in lines
    )
    file_name = f"movie_ids_2026_{day}.json"
    return [
        {"file_name": file_name, "line_no": n, "line_text": text}
        for n, text in enumerate(serialized_lines)
    ]


def answer(response_id: int, list_name: str, day: date, body: str) -> dict:
    metadata = {
        "list_name": list_name,
        "snapshot_date": day,
        "fetched_at": at_noon(day),
    }
    return {"response_id": response_id, **metadata, "body": body}


def ids(*values: int | None) -> list[dict]:
    return [{"id": value} for value in values]


def make_production_countries(*codes: str) -> list[dict]:
    return [{"iso_3166_1": code, "name": code.lower()} for code in codes]


GENRES = [{"id": 1, "name": "Ação"}, {"id": 2, "name": "Drama"}]

# Movie 1 ranks first, drops out for a day and returns. Movie 2 rises and falls. 3 July was not loaded.
LIST_TABLES = {
    "raw_genres": GENRES,
    "raw_movies": [
        {
            "id": 1,
            "title": "One",
            "genres": ids(2, 1, 2),
            "vote_count": 5,
            "vote_average": 6.0,
        },
        {"id": 9, "popularity": 0.5},
    ],
    "raw_credits": [
        {"id": 1, "cast_members": ids(7, 7)},
        {"id": 2, "cast_members": ids(7, 8)},
    ],
    "raw_trending": [
        entry(1, DAY_1, 8.0, vote_count=10),
        entry(1, DAY_1, 6.0),
        entry(2, DAY_1, 4.0),
        entry(2, DAY_2, 2.0),
        entry(1, DAY_4, 12.0, vote_count=25, title="Uno"),
        entry(2, DAY_4, 9.0),
        entry(None, DAY_4, 99.0),
    ],
    "raw_popular": [entry(3, DAY_2, None), entry(2, DAY_2, 5.0)],
}

# Three movies by director 5, plus a duplicated movie that these reports therefore exclude.
ANA = {"id": 7, "name": "Ana", "gender": 1}
BO = {"id": 8, "name": "Bo", "gender": 2}
DIRECTOR_CREW = [
    {"id": 5, "name": "Di", "job": "Director"},
    {"id": 6, "job": "director"},
]
FACT_COLUMNS = ("id", "release_date", "budget", "revenue", "vote_average", "vote_count")
CATALOGUE_TABLES = {
    "raw_genres": GENRES,
    "raw_movies": [
        {
            **dict(zip(FACT_COLUMNS, values)),
            "genres": ids(2),
            "production_countries": make_production_countries(*countries),
        }
        for *values, countries in [
            (1, "2001-01-01", 10, 30, 8.0, 101, ["BR", "PT"]),
            (2, "2001-01-11", 20, 10, 6.0, 100, ["BR"]),
            (3, "2001-01-11", 0, 5, 1.0, 99, []),
            (4, "2001-01-01", 99, 999, 9.0, 999, ["BR"]),
            (4, "2001-01-01", 99, 999, 9.0, 999, ["BR"]),
        ]
    ],
    "raw_credits": [
        {"id": movie_id, "cast_members": cast, "crew_members": DIRECTOR_CREW}
        for movie_id, cast in enumerate(
            [[BO, ANA], [ANA, ANA], [{**ANA, "name": "Anna"}], [BO]], 1
        )
    ],
    "raw_trending": [entry(1, DAY_1, 1.0), entry(1, DAY_1, 2.0), entry(1, DAY_2, 1.0)],
}

INVALID_DATA_TABLES = {
    "raw_genres": GENRES,
    "raw_movies": [
        {"id": 1, "budget": -1, "vote_average": 10.5, "release_date": "2021-02-29"},
        {
            "id": 1,
            "vote_average": 10.0,
            "release_date": "2021-02-29",
            "genres": ids(9, 9, None),
        },
        {"release_date": "", "genres": ids(1)},
    ],
    "raw_credits": [{"id": 2, "cast_members": [ANA, ANA, {**ANA, "id": 9}, BO]}],
    "raw_trending": [
        entry(3, DAY_1, 1.0, release_date="1994"),
        entry(3, DAY_1, 1.0, release_date="1994", loaded_at=at_noon(DAY_3)),
    ],
    "raw_popular": [entry(None, DAY_2, 1.0)],
}

# Movie 1 is corrected in June and reverted in July. Movie 2 has no valid file in June.
FETCH_TABLES = {
    "id_export_lines": [
        *make_export_rows("05_31", (1, 10), (2, 9), (3, 10), (4, 1)),
        *make_export_rows("06_30", (1, 11), (2, 10), (3, None), '{"id": 4', (5, 10)),
    ],
    "movie_files": [
        make_landed_file_row(1, MAY, budget=5),
        make_landed_file_row(1, JUNE, budget=6),
        {**make_landed_file_row(1, JULY, budget=5), "landed_at": at_noon(DAY_3)},
        make_landed_file_row(2, MAY, vote_count=1),
        {**make_landed_file_row(2, JUNE), "body": '{"id": 3}'},
        make_landed_file_row(2, JULY, vote_count=2),
    ],
    "credit_files": [
        make_landed_file_row(1, MAY, cast=ids(7, 8)),
        {**make_landed_file_row(1, JUNE), "body": " "},
        make_landed_file_row(1, JULY, cast=ids(8, 8), crew=DIRECTOR_CREW),
        {**make_landed_file_row(2, JULY), "body": '{"id":2},null]} junk'},
        {**make_landed_file_row(3, JULY), "body": "{}"},
    ],
    "movie_changes": [
        {"id": 1, "changed_at": datetime(2026, 6, 1), "received_at": at_noon(day)}
        for day in (JUNE, DAY_4)
    ],
    "raw_trending": [
        entry(1, DAY_2, 1.0),
        entry(1, DAY_3, 2.0),
        entry(None, DAY_3, 3.0),
    ],
}

# Movie 1 has three rows; deduplication keeps the row with the highest vote count.
LATEST_FILM = {
    "id": 1,
    "title": "New",
    "release_date": "2001-01-01",
    "vote_count": 100,
    "budget": 4,
}
LATEST_FILM |= {
    "original_language": "ko",
    "production_countries": make_production_countries("KR"),
    "vote_average": 7.0,
}
LATEST_FILM |= {"revenue": 8, "production_companies": ids(*range(1, 9))}
TABLES_WITH_DUPLICATES = {
    "raw_movies": [
        LATEST_FILM,
        LATEST_FILM,
        {**LATEST_FILM, "title": "Old", "vote_count": 99, "budget": 9},
    ],
    "id_export_lines": make_export_rows("06_30", (1, 5)),
    "raw_popular": [entry(1, DAY_1, 1.0, title="Newer")],
}

FIRST = date(2001, 1, 1)
ELEVENTH = date(2001, 1, 11)
EMPTY_LOAD_RESULT = (0, 0, 0, 0, None, True)

EXAMPLES = {
    "hot_fields_overlay": Example(
        LIST_TABLES,
        [
            (1, "One", None, None, 12.0, 6.0, 25, DAY_4),
            (9, None, None, None, 0.5, *[None] * 3),
        ],
    ),
    "hot_lists_latest": Example(
        LIST_TABLES,
        [
            ("Trending", 1, DAY_4, "Uno", 12.0, 1, "Action|Drama"),
            ("Trending", 2, DAY_4, None, 9.0, 2, ""),
            ("Popular", 2, DAY_2, None, 5.0, 1, ""),
            ("Popular", 3, DAY_2, None, None, 2, ""),
        ],
    ),
    "hot_daily_top_thousand": Example(
        LIST_TABLES,
        [
            (DAY_1, 1, 1, 8.0, True, False, False),
            (DAY_1, 2, 2, 4.0, True, False, False),
            (DAY_2, 2, 1, 5.0, True, True, False),
            (DAY_2, 3, 2, None, False, True, False),
            (DAY_4, 1, 1, 12.0, True, False, False),
            (DAY_4, 2, 2, 9.0, True, False, False),
        ],
    ),
    "hot_week_month_top": Example(
        {**LIST_TABLES, "raw_popular": [entry(1, date(2026, 6, 27), 3.0)]},
        [
            (period, list_type, genre, 1, 1, peak_popularity, days_listed)
            for genre in ("Action", "Drama")
            for period, list_type, peak_popularity, days_listed in [
                ("week", "Trending", 12.0, 2),
                ("month", "Trending", 12.0, 2),
                ("month", "Popular", 3.0, 1),
            ]
        ],
    ),
    "trending_rank_moves": Example(
        LIST_TABLES,
        [
            (DAY_1, 1, 8.0, 1, None, None, "new"),
            (DAY_1, 2, 4.0, 2, None, None, "new"),
            (DAY_2, 2, 2.0, 1, 2, 1, "up"),
            (DAY_4, 1, 12.0, 1, None, None, "returned"),
            (DAY_4, 2, 9.0, 2, 1, -1, "down"),
        ],
    ),
    "hot_list_streaks": Example(
        LIST_TABLES,
        [
            ("trending", 1, DAY_1, DAY_1, 1, 8.0, False),
            ("trending", 1, DAY_4, DAY_4, 1, 12.0, True),
            ("trending", 2, DAY_1, DAY_4, 3, 9.0, True),
            ("popular", 2, DAY_2, DAY_2, 1, 5.0, True),
            ("popular", 3, DAY_2, DAY_2, 1, None, True),
        ],
    ),
    "hot_popularity_momentum": Example(
        LIST_TABLES,
        [
            (1, DAY_1, 8.0, 10, 0, None, None, None),
            (1, DAY_4, 12.0, 25, 1, 8.0, 1.5, 15),
            (2, DAY_1, 4.0, None, 0, None, None, None),
            (2, DAY_2, 5.0, None, 1, 4.0, 1.25, None),
            (2, DAY_4, 9.0, None, 2, 4.5, 2.0, None),
        ],
    ),
    "trending_actors_weekly": Example(
        LIST_TABLES,
        [(date(2026, 6, 29), 7, 1, 5, 6, 2), (date(2026, 6, 29), 8, 2, 3, 3, 1)],
    ),
    "actor_careers": Example(
        CATALOGUE_TABLES,
        [(7, "Ana", 3, 1, FIRST, ELEVENTH, 45), (8, "Bo", 1, 1, FIRST, FIRST, 30)],
    ),
    "director_track_record": Example(
        CATALOGUE_TABLES,
        [
            (5, 1, FIRST, 0, None, None, None),
            *((5, movie_id, ELEVENTH, 1, 10, 8.0, 2.0) for movie_id in (2, 3)),
        ],
    ),
    "cast_gender_trend": Example(
        CATALOGUE_TABLES, [("Drama", 2000, 3, 4, 1, 0, 0, 4 / 5, 2 / 3)]
    ),
    "director_actor_pairs": Example(CATALOGUE_TABLES, [(5, 7, 3, 45, 7.0, 1.0)]),
    "financial_outliers": Example(
        CATALOGUE_TABLES,
        [
            ("budget", 2, None, 20.0, 1),
            ("budget", 1, None, 10.0, 2),
            ("revenue", 1, None, 30.0, 1),
            ("revenue", 2, None, 10.0, 2),
            ("profit", 1, None, 20.0, 1),
            ("profit", 2, None, -10.0, 2),
            ("roi", 1, None, 2.0, 1),
            ("roi", 2, None, -0.5, 2),
        ],
    ),
    "roi_spread_by_genre": Example(
        CATALOGUE_TABLES, [("Drama", 2, 0.125, 0.75, 1.375, 1 / 3, 0.5)]
    ),
    "ratings_min_votes": Example(
        CATALOGUE_TABLES,
        [
            ("month", 1, "", 2, 7.0, 3, 5.0),
            ("decade_genre", 2000, "Drama", 2, 7.0, 3, 5.0),
            ("director", 0, "Di", 2, 7.0, 3, 5.0),
        ],
    ),
    "top_producing_countries": Example(
        CATALOGUE_TABLES, [("BR", 2, 1, 1.5, 1, "PT", 1), ("PT", 1, 1, 0.5, 2, "BR", 1)]
    ),
    "dashboard_cube": Example(
        CATALOGUE_TABLES,
        [
            (decade, genre, *totals)
            for decade in (2000, None)
            for genre in ("Drama", None)
            for totals in [
                ("BR", 2, 30, 40, 7.0),
                ("PT", 1, 10, 30, 8.0),
                (None, 3, 30, 45, 7.0),
            ]
        ],
    ),
    "movie_profile_table": Example(
        CATALOGUE_TABLES,
        [
            (1, None, 2001, "Drama", "Di", "Bo|Ana", 2, 2),
            (2, None, 2001, "Drama", "Di", "Ana", 1, 0),
            (3, None, 2001, "Drama", "Di", "Anna", 1, 0),
        ],
    ),
    "language_growth_yearly": Example(
        {
            "raw_movies": [
                LATEST_FILM,
                LATEST_FILM,
                {**LATEST_FILM, "id": 2, "release_date": "2000-12-31"},
            ]
        },
        [("kr", 2000, 1, 0, 1, None), ("kr", 2001, 4, 1, 3, 3.0)],
    ),
    "dq_unique": Example(INVALID_DATA_TABLES, [("stg_movies", "movie_id", 1, 2)]),
    "dq_not_null": Example(
        INVALID_DATA_TABLES,
        [
            ("stg_movies", "movie_id", 3, 1, False),
            ("stg_genres", "genre_id", 2, 0, True),
            ("stg_movie_genres", "movie_id", 4, 1, False),
            ("stg_movie_companies", "movie_id", 0, 0, True),
            ("stg_movie_countries", "movie_id", 0, 0, True),
            ("stg_credits_cast", "movie_id", 4, 0, True),
            ("stg_credits_crew", "movie_id", 0, 0, True),
            ("stg_trending", "movie_id", 2, 0, True),
            ("stg_popular", "movie_id", 1, 1, False),
        ],
    ),
    "dq_value_ranges": Example(
        INVALID_DATA_TABLES,
        [
            ("raw_movies", "budget", 1, -1.0, "below"),
            ("raw_movies", "vote_average", 1, 10.5, "above"),
        ],
    ),
    "dq_bad_dates": Example(
        INVALID_DATA_TABLES,
        [
            ("raw_movies", "2021-02-29", "impossible", 2, 1),
            ("raw_movies", "", "empty", 1, 0),
            ("raw_trending", "1994", "format", 2, 1),
        ],
    ),
    "dq_orphans": Example(
        INVALID_DATA_TABLES,
        [
            ("trending_without_movie", 3, 2),
            ("credits_without_movie", 2, 1),
            ("movie_without_credits", 1, 2),
            ("unknown_genre", 9, 2),
        ],
    ),
    "dq_snapshot_calendar": Example(
        INVALID_DATA_TABLES,
        [
            ("trending", DAY_1, 2, 1, 1, 1, at_noon(DAY_3), False),
            ("trending", DAY_2, *EMPTY_LOAD_RESULT),
            ("popular", DAY_1, *EMPTY_LOAD_RESULT),
            ("popular", DAY_2, 1, 0, 0, 0, at_noon(DAY_2), False),
            *(("now_playing", day, *EMPTY_LOAD_RESULT) for day in (DAY_1, DAY_2)),
        ],
    ),
    "dq_name_collisions": Example(
        INVALID_DATA_TABLES,
        [("actor", 7, "Ana", 2, 1, 2), ("actor", 9, "Ana", 2, 1, 1)],
    ),
    "dq_arrival_delays": Example(
        INVALID_DATA_TABLES,
        [
            ("raw_trending", 0, 1, 0.5),
            ("raw_trending", 2, 1, 1.0),
            ("raw_popular", 0, 1, 1.0),
        ],
    ),
    "dq_page_gaps": Example(
        {
            "list_pages": [
                answer(1, "trending", DAY_1, '{"page": 2, "total_pages": 3}'),
                answer(2, "popular", DAY_1, "<html>"),
            ]
        },
        [
            ("trending", DAY_1, 1, 0, 3, 1, "1,3"),
            ("popular", DAY_1, 1, 1, 1, 0, "1"),
            ("now_playing", DAY_1, 0, 0, 1, 0, "1"),
        ],
    ),
    "export_diff": Example(
        FETCH_TABLES,
        [
            ("movie_ids_2026_06_30.json", 2, "rose", 9.0, 10.0),
            ("movie_ids_2026_06_30.json", 3, "fell", 10.0, 0.0),
            ("movie_ids_2026_06_30.json", 4, "removed", 1.0, None),
            ("movie_ids_2026_06_30.json", 5, "added", None, 10.0),
        ],
    ),
    "fetch_completeness": Example(
        FETCH_TABLES, [(2, "ok", "unusable", True), (5, "missing", "missing", False)]
    ),
    "landing_quarantine": Example(
        FETCH_TABLES,
        [
            ("movies", JUNE, 2, "wrong_id", 3),
            ("credits", JUNE, 1, "empty", None),
            ("credits", JULY, 2, "malformed", None),
            ("credits", JULY, 3, "no_id", None),
        ],
    ),
    "movie_version_history": Example(
        FETCH_TABLES,
        [
            (*version_fields, None, None, budget, None, None, None)
            for *version_fields, budget in [
                (1, 1, MAY, JUNE, 5),
                (1, 2, JUNE, JULY, 6),
                (1, 3, JULY, None, 5),
                (2, 1, MAY, None, None),
            ]
        ],
    ),
    "change_feed_audit": Example(
        FETCH_TABLES,
        [
            (1, JUNE, MAY, 5, 6, None, None, 0, True),
            (1, JULY, JUNE, 6, 5, None, None, 1, False),
        ],
    ),
    "credit_corrections": Example(
        FETCH_TABLES,
        [(1, JULY, "actor", 7, "removed", MAY), (1, JULY, "director", 5, "added", MAY)],
    ),
    "trending_as_of_details": Example(
        FETCH_TABLES,
        [
            (1, DAY_2, 1.0, JUNE, 6, None, None),
            (1, DAY_3, 2.0, JULY, 5, None, None),
            (None, DAY_3, 3.0, None, None, None, None),
        ],
    ),
    "dq_stale_cold_fields": Example(
        TABLES_WITH_DUPLICATES, [(1, "title", "New", "Newer", DAY_1)]
    ),
    "regional_growth_yearly": Example(
        TABLES_WITH_DUPLICATES,
        [(region, 2001, 1, 1, 0, 1, None, 1.0) for region in ("Asia", "World")],
    ),
    "popularity_floor_bias": Example(
        TABLES_WITH_DUPLICATES,
        [
            *(
                (threshold, 2000, 1, 1, 4.0, 7.0, 1.0, 4.0, 7.0, 1.0)
                for threshold in (1.0, 2.0, 5.0)
            ),
            *(
                (threshold, 2000, 0, 1, None, None, None, 4.0, 7.0, 1.0)
                for threshold in (10.0, 20.0, 50.0)
            ),
        ],
    ),
    "studio_communities": Example(
        TABLES_WITH_DUPLICATES,
        [(company_id, None, 1, 1, 8, 1, 8, 1.0, 7.0) for company_id in range(1, 9)],
    ),
}
