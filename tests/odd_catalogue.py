"""Generate a small synthetic catalogue covering the edge cases that the source allows.

Values are sampled from short lists so that ties and boundary values occur often. Any value may be
null, one skewed film id accounts for a third of the rows in most tables, ids span the 64-bit range,
and many documents are intentionally corrupted.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

SKEWED_FILM_ID = 777
FILM_IDS = [
    -(2**62) - 1,
    -100_001,
    -1,
    0,
    99_999,
    100_000,
    2**53 + 1,
    2**63 - 1,
    *range(1, 70),
]
PERSON_IDS = [-5, 0, 2**62 + 1, *range(1, 16)]
GENRES = {
    1: "Ação",
    2: "Action",
    3: "Drama",
    4: None,
    5: "comédia",
    6: "Guerra ",
    2**40: "Terror",
}
NAMES = ["Ana", "ana", "Ana ", "Zoë", "Zoë", "", "李", "\U0001f3ac", "￮", "O'Neil|\\"]
TITLES = [*NAMES, 'Say "hi"', "two\nlines", "tab\there", " "]
VALID_DATES = [
    "1989-12-31",
    "1990-01-01",
    "2020-02-29",
    "2021-07-03",
    "2021-07-04",
    "2031-05-05",
]
BOUNDARY_DATES = ["0001-01-01", "1582-10-10", "9999-12-31"]
INVALID_DATES = [
    "",
    "1994",
    "2019-02-30",
    "0000-01-01",
    " 2001-01-01",
    "2001-01-01\n",
    "２００１-01-01",
]
AMOUNTS = [0, -5, 1, 3, 13, 2_000_000_000, 1_000_000, 25_000_000, 9_000_000_000_000]
RATINGS = [-1.0, 0.0, 5.125, 7.49, 7.5, 10.0, 10.001]
POPULARITIES = [0.0, 9.999, 10.0, 49.9, 50.0, 1234.567]
LOAD_DATES = [date(2026, 3, 1), date(2026, 5, 1), date(2026, 6, 1), date(2026, 7, 1)]
LIST_DAYS = [
    date(2026, 7, 4) - timedelta(days) for days in (-1, 0, 1, 2, 6, 7, 8, 29, 30, 118)
]

# Interpreted as local time, this is a few hours before daylight saving time starts in Los Angeles.
DST_TRANSITION = datetime(2026, 3, 8, 1, 0)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    return {
        "raw_movies": generator.rows(generator.movie, 110),
        "raw_credits": generator.rows(generator.credits, 130),
        "raw_genres": [
            {"id": genre_id, "name": name} for genre_id, name in GENRES.items()
        ],
        "raw_trending": generator.rows(lambda: generator.hot_row(LIST_DAYS), 300),
        "raw_popular": generator.rows(lambda: generator.hot_row(LIST_DAYS[1:]), 120),
        "raw_now_playing": generator.rows(
            lambda: generator.hot_row(LIST_DAYS[3:6]), 40
        ),
        "id_export_lines": generator.export_lines(),
        "movie_files": generator.files(generator.movie_document),
        "credit_files": generator.files(generator.credits_document),
        "list_pages": generator.pages(),
        "genre_responses": generator.genre_responses(),
        "movie_changes": generator.rows(generator.notice, 400),
    }


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def maybe(self, values: Sequence):
        return None if self.random.random() < 0.1 else self.random.choice(values)

    def rows(self, make_row: Callable[[], dict], count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + self.random.sample(rows, count // 10)

    def entries(self, make_entry: Callable[[], dict], max_entries: int) -> list | None:
        return self.maybe(
            [
                [
                    self.maybe([make_entry()])
                    for _ in range(self.random.randint(0, max_entries))
                ]
            ]
        )

    def film_id(self) -> int | None:
        return SKEWED_FILM_ID if self.random.random() < 1 / 3 else self.maybe(FILM_IDS)

    def list_entry(self) -> dict:
        return {
            "id": self.film_id(),
            "title": self.maybe(TITLES),
            "popularity": self.maybe(POPULARITIES),
            "vote_average": self.maybe(RATINGS),
            "vote_count": self.maybe([0, 99, 100, 101, 5000]),
            "release_date": self.maybe(
                VALID_DATES * 5 + BOUNDARY_DATES + INVALID_DATES
            ),
        }

    def movie(self) -> dict:
        def make_company() -> dict:
            return {
                "id": self.maybe(PERSON_IDS),
                "name": self.maybe(NAMES),
                "origin_country": "",
            }

        def make_country() -> dict:
            return {
                "iso_3166_1": self.maybe(["US", "us", "NA", ""]),
                "name": self.maybe(NAMES[:4]),
            }

        return {
            **self.list_entry(),
            "original_title": self.maybe(TITLES),
            "original_language": self.maybe(["en", "pt", "EN", "", "ja"]),
            "budget": self.maybe(AMOUNTS),
            "revenue": self.maybe(AMOUNTS),
            "runtime": self.maybe([0, -90, 1, 95, 1260]),
            "status": self.maybe(["Released", ""]),
            "genres": self.entries(
                lambda: {"id": self.maybe([*GENRES, 99]), "name": "x"}, 4
            ),
            "production_companies": self.entries(make_company, 5),
            "production_countries": self.entries(make_country, 4),
            "spoken_languages": self.entries(
                lambda: {"iso_639_1": "xx", "name": None}, 2
            ),
            "overview": self.maybe(TITLES),
        }

    def person(self, **fields) -> dict:
        gender = self.maybe([0, 1, 2, 3, 9])
        return {
            "id": self.maybe(PERSON_IDS),
            "name": self.maybe(NAMES),
            "gender": gender,
            **fields,
        }

    def credits(self) -> dict:
        jobs = ["Director", "Director", "Director", "director", "Director ", "Writer"]
        return {
            "id": self.film_id(),
            "cast_members": self.entries(
                lambda: self.person(character=self.maybe(NAMES)), 12
            ),
            "crew_members": self.entries(lambda: self.person(job=self.maybe(jobs)), 4),
        }

    def hot_row(self, snapshot_dates: Sequence[date]) -> dict:
        day = self.random.choice(snapshot_dates)
        delay = timedelta(
            hours=self.random.choice([2, 2, 23, 24, 900]), microseconds=123_457
        )
        return {
            **self.list_entry(),
            "snapshot_date": day,
            "loaded_at": _start_of_day(day) + delay,
        }

    def notice(self) -> dict:
        start = self.random.choice(
            [DST_TRANSITION, *(_start_of_day(day) for day in LOAD_DATES)]
        )
        step = self.random.choice(
            [timedelta(minutes=30), timedelta(minutes=30, microseconds=1)]
        )
        changed_at = start + step * self.random.randint(-3, 6)
        week = timedelta(days=7)
        microsecond = timedelta(microseconds=1)
        delays = [timedelta(0), timedelta(hours=1), week, week + microsecond, -9 * week]
        received_at = changed_at + self.random.choice(delays)
        return {
            "id": self.film_id(),
            "changed_at": changed_at,
            "received_at": received_at,
        }

    def as_text(self, document: dict, corruption_rate: float = 0.25) -> str:
        """Serialize to JSON, omitting some null fields and randomly corrupting the output."""
        fields = {
            k: v
            for k, v in document.items()
            if v is not None or self.random.random() < 0.5
        }
        text = json.dumps(fields, ensure_ascii=self.random.random() < 0.5)
        if self.random.random() >= corruption_rate:
            return self.random.choice([text, f" {text} "])
        truncated = text[: self.random.randrange(len(text))]
        malformed = [
            truncated,
            f"{text} x",
            text * 2,
            f"{text},{text}",
            f"[{text}]",
            text.replace('"', "'"),
        ]
        return self.random.choice(
            [*malformed, "", "  ", "\t", "<html>", "null", "7", "{}"]
        )

    def movie_document(self, film_id: int) -> dict:
        base_movie = _RowGenerator(film_id).movie()
        overrides = (
            {"budget": self.maybe(AMOUNTS)} if self.random.random() < 0.4 else {}
        )
        extra_key = self.random.choice(["video", "Video", "a.b"])
        return {
            **base_movie,
            **overrides,
            extra_key: self.maybe([1.5, "1", [], {}, True]),
        }

    def credits_document(self, film_id: int) -> dict:
        credits = self.credits()
        return {"cast": credits["cast_members"], "crew": credits["crew_members"]}

    def files(self, make_document: Callable[[int], dict]) -> list[dict]:
        hour = timedelta(hours=1)
        microsecond = timedelta(microseconds=1)
        delays = [
            timedelta(0),
            hour,
            hour + microsecond,
            timedelta(days=3),
            timedelta(days=33),
        ]
        return [
            {
                "file_id": film_id,
                "load_date": load_date,
                "landed_at": _start_of_day(load_date) + self.random.choice(delays),
                "body": self.as_text(
                    {**make_document(film_id), "id": self.maybe([film_id] * 9 + [5])}
                ),
            }
            for load_date in LOAD_DATES
            for film_id in self.random.sample([SKEWED_FILM_ID, *FILM_IDS, 500, 501], 60)
        ]

    def export_lines(self) -> list[dict]:
        def make_line() -> str:
            popularity = self.maybe([*POPULARITIES, 10, 11])
            film = {"id": self.film_id(), "original_title": self.maybe(TITLES)}
            return self.as_text({**film, "popularity": popularity})

        days = ("03_31", "05_31", "06_30")
        lines = [
            {
                "file_name": f"movie_ids_2026_{day}.json",
                "line_no": line_no,
                "line_text": make_line(),
            }
            for day in days
            for line_no in self.random.sample(range(1000), 200)
        ]
        return [
            *lines,
            {"file_name": "movie_ids_2026_04_30.json", "line_no": 1, "line_text": ""},
        ]

    def pages(self) -> list[dict]:
        response_ids = iter(range(1000))

        def make_page() -> dict:
            day = self.random.choice(
                [date(2026, 7, 3), date(2026, 7, 4), date(2026, 7, 9)]
            )
            payload = {
                "page": self.maybe([0, 1, 1, 2, 3, 50, 51]),
                "total_pages": self.maybe([2, 50, 500]),
                "results": self.entries(self.list_entry, 8),
            }
            return {
                "response_id": next(response_ids),
                "list_name": self.random.choice(["trending", "popular", "now_playing"]),
                "snapshot_date": day,
                "fetched_at": _start_of_day(day) + timedelta(hours=6),
                "body": self.as_text(payload),
            }

        return self.rows(make_page, 100)

    def genre_responses(self) -> list[dict]:
        genres = [{"id": genre_id, "name": name} for genre_id, name in GENRES.items()]
        bodies = [
            "{}",
            json.dumps({"genres": genres}),
            '{"genres": [{"id": 1}',
            "<html>",
        ]
        return [
            {"fetched_at": _start_of_day(day), "body": body}
            for day, body in zip(LOAD_DATES, bodies, strict=True)
        ]


def _start_of_day(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)
