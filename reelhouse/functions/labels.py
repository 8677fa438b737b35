"""Locale-independent display labels for the dashboard."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.literals import literal_sql, lookup_sql

# Portuguese-to-English genre names. Names that are identical in both languages are omitted.
ENGLISH_GENRES = {
    "Ação": "Action",
    "Aventura": "Adventure",
    "Animação": "Animation",
    "Comédia": "Comedy",
    "Documentário": "Documentary",
    "Família": "Family",
    "Fantasia": "Fantasy",
    "História": "History",
    "Terror": "Horror",
    "Música": "Music",
    "Mistério": "Mystery",
    "Ficção científica": "Science Fiction",
    "Cinema TV": "TV Movie",
    "Guerra": "War",
    "Faroeste": "Western",
}

# English month names.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Dashboard label for each hot list.
LIST_LABELS = {
    "trending": "Trending",
    "popular": "Popular",
    "now_playing": "Now Playing",
}

# The source's gender codes, and the crew job value that identifies a director.
FEMALE, MALE, NON_BINARY = 1, 2, 3
DIRECTOR_JOB = "Director"


class GenderLabels(NamedTuple):
    female: str
    male: str
    non_binary: str
    unknown: str


# Gender labels: the cast is labelled in English, the crew in Portuguese.
ENGLISH_GENDERS = GenderLabels("Female", "Male", "Non-Binary", "Unknown")
PORTUGUESE_GENDERS = GenderLabels(
    "Feminino", "Masculino", "Não-Binário", "Desconhecido"
)


def gender_label_sql(code: str, labels: GenderLabels = ENGLISH_GENDERS) -> str:
    labels_by_code = {
        FEMALE: labels.female,
        MALE: labels.male,
        NON_BINARY: labels.non_binary,
    }
    return lookup_sql(code, labels_by_code, literal_sql(labels.unknown))


def english_genre_sql(
    name: str, translations: Mapping[str, str] = ENGLISH_GENRES
) -> str:
    return lookup_sql(name, translations, name)


def list_label(list_name: str) -> Column:
    return F.expr(lookup_sql(list_name, LIST_LABELS, list_name))


def month_name(month: Column) -> Column:
    return F.element_at(F.lit(list(MONTH_NAMES)), month.cast("int"))
