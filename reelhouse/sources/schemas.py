"""Explicit schemas for all job inputs. Nothing is inferred, so a bad file cannot change a type."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE, TIMESTAMP = DateType(), TimestampNTZType()


def record(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a struct of nullable fields, appended to the fields of ``base`` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType([*(base.fields if base else ()), *new_fields])


GENRE_SCHEMA = record(id=BIGINT, name=STRING)
CAST_LIST_TYPE = ArrayType(record(id=BIGINT, name=STRING, gender=INT, character=STRING))
CREW_LIST_TYPE = ArrayType(record(id=BIGINT, name=STRING, gender=INT, job=STRING))

# Source API responses.
MOVIE_SCHEMA = record(
    id=BIGINT,
    title=STRING,
    original_title=STRING,
    original_language=STRING,
    release_date=STRING,
    budget=BIGINT,
    revenue=BIGINT,
    runtime=BIGINT,
    vote_average=DOUBLE,
    vote_count=BIGINT,
    popularity=DOUBLE,
    status=STRING,
    genres=ArrayType(GENRE_SCHEMA),
    production_companies=ArrayType(
        record(id=BIGINT, name=STRING, origin_country=STRING)
    ),
    production_countries=ArrayType(record(iso_3166_1=STRING, name=STRING)),
    spoken_languages=ArrayType(record(iso_639_1=STRING, name=STRING)),
    overview=STRING,
)
CREDITS_DOCUMENT_SCHEMA = record(id=BIGINT, cast=CAST_LIST_TYPE, crew=CREW_LIST_TYPE)
EXPORT_LINE_SCHEMA = record(id=BIGINT, original_title=STRING, popularity=DOUBLE)
LIST_ENTRY_SCHEMA = record(
    id=BIGINT,
    title=STRING,
    popularity=DOUBLE,
    vote_average=DOUBLE,
    vote_count=BIGINT,
    release_date=STRING,
)
LIST_PAGE_SCHEMA = record(
    page=BIGINT, total_pages=BIGINT, results=ArrayType(LIST_ENTRY_SCHEMA)
)
GENRE_LIST_SCHEMA = record(genres=ArrayType(GENRE_SCHEMA))

# Bronze tables whose schema differs from the API response.
CREDITS_SCHEMA = record(
    id=BIGINT, cast_members=CAST_LIST_TYPE, crew_members=CREW_LIST_TYPE
)
HOT_LIST_SCHEMA = record(LIST_ENTRY_SCHEMA, snapshot_date=DATE, loaded_at=TIMESTAMP)

# Raw source payloads as landed, one per row.
LANDED_FILE_SCHEMA = record(
    file_id=BIGINT, load_date=DATE, landed_at=TIMESTAMP, body=STRING
)
LANDED_LINE_SCHEMA = record(file_name=STRING, line_no=BIGINT, line_text=STRING)
LANDED_PAGE_SCHEMA = record(
    response_id=BIGINT,
    list_name=STRING,
    snapshot_date=DATE,
    fetched_at=TIMESTAMP,
    body=STRING,
)
LANDED_GENRE_LIST_SCHEMA = record(fetched_at=TIMESTAMP, body=STRING)
CHANGE_NOTICE_SCHEMA = record(id=BIGINT, changed_at=TIMESTAMP, received_at=TIMESTAMP)

HOT_LISTS = ("trending", "popular", "now_playing")

# Movie fields that change daily. All other fields are slowly changing (cold).
HOT_FIELDS = ("popularity", "vote_average", "vote_count")

TABLE_SCHEMAS = {
    "raw_movies": MOVIE_SCHEMA,
    "raw_credits": CREDITS_SCHEMA,
    "raw_genres": GENRE_SCHEMA,
    "raw_trending": HOT_LIST_SCHEMA,
    "raw_popular": HOT_LIST_SCHEMA,
    "raw_now_playing": HOT_LIST_SCHEMA,
    "id_export_lines": LANDED_LINE_SCHEMA,
    "movie_files": LANDED_FILE_SCHEMA,
    "credit_files": LANDED_FILE_SCHEMA,
    "list_pages": LANDED_PAGE_SCHEMA,
    "genre_responses": LANDED_GENRE_LIST_SCHEMA,
    "movie_changes": CHANGE_NOTICE_SCHEMA,
}
