"""Movie and credits documents: one API response per movie per monthly fetch."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.functions.json_text import (
    is_blank,
    with_json_object,
    with_rejection_reason,
)
from reelhouse.sources import schemas

# Document fields that are renamed in the bronze layer.
_BRONZE_COLUMN_NAMES = {"cast": "cast_members", "crew": "crew_members"}


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint with its document schema and its source and bronze tables."""

    name: str
    files_table: str
    bronze_table: str
    document: StructType

    def only(self, *field_names: str) -> Endpoint:
        """Return a copy parsing only ``id`` and ``field_names``. Other fields may have any type."""
        selected_fields = [
            field for field in self.document if field.name in ("id", *field_names)
        ]
        return replace(self, document=StructType(selected_fields))

    def check(self, files: DataFrame) -> DataFrame:
        """Parse and validate landed files, adding ``document`` and a rejection ``reason``.

        The reason is null for a valid file: a single JSON object with the requested movie ID.
        Only rejected files retain their ``body``.
        """
        reason = (
            F.when(is_blank("body"), "empty")
            .when(F.col("document").isNull(), "malformed")
            .when(F.col("document.id").isNull(), "no_id")
            .when(~F.col("document.id").eqNullSafe(F.col("file_id")), "wrong_id")
        )
        parsed = with_json_object(files, "body", self.document, "document")
        return with_rejection_reason(parsed, reason, "body")

    def accepted(self, validated: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the documents that passed validation as bronze rows with their ``load_date``."""
        documents = validated.filter(F.col("reason").isNull()).select(
            "document.*", "load_date", *extra_columns
        )
        return documents.withColumnsRenamed(_BRONZE_COLUMN_NAMES)

    def rejected(self, validated: DataFrame) -> DataFrame:
        """Return the files that failed validation as quarantine rows with their original body."""
        return validated.filter(F.col("reason").isNotNull()).select(
            F.lit(self.name).alias("endpoint"),
            "load_date",
            "file_id",
            "reason",
            F.col("document.id").alias("body_id"),
            "body",
        )

    def usable(self, files: DataFrame, *extra_columns: str) -> DataFrame:
        """Validate landed files and return the valid documents."""
        return self.accepted(self.check(files), *extra_columns)


MOVIES = Endpoint("movies", "movie_files", "raw_movies", schemas.MOVIE_SCHEMA)
CREDITS = Endpoint(
    "credits", "credit_files", "raw_credits", schemas.CREDITS_DOCUMENT_SCHEMA
)
ENDPOINTS = (MOVIES, CREDITS)
