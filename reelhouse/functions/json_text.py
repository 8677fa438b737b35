"""Strict parsing of strings expected to contain exactly one JSON object."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# The key is random so that input cannot inject JSON that closes or reopens the envelope.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def is_blank(text_col: str) -> Column:
    return F.trim(text_col) == ""


def with_json_object(
    df: DataFrame, text_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Add ``text_col`` parsed as a struct, or null unless it is one object matching ``schema``.

    ``from_json`` ignores trailing content after the first object. To detect it, the input is
    wrapped in an array whose second element is a sentinel that the parser must reach. Parsing runs
    in a generator because Catalyst would inline a plain expression into every downstream filter
    and parse each document several times.
    """
    item_schema = StructType(list(schema)).add(_SENTINEL, BooleanType())
    envelope_schema = (
        StructType().add(_SENTINEL, ArrayType(item_schema)).add("error", StringType())
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text_col, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    parsed = F.explode_outer(
        F.array(F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS))
    )
    is_valid = F.expr(
        f"_parsed.error IS NULL AND get(_parsed.{_SENTINEL}, 1).{_SENTINEL}"
    )
    value = F.when(is_valid, F.get(f"_parsed.{_SENTINEL}", 0).dropFields(_SENTINEL))
    return (
        df.withColumn("_parsed", parsed).withColumn(output_col, value).drop("_parsed")
    )


def with_rejection_reason(df: DataFrame, reason: Column, text_col: str) -> DataFrame:
    """Add a rejection ``reason`` column and set ``text_col`` to null for valid rows.

    Quarantined rows need the raw text. Keeping it for valid rows would double their storage.
    """
    with_reason = df.withColumn("reason", reason)
    return with_reason.withColumn(
        text_col, F.when(F.col("reason").isNotNull(), F.col(text_col))
    )
