"""A bronze document table that handles schema drift without data loss.

Alongside the declared columns, ``extra_fields`` stores values that do not match the schema, keyed
by path. A new key can be queried the day it appears, as in ``extra_fields['/tagline']::string``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from reelhouse.functions import variants
from reelhouse.functions.numbers import NUMERIC
from reelhouse.inputs import open_tables
from reelhouse.scratch import (
    materialize,
    materialize_counted,
    releases_scratch,
    scratch_scope,
)
from reelhouse.session import run_concurrently
from reelhouse.sinks.bronze import REJECTED_FILE_SCHEMA
from reelhouse.sinks.partitioned import PartitionedTable
from reelhouse.sinks.warehouse import BRONZE, QUARANTINE, Warehouse
from reelhouse.sources.documents import MOVIES, Endpoint
from reelhouse.sources.schemas import DATE, STRING, TABLE_SCHEMAS, record
from reelhouse.sources.tables import collect_distinct_dates, union_all


def get_full_documents_table(
    warehouse: Warehouse, endpoint: Endpoint
) -> PartitionedTable:
    extra_fields_type = MapType(STRING, VariantType())
    schema = record(
        TABLE_SCHEMAS[endpoint.bronze_table],
        extra_fields=extra_fields_type,
        load_date=DATE,
    )
    return warehouse.partitioned(BRONZE, f"whole_{endpoint.name}", schema, "load_date")


@scratch_scope()
def load_whole_documents(
    warehouse: Warehouse, endpoint: Endpoint, files: DataFrame, load_date: date
) -> None:
    """Overwrite the ``load_date`` partition, accepting any JSON object with the expected film id.

    On a type mismatch, the column is set to null and the value is stored in ``extra_fields``.
    """
    table = get_full_documents_table(warehouse, endpoint)
    table_name = f"whole_{endpoint.name}"
    quarantine = warehouse.partitioned(
        QUARANTINE, table_name, REJECTED_FILE_SCHEMA, "load_date"
    )
    parsed_df = files.filter(F.col("load_date") == load_date).withColumns(
        {"json": F.try_parse_json("body"), "original": F.col("body")}
    )
    reason = F.coalesce("reason", F.when(F.isnull("json"), "malformed"))
    rejection_cols = {
        "reason": reason,
        "body": F.when(reason.isNotNull(), F.col("original")),
    }
    validated_df = materialize(
        endpoint.only().check(parsed_df).withColumns(rejection_cols).drop("original")
    )

    mismatches = variants.find_schema_mismatches(
        F.col("json"), endpoint.document, F.lit("")
    )
    documents = validated_df.withColumns(
        {
            "document": variants.extract_typed_value(F.col("json"), endpoint.document),
            "extra_fields": F.map_from_entries(mismatches),
        }
    )
    valid_df = endpoint.accepted(documents, "extra_fields")
    partitions = [(load_date,)]
    run_concurrently(
        warehouse.spark,
        lambda: table.replace_partitions(
            valid_df, rebalance=False, covering=partitions
        ),
        lambda: quarantine.replace_partitions(
            endpoint.rejected(validated_df), covering=partitions
        ),
    )
    warehouse.show(
        table, "The documents of every fetch, with all fields that the source sent."
    )
    warehouse.show(quarantine, "Files that are no document of their film.")


@releases_scratch
def undeclared_values(documents: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return each string, number and boolean, at any depth, whose path or type is not declared."""
    extra_fields_df = documents.select(
        "id", "load_date", F.explode("extra_fields").alias("path", "value")
    )
    value_type = variants.json_type(F.col("value"))
    # Fractions in integer columns also go to extra_fields, but their JSON type matches the schema.
    is_numeric_path = F.col("path").rlike(
        rf"^({'|'.join(variants.numeric_path_patterns(endpoint.document))})\z"
    )
    level_df = extra_fields_df.filter(~(is_numeric_path & (value_type == "number")))
    level_dfs = []
    while True:
        level_df, row_count = materialize_counted(
            level_df.withColumn("json_type", value_type)
        )
        level_dfs.append(level_df)
        if not row_count:
            break
        child_nodes = variants.children(F.col("value"), F.col("path"))
        level_df = level_df.select("id", "load_date", F.inline(child_nodes))

    is_number = F.col("json_type") == "number"
    scalars_df = union_all(level_dfs).filter(
        F.col("json_type").isin("string", "number", "boolean")
    )
    return scalars_df.select(
        F.col("id").alias("movie_id"),
        "load_date",
        F.col("path").alias("field_path"),
        "json_type",
        F.when(~is_number, F.col("value").cast("string")).alias("text_value"),
        F.when(is_number, F.col("value").try_cast(NUMERIC)).alias("number_value"),
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each month's full film documents and list the values the schema does not declare."""
    files = open_tables(spark, data_dir).read("movie_files")
    warehouse = Warehouse.temporary(spark)
    for load_date in collect_distinct_dates(files, "load_date"):
        load_whole_documents(warehouse, MOVIES, files, load_date)
    return undeclared_values(get_full_documents_table(warehouse, MOVIES).read(), MOVIES)
