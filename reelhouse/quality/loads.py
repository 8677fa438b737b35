"""Ingestion audits for malformed, missing, duplicate and late-arriving data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.defaults import LAST_PAGE, MONTHLY_RUN_DATE, POPULARITY_THRESHOLD
from reelhouse.inputs import open_tables
from reelhouse.scratch import materialize
from reelhouse.session import run_concurrently
from reelhouse.sinks.warehouse import OPERATIONS, QUARANTINE, Warehouse
from reelhouse.sources import exports, responses
from reelhouse.sources.documents import CREDITS, ENDPOINTS, MOVIES, Endpoint
from reelhouse.sources.schemas import HOT_LISTS, LIST_ENTRY_SCHEMA
from reelhouse.sources.tables import Tables, union_all

# Maps each feed to its (event time, arrival time) columns.
ARRIVAL_COLUMNS = {
    **{f"raw_{list_name}": ("snapshot_date", "loaded_at") for list_name in HOT_LISTS},
    **{endpoint.files_table: ("load_date", "landed_at") for endpoint in ENDPOINTS},
    "movie_changes": ("changed_at", "received_at"),
}


def snapshot_calendar(hot_lists_df: DataFrame) -> DataFrame:
    """Return load metrics per list and day from first to last snapshot, including missing days."""
    key_cols = ["list_name", "snapshot_date"]
    entry_counts_df = hot_lists_df.groupBy(*key_cols, *LIST_ENTRY_SCHEMA.names).agg(
        F.count("*").alias("copies"),
        F.count_if(F.col("loaded_at").cast("date") > F.col("snapshot_date")).alias(
            "late"
        ),
        F.max("loaded_at").alias("loaded_at"),
    )
    load_stats_df = entry_counts_df.groupBy(*key_cols).agg(
        F.sum("copies").alias("row_count"),
        F.count_distinct("id").alias("distinct_movies"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.sum("late").alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    date_range = F.sequence(F.min("snapshot_date"), F.max("snapshot_date"))
    dates_df = hot_lists_df.agg(date_range.alias("days")).select(
        F.explode("days").alias("snapshot_date")
    )
    calendar_df = dates_df.withColumn("list_name", F.explode(F.lit(list(HOT_LISTS))))
    audit_df = calendar_df.join(load_stats_df, key_cols, "left")
    return audit_df.withColumn("is_missing", F.col("row_count").isNull()).fillna(0)


def arrival_delays(tables: Tables) -> DataFrame:
    """Count each feed's rows by arrival delay in calendar days, with the cumulative share."""
    delays_df = union_all(
        tables.read(name).select(
            F.lit(name).alias("table_name"),
            F.date_diff(arrival_col, event_col).cast("bigint").alias("days_late"),
        )
        for name, (event_col, arrival_col) in ARRIVAL_COLUMNS.items()
    )
    counts_df = delays_df.groupBy("table_name", "days_late").agg(
        F.count("*").alias("row_count")
    )
    window = Window.partitionBy("table_name")
    total_rows = F.sum("row_count")
    cumulative_share = total_rows.over(window.orderBy("days_late")) / total_rows.over(
        window
    )
    return counts_df.withColumn("arrived_share", cumulative_share)


def find_page_gaps(pages_df: DataFrame, last_page: int = LAST_PAGE) -> DataFrame:
    """Return response counts and the pages with no valid response, per list and day.

    Every list is expected on every day from the first response to the last. The expected page
    count is the highest ``total_pages`` in its responses, clamped between 1 and ``last_page``.
    """
    is_valid = F.col("reason").isNull()
    key_cols = ["list_name", "snapshot_date"]
    response_stats_df = (
        responses.validate_pages(pages_df, last_page)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("responses"),
            F.count_if(~is_valid).alias("rejected_responses"),
            F.max("answer.total_pages").alias("expected_pages"),
            F.collect_set(F.when(is_valid, F.col("answer.page"))).alias("pages"),
        )
    )
    date_range_df = pages_df.agg(
        F.sequence(F.min("snapshot_date"), F.max("snapshot_date")).alias("days")
    )
    calendar_df = date_range_df.select(
        F.explode("days").alias("snapshot_date")
    ).withColumn("list_name", F.explode(F.lit(list(HOT_LISTS))))
    expected_count = F.least(F.greatest("expected_pages", F.lit(1)), F.lit(last_page))
    audit_df = (
        calendar_df.join(response_stats_df, key_cols, "left")
        .fillna(0, ["responses", "rejected_responses"])
        .withColumns(
            {"expected_pages": expected_count, "pages": F.coalesce("pages", F.array())}
        )
    )
    page_numbers = F.slice(
        F.sequence(F.lit(1), F.lit(last_page)), 1, F.col("expected_pages").cast("int")
    )
    missing_pages = F.array_except(page_numbers.cast("array<bigint>"), "pages").cast(
        "array<string>"
    )
    return audit_df.select(
        *audit_df.columns[:-1],
        F.array_size("pages").cast("bigint").alias("loaded_pages"),
        F.array_join(missing_pages, ",").alias("missing_pages"),
    )


def validate_documents(
    warehouse: Warehouse, file_dfs: Mapping[Endpoint, DataFrame]
) -> DataFrame:
    """Quarantine invalid files with their bodies, and publish accepted and rejected counts."""
    validated_df = materialize(
        union_all(_validate_files(endpoint, df) for endpoint, df in file_dfs.items())
    )
    is_rejected = F.col("reason").isNotNull()
    counts_df = validated_df.groupBy("endpoint", "load_date").agg(
        F.count_if(~is_rejected).alias("accepted"),
        F.count_if(is_rejected).alias("rejected"),
    )
    quarantined_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            QUARANTINE,
            "landed_files",
            validated_df.filter(is_rejected),
            "Files that cannot be loaded.",
        ),
        lambda: warehouse.publish(
            OPERATIONS,
            "landed_file_counts",
            counts_df,
            "Accepted and rejected files per fetch.",
        ),
    )
    return quarantined_df


def _validate_files(endpoint: Endpoint, files_df: DataFrame) -> DataFrame:
    """Validate each file, omitting the parsed document to keep the result small."""
    is_rejected = F.col("reason").isNotNull()
    return endpoint.check(files_df).select(
        F.lit(endpoint.name).alias("endpoint"),
        "load_date",
        "file_id",
        "reason",
        F.when(is_rejected, F.col("document.id")).alias("body_id"),
        "body",
    )


def find_incomplete_films(
    worklist_df: DataFrame, movie_files_df: DataFrame, credit_files_df: DataFrame
) -> DataFrame:
    """Find worklist movies whose details or credits file is missing or invalid in one fetch."""
    movies_df = worklist_df.select("movie_id")
    sources = {
        "details_state": (MOVIES, movie_files_df),
        "credits_state": (CREDITS, credit_files_df),
    }
    for state_col, (endpoint, files_df) in sources.items():
        state = F.when(F.col("reason").isNull(), "ok").otherwise("unusable")
        states_df = (
            endpoint.check(files_df)
            .select("file_id", state)
            .toDF("movie_id", state_col)
        )
        movies_df = movies_df.join(states_df, "movie_id", "left")
    details_ok, credits_ok = (F.col(state_col) == "ok" for state_col in sources)
    incomplete_df = movies_df.fillna("missing").filter(~(details_ok & credits_ok))
    return incomplete_df.withColumn("half_loaded", details_ok | credits_ok)


def detect_schema_drift(movie_files_df: DataFrame) -> DataFrame:
    """Profile the top-level fields of valid movie documents and flag month-over-month changes.

    Ingestion ignores unknown fields and rejects type mismatches in known ones, so this is where
    upstream schema changes become visible.
    """
    valid_df = MOVIES.only().usable(
        movie_files_df.withColumn("text", F.col("body")), "text"
    )
    exploded_df = valid_df.select(
        "load_date", F.explode(F.from_json("text", "map<string,variant>"))
    )
    field_types_df = exploded_df.select(
        "load_date",
        F.col("key").alias("field_name"),
        _json_type(F.col("value")).alias("json_type"),
    )
    type_counts_df = field_types_df.groupBy(
        "load_date", "field_name", "json_type"
    ).count()
    observed_df = materialize(
        type_counts_df.groupBy("load_date", "field_name").agg(
            F.sum("count").alias("present_count"),
            F.sum(F.when(F.col("json_type").isNull(), F.col("count"))).alias(
                "null_count"
            ),
            F.array_join(F.array_sort(F.collect_list("json_type")), ",").alias(
                "json_types"
            ),
        )
    )
    load_dates = observed_df.agg(F.collect_set("load_date")).scalar()
    fields_df = (
        observed_df.select("field_name").distinct().withColumn("load_dates", load_dates)
    )
    expected_df = fields_df.select(
        F.explode("load_dates").alias("load_date"), "field_name"
    )
    monthly_df = (
        expected_df.join(observed_df, ["load_date", "field_name"], "left")
        .fillna(0)
        .fillna("")
    )

    window = Window.partitionBy("field_name").orderBy("load_date")
    current_count = F.col("present_count")
    current_types = F.col("json_types")
    prev_count = F.lag(current_count).over(window)
    prev_types = F.lag(current_types).over(window)
    drift = (
        F.when((prev_count == 0) & (current_count > 0), "added")
        .when((prev_count > 0) & (current_count == 0), "removed")
        .when(
            (prev_types != "") & (current_types != "") & (prev_types != current_types),
            "retyped",
        )
        .otherwise("none")
    )
    return monthly_df.withColumn("drift", drift)


def _json_type(value: Column) -> Column:
    """Return the JSON type of a variant value, or null for JSON null."""
    schema_prefix = F.substring(F.schema_of_variant(value), 1, 3)
    type_names = {"ARR": "array", "BOO": "boolean", "OBJ": "object", "STR": "string"}
    json_type = F.when(value.isNull() | (schema_prefix == "VOI"), None)
    for prefix, name in type_names.items():
        json_type = json_type.when(schema_prefix == prefix, name)
    return json_type.otherwise("number")


def dq_snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing snapshots, duplicate loads and late arrivals for the three hot lists."""
    return snapshot_calendar(open_tables(spark, data_dir).hot_lists())


def dq_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per feed, for tuning watermarks and reload lookback windows."""
    return arrival_delays(open_tables(spark, data_dir))


def dq_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hot list pages that have no valid response and need to be refetched."""
    return find_page_gaps(open_tables(spark, data_dir).read("list_pages"))


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed movie and credit documents that fail validation, with the reason."""
    tables = open_tables(spark, data_dir)
    file_dfs = {endpoint: tables.read(endpoint.files_table) for endpoint in ENDPOINTS}
    return validate_documents(Warehouse.temporary(spark), file_dfs).drop("body")


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added fields, removed fields and type changes in movie documents by month."""
    return detect_schema_drift(open_tables(spark, data_dir).read("movie_files"))


def fetch_completeness(
    spark: SparkSession,
    data_dir: str,
    run_date: date = MONTHLY_RUN_DATE,
    popularity_floor: float = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Publish the retry worklist: movies with missing or invalid files in a monthly fetch."""
    tables = open_tables(spark, data_dir)
    latest_export_df = exports.get_latest_export(tables.read("id_export_lines"))
    worklist_df = exports.worklist(latest_export_df, popularity_floor)
    is_run_date = F.col("load_date") == run_date
    file_dfs = (
        tables.read(endpoint.files_table).filter(is_run_date) for endpoint in ENDPOINTS
    )
    return Warehouse.temporary(spark).publish(
        OPERATIONS,
        "retry_worklist",
        find_incomplete_films(worklist_df, *file_dfs),
        "Films to fetch again.",
    )
