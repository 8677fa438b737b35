from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.dates import (
    decade,
    parse_date,
    previous_month,
    utc_instant,
    week_start,
)
from reelhouse.functions.json_text import with_json_object
from reelhouse.functions.literals import literal_sql
from reelhouse.functions.numbers import NUMERIC, exact_ratio, floor_div
from reelhouse.session import create_literal_df
from reelhouse.sources.schemas import (
    BIGINT,
    EXPORT_LINE_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)
from tests.support import assert_rows, get_physical_plan


def texts(spark, values):
    return create_literal_df(spark, [(value,) for value in values], record(text=STRING))


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    valid_dates = {"2020-02-29": date(2020, 2, 29), "0001-01-01": date(1, 1, 1)}
    invalid_dates = [
        "",
        "1994",
        "2003-07",
        "2021-02-29",
        "0000-01-01",
        "2020-1-01 ",
        "2020-01-01\n",
        None,
    ]
    parsed_df = texts(spark, [*valid_dates, *invalid_dates]).select(
        "text", parse_date("text")
    )
    assert_rows(
        parsed_df, [*valid_dates.items(), *((text, None) for text in invalid_dates)]
    )


def test_decade_and_week_start_truncate_to_period_start(spark):
    dates_df = texts(spark, ["1989-12-31", "1990-01-01"]).select(
        parse_date("text").alias("day")
    )
    assert_rows(
        dates_df.select(decade("day"), week_start("day")),
        [(1980, date(1989, 12, 25)), (1990, date(1990, 1, 1))],
    )


def test_previous_month_crosses_year_boundary():
    assert previous_month(date(2026, 1, 15)) == (date(2025, 12, 1), date(2026, 1, 1))


def test_utc_instant_ignores_session_time_zone(strained_spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 30, 0, 123_456)
    timestamps_df = create_literal_df(
        strained_spark, [(dst_gap_time,)], record(at=TIMESTAMP)
    )
    micros = round(dst_gap_time.replace(tzinfo=UTC).timestamp() * 1_000_000)
    assert_rows(timestamps_df.select(F.unix_micros(utc_instant("at"))), [(micros,)])


def test_exact_ratio_is_accurate_to_nine_decimal_places(spark):
    max_bigint = 2**63 - 1
    below_rounding_midpoint = (10**9 // 2, 10**18 + 1)
    pairs = [
        (10, 3),
        (-2, 3),
        (1, 2 * 10**9),
        (-1, 2 * 10**9),
        (max_bigint, 1),
        below_rounding_midpoint,
    ]
    pairs += [(max_bigint - 1, max_bigint), (0, 7)]
    amounts_df = create_literal_df(spark, pairs, record(a=BIGINT, b=BIGINT))
    ratio = exact_ratio(F.col("a").cast(NUMERIC), F.col("b").cast(NUMERIC))
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            (a, b, (Decimal(a) / b).quantize(Decimal("1e-9"))) for a, b in pairs
        ]
    assert_rows(amounts_df.select("*", ratio), expected)


def test_floor_division_is_exact_and_rounds_down(spark):
    numbers = [-(2**63), -100_001, -100_000, -1, 0, 99_999, 2**63 - 1]
    ids_df = create_literal_df(
        spark, [(number,) for number in numbers], record(id=BIGINT)
    )
    assert_rows(
        ids_df.select(floor_div(ids_df.id, 100_000)), [(n // 100_000,) for n in numbers]
    )


@pytest.mark.parametrize("text", ["plain", "it's", "back\\slash", "''"])
def test_sql_string_literals_round_trip(spark, text):
    assert_rows(spark.sql(f"SELECT {literal_sql(text)}"), [(text,)])


def test_json_parser_accepts_only_single_complete_object(spark):
    valid = ['{"id": 1}', ' {"id": 1, "other": [{}]}\t', "{}"]
    # Deliberately malformed inputs that a lenient parser would accept.
    invalid = [
        '{"id": 1} x',
        '{"id": 1}{}',
        '{"id": 1},{}',
        '{"id": 1}]}',
        '[{"id": 1}]',
        "null",
    ]
    invalid += [
        '{"id": 1, "original_title": "cu',
        "{'id': 1}",
        '{"id": "one"}',
        "",
        "7",
        None,
    ]
    invalid += [
        '{"id":1},null]} junk',
        '{"id":1},null],"x":[0',
        '{"id":1}],"items":[{"id":1}',
    ]
    parsed_df = with_json_object(
        texts(spark, valid + invalid), "text", EXPORT_LINE_SCHEMA, "line"
    )
    assert_rows(
        parsed_df.filter("line IS NOT NULL").select("text"), [(text,) for text in valid]
    )


def test_json_is_parsed_once_with_multiple_filters(spark):
    parsed_df = with_json_object(
        texts(spark, ["{}"]).repartition(2), "text", EXPORT_LINE_SCHEMA, "line"
    )
    filtered_df = parsed_df.filter("line.id > 0 AND line.popularity > 0").select(
        "line.*"
    )
    assert get_physical_plan(filtered_df).count("from_json") == 1
