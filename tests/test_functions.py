import json
import math
import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat_ws, explode, lit

from starloom.functions.dates import (
    calendar_attributes,
    date_key,
    date_from_key,
    from_micros,
    to_micros,
)
from starloom.functions.money import try_round_money
from starloom.functions.records import json_record, parse_amount, parse_day
from starloom.functions.text import WHITESPACE, clean_text, is_blank, match_key
from tests.shop import EDGE_CASE_TEXTS, DST_GAP_TIMESTAMP
from tests.support import settings


def evaluate(spark, expression, values, data_type=None):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, data_type)}))
    return df.select(expression).toArrow().column(0).to_pylist()


def test_money_rounding_uses_exact_binary_value(spark):
    rng = random.Random(1)
    ties = [half_cents / 200 for half_cents in range(-4001, 40_001, 2)]
    amounts = [
        *ties,
        *(
            math.nextafter(tie, direction)
            for tie in ties
            for direction in (-math.inf, math.inf)
        ),
        *(
            rng.randrange(10**6) / 100 * (1 - rng.randrange(100) / 200)
            for _ in range(20_000)
        ),
        *(rng.uniform(-1, 1) * 10.0 ** rng.randrange(-9, 16) for _ in range(20_000)),
    ]
    assert evaluate(spark, try_round_money("x"), amounts) == [
        Decimal(f"{amount:.2f}") for amount in amounts
    ]


def test_money_rounding_returns_null_on_decimal_overflow(spark):
    assert evaluate(spark, try_round_money("x"), [1e16, -3e22, None]) == [
        None,
        None,
        None,
    ]


def test_text_cleaning_matches_python_strip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{WHITESPACE}a b{WHITESPACE}",
        "\u200bKept\ufeff",
        "İSTANBUL ΟΔΟΣ",
    ]
    assert evaluate(spark, clean_text("x"), texts) == [
        (text or "").strip() for text in texts
    ]
    assert evaluate(spark, match_key("x"), texts) == [
        (text or "").strip().lower() for text in texts
    ]


def test_is_blank_treats_only_spaces_as_whitespace(spark):
    assert evaluate(spark, is_blank("x"), [None, "", "  ", "\t", " a"]) == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_calendar_uses_iso_weeks_with_calendar_years(spark):
    attributes = calendar_attributes("x")
    names = (
        "calendar_year",
        "week_number_of_year",
        "day_number_of_week",
        "day_name_of_week",
        "is_weekend",
    )
    formatted = concat_ws(" ", *(attributes[name] for name in names))
    days = [date(2021, 1, 1), date(2021, 1, 3), date(2024, 12, 30)]
    assert evaluate(spark, formatted, days) == [
        "2021 53 5 Friday false",
        "2021 53 7 Sunday true",
        "2024 1 1 Monday false",
    ]


def test_date_keys_round_trip(spark):
    days = [date(2024, 2, 29), date(1999, 12, 31), None]
    keys = [20240229, 19991231, None]
    assert evaluate(spark, date_key("x"), days) == keys
    assert evaluate(spark, date_from_key("x"), keys) == days


def test_microsecond_conversion_ignores_session_time_zone(spark):
    timestamps = [DST_GAP_TIMESTAMP, datetime.min, datetime.max]
    df = spark.range(1).select(
        explode(lit([str(ts) for ts in timestamps]).cast("array<timestamp_ntz>"))
    )
    assert (
        df.select(from_micros(to_micros("col"))).toArrow().column(0).to_pylist()
        == timestamps
    )


def test_json_records_preserve_nulls_and_numeric_precision(spark):
    df = spark.sql(
        """SELECT 'a"\\n' AS text, 1200.50 AS amount, date(null) AS day, 9007199254740993 AS id"""
    )
    record = df.select(json_record(df.schema)).first()[0]
    assert json.loads(record) == {
        "text": 'a"\n',
        "amount": "1200.50",
        "day": None,
        "id": 9007199254740993,
    }


def test_parses_staged_amounts_and_dates(spark):
    assert evaluate(spark, parse_amount("x"), ["2.6750", "", None, "-1"]) == [
        2.675,
        0,
        0,
        -1,
    ]
    assert evaluate(spark, parse_day("x"), ["2022-05-15 13:00:00", None]) == [
        date(2022, 5, 15),
        None,
    ]


@pytest.mark.parametrize(
    ("parse", "text"),
    [
        (parse_amount, "1,5"),
        (parse_amount, "NaN"),
        (parse_day, "2022"),
        (parse_day, "2023-02-29"),
    ],
)
def test_malformed_staged_text_fails_even_without_ansi_mode(spark, parse, text):
    with settings(spark, {"spark.sql.ansi.enabled": False}), pytest.raises(
        PySparkException, match="malformed x"
    ):
        evaluate(spark, parse("x"), [text])
