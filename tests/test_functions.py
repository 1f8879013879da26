from __future__ import annotations

import hashlib
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from boursekit.functions.arithmetic import exact_mean, rounded_ratio
from boursekit.functions.dates import (
    timestamp_literal,
    last_business_day,
    utc_date,
    to_utc_timestamp_ntz,
    week_start,
)
from boursekit.functions.keys import surrogate_key
from boursekit.functions.parsing import parse
from boursekit.schemas import DATE, MONEY, TIMESTAMP_NTZ, LONG
from tests.brute_force import to_money, to_whole


def evaluate(spark, expression, **columns):
    return (
        spark.createDataFrame(pa.table(columns))
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def assert_parses(spark, data_type, expected):
    assert (
        dict(
            zip(
                expected, evaluate(spark, parse("text", data_type), text=list(expected))
            )
        )
        == expected
    )


def test_parse_decimal_accepts_only_ascii_numbers_in_range(spark):
    valid = {
        "-5": -5,
        ".5": 0.5,
        "5.": 5,
        " 1.2E3 ": 1200,
        "-0.00005": Decimal("-0.0001"),
        "1e-50": 0,
    }
    invalid = [
        "",
        ".",
        "1,200",
        "NaN",
        "Infinity",
        "1 2",
        "5\n",
        "\t5",
        "５",
        "1e16",
        "9999999999999999.99995",
        "1e",
        "5d",
    ]
    assert_parses(spark, MONEY, valid | dict.fromkeys(invalid))


def test_parse_decimal_does_not_fail_or_hang_on_extreme_exponents(spark):
    assert_parses(
        spark,
        MONEY,
        {
            "1e999999999": None,
            "1e-999999999": 0,
            "0e999999999": 0,
            "-.0E50": 0,
            ".e-99999": None,
        },
    )


def test_parse_long_accepts_only_integers_in_range(spark):
    valid = {" 12 ": 12, "+7": 7, "007": 7, str(-(2**63)): -(2**63)}
    assert_parses(
        spark,
        LONG,
        valid | dict.fromkeys(["12.0", "1e3", "12L", "-", str(2**63), "1\n"]),
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0015.e-+ ", max_size=7), min_size=200, max_size=200))
def test_numeric_parsing_matches_python_reference(spark, texts):
    assert_parses(spark, MONEY, {text: to_money(text) for text in texts})
    assert_parses(spark, LONG, {text: to_whole(text) for text in texts})


def test_parse_rejects_invalid_or_incomplete_dates_and_timestamps(spark):
    invalid = ["2021", "2021-1-5", "2021-02-30", "0000-01-01"]
    invalid += ["2021-01-05T15:00", "2021-01-05T24:00:00", "2021-01-05T15:00:00Z"]
    assert_parses(
        spark,
        DATE,
        {" 2020-02-29 ": date(2020, 2, 29), "2021-01-05T15:00:00": None}
        | dict.fromkeys(invalid),
    )
    dst_gap_case = {"2021-03-14 02:30:00.25": datetime(2021, 3, 14, 2, 30, 0, 250000)}
    assert_parses(
        spark,
        TIMESTAMP_NTZ,
        dst_gap_case | dict.fromkeys([*invalid, "2021-01-05T15:00:00.1234567"]),
    )


def test_exact_mean_avoids_double_rounding(spark):
    changes = pa.array(
        [Decimal("0.0001"), *[Decimal(0)] * 200, None], pa.decimal128(20, 4)
    )
    assert evaluate(spark, exact_mean(F.col("change"), 6), change=changes) == [0]


amounts = st.decimals(-(10**15), 10**15, places=4) | st.decimals(-9, 9, places=1)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(amounts, amounts), min_size=50, max_size=50))
def test_rounded_ratio_matches_exact_arithmetic(spark, pairs):
    numerators, denominators = (
        pa.array(values, pa.decimal128(20, 4)) for values in zip(*pairs)
    )
    ratios = evaluate(
        spark,
        rounded_ratio(F.col("a") * 100, F.col("b"), DecimalType(30, 4)),
        a=numerators,
        b=denominators,
    )
    with localcontext(prec=80):
        assert ratios == [
            (100 * a / b).quantize(Decimal("0.0001"), ROUND_HALF_UP) if b else None
            for a, b in pairs
        ]


def test_utc_helpers_ignore_session_time_zone(spark):
    dst_overlap_time = datetime(2021, 11, 7, 6, 30, 0, 1)
    assert evaluate(
        spark, to_utc_timestamp_ntz(timestamp_literal(dst_overlap_time)), row=[1]
    ) == [dst_overlap_time]
    assert evaluate(
        spark, utc_date(timestamp_literal(datetime(2021, 1, 1, 0, 30))), row=[1]
    ) == [date(2021, 1, 1)]


def test_last_business_day_and_week_start(spark):
    friday_to_monday = [date(2021, 1, day) for day in (1, 2, 3, 4)]

    def get_days_of_month(expression):
        return [day.day for day in evaluate(spark, expression, day=friday_to_monday)]

    assert get_days_of_month(last_business_day(F.col("day"))) == [1, 1, 1, 4]
    assert get_days_of_month(last_business_day(F.col("day"), weekend=(5, 6))) == [
        31,
        31,
        3,
        4,
    ]
    assert get_days_of_month(week_start(F.col("day"))) == [28, 28, 28, 4]


def test_surrogate_key_uses_placeholder_for_nulls(spark):
    keys = evaluate(
        spark, surrogate_key(F.col("a"), F.col("b")), a=["É", None], b=["x", ""]
    )
    assert keys == [
        hashlib.md5(text.encode()).hexdigest()
        for text in ("É-x", "_dbt_utils_surrogate_key_null_-")
    ]
