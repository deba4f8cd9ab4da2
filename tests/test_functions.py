"""Tests for column expressions, covering parity with plain Python and edge cases."""

import math
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roomtide.functions import clock, keys, labels, numbers, text

FINITE = st.floats(allow_nan=False, allow_infinity=False)
few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def apply(spark):
    """Provide a function that evaluates an expression for each given value of column ``v``."""

    def evaluate(expression, values):
        df = spark.createDataFrame(pa.table({"v": list(values)}))
        return df.select(expression.alias("result")).toArrow()["result"].to_pylist()

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    """Provide a function that checks an expression against an ``{input: expected}`` dict."""

    def assert_cases(expression, cases):
        assert dict(zip(cases, apply(expression, cases))) == cases

    return assert_cases


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_round_tenth_matches_python_on_hundredths(apply):
    values = [hundredths / 100 for hundredths in range(-60_000, 60_001)]
    assert apply(numbers.round_tenth("v"), values) == [
        round(value, 1) for value in values
    ]


def test_round_tenth_matches_python_near_double_precision_limit(apply):
    values = [
        2.0**power + step / 32 for power in range(44, 55) for step in range(-40, 40)
    ]
    assert apply(numbers.round_tenth("v"), values) == [
        round(value, 1) for value in values
    ]


@few_large_examples
@given(st.lists(FINITE, min_size=100, max_size=200))
def test_round_tenth_matches_python_on_any_finite_double(apply, values):
    assert apply(numbers.round_tenth("v"), values) == [
        round(value, 1) for value in values
    ]


def test_round_tenth_normalizes_negative_zero(apply):
    rounded = apply(numbers.round_tenth("v"), [-0.0, -0.04, -1e-300])
    assert [math.copysign(1, value) for value in rounded] == [1, 1, 1]


def test_round_down(check):
    cases = {2.6: 2.5, 2.625: 2.625, -0.1: -0.125, -0.25: -0.25, 1e300: 1e300}
    check(numbers.round_down("v", 0.125), cases)


def test_floor_div_is_exact_and_rounds_down(check):
    check(
        numbers.floor_div("v", 10),
        {-1: -1, -10: -1, 9: 0, 2**62 + 5: (2**62 + 5) // 10},
    )


def test_is_finite_is_never_null(check):
    check(
        numbers.is_finite("v"),
        {1.0: True, None: False, math.nan: False, -math.inf: False},
    )


def test_time_slots_are_start_exclusive_and_end_inclusive(check):
    midnight = utc(2024, 1, 5)
    cases = {
        midnight: -1,
        midnight + timedelta(microseconds=1): 0,
        midnight + timedelta(minutes=15): 0,
        midnight + timedelta(minutes=15, microseconds=1): 1,
        midnight + timedelta(hours=12): 47,
        midnight - timedelta(milliseconds=1): 95,
        utc(1969, 12, 31, 0, 20): 1,
    }
    check(clock.time_slot("v"), cases)
    check(clock.time_slot("v", wrap_midnight=True), cases | {midnight: 95})


def test_calendar_functions_use_utc_regardless_of_session_timezone(check):
    sunday_night = utc(2025, 3, 30, 23, 30)
    check(clock.utc_date("v"), {sunday_night: date(2025, 3, 30)})
    check(clock.hour_of_day("v"), {sunday_night: 23})
    check(clock.is_weekend("v"), {sunday_night: True, utc(2025, 3, 28, 23, 30): False})
    check(clock.shift_time("v", -clock.DAY), {sunday_night: utc(2025, 3, 29, 23, 30)})
    check(
        clock.floor_time("v", clock.HOUR),
        {utc(1969, 12, 31, 23, 59): utc(1969, 12, 31, 23)},
    )


def test_parse_time(check):
    tokens = text.split_tokens("v")
    cases = {
        "2024-01-05 08:10:02.125": utc(2024, 1, 5, 8, 10, 2, 125000),
        "2024-01-05 08:10:02.": utc(2024, 1, 5, 8, 10, 2),
        "2024-02-29 23:59:59.999999": utc(2024, 2, 29, 23, 59, 59, 999999),
        "2025-03-30 02:30:00.0": utc(2025, 3, 30, 2, 30),
        "0001-01-01 00:00:00.": utc(1, 1, 1),
    }
    invalid = [
        "2024-01-05 08:10:02",
        "2024-01-05 08:10:02.1234567",
        "2023-02-29 00:00:00.",
    ]
    invalid += ["0000-01-01 00:00:00.", "2024-1-5 08:10:02.", "2024-01-05 24:00:00."]
    invalid += ["2024-01-05 08:10:60.", "2024-01-05 08:10:02.\n", "2024-01-05", ""]
    check(
        text.parse_time(F.get(tokens, 0), F.get(tokens, 1)),
        cases | dict.fromkeys(invalid),
    )


def test_parse_number(check):
    cases = {"20.5": 20.5, "+.5": 0.5, "-7.": -7.0, "2E+1": 20.0, "1e-999": 0.0}
    invalid = [
        "",
        ".",
        "nan",
        "Infinity",
        "1e999",
        "19,5",
        "20.5f",
        "0x10",
        "1\t",
        "1\n",
        "２",
    ]
    check(
        text.parse_number("v"), cases | dict.fromkeys([*invalid, "1" * 100_000 + "x"])
    )


def test_parse_integer(check):
    cases = {"007": 7, "+3": 3, "-123": -123, "1234": None, "1.0": None, "": None}
    check(text.parse_integer("v", max_digits=3), cases)


def test_trims_only_ascii_whitespace_and_preserves_empty_tokens(check):
    cases = {"\v\f a  b\t\r\n": ["a", "", "b"], "\u00a0a": ["\u00a0a"], "": [""]}
    check(text.split_tokens(text.trim_whitespace("v")), cases)


def test_parses_sensor_id_and_type_from_key(check):
    malformed = dict.fromkeys(
        ["", "7-", "-0", "7-10", "7-0-1", "7-0\n", "７-0", "1" * 19 + "-0"]
    )
    check(keys.parse_sensor_id("v"), {"30-0": 30, "013-3": 13, "7-9": 7} | malformed)
    check(keys.parse_sensor_type("v"), {"30-0": 0, "013-3": 3, "7-9": 9} | malformed)


def test_labels(check):
    check(labels.type_name("v"), {0: "Temperature", 3: "Movement", 4: None, -1: None})
    cases = {19.5: "daytime", 19.5 - 1e-12: "daytime", 19.499: "nighttime", None: None}
    check(labels.day_or_night("v"), cases)
