"""Tests for numeric, timestamp and column name helpers. Invalid input strings are synthetic."""

import datetime
import math

import pytest
from pyspark.sql.functions import array, col, lit

from riskloom.functions import numbers, times
from riskloom.functions.names import ExactColumns, numeric_columns
from riskloom.schema import MissingColumnsError
from tests.support import to_row_tuples, parse_utc


@pytest.fixture
def applied(table):
    """Return a helper that evaluates a column expression on each value, preserving input order."""

    def apply(expression, values, data_type):
        df = table(list(enumerate(values)), f"no int, x {data_type}")
        return [
            value
            for _, value in sorted(to_row_tuples(df.select("no", expression(col("x")))))
        ]

    return apply


def test_finite_replaces_nan_and_infinities_with_null(applied):
    values = [1.5, None, math.nan, math.inf, -math.inf]
    assert applied(numbers.finite, values, "double") == [1.5, None, None, None, None]


def test_round_half_even_uses_binary_double_value(applied):
    rounded = applied(
        lambda x: numbers.round_half_even(x, 2), [0.125, 0.375, 1.015], "double"
    )
    assert rounded == [0.12, 0.38, 1.01]


def test_parse_decimal_is_strict(applied):
    valid = {"1": 1.0, "-1.5e+03": -1500.0, "+.5": 0.5, "7.": 7.0}
    invalid = [
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        " 1",
        "1\n",
        "1,5",
        "1e999",
        "--",
        "١",
        "",
    ]
    parsed = applied(numbers.parse_decimal, [*valid, *invalid], "string")
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_integer_rejects_overflow_and_decimal_point(applied):
    strings = ["+1", "-2147483648", "007", "2147483648", "1.0", " 1"]
    parsed = applied(lambda x: numbers.parse_integer(x, "int"), strings, "string")
    assert parsed == [1, -2147483648, 7, None, None, None]


def test_bucket_index_assigns_boundary_value_to_upper_bucket(applied):
    values = [0.0, 0.1, math.nextafter(0.3, 0), 0.3, 9.0]
    buckets = applied(
        lambda _: numbers.bucket_index("x", [0.1, 0.3, 0.3]), values, "double"
    )
    assert buckets == [0, 1, 1, 3, 3]


def test_parse_instant_converts_to_utc_and_rejects_invalid_timestamps(applied):
    valid = {
        "2024-07-01T00:01:45Z": "2024-07-01 00:01:45",
        "2024-07-01 00:52:31": "2024-07-01 00:52:31",
        "2024-06-30T23:01:38.123456-05:00": "2024-07-01 04:01:38.123456",
        "2024-02-29 02:00:00.5+05:30": "2024-02-28 20:30:00.5",
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-07-01 24:00:00",
        "2024-07-01 23:59:60",
        "2024-07-01",
        "2024-07-01 00:00:00.1234567",
        "2024-07-01 00:00:00+05:60",
        " 2024-07-01 00:00:00",
        "0000-01-01 00:00:00",
    ]
    expected = [
        *map(datetime.datetime.fromisoformat, valid.values()),
        *[None] * len(invalid),
    ]
    assert applied(times.parse_instant, [*valid, *invalid], "string") == expected


def test_calendar_parts_are_utc_with_monday_as_zero(applied):
    instants = [
        parse_utc("2024-01-01 00:00"),
        parse_utc("2023-12-31 23:59"),
        parse_utc("1969-12-31 23:30"),
        None,
    ]
    parts = applied(
        lambda x: array(*times.calendar_parts(x).values()), instants, "timestamp"
    )
    assert parts == [
        [0, 1, 1, 2024, 0],
        [23, 31, 12, 2023, 6],
        [23, 31, 12, 1969, 2],
        [None] * 5,
    ]


def test_days_between_floors_positive_and_negative_intervals(applied):
    starts = [
        parse_utc("2024-01-09 23:00"),
        parse_utc("2024-01-05 01:00"),
        parse_utc("2024-01-10 02:00"),
    ]
    end = lit(parse_utc("2024-01-10 01:00"))
    assert applied(lambda x: times.days_between(x, end), starts, "timestamp") == [
        0,
        5,
        -1,
    ]


def test_exact_columns_resolves_names_case_sensitively(table):
    df = table([(1, 2.0, "x")], "a int, b double, c string").toDF("tv", "TV", "a.`b")
    columns = ExactColumns(df)
    updated_df = columns.assign(
        {"TV": columns["TV"] + columns["tv"], "Tv": columns["a.`b"]}
    )
    assert updated_df.columns == ["tv", "TV", "a.`b", "Tv"]
    assert to_row_tuples(updated_df) == [(1, 3.0, "x", "x")]
    assert numeric_columns(df) == ["tv", "TV"]
    with pytest.raises(MissingColumnsError, match="tV"):
        columns.pick(["tV"])
