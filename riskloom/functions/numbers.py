"""Numeric helpers with consistent handling of missing values, division by zero and rounding."""

import math
from collections.abc import Sequence
from numbers import Real

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    lit,
    pmod,
    rint,
    try_divide,
    when,
)

# Strict numeric formats. Spark's casts also accept "1d", "0x1p3", "NaN" and surrounding whitespace.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinity with null so that aggregates skip them."""
    value = value.cast("double")
    return when(F.abs(value) < math.inf, value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_half_even(value: Column, places: int) -> Column:
    """Round the binary double half to even.

    ``bround`` rounds the decimal string representation instead, so it differs on values like 1.015.
    """
    factor = 10.0**places
    return rint(value * factor) / factor


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent; return null if invalid."""
    return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), finite(text.try_cast("double")))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an optionally signed integer as ``data_type``; return null if invalid or overflowing."""
    return when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast(data_type))


def double_array_literal(values: Sequence) -> Column:
    """Build an array literal of finite doubles with the same nesting as ``values``.

    Spark's codegen references array literals instead of inlining them, so iterations that change
    only the values reuse the previously compiled code.
    """
    return expr(_to_sql_literal(values))


def bucket_index(column: str, edges: Sequence[float]) -> Column:
    """Count the ascending ``edges`` at or below the column's value, using binary search.

    Comparing against the edges directly avoids the rounding errors of dividing by a bucket width,
    which can assign a value to the wrong bucket.
    """

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        below = build_search_expr(low, mid)
        above = build_search_expr(mid + 1, high)
        return f"if(`{column}` < {_to_sql_literal(edges[mid])}, {below}, {above})"

    return expr(build_search_expr(0, len(edges)))


def _to_sql_literal(values: Real | Sequence) -> str:
    if isinstance(values, Real):
        return f"{float(values)!r}D"
    return f"array({', '.join(map(_to_sql_literal, values))})"
