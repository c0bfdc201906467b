"""Type casts that behave the same regardless of session configuration."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    raise_error,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType, TimestampType

# Lowercase placeholders that export tools write for a missing number or timestamp.
MISSING_MARKERS = ("", "na", "n/a", "nan", "nat", "none", "null")


def cast_or_raise(value: Column, data_type: DataType, column_name: str) -> Column:
    """Cast to ``data_type``, raising an error that names ``column_name`` on invalid values."""
    if data_type == StringType():
        return try_cast(value, data_type)
    error_prefix = lit(f"{column_name} is not a valid {data_type.simpleString()}: ")
    cast_error = raise_error(concat(error_prefix, value.cast("string")))
    return coalesce(try_cast(value, data_type), when(is_present(value), cast_error))


def try_cast(value: Column, data_type: DataType) -> Column:
    """Cast to ``data_type``, returning null for invalid values.

    Timestamps without a time zone are treated as UTC. Integers may have a zero fractional part,
    as in ``1.0``.
    """
    text = value.cast("string")
    if data_type == TimestampType():
        return _parse_timestamp(text)
    if isinstance(data_type, IntegralType):
        return regexp_replace(text, r"\.0*\z", "").try_cast(data_type)
    return value.try_cast(data_type)


def is_present(value: Column) -> Column:
    """Check that the value is not a missing-value marker."""
    return ~lower(trim(value.cast("string"))).isin(*MISSING_MARKERS)


def _parse_timestamp(text: Column) -> Column:
    has_zone = text.rlike(r":[0-9.]+ ?[A-Za-z+-]")
    utc_text = concat(text.try_cast("timestamp_ntz").cast("string"), lit("Z"))
    return when(has_zone, text).otherwise(utc_text).try_cast("timestamp")
