"""Strict CSV parsing that reports malformed quoting, which Spark's CSV parser silently repairs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# A field is either quoted, with inner quotes escaped by doubling, or unquoted. The quantifiers are
# possessive, so a line of any length is matched in linear time and without recursion.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf'{_QUOTED_FIELD_PATTERN}|[^",]*+'
_FILE_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",\r\n]*+)'


def split_records(text: Column) -> Column:
    """Split the contents of a CSV file into records.

    Only records with valid quoting can span lines, so a truncated line becomes its own record.
    """
    record_pattern = f"{_FILE_FIELD_PATTERN}(?:,{_FILE_FIELD_PATTERN})*+"
    return regexp_extract_all(
        text, lit(rf"\uFEFF?({record_pattern}|[^\n]*+)(?:\r?\n|\z)"), 1
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping their quotes. Return null if quoting is malformed."""
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"),
        regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),"), 1),
    )


def field_text(field: Column) -> Column:
    """Unquote a field without trimming it. Return null for an empty field, quoted or not."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
