"""Parse delivered CSV lines into typed transactions, with a validation outcome for every line.

Parsing is a narrow transformation using built-in expressions, so it works in batch and streaming.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    spark_partition_id,
    struct,
    transform,
    trim,
    when,
)

from riskloom.functions.csv_text import field_text, split_fields
from riskloom.functions.numbers import parse_decimal, parse_integer
from riskloom.functions.times import parse_instant, utc_date
from riskloom.schema import (
    AMOUNT_COL,
    FRAUD_COL,
    TRANSACTION_TIME_COL,
    TRANSACTIONS_SCHEMA,
    VALUE_COL,
)
from riskloom.sources.storage import materialize

ACCEPTED = "accepted"
NON_DATA_OUTCOMES = ("header", "blank")
DEFAULT_HEADER = ",".join(TRANSACTIONS_SCHEMA.names)

# Typed fields in validation order, each mapped to its parser and the outcome if parsing fails.
_TYPED_FIELDS = {
    TRANSACTION_TIME_COL: (parse_instant, "bad_time"),
    AMOUNT_COL: (parse_decimal, "bad_amount"),
    VALUE_COL: (parse_decimal, "bad_value"),
    FRAUD_COL: (lambda text: parse_integer(text, "int"), "bad_flag"),
}


def with_layouts(lines: DataFrame) -> DataFrame:
    """Add a ``layout`` column to each line, derived from the header of its file.

    Files remain split across tasks. Only non-default headers are joined back; lines from files with
    the default header get a null layout.
    """
    first_splits = lines.filter("starts_file").withColumn(
        "place", monotonically_increasing_id()
    )
    headers = first_splits.groupBy("file_path").agg(
        min_by("line_text", "place").alias("header")
    )
    header = col("header")
    names = coalesce(transform(split_fields(header), field_text), array())
    indices = [
        array_position(names, name).cast("int") - 1
        for name in TRANSACTIONS_SCHEMA.names
    ]
    layout = struct(header, size(names).alias("width"), array(*indices).alias("places"))
    custom_layouts = headers.filter(header != DEFAULT_HEADER).select(
        "file_path", layout.alias("layout")
    )
    return lines.join(materialize(custom_layouts), "file_path", "left")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and append ``texts``, the eight typed columns and ``outcome``.

    ``texts`` is a struct of the unquoted fields, null unless the row is a well-formed data line.
    If there is a ``line_no`` column, line 1 of each file is its header. If there is a ``layout``,
    fields are matched by name, and all lines of a file are rejected if its header is missing any of
    the eight columns.
    """
    line = col("line_text")
    fields = col("fields")
    texts = col("texts")
    is_header = col("line_no") == 1 if "line_no" in lines.columns else lit(False)
    num_fields = _get_layout_field(lines, "width", len(TRANSACTIONS_SCHEMA))
    indices = _get_layout_field(lines, "places", list(range(len(TRANSACTIONS_SCHEMA))))
    has_all_columns = array_min(indices) >= 0
    is_well_formed = ~is_header & has_all_columns & (size(fields) == num_fields)
    indexed_names = enumerate(TRANSACTIONS_SCHEMA.names)
    unquoted = [
        field_text(get(fields, indices[i])).alias(name) for i, name in indexed_names
    ]

    typed_cols = {name: texts[name] for name in TRANSACTIONS_SCHEMA.names}
    outcome = (
        when(is_header, "header")
        .when(trim(line) == "", "blank")
        .when(~has_all_columns, "bad_header")
        .when(texts.isNull(), "malformed")
    )
    for name, (parser, error_outcome) in _TYPED_FIELDS.items():
        typed_cols[name] = parser(texts[name])
        outcome = outcome.when(
            texts[name].isNotNull() & col(name).isNull(), error_outcome
        )

    tokenized = _with_columns_evaluated_once(lines, {"fields": split_fields(line)})
    tokenized = _with_columns_evaluated_once(
        tokenized, {"texts": when(is_well_formed, struct(*unquoted))}
    )
    parsed = _with_columns_evaluated_once(tokenized.drop("fields"), typed_cols)
    return parsed.withColumn("outcome", outcome.otherwise(ACCEPTED))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines for loading, keeping the outcome, typed values and, if not accepted, raw text."""
    parsed = parse_lines(lines if "line_no" in lines.columns else with_layouts(lines))
    rejected_text = when(col("outcome") != ACCEPTED, col("line_text"))
    return parsed.withColumn("line_text", rejected_text).drop("texts")


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the accepted lines as typed transactions, each with its ``file_name``."""
    return parsed.filter(col("outcome") == ACCEPTED).select(
        "file_name", *TRANSACTIONS_SCHEMA.names
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected data lines, each with its file name and rejection reason."""
    rejected = parsed.filter(~col("outcome").isin(ACCEPTED, *NON_DATA_OUTCOMES))
    if "line_no" not in parsed.columns:
        rejected = _exclude_header_rows(rejected)
    return rejected.select("file_name", "line_text", col("outcome").alias("reason"))


def outcome_report(parsed: DataFrame) -> DataFrame:
    """Return the line count and first line number per file and outcome. Requires ``line_no``."""
    return parsed.groupBy("file_name", "outcome").agg(
        count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )


def time_report(parsed: DataFrame, key_col: str) -> DataFrame:
    """Return the raw time, parse status, timestamp and UTC date of each well-formed line."""
    text = col("texts")[TRANSACTION_TIME_COL]
    timestamp = col(TRANSACTION_TIME_COL)
    status = (
        when(text.isNull(), "missing").when(timestamp.isNull(), "bad").otherwise("ok")
    )
    return parsed.filter(col("texts").isNotNull()).select(
        key_col,
        text.alias("time_text"),
        status.alias("status"),
        timestamp,
        utc_date(timestamp).alias("transaction_date"),
    )


def infer_types(parsed: DataFrame) -> DataFrame:
    """Count each column's values by type and infer its narrowest data type.

    The type is inferred over all well-formed lines and over accepted lines only. The two differ
    when a few invalid values would widen a numeric column to string.
    """
    well_formed = parsed.filter(col("texts").isNotNull())
    fields = well_formed.select(
        (col("outcome") == ACCEPTED).alias("accepted"),
        posexplode(array("texts.*")).alias("position", "text"),
    )
    text = col("text")
    value_type = col("kind")
    is_accepted = col("accepted")
    value_types = fields.select(
        "position",
        is_accepted,
        when(text.isNull(), "empty")
        .when(parse_decimal(text).isNull(), "text")
        .when(parse_integer(text, "long").isNull(), "decimal")
        .otherwise("integer")
        .alias("kind"),
    )
    all_positions = parsed.sparkSession.range(len(TRANSACTIONS_SCHEMA), numPartitions=1)
    value_types = value_types.union(all_positions.selectExpr("int(id)", "null", "null"))

    def narrowest_type(row_filter: Column) -> Column:
        def has_type(type_name: str) -> Column:
            return count_if(row_filter & (value_type == type_name)) > 0

        is_integral = has_type("integer") & ~has_type("decimal")
        return (
            when(has_type("text"), "string")
            .when(is_integral, "bigint")
            .otherwise("double")
        )

    position = col("position")
    report = value_types.groupBy(position).agg(
        lit(TRANSACTIONS_SCHEMA.names)[position].alias("column_name"),
        (position + 1).alias("column_no"),
        *[
            count_if(value_type == name).alias(f"{name}_count")
            for name in ("empty", "integer", "decimal", "text")
        ],
        narrowest_type(lit(True)).alias("inferred_type"),
        narrowest_type(is_accepted).alias("accepted_type"),
    )
    return report.drop("position")


def _get_layout_field(lines: DataFrame, field: str, default: object) -> Column:
    overrides = [col("layout")[field]] if "layout" in lines.columns else []
    return coalesce(*overrides, lit(default))


def _exclude_header_rows(rejected: DataFrame) -> DataFrame:
    """Drop one header per file from the rejected lines.

    Without line numbers, a header is parsed as an invalid data line. Repeated headers stay rejected.
    """
    is_header = col("line_text") == _get_layout_field(
        rejected, "header", DEFAULT_HEADER
    )
    # Only a file's headers must share a partition; salt its other lines to keep them distributed.
    salted = rejected.withColumn("group", when(~is_header, spark_partition_id()))
    row_number = F.row_number().over(
        Window.partitionBy("file_path", "group").orderBy("line_text")
    )
    return salted.withColumn("place", row_number).filter(
        ~is_header | (col("place") > 1)
    )


def _with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Append columns through a one-row generator, so that each is evaluated once per line.

    With a plain projection, the optimizer would inline the parsing into every downstream filter.
    """
    aliased = [value.alias(name) for name, value in columns.items()]
    return df.select("*", inline(array(struct(*aliased))))
