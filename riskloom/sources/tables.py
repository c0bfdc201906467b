"""Read and write Parquet and CSV tables, enforcing declared schemas on read."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, replace
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

from riskloom.functions.casts import cast_or_raise
from riskloom.functions.names import ExactColumns
from riskloom.schema import (
    CUSTOMER_ID_COL,
    LABELS_SCHEMA,
    LOADED_TRANSACTIONS_SCHEMA,
    CUSTOMER_METRICS,
    TRANSACTIONS_SCHEMA,
    is_count_feature,
    require_columns,
)
from riskloom.session import run_concurrently
from riskloom.sources.storage import join_path, find_first_data_file

# Standard CSV: header row, quotes escaped by doubling, no trimming, and UTC as the default zone.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "mode": "FAILFAST",
    # The parser can only detect a truncated line if it parses every field.
    "columnPruning": "false",
    "maxColumns": "1000000",
    # These spellings are accepted in addition to "NaN" and "Infinity".
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}

# For round-tripping write_csv output: a lone carriage return is data, and "" is empty, not null.
_LOSSLESS_CSV_OPTIONS = {**CSV_OPTIONS, "lineSep": "\n", "nullValue": "\0null\0"}

# An unclosed quote on a truncated line must not silently consume the following lines.
_MULTILINE_CSV_OPTIONS = {"multiLine": "true", "unescapedQuoteHandling": "RAISE_ERROR"}

_CSV_WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
}


def is_csv(spark: SparkSession, location: str) -> bool:
    """Return whether the location holds CSV (possibly compressed) or Parquet, by file extension.

    True means CSV.
    """
    if location.endswith(".parquet"):
        return False
    sample_path = find_first_data_file(spark, location)
    if sample_path is None:
        raise FileNotFoundError(f"there are no data files at {location}")
    return "csv" in sample_path.rpartition("/")[2].lower().split(".")[1:]


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema``, matched by name, from Parquet or from CSV with a header."""
    return _read_with_schema(spark, location, schema, may_span_lines=True)


def read_transactions(
    spark: SparkSession, location: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the given transaction columns, or all columns by default.

    Reading all columns also keeps undeclared ones; for CSV, their types are inferred from a full
    scan. Each CSV line is one transaction, and a line with the wrong field count fails the job.
    """
    schema = LOADED_TRANSACTIONS_SCHEMA
    if columns is not None:
        return _read_with_schema(
            spark, location, StructType([schema[name] for name in columns])
        )
    df = _read_parquet_or_csv(
        spark, location, CSV_OPTIONS, dict.fromkeys(schema.names, StringType()).get
    )
    require_columns(df.columns, TRANSACTIONS_SCHEMA.names, location)
    return _cast_to_schema(df, schema)


def read_customers(
    spark: SparkSession, location: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Read a customer table with any number of columns. CSV metrics and counts become doubles."""
    df = _read_parquet_or_csv(
        spark,
        location,
        _LOSSLESS_CSV_OPTIONS,
        _customer_field_type,
        may_span_lines=True,
    )
    require_columns(df.columns, [CUSTOMER_ID_COL, *required_cols], location)
    return _cast_to_schema(df, LABELS_SCHEMA)


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the Parquet table at the location and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_partitioned(df: DataFrame, location: str, partition_col: str) -> None:
    """Overwrite an entire partitioned Parquet table, dropping partitions that are not in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(partition_col).parquet(location)


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, partition: str = ""
) -> dict[str, DataFrame]:
    """Overwrite several Parquet tables, or one partition of each, and return the written data."""
    spark = next(iter(tables.values())).sparkSession
    write_fns = [
        partial(write_table, tables[name], join_path(folder, name, partition))
        for name in tables
    ]
    return dict(zip(tables, run_concurrently(spark, write_fns)))


def save_csv(df: DataFrame, location: str) -> None:
    """Overwrite the CSV folder at the location, using options that round-trip every value."""
    df.write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(location)


def write_csv(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` with ``save_csv`` and return a DataFrame that reads it back."""
    save_csv(df, location)
    options = _LOSSLESS_CSV_OPTIONS | _detect_multiline_options(
        df.sparkSession, location, _LOSSLESS_CSV_OPTIONS
    )
    return _read_csv(df.sparkSession, location, df.schema, options)


def _read_with_schema(
    spark: SparkSession, location: str, schema: StructType, may_span_lines: bool = False
) -> DataFrame:
    df = _read_parquet_or_csv(
        spark, location, CSV_OPTIONS, lambda name: StringType(), may_span_lines
    )
    require_columns(df.columns, schema.names, location)
    return _cast_to_schema(df.select(*schema.names), schema)


def _detect_multiline_options(
    spark: SparkSession, location: str, options: Mapping[str, str]
) -> dict[str, str]:
    """Return the multiline options if an odd quote count on any line shows a value spans lines.

    Otherwise return no options, so that the files remain splittable across tasks.
    """
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    lines_df = spark.read.text(location, lineSep=options.get("lineSep"))
    return (
        _MULTILINE_CSV_OPTIONS if lines_df.filter(quote_count % 2 == 1).count() else {}
    )


def _customer_field_type(name: str) -> DataType | None:
    if name in CUSTOMER_METRICS or is_count_feature(name):
        return DoubleType()
    return StringType() if name in LABELS_SCHEMA.names else None


def _read_parquet_or_csv(
    spark: SparkSession,
    location: str,
    csv_options: Mapping[str, str],
    get_field_type: Callable[[str], DataType | None],
    may_span_lines: bool = False,
) -> DataFrame:
    """Read Parquet as is, or CSV with types from ``get_field_type``, inferring any that are None."""
    if not is_csv(spark, location):
        return spark.read.parquet(location)
    if may_span_lines:
        csv_options = {
            **csv_options,
            **_detect_multiline_options(spark, location, csv_options),
        }
    # The header is read as data, because Spark would rename columns that differ only by case.
    header_row = spark.read.options(**csv_options).csv(location, header=False).first()
    header = [name or f"_c{position}" for position, name in enumerate(header_row)]
    if header[-1].endswith("\r") and csv_options.get("lineSep") == "\n":
        return _read_parquet_or_csv(
            spark, location, {**csv_options, "lineSep": "\r\n"}, get_field_type
        )
    types = list(map(get_field_type, header))
    if None in types:
        inferred_schema = (
            spark.read.options(**csv_options).csv(location, inferSchema=True).schema
        )
        types = [
            declared_type or field.dataType
            for declared_type, field in zip(types, inferred_schema)
        ]
    schema = StructType(list(map(StructField, header, types)))
    return _read_csv(spark, location, schema, csv_options)


def _read_csv(
    spark: SparkSession, location: str, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    reader = spark.read.options(**options)
    if len({name.lower() for name in schema.names}) == len(schema):
        return reader.csv(location, schema, enforceSchema=False)
    # Spark cannot validate headers when column names differ only by case, so read by position.
    positional_fields = [
        StructField(f"_{position}", field.dataType)
        for position, field in enumerate(schema)
    ]
    return reader.csv(location, StructType(positional_fields)).toDF(*schema.names)


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    actual_types = {field.name: field.dataType for field in df.schema}
    mismatched_fields = [
        f for f in schema if actual_types.get(f.name, f.dataType) != f.dataType
    ]
    if not mismatched_fields:
        return df
    columns = ExactColumns(df)
    return columns.assign(
        {
            f.name: cast_or_raise(columns[f.name], f.dataType, f.name)
            for f in mismatched_fields
        }
    )
