"""Read incoming files as a streaming DataFrame that tolerates malformed records.

Every stream includes ``CORRUPT_RECORD_COL``, which holds the raw text of any unparseable record.
A file that is missing a required column raises an error instead, as it would give wrong results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    explode,
    format_string,
    get,
    lit,
    raise_error,
    replace,
    size,
    transform,
    trim,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.functions.casts import is_present, try_cast
from riskloom.functions.csv_text import field_text, split_fields, split_records
from riskloom.schema import CORRUPT_RECORD_COL, require_columns
from riskloom.sources.storage import find_first_data_file

SOURCE_FILE_COL = "arrived_in"


def read_incoming_files(
    reader: DataStreamReader,
    folder: str,
    file_format: str,
    schema: StructType,
    required_cols: Sequence[str],
) -> DataFrame:
    """Stream Parquet, JSON Lines or CSV files.

    The result has the columns of ``schema`` plus ``CORRUPT_RECORD_COL`` and ``SOURCE_FILE_COL``.
    """
    source_file = col("_metadata.file_path").alias(SOURCE_FILE_COL)
    if file_format == "csv":
        return _parse_csv_files(
            reader.text(folder, wholetext=True).select("value", source_file),
            schema,
            required_cols,
        )
    if file_format == "json":
        permissive_schema = StructType(
            [*schema, StructField(CORRUPT_RECORD_COL, StringType())]
        )
        options = {
            "timeZone": "UTC",
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": CORRUPT_RECORD_COL,
        }
        return reader.load(folder, "json", permissive_schema, **options).select(
            "*", source_file
        )
    null_corrupt_record = lit(None).cast("string").alias(CORRUPT_RECORD_COL)
    return reader.load(folder, file_format, schema).select(
        "*", null_corrupt_record, source_file
    )


def validate_first_file(
    spark: SparkSession, folder: str, file_format: str, required_cols: Sequence[str]
) -> None:
    """Fail fast if the first existing file in the folder is missing a required column."""
    if file_path := find_first_data_file(spark, folder):
        options = {"header": "true", "columnNameOfCorruptRecord": CORRUPT_RECORD_COL}
        if (
            columns := spark.read.load(file_path, file_format, **options)
            .drop(CORRUPT_RECORD_COL)
            .columns
        ):
            require_columns(columns, required_cols, file_path)


def validate_parquet_batch(batch_df: DataFrame, required_cols: Sequence[str]) -> None:
    """Raise if any file in the batch is missing a required column.

    The Parquet reader would otherwise silently fill that column with nulls.
    """
    min_non_null_count = array_min(array(*map(count, required_cols))).alias("filled")
    suspect_files_df = (
        batch_df.groupBy(SOURCE_FILE_COL)
        .agg(min_non_null_count)
        .filter(col("filled") == 0)
    )
    for (file_path,) in suspect_files_df.select(
        _url_decode_path(col(SOURCE_FILE_COL))
    ).collect():
        require_columns(
            batch_df.sparkSession.read.parquet(file_path).columns,
            required_cols,
            file_path,
        )


def _parse_csv_files(
    files_df: DataFrame, schema: StructType, required_cols: Sequence[str]
) -> DataFrame:
    """Parse CSV text using each file's own header. Each task holds one whole file at a time.

    Spark's CSV reader is avoided because it merges a line truncated inside a quoted field with the
    valid lines that follow it.
    """
    split_df = files_df.select(
        SOURCE_FILE_COL, split_records(col("value")).alias("records")
    )
    header = coalesce(transform(split_fields(col("records")[0]), field_text), array())
    data_record = explode(F.slice("records", 2, size("records"))).alias("record")
    records_df = split_df.withColumn("names", header).select(
        SOURCE_FILE_COL, "names", data_record
    )
    missing_cols = array_except(lit(list(required_cols)), "names")
    error_message = format_string(
        "%s lacks the columns %s", SOURCE_FILE_COL, missing_cols.cast("string")
    )
    header_check = when(size(missing_cols) > 0, raise_error(error_message))
    non_blank_df = records_df.filter(trim("record") != "")
    fields_df = non_blank_df.withColumn(
        "fields", header_check.otherwise(split_fields(col("record")))
    )

    parsed_cols = []
    is_corrupt = ~size("fields").eqNullSafe(size("names"))
    for field in schema:
        text = field_text(
            get("fields", array_position("names", field.name).cast("int") - 1)
        )
        value = try_cast(text, field.dataType)
        parsed_cols.append(value.alias(field.name))
        is_corrupt |= value.isNull() & is_present(text)
    return fields_df.select(
        *parsed_cols,
        when(is_corrupt, col("record")).alias(CORRUPT_RECORD_COL),
        SOURCE_FILE_COL,
    )


def _url_decode_path(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))
