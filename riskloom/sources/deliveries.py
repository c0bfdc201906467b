"""Read delivered CSV files as raw text lines, so that malformed lines cannot fail the read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode, when
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from riskloom.schema import LINES_SCHEMA
from riskloom.session import ensure_min_partitions
from riskloom.sources.tables import is_csv, read_table


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read raw lines from a folder of CSV files or from a Parquet table of numbered lines."""
    if is_csv(spark, location):
        return read_file_lines(spark.read, location)
    return ensure_min_partitions(read_table(spark, location, LINES_SCHEMA))


def read_file_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read each line as ``(file_path, file_name, line_text, starts_file)``, batch or streaming.

    ``starts_file`` is true for lines in the file's first split, which contains the header.
    """
    # File names are percent-encoded, but "+" is literal and must not be decoded as a space.
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    decoded_name = when(encoded_name.contains("%"), url_decode(encoded_name))
    return reader.text(folder).select(
        "_metadata.file_path",
        decoded_name.otherwise(encoded_name).alias("file_name"),
        col("value").alias("line_text"),
        (col("_metadata.file_block_start") == 0).alias("starts_file"),
    )
