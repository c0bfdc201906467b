"""Ingest delivered CSV files, quarantining malformed lines instead of failing the load."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.deliveries import accepted_rows, classify_lines, rejected_lines
from riskloom.session import cached
from riskloom.sources.deliveries import read_lines
from riskloom.sources.tables import write_tables


def ingest_deliveries(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest a delivery directory, overwriting the ``transactions`` and ``quarantine`` tables.

    Columns are matched by each file's header. Returns typed transactions with their source files.
    """
    return ingest_lines(read_lines(spark, source), output)["transactions"]


def ingest_lines(
    lines_df: DataFrame, output: str, partition: str = ""
) -> dict[str, DataFrame]:
    """Parse the lines once, overwrite both tables (or one partition of each) and return them."""
    with cached(classify_lines(lines_df)) as classified_df:
        tables = {
            "transactions": accepted_rows(classified_df),
            "quarantine": rejected_lines(classified_df),
        }
        return write_tables(tables, output, partition)
