"""Readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.schema import LABEL_COL, REQUESTS_SCHEMA, RUNS_SCHEMA, SCORES_SCHEMA
from riskloom.session import ensure_min_partitions
from riskloom.sources.deliveries import read_lines
from riskloom.sources.storage import join_path
from riskloom.sources.tables import read_customers, read_table, read_transactions


def location(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return join_path(data_dir, f"{table_name}.parquet")


def read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transactions, one row per delivered payment record."""
    return read_transactions(spark, location(data_dir, "raw_transactions"))


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the delivered CSV files, with their line numbers."""
    return read_lines(spark, location(data_dir, "transaction_lines"))


def labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled customer features, which have no missing values."""
    return read_customers(spark, location(data_dir, "labelled_customers"), [LABEL_COL])


def unlabelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer features to be labelled or scored, which may have missing values."""
    return read_customers(spark, location(data_dir, "unlabelled_customers"))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring request log."""
    return ensure_min_partitions(
        read_table(spark, location(data_dir, "score_requests"), REQUESTS_SCHEMA)
    )


def read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdout set predictions of past training runs."""
    return read_table(spark, location(data_dir, "holdout_scores"), SCORES_SCHEMA)


def training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read past training runs and their parameters."""
    return read_table(spark, location(data_dir, "training_runs"), RUNS_SCHEMA)
