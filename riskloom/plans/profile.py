"""Profile a transaction extract and write eleven summary tables to one directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.names import numeric_columns
from riskloom.operators import profiling
from riskloom.operators.correlation import correlations
from riskloom.operators.quantiles import QUARTILES, exact_quantiles
from riskloom.schema import (
    AMOUNT_COL,
    CATEGORY_COL,
    FRAUD_COL,
    LOAD_DATE_COL,
    TRANSACTION_TIME_COL,
    VALUE_COL,
)
from riskloom.session import run_concurrently
from riskloom.sources.storage import join_path, materialize
from riskloom.sources.tables import is_csv, read_transactions, write_table, write_tables

PREVIEW_SORT_COLS = (LOAD_DATE_COL, TRANSACTION_TIME_COL)
MONETARY_COLS = (AMOUNT_COL, VALUE_COL)

_COLUMN_STATS_TABLES = ("table_overview", "numeric_summary", "boxplot_stats")
_GROUPED_STATS_TABLES = (
    "fraud_class_balance",
    "mean_amount_by_fraud",
    "top_categories",
    "daily_volume",
    "amount_histogram",
)


def profile_transactions(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write all profile tables for the transactions, overwriting any previous report.

    Returns the missing-value count of each column, plus summary statistics for numeric columns.
    The input is scanned four times, and two to four more times for the exact quartiles.
    """
    df = read_transactions(spark, source)
    if is_csv(spark, source):
        # Each table needs only a few columns; materialize to avoid reparsing the CSV for each one.
        df = materialize(df)
    numeric_cols = numeric_columns(df)

    def write_report(name: str, report_df: DataFrame) -> DataFrame:
        return write_table(report_df, join_path(output, name))

    def write_grouped_stats(summary_df: DataFrame) -> None:
        amount_stats = summary_df.filter(col("column_name") == AMOUNT_COL).first()
        bin_edges = profiling.bin_edges(amount_stats.minimum, amount_stats.maximum)
        tables = profiling.describe_groups(
            df, FRAUD_COL, CATEGORY_COL, TRANSACTION_TIME_COL, AMOUNT_COL, bin_edges
        )
        write_tables(dict(zip(_GROUPED_STATS_TABLES, tables)), output)

    def compute_column_stats() -> list[DataFrame]:
        quartiles = exact_quantiles(df, numeric_cols, QUARTILES)
        return profiling.describe_columns(df, MONETARY_COLS, quartiles)

    column_stats, *_ = run_concurrently(
        spark,
        [
            compute_column_stats,
            lambda: write_report("correlation_matrix", correlations(df, numeric_cols)),
            lambda: write_report("preview", profiling.preview(df, PREVIEW_SORT_COLS)),
        ],
    )
    overview_df, summary_df, _ = column_stats
    run_concurrently(
        spark,
        [
            lambda: write_grouped_stats(summary_df),
            lambda: write_tables(dict(zip(_COLUMN_STATS_TABLES, column_stats)), output),
            lambda: write_report(
                "missing_report", profiling.missing_report(overview_df, len(df.columns))
            ),
        ],
    )
    stats_df = summary_df.drop("value_count")
    return profiling.missing_counts(overview_df).join(stats_df, "column_name", "left")
