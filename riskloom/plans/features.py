"""Jobs that build customer features from transactions."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators import features, preprocessing
from riskloom.operators.features import FeatureState
from riskloom.operators.history import monthly_rfm
from riskloom.operators.totals import FEATURE_INPUT_COLS, SPENDING_INPUT_COLS
from riskloom.plans.ingest import ingest_deliveries
from riskloom.schema import LOAD_DATE_COL, CUSTOMER_METRICS, TRANSACTION_TIME_COL
from riskloom.session import run_concurrently
from riskloom.sources.models import (
    load_feature_state,
    save_feature_state,
    save_scaling_params,
)
from riskloom.sources.storage import join_path
from riskloom.sources.tables import (
    read_transactions,
    write_csv,
    write_partitioned,
    write_table,
)


def build_features(
    spark: SparkSession, source: str, output: str, scaled: bool = False
) -> DataFrame:
    """Overwrite the ``features`` CSV with one imputed, optionally standardized row per customer."""
    features_df = features.customer_features(
        read_transactions(spark, source, FEATURE_INPUT_COLS)
    )
    scaling_params = (
        preprocessing.fit_features(features_df, CUSTOMER_METRICS) if scaled else []
    )
    output_df = write_csv(
        preprocessing.standardize(features_df, scaling_params),
        join_path(output, "features"),
    )
    save_scaling_params(spark, scaling_params, join_path(output, "features"))
    return output_df


def deliveries_to_features(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest a directory of CSV deliveries and rebuild the ``features`` CSV from them."""
    transactions = ingest_deliveries(spark, source, output)
    return write_csv(
        features.customer_features(transactions), join_path(output, "features")
    )


def build_feature_groups(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the four feature groups as separate tables and return them joined."""
    df = read_transactions(spark, source, FEATURE_INPUT_COLS)
    group_dfs = run_concurrently(
        spark,
        [
            lambda: write_table(features.rfm_features(df), join_path(output, "rfm")),
            lambda: write_table(
                features.fraud_features(df), join_path(output, "fraud")
            ),
            lambda: write_table(
                features.product_counts(df), join_path(output, "products")
            ),
            lambda: write_table(
                features.channel_counts(df), join_path(output, "channels")
            ),
        ],
    )
    return features.join_features(*group_dfs)


def fit_feature_state(
    spark: SparkSession,
    source: str,
    output: str,
    loaded_before: datetime.date | None = None,
) -> DataFrame:
    """Fit and save the feature state: snapshot, vocabulary, medians, means and scales."""
    transactions = read_period(spark, source, before=loaded_before)
    return save_feature_state(spark, FeatureState.fit(transactions), output)


def apply_feature_state(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    loaded_from: datetime.date | None = None,
) -> DataFrame:
    """Build standardized features using a saved state and overwrite the ``features`` CSV."""
    transactions = read_period(spark, source, start=loaded_from)
    feature_state = load_feature_state(spark, state)
    output_df = write_csv(
        feature_state.transform(transactions), join_path(output, "features")
    )
    save_scaling_params(spark, feature_state.features, join_path(output, "features"))
    return output_df


def backfill_monthly_rfm(
    spark: SparkSession, source: str, output: str, month: datetime.date | None = None
) -> DataFrame:
    """Rebuild the month-end metrics in ``monthly_rfm``, for all partitions or a single month."""
    transactions = read_transactions(spark, source, SPENDING_INPUT_COLS)
    table_path = join_path(output, "monthly_rfm")
    if month is None:
        rfm_df = monthly_rfm(transactions)
        write_partitioned(rfm_df, table_path, "month_start")
    else:
        month = month.replace(day=1)
        rfm_df = monthly_rfm(filter_through_month(transactions, month)).filter(
            col("month_start") == month
        )
        write_table(
            rfm_df.drop("month_start"), join_path(table_path, f"month_start={month}")
        )
    return spark.read.schema(rfm_df.schema).parquet(table_path).select(*rfm_df.columns)


def filter_through_month(transactions: DataFrame, month: datetime.date) -> DataFrame:
    """Keep transactions through the end of a UTC month. The filter supports predicate pushdown."""
    year_offset, next_month_index = divmod(month.month, 12)
    cutoff = datetime.datetime(
        month.year + year_offset, next_month_index + 1, 1, tzinfo=datetime.timezone.utc
    )
    return transactions.filter(col(TRANSACTION_TIME_COL) < cutoff)


def read_period(
    spark: SparkSession,
    source: str,
    start: datetime.date | None = None,
    before: datetime.date | None = None,
) -> DataFrame:
    """Read the feature inputs with a load date in ``[start, before)``. Both bounds are optional."""
    if start is None and before is None:
        return read_transactions(spark, source, FEATURE_INPUT_COLS)
    transactions = read_transactions(
        spark, source, [*FEATURE_INPUT_COLS, LOAD_DATE_COL]
    )
    if start is not None:
        transactions = transactions.filter(col(LOAD_DATE_COL) >= start)
    if before is not None:
        transactions = transactions.filter(col(LOAD_DATE_COL) < before)
    return transactions
