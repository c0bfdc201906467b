"""Queries that clean, impute, scale and align a customer feature table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.names import numeric_columns
from riskloom.operators import preprocessing
from riskloom.operators.features import scale_measures
from riskloom.operators.quantiles import approximate_quantiles
from riskloom.queries import inputs
from riskloom.queries.features import STANDARDIZED_SQL
from riskloom.schema import CUSTOMER_ID_COL, CUSTOMER_METRICS, RFM_COLS
from riskloom.sources.models import load_features

# Metrics for which 0 is the natural default when a customer has no data.
_ZERO_FILL_COLS = (*RFM_COLS, "avg_transaction", "std_transaction")

_FINITE_CUSTOMERS_SQL = f"""
SELECT * REPLACE ({", ".join(f"if(isfinite({m}), {m}, NULL) AS {m}" for m in CUSTOMER_METRICS)})
FROM unlabelled_customers
"""


def clean_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat null, NaN and infinity in the ten metrics as missing, and count them per row.

    Missing values become 0 in ``_ZERO_FILL_COLS`` and null in the other metrics.
    """
    metrics_df = inputs.unlabelled_customers(spark, data_dir).select(
        CUSTOMER_ID_COL, *CUSTOMER_METRICS
    )
    with_counts_df = preprocessing.with_missing_count(
        metrics_df, CUSTOMER_METRICS, "missing_count"
    )
    return preprocessing.nullify_non_finite(with_counts_df, CUSTOMER_METRICS).fillna(
        0.0, _ZERO_FILL_COLS
    )


CLEANED_METRICS_SQL = f"""
SELECT CustomerId,
       {", ".join(f"coalesce({m}, 0) AS {m}" if m in _ZERO_FILL_COLS else m for m in CUSTOMER_METRICS)},
       {" + ".join(f"(c.{m} IS NULL)::INTEGER" for m in CUSTOMER_METRICS)} AS missing_count
FROM ({_FINITE_CUSTOMERS_SQL}) c
"""


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing customer features with each column's exact median."""
    df = inputs.unlabelled_customers(spark, data_dir)
    return preprocessing.fill_missing(
        df, preprocessing.fit_medians(df, numeric_columns(df))
    )


MEDIAN_IMPUTED_SQL = f"""
SELECT CustomerId, coalesce(COLUMNS(* EXCLUDE (CustomerId))::DOUBLE,
                            median(COLUMNS(* EXCLUDE (CustomerId))) OVER (), 0)
FROM ({_FINITE_CUSTOMERS_SQL})
"""


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing customer features with approximate medians, counting imputations per row."""
    df = inputs.unlabelled_customers(spark, data_dir)
    columns = numeric_columns(df)
    medians = preprocessing.fit_medians(df, columns, approximate_quantiles)
    with_counts_df = preprocessing.with_missing_count(df, columns, "filled_count")
    return preprocessing.fill_missing(with_counts_df, medians)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the ten metrics to zero mean and unit variance, leaving the count features unchanged."""
    return scale_measures(inputs.unlabelled_customers(spark, data_dir))


STANDARDIZED_CUSTOMERS_SQL = f"""
SELECT * REPLACE ({", ".join(map(STANDARDIZED_SQL.format, CUSTOMER_METRICS))})
FROM ({_FINITE_CUSTOMERS_SQL})
"""


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the customer table to the saved model's feature schema, in training column order."""
    customers_df = inputs.unlabelled_customers(spark, data_dir)
    return preprocessing.align(
        customers_df, load_features(spark, data_dir), keep=[CUSTOMER_ID_COL]
    )


ALIGNED_FEATURES_SQL = f"""
SELECT CustomerId, COLUMNS(* EXCLUDE (CustomerId))::DOUBLE
FROM (SELECT CustomerId, {", ".join(CUSTOMER_METRICS)}, product_financial_services, product_airtime,
             product_utility_bill, product_data_bundles, 0 AS product_tv, channel_ChannelId_1,
             channel_ChannelId_2, channel_ChannelId_3, 0 AS channel_ChannelId_5
      FROM unlabelled_customers)
"""
