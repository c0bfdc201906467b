"""Queries that build transaction-level and customer-level features."""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import features, totals
from riskloom.operators.stages import CustomerFeaturizer
from riskloom.operators.vocabulary import (
    Vocabulary,
    index_distinct_values,
    add_indicator_columns,
)
from riskloom.plans import features as jobs
from riskloom.queries import inputs
from riskloom.schema import (
    CATEGORY_COL,
    CHANNEL_COL,
    CUSTOMER_ID_COL,
    CUSTOMER_METRICS,
    TRANSACTION_TIME_COL,
    TRANSACTION_ID_COL,
)
from riskloom.sources.storage import join_path, create_scratch_folder

# Cutoff for queries that compare two periods: rows loaded before it belong to the earlier period.
LATER_PERIOD_START = datetime.date(2024, 5, 1)

# Product categories and channels that the production model uses as count features.
PRODUCTION_VOCABULARY = Vocabulary(
    categories=("financial_services", "airtime", "utility_bill", "data_bundles", "tv"),
    channels=("ChannelId_1", "ChannelId_2", "ChannelId_3", "ChannelId_5"),
)

_SPENDING_SQL = """
    coalesce(floor(({snapshot} - epoch_us(max(TransactionStartTime))) / 86400e6), 0)::BIGINT
        AS recency,
    count(TransactionId) AS frequency,
    coalesce(sum(Amount) FILTER (isfinite(Amount)), 0) AS monetary,
    coalesce(avg(Amount) FILTER (isfinite(Amount)), 0) AS avg_transaction,
    coalesce(stddev_samp(Amount) FILTER (isfinite(Amount)), 0) AS std_transaction,
    CASE WHEN monetary > -1 THEN ln(1 + monetary) END AS monetary_log,
    ln(1 + frequency) AS frequency_log"""

_FRAUD_SQL = """
    coalesce(sum(FraudResult), 0)::BIGINT AS fraud_count, avg(FraudResult) AS fraud_rate,
    count(FraudResult) AS total_transactions"""

_SNAPSHOT_SQL = "(SELECT epoch_us(max(TransactionStartTime)) FROM {0})"

_TOP_CATEGORIES_SQL = """
SELECT ProductCategory,
       row_number() OVER (ORDER BY count(*) DESC, ProductCategory)::INTEGER AS place
FROM {0} WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory QUALIFY place <= 5
"""

_CHANNELS_SQL = """
SELECT ChannelId, row_number() OVER (ORDER BY ChannelId)::INTEGER AS place
FROM {0} WHERE ChannelId IS NOT NULL GROUP BY ChannelId
"""

_COUNTS_SQL = """
SELECT CustomerId, v.{column}, place, count(*) FILTER (t.{column} = v.{column}) AS row_count
FROM {rows} t, ({values}) v WHERE CustomerId IS NOT NULL GROUP BY ALL
"""


def customer_metrics_sql(rows: str, fit_table: str, extra_columns: str = "") -> str:
    """Build SQL for the ten customer metrics of ``rows``, using ``fit_table``'s snapshot time."""
    spending_sql = _SPENDING_SQL.format(snapshot=_SNAPSHOT_SQL.format(fit_table))
    return f"""SELECT CustomerId, {spending_sql}, {_FRAUD_SQL}, {extra_columns}
        FROM {rows} WHERE CustomerId IS NOT NULL GROUP BY CustomerId"""


def observed_features_sql(rows: str, fit_table: str) -> str:
    """Build SQL for the unimputed metrics and count arrays of ``rows``.

    The snapshot time and vocabulary come from ``fit_table``.
    """

    def build_count_array_sql(column: str, vocabulary_sql: str, array_col: str) -> str:
        counts_sql = _COUNTS_SQL.format(
            column=column, rows=rows, values=vocabulary_sql.format(fit_table)
        )
        return f"""SELECT CustomerId, list(row_count ORDER BY place) AS {array_col}
            FROM ({counts_sql}) GROUP BY CustomerId"""

    return f"""
        SELECT * REPLACE (coalesce(products, []) AS products, coalesce(channels, []) AS channels)
        FROM ({customer_metrics_sql(rows, fit_table)})
        LEFT JOIN ({build_count_array_sql(CATEGORY_COL, _TOP_CATEGORIES_SQL, "products")}) USING (CustomerId)
        LEFT JOIN ({build_count_array_sql(CHANNEL_COL, _CHANNELS_SQL, "channels")}) USING (CustomerId)"""


def customer_features_sql(rows: str) -> str:
    """Build SQL for the median-imputed, unscaled features of ``rows``."""
    impute_exprs = [
        f"coalesce({m}, median({m}) OVER (), 0) AS {m}" for m in totals.NULLABLE_METRICS
    ]
    return f"SELECT * REPLACE ({', '.join(impute_exprs)}) FROM ({observed_features_sql(rows, rows)})"


def feature_state_sql(rows: str) -> str:
    """Build SQL for the median, mean and scale of each feature of ``rows``."""
    product_counts_sql = _COUNTS_SQL.format(
        column=CATEGORY_COL, rows=rows, values=_TOP_CATEGORIES_SQL.format(rows)
    )
    channel_counts_sql = _COUNTS_SQL.format(
        column=CHANNEL_COL, rows=rows, values=_CHANNELS_SQL.format(rows)
    )
    return f"""
    WITH cells AS (
        SELECT 0 AS part, unnest(range(10)) AS place, unnest({list(CUSTOMER_METRICS)}) AS feature,
               unnest([{", ".join(CUSTOMER_METRICS)}]::DOUBLE[]) AS v
        FROM ({customer_metrics_sql(rows, rows)})
        UNION ALL SELECT 1, place, 'product_' || ProductCategory, row_count FROM ({product_counts_sql})
        UNION ALL SELECT 2, place, 'channel_' || ChannelId, row_count FROM ({channel_counts_sql})),
    filled AS (
        SELECT *, coalesce(median(v) OVER (PARTITION BY feature), 0) AS fit_median,
               coalesce(v, fit_median) AS x
        FROM cells)
    SELECT feature, row_number() OVER (ORDER BY part, place) - 1 AS feature_no, fit_median,
           if(part = 0, avg(x), 0) AS fit_mean,
           if(part = 0 AND min(x) < max(x), stddev_pop(x), 1) AS fit_scale,
           (SELECT max(TransactionStartTime) FROM {rows}) AS snapshot
    FROM filled GROUP BY part, place, feature, fit_median"""


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hour, day, month, year and day-of-week columns to each transaction."""
    return features.with_time_features(inputs.read_raw_transactions(spark, data_dir))


TIME_FEATURES_SQL = """
SELECT * EXCLUDE (utc), hour(utc)::INTEGER AS hour, day(utc)::INTEGER AS day,
       month(utc)::INTEGER AS month, year(utc)::INTEGER AS year,
       (isodow(utc) - 1)::INTEGER AS dayofweek
FROM (SELECT *, make_timestamp(epoch_us(TransactionStartTime)) AS utc FROM raw_transactions)
"""


def indicator_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each transaction's category and channel using the production vocabulary."""
    transactions_df = inputs.read_raw_transactions(spark, data_dir).select(
        TRANSACTION_ID_COL, CUSTOMER_ID_COL, CATEGORY_COL, CHANNEL_COL
    )
    return add_indicator_columns(transactions_df, PRODUCTION_VOCABULARY).drop(
        CATEGORY_COL, CHANNEL_COL
    )


# Maps each count feature of the production model to the SQL predicate matching its transactions.
PRODUCTION_INDICATOR_CONDITIONS_SQL = {
    **{
        f"product_{value}": f"{CATEGORY_COL} = '{value}'"
        for value in PRODUCTION_VOCABULARY.categories
    },
    **{
        f"channel_{value}": f"{CHANNEL_COL} = '{value}'"
        for value in PRODUCTION_VOCABULARY.channels
    },
}
INDICATOR_COLUMNS_SQL = f"""
SELECT TransactionId, CustomerId,
       {", ".join(f"if({condition}, 1, 0) AS {name}" for name, condition in PRODUCTION_INDICATOR_CONDITIONS_SQL.items())}
FROM raw_transactions
"""


def snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest transaction timestamp, the reference point for recency."""
    return totals.compute_snapshot_time(
        inputs.read_raw_transactions(spark, data_dir), TRANSACTION_TIME_COL
    )


SNAPSHOT_TIME_SQL = "SELECT max(TransactionStartTime) AS snapshot FROM raw_transactions"


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) features for each customer."""
    return features.rfm_features(inputs.read_raw_transactions(spark, data_dir))


RFM_FEATURES_SQL = f"""
SELECT CustomerId, {_SPENDING_SQL.format(snapshot=_SNAPSHOT_SQL.format("raw_transactions"))}
FROM raw_transactions WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's fraud count, fraud rate and number of non-null fraud results."""
    return features.fraud_features(inputs.read_raw_transactions(spark, data_dir))


FRAUD_FEATURES_SQL = f"""
SELECT CustomerId, {_FRAUD_SQL}
FROM raw_transactions WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""


def product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's transactions in each of the five most frequent categories."""
    return features.product_counts(inputs.read_raw_transactions(spark, data_dir))


PRODUCT_COUNTS_SQL = _COUNTS_SQL.format(
    column=CATEGORY_COL,
    rows="raw_transactions",
    values=_TOP_CATEGORIES_SQL.format("raw_transactions"),
)


def distinct_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct channels, indexed in feature column order."""
    return index_distinct_values(
        inputs.read_raw_transactions(spark, data_dir), CHANNEL_COL
    )


DISTINCT_CHANNELS_SQL = _CHANNELS_SQL.format("raw_transactions")


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's transactions per channel."""
    return features.channel_counts(inputs.read_raw_transactions(spark, data_dir)).drop(
        "place"
    )


CHANNEL_COUNTS_SQL = f"""
SELECT * EXCLUDE (place)
FROM ({_COUNTS_SQL.format(column=CHANNEL_COL, rows="raw_transactions", values=DISTINCT_CHANNELS_SQL)})
"""


def join_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the spending, fraud, product and channel tables separately, then join them."""
    return jobs.build_feature_groups(
        spark, _get_transactions_path(data_dir), create_scratch_folder(spark, "groups")
    )


JOINED_FEATURES_SQL = observed_features_sql("raw_transactions", "raw_transactions")


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the imputed, unscaled customer feature table and return it with counts as arrays."""
    output_dir = create_scratch_folder(spark, "features")
    return features.packed(
        jobs.build_features(spark, _get_transactions_path(data_dir), output_dir)
    )


CUSTOMER_FEATURES_SQL = customer_features_sql("raw_transactions")


def scaled_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer feature table with its ten metrics standardized."""
    customers_df = features.customer_features(
        inputs.read_raw_transactions(spark, data_dir)
    )
    return features.packed(features.scale_measures(customers_df))


STANDARDIZED_SQL = """if(min({0}) OVER () < max({0}) OVER (),
    ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER (), 0 * {0}) AS {0}"""
SCALED_CUSTOMER_FEATURES_SQL = f"""
SELECT * REPLACE ({", ".join(map(STANDARDIZED_SQL.format, CUSTOMER_METRICS))})
FROM ({CUSTOMER_FEATURES_SQL})
"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer feature vectors with a fitted, saved and reloaded ``pyspark.ml`` pipeline."""
    transactions_df = inputs.read_raw_transactions(spark, data_dir)
    model_path = join_path(create_scratch_folder(spark, "stages"), "model")
    Pipeline(stages=[CustomerFeaturizer()]).fit(transactions_df).save(model_path)
    vectors_df = PipelineModel.load(model_path).transform(transactions_df)
    return vectors_df.withColumn("features", vector_to_array("features"))


FEATURE_VECTORS_SQL = f"""
SELECT CustomerId, [{", ".join(CUSTOMER_METRICS)}] || products || channels AS features
FROM ({SCALED_CUSTOMER_FEATURES_SQL})
"""


def fit_feature_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature engineering state, and return the reloaded copy."""
    return jobs.fit_feature_state(
        spark, _get_transactions_path(data_dir), create_scratch_folder(spark, "state")
    )


FEATURE_STATE_SQL = feature_state_sql("raw_transactions")


def fit_apply_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature state on the earlier period and apply it unchanged to the later one."""
    source = _get_transactions_path(data_dir)
    scratch_dir = create_scratch_folder(spark, "periods")
    jobs.fit_feature_state(spark, source, scratch_dir, loaded_before=LATER_PERIOD_START)
    later_features_df = jobs.apply_feature_state(
        spark, source, scratch_dir, scratch_dir, loaded_from=LATER_PERIOD_START
    )
    return features.packed(later_features_df)


_APPLY_FITTED_SCALING_SQL = """(SELECT (coalesce({0}, fit_median) - fit_mean) / fit_scale
    FROM state WHERE feature = '{0}') AS {0}"""
LATER_PERIOD_FEATURES_SQL = f"""
WITH earlier AS (FROM raw_transactions WHERE LoadDate < DATE '{LATER_PERIOD_START}'),
later AS (FROM raw_transactions WHERE LoadDate >= DATE '{LATER_PERIOD_START}'),
state AS MATERIALIZED ({feature_state_sql("earlier")})
SELECT * REPLACE ({", ".join(map(_APPLY_FITTED_SCALING_SQL.format, CUSTOMER_METRICS))})
FROM ({observed_features_sql("later", "earlier")})
"""


def monthly_rfm_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each customer's spending metrics as of the end of every month."""
    return jobs.backfill_monthly_rfm(
        spark, _get_transactions_path(data_dir), create_scratch_folder(spark, "history")
    )


MONTHLY_RFM_SQL = f"""
WITH months AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(TransactionStartTime)))::DATE AS month_start,
           epoch_us(max(TransactionStartTime)) AS snapshot
    FROM raw_transactions WHERE TransactionStartTime IS NOT NULL GROUP BY ALL)
SELECT month_start, CustomerId, {_SPENDING_SQL.format(snapshot="snapshot")}
FROM raw_transactions JOIN months ON epoch_us(TransactionStartTime) <= snapshot
WHERE CustomerId IS NOT NULL GROUP BY month_start, snapshot, CustomerId
"""


def _get_transactions_path(data_dir: str) -> str:
    return inputs.location(data_dir, "raw_transactions")
