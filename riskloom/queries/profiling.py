"""Data profiling queries for transactions and customer features."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.names import numeric_columns
from riskloom.operators import profiling
from riskloom.operators.correlation import correlations
from riskloom.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
)
from riskloom.plans import profile
from riskloom.plans.profile import MONETARY_COLS, PREVIEW_SORT_COLS
from riskloom.queries import inputs
from riskloom.schema import (
    AMOUNT_COL,
    CATEGORY_COL,
    CUSTOMER_ID_COL,
    FRAUD_COL,
    TRANSACTION_TIME_COL,
    TRANSACTION_ID_COL,
)
from riskloom.sources.storage import create_scratch_folder

_FINITE_VALUES_SQL = """
SELECT TransactionId, CustomerId, column_name, v
FROM (SELECT TransactionId, CustomerId, Amount, Value, FraudResult::DOUBLE AS FraudResult
      FROM raw_transactions) UNPIVOT (v FOR column_name IN (Amount, Value, FraudResult))
WHERE isfinite(v)
"""


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction table's shape and each column's data type and non-missing count."""
    return profiling.table_overview(inputs.read_raw_transactions(spark, data_dir))


TABLE_OVERVIEW_SQL = """
SELECT unnest(['TransactionId', 'CustomerId', 'TransactionStartTime', 'Amount', 'Value',
               'ProductCategory', 'ChannelId', 'FraudResult', 'LoadDate']) AS column_name,
       unnest(range(1, 10))::INTEGER AS column_no,
       unnest(['string', 'string', 'timestamp', 'double', 'double',
               'string', 'string', 'int', 'date']) AS data_type,
       unnest([false, false, false, true, true, false, false, true, false]) AS is_numeric,
       unnest(filled) AS filled_count, row_count, 9 AS column_count
FROM (SELECT [count(TransactionId), count(CustomerId), count(TransactionStartTime),
              count(*) FILTER (NOT isnan(Amount)), count(*) FILTER (NOT isnan(Value)),
              count(ProductCategory), count(ChannelId), count(FraudResult), count(LoadDate)
             ] AS filled, count(*) AS row_count
      FROM raw_transactions)
"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five transactions, ordered by load date, time and all other columns."""
    return profiling.preview(
        inputs.read_raw_transactions(spark, data_dir), PREVIEW_SORT_COLS
    )


PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY LoadDate, TransactionStartTime, TransactionId, CustomerId,
           Amount, Value, ProductCategory, ChannelId, FraudResult)::INTEGER AS row_no, *
FROM raw_transactions QUALIFY row_no <= 5
"""


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the transaction columns with null or NaN values by descending missing count."""
    df = inputs.read_raw_transactions(spark, data_dir)
    return profiling.missing_report(profiling.table_overview(df), len(df.columns))


MISSING_REPORT_SQL = f"""
SELECT column_name, row_count - filled_count AS missing_count,
       100 * missing_count / row_count AS missing_pct,
       row_number() OVER (ORDER BY filled_count, column_name)::INTEGER AS place
FROM ({TABLE_OVERVIEW_SQL}) WHERE filled_count < row_count
"""


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per numeric transaction column."""
    df = inputs.read_raw_transactions(spark, data_dir)
    return profiling.numeric_summary(
        df, exact_quantiles(df, numeric_columns(df), QUARTILES)
    )


NUMERIC_SUMMARY_SQL = f"""
SELECT column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS minimum, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, max(v) AS maximum
FROM (VALUES ('Amount'), ('Value'), ('FraudResult')) names(column_name)
LEFT JOIN ({_FINITE_VALUES_SQL}) USING (column_name) GROUP BY column_name
"""


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the numeric summary with approximate quartiles (relative rank error up to 0.001)."""
    df = inputs.read_raw_transactions(spark, data_dir)
    return profiling.numeric_summary(
        df, approximate_quantiles(df, numeric_columns(df), QUARTILES)
    )


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full transaction profile and return its per-column summary."""
    source_path = inputs.location(data_dir, "raw_transactions")
    return profile.profile_transactions(
        spark, source_path, create_scratch_folder(spark, "profile")
    )


PROFILE_SUMMARY_SQL = f"""
SELECT column_name, row_count, row_count - filled_count AS missing_count,
       100 * missing_count / greatest(row_count, 1) AS missing_pct,
       mean, std, minimum, q1, median, q3, maximum
FROM ({TABLE_OVERVIEW_SQL}) LEFT JOIN ({NUMERIC_SUMMARY_SQL}) USING (column_name)
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of transaction amounts with 50 equal-width bins."""
    return profiling.histogram(
        inputs.read_raw_transactions(spark, data_dir), AMOUNT_COL
    )


AMOUNT_HISTOGRAM_SQL = """
WITH amounts AS (SELECT Amount AS v FROM raw_transactions WHERE isfinite(Amount)),
span AS (SELECT if(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS lo, max(v) + pad AS hi
         FROM amounts HAVING count(*) > 0),
bins AS (SELECT bin_no, lo + bin_no * (hi - lo) / 50 AS bin_start,
                if(bin_no = 49, hi, lo + (bin_no + 1) * (hi - lo) / 50) AS bin_end
         FROM (SELECT lo, hi, unnest(range(50))::INTEGER AS bin_no FROM span))
SELECT bin_no, bin_start, bin_end, count(v) AS row_count
FROM bins LEFT JOIN amounts ON v >= bin_start AND (v < bin_end OR bin_no = 49) GROUP BY ALL
"""


def fraud_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fraud class's transaction count and percentage of all rows."""
    return profiling.class_balance(
        inputs.read_raw_transactions(spark, data_dir), FRAUD_COL
    )


FRAUD_CLASS_BALANCE_SQL = """
SELECT FraudResult, count(LoadDate) AS row_count,
       100 * count(LoadDate) / (SELECT greatest(count(*), 1) FROM raw_transactions) AS share_pct
FROM (SELECT FraudResult, LoadDate FROM raw_transactions WHERE FraudResult IS NOT NULL
      UNION ALL VALUES (0, NULL), (1, NULL))
GROUP BY FraudResult
"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent product categories."""
    return profiling.top_values(
        inputs.read_raw_transactions(spark, data_dir), CATEGORY_COL
    )


TOP_CATEGORIES_SQL = """
SELECT ProductCategory, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, ProductCategory)::INTEGER AS place
FROM raw_transactions WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory QUALIFY place <= 10
"""


def mean_amount_by_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean transaction amount per fraud class."""
    return profiling.mean_by_class(
        inputs.read_raw_transactions(spark, data_dir), FRAUD_COL, AMOUNT_COL
    )


MEAN_AMOUNT_BY_FRAUD_SQL = """
SELECT FraudResult, count(*) FILTER (isfinite(Amount)) AS amount_count,
       avg(Amount) FILTER (isfinite(Amount)) AS mean_amount
FROM raw_transactions WHERE FraudResult IS NOT NULL GROUP BY FraudResult
"""


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per UTC calendar day."""
    return profiling.daily_volume(
        inputs.read_raw_transactions(spark, data_dir), TRANSACTION_TIME_COL
    )


DAILY_VOLUME_SQL = """
SELECT make_timestamp(epoch_us(TransactionStartTime))::DATE AS transaction_date,
       count(*) AS row_count
FROM raw_transactions WHERE TransactionStartTime IS NOT NULL GROUP BY ALL
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric transaction columns."""
    df = inputs.read_raw_transactions(spark, data_dir)
    return correlations(df, numeric_columns(df))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the customer features to identify redundant ones."""
    df = inputs.unlabelled_customers(spark, data_dir)
    return correlations(df, numeric_columns(df))


_CORRELATIONS_SQL = """
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, COLUMNS(*)::DOUBLE FROM ({numbers})),
cells AS (FROM numbered UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (row_id))))),
pairs AS (SELECT a.name AS column_a, b.name AS column_b, isfinite(a.v) AND isfinite(b.v) AS usable,
                 if(usable, a.v, NULL) AS x, if(usable, b.v, NULL) AS y
          FROM cells a JOIN cells b USING (row_id))
SELECT column_a, column_b, count(x) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL
"""
CORRELATION_MATRIX_SQL = _CORRELATIONS_SQL.format(
    numbers="SELECT Amount, Value, FraudResult FROM raw_transactions"
)
FEATURE_CORRELATIONS_SQL = _CORRELATIONS_SQL.format(
    numbers="SELECT * EXCLUDE (CustomerId) FROM unlabelled_customers"
)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for ``Amount`` and ``Value``."""
    df = inputs.read_raw_transactions(spark, data_dir)
    return profiling.boxplot_stats(
        df, MONETARY_COLS, exact_quantiles(df, MONETARY_COLS, QUARTILES)
    )


_VALUES_WITH_IQR_BOUNDS_SQL = f"""
SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
FROM ({NUMERIC_SUMMARY_SQL}) LEFT JOIN ({_FINITE_VALUES_SQL}) USING (column_name)
WHERE column_name IN ('Amount', 'Value')
"""
BOXPLOT_STATS_SQL = f"""
SELECT column_name, value_count, q1, median, q3,
       least(min(v) FILTER (v >= low), q1) AS whisker_low,
       greatest(max(v) FILTER (v <= high), q3) AS whisker_high,
       count(*) FILTER (v < low) AS outliers_low, count(*) FILTER (v > high) AS outliers_high
FROM ({_VALUES_WITH_IQR_BOUNDS_SQL}) GROUP BY column_name, value_count, q1, median, q3
"""


def approx_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for ``Amount`` and ``Value`` using approximate quartiles."""
    df = inputs.read_raw_transactions(spark, data_dir)
    quartiles = approximate_quantiles(df, MONETARY_COLS, QUARTILES)
    return profiling.boxplot_stats(df, MONETARY_COLS, quartiles)


def outlier_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose ``Amount`` or ``Value`` is outside the 1.5 * IQR bounds."""
    df = inputs.read_raw_transactions(spark, data_dir)
    quartiles = exact_quantiles(df, MONETARY_COLS, QUARTILES)
    return profiling.find_outliers(
        df, MONETARY_COLS, quartiles, keep=[TRANSACTION_ID_COL, CUSTOMER_ID_COL]
    )


OUTLIER_TRANSACTIONS_SQL = f"""
SELECT TransactionId, CustomerId, column_name, v AS outlier_value,
       if(v < low, 'low', 'high') AS side
FROM ({_VALUES_WITH_IQR_BOUNDS_SQL}) WHERE v < low OR v > high
"""
