"""Per-customer totals and the metrics derived from them.

Totals are mergeable aggregates of a customer's history: the latest timestamp, counts, a sum and a
sum of squared deviations. Every metric is a projection of them, so batch, incremental and streaming
jobs share one definition. All of them support map-side aggregation, so even a hot key shuffles only
one row per task. Rows without a customer id are aggregated under a null key, because they can
determine the snapshot time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    greatest,
    grouping,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from riskloom.functions.numbers import finite, safe_divide
from riskloom.functions.times import days_between
from riskloom.operators.vocabulary import (
    COUNT_ARRAY_COLS,
    MAX_INLINE_CHANNELS,
    Vocabulary,
    count_array,
)
from riskloom.schema import (
    AMOUNT_COL,
    CATEGORY_COL,
    CHANNEL_COL,
    CUSTOMER_ID_COL,
    FRAUD_COL,
    TRANSACTION_TIME_COL,
    TRANSACTION_ID_COL,
)

# Transaction columns required for the spending metrics and for the full feature set.
SPENDING_INPUT_COLS = (
    TRANSACTION_ID_COL,
    CUSTOMER_ID_COL,
    TRANSACTION_TIME_COL,
    AMOUNT_COL,
)
FEATURE_INPUT_COLS = (*SPENDING_INPUT_COLS, CATEGORY_COL, CHANNEL_COL, FRAUD_COL)

# monetary_log is null for a total of -1 or less; fraud_rate is null if all fraud flags are null.
NULLABLE_METRICS = ("monetary_log", "fraud_rate")

_ADDITIVE_COLS = (
    "frequency",
    "amounts",
    "monetary",
    "squares",
    "fraud_count",
    "total_transactions",
)


def spending_agg_exprs() -> list[Column]:
    """Return the aggregate expressions for the recency, frequency and monetary metrics."""
    amount = finite(col(AMOUNT_COL))
    return [
        F.max(TRANSACTION_TIME_COL).alias("last_time"),
        F.count(TRANSACTION_ID_COL).alias("frequency"),
        F.count(amount).alias("amounts"),
        zeroifnull(F.sum(amount)).alias("monetary"),
        zeroifnull(var_pop(amount) * F.count(amount)).alias("squares"),
    ]


def fraud_agg_exprs() -> list[Column]:
    """Return the aggregate expressions for the fraud metrics."""
    return [
        zeroifnull(F.sum(FRAUD_COL)).alias("fraud_count"),
        F.count(FRAUD_COL).alias("total_transactions"),
    ]


def spending_metric_exprs(snapshot: Column) -> list[Column]:
    """Derive the seven metrics from ``spending_agg_exprs``. Recency is 0 without a timestamp."""
    amount_count = col("amounts")
    return [
        zeroifnull(days_between(col("last_time"), snapshot)).alias("recency"),
        col("frequency"),
        col("monetary"),
        safe_divide(col("monetary"), amount_count).alias("avg_transaction"),
        sqrt(col("squares") / greatest(amount_count - 1, lit(1))).alias(
            "std_transaction"
        ),
        log1p("monetary").alias("monetary_log"),
        log1p("frequency").alias("frequency_log"),
    ]


def fraud_metric_exprs() -> list[Column]:
    """Derive the three metrics from ``fraud_agg_exprs``."""
    fraud_rate = try_divide("fraud_count", "total_transactions").alias("fraud_rate")
    return [col("fraud_count"), fraud_rate, col("total_transactions")]


def aggregate_customer_totals(
    transactions: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Compute all per-customer totals in one scan, with count arrays if ``vocabulary`` is given."""
    if vocabulary and len(vocabulary.channels) > MAX_INLINE_CHANNELS:
        return totals_from_activity(aggregate_activity(transactions), vocabulary)
    count_exprs = vocabulary.count_aggregates() if vocabulary else []
    return transactions.groupBy(CUSTOMER_ID_COL).agg(
        *spending_agg_exprs(), *fraud_agg_exprs(), *count_exprs
    )


def aggregate_activity(transactions: DataFrame) -> DataFrame:
    """Pre-aggregate transactions into everything the features need, independent of vocabulary.

    Each customer has one ``overall`` row of totals, plus a ``rows`` count per category and channel.
    """
    grouping_sets = [
        [CUSTOMER_ID_COL],
        [CUSTOMER_ID_COL, CATEGORY_COL],
        [CUSTOMER_ID_COL, CHANNEL_COL],
    ]
    is_overall = (grouping(CATEGORY_COL) + grouping(CHANNEL_COL) == 2).alias("overall")
    grouped = transactions.groupingSets(
        grouping_sets, CUSTOMER_ID_COL, CATEGORY_COL, CHANNEL_COL
    )
    aggregated_df = grouped.agg(
        is_overall,
        F.count("*").alias("rows"),
        *spending_agg_exprs(),
        *fraud_agg_exprs(),
    )
    total_cols = ("last_time", *_ADDITIVE_COLS)
    return aggregated_df.withColumns(
        {name: when(col("overall"), col(name)) for name in total_cols}
    )


def totals_from_activity(activity_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Roll up ``aggregate_activity`` output into the result of ``aggregate_customer_totals``."""
    return vocabulary.count_usage(
        activity_df,
        *[F.max(name).alias(name) for name in ("last_time", *_ADDITIVE_COLS)],
    )


def merge_totals(parts: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """Merge the unioned partial totals of several transaction sets into one row per customer.

    A customer has at most one row per set, which bounds the window size and the collected lists.
    """
    customer_window = Window.partitionBy(CUSTOMER_ID_COL)
    amount_count = col("amounts")
    overall_mean = try_divide(
        F.sum("monetary").over(customer_window),
        F.sum(amount_count).over(customer_window),
    )
    mean_diff = try_divide("monetary", amount_count) - overall_mean
    recentred_df = parts.withColumn(
        "squares", col("squares") + zeroifnull(amount_count * mean_diff * mean_diff)
    )
    return recentred_df.groupBy(CUSTOMER_ID_COL).agg(
        F.max("last_time").alias("last_time"),
        *[F.sum(name).alias(name) for name in _ADDITIVE_COLS],
        *[_sum_arrays(name).alias(name) for name in COUNT_ARRAY_COLS if vocabulary],
    )


def compute_snapshot_time(df: DataFrame, column: str) -> DataFrame:
    """Return one row with ``snapshot``: the latest timestamp in ``column``, or null if none."""
    return df.agg(F.max(column).alias("snapshot"))


def attach_snapshot_time(totals: DataFrame) -> tuple[DataFrame, Column]:
    """Return totals with a non-null customer id and the overall latest timestamp, in one shuffle.

    Spark reuses an exchange only when the plans below it are identical. The snapshot therefore
    references every column to prevent column pruning, and the filter references a count to prevent
    predicate pushdown to the scan.
    """
    latest_time = F.max(struct("last_time", xxhash64(*totals.columns)))["last_time"]
    has_customer_id = col(CUSTOMER_ID_COL).isNotNull() | (col("frequency") < 0)
    return totals.filter(has_customer_id), totals.agg(latest_time).scalar()


def compute_customer_metrics(
    totals: DataFrame, snapshot: Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ten metrics and any count arrays per non-null customer id, without imputation.

    ``snapshot`` defaults to the latest timestamp in ``totals``.
    """
    customers_df = totals.filter(col(CUSTOMER_ID_COL).isNotNull())
    if snapshot is None:
        customers_df, snapshot = attach_snapshot_time(totals)
    count_cols = [name for name in COUNT_ARRAY_COLS if name in totals.columns]
    return customers_df.select(
        CUSTOMER_ID_COL,
        *keep,
        *spending_metric_exprs(snapshot),
        *fraud_metric_exprs(),
        *count_cols,
    )


def _sum_arrays(column: str) -> Column:
    def add_elementwise(sums: Column, counts: Column) -> Column:
        return zip_with(sums, counts, lambda acc, count: coalesce(acc + count, count))

    return aggregate(collect_list(column), count_array([]), add_elementwise)
