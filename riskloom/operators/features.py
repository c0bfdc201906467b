"""Feature engineering: aggregate transactions into one row of features per customer."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    from_json,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from riskloom.functions.times import calendar_parts
from riskloom.operators import preprocessing, totals
from riskloom.operators.preprocessing import Feature
from riskloom.operators.profiling import top_values
from riskloom.operators.vocabulary import (
    NUM_TOP_CATEGORIES,
    Vocabulary,
    count_array,
    index_distinct_values,
    fit_vocabulary,
)
from riskloom.schema import (
    CATEGORY_COL,
    CHANNEL_COL,
    CUSTOMER_ID_COL,
    CUSTOMER_METRICS,
    TRANSACTION_TIME_COL,
    is_count_feature,
)
from riskloom.session import run_concurrently, small_tasks
from riskloom.sources.storage import materialize

# Up to this many channels are counted with one aggregate expression each; above it, use a join.
_MAX_INLINE_CHANNELS = 64

# With high channel cardinality nearly every transaction is its own group, and a task's aggregation
# state grows to about 20x its input size. Cap the input split size to bound memory use.
_GROUPED_SPLIT_BYTES = 16 * 2**20


def with_time_features(transactions: DataFrame) -> DataFrame:
    """Add the hour, day, month, year and weekday of the transaction time, in UTC."""
    return transactions.withColumns(calendar_parts(col(TRANSACTION_TIME_COL)))


def rfm_features(transactions: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) features per customer."""
    spending = transactions.groupBy(CUSTOMER_ID_COL).agg(*totals.spending_agg_exprs())
    customer_totals, snapshot = totals.attach_snapshot_time(spending)
    return customer_totals.select(
        CUSTOMER_ID_COL, *totals.spending_metric_exprs(snapshot)
    )


def fraud_features(transactions: DataFrame) -> DataFrame:
    """Compute each customer's fraud count, fraud rate and number of rows with a fraud result."""
    fraud_totals = (
        _known(transactions).groupBy(CUSTOMER_ID_COL).agg(*totals.fraud_agg_exprs())
    )
    return fraud_totals.select(CUSTOMER_ID_COL, *totals.fraud_metric_exprs())


def product_counts(transactions: DataFrame) -> DataFrame:
    """Count transactions per customer and top category (ranked by ``place``), including zeros."""
    top_categories = (
        top_values(transactions, CATEGORY_COL, NUM_TOP_CATEGORIES)
        .orderBy("place")
        .collect()
    )
    return _count_values(
        transactions, CATEGORY_COL, [row[CATEGORY_COL] for row in top_categories]
    )


def channel_counts(transactions: DataFrame) -> DataFrame:
    """Count transactions per customer and channel (indexed by ``place``), including zeros."""
    channels = transactions.select(CHANNEL_COL).dropna().distinct()
    first_channels = channels.orderBy(CHANNEL_COL).take(_MAX_INLINE_CHANNELS + 1)
    if len(first_channels) <= _MAX_INLINE_CHANNELS:
        return _count_values(
            transactions, CHANNEL_COL, [row[CHANNEL_COL] for row in first_channels]
        )

    channel_index = index_distinct_values(transactions, CHANNEL_COL)
    counts = _known(transactions).groupBy(CUSTOMER_ID_COL, CHANNEL_COL).count()
    all_positions = explode(sequence(lit(1), lit(channel_index.count()))).alias("place")
    all_pairs = (
        counts.select(CUSTOMER_ID_COL)
        .distinct()
        .select(CUSTOMER_ID_COL, all_positions)
        .join(channel_index, "place")
    )
    return all_pairs.join(counts, [CUSTOMER_ID_COL, CHANNEL_COL], "left").select(
        CUSTOMER_ID_COL, CHANNEL_COL, "place", zeroifnull("count").alias("row_count")
    )


def join_features(
    rfm: DataFrame, fraud: DataFrame, products: DataFrame, channels: DataFrame
) -> DataFrame:
    """Left-join the feature tables onto ``rfm``, packing each customer's counts into arrays."""
    joined = rfm.join(fraud, CUSTOMER_ID_COL, "left")
    ordered_counts = sort_array(collect_list(struct("place", "row_count")))["row_count"]
    for array_col, counts in (("products", products), ("channels", channels)):
        packed_counts = counts.groupBy(CUSTOMER_ID_COL).agg(
            ordered_counts.alias(array_col)
        )
        joined = joined.join(packed_counts, CUSTOMER_ID_COL, "left")
        joined = joined.withColumn(array_col, coalesce(array_col, count_array([])))
    return joined


def aggregate_raw_features(
    transactions: DataFrame, vocabulary: Vocabulary, snapshot: Column | None = None
) -> DataFrame:
    """Compute the ten customer metrics and the count arrays in one shuffle, without imputation.

    Recency is relative to ``snapshot``, which defaults to the latest transaction time.
    """
    return totals.compute_customer_metrics(
        totals.aggregate_customer_totals(transactions, vocabulary), snapshot
    )


def impute_measures(raw_features: DataFrame) -> DataFrame:
    """Impute missing customer metrics with each metric's median across customers."""
    medians = preprocessing.fit_medians(raw_features, totals.NULLABLE_METRICS)
    return preprocessing.fill_missing(raw_features, medians)


def customer_features(transactions: DataFrame) -> DataFrame:
    """Build the wide feature table, imputed but unscaled.

    Transactions are scanned once. Later steps use a few materialized rows per customer.
    """
    vocabulary, _, raw_features = _compute_raw_features(transactions)
    return vocabulary.widen(impute_measures(raw_features))


def scale_measures(customers: DataFrame) -> DataFrame:
    """Standardize the ten customer metrics, leaving counts and other columns unchanged."""
    return preprocessing.standardize(
        customers, preprocessing.fit_scaling(customers, CUSTOMER_METRICS)
    )


def packed(customers: DataFrame) -> DataFrame:
    """Pack a wide feature table's count columns into ``products`` and ``channels`` arrays."""
    return Vocabulary.of_features(customers.columns).pack(customers)


def pack_sparse(customers: DataFrame) -> DataFrame:
    """Like ``packed``, but store only nonzero channels, in ``used_channels`` and ``used_counts``."""
    channels = Vocabulary.of_features(customers.columns).channels
    channel_names = from_json(lit(json.dumps(channels)), "array<string>").alias("names")
    nonzero_channels = F.filter(
        arrays_zip(channel_names, "channels"), lambda pair: pair["channels"] > 0
    )
    sparse_cols = {
        "channel_columns": lit(len(channels)),
        "used_channels": col("used.names"),
        "used_counts": col("used.channels"),
    }
    return (
        packed(customers)
        .withColumn("used", nonzero_channels)
        .withColumns(sparse_cols)
        .drop("channels", "used")
    )


@dataclass(frozen=True)
class FeatureState:
    """Fitted feature engineering state, used to apply the same transformation to new data."""

    snapshot_micros: int | None
    features: Sequence[Feature]

    @classmethod
    def fit(cls, transactions: DataFrame) -> "FeatureState":
        """Fit the snapshot time, the vocabulary and each feature's median, mean and scale."""
        vocabulary, snapshot_micros, raw_features = _compute_raw_features(transactions)
        wide_df = vocabulary.widen(raw_features)
        return cls(
            snapshot_micros, preprocessing.fit_features(wide_df, wide_df.columns[1:])
        )

    @property
    def snapshot(self) -> Column:
        """The reference timestamp for recency."""
        return _timestamp_literal(self.snapshot_micros)

    def transform(self, transactions: DataFrame) -> DataFrame:
        """Build the wide, imputed and standardized feature table in one scan and one shuffle."""
        vocabulary = Vocabulary.of_features(feature.name for feature in self.features)
        raw_features = aggregate_raw_features(transactions, vocabulary, self.snapshot)
        metric_features = [
            feature for feature in self.features if not is_count_feature(feature.name)
        ]
        return vocabulary.widen(
            preprocessing.impute_and_scale(raw_features, metric_features)
        )


def _compute_raw_features(
    transactions: DataFrame,
) -> tuple[Vocabulary, int | None, DataFrame]:
    """Return the vocabulary, snapshot time in microseconds and packed, unimputed features."""
    with small_tasks(transactions, _GROUPED_SPLIT_BYTES):
        activity = materialize(totals.aggregate_activity(transactions))
    max_time_df = activity.agg(unix_micros(F.max("last_time")))
    vocabulary, (snapshot_micros,) = run_concurrently(
        activity.sparkSession,
        [lambda: fit_vocabulary(activity, col("rows")), max_time_df.first],
    )
    with small_tasks(activity, _GROUPED_SPLIT_BYTES):
        customer_totals = materialize(totals.totals_from_activity(activity, vocabulary))
    return (
        vocabulary,
        snapshot_micros,
        totals.compute_customer_metrics(
            customer_totals, _timestamp_literal(snapshot_micros)
        ),
    )


def _timestamp_literal(micros: int | None) -> Column:
    return timestamp_micros(lit(micros).cast("long"))


def _known(transactions: DataFrame) -> DataFrame:
    return transactions.filter(col(CUSTOMER_ID_COL).isNotNull())


def _count_values(transactions: DataFrame, column: str, values: list[str]) -> DataFrame:
    counts = count_array([count_if(col(column) == value) for value in values])
    per_customer = (
        _known(transactions).groupBy(CUSTOMER_ID_COL).agg(counts.alias("counts"))
    )
    per_value = per_customer.select(
        CUSTOMER_ID_COL, posexplode("counts").alias("no", "row_count")
    )
    return per_value.select(
        CUSTOMER_ID_COL,
        lit(values).cast("array<string>")[col("no")].alias(column),
        (col("no") + 1).alias("place"),
        "row_count",
    )
