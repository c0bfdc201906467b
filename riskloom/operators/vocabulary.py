"""The categories and channels that become count columns of the feature table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from riskloom.functions.names import ExactColumns
from riskloom.operators.ranking import with_global_row_number
from riskloom.schema import (
    CATEGORY_COL,
    CHANNEL_COL,
    CHANNEL_PREFIX,
    CUSTOMER_ID_COL,
    PRODUCT_PREFIX,
)
from riskloom.sources.local import create_local_df

NUM_TOP_CATEGORIES = 5

COUNT_ARRAY_COLS = ("products", "channels")

# Up to this many channels, one conditional aggregate per channel is the cheapest way to count.
MAX_INLINE_CHANNELS = 16


@dataclass(frozen=True)
class Vocabulary:
    """Categories sorted by descending frequency and channels sorted lexicographically.

    Intermediate DataFrames pack each customer's counts into the arrays ``products`` and
    ``channels``. Stored tables and models use the wide format, with one named column per count.
    """

    categories: tuple[str, ...]
    channels: tuple[str, ...]

    @classmethod
    def of_features(cls, names: Iterable[str]) -> "Vocabulary":
        """Build a vocabulary from the count column names in ``names``."""
        names = list(names)

        def extract_values(prefix: str) -> tuple[str, ...]:
            return tuple(
                name.removeprefix(prefix) for name in names if name.startswith(prefix)
            )

        return cls(extract_values(PRODUCT_PREFIX), extract_values(CHANNEL_PREFIX))

    @classmethod
    def of_table(cls, df: DataFrame) -> "Vocabulary":
        """Restore a vocabulary from a DataFrame created by ``as_table``."""
        return cls(*map(tuple, df.select(*COUNT_ARRAY_COLS).first()))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame of element names to store alongside the count arrays."""
        schema = "products array<string>, channels array<string>"
        return create_local_df(spark, [(self.categories, self.channels)], schema)

    def column_names(self) -> dict[str, list[str]]:
        """Map each count array to its wide-format column names."""
        return {
            "products": [PRODUCT_PREFIX + category for category in self.categories],
            "channels": [CHANNEL_PREFIX + channel for channel in self.channels],
        }

    def matches(
        self, array_cols: Sequence[str] = COUNT_ARRAY_COLS
    ) -> dict[str, list[Column]]:
        """Map each count array to predicates that match transactions to its elements."""
        predicates = {
            "products": map(col(CATEGORY_COL).eqNullSafe, self.categories),
            "channels": map(col(CHANNEL_COL).eqNullSafe, self.channels),
        }
        return {array_col: list(predicates[array_col]) for array_col in array_cols}

    def count_aggregates(
        self, weight: Column | int = 1, array_cols: Sequence[str] = COUNT_ARRAY_COLS
    ) -> list[Column]:
        """Build the aggregate expressions for the count arrays. Each count costs one predicate."""
        return [
            count_array(
                [F.sum(when(cond, weight).otherwise(0)) for cond in conditions]
            ).alias(array_col)
            for array_col, conditions in self.matches(array_cols).items()
        ]

    def count_usage(self, usage_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Compute the count arrays and ``aggregates`` per customer, for any number of channels.

        ``usage_df`` holds a ``rows`` count per (customer, category) and per (customer, channel).
        """
        row_count = col("rows")
        is_channel = col("position").isNotNull()
        if len(self.channels) <= MAX_INLINE_CHANNELS:
            return usage_df.groupBy(CUSTOMER_ID_COL).agg(
                *aggregates, *self.count_aggregates(row_count)
            )

        schema = f"position int, {CHANNEL_COL} string"
        positions_df = broadcast(
            create_local_df(usage_df.sparkSession, enumerate(self.channels), schema)
        )
        sparse_counts = sort_array(
            collect_list(when(is_channel, struct("position", row_count)))
        )
        grouped = usage_df.join(positions_df, CHANNEL_COL, "left").groupBy(
            CUSTOMER_ID_COL
        )
        product_aggs = self.count_aggregates(row_count, ["products"])
        agg_df = grouped.agg(*aggregates, *product_aggs, sparse_counts.alias("used"))
        return agg_df.withColumn(
            "channels", _to_dense_array(col("used"), len(self.channels))
        ).drop("used")

    def widen(self, packed_df: DataFrame) -> DataFrame:
        """Expand the count arrays into one named column per count."""
        other_cols = [
            name for name in packed_df.columns if name not in COUNT_ARRAY_COLS
        ]
        count_exprs = {
            name: f"{array_col}[{position}]"
            for array_col, names in self.column_names().items()
            for position, name in enumerate(names)
        }
        return packed_df.selectExpr(*other_cols, *count_exprs.values()).toDF(
            *other_cols, *count_exprs
        )

    def pack(self, wide_df: DataFrame) -> DataFrame:
        """Pack the named count columns into the count arrays."""
        columns = ExactColumns(wide_df)
        layout = self.column_names()
        count_cols = {name for names in layout.values() for name in names}
        arrays = {
            array_col: count_array([columns[n] for n in names])
            for array_col, names in layout.items()
        }
        return columns.pick(
            [name for name in wide_df.columns if name not in count_cols], arrays
        )


def count_array(counts: Sequence[Column]) -> Column:
    """Build an array of counts, typed as ``array<bigint>`` even when empty."""
    return array(*counts).cast("array<bigint>")


def fit_vocabulary(transactions: DataFrame, weight: Column | int = 1) -> Vocabulary:
    """Fit a vocabulary of the most frequent categories (ties broken by value) and all channels."""
    counts_df = (
        transactions.dropna(subset=CATEGORY_COL)
        .groupBy(CATEGORY_COL)
        .agg(F.sum(lit(weight)))
    )
    top_df = (
        counts_df.toDF("value", "rows")
        .orderBy(desc("rows"), "value")
        .limit(NUM_TOP_CATEGORIES)
    )
    channels_df = (
        transactions.select(CHANNEL_COL)
        .dropna()
        .distinct()
        .withColumn("rows", lit(None))
    )
    rows = top_df.union(channels_df).collect()
    categories = sorted((-count, value) for value, count in rows if count is not None)
    channels = sorted(value for value, count in rows if count is None)
    return Vocabulary(tuple(value for _, value in categories), tuple(channels))


def index_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Index distinct non-null values lexicographically as ``place``, at any cardinality."""
    indexed_df = with_global_row_number(
        df.select(column).dropna().distinct(), [column], "place"
    )
    return indexed_df.withColumn("place", col("place").cast("int"))


def add_indicator_columns(transactions: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One-hot encode category and channel. Null and out-of-vocabulary values become all zeros."""
    names = vocabulary.column_names()
    predicates = vocabulary.matches()
    indicators = [
        predicate.cast("int").alias(name)
        for array_col in COUNT_ARRAY_COLS
        for name, predicate in zip(names[array_col], predicates[array_col])
    ]
    return transactions.select("*", *indicators)


def _to_dense_array(sparse_counts: Column, length: int) -> Column:
    """Convert ascending ``(position, rows)`` entries into a dense array of ``length`` counts."""

    def zeros_between(prev_position: Column, next_position: Column | int) -> Column:
        return array_repeat(
            lit(0).cast("long"), next_position - coalesce(prev_position + 1, lit(0))
        )

    def left_pad(entry: Column, index: Column) -> Column:
        padding = zeros_between(get(sparse_counts, index - 1).position, entry.position)
        return concat(padding, array(entry.rows))

    trailing_zeros = zeros_between(
        get(sparse_counts, size(sparse_counts) - 1).position, length
    )
    return concat(flatten(transform(sparse_counts, left_pad)), trailing_zeros)
