"""Stratified train/test splits, cross-validation folds and class weights for a binary label.

Customers are ordered pseudo-randomly by a hash of the seed and key, so a split only needs the few
boundary customers in each class. These are found by counting rows per hash prefix and ranking only
within the prefixes that contain a boundary. The full table is never sorted or shuffled, and the
result does not depend on row order or partitioning.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    raise_error,
    shiftright,
    when,
    xxhash64,
)

from riskloom.schema import CUSTOMER_ID_COL, LABEL_COL, SEED
from riskloom.sources.local import create_local_df

TEST_FRACTION = Fraction(1, 5)
NUM_FOLDS = 5

_PREFIX_BITS = 14


def stratified_split(
    customers: DataFrame,
    test_fraction: Fraction = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Append ``split`` and, for training rows, ``fold``, with exact proportions in each class.

    Keys must be unique. Within a class, fold sizes differ by at most one.
    """
    sizes = class_sizes(customers)
    test_counts = _allocate_test_counts(sizes, test_fraction)
    fold_starts = [
        (label, fold, test_count + fold * (sizes[label] - test_count) // num_folds)
        for label, test_count in test_counts.items()
        for fold in range(num_folds)
    ]

    # Test rows come first in each class's hash order; each boundary reached increments the fold.
    row_hash = _split_hash(seed)
    key = col(CUSTOMER_ID_COL)
    fold = lit(-1)
    for label, boundary_hash, boundary_key in _find_customers_at_ranks(
        customers, fold_starts, seed
    ):
        reached_boundary = (row_hash > boundary_hash) | (
            (row_hash == boundary_hash) & (key >= boundary_key)
        )
        fold += ((col(LABEL_COL) == label) & reached_boundary).cast("int")
    return customers.withColumns(
        {"split": _split_name(fold < 0), "fold": when(fold >= 0, fold)}
    )


def hash_split(
    customers: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Append ``split`` by key hash alone. Proportions are approximate, but assignments are stable."""
    return customers.withColumn(
        "split", _split_name(_split_hash(seed) < int(test_fraction * 2**64) - 2**63)
    )


def split_report(customers: DataFrame) -> DataFrame:
    """Return each split's size and its count and percentage of high-risk customers."""
    return customers.groupBy("split").agg(
        count("*").alias("customers"),
        F.sum(LABEL_COL).alias("high_risk"),
        (100 * avg(LABEL_COL)).alias("high_risk_pct"),
    )


def class_sizes(customers: DataFrame) -> dict[int, int]:
    """Count the customers for each label present in the data."""
    return dict(customers.groupBy(_validated_label()).count().collect())


def balanced_class_weight(sizes: Mapping[int, int]) -> Column:
    """Return row weights that give every class the same total and sum to the row count."""
    total = sum(sizes.values())
    weights = [
        total / (len(sizes) * sizes[label]) if label in sizes else 0.0
        for label in (0, 1)
    ]
    return when(col(LABEL_COL) == 0, weights[0]).otherwise(weights[1])


def _allocate_test_counts(
    sizes: Mapping[int, int], test_fraction: Fraction
) -> dict[int, int]:
    """Allocate test rows to classes by largest remainder, breaking ties by lowest label."""
    total = sum(sizes.values())
    test_size = math.ceil(total * test_fraction)
    test_counts = {label: test_size * size // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(test_size * sizes[label] % total), label)
    )
    for label in labels_by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def _find_customers_at_ranks(
    customers: DataFrame, fold_starts: list[tuple[int, int, int]], seed: int
) -> list[Row]:
    """Return the label, hash and key of the customer at each ``(label, fold, rank within class)``."""
    hashed_df = customers.select(
        LABEL_COL, _split_hash(seed).alias("draw"), CUSTOMER_ID_COL
    )
    hashed_df = hashed_df.withColumn("prefix", shiftright("draw", 64 - _PREFIX_BITS))
    row_count = col("count")
    preceding_count = (
        F.sum(row_count).over(Window.partitionBy(LABEL_COL).orderBy("prefix"))
        - row_count
    )
    prefix_counts_df = (
        hashed_df.groupBy(LABEL_COL, "prefix")
        .count()
        .withColumn("before", preceding_count)
    )

    # Both broadcast sides have at most one row per class and fold.
    targets_df = create_local_df(
        customers.sparkSession, fold_starts, f"{LABEL_COL} int, fold int, rank long"
    )
    offset = col("rank") - col("before")
    target_prefixes_df = prefix_counts_df.join(broadcast(targets_df), LABEL_COL).filter(
        (offset >= 0) & (offset < row_count)
    )
    candidates_df = hashed_df.join(broadcast(target_prefixes_df), [LABEL_COL, "prefix"])
    row_number = F.row_number().over(
        Window.partitionBy(LABEL_COL, "fold").orderBy("draw", CUSTOMER_ID_COL)
    )
    boundaries_df = candidates_df.withColumn("place", row_number).filter(
        col("place") == offset + 1
    )
    return boundaries_df.select(LABEL_COL, "draw", CUSTOMER_ID_COL).collect()


def _split_hash(seed: int) -> Column:
    return xxhash64(lit(f"split {seed}"), CUSTOMER_ID_COL)


def _split_name(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def _validated_label() -> Column:
    label = col(LABEL_COL)
    return when(label.isin(0, 1), label).otherwise(
        raise_error(f"{LABEL_COL} must be 0 or 1")
    )
