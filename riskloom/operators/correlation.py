"""Pairwise Pearson correlation, using the rows where both columns of a pair are finite.

``ml.stat.Correlation`` does not support pairwise deletion of missing values. Narrow tables use
built-in aggregates, whose cost per row is quadratic in the number of columns. For wide tables, each
task reduces its Arrow batches to one small matrix of moments, and Spark merges the matrices.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    covar_pop,
    greatest,
    inline,
    least,
    lit,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.functions.names import ExactColumns
from riskloom.functions.numbers import finite

_MAX_COLUMNS_FOR_AGGREGATES = 6


class _Moments(NamedTuple):
    """Square moment matrices. Entry (a, b) describes column a over rows where a and b are finite."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray


_PER_SIDE_MOMENTS = ("mean", "squares", "low", "high")
_PARTITION_MOMENTS_SCHEMA = (
    "a long, b long, pair_count long, products double, "
    + ", ".join(
        f"{moment}_{side} double" for moment in _PER_SIDE_MOMENTS for side in "ab"
    )
)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation of each ordered pair of columns, one row per pair.

    The correlation is null if either column is constant over the rows where both are finite.
    """
    table = ExactColumns(df)
    values = table.frame.select(*[table[name].cast("double") for name in columns])
    correlate = (
        _correlate_with_aggregates
        if len(columns) <= _MAX_COLUMNS_FOR_AGGREGATES
        else _correlate_with_moments
    )
    return _mirror_pairs(correlate(values), columns)


def _correlate_with_aggregates(values: DataFrame) -> DataFrame:
    indexed_cols = [
        (lit(index), finite(col(name))) for index, name in enumerate(values.columns)
    ]
    pairs = [
        struct(a.alias("a"), b.alias("b"), x.alias("x"), y.alias("y"))
        for (a, x), (b, y) in combinations_with_replacement(indexed_cols, 2)
    ]
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    complete_pairs = values.select(inline(array(*pairs))).dropna().groupBy("a", "b")
    return complete_pairs.agg(
        F.count("*").alias("pair_count"), when(both_vary, r).alias("r")
    )


def _correlate_with_moments(values: DataFrame) -> DataFrame:
    partial_moments = values.mapInArrow(_partition_moments, _PARTITION_MOMENTS_SCHEMA)
    pair_window = Window.partitionBy("a", "b")
    count = col("pair_count")
    offsets, norms = {}, {}
    for side in "ab":
        mean = col(f"mean_{side}")
        offsets[f"offset_{side}"] = mean - try_divide(
            F.sum(count * mean).over(pair_window), F.sum(count).over(pair_window)
        )
        sum_squares = F.sum(col(f"squares_{side}") + count * col(f"offset_{side}") ** 2)
        norms[side] = when(
            F.min(f"low_{side}") < F.max(f"high_{side}"), sqrt(sum_squares)
        )
    sum_products = F.sum(col("products") + count * col("offset_a") * col("offset_b"))
    return (
        partial_moments.withColumns(offsets)
        .groupBy("a", "b")
        .agg(
            F.sum(count).alias("pair_count"),
            try_divide(sum_products, norms["a"] * norms["b"]).alias("r"),
        )
    )


def _mirror_pairs(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mirror the upper triangle (a <= b) into the full matrix, returned even for empty input."""
    num_cols = len(columns)
    names = lit(list(columns))
    r = col("r")
    grid = pairs.sparkSession.range(num_cols * num_cols, numPartitions=1).selectExpr(
        f"int(id div {num_cols}) as row", f"int(id % {num_cols}) as column"
    )
    join_condition = [
        least("row", "column") == pairs.a,
        greatest("row", "column") == pairs.b,
    ]
    needs_clamping = (col("row") == col("column")) | (F.abs(r) > 1)
    return grid.join(pairs, join_condition, "left").select(
        names[col("row")].alias("column_a"),
        names[col("column")].alias("column_b"),
        zeroifnull("pair_count").alias("pair_count"),
        when(needs_clamping, signum(r)).otherwise(r).alias("correlation"),
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_moments = (_batch_moments(batch) for batch in batches if batch.num_rows)
    first = next(partial_moments, None)
    if first is None:
        return
    total = reduce(_merge_moments, partial_moments, first)
    a, b = np.triu_indices(len(total.count))
    columns = {
        "a": a,
        "b": b,
        "pair_count": total.count[a, b],
        "products": total.products[a, b],
    }
    for moment in _PER_SIDE_MOMENTS:
        matrix = getattr(total, moment)
        columns |= {f"{moment}_a": matrix[a, b], f"{moment}_b": matrix[b, a]}
    yield pa.RecordBatch.from_pydict(columns)


def _batch_moments(batch: pa.RecordBatch) -> _Moments:
    values = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    finite_mask = np.isfinite(values)
    values[~finite_mask] = 0.0

    def column_moments(column_values: np.ndarray, column_mask: np.ndarray) -> _Moments:
        """Compute one column's row of each matrix, centring first so large means lose no precision."""
        pair_mask = finite_mask & column_mask
        count = pair_mask.sum(axis=1)
        x = column_values * pair_mask
        y = values * pair_mask
        mean = x.sum(axis=1) / np.maximum(count, 1)
        x -= mean[:, None] * pair_mask
        y -= (y.sum(axis=1) / np.maximum(count, 1))[:, None]
        return _Moments(
            count,
            mean,
            np.einsum("ij,ij->i", x, x),
            np.einsum("ij,ij->i", x, y),
            np.where(pair_mask, column_values, np.inf).min(axis=1),
            np.where(pair_mask, column_values, -np.inf).max(axis=1),
        )

    return _Moments(*map(np.stack, zip(*map(column_moments, values, finite_mask))))


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    count = left.count + right.count
    delta = right.mean - left.mean
    right_fraction = right.count / np.maximum(count, 1)
    weight = left.count * right_fraction
    return _Moments(
        count,
        left.mean + delta * right_fraction,
        left.squares + right.squares + weight * delta * delta,
        left.products + right.products + weight * delta * delta.T,
        np.minimum(left.low, right.low),
        np.maximum(left.high, right.high),
    )
