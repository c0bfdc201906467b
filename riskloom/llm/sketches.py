"""Mergeable quantile sketches of non-negative values, stored as tables of logarithmic buckets.

Implements DDSketch (Masson, Rim and Lee, 2019). Merging sums the bucket counts, so quantiles do not
depend on partitioning, and sketches from separate loads can be stored and combined.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, log1p, rint, when

# A quantile's error is at most RELATIVE_ERROR * (its value + MIN_SCALE). Values up to a billion
# then need fewer than 1,400 buckets, which bounds the row count of a sketch.
RELATIVE_ERROR = 0.01
MIN_SCALE = 0.001

_BUCKET_WIDTH = 2 * math.log1p(RELATIVE_ERROR)


def build_quantile_sketch(df: DataFrame, value_col: str, *keys: str) -> DataFrame:
    """Build one sketch per key as rows of ``bucket`` and ``count``. Null values are ignored."""
    bucket = rint(log1p(col(value_col) / MIN_SCALE) / _BUCKET_WIDTH).cast("int")
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches_df: DataFrame, *keys: str) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches_df: DataFrame, probabilities: Mapping[str, float], *keys: str
) -> DataFrame:
    """Return each key's total ``count`` and one quantile column per entry in ``probabilities``."""
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy("bucket")) / F.sum("count").over(
        key_window
    )
    bucket_value = expm1(col("bucket") * _BUCKET_WIDTH) * MIN_SCALE
    quantile_cols = [
        F.min(when(col("reached") >= q, bucket_value)).alias(name)
        for name, q in probabilities.items()
    ]
    cdf_df = sketches_df.withColumn("reached", cdf)
    return cdf_df.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
