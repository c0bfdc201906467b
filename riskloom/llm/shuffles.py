"""Skew-resistant helpers for intermediate tables, lookup joins and running totals."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from riskloom.session import setting
from riskloom.sources.local import create_local_df
from riskloom.sources.storage import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"
_PARQUET_DICTIONARY_OPTION = "parquet.enable.dictionary"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def store(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and clean up its upstream shuffle files.

    Joining materialized tables also lets adaptive query execution split skewed partitions.
    """
    spark = df.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), setting(
        spark, _PARQUET_CODEC_CONF, compression
    ):
        return materialize(df)


def materialize_without_dictionary(df: DataFrame) -> DataFrame:
    """Like ``store``, but skip dictionary encoding, which is wasted on high-cardinality data."""
    with setting(df.sparkSession, _PARQUET_DICTIONARY_OPTION, "false"):
        return store(df, "zstd")


def salted_left_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have one row per key. The join is null-safe.

    ``df`` is salted, and each lookup row is replicated only to the salts in which its key occurs.
    This spreads a hot key across all tasks without requiring either side to be small. ``df`` is
    scanned twice.
    """
    join_key = struct(*keys).alias("_key")
    salt = pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(df))).alias("_salt")
    salted_df = df.select("*", join_key, salt)
    replicated_df = (
        salted_df.select("_key", "_salt")
        .distinct()
        .join(lookup_df.select("*", join_key), "_key")
    )
    return salted_df.join(replicated_df.drop(*keys), ["_key", "_salt"], "left").drop(
        "_key", "_salt"
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the global running total of the integer ``value_col`` in ``order_by`` order.

    Rows are range-partitioned, so only one subtotal per partition is exchanged between tasks.
    """
    partitioned_df = store(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_sums = dict(
        sorted(partitioned_df.groupBy("_range").agg(F.sum(value_col)).collect())
    )
    offsets = zip(partition_sums, accumulate(partition_sums.values(), initial=0))
    offsets_df = broadcast(
        create_local_df(df.sparkSession, offsets, "_range int, _offset long")
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_offset") + F.sum(value_col).over(running_window)
    return partitioned_df.join(offsets_df, "_range").select(
        *df.columns, running_total.alias(output_col)
    )
