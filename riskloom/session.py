"""Spark session setup for the CLI, with concurrency, configuration and caching helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Job results do not depend on these settings and are the same in any session.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Upper bound for shuffle partition overrides; only the session's own config can exceed it.
_MAX_SHUFFLE_PARTITIONS = 10_000


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("riskloom")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def shuffle_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily raise the shuffle partition count to ``tasks``, unless it is already higher."""
    tasks = min(tasks, _MAX_SHUFFLE_PARTITIONS)
    with ExitStack() as stack:
        if tasks > int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)):
            stack.enter_context(setting(spark, _SHUFFLE_PARTITIONS_KEY, str(tasks)))
        yield


@contextmanager
def small_tasks(df: DataFrame, split_bytes: int) -> Iterator[None]:
    """Temporarily limit the input size per task, regardless of the file sizes of ``df``.

    Each task reads at most ``split_bytes``, or one Parquet row group, and shuffles use one
    partition per input split. Session settings that already yield smaller tasks are preserved.
    """
    spark = df.sparkSession
    with ExitStack() as stack:
        if (
            split_bytes
            < spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        ):
            stack.enter_context(
                setting(spark, _MAX_PARTITION_BYTES_KEY, str(split_bytes))
            )
        # A DataFrame keeps the input splits from its first plan, so use select("*") to replan.
        stack.enter_context(shuffle_tasks(spark, df.select("*").rdd.getNumPartitions()))
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, to parallelize expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
