"""Path utilities for any Hadoop file system, and scratch space shared by all executors."""

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# The thread ID and scratch folders of each active ``ScratchSpace.collecting`` block. Holds only
# plain values, because this code is serialized with Spark tasks.
_active_scratch_scopes: dict[int, tuple[int, list[str]]] = {}


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto a folder."""
    return posixpath.join(folder, *parts)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sort order, or None if nothing matches."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(path)
    return matches[-1].getPath().getName() if matches else None


def find_first_data_file(spark: SparkSession, location: str) -> str | None:
    """Return the first non-empty file Spark would read from a file, folder or glob, if any."""
    file_system, path = _resolve_hadoop_path(spark, location)

    def search(entries) -> str | None:
        for entry in entries:
            if entry.isDirectory():
                children = file_system.listStatus(entry.getPath())
                visible_children = (
                    child
                    for child in children
                    if child.getPath().getName()[0] not in "._"
                )
                if file_path := search(visible_children):
                    return file_path
            elif entry.getLen() > 0:
                return entry.getPath().toString()
        return None

    return search(file_system.globStatus(path) or [])


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def ensure_folder(spark: SparkSession, location: str) -> str:
    """Create a folder if it does not exist and return its fully qualified URI."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the session's checkpoint directory that is deleted on process exit."""
    folder = join_path(
        _get_checkpoint_root(spark), f"riskloom-{purpose}-{uuid.uuid4().hex}"
    )
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    innermost_scope_by_thread = dict(list(_active_scratch_scopes.values()))
    innermost_scope_by_thread.get(threading.get_ident(), []).append(folder)
    return folder


class ScratchSpace:
    """Tracks scratch folders so that they can be deleted together once nothing reads them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Track the scratch folders that the current thread creates inside the ``with`` block."""
        _active_scratch_scopes[id(self)] = threading.get_ident(), self._folders
        try:
            yield
        finally:
            del _active_scratch_scopes[id(self)]

    def free(self) -> None:
        """Delete all folders tracked so far."""
        while self._folders:
            file_system, path = _resolve_hadoop_path(self._spark, self._folders.pop())
            file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, so that it is computed only once.

    This truncates the lineage, so losing an executor never triggers recomputation from the raw
    input. The copy is Parquet, so downstream steps benefit from column pruning.
    """
    folder = join_path(create_scratch_folder(df.sparkSession, "step"), "rows")
    positional_df = df.toDF(*[f"_{position}" for position in range(len(df.columns))])
    positional_df.write.parquet(folder)
    return (
        df.sparkSession.read.schema(positional_df.schema)
        .parquet(folder)
        .toDF(*df.columns)
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve partitioning and the row order within partitions."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_root(df.sparkSession))
    return df.checkpoint()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
