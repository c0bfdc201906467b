"""Parquet tables with atomic, idempotent batch updates. Only one writer at a time is supported.

An update writes new files alongside the current ones, then commits by creating an empty marker file
named after its batch. New files only become current once the marker exists, so an interrupted job
has no visible effect, and the markers record which batches have been committed. Because only the
markers identify the current files, all folders have names that Spark's file listing ignores, and
the tables must be read through the classes in this module.
"""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.storage import (
    join_path,
    create_marker,
    exists,
    find_last_glob_match,
)
from riskloom.sources.tables import write_table

# Versions rotate through this many folders. This bounds storage while ensuring that the next two
# versions do not overwrite files that a reader of the current version is using.
_NUM_VERSION_FOLDERS = 3
_MARKERS_PER_FOLDER = 1_000


@dataclass(frozen=True)
class _CommitLog:
    """One marker file per committed batch, numbered from 1, plus an index of earlier batch IDs."""

    spark: SparkSession
    root: str

    def latest(self) -> tuple[int, str | None]:
        """Return the latest commit number and its URL-encoded batch ID, or ``(0, None)``."""
        folder = find_last_glob_match(self.spark, join_path(self.root, "_applied", "*"))
        if folder is None:
            return 0, None
        # An interrupted commit can leave the last folder empty, so also search the previous one.
        folder_glob = f"{{{max(int(folder) - 1, 0):010d},{folder}}}"
        marker_name = (
            find_last_glob_match(
                self.spark, join_path(self.root, "_applied", folder_glob, "*")
            )
            or "0="
        )
        commit_no, _, encoded_id = marker_name.partition("=")
        return int(commit_no), encoded_id if int(commit_no) else None

    def required(self) -> int:
        if not (commit_no := self.latest()[0]):
            raise FileNotFoundError(f"no batch has been applied to {self.root} yet")
        return commit_no

    def apply(self, batch_id: str, write_fn: Callable[[int], object]) -> bool:
        """Call ``write_fn`` with the next commit number and commit, unless already committed."""
        (commit_no, last_encoded_id), encoded_id = self.latest(), quote(
            batch_id, safe=""
        )
        if encoded_id == last_encoded_id or exists(
            self.spark, self._indexed(encoded_id)
        ):
            return False
        if last_encoded_id is not None and not exists(
            self.spark, self._indexed(last_encoded_id)
        ):
            create_marker(self.spark, self._indexed(last_encoded_id))
        write_fn(commit_no + 1)
        folder = join_path(
            self.root, "_applied", f"{commit_no // _MARKERS_PER_FOLDER:010d}"
        )
        create_marker(
            self.spark, join_path(folder, f"{commit_no + 1:013d}={encoded_id}")
        )
        return True

    def _indexed(self, encoded_id: str) -> str:
        return join_path(self.root, "_batches", f"id={encoded_id}")


def _get_version_folder(root: str, version: int) -> str:
    return join_path(root, f"_version-{version % _NUM_VERSION_FOLDERS}")


@dataclass(frozen=True)
class StateUpdate:
    """A pending update from one version of a ``VersionedState`` to the next."""

    previous: str | None
    next: str

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the table's next version and return the written table."""
        return write_table(rows, join_path(self.next, table))

    def merge(
        self, table: str, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Union ``rows`` with the previous version, apply ``combine`` and write the result.

        If there is no previous version, ``rows`` is written unchanged.
        """
        if self.previous is not None:
            previous_df = rows.sparkSession.read.schema(rows.schema).parquet(
                join_path(self.previous, table)
            )
            rows = combine(previous_df.union(rows))
        return self.write(table, rows)


class VersionedState:
    """A set of tables rewritten together by each batch, for results where every row can change."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._markers = _CommitLog(spark, folder)

    def is_empty(self) -> bool:
        """Return whether no batch has been committed yet."""
        return self._markers.latest()[0] == 0

    def location(self) -> str:
        """Return the current version's folder for external readers. The next batch supersedes it."""
        return _get_version_folder(self._folder, self._markers.required())

    def read(self, table: str) -> DataFrame:
        """Read the current version of a table."""
        return self._spark.read.parquet(join_path(self.location(), table))

    def apply(self, batch_id: str, update_fn: Callable[[StateUpdate], object]) -> bool:
        """Call ``update_fn`` to write the next version and return True.

        If the batch is already committed, skip it and return False.
        """

        def write_version(version: int) -> None:
            previous_folder = (
                _get_version_folder(self._folder, version - 1) if version > 1 else None
            )
            update_fn(
                StateUpdate(previous_folder, _get_version_folder(self._folder, version))
            )

        return self._markers.apply(batch_id, write_version)


class UpsertTable:
    """A merge-on-read table with one row per key, where a batch only affects the keys it contains.

    ``combine`` reduces rows to one per key. Regardless of table size, each batch is written as a
    separate part, and the parts are merged on read. Every ``PARTS`` batches they are compacted into
    one, which bounds the number of rows read per key.
    """

    PARTS = 8

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = folder
        self._combine = combine
        self._markers = _CommitLog(spark, folder)

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        part_paths = self._parts(self._markers.required())
        df = self._spark.read.parquet(*part_paths)
        return self._combine(df) if len(part_paths) > 1 else df

    def upsert(self, batch_id: str, rows: DataFrame) -> bool:
        """Upsert a batch with one row per key. Return False if it was already committed."""

        def write_part(commit_no: int) -> None:
            *earlier_paths, part_path = self._parts(commit_no)
            if earlier_paths or commit_no == 1:
                write_table(rows, part_path)
            else:
                existing_df = self._spark.read.schema(rows.schema).parquet(
                    *self._parts(commit_no - 1)
                )
                write_table(self._combine(rows.union(existing_df)), part_path)

        return self._markers.apply(batch_id, write_part)

    def _parts(self, commit_no: int) -> list[str]:
        version, last_part = divmod(commit_no - 1, self.PARTS)
        folder = _get_version_folder(self._folder, version)
        return [join_path(folder, f"part={part}") for part in range(last_part + 1)]
