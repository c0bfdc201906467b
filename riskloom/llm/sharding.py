"""Size-balanced sharding using a fixed number of virtual slots.

Each record is hashed to a slot, and a small versioned map assigns each slot to a shard.
Rebalancing updates the map, so only records in the changed slots move.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.shuffles import store
from riskloom.llm.text import null_to_empty
from riskloom.operators.ranking import with_global_row_number
from riskloom.sources.local import collect_bounded, create_local_df
from riskloom.sources.storage import join_path, create_marker, find_last_glob_match

# Capped because the map is broadcast and slot sizes are collected to the driver, one row per slot.
MAX_SLOTS = 1 << 20

_SLOT_MAP_SCHEMA = "virtual_slot int, shard int, scattered boolean, shards int"
_SORT_COLUMNS = ("shard", "virtual_slot", "doc_id", "text_hash")


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Identical texts hash to the same slot and therefore the same shard. A hot slot that exceeds the
    target shard size by itself is marked ``scattered``: its records are rehashed by id across all
    slots.
    """

    version: int
    shards: int
    owners: tuple[int, ...]
    scattered: frozenset[int] = frozenset()

    @classmethod
    def round_robin(cls, shards: int, slots: int = 4096) -> Self:
        """Create version 0 by assigning slots round-robin, regardless of the data distribution."""
        if not 0 < shards <= slots <= MAX_SLOTS:
            raise ValueError(f"expected 0 < shards <= slots <= {MAX_SLOTS}")
        return cls(0, shards, tuple(slot % shards for slot in range(slots)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str, version: int | None = None) -> Self:
        """Load a saved version, defaulting to the latest complete one."""
        if version is None:
            latest_version = find_last_glob_match(
                spark, join_path(folder, "complete", "*")
            )
            if latest_version is None:
                raise FileNotFoundError(f"there is no slot map at {folder}")
            version = int(latest_version)
        slot_map_df = spark.read.schema(_SLOT_MAP_SCHEMA).parquet(
            join_path(folder, f"version={version}")
        )
        rows = sorted(collect_bounded(slot_map_df, MAX_SLOTS, "slots"))
        scattered = frozenset(row.virtual_slot for row in rows if row.scattered)
        return cls(version, rows[0].shards, tuple(row.shard for row in rows), scattered)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to ``folder``. A complete version is never overwritten."""
        marker_path = join_path(folder, "complete", f"{self.version:010d}")
        if find_last_glob_match(spark, marker_path):
            raise FileExistsError(f"{folder} already has version {self.version}")
        self._table(spark).write.parquet(
            join_path(folder, f"version={self.version}"), "overwrite"
        )
        create_marker(spark, marker_path)

    def rebalanced(
        self, stats_df: DataFrame, shards: int | None = None, tolerance: float = 0.001
    ) -> Self:
        """Return the next version, balanced by bytes across ``shards`` (default: the current count).

        ``stats_df`` is the output of ``compute_record_stats``. Slots are assigned largest first.
        Each keeps its current shard unless that would put the shard more than ``tolerance`` above
        the mean shard size, in which case it moves to the least-loaded shard.
        """
        shards = shards or self.shards
        hashed_slot_sizes = _bytes_per_slot(stats_df, self._hashed_slot())
        target_size = sum(hashed_slot_sizes.values()) / shards
        hot_slots = {
            slot for slot, size in hashed_slot_sizes.items() if size > target_size
        }
        updated_map = replace(self, scattered=self.scattered | hot_slots)
        slot_sizes = (
            _bytes_per_slot(stats_df, updated_map._slot())
            if updated_map.scattered
            else hashed_slot_sizes
        )

        owners = [
            owner if owner < shards else slot % shards
            for slot, owner in enumerate(self.owners)
        ]
        shard_sizes = [0] * shards
        for slot in sorted(slot_sizes, key=lambda slot: (-slot_sizes[slot], slot)):
            if shard_sizes[owners[slot]] + slot_sizes[slot] > target_size * (
                1 + tolerance
            ):
                owners[slot] = min(
                    [owners[slot], *range(shards)], key=shard_sizes.__getitem__
                )
            shard_sizes[owners[slot]] += slot_sizes[slot]
        return replace(
            updated_map, version=self.version + 1, shards=shards, owners=tuple(owners)
        )

    def assign(self, stats_df: DataFrame) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` to ``compute_record_stats`` output without a shuffle."""
        owners_df = broadcast(
            self._table(stats_df.sparkSession).select("virtual_slot", "shard")
        )
        return stats_df.withColumn("virtual_slot", self._slot()).join(
            owners_df, "virtual_slot"
        )

    def _hashed_slot(self) -> Column:
        return pmod("text_hash", lit(len(self.owners))).cast("int")

    def _slot(self) -> Column:
        rehashed_slot = pmod(
            xxhash64("doc_id", "text_hash"), lit(len(self.owners))
        ).cast("int")
        hashed_slot = self._hashed_slot()
        return when(hashed_slot.isin(sorted(self.scattered)), rehashed_slot).otherwise(
            hashed_slot
        )

    def _table(self, spark: SparkSession) -> DataFrame:
        assignments = enumerate(self.owners)
        rows = [
            (slot, shard, slot in self.scattered, self.shards)
            for slot, shard in assignments
        ]
        return create_local_df(spark, rows, _SLOT_MAP_SCHEMA)


def compute_record_stats(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``size`` and ``text_crc32`` for each row.

    The size is the text's UTF-8 byte length plus one separator, so a null or empty text has size 1.
    """
    text = null_to_empty("text")
    return docs.select(
        "doc_id",
        xxhash64(text).alias("text_hash"),
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        *extra_cols,
    )


def rebalance_slot_map(
    stats_df: DataFrame, map_folder: str, shards: int, slots: int = 4096
) -> SlotMap:
    """Rebalance the slot map in ``map_folder``, then save and return the new version.

    ``stats_df`` is the output of ``compute_record_stats``. ``slots`` is used only if the folder has
    no slot map yet.
    """
    spark = stats_df.sparkSession
    try:
        current_map = SlotMap.load(spark, map_folder)
    except FileNotFoundError:
        current_map = SlotMap.round_robin(shards, slots)
    updated_map = current_map.rebalanced(stats_df, shards)
    updated_map.save(spark, map_folder)
    return updated_map


def plan_shards(
    docs: DataFrame, map_folder: str, shards: int, slots: int = 4096
) -> DataFrame:
    """Rebalance the slot map for ``docs`` and assign every row to a shard.

    Returns the ``compute_record_stats`` columns plus ``virtual_slot``, ``shard`` and ``position``,
    the zero-based index within the shard. Duplicate rows are kept and get adjacent positions. A
    null id is hashed like any other value.
    """
    stats_df = store(compute_record_stats(docs))
    slot_map = rebalance_slot_map(stats_df, map_folder, shards, slots)
    numbered_df = with_global_row_number(
        slot_map.assign(stats_df), _SORT_COLUMNS, "position"
    )
    offsets_df = broadcast(
        numbered_df.groupBy("shard").agg(F.min("position").alias("start"))
    )
    joined_df = numbered_df.join(offsets_df, "shard")
    return joined_df.withColumn("position", col("position") - col("start")).drop(
        "start"
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, output_path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each input row in the ``row`` struct."""
    assigned_df = slot_map.assign(compute_record_stats(docs, struct("*").alias("row")))
    sorted_df = assigned_df.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
        *_SORT_COLUMNS
    )
    sorted_df.select("shard", "virtual_slot", "row").write.partitionBy("shard").parquet(
        output_path
    )


def _bytes_per_slot(stats_df: DataFrame, slot: Column) -> Mapping[int, int]:
    return dict(stats_df.groupBy(slot).agg(F.sum("size")).collect())
