"""Tests for sharding with virtual slots."""

import zlib
from collections import Counter, defaultdict

import pytest

from riskloom.llm.sharding import (
    SlotMap,
    compute_record_stats,
    plan_shards,
    write_shards,
)
from tests.llm.samples import make_edge_case_rows, generate_text
from tests.support import assert_same_rows, assert_same_table


def compute_shard_loads(assignments) -> Counter:
    loads = Counter()
    for row in assignments:
        loads[row.shard] += row.size
    return loads


def test_shards_are_balanced_despite_duplicate_skew(corpus, tmp_path):
    rows = [
        (n, generate_text(20 + n // 2 % 60, n // 2) if n % 3 else generate_text(50, 0))
        for n in range(3000)
    ]
    assignments = plan_shards(corpus(rows), str(tmp_path), 8).collect()
    loads = compute_shard_loads(assignments)
    assert sorted(loads) == list(range(8)) and max(loads.values()) < 1.02 * min(
        loads.values()
    )

    positions_by_shard = defaultdict(list)
    shards_by_hash = defaultdict(set)
    for row in assignments:
        positions_by_shard[row.shard].append(row.position)
        shards_by_hash[row.text_hash].add(row.shard)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert Counter(map(len, shards_by_hash.values()))[1] >= len(shards_by_hash) - 2


def test_adding_shard_moves_few_slots_and_keeps_previous_versions(
    spark, corpus, tmp_path
):
    docs = corpus([(n, generate_text(30, n)) for n in range(2000)])
    map_dir = str(tmp_path)
    before = dict(
        plan_shards(docs, map_dir, 4, slots=512).select("doc_id", "shard").collect()
    )
    after = plan_shards(docs, map_dir, 5).collect()
    moved = [row for row in after if row.shard != before[row.doc_id]]
    assert len(moved) < 0.22 * len(after)
    assert max(compute_shard_loads(after).values()) < 1.05 * min(
        compute_shard_loads(after).values()
    )

    first_map = SlotMap.load(spark, map_dir, 1)
    latest_map = SlotMap.load(spark, map_dir)
    assert (
        first_map.shards,
        latest_map.version,
        latest_map.shards,
        len(latest_map.owners),
    ) == (4, 2, 5, 512)
    assert (
        dict(
            first_map.assign(compute_record_stats(docs))
            .select("doc_id", "shard")
            .collect()
        )
        == before
    )
    assert (
        latest_map.rebalanced(compute_record_stats(docs), tolerance=0.05).owners
        == latest_map.owners
    )
    assert set(latest_map.rebalanced(compute_record_stats(docs), 2).owners) == {0, 1}
    with pytest.raises(FileExistsError):
        first_map.save(spark, map_dir)


def test_all_edge_case_rows_are_assigned_and_written(spark, corpus, tmp_path):
    docs = corpus(make_edge_case_rows())
    map_dir = str(tmp_path / "map")
    output_dir = str(tmp_path / "shards")
    encoded_rows = [(row[0], (row[1] or "").encode()) for row in make_edge_case_rows()]
    assert_same_rows(
        plan_shards(docs, map_dir, 16).select("doc_id", "size", "text_crc32"),
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows],
    )
    write_shards(docs, SlotMap.load(spark, map_dir), output_dir)
    assert_same_table(spark.read.parquet(output_dir).select("row.*"), docs)


def test_empty_input_returns_no_assignments(corpus, tmp_path):
    assert plan_shards(corpus([]), str(tmp_path), 16).isEmpty()
