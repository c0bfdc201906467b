"""Tests for SimHash near-duplicate detection."""

import random
import string
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from riskloom.llm.simhash import SimHashDedup
from riskloom.llm.text import hex64
from tests.llm.samples import (
    replace_word,
    make_edge_case_rows,
    generate_text,
    reference_connected_components,
    words_of,
)
from tests.support import assert_same_rows

LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(text: str | None) -> int:
    tokens = words_of((text or "").translate(LOWERCASE_TABLE))
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def test_fingerprints_and_groups_match_brute_force(corpus):
    base_text = generate_text(400, 1)
    rows = [(n, replace_word(base_text, n * 9, "changed")) for n in range(1, 40)]
    rows += [
        (50, "One TWO É"),
        (51, "one\ttwo É"),
        (52, "one two é"),
        (53, "a b c d e"),
    ]
    rows += make_edge_case_rows(20_000)
    fingerprints = [brute_force(row[1]) for row in rows]
    components = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 4)
    )
    first_doc_ids = {}
    for row, bits in sorted(
        zip(rows, fingerprints), key=lambda pair: pair[0][0] or -1e9
    ):
        first_doc_ids.setdefault(components[bits], row[0])
    assert len(set(components.values())) < len(components)

    groups_df = SimHashDedup().groups(corpus(rows))
    assert_same_rows(
        groups_df.select(
            "doc.doc_id", hex64("fingerprint"), groups_df["first.doc_id"].alias("first")
        ),
        [
            (row[0], f"{bits:016x}", first_doc_ids[components[bits]])
            for row, bits in zip(rows, fingerprints)
        ],
    )


@pytest.mark.parametrize(
    "method",
    [
        SimHashDedup(),
        SimHashDedup(block_size=8),
        SimHashDedup(max_distance=5, segment_bits=8, grids=2),
        SimHashDedup(max_distance=1, segment_bits=4),
    ],
)
def test_grid_join_preserves_connected_components(table, method):
    rng = random.Random(2)

    def flip_random_bits(centre: int, num_flips: int) -> int:
        bits = centre ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
        return bits - (bits >> 63 << 64)

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500))]
    fingerprints = {
        flip_random_bits(c, num_flips)
        for n, c in enumerate(centres)
        for num_flips in (0, 1 + n % 6)
    }
    fingerprints |= {
        flip_random_bits(centres[2], rng.randint(1, 4)) for _ in range(300)
    }
    edges = method.links(
        table([(bits,) for bits in fingerprints], "bits long")
    ).collect()
    expected = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, method.max_distance)
    )
    assert reference_connected_components(fingerprints, edges) == expected


def test_dense_cluster_produces_far_fewer_edges_than_pairs(table):
    cluster = [(1 << a | 1 << b,) for a, b in combinations(range(60), 2)]
    assert (
        len(cluster)
        <= SimHashDedup().links(table(cluster, "bits long")).count()
        < 10 * len(cluster)
    )


def test_deduplicate_keeps_one_unmodified_row_per_group(corpus):
    text = generate_text(50, 1)
    docs = corpus(
        [(2, text), (2, text), (3, text), (4, generate_text(50, 2)), (5, None), (6, "")]
    )
    deduplicated_df = SimHashDedup().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "row"), [(2, "row"), (4, "row"), (5, "row")]
    )
