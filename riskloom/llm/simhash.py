"""SimHash near-duplicate detection, using per-segment bit counts to generate candidates.

A fingerprint is split into segments whose bit counts are its grid coordinates. Flipping a bit
changes one count by one, so the Manhattan distance between two cells never exceeds the Hamming
distance between their fingerprints. Only cells within the search radius are joined, and the
resulting candidate pairs are verified by exact Hamming distance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from riskloom.llm.components import connected_components, find_earliest_in_component
from riskloom.llm.corpus import document_key, deduplicate_by_document_key
from riskloom.llm.shuffles import salted_left_join, store
from riskloom.llm.text import apply_text_udf

HASH_SEED = 42

_MAX_PAIRS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class SimHashDedup:
    """Groups documents whose 64-bit fingerprints are within Hamming distance ``max_distance``.

    ``segment_bits``, ``grids`` and ``block_size`` affect only performance. Segments are assigned
    round-robin to ``grids`` separate grids that split the distance budget, so similar fingerprints
    are within the search radius in at least one. Fewer grids mean sparser cells but more neighbours
    to probe. Cells are stored and compared in blocks of about ``block_size`` fingerprints, which
    spreads a hot cell across many tasks.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segment_bits: int = 2
    grids: int = 3
    block_size: int = 256

    def __post_init__(self):
        if (
            self.segment_bits not in (2, 4, 8)
            or not 2 <= self.grids <= 64 // self.segment_bits
        ):
            raise ValueError(
                "expected segments of 2, 4 or 8 bits, and two or more grids of them"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the SimHash of a text's word shingles, lowercasing ASCII letters only.

        A text shorter than ``shingle_words`` is a single shingle, and a text with no words has
        fingerprint 0. Ties in the per-bit majority vote resolve to 0.
        """
        return apply_text_udf(partial(_simhash, self.shingle_words), "long", text)

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc``, ``fingerprint`` and ``first``, its group's earliest document.

        Groups are connected components, so matches are transitive. A document with no matches is
        its own group.
        """
        fingerprints_df = store(
            docs.select(document_key(), self.fingerprint("text").alias("node"))
        )
        nodes_df = store(
            fingerprints_df.groupBy("node").agg(F.min("doc").alias("place"))
        )
        components_df = find_earliest_in_component(
            nodes_df, connected_components(self.links(nodes_df.select("node")))
        )
        joined_df = nodes_df.join(components_df.drop("place"), "node", "left")
        canonical_df = joined_df.select(
            "node", coalesce("earliest", "place").alias("first")
        )
        return salted_left_join(
            fingerprints_df, canonical_df, "node"
        ).withColumnRenamed("node", "fingerprint")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return one unchanged row per group, keeping the earliest document."""
        canonical_df = store(
            self.groups(docs).filter(col("doc") == col("first")).select("doc")
        )
        return (
            deduplicate_by_document_key(docs)
            .join(canonical_df, "doc", "left_semi")
            .select("row.*")
        )

    def links(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` between distinct fingerprints.

        They form the same connected components as the full set of pairs within ``max_distance``.
        """
        members_df = fingerprints_df.toDF("member").select(
            "member", posexplode(self._cells(col("member"))).alias("grid", "cell")
        )
        block_count = ceil(count("*") / self.block_size).alias("blocks")
        cells_df = store(members_df.groupBy("grid", "cell").agg(block_count))
        block_id = pmod(xxhash64("member"), "blocks").alias("block")
        assigned_df = members_df.join(cells_df, ["grid", "cell"]).select(
            "grid", "cell", block_id, "member"
        )
        block_keys = ["grid", "cell", "block"]
        blocks_df = store(
            store(assigned_df)
            .groupBy(block_keys)
            .agg(collect_list("member").alias("members"))
        )

        cell_offset = explode(array(*map(lit, self._steps()))[col("grid")]).alias(
            "step"
        )
        probes_df = blocks_df.select(
            "grid", "cell", cell_offset, col("members").alias("visitors")
        )
        neighbours_df = probes_df.withColumn("cell", col("cell") + col("step")).join(
            cells_df, block_keys[:2]
        )
        block_probes_df = neighbours_df.withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )
        candidates_df = block_probes_df.join(blocks_df, block_keys).select(
            "visitors", "members"
        )
        return store(
            candidates_df.mapInArrow(
                partial(_verify_candidates, self.max_distance), "a long, b long"
            )
        )

    def _axes(self) -> list[dict[int, int]]:
        """Map each grid's segments to their strides, the increase in cell id per set bit."""
        segments = range(64 // self.segment_bits)
        base = self.segment_bits + 1 + max(self._radii())
        segments_by_grid = (
            segments[grid :: self.grids] for grid in range(len(self._radii()))
        )
        return [
            {segment: base**axis for axis, segment in enumerate(grid_segments)}
            for grid_segments in segments_by_grid
        ]

    def _radii(self) -> list[int]:
        """Return each grid's search radius. Exceeding all of them implies exceeding ``max_distance``."""
        num_grids = min(self.grids, self.max_distance + 1)
        return [(self.max_distance - grid) // self.grids for grid in range(num_grids)]

    def _cells(self, fingerprint: Column) -> Column:
        def bit_count(segment: int) -> Column:
            shifted = shiftrightunsigned(fingerprint, segment * self.segment_bits)
            return F.bit_count(shifted.bitwiseAND((1 << self.segment_bits) - 1)).cast(
                "long"
            )

        grids = (axes.items() for axes in self._axes())
        return array(
            *[
                sum(bit_count(segment) * stride for segment, stride in axes)
                for axes in grids
            ]
        )

    def _steps(self) -> list[list[int]]:
        """Return each grid's non-negative cell id offsets within its search radius, including 0."""
        offsets_by_grid = []
        for axes, radius in zip(self._axes(), self._radii()):
            offsets = {0}
            for _ in range(radius):
                moves = product(offsets, axes.values(), (-1, 1))
                offsets |= {offset + sign * stride for offset, stride, sign in moves}
            offsets_by_grid.append(sorted(offset for offset in offsets if offset >= 0))
        return offsets_by_grid


def _simhash(shingle_words: int, text: bytes) -> int:
    tokens = text.lower().split()
    shingles = zip(
        *(tokens[offset:] for offset in range(min(shingle_words, len(tokens))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter candidates by Hamming distance, yielding at most one edge per fingerprint per batch."""
    for batch in batches:
        edges = np.empty((2, 0), np.int64)
        for left, right in _iter_candidate_pairs(*batch.columns):
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            is_match &= left != right
            edges = _spanning_edges(
                np.hstack([edges, [left[is_match], right[is_match]]])
            )
        yield pa.record_batch({"a": edges[0], "b": edges[1]})


def _iter_candidate_pairs(
    probes: pa.ListArray, members: pa.ListArray
) -> Iterator[Sequence[np.ndarray]]:
    """Yield the Cartesian product of each row's ``probes`` and ``members`` in bounded chunks."""
    left = probes.flatten().to_numpy()
    right = members.values.to_numpy()
    row_indices = probes.value_parent_indices().to_numpy()
    starts = members.offsets.to_numpy()[row_indices]
    sizes = members.value_lengths().to_numpy()[row_indices]
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // _MAX_PAIRS_PER_BATCH
    for chunk in np.split(np.arange(len(left)), np.flatnonzero(np.diff(chunk_ids)) + 1):
        pair_counts = sizes[chunk]
        positions = np.repeat(
            starts[chunk] - np.cumsum(pair_counts) + pair_counts, pair_counts
        ) + np.arange(pair_counts.sum())
        yield np.repeat(left[chunk], pair_counts), right[positions]


def _spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Return edges from the smallest node of each connected component to its other nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        max_roots = np.maximum(roots[left], roots[right])
        min_roots = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, max_roots, min_roots)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.stack([nodes[roots], nodes])[:, roots != np.arange(len(nodes))]
