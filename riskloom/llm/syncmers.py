"""Document fingerprints from closed syncmers (Edgar, 2021), using only Spark expressions.

A k-mer (k consecutive tokens) is a closed syncmer, used here as an anchor, if its smallest s-mer is
its first or last. Selection depends only on the k-mer itself, so an edit affects only the anchors
it overlaps, and a shared passage has the same anchors regardless of its position.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_union,
    arrays_zip,
    col,
    count,
    inline,
    least,
    lit,
    min_by,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.text import WORD_PATTERN, hex64, once, null_to_empty

CHARACTER_PATTERN = r"(?s)."


@dataclass(frozen=True)
class ClosedSyncmers:
    """Fingerprint text using closed syncmers as anchors.

    ``symbol`` is the regex for one token: ``WORD_PATTERN``, or ``CHARACTER_PATTERN`` for scripts
    written without spaces. About 2 / (k - s + 1) of the k-mers are anchors, and any k - s
    consecutive k-mers include at least one.
    """

    k: int = 5
    s: int = 2
    symbol: str = WORD_PATTERN

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("expected 0 < s < k")

    def fingerprint(self, text: Column | str) -> Column:
        """Return a struct of the anchors' ``positions`` (zero-based token offsets) and ``hashes``.

        A k-mer also qualifies if its first or last s-mer ties for the minimum. Text too short to
        contain an anchor, including empty or null text, is hashed in full as a single anchor, so a
        fingerprint is never empty.
        """
        smers_per_kmer = self.k - self.s + 1

        def fingerprint_tokens(tokens: Column) -> Column:
            def select_anchors(smers: Column) -> Column:
                def is_closed_syncmer(start: Column) -> Column:
                    min_hash = array_min(F.slice(smers, start + 1, smers_per_kmer))
                    return (
                        least(smers[start], smers[start + (smers_per_kmer - 1)])
                        == min_hash
                    )

                return F.filter(_kmer_starts(tokens, self.k), is_closed_syncmer)

            def build_fingerprint(anchor_starts: Column) -> Column:
                has_anchors = size(anchor_starts) > 0
                fallback = array(xxhash64(tokens))
                starts = when(has_anchors, anchor_starts).otherwise(array(lit(0)))
                hashes = when(
                    has_anchors, _kmer_hashes(tokens, anchor_starts, self.k)
                ).otherwise(fallback)
                return struct(starts.alias("positions"), hashes.alias("hashes"))

            smer_hashes = _kmer_hashes(tokens, _kmer_starts(tokens, self.s), self.s)
            return once(once(smer_hashes, select_anchors), build_fingerprint)

        return once(
            regexp_extract_all(null_to_empty(text), lit(self.symbol), 0),
            fingerprint_tokens,
        )

    def fingerprint_documents(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``fingerprint`` for each row, with no deduplication or shuffle."""
        return docs.select("doc_id", self.fingerprint("text").alias("fingerprint"))


def digest(fingerprint: Column) -> Column:
    """Return a short, deterministic hex digest of a fingerprint."""
    return hex64(xxhash64(fingerprint))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' distinct anchor hashes."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    return intersection_size / size(array_union(left["hashes"], right["hashes"]))


def align_documents(fingerprints: DataFrame, pairs: DataFrame) -> DataFrame:
    """Locate the overlap between the two documents in each of ``pairs (left_id, right_id)``.

    Returns the left-to-right position ``shift`` with the most matching ``anchors`` (the smallest
    shift on ties), and the ``first`` and ``last`` positions of those anchors in the left document.
    The n-th occurrence of an anchor in one document is matched to its n-th occurrence in the other.
    Pairs with no common anchors, or with a null or unknown id, are omitted.
    """
    zipped = arrays_zip("fingerprint.positions", "fingerprint.hashes")
    anchors = fingerprints.select(
        "doc_id", inline(zipped).alias("position", "hash")
    ).distinct()
    occurrence = row_number().over(
        Window.partitionBy("doc_id", "hash").orderBy("position")
    )
    numbered = anchors.withColumn("turn", occurrence)
    matches = (
        pairs.select("left_id", "right_id")
        .distinct()
        .join(numbered.toDF("left_id", "left", "hash", "turn"), "left_id")
        .join(
            numbered.toDF("right_id", "right", "hash", "turn"),
            ["right_id", "hash", "turn"],
        )
    )
    shift = (col("right") - col("left")).alias("shift")
    shifts = matches.groupBy("left_id", "right_id", shift).agg(
        count("*").alias("anchors"),
        F.min("left").alias("first"),
        F.max("left").alias("last"),
    )
    overlap = struct("shift", "anchors", "first", "last")
    best = min_by(overlap, struct(-col("anchors"), "shift")).alias("best")
    return (
        shifts.groupBy("left_id", "right_id")
        .agg(best)
        .select("left_id", "right_id", "best.*")
    )


def _kmer_starts(tokens: Column, length: int) -> Column:
    last_start = size(tokens) - length
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())


def _kmer_hashes(tokens: Column, starts: Column, length: int) -> Column:
    return transform(starts, lambda start: xxhash64(F.slice(tokens, start + 1, length)))
