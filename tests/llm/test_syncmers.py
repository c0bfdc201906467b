"""Tests for closed syncmer fingerprints."""

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from riskloom.llm.syncmers import (
    CHARACTER_PATTERN,
    ClosedSyncmers,
    align_documents,
    digest,
    jaccard_similarity,
)
from tests.llm.samples import (
    make_edge_case_rows,
    generate_text,
    uses_python_workers,
    words_of,
)
from tests.support import assert_same_rows


def hash_symbols(symbols) -> int:
    value = 42
    for symbol in symbols:
        value = xxh64_intdigest(symbol.encode(), value)
    return value - (value >> 63 << 64)


def brute_force(symbols, k: int, s: int) -> tuple[list, list]:
    positions = []
    for start in range(len(symbols) - k + 1):
        smer_hashes = [
            hash_symbols(symbols[i : i + s]) for i in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            positions.append(start)
    if not positions:
        return [0], [hash_symbols(symbols)]
    return positions, [hash_symbols(symbols[start : start + k]) for start in positions]


@pytest.mark.parametrize(
    "method, symbols_of",
    [
        (ClosedSyncmers(), words_of),
        (ClosedSyncmers(9, 4, CHARACTER_PATTERN), lambda text: text or ""),
    ],
)
def test_anchors_are_kmers_with_minimal_smer_at_either_end(corpus, method, symbols_of):
    rows = [
        (1, "tie " * 12),
        *((n, generate_text(n, n)) for n in range(2, 12)),
        *make_edge_case_rows(10_000),
    ]
    fingerprints_df = method.fingerprint_documents(corpus(rows)).select(
        "doc_id", "fingerprint.*"
    )
    expected = [
        (row[0], *brute_force(symbols_of(row[1]), method.k, method.s)) for row in rows
    ]
    assert_same_rows(fingerprints_df, expected)
    assert not uses_python_workers(fingerprints_df)


def test_texts_without_anchors_are_distinguished_by_last_word(table):
    pairs = [
        (f"{generate_text(5, n)} yes", f"{generate_text(5, n)} no") for n in range(200)
    ]
    pairs_without_anchors = [
        pair
        for pair in pairs
        if all(
            brute_force(text.split(), 5, 2)[1] == [hash_symbols(text.split())]
            for text in pair
        )
    ]
    left, right = map(ClosedSyncmers().fingerprint, "ab")
    pairs_df = table(pairs_without_anchors, "a string, b string")
    comparison_df = pairs_df.select(
        jaccard_similarity(left, right), digest(left) == digest(right)
    )
    assert {tuple(row) for row in comparison_df.collect()} == {(0.0, False)}


def test_jaccard_similarity_reflects_text_overlap(table):
    text = generate_text(600, 1)
    other_text = generate_text(600, 2)
    pairs = [
        (0, text, text),
        (1, text, f"{text} {other_text}"),
        (2, text, other_text),
        (3, None, ""),
    ]
    left, right = map(ClosedSyncmers().fingerprint, "ab")
    pairs_df = table(pairs, "no int, a string, b string").orderBy("no")
    similarities, digest_matches = zip(
        *pairs_df.select(
            jaccard_similarity(left, right), digest(left) == digest(right)
        ).collect()
    )
    assert similarities == (1.0, pytest.approx(0.5, abs=0.05), 0.0, 1.0)
    assert digest_matches == (True, False, False, True)


def test_alignment_locates_shared_passage_in_both_documents(corpus, table):
    passage = generate_text(100, 1)
    rows = [
        (1, f"{generate_text(30, 2)} {passage} {generate_text(9, 3)}"),
        (2, f"{generate_text(75, 4)} {passage}"),
    ]
    fingerprints_df = ClosedSyncmers().fingerprint_documents(
        corpus([*rows, (3, generate_text(50, 5))])
    )
    pairs_df = table([(1, 2), (1, 2), (1, 3), (None, 2)], "left_id long, right_id long")
    (alignment,) = align_documents(fingerprints_df, pairs_df).collect()
    assert (alignment.left_id, alignment.right_id, alignment.shift) == (1, 2, 45)
    assert 30 <= alignment.first <= 32 and 123 <= alignment.last <= 125


def test_empty_corpus_returns_no_fingerprints(corpus):
    fingerprints_df = ClosedSyncmers().fingerprint_documents(corpus([]))
    assert fingerprints_df.select(digest(col("fingerprint"))).isEmpty()
