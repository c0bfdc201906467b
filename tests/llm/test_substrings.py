"""Tests for substring deduplication."""

import random

import pytest

from riskloom.llm.substrings import SubstringDedup
from tests.llm.samples import replace_word, make_edge_case_rows, generate_text, words_of
from tests.support import assert_same_rows


def brute_force(rows, window_size: int) -> list[tuple]:
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        tokens, removed_positions = words_of(row[1]), set()
        for start in range(len(tokens) - window_size + 1):
            window = tuple(tokens[start : start + window_size])
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        remaining_tokens = [
            token for i, token in enumerate(tokens) if i not in removed_positions
        ]
        results[row] = (
            row[0],
            len(tokens),
            len(removed_positions),
            " ".join(remaining_tokens),
        )
    return [results[row] for row in rows]


def collect_dedup_results(method: SubstringDedup, docs) -> list[tuple]:
    rows = method.remove_repeats(docs).collect()
    return [(*row[:3], " ".join(words_of(row.text))) for row in rows]


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(corpus):
    text = generate_text(200, 1)
    passage = generate_text(60, 2).split()
    rows = [
        (1, text),
        (2, replace_word(text, 100, "changed").replace(" ", "\n", 50)),
        (3, text),
        (4, " ".join(passage[20:39])),
        (5, " ".join(passage[:45])),
        (6, " ".join(passage[15:])),
        (7, f"{generate_text(25, 3)} x {generate_text(25, 3)}"),
        (8, "la " * 500),
        (
            9,
            f"{generate_text(10, 4)} {' '.join(passage[3:23])} {generate_text(10, 5)} {' '.join(passage[:19])}",
        ),
        *(
            (n, f"{generate_text(n % 7, n)} {' '.join(passage)}")
            for n in range(100, 160)
        ),
        *make_edge_case_rows(),
    ]
    assert_same_rows(
        collect_dedup_results(SubstringDedup(), corpus(rows)), brute_force(rows, 20)
    )


@pytest.mark.parametrize("anchor_words", [2, 7])
def test_finds_all_repeats_with_high_frequency_anchors(corpus, anchor_words):
    rng = random.Random(anchor_words)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 50)))) for n in range(60)]
    method = SubstringDedup(min_words=7, anchor_words=anchor_words)
    assert_same_rows(collect_dedup_results(method, corpus(rows)), brute_force(rows, 7))


def test_repeat_is_reported_as_single_maximal_span(corpus):
    passage = generate_text(300, 1)
    docs = corpus(
        [
            (1, f"{generate_text(7, 2)} {passage} end"),
            (2, f"{generate_text(40, 3)} {passage} stop"),
        ]
    )
    repeats_df = SubstringDedup().repeats(docs)
    spans_df = repeats_df.selectExpr(
        "doc.doc_id", "start", "end", "source.doc_id as of", "source_start"
    )
    assert_same_rows(spans_df, [(2, 40, 340, 1, 7)])


def test_empty_corpus_returns_no_rows(corpus):
    assert SubstringDedup().remove_repeats(corpus([])).isEmpty()
