"""Tests for source mixing with weighted fair queueing."""

from collections import Counter

import pytest

from riskloom.llm.mixing import assign_cyclic_weights, mix_sources
from tests.llm.samples import make_edge_case_rows, generate_text, words_of
from tests.support import assert_same_rows, assert_same_table

WEIGHTS_SCHEMA = "source string, weight double"


def test_cyclic_weights_follow_code_point_order_with_nulls_last(corpus):
    docs = corpus([(1, "", "en", source) for source in [None, "b", "é", "B", "a", "b"]])
    expected = [("B", 5), ("a", 2), ("b", 1), ("é", 5), (None, 2)]
    assert_same_rows(assign_cyclic_weights(docs, (5, 2, 1)), expected)


def test_every_schedule_prefix_tracks_capped_targets(corpus, table):
    doc_counts = {"big": 300, "middle": 70, "small": 10, None: 20}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = corpus(
        [
            (n, generate_text(5 + 10 * (n % 2), n), "en", s)
            for n, s in enumerate(sources)
        ]
    )
    weights = table(
        [("big", 1.0), ("middle", 2.0), ("small", 5.0), (None, 1.0)], WEIGHTS_SCHEMA
    )
    mix = mix_sources(docs, weights)

    # The small source is capped at three epochs; redistributing its excess caps the null source too.
    targets = {"small": 300, None: 600, "middle": 3100 * 2 / 3, "big": 3100 / 3}
    report = mix.report().collect()
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert all(row.taken == row.copies * row.size and row.copies <= 3 for row in report)

    word_counts = Counter()
    for entry in mix.schedule.orderBy("mixed_words").collect():
        word_counts[entry.source] += entry.size
        assert entry.mixed_words == word_counts.total()
        assert entry.finish_time == pytest.approx(
            word_counts[entry.source] / targets[entry.source]
        )
        assert all(
            abs(word_counts[s] - targets[s] * word_counts.total() / 4000) < 30
            for s in targets
        )
    assert 4000 - 15 < word_counts.total() == sum(row.taken for row in report) <= 4000
    assert_same_table(mix_sources(docs.repartition(5), weights).report(), mix.report())


def test_edge_case_rows_are_counted_once_and_keep_their_columns(corpus, table):
    docs = corpus(make_edge_case_rows())
    mix = mix_sources(
        docs, table([("web", 1.0), ("books", 1.0), ("wéb", None)], WEIGHTS_SCHEMA), 2.0
    )
    copies = {"web": 3, "books": 1, "wéb": 0, None: 0}
    rows_with_size = [
        (row, len(words_of(row[1]))) for row in set(make_edge_case_rows())
    ]
    expected = [(row[0], size, size * copies[row[3]]) for row, size in rows_with_size]
    assert_same_rows(mix.report().select("doc_id", "size", "taken"), expected)

    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns
    expected_rows = [
        row for row, size in rows_with_size if size for _ in range(copies[row[3]])
    ]
    assert_same_rows(mixed_df.select(docs.columns[:4]), expected_rows)


def test_empty_input_returns_empty_mix(corpus):
    docs = corpus([])
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).report().isEmpty()
