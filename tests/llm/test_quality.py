"""Tests for quality rules with adaptive thresholds and the underlying quantile sketches."""

import random
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import sketches
from riskloom.llm.quality import QualityRules
from tests.llm.samples import make_edge_case_rows, generate_text, words_of
from tests.support import assert_same_rows, assert_same_table


def brute_force(text: str | None) -> tuple:
    tokens = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def test_counts_and_base_rules_match_brute_force(corpus):
    passage = generate_text(15, 1)
    rows = [
        (1, f"{passage} {generate_text(70, 2)} {passage}"),
        (2, f"{passage} {generate_text(69, 2)} {passage}"),
        (3, "a <b>\n\n \n\na <b>\na <b>\r\n \n$"),
        (4, "la " * 9),
        (5, generate_text(19, 5)),
        (6, generate_text(20, 6)),
        *make_edge_case_rows(),
    ]
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    result_df = (
        QualityRules().judge(corpus(rows)).select("doc.doc_id", *metric_cols, "kept")
    )
    expected = [(row[0], *brute_force(row[1])) for row in rows]
    assert_same_rows(result_df, [(*row, not row[-1]) for row in expected])


def test_thresholds_adapt_to_language_and_source(corpus):
    def make_symbol_text(seed: int) -> str:
        return generate_text(60, seed).replace(" ", "# ", 30)

    def make_long_word_text(seed: int) -> str:
        return " ".join(word * 2 for word in generate_text(60, seed).split())

    clean_rows = [(n, generate_text(60, n), "en", "web") for n in range(200)]
    clean_rows += [(n, make_symbol_text(n), "en", "code") for n in range(200, 260)]
    clean_rows += [(n, make_long_word_text(n), "fi", None) for n in range(300, 360)]
    clean_rows += [
        (400, make_long_word_text(400), "fi", "rare"),
        (401, generate_text(60, 401), None, "rare"),
    ]
    low_quality_rows = [
        (500, make_symbol_text(500), "en", "web"),
        (501, make_long_word_text(501), "en", "web"),
        (502, generate_text(60, 502), "fi", None),
        (503, generate_text(60, 503).upper(), "en", "rare"),
        (504, generate_text(60, 504).replace(" ", " buynow "), None, "rare"),
        (
            505,
            " ".join(
                f"{word} {word} {word}" for word in generate_text(20, 505).split()
            ),
            "en",
            "web",
        ),
    ]
    filtered_df = QualityRules().filter(
        corpus(clean_rows + low_quality_rows + clean_rows[:1])
    )
    assert_same_table(filtered_df, corpus(clean_rows + clean_rows[:1]))


def test_merged_sketches_match_global_sketch(table):
    rng = random.Random(3)
    values = [0.0] * 300 + [rng.lognormvariate(0, 2) for _ in range(1700)]
    values_df = table(
        [(n % 4, v) for n, v in enumerate([*values, None])], "part int, v double"
    )
    merged_sketch = sketches.merge(
        sketches.build_quantile_sketch(values_df, "v", "part")
    )
    assert_same_table(merged_sketch, sketches.build_quantile_sketch(values_df, "v"))

    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    count, *estimates = sketches.quantiles(merged_sketch, probabilities).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == 2000 and estimates == pytest.approx(list(exact), rel=0.0101)


def test_empty_input_returns_no_rows(corpus):
    assert QualityRules().judge(corpus([])).isEmpty()
