"""Quality filters with adaptive thresholds per language and source.

A quantile sketch is built for each signal, language and source. A document is rejected if a signal
is far from its group's median, so a code source can have a symbol ratio that would fail for prose.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    max_by,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from riskloom.llm import sketches
from riskloom.llm.corpus import document_key, with_document_key
from riskloom.llm.shuffles import salted_left_join, store
from riskloom.llm.text import interval_mask, apply_text_udf, window_hashes, word_hashes

GROUP_COLUMNS = ("lang", "source")
REPEAT_WINDOW = 8

# Byte values for each character count. A UTF-8 code point has exactly one byte outside 0x80-0xBF.
_BYTE_CLASSES = {
    "word_chars": {*range(0x80), *range(0xC0, 0x100)} - set(string.whitespace.encode()),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_non_letters": (string.digits + string.punctuation).encode(),
}
_BYTE_CLASS_MASKS = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _BYTE_CLASSES.values()
    ],
    int,
)


class TextCounts(NamedTuple):
    """Word, line and character counts for a text. Characters are counted as code points."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_capitals: int
    n_non_letters: int
    n_top_word: int
    n_doubled_words: int


class QualitySignal(NamedTuple):
    """A ratio of two counts. ``least_spread`` is the minimum spread for low-variance groups."""

    numerator: str
    denominator: str
    least_spread: float
    low_is_bad: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.5, low_is_bad=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.02),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.06),
    "non_letters": QualitySignal("n_non_letters", "word_chars", 0.06),
    "top_word": QualitySignal("n_top_word", "n_words", 0.05),
    "doubled_words": QualitySignal("n_doubled_words", "n_words", 0.05),
}


@dataclass(frozen=True)
class QualityRules:
    """Quality filter that combines two global base rules with adaptive per-group thresholds.

    Each threshold is offset from the median by ``spreads`` times the distance to the opposite
    quartile, which outliers cannot inflate unless they make up half of the group. Groups with fewer
    than ``min_documents`` documents fall back to language-level, then corpus-level thresholds.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    spreads: float = 6.0
    min_documents: int = 50

    def judge(self, docs: DataFrame) -> DataFrame:
        """Evaluate the quality rules for each row.

        Returns ``doc``, its ``TextCounts`` fields, ``base_failed``, ``failed_signals`` and ``kept``.
        A null language or source forms its own group. A text with no words fails the base rules.
        Thresholds are inclusive. Duplicate rows are all counted and get the same result.
        """
        counts_df = store(count_features(docs))
        thresholds_df = store(self.thresholds(store(sketch_signals(counts_df))))
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        base_failed = (col("n_words") < self.min_words) | is_repetitive

        def is_out_of_bounds(name: Column, value: Column) -> Column:
            bounds = try_element_at("limits", name)
            return ~value.between(bounds["lowest"], bounds["highest"])

        failed_signals = map_keys(map_filter(_signal_values(), is_out_of_bounds))
        evaluated_df = salted_left_join(
            counts_df, thresholds_df, *GROUP_COLUMNS
        ).select(
            *counts_df.columns,
            base_failed.alias("base_failed"),
            failed_signals.alias("failed_signals"),
        )
        return evaluated_df.withColumn(
            "kept", ~col("base_failed") & (size("failed_signals") == 0)
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the input rows that pass ``judge``, unchanged."""
        rejected_df = store(
            self.judge(docs).filter(~col("kept")).select("doc").distinct()
        )
        return (
            with_document_key(docs, *GROUP_COLUMNS)
            .join(rejected_df, "doc", "left_anti")
            .select("row.*")
        )

    def thresholds(self, sketches_df: DataFrame) -> DataFrame:
        """Compute ``limits``, each signal's ``lowest`` and ``highest`` value, per language and source.

        ``sketches_df`` is the output of ``sketch_signals``, and may be a union of several loads.
        """
        merged_df = sketches.merge(
            sketches_df.withColumn("scope", _explode_scopes()), "scope", "signal"
        )
        probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
        quartiles_df = sketches.quantiles(merged_df, probabilities, "scope", "signal")
        scope_limits_df = quartiles_df.groupBy("scope").agg(
            F.max("count").alias("documents"),
            map_from_entries(collect_list(struct("signal", self._limit()))).alias(
                "limits"
            ),
        )
        is_eligible = (col("documents") >= self.min_documents) | (size("scope") == 0)
        group_scopes_df = (
            sketches_df.select(*GROUP_COLUMNS)
            .distinct()
            .withColumn("scope", _explode_scopes())
        )
        candidates_df = salted_left_join(
            group_scopes_df, scope_limits_df.filter(is_eligible), "scope"
        ).dropna(subset="limits")
        return candidates_df.groupBy(*GROUP_COLUMNS).agg(
            max_by("limits", size("scope")).alias("limits")
        )

    def _limit(self) -> Column:
        median, cases = col("median"), []
        for name, signal in SIGNALS.items():
            lower_margin = self.spreads * greatest(
                col("q3") - median, lit(signal.least_spread)
            )
            upper_margin = self.spreads * greatest(
                median - col("q1"), lit(signal.least_spread)
            )
            lower_bound = median - lower_margin if signal.low_is_bad else lit(0.0)
            bounds = struct(
                lower_bound.alias("lowest"), (median + upper_margin).alias("highest")
            )
            cases.append(when(col("signal") == name, bounds))
        return coalesce(*cases)


def count_features(docs: DataFrame) -> DataFrame:
    """Return ``doc``, language, source and the ``TextCounts`` fields for each row."""
    return_schema = ", ".join(f"{name} long" for name in TextCounts._fields)
    counts_df = docs.select(
        document_key(*GROUP_COLUMNS),
        *GROUP_COLUMNS,
        apply_text_udf(_compute_text_counts, return_schema, "text").alias("all"),
    )
    return counts_df.select("doc", *GROUP_COLUMNS, "all.*")


def sketch_signals(counts_df: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and signal, skipping documents with no words."""
    values_df = counts_df.select(
        *GROUP_COLUMNS, explode(_signal_values()).alias("signal", "value")
    )
    return sketches.build_quantile_sketch(values_df, "value", *GROUP_COLUMNS, "signal")


def _signal_values() -> Column:
    values = [
        try_divide(signal.numerator, signal.denominator) for signal in SIGNALS.values()
    ]
    return map_from_arrays(lit(list(SIGNALS)), array(*values))


def _explode_scopes() -> Column:
    """Explode a group into one row per rollup level: corpus, language, and language plus source."""
    group_key = array(*[col(name).cast("string") for name in GROUP_COLUMNS])
    return explode(
        array(
            *[F.slice(group_key, 1, depth) for depth in range(len(GROUP_COLUMNS) + 1)]
        )
    )


def _compute_text_counts(text: bytes) -> TextCounts:
    hashes = word_hashes(text.split())
    lines = [line for line in text.split(b"\n") if line.strip()]
    char_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return TextCounts(
        n_words=len(hashes),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(hashes),
        n_lines=len(lines),
        n_top_word=int(np.unique_counts(hashes).counts.max(initial=0)),
        n_doubled_words=int(np.count_nonzero(hashes[1:] == hashes[:-1])),
        **dict(zip(_BYTE_CLASSES, char_counts.tolist())),
    )


def _count_repeated_words(hashes: np.ndarray) -> int:
    ngram_hashes = window_hashes(hashes, REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if len(duplicate_hashes) == 0:
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    return int(interval_mask(len(hashes), starts, starts + REPEAT_WINDOW).sum())
