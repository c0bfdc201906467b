"""Exact substring deduplication using seed-and-extend matching.

Winnowing selects one anchor, a short word n-gram, from every window of ``min_words`` words, and
identical windows select the same anchor. Each anchor is joined only to its earliest occurrence,
rather than to all occurrences, and the match is extended word by word in both directions.
Contiguous matches are merged into one repeat.

A window may differ from the text around the earliest anchor yet still duplicate a later occurrence.
Such windows are reseeded with the whole window as the anchor, so no repeat is missed.
"""

import re
from dataclasses import dataclass
from itertools import compress

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    posexplode,
    reverse,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.corpus import document_key, with_document_key
from riskloom.llm.shuffles import store
from riskloom.llm.text import interval_mask, apply_text_udf, window_hashes, word_hashes

# ``context`` spans all windows that selected the anchor; its first ``lead`` words precede the anchor.
_SEEDS_SCHEMA = "array<struct<anchor: long, position: int, lead: int, length: int, context: string>>"
_REMOVAL_RESULT_SCHEMA = "n_words long, n_removed long, text string"
_WORD_WITH_WHITESPACE_RE = re.compile(rb"\S+\s*")


@dataclass(frozen=True)
class SubstringDedup:
    """Finds passages of at least ``min_words`` words that also occur earlier in the corpus.

    An earlier occurrence is in a document with a smaller id, or at a lower offset in the same
    document; overlaps are allowed. Words must match exactly. ``anchor_words`` affects only
    performance.
    """

    min_words: int = 20
    anchor_words: int = 8

    def __post_init__(self):
        if not 0 < self.anchor_words <= self.min_words:
            raise ValueError("expected 0 < anchor_words <= min_words")

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return the maximal repeats: ``doc``, ``start``, ``end``, ``source`` and ``source_start``.

        Positions are zero-based word offsets, and ``end`` is exclusive. Repeats from different
        sources may overlap.
        """
        extended_df = store(
            self._extend(_join_earliest_seed(store(self._seeds(docs), "zstd")))
        )
        matches_df = extended_df.filter(col("end") - col("start") >= self.min_words)
        reseeded_df = _join_earliest_seed(
            extended_df.select("doc", inline("unmatched"))
        )
        window_matches_df = reseeded_df.select(
            "doc", *_alignment_columns(), "position", col("position") + self.min_words
        )
        return _merge_maximal_matches(
            matches_df.drop("unmatched").union(window_matches_df)
        )

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_removed`` and ``text`` with repeats removed.

        Remaining words keep their trailing whitespace. A null text becomes empty. Duplicate rows
        count as one document, so they do not match each other and all get the same result.
        """
        removal_result = apply_text_udf(
            _remove_spans, _REMOVAL_RESULT_SCHEMA, "text", "spans"
        )
        joined_df = docs.select(document_key(), "text").join(
            self._spans(docs), "doc", "left"
        )
        return joined_df.select("doc.doc_id", removal_result.alias("cut")).select(
            "doc_id", "cut.*"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove repeats and drop rows whose words were all removed. Null texts are preserved."""
        joined_df = with_document_key(docs).join(self._spans(docs), "doc", "left")
        results_df = joined_df.withColumn(
            "cut",
            apply_text_udf(_remove_spans, _REMOVAL_RESULT_SCHEMA, "row.text", "spans"),
        )
        result = col("cut")
        text = when(result.n_removed > 0, result.text).otherwise(col("row.text"))
        retained_df = results_df.filter(
            (result.n_removed == 0) | (result.n_removed < result.n_words)
        )
        return retained_df.select(
            col("row").withField("text", text).alias("row")
        ).select("row.*")

    def _spans(self, docs: DataFrame) -> DataFrame:
        spans = collect_list(array("start", "end")).alias("spans")
        return store(self.repeats(docs).groupBy("doc").agg(spans))

    def _seeds(self, docs: DataFrame) -> DataFrame:
        """Build seeds only for anchors that occur more than once, to limit the context shuffled."""
        texts_df = docs.select(document_key(), "text")
        hashes = apply_text_udf(
            lambda text: self._winnow(text.split())[0], "array<long>", "text"
        )
        winnowed_df = store(texts_df.select("doc", hashes.alias("hashes")))
        anchors_df = winnowed_df.select(
            "doc", posexplode("hashes").alias("number", "anchor")
        )
        duplicate_anchors_df = store(
            anchors_df.groupBy("anchor").count().filter(col("count") > 1).drop("count")
        )
        candidates_df = anchors_df.join(
            duplicate_anchors_df.hint("shuffle_hash"), "anchor"
        )
        anchor_indices_df = store(
            candidates_df.groupBy("doc").agg(collect_set("number").alias("numbers"))
        )
        seeds = apply_text_udf(self._with_context, _SEEDS_SCHEMA, "text", "numbers")
        return texts_df.join(anchor_indices_df, "doc").select("doc", inline(seeds))

    def _winnow(self, tokens: list[bytes]) -> tuple[np.ndarray, ...]:
        """Return the anchors' hashes, positions, and context start and end offsets."""
        if len(tokens) < self.min_words:
            return (np.empty(0, np.int64),) * 4
        hashes = window_hashes(word_hashes(tokens), self.anchor_words)
        offsets = sliding_window_view(
            hashes, self.min_words - self.anchor_words + 1
        ).argmin(axis=1)
        positions = offsets + np.arange(len(offsets))
        first_windows = np.flatnonzero(np.diff(positions, prepend=-1))
        last_windows = np.append(first_windows[1:], len(positions)) - 1
        return (
            hashes[positions[first_windows]],
            positions[first_windows],
            first_windows,
            last_windows + self.min_words,
        )

    def _with_context(self, text: bytes, anchor_indices: list[int]) -> list[tuple]:
        tokens = text.split()
        return [
            (
                anchor,
                position,
                position - start,
                end - start,
                _join_and_decode(tokens[start:end], b" "),
            )
            for anchor, position, start, end in np.stack(self._winnow(tokens))
            .T[anchor_indices]
            .tolist()
        ]

    def _extend(self, seeds_df: DataFrame) -> DataFrame:
        """Extend each seed's match with its earliest occurrence and list any uncovered windows."""
        lead = col("lead")
        position = col("position")
        length = col("length")
        # Within a duplicated passage both contexts match in full, so splitting into words is skipped.
        context_differs = (col("context") != col("earliest.context")) | (
            lead != col("earliest.lead")
        )
        contexts = {"own": "context", "other": "earliest.context"}
        token_cols = {
            side: when(context_differs, split(context, " "))
            for side, context in contexts.items()
        }
        sides = [("own", lead), ("other", col("earliest.lead"))]
        backward_tokens = [
            reverse(F.slice(side, 1, anchor_offset)) for side, anchor_offset in sides
        ]
        forward_tokens = [
            F.slice(side, anchor_offset + 1, self.min_words)
            for side, anchor_offset in sides
        ]
        matches_df = seeds_df.withColumns(token_cols).withColumns(
            {
                "start": position
                - when(
                    context_differs, _common_prefix_length(*backward_tokens)
                ).otherwise(lead),
                "end": position
                + when(
                    context_differs, _common_prefix_length(*forward_tokens)
                ).otherwise(length - lead),
            }
        )

        def is_unmatched(start: Column) -> Column:
            return (start < col("start")) | (start + self.min_words > col("end"))

        def build_window_seed(start: Column) -> Column:
            window_hash = xxhash64(
                F.slice("own", start - context_start + 1, self.min_words)
            )
            return struct(
                struct("anchor", window_hash).alias("anchor"), start.alias("position")
            )

        context_start = position - lead
        window_starts = when(
            context_differs,
            sequence(context_start, context_start + length - self.min_words),
        )
        unmatched = transform(
            F.filter(window_starts, is_unmatched), build_window_seed
        ).alias("unmatched")
        return matches_df.select(
            "doc", *_alignment_columns(), "start", "end", unmatched
        )


def _join_earliest_seed(seeds_df: DataFrame) -> DataFrame:
    """Join each later seed to its anchor's ``earliest`` seed. The join is split for skewed anchors."""
    extra_cols = [
        name for name in seeds_df.columns if name not in ("anchor", "doc", "position")
    ]
    earliest = F.min(struct("doc", "position", *extra_cols)).alias("earliest")
    anchor_stats_df = seeds_df.groupBy("anchor").agg(
        earliest, count("*").alias("count")
    )
    joined_df = seeds_df.join(
        store(anchor_stats_df.filter(col("count") > 1).drop("count"), "zstd"), "anchor"
    )
    is_same_position = col("position") == col("earliest.position")
    return joined_df.filter(~is_same_position | (col("doc") != col("earliest.doc")))


def _alignment_columns() -> list[Column]:
    shift = col("earliest.position") - col("position")
    return [col("earliest.doc").alias("source"), shift.alias("shift")]


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _merge_maximal_matches(matches_df: DataFrame) -> DataFrame:
    alignment_keys = ("doc", "source", "shift")
    alignment_window = Window.partitionBy(*alignment_keys).orderBy("start")
    prev_max_end = F.max("end").over(
        alignment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    longest_df = matches_df.groupBy(*alignment_keys, "start").agg(
        F.max("end").alias("end")
    )
    gaps_df = longest_df.withColumn("after_gap", col("start") > prev_max_end)
    runs_df = gaps_df.withColumn("run", count_if("after_gap").over(alignment_window))
    repeats_df = runs_df.groupBy(*alignment_keys, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    source_start = (col("start") + col("shift")).alias("source_start")
    return repeats_df.select("doc", "start", "end", "source", source_start)


def _remove_spans(text: bytes, spans: list[list[int]] | None) -> tuple[int, int, str]:
    if not spans:
        return len(text.split()), 0, _join_and_decode([text])
    tokens = _WORD_WITH_WHITESPACE_RE.findall(text)
    removal_mask = interval_mask(len(tokens), *zip(*spans))
    return (
        len(tokens),
        int(removal_mask.sum()),
        _join_and_decode(compress(tokens, (~removal_mask).tolist())),
    )


def _join_and_decode(parts, separator: bytes = b"") -> str:
    return separator.join(parts).decode(errors="replace")
