"""Corpus-wide exact and fuzzy line deduplication, using only native Spark expressions.

Lines are normalised to lower-case words and match if their edit similarity meets the threshold.
The first occurrence in each connected component of matching lines is kept.

Candidates come from prefix filtering, which has no false negatives. An edit changes at most three
word trigrams, which bounds the number of n-grams that a similar line can lack. N-grams are ordered
globally, rarest first, and each line is assigned to the buckets of that many n-grams plus one.
Similar lines collide on their first shared n-gram. Unrelated lines collide too, more often as the
corpus grows. Each line therefore carries a parity signature of its words, and is materialized and
re-read only if another signature in its bucket is close enough.

Each line in a bucket is first compared with the bucket's leader and its shortest line. Only lines
left outside the bucket's largest component are compared with the rest, so a cluster of near
duplicates has linear cost. The comparison runs in a join condition, so only matches are emitted and
candidate pairs are never materialized.

The number of candidate rows can grow faster than the corpus. To bound scratch space, they are
shuffled in slices and reduced to connected components whenever too many are pending.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    decode,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    lower,
    lpad,
    max_by,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from riskloom.llm.components import (
    connected_components,
    find_earliest_in_component,
    with_component_id,
    update_components,
)
from riskloom.llm.corpus import document_key, with_document_key
from riskloom.llm.shuffles import (
    get_shuffle_partitions,
    store,
    materialize_without_dictionary,
)
from riskloom.llm.text import once, null_to_empty
from riskloom.session import shuffle_tasks
from riskloom.sources.local import create_local_df
from riskloom.sources.storage import ScratchSpace

# The a-z range is tested first so that most characters skip the Unicode table lookup.
_WORD_PATTERN = r"[a-z\p{LD}\p{M}]+"

# The parity signature: each word of a line flips one bit in one of these long columns.
_PARITY_COLUMNS = [f"parity{part}" for part in range(4)]

# Spark generates code for column expressions but interprets loops over arrays. Lines are therefore
# split into word windows, with a column per word and per preceding word that the first n-grams need.
# Wider windows would generate a method of over 8,000 bytes, which the JVM does not JIT-compile.
_WINDOW_WORD_COLUMNS = [f"word{i}" for i in range(6)]
_PRECEDING_WORD_COLUMNS = ["before0", "before1"]

# A key packs word frequency above the hash, so rare n-grams sort first. The bits between the two
# absorb carries when keys are added. The top bit flags frequent n-grams, such as boilerplate.
_MIN_HASH_BITS = 31
_MAX_HASH_BITS = 51
_FREQUENCY_SHIFT = 54
_FREQUENT_NGRAM_BIT = 62
_LINE_BOUNDARY_KEY = 63 << _FREQUENCY_SHIFT

# N-gram hash bits beyond the bit length of the corpus word count. More bits would only waste disk
# space, since a hash collision costs just one signature comparison.
_EXTRA_HASH_BITS = 3

# The most frequent n-grams in a sample of the documents are recorded in a fixed-size bitmap.
_SAMPLE_ONE_IN = 32
_MAX_FREQUENT_NGRAMS = 2**16
_FREQUENT_NGRAM_SLOTS = 2**20

# Buckets are searched sequentially in up to this many parts, to limit disk usage.
_BUCKET_PARTS = 10
_LEAST_PART_WORDS = 2_000_000

# Corpus words per shuffle partition, sized so that sorts do not spill.
_TASK_WORDS = 4_000_000

# A slice holds one (line, bucket) row per this many corpus words, subject to a minimum row count.
# The search pauses once more than the maximum number of slices are pending comparison.
_WORDS_PER_SLICE_ROW = 40
_LEAST_SLICE_ROWS = 500_000
_WAITING_SLICES = 4

# Up to this many of the largest buckets are treated as skewed, and each is spread across tasks.
_MAX_SKEWED_BUCKETS = 100_000
_MIN_SKEWED_BUCKET_STRIPES = 16

# Maximum replication factor when a bucket is split into stripes (salted sub-buckets).
_STRIPE_REPLICAS = 8

# Pairs are compared in batches of as many words as the corpus has, but no fewer than this.
_LEAST_BATCH_WORDS = 20_000_000

# Approximate shuffle size of a line's other columns, measured in words.
_WORDS_PER_ROW = 32

# For edit distance, each word is encoded as one of this many code points, all below the surrogates.
_NUM_WORD_SYMBOLS = 0xD800
_WORDS_PER_CHUNK = 1000

# A word hash fits in an int, and the hash modulo the symbol count is the word's symbol.
_WORD_HASH_RANGE = _NUM_WORD_SYMBOLS << 15


@dataclass(frozen=True)
class FuzzyLineDedup:
    """Deduplicate lines where 1 - word edits / longer word count is at least ``min_similarity``.

    ``stripe_size`` affects only performance: skewed buckets are salted into stripes of that size.
    """

    min_similarity: float = 0.8
    stripe_size: int = 256

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError("expected 0 < min_similarity <= 1")

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_lines``, ``n_removed`` and the deduplicated ``text`` per row.

        Occurrences are ordered by document, then by line number. Lines without a letter or digit
        are always kept; null and empty texts count as one such line. Duplicate rows are treated as
        one document, and each receives its result.
        """
        return self._rewritten(docs).select(
            "doc.doc_id", "n_lines", "n_removed", "text"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the rows with deduplicated text, dropping any that lost every line with words."""
        is_emptied = ~col("has_words") & (col("n_removed") > 0)
        row = col("row").withField("text", col("text")).alias("row")
        return self._rewritten(docs).filter(~is_emptied).select(row).select("row.*")

    def _rewritten(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(document_key(), null_to_empty("text").alias("text"))
        search_scratch = ScratchSpace(docs.sparkSession)
        with search_scratch.collecting():
            sampled_lines = _sample_lines(texts)
            estimated_words = (
                _sum_column(sampled_lines, size("hashes")) * _SAMPLE_ONE_IN
            )
            with shuffle_tasks(docs.sparkSession, estimated_words // _TASK_WORDS):
                distinct_lines = self._distinct_lines(
                    texts, sampled_lines, estimated_words
                )
                lines, components = self._lines_and_groups(distinct_lines, texts)
            with_earliest = find_earliest_in_component(
                lines.select("node", "place"), components
            )
            duplicates = store(
                with_earliest.filter(col("place") != col("earliest")).select("node")
            )
        kept_by_doc = lines.join(duplicates, "node", "left_anti").groupBy("place.doc")
        line_numbers = sort_array(collect_list("place.line_no")).alias("kept")
        per_doc = store(
            kept_by_doc.agg(line_numbers, (F.max("n_words") > 0).alias("has_words"))
        )
        search_scratch.free()

        joined = (
            with_document_key(docs)
            .join(per_doc, "doc", "left")
            .fillna({"has_words": False})
        )
        doc_lines = split(null_to_empty("row.text"), "\n")
        kept_line_nos = coalesce("kept", array())
        kept_lines = once(
            doc_lines,
            lambda all_lines: F.transform(kept_line_nos, lambda i: all_lines[i]),
        )
        return joined.withColumns(
            {
                "n_lines": size(doc_lines).cast("long"),
                "n_removed": (size(doc_lines) - size(kept_line_nos)).cast("long"),
                "text": when(col("row.text").isNotNull(), array_join(kept_lines, "\n")),
            }
        )

    def _lines_and_groups(
        self, distinct_lines: DataFrame, texts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the lines without ``buckets``, and ``(node, group)`` for those with a match."""
        bucket_scratch = ScratchSpace(texts.sparkSession)
        pending_scratch = ScratchSpace(texts.sparkSession)
        with bucket_scratch.collecting():
            bucketed_lines = materialize_without_dictionary(distinct_lines)
            total_words = _sum_column(bucketed_lines, "n_words")
            parts = self._shared_buckets(bucketed_lines, total_words)

        lines = bucketed_lines.drop("buckets")
        components = []
        while parts:
            pending, pending_rows = [], 0
            with pending_scratch.collecting():
                while (
                    parts and _num_slices(pending_rows, total_words) <= _WAITING_SLICES
                ):
                    pending.append(store(parts.pop(), "zstd"))
                    pending_rows += pending[-1].count()
            if not parts:
                lines = store(lines)
                bucket_scratch.free()
            with pending_scratch.collecting():
                batch_components = self._groups(
                    reduce(DataFrame.union, pending), lines, texts, total_words
                )
            components.append(store(batch_components))
            pending_scratch.free()
        if len(components) == 1:
            return lines, components[0]
        return lines, connected_components(
            reduce(DataFrame.union, components).toDF("a", "b")
        )

    def _distinct_lines(
        self, texts: DataFrame, sampled_lines: DataFrame, total_words: int
    ) -> DataFrame:
        """Return each normalised line's hash ``node``, first ``place``, signature and ``buckets``.

        Lines without words are all treated as distinct. N-gram frequencies are estimated from a
        sample. Any n-gram ordering finds every match, so the sample affects only performance.
        """
        log_frequencies = _symbol_log_frequencies(sampled_lines)
        hash_bits = _num_hash_bits(total_words)
        sampled_ngrams = self._with_runs(
            self._stretches(sampled_lines), log_frequencies, hash_bits
        )
        # With a plain explode, Spark would compute the n-grams twice more to filter out empty rows.
        frequent_bitmap = _stock_bitmap(
            sampled_ngrams.select(explode_outer("runs").alias("run"))
        )

        node = when(size("words") > 0, xxhash64("words")).otherwise(xxhash64("place"))
        hashes = _hash_words(col("words")).alias("hashes")
        hashed = _tokenize_lines(texts).select("place", node.alias("node"), hashes)
        first_occurrences = hashed.groupBy("node").agg(
            F.min("place"), F.first("hashes")
        )
        windows = self._stretches(first_occurrences.toDF("node", "place", "hashes"))
        with_ngrams = self._with_runs(
            windows, log_frequencies, hash_bits, frequent_bitmap
        )
        # A line's windows are still in one partition, so regrouping them needs a sort but no
        # shuffle. The sort is fastest on a single long key, with the place set on only one window.
        narrowed = with_ngrams.withColumn(
            "place", when(col("start") == 0, col("place"))
        )
        line_aggs = (
            F.first(name, ignorenulls=True).alias(name) for name in ("place", "n_words")
        )
        ngrams = flatten(collect_list("runs")).alias("runs")
        per_line = narrowed.groupBy("node").agg(
            *line_aggs, *_parity_signatures(), ngrams
        )
        return per_line.withColumn("buckets", self._buckets(col("runs"))).drop("runs")

    @property
    def _run_words(self) -> int:
        """The n-gram size. Lower similarity thresholds guarantee only shorter shared n-grams."""
        return 1 + (self.min_similarity >= 0.5) + (self.min_similarity >= 0.75)

    def _stretches(self, lines: DataFrame) -> DataFrame:
        """Split ``hashes`` into window rows with the words of the n-grams ending from ``start`` on.

        N-grams that cross a line boundary are included and padded with nulls.
        """
        overlap = self._run_words - 1
        last_index = greatest(col("n_words") + (overlap - 1), lit(0))
        start = explode(
            sequence(lit(0), last_index, lit(len(_WINDOW_WORD_COLUMNS)))
        ).alias("start")
        column_offsets = enumerate(
            [*_PRECEDING_WORD_COLUMNS[:overlap], *_WINDOW_WORD_COLUMNS], -overlap
        )
        hashes = {
            name: get("hashes", col("start") + offset)
            for offset, name in column_offsets
        }
        windows = lines.withColumn("n_words", size("hashes")).select("*", start)
        return windows.withColumns(hashes).drop("hashes")

    def _with_runs(
        self,
        windows: DataFrame,
        log_frequencies: Column,
        hash_bits: int,
        frequent_bitmap: Column | None = None,
    ) -> DataFrame:
        """Add ``runs``, the keys of the n-grams that end in each window."""

        def combine_keys(left: Column, right: Column) -> Column:
            pair_hash = shiftrightunsigned(xxhash64(left, right), 64 - hash_bits)
            return (left + right).bitwiseXOR(pair_hash)

        def build_ngram_key(offset: int) -> Column:
            *prefix, last = map(col, list(word_keys)[offset : offset + self._run_words])
            return reduce(combine_keys, prefix) + last if prefix else last

        overlap = self._run_words - 1
        word_columns = [*_PRECEDING_WORD_COLUMNS[:overlap], *_WINDOW_WORD_COLUMNS]
        word_keys = {
            f"key_{name}": _word_key(col(name), log_frequencies)
            for name in word_columns
        }
        ngram_keys = {
            f"run_{name}": build_ngram_key(i)
            for i, name in enumerate(_WINDOW_WORD_COLUMNS)
        }
        flagged = [
            (
                key
                if frequent_bitmap is None
                else _flag_frequent_ngram(key, frequent_bitmap)
            )
            for key in map(col, ngram_keys)
        ]
        num_ngrams = least(
            col("n_words") + overlap - col("start"), lit(len(_WINDOW_WORD_COLUMNS))
        )
        keyed = windows.withColumns(word_keys).withColumns(ngram_keys)
        return keyed.withColumn("runs", F.slice(array(*flagged), 1, num_ngrams)).drop(
            *word_keys, *ngram_keys
        )

    def _buckets(self, ngrams: Column) -> Column:
        """Return the keys of a line's rarest n-grams, one more than any similar line can lack.

        A longer match is allowed more edits, but each extra word uses one on an insertion, which
        changes one n-gram fewer.
        """
        max_missing = self._allowed_edits(col("n_words") * self._run_words)
        return array_distinct(F.slice(sort_array(ngrams), 1, max_missing + 1))

    def _shared_buckets(self, lines: DataFrame, total_words: int) -> list[DataFrame]:
        """Return, in parts, the (line, bucket) rows that may have a match, with bucket statistics.

        Buckets are re-keyed by these lines, which deduplicates buckets with identical members.
        Skewed buckets are detected from a sample, which affects only performance.
        """
        members = self._in_buckets(lines)
        sampled = self._in_buckets(lines.filter(xxhash64("node") % _SAMPLE_ONE_IN == 0))
        min_count = self.stripe_size * _MIN_SKEWED_BUCKET_STRIPES // _SAMPLE_ONE_IN + 1
        skewed_buckets = broadcast(
            store(
                _most_frequent_rows(
                    sampled.select("bucket"), min_count, _MAX_SKEWED_BUCKETS
                )
            )
        )
        num_parts = min(math.ceil(total_words / _LEAST_PART_WORDS), _BUCKET_PARTS)

        def find_unskewed_candidates(part: int) -> DataFrame:
            in_part = members.filter(col("bucket") % num_parts == part)
            unskewed = in_part.join(
                skewed_buckets.toDF("crowd"), expr("bucket = crowd"), "left_anti"
            )
            # Reordering gives both join sides the same final projection, so they share one shuffle.
            rows = unskewed.select("node", "n_words", *_PARITY_COLUMNS, "bucket").hint(
                "merge"
            )
            is_candidate = (
                _pair_equal_on("bucket") & ~_pair_equal_on("node") & self._close()
            )
            candidates = rows.alias("a").join(
                rows.alias("b"), is_candidate, "left_semi"
            )
            # The join output is already partitioned by bucket, so the window adds no shuffle.
            bucket_window = Window.partitionBy("bucket")
            bucket_stats = {
                name: agg.over(bucket_window)
                for name, agg in _bucket_aggregates().items()
            }
            return _deduplicate_buckets(candidates.withColumns(bucket_stats))

        def find_skewed_candidates(rows: DataFrame) -> DataFrame:
            bucket_aggs = (
                agg.alias(name) for name, agg in _bucket_aggregates().items()
            )
            bucket_stats = broadcast(rows.groupBy("bucket").agg(*bucket_aggs))
            return _deduplicate_buckets(rows.join(bucket_stats, "bucket"))

        skewed_members = store(
            members.join(skewed_buckets, "bucket", "left_semi").drop(*_PARITY_COLUMNS)
        )
        skewed_slices = _split_by_key(
            skewed_members, "bucket", _num_slices(skewed_members.count(), total_words)
        )
        return [
            *map(find_skewed_candidates, skewed_slices),
            *map(find_unskewed_candidates, range(num_parts)),
        ]

    def _in_buckets(self, lines: DataFrame) -> DataFrame:
        """Explode the lines long enough to have a fuzzy match into one row per bucket."""
        eligible = lines.filter(self._allowed_edits(col("n_words") + 1) > 0)
        return eligible.select(
            explode("buckets").alias("bucket"), "node", "n_words", *_PARITY_COLUMNS
        )

    def _groups(
        self,
        candidates: DataFrame,
        lines: DataFrame,
        texts: DataFrame,
        total_words: int,
    ) -> DataFrame:
        """Return ``(node, group)`` for lines that match another in a bucket of ``candidates``."""
        members = _process_in_slices(
            _distinct,
            candidates,
            "bucket",
            _num_slices(candidates.count(), total_words),
        )
        encoded_lines = _load_encoded_lines(
            lines.join(members.select("node").distinct(), "node"), texts
        )
        num_slices = _num_slices(members.count(), total_words)
        batch_words = max(total_words, _LEAST_BATCH_WORDS)

        pairs = _process_in_slices(
            lambda rows: self._with_leaders(rows, encoded_lines),
            members,
            "node",
            num_slices,
        )
        components = connected_components(
            self._verified(pairs, encoded_lines, batch_words)
        )

        non_leaders = members.filter((col("node") != col("leader")) & (col("size") > 2))
        memberships = _process_in_slices(
            lambda rows: _build_bucket_memberships(rows, components),
            non_leaders,
            "node",
            num_slices,
        )
        striped = _process_in_slices(
            lambda rows: self._striped(_filter_unresolved_buckets(rows)),
            memberships,
            "bucket",
            num_slices,
        )
        edges = self._outsiders_links(striped, encoded_lines, batch_words)
        return components if edges.isEmpty() else update_components(components, edges)

    def _with_leaders(self, members: DataFrame, encoded_lines: DataFrame) -> DataFrame:
        """Return candidates ``(a, b, n_words)`` pairing a line with its bucket's leader or shortest."""
        comparisons = members.select(
            "node", explode(array("leader", "shortest")).alias("other")
        )
        pairs = comparisons.filter(col("node") != col("other")).distinct()
        a, b = col("a"), col("b")
        endpoints = greatest(a.node, b.node).alias("a"), least(a.node, b.node).alias(
            "b"
        )
        candidates = _join_pair_lines(pairs, encoded_lines.drop("spelling")).filter(
            self._close()
        )
        return candidates.select(
            *endpoints, greatest(a.n_words, b.n_words).alias("n_words")
        ).distinct()

    def _close(self) -> Column:
        """Check whether the lengths and parity signatures of lines ``a`` and ``b`` allow a match.

        A substitution flips at most two bits, and an insertion or deletion flips one.
        """
        parity_diffs = (
            col(f"a.{name}").bitwiseXOR(col(f"b.{name}")) for name in _PARITY_COLUMNS
        )
        length_a = col("a.n_words")
        length_b = col("b.n_words")
        length_diff = F.abs(length_a - length_b)
        max_edits = self._allowed_edits(greatest(length_a, length_b))
        return (length_diff <= max_edits) & (
            sum(map(bit_count, parity_diffs)) + length_diff <= 2 * max_edits
        )

    def _similar(self) -> Column:
        """Check whether the encoded lines ``a`` and ``b`` are within the allowed edit distance."""
        left = col("a.spelling")
        right = col("b.spelling")
        max_length = greatest("a.n_words", "b.n_words")
        return _within_edit_distance(
            left, right, max_length, self._allowed_edits(max_length)
        )

    def _striped(self, members: DataFrame) -> DataFrame:
        """Replace a bucket's ``size`` and ``outsiders`` with its number of ``stripes``.

        Each outsider (a line outside the largest component) is replicated to every stripe, which
        spreads a skewed bucket across tasks. More outsiders mean fewer stripes, so the shuffle
        stays linear in the number of lines.
        """
        max_stripes = floor(_STRIPE_REPLICAS * col("size") / col("outsiders"))
        stripes = least(ceil(col("size") / self.stripe_size), max_stripes)
        return members.withColumn("stripes", stripes).drop("size", "outsiders")

    def _outsiders_links(
        self, striped: DataFrame, encoded_lines: DataFrame, batch_words: int
    ) -> DataFrame:
        """Find the edges ``(a, b)`` that outsiders add between components, in batches of buckets."""
        replicas = when(col("outsider"), 2 * col("stripes") + 1).otherwise(1)
        num_batches = math.ceil(
            _sum_column(striped, replicas * (col("n_words") + _WORDS_PER_ROW))
            / batch_words
        )

        def find_batch_edges(batch: int) -> DataFrame:
            in_batch = striped.filter(pmod("bucket", lit(num_batches)) == batch)
            batch_scratch = ScratchSpace(striped.sparkSession)
            with batch_scratch.collecting():
                lines = store(in_batch.drop("n_words").join(encoded_lines, "node"))
            edges = store(self._links_in_stripes(lines))
            batch_scratch.free()
            return edges

        if not num_batches:
            return striped.select("group", "main").toDF("a", "b")
        return reduce(DataFrame.union, map(find_batch_edges, range(num_batches)))

    def _links_in_stripes(self, lines: DataFrame) -> DataFrame:
        """Compare outsiders with each other, and with the main component until the first match."""

        def partition_by_stripe(
            rows: DataFrame, stripe: Column, side: str
        ) -> DataFrame:
            # These rows are few but expensive to process, so their partitions must not be coalesced.
            striped = rows.withColumn("stripe", stripe)
            repartitioned = striped.repartition(
                get_shuffle_partitions(rows), "bucket", "stripe"
            )
            return repartitioned.hint("merge").alias(side)

        outsiders = lines.filter("outsider")
        own_stripe = pmod("node", "stripes")
        probes = partition_by_stripe(
            outsiders, explode(sequence(lit(0), col("stripes") - 1)), "a"
        )
        is_new_pair = (
            _pair_equal_on("bucket")
            & _pair_equal_on("stripe")
            & ~_pair_equal_on("first")
            & ~_pair_equal_on("previous")
        )
        is_ordered_cross_pair = ~_pair_equal_on("group") & (
            col("a.node") < col("b.node")
        )
        is_match = self._close() & self._similar()

        main_lines = partition_by_stripe(
            lines.filter(~col("outsider")), own_stripe, "b"
        )
        main_edges = probes.join(
            main_lines, is_new_pair & is_match, "left_semi"
        ).select("group", "main")
        outsider_matches = probes.join(
            partition_by_stripe(outsiders, own_stripe, "b"),
            is_new_pair & is_ordered_cross_pair & is_match,
        )
        return (
            main_edges.union(outsider_matches.select("a.group", "b.group"))
            .toDF("a", "b")
            .distinct()
        )

    def _verified(
        self, pairs: DataFrame, encoded_lines: DataFrame, batch_words: int
    ) -> DataFrame:
        """Filter materialized node pairs ``(a, b)`` to those that meet the similarity threshold.

        Each pair shuffles a line's words, so batches are sized to about ``batch_words`` words.
        """
        a, b = col("a"), col("b")
        num_batches = math.ceil(_sum_column(pairs, "n_words") / batch_words)

        def verify_batch(batch: int) -> DataFrame:
            in_batch = pairs.filter(pmod(xxhash64(a, b), lit(num_batches)) == batch)
            line_pairs = _join_pair_lines(
                in_batch.select(a, b), encoded_lines.drop(*_PARITY_COLUMNS)
            )
            return store(
                line_pairs.filter(self._similar()).select(
                    a.node.alias("a"), b.node.alias("b")
                )
            )

        if not num_batches:
            return pairs.select(a, b)
        return reduce(DataFrame.union, map(verify_batch, range(num_batches)))

    def _allowed_edits(self, length: Column) -> Column:
        max_edit_ratio = 1 - self.min_similarity + 1e-12
        return floor(length * max_edit_ratio).cast("int")


def normalised_words(line: Column) -> Column:
    """Tokenize a line into lower-case words made of letters, marks and digits."""
    return regexp_extract_all(lower(line), lit(_WORD_PATTERN), 0)


def _tokenize_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    position = struct("doc", "line_no").alias("place")
    return lines.select(position, normalised_words(col("line")).alias("words"))


def _sample_lines(texts: DataFrame) -> DataFrame:
    sampled_lines = _tokenize_lines(texts.filter(xxhash64("doc") % _SAMPLE_ONE_IN == 0))
    return store(
        sampled_lines.select(_hash_words(col("words")).alias("hashes")).distinct()
    )


def _num_slices(rows: int, total_words: int) -> int:
    """Return the number of slices for ``rows`` rows from a corpus of ``total_words`` words."""
    return max(
        math.ceil(rows / max(total_words / _WORDS_PER_SLICE_ROW, _LEAST_SLICE_ROWS)), 1
    )


def _split_by_key(rows: DataFrame, key: str, num_slices: int) -> list[DataFrame]:
    return [rows.filter(pmod(key, lit(num_slices)) == i) for i in range(num_slices)]


def _process_in_slices(
    transform: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    key: str,
    num_slices: int,
) -> DataFrame:
    """Transform and store each slice by ``key``. Only one slice's shuffles exist at a time."""
    return reduce(
        DataFrame.union,
        (
            store(transform(slice_df))
            for slice_df in _split_by_key(rows, key, num_slices)
        ),
    )


def _distinct(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _sum_column(rows: DataFrame, column: Column | str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def _pair_equal_on(column: str) -> Column:
    return col(f"a.{column}") == col(f"b.{column}")


def _bucket_aggregates() -> dict[str, Column]:
    length_sort_key = shiftleft(col("n_words").cast("long"), 32) + shiftrightunsigned(
        "node", 32
    )
    return {
        "name": bit_xor("node"),
        "size": count("*"),
        "leader": F.min("node"),
        "shortest": min_by("node", length_sort_key),
    }


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Re-key buckets by ``name``, a hash of their members, and drop the resulting duplicates."""
    bucket = col("name").alias("bucket")
    return members.select(
        bucket, "node", "n_words", "size", "leader", "shortest"
    ).distinct()


def _symbol_log_frequencies(lines: DataFrame) -> Column:
    """Return an array of each symbol's log frequency, the bit length of its word count."""
    word_hashes = lines.select(explode("hashes").alias("word_hash"))
    counts = dict(
        word_hashes.groupBy(_hash_to_symbol(col("word_hash"))).count().collect()
    )
    log_frequencies = [
        counts.get(symbol, 0).bit_length() for symbol in range(_NUM_WORD_SYMBOLS)
    ]
    return _array_scalar_subquery(lines.sparkSession, log_frequencies, "tinyint")


def _stock_bitmap(ngrams: DataFrame) -> Column:
    """Build a bitmap of frequent n-grams, including those of rare words, as in quotations."""
    slot = col("run") % _FREQUENT_NGRAM_SLOTS
    frequent_by_block = _most_frequent_rows(ngrams, 3, _MAX_FREQUENT_NGRAMS).groupBy(
        shiftright(slot, 6)
    )
    blocks = dict(frequent_by_block.agg(bit_or(_bit_mask(slot))).collect())
    bitmap = [blocks.get(index, 0) for index in range(_FREQUENT_NGRAM_SLOTS // 64)]
    return _array_scalar_subquery(ngrams.sparkSession, bitmap, "long")


def _flag_frequent_ngram(ngram: Column, frequent_bitmap: Column) -> Column:
    block = frequent_bitmap[shiftright(ngram.bitwiseAND(_FREQUENT_NGRAM_SLOTS - 1), 6)]
    return when(block.bitwiseAND(_bit_mask(ngram)) == 0, ngram).otherwise(
        ngram + (1 << _FREQUENT_NGRAM_BIT)
    )


def _most_frequent_rows(df: DataFrame, min_count: int, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent rows that occur at least ``min_count`` times."""
    counts = df.groupBy(*df.columns).count().filter(col("count") >= min_count)
    return counts.orderBy(desc("count"), *df.columns).limit(limit).drop("count")


def _array_scalar_subquery(
    spark: SparkSession, values: list[int], element_type: str
) -> Column:
    # A literal would be inlined in the plan at each use, and sent to tasks element by element.
    return create_local_df(
        spark, [(values,)], f"constants array<{element_type}>"
    ).scalar()


def _hash_to_symbol(word_hash: Column) -> Column:
    return pmod(word_hash, lit(_NUM_WORD_SYMBOLS))


def _bit_mask(position: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def _hash_words(words: Column) -> Column:
    return F.transform(
        words, lambda word: pmod(xxhash64(word), lit(_WORD_HASH_RANGE)).cast("int")
    )


def _word_key(word_hash: Column, log_frequencies: Column) -> Column:
    frequency_bits = shiftleft(
        log_frequencies[_hash_to_symbol(word_hash)].cast("long"), _FREQUENCY_SHIFT
    )
    return coalesce(frequency_bits + word_hash, lit(_LINE_BOUNDARY_KEY))


def _num_hash_bits(total_words: int) -> int:
    return min(
        max(total_words.bit_length() + _EXTRA_HASH_BITS, _MIN_HASH_BITS), _MAX_HASH_BITS
    )


def _load_encoded_lines(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each line's ``node``, ``n_words``, parities and ``spelling``, encoded from its text."""
    signature_columns = ["node", "n_words", *_PARITY_COLUMNS]
    requested_lines = collect_list(struct(*signature_columns, "place.line_no")).alias(
        "wanted"
    )
    requested_by_doc = store(lines.groupBy("place.doc").agg(requested_lines))

    def attach_line_text(all_lines: Column) -> Column:
        return F.transform(
            "wanted", lambda line: line.withField("line", all_lines[line.line_no])
        )

    # The requested lines grow with the corpus. A shuffle hash join avoids sorting all texts.
    with_texts = texts.join(requested_by_doc.hint("shuffle_hash"), "doc")
    line_texts = with_texts.select(inline(once(split("text", "\n"), attach_line_text)))
    encoded = _encode_words_as_chars(_hash_words(normalised_words(col("line")))).alias(
        "spelling"
    )
    return store(line_texts.select(*signature_columns, encoded).distinct())


def _join_pair_lines(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each node pair to its two rows of ``lines``, returned as structs ``a`` and ``b``."""
    line_structs = lines.select("node", struct("*"))
    with_left = pairs.toDF("one", "other").join(line_structs.toDF("one", "a"), "one")
    return with_left.join(line_structs.toDF("other", "b"), "other").select("a", "b")


def _build_bucket_memberships(members: DataFrame, components: DataFrame) -> DataFrame:
    """Label each (line, bucket) row with its component ``group`` and the line's earlier buckets.

    Buckets are ordered by descending size. Two lines with the same ``first`` or ``previous`` bucket
    are already compared there. In a line's first bucket, both default to its own unique node ID.
    """
    node_window = Window.partitionBy("node").orderBy(desc("size"), "bucket")
    previous = lag("bucket").over(node_window)
    first = F.first("bucket").over(
        node_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_buckets = {
        "first": coalesce(first, "node"),
        "previous": coalesce(previous, "node"),
    }
    labelled = with_component_id(members, components, "node", "group").withColumns(
        earlier_buckets
    )
    return labelled.select("bucket", "node", "n_words", "group", *earlier_buckets)


def _filter_unresolved_buckets(memberships: DataFrame) -> DataFrame:
    """Keep buckets that may hold new matches; ``outsider`` flags lines not in the main component."""
    component_stats = memberships.groupBy("bucket", "group").agg(
        count("*").alias("lines"),
        F.min("previous").alias("low"),
        F.max("previous").alias("high"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("lines").alias("size"),
        (F.sum("lines") - F.max("lines")).alias("outsiders"),
        max_by("group", "lines").alias("main"),
        (F.min("low") == F.max("high")).alias("all_met"),
    )
    unresolved = store(bucket_stats.filter((col("outsiders") > 0) & ~col("all_met")))
    rows = memberships.join(unresolved, "bucket").withColumn(
        "outsider", col("group") != col("main")
    )
    return rows.drop("all_met")


def _parity_signatures() -> list[Column]:
    """Return aggregates that XOR one bit per word over a line's windows into its signature."""

    def word_bit_mask(name: str, part: int) -> Column:
        slot = shiftright(name, 8)
        in_part = shiftright(slot, 6).bitwiseAND(len(_PARITY_COLUMNS) - 1) == part
        return when(in_part, _bit_mask(slot)).otherwise(0)

    def aggregate_parity(part: int) -> Column:
        return bit_xor(
            reduce(
                lambda a, b: a.bitwiseXOR(b),
                (word_bit_mask(n, part) for n in _WINDOW_WORD_COLUMNS),
            )
        )

    return [
        aggregate_parity(part).alias(name) for part, name in enumerate(_PARITY_COLUMNS)
    ]


def _encode_words_as_chars(hashes: Column) -> Column:
    """Encode each word as one character, so that string edit distance counts word edits."""

    def to_hex_code_unit(word_hash: Column) -> Column:
        return lpad(F.hex(_hash_to_symbol(word_hash)), 4, "0")

    return decode(
        unhex(array_join(F.transform(hashes, to_hex_code_unit), "")), "UTF-16BE"
    )


def _within_edit_distance(
    left: Column, right: Column, max_length: Column, max_edits: Column
) -> Column:
    # Summed per-chunk distances are an upper bound that accepts long near duplicates in linear time.
    def add_chunk_distance(acc: Column, start: Column) -> Column:
        chunks = (substring(text, start, _WORDS_PER_CHUNK) for text in (left, right))
        return acc + levenshtein(*chunks)

    chunk_starts = sequence(lit(1), max_length, lit(_WORDS_PER_CHUNK))
    upper_bound = aggregate(chunk_starts, lit(0), add_chunk_distance)
    is_long_duplicate = (max_length > _WORDS_PER_CHUNK) & (upper_bound <= max_edits)
    is_within_limit = is_long_duplicate | (
        call_function("levenshtein", left, right, max_edits) >= 0
    )
    # Each word missing from the other line needs an edit, which rejects unrelated lines as quickly.
    lower_bound = F.length(call_function("translate", left, right, lit("")))
    return (lower_bound <= max_edits) & is_within_limit
