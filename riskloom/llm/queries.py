"""Queries that run the corpus operators with production settings on a data directory's tables.

Texts and ids are reported as digests so that two runs can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, sha2, size

from riskloom.llm import mixing, pieces, sharding, warc
from riskloom.llm.lines import FuzzyLineDedup
from riskloom.llm.quality import QualityRules
from riskloom.llm.simhash import SimHashDedup
from riskloom.llm.substrings import SubstringDedup
from riskloom.llm.text import hex64, split_words
from riskloom.queries.inputs import location
from riskloom.sources.storage import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 16
TOKENIZER_MODEL = "piece_bpe_32k.model"

# Pages have no capture timestamp; a fixed value keeps their archives reproducible.
UNKNOWN_CAPTURE_TIME = "1970-01-01T00:00:00Z"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(location(data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    pages_df = spark.read.parquet(location(data_dir, "pages"))
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(warc.chunk_pages(pages_df, UNKNOWN_CAPTURE_TIME), archive_dir)
    return warc.resolve_records(warc.read_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_page_id").alias("refers_to"),
        "n_chunks",
        "intact",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a source mix the size of the corpus."""
    docs = documents(spark, data_dir)
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).report()


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest document id in its connected component."""
    groups_df = SimHashDedup().groups(documents(spark, data_dir))
    return groups_df.select(
        "doc.doc_id",
        hex64("fingerprint").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by bytes. ``slot`` is the position within the shard."""
    slot_map_dir = create_scratch_folder(spark, "slot-map")
    return sharding.plan_shards(
        documents(spark, data_dir), slot_map_dir, NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and adaptive thresholds."""
    evaluated_df = QualityRules().judge(documents(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_signals = array_join("failed_signals", ",").alias("failed_signals")
    return evaluated_df.select(
        "doc.doc_id", *count_cols, "base_failed", "kept", failed_signals
    )


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    model_path = pieces.get_model_path(TOKENIZER_MODEL)
    return pieces.encode(
        documents(spark, data_dir), model_path, with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return word counts and a digest of each remaining text."""
    deduped_df = SubstringDedup().remove_repeats(documents(spark, data_dir))
    text_digest = sha2(array_join(split_words("text"), " "), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", text_digest)


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
seen AS (
    SELECT doc_id, word, place,
        width = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS again
    FROM windows),
judged AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM seen)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    return FuzzyLineDedup().report(documents(spark, data_dir))
