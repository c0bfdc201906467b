"""Batch jobs that run the corpus operators from an input path to an output path.

Cleaning and mixing jobs preserve the input schema, so they can be chained. Outputs are new Parquet
tables: a job fails fast rather than overwrite an existing one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import mixing, pieces, secret_scan, sharding, warc
from riskloom.llm.corpus import refresh_text_length
from riskloom.llm.lines import FuzzyLineDedup
from riskloom.llm.quality import QualityRules
from riskloom.llm.simhash import SimHashDedup
from riskloom.llm.substrings import SubstringDedup
from riskloom.llm.syncmers import ClosedSyncmers
from riskloom.sources.storage import join_path, exists


def archive_pages(
    spark: SparkSession, source: str, output: str, captured_at: str
) -> DataFrame:
    """Write ``(page_id, url, html)`` rows as WARC files, with revisit records for duplicates."""
    return warc.write_archives(
        warc.chunk_pages(spark.read.parquet(source), captured_at), output
    )


def read_archives(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Convert WARC files to a table of payload chunks."""
    return _write_and_reload(warc.read_archives(spark, source), output)


def fingerprint_documents(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the positions and hashes of each document's syncmer anchors."""
    return _run_step(spark, ClosedSyncmers().fingerprint_documents, source, output)


def scan_secrets(
    spark: SparkSession, source: str, output: str, credentials: str | None = None
) -> DataFrame:
    """Write the positions of the secrets found in each document, but not their values."""
    examples = spark.read.parquet(credentials) if credentials else None
    return _run_step(
        spark, lambda docs: secret_scan.find_secrets(docs, examples), source, output
    )


def filter_quality(
    spark: SparkSession, source: str, output: str, spreads: float = QualityRules.spreads
) -> DataFrame:
    """Keep documents that pass the base quality rules and their group's thresholds."""
    return _run_step(spark, QualityRules(spreads=spreads).filter, source, output)


def deduplicate_lines(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Drop lines that are exact or near duplicates of an earlier line."""
    dedup = FuzzyLineDedup()
    return _run_step(
        spark, lambda docs: refresh_text_length(dedup.deduplicate(docs)), source, output
    )


def deduplicate_passages(
    spark: SparkSession,
    source: str,
    output: str,
    min_words: int = SubstringDedup.min_words,
) -> DataFrame:
    """Drop passages that duplicate an earlier passage word for word."""
    dedup = SubstringDedup(min_words, min(min_words, SubstringDedup.anchor_words))
    return _run_step(
        spark, lambda docs: refresh_text_length(dedup.deduplicate(docs)), source, output
    )


def deduplicate_documents(
    spark: SparkSession,
    source: str,
    output: str,
    max_distance: int = SimHashDedup.max_distance,
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return _run_step(
        spark, SimHashDedup(max_distance=max_distance).deduplicate, source, output
    )


def mix_sources(
    spark: SparkSession,
    source: str,
    output: str,
    weights: str,
    budget_share: float = 1.0,
) -> DataFrame:
    """Resample documents to match the target source weights."""

    def resample(docs: DataFrame) -> DataFrame:
        return mixing.mix_sources(
            docs, spark.read.parquet(weights), budget_share
        ).apply(docs)

    return _run_step(spark, resample, source, output)


def shard_documents(
    spark: SparkSession, source: str, output: str, shards: int
) -> DataFrame:
    """Add a new ``slot_map`` version and use it to shard documents into ``shards/<version>``."""
    docs = spark.read.parquet(source)
    slot_map_path = join_path(output, "slot_map")
    slot_map = sharding.rebalance_slot_map(
        sharding.compute_record_stats(docs), slot_map_path, shards
    )
    shards_path = join_path(output, "shards", str(slot_map.version))
    sharding.write_shards(docs, slot_map, shards_path)
    return slot_map.assign(sharding.compute_record_stats(docs))


def encode_pieces(
    spark: SparkSession, source: str, output: str, tokenizer: str
) -> DataFrame:
    """Tokenize each document and write its token ids, terminated by the EOS id."""
    return _run_step(spark, lambda docs: pieces.encode(docs, tokenizer), source, output)


def decode_pieces(
    spark: SparkSession, source: str, output: str, tokenizer: str
) -> DataFrame:
    """Decode stored token ids back into text."""
    return _run_step(
        spark, lambda encoded: pieces.decode(encoded, tokenizer), source, output
    )


def _run_step(
    spark: SparkSession,
    step: Callable[[DataFrame], DataFrame],
    source: str,
    output: str,
) -> DataFrame:
    # Most steps execute eagerly, so the writer's own existence check would come too late.
    if exists(spark, output):
        raise FileExistsError(f"{output} is already there")
    return _write_and_reload(step(spark.read.parquet(source)), output)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
