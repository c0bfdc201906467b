"""Pipeline that turns a raw corpus into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the document schema. Nulls, duplicate rows and empty tables are
handled as documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from riskloom.llm import mixing, pieces
from riskloom.llm.corpus import refresh_text_length
from riskloom.llm.lines import FuzzyLineDedup
from riskloom.llm.quality import QualityRules
from riskloom.llm.queries import TOKENIZER_MODEL, SOURCE_WEIGHTS, documents
from riskloom.llm.shuffles import store
from riskloom.llm.simhash import SimHashDedup
from riskloom.sources.storage import ScratchSpace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule or a threshold for their language and source."""
    return QualityRules().filter(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate lines and any documents left without words, then recompute ``n_chars``."""
    return refresh_text_length(FuzzyLineDedup().deduplicate(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return SimHashDedup(shingle_words=4, max_distance=4).deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each one zero to three times."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).apply(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, the decoded text and ``n_tokens``."""
    encoded = pieces.encode(
        docs, pieces.get_model_path(TOKENIZER_MODEL), with_decoded=True
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Once a stage's output is written, its intermediate tables and the previous stage's output are
    cleaned up.
    """
    docs = documents(spark, sf_dir)
    previous_scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        current_scratch = ScratchSpace(spark)
        with previous_scratch.collecting():
            result = stage(spark, docs, sf_dir)
        with current_scratch.collecting():
            docs = store(result, "zstd")
        previous_scratch.free()
        previous_scratch = current_scratch
    return docs
