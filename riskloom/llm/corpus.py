"""Document keys for identifying documents and joining per-document results back to their rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, min_by, struct, to_json, xxhash64


def document_key(*extra_cols: str) -> Column:
    """Build the ``doc`` join and sort key, which works even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text", *extra_cols).alias("text_hash")).alias(
        "doc"
    )


def with_document_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the ``doc`` key and the input columns, nested in ``row`` to avoid name collisions."""
    return docs.select(document_key(*extra_cols), struct("*").alias("row"))


def refresh_text_length(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_by_document_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply ``with_document_key`` and keep one deterministically chosen row per key."""
    tiebreaker = to_json(col("row").dropFields("text"))
    return (
        with_document_key(docs, *extra_cols)
        .groupBy("doc")
        .agg(min_by("row", tiebreaker).alias("row"))
    )
