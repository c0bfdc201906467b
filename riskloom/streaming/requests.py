"""Streaming jobs that process incoming scoring requests. The model is loaded once at startup."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.scoring import hourly_decision_counts
from riskloom.plans.scoring import union_request_results, score_and_write_requests
from riskloom.schema import REQUESTS_SCHEMA, CORRUPT_RECORD_COL
from riskloom.session import ensure_min_partitions
from riskloom.sources.models import load_model
from riskloom.streaming.runner import (
    StreamRunner,
    get_batch_partition,
    read_append_table,
)

_REQUIRED_COLS = ("request_id", "received_at", "body")


def answer_requests(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    watch: StreamRunner = StreamRunner(),
) -> StreamingQuery:
    """Score valid requests into ``decisions`` and append invalid ones to ``quarantine``.

    Corrupt records are also quarantined, with their raw text as the body.
    """
    risk_model = load_model(spark, model)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watch.check(batch_df, _REQUIRED_COLS)
        score_and_write_requests(
            risk_model,
            ensure_min_partitions(batch_df),
            output,
            get_batch_partition(batch_id),
        )

    body = when(col(CORRUPT_RECORD_COL).isNull(), col("body"))
    requests_df = watch.read(spark, source, REQUESTS_SCHEMA, _REQUIRED_COLS).withColumn(
        "body", body
    )
    return watch.start(requests_df, process_batch, output)


def read_request_results(spark: SparkSession, output: str) -> DataFrame:
    """Return one row for each request that ``answer_requests`` has processed so far."""
    decisions_df = read_append_table(spark, output, "decisions")
    return union_request_results(
        decisions_df, read_append_table(spark, output, "quarantine")
    )


def monitor_decisions(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    watch: StreamRunner = StreamRunner(),
) -> StreamingQuery:
    """Maintain the ``hourly_counts`` table of requests, rejects, decisions and mean risk.

    Retries are deduplicated however late they arrive, so the state store retains every request ID.
    Corrupt records have no reliable ID or timestamp and are not counted.
    """
    risk_model = load_model(spark, model)
    requests_df = watch.read(spark, source, REQUESTS_SCHEMA, _REQUIRED_COLS)
    scored_df = risk_model.answer(
        requests_df.filter(col(CORRUPT_RECORD_COL).isNull()).select(*_REQUIRED_COLS)
    )
    # Score before deduplicating so that only four small columns are shuffled, not request bodies.
    outcomes_df = scored_df.select(
        "request_id", "received_at", "risk_probability", "risk_label"
    )
    deduplicated_df = outcomes_df.mapInArrow(
        _deduplicate_arrow_batches, outcomes_df.schema
    ).dropDuplicates(["request_id"])
    return watch.publish(
        hourly_decision_counts(deduplicated_df), output, "hourly_counts"
    )


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by request ID, so that a retry storm cannot skew one task.

    Unlike batch deduplication, streaming deduplication has no map-side step before its shuffle.
    """
    for batch in batches:
        request_ids = batch["request_id"]
        yield batch.take(pc.index_in(pc.unique(request_ids), request_ids))
