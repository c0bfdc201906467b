"""Streaming jobs over incoming transactions. Late-arriving rows are never dropped.

Malformed CSV or JSON records are appended to the job's ``quarantine`` table.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.profiling import daily_volume
from riskloom.operators.totals import (
    FEATURE_INPUT_COLS,
    SPENDING_INPUT_COLS,
    aggregate_customer_totals,
    compute_customer_metrics,
    merge_totals,
)
from riskloom.operators.vocabulary import Vocabulary
from riskloom.plans.ingest import ingest_lines
from riskloom.schema import FRAUD_COL, TRANSACTION_TIME_COL, TRANSACTIONS_SCHEMA
from riskloom.sources.deliveries import read_file_lines
from riskloom.sources.models import load_model
from riskloom.sources.state import UpsertTable, VersionedState, StateUpdate
from riskloom.sources.storage import join_path
from riskloom.streaming.runner import StreamRunner, get_batch_partition


def ingest_deliveries(
    spark: SparkSession, source: str, output: str, watch: StreamRunner = StreamRunner()
) -> StreamingQuery:
    """Ingest each new CSV file exactly once into the ``transactions`` and ``quarantine`` tables."""

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        ingest_lines(lines_df, output, get_batch_partition(batch_id))

    return watch.start(
        read_file_lines(watch.reader(spark), source), process_batch, output
    )


def track_daily_volume(
    spark: SparkSession, source: str, output: str, watch: StreamRunner = StreamRunner()
) -> StreamingQuery:
    """Incrementally update the ``daily_volume`` table. Late rows count toward their event date.

    No watermark is needed because the state is only one count per calendar day.
    """
    state = VersionedState(spark, output)

    def sum_by_date(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("transaction_date").agg(
            F.sum("row_count").alias("row_count")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = daily_volume(batch_df, TRANSACTION_TIME_COL)
        state.apply(
            str(batch_id),
            lambda update: update.merge("daily_volume", batch_counts, sum_by_date),
        )

    return _start_stream(
        spark, source, [TRANSACTION_TIME_COL], process_batch, output, watch
    )


def track_customer_measures(
    spark: SparkSession, source: str, output: str, watch: StreamRunner = StreamRunner()
) -> StreamingQuery:
    """Upsert each micro-batch into the customer totals read by ``read_customer_metrics``."""
    totals_table = _get_totals_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.upsert(str(batch_id), aggregate_customer_totals(batch_df))

    return _start_stream(
        spark, source, [*SPENDING_INPUT_COLS, FRAUD_COL], process_batch, output, watch
    )


def read_customer_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Return each customer's last transaction time and ten metrics as of the latest batch.

    Metrics are derived from the stored totals at read time, so the recency of inactive customers
    advances with the snapshot even though no batch updates their rows.
    """
    return compute_customer_metrics(
        _get_totals_table(spark, output).read(), keep=["last_time"]
    )


def rescore_customers(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    watch: StreamRunner = StreamRunner(),
) -> StreamingQuery:
    """Refresh the ``decisions`` table for all customers, including inactive ones.

    Advancing the snapshot changes every customer's recency, so each batch rescores all customers
    from their stored totals. With many customers, set a trigger interval on ``watch``.
    """
    saved_model = load_model(spark, model)
    vocabulary = saved_model.vocabulary
    state = VersionedState(spark, output)
    if (
        not state.is_empty()
        and Vocabulary.of_table(state.read("vocabulary")) != vocabulary
    ):
        raise ValueError(
            f"{output} holds totals of other categories or channels than the model's"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def update_state(update: StateUpdate) -> None:
            batch_totals = aggregate_customer_totals(batch_df, vocabulary)
            totals = update.merge(
                "totals", batch_totals, partial(merge_totals, vocabulary=vocabulary)
            )
            update.write("vocabulary", vocabulary.as_table(spark))
            update.write("decisions", saved_model.decide_from_totals(totals))

        state.apply(str(batch_id), update_state)

    return _start_stream(
        spark, source, FEATURE_INPUT_COLS, process_batch, output, watch
    )


def _start_stream(
    spark: SparkSession,
    source: str,
    required_cols: Sequence[str],
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    watch: StreamRunner,
) -> StreamingQuery:
    stream_df = watch.read(spark, source, TRANSACTIONS_SCHEMA, required_cols)
    return watch.start_on_readable(stream_df, required_cols, process_batch, output)


def _get_totals_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, join_path(output, "totals"), merge_totals)
