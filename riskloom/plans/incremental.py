"""Incremental jobs that merge one new batch into stored tables.

Updates are idempotent and atomic: reapplying a batch ID is a no-op, and a job that fails midway
leaves the tables unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.operators import totals
from riskloom.operators.features import impute_measures
from riskloom.operators.scoring import RiskModel, latest_decisions
from riskloom.operators.vocabulary import fit_vocabulary
from riskloom.schema import CATEGORY_COL, CHANNEL_COL, CUSTOMER_ID_COL, REQUESTS_SCHEMA
from riskloom.session import run_concurrently, ensure_min_partitions
from riskloom.sources.models import load_model
from riskloom.sources.state import UpsertTable, VersionedState, StateUpdate
from riskloom.sources.storage import join_path
from riskloom.sources.tables import read_table, read_transactions


def refresh_features(
    spark: SparkSession, source: str, batch_id: str, output: str
) -> DataFrame:
    """Update ``features`` with one batch of transactions, without rereading earlier batches."""
    state = VersionedState(spark, output)
    apply_incremental_load(
        state, batch_id, read_transactions(spark, source, totals.FEATURE_INPUT_COLS)
    )
    return state.read("features")


def apply_incremental_load(
    state: VersionedState, batch_id: str, batch_df: DataFrame
) -> bool:
    """Update ``features`` and the ``vocabulary`` that names the elements of its count arrays.

    Two state tables summarize all earlier transactions per customer: ``totals`` and ``usage``.
    ``usage`` covers every category and channel, since any category may later enter the top five.
    Each batch shifts the snapshot and the medians, so all customers' features are rewritten.
    """
    spark = batch_df.sparkSession

    def update_metrics(update: StateUpdate) -> DataFrame:
        totals_df = update.merge(
            "totals", totals.aggregate_customer_totals(batch_df), totals.merge_totals
        )
        return impute_measures(totals.compute_customer_metrics(totals_df))

    def update_counts(update: StateUpdate) -> DataFrame:
        usage_df = update.merge(
            "usage",
            _aggregate_usage_counts(batch_df.withColumn("rows", lit(1))),
            _aggregate_usage_counts,
        )
        vocabulary = fit_vocabulary(usage_df, col("rows"))
        update.write("vocabulary", vocabulary.as_table(spark))
        return vocabulary.count_usage(usage_df)

    def update_features(update: StateUpdate) -> None:
        metrics_df, counts_df = run_concurrently(
            spark, [lambda: update_metrics(update), lambda: update_counts(update)]
        )
        update.write("features", metrics_df.join(counts_df, CUSTOMER_ID_COL))

    return state.apply(batch_id, update_features)


def upsert_decisions(
    spark: SparkSession, source: str, batch_id: str, model: str, output: str
) -> DataFrame:
    """Score a request batch and keep each customer's latest decision, regardless of batch order."""
    decisions_table = get_decisions_table(spark, output)
    requests = read_table(spark, source, REQUESTS_SCHEMA)
    apply_request_batch(decisions_table, batch_id, load_model(spark, model), requests)
    return decisions_table.read()


def get_decisions_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table that ``upsert_decisions`` maintains under ``output``."""
    return UpsertTable(spark, join_path(output, "decisions"), latest_decisions)


def apply_request_batch(
    decisions_table: UpsertTable, batch_id: str, model: RiskModel, requests: DataFrame
) -> bool:
    """Score a batch and upsert its decisions, updating existing rows only with newer decisions."""
    return decisions_table.upsert(
        batch_id, latest_decisions(model.answer(ensure_min_partitions(requests)))
    )


def _aggregate_usage_counts(rows: DataFrame) -> DataFrame:
    grouping_sets = [[CUSTOMER_ID_COL, CATEGORY_COL], [CUSTOMER_ID_COL, CHANNEL_COL]]
    return rows.groupingSets(
        grouping_sets, CUSTOMER_ID_COL, CATEGORY_COL, CHANNEL_COL
    ).agg(F.sum("rows").alias("rows"))
