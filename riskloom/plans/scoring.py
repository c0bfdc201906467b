"""Batch jobs that apply a saved model. Each job's ``model`` argument is the model directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, when

from riskloom.functions.names import ExactColumns, disambiguate_column_names
from riskloom.operators import scoring
from riskloom.operators.requests import validate
from riskloom.operators.scoring import DECISION_COLUMNS, RiskModel
from riskloom.operators.totals import (
    FEATURE_INPUT_COLS,
    aggregate_customer_totals,
    merge_totals,
)
from riskloom.plans.ingest import ingest_deliveries
from riskloom.schema import CUSTOMER_ID_COL, REQUESTS_SCHEMA, CORRUPT_RECORD_COL
from riskloom.session import cached, run_concurrently, ensure_min_partitions
from riskloom.sources.models import load_features, load_model
from riskloom.sources.storage import join_path, materialize
from riskloom.sources.tables import (
    read_customers,
    read_table,
    read_transactions,
    write_table,
    write_tables,
)

_REQUEST_METADATA_COLS = ("request_id", "received_at", CUSTOMER_ID_COL)


def validate_requests(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Validate requests, overwriting ``accepted`` (a typed column per feature) and ``quarantine``.

    Returns each request's validation result, with the values of accepted requests in feature order.
    """
    feature_names = [feature.name for feature in load_features(spark, model)]
    validated_df = validate(
        ensure_min_partitions(read_table(spark, source, REQUESTS_SCHEMA)), feature_names
    )
    feature_exprs = [f"features[{position}]" for position in range(len(feature_names))]
    feature_cols = disambiguate_column_names(feature_names)
    with cached(drop_accepted_bodies(validated_df, "features")) as cached_df:
        valid_df = cached_df.filter("accepted")
        typed_df = valid_df.selectExpr(*_REQUEST_METADATA_COLS, *feature_exprs).toDF(
            *_REQUEST_METADATA_COLS, *feature_cols
        )
        tables = {"accepted": typed_df, "quarantine": get_rejected_requests(cached_df)}
        output_dfs = write_tables(tables, output)
    accepted = ExactColumns(output_dfs["accepted"])
    packed_df = accepted.pick(
        _REQUEST_METADATA_COLS,
        {"features": array(*[accepted[name] for name in feature_cols])},
    )
    return union_request_results(packed_df, output_dfs["quarantine"])


def score_requests(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Score logged requests, overwriting ``decisions`` and the ``quarantine`` of invalid ones."""
    requests = ensure_min_partitions(read_table(spark, source, REQUESTS_SCHEMA))
    return union_request_results(
        *score_and_write_requests(load_model(spark, model), requests, output)
    )


def score_and_write_requests(
    model: RiskModel, requests: DataFrame, output: str, partition: str = ""
) -> tuple[DataFrame, DataFrame]:
    """Score the requests once, overwrite both tables (or one partition of each) and return them."""
    with cached(
        drop_accepted_bodies(model.answer(requests), *DECISION_COLUMNS)
    ) as scored_df:
        decisions_df = scored_df.filter("accepted").select(
            *_REQUEST_METADATA_COLS, *DECISION_COLUMNS
        )
        tables = {
            "decisions": decisions_df,
            "quarantine": get_rejected_requests(scored_df),
        }
        output_dfs = write_tables(tables, output, partition)
    return output_dfs["decisions"], output_dfs["quarantine"]


def union_request_results(
    accepted_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Union accepted and quarantined requests, with ``accepted`` and ``errors`` but no ``body``."""
    valid_df = accepted_df.withColumns({"accepted": lit(True), "errors": array()})
    invalid_df = quarantine_df.drop("body").withColumn("accepted", lit(False))
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def score_feature_table(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Score a feature table, regardless of its columns or nulls, and overwrite ``decisions``."""
    decisions_df = load_model(spark, model).decide(read_customers(spark, source))
    return write_table(decisions_df, join_path(output, "decisions"))


def score_transactions(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Score every customer in the transactions and overwrite ``decisions``."""
    transactions = read_transactions(spark, source, FEATURE_INPUT_COLS)
    decisions_df = load_model(spark, model).decide_from_transactions(transactions)
    return write_table(decisions_df, join_path(output, "decisions"))


def changes_after_delivery(
    spark: SparkSession, source: str, delivery: str, model: str, output: str
) -> DataFrame:
    """Ingest a delivery and write the resulting risk label changes to ``changes``.

    The history is aggregated once, and its totals are reused for both the old and new decisions.
    """
    risk_model = load_model(spark, model)
    vocabulary = risk_model.vocabulary
    history_df = read_transactions(spark, source, FEATURE_INPUT_COLS)
    old_totals, delivery_df = run_concurrently(
        spark,
        [
            lambda: materialize(aggregate_customer_totals(history_df, vocabulary)),
            lambda: ingest_deliveries(spark, delivery, output),
        ],
    )
    new_totals = materialize(
        merge_totals(
            old_totals.union(aggregate_customer_totals(delivery_df, vocabulary)),
            vocabulary,
        )
    )
    changes_df = scoring.decision_changes(
        risk_model.decide_from_totals(old_totals),
        risk_model.decide_from_totals(new_totals),
    )
    return write_table(changes_df, join_path(output, "changes"))


def drop_accepted_bodies(validated_df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the output columns, setting ``body`` to null for accepted requests.

    Accepted bodies make up most of the input and are not worth caching. For corrupt records, the
    raw text is used as the body.
    """
    body = (
        coalesce(CORRUPT_RECORD_COL, "body")
        if CORRUPT_RECORD_COL in validated_df.columns
        else col("body")
    )
    rejected_body = when(~col("accepted"), body).alias("body")
    return validated_df.select(
        *_REQUEST_METADATA_COLS, "accepted", "errors", rejected_body, *result_cols
    )


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return rejected requests with their bodies and errors, for the quarantine table."""
    return validated_df.filter(~col("accepted")).select(
        *_REQUEST_METADATA_COLS, "body", "errors"
    )
