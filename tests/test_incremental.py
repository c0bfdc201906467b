"""Tests that incrementally updated tables match a full recomputation."""

import json

import pytest
from pyspark.sql.functions import expr

from riskloom.operators import features
from riskloom.plans import incremental
from riskloom.schema import CUSTOMER_METRICS, REQUESTS_SCHEMA
from riskloom.sources import state
from riskloom.sources.models import load_model
from riskloom.sources.state import VersionedState
from tests.support import assert_same_rows, assert_same_table, to_row_tuples, parse_utc


def test_incremental_features_match_full_recompute_after_each_load(
    spark, odd_transactions, tmp_path
):
    load_id_col = expr(
        "CASE WHEN Amount IN (200, 10, 20) THEN 0 WHEN Amount < 999 THEN 1 ELSE 2 END"
    )
    for load_id, num_loads in ((0, 1), (1, 2), (2, 3), (1, 3)):
        input_path = f"{tmp_path}/load"
        odd_transactions.filter(load_id_col == load_id).write.mode("overwrite").parquet(
            input_path
        )
        features_df = incremental.refresh_features(
            spark, input_path, str(load_id), f"{tmp_path}/out"
        )
        cumulative_df = odd_transactions.filter(load_id_col < num_loads)
        assert_same_table(
            features_df, features.packed(features.customer_features(cumulative_df))
        )
    vocabulary = VersionedState(spark, f"{tmp_path}/out").read("vocabulary").first()
    assert vocabulary.products[:2] == ["airtime", "financial_services"]


def test_interrupted_load_is_applied_exactly_once_on_retry(
    spark, odd_transactions, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    state_store = VersionedState(spark, str(tmp_path))
    incremental.apply_incremental_load(state_store, "first", odd_transactions)
    features_before = state_store.read("features").toArrow()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(state, "create_marker", raise_interrupted)
        incremental.apply_incremental_load(state_store, "second", odd_transactions)
    assert_same_table(state_store.read("features"), features_before)
    incremental.apply_incremental_load(state_store, "second", odd_transactions)
    expected_df = features.customer_features(odd_transactions.union(odd_transactions))
    assert_same_table(state_store.read("features"), features.packed(expected_df))


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 1, 0)])
def test_upsert_keeps_latest_valid_request_in_any_batch_order(
    spark, small, table, tmp_path, order
):
    def make_request(request_id, day, customer_id, valid=True):
        body = (
            json.dumps(dict.fromkeys(CUSTOMER_METRICS, request_id * 20))
            if valid
            else "{}"
        )
        return request_id, parse_utc(f"2024-07-0{day}"), customer_id, body

    batches = [
        [make_request(1, 5, "a"), make_request(2, 1, "b"), make_request(3, 9, None)],
        [make_request(4, 2, "a"), make_request(5, 1, "b"), make_request(1, 5, "a")],
        [
            make_request(6, 9, "a", valid=False),
            make_request(7, 1, "c", valid=False),
            make_request(8, 1, "A"),
        ],
    ]
    input_path = f"{tmp_path}/in"
    output_path = f"{tmp_path}/out"
    for batch_id in order:
        table(batches[batch_id], REQUESTS_SCHEMA).write.mode("overwrite").parquet(
            input_path
        )
        decisions_df = incremental.upsert_decisions(
            spark, input_path, str(batch_id), small, output_path
        )
    assert_same_rows(
        decisions_df.select("CustomerId", "request_id"), [("a", 1), ("b", 5), ("A", 8)]
    )
    scored_df = load_model(spark, small).answer(
        table(sum(batches, []), REQUESTS_SCHEMA)
    )
    assert set(to_row_tuples(decisions_df)) <= set(
        to_row_tuples(scored_df.select(decisions_df.columns))
    )
