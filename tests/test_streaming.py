"""Tests that streaming jobs match their batch equivalents across restarts and replayed batches."""

import csv
import io
import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from riskloom.operators import features, profiling, scoring
from riskloom.operators.forest import Forest
from riskloom.operators.preprocessing import Feature
from riskloom.queries import inputs
from riskloom.schema import CUSTOMER_METRICS, REQUESTS_SCHEMA, MissingColumnsError
from riskloom.sources.models import ModelNotFoundError, load_model, save_model
from riskloom.sources.state import VersionedState
from riskloom.sources.tables import write_csv
from riskloom.streaming import requests, transactions
from riskloom.streaming.runner import StreamRunner, read_append_table
from tests.support import CSV_HEADER, assert_same_rows, assert_same_table


class CrashingStreamRunner(StreamRunner):
    """Runner that fails after writing a batch's output but before Spark commits the batch."""

    def start(self, stream, process_batch, output, mode="append"):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError

        return super().start(stream, process_then_crash, output, mode)


def deliver_batches_with_crash(df, input_dir, start_query):
    """Write the rows in three batches, crashing once, and yield the cumulative input after each."""
    bucket = pmod(xxhash64(*df.columns, "copy"), lit(3))
    df = df.withColumn("copy", monotonically_increasing_id())
    for batch_index in range(3):
        df.filter(bucket == batch_index).drop("copy").write.mode("append").parquet(
            input_dir
        )
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                start_query(CrashingStreamRunner(once=True)).awaitTermination()
        start_query(StreamRunner(once=True)).awaitTermination()
        yield df.sparkSession.read.parquet(input_dir)


@pytest.fixture
def folders(tmp_path):
    return f"{tmp_path}/in", f"{tmp_path}/out"


def test_late_rows_update_daily_volume_by_event_date(spark, small, folders):
    def start_query(runner):
        return transactions.track_daily_volume(spark, *folders, runner)

    for input_df in deliver_batches_with_crash(
        inputs.read_raw_transactions(spark, small), folders[0], start_query
    ):
        actual_df = VersionedState(spark, folders[1]).read("daily_volume")
        assert_same_table(
            actual_df, profiling.daily_volume(input_df, "TransactionStartTime")
        )


def test_metrics_stay_current_for_active_and_inactive_customers(
    spark, odd_transactions, folders
):
    def start_query(runner):
        return transactions.track_customer_measures(spark, *folders, runner)

    for input_df in deliver_batches_with_crash(
        odd_transactions, folders[0], start_query
    ):
        expected_df = features.rfm_features(input_df).join(
            features.fraud_features(input_df), "CustomerId"
        )
        actual_df = transactions.read_customer_metrics(spark, folders[1])
        assert_same_table(actual_df.drop("last_time"), expected_df)


def test_decisions_match_batch_job_after_each_micro_batch(spark, small, folders):
    def start_query(runner):
        return transactions.rescore_customers(
            spark, folders[0], small, folders[1], runner
        )

    model = load_model(spark, small)
    for input_df in deliver_batches_with_crash(
        inputs.read_raw_transactions(spark, small), folders[0], start_query
    ):
        actual_df = VersionedState(spark, folders[1]).read("decisions")
        assert_same_table(actual_df, model.decide_from_transactions(input_df))


def test_rescoring_rejects_restart_with_different_count_features(
    spark, small, odd_transactions, folders
):
    input_dir, output_dir = folders
    odd_transactions.write.parquet(input_dir)
    transactions.rescore_customers(
        spark, input_dir, small, output_dir, StreamRunner(True)
    ).awaitTermination()
    model = load_model(spark, small)
    incompatible_model = replace(
        model, features=[*model.features[:-1], Feature("channel_new")]
    )
    save_model(spark, incompatible_model, f"{output_dir}/model")
    with pytest.raises(ValueError, match="other categories or channels"):
        transactions.rescore_customers(
            spark, input_dir, f"{output_dir}/model", output_dir
        )


def test_running_stream_processes_new_files(spark, odd_transactions, folders):
    odd_transactions.write.parquet(folders[0])
    query = transactions.track_customer_measures(spark, *folders)
    try:
        query.processAllAvailable()
        odd_transactions.write.mode("append").parquet(folders[0])
        query.processAllAvailable()
    finally:
        query.stop()
    metrics_df = transactions.read_customer_metrics(spark, folders[1])
    assert metrics_df.filter("CustomerId = 'c1'").first().frequency == 6


def test_each_request_is_processed_exactly_once(spark, small, folders):
    def start_query(runner):
        return requests.answer_requests(spark, folders[0], small, folders[1], runner)

    model = load_model(spark, small)
    for input_df in deliver_batches_with_crash(
        inputs.score_requests(spark, small), folders[0], start_query
    ):
        results_df = requests.read_request_results(spark, folders[1])
        assert_same_table(results_df, model.answer(input_df).select(results_df.columns))
    assert "body" in read_append_table(spark, folders[1], "quarantine").columns


def test_retried_requests_are_deduplicated_across_batches(spark, small, folders):
    def start_query(runner):
        return requests.monitor_decisions(spark, folders[0], small, folders[1], runner)

    model = load_model(spark, small)
    requests_df = inputs.score_requests(spark, small)
    for input_df in deliver_batches_with_crash(
        requests_df.union(requests_df), folders[0], start_query
    ):
        expected_df = scoring.hourly_decision_counts(model.answer(input_df.distinct()))
        assert_same_table(
            VersionedState(spark, folders[1]).read("hourly_counts"), expected_df
        )


def test_each_landing_file_is_ingested_once(spark, tmp_path, folders):
    (tmp_path / "in").mkdir()
    # Synthetic files, each with a duplicated valid row and a truncated row.
    content = "\n".join(
        [CSV_HEADER, "t1,c1,,5,5,tv,web,0", "t1,c1,,5,5,tv,web,0", "t2,c"]
    )
    for name in ("a.csv", "b.csv"):
        (tmp_path / "in" / name).write_text(content)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            transactions.ingest_deliveries(
                spark, *folders, CrashingStreamRunner(True)
            ).awaitTermination()
        transactions.ingest_deliveries(
            spark, *folders, StreamRunner(once=True)
        ).awaitTermination()
    ingested_df = read_append_table(spark, folders[1], "transactions").select(
        "file_name", "Amount"
    )
    assert_same_rows(ingested_df, [("a.csv", 5.0), ("b.csv", 5.0)] * 2)
    expected_rejects = [(name, "t2,c", "malformed") for name in ("a.csv", "b.csv")]
    assert_same_rows(
        read_append_table(spark, folders[1], "quarantine"), expected_rejects
    )


def test_transaction_stream_supports_csv_input(spark, odd_transactions, folders):
    write_csv(odd_transactions.drop("LoadDate"), folders[0])
    runner = StreamRunner(once=True, files_per_batch=2, file_format="csv")
    transactions.track_daily_volume(spark, *folders, runner).awaitTermination()
    expected_df = profiling.daily_volume(odd_transactions, "TransactionStartTime")
    assert_same_table(
        VersionedState(spark, folders[1]).read("daily_volume"), expected_df
    )


def make_request_record(file_format: str, request_id: int | str) -> str:
    """Return a synthetic CSV or JSON request record with a multiline body."""
    body = json.dumps(dict.fromkeys(CUSTOMER_METRICS, 1), indent=1)
    values = [request_id, "2024-07-01T10:00:00Z", "c1", body]
    if file_format == "json":
        return json.dumps(dict(zip(REQUESTS_SCHEMA.names, values)))
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().strip()


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_malformed_records_are_quarantined_as_raw_text(
    spark, small, tmp_path, folders, file_format
):
    def start_query(runner_cls):
        runner = runner_cls(once=True, file_format=file_format)
        return requests.answer_requests(spark, folders[0], small, folders[1], runner)

    # Deliberately malformed: one record truncated inside its body, and one with a non-numeric ID.
    valid_record = make_request_record(file_format, 2)
    malformed = [
        valid_record[: valid_record.index("{", 1) + 1],
        make_request_record(file_format, "x"),
    ]
    header = [",".join(REQUESTS_SCHEMA.names)] if file_format == "csv" else []
    lines = [
        *header,
        make_request_record(file_format, 1),
        malformed[0],
        make_request_record(file_format, 3),
        malformed[1],
    ]
    (tmp_path / "in").mkdir()
    for name in "ab":
        (tmp_path / "in" / f"{name}.{file_format}").write_text("\n".join(lines))
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            start_query(CrashingStreamRunner).awaitTermination()
        start_query(StreamRunner).awaitTermination()
    decisions_df = read_append_table(spark, folders[1], "decisions").select(
        "request_id"
    )
    assert_same_rows(decisions_df, [(1,), (3,)] * 2)
    quarantine_df = read_append_table(spark, folders[1], "quarantine").select(
        "body", "errors"
    )
    assert_same_rows(quarantine_df, [(record, ["body"]) for record in malformed] * 2)


def test_truncated_row_is_quarantined_and_columns_are_mapped_by_header(
    spark, tmp_path, folders
):
    (tmp_path / "in").mkdir()
    # Synthetic transactions; the second is truncated in its Amount field.
    (tmp_path / "in" / "a.csv").write_text(
        f"{CSV_HEADER}\r\nt1,c1,,5,6,tv,web,0\r\nt2,c1,,12\n"
    )
    reordered_header = CSV_HEADER.replace("Amount,Value", "Value,Amount")
    (tmp_path / "in" / "b.csv").write_text(
        f"{reordered_header}\nt3,c1,,30,20,tv,web,0\n"
    )
    runner = StreamRunner(once=True, file_format="csv")
    transactions.track_customer_measures(spark, *folders, runner).awaitTermination()
    assert transactions.read_customer_metrics(spark, folders[1]).first().monetary == 25
    quarantine_df = read_append_table(spark, folders[1], "quarantine").select(
        "unreadable_record"
    )
    assert_same_rows(quarantine_df, [("t2,c1,,12",)])


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_missing_column_raises_error(
    spark, odd_transactions, tmp_path, folders, file_format
):
    def append_file(df, input_dir):
        df.coalesce(1).write.save(input_dir, file_format, "append", header=True)

    runner = StreamRunner(file_format=file_format)
    append_file(odd_transactions.drop("Amount"), f"{tmp_path}/early")
    with pytest.raises(MissingColumnsError, match="Amount"):
        transactions.track_customer_measures(
            spark, f"{tmp_path}/early", folders[1], runner
        )

    append_file(odd_transactions, folders[0])
    query = transactions.track_customer_measures(spark, *folders, runner)
    append_file(odd_transactions.drop("Amount"), folders[0])
    with pytest.raises(StreamingQueryException, match=r"lacks the columns \W+Amount"):
        query.awaitTermination(120)


def test_stream_scores_with_million_node_model_and_rocksdb_state(
    spark, small, tmp_path, folders
):
    node_ids = np.arange(2**20 - 1)
    left_ids = np.where(node_ids < 2**19 - 1, 2 * node_ids + 1, node_ids)
    links = {
        "node_id": node_ids,
        "left_id": left_ids,
        "right_id": left_ids + (left_ids != node_ids),
    }
    values = {
        "feature_no": node_ids % 19,
        "threshold": node_ids % 3 - 1.0,
        "probability": node_ids % 5 / 4,
    }
    forest = Forest.of_nodes(pa.table({"tree_id": 0 * node_ids, **links, **values}))
    model = replace(load_model(spark, small), classifier=forest)
    input_dir = f"{tmp_path}/in"
    save_model(spark, model, f"{tmp_path}/model")
    inputs.score_requests(spark, small).distinct().write.parquet(input_dir)

    query = requests.monitor_decisions(
        spark, input_dir, f"{tmp_path}/model", folders[1], StreamRunner(True)
    )
    query.awaitTermination()
    expected_df = scoring.hourly_decision_counts(
        model.answer(spark.read.parquet(input_dir))
    )
    assert_same_table(
        VersionedState(spark, folders[1]).read("hourly_counts"), expected_df
    )
    assert "rocksdb" in str(query.lastProgress)


def test_stream_does_not_start_when_model_is_missing(spark, tmp_path, folders):
    with pytest.raises(ModelNotFoundError):
        requests.answer_requests(spark, folders[0], str(tmp_path), folders[1])
    assert not spark.streams.active
