"""Tests for customer features on synthetic transactions and the jobs that write them."""

import datetime
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from riskloom.operators import features, totals
from riskloom.operators.features import FeatureState
from riskloom.operators.history import monthly_rfm
from riskloom.operators.vocabulary import Vocabulary, fit_vocabulary
from riskloom.plans import features as jobs
from riskloom.queries import inputs
from riskloom.schema import MissingColumnsError
from riskloom.sources.models import load_feature_state, save_feature_state
from tests.support import (
    assert_same_rows,
    assert_same_table,
    with_read_counter,
    get_physical_plan,
    to_row_tuples,
    parse_utc,
)

SPENDING_SCHEMA = "TransactionId string, CustomerId string, TransactionStartTime timestamp, Amount double"


def test_rfm_features_handle_missing_values(odd_transactions):
    log = math.log
    assert_same_rows(
        features.rfm_features(odd_transactions),
        [
            ("c1", 0, 3, 600.0, 200.0, 100.0, log(601), log(4)),
            ("c2", 0, 1, 50.0, 50.0, 0.0, log(51), log(2)),
            ("c3", 5, 2, -30.0, -15.0, math.sqrt(1250), None, log(3)),
            ("c4", 7, 1, 20.0, 20.0, 0.0, log(21), log(2)),
            ("c5", 0, 1, 0.0, 0.0, 0.0, 0.0, log(2)),
        ],
    )


def test_fraud_rate_is_null_for_customer_without_fraud_flags(odd_transactions):
    assert_same_rows(
        features.fraud_features(odd_transactions).filter("CustomerId IN ('c1', 'c5')"),
        [("c1", 1, 1 / 3, 3), ("c5", 0, None, 0)],
    )


def test_vocabulary_breaks_ties_lexicographically_and_counts_null_customer_rows(
    odd_transactions,
):
    assert fit_vocabulary(odd_transactions) == Vocabulary(
        ("airtime", "financial_services", "data_bundles", "movies", "tv"),
        ("ChannelId_2", "ChannelId_3", "channelid_3", "kiosk.`v2`"),
    )


def test_null_features_are_imputed_with_median_across_customers(odd_transactions):
    rows = features.packed(features.customer_features(odd_transactions)).collect()
    by_customer = {row.CustomerId: row for row in rows}
    assert by_customer["c3"].monetary_log == pytest.approx(
        (math.log(21) + math.log(51)) / 2
    )
    assert by_customer["c5"].fraud_rate == pytest.approx(1 / 6)
    assert (by_customer["c1"].products, by_customer["c1"].channels) == (
        [2, 1, 0, 0, 0],
        [1, 2, 0, 0],
    )
    assert (by_customer["c4"].products, by_customer["c4"].channels) == (
        [0, 0, 1, 0, 0],
        [0, 0, 0, 2],
    )


def test_features_handle_all_null_timestamp_category_channel_and_flag(odd_transactions):
    sparse_df = odd_transactions.filter("CustomerId = 'c5'").replace(
        "ChannelId_3", None
    )
    expected = [("c5", 0, 1, 0.0, 0.0, 0.0, 0.0, math.log(2), 0, 0.0, 0, [], [])]
    assert_same_rows(features.packed(features.customer_features(sparse_df)), expected)
    state = FeatureState.fit(sparse_df)
    assert state.snapshot_micros is None
    assert set(to_row_tuples(state.transform(odd_transactions).select("recency"))) == {
        (0.0,)
    }
    assert (
        features.product_counts(sparse_df).isEmpty()
        and features.channel_counts(sparse_df).isEmpty()
    )


def test_empty_input_returns_no_customers(odd_transactions):
    empty_df = odd_transactions.filter("Amount < -1000")
    assert features.scale_measures(features.customer_features(empty_df)).isEmpty()
    assert monthly_rfm(empty_df).isEmpty()


def test_high_cardinality_channels_are_counted_in_long_format(spark):
    num_channels = 1_001
    df = spark.range(num_channels).selectExpr(
        "string(id % 2) AS CustomerId",
        "string(id) AS ChannelId",
        "'tv' AS ProductCategory",
    )
    sorted_channels = sorted(map(str, range(num_channels)))
    expected = [
        (str(customer), channel, position, int(int(channel) % 2 == customer))
        for customer in (0, 1)
        for position, channel in enumerate(sorted_channels, start=1)
    ]
    assert_same_rows(features.channel_counts(df), expected)


def test_high_cardinality_channels_are_pivoted_in_single_scan(spark):
    df = spark.range(3_000).selectExpr(
        "string(id) AS TransactionId",
        "string(id % 3) AS CustomerId",
        "timestamp_seconds(id) AS TransactionStartTime",
        "1D AS Amount",
        "'tv' AS ProductCategory",
        "string(id % 1500) AS ChannelId",
        "0 AS FraudResult",
    )
    instrumented_df, rows_read = with_read_counter(df)
    wide_df = features.customer_features(instrumented_df)
    sorted_channels = sorted(map(str, range(1_500)))
    assert wide_df.columns[12:] == [f"channel_{name}" for name in sorted_channels]
    expected = [
        (str(customer), [2 * (int(name) % 3 == customer) for name in sorted_channels])
        for customer in range(3)
    ]
    assert_same_rows(
        features.packed(wide_df).select("CustomerId", "channels"), expected
    )
    assert rows_read.value == 3_000
    totals_df = totals.aggregate_customer_totals(
        df, Vocabulary.of_features(wide_df.columns)
    )
    assert_same_rows(totals_df.select("CustomerId", "channels"), expected)


def test_merged_totals_match_full_aggregation_with_large_means(odd_transactions):
    df = odd_transactions.withColumn("Amount", col("Amount") + 1e9)
    vocabulary = fit_vocabulary(df)
    in_first_batch = col("Value").isin(100, 300, 40, 20, 999).eqNullSafe(True)
    first_df, second_df = (
        totals.aggregate_customer_totals(df.filter(condition), vocabulary)
        for condition in (in_first_batch, ~in_first_batch)
    )
    merged_df = totals.merge_totals(first_df.union(second_df), vocabulary)
    assert_same_table(merged_df, totals.aggregate_customer_totals(df, vocabulary))


def test_reloaded_state_is_applied_without_refitting(spark, odd_transactions, tmp_path):
    state = FeatureState.fit(odd_transactions)
    save_feature_state(spark, state, str(tmp_path))
    assert load_feature_state(spark, str(tmp_path)) == state

    new_df = odd_transactions.filter("TransactionId = 't04'").withColumns(
        {
            "TransactionStartTime": lit(parse_utc("2024-01-10 02:00")),
            "ChannelId": lit("new"),
        }
    )
    (row,) = features.packed(state.transform(new_df)).collect()
    recency_stats = state.features[0]
    assert row.recency == pytest.approx((-1 - recency_stats.mean) / recency_stats.scale)
    assert (row.products, row.channels) == ([1, 0, 0, 0, 0], [0, 0, 0, 0])


def test_transform_uses_one_pruned_scan_and_one_shuffle(spark, small):
    transactions_df = inputs.read_raw_transactions(spark, small)
    plan = get_physical_plan(
        FeatureState.fit(transactions_df).transform(transactions_df)
    )
    assert (plan.count("Exchange"), plan.count("FileScan")) == (1, 1)
    assert "partial_" in plan and "Python" not in plan and "Value#" not in plan


def test_snapshot_time_reuses_exchange_instead_of_rescanning(spark, small):
    transactions_df = inputs.read_raw_transactions(spark, small)
    raw_features_df = features.aggregate_raw_features(
        transactions_df, Vocabulary(("tv",), ("web",))
    )
    for result_df in (features.rfm_features(transactions_df), raw_features_df):
        result_df.collect()
        final_plan = get_physical_plan(result_df).partition("\n+- == Initial Plan")[0]
        assert "ReusedExchange" in final_plan


def test_feature_job_overwrites_only_its_own_table(
    spark, small, odd_transactions, tmp_path
):
    odd_transactions.drop("Value", "LoadDate").write.parquet(f"{tmp_path}/in")
    jobs.build_features(
        spark, inputs.location(small, "raw_transactions"), f"{tmp_path}/out"
    )
    (tmp_path / "out" / "notes.txt").touch()
    written_df = jobs.build_features(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert (tmp_path / "out" / "notes.txt").exists()
    assert_same_table(written_df, features.customer_features(odd_transactions))
    header = next((tmp_path / "out").glob("features/*.csv")).read_text().splitlines()[0]
    assert header.endswith("channel_ChannelId_3,channel_channelid_3,channel_kiosk.`v2`")


def test_feature_job_reports_missing_column(spark, odd_transactions, tmp_path):
    odd_transactions.drop("ChannelId").write.parquet(f"{tmp_path}/in")
    with pytest.raises(MissingColumnsError, match="ChannelId"):
        jobs.build_features(spark, f"{tmp_path}/in", f"{tmp_path}/out")


@pytest.fixture
def three_months(table):
    """Return synthetic transactions for January, February and April; customer a has none in February."""
    return table(
        [
            ("t1", "a", parse_utc("2024-01-05 00:00"), 10.0),
            ("t2", "a", parse_utc("2024-01-31 23:30"), 30.0),
            ("t3", "b", parse_utc("2024-02-01 00:00"), math.nan),
            ("t4", None, parse_utc("2024-02-20 00:00"), 1.0),
            ("t5", "a", parse_utc("2024-04-02 00:00"), -41.0),
            ("t6", "b", parse_utc("2024-04-09 00:00"), 7.0),
            ("t7", "c", None, 1.0),
        ],
        SPENDING_SCHEMA,
    )


def test_monthly_rfm_matches_cumulative_rfm_features(three_months):
    expected = []
    for month in (1, 2, 4):
        cumulative_df = three_months.filter(
            col("TransactionStartTime") < parse_utc(f"2024-0{month + 1}-01")
        )
        rfm_rows = to_row_tuples(features.rfm_features(cumulative_df))
        expected += [(datetime.date(2024, month, 1), *row) for row in rfm_rows]
    assert_same_rows(monthly_rfm(three_months), expected)


def test_month_filter_is_pushed_down_to_scan(spark, small):
    filtered_df = jobs.filter_through_month(
        inputs.read_raw_transactions(spark, small), datetime.date(2023, 12, 9)
    )
    assert "LessThan(TransactionStartTime,2024-01-01" in get_physical_plan(filtered_df)


def test_single_month_backfill_overwrites_only_that_month(
    spark, three_months, tmp_path
):
    three_months.write.parquet(f"{tmp_path}/first")
    three_months.withColumn("Amount", lit(1.0)).write.parquet(f"{tmp_path}/second")
    output = f"{tmp_path}/history"
    february = datetime.date(2024, 2, 9)
    jobs.backfill_monthly_rfm(spark, f"{tmp_path}/first", output)
    history_df = jobs.backfill_monthly_rfm(
        spark, f"{tmp_path}/second", output, february
    )
    customer_a_df = history_df.filter("CustomerId = 'a'").select(
        F.month("month_start"), "monetary"
    )
    assert_same_rows(customer_a_df, [(1, 40.0), (2, 2.0), (4, -1.0)])


def test_aggregation_parallelism_scales_with_input_size(spark, tmp_path, monkeypatch):
    spark.range(60_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS TransactionId",
        "concat('c', id % 500) AS CustomerId",
        "timestamp_seconds(id) AS TransactionStartTime",
        "1.0D AS Amount",
        "'airtime' AS ProductCategory",
        "concat('agent_', id DIV 1500) AS ChannelId",
        "0 AS FraudResult",
    ).write.option("parquet.block.size", 8_000).parquet(str(tmp_path / "transactions"))
    transactions_df = spark.read.parquet(str(tmp_path / "transactions"))
    original_materialize = features.materialize
    recorded_stats = []

    def get_partition_stats() -> tuple[int, int]:
        partition_sizes = (
            transactions_df.groupBy(spark_partition_id()).count().collect()
        )
        return max(row_count for _, row_count in partition_sizes), int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def spy_materialize(df):
        recorded_stats.append(get_partition_stats())
        return original_materialize(df)

    monkeypatch.setattr(features, "_GROUPED_SPLIT_BYTES", 40_000, raising=False)
    monkeypatch.setattr(features, "materialize", spy_materialize)
    initial_stats = get_partition_stats()
    customers_df = features.packed(features.customer_features(transactions_df))
    max_partition_rows, shuffle_partitions = recorded_stats[0]
    assert max_partition_rows <= 2_000 and shuffle_partitions >= 30
    assert get_partition_stats() == initial_stats
    assert [row.channels for row in customers_df.collect()] == [[3] * 40] * 500
