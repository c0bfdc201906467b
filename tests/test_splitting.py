"""Tests for stratified splits, cross-validation folds and class weights."""

import math
from collections import Counter

import pytest

from riskloom.operators import splitting
from riskloom.plans.training import split_customers
from riskloom.queries import inputs
from riskloom.queries import training as queries
from tests.support import (
    assert_same_rows,
    assert_same_table,
    pairwise_auc,
    get_physical_plan,
    to_row_tuples,
)


def customers(spark, num_negatives, num_positives):
    return spark.range(num_negatives + num_positives).selectExpr(
        "format_string('c%06d', id) AS CustomerId",
        f"int(id < {num_positives}) AS is_high_risk",
    )


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ((1, 1), (1, 0)),
        ((1, 2), (0, 1)),
        ((7, 0), (2, 0)),
        ((7, 7), (2, 1)),
        ((98, 3), (20, 1)),
        ((33_334, 16_667), (6_667, 3_334)),
        ((0, 0), (0, 0)),
    ],
)
def test_stratified_split_has_exact_test_counts_and_balanced_folds(
    spark, sizes, quotas
):
    split_df = splitting.stratified_split(customers(spark, *sizes))
    counts = Counter(to_row_tuples(split_df.select("is_high_risk", "split", "fold")))
    for label in (0, 1):
        fold_sizes = [counts[label, "train", fold] for fold in range(5)]
        assert counts[label, "test", None] == quotas[label]
        assert sum(fold_sizes) == sizes[label] - quotas[label]
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_split_is_independent_of_partitioning_and_id_order_and_avoids_shuffle(spark):
    df = customers(spark, 3_000, 1_500)
    split_df = splitting.stratified_split(df)
    assert "Exchange" not in get_physical_plan(split_df)
    assert_same_table(splitting.stratified_split(df.repartition(5)), split_df)
    is_test = [
        split == "test"
        for _, split in sorted(to_row_tuples(split_df.select("CustomerId", "split")))
    ]
    assert pairwise_auc(is_test, range(4_500)) == pytest.approx(0.5, abs=0.04)
    assert not splitting.stratified_split(df, seed=1).exceptAll(split_df).isEmpty()


def test_hash_split_assignments_are_stable_as_table_grows(spark):
    initial_rows = set(
        to_row_tuples(splitting.hash_split(customers(spark, 500, 4_000)))
    )
    expanded_rows = set(
        to_row_tuples(splitting.hash_split(customers(spark, 9_000, 4_000)))
    )
    assert initial_rows <= expanded_rows
    for label, size in ((0, 9_000), (1, 4_000)):
        holdout_count = sum(row[1:] == (label, "test") for row in expanded_rows)
        assert abs(holdout_count - size / 5) <= 1 + 2 * math.sqrt(size)


def test_weights_balance_classes_and_sum_to_row_count(spark):
    df = customers(spark, 6, 2)
    weighted_df = df.withColumn(
        "weight", splitting.balanced_class_weight(splitting.class_sizes(df))
    )
    assert_same_rows(
        weighted_df.groupBy("is_high_risk").sum("weight"), [(0, 4.0), (1, 4.0)]
    )


@pytest.mark.parametrize("label", [2, None])
def test_stratified_split_rejects_non_binary_labels(table, label):
    df = table([("c1", 0), ("c2", label)], "CustomerId string, is_high_risk int")
    with pytest.raises(Exception, match="is_high_risk must be 0 or 1"):
        splitting.stratified_split(df)


def test_split_job_reports_both_splits_and_matches_fold_query(spark, small, tmp_path):
    split_df = split_customers(
        spark, inputs.location(small, "labelled_customers"), str(tmp_path)
    )
    assert_same_table(split_df, queries.stratified_folds(spark, small))
    assert_same_table(split_df.drop("fold"), queries.stratified_split(spark, small))
    report_by_split = {
        row.split: row for row in spark.read.parquet(f"{tmp_path}/report").collect()
    }
    assert report_by_split["test"].customers == math.ceil(split_df.count() / 5)
    assert report_by_split["test"].high_risk_pct == pytest.approx(
        report_by_split["train"].high_risk_pct, abs=2
    )
