"""Tests for imputation, standardization and feature alignment."""

import math

import numpy as np

from riskloom.operators import preprocessing
from riskloom.operators.preprocessing import Feature
from riskloom.queries import preprocessing as queries
from tests.support import assert_same_rows, assert_same_table, to_row_tuples, run_sql


def test_fill_missing_imputes_median_or_zero_for_all_null_column(table):
    missing_values = [None, math.nan, math.inf, -math.inf]
    df = table(
        [(value, None) for value in [1.0, 2.0, 3.0, 10.0, *missing_values]],
        "x double, none int",
    )
    imputed_df = preprocessing.fill_missing(
        df, preprocessing.fit_medians(df, df.columns)
    )
    assert_same_rows(
        imputed_df, [(value, 0.0) for value in [1.0, 2.0, 3.0, 10.0, *[2.5] * 4]]
    )
    reimputed_df = preprocessing.fill_missing(
        imputed_df, preprocessing.fit_medians(imputed_df, df.columns)
    )
    assert_same_table(reimputed_df, imputed_df)


def test_scaling_uses_population_stddev_and_skips_missing_values(table):
    df = table([(1.0,), (3.0,), (math.inf,), (None,)], "x double")
    scaled_df = preprocessing.standardize(df, preprocessing.fit_scaling(df, ["x"]))
    assert_same_rows(scaled_df, [(-1.0,), (1.0,), (None,), (None,)])


def test_constant_column_scales_to_exactly_zero(table):
    df = table([(0.1,)] * 1_000, "x double")
    scaled_df = preprocessing.standardize(df, preprocessing.fit_scaling(df, ["x"]))
    assert set(to_row_tuples(scaled_df)) == {(0,)}


def test_scaling_is_fitted_after_imputation_and_skips_count_columns(table):
    df = table(
        [(0.0, 1), (4.0, 2), (None, 9), (None, 9)], "recency double, product_tv long"
    )
    recency, product = preprocessing.fit_features(df, df.columns)
    assert np.allclose(
        [recency.median, recency.mean, recency.scale], [2, 2, math.sqrt(2)]
    )
    assert product == Feature("product_tv", 5.5, 0.0, 1.0)


def test_align_is_case_sensitive_and_preserves_missing_values(table):
    df = table([("c1", 7, math.nan, 1)], "key string, B int, a double, extra int")
    aligned_df = preprocessing.align(
        df, [Feature("a", 5.0), Feature("b", 5.0)], keep=["key"]
    )
    assert aligned_df.columns == ["key", "a", "b"]
    assert_same_rows(aligned_df, [("c1", math.nan, 0.0)])


def test_approx_median_impute_uses_single_value_within_rank_tolerance(spark, medium):
    before = run_sql("FROM unlabelled_customers ORDER BY CustomerId", medium)
    after = queries.approx_median_impute(spark, medium).toArrow().sort_by("CustomerId")
    missing_counts = np.zeros(before.num_rows, int)
    for name in before.column_names[1:]:
        original = before[name].to_numpy()
        imputed = after[name].to_numpy()
        is_finite = np.isfinite(original)
        missing_counts += ~is_finite
        assert (imputed[is_finite] == original[is_finite]).all()
        (fill_value,) = set(imputed[~is_finite])
        assert (original[is_finite] < fill_value).sum() <= 0.501 * is_finite.sum() + 1
        assert (original[is_finite] <= fill_value).sum() >= 0.499 * is_finite.sum() - 1
    assert after["filled_count"].to_pylist() == missing_counts.tolist()
