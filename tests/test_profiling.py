"""Tests for profiling operators on small and edge-case inputs, and for the persisted report."""

import math
import os

import numpy as np
import pytest

from riskloom.operators import profiling
from riskloom.operators.correlation import correlations
from riskloom.operators.quantiles import QUARTILES, exact_quantiles
from riskloom.plans.profile import profile_transactions
from riskloom.queries import inputs
from riskloom.queries import profiling as queries
from riskloom.sources.tables import write_csv
from tests.support import (
    assert_same_rows,
    assert_same_table,
    with_read_counter,
    to_row_tuples,
    run_sql,
)

REPORT_SQL_BY_TABLE = {
    "amount_histogram": queries.AMOUNT_HISTOGRAM_SQL,
    "boxplot_stats": queries.BOXPLOT_STATS_SQL,
    "correlation_matrix": queries.CORRELATION_MATRIX_SQL,
    "daily_volume": queries.DAILY_VOLUME_SQL,
    "fraud_class_balance": queries.FRAUD_CLASS_BALANCE_SQL,
    "mean_amount_by_fraud": queries.MEAN_AMOUNT_BY_FRAUD_SQL,
    "missing_report": queries.MISSING_REPORT_SQL,
    "numeric_summary": queries.NUMERIC_SUMMARY_SQL,
    "preview": queries.PREVIEW_SQL,
    "table_overview": queries.TABLE_OVERVIEW_SQL,
    "top_categories": queries.TOP_CATEGORIES_SQL,
}


def test_missing_report_counts_nan_but_not_infinity_or_empty_string(table):
    df = table(
        [(math.nan, ""), (math.inf, " "), (None, "x"), (1.0, "y")], "x double, s string"
    )
    report_df = profiling.missing_report(profiling.table_overview(df), 2)
    assert to_row_tuples(report_df) == [("x", 2, 50.0, 1)]


def test_summaries_include_columns_with_only_missing_values(table):
    df = table([(None, 4.0), (math.nan, None)], "none double, one double")
    quartiles = exact_quantiles(df, df.columns, QUARTILES)
    assert_same_rows(
        profiling.numeric_summary(df, quartiles),
        [("none", 0, *[None] * 7), ("one", 1, 4.0, None, *[4.0] * 5)],
    )
    assert_same_rows(
        profiling.boxplot_stats(df, df.columns, quartiles),
        [("none", 0, *[None] * 5, 0, 0), ("one", 1, *[4.0] * 5, 0, 0)],
    )
    assert profiling.find_outliers(df, df.columns, quartiles, keep=[]).isEmpty()
    assert profiling.histogram(df, "none").isEmpty()


def test_boxplot_whiskers_never_end_inside_iqr(table):
    df = table([(0.0,), (0.0,), (0.0,), (100.0,), (math.inf,)], "x double")
    stats_df = profiling.boxplot_stats(df, ["x"], exact_quantiles(df, ["x"], QUARTILES))
    assert to_row_tuples(stats_df) == [("x", 4, 0.0, 0.0, 25.0, 0.0, 25.0, 0, 1)]


def test_histogram_counts_are_consistent_with_bin_edges(table):
    values = [0.1 + i * (0.8 - 0.1) / 50 for i in range(50)] + [0.8]
    bins = sorted(
        to_row_tuples(
            profiling.histogram(table([(v,) for v in values], "x double"), "x")
        )
    )
    assert [start for _, start, _, _ in bins] == values[:50]
    assert [count for *_, count in bins] == [1] * 49 + [2]


def test_histogram_of_constant_column_has_unit_range(table):
    bins = sorted(
        to_row_tuples(
            profiling.histogram(table([(3.0,), (3.0,)], "x double"), "x", bins=2)
        )
    )
    assert bins == [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)]


def test_class_balance_lists_absent_class_and_counts_nulls_in_total(table):
    balance_df = profiling.class_balance(
        table([(0,), (0,), (7,), (None,)], "flag int"), "flag"
    )
    assert_same_rows(balance_df, [(0, 2, 50.0), (1, 0, 0.0), (7, 1, 25.0)])


def test_preview_sorts_nan_after_numbers_and_nulls_last(table):
    df = table([(None,), (math.nan,), (math.inf,), (1.0,), (1.0,)], "x double")
    preview_df = profiling.preview(df, [], rows=4)
    assert_same_rows(preview_df, [(1, 1.0), (2, 1.0), (3, math.inf), (4, math.nan)])


@pytest.mark.parametrize("width", [3, 6, 12])
def test_correlations_match_pairwise_numpy_computation(table, width):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(45_000, 1)) + rng.normal(size=(45_000, width))
    values[:, 0] += 1e6
    values[rng.random(values.shape) < 0.1] = math.nan
    values[:, 2] = np.where(np.isnan(values[:, 1]), values[:, 2], 0.1)
    values[5, 0] = -math.inf
    names = [f"c{i}" for i in range(width)]

    def compute_expected_row(a, b):
        x, y = values[np.isfinite(values[:, [a, b]]).all(axis=1)][:, [a, b]].T
        has_variance = np.ptp(x) > 0 and np.ptp(y) > 0
        return (
            names[a],
            names[b],
            len(x),
            float(np.corrcoef(x, y)[0, 1]) if has_variance else None,
        )

    df = table(values.tolist(), ", ".join(f"{name} double" for name in names))
    expected = [compute_expected_row(a, b) for a in range(width) for b in range(width)]
    assert compute_expected_row(1, 2)[3] is None
    assert_same_rows(correlations(df, names), expected)


@pytest.mark.parametrize("width", [2, 12])
def test_empty_table_returns_full_correlation_matrix(table, width):
    names = [f"c{i}" for i in range(width)]
    df = table([], ", ".join(f"{name} int" for name in names))
    assert_same_rows(
        correlations(df, names), [(a, b, 0, None) for a in names for b in names]
    )


def test_approximate_profiles_are_exact_except_for_quartiles(spark, small):
    quartile_columns = ["q1", "median", "q3"]
    expected = run_sql(queries.NUMERIC_SUMMARY_SQL, small).drop_columns(
        quartile_columns
    )
    assert_same_table(
        queries.approx_numeric_summary(spark, small).drop(*quartile_columns), expected
    )
    for stats in queries.approx_boxplot_stats(spark, small).collect():
        column = run_sql(f"SELECT {stats.column_name} FROM raw_transactions", small)[
            0
        ].to_numpy()
        values = column[np.isfinite(column)]
        fence_offset = 1.5 * (stats.q3 - stats.q1)
        assert stats.outliers_low == (values < stats.q1 - fence_offset).sum()
        assert stats.whisker_high == values[values <= stats.q3 + fence_offset].max()


def test_rerun_overwrites_all_report_tables(spark, small, odd_transactions, tmp_path):
    odd_transactions.write.parquet(f"{tmp_path}/earlier")
    profile_transactions(spark, f"{tmp_path}/earlier", f"{tmp_path}/report")
    profile_transactions(
        spark, f"{small}/raw_transactions.parquet", f"{tmp_path}/report"
    )
    assert sorted(os.listdir(tmp_path / "report")) == list(REPORT_SQL_BY_TABLE)
    for name, sql in REPORT_SQL_BY_TABLE.items():
        assert_same_table(
            spark.read.parquet(f"{tmp_path}/report/{name}"), run_sql(sql, small)
        )


def test_report_scans_input_at_most_eight_times(spark, small, tmp_path, monkeypatch):
    transactions_df = inputs.read_raw_transactions(spark, small)
    instrumented_df, rows_read = with_read_counter(transactions_df)
    monkeypatch.setattr(
        "riskloom.plans.profile.read_transactions", lambda *_: instrumented_df
    )
    profile_transactions(spark, "counted.parquet", str(tmp_path)).collect()
    assert rows_read.value <= 8 * transactions_df.count()


def test_csv_profile_includes_undeclared_columns(spark, odd_transactions, tmp_path):
    write_csv(
        odd_transactions.drop("LoadDate").selectExpr("2 AS Tariff", "*"),
        f"{tmp_path}/in",
    )
    summary = profile_transactions(
        spark, f"{tmp_path}/in", f"{tmp_path}/report"
    ).collect()
    stats_by_column = {row.column_name: row for row in summary}
    assert len(stats_by_column) == 9
    assert stats_by_column["Tariff"].median == 2
    assert (
        stats_by_column["Amount"].missing_count,
        stats_by_column["Amount"].median,
    ) == (2, 75)
    assert (
        stats_by_column["Value"].missing_count,
        stats_by_column["Value"].maximum,
    ) == (1, 999)
    assert stats_by_column["ChannelId"].mean is None
