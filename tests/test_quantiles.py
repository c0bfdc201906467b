"""Tests for exact and approximate quantiles against a sort-based reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
)
from riskloom.operators.ranking import with_global_row_number
from riskloom.sources.local import create_local_df
from tests.support import to_row_tuples

QUANTILE_PROBABILITIES = (0.0, 0.01, *QUARTILES, 1.0)


def make_edge_case_columns(size):
    rng = np.random.default_rng(1)
    return {
        "long_tail": rng.lognormal(8, 3, size)
        * rng.choice([-1, 1], size, p=[0.3, 0.7]),
        "one_hot_value": np.where(
            rng.random(size) < 0.6, 500.0, rng.normal(500, 90, size)
        ),
        "neighbouring_doubles": 1 + rng.permutation(size) * 2.0**-52,
        "nested_crowds": 1 + 2.0 ** -rng.uniform(8, 52, size),
        "around_zero": rng.integers(-3, 4, size) * 5e-324,
        "any_magnitude": 10.0 ** rng.uniform(-300, 300, size),
    }


def as_table(table, columns):
    rows = zip(*(values.tolist() for values in columns.values()))
    return table(rows, ", ".join(f"{name} double" for name in columns))


@pytest.mark.parametrize("size", [1, 2, 6, 20_000])
def test_exact_quantiles_match_numpy(table, size):
    columns = make_edge_case_columns(size)
    actual = exact_quantiles(
        as_table(table, columns), list(columns), QUANTILE_PROBABILITIES
    )
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, QUANTILE_PROBABILITIES), rel=1e-12, abs=1e-323
        )


def test_quantiles_at_integer_ranks_are_bit_exact(table):
    columns = make_edge_case_columns(20_001)
    actual = exact_quantiles(as_table(table, columns), list(columns), QUARTILES)
    for name, values in columns.items():
        assert actual[name] == np.sort(values)[[5_000, 10_000, 15_000]].tolist()


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.floats(width=32) | st.sampled_from([0.0, -0.0, 1.0]), max_size=40
    )
)
def test_missing_values_are_skipped(spark, values):
    df = create_local_df(spark, [(value,) for value in values], "x double")
    finite_values = [
        value for value in values if value is not None and math.isfinite(value)
    ]
    expected = (
        {"x": pytest.approx(np.quantile(finite_values, QUARTILES))}
        if finite_values
        else {}
    )
    assert exact_quantiles(df, ["x"], QUARTILES) == expected


def test_median_of_even_count_averages_middle_values(table):
    assert exact_quantiles(table([(1,), (2,), (3,), (10,)], "x int"), ["x"], [0.5]) == {
        "x": [2.5]
    }


def test_approximate_quantiles_are_within_rank_tolerance(table):
    size = 50_000
    columns = make_edge_case_columns(size)
    actual = approximate_quantiles(as_table(table, columns), list(columns), QUARTILES)
    for name, values in columns.items():
        for probability, quantile in zip(QUARTILES, actual[name]):
            assert (values < quantile).sum() <= (probability + 0.001) * size + 1
            assert (values <= quantile).sum() >= (probability - 0.001) * size - 1


def test_global_row_numbers_are_consecutive_across_range_partitions(spark, table):
    words = [f"w{i * 7919 % 1000}" for i in range(1000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = with_global_row_number(
            table([(word,) for word in words], "word string"), ["word"], "place"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(to_row_tuples(numbered_df)) == list(
        zip(sorted(words), range(1, 1001))
    )
