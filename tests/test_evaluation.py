"""Tests for run history and for metrics, checked against hand-computed values and pairwise AUC."""

import math

import numpy as np
import pytest

from riskloom.operators import evaluation
from riskloom.operators.evaluation import CONFUSION_CELLS, METRICS
from riskloom.schema import RUNS_SCHEMA
from tests.support import assert_same_rows, pairwise_auc, to_row_tuples, parse_utc

SCORES_DDL = "run_id string, is_high_risk int, probability double"
SAMPLE_SCORES = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.5), (0, 0.3), (0, 0.1)]
INVALID_SCORES = [(None, 0.9), (2, 0.9), (1, None), (1, math.nan), (0, 1.5), (0, -0.1)]


def test_metrics_match_hand_computed_values(table):
    scores_df = table(
        [("a", *row) for row in SAMPLE_SCORES + INVALID_SCORES], SCORES_DDL
    )
    metrics_df = evaluation.evaluate(scores_df).select(*CONFUSION_CELLS, *METRICS)
    assert_same_rows(metrics_df, [(2, 1, 1, 2, *[2 / 3] * 4, 7.5 / 9)])
    assert to_row_tuples(evaluation.confusion_matrix(scores_df)) == [(2, 1, 1, 2, 6)]


def test_runs_with_single_class_or_no_valid_rows_are_reported(table):
    scores_df = table(
        [("one class", 0, 0.2), *[("unusable", *row) for row in INVALID_SCORES]],
        SCORES_DDL,
    )
    assert_same_rows(
        evaluation.evaluate(scores_df, ["run_id"]).select(
            "run_id", "row_count", *METRICS
        ),
        [
            ("one class", 1, 1.0, 0.0, 0.0, 0.0, None),
            ("unusable", 0, 0.0, 0.0, 0.0, 0.0, None),
        ],
    )
    assert_same_rows(
        evaluation.approximate_roc_auc(scores_df, ["run_id"]),
        [("one class", 0, 1, None), ("unusable", 0, 0, None)],
    )
    assert evaluation.threshold_sweep(scores_df, ["run_id"]).count() == 2 * 19


@pytest.fixture
def awkward_runs(table):
    """Return well-spread, tied, clustered, near-zero and binary scores with each run's expected AUC."""
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=1_500)
    base_scores = 1 / (1 + np.exp(-rng.normal(labels - 0.5)))
    scores_by_run = {
        "spread": base_scores,
        "tied": base_scores.round(1),
        "crowded": 0.3 + base_scores * 1e-12,
        "tiny": np.where(base_scores < 0.3, 0.0, 10.0 ** (-460 * (1 - base_scores))),
        "certain": base_scores.round(),
    }
    rows = [
        (run, *row)
        for run, p in scores_by_run.items()
        for row in zip(labels.tolist(), p.tolist())
    ]
    return table(rows, SCORES_DDL), {
        run: pairwise_auc(labels, p) for run, p in scores_by_run.items()
    }


def test_roc_auc_matches_pairwise_auc(awkward_runs):
    scores_df, expected_aucs = awkward_runs
    auc_df = evaluation.evaluate(scores_df, ["run_id"]).select("run_id", "roc_auc")
    assert dict(to_row_tuples(auc_df)) == expected_aucs


def test_approximate_roc_auc_is_within_error_bound_for_clustered_scores(awkward_runs):
    scores_df, expected_aucs = awkward_runs
    actual = to_row_tuples(
        evaluation.approximate_roc_auc(scores_df, ["run_id"]).select(
            "run_id", "roc_auc"
        )
    )
    assert len(actual) == len(expected_aucs)
    assert dict(actual) == pytest.approx(expected_aucs, abs=0.002)


def test_probability_equal_to_threshold_is_high_risk(table):
    rows = [("a", 1, percent / 100) for percent in evaluation.THRESHOLD_PERCENTS]
    rows += [("a", 0, math.nextafter(probability, 0)) for *_, probability in rows]
    sweep_df = evaluation.threshold_sweep(table(rows, SCORES_DDL), ["run_id"])
    expected = [(5 * step, 20 - step, 19 - step) for step in range(1, 20)]
    assert_same_rows(sweep_df.select("threshold_pct", "tp", "fp"), expected)


@pytest.fixture
def results(table):
    """Evaluate two runs with equal AUC but different row counts, a failed run and a single-class run."""
    params = [{"param": "depth", "setting": None}, {"param": "a", "setting": "1"}]
    runs = [
        ("r2", "spring", "forest", parse_utc("2024-03-01 10:00"), params, None),
        ("r1", "spring", "forest", parse_utc("2024-03-01 11:00"), [], "models/r1"),
        ("r0", "spring", "failed", parse_utc("2024-03-01 09:00"), None, None),
        ("r3", "pilot", "forest", parse_utc("2024-04-01 09:00"), params, "models/r3"),
    ]
    scores = [("r2", *row) for row in SAMPLE_SCORES] + [
        ("r1", *row) for row in SAMPLE_SCORES * 7
    ]
    scores += [("r0", 1, None), ("r3", 0, 0.1), ("unknown", 1, 0.9)]
    return evaluation.evaluate_runs(table(runs, RUNS_SCHEMA), table(scores, SCORES_DDL))


def test_best_runs_breaks_ties_by_earliest_run(results):
    best_df = evaluation.best_runs(results).select("experiment", "run_id")
    assert to_row_tuples(best_df) == [("spring", "r2")]
    comparison_df = evaluation.compare_runs(results).select(
        "run_id", "train_order", "roc_auc"
    )
    assert_same_rows(
        comparison_df, [("r2", 1, 0.8333), ("r1", 2, 0.8333), ("r3", 1, None)]
    )
