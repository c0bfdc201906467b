"""Tests for classifier quality (reference solution, holdout AUC) and training job outputs."""

import re
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

import riskloom
from riskloom.operators.splitting import balanced_class_weight
from riskloom.plans import end_to_end, training
from riskloom.queries import inputs, segments
from riskloom.queries import training as queries
from riskloom.queries.requests import VALIDATED_REQUESTS_SQL
from riskloom.sources.models import load_model
from tests.laws import assert_valid_predictions
from tests.support import assert_same_table, pairwise_auc, run_sql


@pytest.fixture(scope="module")
def frame(medium):
    """Return the feature matrix and labels of all labelled customers, sorted by CustomerId."""
    table = run_sql(f"{queries.TRAINING_FRAME_SQL} ORDER BY CustomerId", medium)
    return np.array(table["inputs"].to_pylist()), table["is_high_risk"].to_numpy()


def to_sorted_pandas(df):
    return df.toPandas().sort_values("CustomerId", ignore_index=True)


def compute_holdout_auc(predictions, score_col="probability"):
    holdout = predictions[predictions.split == "test"]
    return pairwise_auc(holdout.is_high_risk, holdout[score_col])


def add_intercept(features):
    return np.column_stack([features, np.ones(len(features))])


def logistic_objective(coefs, features, labels):
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    margins = add_intercept(features) @ coefs
    return (
        weights @ (np.logaddexp(0, margins) - labels * margins)
        + coefs[:-1] @ coefs[:-1] / 2
    )


def fit_logistic_newton(features, labels):
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    design = add_intercept(features)
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefs = np.zeros(design.shape[1])
    for _ in range(50):
        p = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T * (weights * p * (1 - p)) @ design + penalty
        coefs -= np.linalg.solve(
            hessian, design.T @ (weights * (p - labels)) + penalty @ coefs
        )
    return coefs


def test_logistic_coefficients_minimize_objective(spark, medium, frame):
    rows = queries.logistic_coefficients(spark, medium).collect()
    assert (rows[0].term, rows[-1].term, len(rows)) == ("recency", "intercept", 20)
    objective = logistic_objective(np.array([row.coefficient for row in rows]), *frame)
    assert rows[0].objective == pytest.approx(objective, rel=1e-9)
    assert objective == pytest.approx(
        logistic_objective(fit_logistic_newton(*frame), *frame), rel=1e-8
    )


def test_logistic_probabilities_match_reference_fit_on_train_split(
    spark, medium, frame
):
    result, (features, labels) = (
        to_sorted_pandas(queries.logistic_regression(spark, medium)),
        frame,
    )
    assert_valid_predictions(result)
    assert result.split.equals(
        to_sorted_pandas(queries.stratified_split(spark, medium)).split
    )
    train_mask = (result.split == "train").to_numpy()
    margins = add_intercept(features) @ fit_logistic_newton(
        features[train_mask], labels[train_mask]
    )
    assert np.abs(result.probability - np.exp(-np.logaddexp(0, -margins))).max() < 1e-3


@pytest.mark.parametrize("query", [queries.random_forest, queries.boosted_trees])
def test_tree_models_score_all_customers_and_match_recency_baseline(
    spark, medium, frame, query
):
    result, (features, labels) = to_sorted_pandas(query(spark, medium)), frame
    assert_valid_predictions(result)
    assert result.is_high_risk.tolist() == labels.tolist()
    assert compute_holdout_auc(result) >= pairwise_auc(labels, features[:, 0]) - 0.02


def test_grid_search_flags_and_evaluates_only_best_params(spark, small):
    trials = sorted(queries.tuned_forest(spark, small).collect())
    assert [row.setting_no for row in trials] == list(range(1, 82))
    best_trial = max(trials, key=lambda row: row.cv_roc_auc)
    assert [row for row in trials if row.is_best or row.test_roc_auc] == [best_trial]
    assert best_trial.test_roc_auc > 0.85


def test_tracked_runs_record_hyperparameters_and_features(spark, small):
    runs = sorted(queries.track_training_runs(spark, small).collect())
    assert [(row.train_order, *row[3:10]) for row in runs] == [
        (1, "Logistic Regression", "balanced", 42, 1000, None, None, None),
        (2, "Random Forest", "balanced", 42, None, 100, None, None),
        (3, "Boosted Trees", None, 42, None, 100, 5, 0.1),
        (4, "Random Forest", "balanced", 42, None, 100, 5, None),
    ]
    feature_cols = inputs.labelled_customers(spark, small).columns[1:-1]
    assert all((row.features, row.excluded) == (feature_cols, []) for row in runs[:3])
    assert runs[3].excluded == [*feature_cols[:7], "total_transactions"]
    models = [load_model(spark, row.model_path) for row in runs]
    assert [model.feature_names for model in models] == [row.features for row in runs]
    boosted_trees = models[2].classifier.trees
    assert (len(boosted_trees.roots), boosted_trees.depth.max()) == (100, 5)


def test_model_trained_on_standardized_features_scores_raw_transactions_correctly(
    spark, medium
):
    result = queries.label_export_score(spark, medium).toPandas()
    assert abs(result.monetary.mean()) < 1e-9 and not result.isna().any(axis=None)
    assert pairwise_auc(result.is_high_risk, result.risk_probability) >= 0.95
    assert (
        (result.risk_probability - result.training_probability).abs() < 1e-6
    ).mean() >= 0.99
    is_correct = (result.risk_label == "High Risk") == (result.is_high_risk == 1)
    assert is_correct.groupby(result.is_high_risk).mean().min() >= 0.9


def test_model_without_rfm_depends_only_on_remaining_features(spark, medium, frame):
    result, (features, _) = (
        to_sorted_pandas(queries.train_without_rfm(spark, medium)),
        frame,
    )
    assert_valid_predictions(result)
    group_keys = [
        row.tobytes() for row in np.delete(features, [0, 1, 2, 3, 4, 5, 6, 9], axis=1)
    ]
    assert result.probability.groupby(group_keys).nunique().max() == 1
    result["idleness"] = -features[:, -4:].sum(axis=1)
    assert compute_holdout_auc(result) >= compute_holdout_auc(result, "idleness") - 0.04


def test_latest_exported_model_loads_in_new_session(spark, small, medium, tmp_path):
    model_path = f"{tmp_path}/model"
    input_path = inputs.location(small, "labelled_customers")
    training.export_final_model(
        spark, inputs.location(medium, "labelled_customers"), model_path
    )
    expected_df = training.export_final_model(spark, input_path, model_path)
    command = [sys.executable, "-m", "riskloom", "score-table"]
    command += [
        "--input",
        input_path,
        "--model",
        model_path,
        "--output",
        f"{tmp_path}/out",
    ]
    subprocess.run(
        command, cwd=Path(riskloom.__file__).parent.parent, check=True, timeout=300
    )
    scored_df = spark.read.parquet(f"{tmp_path}/out/decisions")
    assert np.array_equal(
        to_sorted_pandas(scored_df).risk_probability,
        to_sorted_pandas(expected_df).probability,
    )


def test_early_features_predict_later_label(spark, medium):
    result = to_sorted_pandas(queries.predict_later_label(spark, medium))
    assert_valid_predictions(result)
    early_customers_sql = (
        "SELECT DISTINCT CustomerId FROM raw_transactions WHERE LoadDate < '2024-05-01'"
    )
    assert set(result.CustomerId) == set(
        run_sql(early_customers_sql, medium)[0].to_pylist()
    ) - {None}
    labels = (
        segments.label_customers(spark, medium)
        .toPandas()
        .set_index("CustomerId")
        .is_high_risk
    )
    assert result.is_high_risk.tolist() == labels[result.CustomerId].tolist()
    assert (
        compute_holdout_auc(result)
        >= compute_holdout_auc(result, "early_recency") - 0.03
    )


def test_end_to_end_pipeline_fits_labels_and_resumes_from_any_stage(
    spark, medium, tmp_path
):
    input_path = inputs.location(medium, "raw_transactions")
    initial_scores = end_to_end.transactions_to_risk_scores(
        spark, input_path, str(tmp_path)
    ).toArrow()
    assert (
        pairwise_auc(initial_scores["is_high_risk"], initial_scores["risk_probability"])
        >= 0.95
    )
    labels_df = segments.label_customers(spark, medium).select(
        "CustomerId", "is_high_risk"
    )
    assert_same_table(initial_scores.select(labels_df.columns), labels_df)
    for stage in end_to_end.STAGES[1:]:
        resumed_df = end_to_end.transactions_to_risk_scores(
            spark, "not needed", str(tmp_path), stage
        )
        assert_same_table(resumed_df, initial_scores)


def test_retrained_model_scores_all_valid_requests_and_rejects_invalid_ones(
    spark, small
):
    results_df = queries.retrain_and_score_requests(spark, small)
    expected = run_sql(VALIDATED_REQUESTS_SQL, small).select(["request_id", "accepted"])
    assert_same_table(results_df.select("request_id", "accepted"), expected)
    assert results_df.where("accepted = (risk_label IS NULL)").isEmpty()
