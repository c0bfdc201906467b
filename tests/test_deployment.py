"""Tests for scoring with models from recorded runs and publishing the best models."""

import pytest

from riskloom.plans import deployment, training
from riskloom.queries import inputs
from riskloom.queries import scoring as queries
from riskloom.sources.models import ModelNotFoundError, load_model_with_run
from tests.support import assert_same_rows, assert_same_table, to_row_tuples, run_sql

RUNS_WITHOUT_MODEL_SQL = (
    "SELECT run_id FROM training_runs ANTI JOIN run_models USING (model_path)"
)


def test_scores_match_reference_sql_for_every_model_type(spark, small):
    expected = run_sql(queries.RECORDED_RUN_DECISIONS_SQL, small)
    assert set(expected["model_kind"].to_pylist()) == {"logistic", "forest", "boosted"}
    assert_same_table(queries.score_with_recorded_run(spark, small), expected)


def test_deployed_model_predictions_match_reference_sql(spark, small):
    expected = run_sql(queries.DEPLOYED_DECISIONS_SQL, small)
    assert_same_table(queries.deploy_best_model(spark, small), expected)


def test_runs_without_model_are_skipped_and_raise_if_requested(spark, small, tmp_path):
    def score(*run_ids):
        input_paths = [
            inputs.location(small, name)
            for name in ("unlabelled_customers", "training_runs")
        ]
        return deployment.score_with_runs(
            spark, *input_paths, str(tmp_path), run_ids, catalog=small
        )

    runs_without_model = to_row_tuples(run_sql(RUNS_WITHOUT_MODEL_SQL, small))
    valid_run_id = score().first().run_id
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/skipped_runs").select("run_id"),
        runs_without_model,
    )
    assert to_row_tuples(score(valid_run_id).select("run_id").distinct()) == [
        (valid_run_id,)
    ]
    with pytest.raises(ModelNotFoundError, match=runs_without_model[0][0]):
        score(valid_run_id, runs_without_model[0][0])
    with pytest.raises(LookupError, match="typo"):
        score("typo")


def test_best_locally_trained_model_is_published_with_run_id(spark, small, tmp_path):
    source = inputs.location(small, "labelled_customers")
    output = f"{tmp_path}/out"
    predictions_df = training.train_model(
        spark, source, str(tmp_path), "final_forest", "a/b c"
    )
    (deployment_row,) = deployment.publish_best_models(
        spark, f"{tmp_path}/history", output
    ).collect()
    model, run_id = load_model_with_run(
        spark, deployment.get_published_model_path(output, "a/b c")
    )
    assert tuple(deployment_row) == ("a/b c", run_id, "deployed")
    scored_df = model.predict(inputs.labelled_customers(spark, small))
    assert_same_table(scored_df, predictions_df.select(scored_df.columns))

    # This run's model is not in the catalog, so nothing is deployed and no requests are scored.
    requests_path = inputs.location(small, "score_requests")
    runs_path = f"{tmp_path}/history"
    responses_df = deployment.deploy_best_models(
        spark, requests_path, runs_path, small, output, catalog=small
    )
    assert responses_df.isEmpty()
    assert (
        spark.read.parquet(f"{output}/deployments").first().status == "no saved model"
    )
