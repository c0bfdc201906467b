"""Tests for saved forest models, risk decisions and batch scoring jobs."""

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, when

from riskloom.operators import scoring
from riskloom.operators.evaluation import with_prediction
from riskloom.operators.log_odds import Boosted, Logistic
from riskloom.operators.requests import validate
from riskloom.plans import scoring as jobs
from riskloom.queries import inputs
from riskloom.schema import FOREST_NODES_SCHEMA, MODEL_FEATURES_SCHEMA
from riskloom.sources import state
from riskloom.sources.models import ModelNotFoundError, load_model, save_model
from tests.support import assert_same_rows, assert_same_table, get_physical_plan

# A tree that splits on recency and then on a count, and a tree that is a single leaf.
NODES = [
    (30, 7, 2, True, "", 0.0, 30, 30, 1.0),
    (5, 7, 0, False, "recency", 1.0, 90, 11, 0.4),
    (90, 7, 1, True, "", 0.0, 90, 90, 0.0),
    (11, 7, 1, False, "product_tv", 0.5, 12, 30, 0.7),
    (12, 7, 2, True, "", 0.0, 12, 12, 0.5),
    (-1, 2, 0, True, "", 0.0, -1, -1, 0.5),
]


@pytest.fixture
def saved(table, tmp_path):
    def save_forest(nodes):
        features = [("product_tv", 1, 3.0, 0.0, 1.0), ("recency", 0, 99.0, 10.0, 20.0)]
        table(features, MODEL_FEATURES_SCHEMA).write.parquet(
            f"{tmp_path}/model_features.parquet"
        )
        table(nodes, FOREST_NODES_SCHEMA).write.parquet(
            f"{tmp_path}/forest_nodes.parquet"
        )
        return str(tmp_path)

    return save_forest


def test_threshold_ties_go_left_and_missing_values_use_saved_median(
    spark, table, saved
):
    rows = [
        ("tie", 30.0, 0),
        ("half", 31.0, 0),
        ("high", 31.0, 1),
        ("gaps", math.nan, None),
    ]
    customers_df = table(rows, "CustomerId string, recency double, product_tv int")
    model = load_model(spark, saved(NODES))
    assert_same_rows(
        with_prediction(model.predict(customers_df)),
        [("tie", 0.25, 0), ("half", 0.5, 0), ("high", 0.75, 1), ("gaps", 0.75, 1)],
    )
    renamed_df = customers_df.filter("CustomerId = 'high'").withColumnRenamed(
        "product_tv", "product_TV"
    )
    assert_same_rows(model.decide(renamed_df), [("high", 0.5, "High Risk", 0.5)])


@pytest.mark.parametrize(
    ("nodes", "complaint"),
    [
        ([], "no trees"),
        (NODES[1:], "not among its nodes"),
        ([*NODES, (6, 7, 0, True, "", 0.0, 6, 6, 0.5)], "one root"),
        (
            [(*node[:4], node[4] and "age", *node[5:]) for node in NODES],
            "does not list",
        ),
    ],
)
def test_load_model_rejects_invalid_forest(spark, saved, nodes, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_model(spark, saved(nodes))


def test_missing_model_fails_before_writing_output(spark, small, tmp_path):
    input_path = inputs.location(small, "score_requests")
    with pytest.raises(ModelNotFoundError, match="no saved model"):
        jobs.score_requests(spark, input_path, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_save_load_round_trip_preserves_scores(spark, small, tmp_path):
    model = load_model(spark, small)
    customers_df = inputs.unlabelled_customers(spark, small)
    save_model(spark, model, str(tmp_path))
    assert_same_table(
        load_model(spark, str(tmp_path)).decide(customers_df),
        model.decide(customers_df),
    )


def test_interrupted_save_preserves_previous_model(spark, small, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    old_model = load_model(spark, small)
    new_model = replace(
        old_model, features=old_model.features[:1], classifier=Logistic(0.5, (2.0,))
    )
    save_model(spark, old_model, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(state, "create_marker", raise_interrupted)
        save_model(spark, new_model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    assert (loaded_model.kind, loaded_model.features) == ("forest", old_model.features)
    save_model(spark, new_model, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == new_model


def test_decision_threshold_is_inclusive_and_invalid_probabilities_return_null(table):
    probabilities = [0.0, 0.25, 0.5, 1.0, None, math.nan, 1.5, -0.1]
    decisions_df = table(zip(probabilities), "p double").select(
        *scoring.decision(col("p"))
    )
    expected = [
        (0.0, "Low Risk", 1.0),
        (0.25, "Low Risk", 0.75),
        (0.5, "High Risk", 0.5),
    ]
    assert_same_rows(
        decisions_df, [*expected, (1.0, "High Risk", 1.0), *[(None, None, None)] * 4]
    )


def test_request_scoring_avoids_shuffle_and_uses_single_python_udf(spark, small):
    requests_df = spark.read.parquet(inputs.location(small, "score_requests"))
    plan = get_physical_plan(
        load_model(spark, small).answer(requests_df).filter("risk_label = 'High Risk'")
    )
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert (plan.count("read_json_numbers("), plan.count("sum_of_leaves(")) == (1, 0)


@pytest.mark.parametrize("kind", ["forest", "boosted", "logistic"])
def test_request_score_matches_equivalent_table_row_score(spark, small, kind):
    base_model = load_model(spark, small)
    classifiers = {
        "forest": base_model.classifier,
        "boosted": Boosted(-40.0, base_model.classifier),
        "logistic": Logistic(
            0.5, tuple(0.01 * (i - 9) for i in range(len(base_model.features)))
        ),
    }
    model = replace(base_model, classifier=classifiers[kind])
    requests_df = inputs.score_requests(spark, small)
    fields = model.feature_names
    risk = when(col("accepted"), model.risk(scoring.request_values(fields)))
    expected_df = validate(requests_df, fields).select(
        "request_id", *scoring.decision(risk)
    )
    assert_same_table(
        model.answer(requests_df).select(expected_df.columns), expected_df
    )


def test_rejected_bodies_are_not_passed_to_scorer(table):
    def double_first_feature(values):
        assert (values == 2).all()
        return 2 * values[:, 0]

    bodies = [
        '{"recency": 2}',
        '{"recency": "soon"}',
        '{"recency": 3} and more',
        "{}",
        None,
    ]
    scored_df = validate(
        table(zip(bodies), "body string"), ["recency"], double_first_feature
    )
    assert_same_rows(
        scored_df.select("accepted", "score"), [(True, 4.0), *[(False, None)] * 4]
    )


def test_rerun_overwrites_decisions_and_quarantine(spark, small, medium, tmp_path):
    for data_dir in (medium, small):
        input_path = inputs.location(data_dir, "score_requests")
        jobs.score_requests(spark, input_path, data_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantine_df.columns == [
        "request_id",
        "received_at",
        "CustomerId",
        "body",
        "errors",
    ]
    output_count = (
        spark.read.parquet(f"{tmp_path}/decisions").count() + quarantine_df.count()
    )
    assert output_count == spark.read.parquet(input_path).count()
