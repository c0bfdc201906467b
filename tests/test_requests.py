"""Tests for scoring request validation. All bodies, including malformed ones, are synthetic."""

import json

import pytest

from riskloom.operators import requests
from riskloom.operators.preprocessing import Feature
from riskloom.plans.scoring import validate_requests
from riskloom.queries import inputs
from riskloom.schema import REQUESTS_SCHEMA
from riskloom.sources.models import features_to_df
from tests.support import assert_same_rows, to_row_tuples

FIELDS = ["recency", "fraud_rate", "product_tv"]

ACCEPTED_BODIES = {
    '{"recency": 30}': [30.0, 0.0, 0.0],
    ' {\n "product_tv": 1.0,\n "recency": -5e-1, "other": [null]}\n': [-0.5, 0.0, 1.0],
    '{"recency": " +1.5E1 ", "fraud_rate": true, "product_tv": "2.0"}': [
        15.0,
        1.0,
        2.0,
    ],
    '{"recency": null, "recency": false, "x": {"fraud_rate": 9, "fraud_rate": 8}}': [
        0.0
    ]
    * 3,
    '{"rec\\u0065ncy": 12345678901234567890123}': [1.2345678901234568e22, 0.0, 0.0],
}

REJECTED_BODIES = {
    "{}": [("recency", "absent")],
    '{"Recency": 1, "x": {"recency": 1}}': [("recency", "absent")],
    '{"recency": 1, "recency": null}': [("recency", "null")],
    '{"product_tv": 1.5, "fraud_rate": null, "recency": "abc"}': [
        ("recency", "not_number"),
        ("fraud_rate", "null"),
        ("product_tv", "not_whole"),
    ],
    **{
        f'{{"recency": {value}}}': [("recency", "not_number")]
        for value in [
            '""',
            '"NaN"',
            '"true"',
            '"1,5"',
            '"1_0"',
            '"1e999"',
            "1e999",
            "[1]",
            "{}",
        ]
    },
    '{"recency": ' + "9" * 5_000 + "}": [("recency", "not_number")],
}

MALFORMED = [
    None,
    "",
    "null",
    "7",
    '[{"recency": 1}]',
    '{"recency": 1',
    '{"recency": 1,}',
    '{"recency": 1} x',
    '{"recency": 1}{"recency": 2}',
    "{'recency': 1}",
    '{"recency": NaN}',
    '{"recency": 1, "other": -Infinity}',
    '{"recency": 01}',
    '{"recency": 1.}',
    '{"recency": +1}',
    '{"recency": 1, "other": "a\tb"}',
    '{"other": ' + "[" * 200_000,
]


@pytest.fixture
def validated(table):
    def validate(bodies):
        return requests.validate(
            table(enumerate(bodies), "request_id long, body string"), FIELDS
        )

    return validate


def test_valid_bodies_return_parsed_values_and_defaults(validated):
    result_df = validated(ACCEPTED_BODIES).select(
        "body", "accepted", "errors", "features"
    )
    assert_same_rows(
        result_df,
        [(body, True, [], values) for body, values in ACCEPTED_BODIES.items()],
    )


def test_invalid_fields_are_reported_in_order_with_reasons(validated):
    for row in validated(REJECTED_BODIES).collect():
        assert list(map(tuple, row.faults)) == REJECTED_BODIES[row.body]
        assert row.errors == [field for field, _ in REJECTED_BODIES[row.body]]
        assert not row.accepted and row.features is None


def test_body_must_be_single_standard_json_object(validated):
    result_df = validated(MALFORMED).select("body", "accepted", "errors", "features")
    assert_same_rows(result_df, [(body, False, ["body"], None) for body in MALFORMED])


def test_invalid_utf8_body_is_malformed(spark):
    df = spark.sql(
        """SELECT concat('{"recency": 1, "x": "', string(X'FF'), '"}') AS body"""
    )
    assert to_row_tuples(requests.validate(df, FIELDS).select("errors")) == [
        (["body"],)
    ]


def test_skew_report_deduplicates_retries_and_has_null_shift_for_constant_feature(
    table,
):
    bodies = [(1, {"recency": 10})] * 2 + [
        (2, {"recency": 20, "product_tv": 1}),
        (3, {}),
    ]
    requests_df = table(
        [(request_id, json.dumps(body)) for request_id, body in bodies],
        "request_id long, body string",
    )
    schema = "recency double, fraud_rate double, product_tv long"
    training_df = table([(1.0, 0.1, 0), (3.0, 0.1, 2)] * 9, schema)
    assert_same_rows(
        requests.skew_report(
            requests.validate(requests_df, FIELDS), training_df, FIELDS
        ),
        [
            ("recency", 2.0, 1.0, 15.0, 5.0, 0, 13.0),
            ("fraud_rate", 0.1, 0.0, 0.0, 0.0, 2, None),
            ("product_tv", 1.0, 1.0, 0.5, 0.5, 1, -0.5),
        ],
    )
    rejected_df = requests.validate(requests_df.filter("request_id = 3"), FIELDS)
    report_df = requests.skew_report(rejected_df, training_df, FIELDS)
    assert {row[3:] for row in to_row_tuples(report_df)} == {(None, None, 0, None)}


def test_validation_job_writes_typed_rows_and_quarantines_rejected_bodies(
    spark, small, tmp_path
):
    input_path = inputs.location(small, "score_requests")
    validate_requests(spark, input_path, small, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted")
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    requests_df = spark.read.parquet(input_path)
    assert [dtype for _, dtype in accepted_df.dtypes[3:]] == ["double"] * 19
    assert accepted_df.count() + quarantine_df.count() == requests_df.count()
    assert quarantine_df.select(requests_df.columns).exceptAll(requests_df).isEmpty()
    assert quarantine_df.filter("size(errors) > 0").count() == quarantine_df.count() > 0


def test_feature_names_are_case_sensitive(spark, table, tmp_path):
    features = [
        Feature("product_tv"),
        Feature("product_TV"),
        Feature("channel_kiosk.v2"),
    ]
    features_to_df(spark, features).write.parquet(f"{tmp_path}/model_features.parquet")
    request = (1, None, None, '{"product_TV": 2, "channel_kiosk.v2": 3}')
    table([request], REQUESTS_SCHEMA).write.parquet(f"{tmp_path}/in")
    result_df = validate_requests(
        spark, f"{tmp_path}/in", str(tmp_path), f"{tmp_path}/out"
    )
    assert to_row_tuples(result_df.select("features")) == [([0.0, 2.0, 3.0],)]
