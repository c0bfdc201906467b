"""Validation and training-serving skew queries for scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import requests
from riskloom.plans import scoring
from riskloom.queries import inputs
from riskloom.sources.models import load_features
from riskloom.sources.storage import create_scratch_folder

# One row per distinct request and model feature, with its parsed value or validation error.
REQUEST_FIELDS_SQL = """
WITH bodies AS (
    SELECT DISTINCT request_id,
           CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS object
    FROM score_requests),
members AS (
    SELECT request_id, key AS feature, type, value ->> '$' AS text
    FROM bodies, json_each(object)
    QUALIFY row_number() OVER (PARTITION BY request_id, key ORDER BY id DESC) = 1),
fields AS (
    SELECT *, regexp_matches(feature, '^(product|channel)_') AS is_count,
           CASE WHEN type IS NULL THEN 0 WHEN type = 'BOOLEAN' THEN if(text = 'true', 1, 0)
               WHEN regexp_full_match(text,
                   ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
               THEN try_cast(text AS DOUBLE) END AS v
    FROM (FROM bodies, model_features) LEFT JOIN members USING (request_id, feature))
SELECT request_id, feature, feature_no, v, type IS NULL AS defaulted,
       if(object IS NULL, 'body', feature) AS field,
       CASE WHEN object IS NULL THEN if(feature_no = 0, 'malformed', NULL)
           WHEN type IS NULL THEN if(is_count
               OR feature IN ('std_transaction', 'fraud_count', 'fraud_rate'), NULL, 'absent')
           WHEN type = 'NULL' THEN 'null' WHEN v IS NULL OR NOT isfinite(v) THEN 'not_number'
           WHEN is_count AND v <> floor(v) THEN 'not_whole' END AS reason,
       count(reason) OVER (PARTITION BY request_id) = 0 AS accepted
FROM fields
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid requests as typed rows, quarantine the rest and return the validation results."""
    source_path = inputs.location(data_dir, "score_requests")
    output_dir = create_scratch_folder(spark, "valid")
    validated_df = scoring.validate_requests(spark, source_path, data_dir, output_dir)
    return validated_df.select("request_id", "accepted", "errors", "features")


VALIDATED_REQUESTS_SQL = f"""
SELECT request_id, accepted, errors, features
FROM score_requests JOIN (
    SELECT request_id, accepted,
           coalesce(list(field ORDER BY feature_no) FILTER (reason IS NOT NULL), []) AS errors,
           if(accepted, list(v ORDER BY feature_no), NULL) AS features
    FROM ({REQUEST_FIELDS_SQL}) GROUP BY request_id, accepted) USING (request_id)
"""


def request_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request validation errors by field and reason."""
    requests_df = inputs.score_requests(spark, data_dir)
    return requests.error_report(
        requests.validate(requests_df, _fields(spark, data_dir))
    )


REQUEST_ERROR_REPORT_SQL = f"""
SELECT field, reason, count(*) AS row_count, count(DISTINCT request_id) AS request_count
FROM score_requests JOIN ({REQUEST_FIELDS_SQL}) USING (request_id)
WHERE reason IS NOT NULL GROUP BY field, reason
"""


def serving_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare request and training features to detect unit mismatches and silent defaults."""
    feature_names = _fields(spark, data_dir)
    validated_df = requests.validate(
        inputs.score_requests(spark, data_dir), feature_names
    )
    return requests.skew_report(
        validated_df, inputs.labelled_customers(spark, data_dir), feature_names
    )


# Unpivot a wide customer table to one row per customer and feature.
UNPIVOT_CUSTOMERS_SQL = """
FROM (SELECT CustomerId, COLUMNS(* EXCLUDE (CustomerId))::DOUBLE FROM {customers})
UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (CustomerId))))
"""

SERVING_SKEW_SQL = f"""
WITH training AS (
    SELECT feature, avg(v) AS training_mean, stddev_pop(v) AS training_std
    FROM ({UNPIVOT_CUSTOMERS_SQL.format(customers="labelled_customers")}) GROUP BY feature),
served AS (
    SELECT feature, avg(v) AS request_mean, stddev_pop(v) AS request_std,
           count(*) FILTER (defaulted) AS defaults
    FROM ({REQUEST_FIELDS_SQL}) WHERE accepted GROUP BY feature)
SELECT feature, training_mean, training_std, request_mean, request_std,
       coalesce(defaults, 0) AS defaulted_count,
       (request_mean - training_mean) / nullif(training_std, 0) AS shift
FROM model_features LEFT JOIN training USING (feature) LEFT JOIN served USING (feature)
"""


def _fields(spark: SparkSession, data_dir: str) -> list[str]:
    return [feature.name for feature in load_features(spark, data_dir)]
