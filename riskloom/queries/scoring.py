"""Scoring queries that compute risk probabilities and decisions from saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators import scoring
from riskloom.operators.evaluation import (
    CONFUSION_CELLS,
    METRICS,
    evaluate,
    with_prediction,
)
from riskloom.operators.scoring import DECISION_COLUMNS
from riskloom.plans import deployment
from riskloom.plans import scoring as jobs
from riskloom.queries import inputs
from riskloom.queries.deliveries import ACCEPTED_TRANSACTIONS_SQL
from riskloom.queries.evaluation import (
    BEST_MODEL_SQL,
    EVALUATION_SQL,
    IS_PROBABILITY_SQL,
)
from riskloom.queries.features import (
    PRODUCTION_INDICATOR_CONDITIONS_SQL,
    customer_metrics_sql,
)
from riskloom.queries.preprocessing import ALIGNED_FEATURES_SQL
from riskloom.queries.requests import UNPIVOT_CUSTOMERS_SQL, REQUEST_FIELDS_SQL
from riskloom.schema import CUSTOMER_ID_COL, LABEL_COL
from riskloom.sources.models import load_model
from riskloom.sources.storage import create_scratch_folder

_FOREST_SQL = """
WITH RECURSIVE scaled AS MATERIALIZED (
    SELECT {key}, feature, (if(isfinite(v), v, fit_median) - fit_mean) / fit_scale AS z
    FROM ({cells}) JOIN model_features USING (feature)),
walk AS (
    SELECT {key}, node_id FROM (SELECT DISTINCT {key} FROM scaled), forest_nodes
    WHERE node_depth = 0
    UNION ALL
    SELECT {key}, if(z <= threshold, left_id, right_id)
    FROM walk JOIN forest_nodes USING (node_id) JOIN scaled USING ({key}, feature))
SELECT {key}, list_sum(list(probability ORDER BY tree_id)) / count(*) AS probability
FROM walk JOIN forest_nodes USING (node_id) WHERE is_leaf GROUP BY {key}
"""

_DECISION_SQL = f"""if({IS_PROBABILITY_SQL}, probability, NULL) AS risk_probability,
    CASE WHEN risk_probability >= 0.5 THEN 'High Risk'
         WHEN risk_probability < 0.5 THEN 'Low Risk' END AS risk_label,
    greatest(risk_probability, 1 - risk_probability) AS confidence"""


def _probabilities_sql(customers: str) -> str:
    return _FOREST_SQL.format(
        key=CUSTOMER_ID_COL, cells=UNPIVOT_CUSTOMERS_SQL.format(customers=customers)
    )


def _transaction_decisions_sql(rows: str) -> str:
    count_exprs = [
        f"count(*) FILTER ({condition}) AS {name}"
        for name, condition in PRODUCTION_INDICATOR_CONDITIONS_SQL.items()
    ]
    customers = f"({customer_metrics_sql(rows, rows, ', '.join(count_exprs))})"
    return f"SELECT CustomerId, {_DECISION_SQL} FROM ({_probabilities_sql(customers)})"


def risk_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each logged probability to a risk label and confidence."""
    scores_df = inputs.read_holdout_scores(spark, data_dir)
    return scores_df.select(
        "run_id", CUSTOMER_ID_COL, *scoring.decision(col("probability"))
    )


RISK_DECISION_SQL = f"SELECT run_id, CustomerId, {_DECISION_SQL} FROM holdout_scores"


def predict_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved forest's probability and predicted class for each labelled customer."""
    customers_df = inputs.labelled_customers(spark, data_dir)
    return with_prediction(load_model(spark, data_dir).predict(customers_df))


SAVED_FOREST_PREDICTIONS_SQL = f"""
SELECT *, (probability > 0.5)::INTEGER AS prediction
FROM ({_probabilities_sql("labelled_customers")})
"""


def saved_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved forest's confusion matrix and metrics on the labelled customers."""
    customers_df = inputs.labelled_customers(spark, data_dir)
    scores_df = load_model(spark, data_dir).predict(customers_df, keep=[LABEL_COL])
    return evaluate(scores_df).select("row_count", *CONFUSION_CELLS, *METRICS)


SAVED_MODEL_BACKTEST_SQL = f"""
WITH scores AS (
    SELECT 'saved' AS run_id, is_high_risk, probability
    FROM ({SAVED_FOREST_PREDICTIONS_SQL}) JOIN labelled_customers USING (CustomerId))
SELECT row_count, tn, fp, fn, tp, accuracy, "precision", recall, f1, roc_auc
FROM ({EVALUATION_SQL.format(scores="scores")})
"""


def score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a decision per row of a feature table with mismatched columns and missing values."""
    source_path = inputs.location(data_dir, "unlabelled_customers")
    return jobs.score_feature_table(
        spark, source_path, data_dir, create_scratch_folder(spark, "decisions")
    )


FEATURE_TABLE_DECISIONS_SQL = f"""
SELECT CustomerId, {_DECISION_SQL} FROM ({_probabilities_sql(f"({ALIGNED_FEATURES_SQL})")})
"""


def score_customers_from_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer directly from raw transactions and write the decisions."""
    source_path = inputs.location(data_dir, "raw_transactions")
    return jobs.score_transactions(
        spark, source_path, data_dir, create_scratch_folder(spark, "decisions")
    )


CUSTOMER_DECISIONS_SQL = _transaction_decisions_sql("raw_transactions")


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a decision for each valid logged request and quarantine invalid requests."""
    source_path = inputs.location(data_dir, "score_requests")
    decisions_df = jobs.score_requests(
        spark, source_path, data_dir, create_scratch_folder(spark, "answers")
    )
    return decisions_df.select(
        "request_id", CUSTOMER_ID_COL, "accepted", *DECISION_COLUMNS
    )


REQUEST_DECISIONS_SQL = f"""
WITH valid AS (SELECT request_id, feature, v FROM ({REQUEST_FIELDS_SQL}) WHERE accepted)
SELECT request_id, CustomerId, probability IS NOT NULL AS accepted, {_DECISION_SQL}
FROM score_requests
LEFT JOIN ({_FOREST_SQL.format(key="request_id", cells="FROM valid")}) USING (request_id)
"""


def decision_changes_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who are new or whose risk label changes after ingesting the deliveries."""
    return jobs.changes_after_delivery(
        spark,
        source=inputs.location(data_dir, "raw_transactions"),
        delivery=inputs.location(data_dir, "transaction_lines"),
        model=data_dir,
        output=create_scratch_folder(spark, "changes"),
    )


DECISION_CHANGES_SQL = f"""
WITH combined AS MATERIALIZED (
    SELECT * EXCLUDE (LoadDate)
           REPLACE (make_timestamp(epoch_us(TransactionStartTime)) AS TransactionStartTime)
    FROM raw_transactions
    UNION ALL FROM ({ACCEPTED_TRANSACTIONS_SQL}))
SELECT CustomerId, earlier.risk_probability AS old_probability, earlier.risk_label AS old_label,
       later.risk_probability AS new_probability, later.risk_label AS new_label
FROM ({_transaction_decisions_sql("combined")}) later
LEFT JOIN ({CUSTOMER_DECISIONS_SQL}) earlier USING (CustomerId)
WHERE earlier.risk_label IS DISTINCT FROM later.risk_label
"""


def risk_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction counts, amounts and fraud counts by product category and risk label."""
    transactions_df = inputs.read_raw_transactions(spark, data_dir)
    decisions_df = load_model(spark, data_dir).decide_from_transactions(transactions_df)
    return scoring.risk_by_category(transactions_df, decisions_df)


RISK_BY_CATEGORY_SQL = f"""
SELECT ProductCategory, coalesce(risk_label, 'Unscored') AS risk_label, count(*) AS row_count,
       count(DISTINCT CustomerId) AS customers,
       coalesce(sum(Amount) FILTER (isfinite(Amount)), 0) AS total_amount,
       coalesce(sum(FraudResult), 0)::BIGINT AS fraud_count
FROM raw_transactions LEFT JOIN ({CUSTOMER_DECISIONS_SQL}) USING (CustomerId)
WHERE ProductCategory IS NOT NULL GROUP BY ALL
"""


# Score unscaled, long-format ``cells`` (key, feature, v) with each catalog model in ``runs``.
_RUN_MODELS_SQL = """
WITH RECURSIVE cells AS MATERIALIZED ({cells}),
scaled AS MATERIALIZED (
    SELECT {key}, model_id, feature, coefficient,
           if(cells.feature IS NULL, 0, if(isfinite(v), v, fit_median)) AS filled,
           (filled - fit_mean) / fit_scale AS z
    FROM (FROM (SELECT DISTINCT {key} FROM cells), run_model_features)
    LEFT JOIN cells USING ({key}, feature)
    WHERE model_id IN (SELECT model_id FROM run_models SEMI JOIN {runs} USING (model_path))),
walk AS (
    SELECT {key}, root.* FROM (SELECT DISTINCT {key}, model_id FROM scaled)
    JOIN run_model_nodes root USING (model_id) WHERE node_depth = 0
    UNION ALL
    SELECT {key}, child.* FROM walk JOIN scaled USING ({key}, model_id, feature)
    JOIN run_model_nodes child
        ON child.node_id = if(z <= walk.threshold, walk.left_id, walk.right_id)),
terms AS (
    SELECT {key}, model_id, tree_id AS place, leaf_value AS term FROM walk WHERE is_leaf
    UNION ALL
    SELECT {key}, model_id, 0, coefficient * z
    FROM scaled JOIN run_models USING (model_id) WHERE model_kind = 'logistic')
SELECT {key}, model_path, model_kind,
       if(model_kind = 'forest', list_sum(list(term ORDER BY place)) / count(*),
          1 / (1 + exp(least(-intercept - sum(term), 709)))) AS probability
FROM terms JOIN run_models USING (model_id) GROUP BY {key}, model_path, model_kind, intercept
"""


def score_with_recorded_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a feature table with the model from each logged run and write the decisions."""
    return deployment.score_with_runs(
        spark,
        source=inputs.location(data_dir, "unlabelled_customers"),
        runs=inputs.location(data_dir, "training_runs"),
        output=create_scratch_folder(spark, "decisions"),
        catalog=data_dir,
    )


_UNPIVOT_UNLABELLED_SQL = """
FROM (SELECT CustomerId, COLUMNS(* EXCLUDE (CustomerId))::DOUBLE FROM unlabelled_customers)
UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (CustomerId))))"""

RECORDED_RUN_DECISIONS_SQL = f"""
SELECT run_id, CustomerId, model_kind, {_DECISION_SQL}
FROM ({_RUN_MODELS_SQL.format(key=CUSTOMER_ID_COL, cells=_UNPIVOT_UNLABELLED_SQL, runs="training_runs")})
JOIN training_runs USING (model_path)
"""


def deploy_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the model from each experiment's best run and score all logged requests with it."""
    return deployment.deploy_best_models(
        spark,
        source=inputs.location(data_dir, "score_requests"),
        runs=inputs.location(data_dir, "training_runs"),
        model=data_dir,
        output=create_scratch_folder(spark, "deployment"),
        scores=inputs.location(data_dir, "holdout_scores"),
        catalog=data_dir,
    )


DEPLOYED_DECISIONS_SQL = f"""
WITH valid AS (SELECT request_id, feature, v FROM ({REQUEST_FIELDS_SQL}) WHERE accepted),
winners AS (FROM ({BEST_MODEL_SQL}) JOIN run_models USING (model_path))
SELECT experiment, run_id, model_kind, request_id, CustomerId,
       probability IS NOT NULL AS accepted, {_DECISION_SQL}
FROM (FROM winners, score_requests)
LEFT JOIN ({_RUN_MODELS_SQL.format(key="request_id", cells="FROM valid", runs="winners")})
USING (request_id, model_path, model_kind)
"""
