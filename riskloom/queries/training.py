"""Train/test split and model training queries for labelled customers."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import classifiers, splitting
from riskloom.operators.scoring import DECISION_COLUMNS
from riskloom.operators.training_table import TrainingTable
from riskloom.plans import end_to_end, labels, scoring, training
from riskloom.queries import inputs
from riskloom.queries.features import (
    LATER_PERIOD_START,
    PRODUCTION_INDICATOR_CONDITIONS_SQL,
    STANDARDIZED_SQL,
)
from riskloom.schema import CUSTOMER_ID_COL, LABEL_COL, CUSTOMER_METRICS, RFM_COLS
from riskloom.sources.storage import join_path, create_scratch_folder
from riskloom.sources.tables import read_customers


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an exact stratified 80/20 train/test split and a report on both sets."""
    split_df = training.split_customers(
        spark,
        _get_labelled_customers_path(data_dir),
        create_scratch_folder(spark, "split"),
    )
    return split_df.drop("fold")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stratified split with training customers assigned to five stratified folds."""
    return splitting.stratified_split(_read_labels(spark, data_dir))


def split_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and high-risk percentage of the training and test sets."""
    return splitting.split_report(stratified_folds(spark, data_dir))


# Largest remainder method: with two classes, this reduces to rounding the high-risk test quota.
SPLIT_LABEL_BALANCE_SQL = """
WITH quotas AS (
    SELECT count(*) AS n, count(*) FILTER (is_high_risk = 1) AS ones, (n + 4) // 5 AS places,
           places * ones // n + (2 * (places * ones % n) > n)::BIGINT AS quota
    FROM labelled_customers)
SELECT *, 100 * high_risk / customers AS high_risk_pct
FROM (SELECT unnest(['test', 'train']) AS split, unnest([places, n - places]) AS customers,
             unnest([quota, ones - quota]) AS high_risk FROM quotas)
"""


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of each class by hash, so assignments stay stable as the table grows."""
    return splitting.hash_split(_read_labels(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add balanced class weights so that both classes contribute equally to training."""
    labels_df = _read_labels(spark, data_dir)
    return labels_df.withColumn(
        "weight", splitting.balanced_class_weight(splitting.class_sizes(labels_df))
    )


CLASS_WEIGHTS_SQL = """
SELECT CustomerId, is_high_risk,
       count(*) OVER () / (count(DISTINCT is_high_risk) OVER ()
                           * count(*) OVER (PARTITION BY is_high_risk)) AS weight
FROM labelled_customers
"""


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training data: each customer's label and preprocessed feature values."""
    return TrainingTable.whole(inputs.labelled_customers(spark, data_dir)).rows


TRAINING_FRAME_SQL = f"""
SELECT CustomerId, is_high_risk, [{", ".join([*CUSTOMER_METRICS, *PRODUCTION_INDICATOR_CONDITIONS_SQL])}] AS inputs
FROM (SELECT * REPLACE ({", ".join(map(STANDARDIZED_SQL.format, CUSTOMER_METRICS))})
      FROM labelled_customers)
"""


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and log a class-balanced logistic regression; score the train and test sets."""
    return _train(spark, data_dir, "logistic_regression")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a class-balanced logistic model fit on all labelled customers."""
    training_table = TrainingTable.whole(inputs.labelled_customers(spark, data_dir))
    return classifiers.logistic_coefficients(training_table)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and log a class-balanced, full-depth forest; score the train and test sets."""
    return _train(spark, data_dir, "random_forest")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and log gradient-boosted trees; score the train and test sets."""
    return _train(spark, data_dir, "boosted_trees")


def train_without_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without the label's source metrics to measure the other features' predictive power."""
    return _train(
        spark, data_dir, "final_forest", exclude=training.LABEL_SOURCE_METRICS
    )


def tuned_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 81 forest hyperparameter sets, then refit, test, save and log the best."""
    return training.tune_forest(
        spark,
        _get_labelled_customers_path(data_dir),
        create_scratch_folder(spark, "tracking"),
    )


def train_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train four classifiers on the same split, log each run and flag the best."""
    return training.train_and_compare(
        spark,
        _get_labelled_customers_path(data_dir),
        create_scratch_folder(spark, "tracking"),
    )


def track_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train four models and read each one's type, hyperparameters and features from its run log."""
    return training.train_baselines(
        spark,
        _get_labelled_customers_path(data_dir),
        create_scratch_folder(spark, "tracking"),
    )


def label_export_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run labelling, model export and scoring as three jobs that communicate only through files.

    Return each customer's probability from both standardized features and raw transactions.
    """
    source_path = inputs.location(data_dir, "raw_transactions")
    output_dir = create_scratch_folder(spark, "jobs")
    labelled_path = join_path(output_dir, "labelled")
    model_path = join_path(output_dir, "model")
    labels.label_customers(spark, source_path, output_dir)
    predictions_df = training.export_final_model(spark, labelled_path, model_path)
    decisions_df = scoring.score_transactions(
        spark, source_path, model_path, output_dir
    )
    return (
        read_customers(spark, labelled_path)
        .select(CUSTOMER_ID_COL, *RFM_COLS, LABEL_COL)
        .join(
            predictions_df.select(
                CUSTOMER_ID_COL,
                predictions_df.probability.alias("training_probability"),
            ),
            CUSTOMER_ID_COL,
        )
        .join(decisions_df, CUSTOMER_ID_COL)
    )


def export_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the production forest on all labelled customers, then save, reload and predict."""
    return training.export_final_model(
        spark,
        _get_labelled_customers_path(data_dir),
        create_scratch_folder(spark, "model"),
    )


def predict_later_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's eventual label using only features from the earlier period."""
    source_path = inputs.location(data_dir, "raw_transactions")
    output_dir = create_scratch_folder(spark, "later")
    return training.predict_later_label(
        spark, source_path, output_dir, LATER_PERIOD_START
    )


def retrain_and_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, save and reload the production forest, then score all logged requests."""
    requests_path = inputs.location(data_dir, "score_requests")
    output_dir = create_scratch_folder(spark, "retrain")
    decisions_df = end_to_end.retrain_and_score(
        spark, _get_labelled_customers_path(data_dir), requests_path, output_dir
    )
    return decisions_df.select(
        "request_id", CUSTOMER_ID_COL, "accepted", *DECISION_COLUMNS
    )


def transactions_to_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature engineering, labelling, forest export and scoring on the raw transactions."""
    source_path = inputs.location(data_dir, "raw_transactions")
    return end_to_end.transactions_to_risk_scores(
        spark, source_path, create_scratch_folder(spark, "chain")
    )


def _get_labelled_customers_path(data_dir: str) -> str:
    return inputs.location(data_dir, "labelled_customers")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.labelled_customers(spark, data_dir).select(CUSTOMER_ID_COL, LABEL_COL)


def _train(
    spark: SparkSession, data_dir: str, kind: str, exclude: tuple = ()
) -> DataFrame:
    output_dir = create_scratch_folder(spark, "tracking")
    return training.train_model(
        spark, _get_labelled_customers_path(data_dir), output_dir, kind, exclude=exclude
    )
