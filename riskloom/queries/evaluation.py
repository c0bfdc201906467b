"""Queries that evaluate past training runs on their holdout sets."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import evaluation
from riskloom.operators.evaluation import CONFUSION_CELLS, METRICS
from riskloom.queries import inputs

_RUN_GROUP_COLS = ["run_id"]

# isfinite is needed because DuckDB evaluates range filters from Parquet statistics, which omit NaN.
IS_PROBABILITY_SQL = "isfinite(probability) AND probability BETWEEN 0 AND 1"

EVALUATION_SQL = f"""
WITH rows AS (
    SELECT run_id, coalesce(is_high_risk IN (0, 1) AND {IS_PROBABILITY_SQL}, false) AS ok,
           if(ok, is_high_risk, NULL) AS y, if(ok, probability, NULL) AS p
    FROM {{scores}}),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY p)
              + (count(*) OVER (PARTITION BY run_id, p) - 1) / 2 AS midrank
    FROM rows)
SELECT run_id, count(*) FILTER (y = 0 AND p <= 0.5) AS tn,
       count(*) FILTER (y = 0 AND p > 0.5) AS fp, count(*) FILTER (y = 1 AND p <= 0.5) AS fn,
       count(*) FILTER (y = 1 AND p > 0.5) AS tp, count(*) FILTER (NOT ok) AS skipped,
       tp + fn AS positives, tn + fp AS negatives, count(y) AS row_count,
       (tp + tn) / greatest(row_count, 1) AS accuracy, tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(positives, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       (sum(midrank * y) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS roc_auc
FROM ranked GROUP BY run_id
"""
_RUN_METRICS_SQL = EVALUATION_SQL.format(scores="holdout_scores")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives and negatives for each run."""
    return evaluation.confusion_matrix(
        inputs.read_holdout_scores(spark, data_dir), _RUN_GROUP_COLS
    )


CONFUSION_MATRIX_SQL = (
    f"SELECT run_id, tn, fp, fn, tp, skipped FROM ({_RUN_METRICS_SQL})"
)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, and its precision, recall and F1 for the high-risk class."""
    return evaluation.with_classification_metrics(
        confusion_matrix(spark, data_dir)
    ).drop(*CONFUSION_CELLS, "skipped")


CLASSIFICATION_METRICS_SQL = f"""
SELECT run_id, row_count, accuracy, "precision", recall, f1 FROM ({_RUN_METRICS_SQL})
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each run."""
    metrics_df = evaluation.evaluate(
        inputs.read_holdout_scores(spark, data_dir), _RUN_GROUP_COLS
    )
    return metrics_df.select("run_id", "positives", "negatives", "roc_auc")


ROC_AUC_SQL = f"SELECT run_id, positives, negatives, roc_auc FROM ({_RUN_METRICS_SQL})"


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC-AUC to within 0.002, without shuffling its scores."""
    return evaluation.approximate_roc_auc(
        inputs.read_holdout_scores(spark, data_dir), _RUN_GROUP_COLS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, precision and recall across high-risk thresholds."""
    return evaluation.threshold_sweep(
        inputs.read_holdout_scores(spark, data_dir), _RUN_GROUP_COLS
    )


THRESHOLD_SWEEP_SQL = f"""
SELECT run_id, threshold_pct, count(*) FILTER (y = 0 AND NOT flagged) AS tn,
       count(*) FILTER (y = 0 AND flagged) AS fp, count(*) FILTER (y = 1 AND NOT flagged) AS fn,
       count(*) FILTER (y = 1 AND flagged) AS tp, tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall
FROM (SELECT *, if({IS_PROBABILITY_SQL}, is_high_risk, NULL) AS y,
             probability >= threshold_pct / 100 AS flagged
      FROM (SELECT *, unnest(range(5, 100, 5))::INTEGER AS threshold_pct FROM holdout_scores))
GROUP BY run_id, threshold_pct
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each experiment's runs on the five test metrics."""
    return evaluation.compare_runs(run_results(spark, data_dir))


MODEL_COMPARISON_SQL = f"""
SELECT run_id, experiment, run_name,
       row_number() OVER (PARTITION BY experiment ORDER BY started_at, run_id)::INTEGER
           AS train_order,
       {", ".join(f'round_even("{m}" * 10000, 0) / 10000 AS "{m}"' for m in METRICS)}
FROM training_runs JOIN ({_RUN_METRICS_SQL}) USING (run_id) WHERE row_count > 0
"""


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's best run by test ROC-AUC, with its confusion matrix."""
    best_runs_df = evaluation.best_runs(run_results(spark, data_dir))
    return best_runs_df.select(
        "experiment", "run_id", "run_name", "model_path", "roc_auc", *CONFUSION_CELLS
    )


BEST_MODEL_SQL = f"""
SELECT experiment, run_id, run_name, model_path, roc_auc, tn, fp, fn, tp
FROM training_runs JOIN ({_RUN_METRICS_SQL}) USING (run_id) WHERE roc_auc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY roc_auc DESC, started_at, run_id) = 1
"""


def run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training runs with their confusion matrix counts and unrounded test metrics."""
    runs_df = inputs.training_runs(spark, data_dir)
    return evaluation.evaluate_runs(
        runs_df, inputs.read_holdout_scores(spark, data_dir)
    )
