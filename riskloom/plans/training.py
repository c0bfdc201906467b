"""Jobs that train, compare and export classifiers.

A tracking folder contains ``history`` (one record per training run), ``runs/<run id>`` (each run's
model and predictions) and the latest ``reports``.
"""

import datetime
import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import avg, col, lit, when

from riskloom.functions.numbers import round_half_even
from riskloom.operators import evaluation
from riskloom.operators.classifiers import (
    FINAL_FOREST,
    MAX_FIT_ROWS,
    BoostingSettings,
    ForestSettings,
    LogisticSettings,
    Settings,
)
from riskloom.operators.evaluation import CONFUSION_CELLS, METRICS, with_prediction
from riskloom.operators.features import customer_features, rfm_features
from riskloom.operators.preprocessing import Feature, to_raw_units
from riskloom.operators.scoring import RiskModel
from riskloom.operators.segments import Labelling
from riskloom.operators.splitting import split_report, stratified_split
from riskloom.operators.training_table import Examples, TrainingTable
from riskloom.operators.tuning import ForestGrid, best_setting, cross_validate
from riskloom.plans.features import read_period
from riskloom.schema import CUSTOMER_ID_COL, LABEL_COL, SEED, SPENDING_METRICS
from riskloom.session import run_concurrently
from riskloom.sources.local import create_local_df
from riskloom.sources.models import load_model, load_scaling_params, save_model
from riskloom.sources.run_history import (
    RUN_RECORDS,
    describe_runs,
    read_history,
    record_runs,
)
from riskloom.sources.storage import join_path, materialize
from riskloom.sources.tables import is_csv, read_customers, write_table, write_tables

log = logging.getLogger(__name__)

DEFAULT_EXPERIMENT = "customer_risk"

# Hyperparameters of the untuned models, keyed by run name.
MODEL_SETTINGS: dict[str, Settings] = {
    "logistic_regression": LogisticSettings(),
    "random_forest": ForestSettings(),
    "boosted_trees": BoostingSettings(),
    "final_forest": FINAL_FOREST,
}

# Metrics that leak the proxy label: they define it or derive directly from those that do.
LABEL_SOURCE_METRICS = (*SPENDING_METRICS, "total_transactions")


@dataclass(frozen=True)
class TrainingRun:
    """A trained model's parameters, output folder, predictions and test metrics."""

    run_id: str
    name: str
    started_at: datetime.datetime
    params: dict[str, object]
    folder: str
    predictions: DataFrame
    figures: Row


class Experiment:
    """A train/test split of the labelled customers, shared by all models trained on it."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        tracking_dir: str,
        name: str,
        exclude: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = tracking_dir
        self._name = name
        customers_df = read_customers(spark, source, [LABEL_COL])
        table = TrainingTable.split(customers_df, exclude)
        features = to_raw_units(table.features, load_scaling_params(spark, source))
        self.table = TrainingTable(features, materialize(table.rows))
        self.examples = Examples.of(self.table.train)
        self._inputs = {
            "seed": SEED,
            "train_rows": self.examples.count,
            "features": json.dumps([feature.name for feature in features]),
            "excluded": json.dumps(
                [name for name in customers_df.columns if name in exclude]
            ),
        }

    def train(self, name: str, settings: Settings) -> TrainingRun:
        """Fit and save a model, score all rows, and evaluate it on the test set."""
        run_id = uuid.uuid4().hex
        started_at = datetime.datetime.now(datetime.timezone.utc)
        run_dir = join_path(self._folder, "runs", run_id)
        model = RiskModel(self.table.features, settings.fit(self.examples))
        scored_df = with_prediction(model.classify(self.table.rows))

        def write_and_evaluate() -> tuple[DataFrame, Row]:
            written_df = write_table(
                scored_df.drop("fold"), join_path(run_dir, "predictions")
            )
            return (
                written_df,
                evaluation.evaluate(written_df.filter(col("split") == "test")).first(),
            )

        save = partial(
            save_model, self._spark, model, join_path(run_dir, "model"), run_id
        )
        (predictions_df, test_metrics), _ = run_concurrently(
            self._spark, [write_and_evaluate, save]
        )
        log.info("%s: %s", name, {metric: test_metrics[metric] for metric in METRICS})
        params = settings.METHOD | self._inputs | asdict(settings)
        return TrainingRun(
            run_id, name, started_at, params, run_dir, predictions_df, test_metrics
        )

    def tune(self, grid: ForestGrid) -> tuple[TrainingRun, DataFrame]:
        """Grid search on the training folds, then train with the best hyperparameters.

        Returns the training run and the search results.
        """
        cv_scores = cross_validate(self.table.train, grid)
        best_params = best_setting(cv_scores)
        run = self.train("tuned_forest", best_params)
        rows = [
            (
                setting_no,
                s.max_depth,
                s.min_leaf,
                s.min_split,
                s.trees,
                cv_scores[s],
                s == best_params,
            )
            for setting_no, s in enumerate(cv_scores, start=1)
        ]
        search_df = create_local_df(
            self._spark,
            rows,
            "setting_no int, max_depth int, min_leaf int, min_split int, trees int, "
            "cv_roc_auc double, is_best boolean",
        )
        test_roc_auc = when(col("is_best"), lit(run.figures.roc_auc).cast("double"))
        search_df = search_df.withColumn("test_roc_auc", test_roc_auc)
        return run, write_table(search_df, join_path(run.folder, "search"))

    def record(self, runs: Sequence[TrainingRun], **reports: DataFrame) -> None:
        """Add the runs to the history, and write the split report and any additional reports."""

        def serialize_params(run: TrainingRun, train_order: int) -> list[tuple]:
            param_items = (run.params | {"train_order": train_order}).items()
            return [
                (param, None if value is None else str(value))
                for param, value in param_items
            ]

        rows = [
            (
                run.run_id,
                self._name,
                run.name,
                run.started_at,
                serialize_params(run, train_order),
                join_path(run.folder, "model"),
                *(run.figures[metric] for metric in METRICS),
            )
            for train_order, run in enumerate(runs, start=1)
        ]
        runs_df = create_local_df(self._spark, rows, RUN_RECORDS)
        reports["split"] = split_report(self.table.rows)
        run_concurrently(
            self._spark,
            [
                lambda: record_runs(runs_df, join_path(self._folder, "history")),
                lambda: write_tables(reports, join_path(self._folder, "reports")),
            ],
        )


def split_customers(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each customer's train/test split and fold as ``assignments``, plus a split ``report``."""
    assignments_df = stratified_split(
        read_customers(spark, source, [LABEL_COL]).select(CUSTOMER_ID_COL, LABEL_COL)
    )
    written_tables = write_tables(
        {"assignments": assignments_df, "report": split_report(assignments_df)}, output
    )
    return written_tables["assignments"]


def train_model(
    spark: SparkSession,
    source: str,
    output: str,
    kind: str,
    experiment: str = DEFAULT_EXPERIMENT,
    exclude: Sequence[str] = (),
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train, save and record a model of the given kind. Returns its train and test predictions."""
    settings = _get_model_settings(kind, max_fit_rows)
    trainer = Experiment(spark, source, output, experiment, exclude)
    run = trainer.train(kind, settings)
    trainer.record([run])
    return run.predictions


def tune_forest(
    spark: SparkSession,
    source: str,
    output: str,
    experiment: str = DEFAULT_EXPERIMENT,
    exclude: Sequence[str] = (),
    max_fit_rows: int = MAX_FIT_ROWS,
    grid: ForestGrid = ForestGrid(),
) -> DataFrame:
    """Cross-validate random forest hyperparameters, then train, save and record the best model.

    Returns the grid search results.
    """
    trainer = Experiment(spark, source, output, experiment, exclude)
    run, search_df = trainer.tune(replace(grid, max_fit_rows=max_fit_rows))
    trainer.record([run])
    return search_df


def train_and_compare(
    spark: SparkSession,
    source: str,
    output: str,
    experiment: str = DEFAULT_EXPERIMENT,
    exclude: Sequence[str] = (),
    max_fit_rows: int = MAX_FIT_ROWS,
    grid: ForestGrid = ForestGrid(),
) -> DataFrame:
    """Train four models on the same split, record them, and flag the best by test ROC-AUC."""
    trainer = Experiment(spark, source, output, experiment, exclude)

    def make_training_task(kind: str):
        return lambda: trainer.train(kind, _get_model_settings(kind, max_fit_rows))

    runs = run_concurrently(
        spark,
        [
            make_training_task("logistic_regression"),
            make_training_task("random_forest"),
            lambda: trainer.tune(replace(grid, max_fit_rows=max_fit_rows))[0],
            make_training_task("boosted_trees"),
        ],
    )
    comparison_df = _build_comparison_table(spark, runs, trainer.examples.count)
    rounded_metrics = [
        round_half_even(col(metric), 4).alias(metric) for metric in METRICS
    ]
    trainer.record(
        runs,
        comparison=comparison_df.select(
            "model", "train_order", *rounded_metrics, "is_best"
        ),
        best_confusion_matrix=comparison_df.filter("is_best").select(
            "model", *CONFUSION_CELLS
        ),
    )
    return comparison_df


def train_baselines(
    spark: SparkSession,
    source: str,
    output: str,
    experiment: str = DEFAULT_EXPERIMENT,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train and record the three untuned models, plus a forest without ``LABEL_SOURCE_METRICS``.

    Returns the full run history, with each run's model type, hyperparameters and inputs as columns.
    """
    create_trainer = partial(Experiment, spark, source, output, experiment)
    full_trainer, ablation_trainer = run_concurrently(
        spark, [create_trainer, partial(create_trainer, LABEL_SOURCE_METRICS)]
    )

    def train(kind: str) -> TrainingRun:
        trainer = ablation_trainer if kind == "final_forest" else full_trainer
        return trainer.train(kind, _get_model_settings(kind, max_fit_rows))

    full_trainer.record(
        run_concurrently(spark, [partial(train, kind) for kind in MODEL_SETTINGS])
    )
    return describe_runs(read_history(spark, join_path(output, "history")))


def export_final_model(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Fit the production forest on all labelled customers and overwrite the saved model.

    The model expects unscaled inputs, even when trained on the standardized output of ``label``.
    Returns the reloaded model's predictions for the customers, with the training accuracy.
    """
    customers_df = read_customers(spark, source, [LABEL_COL])
    scaling_params = load_scaling_params(spark, source)
    if is_csv(spark, source):
        customers_df = materialize(customers_df)
    table_features = save_final_model(customers_df, output, scaling_params)
    reloaded_model = load_model(spark, output)
    if scaling_params:
        reloaded_model = replace(reloaded_model, features=table_features)
    predictions_df = materialize(
        with_prediction(
            reloaded_model.predict(customers_df, [CUSTOMER_ID_COL, LABEL_COL])
        )
    )
    accuracy_df = predictions_df.agg(
        avg((col("prediction") == col(LABEL_COL)).cast("int"))
    )
    return predictions_df.withColumn("training_accuracy", accuracy_df.scalar())


def save_final_model(
    customers_df: DataFrame, model_dir: str, scaling_params: Sequence[Feature] = ()
) -> Sequence[Feature]:
    """Fit the production forest on labelled customers and save it with its preprocessing.

    ``scaling_params`` describes the standardization already applied to the table, if any. Returns
    the feature definitions in the table's own units.
    """
    table = TrainingTable.whole(customers_df)
    forest = FINAL_FOREST.fit(Examples.of(table.rows))
    model = RiskModel(to_raw_units(table.features, scaling_params), forest)
    save_model(customers_df.sparkSession, model, model_dir)
    return table.features


def predict_later_label(
    spark: SparkSession, source: str, output: str, loaded_before: datetime.date
) -> DataFrame:
    """Predict the full-history label from the features available before ``loaded_before``.

    A label computed over the same period as the features suffers from target leakage, since it is a
    function of three of them. This job shows how much signal remains when the features predate it.
    """

    def compute_labels() -> DataFrame:
        rfm_df = materialize(rfm_features(read_period(spark, source)))
        return (
            Labelling.fit(rfm_df, standard_units=True)
            .label(rfm_df)
            .select(CUSTOMER_ID_COL, LABEL_COL)
        )

    early_features_df, labels_df = run_concurrently(
        spark,
        [
            lambda: customer_features(read_period(spark, source, before=loaded_before)),
            compute_labels,
        ],
    )
    table = TrainingTable.split(
        materialize(early_features_df.join(labels_df, CUSTOMER_ID_COL)),
        keep=["recency"],
    )
    model = RiskModel(table.features, FINAL_FOREST.fit(Examples.of(table.train)))
    scoring_df = table.rows.select(
        CUSTOMER_ID_COL,
        col("recency").alias("early_recency"),
        LABEL_COL,
        "split",
        "inputs",
    )
    return write_table(
        with_prediction(model.classify(scoring_df)), join_path(output, "predictions")
    )


def _get_model_settings(kind: str, max_fit_rows: int) -> Settings:
    settings = MODEL_SETTINGS[kind]
    is_forest = isinstance(settings, ForestSettings)
    return replace(settings, max_fit_rows=max_fit_rows) if is_forest else settings


def _build_comparison_table(
    spark: SparkSession, runs: Sequence[TrainingRun], train_row_count: int
) -> DataFrame:
    best_run = max(
        runs,
        key=lambda run: -1.0 if run.figures.roc_auc is None else run.figures.roc_auc,
    )
    metric_names = ("row_count", *CONFUSION_CELLS, *METRICS)
    rows = [
        (
            run.name,
            train_order,
            train_row_count,
            *(run.figures[name] for name in metric_names),
            run is best_run,
        )
        for train_order, run in enumerate(runs, start=1)
    ]
    return create_local_df(
        spark,
        rows,
        "model string, train_order int, train_rows long, test_rows long, "
        "tn long, fp long, fn long, tp long, "
        "accuracy double, precision double, recall double, f1 double, roc_auc double, "
        "is_best boolean",
    )
