"""Jobs that score with the models of recorded training runs.

``runs`` is a table of run records, such as a tracking directory's ``history``. A record's model
path resolves to a directory, or else to a ``catalog`` entry; see ``riskloom.sources.run_models``.
"""

import logging
from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskloom.functions.names import ExactColumns
from riskloom.operators.evaluation import best_runs, evaluate_runs
from riskloom.operators.requests import validate
from riskloom.operators.scoring import decision, request_values, score_with_models
from riskloom.plans.scoring import get_rejected_requests, drop_accepted_bodies
from riskloom.schema import CUSTOMER_ID_COL, REQUESTS_SCHEMA, RUNS_SCHEMA, SCORES_SCHEMA
from riskloom.session import cached, run_concurrently, ensure_min_partitions
from riskloom.sources.local import collect_bounded, create_local_df
from riskloom.sources.models import (
    ModelNotFoundError,
    load_features,
    load_model_with_run,
    save_model,
)
from riskloom.sources.run_history import RUN_RECORDS
from riskloom.sources.run_models import load_run_models
from riskloom.sources.storage import join_path
from riskloom.sources.tables import (
    read_customers,
    read_table,
    write_table,
    write_tables,
)

log = logging.getLogger(__name__)

# Limit the number of models per job because every executor holds all of them in memory.
MODEL_BATCH_SIZE = 1_000


def score_with_runs(
    spark: SparkSession,
    source: str,
    runs: str,
    output: str,
    run_ids: Sequence[str] = (),
    catalog: str | None = None,
) -> DataFrame:
    """Score every row of a feature table with each run's model and overwrite ``decisions``.

    By default all runs are used, and those without a saved model are listed in ``skipped_runs``.
    Any run specified in ``run_ids`` must exist and have a saved model.
    """
    runs_df = read_table(spark, runs, RUNS_SCHEMA).select("run_id", "model_path")
    if run_ids:
        runs_df = runs_df.filter(col("run_id").isin(*run_ids))
    model_paths = dict(
        collect_bounded(runs_df, MODEL_BATCH_SIZE, "runs to score with at once")
    )
    if unknown_ids := sorted(set(run_ids) - set(model_paths)):
        raise LookupError(f"{runs} has no runs {unknown_ids}")
    models_by_path = load_run_models(spark, model_paths.values(), catalog)
    skipped_runs = {
        run_id: path
        for run_id, path in model_paths.items()
        if path not in models_by_path
    }
    if skipped_runs and run_ids:
        raise ModelNotFoundError(f"the runs {sorted(skipped_runs)} have no saved model")
    if skipped_runs:
        log.warning(
            "the runs %s have no saved model and are left out", sorted(skipped_runs)
        )

    customers = ExactColumns(ensure_min_partitions(read_customers(spark, source)))
    models = {
        (run_id,): models_by_path[path]
        for run_id, path in model_paths.items()
        if path in models_by_path
    }
    scored_df = score_with_models(customers.frame, customers, models, ["run_id"])
    customer_id = customers[CUSTOMER_ID_COL].alias(CUSTOMER_ID_COL)
    tables = {
        "decisions": scored_df.select(
            "run_id", customer_id, "model_kind", *decision(col("probability"))
        ),
        "skipped_runs": create_local_df(
            spark, skipped_runs.items(), "run_id string, model_path string"
        ),
    }
    return write_tables(tables, output)["decisions"]


def publish_best_models(
    spark: SparkSession,
    runs: str,
    output: str,
    scores: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Publish the model of each experiment's best run and overwrite the ``deployments`` report.

    Runs are ranked using their test ``scores`` if provided, otherwise by their recorded ROC-AUC.
    If the best run has no saved model, there is no fallback to another run.
    """
    if scores is None:
        metrics_df = read_table(spark, runs, RUN_RECORDS)
    else:
        metrics_df = evaluate_runs(
            read_table(spark, runs, RUNS_SCHEMA),
            read_table(spark, scores, SCORES_SCHEMA),
        )
    best_runs_df = best_runs(metrics_df).select("experiment", "run_id", "model_path")
    experiments_df = (
        read_table(spark, runs, RUNS_SCHEMA).select("experiment").distinct()
    )
    candidates_df = experiments_df.join(best_runs_df, "experiment", "left")
    candidates = collect_bounded(candidates_df, MODEL_BATCH_SIZE, "experiments")
    models_by_path = load_run_models(
        spark, [row.model_path for row in candidates], catalog
    )

    def publish_model(
        experiment: str, run_id: str | None, model_path: str | None
    ) -> tuple:
        if model_path in models_by_path:
            save_model(
                spark,
                models_by_path[model_path],
                get_published_model_path(output, experiment),
                run_id,
            )
            return experiment, run_id, "deployed"
        status = "no winner" if run_id is None else "no saved model"
        log.warning("experiment %s deploys nothing: %s", experiment, status)
        return experiment, run_id, status

    report_rows = run_concurrently(
        spark, [partial(publish_model, *row) for row in candidates]
    )
    report_df = create_local_df(
        spark, report_rows, "experiment string, run_id string, status string"
    )
    return write_table(report_df, join_path(output, "deployments"))


def deploy_best_models(
    spark: SparkSession,
    source: str,
    runs: str,
    model: str,
    output: str,
    scores: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Publish each experiment's best model and score the logged requests with each of them.

    Requests are validated against the features of ``model``, regardless of the published models'
    inputs. Overwrites ``decisions`` and ``quarantine``. Rejected requests get a null decision.
    """
    feature_names = [feature.name for feature in load_features(spark, model)]
    report_df = publish_best_models(spark, runs, output, scores, catalog)
    experiments = [
        row.experiment
        for row in report_df.filter(col("status") == "deployed").collect()
    ]
    loaders = [
        partial(load_model_with_run, spark, get_published_model_path(output, name))
        for name in experiments
    ]
    models = {
        (name, run_id): m
        for name, (m, run_id) in zip(experiments, run_concurrently(spark, loaders))
    }

    validated_df = validate(
        ensure_min_partitions(read_table(spark, source, REQUESTS_SCHEMA)), feature_names
    )
    with cached(drop_accepted_bodies(validated_df, "features")) as cached_df:
        scored_df = score_with_models(
            cached_df, request_values(feature_names), models, ["experiment", "run_id"]
        )
        metadata_cols = [
            "experiment",
            "run_id",
            "model_kind",
            "request_id",
            CUSTOMER_ID_COL,
            "accepted",
        ]
        probability = when(col("accepted"), col("probability"))
        decisions_df = scored_df.select(*metadata_cols, *decision(probability))
        tables = {
            "decisions": decisions_df,
            "quarantine": get_rejected_requests(cached_df),
        }
        return write_tables(tables, output)["decisions"]


def get_published_model_path(output: str, experiment: str) -> str:
    """Return the path of an experiment's published model, usable by any job that takes a model."""
    return join_path(output, "models", f"experiment={quote(experiment, safe='')}")
