"""Command-line interface: ``python -m riskloom <job> --input <location> --output <location>``."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.plans import (
    deployment,
    end_to_end,
    features,
    incremental,
    ingest,
    labels,
    profile,
    scoring,
    training,
)
from riskloom.queries import catalog
from riskloom.session import build_session
from riskloom.streaming import requests, transactions
from riskloom.streaming.runner import StreamRunner

JOBS: dict[str, Callable] = {
    "profile": profile.profile_transactions,
    "ingest": ingest.ingest_deliveries,
    "features": features.build_features,
    "features-from-deliveries": features.deliveries_to_features,
    "feature-groups": features.build_feature_groups,
    "fit-features": features.fit_feature_state,
    "apply-features": features.apply_feature_state,
    "backfill": features.backfill_monthly_rfm,
    "refresh-features": incremental.refresh_features,
    "label": labels.label_customers,
    "label-table": labels.label_feature_table,
    "split": training.split_customers,
    "train": training.train_model,
    "tune": training.tune_forest,
    "compare": training.train_and_compare,
    "baselines": training.train_baselines,
    "predict-later": training.predict_later_label,
    "export": training.export_final_model,
    "validate": scoring.validate_requests,
    "score-requests": scoring.score_requests,
    "score-table": scoring.score_feature_table,
    "score-transactions": scoring.score_transactions,
    "score-with-runs": deployment.score_with_runs,
    "publish": deployment.publish_best_models,
    "deploy": deployment.deploy_best_models,
    "delivery-changes": scoring.changes_after_delivery,
    "upsert-decisions": incremental.upsert_decisions,
    "retrain-and-score": end_to_end.retrain_and_score,
    "run-all": end_to_end.transactions_to_risk_scores,
    "query": catalog.run_query,
    "stream-ingest": transactions.ingest_deliveries,
    "stream-daily-volume": transactions.track_daily_volume,
    "stream-measures": transactions.track_customer_measures,
    "stream-rescore": transactions.rescore_customers,
    "stream-requests": requests.answer_requests,
    "stream-monitor": requests.monitor_decisions,
}

_DATE_OPTION = {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}

# argparse settings by job parameter name. Each job exposes only the options in its signature.
OPTIONS = {
    "source": {"help": "the input table or folder", "metavar": "LOCATION"},
    "output": {"help": "where the results go", "metavar": "LOCATION"},
    "model": {"help": "the folder of a saved model", "metavar": "LOCATION"},
    "state": {"help": "the folder that fit-features wrote", "metavar": "LOCATION"},
    "delivery": {"help": "the newly delivered CSV files", "metavar": "LOCATION"},
    "requests": {"help": "the logged scoring requests", "metavar": "LOCATION"},
    "runs": {"help": "the table of recorded training runs", "metavar": "LOCATION"},
    "scores": {"help": "the runs' test predictions", "metavar": "LOCATION"},
    "catalog": {
        "help": "the folder of tables that hold the runs' models",
        "metavar": "LOCATION",
    },
    "run_ids": {
        "help": "the runs to score with; all by default",
        "nargs": "+",
        "metavar": "ID",
    },
    "max_fit_rows": {
        "help": "the most rows that a full-depth forest is fitted on",
        "type": int,
    },
    "batch_id": {"help": "the name under which this input is applied at most once"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": list(catalog.QUERIES),
        "metavar": "QUERY",
    },
    "kind": {"help": "the kind of model", "choices": list(training.MODEL_SETTINGS)},
    "experiment": {"help": "the experiment under which runs are recorded"},
    "exclude": {
        "help": "columns to keep out of the features",
        "nargs": "+",
        "metavar": "COLUMN",
    },
    "scaled": {"help": "standardize the ten measures", "action": "store_true"},
    "loaded_before": {
        "help": "the day after the earlier period's last load",
        **_DATE_OPTION,
    },
    "loaded_from": {"help": "the day of the later period's first load", **_DATE_OPTION},
    "month": {"help": "a day of the only month to rebuild", **_DATE_OPTION},
    "start_at": {"help": "the first stage to run", "choices": end_to_end.STAGES},
    "once": {
        "help": "stop after the files that are already there",
        "action": "store_true",
    },
    "every_seconds": {"help": "the least time between two batches", "type": int},
    "files_per_batch": {"help": "the most files that one batch takes", "type": int},
    "file_format": {
        "help": "the format of arriving tables",
        "choices": ("parquet", "csv", "json"),
    },
}


def build_parser(
    program: str = "riskloom",
    description: str = "Customer risk jobs on Spark.",
    jobs: Mapping[str, Callable] = JOBS,
    options: Mapping[str, dict] = OPTIONS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        command.set_defaults(job=job)
        parameters = dict(inspect.signature(job).parameters)
        if "watch" in parameters:
            parameters |= inspect.signature(StreamRunner).parameters
        else:
            command.add_argument(
                "--show", type=int, metavar="ROWS", help="print some result rows"
            )
        for parameter in parameters.values():
            if parameter.name in options:
                _add_option(command, parameter, options[parameter.name])
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the selected job to completion. ``parser`` defaults to the customer risk CLI."""
    arguments = vars((parser or build_parser()).parse_args(argv))
    job = arguments.pop("job")
    rows_to_show = arguments.pop("show", None)
    if "once" in arguments:
        arguments["watch"] = StreamRunner(
            **{field.name: arguments.pop(field.name) for field in fields(StreamRunner)}
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)

    result = job(SparkSession.getActiveSession() or build_session(), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif rows_to_show:
        result.show(rows_to_show)


def _add_option(
    command: argparse.ArgumentParser, parameter: inspect.Parameter, spec: dict
) -> None:
    flag = (
        "--input"
        if parameter.name == "source"
        else f"--{parameter.name.replace('_', '-')}"
    )
    is_required = parameter.default is parameter.empty
    required_or_default = (
        {"required": True} if is_required else {"default": parameter.default}
    )
    command.add_argument(flag, dest=parameter.name, **required_or_default, **spec)
