"""Resolve a training run's ``model_path`` to its saved model.

For runs trained by riskloom, the path is a model folder. For external runs, it identifies an entry
in a catalog: a folder with the tables ``run_models``, ``run_model_features`` and
``run_model_nodes``.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators.scoring import RiskModel
from riskloom.session import run_concurrently
from riskloom.sources.models import (
    ModelNotFoundError,
    build_risk_model,
    collect_feature_rows,
    features_from_rows,
    load_model,
)
from riskloom.sources.storage import join_path

_CATALOG_TABLES = ("run_models", "run_model_features", "run_model_nodes")


def load_run_models(
    spark: SparkSession, paths: Iterable[str | None], catalog: str | None = None
) -> dict[str, RiskModel]:
    """Load models keyed by path, from the catalog if given. Paths with no model are skipped."""
    load_fn = partial(_load_from_folder, spark)
    if catalog is not None:
        tables = [
            spark.read.parquet(join_path(catalog, f"{name}.parquet"))
            for name in _CATALOG_TABLES
        ]
        load_fn = partial(_load_from_catalog, *tables)
    paths = sorted(set(paths) - {None})
    models = run_concurrently(spark, [partial(load_fn, path) for path in paths])
    return {path: model for path, model in zip(paths, models) if model is not None}


def _load_from_folder(spark: SparkSession, path: str) -> RiskModel | None:
    try:
        return load_model(spark, path)
    except ModelNotFoundError:
        return None


def _load_from_catalog(
    models: DataFrame, features: DataFrame, nodes: DataFrame, path: str
) -> RiskModel | None:
    entry = models.filter(col("model_path") == path).first()
    if entry is None:
        return None
    model_filter = col("model_id") == entry.model_id
    feature_rows = collect_feature_rows(features.filter(model_filter), path)
    return build_risk_model(
        features_from_rows(feature_rows),
        entry.model_kind,
        entry.intercept,
        [row.coefficient for row in feature_rows],
        lambda: nodes.filter(model_filter).withColumnRenamed(
            "leaf_value", "probability"
        ),
    )
