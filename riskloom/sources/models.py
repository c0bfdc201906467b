"""Save and load models, segmentations and feature states.

Each is a folder containing ``model_features.parquet``: the ordered features with their medians,
means and scales. A segmentation also has ``segment_centres.parquet``. A model stores its trees in
``forest_nodes.parquet``, and its kind and other parameters in ``model.parquet``; if that file is
missing, it loads as a forest. ``save_model`` versions these files to replace a model atomically.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_position, col, lit, unix_micros
from pyspark.sql.types import StructField, StructType, TimestampType

from riskloom.operators.features import FeatureState
from riskloom.operators.forest import Forest, load_forest
from riskloom.operators.log_odds import Boosted, Logistic
from riskloom.operators.preprocessing import Feature
from riskloom.operators.scoring import RiskModel
from riskloom.operators.segments import Segmentation, rfm_columns
from riskloom.schema import (
    FOREST_NODES_SCHEMA,
    MODEL_FEATURES_SCHEMA,
    SEGMENT_CENTROIDS_SCHEMA,
)
from riskloom.sources.local import collect_bounded, create_local_df
from riskloom.sources.state import VersionedState
from riskloom.sources.storage import join_path, exists
from riskloom.sources.tables import write_table, write_tables

FEATURES_FILE = "model_features.parquet"
NODES_FILE = "forest_nodes.parquet"
MODEL_PARAMS_FILE = "model.parquet"
CENTROIDS_FILE = "segment_centres.parquet"

# Stored inside a standardized table's folder so that it is copied and overwritten with the table.
SCALING_PARAMS_DIR = "_raw_units"

_MODEL_PARAMS_SCHEMA = (
    "model_kind string, intercept double, coefficients array<double>, run_id string"
)
_MAX_SEGMENTS = 100


class ModelNotFoundError(FileNotFoundError):
    """Raised when a saved model or one of its artifacts is missing. There is no fallback model."""


def save_model(
    spark: SparkSession, model: RiskModel, folder: str, run_id: str | None = None
) -> None:
    """Save a model with its features, preprocessing parameters and training run ID.

    The save is atomic: readers load the previous model until the new one is fully written.
    """
    match model.classifier:
        case Logistic(intercept, coefficients):
            trees = None
        case Boosted(intercept, trees):
            coefficients = ()
        case Forest() as trees:
            intercept, coefficients = 0.0, ()
    tables = {
        FEATURES_FILE: features_to_df(spark, model.features),
        MODEL_PARAMS_FILE: create_local_df(
            spark, [(model.kind, intercept, coefficients, run_id)], _MODEL_PARAMS_SCHEMA
        ),
    }
    if trees is not None:
        tables[NODES_FILE] = trees.stored_form(spark, model.feature_names)
    VersionedState(spark, folder).apply(
        uuid.uuid4().hex, lambda update: write_tables(tables, update.next)
    )


def load_model(spark: SparkSession, folder: str) -> RiskModel:
    """Load a model of any kind from an export or a training run."""
    return load_model_with_run(spark, folder)[0]


def load_model_with_run(
    spark: SparkSession, folder: str
) -> tuple[RiskModel, str | None]:
    """Load a model and its training run ID, which is None if it was saved without one."""
    folder = _resolve_current_version(spark, folder)
    features = load_features(spark, folder)
    *model_params, run_id = "forest", 0.0, (), None
    if exists(spark, join_path(folder, MODEL_PARAMS_FILE)):
        *model_params, run_id = (
            spark.read.schema(_MODEL_PARAMS_SCHEMA)
            .parquet(join_path(folder, MODEL_PARAMS_FILE))
            .first()
        )
    model = build_risk_model(
        features,
        *model_params,
        lambda: _read_artifact(spark, folder, NODES_FILE, FOREST_NODES_SCHEMA),
    )
    return model, run_id


def build_risk_model(
    features: Sequence[Feature],
    kind: str,
    intercept: float,
    coefficients: Sequence[float],
    load_nodes: Callable[[], DataFrame],
) -> RiskModel:
    """Build a model from stored parameters. ``load_nodes`` is only called for tree-based models."""
    if kind == "logistic":
        return RiskModel(features, Logistic(intercept, tuple(coefficients)))
    if kind not in ("forest", "boosted"):
        raise ValueError(f"unknown kind of model: {kind}")
    position = array_position(
        lit([feature.name for feature in features]), col("feature")
    )
    trees = load_forest(load_nodes().withColumn("feature_no", position - 1))
    return RiskModel(features, trees if kind == "forest" else Boosted(intercept, trees))


def load_features(spark: SparkSession, folder: str) -> list[Feature]:
    """Load a saved model's features in training order."""
    features_df = _read_artifact(
        spark,
        _resolve_current_version(spark, folder),
        FEATURES_FILE,
        MODEL_FEATURES_SCHEMA,
    )
    return features_from_rows(collect_feature_rows(features_df, folder))


def save_scaling_params(
    spark: SparkSession, features: Sequence[Feature], table_path: str
) -> None:
    """Save the imputation and scaling parameters of a table's standardized columns, if any."""
    if features:
        write_table(
            features_to_df(spark, features),
            join_path(table_path, SCALING_PARAMS_DIR, FEATURES_FILE),
        )


def load_scaling_params(spark: SparkSession, table_path: str) -> list[Feature]:
    """Load the parameters from ``save_scaling_params``, or an empty list for an unscaled table."""
    folder = join_path(table_path, SCALING_PARAMS_DIR)
    return load_features(spark, folder) if exists(spark, folder) else []


def save_segmentation(
    spark: SparkSession, segmentation: Segmentation, folder: str
) -> None:
    """Save segment centroids along with the features that define their standardized units."""
    centroids = [
        (segment, *centroid) for segment, centroid in segmentation.centres.items()
    ]
    write_table(
        features_to_df(spark, segmentation.axes), join_path(folder, FEATURES_FILE)
    )
    write_table(
        create_local_df(spark, centroids, SEGMENT_CENTROIDS_SCHEMA),
        join_path(folder, CENTROIDS_FILE),
    )


def load_segmentation(spark: SparkSession, folder: str) -> Segmentation:
    """Load segment centroids and the preprocessing parameters of the three RFM features."""
    features_by_name = {
        feature.name: feature for feature in load_features(spark, folder)
    }
    centroids_df = _read_artifact(
        spark, folder, CENTROIDS_FILE, SEGMENT_CENTROIDS_SCHEMA
    )
    centroids = {
        row[0]: row[1:]
        for row in collect_bounded(centroids_df, _MAX_SEGMENTS, "segments")
    }
    if not centroids:
        raise ModelNotFoundError(f"the saved model at {folder} has no segments")
    return Segmentation(
        [features_by_name[name] for name in rfm_columns(list(features_by_name))],
        centroids,
    )


def save_feature_state(
    spark: SparkSession, state: FeatureState, folder: str
) -> DataFrame:
    """Save a feature state and return the written table."""
    state_df = features_to_df(spark, state.features).withColumn(
        "snapshot", state.snapshot
    )
    return write_table(state_df, join_path(folder, FEATURES_FILE))


def load_feature_state(spark: SparkSession, folder: str) -> FeatureState:
    """Load a feature state written by ``save_feature_state``."""
    schema = StructType(
        [*MODEL_FEATURES_SCHEMA, StructField("snapshot", TimestampType())]
    )
    state_df = _read_artifact(spark, folder, FEATURES_FILE, schema)
    rows = collect_feature_rows(
        state_df.withColumn("snapshot", unix_micros("snapshot")), folder
    )
    return FeatureState(rows[0].snapshot, features_from_rows(rows))


def features_to_df(spark: SparkSession, features: Sequence[Feature]) -> DataFrame:
    """Convert features to a DataFrame with the ``model_features`` schema."""
    rows = [
        (f.name, index, f.median, f.mean, f.scale) for index, f in enumerate(features)
    ]
    return create_local_df(spark, rows, MODEL_FEATURES_SCHEMA)


def collect_feature_rows(features_df: DataFrame, model: str) -> list[Row]:
    """Collect a model's feature table in training order, one row per input column."""
    rows = features_df.collect()
    if not rows:
        raise ModelNotFoundError(f"the saved model at {model} has no features")
    return sorted(rows, key=lambda row: row.feature_no)


def features_from_rows(rows: Sequence[Row]) -> list[Feature]:
    """Convert rows from ``collect_feature_rows`` to ``Feature`` objects."""
    return [
        Feature(row.feature, row.fit_median, row.fit_mean, row.fit_scale)
        for row in rows
    ]


def _resolve_current_version(spark: SparkSession, folder: str) -> str:
    state = VersionedState(spark, folder)
    return folder if state.is_empty() else state.location()


def _read_artifact(
    spark: SparkSession, folder: str, file_name: str, schema: StructType
) -> DataFrame:
    if not exists(spark, join_path(folder, file_name)):
        raise ModelNotFoundError(
            f"there is no saved model at {folder}: {file_name} is missing"
        )
    return spark.read.schema(schema).parquet(join_path(folder, file_name))
