"""Jobs that assign the proxy high-risk label to customers.

Each job writes the ``labelled`` CSV, the ``segment_report`` and ``label_balance`` reports, and the
fitted ``segments``, so new customers can be assigned to a segment without reclustering. Standardized
tables are saved with their scaling parameters, so models trained on them accept unscaled values.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import preprocessing
from riskloom.operators.features import customer_features
from riskloom.operators.preprocessing import Feature
from riskloom.operators.segments import Labelling
from riskloom.operators.totals import FEATURE_INPUT_COLS
from riskloom.schema import CUSTOMER_METRICS
from riskloom.session import run_concurrently
from riskloom.sources.models import (
    load_scaling_params,
    save_scaling_params,
    save_segmentation,
)
from riskloom.sources.storage import join_path
from riskloom.sources.tables import (
    read_customers,
    read_transactions,
    save_csv,
    write_tables,
)

log = logging.getLogger(__name__)


def label_customers(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write standardized ``features`` from transactions, plus a labelled copy of the table.

    Returns each customer's standardized clustering features, segment, score and label.
    """
    unscaled_df = customer_features(
        read_transactions(spark, source, FEATURE_INPUT_COLS)
    )

    def write_features() -> list[Feature]:
        params = preprocessing.fit_features(unscaled_df, CUSTOMER_METRICS)
        _save_with_scaling_params(
            preprocessing.standardize(unscaled_df, params),
            params,
            join_path(output, "features"),
        )
        return params

    labelling, scaling_params = run_concurrently(
        spark, [lambda: Labelling.fit(unscaled_df, standard_units=True), write_features]
    )
    labelled_df = preprocessing.standardize(
        labelling.label(unscaled_df), scaling_params
    )
    write_labelling_outputs(labelling, labelled_df, output, scaling_params)
    return labelling.explain(unscaled_df)


def label_feature_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Append the label to a stored feature table, preserving its existing values and nulls."""
    return append_label(
        read_customers(spark, source), output, load_scaling_params(spark, source)
    )


def append_label(
    features_df: DataFrame, output: str, scaling_params: Sequence[Feature] = ()
) -> DataFrame:
    """Label a feature table. Returns its imputed clustering features, segment, score and label."""
    labelling = Labelling.fit(features_df)
    write_labelling_outputs(
        labelling, labelling.label(features_df), output, scaling_params
    )
    return labelling.explain(features_df)


def write_labelling_outputs(
    labelling: Labelling,
    labelled_df: DataFrame,
    output: str,
    scaling_params: Sequence[Feature] = (),
) -> None:
    """Write the labelled table, reports and segments, and warn about unreliable segment scores."""
    if labelling.unreliable:
        log.warning(
            "segments %s have a mean frequency or monetary value of -1 or less, where the score "
            "stops rising with inactivity; check segment_report before relying on the label",
            labelling.unreliable,
        )
    spark = labelled_df.sparkSession
    reports = {"segment_report": labelling.report, "label_balance": labelling.balance()}
    run_concurrently(
        spark,
        [
            lambda: _save_with_scaling_params(
                labelled_df, scaling_params, join_path(output, "labelled")
            ),
            lambda: write_tables(reports, output),
            lambda: save_segmentation(
                spark, labelling.segmentation, join_path(output, "segments")
            ),
        ],
    )


def _save_with_scaling_params(
    df: DataFrame, scaling_params: Sequence[Feature], path: str
) -> None:
    save_csv(df, path)
    save_scaling_params(df.sparkSession, scaling_params, path)
