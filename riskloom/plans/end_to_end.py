"""End-to-end pipeline from raw transactions to a risk decision per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators.features import customer_features
from riskloom.operators.segments import Labelling
from riskloom.plans.features import read_period
from riskloom.plans.labels import write_labelling_outputs
from riskloom.plans.scoring import score_requests
from riskloom.plans.training import save_final_model
from riskloom.schema import CUSTOMER_ID_COL, LABEL_COL, RFM_COLS
from riskloom.sources.models import load_model
from riskloom.sources.storage import join_path, materialize
from riskloom.sources.tables import read_customers, save_csv, write_table

STAGES = ("features", "labels", "model", "decisions")


def transactions_to_risk_scores(
    spark: SparkSession, source: str, output: str, start_at: str = "features"
) -> DataFrame:
    """Write ``features``, ``labelled``, ``model`` and ``decisions``, all in unscaled units.

    The pipeline can resume at any stage from the previous stage's stored output. Within a run,
    stages pass typed DataFrames directly instead.
    """
    stages = STAGES[STAGES.index(start_at) :]
    model_path = join_path(output, "model")

    if "features" in stages:
        features_df = customer_features(read_period(spark, source))
        save_csv(features_df, join_path(output, "features"))
    elif "labels" in stages:
        features_df = materialize(read_customers(spark, join_path(output, "features")))
    if "labels" in stages:
        labelling = Labelling.fit(features_df, standard_units=True)
        labelled_df = labelling.label(features_df)
        write_labelling_outputs(labelling, labelled_df, output)
    else:
        labelled_df = materialize(
            read_customers(spark, join_path(output, "labelled"), [LABEL_COL])
        )
    if "model" in stages:
        save_final_model(labelled_df, model_path)

    decisions_df = load_model(spark, model_path).decide(
        labelled_df, [CUSTOMER_ID_COL, *RFM_COLS, LABEL_COL]
    )
    long_casts = {name: col(name).cast("long") for name in ("recency", "frequency")}
    return write_table(
        decisions_df.withColumns(long_casts), join_path(output, "decisions")
    )


def retrain_and_score(
    spark: SparkSession, source: str, requests: str, output: str
) -> DataFrame:
    """Retrain the production random forest, save it as ``model`` and score the logged requests."""
    model_path = join_path(output, "model")
    save_final_model(read_customers(spark, source, [LABEL_COL]), model_path)
    return score_requests(spark, requests, model_path, output)
