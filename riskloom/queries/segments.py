"""Queries for customer segmentation and the proxy high-risk label."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import preprocessing, segments
from riskloom.operators.history import monthly_rfm
from riskloom.operators.segments import Segmentation
from riskloom.plans import labels
from riskloom.queries import inputs
from riskloom.queries.features import MONTHLY_RFM_SQL
from riskloom.schema import CUSTOMER_ID_COL, RFM_COLS
from riskloom.sources.models import load_segmentation
from riskloom.sources.storage import create_scratch_folder

_NEAREST_CENTROID_SQL = """
WITH cells AS (
    SELECT {keys}, feature, if(isfinite(v), v, fit_median) AS filled,
           (filled - fit_mean) / fit_scale AS z
    FROM (SELECT {keys}, unnest(['recency', 'frequency', 'monetary']) AS feature,
                 unnest([recency, frequency, monetary]::DOUBLE[]) AS v FROM {customers})
    JOIN model_features USING (feature)),
centres AS (FROM segment_centres UNPIVOT (centre FOR feature IN (recency, frequency, monetary)))
SELECT {keys}, segment, sum((z - centre) ** 2) AS squared_distance,
       list(filled ORDER BY feature) AS by_name
FROM cells JOIN centres USING (feature) GROUP BY {keys}, segment
QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY squared_distance, segment) = 1
"""
_CUSTOMER_SEGMENTS_SQL = _NEAREST_CENTROID_SQL.format(
    keys=CUSTOMER_ID_COL, customers="unlabelled_customers"
)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three k-means segments and return each customer's segment and standardized RFM values."""
    customers_df = inputs.unlabelled_customers(spark, data_dir).select(
        CUSTOMER_ID_COL, *RFM_COLS
    )
    segmentation = Segmentation.fit(customers_df)
    assigned_df = segmentation.assign(customers_df).drop("squared_distance")
    return preprocessing.impute_and_scale(assigned_df, segmentation.axes)


def assign_saved_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the saved segment with the nearest centroid."""
    assigned_df = load_segmentation(spark, data_dir).assign(
        inputs.unlabelled_customers(spark, data_dir)
    )
    return assigned_df.select(CUSTOMER_ID_COL, "segment", "squared_distance")


ASSIGNED_SEGMENTS_SQL = f"SELECT * EXCLUDE (by_name) FROM ({_CUSTOMER_SEGMENTS_SQL})"


def refine_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved centroids to the customers, preserving segment IDs."""
    return load_segmentation(spark, data_dir).refine(
        inputs.unlabelled_customers(spark, data_dir)
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved segment's size and mean recency, frequency and monetary value."""
    return load_segmentation(spark, data_dir).profile(
        inputs.unlabelled_customers(spark, data_dir)
    )


SEGMENT_PROFILE_SQL = f"""
SELECT segment, count(*) AS customers, round_even(avg(by_name[3]) * 100, 0) / 100 AS recency,
       round_even(avg(by_name[1]) * 100, 0) / 100 AS frequency,
       round_even(avg(by_name[2]) * 100, 0) / 100 AS monetary
FROM ({_CUSTOMER_SEGMENTS_SQL}) GROUP BY segment
"""


def riskiest_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the saved segments for disengagement and flag the riskiest."""
    scored_df = load_segmentation(spark, data_dir).score(
        inputs.unlabelled_customers(spark, data_dir)
    )
    return scored_df.select("segment", "segment_score", "is_riskiest", "unreliable")


RISKIEST_SEGMENT_SQL = f"""
SELECT segment, recency + 1 / (frequency + 1) + 1 / (monetary + 1) AS segment_score,
       row_number() OVER (ORDER BY segment_score DESC, segment) = 1 AS is_riskiest,
       frequency <= -1 OR monetary <= -1 AS unreliable
FROM ({SEGMENT_PROFILE_SQL})
"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between saved segments across consecutive month-end snapshots."""
    monthly_rfm_df = monthly_rfm(inputs.read_raw_transactions(spark, data_dir))
    return segments.segment_migration(
        monthly_rfm_df, load_segmentation(spark, data_dir)
    )


SEGMENT_MIGRATION_SQL = f"""
WITH history AS ({MONTHLY_RFM_SQL}),
moves AS (
    SELECT month_start, segment AS to_segment,
           lag(segment, 1, -1) OVER (PARTITION BY CustomerId ORDER BY month_start) AS from_segment
    FROM ({_NEAREST_CENTROID_SQL.format(keys="month_start, CustomerId", customers="history")}))
SELECT month_start, from_segment, to_segment, count(*) AS customers FROM moves GROUP BY ALL
"""


def high_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table with the proxy label and return how each label was derived."""
    source_path = inputs.location(data_dir, "unlabelled_customers")
    return labels.label_feature_table(
        spark, source_path, create_scratch_folder(spark, "labels")
    )


def label_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write standardized features and the proxy label for each customer in the transactions."""
    source_path = inputs.location(data_dir, "raw_transactions")
    return labels.label_customers(
        spark, source_path, create_scratch_folder(spark, "labels")
    )
