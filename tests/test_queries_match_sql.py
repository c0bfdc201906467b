"""Tests that every query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from riskloom.queries import (
    deliveries,
    evaluation,
    features,
    preprocessing,
    profiling,
    requests,
    scoring,
    segments,
    training,
)
from tests.support import assert_same_table, run_sql

CASES = [
    (profiling.profile_transactions, profiling.PROFILE_SUMMARY_SQL),
    (profiling.table_overview, profiling.TABLE_OVERVIEW_SQL),
    (profiling.preview, profiling.PREVIEW_SQL),
    (profiling.missing_report, profiling.MISSING_REPORT_SQL),
    (profiling.numeric_summary, profiling.NUMERIC_SUMMARY_SQL),
    (profiling.amount_histogram, profiling.AMOUNT_HISTOGRAM_SQL),
    (profiling.fraud_class_balance, profiling.FRAUD_CLASS_BALANCE_SQL),
    (profiling.top_categories, profiling.TOP_CATEGORIES_SQL),
    (profiling.mean_amount_by_fraud, profiling.MEAN_AMOUNT_BY_FRAUD_SQL),
    (profiling.daily_volume, profiling.DAILY_VOLUME_SQL),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (profiling.feature_correlations, profiling.FEATURE_CORRELATIONS_SQL),
    (profiling.boxplot_stats, profiling.BOXPLOT_STATS_SQL),
    (profiling.outlier_transactions, profiling.OUTLIER_TRANSACTIONS_SQL),
    (deliveries.csv_reject_report, deliveries.CSV_REJECT_REPORT_SQL),
    (deliveries.csv_schema_inference, deliveries.CSV_COLUMN_TYPES_SQL),
    (deliveries.parse_timestamps, deliveries.PARSED_TIMESTAMPS_SQL),
    (features.time_features, features.TIME_FEATURES_SQL),
    (features.indicator_columns, features.INDICATOR_COLUMNS_SQL),
    (features.snapshot_time, features.SNAPSHOT_TIME_SQL),
    (features.rfm_features, features.RFM_FEATURES_SQL),
    (features.fraud_features, features.FRAUD_FEATURES_SQL),
    (features.product_counts, features.PRODUCT_COUNTS_SQL),
    (features.distinct_channels, features.DISTINCT_CHANNELS_SQL),
    (features.channel_counts, features.CHANNEL_COUNTS_SQL),
    (features.join_features, features.JOINED_FEATURES_SQL),
    (features.build_customer_features, features.CUSTOMER_FEATURES_SQL),
    (features.scaled_customer_features, features.SCALED_CUSTOMER_FEATURES_SQL),
    (features.feature_vectors, features.FEATURE_VECTORS_SQL),
    (features.fit_feature_state, features.FEATURE_STATE_SQL),
    (features.fit_apply_features, features.LATER_PERIOD_FEATURES_SQL),
    (features.monthly_rfm_backfill, features.MONTHLY_RFM_SQL),
    (preprocessing.clean_missing, preprocessing.CLEANED_METRICS_SQL),
    (preprocessing.median_impute, preprocessing.MEDIAN_IMPUTED_SQL),
    (preprocessing.standardize, preprocessing.STANDARDIZED_CUSTOMERS_SQL),
    (preprocessing.align_features, preprocessing.ALIGNED_FEATURES_SQL),
    (segments.assign_saved_segments, segments.ASSIGNED_SEGMENTS_SQL),
    (segments.segment_profile, segments.SEGMENT_PROFILE_SQL),
    (segments.riskiest_segment, segments.RISKIEST_SEGMENT_SQL),
    (segments.segment_migration, segments.SEGMENT_MIGRATION_SQL),
    (training.split_label_balance, training.SPLIT_LABEL_BALANCE_SQL),
    (training.class_weights, training.CLASS_WEIGHTS_SQL),
    (training.training_frame, training.TRAINING_FRAME_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    (evaluation.model_comparison, evaluation.MODEL_COMPARISON_SQL),
    (evaluation.best_model, evaluation.BEST_MODEL_SQL),
    (requests.validate_requests, requests.VALIDATED_REQUESTS_SQL),
    (requests.request_error_report, requests.REQUEST_ERROR_REPORT_SQL),
    (requests.serving_skew_report, requests.SERVING_SKEW_SQL),
    (scoring.risk_decision, scoring.RISK_DECISION_SQL),
    (scoring.predict_saved_forest, scoring.SAVED_FOREST_PREDICTIONS_SQL),
    (scoring.saved_model_backtest, scoring.SAVED_MODEL_BACKTEST_SQL),
    (scoring.score_feature_table, scoring.FEATURE_TABLE_DECISIONS_SQL),
    (scoring.score_customers_from_transactions, scoring.CUSTOMER_DECISIONS_SQL),
    (scoring.score_requests_batch, scoring.REQUEST_DECISIONS_SQL),
    (scoring.decision_changes_after_delivery, scoring.DECISION_CHANGES_SQL),
    (scoring.risk_by_category, scoring.RISK_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, medium, query, sql):
    assert_same_table(query(spark, medium), run_sql(sql, medium))
