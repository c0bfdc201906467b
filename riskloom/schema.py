"""Column names and schemas for the tables shared between jobs."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRANSACTION_ID_COL = "TransactionId"
CUSTOMER_ID_COL = "CustomerId"
TRANSACTION_TIME_COL = "TransactionStartTime"
AMOUNT_COL = "Amount"
VALUE_COL = "Value"
CATEGORY_COL = "ProductCategory"
CHANNEL_COL = "ChannelId"
FRAUD_COL = "FraudResult"
LOAD_DATE_COL = "LoadDate"
LABEL_COL = "is_high_risk"

# Raw text of a streaming record that failed to parse; null for all other records.
CORRUPT_RECORD_COL = "unreadable_record"

# Per-customer metrics, in feature table column order.
RFM_COLS = ("recency", "frequency", "monetary")
SPENDING_METRICS = (
    *RFM_COLS,
    "avg_transaction",
    "std_transaction",
    "monetary_log",
    "frequency_log",
)
FRAUD_METRICS = ("fraud_count", "fraud_rate", "total_transactions")
CUSTOMER_METRICS = (*SPENDING_METRICS, *FRAUD_METRICS)

# Prefixes of features that count a customer's transactions per product category or channel.
PRODUCT_PREFIX = "product_"
CHANNEL_PREFIX = "channel_"

# Default seed for all randomized operations.
SEED = 42


def _table(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTIONS_SCHEMA = _table(
    {
        TRANSACTION_ID_COL: StringType(),
        CUSTOMER_ID_COL: StringType(),
        TRANSACTION_TIME_COL: TimestampType(),
        AMOUNT_COL: DoubleType(),
        VALUE_COL: DoubleType(),
        CATEGORY_COL: StringType(),
        CHANNEL_COL: StringType(),
        FRAUD_COL: IntegerType(),
    }
)

LOADED_TRANSACTIONS_SCHEMA = StructType(
    [*TRANSACTIONS_SCHEMA, StructField(LOAD_DATE_COL, DateType())]
)

LABELS_SCHEMA = _table({CUSTOMER_ID_COL: StringType(), LABEL_COL: IntegerType()})

LINES_SCHEMA = _table(
    {
        "line_id": LongType(),
        "file_name": StringType(),
        "line_no": LongType(),
        "line_text": StringType(),
    }
)

REQUESTS_SCHEMA = _table(
    {
        "request_id": LongType(),
        "received_at": TimestampType(),
        CUSTOMER_ID_COL: StringType(),
        "body": StringType(),
    }
)

SCORES_SCHEMA = _table(
    {
        "run_id": StringType(),
        CUSTOMER_ID_COL: StringType(),
        LABEL_COL: IntegerType(),
        "probability": DoubleType(),
    }
)

RUNS_SCHEMA = _table(
    {
        "run_id": StringType(),
        "experiment": StringType(),
        "run_name": StringType(),
        "started_at": TimestampType(),
        "params": ArrayType(_table({"param": StringType(), "setting": StringType()})),
        "model_path": StringType(),
    }
)

MODEL_FEATURES_SCHEMA = _table(
    {
        "feature": StringType(),
        "feature_no": LongType(),
        "fit_median": DoubleType(),
        "fit_mean": DoubleType(),
        "fit_scale": DoubleType(),
    }
)

FOREST_NODES_SCHEMA = _table(
    {
        "node_id": LongType(),
        "tree_id": LongType(),
        "node_depth": IntegerType(),
        "is_leaf": BooleanType(),
        "feature": StringType(),
        "threshold": DoubleType(),
        "left_id": LongType(),
        "right_id": LongType(),
        "probability": DoubleType(),
    }
)

SEGMENT_CENTROIDS_SCHEMA = _table(
    {"segment": LongType(), **dict.fromkeys(RFM_COLS, DoubleType())}
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available_cols: Iterable[str], required_cols: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing all required columns missing from ``source``."""
    available_cols = list(available_cols)
    missing_cols = [name for name in required_cols if name not in available_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{source} lacks the columns {missing_cols}; it has {available_cols}"
        )


def is_count_feature(feature: str) -> bool:
    """Return whether the feature is a product or channel count (an integer, never scaled)."""
    return feature.startswith((PRODUCT_PREFIX, CHANNEL_PREFIX))
