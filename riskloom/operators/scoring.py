"""Score raw feature values with a model and convert the probabilities into decisions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from riskloom.functions.json_text import Scorer
from riskloom.functions.names import ExactColumns
from riskloom.functions.numbers import finite
from riskloom.functions.times import utc_hour
from riskloom.operators.features import aggregate_raw_features
from riskloom.operators.forest import Forest
from riskloom.operators.log_odds import Boosted, Logistic
from riskloom.operators.preprocessing import (
    Feature,
    aligned_values,
    assemble_feature_vector,
)
from riskloom.operators.requests import validate
from riskloom.operators.totals import compute_customer_metrics
from riskloom.operators.vocabulary import Vocabulary
from riskloom.schema import AMOUNT_COL, CATEGORY_COL, CUSTOMER_ID_COL, FRAUD_COL

# Risk labels, and the probability at or above which a customer is labelled high risk.
HIGH_RISK = "High Risk"
LOW_RISK = "Low Risk"
UNSCORED = "Unscored"
HIGH_RISK_THRESHOLD = 0.5

DECISION_COLUMNS = ("risk_probability", "risk_label", "confidence")


@dataclass(frozen=True)
class RiskModel:
    """A classifier with its ordered features and their preprocessing. Expects unscaled inputs."""

    features: Sequence[Feature]
    classifier: Forest | Boosted | Logistic

    @property
    def kind(self) -> str:
        """The classifier type: ``forest``, ``boosted`` or ``logistic``."""
        return type(self.classifier).__name__.lower()

    @property
    def feature_names(self) -> list[str]:
        """The feature names in training order."""
        return [feature.name for feature in self.features]

    @property
    def vocabulary(self) -> Vocabulary:
        """The categories and channels covered by the model's count features."""
        return Vocabulary.of_features(self.feature_names)

    def classify(self, df: DataFrame) -> DataFrame:
        """Replace the preprocessed ``inputs`` column with the high-risk ``probability``."""
        return df.withColumn("probability", self.classifier.risk(col("inputs"))).drop(
            "inputs"
        )

    def risk(self, values: ExactColumns | Mapping[str, Column]) -> Column:
        """Return the high-risk probability for raw values by feature name. Absent features are 0."""
        aligned = aligned_values(values, self.features)
        return self.classifier.risk(assemble_feature_vector(self.features, aligned))

    def predict(
        self, customers: DataFrame, keep: Sequence[str] = (CUSTOMER_ID_COL,)
    ) -> DataFrame:
        """Return the ``keep`` columns and ``probability`` for a wide feature table.

        A feature with no column defaults to 0; missing values are imputed with the training median.
        """
        table = ExactColumns(customers)
        return table.pick(keep, {"probability": self.risk(table)})

    def decide(
        self, customers: DataFrame, keep: Sequence[str] = (CUSTOMER_ID_COL,)
    ) -> DataFrame:
        """Return the ``keep`` columns and the decision columns for a wide feature table."""
        return self.predict(customers, keep).select(
            *keep, *decision(col("probability"))
        )

    def decide_from_transactions(self, transactions: DataFrame) -> DataFrame:
        """Return a decision per customer, building count features from the model's vocabulary."""
        vocabulary = self.vocabulary
        return self.decide(
            vocabulary.widen(aggregate_raw_features(transactions, vocabulary))
        )

    def decide_from_totals(self, totals: DataFrame) -> DataFrame:
        """Return a decision per customer from stored totals that include the model's counts."""
        return self.decide(self.vocabulary.widen(compute_customer_metrics(totals)))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Append ``accepted``, ``errors`` and the decision, which is null for rejected requests.

        Bodies are parsed and scored in one pass, and rejected ones never reach the classifier.
        """
        scored_df = validate(requests, self.feature_names, self._scorer())
        return scored_df.select(
            *requests.columns, "accepted", "errors", *decision(col("score"))
        )

    def _scorer(self) -> Scorer:
        """Build the NumPy equivalent of ``risk`` for a raw feature matrix with no missing values."""
        classifier = self.classifier
        means, scales = np.array(
            [(feature.mean, feature.scale) for feature in self.features]
        ).T

        def score_batch(values: np.ndarray) -> np.ndarray:
            # Very large values overflow to infinity, matching Spark's behaviour.
            with np.errstate(over="ignore", invalid="ignore"):
                return classifier.risks((values - means) / scales)

        return score_batch


def request_values(fields: Sequence[str]) -> dict[str, Column]:
    """Map each field name to its raw value column in requests validated against ``fields``."""
    return {name: expr(f"features[{position}]") for position, name in enumerate(fields)}


def score_with_models(
    df: DataFrame,
    values: ExactColumns | Mapping[str, Column],
    models: Mapping[tuple[str, ...], RiskModel],
    key_cols: Sequence[str],
) -> DataFrame:
    """Return one row per input row and model, with ``key_cols``, ``model_kind`` and ``probability``.

    All models are evaluated in a single pass over the data.
    """
    probabilities = array(*[model.risk(values) for model in models.values()]).cast(
        "array<double>"
    )
    all_metadata = lit(
        [[*model_key, model.kind] for model_key, model in models.items()]
    )
    model_metadata = all_metadata.cast("array<array<string>>")[col("model_no")]
    exploded_scores = posexplode("risks").alias("model_no", "probability")
    scored_df = df.withColumn("risks", probabilities).select(
        *df.columns, exploded_scores
    )
    metadata_cols = {
        column: model_metadata[position]
        for position, column in enumerate([*key_cols, "model_kind"])
    }
    return scored_df.withColumns(metadata_cols).drop("model_no")


def decision(probability: Column) -> list[Column]:
    """Return risk probability, label and confidence; all null unless the probability is in [0, 1]."""
    valid_probability = when(probability.between(0, 1), probability)
    is_high_risk = valid_probability >= HIGH_RISK_THRESHOLD
    return [
        valid_probability.alias("risk_probability"),
        when(is_high_risk, HIGH_RISK).when(~is_high_risk, LOW_RISK).alias("risk_label"),
        when(is_high_risk, valid_probability)
        .otherwise(1 - valid_probability)
        .alias("confidence"),
    ]


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest decision per non-null customer id, breaking ties by highest request id.

    Unlike a ranking window, ``max`` pre-aggregates a hot key's rows before the shuffle.
    """
    valid_df = decisions.dropna(subset=[CUSTOMER_ID_COL, "risk_label"])
    latest = F.max(struct("received_at", "request_id", *DECISION_COLUMNS)).alias(
        "latest"
    )
    fields = [
        f"latest.{name}" for name in ("request_id", "received_at", *DECISION_COLUMNS)
    ]
    return (
        valid_df.groupBy(CUSTOMER_ID_COL).agg(latest).select(CUSTOMER_ID_COL, *fields)
    )


def decision_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the customers in ``new_df`` whose label changed or who are absent from ``old_df``."""

    def prefix_columns(decisions: DataFrame, prefix: str) -> DataFrame:
        selected_df = decisions.select(
            CUSTOMER_ID_COL, "risk_probability", "risk_label"
        )
        return selected_df.toDF(
            CUSTOMER_ID_COL, f"{prefix}_probability", f"{prefix}_label"
        )

    joined_df = prefix_columns(old_df, "old").join(
        prefix_columns(new_df, "new"), CUSTOMER_ID_COL, "right"
    )
    return joined_df.filter(~col("old_label").eqNullSafe(col("new_label")))


def risk_by_category(transactions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Aggregate row, customer and fraud counts and total amount per category and risk label.

    Transactions are pre-aggregated to one row per customer and category before joining to the
    decisions, which avoids join skew from hot keys and a distinct count of customers.
    """
    categorized_df = transactions.filter(col(CATEGORY_COL).isNotNull())
    customer_category_df = categorized_df.groupBy(CUSTOMER_ID_COL, CATEGORY_COL).agg(
        count("*").alias("rows"),
        F.sum(finite(col(AMOUNT_COL))).alias("amount"),
        F.sum(FRAUD_COL).alias("frauds"),
    )
    label = coalesce("risk_label", lit(UNSCORED)).alias("risk_label")
    return (
        customer_category_df.join(decisions, CUSTOMER_ID_COL, "left")
        .groupBy(CATEGORY_COL, label)
        .agg(
            F.sum("rows").alias("row_count"),
            count(CUSTOMER_ID_COL).alias("customers"),
            zeroifnull(F.sum("amount")).alias("total_amount"),
            zeroifnull(F.sum("frauds")).alias("fraud_count"),
        )
    )


def hourly_decision_counts(responses: DataFrame) -> DataFrame:
    """Aggregate requests, rejections, decisions and mean risk per UTC hour (batch or streaming)."""
    label = col("risk_label")
    return responses.groupBy(utc_hour(col("received_at")).alias("hour_start")).agg(
        count("*").alias("requests"),
        count_if(label.isNull()).alias("rejected"),
        count_if(label == HIGH_RISK).alias("high_risk"),
        count_if(label == LOW_RISK).alias("low_risk"),
        avg("risk_probability").alias("mean_probability"),
    )
