"""Validate JSON scoring requests against a model's features, and report on errors and skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.functions.json_text import NumberField, Scorer, parse_numeric_fields
from riskloom.functions.names import ExactColumns
from riskloom.schema import is_count_feature

# Metrics that a request may omit. Like the count features, they default to 0.
OPTIONAL_MEASURES = ("std_transaction", "fraud_count", "fraud_rate")


def validate(
    requests: DataFrame, fields: Sequence[str], scorer: Scorer | None = None
) -> DataFrame:
    """Validate each ``body`` and append the result columns. Supports batch and streaming input.

    ``faults`` lists ``(field, reason)`` in field order and ``errors`` lists only the field names; a
    body that is not a single JSON object has the one error ``body``. ``accepted`` means no errors.
    ``features`` holds an accepted request's values, and ``defaulted`` flags the omitted ones.
    If given, ``scorer`` runs only on accepted requests and adds a ``score`` column.
    """
    field_specs = [
        NumberField(
            name,
            not is_count_feature(name) and name not in OPTIONAL_MEASURES,
            is_count_feature(name),
        )
        for name in fields
    ]
    malformed_fault = struct(
        lit("body").alias("field"), lit("malformed").alias("reason")
    )
    faults = coalesce("read.faults", array(malformed_fault))
    is_accepted = size(faults) == 0
    result_cols = {
        "faults": faults,
        "errors": faults["field"],
        "accepted": is_accepted,
        "features": when(is_accepted, col("read.numbers")),
        "defaulted": col("read.defaulted"),
    }
    if scorer is not None:
        result_cols["score"] = col("read.score")
    parsed_df = requests.withColumn(
        "read", parse_numeric_fields(col("body"), field_specs, scorer)
    )
    return parsed_df.withColumns(result_cols).drop("read")


def error_report(validated_df: DataFrame) -> DataFrame:
    """Count rows and distinct requests per invalid field and reason."""
    faults_df = validated_df.select("request_id", inline("faults"))
    return faults_df.groupBy("field", "reason").agg(
        count("*").alias("row_count"),
        count_distinct("request_id").alias("request_count"),
    )


def skew_report(
    validated_df: DataFrame, training_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Report training-serving skew per feature, using accepted requests with retries deduplicated.

    ``shift`` is the difference in means, in training standard deviations. A large shift suggests
    that callers are sending different units, or omitting the field and getting its default.
    """
    deduplicated_df = (
        validated_df.filter("accepted")
        .select("request_id", "features", "defaulted")
        .distinct()
    )
    exploded_df = deduplicated_df.select(
        posexplode("features").alias("position", "value"), "defaulted"
    )
    request_stats = exploded_df.groupBy("position").agg(
        avg("value").alias("request_mean"),
        _population_stddev().alias("request_std"),
        count_if(col("defaulted")[col("position")]).alias("defaulted_count"),
    )
    training_stats = ExactColumns(training_df).finite_values(fields).groupBy("position")
    training_stats = training_stats.agg(
        avg("value").alias("training_mean"), _population_stddev().alias("training_std")
    )

    positions_df = validated_df.sparkSession.range(len(fields), numPartitions=1)
    report_df = positions_df.selectExpr("int(id) as position")
    report_df = report_df.join(training_stats, "position", "left").join(
        request_stats, "position", "left"
    )
    mean_diff = col("request_mean") - col("training_mean")
    return report_df.select(
        lit(list(fields))[col("position")].alias("feature"),
        "training_mean",
        "training_std",
        "request_mean",
        "request_std",
        zeroifnull("defaulted_count").alias("defaulted_count"),
        try_divide(mean_diff, "training_std").alias("shift"),
    )


def _population_stddev() -> Column:
    """Return the population stddev, exactly 0 for constant values despite rounding across tasks."""
    return when(F.min("value") == F.max("value"), 0.0).otherwise(stddev_pop("value"))
