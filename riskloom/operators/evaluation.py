"""Binary classification metrics for predicted probabilities, computed per group.

A row is valid if its label is 0 or 1 and its ``probability`` lies in [0, 1]; others are skipped.
Label 1 is the positive class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    floor,
    lit,
    log,
    posexplode,
    row_number,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.functions.numbers import bucket_index, safe_divide, round_half_even
from riskloom.schema import LABEL_COL
from riskloom.sources.storage import materialize

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
THRESHOLD_PERCENTS = tuple(range(5, 100, 5))

# Pair counts overflow a 64-bit integer at a few billion rows per class.
_PAIR_COUNT_TYPE = "decimal(38, 0)"


def prediction(probability: Column) -> Column:
    """Return the predicted class: 1 if the probability is strictly above 0.5, otherwise 0."""
    return (probability > 0.5).cast("int")


def with_prediction(scores: DataFrame) -> DataFrame:
    """Add a ``prediction`` column derived from ``probability``."""
    return scores.withColumn("prediction", prediction(col("probability")))


def confusion_matrix(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix and the number of ``skipped`` invalid rows per group."""
    label = col(LABEL_COL)
    predicted = prediction(col("probability"))
    cell_index = 2 * label + predicted
    cell_counts = [
        count_if(cell_index == index).alias(name)
        for index, name in enumerate(CONFUSION_CELLS)
    ]
    skipped = count_if(label.isNull()).alias("skipped")
    return (
        _nullify_invalid_scores(scores, keys).groupBy(*keys).agg(*cell_counts, skipped)
    )


def with_classification_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add ``row_count``, accuracy, precision, recall and F1; a zero denominator gives 0."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    row_count = tn + fp + fn + tp
    return confusion_df.withColumns(
        {
            "row_count": row_count,
            "accuracy": safe_divide(tp + tn, row_count),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def evaluate(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, confusion matrix, metrics and exact ROC-AUC per group in one scan.

    ROC-AUC is the fraction of concordant positive-negative pairs, with ties counting as half.
    Rows are aggregated to counts per distinct probability, and adjacent probabilities are then
    merged into blocks in three stages, each adding the concordant pairs between its sub-blocks.
    Blocks are log-spaced, like doubles themselves, so no window partition exceeds about two
    million rows regardless of the score distribution.
    """
    probability = col("probability")
    score_counts = _class_counts(
        _nullify_invalid_scores(scores, keys), [*keys, "probability"]
    )
    predicted = zeroifnull(prediction(probability))
    blocks = score_counts.withColumns(
        {
            "fp": predicted * col("negatives"),
            "tp": predicted * col("positives"),
            "half_pairs": _pair_count("positives", "negatives"),
        }
    )
    # The offset of 750 keeps the smallest positive double above the block for probability 0.
    fine_block_id = zeroifnull(floor((log(probability) + 750) * 2.0**32))
    blocks = _merge_blocks(
        blocks.withColumn("fine", fine_block_id), [*keys, "fine"], "probability"
    )
    blocks = blocks.withColumn("coarse", shiftright("fine", 21))
    blocks = _merge_blocks(blocks, [*keys, "coarse"], "fine")
    group_totals = _merge_blocks(blocks, keys, "coarse")
    cells = {"tn": col("negatives") - col("fp"), "fn": col("positives") - col("tp")}
    return with_classification_metrics(
        group_totals.withColumns({**cells, "roc_auc": _roc_auc()}).drop("half_pairs")
    )


def approximate_roc_auc(
    scores: DataFrame,
    keys: Sequence[str],
    max_error: float = 0.002,
    num_bins: int = 4_096,
) -> DataFrame:
    """Compute class counts and a histogram-based ROC-AUC within ``max_error`` per group.

    Only pairs with different probabilities in the same bin can be misranked, which gives an error
    bound. Groups whose scores are concentrated in too few bins fall back to the exact computation.
    """
    binned = _nullify_invalid_scores(scores, keys).withColumn(
        "bin", floor(col("probability") * num_bins)
    )
    has_distinct_scores = (F.min("probability") < F.max("probability")).alias("mixed")
    tied_pairs = _pair_count("positives", "negatives")
    histogram = _class_counts(binned, [*keys, "bin"], has_distinct_scores).withColumns(
        {"half_pairs": tied_pairs, "unsure": when(col("mixed"), tied_pairs)}
    )
    group_totals = _merge_blocks(histogram.drop("mixed"), keys, "bin")
    within_tolerance = col("unsure") <= 2 * max_error * _pair_count(
        "positives", "negatives"
    )
    columns = [*keys, "positives", "negatives", "roc_auc"]
    estimates = materialize(
        group_totals.withColumns({"roc_auc": _roc_auc(), "sure": within_tolerance})
    )
    fallback_groups = estimates.filter(~col("sure"))
    if fallback_groups.isEmpty():
        return estimates.select(*columns)
    join_condition = [scores[key].eqNullSafe(fallback_groups[key]) for key in keys]
    exact = evaluate(
        scores.join(fallback_groups, join_condition, "left_semi") if keys else scores,
        keys,
    )
    return estimates.filter("sure").select(*columns).union(exact.select(*columns))


def threshold_sweep(
    scores: DataFrame, keys: Sequence[str], percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per group at each percent threshold.

    Thresholds are inclusive. Rows are aggregated once into buckets between adjacent thresholds,
    so only the bucket counts are exploded across thresholds.
    """
    percents = sorted(percents)
    bucket = bucket_index("probability", [percent / 100 for percent in percents])
    bucket_counts = _class_counts(
        _nullify_invalid_scores(scores, keys).withColumn("reached", bucket),
        [*keys, "reached"],
    )
    exploded = bucket_counts.select(
        "*", posexplode(lit(percents)).alias("position", "threshold_pct")
    )
    predicted = (col("reached") > col("position")).cast("int")
    confusion_df = exploded.groupBy(*keys, "threshold_pct").agg(
        F.sum((1 - predicted) * col("negatives")).alias("tn"),
        F.sum(predicted * col("negatives")).alias("fp"),
        F.sum((1 - predicted) * col("positives")).alias("fn"),
        F.sum(predicted * col("positives")).alias("tp"),
    )
    return with_classification_metrics(confusion_df).select(
        *confusion_df.columns, "precision", "recall"
    )


def evaluate_runs(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Join each run to its confusion matrix and metrics, which are null without valid scores."""
    run_metrics = evaluate(scores, ["run_id"]).filter(col("row_count") > 0)
    return runs.join(
        run_metrics.select("run_id", *CONFUSION_CELLS, *METRICS), "run_id", "left"
    )


def compare_runs(results: DataFrame) -> DataFrame:
    """Number each experiment's evaluated runs in training order and round metrics to 4 decimals."""
    train_order_window = Window.partitionBy("experiment").orderBy(
        "started_at", "run_id"
    )
    return results.filter(col("accuracy").isNotNull()).select(
        "run_id",
        "experiment",
        "run_name",
        row_number().over(train_order_window).alias("train_order"),
        *[round_half_even(col(metric), 4).alias(metric) for metric in METRICS],
    )


def best_runs(results: DataFrame) -> DataFrame:
    """Return each experiment's run with the highest unrounded ROC-AUC; ties go to the earliest."""
    rank_window = Window.partitionBy("experiment").orderBy(
        desc("roc_auc"), "started_at", "run_id"
    )
    ranked = results.filter(col("roc_auc").isNotNull())
    ranked = ranked.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") == 1).drop("place")


def _nullify_invalid_scores(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null out invalid rows instead of dropping them, so all-invalid groups are still reported."""
    label = col(LABEL_COL)
    probability = col("probability")
    is_valid = label.isin(0, 1) & probability.between(0, 1)
    return scores.select(
        *keys,
        when(is_valid, label).alias(LABEL_COL),
        when(is_valid, probability).alias("probability"),
    )


def _class_counts(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    label = col(LABEL_COL)
    return df.groupBy(*keys).agg(
        count_if(label == 1).alias("positives"),
        count_if(label == 0).alias("negatives"),
        *extra_aggs,
    )


def _merge_blocks(blocks: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Sum the blocks per group, adding 2 to ``half_pairs`` for each concordant cross-block pair."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_half_pairs = _pair_count(
        "positives", 2 * zeroifnull(F.sum("negatives").over(preceding_window))
    )
    updated = blocks.withColumn("half_pairs", col("half_pairs") + cross_half_pairs)
    count_cols = [name for name in blocks.columns if name not in (*keys, order_col)]
    return updated.groupBy(*keys).agg(
        *[expr(f"coalesce(sum({n}), 0) as {n}") for n in count_cols]
    )


def _pair_count(positives: str, negatives: Column | str) -> Column:
    negatives = col(negatives) if isinstance(negatives, str) else negatives
    return col(positives).cast(_PAIR_COUNT_TYPE) * negatives


def _roc_auc() -> Column:
    total_pairs = _pair_count("positives", "negatives").cast("double")
    return try_divide(col("half_pairs").cast("double"), 2 * total_pairs)
