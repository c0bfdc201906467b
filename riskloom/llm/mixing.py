"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents, shuffled and repeated once per epoch. A document's virtual
finish time is its source's cumulative word count divided by the source's target. Documents are
selected in finish-time order until the budget is reached, so every prefix of the mix also follows
the target proportions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from riskloom.llm.corpus import document_key, deduplicate_by_document_key
from riskloom.llm.shuffles import salted_left_join, with_running_total, store
from riskloom.llm.text import split_words
from riskloom.operators.ranking import with_global_row_number


@dataclass(frozen=True)
class MixPlan:
    """The documents selected for a mix, and their order.

    ``documents`` has ``doc``, ``source``, and the word counts ``size``, ``source_size`` and
    ``target``. ``schedule`` has one row per selected copy, with ``epoch``, ``finish_time`` and
    ``mixed_words``, the cumulative word count up to and including that copy.
    """

    documents: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return every document with its number of selected ``copies`` and words ``taken``."""
        copies = coalesce("copies", lit(0))
        return self.documents.join(self._copies(), "doc", "left").select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs``, each repeated once per selected copy."""
        selected = deduplicate_by_document_key(docs, "source").join(
            self._copies(), "doc"
        )
        return selected.select("row", explode(sequence(lit(1), "copies"))).select(
            "row.*"
        )

    def _copies(self) -> DataFrame:
        return self.schedule.groupBy("doc").agg(count("*").alias("copies"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> MixPlan:
    """Mix ``budget_share`` of all words by ``weights (source, weight)``, in whole documents.

    Each source is capped at ``max_epochs`` epochs, and its shortfall is redistributed among the
    others by weight. Null is treated as a regular source. Sources without a positive weight and
    documents without words are never selected. Duplicate documents within a source count once.
    Ties in finish time are broken by source.
    """
    size = F.size(split_words("text")).cast("long").alias("size")
    doc_sizes = store(docs.select(document_key("source"), "source", size).distinct())
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(col("source").alias("weighted")).agg(
        F.sum("weight").alias("weight")
    )
    joined = source_sizes.join(
        source_weights, col("source").eqNullSafe(col("weighted")), "left"
    )
    weight = greatest(col("weight").cast("double"), lit(0.0)).alias("weight")
    sources = store(joined.select("source", "source_size", weight))

    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    queues = store(
        _compute_queue_offsets(_allocate_source_budgets(sources, budget, max_epochs))
    )
    documents = store(salted_left_join(doc_sizes, queues, "source"))
    finish_times = store(_compute_finish_times(documents, seed))
    schedule = with_running_total(
        finish_times, ["finish_time", "source", "epoch", "doc"], "size", "mixed_words"
    )
    return MixPlan(
        documents.select("doc", "source", "size", "source_size", "target"),
        schedule.filter(col("mixed_words") <= budget),
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` to sources round-robin, in code point order with null last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return sources.select("source", lit(list(cycle))[cycle_index].alias("weight"))


def _allocate_source_budgets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling, capping each source at ``max_epochs`` epochs."""
    capacity = (col("source_size") * max_epochs).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * col("weight")
        aggs = F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, col("weight")))
        capped_words, uncapped_weight = sources.agg(*aggs).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(capacity, words_per_weight * col("weight"))
            )
        words_per_weight = next_words_per_weight


def _compute_queue_offsets(sources: DataFrame) -> DataFrame:
    """Compute each source's epoch count and its start offset in the concatenated queues."""
    epochs = coalesce(ceil(try_divide("target", "source_size")), lit(0))
    lengths = sources.withColumns(
        {"epochs": epochs, "length": epochs * col("source_size")}
    )
    offsets = with_running_total(lengths, ["source"], "length", "end")
    start = (col("end") - col("length")).alias("start")
    return offsets.select("source", "source_size", "target", "epochs", start)


def _compute_finish_times(documents: DataFrame, seed: int) -> DataFrame:
    # Use one global running total over all queues, so that a large source is spread across tasks.
    eligible = documents.filter((col("size") > 0) & (col("epochs") > 0))
    copies = eligible.withColumn("epoch", explode(sequence(lit(1), "epochs")))
    shuffled = copies.withColumn("draw", xxhash64(lit(seed), "epoch", "doc"))
    queued = with_running_total(
        shuffled, ["source", "epoch", "draw", "doc"], "size", "end"
    )
    finish_time = (col("end") - col("start")) / col("target")
    return queued.select(
        "doc", "source", "epoch", "size", finish_time.alias("finish_time")
    )
