"""Connected components of a graph represented as an edge list DataFrame."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from riskloom.llm.shuffles import store

# Partition by edge count so that task and file counts shrink with the graph on each iteration.
_EDGES_PER_PARTITION = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, group)`` for every node in the materialized ``edges (a, b)``.

    ``group`` is the component id, which is the id of one of the component's nodes. Each iteration
    merges every node into its best-ranked neighbour and keeps the edges between merged nodes, until
    no edges remain. Even a long chain shrinks by a constant factor per iteration. High-degree nodes
    benefit from partial aggregation before the shuffle, and their skewed joins can be split.
    """
    mappings, num_edges = [], edges.count()
    max_partitions = _num_partitions_for_edges(num_edges)
    while num_edges or not mappings:
        num_partitions = _num_partitions_for_edges(num_edges)
        edges = edges.coalesce(num_partitions)
        mappings.append(
            store(_find_best_neighbours(edges, len(mappings)).coalesce(num_partitions))
        )
        edges = store(_contract_edges(edges, mappings[-1]).coalesce(num_partitions))
        num_edges = edges.count()
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = components.toDF("group", "final")
        component_id = coalesce("final", "group").alias("group")
        components = mapping.join(final_mapping, "group", "left").select(
            "node", component_id
        )
    return store(components.coalesce(max_partitions)) if mappings else components


def update_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update ``components`` with new ``edges``, recomputing only the affected components."""
    endpoints = with_component_id(
        with_component_id(edges, components, "a", "left"), components, "b", "right"
    )
    merged = connected_components(
        store(endpoints.select("left", "right").toDF("a", "b"))
    )
    relabelled = with_component_id(
        components.toDF("member", "old"), merged, "old", "group"
    )
    return merged.join(components, "node", "left_anti").union(
        relabelled.select("member", "group")
    )


def with_component_id(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component id of ``node_col`` as ``output_col``, defaulting to the node's own id."""
    joined = df.join(components.toDF(node_col, output_col), node_col, "left")
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def find_earliest_in_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each component's minimum ``place`` to ``nodes (node, place)`` as ``earliest``.

    Nodes that belong to no component are dropped.
    """
    members = store(nodes.join(components, "node"))
    min_positions = store(
        members.groupBy("group").agg(F.min("place").alias("earliest"))
    )
    return members.join(min_positions, "group").select("node", "place", "earliest")


def _num_partitions_for_edges(num_edges: int) -> int:
    return max(math.ceil(num_edges / _EDGES_PER_PARTITION), 1)


def _find_best_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    # Each ranking is used for two iterations, enough to collapse any star graph. Rankings after the
    # first are hash-based, so that no node ordering causes slow convergence.
    def rank(node_col: str) -> Column:
        return (
            xxhash64(node_col, lit(iteration // 2)) if iteration > 1 else col(node_col)
        )

    best_endpoint = (
        when(rank("a") < rank("b"), col("a")).otherwise(col("b")).alias("better")
    )
    candidates = edges.select(explode(array("a", "b")).alias("node"), best_endpoint)
    return candidates.groupBy("node").agg(
        min_by("better", rank("better")).alias("group")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    endpoints = edges.join(mapping.toDF("a", "left"), "a").join(
        mapping.toDF("b", "right"), "b"
    )
    canonical_edge = [
        least("left", "right").alias("a"),
        greatest("left", "right").alias("b"),
    ]
    return (
        endpoints.filter(col("left") != col("right")).select(*canonical_edge).distinct()
    )
