"""Inference for tree ensembles stored as a node table.

Joining customers to nodes would multiply the row count by the number of trees, and thousands of
nested conditions exceed what the JVM can compile. Instead, the trees are shipped to every executor
as flat arrays and traversed over Arrow batches. This avoids a shuffle and works for both batch and
streaming queries.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from riskloom.schema import FOREST_NODES_SCHEMA
from riskloom.sources.local import TooManyRowsError, create_local_df

# Size limit for externally produced node tables. Training caps its row count and therefore its node
# count: a default forest has under a million nodes and cannot reach half this limit on any labels.
MAX_MODEL_NODES = 20_000_000

_NODE_COLUMNS = (
    "tree_id",
    "node_id",
    "left_id",
    "right_id",
    "feature_no",
    "threshold",
    "probability",
)

# Number of tree levels to traverse before filtering out rows that have reached a leaf.
_LEVELS_PER_CHECK = 5


@dataclass(frozen=True)
class Forest:
    """A tree ensemble as arrays with one element per node. A leaf's children point to itself."""

    roots: np.ndarray
    node_id: np.ndarray
    tree_id: np.ndarray
    depth: np.ndarray
    children: np.ndarray
    feature_no: np.ndarray
    threshold: np.ndarray
    probability: np.ndarray

    @classmethod
    def of_nodes(cls, nodes: pa.Table) -> "Forest":
        """Build a forest from a table of nodes with unique IDs, preserving row order."""
        tree_id, node_id, left_id, right_id, feature_no, threshold, probability = (
            nodes[name].to_numpy() for name in _NODE_COLUMNS
        )
        if len(node_id) == 0:
            raise ValueError("the forest has no trees")
        sort_order = np.argsort(node_id)
        child_ids = np.column_stack([left_id, right_id])
        children = sort_order.take(
            np.searchsorted(node_id[sort_order], child_ids), mode="clip"
        )
        if not np.array_equal(node_id[children], child_ids):
            raise ValueError("the forest names children that are not among its nodes")

        is_internal = left_id != node_id
        parent_counts = np.bincount(
            children[is_internal].ravel(), minlength=len(node_id)
        )
        roots = np.flatnonzero(parent_counts == 0)
        roots = roots[np.argsort(tree_id[roots])]
        if parent_counts.max() > 1 or not np.array_equal(
            tree_id[roots], np.unique(tree_id)
        ):
            raise ValueError(
                "every tree of the forest must have one root and no shared nodes"
            )

        depth = np.zeros(len(node_id), np.int32)
        frontier = roots
        while len(frontier := frontier[is_internal[frontier]]):
            depth[children[frontier]] = depth[frontier, None] + 1
            frontier = children[frontier].ravel()
        feature_no = np.where(is_internal, feature_no, 0).astype(np.intp)
        if feature_no.min() < 0:
            raise ValueError(
                "the forest splits on a feature that the model does not list"
            )
        return cls(
            roots, node_id, tree_id, depth, children, feature_no, threshold, probability
        )

    @property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of the leaf nodes."""
        return self.children[:, 0] == np.arange(len(self.children))

    def leaves(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's leaf index, one tree at a time. Values equal to a threshold go left."""
        values = inputs.ravel()
        children = self.children.ravel()
        is_internal = ~self.is_leaf
        for root in self.roots:
            current_nodes = np.full(len(inputs), root)
            active_rows = np.arange(len(inputs))
            while len(active_rows):
                node = current_nodes[active_rows]
                row_offset = active_rows * inputs.shape[1]
                for _ in range(_LEVELS_PER_CHECK):
                    goes_right = (
                        values[row_offset + self.feature_no[node]]
                        > self.threshold[node]
                    )
                    node = children[2 * node + goes_right]
                current_nodes[active_rows], active_rows = (
                    node,
                    active_rows[is_internal[node]],
                )
            yield current_nodes

    def leaf_sums(self, inputs: np.ndarray) -> np.ndarray:
        """Sum the leaf values across trees for each row of a preprocessed feature matrix."""
        return sum(self.probability[leaf] for leaf in self.leaves(inputs))

    def leaf_sum(self, inputs: Column) -> Column:
        """Sum the leaf values across trees for a column of preprocessed feature vectors."""

        @arrow_udf("double")
        def sum_of_leaves(vectors: pa.Array) -> pa.Array:
            return pa.array(self.leaf_sums(as_matrix(vectors)))

        # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it in every filter.
        return sum_of_leaves.asNondeterministic()(inputs)

    def risk(self, inputs: Column) -> Column:
        """Return the predicted probability averaged across trees."""
        return self.leaf_sum(inputs) / len(self.roots)

    def risks(self, inputs: np.ndarray) -> np.ndarray:
        """Compute ``risk`` for each row of a NumPy matrix, for use inside a task."""
        return self.leaf_sums(inputs) / len(self.roots)

    def stored_form(
        self, spark: SparkSession, feature_names: Sequence[str]
    ) -> DataFrame:
        """Convert the forest to ``forest_nodes`` rows, mapping feature indices to names."""
        left_id, right_id = self.node_id[self.children.T]
        nodes = {
            "node_id": self.node_id,
            "tree_id": self.tree_id,
            "node_depth": self.depth,
            "is_leaf": self.is_leaf,
            "feature": np.where(
                self.is_leaf, "", np.array(feature_names, object)[self.feature_no]
            ),
            "threshold": self.threshold,
            "left_id": left_id,
            "right_id": right_id,
            "probability": self.probability,
        }
        return create_local_df(spark, pa.table(nodes), FOREST_NODES_SCHEMA)


def collect_nodes(nodes: DataFrame, *extra_cols: str) -> pa.Table:
    """Collect the columns ``Forest`` needs plus ``extra_cols``, enforcing ``MAX_MODEL_NODES``."""
    node_table = (
        nodes.select(*_NODE_COLUMNS, *extra_cols).limit(MAX_MODEL_NODES + 1).toArrow()
    )
    if node_table.num_rows > MAX_MODEL_NODES:
        raise TooManyRowsError(
            f"a model of over {MAX_MODEL_NODES:,} nodes cannot go to every task"
        )
    return node_table


def load_forest(nodes: DataFrame) -> Forest:
    """Load a node table into a ``Forest`` for scoring."""
    return Forest.of_nodes(collect_nodes(nodes))


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix with one row per list."""
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))
