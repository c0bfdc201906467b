"""k-means implemented with DataFrame aggregations.

MLlib's k-means does not accept initial centres in Python, depends on the partitioning, and scans
the table separately for every restart. Here one aggregation per iteration updates the centres of
all restarts, and each restart is initialized close to its optimum, so a few scans are enough.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    least,
    lit,
    posexplode,
    xxhash64,
)

from riskloom.functions.numbers import double_array_literal
from riskloom.schema import SEED
from riskloom.sources.local import collect_bounded

MAX_ITERATIONS = 300

# A run has converged once the sum of squared centre shifts in an iteration is at most this value.
TOLERANCE = 1e-4

# Expected size of the weighted initialization sample, and the number of candidate initializations
# per restart. Long-tailed data leads to poor local optima, and extra candidates need no table scan.
_INIT_SAMPLE_SIZE = 1_500
_NUM_INIT_DRAWS = 5


@dataclass(frozen=True)
class ClusterStats:
    """Per-cluster point count, mean and sum of squared distances from one assignment pass."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray

    @property
    def move(self) -> float:
        """Sum of squared shifts from the centres to the means. Empty clusters contribute zero."""
        return float(((self.means - self.centres) ** 2).sum())


def nearest_centre(
    point: Sequence[Column], centres: Column, num_centres: int
) -> tuple[Column, Column]:
    """Return the index of the nearest centre (the first on ties) and its squared distance."""
    distances = []
    for index in range(num_centres):
        centre = centres[index]
        diffs = [value - centre[dim] for dim, value in enumerate(point)]
        distances.append(sum((diff * diff for diff in diffs[1:]), diffs[0] * diffs[0]))
    min_distance = array_min(array(*distances))
    return (array_position(array(*distances), min_distance) - 1).cast(
        "int"
    ), min_distance


class LloydSolver:
    """Run Lloyd's algorithm on the ``feature_cols`` of ``points``, which should be cached."""

    def __init__(self, points: DataFrame, feature_cols: Sequence[str], k: int):
        self._points = points
        point = [col(name) for name in feature_cols]
        cluster, distance = nearest_centre(point, col("centres"), k)
        self._cluster = cluster.alias("cluster")
        self._aggregates = [F.count("*"), F.sum(distance), *map(avg, feature_cols)]

    def assign(self, centre_sets: Sequence[np.ndarray]) -> list[ClusterStats]:
        """Assign every point to its nearest centre in each set of centres, in a single pass."""
        stats = [
            ClusterStats(
                centres,
                np.zeros(len(centres), int),
                centres.copy(),
                np.zeros(len(centres)),
            )
            for centres in centre_sets
        ]
        exploded = self._points.select(
            "*", posexplode(double_array_literal(centre_sets)).alias("start", "centres")
        )
        clusters = exploded.groupBy("start", self._cluster).agg(*self._aggregates)
        for run, cluster, size, cost, *mean in clusters.collect():
            stats[run].sizes[cluster] = size
            stats[run].means[cluster] = mean
            stats[run].costs[cluster] = cost
        return stats

    def converge(
        self, centre_sets: Sequence[np.ndarray], tolerance: float = TOLERANCE
    ) -> tuple[list[ClusterStats], int]:
        """Iterate each set of centres to convergence. Return the final stats and the pass count."""
        run_stats = dict(enumerate(self.assign(centre_sets)))
        num_passes = 1
        while num_passes < MAX_ITERATIONS:
            unconverged = [
                run for run, stats in run_stats.items() if stats.move > tolerance
            ]
            if not unconverged:
                break
            run_stats.update(
                zip(
                    unconverged,
                    self.assign([run_stats[run].means for run in unconverged]),
                )
            )
            num_passes += 1
        return list(run_stats.values()), num_passes


def kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    num_runs: int = 10,
    seed: int = SEED,
) -> ClusterStats:
    """Return the lowest-cost clustering from ``num_runs`` runs of k-means on all of ``points``.

    The features must be standardized. Other columns, such as keys, are only hashed to draw the
    initialization sample. There are fewer than ``k`` clusters only if there are fewer than ``k``
    distinct points.
    """
    sample, weights = _sample_coreset(points, feature_cols, seed)
    if len(sample) == 0:
        return LloydSolver(points, feature_cols, 1).assign(
            [np.zeros((1, len(feature_cols)))]
        )[0]
    rng = np.random.default_rng(seed)
    candidates = [
        _init_centres(sample, weights, k, rng)
        for _ in range(num_runs * _NUM_INIT_DRAWS)
    ]

    def sample_cost(centres: np.ndarray) -> float:
        return np.average(
            _squared_distances(sample, centres).min(axis=0), weights=weights
        )

    centre_sets = sorted(np.unique(candidates, axis=0), key=sample_cost)[:num_runs]

    # When a few outliers account for nearly all the variance, clusters are tiny in standardized
    # units, so the tolerance must be scaled down to match.
    tolerance = TOLERANCE * np.clip(sample_cost(centre_sets[0]), 1e-16, 1.0)

    results, _ = LloydSolver(points, feature_cols, len(centre_sets[0])).converge(
        centre_sets, tolerance
    )
    best = _drop_empty_clusters(min(results, key=lambda stats: stats.costs.sum()))
    for _ in range(k - len(best.centres)):
        new_centres = np.vstack(
            [best.centres, _farthest_point(points, feature_cols, best.centres)]
        )
        (refitted,), _ = LloydSolver(points, feature_cols, len(new_centres)).converge(
            [new_centres], tolerance
        )
        best = _drop_empty_clusters(refitted)
    return best


def _sample_coreset(
    points: DataFrame, feature_cols: Sequence[str], seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a lightweight coreset (Bachem, Lucic and Krause, 2018), independent of partitioning.

    The sampling probability is half uniform and half proportional to the squared norm, so rare
    outlier customers that need their own cluster are always included.
    """
    squared_norm = sum(col(name) * col(name) for name in feature_cols)
    count, total_squared_norm = points.agg(F.count("*"), F.sum(squared_norm)).first()
    importance = (1 / max(count, 1) + squared_norm / (total_squared_norm or 1.0)) / 2
    probability = least(importance * _INIT_SAMPLE_SIZE, lit(1.0))
    key_cols = [name for name in points.columns if name not in feature_cols]
    uniform_hash = xxhash64(lit(seed), *(key_cols or feature_cols)) / 2.0**64 + 0.5
    sampled = (
        points.filter(uniform_hash <= probability)
        .groupBy(*feature_cols)
        .agg(F.sum(1 / probability))
    )
    rows = sorted(collect_bounded(sampled, 100 * _INIT_SAMPLE_SIZE, "seeding points"))
    coreset = np.array(rows, float).reshape(-1, len(feature_cols) + 1)
    return coreset[:, :-1], coreset[:, -1]


def _init_centres(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return sorted k-means++ centres, refined on the sample by Lloyd's algorithm as in k-means||."""
    centres = sample[[rng.choice(len(sample), p=weights / weights.sum())]]
    while len(centres) < min(k, len(sample)):
        costs = weights * _squared_distances(sample, centres).min(axis=0)
        centres = np.vstack(
            [centres, sample[rng.choice(len(sample), p=costs / costs.sum())]]
        )
    labels = None
    for _ in range(MAX_ITERATIONS):
        previous_labels = labels
        labels = _squared_distances(sample, centres).argmin(axis=0)
        if np.array_equal(previous_labels, labels):
            break
        member_weights = weights * (labels == np.arange(len(centres))[:, None])
        total_weights = member_weights.sum(axis=1, keepdims=True)
        np.divide(
            member_weights @ sample, total_weights, out=centres, where=total_weights > 0
        )
    return centres[np.lexsort(centres.T)].round(12)


def _squared_distances(sample: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances with one row per centre and one column per sample point."""
    return sum(
        (values - coords[:, None]) ** 2 for values, coords in zip(sample.T, centres.T)
    )


def _farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centres: np.ndarray
) -> np.ndarray:
    _, distance = nearest_centre(
        [col(name) for name in feature_cols],
        double_array_literal(centres),
        len(centres),
    )
    return np.array(
        points.orderBy(distance.desc(), *feature_cols).select(*feature_cols).first()
    )


def _drop_empty_clusters(stats: ClusterStats) -> ClusterStats:
    nonempty = stats.sizes > 0
    return ClusterStats(
        stats.centres[nonempty],
        stats.sizes[nonempty],
        stats.means[nonempty],
        stats.costs[nonempty],
    )
