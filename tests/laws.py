"""NumPy-based invariant checks for clustering, labelling and prediction results."""

import numpy as np
import pandas as pd


def standardize(points: np.ndarray) -> np.ndarray:
    """Scale each column to zero mean and unit population standard deviation."""
    return (points - points.mean(axis=0)) / points.std(axis=0)


def lloyd_step(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one k-means iteration and return the cluster assignments and updated centroids."""
    assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    clusters = [points[assignments == i] for i in range(len(centroids))]
    return assignments, np.array(
        [g.mean(axis=0) if len(g) else c for g, c in zip(clusters, centroids)]
    )


def assert_good_clustering(points: np.ndarray, segments: np.ndarray) -> None:
    """Assert three converged segments, ordered by recency, with near-best inertia over restarts."""
    means = np.array([points[segments == i].mean(axis=0) for i in range(3)])
    assert sorted(set(segments)) == [0, 1, 2]
    assert means.round(9).tolist() == sorted(means.round(9).tolist())
    assert (lloyd_step(points, means)[0] == segments).mean() >= 0.98

    rng = np.random.default_rng(0)
    sq_norms = (points**2).sum(axis=1)
    inertias = []
    for _ in range(30):
        centroids = points[
            rng.choice(len(points), 3, replace=False, p=sq_norms / sq_norms.sum())
        ]
        for _ in range(40):
            assignments, centroids = lloyd_step(points, centroids)
        inertias.append(((points - centroids[assignments]) ** 2).sum())
    assert ((points - means[segments]) ** 2).sum() <= 1.05 * min(inertias)


def assert_label_matches_top_segment(result: pd.DataFrame, columns) -> None:
    """Assert that ``columns`` are well clustered and only the top-scoring segment is labelled 1."""
    features = result[list(columns)]
    assert_good_clustering(standardize(features.to_numpy()), result.segment.to_numpy())
    recency, frequency, monetary = (
        features.groupby(result.segment).mean().round(2).to_numpy().T
    )
    scores = recency + 1 / (frequency + 1) + 1 / (monetary + 1)
    assert np.allclose(result.segment_score, scores[result.segment], rtol=1e-12)
    assert (result.is_high_risk == (result.segment == scores.argmax())).all()


def assert_valid_predictions(result: pd.DataFrame) -> None:
    """Assert one row per customer, with a valid probability and a matching predicted class."""
    assert result.CustomerId.is_unique
    assert result.probability.between(0, 1).all()
    assert (result.prediction == (result.probability > 0.5)).all()
