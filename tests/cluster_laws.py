"""Quality checks for k-means results, based on an in-memory reference implementation."""

import numpy as np


def scaled(points) -> np.ndarray:
    points = np.asarray(points, dtype=float)
    feature_ranges = np.ptp(points, axis=0)
    return (points - points.min(axis=0)) / np.where(
        feature_ranges == 0, 1, feature_ranges
    )


def squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    return np.square(points[:, None, :] - np.asarray(centroids)[None, :, :]).sum(axis=2)


def run_lloyd_kmeans(
    points: np.ndarray, centroids, max_iterations: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final centroids and each point's last cluster label."""
    centroids = np.array(centroids, dtype=float)
    labels = None
    for _ in range(max_iterations):
        previous_labels = labels
        labels = squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
        if np.array_equal(labels, previous_labels):
            break
    return centroids, labels


def compute_best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia across ten converged runs with k-means++ initialization."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        initial_centroids = [rng.choice(points)]
        while len(initial_centroids) < k:
            weights = squared_distances(points, initial_centroids).min(axis=1)
            initial_centroids.append(rng.choice(points, p=weights / weights.sum()))
        inertias.append(
            squared_distances(points, run_lloyd_kmeans(points, initial_centroids)[0])
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def assert_good_clustering(points, labels, k: int) -> None:
    """Assert that no cluster is empty, 99% of points are nearest their own centroid, and inertia is within 5% of the best."""
    points, labels = np.asarray(points, dtype=float), np.asarray(labels, dtype=int)
    assert set(labels) == set(range(k))
    sq_distances = squared_distances(
        points, [points[labels == cluster].mean(axis=0) for cluster in range(k)]
    )
    assert np.mean(sq_distances.argmin(axis=1) == labels) >= 0.99
    assert sq_distances[
        np.arange(len(points)), labels
    ].sum() <= 1.05 * compute_best_inertia(points, k)


def make_points_with_outlier_clusters(num_points: int, num_outliers: int) -> np.ndarray:
    """Generate 3D points with ``num_outliers`` extreme values on one axis and only six on each of the other two."""
    rng = np.random.default_rng(0)
    points = np.column_stack(
        [
            rng.integers(*bounds, num_points)
            for bounds in ((18, 70), (15, 140), (1, 100))
        ]
    )
    points[:num_outliers, 1] = rng.integers(990_000, 1_000_000, num_outliers)
    points[num_outliers : num_outliers + 6, 0] = rng.integers(950, 1_000, 6)
    points[num_outliers + 6 : num_outliers + 12, 2] = rng.integers(4_900, 5_000, 6)
    return points.astype(float)
