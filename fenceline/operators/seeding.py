"""K-means centre initialization from a few hundred weighted candidate points.

This is the final step of k-means|| (Bahmani et al., 2012). Its input is small, so restarts are cheap
here, and only the best initialization is used for passes over the full table.
"""

import numpy as np

_CANDIDATES_PER_CENTRE = 4
_MAX_ITERATIONS = 100


def squared_distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from every centre (rows) to every point (columns)."""
    return sum(
        np.square(centre_coords[:, None] - point_coords)
        for centre_coords, point_coords in zip(centres.T, points.T, strict=True)
    )


def starting_centres(
    points: np.ndarray, weights: np.ndarray, k: int, num_starts: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centres of ``num_starts`` weighted k-means runs, or all points if there are at most k."""
    if len(points) <= k:
        return points
    rng = np.random.default_rng([seed, k])
    runs = (
        _run_lloyd_iterations(
            points, weights, _init_kmeans_plus_plus(points, weights, k, rng)
        )
        for _ in range(num_starts)
    )
    return min(
        runs,
        key=lambda centres: squared_distances(centres, points).min(axis=0) @ weights,
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: sample candidates in proportion to their cost and keep the one that minimizes total cost."""
    centre_indices = []
    sampling_weights = weights
    min_distances = np.inf
    for _ in range(k):
        candidates = rng.choice(
            len(points),
            _CANDIDATES_PER_CENTRE if centre_indices else 1,
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_distances = np.minimum(
            min_distances, squared_distances(points[candidates], points)
        )
        best = np.argmin(candidate_distances @ weights)
        centre_indices.append(candidates[best])
        min_distances = candidate_distances[best]
        sampling_weights = weights * min_distances
    return points[centre_indices]


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    previous_assignments = None
    for _ in range(_MAX_ITERATIONS):
        assignments = squared_distances(centres, points).argmin(axis=0)
        if np.array_equal(assignments, previous_assignments):
            break
        member_weights = (assignments == np.arange(len(centres))[:, None]) * weights
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        centres = np.divide(
            member_weights @ points,
            cluster_weights,
            out=centres.copy(),
            where=cluster_weights > 0,
        )
        previous_assignments = assignments
    return centres
