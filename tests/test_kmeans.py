import json

import numpy as np
import pytest

from fenceline.operators import kmeans
from fenceline.operators.kmeans import (
    KMeansConfig,
    KMeansModel,
    find_elbow,
    fit_kmeans_models,
    fit_kmeans,
    refine_kmeans,
)
from fenceline.operators.segments import Segments, fit_segments
from tests.cluster_laws import (
    assert_good_clustering,
    squared_distances,
    run_lloyd_kmeans,
    scaled,
    make_points_with_outlier_clusters,
)
from tests.support import NAN, rows

FEATURES = ["x", "y"]


@pytest.fixture(scope="module")
def blobs() -> np.ndarray:
    rng = np.random.default_rng(4)
    return rng.normal(size=(3000, 2)) + rng.choice(
        [(0, 0), (4, 0), (0, 5), (7, 7)], 3000
    )


@pytest.fixture
def points(frame):
    return lambda coordinates: frame(map(tuple, coordinates), "x double, y double")


def test_fit_reports_cluster_sizes_and_inertia(points, blobs):
    model = fit_kmeans(points([*blobs, (NAN, 1), (1, None)]), FEATURES, 4)
    sq_distances = squared_distances(blobs, model.centres)
    assert model.centres == sorted(model.centres)
    assert model.sizes == np.bincount(sq_distances.argmin(axis=1)).tolist()
    assert model.inertia == pytest.approx(sq_distances.min(axis=1).sum())
    assert_good_clustering(blobs, sq_distances.argmin(axis=1), 4)


def test_fit_is_independent_of_partitioning_and_row_order(points, blobs):
    model_a, model_b = (
        fit_kmeans(df, FEATURES, 7)
        for df in (points(blobs).coalesce(1), points(blobs[::-1]).repartition(5))
    )
    assert model_a.sizes == model_b.sizes
    np.testing.assert_allclose(model_a.centres, model_b.centres)


def test_fit_is_robust_to_extreme_outliers_and_many_duplicates(points, blobs):
    skewed_points = np.vstack(
        [blobs, np.tile(blobs[0], (1500, 1)), [(1e18, 0), (0, 1e9)]]
    )
    model = fit_kmeans(points(skewed_points), FEATURES, 6)
    assert_good_clustering(
        skewed_points, squared_distances(skewed_points, model.centres).argmin(axis=1), 6
    )


@pytest.mark.parametrize(
    ("count", "far", "seed"),
    [(30_000, 3_000, 333), (30_000, 3_000, 1), (60_000, 300, 2)],
)
def test_fit_finds_small_outlier_clusters_in_raw_and_scaled_features(
    frame, count, far, seed
):
    raw_points = make_points_with_outlier_clusters(count, far)
    points_by_config = {
        KMeansConfig(("a", "b", "c"), 5): raw_points,
        KMeansConfig(("x", "y", "z"), 5): scaled(raw_points),
    }
    df = frame(
        np.hstack(list(points_by_config.values())).tolist(),
        ", ".join(f"{name} double" for name in "abcxyz"),
    )
    for config, model in fit_kmeans_models(df, list(points_by_config), seed).items():
        assert_good_clustering(
            points_by_config[config],
            squared_distances(points_by_config[config], model.centres).argmin(axis=1),
            5,
        )


def test_distinct_points_become_centroids_when_fewer_than_k(points):
    model = fit_kmeans(
        points([(0.1, 0.7)] * 7 + [(0.3, 0.0), (0.3, -0.0)]), FEATURES, 3
    )
    assert (model.centres, model.sizes, model.inertia) == (
        [[0.1, 0.7], [0.3, 0.0]],
        [7, 2],
        0.0,
    )


def test_rare_value_of_low_cardinality_feature_gets_own_cluster(points):
    low_cardinality = KMeansConfig(("x",), 3)
    high_cardinality = KMeansConfig(("x", "y"), 3)
    df = points([(0.5 if y == 10_000 else y % 2, y) for y in range(20_000)])
    model = fit_kmeans_models(df, [low_cardinality, high_cardinality])[low_cardinality]
    assert (model.centres, model.inertia) == ([[0], [0.5], [1]], 0)


def test_empty_cluster_centroid_is_relocated(points, blobs, monkeypatch):
    monkeypatch.setattr(
        kmeans, "starting_centres", lambda *_: np.array([(0.0, 0.0), (99.0, 99.0)])
    )
    assert min(fit_kmeans(points(blobs), FEATURES, 2).sizes) > 0


def test_assignment_breaks_ties_by_lowest_index_and_is_null_for_missing_features(
    points,
):
    model = KMeansModel(FEATURES, [(0, 0), (2, 0)], [1, 1], [0, 0])
    assigned_df = points([(1, 0), (3, 0), (NAN, 0), (0, None)]).select(
        model.cluster(), model.squared_distance()
    )
    assert [tuple(row) for row in assigned_df.collect()] == [
        (0, 1.0),
        (1, 1.0),
        (None, None),
        (None, None),
    ]


@pytest.mark.parametrize("iterations", [2, 300])
def test_refine_kmeans_matches_lloyds_algorithm(points, blobs, iterations):
    initial_centroids = [(0, 0), (3, 1), (99, 99), (1, 4), (5, 5)]
    centroids, labels = run_lloyd_kmeans(blobs, initial_centroids, iterations)
    model = refine_kmeans(points(blobs), FEATURES, initial_centroids, iterations)
    np.testing.assert_allclose(model.centres, centroids)
    assert model.sizes == np.bincount(labels).tolist()
    np.testing.assert_allclose(
        model.inertias,
        np.bincount(labels, np.square(blobs - centroids[labels]).sum(axis=1)),
    )


def test_segments_json_round_trip_preserves_assignments(points, blobs):
    df = points(blobs * (1, 1000))
    segments = fit_segments(df, FEATURES, 4)
    restored = Segments.from_json(json.loads(json.dumps(segments.to_json())))
    assert rows(restored.assign(df, distance="d")) == rows(
        segments.assign(df, distance="d")
    )


def test_find_elbow():
    assert find_elbow({2: 100, 3: 60, 4: 20, 5: 17, 6: 15, 7: 14}) == 4
    assert find_elbow({2: 0, 3: 0, 4: 0}) == 2
