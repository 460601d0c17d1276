"""Tests for the clustering jobs. There is no unique correct output, so results are checked against k-means invariants."""

import json

import numpy as np
import pandas as pd
import pytest

from fenceline import plans, streaming
from fenceline.plans.cleaning_sql import EXPORT_TRAINING_SET
from fenceline.plans.customer_exports_sql import LOAD_CUSTOMER_CSV
from fenceline.plans.customers_sql import PREPARE_CUSTOMERS
from fenceline.plans.flowers import PRESET_CENTRES
from tests.cluster_laws import (
    assert_good_clustering,
    compute_best_inertia,
    squared_distances,
    run_lloyd_kmeans,
    scaled,
    make_points_with_outlier_clusters,
)
from tests.support import assert_rows_equal, rows, run_sql_to_pandas, write_sources

CUSTOMER_FEATURES = ["age", "annual_income", "spending_score"]
CENTROID_COLUMNS = [f"centre_{name}" for name in CUSTOMER_FEATURES]
FEATURE_SETS = {
    "2d": ["sepal_length", "petal_length"],
    "3d": ["sepal_length", "petal_length", "petal_width"],
}


@pytest.fixture(scope="module", params=["tiny_sources", "odd_sources"])
def sources(request) -> str:
    return request.getfixturevalue(request.param)


def test_segment_flowers_assigns_clusters_and_writes_reports(spark, sources, tmp_path):
    flowers = plans.segment_flowers(spark, sources, str(tmp_path)).toPandas()
    complete_rows = flowers.dropna(subset=FEATURE_SETS["3d"])
    assert len(flowers) == len(run_sql_to_pandas(sources, "FROM iris_flowers"))
    assert (
        flowers["cluster_2d"].count()
        == flowers["cluster_3d"].count()
        == len(complete_rows)
    )

    expected = []
    for name, features in FEATURE_SETS.items():
        assert_good_clustering(
            scaled(complete_rows[features]), complete_rows[f"cluster_{name}"], 3
        )
        species_counts = complete_rows["species"].value_counts().to_dict()
        for (cluster, species), n in complete_rows.value_counts(
            [f"cluster_{name}", "species"]
        ).items():
            expected.append(
                (
                    name,
                    int(cluster),
                    species,
                    n,
                    species_counts[species],
                    n / species_counts[species],
                )
            )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "species_by_cluster")), expected
    )
    assert_rows_equal(plans.flower_cluster_species(spark, sources), expected)
    assert spark.read.parquet(str(tmp_path / "elbow")).count() == 26


def test_elbow_inertia_is_near_optimal(spark, sources, tmp_path):
    complete_rows = run_sql_to_pandas(sources, "FROM iris_flowers").dropna(
        subset=FEATURE_SETS["3d"]
    )
    curves = rows(plans.flower_elbow(spark, sources, str(tmp_path)))
    models = json.loads((tmp_path / "elbow_models.json").read_text())
    assert [row[:3] for row in curves] == [
        (name, k, len(complete_rows)) for name in FEATURE_SETS for k in range(2, 15)
    ]
    for name, k, _, inertia in curves:
        points = scaled(complete_rows[FEATURE_SETS[name]])
        assert inertia == pytest.approx(
            squared_distances(points, models[f"{name}/{k}"]["model"]["centres"])
            .min(axis=1)
            .sum()
        )
        assert inertia <= 1.1 * compute_best_inertia(points, k)


def test_species_scatter_counts_match_nearest_centroid_assignment(spark, sources):
    complete_rows = run_sql_to_pandas(sources, "FROM iris_flowers").dropna(
        subset=FEATURE_SETS["3d"]
    )
    bin_counts = plans.species_scatter_by_cluster(spark, sources).toPandas()
    for bin_column, name in (("x_bin", "sepal_length"), ("y_bin", "petal_length")):
        low, high = complete_rows.dropna(subset="species")[name].agg(["min", "max"])
        complete_rows[bin_column] = (
            (50 * (complete_rows[name] - low) / (high - low)).clip(0, 49).astype(int)
        )
    for name, features in FEATURE_SETS.items():
        feature_set_bins = bin_counts[bin_counts["feature_set"] == name]
        group_keys = ["cluster", "species", "x_bin", "y_bin"]
        centroids = feature_set_bins.groupby("cluster")[
            [f"centre_{feature}" for feature in features]
        ].first()
        complete_rows["cluster"] = squared_distances(
            scaled(complete_rows[features]), centroids
        ).argmin(axis=1)
        assert_good_clustering(
            scaled(complete_rows[features]), complete_rows["cluster"], 3
        )
        assert (
            feature_set_bins.set_index(group_keys)["n"].to_dict()
            == complete_rows.value_counts(group_keys).to_dict()
        )
        assert feature_set_bins["centre_petal_width"].isna().all() == (name == "2d")


def test_elbow_inertia_is_near_optimal_with_outlier_clusters(spark, tmp_path):
    points = make_points_with_outlier_clusters(12_000, 3_000)
    flowers = [
        (flower_id, x, 3.0, y, z, None)
        for flower_id, (x, y, z) in enumerate(points.tolist())
    ]
    for name, k, _, inertia in rows(
        plans.flower_elbow(spark, write_sources(tmp_path, iris_flowers=flowers))
    ):
        if k <= 5:
            assert inertia <= 1.05 * compute_best_inertia(
                scaled(points[:, : len(FEATURE_SETS[name])]), k
            )


def test_elbow_method_selects_three_clusters(spark, sources, tmp_path):
    flowers = plans.choose_cluster_count(spark, sources, str(tmp_path)).toPandas()
    complete_rows = flowers.dropna(subset=FEATURE_SETS["3d"])
    assert (
        set(flowers["k"])
        == {json.loads((tmp_path / "choice.json").read_text())["k"]}
        == {3}
    )
    assert flowers["cluster"].count() == len(complete_rows)
    assert_good_clustering(
        scaled(complete_rows[FEATURE_SETS["3d"]]), complete_rows["cluster"], 3
    )


def test_kmeans_from_preset_centroids_matches_lloyd_reference(spark, sources):
    points = scaled(
        run_sql_to_pandas(
            sources, "SELECT sepal_length, petal_length FROM iris_flowers"
        ).dropna()
    )
    centroids, labels = run_lloyd_kmeans(points, PRESET_CENTRES)
    inertias = np.bincount(labels, np.square(points - centroids[labels]).sum(axis=1))
    expected = zip(
        range(3),
        *centroids.T.tolist(),
        np.bincount(labels).tolist(),
        inertias.tolist(),
        strict=True,
    )
    assert_rows_equal(plans.kmeans_from_given_centres(spark, sources), expected)


def test_customer_profiles_are_valid_and_match_streaming_assignments(spark, sources):
    customers = (
        run_sql_to_pandas(sources, "FROM mall_customers")[CUSTOMER_FEATURES]
        .dropna()
        .to_numpy(float)
    )

    def min_max_scale(pdf: pd.DataFrame) -> np.ndarray:
        return (pdf.to_numpy(float) - customers.min(axis=0)) / np.ptp(customers, axis=0)

    profiles = plans.customer_segment_profiles(spark, sources).toPandas()
    sq_distances = squared_distances(
        scaled(customers), min_max_scale(profiles[CUSTOMER_FEATURES])
    )
    assert_good_clustering(scaled(customers), sq_distances.argmin(axis=1), 5)
    assert list(profiles.sort_values(CUSTOMER_FEATURES)["cluster"]) == list(range(5))
    assert list(profiles["n"]) == list(np.bincount(sq_distances.argmin(axis=1)))
    assert set(profiles["customers_used"]) == {len(customers)}
    np.testing.assert_allclose(
        profiles["inertia"],
        np.bincount(sq_distances.argmin(axis=1), sq_distances.min(axis=1)),
    )

    csv_rows = run_sql_to_pandas(sources, LOAD_CUSTOMER_CSV)
    streamed_rows = (
        streaming.stream_assign_segments(spark, sources)
        .toPandas()
        .merge(csv_rows, validate="1:1")
    )
    complete_rows = streamed_rows.dropna(subset=CUSTOMER_FEATURES)
    assert len(streamed_rows) == len(csv_rows)
    assert set(
        streamed_rows[["cluster", *CENTROID_COLUMNS, "squared_distance"]].count()
    ) == {len(complete_rows)}
    sq_distances = squared_distances(
        min_max_scale(complete_rows[CUSTOMER_FEATURES]),
        min_max_scale(profiles[CUSTOMER_FEATURES]),
    )
    labels = complete_rows["cluster"].astype(int)
    np.testing.assert_allclose(
        complete_rows["squared_distance"], sq_distances.min(axis=1)
    )
    np.testing.assert_allclose(
        complete_rows["squared_distance"],
        sq_distances[np.arange(len(complete_rows)), labels],
    )
    np.testing.assert_allclose(
        complete_rows[CENTROID_COLUMNS], profiles.loc[labels, CUSTOMER_FEATURES]
    )


def test_held_out_customers_are_excluded_from_training(spark, sources, tmp_path):
    assigned = (
        plans.assign_held_out_customers(spark, sources, str(tmp_path))
        .toPandas()
        .sort_values("customer_id")
    )
    prepared = run_sql_to_pandas(sources, PREPARE_CUSTOMERS).pivot(
        index=["customer_id", "split"], columns="feature"
    )["scaled"]
    assert list(assigned.set_index(["customer_id", "split"]).index) == list(
        prepared.index
    )
    np.testing.assert_allclose(assigned[CUSTOMER_FEATURES], prepared[CUSTOMER_FEATURES])

    centroids = np.array(
        json.loads((tmp_path / "segments.json").read_text())["model"]["centres"]
    )
    np.testing.assert_array_equal(
        assigned[CENTROID_COLUMNS], centroids[assigned["cluster"]]
    )
    np.testing.assert_allclose(
        assigned["squared_distance"],
        squared_distances(assigned[CUSTOMER_FEATURES].values, centroids).min(axis=1),
    )
    train = assigned[assigned["split"] == "train"]
    assert_good_clustering(train[CUSTOMER_FEATURES], train["cluster"], 5)
    assert (
        np.linalg.norm(
            train.groupby("cluster")[CUSTOMER_FEATURES].mean() - centroids, axis=1
        ).max()
        < 0.01
    )


def test_exported_customers_are_clustered_on_raw_and_scaled_features(
    spark, sources, tmp_path
):
    clustered = plans.segment_customers_raw_and_scaled(
        spark, sources, str(tmp_path)
    ).toPandas()
    scaled_features = clustered[[f"{name}_scaled" for name in CUSTOMER_FEATURES]]
    assert len(clustered) == len(
        run_sql_to_pandas(sources, LOAD_CUSTOMER_CSV).dropna(subset=CUSTOMER_FEATURES)
    )
    np.testing.assert_allclose(scaled_features, scaled(clustered[CUSTOMER_FEATURES]))
    assert_good_clustering(clustered[CUSTOMER_FEATURES], clustered["cluster_raw"], 5)
    assert_good_clustering(scaled_features, clustered["cluster_scaled"], 5)

    overlap = clustered.value_counts(["cluster_raw", "cluster_scaled"]).reset_index()
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "cluster_overlap")),
        overlap.itertuples(index=False),
    )
    cluster_sizes = [
        (name, *cluster_count)
        for name in ("raw", "scaled")
        for cluster_count in clustered.value_counts(f"cluster_{name}").items()
    ]
    assert_rows_equal(
        plans.customer_cluster_density(spark, sources)
        .groupBy("space", "cluster")
        .sum("n"),
        cluster_sizes,
    )


def test_property_cluster_error_runs_t_test_against_overall_mean(spark, sources):
    features = ["latitude", "longitude", "yearbuilt"]
    properties = plans.property_cluster_error(spark, sources).toPandas()
    expected = run_sql_to_pandas(sources, EXPORT_TRAINING_SET).dropna(subset=features)
    assert sorted(properties["parcelid"]) == sorted(expected["parcelid"])
    assert_good_clustering(scaled(properties[features]), properties["cluster"], 5)

    errors_by_cluster = properties.groupby("cluster")["logerror"]
    t_stat = (
        errors_by_cluster.transform("mean") - properties["logerror"].mean()
    ) / errors_by_cluster.transform("sem")
    np.testing.assert_allclose(properties["cluster_t"], t_stat)
    assert list(properties["above_average"]) == list(
        (t_stat > 0) & (properties["cluster_p"] < 0.1)
    )


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (plans.segment_flowers, 0),
        (plans.flower_elbow, 26),
        (plans.species_scatter_by_cluster, 0),
        (plans.choose_cluster_count, 0),
        (plans.kmeans_from_given_centres, 3),
        (plans.customer_segment_profiles, 0),
        (plans.assign_held_out_customers, 0),
        (plans.customer_cluster_density, 0),
        (plans.property_cluster_error, 0),
        (streaming.stream_assign_segments, 0),
    ],
)
def test_clustering_jobs_handle_empty_tables(spark, empty_sources, job, count):
    assert len(job(spark, empty_sources).collect()) == count
