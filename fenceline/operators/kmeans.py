"""Euclidean k-means on plain numeric columns, fitting any number of models in shared passes over the data.

1. Deduplicate the rows into weighted points and materialize them.
2. Sample a few hundred points as landmarks, each weighted by the points nearest to it. For every feature set,
   keep sampling by squared distance from the existing landmarks for as long as that halves the cost (k-means||).
3. Cluster the landmarks several times and use the best run as each model's initial centres.
4. Aggregate the points into 64 cells per landmark in one pass, and run Lloyd's algorithm on those cells first.
5. Continue on all points until every model has converged, which then takes few passes.

MLlib's ``KMeans`` does not accept initial centres, runs a single initialization, needs separate passes for every k,
and samples per partition, so its clusters depend on the storage layout. These results are independent of the layout.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, get, lit, pmod, row_number, xxhash64

from fenceline.functions.columns import constant_array, quote_identifier
from fenceline.functions.missing import drop_missing, as_double_sql
from fenceline.operators import cluster_sums
from fenceline.operators.cluster_sums import LUCK, WEIGHT, ClusterState
from fenceline.operators.seeding import squared_distances, starting_centres
from fenceline.session import run_concurrently
from fenceline.sources.workspace import intermediate_tables, create_local_df

SEED = 333
STARTS = 10
MAX_ITERATIONS = 300

# A model has converged when no centre is further from its cluster's mean than this fraction of the
# root mean square distance between a point and its centre.
TOLERANCE = 0.01

ELBOW_COUNTS = range(2, 15)

_FIRST_LANDMARKS, _FURTHER_LANDMARKS = 384, 128
_MOMENTUM = 0.8

# A centre shift this small, relative to the coordinates, is floating-point error from the summation order.
_SUMMATION_NOISE = 1e-14


@dataclass(frozen=True)
class KMeansConfig:
    """The feature columns and number of clusters ``k`` of a model to fit."""

    features: tuple[str, ...]
    k: int


@dataclass(frozen=True)
class KMeansModel:
    """Fitted centres, with the training row count and inertia of each cluster.

    The model has fewer than k centres if the data had fewer than k distinct points.
    """

    features: Sequence[str]
    centres: Sequence[Sequence[float]]
    sizes: Sequence[int]
    inertias: Sequence[float]

    @property
    def n(self) -> int:
        return sum(self.sizes)

    @property
    def inertia(self) -> float:
        """The sum of squared distances from each training row to its centre."""
        return float(sum(self.inertias))

    def clusters(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster`` with its centre (one column per feature), ``n`` and ``inertia``."""
        centre_ddl = ", ".join(
            f"{quote_identifier(name)} double" for name in self.features
        )
        rows = [
            (cluster_id, *centre, self.sizes[cluster_id], self.inertias[cluster_id])
            for cluster_id, centre in enumerate(self.centres)
        ]
        return create_local_df(
            spark, rows, f"cluster int, {centre_ddl}, n bigint, inertia double"
        )

    def cluster(self) -> Column:
        """Return the ID of a row's nearest centre, or null if a feature is missing. Ties go to the lowest ID."""
        return self._nearest()["cluster"]

    def squared_distance(self) -> Column:
        """Return a row's squared distance to its nearest centre, or null if a feature is missing."""
        return self._nearest()["distance"]

    def coordinate(self, cluster: Column, feature: str) -> Column:
        """Return the coordinate of the given cluster's centre for one feature."""
        axis = self.features.index(feature)
        return get(
            constant_array((centre[axis] for centre in self.centres), "double"), cluster
        )

    def _nearest(self) -> Column:
        candidates = ", ".join(
            f"struct({_squared_distance_sql(self.features, centre)} AS distance, {cluster_id} AS cluster)"
            for cluster_id, centre in enumerate(self.centres)
        )
        nearest = f"array_min(cast(array({candidates}) AS array<struct<distance: double, cluster: int>>))"
        has_all_features = " AND ".join(
            f"{as_double_sql(name)} IS NOT NULL" for name in self.features
        )
        return expr(f"if({has_all_features}, {nearest}, NULL)")


def fit_kmeans(
    df: DataFrame, features: Sequence[str], k: int, seed: int = SEED
) -> KMeansModel:
    """Fit k clusters on the rows with no missing features. Cluster IDs follow the ascending order of the centres."""
    config = KMeansConfig(tuple(features), k)
    return fit_kmeans_models(df, [config], seed)[config]


def build_elbow_configs(
    features: Sequence[str], counts: Sequence[int] = ELBOW_COUNTS
) -> list[KMeansConfig]:
    """Build one config per k of an elbow curve, to be passed to :func:`fit_kmeans_models`."""
    return [KMeansConfig(tuple(features), k) for k in counts]


def get_required_features(configs: Sequence[KMeansConfig]) -> list[str]:
    """Return the distinct features used by any of the configs."""
    return list(dict.fromkeys(name for config in configs for name in config.features))


def fit_kmeans_models(
    df: DataFrame,
    configs: Sequence[KMeansConfig],
    seed: int = SEED,
    num_starts: int = STARTS,
) -> dict[KMeansConfig, KMeansModel]:
    """Fit several models at once, dropping rows that are missing a feature of any model."""
    if any(config.k < 1 for config in configs):
        raise ValueError("A clustering needs at least one cluster.")
    with intermediate_tables(df.sparkSession) as materialize:
        points = materialize(_build_weighted_points(df, get_required_features(configs)))
        landmarks = _build_weighted_landmarks(points, configs, seed)
        if not landmarks:
            return {
                config: KMeansModel(config.features, [], [], []) for config in configs
            }

        centres = {}
        for config in configs:
            summary = landmarks[config.features]
            centres[config] = starting_centres(
                summary.means, summary.sizes, config.k, num_starts, seed
            )

        cell_assignments = _assign_points(
            points, [summary.divided() for summary in landmarks.values()]
        )
        cells = {
            assignment.features: assignment.occupied()
            for assignment in cell_assignments
        }
        coarse = _run_lloyd_iterations(
            partial(_assign_cells, cells), centres, landmarks, TOLERANCE / 3
        )
        final = _run_lloyd_iterations(
            partial(_assign_points, points),
            {config: coarse[config].means for config in coarse},
            landmarks,
            TOLERANCE,
        )
    return {config: final[config].sorted_model() for config in configs}


def refine_kmeans(
    df: DataFrame,
    features: Sequence[str],
    start: Sequence[Sequence[float]],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = 0.0,
) -> KMeansModel:
    """Run Lloyd's algorithm from the given centres until convergence; by default, until no row changes cluster.

    Cluster IDs follow the order of the initial centres, and the centre of an empty cluster does not move.
    """
    centres = np.array(start, dtype=float).reshape(len(start), len(features))
    with intermediate_tables(df.sparkSession) as materialize:
        points = materialize(_build_weighted_points(df, features))
        for _ in range(max_iterations):
            [assignment] = _assign_points(points, [ClusterState(features, centres)])
            centres = assignment.means
            if assignment.has_settled(tolerance):
                break
    inertias = assignment.squares - assignment.sizes * np.square(assignment.moves).sum(
        axis=1
    )
    return KMeansModel(
        features,
        centres.tolist(),
        assignment.sizes.tolist(),
        inertias.clip(min=0).tolist(),
    )


def find_elbow(inertia_by_k: dict[int, float]) -> int:
    """Return the k at which the inertia curve lies furthest below the chord between its endpoints."""
    k_values = sorted(inertia_by_k)
    chord = np.interp(
        k_values,
        [k_values[0], k_values[-1]],
        [inertia_by_k[k_values[0]], inertia_by_k[k_values[-1]]],
    )
    return k_values[np.argmax(chord - [inertia_by_k[k] for k in k_values])]


@dataclass(frozen=True)
class _Assignment:
    """Per-centre results of an assignment step: row count, sum of squared distances and shift to the cluster mean."""

    features: Sequence[str]
    centres: np.ndarray
    sizes: np.ndarray
    squares: np.ndarray
    moves: np.ndarray

    @classmethod
    def of(cls, model: ClusterState, total: np.ndarray) -> "_Assignment":
        sizes, squares, *offsets = total.T
        shifts = np.transpose(offsets / np.maximum(sizes, 1))
        return cls(
            model.features, model.origins, sizes.astype(np.int64), squares, shifts
        )

    @property
    def means(self) -> np.ndarray:
        return self.centres + self.moves

    def divided(self) -> ClusterState:
        """Return a state that splits these clusters into cells and aggregates per cell."""
        return ClusterState(
            self.features,
            self.centres,
            np.sqrt(self.squares / self.sizes / len(self.features)),
        )

    def occupied(self) -> "_Assignment":
        """Return a copy without the empty clusters."""
        arrays = (self.centres, self.sizes, self.squares, self.moves)
        return _Assignment(self.features, *(array[self.sizes > 0] for array in arrays))

    def has_settled(self, tolerance: float) -> bool:
        rms_distance = np.sqrt(self.squares.sum() / max(self.sizes.sum(), 1))
        rounding_error = _SUMMATION_NOISE * (
            rms_distance + np.linalg.norm(self.centres, axis=1)
        )
        return bool(
            np.all(
                np.linalg.norm(self.moves, axis=1)
                <= tolerance * rms_distance + rounding_error
            )
        )

    def next_centres(
        self, previous: "_Assignment | None", spare: np.ndarray
    ) -> np.ndarray:
        """Return the cluster means, adding momentum while they move in one direction and the inertia decreases.

        An empty cluster is reseeded at the ``spare`` point furthest from the current centres.
        """
        centres = self.means
        if (
            previous
            and self.squares.sum() < previous.squares.sum()
            and self._drifts_like(previous)
        ):
            centres += _MOMENTUM * (centres - previous.means)
        for empty_cluster in np.flatnonzero(self.sizes == 0):
            centres[empty_cluster] = spare[
                squared_distances(centres, spare).min(axis=0).argmax()
            ]
        return centres

    def _drifts_like(self, previous: "_Assignment") -> bool:
        return (
            np.vdot(self.moves, previous.moves)
            > np.vdot(previous.moves, previous.moves) / 2
        )

    def sorted_model(self) -> KMeansModel:
        order = np.lexsort(self.centres.T[::-1])
        return KMeansModel(
            self.features,
            *(
                array[order].tolist()
                for array in (self.centres, self.sizes, self.squares)
            ),
        )


def _squared_distance_sql(features: Sequence[str], centre: Sequence[float]) -> str:
    return " + ".join(
        f"pow({quote_identifier(name)} - {float(coordinate)!r}D, 2)"
        for name, coordinate in zip(features, centre, strict=True)
    )


def _build_weighted_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Deduplicate rows into points weighted by their row count.

    The result is repartitioned across all cores because a pass costs far more per byte than Spark assumes.
    """
    coordinates = (
        expr(f"double({quote_identifier(name)})").alias(name) for name in features
    )
    points = (
        drop_missing(df, *features)
        .groupBy(*coordinates)
        .agg(F.count("*").cast("double").alias(WEIGHT))
    )
    return points.repartition(
        df.sparkSession.sparkContext.defaultParallelism,
        *map(quote_identifier, features),
    )


def _sample_points(
    points: DataFrame, models: Sequence[ClusterState], count: int, seed: int
) -> list[np.ndarray]:
    """Sample points for each model, with probability increasing in weight and squared distance from its centres.

    Each point's random value is a hash of its coordinates, so the sample is independent of partitioning and row order.
    """
    random_value = (
        pmod(xxhash64(lit(seed), *map(quote_identifier, points.columns)), lit(1 << 52))
        + 1
    ) / (1 << 52)
    sample_partition = partial(cluster_sums.sample_partition_points, models, count)
    priority_rank = row_number().over(
        Window.partitionBy("model").orderBy(desc("priority"), "point")
    )
    sampled_df = points.withColumn(LUCK, random_value).mapInArrow(
        sample_partition, cluster_sums.SAMPLES_DDL
    )
    rows = sorted(
        sampled_df.select("model", priority_rank.alias("place"), "point")
        .filter(col("place") <= count)
        .collect()
    )
    return [
        np.reshape(
            [row.point for row in rows if row.model == model_id], (-1, len(features))
        )
        for model_id, (features, *_) in enumerate(models)
    ]


def _build_weighted_landmarks(
    points: DataFrame, configs: Sequence[KMeansConfig], seed: int
) -> dict[tuple[str, ...], _Assignment]:
    """Sample landmarks for each feature set, weighted by their nearest points. Empty if there are no points.

    A sampling round almost certainly hits any distant group that accounts for 5% of the cost (the sum of squared
    distances). So once a round fails to halve the cost, no group without a landmark accounts for 10% of the remainder.
    """
    max_k_by_features = {
        config.features: config.k
        for config in sorted(configs, key=lambda config: config.k)
    }
    empty_states = [
        ClusterState(features, np.empty((0, len(features))))
        for features in max_k_by_features
    ]
    initial_samples = _sample_points(points, empty_states, _FIRST_LANDMARKS, seed)
    active_states = [
        ClusterState(features, sample)
        for features, sample in zip(max_k_by_features, initial_samples, strict=True)
        if len(sample)
    ]

    landmarks = {}
    while active_states:
        seed += 1
        jobs = partial(_assign_points, points, active_states), partial(
            _sample_points, points, active_states, _FURTHER_LANDMARKS, seed
        )
        active_states = []
        for assignment, new_landmarks in zip(
            *run_concurrently(points.sparkSession, *jobs), strict=True
        ):
            previous = landmarks.get(assignment.features)
            assignment = landmarks[assignment.features] = assignment.occupied()
            cost_halved = (
                previous is None
                or assignment.squares.sum() < previous.squares.sum() / 2
            )
            if len(new_landmarks) and (
                cost_halved
                or len(assignment.centres) < max_k_by_features[assignment.features]
            ):
                active_states.append(
                    ClusterState(
                        assignment.features,
                        np.vstack([assignment.centres, new_landmarks]),
                    )
                )
    return landmarks


def _run_lloyd_iterations(
    assign: Callable[[Sequence[ClusterState]], list[_Assignment]],
    centres: Mapping[KMeansConfig, np.ndarray],
    landmarks: Mapping[tuple[str, ...], _Assignment],
    tolerance: float,
) -> dict[KMeansConfig, _Assignment]:
    """Run Lloyd's algorithm for all models at once, excluding converged models from later iterations."""
    latest = {}
    for _ in range(MAX_ITERATIONS):
        assignments = assign(
            [
                ClusterState(config.features, model_centres)
                for config, model_centres in centres.items()
            ]
        )
        previous, latest = latest, latest | dict(zip(centres, assignments, strict=True))
        centres = {
            config: latest[config].next_centres(
                previous.get(config), spare=landmarks[config.features].centres
            )
            for config in centres
            if not (
                latest[config].sizes.all() and latest[config].has_settled(tolerance)
            )
        }
        if not centres:
            break
    return latest


def _assign_points(
    points: DataFrame, models: Sequence[ClusterState]
) -> list[_Assignment]:
    """Assign every point to its nearest centre, in a single pass shared by all models."""
    partition_sums_df = points.mapInArrow(
        partial(cluster_sums.compute_partition_cluster_sums, models),
        cluster_sums.CLUSTER_SUMS_DDL,
    )
    sums_table = (
        partition_sums_df.groupBy("model", "cluster", "term")
        .agg(F.sum("total"))
        .toArrow()
    )
    model_ids, cluster_ids, terms, values = (
        column.to_numpy() for column in sums_table.columns
    )
    totals = cluster_sums.init_cluster_sums(models)
    for model_id, total in enumerate(totals):
        mask = model_ids == model_id
        total[cluster_ids[mask], terms[mask]] = values[mask]
    return list(map(_Assignment.of, models, totals))


def _assign_cells(
    cells: Mapping[Sequence[str], _Assignment], models: Sequence[ClusterState]
) -> list[_Assignment]:
    """Like :func:`_assign_points`, but run on the driver using each cell's mean in place of its points."""
    weighted_means = {
        features: (assignment.means.T.copy(), assignment.sizes.astype(float))
        for features, assignment in cells.items()
    }
    return [
        _Assignment.of(
            model,
            cluster_sums.compute_cluster_sums(*weighted_means[model.features], model),
        )
        for model in models
    ]
