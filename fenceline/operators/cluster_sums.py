"""Per-partition steps of a k-means pass: assign points to clusters, then aggregate or sample them.

Many models share one pass. As column expressions, the hundreds of distances in an elbow sweep would
need recompiling on every pass, and the generated methods would be too large for the JIT compiler.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEIGHT, LUCK = "_weight", "_luck"

# The terms summed per cluster are, in order: weight, squared distance, and centroid offset along each feature.
CLUSTER_SUMS_DDL = "model bigint, cluster bigint, term bigint, total double"
SAMPLES_DDL = "model bigint, priority double, point array<double>"

# Size of the grid used to subdivide a cluster along its first few features.
_CELL_BITS = 6
_NUM_CELLS = 1 << _CELL_BITS


class ClusterState(NamedTuple):
    """A model's features and current centroids. If ``spreads`` is set, each cluster is aggregated per grid cell."""

    features: Sequence[str]
    centres: np.ndarray
    spreads: np.ndarray | None = None

    @property
    def origins(self) -> np.ndarray:
        """The centroid from which the offsets of each cluster or cell are measured."""
        return (
            self.centres
            if self.spreads is None
            else np.repeat(self.centres, _NUM_CELLS, axis=0)
        )


def init_cluster_sums(models: Sequence[ClusterState]) -> list[np.ndarray]:
    """Return a zeroed accumulator for each model, with one row per cluster or cell."""
    return [np.zeros((len(model.origins), 2 + len(model.features))) for model in models]


def _nearest(
    coordinates: Sequence[np.ndarray], centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance. Ties go to the lowest index."""
    clusters = np.zeros(len(coordinates[0]), dtype=np.intp)
    min_distance = np.full(len(coordinates[0]), np.inf)
    for cluster, centroid in enumerate(centroids):
        distance = np.square(coordinates[0] - centroid[0])
        for values, centroid_value in zip(coordinates[1:], centroid[1:], strict=True):
            distance += np.square(values - centroid_value)
        np.putmask(clusters, distance < min_distance, cluster)
        np.minimum(min_distance, distance, out=min_distance)
    return clusters, min_distance


def _compute_cell_indices(
    offsets: Sequence[np.ndarray], spreads: np.ndarray
) -> np.ndarray:
    """Return each point's grid cell. The grid extends two spreads from the centroid; outer cells are unbounded."""
    axes, cell_index = offsets[:_CELL_BITS], 0
    bins_per_axis = 1 << _CELL_BITS // len(axes)
    for offset in axes:
        axis_bin = np.clip(
            (offset / np.where(spreads > 0, spreads, 1) / 4 + 0.5) * bins_per_axis,
            0,
            bins_per_axis - 1,
        )
        cell_index = cell_index * bins_per_axis + axis_bin.astype(np.intp)
    return cell_index


def compute_cluster_sums(
    coordinates: Sequence[np.ndarray], weights: np.ndarray, model: ClusterState
) -> np.ndarray:
    """Sum the weights, weighted squared distances and weighted offsets of the points in each cluster or cell."""
    clusters, distances = _nearest(coordinates, model.centres)
    # Sum offsets from the centroid rather than raw coordinates, so a cluster of identical points stays exact.
    offsets = [
        values - centroid_values[clusters]
        for values, centroid_values in zip(coordinates, model.centres.T, strict=True)
    ]
    if model.spreads is not None:
        clusters = clusters * _NUM_CELLS + _compute_cell_indices(
            offsets, model.spreads[clusters]
        )
    terms = [weights, *(weights * term for term in (distances, *offsets))]
    return np.column_stack(
        [np.bincount(clusters, term, len(model.origins)) for term in terms]
    )


def compute_partition_cluster_sums(
    models: Sequence[ClusterState], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's weighted points and yield the non-zero sums for each model and cluster."""
    totals = init_cluster_sums(models)
    for batch in batches:
        arrays = {name: batch[name].to_numpy() for name in batch.schema.names}
        for total, model in zip(totals, models, strict=True):
            total += compute_cluster_sums(
                [arrays[name] for name in model.features], arrays[WEIGHT], model
            )
    for model, total in enumerate(totals):
        clusters, terms = np.nonzero(total)
        yield pa.record_batch(
            {
                "model": np.full(len(terms), model),
                "cluster": clusters,
                "term": terms,
                "total": total[clusters, terms],
            }
        )


def sample_partition_points(
    models: Sequence[ClusterState], count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``count`` points by priority per batch and model. Distance is ignored if there are no centroids."""
    for batch in batches:
        arrays = {name: batch[name].to_numpy() for name in batch.schema.names}
        for model, (features, centroids, _) in enumerate(models):
            coordinates = [arrays[name] for name in features]
            priorities = (
                arrays[WEIGHT]
                / arrays[LUCK]
                * (_nearest(coordinates, centroids)[1] if len(centroids) else 1)
            )
            top_indices = np.argsort(-priorities)[
                : min(count, np.count_nonzero(priorities))
            ]
            points = pa.array(
                list(np.column_stack(coordinates)[top_indices]), pa.list_(pa.float64())
            )
            yield pa.record_batch(
                {
                    "model": np.full(len(top_indices), model),
                    "priority": priorities[top_indices],
                    "point": points,
                }
            )
