"""Per-partition sufficient statistics for pairwise correlations, computed as matrix products.

Fifty columns give over a thousand pairs, each with its own set of complete rows. SQL aggregates would
need thousands of updates per row; four matrix products per Arrow batch cover all pairs.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_MOMENTS_DDL = (
    "first bigint, second bigint, n bigint, products double, "
    "x_anchor double, x_offset double, x_squares double, y_anchor double, y_offset double, y_squares double"
)
RANK_SUMS_DDL = "position bigint, n double, x double, y double, products double, x_squares double, y_squares double"

# Recompute a pair with its own anchor if centring loses more than three digits to cancellation.
_CANCELLATION_THRESHOLD = 1e-3


@dataclass(frozen=True)
class _PairMoments:
    """Square matrices whose entry [i, j] describes column i over the rows where neither i nor j is missing.

    The mean is ``anchor + offset``. The anchor is one of the column's own values, so large values keep
    their precision and a constant column has exactly zero ``squares``.
    """

    n: np.ndarray
    anchor: np.ndarray
    offset: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    def merged(self, other: "_PairMoments") -> "_PairMoments":
        """Return the combined moments of both sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        anchor = np.where(self.n > 0, self.anchor, other.anchor)
        delta = np.where(
            other.n > 0, other.anchor - anchor + other.offset - self.offset, 0.0
        )
        other_weight = other.n / np.maximum(n, 1)
        return _PairMoments(
            n,
            anchor,
            self.offset + delta * other_weight,
            self.squares + other.squares + delta * delta * self.n * other_weight,
            self.products + other.products + delta * delta.T * self.n * other_weight,
        )


def _batches_to_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Convert each non-empty batch of double arrays to a matrix of shape (columns, rows), with NaN for null."""
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(
                batch.num_rows, -1
            ).T.copy()


def _compute_batch_moments(values: np.ndarray) -> _PairMoments:
    is_valid = ~np.isnan(values)
    first_values = np.nan_to_num(
        np.take_along_axis(values, is_valid.argmax(axis=1, keepdims=True), axis=1)
    )
    shifted = np.where(is_valid, values - first_values, 0.0)
    indicators = is_valid.astype(float)

    n = indicators @ indicators.T
    sums = shifted @ indicators.T
    raw_squares = np.square(shifted) @ indicators.T
    anchor = np.repeat(first_values, len(values), axis=1)
    offset = sums / np.maximum(n, 1)
    squares = raw_squares - sums * offset
    products = shifted @ shifted.T - sums * offset.T

    has_cancellation = squares < _CANCELLATION_THRESHOLD * raw_squares
    for i, j in np.argwhere(np.triu(has_cancellation | has_cancellation.T)):
        both_valid = is_valid[i] & is_valid[j]
        centred = {}
        for col, other_col in ((i, j), (j, i)):
            col_values = values[col, both_valid]
            anchor[col, other_col], offset[col, other_col] = col_values[0], np.mean(
                col_values - col_values[0]
            )
            centred[col] = col_values - col_values[0] - offset[col, other_col]
            squares[col, other_col] = centred[col] @ centred[col]
        products[i, j] = products[j, i] = centred[i] @ centred[j]
    return _PairMoments(n, anchor, offset, squares, products)


def compute_partition_pair_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row of moments per column pair that has at least one complete row."""
    batch_moments = map(_compute_batch_moments, _batches_to_matrices(batches))
    if (initial := next(batch_moments, None)) is None:
        return
    moments = reduce(_PairMoments.merged, batch_moments, initial)
    first, second = np.nonzero(np.triu(moments.n))
    output_columns = {
        "first": first,
        "second": second,
        "n": moments.n[first, second].astype(np.int64),
        "products": moments.products[first, second],
    }
    for prefix, indices in (("x", (first, second)), ("y", (second, first))):
        output_columns[f"{prefix}_anchor"] = moments.anchor[indices]
        output_columns[f"{prefix}_offset"] = moments.offset[indices]
        output_columns[f"{prefix}_squares"] = moments.squares[indices]
    yield pa.record_batch(output_columns)


def compute_partition_rank_sums(
    ladders: Sequence[tuple[np.ndarray, np.ndarray]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row of rank sums per feature. Input rows hold the features, then the target.

    ``ladders`` holds a pair of sorted quantile grids per feature: its own and the target's. A value's rank is
    its average position in the corresponding grid, centred on zero.
    """
    totals = np.zeros((len(ladders), 6))
    for *features, target in _batches_to_matrices(batches):
        for total, feature, quantile_grids in zip(
            totals, features, ladders, strict=True
        ):
            is_valid = ~np.isnan(feature)
            x, y = (
                (
                    grid.searchsorted(values, "left")
                    + grid.searchsorted(values, "right")
                    - len(grid)
                )
                / 2
                for grid, values in zip(
                    quantile_grids, (feature[is_valid], target[is_valid]), strict=True
                )
            )
            total += len(x), x.sum(), y.sum(), x @ y, x @ x, y @ y
    column_names = ["position", "n", "x", "y", "products", "x_squares", "y_squares"]
    yield pa.record_batch([np.arange(len(ladders)), *totals.T], column_names)
