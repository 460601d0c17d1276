"""Per-shard KD-tree with median splits, tight bounding boxes and batched best-first search."""

import heapq
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 256
_QUERY_BATCH_SIZE = 256

# Relative tolerance that loosens bounds to cover rounding error, as bounds and scores are summed in different orders.
_BOUND_TOLERANCE = 1e-12

_SENTINEL_KEY = np.iinfo(np.int64).max


class Metric(NamedTuple):
    """A similarity metric: query-point ``scores`` (higher is better) and their upper ``bound`` in a bounding box."""

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bound: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return queries @ points.T


def _inner_product_bound(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    half_widths = (high - low) / 2 + _BOUND_TOLERANCE * np.maximum(
        np.abs(low), np.abs(high)
    )
    return queries @ ((low + high) / 2) + np.abs(queries) @ half_widths


def _neg_squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return -sum(
        np.square(q[:, None] - p) for q, p in zip(queries.T, points.T, strict=True)
    )


def _neg_squared_distance_bound(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return -np.square(queries - queries.clip(low, high)).sum(axis=1) * (
        1 - _BOUND_TOLERANCE
    )


METRICS = {
    "inner_product": Metric(_inner_products, _inner_product_bound),
    "euclidean": Metric(_neg_squared_distances, _neg_squared_distance_bound),
}


class _Node(NamedTuple):
    """A tree node covering the points in ``[start, end)``, with their minimum bounding box."""

    start: int
    end: int
    low: np.ndarray
    high: np.ndarray
    children: tuple["_Node", ...]


class KdTree:
    """A KD-tree over points with integer keys, reordered so that each node's points are contiguous."""

    def __init__(
        self, points: np.ndarray, keys: np.ndarray, leaf_rows: int = LEAF_SIZE
    ):
        self.points = points.copy()
        self.keys = keys.copy()
        self.leaf_rows = leaf_rows
        self.leaves: list[_Node] = []
        self.root = self._grow(0, len(points))

    def _grow(self, start: int, end: int) -> _Node:
        points = self.points[start:end]
        low, high = points.min(axis=0), points.max(axis=0)
        if end - start <= self.leaf_rows:
            self.leaves.append(_Node(start, end, low, high, ()))
            return self.leaves[-1]
        half = (end - start) // 2
        order = np.argpartition(points[:, np.argmax(high - low)], half)
        self.points[start:end], self.keys[start:end] = (
            points[order],
            self.keys[start:end][order],
        )
        return _Node(
            start,
            end,
            low,
            high,
            (self._grow(start, start + half), self._grow(start + half, end)),
        )

    def search(
        self,
        queries: np.ndarray,
        k: int,
        metric: Metric,
        min_scores: np.ndarray,
        excluded_keys: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, key and score of each query's top-k points that meet its minimum score.

        ``excluded_keys`` holds one key per query that it must not match. Nearby queries are batched using the
        leaves of a second KD-tree, so that a single matrix product scores many of them.
        """
        top_k = _TopKBuffer(min_scores, k)
        query_tree = KdTree(queries, np.arange(len(queries)), _QUERY_BATCH_SIZE)
        for batch in query_tree.leaves:
            query_ids = query_tree.keys[batch.start : batch.end]
            heap = [(0.0, 0, self.root, query_ids, np.full(len(query_ids), np.inf))]
            while heap:
                _, _, node, query_ids, bounds = heapq.heappop(heap)
                query_ids = query_ids[bounds >= top_k.scores[query_ids, -1]]
                if len(query_ids) == 0:
                    continue
                for child in node.children:
                    bounds = metric.bound(queries[query_ids], child.low, child.high)
                    heapq.heappush(
                        heap, (-bounds.max(), child.start, child, query_ids, bounds)
                    )
                if not node.children:
                    keys = self.keys[node.start : node.end]
                    scores = metric.scores(
                        queries[query_ids], self.points[node.start : node.end]
                    )
                    if excluded_keys is not None:
                        scores[excluded_keys[query_ids, None] == keys] = np.nan
                    top_k.offer(query_ids, keys, scores)
        return (
            np.nonzero(top_k.filled)[0],
            top_k.keys[top_k.filled],
            top_k.scores[top_k.filled],
        )


class _TopKBuffer:
    """The running top-k matches per query, sorted best first. Empty slots hold the query's minimum score."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.keys = np.full(self.scores.shape, _SENTINEL_KEY)
        self.filled = np.zeros(self.scores.shape, bool)

    def offer(
        self, query_ids: np.ndarray, keys: np.ndarray, scores: np.ndarray
    ) -> None:
        kth_scores = self.scores[query_ids, -1:]
        kth_keys = self.keys[query_ids, -1:]
        rows, columns = np.nonzero(
            (scores > kth_scores) | ((scores == kth_scores) & (keys <= kth_keys))
        )
        updated_ids = np.unique(query_ids[rows])
        k = self.scores.shape[1]
        merged_query_ids = np.concatenate([np.repeat(updated_ids, k), query_ids[rows]])
        scores = np.concatenate(
            [self.scores[updated_ids].ravel(), scores[rows, columns]]
        )
        keys = np.concatenate([self.keys[updated_ids].ravel(), keys[columns]])
        filled = np.concatenate(
            [self.filled[updated_ids].ravel(), np.ones(len(rows), bool)]
        )
        order = np.lexsort((~filled, keys, -scores, merged_query_ids))
        top_k = order[
            np.searchsorted(merged_query_ids[order], updated_ids)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_ids], self.keys[updated_ids], self.filled[updated_ids] = (
            scores[top_k],
            keys[top_k],
            filled[top_k],
        )
