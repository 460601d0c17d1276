import math

import numpy as np
import pytest

from fenceline.llm.kdtree import METRICS, KdTree, Metric
from fenceline.llm.search import search_top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import rows

EMBEDDINGS_DDL = "vec_id bigint, embedding array<double>"
SCORE_FUNCTIONS = {
    "inner_product": np.dot,
    "euclidean": lambda a, b: -np.square(a - b).sum(),
}


def brute_force_knn(
    points: np.ndarray, query_ids: range, k: int, metric: str
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        ranked = sorted(
            (-SCORE_FUNCTIONS[metric](points[query_id], point), vec_id)
            for vec_id, point in enumerate(points)
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return neighbours


@pytest.mark.parametrize("metric", METRICS)
def test_sharded_batched_search_matches_brute_force_with_ties(frame, metric):
    points = np.random.default_rng(0).integers(-4, 5, (1_500, 3)).astype(float)
    points[::3] = points[0]
    df = frame(enumerate(points.tolist()), EMBEDDINGS_DDL)
    neighbours_df = search_top_k(
        df,
        df.filter("vec_id % 25 = 0"),
        7,
        metric=metric,
        shard_rows=160,
        block_queries=30,
    )
    assert rows(neighbours_df) == brute_force_knn(
        points, range(0, 1_500, 25), 7, metric
    )


@pytest.mark.parametrize("metric", METRICS)
def test_kd_tree_is_exact_and_prunes_most_points_in_low_dimensions(metric):
    points = np.random.default_rng(1).normal(size=(20_000, 2))
    comparison_counts = []

    def scores_spy(queries: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        comparison_counts.append(len(queries) * len(leaf))
        return METRICS[metric].scores(queries, leaf)

    tree = KdTree(points, np.arange(len(points)), leaf_rows=32)
    min_scores = np.full(300, -np.inf)
    _, keys, _ = tree.search(
        points[:300], 5, Metric(scores_spy, METRICS[metric].bound), min_scores
    )
    assert (
        keys.tolist()
        == np.argsort(-METRICS[metric].scores(points[:300], points))[:, :5]
        .ravel()
        .tolist()
    )
    assert sum(comparison_counts) < 0.1 * 300 * len(points)


def test_min_score_from_other_shards_prunes_candidates():
    tree = KdTree(np.arange(10.0)[:, None], np.arange(10), leaf_rows=2)
    query_indices, keys, _ = tree.search(
        np.ones((2, 1)), 5, METRICS["inner_product"], np.array([8.0, 99.0])
    )
    assert (query_indices.tolist(), keys.tolist()) == ([0, 0], [9, 8])


def test_handles_invalid_vectors_duplicates_and_conflicting_columns(frame):
    invalid_records = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = frame(
        [
            (1, [1.0, 2.0]),
            (1, [1.0, 2.0]),
            (2, [3.0]),
            (2, [3.0]),
            (3, []),
            *invalid_records,
        ],
        EMBEDDINGS_DDL,
    )
    df = with_conflicting_columns(df, "shard", "query_id", "rank")
    neighbours_df = search_top_k(
        df, df.filter("vec_id NOT IN (2, 3) OR vec_id IS NULL"), 10
    )
    assert rows(neighbours_df) == [(1, 1, 2, 3.0), (1, 2, 2, 3.0), (1, 3, 3, 0.0)]


def test_empty_embeddings_or_queries_return_no_results(frame):
    df = frame([(1, [1.0])], EMBEDDINGS_DDL)
    empty_df = frame([], EMBEDDINGS_DDL)
    assert (
        rows(search_top_k(empty_df, df, 3))
        == rows(search_top_k(df, empty_df, 3))
        == rows(search_top_k(df, df, 3))
        == []
    )
    assert rows(search_top_k(df, df, 3, skip_own_key=False)) == [(1, 1, 1, 1.0)]
