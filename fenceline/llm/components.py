"""Connected components of a graph stored as an edge list.

Edges are rewritten until every component is a star rooted at its minimum node, using the alternating algorithm
of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each task goes further than their
small-star step by contracting its whole partition into stars. This also limits skew: a node of any degree has
only one edge per task before each shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from fenceline.llm.tasks import Batches, map_batches
from fenceline.sources.workspace import Materializer

EDGES_PER_TASK = 500_000

_STARS_DDL = "node bigint, component bigint"


def connected_components(
    edges: DataFrame, store: Materializer, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the minimum node reachable from it, as ``component``.

    ``edges`` must be materialized and contain no nulls. Root nodes are omitted from the result. Each task
    processes about ``task_links`` edges, and no step increases the edge count.
    """
    num_partitions = 1 + edges.count() // task_links
    stars = store(_contract_to_stars(edges.coalesce(num_partitions)))
    while not _are_stars_disjoint(stars):
        parents = stars.groupBy(col("node").alias("component")).agg(
            F.min("component").alias("above")
        )
        edges = stars.join(store(parents), "component", "left").select(
            "node", coalesce("above", "component")
        )
        stars = store(
            _contract_to_stars(
                _contract_to_stars(edges).repartition(num_partitions, "node")
            )
        )
    return stars


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    return map_batches(edges.toDF("one", "other"), _compute_partition_stars, _STARS_DDL)


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Check that no node belongs to two stars, unless it is the root of both."""
    node_roles = stars.selectExpr("stack(2, node, 1, component, 0) AS (node, is_point)")
    node_counts = node_roles.groupBy("node").agg(
        F.max("is_point").alias("is_point"), count("*").alias("times")
    )
    return node_counts.filter("is_point = 1 AND times > 1").count() == 0


def _compute_partition_stars(batches: Batches) -> Batches:
    edge_batches = [
        np.column_stack([batch["one"], batch["other"]]) for batch in batches
    ]
    if not edge_batches:
        return
    nodes, endpoints = np.unique(np.concatenate(edge_batches), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parents = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    is_leaf = parents != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_leaf], "component": nodes[parents[is_leaf]]}
    )
