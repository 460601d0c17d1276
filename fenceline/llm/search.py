"""Exact top-k vector search using one KD-tree per shard.

Rows are hash-partitioned into shards and queries into blocks, both of bounded size, and each task searches one
(shard, block) pair. Nothing is broadcast. Shards are searched in waves of increasing size: each query's k-th best
score from earlier waves is used as a threshold to prune later trees and drop rows that cannot reach the top k.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from fenceline.functions.columns import column
from fenceline.llm.kdtree import METRICS, KdTree
from fenceline.llm.tasks import ship_library
from fenceline.sources.workspace import (
    intermediate_tables,
    materialize,
    create_local_df,
)

SHARD_ROWS = 16_384
QUERY_BLOCK_SIZE = 2_048

_WAVE_GROWTH_FACTOR = 8
_MAX_TASKS = 100_000

_SHARD_BLOCK_KEYS = ("shard", "block")
_MATCHES_DDL = "query_id bigint, vec_id bigint, score double"


def search_top_k(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    metric: str = "inner_product",
    skip_own_key: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return up to ``k`` best matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the ``inner_product`` or, for ``euclidean``, the negative squared distance. It is a double, so it
    is exact for integers below 2**53. Ties are broken by the smaller key. With ``skip_own_key``, rows that have
    the same key as the query are excluded from its matches.

    Rows and queries are dropped if their key or vector is null, or if any component is null or non-finite. Shorter
    vectors are zero-padded. Duplicate rows are matched separately. Queries are deduplicated by key, keeping the
    lexicographically smallest vector. Other columns are ignored, and empty input produces an empty result.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(
            f"A search needs k of at least 1 and one of the metrics {', '.join(METRICS)}."
        )
    spark = vectors_df.sparkSession
    ship_library(spark)
    search_fn = partial(_search_shard_block, k, metric, skip_own_key)
    top_k_df = create_local_df(spark, [], _MATCHES_DDL)
    with intermediate_tables(spark) as materialize_temp:
        vectors_df = materialize_temp(
            _filter_valid_vectors(vectors_df, key_col, vector_col).toDF(
                "vec_id", "vector"
            )
        )
        queries_df = _filter_valid_vectors(queries_df, key_col, vector_col).toDF(
            "query_id", "vector"
        )
        queries_df = materialize_temp(
            queries_df.groupBy("query_id").agg(F.min("vector").alias("vector"))
        )
        num_shards = math.ceil(vectors_df.count() / shard_rows)
        num_blocks = math.ceil(queries_df.count() / block_queries)
        vectors_df = vectors_df.withColumn(
            "shard", pmod(xxhash64("vec_id", "_metadata.row_index"), lit(num_shards))
        )
        queries_df = queries_df.withColumn(
            "block", pmod(xxhash64("query_id"), lit(num_blocks))
        )

        first_shard = 0
        while num_blocks and first_shard < num_shards:
            last_shard = min(max(first_shard * _WAVE_GROWTH_FACTOR, 1), num_shards) - 1
            thresholds_df = top_k_df.groupBy("query_id").agg(
                when(count("*") == k, F.min("score")).alias("floor")
            )
            wave_queries = queries_df.join(
                thresholds_df, "query_id", "left"
            ).withColumn("shard", _explode_range(first_shard, last_shard))
            wave_vectors = vectors_df.filter(
                col("shard").between(first_shard, last_shard)
            ).withColumn("block", _explode_range(0, num_blocks - 1))
            num_tasks = min(2 * (last_shard - first_shard + 1) * num_blocks, _MAX_TASKS)
            wave_vectors, wave_queries = (
                df.repartition(num_tasks, *_SHARD_BLOCK_KEYS).groupBy(
                    *_SHARD_BLOCK_KEYS
                )
                for df in (wave_vectors, wave_queries)
            )
            matches_df = wave_vectors.cogroup(wave_queries).applyInArrow(
                lambda shard, block: search_fn(shard, block), _MATCHES_DDL
            )
            top_k_df, first_shard = (
                materialize_temp(
                    _rank_matches(top_k_df.union(matches_df), k).drop("rank")
                ),
                last_shard + 1,
            )
        return materialize(
            _rank_matches(top_k_df, k).select("query_id", "rank", "vec_id", "score")
        )


def _filter_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        column(key_col).cast("bigint").alias("key"),
        column(vector_col).cast("array<double>").alias("vector"),
    )
    return typed_df.filter(
        col("key").isNotNull() & forall("vector", lambda x: F.abs(x) < math.inf)
    )


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first).cast("bigint"), lit(last).cast("bigint")))


def _rank_matches(matches_df: DataFrame, k: int) -> DataFrame:
    """Rank each query's matches and keep the top k.

    Spark also applies the limit before the shuffle, so each task emits at most k rows per query.
    """
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.withColumn("rank", rank).filter(col("rank") <= k)


def _search_shard_block(
    k: int, metric: str, skip_own_key: bool, shard: pa.Table, block: pa.Table
) -> pa.Table:
    if len(shard) == 0 or len(block) == 0:
        return pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    dim = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (shard, block)
        ),
    )
    tree = KdTree(_vectors_to_matrix(shard["vector"], dim), shard["vec_id"].to_numpy())
    query_ids = block["query_id"].to_numpy()
    thresholds = block["floor"].fill_null(-math.inf).to_numpy()
    excluded_ids = query_ids if skip_own_key else None
    query_indices, vec_ids, scores = tree.search(
        _vectors_to_matrix(block["vector"], dim),
        k,
        METRICS[metric],
        thresholds,
        excluded_ids,
    )
    return pa.table(
        {"query_id": query_ids[query_indices], "vec_id": vec_ids, "score": scores}
    )


def _vectors_to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
