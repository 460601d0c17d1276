"""Approximate column profiling with mergeable sketches, using a single pass and fixed memory per sketch."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    spark_partition_id,
    when,
)

from fenceline.functions.columns import constant_array, quote_identifier
from fenceline.functions.missing import drop_missing, is_present_sql, number
from fenceline.operators.quantiles import QUARTILES
from fenceline.operators.reshape import label_positions, stack_numeric_columns

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_HLL_BITS = 14

# Per-partition sketches are first merged across this many tasks to avoid a single-task bottleneck.
_MERGE_TASKS = 256

_QUARTILE_COLUMNS = (
    "quantiles[0] AS q1",
    "quantiles[1] AS median",
    "quantiles[2] AS q3",
)


def _kll_size(rank_error: float) -> int:
    """Return the KLL sketch size at which ``rank_error`` is about seven standard errors."""
    return math.ceil(8 / rank_error)


def _extract_quantiles(probabilities: Sequence[float]) -> Column:
    """Extract ``quantiles`` from the ``sketch`` column, or null if ``n`` is 0."""
    ranks = constant_array(probabilities, "double")
    return when(col("n") > 0, kll_sketch_get_quantile_double("sketch", ranks)).alias(
        "quantiles"
    )


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    """Group by the keys and a bucket of the partition ID, as the first stage of a two-stage aggregation."""
    return df.groupBy(*keys, spark_partition_id() % _MERGE_TASKS)


def sketch_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one row per column with its exact count, min and max, and ``quantiles`` accurate to ``rank_error``."""
    sketch_size = _kll_size(rank_error)
    partial_df = _group_for_partial_merge(
        stack_numeric_columns(df, columns), "position"
    ).agg(
        count("*").alias("n"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        kll_sketch_agg_double("value", sketch_size).alias("sketch"),
    )
    merged_df = partial_df.groupBy("position").agg(
        F.sum("n").alias("n"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
        kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    )
    quantiles_df = merged_df.select(
        "position", "n", "minimum", _extract_quantiles(probabilities), "maximum"
    )
    return label_positions(quantiles_df, columns)


def sketch_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Run :func:`sketch_quantiles` for the quartiles, returned as the columns ``q1``, ``median`` and ``q3``."""
    quantiles_df = sketch_quantiles(df, columns, QUARTILES, rank_error)
    return quantiles_df.selectExpr(
        "column_name", "n", "minimum", *_QUARTILE_COLUMNS, "maximum"
    )


def sketch_group_quartiles(
    df: DataFrame, value_column: str, by: str, rank_error: float = 0.01
) -> DataFrame:
    """Return the exact value count and approximate quartiles for each non-null group that has values."""
    sketch = kll_sketch_agg_double(number(value_column), _kll_size(rank_error))
    sketches_df = (
        drop_missing(df, value_column, by)
        .groupBy(quote_identifier(by))
        .agg(count("*").alias("n"), sketch.alias("sketch"))
    )
    return sketches_df.select(
        quote_identifier(by), "n", _extract_quantiles(QUARTILES)
    ).selectExpr(quote_identifier(by), "n", *_QUARTILE_COLUMNS)


def sketch_distinct_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact non-null count and approximate distinct count."""
    # Hashing first gives every column the same sketch type and counts empty strings, which sketches skip.
    hashes_sql = ", ".join(
        f"if({is_present_sql(field)}, xxhash64({quote_identifier(field.name)}), NULL)"
        for field in df.schema
    )
    hashes_df = df.selectExpr(
        f"posexplode(array({hashes_sql})) AS (position, hash)"
    ).filter("hash IS NOT NULL")
    sketch = hll_sketch_agg("hash", _HLL_BITS)
    partial_df = _group_for_partial_merge(hashes_df, "position").agg(
        count("*").alias("n"), sketch.alias("sketch")
    )
    estimate = least(hll_sketch_estimate(hll_union_agg("sketch")), F.sum("n"))
    merged_df = partial_df.groupBy("position").agg(
        F.sum("n").alias("n"), estimate.alias("distinct_estimate")
    )
    return label_positions(merged_df, df.columns).fillna({"distinct_estimate": 0})


def sketch_frequent_values(
    df: DataFrame, column_name: str, min_support: float = 0.01
) -> DataFrame:
    """Find values that make up at least ``min_support`` of a column's ``n`` values, without shuffling rare ones.

    Each ``count_estimate`` is within ``min_support * n / 10`` of the true count. The result may include
    false positives whose relative frequency is above ``min_support / 2``.
    """
    # A sketch tracking m values has an error below 3 n / m, and at most 2 / min_support values can qualify.
    max_items_tracked = math.ceil(30 / min_support)
    top_k = math.ceil(2 / min_support)
    sketch_sql = (
        f"approx_top_k_accumulate({quote_identifier(column_name)}, {max_items_tracked})"
    )
    partial_df = _group_for_partial_merge(drop_missing(df, column_name)).agg(
        count("*").alias("n"), expr(sketch_sql).alias("sketch")
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    # Unlike a global aggregate, grouping by a constant returns no row for empty input, which has no sketches to combine.
    merged_df = partial_df.groupBy(lit(True)).agg(
        expr(top_k_sql).alias("top"), F.sum("n").alias("n")
    )
    candidates_df = merged_df.selectExpr(
        f"inline(top) AS ({quote_identifier(column_name)}, count_estimate)", "n"
    )
    return candidates_df.filter(col("count_estimate") >= 0.75 * min_support * col("n"))
