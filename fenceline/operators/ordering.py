"""Operators that depend on row order. Strings sort by code point, and nulls come first."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)

from fenceline.functions.columns import quote_identifier
from fenceline.operators.joins import join_many_to_one
from fenceline.sources.workspace import checkpoint, create_local_df

# monotonically_increasing_id stores the partition ID in its upper bits and the row index in the lower 33.
_ROW_BITS = 33


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order_by``. The other columns break ties in schema order.

    Partial aggregation reduces every input partition to one row per key before the shuffle, so a skewed key
    with a third of the rows costs no more than any other.
    """
    tiebreak_cols = [
        name for name in df.columns if name != key and name not in order_by
    ]
    row_struct = struct(*map(quote_identifier, [*order_by, *tiebreak_cols]))
    latest_df = df.groupBy(quote_identifier(key)).agg(
        F.max(row_struct).alias("_latest")
    )
    return latest_df.select(
        *(
            (
                quote_identifier(name)
                if name == key
                else f"_latest.{quote_identifier(name)}"
            )
            for name in df.columns
        )
    )


def first_rows(df: DataFrame, order_by: Sequence[str], limit: int = 3) -> DataFrame:
    """Return the first ``limit`` rows in ascending order with a 1-based ``ordinal``, avoiding a full sort."""
    sort_cols = [quote_identifier(name) for name in order_by]
    other_cols = [quote_identifier(name) for name in df.columns if name not in order_by]
    top_rows_df = (
        df.orderBy(*sort_cols)
        .limit(limit)
        .agg(sort_array(collect_list(struct(*sort_cols, *other_cols))).alias("rows"))
    )
    numbered_df = top_rows_df.selectExpr("posexplode(rows) AS (position, row)")
    return numbered_df.selectExpr(
        "position + 1 AS ordinal",
        *(f"row.{quote_identifier(name)}" for name in df.columns),
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str = "ordinal"
) -> DataFrame:
    """Sort all rows and add a consecutive 1-based row number. The result stays in sorted order.

    An unpartitioned window would run in a single task. Instead, each range partition of a distributed sort
    numbers its own rows, and only the partition sizes are collected. The sorted rows are checkpointed because
    recomputing the sort could sample different range boundaries.
    """
    # Using the input partition ID as the last sort key lets heavily duplicated rows span several range partitions.
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    sorted_df = checkpoint(sorted_df.withColumn("_id", monotonically_increasing_id()))
    sorted_df = sorted_df.withColumn("_range", shiftright("_id", _ROW_BITS))

    partition_sizes = dict(sorted(sorted_df.groupBy("_range").count().collect()))
    partition_offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=1)
    )
    # Safe to broadcast: at most one row per shuffle partition.
    offsets_df = create_local_df(
        df.sparkSession, partition_offsets, "_range bigint, _first bigint"
    )
    row_number = col("_first") + col("_id") % (1 << _ROW_BITS)
    return sorted_df.join(broadcast(offsets_df), "_range").select(
        row_number.alias(output_col), *map(quote_identifier, df.columns)
    )


def with_group_row_number(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str | Column],
    output_col: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each non-null group. Unlike with a window, a group may span many tasks."""
    numbered_df = with_global_row_number(
        df, [quote_identifier(group_col), *order_by], "_ordinal"
    )
    group_offsets_df = numbered_df.groupBy(quote_identifier(group_col)).agg(
        F.min("_ordinal").alias("_start")
    )
    row_number = col("_ordinal") - col("_start") + 1
    return join_many_to_one(numbered_df, group_offsets_df, group_col).select(
        *map(quote_identifier, df.columns), row_number.alias(output_col)
    )
