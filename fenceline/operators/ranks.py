"""Exact ranks and quantiles within groups, for any number of groups of any size.

A window partitioned by group sorts each group in a single task. To avoid that skew, the value range is
first bucketed into slices with roughly equal row counts. Rows are sorted only within a cell (one group's
rows in one slice), and their local rank is offset by the row counts of the preceding cells.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    expr,
    get,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from fenceline.functions.columns import column, constant_array, quote_identifier
from fenceline.functions.missing import drop_missing
from fenceline.sources.workspace import materialize

_ROWS_PER_SLICE = 500_000
_SLICES_PER_CORE = 4
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 20


def rank_rows(
    df: DataFrame, columns: Mapping[str, str], by: str | None = None
) -> DataFrame:
    """Rank rows by each of the numeric ``columns`` within each group.

    ``columns`` maps an output alias (a plain identifier) to a column of ``df``. The result has one row per
    ``group`` and distinct combination of values, representing ``weight`` of the group's ``n`` input rows.
    ``<name>_below`` counts the group's rows with a smaller value and ``<name>_ties`` those with an
    equal one. Rows with a missing group or a missing value in any of the ``columns`` are dropped.
    """
    distinct_df = (
        _select_complete_rows(df, columns, by)
        .groupBy("group", *columns)
        .agg(count("*").alias("weight"))
    )
    ranked_df = sliced_df = _with_slice_and_salt(
        materialize(distinct_df), list(columns)
    )
    for name in columns:
        cell_keys = ["group", f"{name}_slice", f"{name}_salt"]
        offsets_df = _with_slice_offsets(
            sliced_df.groupBy(*cell_keys).agg(F.sum("weight").alias("size")),
            f"{name}_slice",
        )
        ranked_df = _add_rank_counts(
            ranked_df.drop("n").join(offsets_df, cell_keys), name, cell_keys
        )
    return ranked_df


def _add_rank_counts(df: DataFrame, name: str, cell_keys: Sequence[str]) -> DataFrame:
    """Compute ``<name>_below`` and ``<name>_ties`` from the slice offsets and running totals within each cell."""
    # Use only frames that start at unboundedPreceding: other frames would buffer all tied rows in memory.
    cell_window = Window.partitionBy(*cell_keys).orderBy(name)
    running_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_first_occurrence = F.rank().over(cell_window) == row_number().over(cell_window)
    cumulative_df = df.withColumns(
        {
            "before_value": when(
                is_first_occurrence,
                F.sum("weight").over(running_window) - col("weight"),
            ),
            "up_to_value": F.sum("weight").over(cell_window),
        }
    ).withColumn("before_value", F.max("before_value").over(running_window))

    ties = when(_is_single_value_slice(f"{name}_slice"), col("in_slice")).otherwise(
        expr("up_to_value - before_value")
    )
    ranked_df = cumulative_df.withColumns(
        {f"{name}_below": expr("below_slice + before_value"), f"{name}_ties": ties}
    )
    return ranked_df.drop(
        "size", "below_slice", "in_slice", "before_value", "up_to_value", *cell_keys[1:]
    )


def compute_group_quantiles(
    df: DataFrame, value_column: str, by: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the value count ``n`` and exact, linearly interpolated quantiles for each non-null group.

    ``probabilities`` maps each output column name to its probability. Only cells that contain a target
    rank are sorted. The two input columns are scanned four times, so ``df`` should be materialized.
    """
    fractional_ranks = {
        name: f"(n - 1) * {float(probability)!r}D"
        for name, probability in probabilities.items()
    }
    adjacent_ranks_sql = ", ".join(
        f"floor({rank}), ceil({rank})" for rank in fractional_ranks.values()
    )
    ranks_in_cell = expr(
        f"filter(array({adjacent_ranks_sql}), rank -> rank >= below_slice AND rank < below_slice + size)"
    )

    values_df = _with_slice_and_salt(
        _select_complete_rows(df, {"value": value_column}, by), ["value"]
    )
    cell_keys = ["group", "value_slice"]
    cells_df = values_df.groupBy(*cell_keys).agg(
        count("*").alias("size"), F.min("value").alias("least")
    )
    cell_ranks_df = _with_slice_offsets(cells_df, "value_slice").withColumn(
        "ranks", ranks_in_cell
    )
    target_cells_df = materialize(cell_ranks_df.filter("size(ranks) > 0"))

    is_single_value = _is_single_value_slice("value_slice")
    single_value_df = target_cells_df.filter(is_single_value).selectExpr(
        "group", "n", "explode(ranks) AS rank", "least AS value"
    )
    multi_value_df = (
        values_df.filter(~is_single_value)
        .join(target_cells_df, cell_keys)
        .withColumn(
            "rank",
            col("below_slice")
            + row_number().over(Window.partitionBy(*cell_keys).orderBy("value"))
            - 1,
        )
        .filter(array_contains("ranks", col("rank")))
    )

    def interpolate(rank: str) -> Column:
        lower, upper = (
            f"max(if(rank = {round_fn}({rank}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return expr(
            f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({rank} - floor({rank})))"
        )

    grouped = single_value_df.unionByName(
        multi_value_df.select(*single_value_df.columns)
    ).groupBy(col("group").alias(by), "n")
    return grouped.agg(
        *(interpolate(rank).alias(name) for name, rank in fractional_ranks.items())
    )


def _select_complete_rows(
    df: DataFrame, columns: Mapping[str, str], by: str | None
) -> DataFrame:
    return drop_missing(df, *columns.values(), *([by] if by else [])).select(
        (column(by) if by else lit(0)).alias("group"),
        # Adding zero normalizes -0.0 to 0.0; otherwise they would fall into different slices.
        *(
            expr(f"double({quote_identifier(source)}) + 0 AS {name}")
            for name, source in columns.items()
        ),
    )


def _compute_slice_boundaries(sample: np.ndarray) -> tuple[list[float], list[int]]:
    """Return the slice boundaries and the number of salt values for each slice.

    Every cut point gets its own odd-numbered slice. This isolates any value frequent enough to span several
    slices, and because equal values need no sorting, that slice can be salted across several tasks.
    """
    boundaries, salt_counts = [-math.inf], [1]
    # Zero is always a cut point, because the Bucketizer needs at least one.
    for cut_point, frequency in sorted(
        Counter([0.0, *np.sort(sample)[::_SAMPLES_PER_SLICE].tolist()]).items()
    ):
        next_float = math.nextafter(cut_point, math.inf)
        if boundaries[-1] < cut_point and next_float < math.inf:
            boundaries += [cut_point, next_float]
            salt_counts += [frequency, 1]
    return [*boundaries, math.inf], salt_counts


def _is_single_value_slice(slice_column: str) -> Column:
    return col(slice_column) % 2 == 1


def _with_slice_and_salt(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_slice``, an order-preserving bucket index, and ``<column>_salt``, which splits skewed slices.

    Slice boundaries come from a bounded sample. They affect only load balancing, not the results.
    """
    row_count = df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_slices = min(
        max(row_count // _ROWS_PER_SLICE, _SLICES_PER_CORE * num_cores), _MAX_SLICES
    )
    sample = (
        df.select(*columns)
        .sample(min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1)), seed=0)
        .toArrow()
    )

    for name in columns:
        boundaries, salt_counts = _compute_slice_boundaries(sample[name].to_numpy())
        bucketed_df = Bucketizer(
            splits=boundaries, inputCol=name, outputCol="bucket", handleInvalid="keep"
        ).transform(df)
        # Neither is ever null. Making them non-nullable avoids a null filter on the join keys that would recompute the slice.
        slice_index = zeroifnull(col("bucket").cast("int"))
        salt = zeroifnull(
            pmod(
                xxhash64(*columns), get(constant_array(salt_counts, "int"), slice_index)
            )
        )
        df = bucketed_df.withColumns(
            {f"{name}_slice": slice_index, f"{name}_salt": salt}
        ).drop("bucket")
    return df


def _with_slice_offsets(cells_df: DataFrame, slice_column: str) -> DataFrame:
    """Sum each group's cell ``size`` into row counts below the current slice, within it, and in total.

    The window partitions are bounded: however large a group is, it has at most one cell per slice and salt.
    """
    group_window = Window.partitionBy("group").orderBy(slice_column)
    in_slice = F.sum("size").over(
        group_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    in_group = F.sum("size").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    below_slice = F.sum("size").over(group_window) - in_slice
    return cells_df.withColumns(
        {"below_slice": below_slice, "in_slice": in_slice, "n": in_group}
    )
