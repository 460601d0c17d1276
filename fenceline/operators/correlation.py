"""Pearson and Spearman correlations. Each pair of columns uses only the rows where neither value is missing."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fenceline.functions.columns import quote_identifier
from fenceline.functions.missing import drop_missing, as_double_sql
from fenceline.functions.probability import f_test_p_value
from fenceline.operators.pair_moments import (
    PAIR_MOMENTS_DDL,
    RANK_SUMS_DDL,
    compute_partition_pair_moments,
    compute_partition_rank_sums,
)
from fenceline.operators.ranks import rank_rows
from fenceline.operators.reshape import label_positions
from fenceline.operators.significance import ALPHA, rejects_null
from fenceline.operators.sketches import sketch_quantiles
from fenceline.sources.workspace import create_local_df

# Approximating ranks with this many quantiles changes a correlation by a few thousandths at most.
_RANK_QUANTILES = 1000


def _correlation_from_sums(products: str, x_squares: str, y_squares: str) -> Column:
    """Return the correlation from centred sums given as SQL expressions, or null if either variable is constant."""
    # Skip the square root when the sums are equal, so that a perfect correlation is exactly 1 or -1.
    denominator = f"if({x_squares} = {y_squares}, {x_squares}, sqrt({x_squares}) * sqrt({y_squares}))"
    return F.expr(
        f"if({x_squares} > 0 AND {y_squares} > 0, greatest(-1D, least(1D, {products} / {denominator})), NULL)"
    )


def _pack_rows_as_arrays(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack each row into one array, which transfers to Python several times faster than fifty separate columns."""
    return df.selectExpr(
        f"array({', '.join(f'double({quote_identifier(name)})' for name in columns)}) AS numbers"
    )


def _compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``r`` for each pair of column positions ``first`` <= ``second`` that has complete rows."""
    moments_df = _pack_rows_as_arrays(df, columns).mapInArrow(
        compute_partition_pair_moments, PAIR_MOMENTS_DDL
    )

    # Each pair has one row per input partition. Partition means are taken relative to the largest partition's mean.
    def delta_from_largest(name: str) -> str:
        return f"({name} - first({name}) OVER (PARTITION BY first, second ORDER BY n DESC))"

    mean_deltas = (
        f"{delta_from_largest(f'{side}_anchor')} + {delta_from_largest(f'{side}_offset')} AS {side}"
        for side in "xy"
    )

    def merge_moment(moment: str, a: str, b: str) -> Column:
        return F.expr(
            f"sum({moment} + n * {a} * {b}) - sum(n * {a}) * sum(n * {b}) / sum(n) AS {moment}"
        )

    sums_df = (
        moments_df.selectExpr("*", *mean_deltas)
        .groupBy("first", "second")
        .agg(
            F.sum("n").alias("n"),
            merge_moment("products", "x", "y"),
            merge_moment("x_squares", "x", "x"),
            merge_moment("y_squares", "y", "y"),
        )
    )
    r = _correlation_from_sums(
        "if(first = second, x_squares, products)", "x_squares", "y_squares"
    )
    return sums_df.select("first", "second", "n", r.alias("r"))


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str], lower_triangle: bool = False
) -> DataFrame:
    """Compute Pearson's ``r`` and the complete row count ``n`` for each ordered pair ``column_a``, ``column_b``.

    ``r`` is null if there are fewer than two rows or either column is constant. With ``lower_triangle``, only
    pairs where ``column_a`` comes after ``column_b`` in ``columns`` are returned, as shown in a heat map.
    """
    pairs_df = create_local_df(
        df.sparkSession,
        [
            (min(a, b), max(a, b), name_a, name_b)
            for a, name_a in enumerate(columns)
            for b, name_b in enumerate(columns[:a] if lower_triangle else columns)
        ],
        "first bigint, second bigint, column_a string, column_b string",
    )
    correlations_df = pairs_df.join(
        _compute_pairwise_correlations(df, columns), ["first", "second"], "left"
    )
    return correlations_df.selectExpr(
        "column_a", "column_b", "coalesce(n, 0) AS n", "r"
    )


def spearman(
    df: DataFrame, x: str, y: str, by: str | None = None, alpha: float = ALPHA
) -> DataFrame:
    """Run Spearman's test on exact ranks. Returns one row, or one per non-null group, ranking within each group.

    Ties get their average rank. ``rho`` and the two-sided ``p`` are null if there are fewer than three
    rows or either column is constant.
    """
    centred_ranks = (f"{side}_below + ({side}_ties - n) / 2 AS {side}" for side in "xy")
    ranks_df = rank_rows(df, {"x": x, "y": y}, by).selectExpr(
        "group", "weight", *centred_ranks
    )
    rho = _correlation_from_sums(
        "sum(x * y * weight)", "sum(x * x * weight)", "sum(y * y * weight)"
    )
    t_squared = F.expr(
        "if(abs(rho) = 1, double('inf'), rho * rho * (n - 2) / ((1 - rho) * (1 + rho)))"
    )
    return (
        ranks_df.groupBy(*([col("group").alias(by)] if by else []))
        .agg(
            F.expr("coalesce(sum(weight), 0) AS n"),
            when(F.sum("weight") >= 3, rho).alias("rho"),
        )
        .withColumn("t_squared", t_squared)
        .withColumn("p", f_test_p_value(col("t_squared"), lit(1), col("n") - 2))
        .withColumn("reject_null", rejects_null(alpha))
        .drop("t_squared")
    )


def _sketch_feature_quantiles(
    df: DataFrame, features: Sequence[str], target: str
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return approximate quantiles of each feature, and of the target over the rows where that feature is present."""
    exprs = {}
    for position, feature in enumerate(features):
        exprs[f"x{position}"] = quote_identifier(feature)
        exprs[f"y{position}"] = (
            f"if({as_double_sql(feature)} IS NULL, NULL, {quote_identifier(target)})"
        )
    paired_df = df.selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items()))
    quantiles_df = sketch_quantiles(
        paired_df,
        list(exprs),
        np.linspace(0, 1, _RANK_QUANTILES + 1),
        rank_error=1 / _RANK_QUANTILES,
    )
    quantiles = {
        row.column_name: np.array(row.quantiles or []) for row in quantiles_df.collect()
    }
    return [
        (quantiles[f"x{position}"], quantiles[f"y{position}"])
        for position in range(len(features))
    ]


def estimate_rank_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Estimate Spearman's rho between each ``feature`` and the target to within 0.01, without shuffling input rows.

    The first of two passes sketches the quantiles of both columns in each pair. The second correlates the
    approximate ranks derived from those quantiles. Row counts and detection of constant columns are exact.
    """
    valid_df = drop_missing(df, target)
    compute_rank_sums = partial(
        compute_partition_rank_sums,
        _sketch_feature_quantiles(valid_df, features, target),
    )
    partial_sums_df = _pack_rows_as_arrays(valid_df, [*features, target]).mapInArrow(
        compute_rank_sums, RANK_SUMS_DDL
    )

    def centred_sum(total: str, a: str, b: str) -> str:
        return f"(sum({total}) - sum({a}) * sum({b}) / sum(n))"

    rho = _correlation_from_sums(
        centred_sum("products", "x", "y"),
        centred_sum("x_squares", "x", "x"),
        centred_sum("y_squares", "y", "y"),
    )
    estimates_df = (
        partial_sums_df.filter("n > 0")
        .groupBy("position")
        .agg(
            F.sum("n").cast("bigint").alias("n"),
            when(F.sum("n") >= 3, rho).alias("rho_estimate"),
        )
    )
    return label_positions(estimates_df, features, "feature")
