"""Mergeable aggregates for means, standard deviations and the statistical tests based on them.

A moments table has the columns ``n``, ``total``, ``squares`` (the sum of squared deviations from
the mean), ``low`` and ``high``. The min and max distinguish constant from nearly constant data, so
constant data gets its exact value as the mean and zero variance, free of floating-point error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

from fenceline.functions.columns import quote_identifier
from fenceline.functions.missing import as_double_sql

MOMENT_COLUMNS = {
    "n": "bigint",
    "total": "double",
    "squares": "double",
    "low": "double",
    "high": "double",
}


def build_moment_aggregates(value_col: str) -> list[Column]:
    """Build the aggregate expressions for the moments of a column's non-missing values."""
    value_sql = as_double_sql(value_col)
    return [
        expr(f"count({value_sql}) AS n"),
        expr(f"sum({value_sql}) AS total"),
        expr(
            f"if(min({value_sql}) = max({value_sql}), 0, var_pop({value_sql}) * count({value_sql})) AS squares"
        ),
        expr(f"min({value_sql}) AS low"),
        expr(f"max({value_sql}) AS high"),
    ]


def compute_group_moments(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the moments of a column per group, or for the whole table if ``group_cols`` is empty."""
    return df.groupBy(*map(quote_identifier, group_cols)).agg(
        *build_moment_aggregates(value_col)
    )


def build_pooled_aggregates() -> list[Column]:
    """Build the aggregate expressions that pool moment rows. ``squares`` is only the within-group sum of squares."""
    return [
        expr("sum(n) AS n"),
        expr("sum(total) AS total"),
        expr("sum(squares) AS squares"),
        expr("min(low) AS low"),
        expr("max(high) AS high"),
    ]


def merge_moments(partial_moments_df: DataFrame, key: str) -> DataFrame:
    """Merge partial moments into one row per key. Expects few rows per key, such as one per micro-batch."""
    key_window = Window.partitionBy(quote_identifier(key))
    is_constant = F.min("low").over(key_window) == F.max("high").over(key_window)
    mean_delta = mean() - try_divide(
        F.sum("total").over(key_window), F.sum("n").over(key_window)
    )
    recentred_squares = when(is_constant, 0.0).otherwise(
        col("squares") + col("n") * mean_delta * mean_delta
    )
    return (
        partial_moments_df.withColumn("squares", recentred_squares)
        .groupBy(quote_identifier(key))
        .agg(*build_pooled_aggregates())
    )


def mean() -> Column:
    """Return the mean for a moments row, or null if it has no values."""
    return expr("if(low = high, low, try_divide(total, n))")


def sample_std() -> Column:
    """Return the sample standard deviation for a moments row, or null if it has fewer than two values."""
    return expr("if(n > 1, sqrt(squares / (n - 1)), NULL)")
