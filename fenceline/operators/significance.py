"""Hypothesis tests for means and variances. Each aggregates the rows to per-group moments in one pass.

Rows with a missing value or group are dropped, and ``n`` is the number of rows used. When a test is
undefined, its statistic and ``p`` are null and the null hypothesis is not rejected.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    signum,
    sqrt,
    try_divide,
    when,
)

from fenceline.functions.columns import column, quote_identifier
from fenceline.functions.missing import drop_missing, nan_to_null_sql
from fenceline.functions.probability import f_test_p_value, t_test_p_value
from fenceline.operators import moments
from fenceline.operators.joins import join_many_to_one
from fenceline.operators.ranks import compute_group_quantiles
from fenceline.operators.reshape import label_positions
from fenceline.sources.workspace import checkpoint, materialize

# Default significance level for all tests.
ALPHA = 0.05


def rejects_null(alpha: float = ALPHA) -> Column:
    """Return whether a test result's ``p`` is below ``alpha``; false if ``p`` is null."""
    return coalesce(col("p") < alpha, lit(False))


def significantly_above(alpha: float = ALPHA) -> Column:
    """Return whether a t-test result's mean is significantly above the expected mean (one-sided)."""
    return rejects_null(2 * alpha) & (col("t") > 0)


def significantly_below(alpha: float = ALPHA) -> Column:
    """Return whether a t-test result's mean is significantly below the expected mean (one-sided)."""
    return rejects_null(2 * alpha) & (col("t") < 0)


def significance_direction(alpha: float = ALPHA) -> Column:
    """Classify a two-sided t-test result as ``higher``, ``lower`` or ``neither``."""
    return (
        when(~rejects_null(alpha), "neither")
        .when(col("t") > 0, "higher")
        .otherwise("lower")
    )


def _signal_to_noise_ratio(effect: Column, noise: Column) -> Column:
    """Return ``effect / noise``: signed infinity if only the noise is zero, and null if both are zero."""
    return when(noise > 0, effect / noise).when(
        (noise == 0) & (effect != 0), signum(effect) * math.inf
    )


def _with_t_and_p_value(moments_df: DataFrame, expected_mean: Column) -> DataFrame:
    standard_error = try_divide(moments.sample_std(), sqrt("n"))
    t_stats_df = moments_df.withColumn(
        "t", _signal_to_noise_ratio(moments.mean() - expected_mean, standard_error)
    )
    return t_stats_df.withColumn("p", t_test_p_value(col("t"), col("n") - 1))


def t_test(
    df: DataFrame, value_column: str, expected_mean: float = 0.0, alpha: float = ALPHA
) -> DataFrame:
    """Run a two-sided, one-sample t-test of a column's mean against ``expected_mean``. Returns one row."""
    return _with_t_and_p_value(
        moments.compute_group_moments(df, value_column), lit(expected_mean)
    ).select(
        "n",
        moments.mean().alias("mean"),
        moments.sample_std().alias("std"),
        "t",
        "p",
        rejects_null(alpha).alias("reject_null"),
    )


def group_t_tests_from_moments(moments_df: DataFrame, by: str) -> DataFrame:
    """Run :func:`group_t_tests` on a materialized table of per-group moments."""
    overall_mean = (
        moments_df.agg(*moments.build_pooled_aggregates())
        .select(moments.mean())
        .scalar()
    )
    results_df = t_tests_against_expected(
        moments_df.withColumn("overall_mean", overall_mean), "overall_mean"
    )
    return results_df.select(
        quote_identifier(by), "n", "mean", "overall_mean", "t", "p"
    )


def t_tests_against_expected(moments_df: DataFrame, expected_column: str) -> DataFrame:
    """Test each row of moments against its ``expected_column`` value, returning ``n``, ``mean``, ``t`` and ``p``."""
    results_df = _with_t_and_p_value(moments_df, column(expected_column)).withColumn(
        "mean", moments.mean()
    )
    return results_df.drop(*moments.MOMENT_COLUMNS.keys() - {"n"})


def group_t_tests(df: DataFrame, value_column: str, by: str) -> DataFrame:
    """Test each group's mean against the overall mean, which includes the group's own rows.

    ``p`` is two-sided and not corrected for multiple comparisons.
    """
    return group_t_tests_from_moments(
        checkpoint(
            moments.compute_group_moments(
                drop_missing(df, value_column, by), value_column, [by]
            )
        ),
        by,
    )


def anova_by_factors(
    df: DataFrame, value_column: str, factors: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Run a one-way ANOVA for each factor column in a single pass. All factors must have the same data type."""
    levels_sql = ", ".join(nan_to_null_sql(df.schema[name]) for name in factors)
    observations_df = drop_missing(df, value_column).selectExpr(
        f"posexplode(array({levels_sql})) AS (position, level)",
        f"{quote_identifier(value_column)} AS value",
    )
    moments_df = checkpoint(
        moments.compute_group_moments(
            observations_df.filter("level IS NOT NULL"), "value", ["position", "level"]
        )
    )

    # There is one grand mean per factor, so they are safe to broadcast.
    grand_means_df = moments_df.groupBy("position").agg(
        *moments.build_pooled_aggregates()
    )
    grand_means_df = grand_means_df.select(
        "position", moments.mean().alias("grand_mean")
    )
    deviation = moments.mean() - col("grand_mean")
    sums_of_squares_df = (
        moments_df.join(broadcast(grand_means_df), "position")
        .groupBy("position")
        .agg(
            expr("sum(n) AS n"),
            expr("count(*) - 1 AS df_between"),
            expr("sum(n) - count(*) AS df_within"),
            F.sum(col("n") * deviation * deviation).alias("between"),
            F.sum("squares").alias("within"),
        )
    )
    f_statistic = _signal_to_noise_ratio(
        try_divide("between", "df_between"), try_divide("within", "df_within")
    )
    return (
        label_positions(
            sums_of_squares_df.select(
                "position", "n", "df_between", "df_within", f_statistic.alias("f")
            ),
            factors,
        )
        .withColumn("p", f_test_p_value(col("f"), col("df_between"), col("df_within")))
        .withColumn("reject_null", rejects_null(alpha))
    )


def anova(df: DataFrame, value_column: str, by: str, alpha: float = ALPHA) -> DataFrame:
    """Run a one-way ANOVA to test whether all groups have the same mean. Returns one row."""
    return anova_by_factors(df, value_column, [by], alpha).drop("column_name")


def levene(
    df: DataFrame, value_column: str, by: str, alpha: float = ALPHA
) -> DataFrame:
    """Run Levene's test for equal variances, centred on each group's exact median. Returns one row."""
    observations_df = drop_missing(df, value_column, by).select(
        column(by).alias("level"), column(value_column).alias("value")
    )
    medians_df = materialize(
        compute_group_quantiles(observations_df, "value", "level", {"median": 0.5})
    )
    deviations_df = join_many_to_one(observations_df, medians_df, "level").selectExpr(
        "level", "abs(value - median) AS distance"
    )
    return anova(deviations_df, "distance", "level", alpha).withColumnRenamed("f", "w")
