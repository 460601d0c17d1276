"""Exact table profiling: data types, counts, summary statistics and frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from fenceline.functions.columns import get_numeric_columns, quote_identifier
from fenceline.functions.missing import drop_missing
from fenceline.operators.quantiles import compute_exact_distributions
from fenceline.operators.reshape import lookup_by_position
from fenceline.operators.sparsity import (
    ColumnDensity,
    count_non_null_by_column,
    missing_row_stats,
)
from fenceline.sources.workspace import create_local_df

STATISTICS = ("mean", "std", "minimum", "q1", "median", "q3", "maximum")


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the ``row_count`` and ``column_count``."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def get_column_info(df: DataFrame, density: ColumnDensity | None = None) -> DataFrame:
    """Return one row per column with its ordinal position, data type and non-missing count, plus the table shape.

    Pass a precomputed ``density`` to avoid scanning the table.
    """
    numeric_cols = get_numeric_columns(df)
    return (
        density.table(df.sparkSession) if density else count_non_null_by_column(df)
    ).select(
        "column_name",
        (col("position") + 1).alias("ordinal"),
        lookup_by_position([data_type for _, data_type in df.dtypes]).alias(
            "data_type"
        ),
        col("column_name").isin(numeric_cols).alias("is_numeric"),
        "row_count",
        lit(len(df.columns)).alias("column_count"),
        col("filled").alias("non_missing"),
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per numeric column with its count, mean, sample standard deviation, min, max and exact quartiles."""
    columns = get_numeric_columns(df) if columns is None else columns
    distributions = compute_exact_distributions(df, columns, (0, 0.25, 0.5, 0.75, 1))
    rows = [
        (name, dist.n, dist.mean, dist.std, *dist.quantiles)
        for name, dist in distributions.items()
    ]
    stats_ddl = ", ".join(f"{name} double" for name in STATISTICS)
    return create_local_df(
        df.sparkSession, rows, f"column_name string, n bigint, {stats_ddl}"
    )


def summarize(df: DataFrame, density: ColumnDensity | None = None) -> DataFrame:
    """Extend :func:`get_column_info` with missing-value statistics and, for numeric columns, :func:`describe`."""
    info_df = get_column_info(df, density).select(
        "*", *missing_row_stats("non_missing")
    )
    column_stats_df = describe(df).drop("n")
    return info_df.join(broadcast(column_stats_df), "column_name", "left")


def count_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the row count ``n`` for each combination of values, excluding rows where any of them is missing."""
    return (
        drop_missing(df, *columns)
        .groupBy(*map(quote_identifier, columns))
        .agg(count("*").alias("n"))
    )
