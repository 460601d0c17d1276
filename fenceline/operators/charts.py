"""Small aggregate tables for histograms, box plots and scatter plots, usable with any plotting library."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from fenceline.functions.columns import column, quote_identifier
from fenceline.functions.missing import drop_missing, number
from fenceline.operators.ordering import with_group_row_number
from fenceline.operators.outliers import with_group_fences
from fenceline.operators.reshape import (
    lookup_by_position,
    stack_numeric_columns,
    union_all,
)
from fenceline.operators.scaling import compute_column_ranges
from fenceline.sources.workspace import materialize, create_local_df

HISTOGRAM_BINS = 10
GRID_BINS = 50


def _compute_axis_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the axis range of each non-empty column. Constant columns are padded by 0.5 on each side."""
    ranges = {
        name: bounds
        for name, bounds in compute_column_ranges(df, columns).items()
        if bounds
    }
    return {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, (low, high) in ranges.items()
    }


def _bin_index(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the zero-based bin index of a value. The last bin includes the upper bound."""
    return least(
        floor(try_divide(bins * (value - low), high - low)), lit(bins - 1)
    ).cast("int")


def _bin_edge(bin_index: Column, low: Column, high: Column, bins: int) -> Column:
    return low + bin_index * (high - low) / bins


def _build_axis_ranges_df(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the axis ranges as a DataFrame. It has at most one row per column, so it is safe to broadcast."""
    axis_ranges = _compute_axis_ranges(df, columns)
    rows = [
        (position, name, *axis_ranges[name])
        for position, name in enumerate(columns)
        if name in axis_ranges
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "position int, column_name string, low double, high double",
    )


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram, including empty bins, for each non-empty numeric column."""
    ranges_df = _build_axis_ranges_df(df, columns)
    low = col("low")
    high = col("high")
    values_df = stack_numeric_columns(df, columns).join(
        broadcast(ranges_df), "position"
    )
    counts_df = values_df.groupBy(
        "position", _bin_index(col("value"), low, high, bins).alias("bin")
    ).count()
    all_bins_df = ranges_df.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    return all_bins_df.join(counts_df, ["position", "bin"], "left").select(
        "column_name",
        "bin",
        _bin_edge(col("bin"), low, high, bins).alias("lower_edge"),
        _bin_edge(col("bin") + 1, low, high, bins).alias("upper_edge"),
        F.expr("coalesce(count, 0) AS n"),
    )


def compute_category_histograms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per distinct ``category`` of each string column, with bins numbered from 0 in code point order."""
    string_values = array(*(column(name).cast("string") for name in columns))
    values_df = df.select(
        posexplode(string_values).alias("position", "category")
    ).filter("category IS NOT NULL")
    counts_df = materialize(
        values_df.groupBy("position", "category").agg(count("*").alias("n"))
    )
    return with_group_row_number(counts_df, "position", ["category"]).select(
        lookup_by_position(columns).alias("column_name"),
        (col("place") - 1).alias("bin"),
        "category",
        "n",
    )


def compute_distributions(df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute a histogram of every column. Dates are binned as epoch days and timestamps as epoch seconds."""
    numeric_exprs, categorical_columns = {}, []
    for field in df.schema:
        if isinstance(field.dataType, NumericType):
            numeric_exprs[field.name] = quote_identifier(field.name)
        elif isinstance(field.dataType, DateType):
            numeric_exprs[field.name] = f"unix_date({quote_identifier(field.name)})"
        elif isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            numeric_exprs[field.name] = (
                f"double(timestamp({quote_identifier(field.name)}))"
            )
        else:
            categorical_columns.append(field.name)

    ddl = "column_name string, bin bigint, category string, lower_edge double, upper_edge double, n bigint"
    histogram_dfs = [create_local_df(df.sparkSession, [], ddl)]
    if numeric_exprs:
        numeric_df = df.selectExpr(
            *(
                f"{expr} AS {quote_identifier(name)}"
                for name, expr in numeric_exprs.items()
            )
        )
        histogram_dfs.append(compute_histograms(numeric_df, list(numeric_exprs), bins))
    if categorical_columns:
        histogram_dfs.append(compute_category_histograms(df, categorical_columns))
    return union_all(histogram_dfs)


def compute_feature_profile(
    df: DataFrame, features: Sequence[str], target: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute the count, mean, minimum and maximum of the target in each non-empty bin of each ``feature``."""
    valid_df = drop_missing(df, target).withColumn("_target", number(target))
    ranges_df = broadcast(_build_axis_ranges_df(valid_df, features))
    low = col("low")
    high = col("high")
    values_df = stack_numeric_columns(valid_df, features, keep=["_target"]).join(
        ranges_df, "position"
    )
    profile_df = values_df.groupBy(
        "position", _bin_index(col("value"), low, high, bins).alias("bin")
    ).agg(
        count("*").alias("n"),
        avg("_target").alias("mean"),
        F.min("_target").alias("minimum"),
        F.max("_target").alias("maximum"),
    )
    lower_edge = _bin_edge(col("bin"), low, high, bins).alias("lower_edge")
    return profile_df.join(ranges_df, "position").select(
        col("column_name").alias("feature"),
        "bin",
        lower_edge,
        "n",
        "mean",
        "minimum",
        "maximum",
    )


def compute_histogram_2d(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    mean_of: str | None = None,
    bins: int = GRID_BINS,
) -> DataFrame:
    """Compute a 2D histogram for a scatter plot: one row per group and non-empty cell, with its lower edges.

    All groups share the same axes. ``mean_of`` names a column to average per cell, returned as ``mean``.
    Rows with a missing value in any of the given columns are dropped.
    """
    valid_df = drop_missing(df, x, y, *by, *([mean_of] if mean_of else []))
    axis_ranges = _compute_axis_ranges(valid_df, [x, y])
    x_axis, y_axis = (
        [lit(bound).cast("double") for bound in axis_ranges.get(name, (None, None))]
        for name in (x, y)
    )
    mean_aggs = [avg(column(mean_of)).alias("mean")] if mean_of else []
    cells_df = valid_df.groupBy(
        *map(quote_identifier, by),
        _bin_index(column(x), *x_axis, bins).alias("x_bin"),
        _bin_index(column(y), *y_axis, bins).alias("y_bin"),
    ).agg(count("*").alias("n"), *mean_aggs)
    return cells_df.select(
        *map(quote_identifier, by),
        "x_bin",
        "y_bin",
        _bin_edge(col("x_bin"), *x_axis, bins).alias("x_lower"),
        _bin_edge(col("y_bin"), *y_axis, bins).alias("y_lower"),
        "n",
        *(["mean"] if mean_of else []),
    )


def compute_box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Compute box plot statistics for each non-null group: exact quartiles, whiskers and the outlier count.

    Each whisker extends to the furthest value on or inside its fence, and never ends inside the box.
    """
    observed = number(value)
    lower = col("lower_fence")
    upper = col("upper_fence")
    with_fences_df = with_group_fences(
        df.select(quote_identifier(by), quote_identifier(value)), value, by
    )
    stats_df = with_fences_df.groupBy(
        quote_identifier(by), "n", "q1", "median", "q3"
    ).agg(
        least(F.min(when(observed >= lower, observed)), "q1").alias("whisker_low"),
        greatest(F.max(when(observed <= upper, observed)), "q3").alias("whisker_high"),
        count_if((observed < lower) | (observed > upper)).alias("n_outliers"),
    )
    return stats_df.select(
        quote_identifier(by),
        "n",
        "whisker_low",
        "q1",
        "median",
        "q3",
        "whisker_high",
        "n_outliers",
    )
