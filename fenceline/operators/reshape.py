"""Unpivot and union helpers, so that one expression can be applied to many columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, get, lit, posexplode

from fenceline.functions.columns import constant_array, quote_identifier
from fenceline.functions.missing import as_double_sql
from fenceline.sources.workspace import create_local_df


def stack_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the numeric ``columns`` into (``position``, ``value``) rows, dropping missing values."""
    explode_sql = f"posexplode(cast(array({', '.join(map(as_double_sql, columns))}) AS array<double>)) AS (position, value)"
    return df.selectExpr(*map(quote_identifier, keep), explode_sql).filter(
        "value IS NOT NULL"
    )


def lookup_by_position(labels: Iterable[str]) -> Column:
    """Return the label at a stacked row's ``position``, such as its source column name."""
    return get(constant_array(labels, "string"), "position")


def label_positions(
    results_df: DataFrame, names: Sequence[str], label_column: str = "column_name"
) -> DataFrame:
    """Left join ``names`` to the results on ``position``, returning exactly one row per name.

    Expects at most one result per position. Unmatched names get nulls and an ``n`` of 0.
    """
    labels_df = create_local_df(
        results_df.sparkSession,
        enumerate(names),
        f"position int, {label_column} string",
    )
    return (
        labels_df.join(results_df, "position", "left").drop("position").fillna({"n": 0})
    )


def melt(
    df: DataFrame,
    keep: Sequence[str],
    columns: Mapping[str, str],
    label_column: str,
    value_column: str,
    data_type: str,
) -> DataFrame:
    """Unpivot from wide to long format. ``columns`` maps each output label to its source column.

    Unlike ``unpivot``, this allows labels that differ only in case, and an empty set of columns.
    """
    values = array(*map(quote_identifier, columns.values())).cast(f"array<{data_type}>")
    stacked_df = df.select(
        *map(quote_identifier, keep), posexplode(values).alias("position", value_column)
    )
    return stacked_df.select(
        *map(quote_identifier, keep),
        lookup_by_position(columns).alias(label_column),
        value_column,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, adding each one's label as a leading column named ``label_column``."""
    return union_all(
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
