"""Missing-value handling. Both null and NaN count as missing, although Spark orders NaN above all other numbers."""

from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, StructField

from fenceline.functions.columns import quote_identifier


def _is_floating_point(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def nan_to_null_sql(field: StructField) -> str:
    """Return a SQL expression that replaces NaN with null and preserves the column's type."""
    name = quote_identifier(field.name)
    return f"nanvl({name}, NULL)" if _is_floating_point(field) else name


def is_present_sql(field: StructField) -> str:
    """Return a SQL predicate that is true for non-missing values and false or null otherwise."""
    name = quote_identifier(field.name)
    return (
        f"{name} < double('NaN')"
        if _is_floating_point(field)
        else f"{name} IS NOT NULL"
    )


def as_double_sql(name: str) -> str:
    """Return a SQL expression that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quote_identifier(name)}), NULL)"


def number(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null."""
    return expr(as_double_sql(name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""

    def build_select_expr(field: StructField) -> str:
        name = quote_identifier(field.name)
        return (
            f"{nan_to_null_sql(field)} AS {name}" if _is_floating_point(field) else name
        )

    return df.selectExpr(*map(build_select_expr, df.schema))


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every column."""
    return df.replace("", None)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null in every column, since CSV cannot distinguish the three."""
    return empty_strings_to_null(nan_to_null(df))


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with null or NaN in any of the given columns. Unlike ``dropna``, this allows predicate pushdown."""
    not_null = [f"{quote_identifier(name)} IS NOT NULL" for name in columns]
    not_nan = [
        f"NOT isnan({quote_identifier(name)})"
        for name in columns
        if _is_floating_point(df.schema[name])
    ]
    return df.filter(" AND ".join([*not_null, *not_nan]) or "true")


def is_null_or_not_in(value: Column, excluded: Collection[Any]) -> Column:
    """Check that a value is not in ``excluded``. Unlike ``NOT IN``, this is true for null."""
    return value.isNull() | ~value.isin(*excluded)
