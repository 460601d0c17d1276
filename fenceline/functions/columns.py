"""Helpers for referencing and selecting columns.

Operators that touch every column of a wide table build their expressions as SQL strings: a single call
parses the whole expression, whereas the Column API makes one JVM round trip per expression node.
"""

import json
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import NumericType


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, without treating dots as struct field access."""
    return col(quote_identifier(name))


def get_numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, skipping those in ``exclude``, such as the row key."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def constant_array(items: Iterable, element_type: str) -> Column:
    """Build an array literal of strings or finite numbers. Unlike ``lit``, this needs no JVM call per element."""
    return from_json(lit(json.dumps(list(items))), f"array<{element_type}>")


def combine_sql_terms(operator: str, terms: Sequence[str]) -> str:
    """Combine terms with ``+``, ``|`` or ``OR`` as a balanced tree to limit expression depth on wide tables."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return f"({combine_sql_terms(operator, terms[:middle])} {operator} {combine_sql_terms(operator, terms[middle:])})"
