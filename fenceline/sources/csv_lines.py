"""Parse the CSV ``line`` column of a batch or stream into typed rows. A malformed line never affects other lines.

Empty lines and repeated headers are skipped. Every other line is either valid or invalid.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct, when

from fenceline.functions.columns import column, quote_identifier
from fenceline.functions.csv_text import (
    build_field_pattern,
    matches_field_patterns,
    is_number,
    split_fields,
    unquote_field,
)
from fenceline.sources.tables import Table

_FIELD_KINDS = ("empty", "integer", "decimal", "text")


def _is_data_line(header: Collection[str]) -> Column:
    return ~col("line").isin("", ",".join(header))


def _is_well_formed(header: Collection[str], key: str | None = None) -> Column:
    return matches_field_patterns(
        col("line"), (build_field_pattern(required=name == key) for name in header)
    )


def _is_valid(table: Table, key: str) -> Column:
    patterns = (
        build_field_pattern(data_type, required=name == key)
        for name, data_type in table.columns.items()
    )
    return matches_field_patterns(col("line"), patterns)


def _with_string_fields(
    well_formed_df: DataFrame, header: Collection[str]
) -> DataFrame:
    """Add a string column for each field, named after the header."""
    # Use a generator (explode) so each line is split once. A projection would be re-evaluated in every later filter.
    split_df = well_formed_df.withColumn(
        "_fields", explode(array(split_fields(col("line"))))
    )
    field_columns = (
        unquote_field(col("_fields")[position]).alias(name)
        for position, name in enumerate(header)
    )
    return split_df.select(
        *map(quote_identifier, well_formed_df.columns), *field_columns
    )


def parse_valid_lines(lines_df: DataFrame, table: Table, key: str) -> DataFrame:
    """Return the lines that match the table's schema, with their fields added as typed columns."""
    fields_df = _with_string_fields(
        lines_df.filter(_is_data_line(table.columns) & _is_valid(table, key)),
        table.columns,
    )
    return fields_df.withColumns(
        {
            name: column(name).try_cast(data_type)
            for name, data_type in table.columns.items()
        }
    )


def find_invalid_lines(lines_df: DataFrame, table: Table, key: str) -> DataFrame:
    """Return the data lines that fail validation, each with its first failed check as ``reason``.

    The reasons are ``fields`` (malformed field or wrong field count), ``key`` (empty key) and ``number``
    (invalid value in a numeric column).
    """
    reason = (
        when(~_is_well_formed(table.columns), "fields")
        .when(~_is_well_formed(table.columns, key), "key")
        .otherwise("number")
    )
    return lines_df.filter(
        _is_data_line(table.columns) & ~_is_valid(table, key)
    ).withColumn("reason", reason)


def infer_types(lines_df: DataFrame, header: Collection[str]) -> DataFrame:
    """Return one row per column with its counts of empty, integer, decimal and text fields and its inferred type.

    All well-formed lines are scanned without sampling, so a single nonconforming value widens its column's type.
    """

    def classify_field(value: Column) -> Column:
        return (
            when(value.isNull(), "empty")
            .when(is_number(value, "bigint"), "integer")
            .when(is_number(value, "double"), "decimal")
            .otherwise("text")
        )

    def count_field_kinds(ordinal: int, name: str) -> Column:
        counts = (
            expr(f"count_if({quote_identifier(name)} = '{kind}') AS n_{kind}")
            for kind in _FIELD_KINDS
        )
        return struct(
            lit(name).alias("column_name"), lit(ordinal).alias("ordinal"), *counts
        )

    fields_df = _with_string_fields(
        lines_df.select("line").filter(_is_data_line(header) & _is_well_formed(header)),
        header,
    )
    classified_df = fields_df.select(
        *(classify_field(column(name)).alias(name) for name in header)
    )
    counts_df = classified_df.agg(
        array(*(count_field_kinds(*item) for item in enumerate(header, start=1))).alias(
            "tallies"
        )
    )
    inferred_type = (
        when(expr("n_text > 0 OR n_integer + n_decimal = 0"), "string")
        .when(col("n_decimal") > 0, "double")
        .otherwise("bigint")
    )
    return counts_df.select(inline("tallies")).withColumn(
        "inferred_type", inferred_type
    )
