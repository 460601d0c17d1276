"""Count missing values and drop sparse columns and rows. No values are imputed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, getbit, lit, try_divide

from fenceline.functions.columns import (
    combine_sql_terms,
    constant_array,
    quote_identifier,
)
from fenceline.functions.missing import is_present_sql
from fenceline.operators.reshape import lookup_by_position
from fenceline.sources.workspace import create_local_df

# Minimum non-null fraction required to keep a column, and to keep a row (measured over the retained columns).
MIN_COLUMN_FILL_RATIO = 0.5
MIN_ROW_FILL_RATIO = 0.75

_NON_NULL_COUNT = "_filled_count"
_MASK_BITS = 63
_MASKED_COLUMNS = "masked_columns"


def select_with_non_null_mask(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` plus bitmasks with one non-null flag for every column of ``df``.

    The operators in this module use these bitmasks when present. This lets a job filter a wide table by
    sparsity while joining, storing and scanning only the few columns whose values it needs.
    """
    masks = []
    for start in range(0, len(df.columns), _MASK_BITS):
        fields = df.schema.fields[start : start + _MASK_BITS]
        mask_sql = combine_sql_terms(
            "|",
            [
                f"if({is_present_sql(field)}, {1 << bit}L, 0L)"
                for bit, field in enumerate(fields)
            ],
        )
        masks.append(
            (
                f"_filled_{start}",
                mask_sql,
                {_MASKED_COLUMNS: [field.name for field in fields]},
            )
        )
    # Codegen emits a separate method for each explode. In a plain projection the masks would share a method
    # with the scan, making it too large to JIT-compile, and the stage would run several times slower.
    masked_df = df.selectExpr(
        *map(quote_identifier, columns),
        *(f"explode(array({mask_sql})) AS {name}" for name, mask_sql, _ in masks),
    )
    for name, _, metadata in masks:
        masked_df = masked_df.withMetadata(name, metadata)
    return masked_df


def _get_mask_columns(df: DataFrame) -> dict[str, list[str]]:
    """Map each bitmask column to the columns it encodes, least significant bit first."""
    return {
        field.name: field.metadata[_MASKED_COLUMNS]
        for field in df.schema
        if _MASKED_COLUMNS in field.metadata
    }


def _get_mask_bit_positions(df: DataFrame) -> dict[str, tuple[str, int]]:
    """Map each encoded column to its bitmask column and bit position."""
    return {
        name: (mask, bit)
        for mask, names in _get_mask_columns(df).items()
        for bit, name in enumerate(names)
    }


def count_non_null_by_column(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per column with ``column_name``, ``position``, ``filled`` (non-null count) and ``row_count``."""
    columns = df.columns if columns is None else columns
    bit_positions = _get_mask_bit_positions(df)

    def is_non_null_sql(name: str) -> str:
        if name in bit_positions:
            mask, bit = bit_positions[name]
            return f"{mask} & {1 << bit}L != 0"
        return is_present_sql(df.schema[name])

    counts_sql = ", ".join(
        f"count(if({is_non_null_sql(name)}, 1, NULL))" for name in columns
    )
    totals_df = df.selectExpr(
        "count(*) AS row_count", f"cast(array({counts_sql}) AS array<bigint>) AS counts"
    )
    exploded_df = totals_df.selectExpr(
        "posexplode(counts) AS (position, filled)", "row_count"
    )
    return exploded_df.select(lookup_by_position(columns).alias("column_name"), "*")


def with_non_null_count(
    df: DataFrame, output_column: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add ``output_column`` with each row's number of non-null values across ``columns``."""
    columns = df.columns if columns is None else columns
    masked_df = (
        df if _get_mask_columns(df) else select_with_non_null_mask(df, df.columns)
    )
    remaining_columns, terms = set(columns), []
    for mask, names in _get_mask_columns(masked_df).items():
        selected_bits = sum(
            1 << bit for bit, name in enumerate(names) if name in remaining_columns
        )
        terms.append(f"bit_count({mask} & {selected_bits}L)")
        remaining_columns -= set(names)
    terms += [
        f"if({is_present_sql(df.schema[name])}, 1, 0)"
        for name in sorted(remaining_columns)
    ]
    return masked_df.selectExpr(
        *map(quote_identifier, df.columns),
        f"{combine_sql_terms('+', terms)} AS {quote_identifier(output_column)}",
    )


def _percent(part: Column, total: Column) -> Column:
    return try_divide(100.0 * part, total)


def missing_row_stats(non_null_count_column: str) -> list[Column]:
    """Return the count and percentage of rows with a missing value, given a non-null count and ``row_count``."""
    missing_count = col("row_count") - col(non_null_count_column)
    return [
        missing_count.alias("num_rows_missing"),
        _percent(missing_count, col("row_count")).alias("percent_rows_missing"),
    ]


def count_missing_by_column(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values in each column."""
    return count_non_null_by_column(df).select(
        "column_name", *missing_row_stats("filled")
    )


def _missing_column_stats(num_columns: int) -> list[Column]:
    missing_count = num_columns - col(_NON_NULL_COUNT)
    return [
        missing_count.alias("num_cols_missing"),
        _percent(missing_count, lit(num_columns)).alias("percent_cols_missing"),
    ]


def missing_by_row(df: DataFrame) -> DataFrame:
    """Count rows grouped by their number of missing values."""
    counts_df = (
        with_non_null_count(df, _NON_NULL_COUNT)
        .groupBy(_NON_NULL_COUNT)
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.select(*_missing_column_stats(len(df.columns)), "row_count")


def list_missing_columns_by_row(df: DataFrame, key: str) -> DataFrame:
    """Return each row's number of missing values and a sorted, comma-separated list of the affected columns."""
    masked_df = select_with_non_null_mask(
        df.select(*map(quote_identifier, sorted(df.columns))), [key]
    )

    def get_missing_names(mask: str, names: list[str]) -> Column:
        return F.filter(
            constant_array(names, "string"), lambda _, bit: getbit(mask, bit) == 0
        )

    missing_columns = concat_ws(
        ",",
        *(
            get_missing_names(*mask_entry)
            for mask_entry in _get_mask_columns(masked_df).items()
        ),
    )
    counted_df = with_non_null_count(masked_df, _NON_NULL_COUNT, df.columns)
    return counted_df.select(
        quote_identifier(key),
        *_missing_column_stats(len(df.columns)),
        missing_columns.alias("missing_columns"),
    )


def min_required_count(share: float, total: int) -> int:
    """Return ``share * total`` as an integer, rounding half to even (2.5 becomes 2)."""
    return round(share * total)


@dataclass(frozen=True)
class ColumnDensity:
    """Non-null counts per column, in schema order, and the minimum count required to keep a column."""

    row_count: int
    filled: dict[str, int]
    needed: int

    @property
    def kept(self) -> list[str]:
        return [name for name, count in self.filled.items() if count >= self.needed]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the counts as a DataFrame in the format of :func:`count_non_null_by_column`."""
        rows = [
            (name, position, count, self.row_count)
            for position, (name, count) in enumerate(self.filled.items())
        ]
        return create_local_df(
            spark,
            rows,
            "column_name string, position int, filled bigint, row_count bigint",
        )


def compute_column_density(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    share: float = MIN_COLUMN_FILL_RATIO,
) -> ColumnDensity:
    """Count the non-null values of each column in one pass."""
    counts = sorted(
        count_non_null_by_column(df, columns).collect(), key=lambda row: row.position
    )
    row_count = counts[0].row_count if counts else 0
    return ColumnDensity(
        row_count,
        {row.column_name: row.filled for row in counts},
        min_required_count(share, row_count),
    )


def drop_sparse_columns(
    df: DataFrame, share: float = MIN_COLUMN_FILL_RATIO
) -> DataFrame:
    """Keep the columns that are non-null in at least ``share`` of the rows."""
    return df.select(
        *map(quote_identifier, compute_column_density(df, share=share).kept)
    )


def drop_sparse_rows(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    share: float = MIN_ROW_FILL_RATIO,
) -> DataFrame:
    """Keep the rows that are non-null in at least ``share`` of the columns."""
    columns = df.columns if columns is None else columns
    counted_df = with_non_null_count(df, _NON_NULL_COUNT, columns)
    return counted_df.filter(
        col(_NON_NULL_COUNT) >= min_required_count(share, len(columns))
    ).drop(_NON_NULL_COUNT)


def drop_sparse(
    df: DataFrame,
    column_share: float = MIN_COLUMN_FILL_RATIO,
    row_share: float = MIN_ROW_FILL_RATIO,
) -> DataFrame:
    """Drop sparse columns, then drop rows that are sparse in the remaining columns."""
    return drop_sparse_rows(drop_sparse_columns(df, column_share), share=row_share)
