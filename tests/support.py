"""Shared test helpers."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from fenceline.sources import tables

ALL_TABLES = (
    tables.PROPERTIES,
    tables.TRANSACTIONS,
    *tables.LOOKUPS,
    tables.CUSTOMERS,
    tables.CUSTOMER_LINES,
    tables.FLOWERS,
)
NAN = math.nan

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}


def write_rows(
    table: tables.Table, rows: Iterable[Mapping | Sequence], path: Path
) -> None:
    """Write source table rows to a single Parquet file. Columns missing from a mapping are written as null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_sources(folder: Path, **rows_by_table: Iterable[Mapping | Sequence]) -> str:
    """Create a source directory from rows keyed by table name. Unspecified tables are written empty."""
    for table in ALL_TABLES:
        write_rows(
            table, rows_by_table.get(table.name, []), folder / f"{table.name}.parquet"
        )
    return str(folder)


def run_sql(source_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in a source directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(tables.table_path(source_dir, table.name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create(table.name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def run_sql_to_pandas(source_dir: str, query: str) -> pd.DataFrame:
    columns, records = run_sql(source_dir, query)
    return pd.DataFrame(records, columns=columns)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output without capturing stdout, which is shared across threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_largest_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _sort_key(row: Sequence) -> tuple:
    return tuple((0, 0) if value is None else (1, value) for value in row)


def _comparison_sort_key(row: Sequence) -> tuple:
    """Return a sort key that compares non-float values first, so floating-point error cannot reorder rows."""
    exact_values = [None if isinstance(value, float) else value for value in row]
    return _sort_key(
        [
            *exact_values,
            *(
                float(f"{value:.9g}") if isinstance(value, float) else None
                for value in row
            ),
            *row,
        ]
    )


def _is_close(actual, expected, rel_tol: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel_tol, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence], rel_tol: float = 1e-9
) -> None:
    """Assert that a DataFrame has the expected rows in any order, comparing floats within a tolerance."""
    actual = sorted(map(tuple, df.collect()), key=_comparison_sort_key)
    expected = sorted(map(tuple, expected), key=_comparison_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    # The SQL series approximation of the p-value and DuckDB's corr are only accurate to about eight digits.
    tolerances = [
        max(rel_tol, 1e-7) if name in ("p", "r") else rel_tol for name in df.columns
    ]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        comparisons = zip(actual_row, expected_row, tolerances, strict=True)
        assert all(
            _is_close(*comparison) for comparison in comparisons
        ), f"{df.columns}: {actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, source_dir: str, query: str) -> None:
    columns, expected = run_sql(source_dir, query)
    assert df.columns == columns
    assert_rows_equal(df, expected)
