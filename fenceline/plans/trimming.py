"""A schema-agnostic job that removes outliers from whole tables, given only their key columns."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fenceline.functions.columns import get_numeric_columns
from fenceline.operators.outliers import (
    fit_sequential_fences,
    label_trimming_outcomes,
    within,
)
from fenceline.operators.reshape import union_with_labels
from fenceline.session import run_concurrently
from fenceline.sources.outputs import OutputFolder
from fenceline.sources.tables import CUSTOMERS, FLOWERS, load_table

KEYS_BY_TABLE = {CUSTOMERS.name: "customer_id", FLOWERS.name: "flower_id"}


def trim_all_numeric_columns(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim outliers from the customer and flower tables, one numeric column at a time, and return each row's outcome.

    Writes the retained rows, unchanged, under their table's name.
    """
    output = OutputFolder(spark, output_dir)

    def trim_table(table_name: str, key: str) -> DataFrame:
        df = load_table(spark, source_dir, table_name)
        fences = fit_sequential_fences(df, get_numeric_columns(df, exclude=[key]))
        output.write(table_name, df.filter(within(fences)))
        return label_trimming_outcomes(df, fences, key).withColumnRenamed(key, "row_id")

    outcome_dfs = run_concurrently(
        spark, *(partial(trim_table, *item) for item in KEYS_BY_TABLE.items())
    )
    return union_with_labels(
        "table_name", dict(zip(KEYS_BY_TABLE, outcome_dfs, strict=True))
    )
