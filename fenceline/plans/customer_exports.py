"""Jobs that parse, validate, reconcile and preprocess the customer CSV exports."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from fenceline.operators.joins import full_outer_join
from fenceline.operators.ordering import get_latest_per_key
from fenceline.operators.outliers import within
from fenceline.plans.customers import (
    CUSTOMER_KEY,
    PREPARATION,
    Preparation,
    fit_preparation,
)
from fenceline.sources import files
from fenceline.sources.csv_lines import (
    find_invalid_lines,
    parse_valid_lines,
    infer_types,
)
from fenceline.sources.outputs import OutputFolder
from fenceline.sources.tables import CUSTOMER_LINES, CUSTOMERS

REJECTED_DDL = f"{CUSTOMER_LINES.ddl}, reason string"


def get_accepted_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the valid lines into typed customer records, each with its ``line_id``."""
    return parse_valid_lines(lines_df, CUSTOMERS, CUSTOMER_KEY).select(
        "line_id", *CUSTOMERS.columns
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, each with its rejection ``reason``."""
    return find_invalid_lines(lines_df, CUSTOMERS, CUSTOMER_KEY)


def load_customer_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the exports into typed rows, keeping duplicates. Writes the invalid lines as ``quarantine``."""
    customer_csv_rejects(spark, source_dir, output_dir)
    return get_accepted_lines(CUSTOMER_LINES.read(spark, source_dir))


def customer_csv_rejects(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the invalid lines with their rejection reason, and write them as ``quarantine`` for repair."""
    return OutputFolder(spark, output_dir).write(
        "quarantine", get_rejected_lines(CUSTOMER_LINES.read(spark, source_dir))
    )


def infer_csv_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the column types of the exports from all well-formed lines, ignoring the declared types."""
    return infer_types(CUSTOMER_LINES.read(spark, source_dir), CUSTOMERS.columns)


def attach_customer_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each customer's database record with their latest exported line, flagging whether they match."""
    database_df = CUSTOMERS.read(spark, source_dir)
    csv_df = get_latest_per_key(
        get_accepted_lines(CUSTOMER_LINES.read(spark, source_dir)),
        CUSTOMER_KEY,
        ["line_id"],
    )
    value_columns = database_df.drop(CUSTOMER_KEY).columns
    match_condition = " AND ".join(
        ["in_left", "in_right", *(f"{name} <=> csv_{name}" for name in value_columns)]
    )
    return full_outer_join(
        database_df, csv_df, CUSTOMER_KEY, right_prefix="csv_"
    ).select(
        CUSTOMER_KEY,
        col("in_left").alias("in_database"),
        col("in_right").alias("in_csv"),
        *value_columns,
        *(f"csv_{name}" for name in value_columns),
        expr(match_condition).alias("agree"),
    )


def apply_stored_preparation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    preparation_file: str | None = None,
) -> DataFrame:
    """Encode and scale every exported customer using a saved ``Preparation``, without refitting on the exports.

    ``preparation_file`` is a file written by ``prepare_customers``. If omitted, a preparation is first fitted on
    the customer table and saved as ``preparation.json``. Returns one row per line and feature, with flags for
    an unseen gender and for all measures being inside the fences; the flags do not filter any lines. Writes
    ``lines``, with the same feature columns as the training set.
    """
    output = OutputFolder(spark, output_dir)
    if preparation_file is None:
        preparation_file = output.save(
            PREPARATION, asdict(fit_preparation(CUSTOMERS.read(spark, source_dir)))
        )
    preparation = Preparation.from_json(files.read_json(spark, preparation_file))

    accepted_df = get_accepted_lines(CUSTOMER_LINES.read(spark, source_dir))
    output.write("lines", preparation.columns(accepted_df))
    flags = {
        "unseen_gender": preparation.genders.is_unseen(),
        "inside_fences": coalesce(within(preparation.fences), lit(False)),
    }
    long_df = preparation.cells(
        accepted_df.withColumns(flags), ["line_id", CUSTOMER_KEY, *flags]
    )
    return long_df.select("line_id", "feature", CUSTOMER_KEY, "scaled", *flags)
