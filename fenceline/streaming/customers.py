"""Streaming jobs that process incoming lines from the customer CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fenceline.operators.ordering import get_latest_per_key
from fenceline.operators.segments import Segments
from fenceline.plans.customer_exports import (
    REJECTED_DDL,
    get_accepted_lines,
    get_rejected_lines,
)
from fenceline.plans.customer_segments import fit_customer_segments
from fenceline.plans.customers import CUSTOMER_KEY, MEASURES
from fenceline.session import run_concurrently
from fenceline.sources import files
from fenceline.sources.outputs import OutputFolder
from fenceline.sources.tables import CUSTOMER_LINES, CUSTOMERS
from fenceline.sources.versioned import VERSION_COLUMN, UpsertTable, VersionedTable
from fenceline.streaming.runner import FILES_PER_BATCH, append_batches, apply_batches


def _get_latest_lines(rows: DataFrame) -> DataFrame:
    """Return the latest row per customer. Seed rows have a null ``line_id``, so any CSV line supersedes them."""
    return get_latest_per_key(rows.drop(VERSION_COLUMN), CUSTOMER_KEY, ["line_id"])


def stream_customer_csv_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert incoming CSV lines into ``customers``, which is seeded from the source customer table.

    Keeps each customer's highest ``line_id`` regardless of arrival order. Invalid lines go to ``quarantine``.
    """
    output = OutputFolder(spark, output_dir)
    customers_table = UpsertTable(
        spark,
        output.path("customers"),
        f"{CUSTOMERS.ddl}, line_id bigint",
        _get_latest_lines,
    )
    quarantine_table = VersionedTable(spark, output.path("quarantine"), REJECTED_DDL)
    customers_table.upsert(
        CUSTOMERS.read(spark, source_dir).withColumn(
            "line_id", lit(None).cast("bigint")
        ),
        version=0,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: customers_table.upsert(
                _get_latest_lines(get_accepted_lines(batch_df)), version=batch_id + 1
            ),
            lambda: quarantine_table.write(batch_id, get_rejected_lines(batch_df)),
        )

    apply_batches(
        CUSTOMER_LINES.stream(spark, source_dir, files_per_batch), output, process_batch
    )
    return customers_table.read()


def stream_assign_segments(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Assign each incoming customer to the nearest of five fixed segments and append to ``assignments``.

    The first run fits the segments on the customer table and saves them to ``segments.json``. Centroids are
    reported in unscaled units. Lines with a missing feature value are not assigned a segment.
    """
    output = OutputFolder(spark, output_dir)

    def fit_model() -> dict:
        return fit_customer_segments(CUSTOMERS.read(spark, source_dir)).to_json()

    segments = Segments.from_json(
        files.load_or_compute_json(spark, output.path("segments.json"), fit_model)
    )
    stream_df = get_accepted_lines(
        CUSTOMER_LINES.stream(spark, source_dir, files_per_batch)
    )
    centroid_cols = (
        segments.centre(col("cluster"), name).alias(f"centre_{name}")
        for name in MEASURES
    )
    clustered_df = segments.assign(stream_df, distance="squared_distance")
    assignments_df = clustered_df.select(
        "line_id", CUSTOMER_KEY, "cluster", *centroid_cols, "squared_distance"
    )
    return append_batches(assignments_df, output, "assignments")
