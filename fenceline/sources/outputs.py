"""The output folder that a job writes its tables and reports to."""

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fenceline.sources import files
from fenceline.sources.workspace import make_scratch_folder

log = logging.getLogger(__name__)


class OutputFolder:
    """Named outputs under one folder. A rerun overwrites each output and leaves other files untouched.

    If ``folder`` is omitted, outputs go to a shared scratch folder that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else make_scratch_folder(spark, "output")

    def path(self, name: str) -> str:
        return files.join_path(self.folder, name)

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table as Parquet and return a DataFrame that reads it back."""
        files.require_replaceable(self.spark, self.path(name))
        df.write.parquet(self.path(name), mode="overwrite", partitionBy=partition_by)
        written_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return written_df.to(df.schema.toNullable()) if partition_by else written_df

    def save(self, name: str, content: Any) -> str:
        """Save a small artifact, such as a fitted model, as ``<name>.json`` and return the file's path."""
        path = self.path(f"{name}.json")
        files.write_json(self.spark, path, content)
        return path

    def report(self, name: str, metrics: dict[str, Any]) -> None:
        """Save metrics as JSON and log them."""
        self.save(name, metrics)
        log.info("%s: %s", name, metrics)
