"""Helpers for running streaming queries with the ``availableNow`` trigger, checkpointed in the job's output folder.

A run stops after processing all available data. The next run on the same folder resumes from the checkpoint,
so a scheduler can keep the results up to date by rerunning the job.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fenceline.sources.outputs import OutputFolder

# Maximum number of source files per micro-batch, which limits the work lost when a run is interrupted.
FILES_PER_BATCH = 10_000


def _run_available_now(writer: DataStreamWriter, output: OutputFolder) -> None:
    writer.option("checkpointLocation", output.path("progress")).trigger(
        availableNow=True
    ).start().awaitTermination()


def apply_batches(
    stream_df: DataFrame,
    output: OutputFolder,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each new micro-batch and its ID. The last batch may be replayed after a restart."""
    _run_available_now(stream_df.writeStream.foreachBatch(process_batch), output)


def append_batches(stream_df: DataFrame, output: OutputFolder, name: str) -> DataFrame:
    """Append new rows to a Parquet table with exactly-once semantics and return the full table."""
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", output.path(name)),
        output,
    )
    return output.spark.read.schema(stream_df.schema).parquet(output.path(name))
