"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is stored there outlives any executor, so a lost one never sends a job back to its sources.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fenceline.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = Lock()
_earlier_cleanups = WeakKeyDictionary()

# Writes a DataFrame, with optional Parquet writer options, and returns a DataFrame that reads it back.
Materializer = Callable[..., DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = files.make_temporary_folder(spark, tempfile.gettempdir(), "fenceline")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return files.make_temporary_folder(spark, get_shared_folder(spark), label)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, so later passes avoid recomputation and benefit from column pruning."""
    return _materialize_in(make_scratch_folder(df.sparkSession, "table"), df)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits.

    Inside the context Spark also deletes each step's shuffle files as soon as the step finishes, so a
    multi-step job only needs enough disk space for its largest step.
    """
    with _shuffle_cleanup(spark), files.temporary_folder(
        spark, get_shared_folder(spark), "steps"
    ) as folder:
        yield partial(_materialize_in, folder)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. Concurrent contexts may exit in any order; the last one restores the setting."""
    with _cleanup_lock:
        _earlier_cleanups.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, _earlier_cleanups[spark].pop())


def _materialize_in(parent: str, df: DataFrame, **options: str) -> DataFrame:
    folder = files.join_path(parent, f"rows-{uuid.uuid4().hex}")
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as computed statistics.

    Converting through Arrow produces a relation of known size that can be read without a Python worker.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
