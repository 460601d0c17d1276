"""Helpers for processing batches of text with NumPy inside Spark tasks and aggregating the results."""

import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from fenceline.functions.columns import column
from fenceline.sources import files
from fenceline.sources.workspace import make_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Texts are processed in slices of about this size, so that memory usage does not depend on Spark's batch size.
# Each row adds a fixed overhead to its text length, which also bounds the number of rows per slice.
SLICE_BYTES = 1 << 19
_ROW_BYTES = 256

_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    path = files.join_path(
        make_scratch_folder(spark, "library"), f"fenceline-{uuid.uuid4().hex}.zip"
    )
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(column(text_col).cast("string")), lit(""))


def slice_by_bytes(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Return row slices of about ``target_bytes`` each. A single text is never split, regardless of its length."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff(cumulative_bytes // target_bytes, prepend=-1)
    ).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(texts)])]


def sliced(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches by the size of their ``text`` column, using :func:`slice_by_bytes`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], target_bytes)
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_text_model(
    df: DataFrame,
    text_col: str,
    model: Any,
    predict_fn: Callable[[Any, pa.Array], Sequence],
    fields: pa.StructType,
) -> Column:
    """Apply a model to a text column and return a struct column. ``predict_fn(model, texts)`` returns each field's values.

    The model is broadcast. Only the text column is sent to the Python workers, and there is no shuffle.
    """
    ship_library(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                outputs = zip(
                    predict_fn(broadcast_model.value, texts[row_slice]),
                    fields,
                    strict=True,
                )
                yield pa.StructArray.from_arrays(
                    [pa.array(values, field.type) for values, field in outputs],
                    fields=fields,
                )

    return arrow_udf(predict_batches, from_arrow_type(fields))(sanitize_text(text_col))


def with_struct_fields(
    df: DataFrame, struct: Column, fields: pa.StructType
) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct[name] for name in fields.names})


def sum_over_tasks(
    df: DataFrame, update_fn: Callable[[np.ndarray, pa.RecordBatch], None], *shape: int
) -> np.ndarray:
    """Sum an array over all rows of a DataFrame with a ``text`` column. ``update_fn(total, batch)`` adds a slice in place.

    Each task emits only the non-zero entries of its partial sum, and the driver never collects more than one array.
    """

    def compute_partial_sum(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for batch in sliced(batches):
            update_fn(total, batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": total.ravel()[nonzero_indices]}
        )

    partial_sums_df = map_batches(df, compute_partial_sum, "cell bigint, total double")
    sparse_totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    total = np.zeros(math.prod(shape))
    total[sparse_totals["cell"].to_numpy()] = sparse_totals["total"].to_numpy()
    return total.reshape(shape)


def sample_rows(df: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by the hash of ``key_col``, independently of row order.

    A pre-filter keeps about twice that many rows, so the shuffle size does not grow with the number of tasks.
    """
    hash_bucket = pmod(xxhash64(column(key_col)), lit(max(df.count(), 1)))
    return (
        df.where(hash_bucket < 2 * limit)
        .distinct()
        .orderBy(hash_bucket, column(key_col))
        .limit(limit)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
