"""Hadoop file system helpers for operations that DataFrame readers and writers do not provide."""

import json
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Spark writes the success marker to an output folder after the last task commits, unless markers are disabled.
# The commit record is this library's own manifest of a folder's data files.
_SUCCESS_MARKER = "_SUCCESS"
COMMIT_RECORD = "_committed.json"

# Name prefixes of Spark output (data files, markers, checksums, staging folders) and of partition directories.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-\d|_SUCCESS|_committed|_(common_)?metadata|_temporary|__magic|spark-staging-)"
)
_PARTITION_DIR_PATTERN = re.compile(r"\w+=")


def join_path(folder: str, *names: str) -> str:
    """Join path components onto a folder path."""
    return posixpath.join(str(folder), *names)


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and host, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size and modification time."""
    fs, hadoop_path = _resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def commit(spark: SparkSession, folder: str) -> None:
    """Mark a write to the folder as complete with a commit record that lists its data files."""
    load_or_compute_json(
        spark,
        join_path(folder, COMMIT_RECORD),
        lambda: sorted(_list_data_files(spark, folder)),
    )


def is_committed(spark: SparkSession, folder: str) -> bool:
    return any(
        exists(spark, join_path(folder, name))
        for name in (COMMIT_RECORD, _SUCCESS_MARKER)
    )


def find_missing_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the files listed in a folder's commit record that no longer exist."""
    record_path = join_path(folder, COMMIT_RECORD)
    return (
        sorted(set(read_json(spark, record_path)) - _list_data_files(spark, folder))
        if exists(spark, record_path)
        else []
    )


def _list_data_files(spark: SparkSession, folder: str) -> set[str]:
    return {
        name for name in list_names(spark, folder) if not name.startswith(("_", "."))
    }


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if an overwrite would delete anything other than complete or partial Spark output.

    A single unrelated file in the folder, or in any of its partitions, blocks the whole overwrite.
    """
    if exists(spark, folder) and is_file(spark, folder):
        raise FileExistsError(f"{folder} is a file, and is not replaced.")
    for name in list_names(spark, folder):
        if _PARTITION_DIR_PATTERN.match(name):
            require_replaceable(spark, join_path(folder, name))
        elif not _SPARK_OUTPUT_PATTERN.match(name):
            raise FileExistsError(
                f"{folder} holds {name}, which is no Spark output, and is not replaced."
            )


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    folder = join_path(parent, f"{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it when the context exits."""
    folder = make_temporary_folder(spark, parent, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def load_or_compute_json(
    spark: SparkSession, path: str, compute: Callable[[], Any]
) -> Any:
    """Load the JSON document at ``path``, computing and writing it first if it does not exist.

    The document is written to a temporary file and then renamed, so a restart never reads a partial write.
    """
    if not exists(spark, path):
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        write_json(spark, temp_path, compute())
        fs, hadoop_path = _resolve_path(spark, path)
        fs.rename(_resolve_path(spark, temp_path)[1], hadoop_path)
    return read_json(spark, path)
