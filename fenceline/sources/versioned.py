"""Versioned Parquet tables that remain readable during writes.

Each version is written to its own numbered folder and becomes visible only once committed. An interrupted
write therefore leaves the table unchanged. Reading a version that has lost a committed file raises an error.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fenceline.sources import files
from fenceline.sources.workspace import create_local_df

# Tells the merge function which version each row came from.
VERSION_COLUMN = "_version"

NO_VERSION = -1
_FOLDER_PREFIX = "version="


class VersionedTable:
    """Numbered versions of a table, sharing one schema and stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str, ddl: str):
        self.spark = spark
        self.folder = folder
        self.ddl = ddl

    def path(self, version: int) -> str:
        return files.join_path(self.folder, f"{_FOLDER_PREFIX}{version}")

    def _begun(self) -> list[int]:
        names = (
            name
            for name in files.list_names(self.spark, self.folder)
            if name.startswith(_FOLDER_PREFIX)
        )
        return sorted(
            (int(name.removeprefix(_FOLDER_PREFIX)) for name in names), reverse=True
        )

    def unused(self) -> int:
        """Return the next version number, higher than all existing versions, committed or not."""
        return max(self._begun(), default=NO_VERSION) + 1

    def newest_first(self) -> Iterator[int]:
        """Iterate over the committed version numbers in descending order."""
        return (
            version
            for version in self._begun()
            if files.is_committed(self.spark, self.path(version))
        )

    def newest(self) -> int:
        return next(self.newest_first(), NO_VERSION)

    def write(self, version: int, df: DataFrame) -> None:
        """Write and commit a version. Does nothing if a previous attempt already committed it."""
        if not files.is_committed(self.spark, self.path(version)):
            df.write.parquet(self.path(version), mode="overwrite")
            files.commit(self.spark, self.path(version))

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. The table is empty before the first write."""
        version = self.newest() if version is None else version
        if version == NO_VERSION:
            return create_local_df(self.spark, [], self.ddl)
        if missing_files := files.find_missing_files(self.spark, self.path(version)):
            raise FileNotFoundError(
                f"{self.path(version)} has lost {missing_files[0]}."
            )
        return self.spark.read.schema(self.ddl).parquet(self.path(version))


class UpsertTable:
    """A single-writer, merge-on-read table whose upsert cost scales with batch size rather than table size.

    Each batch is stored as a delta and merged at read time. Once ``max_pending`` deltas accumulate, they
    are compacted into a new base version. Older folders are then no longer read and can be deleted.

    ``merge`` takes rows with the table's schema plus :data:`VERSION_COLUMN` and returns one row per key.
    Its result must be the same whether or not some of the earlier rows were already merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ddl: str,
        merge: Callable[[DataFrame], DataFrame],
        max_pending: int = 16,
    ):
        self._bases = VersionedTable(spark, files.join_path(folder, "base"), ddl)
        self._changes = VersionedTable(spark, files.join_path(folder, "changes"), ddl)
        self._merge = merge
        self._max_pending = max_pending

    def version(self) -> int:
        """Return the version of the latest upsert."""
        return max(self._bases.newest(), self._changes.newest())

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert a batch with one row per key. A ``version`` at or below the current one is ignored."""
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        self._changes.write(version, df)
        if len(self._pending(self._bases.newest())) >= self._max_pending:
            self._bases.write(version, self.read())

    def read(self) -> DataFrame:
        """Return the current state of the table, with one row per key."""
        base_version = self._bases.newest()
        dfs_by_version = {
            version: self._changes.read(version)
            for version in self._pending(base_version)
        }
        if base_version != NO_VERSION or not dfs_by_version:
            dfs_by_version[base_version] = self._bases.read(base_version)
        if len(dfs_by_version) == 1:
            return next(iter(dfs_by_version.values()))
        versioned_dfs = (
            df.withColumn(VERSION_COLUMN, lit(version))
            for version, df in dfs_by_version.items()
        )
        return self._merge(reduce(DataFrame.unionByName, versioned_dfs))

    def _pending(self, base_version: int) -> list[int]:
        return list(
            takewhile(
                lambda version: version > base_version, self._changes.newest_first()
            )
        )
