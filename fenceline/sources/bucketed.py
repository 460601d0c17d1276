"""A static table bucketed by its join key, so that repeated batch joins shuffle only the batch side."""

import hashlib
import uuid
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame

from fenceline.functions.columns import quote_identifier
from fenceline.sources import files
from fenceline.sources.tables import to_ddl

# The bucket count scales with the size of the source files, from a minimum of two up to Spark's limit.
_SOURCE_BYTES_PER_BUCKET = 64 << 20
_MAX_BUCKETS = 100_000


class BucketedCopy:
    """A bucketed copy of ``source``, stored under ``folder``. The source must have one row per key.

    The copy is written on first use and reused by later runs as long as the source files are unchanged.
    """

    def __init__(self, source: DataFrame, key: str, folder: str):
        self._spark = source.sparkSession
        self._source = source
        self._key = key
        file_stats = {
            path: files.get_size_and_mtime(self._spark, unquote(path))
            for path in sorted(source.inputFiles())
        }
        self._buckets = min(
            2
            + sum(size for size, _ in file_stats.values()) // _SOURCE_BYTES_PER_BUCKET,
            _MAX_BUCKETS,
        )
        fingerprint = hashlib.sha256(
            repr((self._buckets, source.dtypes, file_stats)).encode()
        ).hexdigest()
        self._path = files.qualify_path(
            self._spark, files.join_path(folder, fingerprint[:16])
        )

    def join(self, batch_df: DataFrame) -> DataFrame:
        """Inner-join a batch that has already been reduced to one row per key."""
        return self._rows.hint("merge").join(self._in_buckets(batch_df), self._key)

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in the batch. Each task deduplicates its keys before the shuffle."""
        return self.join(batch_df.select(quote_identifier(self._key)).distinct())

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._buckets, quote_identifier(self._key))

    @cached_property
    def _rows(self) -> DataFrame:
        """Load the bucketed table, writing it first if needed.

        Spark reads bucketing metadata only from the catalog, so the table is registered just until it is resolved.
        """
        spark = self._spark
        path = self._path
        key = quote_identifier(self._key)
        table_name = f"fenceline_{uuid.uuid4().hex}"
        schema_ddl = to_ddl(dict(self._source.dtypes))
        bucket_spec = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self._buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION ?",
            [path],
        )
        try:
            if not files.is_committed(spark, path) or files.find_missing_files(
                spark, path
            ):
                self._in_buckets(self._source).write.insertInto(
                    table_name, overwrite=True
                )
                files.commit(spark, path)
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")
