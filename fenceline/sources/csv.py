"""A reader for external CSV files, round-trip-safe CSV folder I/O, and a CSV-backed cache."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_and,
    bool_or,
    col,
    concat,
    concat_ws,
    expr,
    input_file_name,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from fenceline.functions.columns import constant_array, quote_identifier
from fenceline.functions.missing import nan_to_null
from fenceline.sources import files
from fenceline.sources.versioned import NO_VERSION, VersionedTable

# Use RFC 4180 quoting and preserve whitespace. By default, Spark escapes with a backslash and trims on write.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    # If unset, this defaults to the NUL character, which the reader then drops from fields containing a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_OPTIONS = {**_CSV_OPTIONS, "lineSep": "\n", "mode": "FAILFAST"}

# Regex patterns for type inference, narrowest type first.
_TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]++",
    "double": r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|Infinity)",
    "boolean": "(?i:true|false)",
}

# A multiline CSV file is not splittable and is read by a single task, so cap the file size.
_ROWS_PER_FILE = 500_000

# The files are not splittable anyway, so gzip costs no parallelism. Higher levels are much slower for little gain.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def write_csv(df: DataFrame, folder: str, compress: bool = False) -> None:
    """Write a CSV folder with headers, overwriting any previous output.

    Nulls, NaNs and empty strings are all written as empty fields. With ``compress``, the files are ``.csv.gz``.
    """
    files.require_replaceable(df.sparkSession, folder)
    writer = (
        nan_to_null(df)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", _ROWS_PER_FILE)
    )
    writer.options(**(_GZIP_OPTIONS if compress else {})).csv(
        folder, lineSep="\n", nullValue="", emptyValue="", **_CSV_OPTIONS
    )


def read_written_csv(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_csv` in one pass. A malformed record or header mismatch fails the job."""
    return spark.read.csv(
        folder, schema, enforceSchema=False, multiLine=True, **_STRICT_OPTIONS
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    key: str | None = None,
    multi_line: bool = True,
    empty_type: str = "string",
) -> DataFrame:
    """Read external CSV files that share a header. Empty fields become null; a malformed record fails the job.

    Both LF and CRLF line endings are supported. Line breaks inside quotes are preserved, except that a value in the
    last column cannot end in a carriage return. Blank lines after the header are skipped. If no field contains a
    line break, ``multi_line=False`` lets Spark split a large file across tasks.

    A first pass validates the headers and, if no ``schema`` is given, scans all values to infer each column's type as
    ``bigint``, ``double``, ``boolean`` or ``string``. All-null columns get ``empty_type``. Unnamed columns are named
    ``_c<position>``. The ``key`` column, if given, is moved to the front.
    """
    options = {**_STRICT_OPTIONS, "multiLine": multi_line}
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    width = len(schema or spark.read.csv(path, **options).columns)
    read_fields = partial(_read_string_fields, spark, path, width, **options)

    header = schema.names if schema else list(read_fields(header=False).first())
    column_names = [name or f"_c{i}" for i, name in enumerate(header)]
    inferred_types = [
        data_type or empty_type
        for data_type in _validate_and_infer_types(read_fields(header=False), header)
    ]
    data_types = [field.dataType for field in schema] if schema else inferred_types
    df = (
        read_fields(header=True)
        .select(
            *(col(f"_{i}").cast(data_type) for i, data_type in enumerate(data_types))
        )
        .toDF(*column_names)
    )
    return (
        df
        if key is None
        else df.select(
            quote_identifier(key),
            *(quote_identifier(name) for name in column_names if name != key),
        )
    )


def _read_string_fields(
    spark: SparkSession, path: str, width: int, **options: str | bool
) -> DataFrame:
    """Read all fields as strings, in columns named by position.

    Spark's built-in CRLF handling would also rewrite line breaks inside quotes, so records are split on LF instead.
    This leaves a carriage return to strip at the end of the last field, and as the only field of a blank line.
    """
    column_names = [f"_{i}" for i in range(width)]
    schema_ddl = ", ".join(f"{name} string" for name in [*column_names, "malformed"])
    raw_df = spark.read.csv(
        path,
        schema_ddl,
        **{**options, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed"},
    )
    is_malformed = col("malformed").isNotNull()
    is_blank = (concat_ws(",", *column_names) == "\r") & (
        is_malformed | lit(width == 1)
    )
    malformed_error = raise_error(
        concat(lit(f"Malformed record in {path}: "), "malformed")
    )
    records_df = raw_df.filter(
        when(is_blank, False).when(is_malformed, malformed_error).otherwise(True)
    ).select(*column_names)
    return records_df.withColumn(
        column_names[-1], nullif(regexp_replace(column_names[-1], r"\r\z", ""), lit(""))
    )


def _validate_and_infer_types(
    records_df: DataFrame, header: Sequence[str | None]
) -> list[str | None]:
    """Check that every file has the header, and return the narrowest type for each column (None if all null).

    ``records_df`` must include the header rows.
    """
    is_header = array(*records_df.columns) == constant_array(header, "string")

    def build_type_mask(value: Column) -> Column:
        type_matches = (
            value.rlike(rf"\A(?:{pattern})\z") & value.try_cast(data_type).isNotNull()
            for data_type, pattern in _TYPE_PATTERNS.items()
        )
        mask = sum(
            is_match.cast("int") * (1 << bit)
            for bit, is_match in enumerate(type_matches)
        )
        return when(~is_header & value.isNotNull(), mask)

    file_stats_df = (
        records_df.withColumn("file", input_file_name())
        .groupBy("file")
        .agg(
            bool_or(is_header).alias("has_header"),
            *(
                bit_and(build_type_mask(col(name))).alias(name)
                for name in records_df.columns
            ),
        )
    )
    invalid_file, *type_masks = file_stats_df.agg(
        expr("min(if(has_header, NULL, file))"), *map(bit_and, records_df.columns)
    ).first()
    if invalid_file:
        raise ValueError(f"{invalid_file} does not have the header {header}.")
    return [
        (
            None
            if mask is None
            else next(
                (
                    data_type
                    for bit, data_type in enumerate(_TYPE_PATTERNS)
                    if mask >> bit & 1
                ),
                "string",
            )
        )
        for mask in type_masks
    ]


@dataclass(frozen=True)
class CacheResult:
    """The cached rows and whether the lookup was a cache hit."""

    rows: DataFrame
    hit: bool


def load_cached_csv(
    spark: SparkSession,
    folder: str,
    schema: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
    compress: bool = False,
) -> CacheResult:
    """Load the latest committed CSV version in a folder, or ``build`` a new one if it is missing or incomplete.

    The cache never expires. ``refresh`` writes a new version alongside the old one, which stays in use if that fails.
    Rows are always read back from the files, so cache hits and misses return the same values.
    ``compress`` applies only to new versions; an existing version is used whether or not it is compressed.
    """
    table = VersionedTable(spark, folder, schema)
    latest_version = table.newest()
    is_cache_hit = (
        not refresh
        and latest_version != NO_VERSION
        and not files.find_missing_files(spark, table.path(latest_version))
    )
    path = table.path(latest_version if is_cache_hit else table.unused())
    if not is_cache_hit:
        write_csv(build(), path, compress)
        files.commit(spark, path)
    return CacheResult(read_written_csv(spark, path, schema), is_cache_hit)
