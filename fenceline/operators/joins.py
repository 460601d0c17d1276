"""Join helpers that check table size before broadcasting and mitigate skew from hot keys."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from fenceline.functions.columns import column, constant_array, quote_identifier

# Lookup tables up to this stored size are broadcast regardless of the session's broadcast threshold.
LOOKUP_BROADCAST_BYTES = 1 << 20

# A key is hot if sampling estimates at least this many rows. The list is capped at the top 1,000 keys,
# since no key outside those can hold more than 0.1% of the rows. Other keys are joined without salting.
HOT_KEY_ROWS = 1_000
_MOST_HOT_KEYS = 1_000
_SAMPLE_FRACTION = 0.01

# All hot keys share this salt budget, which limits row replication on the other side of the join.
_SALTS_PER_SHUFFLE_PARTITION = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is based on its file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_in_memory(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the DataFrame's rows take at most ``max_bytes`` in memory.

    Compression makes Spark's estimate several times too low, so an estimate within the limit is verified by a scan.
    """
    if estimate_size_bytes(df) > max_bytes:
        return False
    fixed_width_types = (NumericType, BooleanType, DateType, TimestampType)
    variable_width_columns = (
        column(field.name).cast("string")
        for field in df.schema
        if not isinstance(field.dataType, fixed_width_types)
    )
    row_bytes = sum(
        (zeroifnull(octet_length(col)) for col in variable_width_columns),
        lit(8 * (len(df.columns) + 1)),
    )
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= max_bytes


def join_lookups(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join each lookup table on its key. Rows with a null or unmatched key get nulls in the lookup columns.

    Lookups too large to broadcast use a shuffle join and rely on adaptive query execution to handle skew.
    """
    for key, lookup_df in lookups.items():
        is_small = estimate_size_bytes(lookup_df) <= LOOKUP_BROADCAST_BYTES
        df = df.join(broadcast(lookup_df) if is_small else lookup_df, key, "left")
    return df


def _find_hot_key_shares(df: DataFrame, key_hash: Column) -> dict[int, float]:
    """Map each hot key's hash to its share of all hot-key rows, most frequent first."""
    counts_df = (
        df.select(key_hash.alias("hash"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys_df = counts_df.filter(F.col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION)
    hot_key_counts = dict(
        hot_keys_df.orderBy(desc("count")).limit(_MOST_HOT_KEYS).collect()
    )
    return {
        hash_value: count / sum(hot_key_counts.values())
        for hash_value, count in hot_key_counts.items()
    }


def join_many_to_one(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join ``df``, which may be arbitrarily skewed, to ``lookup_df``, which has one row per key.

    ``lookup_df`` is broadcast if it fits the session's broadcast threshold. Otherwise hot keys are salted
    across many tasks and their lookup rows are replicated for each salt. The salt hashes the row and its
    input partition id, so even duplicate rows are spread out and task retries produce the same salts.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    if fits_in_memory(lookup_df, sql_conf.autoBroadcastJoinThreshold()):
        return df.join(broadcast(lookup_df), key)
    df = df.filter(column(key).isNotNull())
    lookup_df = lookup_df.hint("merge")
    # Cast to a common type, since equal keys of different types can hash differently.
    key_hash = xxhash64(column(key).try_cast(df.schema[key].dataType.simpleString()))
    hot_key_shares = _find_hot_key_shares(df, key_hash)
    if not hot_key_shares:
        return df.join(lookup_df, key)

    total_salts = _SALTS_PER_SHUFFLE_PARTITION * sql_conf.numShufflePartitions()
    num_salts_by_hash = map_from_arrays(
        constant_array(hot_key_shares, "bigint"),
        constant_array(
            (math.ceil(share * total_salts) for share in hot_key_shares.values()), "int"
        ),
    )
    num_salts = coalesce(
        when(key_hash.isin(list(hot_key_shares)), num_salts_by_hash[key_hash]), lit(1)
    )
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), "*"), num_salts)
    )
    salt_values = sequence(lit(0), num_salts - 1)
    return salted_df.join(
        lookup_df.withColumn("_salt", explode(salt_values)), [key, "_salt"]
    ).drop("_salt")


def full_outer_join(
    left: DataFrame, right: DataFrame, key: str, right_prefix: str = ""
) -> DataFrame:
    """Full-outer-join two DataFrames that each have one row per key.

    ``in_left`` and ``in_right`` flag which sides contain the key. Columns from an unmatched side are null.
    """
    value_columns = [name for name in right.columns if name != key]
    right = right.select(
        quote_identifier(key),
        *(column(name).alias(right_prefix + name) for name in value_columns),
    )
    joined_df = left.withColumn("in_left", lit(True)).join(
        right.withColumn("in_right", lit(True)), key, "full"
    )
    return joined_df.withColumns(
        {flag: F.col(flag).isNotNull() for flag in ("in_left", "in_right")}
    )
