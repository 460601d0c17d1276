"""Deterministic, hash-based random splits with exact sizes.

Rows are logically ordered by the MD5 digest of ``<seed>:<key>``, and each holdout set takes the next
contiguous range. The table is never sorted or shuffled: counting digests by increasingly long prefixes
(radix selection) finds each set's boundary row, and rows are then assigned by comparison with those
boundaries. The split depends only on the keys and the seed.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, md5, struct, substring, when

from fenceline.functions.columns import column

# Default seed and split names.
SEED = 333
TRAIN = "train"
VALIDATE = "validate"
TEST = "test"

# Each fraction applies to the rows remaining after the preceding holdout sets. Sizes are rounded up.
HOLDOUT = {TEST: 0.2}
THREE_WAY = {TEST: 0.2, VALIDATE: 0.25}

# Each pass extends the prefix by three hex digits, narrowing the search by a factor of 4096.
_DIGITS_PER_PASS = 3
_DIGEST_LENGTH = 32
_FEW_ROWS = 16**_DIGITS_PER_PASS


def _hash_key(key: str, seed: int) -> Column:
    return md5(concat_ws(":", lit(str(seed)), column(key).cast("string")))


@dataclass(frozen=True)
class Split:
    """A fitted split: the set ``sizes``, and the digest and key of the last row of each non-empty holdout set."""

    key: str
    key_type: str
    seed: int
    sizes: dict[str, int]
    last_rows: dict[str, tuple[str, Any]]

    @property
    def total(self) -> int:
        return sum(self.sizes.values())

    def label(self) -> Column:
        """Return the name of the split that each row belongs to."""
        sort_key = struct(
            _hash_key(self.key, self.seed).alias("digest"),
            column(self.key).alias("key"),
        )
        label = lit(TRAIN)
        for name, (digest, key) in reversed(self.last_rows.items()):
            upper_bound = struct(
                lit(digest).alias("digest"), lit(key).cast(self.key_type).alias("key")
            )
            label = when(sort_key <= upper_bound, name).otherwise(label)
        return label

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``split`` column with each row's split name."""
        return df.withColumn("split", self.label())


def fit_split(
    df: DataFrame,
    key: str,
    holdout_fractions: Mapping[str, float] = THREE_WAY,
    seed: int = SEED,
) -> Split:
    """Compute the boundaries of the holdout sets and the training set. ``key`` must be unique and non-null."""
    if not all(0 <= fraction <= 1 for fraction in holdout_fractions.values()):
        raise ValueError(f"Shares must lie between 0 and 1, got {holdout_fractions}.")
    hashed_df = df.select(
        _hash_key(key, seed).alias("digest"), column(key).alias("key")
    )
    prefix_counts = _count_hash_prefixes(hashed_df, _DIGITS_PER_PASS)

    total = remaining = sum(count for _, count in prefix_counts)
    sizes, boundary_buckets = {}, {}
    for name, fraction in holdout_fractions.items():
        sizes[name] = math.ceil(Fraction(str(fraction)) * remaining)
        remaining -= sizes[name]
        if sizes[name]:
            boundary_buckets[name] = _Stretch(
                "", total, total - remaining - 1
            ).narrowed(prefix_counts)
    return Split(
        key,
        dict(df.dtypes)[key],
        seed,
        {**sizes, TRAIN: remaining},
        _find_boundary_rows(hashed_df, boundary_buckets),
    )


def split_rows(
    df: DataFrame,
    key: str,
    holdout_fractions: Mapping[str, float] = THREE_WAY,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: by default 60% train, 20% validate and 20% test."""
    return fit_split(df, key, holdout_fractions, seed).transform(df)


def select_split(df: DataFrame, name: str) -> DataFrame:
    """Filter to the named split and drop the ``split`` column."""
    return df.filter(col("split") == name).drop("split")


@dataclass(frozen=True)
class _Stretch:
    """A bucket of ``size`` rows whose digests start with ``prefix``, with the target row at ``offset``."""

    prefix: str
    size: int
    offset: int

    def narrowed(self, prefix_counts: list[tuple[str, int]]) -> "_Stretch":
        offset = self.offset
        for prefix, count in prefix_counts:
            if prefix.startswith(self.prefix):
                if offset < count:
                    return _Stretch(prefix, count, offset)
                offset -= count
        raise RuntimeError("The rows changed while they were being split.")


def _count_hash_prefixes(hashed_df: DataFrame, length: int) -> list[tuple[str, int]]:
    return sorted(hashed_df.groupBy(substring("digest", 1, length)).count().collect())


def _find_boundary_rows(
    hashed_df: DataFrame, buckets: dict[str, _Stretch]
) -> dict[str, tuple[str, Any]]:
    """Return the digest and key of the target row in each prefix bucket."""
    if not buckets:
        return {}
    for length in range(_DIGITS_PER_PASS, _DIGEST_LENGTH, _DIGITS_PER_PASS):
        candidates_df = hashed_df.filter(
            substring("digest", 1, length).isin(
                [bucket.prefix for bucket in buckets.values()]
            )
        )
        if all(bucket.size <= _FEW_ROWS for bucket in buckets.values()):
            sorted_rows = sorted(map(tuple, candidates_df.collect()))
            return {
                name: [row for row in sorted_rows if row[0].startswith(bucket.prefix)][
                    bucket.offset
                ]
                for name, bucket in buckets.items()
            }
        prefix_counts = _count_hash_prefixes(candidates_df, length + _DIGITS_PER_PASS)
        buckets = {
            name: bucket.narrowed(prefix_counts) for name, bucket in buckets.items()
        }
    raise ValueError("Rows cannot be split exactly by a key that repeats.")
