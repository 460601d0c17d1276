"""Exact column quantiles, computed without a full sort.

Spark's ``percentile`` collects every distinct value in one task. Instead, the first pass builds a histogram
of all columns with logarithmic buckets, and the last pass sorts only the buckets that contain a target rank.
Intermediate passes subdivide those buckets while they are still large. Two passes are typically enough for
the quartiles of about fifty million rows, and each extra pass handles several thousand times as many.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fenceline.functions.columns import combine_sql_terms, quote_identifier
from fenceline.operators.reshape import stack_numeric_columns

QUARTILES = (0.25, 0.5, 0.75)

# Resolution is the number of buckets per unit of natural log. It is always a power of two, so that buckets nest.
# The initial buckets are 1.6% wide, and the finest contain at most 8192 distinct doubles.
_FIRST_RESOLUTION = 1 << 6
_FINEST_RESOLUTION = 1 << 40

# A pass splits each unresolved bucket into the same number of sub-buckets, collecting at most about this many in total.
_PARTS_PER_PASS = 1 << 14
_FEWEST_PARTS, _MOST_PARTS = 64, 4096

# Unresolved buckets are sorted once each fits in a task and sorting them all is cheaper than another pass:
# they contain a small fraction of the values, or a small absolute number.
_SORTABLE_SIZE = 1_000_000
_CHEAP_SHARE, _CHEAP_TOTAL = 0.1, 200_000


@dataclass(frozen=True)
class Distribution:
    """A column's count ``n``, mean, sample standard deviation and quantiles. Undefined statistics are None."""

    n: int
    mean: float | None
    std: float | None
    quantiles: tuple[float | None, ...]


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` values from ``low`` to ``high``. ``start`` is the zero-based rank of the first."""

    column: str
    start: int
    number: int
    size: int
    low: float
    high: float
    mean: float
    variance: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at a zero-based column rank in this bucket if its min and max determine it, else None."""
        if rank == self.start or self.low == self.high:
            return self.low
        return self.high if rank == self.start + self.size - 1 else None


# A column name and a zero-based rank among its sorted values.
_RankTarget = tuple[str, int]


def compute_exact_distributions(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> dict[str, Distribution]:
    """Compute each column's distribution, with quantiles linearly interpolated at the zero-based rank (n - 1) * p."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(
            f"Probabilities must lie between 0 and 1, got {probabilities}."
        )

    moments, exact_ranks, target_buckets = {}, {}, {}
    for position, bucket_stats in _aggregate_sub_buckets(
        stack_numeric_columns(df, columns),
        "position",
        _bucket_index_sql(_FIRST_RESOLUTION),
    ).items():
        name = columns[position]
        buckets = _build_ordered_buckets(name, 0, bucket_stats)
        n, *_ = moments[name] = _compute_moments(buckets)
        exact_ranks[name] = [(n - 1) * Fraction(str(p)) for p in probabilities]
        for rank in {
            *map(math.floor, exact_ranks[name]),
            *map(math.ceil, exact_ranks[name]),
        }:
            target_buckets[name, rank] = _find_bucket_for_rank(buckets, rank)
    value_count = sum(n for n, _, _ in moments.values())
    rank_values = _find_values_at_ranks(
        df, target_buckets, cheap_to_sort=max(_CHEAP_SHARE * value_count, _CHEAP_TOTAL)
    )

    def interpolate(name: str, rank: Fraction) -> float:
        lower = rank_values[name, math.floor(rank)]
        upper = rank_values[name, math.ceil(rank)]
        return lower if lower == upper else lower + (upper - lower) * float(rank % 1)

    def build_distribution(name: str) -> Distribution:
        if name not in moments:
            return Distribution(0, None, None, (None,) * len(probabilities))
        return Distribution(
            *moments[name], tuple(interpolate(name, rank) for rank in exact_ranks[name])
        )

    return {name: build_distribution(name) for name in columns}


def _compute_moments(buckets: Sequence[_Bucket]) -> tuple[int, float, float | None]:
    """Derive a column's count, mean and sample standard deviation from its first-pass buckets, with no extra scan."""
    n = sum(bucket.size for bucket in buckets)
    mean = sum(bucket.mean * (bucket.size / n) for bucket in buckets)
    sum_of_squares = sum(
        bucket.size * (bucket.variance + (bucket.mean - mean) * (bucket.mean - mean))
        for bucket in buckets
    )
    return n, mean, math.sqrt(sum_of_squares / (n - 1)) if n > 1 else None


def _find_values_at_ranks(
    df: DataFrame, target_buckets: dict[_RankTarget, _Bucket], cheap_to_sort: float
) -> dict[_RankTarget, float]:
    """Subdivide each target's bucket until its min and max determine the value or it is small enough to sort."""
    resolution, values = _FIRST_RESOLUTION, {}
    while True:
        values |= {
            (name, rank): bucket.value_at(rank)
            for (name, rank), bucket in target_buckets.items()
        }
        target_buckets = {
            target: bucket
            for target, bucket in target_buckets.items()
            if values[target] is None
        }
        if not target_buckets:
            return values
        bucket_values_df, bucket_ids = _select_bucket_values(
            df, set(target_buckets.values()), resolution
        )
        sizes = [bucket.size for bucket in bucket_ids]
        if max(sizes) <= _SORTABLE_SIZE and sum(sizes) <= cheap_to_sort:
            targets_by_location = {
                (bucket_ids[bucket], rank - bucket.start): (name, rank)
                for (name, rank), bucket in target_buckets.items()
            }
            return values | {
                targets_by_location[location]: value
                for location, value in _sort_and_pick(
                    bucket_values_df, targets_by_location
                ).items()
            }

        split_factor = min(
            max(_PARTS_PER_PASS >> (len(bucket_ids) - 1).bit_length(), _FEWEST_PARTS),
            _MOST_PARTS,
        )
        next_resolution = min(resolution * split_factor, _FINEST_RESOLUTION)
        sub_bucket_stats = _aggregate_sub_buckets(
            bucket_values_df,
            "owner",
            (
                _bucket_index_sql(next_resolution)
                if next_resolution > resolution
                else "value"
            ),
        )
        sub_buckets = {
            bucket: _build_ordered_buckets(
                bucket.column, bucket.start, sub_bucket_stats[bucket_id]
            )
            for bucket, bucket_id in bucket_ids.items()
        }
        target_buckets = {
            (name, rank): _find_bucket_for_rank(sub_buckets[bucket], rank)
            for (name, rank), bucket in target_buckets.items()
        }
        resolution = next_resolution


def _select_bucket_values(
    df: DataFrame, buckets: set[_Bucket], resolution: int
) -> tuple[DataFrame, dict[_Bucket, int]]:
    """Return the values in the given buckets, reading only their columns, and each bucket's ID in ``owner``."""
    columns = sorted({bucket.column for bucket in buckets})
    bucket_ids = {
        bucket: bucket.number * len(columns) + columns.index(bucket.column)
        for bucket in buckets
    }
    bucket_id_sql = (
        f"{_bucket_index_sql(resolution)} * {len(columns)} + position AS owner"
    )
    in_list_sql = ", ".join(f"{bucket_id}L" for bucket_id in bucket_ids.values())
    # A filter on the raw column can be pushed down to the scan, unlike one on the log-based bucket ID.
    if len(columns) == 1:
        df = df.filter(
            combine_sql_terms("OR", [_bounds_sql(bucket) for bucket in sorted(buckets)])
        )
    return (
        stack_numeric_columns(df, columns)
        .selectExpr(bucket_id_sql, "value")
        .filter(f"owner IN ({in_list_sql})"),
        bucket_ids,
    )


def _bounds_sql(bucket: _Bucket) -> str:
    name = quote_identifier(bucket.column)
    return f"{name} >= double('{bucket.low!r}') AND {name} <= double('{bucket.high!r}')"


def _sort_and_pick(
    inside: DataFrame, places: Iterable[tuple[int, int]]
) -> dict[tuple[int, int], float]:
    """Sort each bucket and return the value at each (bucket ID, zero-based offset) in ``places``, in one pass."""
    numbered_df = inside.selectExpr(
        "*", "row_number() OVER (PARTITION BY owner ORDER BY value) - 1 AS offset"
    )
    in_list_sql = ", ".join(f"({bucket_id}L, {offset})" for bucket_id, offset in places)
    return {
        (row.owner, row.offset): row.value
        for row in numbered_df.filter(f"(owner, offset) IN ({in_list_sql})").collect()
    }


def _bucket_index_sql(resolution: int) -> str:
    """Return SQL for a value's bucket index, monotonic in the value. A finite double's log is between -800 and 800."""
    return f"if(value = 0, 0, floor(signum(value) * (least(ln(abs(value)), 800) + 800) * {resolution}))"


def _aggregate_sub_buckets(
    values_df: DataFrame, parent_col: str, sub_bucket_sql: str
) -> dict[int, list[tuple]]:
    """Compute statistics for the non-empty sub-buckets of each parent (a column or a bucket) in one pass."""
    stats_df = values_df.groupBy(parent_col, expr(sub_bucket_sql)).agg(
        expr("count(*)"),
        expr("min(value)"),
        expr("max(value)"),
        expr("if(min(value) = max(value), min(value), avg(value))"),
        expr("if(min(value) = max(value), 0, var_pop(value))"),
    )
    stats_by_parent = defaultdict(list)
    for row in zip(
        *(field.to_pylist() for field in stats_df.toArrow().columns), strict=True
    ):
        stats_by_parent[row[0]].append(row[1:])
    return stats_by_parent


def _build_ordered_buckets(
    column: str, start: int, bucket_stats: Iterable[tuple]
) -> list[_Bucket]:
    buckets = []
    for stats in sorted(bucket_stats):
        buckets.append(_Bucket(column, start, *stats))
        start += buckets[-1].size
    return buckets


def _find_bucket_for_rank(buckets: Sequence[_Bucket], rank: int) -> _Bucket:
    return buckets[bisect_right(buckets, rank, key=lambda bucket: bucket.start) - 1]
