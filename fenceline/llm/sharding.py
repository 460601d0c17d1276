"""Shards of nearly equal size that keep groups of rows together, with built-in functions only.

The groups are ordered by a 64-bit key and cut into contiguous shards so that the largest is as small as it
can be: a binary search finds the smallest capacity with which a greedy fill needs no more shards than there are.

The groups are never collected. The search runs on the sizes of key ranges, and lets a shard end anywhere
within a range of several groups, which can only understate the capacity. The ranges in which shards ended are
then divided further. Once every shard ends between two groups, the bound is reached and so is the optimum.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    struct,
)

from fenceline.functions.columns import column, constant_array, quote_identifier
from fenceline.operators.ordering import with_global_row_number
from fenceline.sources.workspace import intermediate_tables

# A range is divided into about this many parts at most, and into its groups if it has no more rows than this.
# So a pass collects no more than this many sizes per shard.
FAN_OUT = 1024


class _KeyRange(NamedTuple):
    """The groups with keys from ``low`` to ``high``: a single one if the two are equal."""

    low: int
    high: int
    size: int
    rows: int


def assign_shards(
    df: DataFrame,
    shards: int,
    size: str,
    group_key: str,
    order_by: Sequence[str] = (),
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, both from 0. The result lies in that order.

    Rows with the same integer ``group_key``, such as a hash of their text, share a shard. Slots follow the key
    and then ``order_by``; repeated rows get a slot each. A group too large for an even share has a shard to
    itself, and the others are balanced without it. Shards stay empty only if there are fewer groups than shards.
    A null or negative ``size`` and a null key count as 0. Columns named ``shard`` or ``slot`` are replaced.
    An empty table gives no rows. ``df`` is read three times.
    """
    if shards < 1 or fan_out < 2:
        raise ValueError(
            "Sharding needs at least one shard and a fan-out of at least two."
        )
    key = coalesce(column(group_key).cast("bigint"), lit(0))
    with intermediate_tables(df.sparkSession) as store:
        sizes = store(
            df.select(
                key.alias("key"),
                greatest(column(size).cast("bigint"), lit(0)).alias("size"),
            )
        )
        contents = _plan_balanced_shards(sizes, shards, fan_out)

    rows = df.select(
        key.alias("key"), struct(*map(quote_identifier, df.columns)).alias("row")
    )
    numbered = with_global_row_number(
        rows, ["key", *(col("row")[name] for name in order_by)]
    )
    shard = _find_range_index([ranges[0].low for ranges in contents])
    first_ordinals = accumulate(
        (sum(each.rows for each in ranges) for ranges in contents), initial=1
    )
    slot = col("ordinal") - get(constant_array(first_ordinals, "bigint"), shard)
    return numbered.select(
        col("row").withField("shard", shard).withField("slot", slot).alias("row")
    ).select("row.*")


def write_shards(placed: DataFrame, folder: str) -> None:
    """Store the result of :func:`assign_shards` in a new folder, with one of Parquet files per shard.

    No row moves again. Read in the order of their names, a shard's files give its rows by slot.
    """
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _plan_balanced_shards(
    sizes: DataFrame, shards: int, fan_out: int
) -> list[list[_KeyRange]]:
    """The key ranges that make up each shard."""
    ranges = _collect_range_stats(sizes, lit(True))
    while True:
        ends = list(accumulate((each.size for each in ranges), initial=0))
        capacity = bisect_left(
            range(ends[-1] + 1),
            True,
            key=lambda tried: _fill_shards_greedily(ranges, ends, tried, shards)[-1]
            == ends[-1],
        )
        cuts = _fill_shards_greedily(ranges, ends, capacity, shards)
        unclear = {bisect_right(ends, cut) - 1 for cut in set(cuts).difference(ends)}
        if len(ranges) < shards:
            unclear.update(at for at, each in enumerate(ranges) if each.low < each.high)
        if not unclear:
            return _split_into_shards(
                ranges, [bisect_right(ends, cut) - 1 for cut in cuts]
            )
        parts = _subdivide_ranges(
            sizes, [ranges[at] for at in sorted(unclear)], fan_out
        )
        ranges = sorted(
            [*parts, *(each for at, each in enumerate(ranges) if at not in unclear)]
        )


def _fill_shards_greedily(
    ranges: Sequence[_KeyRange], ends: Sequence[int], capacity: int, shards: int
) -> list[int]:
    """How much has been placed after each shard is filled greedily. A shard takes one group however large."""
    placed, cuts = 0, []
    for _ in range(shards):
        limit = min(placed + max(capacity, 1), ends[-1])
        at = bisect_right(ends, limit) - 1
        if at < len(ranges) and ranges[at].low == ranges[at].high:
            limit = ends[at] if ends[at] > placed else ends[at + 1]
        placed = limit
        cuts.append(placed)
    return cuts


def _split_into_shards(
    ranges: list[_KeyRange], stops: Sequence[int]
) -> list[list[_KeyRange]]:
    """Cut at the stops, or earlier where a later shard would otherwise get nothing."""
    contents, start = [], 0
    for later_shards, stop in zip(reversed(range(len(stops))), stops, strict=True):
        stop = max(start + 1, min(stop, len(ranges) - later_shards))
        contents.append(ranges[start:stop])
        start = stop
    return [each for each in contents if each]


def _subdivide_ranges(
    sizes: DataFrame, ranges: Sequence[_KeyRange], fan_out: int
) -> list[_KeyRange]:
    """Measure the parts of some ranges in one pass. Parts are made about small enough to be listed next time."""

    def shift_of(whole: _KeyRange) -> int:
        if whole.rows <= fan_out:
            return 0
        bits = math.ceil(math.log2(min(fan_out, 2 * whole.rows / fan_out)))
        return max(0, (whole.high - whole.low).bit_length() - bits)

    at = _find_range_index([each.low for each in ranges])
    high = get(constant_array((each.high for each in ranges), "bigint"), at)
    shift = get(constant_array(map(shift_of, ranges), "int"), at)
    inside = sizes.filter(col("key").between(ranges[0].low, high))
    return _collect_range_stats(
        inside, struct(at, call_function("shiftright", col("key"), shift))
    )


def _collect_range_stats(sizes: DataFrame, part: Column) -> list[_KeyRange]:
    measures = struct(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    return [
        _KeyRange(*row[-1])
        for row in sizes.groupBy(part.alias("part")).agg(measures).collect()
    ]


def _find_range_index(bounds: Sequence[int]) -> Column:
    """The position of the last ascending bound that ``key`` reaches, or 0, by a balanced tree of comparisons."""

    def search(first: int, last: int) -> str:
        if first >= last:
            return str(first)
        middle = (first + last + 1) // 2
        return f"if(key < {bounds[middle]}L, {search(first, middle - 1)}, {search(middle, last)})"

    return expr(search(0, len(bounds) - 1))
