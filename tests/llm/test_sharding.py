from collections import Counter, defaultdict
from functools import cache
from random import Random

import pyarrow.parquet as pq
import pytest

from fenceline.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_largest_partition_fraction, get_physical_plan, rows

ITEMS_DDL = "id bigint, bytes bigint, group bigint"


def compute_optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Return the smallest achievable maximum shard size by searching all contiguous splits."""

    @cache
    def min_max_size(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:split]), min_max_size(split, remaining_shards - 1))
            for split in range(start, len(sizes) + 1)
        )

    return min_max_size(0, num_shards)


def validate_and_sum_shard_bytes(assignments: list[tuple]) -> Counter:
    """Return total bytes per shard, asserting that groups are unsplit and ordered and that slots are contiguous."""
    shard_bytes = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_group = {}
    for _, size, group, shard, slot in assignments:
        shard_bytes[shard] += max(size or 0, 0)
        slots_by_shard[shard].append(slot)
        assert shard_by_group.setdefault(group or 0, shard) == shard
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert [shard_by_group[group] for group in sorted(shard_by_group)] == sorted(
        shard_by_group.values()
    )
    return shard_bytes


@pytest.mark.parametrize(("seed", "fan_out"), [(0, 1024), (1, 8), (2, 4)])
def test_minimizes_max_shard_size(frame, seed, fan_out):
    rng = Random(seed)
    groups = [
        -(2**63),
        2**63 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(120)),
    ]
    records = [
        (item_id, int(rng.paretovariate(1.3) * 10), rng.choice(groups))
        for item_id in range(250)
    ]
    group_sizes = [
        sum(size for _, size, item_group in records if item_group == group)
        for group in sorted(groups)
    ]
    shard_bytes = validate_and_sum_shard_bytes(
        rows(
            assign_shards(
                frame(records, ITEMS_DDL), 7, "bytes", "group", fan_out=fan_out
            )
        )
    )
    assert set(shard_bytes) == set(range(7))
    assert max(shard_bytes.values()) == compute_optimal_max_shard_size(group_sizes, 7)


def test_skewed_group_gets_own_shard_and_slots_are_assigned_in_parallel(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(9_000).selectExpr(
        "id", "10L AS bytes", "xxhash64(if(id % 3 = 0, 0, id)) AS group"
    )
    sharded_df = assign_shards(df, 11, "bytes", "group", order_by=["id"])
    *other_sizes, max_size = sorted(
        validate_and_sum_shard_bytes(rows(sharded_df)).values()
    )
    assert max_size == 30_000
    assert len(other_sizes) == 10
    assert max(other_sizes) < 7_000
    assert get_largest_partition_fraction(sharded_df) < 0.25
    assert "Python" not in get_physical_plan(sharded_df)

    write_shards(sharded_df, str(tmp_path / "shards"))
    part_files = sorted(
        (
            tmp_path / "shards" / f"shard={sharded_df.filter('id = 0').first().shard}"
        ).glob("*.parquet")
    )
    assert [
        item_id
        for path in part_files
        for item_id in pq.read_table(path)["id"].to_pylist()
    ] == list(range(0, 9_000, 3))


def test_equal_sizes_leave_no_shard_empty(frame):
    shard_bytes = validate_and_sum_shard_bytes(
        rows(
            assign_shards(
                frame([(n, 5, n) for n in range(6)], ITEMS_DDL), 5, "bytes", "group"
            )
        )
    )
    assert shard_bytes == {0: 10, 1: 5, 2: 5, 3: 5, 4: 5}


def test_handles_nulls_duplicates_and_conflicting_columns(frame):
    df = with_conflicting_columns(
        frame([(1, None, None), (None, -4, 0), (2, 9, 5), (2, 9, 5)], ITEMS_DDL), "slot"
    )
    sharded_df = assign_shards(df, 4, "bytes", "group", order_by=["id", "odd.name"])
    assert sharded_df.columns == [*df.columns, "shard"]
    assert rows(sharded_df.select("id", "shard", "slot")) == [
        (None, 0, 0),
        (1, 0, 1),
        (2, 1, 0),
        (2, 1, 1),
    ]
    assert rows(sharded_df.select("key", "ordinal", "row").distinct()) == [
        ("extra",) * 3
    ]


def test_handles_empty_input_and_rejects_zero_shards(frame):
    assert rows(assign_shards(frame([], ITEMS_DDL), 3, "bytes", "group")) == []
    with pytest.raises(ValueError, match="one shard"):
        assign_shards(frame([], ITEMS_DDL), 0, "bytes", "group")
