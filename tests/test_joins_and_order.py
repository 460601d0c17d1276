import pytest
from pyspark.sql.functions import desc

from fenceline.operators import joins
from fenceline.operators.joins import join_lookups, join_many_to_one, full_outer_join
from fenceline.operators.ordering import (
    first_rows,
    get_latest_per_key,
    with_global_row_number,
    with_group_row_number,
)
from fenceline.sources.workspace import materialize
from tests.support import get_largest_partition_fraction, get_physical_plan, rows


@pytest.fixture
def fixed_partitions(configure, no_broadcasts):
    configure("spark.sql.adaptive.enabled", False)


def test_join_lookups_keeps_rows_with_null_or_unmatched_keys(frame, no_broadcasts):
    df = frame([(1, 10), (2, 11), (3, None)], "id int, kind int")
    joined_df = join_lookups(
        df, {"kind": frame([(10, "ten"), (12, "unused")], "kind int, label string")}
    )
    assert rows(joined_df.select("id", "label")) == [(1, "ten"), (2, None), (3, None)]
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_large_lookup_is_not_broadcast(spark, no_broadcasts):
    lookup_df = spark.range(joins.LOOKUP_BROADCAST_BYTES // 4).selectExpr(
        "id", "-id AS label"
    )
    joined_df = join_lookups(spark.range(-1, 2), {"id": lookup_df})
    assert rows(joined_df) == [(-1, None), (0, 0), (1, -1)]
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_highly_compressed_large_table_is_not_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 1 << 20)
    zip_codes_df = materialize(spark.range(120_000).selectExpr("id", "id % 400 AS zip"))
    assert joins.estimate_size_bytes(zip_codes_df) < 1 << 20
    assert "Broadcast" not in get_physical_plan(
        join_many_to_one(spark.range(9), zip_codes_df, "id")
    )
    assert "Broadcast" in get_physical_plan(
        join_many_to_one(spark.range(9), zip_codes_df.filter("id < 9000"), "id")
    )


def test_skewed_join_spreads_duplicate_rows_across_partitions(spark, fixed_partitions):
    fact_df = spark.range(60_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 1, id) AS key"
    )
    dim_df = spark.range(50_000).selectExpr("int(id) AS key", "id * 2 AS twice")
    joined_df = join_many_to_one(fact_df, dim_df, "key")
    assert rows(joined_df) == rows(fact_df.join(dim_df, "key"))
    assert get_largest_partition_fraction(fact_df.join(dim_df, "key")) > 0.5
    assert get_largest_partition_fraction(joined_df) < 0.25


def test_full_outer_join_keeps_keys_from_both_sides(frame):
    left = frame([(1, "a"), (2, None)], "id int, x string")
    right = frame([(2, "b"), (3, None)], "id int, x string")
    assert rows(
        full_outer_join(left, right, "id", "r_").select(
            "id", "in_left", "in_right", "x", "r_x"
        )
    ) == [
        (1, True, False, "a", None),
        (2, True, True, None, "b"),
        (3, False, True, None, None),
    ]


def test_get_latest_per_key_breaks_ties_and_ranks_nulls_lowest(frame):
    sales = [
        (1, "k", "01-01"),
        (2, "k", "06-01"),
        (3, "k", "06-01"),
        (4, "k", None),
        (5, "j", None),
    ]
    latest_df = get_latest_per_key(
        frame(sales, "id int, key string, day string"), "key", ["day"]
    )
    assert rows(latest_df) == [(3, "k", "06-01"), (5, "j", None)]


def test_first_rows_are_numbered_without_a_full_sort(frame):
    df = frame(
        [(1, "b"), (2, None), (3, "B"), (4, "c")], "id int, text string"
    ).repartition(2)
    first_rows_df = first_rows(df, ["text"])
    assert rows(first_rows_df) == [(1, 2, None), (2, 3, "B"), (3, 1, "b")]
    assert "TakeOrderedAndProject" in get_physical_plan(first_rows_df)


def test_global_row_numbers_are_consecutive_and_duplicates_span_partitions(
    spark, fixed_partitions
):
    df = spark.range(20_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 50, nullif(id * 7919 % 101, 3)) AS x"
    )
    numbered_df = with_global_row_number(df, ["x"])
    assert [tuple(row) for row in numbered_df.collect()] == [
        (row_number, *row) for row_number, row in enumerate(rows(df), start=1)
    ]
    assert get_largest_partition_fraction(numbered_df) < 0.25


def test_row_numbers_restart_in_each_group(frame):
    df = frame([("a", 1), ("b", 5), ("a", 3), ("b", 4), ("c", 0)], "g string, n int")
    assert rows(with_group_row_number(df, "g", [desc("n")])) == [
        ("a", 1, 2),
        ("a", 3, 1),
        ("b", 4, 2),
        ("b", 5, 1),
        ("c", 0, 1),
    ]
