"""Tests for preparing customers with edge-case or high-cardinality genders, and applying the fitted state to new data."""

import re

import pytest

from fenceline import plans
from fenceline.plans.customer_exports_sql import APPLY_STORED_PREPARATION
from fenceline.plans.customers import fit_preparation
from fenceline.plans.customers_sql import PREPARE_CUSTOMERS
from fenceline.sources.tables import CUSTOMERS
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, assert_rows_equal, rows, write_sources


def make_customer_rows(genders: list) -> list[tuple]:
    return [
        (key, gender, 20 + key % 9, 50 + key % 7, key % 5)
        for key, gender in enumerate(genders)
    ]


@pytest.mark.parametrize(
    "genders",
    [
        ["Erkek", "Kadın", "KADIN", "KADİN", "kadin", None] * 3,
        ["", "F", "${gender}", "${env:HOME}", "a`b.c", "it's \\"] * 3,
        # The only "F" customer is held out, so the training set has a single gender.
        ["M", "M", "M", "M", "F"],
        ["F", "M"],
    ],
    ids=["cases", "syntax", "one gender in training", "no training set"],
)
def test_long_and_wide_features_match_for_edge_case_genders(spark, tmp_path, genders):
    sources = write_sources(
        tmp_path / "sources", mall_customers=make_customer_rows(genders)
    )
    long_df = plans.prepare_customers(spark, sources, str(tmp_path / "output"))
    assert_matches_sql(long_df, sources, PREPARE_CUSTOMERS)
    wide_df = spark.read.parquet(str(tmp_path / "output" / "customers"))
    features = [re.sub(r"~\d$", "", name) for name in wide_df.columns[1:-1]]
    unpivoted_rows = (
        (key, name, split, x)
        for key, *values, split in rows(wide_df)
        for name, x in zip(features, values)
    )
    assert_rows_equal(long_df, unpivoted_rows)


def test_high_cardinality_gender_is_fully_one_hot_encoded(frame):
    customers_df = frame(
        make_customer_rows([f"gender {i}" for i in range(10_002)]), CUSTOMERS.ddl
    )
    preparation = fit_preparation(customers_df)
    last_category_df = customers_df.filter("customer_id = 9999")
    features = dict(rows(preparation.cells(last_category_df, [])))
    assert len(features) == 3 + 10_001
    assert [
        name for name, value in features.items() if name.startswith("gender") and value
    ] == ["gender=gender 9999"]
    assert (
        preparation.columns(last_category_df).drop("customer_id").first().asDict()
        == features
    )


def test_apply_stored_preparation_does_not_require_customer_table(
    spark, odd_sources, tmp_path
):
    plans.prepare_customers(spark, odd_sources, str(tmp_path / "learned"))
    lines_only_sources = write_sources(
        tmp_path / "sources",
        mall_customer_lines=generate_edge_case_tables()["mall_customer_lines"],
    )
    preparation_path = str(tmp_path / "learned" / "preparation.json")
    result_df = plans.apply_stored_preparation(
        spark, lines_only_sources, str(tmp_path / "applied"), preparation_path
    )
    assert_matches_sql(result_df, odd_sources, APPLY_STORED_PREPARATION)
    train_df = spark.read.parquet(
        str(tmp_path / "learned" / "customers" / "split=train")
    )
    assert spark.read.parquet(str(tmp_path / "applied" / "lines")).dtypes == [
        ("line_id", "bigint"),
        *train_df.dtypes,
    ]
