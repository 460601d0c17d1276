from collections import Counter
from hashlib import md5

import pytest

from fenceline.operators import splitting
from fenceline.operators.encoding import fit_one_hot_encoding
from fenceline.operators.scaling import fit_scaler
from fenceline.operators.splitting import fit_split, split_rows
from tests.support import NAN, rows


@pytest.mark.parametrize(
    ("count", "train", "validate", "test"),
    [(0, 0, 0, 0), (1, 0, 0, 1), (2, 0, 1, 1), (11, 6, 2, 3), (15, 9, 3, 3)],
)
def test_split_sizes_are_exact(spark, count, train, validate, test):
    df = spark.range(count)
    split = fit_split(df, "id")
    assert split.sizes == {"train": train, "validate": validate, "test": test}
    assert Counter(name for _, name in rows(split.transform(df))) == Counter(
        split.sizes
    )


@pytest.mark.parametrize("few_rows", [4096, 1])
def test_split_assigns_rows_in_hash_order(spark, monkeypatch, few_rows):
    # A one-row threshold forces the extra search passes that billions of rows would need.
    monkeypatch.setattr(splitting, "_FEW_ROWS", few_rows)
    sorted_keys = sorted(
        range(-50, 19_950), key=lambda key: md5(f"333:{key}".encode()).hexdigest()
    )
    expected = zip(
        sorted_keys,
        ["test"] * 4000 + ["validate"] * 4000 + ["train"] * 12_000,
        strict=True,
    )
    assert rows(split_rows(spark.range(-50, 19_950).repartition(5), "id")) == sorted(
        expected
    )


def test_different_seeds_give_different_splits_of_equal_size(spark):
    df = spark.range(200).selectExpr("string(id) AS name")
    first, second = (
        rows(
            splitting.select_split(split_rows(df, "name", {"test": 0.2}, seed), "test")
        )
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 40
    assert first != second


def test_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="repeats"):
        fit_split(spark.range(5000).selectExpr("1 AS id"), "id")


def test_one_hot_encoding_drops_first_category_and_is_case_sensitive(frame):
    df = frame(enumerate(["Male", "Female", None, "male"]), "id int, gender string")
    encoder = fit_one_hot_encoding(df, "gender")
    encoded_df = encoder.transform(
        df.union(frame([(4, "unseen")], "id int, gender string"))
    )
    assert encoded_df.columns == ["id", "gender=Male", "gender=male~2"]
    assert rows(encoded_df) == [(0, 1, 0), (1, 0, 0), (2, 0, 0), (3, 0, 1), (4, 0, 0)]


def test_numeric_categories_sort_numerically_and_stack_to_long_format(frame):
    df = frame([(0, 10), (1, 9), (2, 100), (3, None)], "id int, floor int")
    encoder = fit_one_hot_encoding(df, "floor")
    assert (encoder.omitted, list(encoder.column_names)) == (["9"], ["10", "100"])
    assert rows(encoder.stack(df).filter("indicator = 1")) == [
        (0, 0, "10", 1),
        (2, 1, "100", 1),
    ]
    assert encoder.stack(df).count() == 8


def test_scaler_applies_training_ranges_without_clipping(frame):
    schema = "spread bigint, constant double, empty double"
    train_df = frame([(10, 5, None), (20, 5, NAN)], schema)
    test_df = frame([(25, 7, 1), (None, NAN, 1)], schema)
    scaler = fit_scaler(train_df, train_df.columns)
    assert rows(scaler.transform(train_df)) == [(0.0, 0.0, None), (1.0, 0.0, None)]
    assert rows(scaler.transform(test_df)) == [(None, None, None), (1.5, 2.0, None)]
    assert scaler.unscaled("spread", 1.5) == 25
