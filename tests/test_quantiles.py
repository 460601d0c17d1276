import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fenceline.operators import quantiles
from fenceline.operators.quantiles import Distribution, compute_exact_distributions
from fenceline.operators.ranks import compute_group_quantiles, rank_rows
from fenceline.sources.workspace import materialize
from tests.support import NAN, assert_rows_equal, get_physical_plan

PROBABILITIES = (0, 0.07, 0.25, 0.5, 0.75, 1)


def test_quartiles_are_interpolated_and_skip_missing_values(frame):
    df = frame(
        [(1, NAN, 0.1), (2, None, 0.1), (3, 7, 0.1), (4, NAN, None)],
        "a bigint, `b.c` double, d double",
    )
    distributions = compute_exact_distributions(df, df.columns)
    assert distributions["a"] == Distribution(
        4, 2.5, pytest.approx(math.sqrt(5 / 3)), (1.75, 2.5, 3.25)
    )
    assert distributions["b.c"] == Distribution(1, 7.0, None, (7.0, 7.0, 7.0))
    assert distributions["d"] == Distribution(3, 0.1, 0.0, (0.1, 0.1, 0.1))


def test_empty_or_all_missing_column_has_null_statistics(frame):
    expected = {"x": Distribution(0, None, None, (None, None, None))}
    assert compute_exact_distributions(frame([], "x double"), ["x"]) == expected
    assert (
        compute_exact_distributions(frame([(None,), (NAN,)], "x double"), ["x"])
        == expected
    )


def test_rejects_out_of_range_probabilities(frame):
    with pytest.raises(ValueError, match="between 0 and 1"):
        compute_exact_distributions(frame([], "x double"), ["x"], [25])


@given(
    st.lists(
        st.floats(-1e150, 1e150) | st.floats(1, 1.001) | st.sampled_from([0.0, -0.0]),
        min_size=20,
    )
)
def test_quantiles_match_numpy(frame, values):
    distributions = compute_exact_distributions(
        frame([(value,) for value in values], "x double").repartition(3),
        ["x"],
        PROBABILITIES,
    )
    assert distributions["x"].quantiles == pytest.approx(
        np.quantile(values, PROBABILITIES), rel=1e-12
    )


@pytest.mark.parametrize("sortable_size", [quantiles._SORTABLE_SIZE, 10])
def test_quantiles_are_exact_for_closely_spaced_values(
    spark, monkeypatch, sortable_size
):
    # A ten-value threshold forces the extra search passes that billions of rows would need.
    monkeypatch.setattr(quantiles, "_SORTABLE_SIZE", sortable_size)
    column_exprs = {
        "neighbouring_doubles": "1 + (id % 30011) * pow(2, -52)",
        "large_codes": "-6e13 - id",
        "one_hot_value": "if(id % 3 = 0, 1000.25, 1000 + id / 1e5)",
        "with_infinity": "if(id % 10 = 0, double('inf'), id)",
    }
    df = spark.range(100_001).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    distributions = compute_exact_distributions(df, df.columns, PROBABILITIES)
    pdf = df.toPandas()
    for name in column_exprs:
        assert distributions[name].quantiles == tuple(
            np.quantile(pdf[name], PROBABILITIES, method="nearest")
        )


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return skewed data with one dominant group, one ``x`` value in a third of the rows, and many single-row groups."""
    rng = np.random.default_rng(1)
    size = 4000
    return pd.DataFrame(
        {
            "g": np.where(rng.random(size) < 0.6, 0, rng.integers(1, 900, size)),
            "x": np.where(
                rng.random(size) < 1 / 3, 0.5, rng.normal(size=size).round(2)
            ),
            "y": rng.choice([-0.0, 0.0, NAN, *rng.normal(size=50)], size),
        }
    )


def test_ranks_match_pandas(frame, skewed, no_broadcasts):
    non_null_pdf = skewed.dropna()
    groups = non_null_pdf.groupby("g")
    expected = non_null_pdf.assign(n=groups["x"].transform("size"))
    for name in "xy":
        expected[f"{name}_below"] = groups[name].rank(method="min").astype(int) - 1
        expected[f"{name}_ties"] = (
            groups[name].rank(method="max").astype(int) - expected[f"{name}_below"]
        )

    df = frame(skewed.itertuples(index=False), "g bigint, x double, y double")
    ranked_df = rank_rows(df, {"x": "x", "y": "y"}, by="g").select(
        "group", *expected.columns[1:], "weight"
    )
    assert_rows_equal(
        ranked_df, expected.value_counts().reset_index().itertuples(index=False)
    )


def test_group_quantiles_match_pandas(frame, skewed):
    df = frame(
        [*skewed.itertuples(index=False), (None, 1.0, 1.0)],
        "g bigint, x double, y double",
    )
    groups = skewed.dropna().groupby("g")["y"]
    expected = pd.concat(
        [groups.size(), groups.quantile(0.25), groups.quantile(0.9)], axis=1
    )
    assert_rows_equal(
        compute_group_quantiles(df, "y", "g", {"low": 0.25, "high": 0.9}),
        expected.itertuples(),
    )


def test_later_single_column_passes_push_down_range_predicates(spark, monkeypatch):
    physical_plans = []
    original_sort_and_pick = quantiles._sort_and_pick

    def spy_sort_and_pick(candidates_df, positions):
        physical_plans.append(get_physical_plan(candidates_df))
        return original_sort_and_pick(candidates_df, positions)

    monkeypatch.setattr(quantiles, "_sort_and_pick", spy_sort_and_pick)
    df = materialize(spark.range(10_001).selectExpr("double(id) AS x"))
    assert compute_exact_distributions(df, ["x"], [0.5])["x"].quantiles == (5_000,)
    assert "GreaterThanOrEqual(x,49" in physical_plans[0]
