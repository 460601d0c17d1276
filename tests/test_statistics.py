import math

import numpy as np
import pandas as pd
import pytest

from fenceline.operators import moments, significance
from fenceline.operators.correlation import (
    compute_correlation_matrix,
    estimate_rank_correlations,
    spearman,
)
from fenceline.operators.reshape import union_all
from fenceline.operators.significance import anova, group_t_tests, levene, t_test
from tests.support import NAN, assert_rows_equal, rows


@pytest.fixture
def grouped(frame):
    def build_df(*groups):
        observations = [
            (group_id, value)
            for group_id, group in enumerate(groups)
            for value in group
        ]
        return frame(observations, "g int, x double").repartition(3)

    return build_df


@pytest.mark.parametrize(
    ("groups", "expected"),
    [
        (
            [(1, 2, 3), (2, 3, 4, NAN), (5, 6, 7), (None,)],
            (9, 2, 6, 13.0, 0.006591796875, True),
        ),
        (
            [(1e9 + 1, 1e9 + 3), (1e9 + 2, 1e9 + 4)],
            (4, 1, 2, 0.5, 1 - math.sqrt(0.2), False),
        ),
        ([[0.1] * 7, [0.3] * 11], (18, 1, 16, math.inf, 0.0, True)),
        ([[0.1] * 7, [0.1] * 11], (18, 1, 16, None, None, False)),
        ([(1, 2)], (2, 0, 1, None, None, False)),
        ([(1,), (2,)], (2, 1, 0, None, None, False)),
        ([], (0, None, None, None, None, False)),
    ],
)
def test_anova(grouped, groups, expected):
    assert_rows_equal(anova(grouped(*groups), "x", "g"), [expected])


def test_levene_is_centred_on_the_median(grouped):
    assert_rows_equal(
        levene(grouped((1, 2, 3), (2, 4, 9)), "x", "g").drop("p"),
        [(6, 1, 4, 1.25, False)],
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ((1, 2, 3, NAN), (3, 2.0, 1.0, math.sqrt(12), 1 - math.sqrt(6 / 7), False)),
        ([-0.1] * 7, (7, -0.1, 0.0, -math.inf, 0.0, True)),
        ((0, 0), (2, 0.0, 0.0, None, None, False)),
        ((5,), (1, 5.0, None, None, None, False)),
        ((), (0, None, None, None, None, False)),
    ],
)
def test_t_test(grouped, values, expected):
    assert_rows_equal(t_test(grouped(values), "x"), [expected])


def test_group_t_tests_compare_against_overall_mean(grouped):
    df = grouped((1, 2, 3), (-2, -2, -2), (0, 0), (0,))
    result_cols = (
        significance.significantly_above(),
        significance.significantly_below(),
        significance.significance_direction(),
    )
    expected = [
        (0, 0.0, math.sqrt(12), True, False, "neither"),
        (1, 0.0, -math.inf, False, True, "lower"),
        (2, 0.0, None, False, False, "neither"),
        (3, 0.0, None, False, False, "neither"),
    ]
    assert_rows_equal(
        group_t_tests(df, "x", "g").select("g", "overall_mean", "t", *result_cols),
        expected,
    )


def test_merged_moments_match_full_dataset_moments(grouped):
    batches = grouped((1, 2), [0.1] * 3), grouped((7, 9, 11), [0.1] * 4, (5,))
    merged_df = moments.merge_moments(
        union_all(moments.compute_group_moments(df, "x", ["g"]) for df in batches), "g"
    )
    assert_rows_equal(
        merged_df, rows(moments.compute_group_moments(union_all(batches), "x", ["g"]))
    )
    assert rows(merged_df.where("g = 1").select("squares")) == [(0.0,)]


@pytest.mark.parametrize(
    ("x", "y", "expected"),
    [
        (
            (1, 2, 2, 3, NAN),
            (1, 3, 2, 4, 5),
            (4, math.sqrt(0.9), 1 - math.sqrt(0.9), False),
        ),
        ((1, 2, 3), (1000, 10, 1), (3, -1.0, 0.0, True)),
        ((0.0, -0.0, 0.0), (1, 2, 3), (3, None, None, False)),
        ((1, 2), (1, 2), (2, None, None, False)),
    ],
)
def test_spearman(frame, x, y, expected):
    assert_rows_equal(
        spearman(frame(zip(x, y, strict=True), "x double, y double"), "x", "y"),
        [expected],
    )


@pytest.fixture(scope="module")
def awkward() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    num_rows = 30_000
    base = rng.integers(0, 1000, num_rows).astype(float)
    in_lower_tail = base < 100
    return pd.DataFrame(
        {
            "base": base,
            "noisy": np.where(
                rng.random(num_rows) < 0.2, NAN, base + rng.normal(0, 300, num_rows)
            ),
            "mostly_tied": np.where(base > 995, base, 1.0),
            "only_in_corner": np.where(in_lower_tail, rng.normal(size=num_rows), NAN),
            "constant_in_corner": np.where(in_lower_tail, 0.1, base),
            "faint_in_corner": np.where(in_lower_tail, 1e9 + base / 64, base),
            "three_values": [3.0, 1.0, 2.0] + [NAN] * (num_rows - 3),
            "empty": NAN,
        }
    )


def to_spark_df(frame, pdf: pd.DataFrame):
    return frame(
        pdf.itertuples(index=False), ", ".join(f"{name} double" for name in pdf)
    ).repartition(4)


def test_pearson_uses_pairwise_complete_observations(frame, awkward, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    shifted_df = to_spark_df(frame, awkward.assign(base=awkward["base"] + 1e15))
    actual = (
        compute_correlation_matrix(shifted_df, shifted_df.columns)
        .toPandas()
        .pivot(index="column_a", columns="column_b")
    )
    non_null_mask = awkward.notna().astype(int)
    for statistic, expected in (
        ("n", non_null_mask.T @ non_null_mask),
        ("r", awkward.corr()),
    ):
        np.testing.assert_allclose(
            actual[statistic].loc[expected.index, expected.columns], expected, atol=1e-7
        )


def test_rank_correlation_estimates_are_within_tolerance_and_null_when_undefined(
    frame, awkward
):
    features = list(awkward.columns.drop("noisy"))
    pdf = awkward.assign(
        noisy=awkward["noisy"].mask(awkward.index < 3, awkward["base"]), constant=0.1
    )
    actual = estimate_rank_correlations(
        to_spark_df(frame, pdf), [*features, "constant"], "noisy"
    ).toPandas()
    assert list(actual["n"]) == list(
        pdf.dropna(subset="noisy")[actual["feature"]].count()
    )
    np.testing.assert_allclose(
        actual["rho_estimate"],
        pdf.corr("spearman")["noisy"][actual["feature"]],
        atol=0.005,
    )
