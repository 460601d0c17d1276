"""Verify that the approximate operators and jobs stay within their documented error bounds."""

import numpy as np
import pytest

from fenceline import plans
from fenceline.operators import sketches
from fenceline.plans.error_analysis_sql import EXACT_RANK_CORRELATIONS
from fenceline.plans.shared_sql import PROPERTY_ROWS, TRANSACTION_ROWS, TRACT
from fenceline.plans.transactions_sql import SALES_WITH_PARCELS
from tests.support import rows, run_sql, run_sql_to_pandas


@pytest.fixture(
    scope="module", params=["typical_sources", "odd_sources", "empty_sources"]
)
def sources(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quartiles_within_rank_error(
    values, estimates: dict[float, float], rank_error: float
) -> None:
    tolerance = rank_error + 1 / len(values)
    for p, estimate in estimates.items():
        lower_bound, upper_bound = np.quantile(
            values, np.clip([p - tolerance, p + tolerance], 0, 1)
        )
        assert lower_bound <= estimate <= upper_bound


def get_quartiles(row) -> dict[float, float]:
    return {0.25: row.q1, 0.5: row.median, 0.75: row.q3}


def test_error_bounds_hold_when_merging_many_full_sketches(spark):
    df = spark.range(600_000, numPartitions=16).selectExpr(
        "double(id) AS rising",
        "exp(randn(1)) AS tail",
        "if(id % 50 = 0, 'common', string(id)) AS text",
        "id % 2 AS g",
    )
    pdf = df.toArrow().to_pandas()
    for row in sketches.sketch_quartiles(df, ["rising", "tail"]).collect():
        assert_quartiles_within_rank_error(
            pdf[row.column_name], get_quartiles(row), 0.001
        )
    for row in sketches.sketch_group_quartiles(df, "tail", "g").collect():
        assert_quartiles_within_rank_error(
            pdf["tail"][pdf["g"] == row.g], get_quartiles(row), 0.01
        )
    for row in sketches.sketch_distinct_counts(df).collect():
        assert row.distinct_estimate == pytest.approx(
            pdf[row.column_name].nunique(), rel=0.05
        )
    assert rows(sketches.sketch_frequent_values(df, "text")) == [
        ("common", pytest.approx(12_000, abs=600), 600_000)
    ]


def test_approx_quartiles(spark, sources):
    pdf = run_sql_to_pandas(sources, f"FROM {PROPERTY_ROWS}")
    actual = plans.approx_quartiles(spark, sources).collect()
    assert len(actual) == 52
    for row in actual:
        values = pdf[row.column_name].dropna()
        if values.empty:
            assert row[1:] == (0, None, None, None, None, None)
        else:
            assert (row.n, row.minimum, row.maximum) == (
                len(values),
                values.min(),
                values.max(),
            )
            assert_quartiles_within_rank_error(values, get_quartiles(row), 0.001)


def test_approx_distinct_counts(spark, sources):
    pdf = run_sql_to_pandas(sources, f"FROM {PROPERTY_ROWS}")
    expected = [
        (name, pdf[name].count(), pytest.approx(pdf[name].nunique(), rel=0.05))
        for name in sorted(pdf)
    ]
    assert rows(plans.approx_distinct_counts(spark, sources)) == expected


def test_approx_frequent_zoning(spark, sources):
    counts = run_sql_to_pandas(sources, f"FROM {PROPERTY_ROWS}")[
        "propertyzoningdesc"
    ].value_counts()
    actual = rows(plans.approx_frequent_zoning(spark, sources))
    assert {value for value, _, _ in actual} >= set(
        counts.index[counts >= 0.01 * counts.sum()]
    )
    for value, estimate, n in actual:
        assert n == counts.sum()
        assert counts[value] >= 0.005 * n
        assert abs(estimate - counts[value]) <= 0.001 * n


def test_approx_outlier_filter(spark, sources):
    errors = run_sql_to_pandas(sources, f"FROM {TRANSACTION_ROWS}")["logerror"].dropna()
    flagged_pdf = plans.approx_outlier_filter(spark, sources).toPandas()
    assert sorted(flagged_pdf["logerror"]) == sorted(errors)
    assert len(flagged_pdf.groupby(["q1", "q3"])) <= 1
    for (q1, q3), sales in flagged_pdf.groupby(["q1", "q3"]):
        assert_quartiles_within_rank_error(errors, {0.25: q1, 0.75: q3}, 0.001)
        is_inlier = sales["logerror"].between(
            q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), inclusive="neither"
        )
        assert list(sales["kept"]) == list(is_inlier)


def test_approx_tract_error_quartiles(spark, sources):
    from_clause = (
        f"FROM ({SALES_WITH_PARCELS}) WHERE {TRACT} NOT NULL AND logerror NOT NULL"
    )
    errors = dict(
        run_sql(sources, f"SELECT {TRACT}, list(logerror) {from_clause} GROUP BY 1")[1]
    )
    actual = plans.approx_tract_error_quartiles(spark, sources).collect()
    assert sorted((row.tract, row.n) for row in actual) == sorted(
        (tract, len(vals)) for tract, vals in errors.items()
    )
    for row in actual:
        assert_quartiles_within_rank_error(errors[row.tract], get_quartiles(row), 0.01)


def test_approx_rank_correlations(spark, sources):
    exact = sorted(run_sql(sources, EXACT_RANK_CORRELATIONS)[1])
    expected = [(feature, n, pytest.approx(rho, abs=0.01)) for feature, n, rho in exact]
    assert rows(plans.approx_rank_correlations(spark, sources)) == expected
