import numpy as np
import pandas as pd
import pytest

from fenceline.operators import sparsity
from fenceline.operators.profile import (
    get_column_info,
    count_values,
    describe,
    summarize,
    get_table_shape,
)
from tests.support import NAN, assert_rows_equal, rows


@pytest.fixture
def patchy(frame):
    return frame(
        [(1, 1.0, ""), (2, 2.0, None), (3, NAN, "x"), (4, None, None)],
        "id bigint, `x.y` double, Text string",
    )


def test_shape_and_column_info(patchy):
    assert rows(get_table_shape(patchy)) == [(4, 3)]
    assert rows(get_column_info(patchy)) == [
        ("Text", 3, "string", False, 4, 3, 2),
        ("id", 1, "bigint", True, 4, 3, 4),
        ("x.y", 2, "double", True, 4, 3, 2),
    ]


def test_describe_matches_pandas(frame):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "tail": rng.lognormal(size=500),
            "gaps": rng.choice([NAN, -1.0, 2.0, 2.5], 500),
        }
    )
    expected = [
        (name, int(n), *stats) for name, n, *stats in pdf.describe().T.itertuples()
    ]
    assert_rows_equal(
        describe(frame(pdf.itertuples(index=False), "tail double, gaps double")),
        expected,
    )


def test_summary_has_statistics_only_for_numeric_columns(patchy):
    assert rows(summarize(patchy).select("column_name", "mean")) == [
        ("Text", None),
        ("id", 2.5),
        ("x.y", 1.5),
    ]
    assert rows(summarize(patchy.select("Text")).select("non_missing", "median")) == [
        (2, None)
    ]


def test_value_counts_skip_missing_values(patchy):
    assert rows(count_values(patchy.union(patchy), "x.y")) == [(1.0, 2), (2.0, 2)]
    assert rows(count_values(patchy, "x.y", "Text")) == [(1.0, "", 1)]


def test_missing_value_reports(patchy):
    assert rows(sparsity.count_missing_by_column(patchy)) == [
        ("Text", 2, 50.0),
        ("id", 0, 0.0),
        ("x.y", 2, 50.0),
    ]
    assert rows(sparsity.missing_by_row(patchy)) == [
        (0, 0.0, 1),
        (1, 100 / 3, 2),
        (2, 200 / 3, 1),
    ]
    assert [
        row[-1] for row in rows(sparsity.list_missing_columns_by_row(patchy, "id"))
    ] == ["", "Text", "x.y", "Text,x.y"]


@pytest.mark.parametrize(
    ("share", "total", "needed"), [(0.5, 5, 2), (0.5, 7, 4), (0.75, 6, 4), (0.5, 0, 0)]
)
def test_min_required_count_rounds_half_to_even(share, total, needed):
    assert sparsity.min_required_count(share, total) == needed


@pytest.mark.parametrize("width", [5, 150])
def test_drop_sparse_matches_pandas_dropna(frame, width):
    rng = np.random.default_rng(width)
    values = np.where(
        rng.random((41, width)) < np.linspace(0, 0.7, width),
        NAN,
        rng.random((41, width)),
    )
    pdf = pd.DataFrame(values).add_prefix("c")
    dense_columns_pdf = pdf.dropna(axis="columns", thresh=20)
    expected = dense_columns_pdf.dropna(
        thresh=sparsity.min_required_count(0.75, dense_columns_pdf.shape[1])
    )

    result_df = sparsity.drop_sparse(
        frame(values.tolist(), ", ".join(f"{name} double" for name in pdf))
    )
    assert 0 < len(expected) < len(pdf)
    assert result_df.columns == list(expected.columns)
    assert rows(result_df.select("c0")) == [
        (value,) for value in sorted(expected["c0"])
    ]


def test_non_null_mask_preserves_density_of_unselected_columns(patchy):
    projected_df = sparsity.select_with_non_null_mask(patchy, ["id"])
    assert sparsity.compute_column_density(
        projected_df, patchy.columns
    ) == sparsity.compute_column_density(patchy)
    assert rows(
        sparsity.drop_sparse_rows(projected_df, patchy.columns).select("id")
    ) == [(1,), (2,), (3,)]
