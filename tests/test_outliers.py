import pytest

from fenceline.operators import outliers
from tests.support import NAN, get_physical_plan, rows


@pytest.fixture
def series(frame):
    return lambda *values: frame(enumerate(values), "id int, x double")


def collect_values(df) -> list[float]:
    return [value for _, value in rows(df)]


def test_value_equal_to_fence_is_dropped_but_not_reported_as_outlier(series):
    df = series(1, 2, 3, 4, 7, None, NAN)
    fences = outliers.fit_fences(df, ["x"])
    assert fences == [outliers.Fences("x", 5, 2.0, 4.0, -1.0, 7.0)]
    assert collect_values(df.filter(outliers.within(fences))) == [1, 2, 3, 4]
    assert collect_values(df.filter(outliers.within(fences, inclusive=True))) == [
        1,
        2,
        3,
        4,
        7,
    ]
    assert rows(outliers.find_sequential_outliers(df, fences, "id")) == []
    assert rows(
        outliers.count_by_fence_side(df, fences).select(
            "n", "n_below", "n_above", "n_inside"
        )
    ) == [(5, 0, 0, 4)]


def test_zero_iqr_drops_all_rows_unless_inclusive(series):
    df = series(0, 0, 0, 0, 6)
    assert collect_values(outliers.trim_outliers(df, ["x"])) == []
    assert collect_values(
        df.filter(outliers.within(outliers.fit_fences(df, ["x"]), inclusive=True))
    ) == [0, 0, 0, 0]


def test_all_missing_column_drops_all_rows(series):
    assert collect_values(outliers.trim_outliers(series(None, NAN), ["x"])) == []


def test_sequential_fences_are_fitted_on_remaining_rows(frame):
    df = frame([(1, 1), (2, 2), (3, 3), (4, 4), (5, 8), (100, 9)], "a bigint, b bigint")
    assert outliers.trim_outliers(df, ["b", "a"]).count() == 5

    fences = outliers.fit_sequential_fences(df, ["a", "b"])
    assert rows(outliers.summarize_trimming_steps(df, fences)) == [
        (1, "a", -1.5, 8.5, 6, 5),
        (2, "b", -1.0, 7.0, 5, 4),
    ]
    assert rows(outliers.find_sequential_outliers(df, fences, "a")) == [
        (5, "b", "upper", 8, 7.0),
        (100, "a", "upper", 100, 8.5),
    ]


def test_fences_are_computed_per_group(frame, no_broadcasts):
    values = [("low", x) for x in (1, 2, 3, 4, 50)] + [
        ("high", x) for x in (3, 50, 51, 52, 53)
    ]
    df = frame(
        [*values, ("alone", 999), (None, 999), ("low", NAN)], "g string, x double"
    )
    assert rows(outliers.find_group_outliers(df, "x", "g")) == [
        ("high", 3.0, 5, 47.0, 55.0, "lower"),
        ("low", 50.0, 5, -1.0, 7.0, "upper"),
    ]


def test_fence_predicates_are_pushed_down_to_scan(spark, series, tmp_path):
    series(1, 2, 3, 4, 7).write.parquet(str(tmp_path / "values"))
    plan = get_physical_plan(
        outliers.trim_outliers(spark.read.parquet(str(tmp_path / "values")), ["x"])
    )
    assert "GreaterThan(x,-1.0), LessThan(x,7.0)" in plan
