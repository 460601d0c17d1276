from datetime import date, datetime

from fenceline.operators import charts
from tests.support import NAN, rows


def test_histogram_includes_max_value_in_last_bin(frame):
    df = frame(
        [(x, 5, None) for x in [*range(11), None, NAN]],
        "x double, constant int, empty double",
    )
    actual = rows(charts.compute_histograms(df, df.columns))
    assert actual[10:] == [
        ("x", bin_index, bin_index, bin_index + 1, 2 if bin_index == 9 else 1)
        for bin_index in range(10)
    ]
    assert [row for row in actual[:10] if row[-1]] == [("constant", 5, 5.0, 5.1, 13)]
    assert len(actual) == 20


def test_distributions_support_non_numeric_columns(frame):
    records = [
        (date(1970, 1, 1), datetime(1970, 1, 1), "b", True),
        (date(1970, 1, 11), datetime(1970, 1, 1, 0, 1, 40), "B", True),
        (None, None, "b", None),
    ]
    df = frame(records, "day date, moment timestamp_ntz, text string, flag boolean")
    assert rows(charts.compute_distributions(df).filter("n > 0")) == [
        ("day", 0, None, 0.0, 1.0, 1),
        ("day", 9, None, 9.0, 10.0, 1),
        ("flag", 0, "true", None, None, 2),
        ("moment", 0, None, 0.0, 10.0, 1),
        ("moment", 9, None, 90.0, 100.0, 1),
        ("text", 0, "B", None, None, 1),
        ("text", 1, "b", None, None, 2),
    ]


def test_box_plot_whiskers_include_iqr_fence_and_are_clamped_to_quartiles(frame):
    values = [("on fence", x) for x in (1, 2, 3, 4, 7)] + [
        ("far out", x) for x in (0, 100, 101, 102)
    ]
    assert rows(
        charts.compute_box_stats(
            frame([*values, (None, 1), ("none", NAN)], "g string, x double"), "x", "g"
        )
    ) == [
        ("far out", 4, 75.0, 75.0, 100.5, 101.25, 102.0, 1),
        ("on fence", 5, 1.0, 2.0, 3.0, 4.0, 7.0, 0),
    ]


def test_histogram_2d_shares_bins_across_groups_and_ignores_incomplete_rows(frame):
    points = [
        ("a", 0, 0, 1),
        ("a", 1, 1, 3),
        ("b", 10, 4, 5),
        ("b", 99, NAN, 5),
        (None, 99, 99, 5),
    ]
    df = frame(points, "g string, x double, y double, z double")
    assert rows(
        charts.compute_histogram_2d(df, "x", "y", by=["g"], mean_of="z", bins=2)
    ) == [
        ("a", 0, 0, 0.0, 0.0, 2, 2.0),
        ("b", 1, 1, 5.0, 2.0, 1, 5.0),
    ]


def test_feature_profile_omits_empty_bins(frame):
    df = frame([(0, 1), (0.5, 3), (10, 7), (None, 9), (99, NAN)], "x double, y double")
    assert rows(charts.compute_feature_profile(df, ["x"], "y")) == [
        ("x", 0, 0.0, 2, 2, 1, 3),
        ("x", 9, 9.0, 1, 7, 7, 7),
    ]
