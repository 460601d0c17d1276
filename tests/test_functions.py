import math
from datetime import date, datetime
from decimal import Decimal, localcontext

import pytest
from pyspark.errors import DateTimeException
from pyspark.sql.functions import col, lit

from fenceline.functions.codes import (
    census_code,
    extract_census_tract,
    lookup_county_name,
)
from fenceline.functions.columns import get_numeric_columns
from fenceline.functions.dates import parse_iso_date, parse_timestamp
from fenceline.functions.missing import (
    blanks_to_null,
    drop_missing,
    nan_to_null,
    is_null_or_not_in,
)
from fenceline.functions.probability import f_test_p_value, t_test_p_value
from fenceline.functions.valuation import build_error_metrics
from tests.support import NAN, rows


@pytest.fixture
def evaluate(frame):
    def apply(function, values, data_type):
        df = frame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(function(col("x"))).collect()]

    return apply


def test_nan_is_missing_and_empty_string_handling_is_opt_in(frame):
    df = frame([(NAN, ""), (1.0, " "), (None, None)], "`a.b` double, `c.d` string")
    assert rows(nan_to_null(df)) == [(None, None), (None, ""), (1.0, " ")]
    assert rows(blanks_to_null(df)) == [(None, None), (None, None), (1.0, " ")]
    assert rows(drop_missing(df, "a.b")) == [(1.0, " ")]


def test_is_null_or_not_in_keeps_missing_values(evaluate):
    assert evaluate(
        lambda x: is_null_or_not_in(x, [0, 2, 3]), [1, 2, 4, None, NAN], "double"
    ) == [True, False, True, True, True]


def test_get_numeric_columns_skips_excluded_key(frame):
    df = frame([], "id bigint, name string, size double, flag boolean, count int")
    assert get_numeric_columns(df, exclude=["id"]) == ["size", "count"]


def test_parse_iso_date_accepts_only_valid_dates_in_strict_format(evaluate):
    malformed = [
        "2017-02-29",
        "2017-1-5",
        "2017",
        " 2017-01-05",
        "2017-01-05\n",
        "2017-01-05T",
        "0000-01-01",
        "",
        None,
    ]
    assert evaluate(parse_iso_date, ["2016-02-29", *malformed], "string") == [
        date(2016, 2, 29)
    ] + [None] * len(malformed)


def test_parse_timestamp_uses_pattern_and_raises_on_malformed_input(evaluate):
    assert evaluate(parse_timestamp, ["2017-03-04 05:06:07", None], "string") == [
        datetime(2017, 3, 4, 5, 6, 7),
        None,
    ]
    assert evaluate(
        lambda x: parse_timestamp(x, "MM/dd/yyyy"), ["03/04/2017"], "string"
    ) == [datetime(2017, 3, 4)]
    with pytest.raises(DateTimeException):
        evaluate(parse_timestamp, ["pending"], "string")


def test_lookup_county_name(evaluate):
    codes = [6037, 6059, 6111, 1, None]
    assert evaluate(lookup_county_name, codes, "bigint") == [
        "Los Angeles",
        "Orange",
        "Ventura",
        None,
        None,
    ]
    assert evaluate(lambda x: lookup_county_name(x, "other"), codes, "bigint")[3:] == [
        "other",
        "other",
    ]


def test_census_tract_keeps_leading_zeros_and_requires_14_digit_code(evaluate):
    codes = [
        60590012345678.9,
        9999999999999.9,
        1e14,
        -60590012345678.0,
        1e300,
        NAN,
        None,
    ]
    assert evaluate(census_code, codes, "double") == [60590012345678] + [None] * 6
    assert evaluate(extract_census_tract, codes, "double") == ["001234"] + [None] * 6


def test_build_error_metrics(frame):
    metrics_df = frame([(-1.0,), (None,)], "logerror double").withColumns(
        build_error_metrics(col("logerror"))
    )
    assert rows(metrics_df) == [(None, None, None), (-1.0, 1.0, 0.1)]


def exact_f_tail_probability(f: float, df_between: int, df_within: int) -> float:
    """Return the F upper-tail probability as a finite sum at 50-digit precision. Requires an even ``df_between``."""
    with localcontext(prec=50):
        a = Decimal(df_within) / 2
        x = df_within / (df_within + df_between * Decimal(f))
        total, term = 0, x**a
        for j in range(df_between // 2):
            total, term = total + term, term * (a + j) / (j + 1) * (1 - x)
        return float(total)


def test_f_test_p_value_is_accurate_up_to_a_trillion_degrees_of_freedom(frame):
    cases = [
        (f, df_between, df_within)
        for f in (0.0, 1e-6, 0.5, 1.0, 3.0, 13.0)
        for df_between in (2, 8, 100)
        for df_within in (1, 6, 1001, 10**5, 10**6, 10**7, 10**9, 10**12)
    ]
    p_values = frame(cases, "f double, a bigint, b bigint").select(
        f_test_p_value(col("f"), col("a"), col("b"))
    )
    assert [row[0] for row in p_values.collect()] == pytest.approx(
        [exact_f_tail_probability(*case) for case in cases], rel=1e-9
    )


def exact_t_tail_probability(t: float, dof: int) -> float:
    """Return the two-sided t p-value from the incomplete beta series, accurate to about 20 digits for ``dof >= 100``."""
    with localcontext(prec=60):
        a = Decimal(dof) / 2
        y = Decimal(t) ** 2 / (dof + Decimal(t) ** 2)
        log_gamma_ratio = (
            -1 / (8 * a) + 1 / (192 * a**3) - 1 / (640 * a**5) + 17 / (14336 * a**7)
        )
        total, term = (
            0,
            2 * (a * y / Decimal("3.14159265358979323846264338")).sqrt() * (1 - y) ** a,
        )
        for j in range(400):
            total, term = total + term, term * y * (2 * a + 1 + 2 * j) / (3 + 2 * j)
        return float(1 - total * log_gamma_ratio.exp())


def test_p_values_are_accurate_to_12_decimal_places_on_dense_grid(frame):
    grid = [round(10 ** (step / 20)) for step in range(40, 141)]
    cases = [
        (t * t, 1, n, exact_t_tail_probability(t, n))
        for n in grid
        for t in (0.125, 1.0, 1.5, 1.75, 2.0, 3.0, 5.0)
    ]
    for df_between in (2, 4, 8, 14, 100, 420):
        stddev = math.sqrt(2 / df_between)
        cases += [
            (f, df_between, n, exact_f_tail_probability(f, df_between, n))
            for n in grid
            for f in (0.9, 1.01, 1 + stddev, 2.01, 4)
        ]
    p_values = frame(cases, "f double, a bigint, b bigint, exact double").withColumn(
        "p", f_test_p_value(col("f"), col("a"), col("b"))
    )
    assert rows(p_values.filter("NOT abs(p - exact) <= 1e-12 OR p IS NULL")) == []


def test_t_test_p_value_matches_closed_form_and_is_null_when_undefined(evaluate):
    statistics = [0.0, 1e-9, -2.0, 50.0, math.inf]
    cauchy_p_values = [1 - 2 / math.pi * math.atan(abs(t)) for t in statistics]
    assert evaluate(
        lambda t: t_test_p_value(t, lit(1)), statistics, "double"
    ) == pytest.approx(cauchy_p_values, abs=1e-13)
    assert evaluate(lambda t: t_test_p_value(t, lit(5)), [None, NAN], "double") == [
        None,
        None,
    ]
    assert evaluate(lambda t: t_test_p_value(t, lit(0)), [1.0], "double") == [None]
