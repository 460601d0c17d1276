"""Tail probabilities of the F and t distributions.

Spark SQL provides neither, but it bundles Apache Commons Math, whose special functions can be called
through ``reflect``. They are evaluated once per statistical test, never per input row.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnan, lit, log1p, reflect, when

# When df_within is much larger than df_between, the beta function's argument is too close to 1 for double
# precision. A series of gamma functions is used instead while its expansion parameter is below this limit.
_EXPANSION_LIMIT = 0.02


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    return reflect(java_class, lit(method), *args).cast("double")


def _gamma_expansion(b: Column, scale: Column, log_odds: Column) -> Column:
    """Evaluate the first four terms of the DiDonato and Morris (1992) expansion as a weighted mean of gamma tails."""
    m = b - 1
    coefficients = [
        lit(1.0),
        m / 24,
        m * (5 * m - 2) / 5_760,
        m * ((35 * m - 42) * m + 16) / 2_903_040,
    ]
    weights, tails, factor = [], [], lit(1.0)
    for n, coefficient in enumerate(coefficients):
        weights.append(coefficient * factor)
        tails.append(
            _call_special_function(
                "Gamma", "regularizedGammaQ", b + 2 * n, scale * log_odds
            )
        )
        factor = factor * (b + 2 * n) * (b + 2 * n + 1) / F.pow(scale, 2)
    return sum(
        weight * tail for weight, tail in zip(weights, tails, strict=True)
    ) / sum(weights)


def f_test_p_value(f: Column, df_between: Column, df_within: Column) -> Column:
    """Return the upper-tail p-value of the F statistic ``f``, or null if the test is undefined."""
    a, b = df_within / 2.0, df_between / 2.0
    odds = f * b / a
    scale, log_odds = a + (b - 1) / 2, log1p(odds)
    use_expansion = (b + 3) * F.pow(
        greatest((b + 3) / a, log_odds), 2
    ) < _EXPANSION_LIMIT
    lower_tail = _call_special_function(
        "Beta", "regularizedBeta", odds / (1 + odds), b, a
    )
    upper_tail = _call_special_function("Beta", "regularizedBeta", 1 / (1 + odds), a, b)
    p_value = (
        when(f == math.inf, 0.0)
        .when(use_expansion, _gamma_expansion(b, scale, log_odds))
        .when(odds < (b + 1) / (a + 1), 1 - lower_tail)
        .otherwise(upper_tail)
    )
    return when((f >= 0) & ~isnan(f) & (a > 0) & (b > 0), p_value)


def t_test_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of the Student's t statistic ``t``."""
    return f_test_p_value(t * t, lit(1), degrees_of_freedom)
