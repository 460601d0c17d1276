"""Outlier detection with Tukey's fences: values more than 1.5 interquartile ranges below Q1 or above Q3."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    struct,
    when,
)

from fenceline.functions.columns import column, get_numeric_columns, quote_identifier
from fenceline.functions.missing import drop_missing, number
from fenceline.operators.joins import join_many_to_one
from fenceline.operators.quantiles import compute_exact_distributions
from fenceline.operators.ranks import compute_group_quantiles
from fenceline.operators.reshape import stack_numeric_columns
from fenceline.operators.sketches import sketch_quartiles
from fenceline.sources.workspace import materialize, create_local_df

# Distance from a quartile to its fence, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def compute_fence_bounds(q1, q3, multiplier: float = IQR_MULTIPLIER):
    """Return the lower and upper fence for two quartiles, which may be numbers or columns."""
    margin = multiplier * (q3 - q1)
    return q1 - margin, q3 + margin


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")


def _classify_outlier_side(value: Column, lower: Column, upper: Column) -> Column:
    return when(value < lower, "lower").when(value > upper, "upper")


@dataclass(frozen=True)
class Fences:
    """Tukey's fences fitted on ``n`` values of a column. With no values, the bounds are None and no row passes."""

    column_name: str
    n: int
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None

    @classmethod
    def around(
        cls,
        column_name: str,
        n: int,
        q1: float | None,
        q3: float | None,
        multiplier: float = IQR_MULTIPLIER,
    ) -> "Fences":
        return cls(
            column_name,
            n,
            q1,
            q3,
            *(compute_fence_bounds(q1, q3, multiplier) if n else (None, None)),
        )

    def contain(self, inclusive: bool = False) -> Column:
        """Return a predicate for values between the fences. The bounds are excluded unless ``inclusive``.

        The raw column is compared with literals to allow predicate pushdown. NaN, which Spark
        orders above every number, is filtered out just like null.
        """
        value = column(self.column_name)
        lower = _double_literal(self.lower)
        upper = _double_literal(self.upper)
        return (
            (value >= lower) & (value <= upper)
            if inclusive
            else (value > lower) & (value < upper)
        )

    def side(self) -> Column:
        """Return ``lower`` or ``upper`` for a value strictly outside the fences, otherwise null."""
        return _classify_outlier_side(
            number(self.column_name),
            _double_literal(self.lower),
            _double_literal(self.upper),
        )

    def passed(self) -> Column:
        """Return the violated bound for a value strictly outside the fences, otherwise null."""
        value = number(self.column_name)
        lower = _double_literal(self.lower)
        upper = _double_literal(self.upper)
        return when(value < lower, lower).when(value > upper, upper)


def within(fences: Sequence[Fences], inclusive: bool = False) -> Column:
    """Return a predicate for rows inside the fences of every column."""
    return reduce(and_, (fence.contain(inclusive) for fence in fences), lit(True))


def fit_fences(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> list[Fences]:
    """Fit each column's fences independently from its exact quartiles. All columns share the same passes."""
    distributions = compute_exact_distributions(df, columns, (0.25, 0.75))
    return [
        Fences.around(
            name, distributions[name].n, *distributions[name].quantiles, multiplier
        )
        for name in columns
    ]


def fit_approx_fences(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> list[Fences]:
    """Like :func:`fit_fences`, but from approximate quartiles and in a single pass."""
    quartiles = {
        row.column_name: row for row in sketch_quartiles(df, columns).collect()
    }
    return [
        Fences.around(
            name, quartiles[name].n, quartiles[name].q1, quartiles[name].q3, multiplier
        )
        for name in columns
    ]


def fit_sequential_fences(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> list[Fences]:
    """Fit each column's fences on the rows strictly inside the fences of all preceding columns.

    Column order matters, and each column needs its own passes over ``df``.
    """
    fences = []
    for name in columns:
        fences += fit_fences(df, [name], multiplier)
        df = df.filter(fences[-1].contain())
    return fences


def trim_outliers(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    multiplier: float = IQR_MULTIPLIER,
    key: str | None = None,
) -> DataFrame:
    """Keep the rows strictly inside each column's sequentially fitted fences. Rows with missing values are dropped.

    ``columns`` defaults to all numeric columns except ``key``, in schema order.
    """
    columns = get_numeric_columns(df, exclude=[key]) if columns is None else columns
    return df.filter(within(fit_sequential_fences(df, columns, multiplier)))


def _first_failed_fence_index(fences: Sequence[Fences]) -> Column:
    """Return the index of the first fence check that a row fails, or ``len(fences)`` if it passes all of them."""
    failed_indices = (
        when(fence.contain(), None).otherwise(index)
        for index, fence in enumerate(fences)
    )
    return coalesce(*failed_indices, lit(len(fences)))


def find_sequential_outliers(
    df: DataFrame, fences: Sequence[Fences], key: str
) -> DataFrame:
    """Return the rows that sequential trimming removes for being strictly outside, with the violated fence.

    Rows removed for a missing value, or for a value exactly on a fence, are not included.
    """
    violations = (
        struct(
            lit(fence.column_name).alias("column_name"),
            fence.side().alias("side"),
            column(fence.column_name).alias("observed"),
            fence.passed().alias("fence"),
        )
        for fence in fences
    )
    violations_df = df.select(
        quote_identifier(key),
        get(array(*violations), _first_failed_fence_index(fences)).alias("finding"),
    )
    return violations_df.filter("finding.side IS NOT NULL").select(
        quote_identifier(key), "finding.*"
    )


def label_trimming_outcomes(
    df: DataFrame, fences: Sequence[Fences], key: str
) -> DataFrame:
    """Label each row with its sequential trimming outcome: ``kept``, the ``removed_by`` column and the ``reason``.

    The ``reason`` is ``missing``, or ``lower`` or ``upper`` for a value on or beyond that fence.
    """

    def build_removal_struct(fence: Fences) -> Column:
        value = number(fence.column_name)
        reason = (
            when(value.isNull(), "missing")
            .when(value <= _double_literal(fence.lower), "lower")
            .otherwise("upper")
        )
        return struct(lit(fence.column_name), reason)

    removals = array(*map(build_removal_struct, fences)).cast(
        "array<struct<removed_by: string, reason: string>>"
    )
    labelled_df = df.select(
        quote_identifier(key),
        get(removals, _first_failed_fence_index(fences)).alias("removal"),
    )
    return labelled_df.selectExpr(
        quote_identifier(key), "removal IS NULL AS kept", "removal.*"
    )


def summarize_trimming_steps(df: DataFrame, fences: Sequence[Fences]) -> DataFrame:
    """Return one row per sequential trimming ``step``, with its fences and the row counts before and after it."""
    steps = (
        struct(
            lit(index + 1).alias("step"),
            lit(fence.column_name).alias("column_name"),
            _double_literal(fence.lower).alias("lower_fence"),
            _double_literal(fence.upper).alias("upper_fence"),
            expr(f"count_if(passed >= {index}) AS rows_before"),
            expr(f"count_if(passed > {index}) AS rows_after"),
        )
        for index, fence in enumerate(fences)
    )
    counts_df = df.select(_first_failed_fence_index(fences).alias("passed")).agg(
        array(*steps).alias("steps")
    )
    return counts_df.select(inline("steps"))


def count_by_fence_side(df: DataFrame, fences: Sequence[Fences]) -> DataFrame:
    """Return one row per column with its fences and the counts of values strictly below, above and between them."""
    fences_df = create_local_df(
        df.sparkSession,
        [(position, *astuple(fence)) for position, fence in enumerate(fences)],
        "position int, column_name string, n bigint, q1 double, q3 double, lower_fence double, upper_fence double",
    )
    # Safe to broadcast: the fences table has one row per column.
    values_df = stack_numeric_columns(df, [fence.column_name for fence in fences]).join(
        broadcast(fences_df), "position"
    )
    counts_df = values_df.groupBy("position").agg(
        expr("count_if(value < lower_fence) AS n_below"),
        expr("count_if(value > upper_fence) AS n_above"),
        expr("count_if(value > lower_fence AND value < upper_fence) AS n_inside"),
    )
    joined_df = fences_df.join(counts_df, "position", "left")
    return joined_df.fillna(0, ["n_below", "n_above", "n_inside"]).drop("position")


def with_group_fences(
    df: DataFrame, value_col: str, group_col: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add each group's ``n``, exact quartiles and fences to its rows, dropping rows with a missing value or group."""
    quartiles_df = materialize(
        compute_group_quantiles(
            df, value_col, group_col, {"q1": 0.25, "median": 0.5, "q3": 0.75}
        )
    )
    lower, upper = compute_fence_bounds(col("q1"), col("q3"), multiplier)
    fences_df = quartiles_df.withColumns({"lower_fence": lower, "upper_fence": upper})
    return join_many_to_one(
        drop_missing(df, value_col, group_col), fences_df, group_col
    )


def find_group_outliers(
    df: DataFrame, value_col: str, group_col: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the rows strictly outside their group's fences, with those fences and the ``side``."""
    side = _classify_outlier_side(
        column(value_col), col("lower_fence"), col("upper_fence")
    )
    with_fences_df = with_group_fences(df, value_col, group_col, multiplier)
    labelled_df = with_fences_df.select(
        *map(quote_identifier, df.columns),
        "n",
        "lower_fence",
        "upper_fence",
        side.alias("side"),
    )
    return labelled_df.filter("side IS NOT NULL")
