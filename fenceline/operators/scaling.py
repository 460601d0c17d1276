"""Min-max scaling of plain numeric columns.

MLlib's scaler requires vectors, rejects nulls and maps a constant column to 0.5. This one preserves nulls
and treats a zero range as 1, so that a constant column becomes 0.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from fenceline.functions.missing import number, as_double_sql


def compute_column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float] | None]:
    """Compute each column's (min, max) in one pass, or None for a column with no values."""
    min_max_row = df.selectExpr(
        *(f"array(min({x}), max({x}))" for x in map(as_double_sql, columns))
    ).collect()[0]
    return {
        name: None if low is None else (low, high)
        for name, (low, high) in zip(columns, min_max_row, strict=True)
    }


@dataclass(frozen=True)
class Scaler:
    """A fitted min-max scaler. Values outside the fitted range scale to outside [0, 1] and are not clipped."""

    ranges: Mapping[str, Sequence[float] | None]

    def scaled(self, name: str) -> Column:
        """Return the scaled column, or all nulls if the column had no values at fit time."""
        if self.ranges[name] is None:
            return lit(None).cast("double")
        low, high = self.ranges[name]
        return (number(name) - low) / (high - low or 1.0)

    def unscaled(self, name: str, value):
        """Convert a scaled number or Column back to original units."""
        low, high = self.ranges[name]
        return low + value * (high - low or 1.0)

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Scale the columns in place, or into new columns whose names end in ``suffix``."""
        return df.withColumns(
            {name + suffix: self.scaled(name) for name in self.ranges}
        )


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a min-max scaler on the non-missing values of each column."""
    return Scaler(compute_column_ranges(df, columns))
