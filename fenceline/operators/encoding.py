"""One-hot encoding of categorical columns.

Category values come from the data and can be arbitrary strings. Expressions therefore refer to a category only
by its index in a constant array, and the value becomes part of a column name only in the final step.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit, posexplode

from fenceline.functions.columns import column, constant_array, quote_identifier
from fenceline.functions.missing import drop_missing


@dataclass(frozen=True)
class OneHotEncoding:
    """Maps each encoded category of ``source`` to its indicator column name. ``omitted`` holds any dropped category."""

    source: str
    column_names: dict[str, str]
    omitted: list[str]

    def transform(
        self, df: DataFrame, levels: Sequence[tuple[float, float] | None] | None = None
    ) -> DataFrame:
        """Replace the source column with indicator columns. Missing and unseen values are encoded as all zeros.

        For each indicator, ``levels`` gives two doubles to use in place of 0 and 1, or None for an all-null column.
        """

        def indicator_sql(position: int) -> str:
            if levels is None:
                return f"int(_position = {position})"
            if levels[position] is None:
                return "double(NULL)"
            off_value, on_value = levels[position]
            return f"if(_position = {position}, {on_value!r}D, {off_value!r}D)"

        other_columns = [name for name in df.columns if name != self.source]
        indexed_df = df.select(
            *map(quote_identifier, other_columns),
            self._position_among(self.column_names).alias("_position"),
        )
        indicators = (
            f"{indicator_sql(position)} AS _{position}"
            for position in range(len(self.column_names))
        )
        return indexed_df.selectExpr(
            *map(quote_identifier, other_columns), *indicators
        ).toDF(*other_columns, *self.column_names.values())

    def stack(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per encoded ``category``, with its ``position`` and ``indicator``."""
        categories = posexplode(constant_array(self.column_names, "string")).alias(
            "position", "category"
        )
        indicator = (
            column(self.source).cast("string").eqNullSafe(col("category")).cast("int")
        )
        return (
            df.select("*", categories)
            .withColumn("indicator", indicator)
            .drop(self.source)
        )

    def is_unseen(self) -> Column:
        """Return whether the source value is non-null and matches neither an encoded nor an omitted category."""
        return column(self.source).isNotNull() & (
            self._position_among([*self.omitted, *self.column_names]) < 0
        )

    def _position_among(self, categories: Sequence[str]) -> Column:
        position = array_position(
            constant_array(categories, "string"), column(self.source).cast("string")
        )
        return coalesce(position, lit(0)) - 1


def fit_one_hot_encoding(
    df: DataFrame, source: str, drop_first: bool = True
) -> OneHotEncoding:
    """Fit an encoding on a column's distinct categories, sorted ascending. The first is dropped by default.

    Indicator columns are named ``<source>=<category>``. Spark column names are case-insensitive, so names
    that collide get a suffix: ``gender=Male`` is followed by ``gender=male~2``.
    """
    distinct_df = (
        drop_missing(df, source).select(column(source).alias("value")).distinct()
    )
    categories = [
        text
        for _, text in sorted(
            distinct_df.selectExpr("value", "string(value)").collect()
        )
    ]

    used_names = {_fold_case(name) for name in df.columns}
    column_names = {}
    for category in categories[drop_first:]:
        name, suffix = f"{source}={category}", 1
        while _fold_case(name) in used_names:
            suffix += 1
            name = f"{source}={category}~{suffix}"
        used_names.add(_fold_case(name))
        column_names[category] = name
    return OneHotEncoding(source, column_names, categories[:drop_first])


def _fold_case(name: str) -> str:
    """Normalize case so that names Spark treats as equal match, including those with a dotless or dotted I."""
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")
