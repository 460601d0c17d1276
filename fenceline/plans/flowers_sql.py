"""DuckDB SQL reference queries for :mod:`fenceline.plans.flowers`, excluding randomly initialized jobs."""

from fenceline.plans import shared_sql as sql
from fenceline.plans.flowers import MEASURES


def _scaled(column: str) -> str:
    min_expr = f"min({column}) OVER ()"
    max_expr = f"max({column}) OVER ()"
    return f"({column} - {min_expr}) / if({min_expr} = {max_expr}, 1, {max_expr} - {min_expr})"


MINMAX_SCALE_FLOWERS = f"""
SELECT flower_id, {", ".join(f"{_scaled(name)} AS {name}" for name in MEASURES)}, species FROM {sql.FLOWER_ROWS}"""

_FLOWERS_WITH_LENGTHS = (
    f"{sql.FLOWER_ROWS} WHERE sepal_length NOT NULL AND petal_length NOT NULL"
)

FLOWER_SPECIES_DENSITY = f"""
SELECT species, x_bin, y_bin, x_lo + x_bin * (x_hi - x_lo) / 50 AS x_lower,
       y_lo + y_bin * (y_hi - y_lo) / 50 AS y_lower, count(*) AS n
FROM (SELECT species, {sql.equal_width_bins("sepal_length", 50, "x_")}, {sql.equal_width_bins("petal_length", 50, "y_")}
      FROM {_FLOWERS_WITH_LENGTHS} AND species NOT NULL)
GROUP BY ALL"""
