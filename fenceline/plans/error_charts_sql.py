"""DuckDB SQL reference queries for :mod:`fenceline.plans.error_charts`."""

from itertools import product

from fenceline.plans import shared_sql as sql
from fenceline.plans.cleaning_sql import STAGE_CTES
from fenceline.plans.error_charts import PLOTTED_COLUMNS
from fenceline.plans.extract import EXTRACT_COLUMNS

_MEASURES = {
    name: name for name, data_type in EXTRACT_COLUMNS.items() if data_type != "string"
}
_MEASURES["transactiondate"] = "transactiondate - DATE '1970-01-01'"
_NUMBERS = sql.union_all(
    f"SELECT '{name}' AS column_name, ({expr})::DOUBLE AS x FROM dated"
    for name, expr in _MEASURES.items()
)
_CATEGORIES = sql.union_all(
    f"""SELECT '{name}' AS column_name, row_number() OVER (ORDER BY {name}) - 1 AS bin,
               {name} AS category, count(*) AS n
        FROM dated WHERE {name} NOT NULL GROUP BY {name}"""
    for name in (*EXTRACT_COLUMNS, "county")
    if name not in _MEASURES
)
HISTOGRAM_ALL_COLUMNS = f"""{STAGE_CTES}
SELECT column_name, bin, category, lower_edge, upper_edge, n
FROM ({sql.union_all([sql.histograms(_NUMBERS), _CATEGORIES])})"""

ERROR_RATIO_HISTOGRAM = f"""{STAGE_CTES}
SELECT * EXCLUDE (column_name) FROM ({sql.histograms("SELECT 0 AS column_name, inverselogerror AS x FROM exported")})"""


def _box_plot_sql(table: str, by: str) -> str:
    return f"""
    WITH boxes AS (
        SELECT {by}, count(logerror) AS n, {sql.summary_statistics("logerror")}, {sql.fences("logerror")}
        FROM {table} GROUP BY {by} HAVING n > 0
    )
    SELECT '{by}' AS plot, (row_number() OVER (ORDER BY {by}))::INT AS box, {by}, n, q1, median, q3,
           least(q1, min(logerror) FILTER (logerror >= lower_fence)) AS whisker_low,
           greatest(q3, max(logerror) FILTER (logerror <= upper_fence)) AS whisker_high,
           count(*) FILTER (logerror NOT BETWEEN lower_fence AND upper_fence) AS n_outliers
    FROM {table} JOIN boxes USING ({by}) GROUP BY {by}, n, q1, median, q3"""


ERROR_BOX_STATS = f"""{STAGE_CTES}
SELECT plot, box, county, bedrooms, n, whisker_low, q1, median, q3, whisker_high, n_outliers
FROM ({sql.union_all([_box_plot_sql("train", "county"), _box_plot_sql("zipped", "bedrooms")])})"""

VALUE_ERROR_DENSITY = STAGE_CTES + sql.union_all(
    f"""SELECT '{y}' AS plot, county, x_bin, y_bin, x_lo + x_bin * (x_hi - x_lo) / 50 AS x_lower,
               y_lo + y_bin * (y_hi - y_lo) / 50 AS y_lower, count(*) AS n
        FROM (SELECT county, {sql.equal_width_bins("tax_value", 50, "x_")}, {sql.equal_width_bins(y, 50, "y_")}
              FROM {table} WHERE county NOT NULL AND tax_value NOT NULL AND {y} NOT NULL)
        GROUP BY ALL"""
    for y, table in (("logerror", "train"), ("inverselogerror", "exported"))
)

VALUE_MAP_GRID = f"""{STAGE_CTES}
SELECT x_bin AS latitude_bin, y_bin AS longitude_bin, x_lo + x_bin * (x_hi - x_lo) / 50 AS latitude_lower,
       y_lo + y_bin * (y_hi - y_lo) / 50 AS longitude_lower, count(*) AS n, avg(tax_value) AS mean_tax_value
FROM (SELECT tax_value, {sql.equal_width_bins("latitude", 50, "x_")}, {sql.equal_width_bins("longitude", 50, "y_")}
      FROM train WHERE latitude NOT NULL AND longitude NOT NULL AND tax_value NOT NULL)
GROUP BY ALL"""

PEARSON_MATRIX = STAGE_CTES + sql.correlations(
    "FROM exported", product(PLOTTED_COLUMNS, repeat=2)
)

FEATURE_ERROR_PROFILE = STAGE_CTES + sql.union_all(
    f"""SELECT '{feature}' AS feature, bin, lo + bin * (hi - lo) / 10 AS lower_edge, count(*) AS n,
               avg(abslogerror) AS mean_error, min(abslogerror) AS min_error, max(abslogerror) AS max_error
        FROM (SELECT abslogerror, {sql.equal_width_bins(feature, 10)} FROM zipped WHERE {feature} NOT NULL) GROUP BY ALL"""
    for feature in PLOTTED_COLUMNS
)
