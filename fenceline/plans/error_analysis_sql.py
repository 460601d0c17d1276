"""DuckDB SQL reference queries for :mod:`fenceline.plans.error_analysis`."""

from fenceline.plans import shared_sql as sql
from fenceline.plans.cleaning_sql import STAGE_CTES
from fenceline.plans.error_analysis import RANKED_FEATURES
from fenceline.plans.extract import LABEL_COLUMNS

_MEDIAN_DEVIATIONS = """SELECT county, abs(logerror - median(logerror) OVER (PARTITION BY county)) AS distance
                FROM train WHERE county IN ('Ventura', 'Orange')"""
LEVENE_COUNTY_ERROR = f"{STAGE_CTES} SELECT * RENAME (f AS w) FROM ({sql.anova(_MEDIAN_DEVIATIONS, 'distance', 'county')})"

ANOVA_COUNTY_ERROR = STAGE_CTES + sql.anova("FROM train", "inverselogerror", "county")

_ONE_TO_NINE_BEDROOMS = (
    "FROM zipped WHERE bedrooms BETWEEN 1 AND 9 AND bedrooms = floor(bedrooms)"
)
ANOVA_BEDROOM_ERROR = STAGE_CTES + sql.anova(
    _ONE_TO_NINE_BEDROOMS, "logerror", "bedrooms"
)

ANOVA_BY_LABEL = STAGE_CTES + sql.union_all(
    f"SELECT '{label}' AS column_name, * FROM ({sql.anova('FROM latest', 'logerror', label)})"
    for label in LABEL_COLUMNS
)

SPEARMAN_ERROR_VALUE = STAGE_CTES + sql.spearman("FROM train", "logerror", "tax_value")

_AREA_EXPRESSIONS = {"zip": "regionidzip::VARCHAR", "tract": sql.TRACT}
_FLAGGED_AREAS = sql.union_all(
    f"""SELECT '{area_kind}' AS area_kind, *
        FROM ({sql.group_t_tests(f"SELECT {area_expr} AS area, logerror FROM zipped", "area")})
        WHERE t > 0 AND p / 2 < 0.05"""
    for area_kind, area_expr in _AREA_EXPRESSIONS.items()
)
EXPLORE_ERROR_DRIVERS = STAGE_CTES + _FLAGGED_AREAS


def _retest_areas_sql(area_kind: str, area_expr: str, split: str) -> str:
    homes_sql = f"""SELECT {area_expr} AS area, logerror FROM dated
                JOIN (SELECT {sql.fences("inverselogerror")} FROM train)
                  ON pow(10, logerror) > lower_fence AND pow(10, logerror) < upper_fence
                WHERE split = '{split}' AND regionidzip NOT NULL AND area NOT NULL"""
    return f"""SELECT area_kind, area, '{split}' AS split, train_t, coalesce(n, 0) AS n, mean_logerror,
                      (SELECT avg(logerror) FROM ({homes_sql})) AS overall_mean, t, p,
                      coalesce(t > 0 AND p / 2 < 0.05, false) AS confirmed
               FROM flagged LEFT JOIN ({sql.group_t_tests(homes_sql, "area")}) USING (area) WHERE area_kind = '{area_kind}'"""


CONFIRM_ERROR_DRIVERS = f"""{STAGE_CTES},
flagged AS MATERIALIZED (SELECT area_kind, area, t AS train_t FROM ({_FLAGGED_AREAS}))
{sql.union_all(_retest_areas_sql(*area, split) for area in _AREA_EXPRESSIONS.items() for split in ("validate", "test"))}"""

ZIP_ERROR_SCAN_BOTH_WAYS = f"""{STAGE_CTES}
SELECT *, CASE WHEN p < 0.05 AND t > 0 THEN 'higher' WHEN p < 0.05 AND t < 0 THEN 'lower' ELSE 'neither' END AS verdict
FROM ({sql.group_t_tests("FROM latest", "regionidzip")})"""

# The exact values that approx_rank_correlations estimates.
EXACT_RANK_CORRELATIONS = STAGE_CTES + sql.union_all(
    f"SELECT '{feature}' AS feature, * FROM ({sql.rank_correlation('FROM latest', feature, 'abs(logerror)')})"
    for feature in RANKED_FEATURES
)
