"""DuckDB SQL reference query for :mod:`fenceline.plans.report`."""

from fenceline.plans import error_analysis_sql
from fenceline.plans.shared_sql import union_all

EXPLORATION_REPORT = union_all(
    f"SELECT '{name}' AS test_name, n, {statistic_col} AS statistic, p, reject_null FROM ({query})"
    for name, statistic_col, query in (
        ("levene_county_error", "w", error_analysis_sql.LEVENE_COUNTY_ERROR),
        ("anova_county_error", "f", error_analysis_sql.ANOVA_COUNTY_ERROR),
        ("spearman_error_value", "rho", error_analysis_sql.SPEARMAN_ERROR_VALUE),
        ("anova_bedroom_error", "f", error_analysis_sql.ANOVA_BEDROOM_ERROR),
    )
)
