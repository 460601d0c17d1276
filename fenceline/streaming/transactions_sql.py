"""DuckDB SQL equivalents of the final results of :mod:`fenceline.streaming.transactions`."""

from fenceline.plans import shared_sql as sql
from fenceline.plans.extract_sql import ACQUIRE_LATEST_SNAPSHOT
from fenceline.plans.transactions_sql import SALES_WITH_PARCELS

STREAM_LATEST_SNAPSHOT = f"""
SELECT parcelid, logerror, transactiondate, regionidzip, tax_value, propertylandusedesc
FROM ({ACQUIRE_LATEST_SNAPSHOT})"""

STREAM_ZIP_ERROR_ALERTS = f"""
SELECT *, coalesce(t > 0 AND p / 2 < 0.05, false) AS alert
FROM ({sql.group_t_tests(SALES_WITH_PARCELS, "regionidzip")})"""

STREAM_MONTHLY_COUNTY_ERROR = f"""
SELECT coalesce(county, 'unknown') AS county, date_trunc('month', {sql.SALE_DATE})::DATE AS month_start,
       count(*) AS transactions, count(*) - count(logerror) AS missing_errors,
       avg(logerror) AS mean_logerror, avg(abs(logerror)) AS mean_abslogerror
FROM ({SALES_WITH_PARCELS}) WHERE month_start NOT NULL GROUP BY 1, 2"""

STREAM_ERROR_OUTLIERS = f"""
WITH ratios AS (SELECT parcelid, transactiondate, logerror, pow(10, logerror) AS inverselogerror FROM {sql.TRANSACTION_ROWS})
SELECT ratios.*, if(inverselogerror < lower_fence, 'lower', 'upper') AS side,
       if(inverselogerror < lower_fence, lower_fence, upper_fence) AS fence
FROM ratios
JOIN (SELECT {sql.fences("inverselogerror")} FROM ratios) ON inverselogerror NOT BETWEEN lower_fence AND upper_fence"""
