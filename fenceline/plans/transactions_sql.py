"""DuckDB reference queries for :mod:`fenceline.plans.transactions`."""

from fenceline.plans import shared_sql as sql

SALES_WITH_PARCELS = f"SELECT *, {sql.COUNTY} AS county FROM {sql.TRANSACTION_ROWS} JOIN {sql.PROPERTY_ROWS} USING (parcelid)"

TRANSACTION_ERROR_MEASURES = f"""
SELECT parcelid, transactiondate, {sql.SALE_DATE} AS sale_date,
       coalesce(sale_date < DATE '2018-01-01', false) AS before_cutoff,
       logerror, abs(logerror) AS abslogerror, pow(10, logerror) AS inverselogerror
FROM {sql.TRANSACTION_ROWS}"""

TRANSACTIONS_IN_DATE_ORDER = f"""
SELECT row_number() OVER (ORDER BY transactiondate NULLS FIRST, parcelid, logerror NULLS FIRST) AS ordinal,
       transactiondate, parcelid, logerror, fips, regionidzip, taxvaluedollarcnt AS tax_value
FROM ({SALES_WITH_PARCELS}) ORDER BY ordinal"""

REPEAT_PARCEL_AUDIT = f"""
WITH sales AS (
    SELECT parcelid, logerror, nullif(transactiondate, '') AS sold,
           max(sold) OVER (PARTITION BY parcelid) AS latest_date
    FROM {sql.TRANSACTION_ROWS} WHERE parcelid NOT NULL
)
SELECT parcelid, count(*) AS transactions, count(DISTINCT (sold, logerror)) AS distinct_transactions, latest_date,
       count(*) FILTER (sold IS NOT DISTINCT FROM latest_date) AS rows_on_latest_date,
       max(logerror) FILTER (sold IS NOT DISTINCT FROM latest_date) AS kept_logerror
FROM sales GROUP BY parcelid, latest_date HAVING count(*) > 1"""

MEAN_ERROR_BY_ZIP = f"""
WITH located AS (SELECT * FROM ({SALES_WITH_PARCELS}) WHERE fips NOT NULL AND regionidzip NOT NULL)
SELECT fips, regionidzip, count(*) AS transactions, count(DISTINCT parcelid) AS parcels, count(logerror) AS n,
       avg(logerror) AS mean_logerror, (SELECT avg(logerror) FROM located) AS overall_mean
FROM located GROUP BY fips, regionidzip"""

_PERCENTILES = f"{[percentile / 100 for percentile in range(101)]}::DOUBLE[]"
EXACT_ERROR_QUANTILES = f"""
SELECT unnest(range(101))::INT AS percentage, count(logerror) AS n,
       unnest(quantile_cont(logerror, {_PERCENTILES})) AS logerror,
       unnest(quantile_cont(abs(logerror), {_PERCENTILES})) AS abslogerror
FROM {sql.TRANSACTION_ROWS}"""

ERROR_HISTOGRAM = f"""
SELECT * EXCLUDE (column_name) FROM ({sql.histograms(f"SELECT 0 AS column_name, logerror AS x FROM {sql.TRANSACTION_ROWS}")})"""

_ERROR_MOMENTS = f"SELECT count(logerror) AS n, avg(logerror) AS mean, stddev_samp(logerror) AS std FROM {sql.TRANSACTION_ROWS}"
TTEST_ERROR_BIAS = sql.with_reject_null(sql.t_tests(_ERROR_MOMENTS, "mean", "0"))

_SALES_IN_KNOWN_COUNTIES = f"{SALES_WITH_PARCELS} WHERE county NOT NULL"
SPEARMAN_BY_COUNTY = sql.spearman(
    _SALES_IN_KNOWN_COUNTIES, "logerror", "taxvaluedollarcnt", "county"
)
