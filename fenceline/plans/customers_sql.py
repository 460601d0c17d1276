"""DuckDB SQL reference queries for :mod:`fenceline.plans.customers`."""

from fenceline.plans import shared_sql as sql
from fenceline.plans.customers import MEASURES

SUMMARIZE_CUSTOMERS = sql.union_all(
    f"""SELECT '{name}' AS column_name, {ordinal} AS ordinal,
               '{"bigint" if name in MEASURES else "string"}' AS data_type,
               count(*) AS row_count, count(*) - count({name}) AS num_rows_missing,
               100 * num_rows_missing / nullif(row_count, 0) AS percent_rows_missing,
               {sql.summary_statistics(name if name in MEASURES else "NULL")}
        FROM mall_customers"""
    for ordinal, name in enumerate(("gender", *MEASURES), start=1)
)

_TRIM_CTES = f"WITH {sql.sequential_trim_ctes('FROM mall_customers', MEASURES)}"

CUSTOMER_OUTLIER_ROWS = _TRIM_CTES + sql.union_all(
    f"""SELECT customer_id, '{name}' AS column_name, if({name} < lower_fence, 'lower', 'upper') AS side,
               {name} AS observed, if({name} < lower_fence, lower_fence, upper_fence) AS fence
        FROM left{step}
        JOIN (SELECT {sql.fences(name)} FROM left{step}) ON {name} NOT BETWEEN lower_fence AND upper_fence"""
    for step, name in enumerate(MEASURES)
)

TRIM_CUSTOMER_OUTLIERS_AT_ONCE = " INTERSECT ".join(
    f"""SELECT mall_customers.* FROM mall_customers
        JOIN (SELECT {sql.fences(name)} FROM mall_customers) ON {name} BETWEEN lower_fence AND upper_fence"""
    for name in MEASURES
)

PREPARATION_CTES = f"""{_TRIM_CTES},
labelled AS MATERIALIZED (SELECT *, {sql.three_way_split("customer_id")} AS split FROM left3),
categories AS (SELECT DISTINCT gender AS category FROM left3 WHERE gender > (SELECT min(gender) FROM left3)),
features AS (
    SELECT customer_id, split, unnest({list(MEASURES)}) AS feature, unnest([{", ".join(MEASURES)}]) AS x FROM labelled
    UNION ALL
    SELECT customer_id, split, 'gender=' || category, (gender IS NOT DISTINCT FROM category)::INT
    FROM labelled, categories
),
ranges AS (SELECT feature, min(x) AS low, max(x) AS high FROM features WHERE split = 'train' GROUP BY feature)"""

PREPARE_CUSTOMERS = f"""{PREPARATION_CTES}
SELECT customer_id, feature, split, (x - low) / if(low = high, 1, high - low) AS scaled
FROM features LEFT JOIN ranges USING (feature)"""
