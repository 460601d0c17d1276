"""DuckDB SQL reference queries for :mod:`fenceline.plans.customer_exports`."""

from fenceline.plans import shared_sql as sql
from fenceline.plans.customers import MEASURES
from fenceline.plans.customers_sql import PREPARATION_CTES

_HEADER = ["customer_id", "gender", *MEASURES]
_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * len(_HEADER))
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(raw.{name} LIKE '"%', replace(raw.{name}[2:-2], '""', '"'), raw.{name}), '') AS {name}"""
    for name in _HEADER
)
_HAS_INVALID_NUMBER = " OR ".join(
    f"NOT regexp_full_match({name}, '-?[0-9]{{1,18}}')"
    for name in ("customer_id", *MEASURES)
)

_RECORD_CTES = f"""
WITH texts AS (
    SELECT line_id, file_name, line, regexp_full_match(line, '{_RECORD_PATTERN}') AS well_formed, {_UNQUOTED_FIELDS}
    FROM (SELECT *, regexp_extract(line, '^{_RECORD_PATTERN}$', {_HEADER}) AS raw FROM mall_customer_lines)
    WHERE line NOT IN ('', '{",".join(_HEADER)}')
), records AS MATERIALIZED (
    SELECT *, CASE WHEN NOT well_formed THEN 'fields' WHEN customer_id IS NULL THEN 'key'
                   WHEN {_HAS_INVALID_NUMBER} THEN 'number' END AS reason
    FROM texts
)"""

LOAD_CUSTOMER_CSV = f"""{_RECORD_CTES}
SELECT line_id, customer_id::BIGINT AS customer_id, gender, {", ".join(f"{name}::BIGINT AS {name}" for name in MEASURES)}
FROM records WHERE reason IS NULL"""

CUSTOMER_CSV_REJECTS = f"{_RECORD_CTES} SELECT line_id, file_name, line, reason FROM records WHERE reason NOT NULL"

INFER_CSV_TYPES = _RECORD_CTES + sql.union_all(
    f"""SELECT '{name}' AS column_name, {ordinal} AS ordinal, count(*) - count({name}) AS n_empty,
               count(*) FILTER (regexp_full_match({name}, '-?[0-9]{{1,18}}')) AS n_integer,
               count(*) FILTER (regexp_full_match({name}, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')) - n_integer
                   AS n_decimal,
               count({name}) - n_integer - n_decimal AS n_text,
               CASE WHEN n_text > 0 OR count({name}) = 0 THEN 'string'
                    WHEN n_decimal > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
        FROM records WHERE well_formed"""
    for ordinal, name in enumerate(_HEADER, start=1)
)

LATEST_EXPORTED_LINES = f"FROM ({LOAD_CUSTOMER_CSV}) QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_id)"

ATTACH_CUSTOMER_SOURCES = f"""
SELECT customer_id, kept.customer_id NOT NULL AS in_database, exported.customer_id NOT NULL AS in_csv,
       {", ".join(f"kept.{name}" for name in _HEADER[1:])},
       {", ".join(f"exported.{name} AS csv_{name}" for name in _HEADER[1:])},
       {" AND ".join(f"kept.{name} IS NOT DISTINCT FROM exported.{name}" for name in _HEADER)} AS agree
FROM mall_customers kept FULL JOIN ({LATEST_EXPORTED_LINES}) exported USING (customer_id)"""

_WITHIN_FENCES = " AND ".join(
    f"""{name} > (SELECT lower_fence FROM (SELECT {sql.fences(name)} FROM left{step}))
        AND {name} < (SELECT upper_fence FROM (SELECT {sql.fences(name)} FROM left{step}))"""
    for step, name in enumerate(MEASURES)
)

APPLY_STORED_PREPARATION = f"""{PREPARATION_CTES},
lines AS MATERIALIZED (
    SELECT *, coalesce({_WITHIN_FENCES}, false) AS inside_fences,
           gender NOT NULL AND gender NOT IN (SELECT gender FROM left3 WHERE gender NOT NULL) AS unseen_gender
    FROM ({LOAD_CUSTOMER_CSV})
), cells AS (
    SELECT lines.*, unnest({list(MEASURES)}) AS feature, unnest([{", ".join(MEASURES)}]) AS x FROM lines
    UNION ALL
    SELECT lines.*, 'gender=' || category, (gender IS NOT DISTINCT FROM category)::INT FROM lines, categories
)
SELECT line_id, feature, customer_id, (x - low) / if(low = high, 1, high - low) AS scaled, unseen_gender, inside_fences
FROM cells LEFT JOIN ranges USING (feature)"""
