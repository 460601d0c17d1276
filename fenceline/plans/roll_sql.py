"""DuckDB reference queries for :mod:`fenceline.plans.roll`."""

from itertools import combinations

from fenceline.plans import shared_sql as sql
from fenceline.plans.extract_sql import DECODED_PARCELS
from fenceline.sources.tables import PROPERTIES

_COLUMNS = list(PROPERTIES.columns)
_STRING_COLUMNS = [
    name for name, data_type in PROPERTIES.columns.items() if data_type == "string"
]
_NUMERIC_COLUMNS = [
    name for name in _COLUMNS if name not in _STRING_COLUMNS and name != "parcelid"
]
_ROLL_CTE = f"WITH roll AS MATERIALIZED {sql.PROPERTY_ROWS}"

DESCRIBE_NUMERIC = _ROLL_CTE + sql.union_all(
    f"SELECT '{name}' AS column_name, count({name}) AS n, {sql.summary_statistics(name)} FROM roll"
    for name in _NUMERIC_COLUMNS
)

CORRELATION_TRIANGLE = f"""
SELECT column_b AS row_column, column_a AS col_column, n, r
FROM ({sql.correlations(sql.PROPERTY_ROWS, combinations(_NUMERIC_COLUMNS, 2))})"""

_RANKED_VALUES = sql.union_all(
    f"""SELECT '{name}' AS column_name, {name} AS {value_alias}, count(*) AS n,
               (row_number() OVER (ORDER BY n DESC, {name}))::INT AS place
        FROM ({DECODED_PARCELS}) WHERE {name} NOT NULL GROUP BY {name}"""
    for name, value_alias in (
        ("bedrooms", "number_value"),
        ("propertylandusedesc", "text_value"),
    )
)
VALUE_COUNTS = (
    f"SELECT column_name, place, number_value, text_value, n FROM ({_RANKED_VALUES})"
)

DISTINCT_AREAS = sql.union_all(
    f"""SELECT '{area_kind}' AS area_kind, area, count(*) OVER () AS distinct_count
        FROM (SELECT DISTINCT {area_expr} AS area FROM {sql.PROPERTY_ROWS}) WHERE area NOT NULL"""
    for area_kind, area_expr in (("zip", "regionidzip::VARCHAR"), ("tract", sql.TRACT))
)

PARCEL_COUNTY_AND_TRACT = f"""
SELECT parcelid, {sql.COUNTY} AS county, {sql.CENSUS_CODE} AS census_code, {sql.TRACT} AS tract,
       (census_code // 10000 % 1000000)::INT AS tract_number
FROM {sql.PROPERTY_ROWS}"""

SINGLE_UNIT_HOMES = f"""
SELECT parcelid, unitcnt, bedrooms, bathrooms, tax_value FROM ({DECODED_PARCELS})
WHERE propertylandusedesc = 'Single Family Residential' AND unitcnt <= 1"""

_NON_NULL_COUNTS = f"""
SELECT unnest({_COLUMNS}) AS column_name, unnest([{", ".join(f"count({name})" for name in _COLUMNS)}]) AS filled,
       count(*) AS total
FROM {sql.PROPERTY_ROWS}"""

NULLS_BY_COLUMN = f"""
SELECT column_name, total - filled AS num_rows_missing,
       100 * num_rows_missing / nullif(total, 0) AS percent_rows_missing
FROM ({_NON_NULL_COUNTS})"""

SPARSE_COLUMN_REPORT = f"""
SELECT column_name, filled, round_even(total / 2, 0)::BIGINT AS needed, filled >= needed AS kept FROM ({_NON_NULL_COUNTS})"""

_NAMES_IF_MISSING = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in _COLUMNS
)
_MISSING_COLUMNS_BY_PARCEL = f"SELECT parcelid, list_sort(list_distinct([{_NAMES_IF_MISSING}])) AS gaps FROM {sql.PROPERTY_ROWS}"

MISSING_CELLS_PER_PARCEL = f"""
SELECT parcelid, len(gaps)::INT AS num_cols_missing, 100 * len(gaps) / 56 AS percent_cols_missing,
       coalesce(array_to_string(gaps, ','), '') AS missing_columns
FROM ({_MISSING_COLUMNS_BY_PARCEL})"""

NULLS_BY_ROW = f"""
SELECT num_cols_missing, percent_cols_missing, count(*) AS row_count FROM ({MISSING_CELLS_PER_PARCEL}) GROUP BY ALL"""

HANDLE_MISSING_VALUES = f"""
SELECT parcelid, (len(names) - len(list_intersect(names, gaps)))::INT AS filled, len(names)::INT AS kept_columns
FROM ({_MISSING_COLUMNS_BY_PARCEL}), (SELECT list(column_name) AS names FROM ({SPARSE_COLUMN_REPORT}) WHERE kept)
WHERE filled >= round_even(0.75 * kept_columns, 0)"""

VALUE_OUTLIERS_WITHIN_ZIP = f"""
WITH parcels AS (SELECT parcelid, regionidzip, taxvaluedollarcnt AS tax_value FROM {sql.PROPERTY_ROWS})
SELECT *, if(tax_value < lower_fence, 'lower', 'upper') AS side
FROM parcels
JOIN (SELECT regionidzip, count(tax_value) AS n, {sql.fences("tax_value")} FROM parcels GROUP BY 1) USING (regionidzip)
WHERE tax_value NOT BETWEEN lower_fence AND upper_fence"""

SPLIT_HOLDOUT = f"""
SELECT parcelid, if({sql.three_way_split("parcelid")} = 'test', 'test', 'train') AS split FROM properties_2017"""

DUMMY_ENCODE_HEATING = f"""
WITH parcels AS ({DECODED_PARCELS}),
     categories AS (SELECT DISTINCT heatingorsystemdesc AS category FROM parcels WHERE category NOT NULL)
SELECT parcelid, category, (heatingorsystemdesc IS NOT DISTINCT FROM category)::INT AS indicator
FROM parcels, categories WHERE category > (SELECT min(category) FROM categories)"""

_EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in _STRING_COLUMNS)
CSV_ROUND_TRIP = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM {sql.PROPERTY_ROWS}"
