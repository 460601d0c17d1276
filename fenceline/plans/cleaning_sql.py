"""DuckDB SQL reference queries for :mod:`fenceline.plans.cleaning`."""

from fenceline.plans import shared_sql as sql
from fenceline.plans.cleaning import SCALED_FEATURES, SCREENED_COLUMNS, TRIMMED_COLUMNS
from fenceline.plans.extract import EXTRACT_COLUMNS
from fenceline.plans.extract_sql import ACQUIRE_LATEST_SNAPSHOT

# CTEs for each stage from the extract to the exported training set. Append a SELECT to form a complete query.
STAGE_CTES = f"""
WITH latest AS MATERIALIZED ({ACQUIRE_LATEST_SNAPSHOT}),
single_family AS MATERIALIZED (
    SELECT * FROM latest
    WHERE propertylandusedesc = 'Single Family Residential'
      AND coalesce(unitcnt NOT IN (0, 2, 3), true) AND bedrooms IS DISTINCT FROM 0
),
kept AS MATERIALIZED (
    SELECT {", ".join(f"count({name}) >= round_even(count(*) / 2, 0) AS keep_{name}" for name in EXTRACT_COLUMNS)},
           {" + ".join(f"keep_{name}::INT" for name in EXTRACT_COLUMNS)} AS width
    FROM single_family
),
sparse_columns AS MATERIALIZED (
    SELECT {", ".join(f"if(keep_{name}, {name}, NULL) AS {name}" for name in EXTRACT_COLUMNS)} FROM single_family, kept
),
sparse_rows AS MATERIALIZED (
    SELECT * FROM sparse_columns
    WHERE {" + ".join(f"({name} NOT NULL)::INT" for name in EXTRACT_COLUMNS)}
          >= (SELECT round_even(0.75 * width, 0) FROM kept)
),
outliers AS MATERIALIZED ({sql.filter_within_fences("sparse_rows", "bathrooms")}),
dated AS MATERIALIZED (
    SELECT * REPLACE ({sql.SALE_DATE} AS transactiondate), {sql.COUNTY} AS county,
           {sql.three_way_split("parcelid")} AS split
    FROM outliers WHERE {sql.SALE_DATE} < DATE '2018-01-01'
),
train AS MATERIALIZED (
    SELECT * EXCLUDE (split), abs(logerror) AS abslogerror, pow(10, logerror) AS inverselogerror
    FROM dated WHERE split = 'train'
),
exported AS MATERIALIZED ({sql.filter_within_fences("train", "inverselogerror")}),
zipped AS (SELECT * FROM exported WHERE regionidzip NOT NULL)
"""

CLEAN_PROPERTIES = f"{STAGE_CTES} SELECT * FROM outliers"
SPLIT_PROPERTIES = f"{STAGE_CTES} SELECT * FROM dated"
EXPORT_TRAINING_SET = f"{STAGE_CTES} SELECT * FROM exported"

SUMMARIZE_PROPERTIES = STAGE_CTES + sql.union_all(
    f"""SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type, count(*) AS row_count,
               count({name}) AS non_null, {sql.summary_statistics("NULL" if data_type == "string" else name)}
        FROM single_family"""
    for ordinal, (name, data_type) in enumerate(EXTRACT_COLUMNS.items(), start=1)
)

AUDIT_CLEANED_PROPERTIES = STAGE_CTES + sql.union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS num_rows_missing,
               100 * num_rows_missing / nullif(row_count, 0) AS percent_rows_missing,
               {sql.summary_statistics("NULL" if data_type == "string" else name)}
        FROM outliers HAVING (SELECT keep_{name} FROM kept)"""
    for name, data_type in EXTRACT_COLUMNS.items()
)

_RETAINED_COLUMN_COUNT = "(SELECT width FROM kept)"
_STAGE_COLUMN_COUNTS = {
    "joined": "58",
    "latest": "58",
    "single_family": "58",
    "sparse_columns": _RETAINED_COLUMN_COUNT,
    "sparse_rows": _RETAINED_COLUMN_COUNT,
    "outliers": _RETAINED_COLUMN_COUNT,
    "dated": f"{_RETAINED_COLUMN_COUNT} + 1",
    "train": f"{_RETAINED_COLUMN_COUNT} + 1",
    "exported": f"{_RETAINED_COLUMN_COUNT} + 3",
}
_JOINED_CTE = "joined AS (SELECT parcelid FROM predictions_2017 JOIN properties_2017 USING (parcelid))"
CLEANING_FUNNEL = f"{STAGE_CTES}, {_JOINED_CTE}" + sql.union_all(
    f"SELECT '{stage}' AS stage, {ordinal} AS ordinal, count(*) AS row_count, {column_count} AS column_count FROM {stage}"
    for ordinal, (stage, column_count) in enumerate(
        _STAGE_COLUMN_COUNTS.items(), start=1
    )
)

SPLIT_BALANCE = f"""{STAGE_CTES}
SELECT split, coalesce(county, 'unknown') AS county, count(*) AS homes,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
       avg(logerror) AS mean_logerror, stddev_samp(logerror) AS std_logerror
FROM dated GROUP BY 1, 2"""


def _scale_by_train_range(name: str) -> str:
    train_min, train_max = (
        f"({agg_func}({name}) FILTER (split = 'train') OVER ())"
        for agg_func in ("min", "max")
    )
    return f"({name} - {train_min}) / if({train_min} = {train_max}, 1, {train_max} - {train_min}) AS {name}"


SCALE_PROPERTY_SPLITS = f"""{STAGE_CTES}
SELECT parcelid, split, {", ".join(map(_scale_by_train_range, SCALED_FEATURES))} FROM dated"""

ERROR_RATIO_BEFORE_AFTER = STAGE_CTES + sql.union_all(
    f"SELECT '{stage}' AS stage, count(inverselogerror) AS n, {sql.summary_statistics('inverselogerror')} FROM {cte}"
    for stage, cte in (("before", "train"), ("after", "exported"))
)

IQR_FENCES = STAGE_CTES + sql.union_all(
    f"""SELECT '{name}' AS column_name, count({name}) AS n, q1, q3, lower_fence, upper_fence,
               count(*) FILTER ({name} < lower_fence) AS n_below, count(*) FILTER ({name} > upper_fence) AS n_above,
               count(*) FILTER ({name} > lower_fence AND {name} < upper_fence) AS n_inside
        FROM (SELECT {sql.quantile(name, 0.25)} AS q1, {sql.quantile(name, 0.75)} AS q3, {sql.fences(name)} FROM latest)
        LEFT JOIN latest ON true GROUP BY q1, q3, lower_fence, upper_fence"""
    for name in SCREENED_COLUMNS
)

TRIM_PROPERTY_OUTLIERS_IN_TURN = (
    f"WITH {sql.sequential_trim_ctes(ACQUIRE_LATEST_SNAPSHOT, TRIMMED_COLUMNS)}"
    + sql.union_all(
        f"""SELECT {step + 1} AS round_number, '{name}' AS column_name, {sql.fences(name)}, count(*) AS rows_before,
               (SELECT count(*) FROM left{step + 1}) AS rows_after
        FROM left{step}"""
        for step, name in enumerate(TRIMMED_COLUMNS)
    )
)
