"""DuckDB reference queries for :mod:`fenceline.plans.source_checks`."""

from fenceline.plans import shared_sql as sql
from fenceline.sources.tables import (
    CUSTOMERS,
    FLOWERS,
    LOOKUPS,
    PROPERTIES,
    TRANSACTIONS,
    Table,
)


def _table_info_sql(table: Table, relation: str) -> str:
    columns = {
        name: data_type
        for name, data_type in table.columns.items()
        if name not in ("customer_id", "flower_id")
    }
    return sql.union_all(
        f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type,
                   {data_type != "string"} AS is_numeric, count(*) AS row_count, {len(columns)} AS column_count,
                   count({name}) AS non_missing
            FROM {relation}"""
        for ordinal, (name, data_type) in enumerate(columns.items(), start=1)
    )


NAMED_TABLE_INFO = f"WITH roll AS MATERIALIZED {sql.PROPERTY_ROWS}" + sql.union_all(
    [
        _table_info_sql(PROPERTIES, "roll"),
        _table_info_sql(TRANSACTIONS, sql.TRANSACTION_ROWS),
        _table_info_sql(CUSTOMERS, CUSTOMERS.name),
        _table_info_sql(FLOWERS, sql.FLOWER_ROWS),
    ]
)

_CHECKS = {
    "sales": {
        "null_parcel": "parcelid IS NULL",
        "unknown_parcel": "parcelid NOT NULL AND parcelid NOT IN (SELECT parcelid FROM properties_2017)",
        "missing_logerror": "logerror IS NULL",
        "null_date": "transactiondate IS NULL",
        "malformed_date": f"transactiondate NOT NULL AND {sql.SALE_DATE} IS NULL",
        "after_cutoff": f"{sql.SALE_DATE} >= DATE '2018-01-01'",
        "repeated_row": "occurrence > 1",
    },
    "properties_2017": {
        "no_transaction": "parcelid NOT IN (SELECT parcelid FROM sales WHERE parcelid NOT NULL)",
        "unknown_county": f"{sql.COUNTY} IS NULL",
        **{
            lookup.name: f"{lookup.key} NOT NULL AND {lookup.key} NOT IN (FROM {lookup.name} SELECT #1)"
            for lookup in LOOKUPS
        },
    },
}

VALIDATE_PROPERTY_SOURCES = f"""
WITH sales AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY parcelid, logerror, transactiondate) AS occurrence FROM {sql.TRANSACTION_ROWS}
)""" + sql.union_all(
    f"SELECT '{name}' AS check_name, count(*) AS checked, count(*) FILTER ({failure_condition}) AS failed FROM {relation}"
    for relation, checks in _CHECKS.items()
    for name, failure_condition in checks.items()
)
