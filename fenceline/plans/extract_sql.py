"""DuckDB SQL reference queries for :mod:`fenceline.plans.extract`."""

from fenceline.plans.extract import EXTRACT_COLUMNS, LABEL_COLUMNS, COLUMN_ALIASES
from fenceline.plans.shared_sql import PROPERTY_ROWS, TRANSACTION_ROWS
from fenceline.sources.tables import LOOKUPS

DECODED_PARCELS = f"""
SELECT * RENAME ({", ".join(f"{name} AS {alias}" for name, alias in COLUMN_ALIASES.items())})
FROM {PROPERTY_ROWS} {" ".join(f"LEFT JOIN {lookup.name} USING ({lookup.key})" for lookup in LOOKUPS)}"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}" if data_type == "string" else name
    for name, data_type in EXTRACT_COLUMNS.items()
)

ACQUIRE_LATEST_SNAPSHOT = f"""
WITH latest AS (
    SELECT * FROM {TRANSACTION_ROWS}
    QUALIFY row_number() OVER (
        PARTITION BY parcelid ORDER BY nullif(transactiondate, '') DESC NULLS LAST, logerror DESC NULLS LAST) = 1
)
SELECT {_EMPTY_AS_NULL} FROM ({DECODED_PARCELS}) JOIN latest USING (parcelid)"""

FIRST_SNAPSHOT_ROWS = f"""
SELECT (row_number() OVER (ORDER BY transactiondate NULLS FIRST, parcelid))::INT AS ordinal,
       parcelid, transactiondate, logerror, bathrooms, bedrooms, tax_value
FROM ({ACQUIRE_LATEST_SNAPSHOT}) QUALIFY ordinal <= 3"""

DECODE_PROPERTY_LOOKUPS = (
    f"SELECT parcelid, {', '.join(LABEL_COLUMNS)} FROM ({DECODED_PARCELS})"
)
