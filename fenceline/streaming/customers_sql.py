"""DuckDB SQL equivalent of the final result of the customer upsert in :mod:`fenceline.streaming.customers`."""

from fenceline.plans.customer_exports_sql import LATEST_EXPORTED_LINES

STREAM_CUSTOMER_CSV_UPSERT = f"""
WITH exported AS MATERIALIZED ({LATEST_EXPORTED_LINES})
SELECT * FROM mall_customers ANTI JOIN exported USING (customer_id)
UNION ALL BY NAME
SELECT * FROM exported"""
