"""Streaming jobs. Each processes all available input files and returns its output table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint without losing or duplicating rows.
"""

from fenceline.streaming.customers import (
    stream_assign_segments,
    stream_customer_csv_upsert,
)
from fenceline.streaming.transactions import (
    stream_error_outliers,
    stream_latest_snapshot,
    stream_monthly_county_error,
    stream_zip_error_alerts,
)

__all__ = [
    "stream_assign_segments",
    "stream_customer_csv_upsert",
    "stream_error_outliers",
    "stream_latest_snapshot",
    "stream_monthly_county_error",
    "stream_zip_error_alerts",
]
