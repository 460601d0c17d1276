"""County and census codes."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring, when

# FIPS codes of the counties covered by the property dataset.
COUNTY_NAMES = {6037: "Los Angeles", 6059: "Orange", 6111: "Ventura"}

# Fallback label used in reports for any other county.
UNKNOWN_COUNTY = "unknown"


def map_codes(code: Column, labels: Mapping[Any, Any]) -> Column:
    """Map each code to its label, or to null if it is not in ``labels``."""
    return coalesce(
        *(when(code == key, lit(label)) for key, label in labels.items()), lit(None)
    )


def lookup_county_name(fips: Column, default: str | None = None) -> Column:
    """Return the county name for a FIPS code, or ``default`` if the code is missing or unknown."""
    return coalesce(map_codes(fips, COUNTY_NAMES), lit(default))


def census_code(raw: Column) -> Column:
    """Return the integer part of a census code, or null unless it has 14 digits: county (4), tract (6), block (4)."""
    return when((raw >= 1e13) & (raw < 1e14), raw.try_cast("bigint"))


def extract_census_tract(raw: Column) -> Column:
    """Extract the six-digit tract as a string, preserving leading zeros. Malformed census codes yield null."""
    return substring(census_code(raw).cast("string"), 5, 6)
