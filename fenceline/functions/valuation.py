"""Valuation error metrics. The error is stored as the log of the ratio of estimated to actual price."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def error_ratio(logerror: Column) -> Column:
    """Return the ratio of estimated to actual price."""
    return F.pow(lit(10.0), logerror)


def build_error_metrics(logerror: Column) -> dict[str, Column]:
    """Return the absolute log error and the error ratio, keyed by column name for ``withColumns``."""
    return {"abslogerror": F.abs(logerror), "inverselogerror": error_ratio(logerror)}
