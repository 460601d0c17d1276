"""Date and timestamp parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, to_timestamp_ntz, when

# Strict YYYY-MM-DD. Year 0000 is not a valid calendar year, although Spark's cast accepts it.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format, returning null for anything else.

    A plain cast would also accept ``2017``, ``2017-1-5`` and padded strings.
    """
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a string as a timestamp without time zone, using ISO format unless a Spark datetime pattern is given.

    In ANSI mode, which is Spark's default, malformed input fails the job.
    """
    return to_timestamp_ntz(text, lit(pattern) if pattern else None)
