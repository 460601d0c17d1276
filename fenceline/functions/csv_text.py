"""Strict validation and parsing of individual CSV lines.

Spark's CSV reader is lenient: it closes unterminated quotes, accepts stray ones and parses ``+5``
as a number. These expressions accept only well-formed input, so malformed rows can be quarantined.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# A field is either fully quoted with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

# Accepted format for each numeric type. Eighteen digits always fit in a bigint.
_NUMBER_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?",
}

_NON_EMPTY_LOOKAHEAD = r'(?!(?:"")?(?:,|\z))'


def build_field_pattern(data_type: str = "string", required: bool = False) -> str:
    """Build a regex for a well-formed field of the given type. Empty fields match unless ``required`` is set."""
    pattern = (
        _FIELD_PATTERN
        if data_type == "string"
        else '(?:(?:{0})?|"(?:{0})?")'.format(_NUMBER_PATTERNS[data_type])
    )
    return _NON_EMPTY_LOOKAHEAD + pattern if required else pattern


def matches_field_patterns(line: Column, patterns: Iterable[str]) -> Column:
    """Check that a line has exactly one matching field per pattern."""
    return line.rlike(rf"\A{','.join(patterns)}\z")


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields without unquoting them."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote_field(field: Column) -> Column:
    """Unquote a well-formed field without trimming whitespace. Empty fields become null."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def is_number(text: Column, data_type: str) -> Column:
    """Check that a string matches the ``bigint`` or ``double`` format. Any valid bigint is also a valid double."""
    return text.rlike(rf"\A{_NUMBER_PATTERNS[data_type]}\z")
