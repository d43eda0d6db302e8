"""Strict number parsing. Each parser returns null for invalid input.

Spark's casts alone are too lenient: they accept ``NaN``, hex floats, type suffixes and control characters.
The patterns use possessive quantifiers, so long malformed lines are rejected without backtracking.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER = r"\A[+-]?+[0-9]++\z"


def trim_spaces_and_tabs(text: Column) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return F.btrim(text, F.lit(" \t"))


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal number with optional sign and exponent, such as ``-1.5``, ``.5``, ``7.`` or ``2e-2``."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an ASCII integer that fits in 64 bits, with optional sign and leading zeros."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse an unsigned integer of 1 to ``max_digits`` ASCII digits."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))
