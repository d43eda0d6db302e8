"""Helpers for operators implemented purely with column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise inline it into loops over arrays."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(n log n) steps (Hillis and Steele, 1986)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan_array(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan_array)


def extract_terms(text: Column) -> Column:
    """Extract the lowercased alphanumeric terms from a text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)
