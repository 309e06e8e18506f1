"""Expressions for numeric parsing and null-safe aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import full_match

# ASCII digits with an optional fraction. A plain cast would also accept "1e3", "NaN" and "10d".
UNSIGNED_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
SIGNED_NUMBER_PATTERN = f"-?{UNSIGNED_NUMBER_PATTERN}"


def positive_number(text: Column) -> Column:
    """Parse a positive decimal string, ignoring surrounding spaces; otherwise return null."""
    trimmed = F.trim(text)
    return F.nullif(
        F.when(full_match(trimmed, UNSIGNED_NUMBER_PATTERN), trimmed.cast("double")),
        F.lit(0.0),
    )


def magnitude(text: Column) -> Column:
    """Return the absolute value of a decimal string with an optional minus, or null if invalid."""
    return F.when(full_match(text, SIGNED_NUMBER_PATTERN), F.abs(text.cast("double")))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))
