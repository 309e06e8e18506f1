"""String expressions for IDs, names and labels."""

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name, since names from file headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the whole string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_digits(text: Column) -> Column:
    """Check whether the string consists of one or more ASCII digits; false for null."""
    return text.isNotNull() & full_match(text, "[0-9]+")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\r\n"))


def replace_exact(
    value: Column, replacements: Mapping[str, str], default: Column
) -> Column:
    """Look up the value in ``replacements`` by exact match, falling back to ``default``."""
    cases = [F.when(value == old, F.lit(new)) for old, new in replacements.items()]
    return F.coalesce(*cases, default)


def null_unless_allowed(value: Column, allowed: Iterable[str]) -> Column:
    """Return the value if it is in ``allowed``, otherwise null."""
    return F.when(value.isin(*allowed), value)


def parenthesised(text: Column) -> Column:
    """Extract the text between the first ``(`` and the next ``)``, or an empty string if none."""
    return F.regexp_extract(text, r"\A[^(]*\(([^)]*)\)", 1)


def shape_of(text: Column) -> Column:
    """Return the character pattern, with ASCII digits as ``9`` and ASCII letters as ``a``."""
    mask_chars = "9" * len(string.digits) + "a" * len(string.ascii_letters)
    return F.translate(text, string.digits + string.ascii_letters, mask_chars)


def wide_hash(*values: Column) -> list[Column]:
    """Return two 64-bit hashes that together make collisions negligible over trillions of tuples.

    Spark's hash functions skip nulls, so the positions of nulls are hashed as well.
    """
    null_flags = [value.isNull() for value in values]
    return [F.xxhash64(F.lit(seed), *null_flags, *values) for seed in (1, 2)]
