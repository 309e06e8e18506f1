"""Expressions for parsing mixed-format dates and deriving calendar fields."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import full_match

_LEADING_WEEKDAY_PATTERN = r"(?i)\A\s*(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*\.?,?\s*"

_MONTHS = "january february march april may june july august september october november december"
_SHORT_MONTHS = [month[:3] for month in _MONTHS.split()]


class _FormatToken(NamedTuple):
    """Regex and width of a date format field or separator. Width is ``None`` if variable."""

    pattern: str
    width: int | None


_FIELD_TOKENS = {
    "yyyy": _FormatToken("(?!0000)[0-9]{4}", 4),
    "MMMM": _FormatToken(f"(?i:{'|'.join(_MONTHS.split())})", None),
    "MMM": _FormatToken(f"(?i:{'|'.join(_SHORT_MONTHS)})", 3),
    "MM": _FormatToken("[0-9]{2}", 2),
    "M": _FormatToken("[0-9]{1,2}", None),
    "dd": _FormatToken("[0-9]{2}", 2),
    "d": _FormatToken("[0-9]{1,2}", None),
}


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse a valid date that exactly matches one of the formats; otherwise return null.

    The fields are extracted and cast as an ISO date. This is independent of time zone and much
    cheaper than ``try_to_date``, which incurs a JVM exception for each non-matching format.
    """
    return F.coalesce(
        *[_parse_one_format(text, date_format) for date_format in formats]
    )


def _parse_one_format(text: Column, date_format: str) -> Column:
    symbols = re.findall(r"y+|M+|d+|[A-Za-z]+|[^A-Za-z]+", date_format)
    if unsupported := [
        symbol for symbol in symbols if symbol.isalpha() and symbol not in _FIELD_TOKENS
    ]:
        raise ValueError(
            f"date format {date_format!r} has unsupported fields: {unsupported}"
        )
    if sorted(symbol[0] for symbol in symbols if symbol in _FIELD_TOKENS) != sorted(
        "yMd"
    ):
        raise ValueError(
            f"date format {date_format!r} must have one year, month and day"
        )
    tokens = [
        _FIELD_TOKENS.get(symbol, _FormatToken(re.escape(symbol), len(symbol)))
        for symbol in symbols
    ]
    fields = {
        symbol[0]: _extract_field(text, tokens, i)
        for i, symbol in enumerate(symbols)
        if symbol in _FIELD_TOKENS
    }
    if "MMM" in date_format:
        month_abbr = F.lower(F.substring(fields["M"], 1, 3))
        fields["M"] = F.find_in_set(month_abbr, F.lit(",".join(_SHORT_MONTHS)))
    iso_text = F.concat_ws("-", fields["y"], fields["M"], fields["d"])
    return F.when(full_match(text, _build_pattern(tokens)), iso_text.try_cast("date"))


def _extract_field(text: Column, tokens: list[_FormatToken], index: int) -> Column:
    """Extract one field from text matching ``tokens``, by fixed offset if possible, else regex."""
    prefix_widths, suffix_widths = (
        [t.width for t in part] for part in (tokens[: index + 1], tokens[index:])
    )
    if all(prefix_widths):
        return F.substring(text, sum(prefix_widths[:-1]) + 1, tokens[index].width)
    if all(suffix_widths):
        return F.substring(text, -sum(suffix_widths), tokens[index].width)
    if index == 0 and all(suffix_widths[1:]):
        return F.substring(text, 1, F.length(text) - sum(suffix_widths[1:]))
    prefix = _build_pattern(tokens[:index])
    suffix = _build_pattern(tokens[index + 1 :])
    return F.regexp_extract(text, rf"\A{prefix}({tokens[index].pattern}){suffix}\z", 1)


def _build_pattern(tokens: list[_FormatToken]) -> str:
    return "".join(token.pattern for token in tokens)


def strip_weekday(text: Column) -> Column:
    """Remove a leading weekday such as ``Tuesday, `` or ``wed. ``."""
    # Most dates start with a digit, and a comparison is far cheaper than a regex replacement.
    starts_with_digit = (text >= "0") & (text < chr(ord("9") + 1))
    return F.when(starts_with_digit, text).otherwise(
        F.regexp_replace(text, _LEADING_WEEKDAY_PATTERN, "")
    )


def year_text(date: Column | str) -> Column:
    """Return the calendar year as a string, matching the join key of the price tables."""
    return F.year(date).cast("string")


def month_index(date: Column | str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def utc_now() -> str:
    """Return the current UTC time as a string castable to ``timestamp_ntz`` in any time zone."""
    return datetime.now(UTC).replace(tzinfo=None).isoformat()
