"""Strict string parsing. Invalid input returns null instead of raising an error or being coerced."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortloom.functions.numeric import is_finite

# Possessive quantifiers avoid backtracking and recursion on very long lines.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
ID_PATTERN = r"[0-9]{1,18}"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = (
    DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:Z|[+-][0-9]{2}(?::[0-9]{2})?)"
)


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def normalize_name(text: Column) -> Column:
    """Trim and lowercase a member ID, code or name for comparison. Return null if it is empty after trimming."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.lower(trimmed))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number such as ``+1`` or ``5e-1``. Values like ``NaN``, ``<5`` or ``5 mg`` return null."""
    number = text.try_cast("double")
    return F.when(full_match(text, NUMBER_PATTERN) & is_finite(number), number)


def parse_measurement(text: Column) -> Column:
    """Parse a number that may have thousands separators and surrounding spaces, such as `` 1,234.5``."""
    return to_number(F.trim(F.replace(text, F.lit(","))))


def to_identifier(text: Column) -> Column:
    """Parse an ID of 1 to 18 digits, which always fits in a ``bigint``."""
    return F.when(full_match(text, ID_PATTERN), text.try_cast("long"))


def to_day(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(full_match(text, DATE_PATTERN), text.try_cast("date"))


def to_instant(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm:ss`` timestamp followed by ``Z``, ``±hh`` or ``±hh:mm``."""
    return F.when(full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(instant)
    day_micros = F.lit(86_400_000_000)
    return F.date_from_unix_date(
        F.call_function("div", micros - F.pmod(micros, day_micros), day_micros).cast(
            "int"
        )
    )
