"""Timestamp and date parsing.

Timestamps are UTC values stored as ``timestamp_ntz``, so results do not depend on the session time
zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import matches_pattern

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_OFFSET_PATTERN = "Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
ISO_TIMESTAMP_PATTERN = f"{ISO_DATE_PATTERN}[ T]{_TIME_PATTERN}"

# Two-digit years 70-99 are parsed as 19xx.
_CENTURY_PIVOT = 2070


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC; return null for other formats or invalid dates.

    Also accepts a ``T`` separator and a trailing ``Z`` or UTC offset such as ``+05:30``.
    """
    trimmed = F.trim(text)
    local_ts = F.substring(trimmed, 1, 19).try_cast("timestamp_ntz")
    offset = F.substring(trimmed, 20, 6).try_cast("interval hour to minute")
    utc_ts = F.when(F.octet_length(trimmed) > 20, local_ts - offset).otherwise(local_ts)
    return F.when(
        matches_pattern(text, f"{ISO_TIMESTAMP_PATTERN}(?:{_UTC_OFFSET_PATTERN})?"),
        utc_ts,
    )


def may_be_in_date_range(text: Column, start_date: date, end_date: date) -> Column:
    """Build a cheap prefilter for timestamp strings whose UTC date may be in an inclusive range.

    A UTC offset is always less than a day, so two string comparisons eliminate most rows before
    :func:`parse_timestamp` runs, with no false negatives.
    """
    trimmed = F.trim(text)
    lower_bound = start_date - timedelta(days=1)
    upper_bound = end_date + timedelta(days=2)
    return (trimmed >= lower_bound.isoformat()) & (trimmed < upper_bound.isoformat())


def parse_birth_date(text: Column) -> Column:
    """Parse a date such as ``Mar 7, 1991``, ignoring case; return null for invalid input."""
    is_valid_format = matches_pattern(text, "[A-Za-z]{3} [0-9]{1,2}, " + _YEAR_PATTERN)
    return F.when(is_valid_format, F.try_to_date(F.trim(text), "MMM d, yyyy"))


def parse_expiry_date(text: Column) -> Column:
    """Parse ``M/d/yy`` as a date from 1970 to 2069; return null for invalid input."""
    parsed = F.try_to_date(F.trim(text), "M/d/yy")
    adjusted = F.when(
        F.year(parsed) >= _CENTURY_PIVOT, F.add_months(parsed, -1200)
    ).otherwise(parsed)
    return F.when(matches_pattern(text, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}"), adjusted)


def to_naive_utc(dt: datetime | None = None) -> datetime:
    """Convert a datetime (default: now) to naive UTC. Naive input is assumed to be UTC."""
    dt = dt or datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def pseudorandom_timestamp(key: Column, as_of: datetime, max_days: int) -> Column:
    """Return ``as_of`` minus 0 to ``max_days`` whole days, based on a uniform hash of the key.

    Uses a hash instead of ``rand()`` so results are deterministic across task retries and reruns.
    """
    key_hash = F.conv(
        F.substring(F.md5(F.coalesce(key, F.lit(""))), 1, 8), 16, 10
    ).cast("long")
    days_back = F.shiftright(key_hash * max_days + 2**31, 32).cast("int")
    return F.lit(as_of.isoformat()).cast("timestamp_ntz") - F.make_dt_interval(
        days_back
    )
