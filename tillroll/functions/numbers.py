"""Numeric parsing and money arithmetic that is exact to the cent.

Monetary values are always decimals, rounded half away from zero (``HALF_UP``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import matches_pattern
from tillroll.schemas import MONEY, MONEY_TOTAL

# Spark's built-in casts also accept "1e2", ".5" and "41d", which are typos in these exports.
PLAIN_DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
CURRENCY_SYMBOLS = "$€£"


def is_plain_decimal(text: Column) -> Column:
    """Check whether a string consists of digits with an optional sign and fractional part."""
    return matches_pattern(text, PLAIN_DECIMAL_PATTERN)


def parse_money(text: Column) -> Column:
    """Parse a plain decimal and round to cents; return null on invalid input or overflow."""
    return F.when(is_plain_decimal(text), text.try_cast(MONEY))


def parse_price(text: Column) -> Column:
    """Strip currency symbols, then parse with :func:`parse_money`."""
    return parse_money(F.translate(text, CURRENCY_SYMBOLS, ""))


def parse_coordinate(text: Column) -> Column:
    """Parse a plain decimal as a double, without a range check; return null for invalid input."""
    return F.when(is_plain_decimal(text), text.try_cast("double"))


def zero_if_null(value: Column) -> Column:
    """Replace null with 0, preserving the column's data type."""
    # A plain 0 is an int, which would widen decimal(10,2) to decimal(12,2).
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def money_sum(amount: Column | str) -> Column:
    """Sum amounts or partial totals and cast the result to ``MONEY_TOTAL``."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents, or null when the count is 0.

    ``avg`` keeps only six decimal places, so on large groups double rounding would push a mean just
    under half a cent up. This division keeps twenty, which is enough for any count.
    """
    return F.round(F.try_divide(total.cast(MONEY_TOTAL), count), 2).cast(MONEY)


def mean_exceeds(
    total: Column, count: Column, other_total: Column, other_count: Column
) -> Column:
    """Check whether one unrounded mean strictly exceeds another, using cross-multiplication."""
    return total.cast(MONEY_TOTAL) * other_count > other_total.cast(MONEY_TOTAL) * count


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change between totals to 2 decimals, or null if ``previous`` is 0."""
    # Truncate the quotient to exactly three decimal places to avoid double rounding.
    scaled_diff = (current - previous) * 100_000
    thousandths = F.try_divide(scaled_diff - F.try_mod(scaled_diff, previous), previous)
    return F.round(thousandths / 1000, 2).cast("decimal(24,2)")
