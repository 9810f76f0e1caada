"""String matching and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex, ignoring leading and trailing spaces."""
    # Use \z because $ would also match before a trailing newline.
    return text.rlike(rf"^ *(?:{pattern}) *\z")


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces; return null for null input."""
    return F.trim(text) == ""


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]", "")


def full_name(name: Column, surname: Column) -> Column:
    """Concatenate name and surname with a space; return null if either is null."""
    return F.concat(name, F.lit(" "), surname)


def email_key(email: Column) -> Column:
    """Normalise an email address for comparison by trimming it and lowercasing ASCII letters."""
    return F.translate(
        F.trim(email), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def text_equals(text: Column, value: str, exact: bool = True) -> Column:
    """Check whether a string equals ``value``, ignoring case and accents if ``exact=False``."""
    return (text if exact else F.collate(text, "UNICODE_CI_AI")) == value
