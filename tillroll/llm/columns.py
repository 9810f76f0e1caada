"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return empty_if_null(text).cast("binary")


def words(text: Column | str) -> Column:
    """Tokenize text on ASCII whitespace, returning an empty array for null."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def non_blank_lines(text: Column | str) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(
        F.split(empty_if_null(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )


def count_matches(pattern: str, text: Column | str) -> Column:
    return F.regexp_count(empty_if_null(text), F.lit(pattern))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def held_out(id_col: str) -> Column:
    """Return whether a row is in the deterministic one-third holdout split.

    No model may train on these rows. A null id yields false.
    """
    return (F.crc32(F.col(id_col).cast("string")) % 3).eqNullSafe(1)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, regardless of downstream use.

    The optimizer inlines an ordinary column's expression into every filter and lambda that
    references it, but it cannot inline the output of a generator.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(record)))
