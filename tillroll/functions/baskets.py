"""Parsing for baskets: comma-separated lists of product ids such as ``12, 7, 12``.

A *piece* is a raw comma-delimited token. An *entry* is a token that is numeric after trimming
spaces; it represents one unit of that product. Baskets may be of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import matches_pattern

# Limit to 18 digits so the id always fits in a bigint.
_PRODUCT_ID_PATTERN = "[0-9]{1,18}"


def split_basket(basket: Column) -> Column:
    """Split a basket into untrimmed tokens, preserving order and empty tokens."""
    return F.split(basket, ",")


def piece_product_id(piece: Column) -> Column:
    """Parse a basket token as a product id; return null if it is invalid."""
    return F.when(matches_pattern(piece, _PRODUCT_ID_PATTERN), piece.try_cast("long"))


def basket_entries(basket: Column) -> Column:
    """Extract the product ids from a basket, preserving order and duplicates."""
    entry_pattern = F.lit(rf"(?:^|,) *({_PRODUCT_ID_PATTERN}) *(?=,|\z)")
    return F.regexp_extract_all(basket, entry_pattern, 1).cast("array<long>")
