"""Transaction filters shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_approved() -> Column:
    """Return a predicate for approved payments. A null ``declined`` flag does not match."""
    return F.col("declined") == 0


def filter_approved(transactions: DataFrame, approved_only: bool = True) -> DataFrame:
    """Return approved transactions, or all transactions if ``approved_only`` is false."""
    return transactions.filter(is_approved()) if approved_only else transactions
