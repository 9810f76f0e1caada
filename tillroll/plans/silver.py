"""Silver layer: standardize the column names and data types of the raw exports.

Cleaning uses row-level transformations and drops no rows, so it needs no shuffle and also works
on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import TRANSACTION_PARSERS
from tillroll.functions.dates import (
    may_be_in_date_range,
    pseudorandom_timestamp,
    to_naive_utc,
)
from tillroll.functions.numbers import zero_if_null, parse_price
from tillroll.functions.text import extract_digits
from tillroll.operators.combine import union_with_label
from tillroll.schemas import (
    AMERICAN_USERS,
    CARDS,
    COMPANIES,
    EUROPEAN_USERS,
    LEDGER_TRANSACTIONS,
    PRODUCTS,
    TEXT,
    TRANSACTIONS,
    Export,
)
from tillroll.session import run_concurrently
from tillroll.sources.inputs import RawTables
from tillroll.sources.warehouse import Warehouse

LAYER = "silver"
RECENT = "transactions_recent"


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Parse transaction timestamps, amounts and coordinates.

    Invalid amounts become 0; other invalid values become null. Non-string columns, such as those
    produced by schema inference, are cast instead of parsed.
    """

    def parse_or_cast(name: str, parser: Callable[[Column], Column]) -> Column:
        if raw.schema[name].dataType == TEXT:
            return parser(F.col(name))
        return F.col(name).try_cast(LEDGER_TRANSACTIONS[name].dataType)

    columns = {
        name: parse_or_cast(name, parser)
        for name, parser in TRANSACTION_PARSERS.items()
    }
    columns["amount"] = zero_if_null(columns["amount"])
    return raw.withColumnRenamed("id", "transaction_id").withColumns(columns)


def clean_transactions_for_periods(
    raw: DataFrame, *periods: tuple[date, date]
) -> DataFrame:
    """Clean only the transactions that may fall within any of the given date ranges.

    Rows are pre-filtered on the raw timestamp string before parsing. The pre-filter is
    approximate, so callers must still apply the exact date filter.
    """
    is_candidate = F.lit(False)
    for start_date, end_date in periods:
        is_candidate |= may_be_in_date_range(
            F.col("timestamp").cast("string"), start_date, end_date
        )
    return clean_transactions(raw.filter(is_candidate))


def clean_products(raw: DataFrame) -> DataFrame:
    """Standardize column names and parse the price and warehouse id (e.g. ``WH-4``) as numbers."""
    return raw.select(
        F.col("id").alias("product_id"),
        F.col("product_name").alias("name"),
        extract_digits(F.col("warehouse_id")).try_cast("long").alias("warehouse_id"),
        parse_price(F.col("price")).alias("price"),
        "colour",
        "weight",
    )


def combine_users(american: DataFrame, european: DataFrame) -> DataFrame:
    """Union the American and European users, adding an ``origin`` column."""
    users_df = union_with_label({"American": american, "European": european}, "origin")
    return users_df.withColumnRenamed("id", "user_id")


def clean_companies(raw: DataFrame) -> DataFrame:
    """Rename ``id`` to ``company_id``."""
    return raw.withColumnRenamed("id", "company_id")


def clean_cards(raw: DataFrame) -> DataFrame:
    """Rename ``id`` to ``card_id``. Card numbers remain strings to preserve leading zeros."""
    return raw.withColumnRenamed("id", "card_id")


def redate_transactions(
    clean_df: DataFrame, as_of: datetime | None = None, days: int = 50
) -> DataFrame:
    """Redistribute timestamps over the last ``days`` days to simulate recent data for testing.

    ``as_of`` defaults to now. Each transaction's offset from ``as_of`` is deterministic.
    """
    new_timestamp = pseudorandom_timestamp(
        F.col("transaction_id"), to_naive_utc(as_of), days
    )
    return clean_df.drop("timestamp").withColumn("timestamp", new_timestamp)


# Maps each table name to its cleaning function and source exports.
TABLES: Mapping[str, tuple[Callable[..., DataFrame], tuple[Export, ...]]] = {
    "transactions_clean": (clean_transactions, (TRANSACTIONS,)),
    "products_clean": (clean_products, (PRODUCTS,)),
    "users_combined": (combine_users, (AMERICAN_USERS, EUROPEAN_USERS)),
    "companies_clean": (clean_companies, (COMPANIES,)),
    "credit_cards_clean": (clean_cards, (CARDS,)),
}


def build_table(warehouse: Warehouse, raw: RawTables, name: str) -> DataFrame:
    """Create or replace one of :data:`TABLES` and return its contents."""
    transform, exports = TABLES[name]
    return warehouse.table(LAYER, name).replace(
        transform(*(raw[export.name] for export in exports))
    )


def build(
    warehouse: Warehouse, raw: RawTables, names: Sequence[str] = tuple(TABLES)
) -> dict[str, DataFrame]:
    """Create or replace the given tables (all by default) and return their contents by name."""
    build_tasks = [partial(build_table, warehouse, raw, name) for name in names]
    return dict(zip(names, run_concurrently(warehouse.spark, build_tasks)))


def build_recent(
    warehouse: Warehouse, clean_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Create or replace the table of re-dated transactions and return its contents."""
    return warehouse.table(LAYER, RECENT).replace(redate_transactions(clean_df, as_of))
