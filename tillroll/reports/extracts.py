"""Transaction-level extracts filtered by country, date or amount.

These keep one row per transaction, so the highest-volume company is a skewed join key. The tables
are joined directly, with no intermediate aggregation, so adaptive query execution can split it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import to_naive_utc
from tillroll.functions.text import text_equals
from tillroll.reports.filters import filter_approved


def of_country(
    transactions: DataFrame, companies: DataFrame, country: str, exact: bool = True
) -> DataFrame:
    """Return all transactions made at companies in the given country."""
    matching_companies = companies.filter(text_equals(F.col("country"), country, exact))
    company_ids = matching_companies.select(F.col("id").alias("company_id"))
    return transactions.join(
        company_ids, F.col("business_id") == F.col("company_id"), "left_semi"
    )


def filter_by_amount_band(
    transactions: DataFrame,
    low: Decimal | int,
    high: Decimal | int,
    dates: Sequence[date],
) -> DataFrame:
    """Return transactions on any of ``dates`` with an amount from ``low`` to ``high`` inclusive."""
    matches_date = F.lit(False)
    # Spark pushes each date equality down to Parquet as a timestamp range, but not an IN list.
    for day in dates:
        matches_date |= F.to_date("timestamp") == day
    return transactions.filter(matches_date & F.col("amount").between(low, high))


def approved_in_band(
    transactions: DataFrame,
    companies: DataFrame,
    low: Decimal | int,
    high: Decimal | int,
    dates: Sequence[date],
) -> DataFrame:
    """Return approved sales in an amount band on ``dates``, with company details, largest first."""
    return (
        filter_by_amount_band(filter_approved(transactions), low, high, dates)
        .join(companies.withColumnRenamed("id", "business_id"), "business_id")
        .select(
            "company_name",
            "phone",
            "country",
            F.to_date("timestamp").alias("date"),
            "amount",
        )
        .orderBy(F.desc("amount"), "company_name", "date")
    )


def get_payments_in_band(
    clean_transactions: DataFrame,
    clean_companies: DataFrame,
    low: Decimal | int,
    high: Decimal | int,
    dates: Sequence[date],
) -> DataFrame:
    """Return the company, country and date of every payment in an amount band on ``dates``."""
    return with_company(
        filter_by_amount_band(clean_transactions, low, high, dates), clean_companies
    ).select(
        F.col("company_name").alias("nombre_empresa"),
        F.col("country").alias("pais"),
        "fecha",
    )


def with_company(
    clean_transactions: DataFrame,
    clean_companies: DataFrame,
    country: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return each payment's company, country, amount and date, optionally for a country or day."""
    if country is not None:
        clean_companies = clean_companies.filter(F.col("country") == country)
    if day is not None:
        clean_transactions = clean_transactions.filter(F.to_date("timestamp") == day)
    return clean_transactions.join(
        clean_companies, F.col("business_id") == F.col("company_id")
    ).select("company_name", "country", "amount", F.to_date("timestamp").alias("fecha"))


def get_lookback_start_date(as_of: datetime | None = None, days: int = 30) -> date:
    """Return the inclusive start date of a lookback window of ``days`` days."""
    return to_naive_utc(as_of).date() - timedelta(days=days)


def filter_recent_days(
    fact_df: DataFrame, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Filter the date-partitioned fact table to the lookback window, pruning older partitions."""
    return fact_df.filter(
        F.col("sale_date") >= get_lookback_start_date(as_of, days)
    ).drop("sale_date")
