"""Report entry points that run against a dataset directory, with default parameters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import silver, star
from tillroll.reports import (
    cards,
    companies,
    customers,
    estimates,
    extracts,
    products,
    quality,
    sales,
)
from tillroll.sources.inputs import Dataset

# Default dates for the amount-band reports.
BAND_DAYS = (date(2015, 4, 29), date(2018, 7, 20), date(2024, 3, 13))


# Companies


def selling_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries whose companies have at least one approved sale."""
    return companies.get_selling_countries(*_load_ledger_sales(spark, data_dir))


def selling_country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct countries with approved sales."""
    return companies.selling_country_count(*_load_ledger_sales(spark, data_dir))


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved revenue per country, in descending order."""
    return companies.sales_by_country(*_load_ledger_sales(spark, data_dir))


def top_avg_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company with the highest mean approved sale amount."""
    return companies.get_top_by_mean_sale(*_load_ledger_sales(spark, data_dir))


def companies_above_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies whose mean approved sale amount exceeds the overall mean."""
    return companies.find_with_mean_above_average(*_load_ledger_sales(spark, data_dir))


def companies_with_big_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies with at least one approved sale above the overall mean."""
    return companies.find_with_sale_above_average(*_load_ledger_sales(spark, data_dir))


def idle_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies with no transactions, as candidates for deletion."""
    return companies.find_idle_companies(*_load_ledger_sales(spark, data_dir)).select(
        "company_name"
    )


def company_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's transaction count and whether it exceeds 400."""
    return companies.compute_transaction_volume(*_load_ledger_sales(spark, data_dir))


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's volume, revenue, mean sale amount, standing and tier."""
    return companies.compute_scorecard(*_load_ledger_sales(spark, data_dir))


# Daily sales and transaction extracts


def top_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five days by approved revenue."""
    return sales.get_top_days(Dataset(spark, data_dir)["ledger_transactions"])


def top_days_of_year(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Return a year's top five days by total amount, computed from the raw transactions."""
    raw_df = Dataset(spark, data_dir)["transactions_raw"]
    clean_df = silver.clean_transactions_for_periods(
        raw_df, (date(year, 1, 1), date(year, 12, 31))
    )
    return sales.top_days_of_year(clean_df, year)


def country_transactions(
    spark: SparkSession, data_dir: str, country: str = "Germany"
) -> DataFrame:
    """Return all ledger transactions for companies in the given country."""
    return extracts.of_country(*_load_ledger_sales(spark, data_dir), country)


def approved_in_band(
    spark: SparkSession, data_dir: str, days: Sequence[date] = BAND_DAYS
) -> DataFrame:
    """Return approved sales of 350 to 400 on the given days, with company contact details."""
    return extracts.approved_in_band(
        *_load_ledger_sales(spark, data_dir), 350, 400, days
    )


def all_in_band(
    spark: SparkSession, data_dir: str, days: Sequence[date] = BAND_DAYS
) -> DataFrame:
    """Return company, country and date for raw transactions of 100 to 200 on the given days."""
    dataset = Dataset(spark, data_dir)
    clean_df = silver.clean_transactions_for_periods(
        dataset["transactions_raw"], *zip(days, days)
    )
    companies_df = silver.clean_companies(dataset["companies_raw"])
    return extracts.get_payments_in_band(clean_df, companies_df, 100, 200, days)


def country_day_transactions(
    spark: SparkSession,
    data_dir: str,
    country: str = "Germany",
    day: date = date(2022, 3, 12),
) -> DataFrame:
    """Return raw transactions filtered by company country and date."""
    dataset = Dataset(spark, data_dir)
    clean_df = silver.clean_transactions_for_periods(
        dataset["transactions_raw"], (day, day)
    )
    return extracts.with_company(
        clean_df, silver.clean_companies(dataset["companies_raw"]), country, day
    )


def transactions_with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw transactions enriched with company name and country."""
    dataset = Dataset(spark, data_dir)
    clean_df = silver.clean_transactions(dataset["transactions_raw"])
    return extracts.with_company(
        clean_df, silver.clean_companies(dataset["companies_raw"])
    )


def bronze_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return up to ``rows`` arbitrary raw transactions. Spark stops scanning at the limit."""
    return Dataset(spark, data_dir)["transactions_raw"].limit(rows)


# Customers and cards


def frequent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return personal details for users with more than 80 transactions."""
    dataset = Dataset(spark, data_dir)
    return customers.find_frequent_users(
        dataset["ledger_transactions"], star.users_by_region(dataset)
    )


def vip_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profiles of users whose total spend exceeds 500."""
    return customers.find_high_spenders(*_load_purchases_and_users(spark, data_dir))


def third_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's third purchase and the mean amount of the first three."""
    return customers.get_nth_purchase(*_load_purchases_and_users(spark, data_dir))


def purchase_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's purchases chronologically and add a three-purchase moving average."""
    return customers.compute_moving_average(
        Dataset(spark, data_dir)["ledger_transactions"]
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning buyers per first-purchase month and subsequent month."""
    return customers.compute_cohort_retention(
        Dataset(spark, data_dir)["ledger_transactions"]
    )


def duplicate_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids that belong to the same person, matching on shared emails and phones."""
    return customers.group_duplicate_users(
        star.users_by_region(Dataset(spark, data_dir))
    )


def avg_by_iban(
    spark: SparkSession, data_dir: str, company_name: str = "Zelquorin Ltd"
) -> DataFrame:
    """Return the mean payment amount per IBAN for the given company."""
    dataset = Dataset(spark, data_dir)
    return cards.compute_mean_amount_by_iban(
        dataset["ledger_transactions"],
        dataset["ledger_cards"],
        dataset["ledger_companies"],
        company_name,
    )


def active_card_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards whose last three transactions were not all declined."""
    return cards.count_active_cards(
        cards.compute_card_statuses(Dataset(spark, data_dir)["ledger_transactions"])
    )


def repeated_card_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved payments made within a minute of the previous one on the same card."""
    return cards.find_duplicate_charges(Dataset(spark, data_dir)["ledger_transactions"])


def irregular_card_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards accepted after expiry or from a user other than the cardholder."""
    dataset = Dataset(spark, data_dir)
    clean_df = silver.clean_transactions(dataset["transactions_raw"])
    return cards.irregular_use(
        clean_df, silver.clean_cards(dataset["credit_cards_raw"])
    )


# Products


def product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units sold per product in the ledger."""
    return products.count_units_sold(*_load_ledger_baskets(spark, data_dir))


def basket_price_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved transactions whose amount differs from the basket's total list price."""
    return products.price_mismatches(*_load_ledger_baskets(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product names by line item count."""
    return products.get_top_product_names(*_load_clean_baskets(spark, data_dir))


def transaction_lines_lookup(
    spark: SparkSession,
    data_dir: str,
    transaction_id: str = "7C41F0E1-5A1E-4B0B-9D3E-0A62CE5B8D42",
) -> DataFrame:
    """Return a transaction's line items, for verifying a receipt."""
    return products.compute_ticket_line_items(
        *_load_clean_baskets(spark, data_dir), transaction_id
    )


# Estimates


def approx_buyers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per country and year."""
    return estimates.buyers_by_country(*_load_ledger_sales(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile transaction amount per company."""
    return estimates.estimate_amount_quantiles(
        Dataset(spark, data_dir)["ledger_transactions"]
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for at least 0.5% of all units."""
    return estimates.find_best_sellers(Dataset(spark, data_dir)["transactions_raw"])


# Data quality


def dq_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids in the exports that would violate a primary key constraint."""
    return quality.report_primary_key_violations(Dataset(spark, data_dir))


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys in the exports with no matching company, card or user."""
    return quality.report_foreign_key_violations(Dataset(spark, data_dir))


def dq_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values in each required column of the exports."""
    return quality.report_missing_required_values(Dataset(spark, data_dir))


def dq_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values in the exports that exceed their column's length or numeric range."""
    return quality.report_oversized_values(Dataset(spark, data_dir))


def dq_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timestamps, amounts and coordinates that cleaning would coerce to null or zero."""
    return quality.report_unparseable_values(
        Dataset(spark, data_dir)["transactions_raw"]
    )


def dq_lost_basket_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report basket tokens that are non-numeric or have no matching product."""
    dataset = Dataset(spark, data_dir)
    return quality.report_skipped_basket_tokens(
        dataset["transactions_raw"], dataset["products_raw"]
    )


def dq_basket_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw basket lengths to show what a fixed-width column would truncate."""
    return quality.report_basket_lengths(Dataset(spark, data_dir)["transactions_raw"])


def _load_ledger_sales(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset["ledger_transactions"], dataset["ledger_companies"]


def _load_ledger_baskets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset["ledger_transactions"], silver.clean_products(
        dataset["products_raw"]
    )


def _load_clean_baskets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    clean_df = silver.clean_transactions(dataset["transactions_raw"])
    return clean_df, silver.clean_products(dataset["products_raw"])


def _load_purchases_and_users(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    users_df = silver.combine_users(
        dataset["american_users_raw"], dataset["european_users_raw"]
    )
    return silver.clean_transactions(dataset["transactions_raw"]), users_df
