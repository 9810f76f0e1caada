"""Reports on the companies that take payments, and on their countries."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import mean_exceeds, money_mean, money_sum, zero_if_null
from tillroll.reports.filters import filter_approved, is_approved
from tillroll.sources.scratch import materialize

PREMIUM_ABOVE = Decimal(260)


def aggregate_sales_by_company(transactions: DataFrame) -> DataFrame:
    """Compute the sum, count and maximum of amounts per company ``id``, including unknown ids."""
    return transactions.groupBy(F.col("business_id").alias("id")).agg(
        money_sum("amount").alias("total"),
        F.count("amount").alias("amounts"),
        F.max("amount").alias("largest"),
    )


def get_selling_countries(
    transactions: DataFrame, companies: DataFrame, approved_only: bool = True
) -> DataFrame:
    """Return the distinct countries of companies with at least one sale."""
    sales = aggregate_sales_by_company(filter_approved(transactions, approved_only))
    return companies.join(sales, "id").select("country").distinct()


def selling_country_count(
    transactions: DataFrame, companies: DataFrame, approved_only: bool = True
) -> DataFrame:
    """Count the distinct non-null countries with at least one sale."""
    countries = get_selling_countries(transactions, companies, approved_only)
    return countries.agg(F.count("country").alias("cantidad_paises"))


def sales_by_country(
    transactions: DataFrame, companies: DataFrame, approved_only: bool = True
) -> DataFrame:
    """Compute revenue per country, rounded to whole currency units, highest first."""
    return (
        companies.join(
            aggregate_sales_by_company(filter_approved(transactions, approved_only)),
            "id",
        )
        .groupBy("country")
        .agg(F.round(F.sum("total")).cast("decimal(20,0)").alias("monto"))
        .orderBy(F.desc("monto"), "country")
    )


def get_top_by_mean_sale(
    transactions: DataFrame,
    companies: DataFrame,
    k: int = 1,
    approved_only: bool = True,
) -> DataFrame:
    """Return the top ``k`` companies by mean sale, rounded to cents; ties go to the smaller id."""
    return (
        companies.join(
            aggregate_sales_by_company(filter_approved(transactions, approved_only)),
            "id",
        )
        .select("id", "company_name", _mean_sale().alias("avg_ventas"))
        .orderBy(F.desc("avg_ventas"), "id")
        .limit(k)
    )


def find_with_mean_above_average(
    transactions: DataFrame, companies: DataFrame, approved_only: bool = True
) -> DataFrame:
    """Find companies whose mean sale is above the mean of all sales."""
    sales = materialize(
        aggregate_sales_by_company(filter_approved(transactions, approved_only))
    )
    above_average = sales.filter(
        _exceeds_overall_mean(sales, F.col("total"), F.col("amounts"))
    )
    return companies.join(above_average, "id", "left_semi").select("company_name")


def find_with_sale_above_average(
    transactions: DataFrame, companies: DataFrame, approved_only: bool = True
) -> DataFrame:
    """Find companies with at least one sale above the mean of all sales."""
    sales = materialize(
        aggregate_sales_by_company(filter_approved(transactions, approved_only))
    )
    above_average = sales.filter(
        _exceeds_overall_mean(sales, F.col("largest"), F.lit(1))
    )
    return companies.join(above_average, "id", "left_semi").select("company_name")


def find_idle_companies(transactions: DataFrame, companies: DataFrame) -> DataFrame:
    """Find companies with no transactions, approved or otherwise."""
    return companies.join(aggregate_sales_by_company(transactions), "id", "left_anti")


def compute_transaction_volume(
    transactions: DataFrame, companies: DataFrame, busy_above: int = 400
) -> DataFrame:
    """Count transactions per company, highest first, labelled by the ``busy_above`` threshold."""
    counts = transactions.groupBy(F.col("business_id").alias("id")).count()
    count = zero_if_null(F.col("count"))
    label = F.when(count > busy_above, f"Más de {busy_above}").otherwise(
        f"{busy_above} o menos"
    )
    return (
        companies.join(counts, "id", "left")
        .select(
            F.col("id").alias("company_id"),
            "company_name",
            count.alias("nro_transacciones"),
            label.alias("categoria"),
        )
        .orderBy(F.desc("nro_transacciones"), "company_id")
    )


def compute_scorecard(
    transactions: DataFrame,
    companies: DataFrame,
    premium_above: Decimal = PREMIUM_ABOVE,
) -> DataFrame:
    """Compute each company's volume, approved revenue, above-average flag and tier in one scan."""
    approved_amount = F.when(is_approved(), F.col("amount"))
    sales = materialize(
        transactions.groupBy(F.col("business_id").alias("id")).agg(
            F.count("*").alias("transaction_count"),
            F.count_if(is_approved()).alias("approved_count"),
            money_sum(approved_amount).alias("total"),
            F.count(approved_amount).alias("amounts"),
            money_mean(F.sum("amount"), F.count("amount")).alias("mean_of_all"),
        )
    )
    is_above_average = _exceeds_overall_mean(sales, F.col("total"), F.col("amounts"))
    tier = F.when(F.col("mean_of_all") > premium_above, "Premium").otherwise("Standard")
    return companies.join(sales, "id", "left").select(
        F.col("id").alias("company_id"),
        "company_name",
        "country",
        zero_if_null(F.col("transaction_count")).alias("transaction_count"),
        zero_if_null(F.col("approved_count")).alias("approved_count"),
        F.col("total").alias("approved_total"),
        _mean_sale().alias("approved_avg"),
        is_above_average.eqNullSafe(True).alias("above_average"),
        tier.alias("client_tier"),
    )


def mean_purchase_sql(transactions_table: str, companies_table: str) -> str:
    """Build the view query for each company's mean approved purchase amount."""
    return f"""
        WITH sales AS (
            SELECT business_id AS id, try_divide(sum(amount), count(amount)) AS mean
            FROM {transactions_table}
            WHERE declined = 0
            GROUP BY business_id
        )
        SELECT company_name, phone, country, CAST(round(mean, 2) AS DECIMAL(10,2)) AS avg_amount
        FROM {companies_table} JOIN sales USING (id)
    """


def client_tiers_sql(
    clean_transactions_table: str,
    clean_companies_table: str,
    premium_above: Decimal = PREMIUM_ABOVE,
) -> str:
    """Build the view query for each client's mean purchase amount and tier.

    Clients are keyed by name, phone and country, so branches that share all three count as one.
    """
    return f"""
        WITH sales AS (
            -- The rebalance lets Spark split a company id that has very many rows.
            SELECT /*+ REBALANCE */
                business_id AS company_id, sum(amount) AS total, count(amount) AS amounts
            FROM {clean_transactions_table}
            GROUP BY business_id
        ),
        clients AS (
            SELECT
                company_name,
                phone,
                country,
                round(try_divide(CAST(sum(total) AS DECIMAL(20,2)), sum(amounts)), 2) AS mean
            FROM {clean_companies_table} JOIN sales USING (company_id)
            GROUP BY ALL
        )
        SELECT
            * EXCEPT (mean),
            CAST(mean AS DECIMAL(10,2)) AS avg_purchase_amount,
            if(mean > {Decimal(premium_above):f}BD, 'Premium', 'Standard') AS client_tier
        FROM clients
    """


def _mean_sale() -> Column:
    return money_mean(F.col("total"), F.col("amounts"))


def _exceeds_overall_mean(sales: DataFrame, total: Column, count: Column) -> Column:
    """Check whether ``total / count`` exceeds the overall mean, derived from per-company totals."""
    grand_totals = sales.agg(
        F.struct(F.sum("total").alias("total"), F.sum("amounts").alias("amounts"))
    ).scalar()
    return mean_exceeds(total, count, grand_totals["total"], grand_totals["amounts"])
