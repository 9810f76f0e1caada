"""The gold layer: the fact table, aggregates and views used by reports and dashboards."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import tax
from tillroll.plans import silver
from tillroll.reports import companies, products, sales
from tillroll.sources.tables import PartitionSpec
from tillroll.sources.warehouse import Warehouse, build_object_reference

LAYER = "gold"

FACT = "fact_transactions_optimized"
DAILY_SALES = "mv_daily_sales"
LINE_ITEMS = "dim_transactions_flat"
PRODUCT_RANKING = "product_sales_ranking"
MARKETING_KPIS = "v_marketing_kpis"
SALES_MONITOR = "sales_monitor"
TAX_FUNCTION = "calculate_tax"

FACT_LAYOUT = PartitionSpec(
    "sale_date",
    "sale_date",
    sort_by=["business_id", "transaction_id"],
    dictionaries=False,
)


def with_sale_date(clean_transactions: DataFrame) -> DataFrame:
    """Add ``sale_date``, the fact table's partition column."""
    return clean_transactions.withColumn("sale_date", F.to_date("timestamp"))


def build_fact(warehouse: Warehouse, clean_transactions: DataFrame) -> DataFrame:
    """Write the fact table, partitioned by ``sale_date`` and clustered by company.

    Filters on ``sale_date`` prune partitions, and company filters skip most files in a partition.
    """
    return warehouse.table(LAYER, FACT).replace(
        with_sale_date(clean_transactions), FACT_LAYOUT
    )


def build_daily_sales(warehouse: Warehouse, clean_transactions: DataFrame) -> DataFrame:
    """Write daily totals so that trend reports do not have to scan the transactions."""
    return warehouse.table(LAYER, DAILY_SALES).replace(
        sales.daily_totals(clean_transactions)
    )


def build_line_items(
    warehouse: Warehouse,
    clean_transactions: DataFrame,
    clean_products: DataFrame,
    tax_rate: Decimal | None = tax.TAX_RATE,
) -> DataFrame:
    """Write one row per item sold, overwriting the table and its schema.

    The tax-inclusive price comes from the layer's stored function ``calculate_tax``, so SQL users
    get the same results. With ``tax_rate=None`` that column is omitted.
    """
    add_tax = None if tax_rate is None else create_tax_function(warehouse, tax_rate)
    line_items = products.line_items(clean_transactions, clean_products, add_tax)
    return warehouse.table(LAYER, LINE_ITEMS).replace(line_items)


def create_tax_function(
    warehouse: Warehouse, rate: Decimal = tax.TAX_RATE
) -> products.AddTax:
    """Create the ``calculate_tax`` SQL function in the gold layer and return a callable for it."""
    warehouse.create_function(
        LAYER, TAX_FUNCTION, partial(tax.tax_function_sql, rate=rate)
    )
    return partial(F.call_function, warehouse.name(LAYER, TAX_FUNCTION))


def get_or_create_tax_function(warehouse: Warehouse) -> products.AddTax:
    """Return a callable for the saved ``calculate_tax``, or create it with the default rate."""
    if not warehouse.restore(LAYER, TAX_FUNCTION):
        return create_tax_function(warehouse)
    return partial(F.call_function, warehouse.name(LAYER, TAX_FUNCTION))


def build_product_ranking(
    warehouse: Warehouse, clean_transactions: DataFrame, clean_products: DataFrame
) -> DataFrame:
    """Write the units sold for every product in the catalogue."""
    ranking = products.compute_product_ranking(clean_transactions, clean_products)
    return warehouse.table(LAYER, PRODUCT_RANKING).replace(ranking)


def export_product_ranking(warehouse: Warehouse) -> DataFrame:
    """Export the stored ranking as CSV, best seller first, and return the exported rows."""
    ranking = warehouse.table(LAYER, PRODUCT_RANKING).read()
    return warehouse.export_csv(PRODUCT_RANKING, products.sort_by_units_sold(ranking))


def build_sales_monitor(
    warehouse: Warehouse, clean_transactions: DataFrame, clean_products: DataFrame
) -> DataFrame:
    """Write the monthly metrics for the sales dashboard."""
    monthly_sales = products.monthly_sales(clean_transactions, clean_products)
    return warehouse.table(LAYER, SALES_MONITOR).replace(monthly_sales)


def create_marketing_kpis(
    warehouse: Warehouse, premium_threshold: Decimal = companies.PREMIUM_ABOVE
) -> DataFrame:
    """Create the view of client tiers over the silver transactions and companies."""
    query = companies.client_tiers_sql(
        build_object_reference(silver.LAYER, "transactions_clean"),
        build_object_reference(silver.LAYER, "companies_clean"),
        premium_threshold,
    )
    return warehouse.create_view(LAYER, MARKETING_KPIS, query)


def create_session_marketing_kpis(
    clean_transactions: DataFrame,
    clean_companies: DataFrame,
    premium_threshold: Decimal = companies.PREMIUM_ABOVE,
) -> DataFrame:
    """Create a temporary view of client tiers over cleaned DataFrames, which need not be stored."""
    spark = clean_transactions.sparkSession
    source_views = f"{MARKETING_KPIS}_transactions", f"{MARKETING_KPIS}_companies"
    for name, df in zip(source_views, (clean_transactions, clean_companies)):
        df.createOrReplaceTempView(name)
    query = companies.client_tiers_sql(*source_views, premium_threshold)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {MARKETING_KPIS} AS {query}")
    return spark.table(MARKETING_KPIS)
