"""Publish the standard analyst reports from the silver and gold tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.combine import union_all
from tillroll.plans import gold, silver
from tillroll.reports import customers, extracts, products, sales
from tillroll.session import run_concurrently
from tillroll.sources.warehouse import Warehouse

LAYER = "reports"

# SQL expressions for each report's subject, date and main metric in the digest.
_SUMMARY_COLUMNS = {
    "vip_users": ("user_id", "NULL", "total_gastat"),
    "third_purchase": ("user_id", "data_3a_compra", "avg_primeres_3"),
    "day_over_day_sales": ("NULL", "data_venda", "diff_percentual"),
    "year_to_date_sales": ("NULL", "data_venda", "vendes_ytd"),
    "top_products": ("product_name", "NULL", "cant_vendes"),
    "transaction_lines_lookup": ("product_sku", "dates", "product_price"),
    "country_day_transactions": ("company_name", "fecha", "amount"),
}


@dataclass(frozen=True)
class ReportRequest:
    """Report parameters: country and date filters, VIP spend threshold and transaction id."""

    country: str = "Germany"
    day: date = date(2022, 3, 12)
    vip_above: Decimal = Decimal(500)
    transaction_id: str = "7C41F0E1-5A1E-4B0B-9D3E-0A62CE5B8D42"


def publish(
    warehouse: Warehouse, request: ReportRequest = ReportRequest()
) -> dict[str, DataFrame]:
    """Write the seven reports. The silver tables and sales mart must already exist."""

    def read_table(layer: str, name: str) -> DataFrame:
        return warehouse.table(layer, name).read()

    fact_df = read_table(gold.LAYER, gold.FACT)
    users_df = read_table(silver.LAYER, "users_combined")
    totals_df = read_table(gold.LAYER, gold.DAILY_SALES)
    lines_df = read_table(gold.LAYER, gold.LINE_ITEMS)
    silver_dfs = read_table(silver.LAYER, "transactions_clean"), read_table(
        silver.LAYER, "companies_clean"
    )
    reports = {
        "vip_users": customers.find_high_spenders(fact_df, users_df, request.vip_above),
        "third_purchase": customers.get_nth_purchase(fact_df, users_df),
        "day_over_day_sales": sales.compute_day_over_day(totals_df),
        "year_to_date_sales": sales.compute_year_to_date(totals_df),
        "top_products": products.get_top_product_names_from_lines(lines_df),
        "transaction_lines_lookup": products.filter_ticket_line_items(
            lines_df, request.transaction_id
        ),
        "country_day_transactions": extracts.with_company(
            *silver_dfs, request.country, request.day
        ),
    }
    write_tasks = [
        partial(warehouse.table(LAYER, name).replace, df)
        for name, df in reports.items()
    ]
    return dict(zip(reports, run_concurrently(warehouse.spark, write_tasks)))


def digest(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the reports into a common schema: report name, subject, date and main metric."""
    return union_all(
        reports[name].select(
            F.lit(name).alias("report_name"),
            F.expr(subject_expr).cast("string").alias("subject"),
            F.expr(date_expr).cast("date").alias("report_date"),
            F.expr(metric_expr).cast("decimal(24,2)").alias("figure"),
        )
        for name, (subject_expr, date_expr, metric_expr) in _SUMMARY_COLUMNS.items()
    )
