"""Entry points that run each write job against a dataset directory.

Each function runs its job end to end in an isolated scratch warehouse, leaves the input dataset
unchanged, and returns the job's output.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import profiles
from tillroll.plans import (
    audits,
    bronze,
    closing,
    corrections,
    gold,
    iban_history,
    intake,
    inventory,
    ledger,
    mart,
    medallion,
    report_pack,
    silver,
    star,
    star_reports,
)
from tillroll.plans.ledger import Ledger
from tillroll.reports import extracts, products, sales
from tillroll.schemas import (
    AMERICAN_USERS,
    CARDS,
    COMPANIES,
    EUROPEAN_USERS,
    EXPORTS,
    INPUT_SCHEMAS,
    PRODUCTS,
    TRANSACTIONS,
    Export,
)
from tillroll.session import run_concurrently
from tillroll.sources.inference import get_type_name
from tillroll.sources.inputs import Dataset
from tillroll.sources.tables import Table
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import jobs
from tillroll.streaming.feeds import FileStreamSource

# Reference timestamp for jobs that re-date transactions, fixed so results are reproducible.
AS_OF = datetime(2025, 1, 15, 7)

_USER_EXPORTS = (AMERICAN_USERS, EUROPEAN_USERS)
_PAYMENT_EXPORTS = (*_USER_EXPORTS, COMPANIES, CARDS, TRANSACTIONS)
_LEDGER_TABLES = ("transactions", "companies", "cards")


# Bronze


def bronze_register_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six CSV exports as bronze tables and profile their columns."""
    tables = bronze.build(
        Warehouse.scratch(spark), Dataset(spark, data_dir).stage(*EXPORTS)
    )
    return profiles.union_table_reports(
        {name: profiles.profile_columns(df) for name, df in tables.items()}
    )


def bronze_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register four exports using schema inference and list the inferred column types."""
    exports = (TRANSACTIONS, *_USER_EXPORTS, CARDS)
    landing = Dataset(spark, data_dir).stage(*exports)
    warehouse = Warehouse.scratch(spark)

    def register_and_describe(export: Export) -> DataFrame:
        bronze_df = bronze.register_inferred(
            warehouse, export.name, landing.path(export), landing.dialect_of(export)
        )
        return profiles.aggregate_per_column(
            bronze_df,
            {
                column.name: [
                    F.lit(position).alias("column_position"),
                    F.count("*").alias("row_count"),
                    F.lit(get_type_name(column.dataType)).alias("inferred_type"),
                ]
                for position, column in enumerate(bronze_df.schema, start=1)
            },
        )

    schema_reports = run_concurrently(
        spark, [partial(register_and_describe, e) for e in exports]
    )
    return profiles.union_table_reports(
        {export.name: df for export, df in zip(exports, schema_reports)}
    )


def bronze_native_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the external transactions table to Parquet without changing any values."""
    _, native_df = _build_external_and_native(spark, data_dir)
    return native_df


def column_scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bytes scanned to read transaction ids from CSV and from a Parquet copy."""
    return audits.audit_column_scan(*_build_external_and_native(spark, data_dir), "id")


# Silver


def silver_transactions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transactions with typed timestamps, amounts and coordinates, keeping every row."""
    dataset = Dataset(spark, data_dir)
    return silver.build_table(Warehouse.scratch(spark), dataset, "transactions_clean")


def silver_products_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product catalogue with numeric prices and warehouse ids."""
    return silver.build_table(
        Warehouse.scratch(spark), Dataset(spark, data_dir), "products_clean"
    )


def silver_users_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both user exports into one table that records each row's origin."""
    return silver.build_table(
        Warehouse.scratch(spark), Dataset(spark, data_dir), "users_combined"
    )


def silver_companies_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load companies into a table that is independent of the source files."""
    landing = Dataset(spark, data_dir).stage(COMPANIES)
    return silver.build_table(Warehouse.scratch(spark), landing, "companies_clean")


def silver_cards_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the card files into a table, keeping card numbers as strings."""
    landing = Dataset(spark, data_dir).stage(CARDS)
    return silver.build_table(Warehouse.scratch(spark), landing, "credit_cards_clean")


def silver_transactions_recent(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Write the cleaned transactions, re-dated across the 50 days before ``as_of``."""
    clean_df = _load_clean_transactions(spark, data_dir)
    return silver.build_recent(Warehouse.scratch(spark), clean_df, as_of)


# Gold


def gold_fact_optimized(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Write the re-dated transactions, partitioned by date and sorted by company."""
    recent_df = silver.redate_transactions(
        _load_clean_transactions(spark, data_dir), as_of
    )
    return gold.build_fact(Warehouse.scratch(spark), recent_df)


def recent_transactions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Read the last 30 days from the date-partitioned fact table."""
    return extracts.filter_recent_days(
        gold_fact_optimized(spark, data_dir, as_of), as_of
    )


def partition_scan_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare the data scanned for the last 30 days in unpartitioned and partitioned tables."""
    baseline, fact = _build_plain_and_fact(spark, data_dir, as_of)
    return audits.audit_partition_scan(
        baseline.read(), fact.read(), extracts.get_lookback_start_date(as_of)
    )


def company_scan_audit(
    spark: SparkSession, data_dir: str, company: str | None = None
) -> DataFrame:
    """Compare the data scanned for one company in unsorted and company-sorted tables."""
    return audits.audit_company_scan(
        *_build_plain_and_fact(spark, data_dir, AS_OF), company
    )


def gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sales totals and return them in descending date order."""
    return sales.sort_by_date_desc(_build_daily_sales(spark, data_dir))


def day_over_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change in the stored daily totals."""
    return sales.compute_day_over_day(_build_daily_sales(spark, data_dir))


def year_to_date_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date sales from the stored daily totals."""
    return sales.compute_year_to_date(_build_daily_sales(spark, data_dir))


def gold_marketing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and query a view of each client's average purchase and tier, Premium first."""
    companies_df = silver.clean_companies(Dataset(spark, data_dir)[COMPANIES.name])
    view = gold.create_session_marketing_kpis(
        _load_clean_transactions(spark, data_dir), companies_df
    )
    return view.orderBy("client_tier", F.desc("avg_purchase_amount"), "company_name")


def gold_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write units sold per product, including unsold products, and return best sellers first."""
    ranking_df = gold.build_product_ranking(
        Warehouse.scratch(spark), *_load_sales_inputs(spark, data_dir)
    )
    return products.sort_by_units_sold(ranking_df)


def export_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product ranking as CSV files and read them back."""
    warehouse = Warehouse.scratch(spark)
    gold.build_product_ranking(warehouse, *_load_sales_inputs(spark, data_dir))
    return gold.export_product_ranking(warehouse)


def gold_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per item sold, with the product's name and price."""
    inputs = _load_sales_inputs(spark, data_dir)
    return gold.build_line_items(Warehouse.scratch(spark), *inputs, tax_rate=None)


def line_items_daily_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the line items with tax-inclusive prices."""
    return gold.build_line_items(
        Warehouse.scratch(spark), *_load_sales_inputs(spark, data_dir)
    )


def product_value_with_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's tax-inclusive sales value by calling the stored function from SQL."""
    warehouse = Warehouse.scratch(spark)
    gold.create_tax_function(warehouse)
    function_name = warehouse.name(gold.LAYER, gold.TAX_FUNCTION)
    value_expr = (
        f"CAST(total_sold * {function_name}(price) AS DECIMAL(20,2)) AS taxed_value"
    )
    return products.compute_product_ranking(
        *_load_sales_inputs(spark, data_dir)
    ).selectExpr("*", value_expr)


def sales_monitor_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's monthly transaction count, units, and sales before and after tax."""
    return gold.build_sales_monitor(
        Warehouse.scratch(spark), *_load_sales_inputs(spark, data_dir)
    )


# End-to-end pipelines


def medallion_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, silver, gold and the export, and return control totals for each output."""
    landing = Dataset(spark, data_dir).stage(*EXPORTS)
    return medallion.build(Warehouse.scratch(spark), landing)


def sales_mart_build(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Build the fact table, daily totals and taxed line items, and reconcile them by day."""
    warehouse = Warehouse.scratch(spark)
    mart.build(warehouse, Dataset(spark, data_dir), as_of)
    return mart.reconcile_daily_totals(warehouse).drop("fact_total")


def mart_report_pack(
    spark: SparkSession,
    data_dir: str,
    request: report_pack.ReportRequest = report_pack.ReportRequest(),
) -> DataFrame:
    """Build the silver tables and the mart, and publish seven analyst reports from them."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    silver_tables = ["transactions_clean", "companies_clean", "users_combined"]
    build_tasks = [
        partial(mart.build, warehouse, dataset, AS_OF),
        partial(silver.build, warehouse, dataset, silver_tables),
    ]
    run_concurrently(spark, build_tasks)
    return report_pack.digest(report_pack.publish(warehouse, request))


def warehouse_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a warehouse, reopen it using only its path, and query each object by name."""
    landing = Dataset(spark, data_dir).stage(*EXPORTS)
    warehouse = Warehouse.scratch(spark)
    source = FileStreamSource(
        landing.path(TRANSACTIONS),
        TRANSACTIONS.schema,
        landing.dialect_of(TRANSACTIONS),
    )
    medallion.build(warehouse, landing)
    mart.build(warehouse, as_of=AS_OF)
    jobs.silver_transactions(warehouse, source).catch_up()
    reopened_warehouse = Warehouse.scratch(spark, warehouse.root.path)
    return inventory.compute_control_totals(
        reopened_warehouse, reopened_warehouse.reopen()
    )


# Star schema


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load five CSV exports into the star schema and count the input rows by load outcome."""
    warehouse = Warehouse.scratch(spark)
    star.load(warehouse, Dataset(spark, data_dir).stage(*_PAYMENT_EXPORTS))
    return star.summarize_load(warehouse)


def star_load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both regional user files into one dimension table with parsed birth dates."""
    return _load_star(spark, data_dir, _USER_EXPORTS, [star.USERS])


def star_load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company files into a dimension table."""
    return _load_star(spark, data_dir, [COMPANIES], [star.COMPANIES])


def star_load_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cards of known users into a dimension table with parsed expiry dates."""
    return _load_star(
        spark, data_dir, [*_USER_EXPORTS, CARDS], [star.USERS, star.CARDS]
    )


def star_load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions with valid user, company and card references into the typed fact table."""
    return _load_star(spark, data_dir, _PAYMENT_EXPORTS, star.PAYMENT_TABLES)


def star_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product file into a dimension table, keeping prices and warehouse ids as strings."""
    return _load_star(spark, data_dir, [PRODUCTS], [star.PRODUCTS])


def star_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of approved sales and buyer counts by year, seller country and buyer country."""
    warehouse = Warehouse.scratch(spark)
    star.load(warehouse, Dataset(spark, data_dir).stage(*_PAYMENT_EXPORTS))
    return star_reports.build_sales_cube(warehouse)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily silver totals with approved revenue in the star schema."""
    landing = Dataset(spark, data_dir).stage(*_PAYMENT_EXPORTS)
    warehouse = Warehouse.scratch(spark)
    build_silver = partial(silver.build_table, warehouse, landing, "transactions_clean")
    run_concurrently(spark, [partial(star.load, warehouse, landing), build_silver])
    return star_reports.reconcile_revenue(warehouse)


# Ledger


def card_table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the card table, and list card ids that would violate a foreign key to it."""
    dataset, scratch_ledger = _create_scratch_ledger(spark, data_dir)
    intake.add_cards(scratch_ledger, dataset["ledger_cards"])
    return intake.validate_foreign_key(
        scratch_ledger, dataset["ledger_transactions"], "card_id"
    )


def guarded_transaction_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the transaction batches that satisfy all key constraints and report on each batch."""
    dataset, scratch_ledger = _create_scratch_ledger(spark, data_dir, *_LEDGER_TABLES)
    return intake.insert_batches(scratch_ledger, dataset["transaction_changes"])


def placeholder_parents_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert transactions with placeholders for missing parents and count references to each."""
    dataset, scratch_ledger = _create_scratch_ledger(spark, data_dir, *_LEDGER_TABLES)
    placeholders = intake.insert_with_placeholders(
        scratch_ledger, dataset["transaction_changes"]
    )
    return intake.count_placeholder_usage(scratch_ledger, placeholders)


def iban_correction_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested IBAN corrections and return the updated card table."""
    dataset, scratch_ledger = _create_scratch_ledger(spark, data_dir, "cards")
    corrections.correct_ibans(scratch_ledger, dataset["iban_corrections"])
    return scratch_ledger.cards.read()


def country_spelling_update(
    spark: SparkSession, data_dir: str, country: str = "Germany"
) -> DataFrame:
    """Normalize the spelling of ``country`` and return the updated company table."""
    _, scratch_ledger = _create_scratch_ledger(spark, data_dir, "companies")
    corrections.normalize_country_spelling(scratch_ledger, country)
    return scratch_ledger.companies.read()


def card_drop_pan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove card numbers (PANs) from the card table and its data files."""
    _, scratch_ledger = _create_scratch_ledger(spark, data_dir, "cards")
    corrections.drop_card_numbers(scratch_ledger)
    return scratch_ledger.cards.read()


def table_columns_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the ledger tables after dropping the card numbers."""
    _, scratch_ledger = _create_scratch_ledger(spark, data_dir, *_LEDGER_TABLES)
    corrections.drop_card_numbers(scratch_ledger)
    names = {
        f"ledger_{name}": scratch_ledger.warehouse.name(ledger.LAYER, name)
        for name in _LEDGER_TABLES
    }
    return profiles.union_table_reports(
        {
            label: profiles.list_columns(spark.table(name))
            for label, name in names.items()
        }
    )


def transaction_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested transactions and return the remaining rows."""
    dataset, scratch_ledger = _create_scratch_ledger(spark, data_dir, "transactions")
    corrections.apply_delete_requests(scratch_ledger, dataset["transaction_changes"])
    return scratch_ledger.transactions.read()


def old_declines_delete(
    spark: SparkSession, data_dir: str, before: date = date(2018, 1, 1)
) -> DataFrame:
    """Delete declined transactions older than ``before`` and return the remaining rows."""
    _, scratch_ledger = _create_scratch_ledger(spark, data_dir, "transactions")
    corrections.delete_declines(scratch_ledger, before)
    return scratch_ledger.transactions.read()


def idle_companies_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete companies with no transactions and return the remaining rows."""
    dataset, scratch_ledger = _create_scratch_ledger(spark, data_dir, "companies")
    corrections.delete_idle_companies(scratch_ledger, dataset["ledger_transactions"])
    return scratch_ledger.companies.read()


def transaction_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed of inserts, updates and deletes, and return the updated table."""
    dataset, scratch_ledger = _create_scratch_ledger(spark, data_dir, "transactions")
    corrections.merge_requests(scratch_ledger, dataset["transaction_changes"])
    return scratch_ledger.transactions.read()


def daily_sales_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger's daily totals, then refresh the dates affected by the change feed."""
    dataset, scratch_ledger = _create_scratch_ledger(spark, data_dir, "transactions")
    scratch_ledger.refresh_totals()
    corrections.merge_requests(scratch_ledger, dataset["transaction_changes"])
    return scratch_ledger.daily_totals.read()


def ledger_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both change feeds, add placeholders, refresh derived tables and summarize changes."""
    dataset, scratch_ledger = _create_scratch_ledger(spark, data_dir, *_LEDGER_TABLES)
    return closing.close(
        scratch_ledger, dataset["transaction_changes"], dataset["iban_corrections"]
    )


def card_iban_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each card's IBAN history and return the payment totals for each version."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history_df = iban_history.build(
        warehouse, dataset["ledger_cards"], dataset["iban_corrections"]
    )
    return iban_history.with_payment_totals(history_df, dataset["ledger_transactions"])


def card_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each card's status: inactive if its last three transactions were all declined."""
    transactions_df = Dataset(spark, data_dir)["ledger_transactions"]
    return ledger.build_card_status(Warehouse.scratch(spark), transactions_df)


def basket_bridge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bridge table between transactions and the products in their baskets."""
    transactions_df = Dataset(spark, data_dir)["ledger_transactions"]
    return ledger.build_basket_bridge(Warehouse.scratch(spark), transactions_df)


def marketing_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and query a view of each company's average approved purchase, highest first."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for name in ("transactions", "companies"):
        path = dataset.path(f"ledger_{name}")
        schema = INPUT_SCHEMAS[f"ledger_{name}"]
        warehouse.create_external_table(ledger.LAYER, name, path, schema)
    return ledger.create_marketing_view(warehouse).orderBy(
        F.desc("avg_amount"), "company_name"
    )


def _build_external_and_native(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    landing = Dataset(spark, data_dir).stage(TRANSACTIONS)
    warehouse = Warehouse.scratch(spark)
    external_df = bronze.register(warehouse, landing, TRANSACTIONS)
    return external_df, bronze.copy_to_native(warehouse, TRANSACTIONS.name)


def _build_plain_and_fact(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> tuple[Table, Table]:
    warehouse = Warehouse.scratch(spark)
    recent_df = silver.build_recent(
        warehouse, _load_clean_transactions(spark, data_dir), as_of
    )
    gold.build_fact(warehouse, recent_df)
    return warehouse.table(silver.LAYER, silver.RECENT), warehouse.table(
        gold.LAYER, gold.FACT
    )


def _load_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_transactions(Dataset(spark, data_dir)[TRANSACTIONS.name])


def _load_sales_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    products_df = silver.clean_products(Dataset(spark, data_dir)[PRODUCTS.name])
    return _load_clean_transactions(spark, data_dir), products_df


def _build_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.build_daily_sales(
        Warehouse.scratch(spark), _load_clean_transactions(spark, data_dir)
    )


def _load_star(
    spark: SparkSession,
    data_dir: str,
    exports: Sequence[Export],
    tables: Sequence[star.StarTable],
) -> DataFrame:
    """Load star schema tables from CSV files and return the last one in ``tables``."""
    landing = Dataset(spark, data_dir).stage(*exports)
    return star.load(Warehouse.scratch(spark), landing, tables)[tables[-1].name]


def _create_scratch_ledger(
    spark: SparkSession, data_dir: str, *tables: str
) -> tuple[Dataset, Ledger]:
    """Return the dataset and a scratch ledger seeded with copies of the named tables."""
    dataset = Dataset(spark, data_dir)
    scratch_ledger = Ledger(Warehouse.scratch(spark))
    scratch_ledger.store(**{table: dataset[f"ledger_{table}"] for table in tables})
    return dataset, scratch_ledger
