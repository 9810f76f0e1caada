"""Entry points for running each streaming job against a dataset folder.

Each function replays a table as a file stream over several micro-batches, runs the job in a scratch
warehouse until all files are processed, and returns the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import mart, silver
from tillroll.plans.ledger import Ledger
from tillroll.plans.queries import AS_OF
from tillroll.schemas import TRANSACTIONS
from tillroll.sources.csv_files import CsvFormat
from tillroll.sources.inputs import Dataset
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import jobs
from tillroll.streaming.feeds import create_replay_source


def stream_silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming transaction CSV files and write each row to the silver table exactly once."""
    source = create_replay_source(
        Dataset(spark, data_dir), TRANSACTIONS.name, CsvFormat(TRANSACTIONS.separator)
    )
    return jobs.silver_transactions(Warehouse.scratch(spark), source).catch_up()


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily sales totals, including late-arriving transactions."""
    source = create_replay_source(Dataset(spark, data_dir), TRANSACTIONS.name)
    totals_df = jobs.daily_sales(Warehouse.scratch(spark), source).catch_up()
    return totals_df.select("sale_date", "total_sold")


def stream_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the mart's fact, line items and daily totals, then reconcile them by day."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    silver.build_table(warehouse, dataset, "products_clean")
    jobs.build_sales_mart_job(
        warehouse, create_replay_source(dataset, TRANSACTIONS.name), as_of=AS_OF
    ).catch_up()
    return mart.reconcile_daily_totals(warehouse)


def stream_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update units sold per catalogue product as transactions arrive."""
    dataset = Dataset(spark, data_dir)
    source = create_replay_source(dataset, TRANSACTIONS.name)
    products_df = silver.clean_products(dataset["products_raw"])
    return jobs.product_units(Warehouse.scratch(spark), source, products_df).catch_up()


def stream_card_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each card's status from incoming ledger transactions, including late arrivals."""
    source = create_replay_source(Dataset(spark, data_dir), "ledger_transactions")
    return (
        jobs.card_status(Warehouse.scratch(spark), source).catch_up().drop("attempts")
    )


def stream_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming inserts, updates and deletes into a stored copy of the ledger."""
    dataset = Dataset(spark, data_dir)
    ledger = Ledger(Warehouse.scratch(spark))
    ledger.store(transactions=dataset["ledger_transactions"])
    return jobs.build_ledger_cdc_job(
        ledger, create_replay_source(dataset, "transaction_changes")
    ).catch_up()
