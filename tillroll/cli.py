"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from tillroll import schemas
from tillroll.catalog import QUERIES
from tillroll.operators.profiles import list_columns
from tillroll.plans import (
    closing,
    corrections,
    intake,
    inventory,
    mart,
    medallion,
    report_pack,
    silver,
    star,
    star_reports,
)
from tillroll.plans.ledger import DEFAULT_BUCKETS, DEFAULT_PERIOD, PERIODS, Ledger
from tillroll.session import build_session
from tillroll.sources.csv_files import CsvFormat, create_csv_writer
from tillroll.sources.inputs import Dataset, LandingZone
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import jobs
from tillroll.streaming.feeds import FileStreamSource

Arguments = argparse.Namespace


def list_queries(_: Arguments) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def run_query(arguments: Arguments) -> DataFrame:
    """Run a built-in query on a dataset directory."""
    return QUERIES[arguments.name](build_session(arguments.master), arguments.data)


def stage(arguments: Arguments) -> None:
    """Write a dataset's six raw tables to a new landing directory as CSV exports."""
    spark = build_session(arguments.master)
    dataset = Dataset(spark, arguments.data)
    landing = LandingZone(spark, arguments.landing)
    for export in schemas.EXPORTS:
        landing.write(export, dataset[export.name])


def build_medallion(arguments: Arguments) -> DataFrame:
    """Build bronze, silver and gold from the CSV exports, and export the product ranking."""
    return medallion.build(_build_warehouse(arguments), _build_landing(arguments))


def load_star(arguments: Arguments) -> DataFrame:
    """Load the CSV exports into the star schema with key constraints."""
    warehouse = _build_warehouse(arguments)
    tables = (*star.PAYMENT_TABLES, star.PRODUCTS)
    star.load(warehouse, _build_landing(arguments), tables)
    return star.summarize_load(warehouse, tables).orderBy("table_name", "outcome")


def sales_cube(arguments: Arguments) -> DataFrame:
    """Build the dashboard cube from the stored star schema."""
    return star_reports.build_sales_cube(_build_warehouse(arguments))


def reconcile(arguments: Arguments) -> DataFrame:
    """Reconcile daily silver totals against star schema revenue."""
    return star_reports.reconcile_revenue(_build_warehouse(arguments)).orderBy(
        "sale_date"
    )


def sales_mart(arguments: Arguments) -> DataFrame:
    """Build the fact table, daily totals and tax-inclusive line items."""
    warehouse = _build_warehouse(arguments)
    mart.build(
        warehouse, _build_landing(arguments), arguments.as_of, arguments.keep_dates
    )
    return mart.reconcile_daily_totals(warehouse).orderBy("sale_date")


def reload_days(arguments: Arguments) -> None:
    """Overwrite a date range of the sales mart with transactions from the landing zone."""
    clean_df = silver.clean_transactions(
        _build_landing(arguments).read(schemas.TRANSACTIONS)
    )
    mart.reload_days(_build_warehouse(arguments), clean_df, *arguments.days)


def line_items(arguments: Arguments) -> DataFrame:
    """Rebuild the tax-inclusive line items from the fact table; intended to run daily."""
    return mart.rebuild_line_items(_build_warehouse(arguments), arguments.tax_rate)


def publish_reports(arguments: Arguments) -> DataFrame:
    """Publish the analyst reports from the stored silver tables and sales mart."""
    request = report_pack.ReportRequest(
        arguments.country, arguments.day, arguments.vip_above, arguments.transaction_id
    )
    reports = report_pack.publish(_build_warehouse(arguments), request)
    return report_pack.digest(reports).groupBy("report_name").count()


def import_ledger(arguments: Arguments) -> None:
    """Store a dataset's ledger tables and their daily totals in the warehouse."""
    ledger = _build_ledger(arguments)
    dataset = Dataset(ledger.warehouse.spark, arguments.data)
    tables = (
        dataset[f"ledger_{name}"] for name in ("transactions", "companies", "cards")
    )
    ledger.store(*tables, arguments.period, arguments.buckets)
    ledger.refresh_totals()


def insert_batches(arguments: Arguments) -> DataFrame:
    """Append the insert batches that satisfy all key constraints."""
    return intake.insert_batches(
        _build_ledger(arguments), _read(arguments, "transaction_changes")
    )


def merge_changes(arguments: Arguments) -> None:
    """Merge inserts, updates and deletes into the transactions table."""
    corrections.merge_requests(
        _build_ledger(arguments), _read(arguments, "transaction_changes")
    )


def correct_ibans(arguments: Arguments) -> None:
    """Apply IBAN corrections to the cards table."""
    corrections.correct_ibans(
        _build_ledger(arguments), _read(arguments, "iban_corrections")
    )


def close_ledger(arguments: Arguments) -> DataFrame:
    """Apply a dataset's transaction and IBAN change feeds to the ledger and summarize changes."""
    ledger = _build_ledger(arguments)
    dataset = Dataset(ledger.warehouse.spark, arguments.data)
    return closing.close(
        ledger, dataset["transaction_changes"], dataset["iban_corrections"]
    )


def drop_card_numbers(arguments: Arguments) -> DataFrame:
    """Drop card numbers from the cards table; fail if stale files may still contain them."""
    ledger = _build_ledger(arguments)
    if stale_paths := corrections.drop_card_numbers(ledger):
        message = "The column is dropped, but these unused folders of earlier runs may hold it:"
        raise SystemExit("\n".join([message, *stale_paths]))
    return list_columns(ledger.cards.read())


def stream(arguments: Arguments) -> None:
    """Run a streaming job on a directory, once over the available files or at an interval."""
    warehouse = _build_warehouse(arguments)
    make_source = partial(
        FileStreamSource, arguments.feed, files_per_batch=arguments.files_per_batch
    )
    raw_source = make_source(
        schemas.TRANSACTIONS.schema,
        _build_csv_format(arguments, schemas.TRANSACTIONS.separator),
    )
    target = arguments.target and warehouse.table(*arguments.target.split("."))
    match arguments.job:
        case "silver":
            job = jobs.silver_transactions(warehouse, raw_source)
        case "daily-sales":
            job = jobs.daily_sales(warehouse, raw_source, target)
        case "sales-mart":
            job = jobs.build_sales_mart_job(
                warehouse, raw_source, target, arguments.as_of
            )
        case "product-units":
            products_df = warehouse.table(silver.LAYER, "products_clean").read()
            job = jobs.product_units(warehouse, raw_source, products_df)
        case "card-status":
            job = jobs.card_status(warehouse, make_source(schemas.LEDGER_TRANSACTIONS))
        case "changes":
            job = jobs.build_ledger_cdc_job(
                Ledger(warehouse), make_source(schemas.TRANSACTION_CHANGES)
            )
    job.start(arguments.every).awaitTermination()


def compact(arguments: Arguments) -> None:
    """Compact a table's small files and list the directories it no longer references."""
    table = _build_warehouse(arguments).table(*arguments.table.split("."))
    table.compact()
    print(*table.purge(arguments.keep_versions), sep="\n")


def list_unused(arguments: Arguments) -> None:
    """List directories that no table or export references, for a retention job to delete."""
    print(*_build_warehouse(arguments).purge(arguments.keep_versions), sep="\n")


def list_objects(arguments: Arguments) -> DataFrame:
    """List the warehouse's objects with their row counts and control totals."""
    warehouse = _build_warehouse(arguments)
    return inventory.compute_control_totals(warehouse, warehouse.reopen())


def run_sql(arguments: Arguments) -> DataFrame:
    """Run a Spark SQL statement over the warehouse's tables, views and functions."""
    warehouse = _build_warehouse(arguments)
    warehouse.reopen()
    return warehouse.spark.sql(arguments.statement)


_OPTIONS = {
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of the names that 'list' shows",
    },
    "statement": {"help": "for example: SELECT * FROM gold.mv_daily_sales"},
    "table": {"help": "layer and name, such as ledger.transactions"},
    "job": {
        "choices": "silver daily-sales sales-mart product-units card-status changes".split()
    },
    "--data": {"required": True, "help": "folder of <table>.parquet inputs"},
    "--landing": {
        "required": True,
        "help": "folder with a subfolder of CSV files per export",
    },
    "--single-line": {
        "action": "store_true",
        "help": "no value has a line break: split big files",
    },
    "--crlf": {"action": "store_true", "help": "lines end as on Windows"},
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--feed": {
        "required": True,
        "help": "CSV files of raw transactions, or Parquet ledger rows",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "time that re-dating counts back from",
    },
    "--keep-dates": {"action": "store_true", "help": "do not re-date the transactions"},
    "--days": {
        "required": True,
        "nargs": 2,
        "type": date.fromisoformat,
        "help": "first and last",
    },
    "--tax-rate": {
        "type": Decimal,
        "help": "new rate, such as 0.21 (default: the saved one)",
    },
    "--period": {
        "choices": PERIODS,
        "default": DEFAULT_PERIOD,
        "help": "of a ledger partition",
    },
    "--buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "of the cards and companies",
    },
    "--target": {"help": "table for the daily totals, such as gold.mv_daily_sales"},
    "--keep-versions": {
        "type": int,
        "default": 0,
        "help": "old versions that count as in use",
    },
    "--country": {"default": report_pack.ReportRequest.country},
    "--day": {"type": date.fromisoformat, "default": report_pack.ReportRequest.day},
    "--vip-above": {"type": Decimal, "default": report_pack.ReportRequest.vip_above},
    "--transaction-id": {"default": report_pack.ReportRequest.transaction_id},
    "--files-per-batch": {
        "type": int,
        "help": "most files in one batch (default: all waiting)",
    },
    "--every": {"help": "keep running, with a batch at an interval such as '1 minute'"},
}

_CSV_OPTIONS = "--single-line --crlf"
_LOAD_OPTIONS = f"--landing {_CSV_OPTIONS} --warehouse"
_COMMANDS: dict[str, tuple[Callable[[Arguments], DataFrame | None], str]] = {
    "list": (list_queries, ""),
    "query": (run_query, "name --data"),
    "stage": (stage, "--data --landing"),
    "medallion": (build_medallion, _LOAD_OPTIONS),
    "star": (load_star, _LOAD_OPTIONS),
    "sales-cube": (sales_cube, "--warehouse"),
    "reconcile": (reconcile, "--warehouse"),
    "sales-mart": (sales_mart, f"{_LOAD_OPTIONS} --as-of --keep-dates"),
    "reload-days": (reload_days, f"{_LOAD_OPTIONS} --days"),
    "line-items": (line_items, "--warehouse --tax-rate"),
    "reports": (
        publish_reports,
        "--warehouse --country --day --vip-above --transaction-id",
    ),
    "import-ledger": (import_ledger, "--data --warehouse --period --buckets"),
    "insert-batches": (insert_batches, "--feed --warehouse"),
    "merge-changes": (merge_changes, "--feed --warehouse"),
    "correct-ibans": (correct_ibans, "--feed --warehouse"),
    "close-ledger": (close_ledger, "--data --warehouse"),
    "drop-card-numbers": (drop_card_numbers, "--warehouse"),
    "stream": (
        stream,
        f"job --feed {_CSV_OPTIONS} --warehouse --target --as-of --files-per-batch --every",
    ),
    "compact": (compact, "table --warehouse --keep-versions"),
    "unused": (list_unused, "--warehouse --keep-versions"),
    "objects": (list_objects, "--warehouse"),
    "sql": (run_sql, "statement --warehouse"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, and print or write its result."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    result = arguments.run(arguments)
    if result is None:
        return
    if arguments.output:
        create_csv_writer(result).save(arguments.output)
    else:
        result.show(arguments.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    parser.add_argument("--master", help="Spark master (default: as configured)")
    parser.add_argument(
        "--prefix", default="", help="start of the warehouse's database names"
    )
    parser.add_argument("--show", type=int, default=60, help="result rows to print")
    parser.add_argument(
        "--output", help="write the whole result to this new folder as CSV"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _build_warehouse(arguments: Arguments) -> Warehouse:
    return Warehouse(
        build_session(arguments.master), arguments.warehouse, arguments.prefix
    )


def _build_csv_format(arguments: Arguments, separator: str = ",") -> CsvFormat:
    return CsvFormat(
        separator, "\r\n" if arguments.crlf else "\n", not arguments.single_line
    )


def _build_landing(arguments: Arguments) -> LandingZone:
    return LandingZone(
        build_session(arguments.master), arguments.landing, _build_csv_format(arguments)
    )


def _build_ledger(arguments: Arguments) -> Ledger:
    return Ledger(_build_warehouse(arguments))


def _read(arguments: Arguments, table: str) -> DataFrame:
    reader = build_session(arguments.master).read.schema(schemas.INPUT_SCHEMAS[table])
    return reader.parquet(arguments.feed)
