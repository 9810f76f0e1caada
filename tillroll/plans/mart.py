"""The sales mart: a date-partitioned fact table and its derived daily totals and taxed line items."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.numbers import money_sum, zero_if_null
from tillroll.plans import gold, silver
from tillroll.reports import products, sales
from tillroll.schemas import TRANSACTIONS
from tillroll.session import run_concurrently
from tillroll.sources.inputs import RawTables
from tillroll.sources.scratch import materialized
from tillroll.sources.tables import MAX_FOLDERS_PER_PARTITION, PartitionSpec, Table
from tillroll.sources.warehouse import Warehouse

LINES_LAYOUT = PartitionSpec("dates", "dates")

_LAST_BATCH = "last_batch"


def build(
    warehouse: Warehouse,
    raw: RawTables | None = None,
    as_of: datetime | None = None,
    keep_dates: bool = False,
) -> None:
    """Build the whole mart from the raw transactions and products.

    If ``raw`` is omitted, the existing silver tables are used, skipping parsing and cleaning.
    Transaction dates are remapped to the 50 days before ``as_of``, unless ``keep_dates`` is set.
    """

    def build_fact() -> DataFrame:
        if raw is None:
            transactions = warehouse.table(silver.LAYER, "transactions_clean").read()
        else:
            transactions = silver.clean_transactions(raw[TRANSACTIONS.name])
        if not keep_dates:
            transactions = silver.build_recent(warehouse, transactions, as_of)
        return gold.build_fact(warehouse, transactions)

    steps = [build_fact]
    if raw is not None:
        steps.append(partial(silver.build_table, warehouse, raw, "products_clean"))
    fact_df, *_ = run_concurrently(warehouse.spark, steps)
    run_concurrently(
        warehouse.spark,
        [
            partial(gold.build_daily_sales, warehouse, fact_df),
            partial(rebuild_line_items, warehouse),
        ],
    )


def rebuild_line_items(
    warehouse: Warehouse, tax_rate: Decimal | None = None
) -> DataFrame:
    """Rebuild the date-partitioned taxed line items from the stored fact and product tables.

    Runs as the daily job. If given, ``tax_rate`` replaces the warehouse's saved rate.
    """
    if tax_rate is not None:
        gold.create_tax_function(warehouse, tax_rate)
    fact, line_items = (
        warehouse.table(gold.LAYER, name) for name in (gold.FACT, gold.LINE_ITEMS)
    )
    return line_items.replace(
        _compute_taxed_line_items(warehouse, fact.read()), LINES_LAYOUT, fact.notes
    )


def create_missing_tables(
    warehouse: Warehouse, clean_schema: StructType, totals: Table
) -> None:
    """Initialize an empty mart, or build missing line items and ``totals`` from its fact table."""
    fact = warehouse.table(gold.LAYER, gold.FACT)
    fact.create(
        StructType(list(clean_schema)).add("sale_date", "date"), gold.FACT_LAYOUT
    )
    if not warehouse.table(gold.LAYER, gold.LINE_ITEMS).exists():
        rebuild_line_items(warehouse)
    if not totals.exists():
        totals.replace(sales.daily_totals(fact.read()), notes=fact.notes)


def add_batch(
    warehouse: Warehouse, clean_transactions: DataFrame, totals: Table, batch_id: str
) -> None:
    """Incrementally load transactions into the fact table, the line items and ``totals``.

    The cost scales with the batch size. Each table commits its last batch id together with the
    rows, so retries are idempotent: a replayed batch is written only to the tables that missed it.
    """
    fact, line_items = (
        warehouse.table(gold.LAYER, name) for name in (gold.FACT, gold.LINE_ITEMS)
    )
    batch_metadata = {_LAST_BATCH: batch_id}

    def append_and_compact(table: Table, df: DataFrame) -> None:
        table.append(df, batch_metadata)
        table.compact(MAX_FOLDERS_PER_PARTITION)

    with materialized(
        gold.with_sale_date(clean_transactions), warehouse.spark
    ) as batch_df:
        merged_totals = sales.merge_daily_totals(
            totals.read(), sales.daily_totals(batch_df)
        )
        steps = {
            fact: partial(append_and_compact, fact, batch_df),
            line_items: partial(
                append_and_compact,
                line_items,
                _compute_taxed_line_items(warehouse, batch_df),
            ),
            totals: partial(totals.replace, merged_totals, notes=batch_metadata),
        }
        pending_steps = [
            step
            for table, step in steps.items()
            if table.notes.get(_LAST_BATCH) != batch_id
        ]
        run_concurrently(warehouse.spark, pending_steps)


def reload_days(
    warehouse: Warehouse, clean_transactions: DataFrame, first_day: date, last_day: date
) -> None:
    """Overwrite a date range of an existing mart with the given transactions, preserving other days.

    Raises ``ValueError`` if a transaction is outside the range, as it would be lost or duplicated.
    """

    def in_date_range(date_column: str) -> Column:
        return F.col(date_column).between(first_day, last_day).eqNullSafe(True)

    def overwrite_date_range(
        table_name: str, date_column: str, new_df: DataFrame
    ) -> None:
        table = warehouse.table(gold.LAYER, table_name)
        stale_df = table.read().filter(in_date_range(date_column))
        table.rewrite(
            stale_df,
            lambda df: df.filter(~in_date_range(date_column)),
            added=new_df,
            in_place=True,
        )

    with materialized(gold.with_sale_date(clean_transactions)) as fact_df:
        if out_of_range_count := fact_df.filter(~in_date_range("sale_date")).count():
            raise ValueError(
                f"Transactions not dated {first_day} to {last_day}: {out_of_range_count}"
            )
        overwrite_date_range(gold.FACT, "sale_date", fact_df)
        overwrite_date_range(gold.DAILY_SALES, "sale_date", sales.daily_totals(fact_df))
        overwrite_date_range(
            gold.LINE_ITEMS, "dates", _compute_taxed_line_items(warehouse, fact_df)
        )


def reconcile_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Join the daily counts and totals of the three mart tables for reconciliation."""
    fact_totals = (
        _read_gold_table(warehouse, gold.FACT)
        .groupBy("sale_date")
        .agg(F.count("*").alias("count"), money_sum("amount").alias("fact_total"))
    )
    daily_sales = _read_gold_table(warehouse, gold.DAILY_SALES).withColumnRenamed(
        "sale_date", "total_date"
    )
    line_item_totals = (
        _read_gold_table(warehouse, gold.LINE_ITEMS)
        .groupBy("dates")
        .agg(
            F.count("*").alias("lines"),
            money_sum("product_price_tax_inc").alias("taxed"),
        )
    )
    sale_date = F.col("sale_date")
    return (
        fact_totals.join(daily_sales, sale_date.eqNullSafe(F.col("total_date")), "left")
        .join(line_item_totals, sale_date.eqNullSafe(F.col("dates")), "left")
        .select(
            "sale_date",
            F.col("count").alias("transaction_count"),
            "fact_total",
            "total_sold",
            zero_if_null(F.col("lines")).alias("line_count"),
            zero_if_null(F.col("taxed")).alias("total_tax_inc"),
        )
    )


def _read_gold_table(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.table(gold.LAYER, name).read()


def _compute_taxed_line_items(warehouse: Warehouse, fact_df: DataFrame) -> DataFrame:
    products_df = warehouse.table(silver.LAYER, "products_clean").read()
    return products.line_items(
        fact_df, products_df, gold.get_or_create_tax_function(warehouse)
    )
