"""The ledger: typed, keyed tables of transactions, companies and cards, plus derived datasets.

``intake`` inserts rows and ``corrections`` modifies them. Both go through :class:`Ledger`, which
keeps the daily totals in sync once they have been built.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import changes
from tillroll.reports.cards import compute_card_statuses
from tillroll.reports.companies import mean_purchase_sql
from tillroll.reports.products import explode_baskets
from tillroll.reports.sales import daily_totals
from tillroll.session import run_concurrently
from tillroll.sources.tables import PartitionSpec
from tillroll.sources.warehouse import Warehouse, build_object_reference

LAYER = "ledger"

TRANSACTION_COLUMNS = schemas.LEDGER_TRANSACTIONS.names
CARD_STATUS_SCHEMA = schemas.columns(card_id=schemas.TEXT, status=schemas.TEXT)
PERIODS = ("YEAR", "QUARTER", "MONTH", "WEEK")
DEFAULT_PERIOD, DEFAULT_BUCKETS = "MONTH", 16


class Ledger:
    """The ledger tables of a warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.transactions = warehouse.table(LAYER, "transactions")
        self.companies = warehouse.table(LAYER, "companies")
        self.cards = warehouse.table(LAYER, "cards")
        self.card_status = warehouse.table(LAYER, "card_status")
        self.daily_totals = warehouse.table(LAYER, "daily_totals")
        self.foreign_keys = warehouse.table(LAYER, "foreign_keys")
        self.parents = {"business_id": self.companies, "card_id": self.cards}

    def store(
        self,
        transactions: DataFrame | None = None,
        companies: DataFrame | None = None,
        cards: DataFrame | None = None,
        period: str = DEFAULT_PERIOD,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        """Create or replace each table for which a DataFrame is provided.

        Transactions are partitioned by ``period``, one of :data:`PERIODS`. Companies and cards are
        hash-partitioned by id into ``buckets`` partitions. A correction rewrites one partition.
        """
        if period not in PERIODS or buckets < 1:
            raise ValueError(f"Choose a period of {PERIODS} and at least one bucket")
        period_spec = PartitionSpec(
            "period", f"trunc(to_date(timestamp), '{period}')", dictionaries=False
        )
        bucket_spec = PartitionSpec("bucket", f"pmod(xxhash64(id), {buckets})")
        writes = [
            (self.transactions, transactions, period_spec),
            (self.companies, companies, bucket_spec),
            (self.cards, cards, bucket_spec),
        ]
        steps = [
            partial(table.replace, df, spec)
            for table, df, spec in writes
            if df is not None
        ]
        run_concurrently(self.warehouse.spark, steps)
        self._follow_with_totals()

    def between(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Return the transactions dated in ``[start, end)``, pruning partitions outside the range."""
        df = self.transactions.scan()
        day = F.to_date("timestamp")
        if start is not None:
            period_starts = [
                period
                for period in self.transactions.partitions
                if period <= str(start)
            ]
            first_period = date.fromisoformat(max(period_starts, default=str(start)))
            df = df.filter((F.col("period") >= first_period) & (day >= start))
        if end is not None:
            df = df.filter((F.col("period") < end) & (day < end))
        return df.select(*self.transactions.column_types)

    def append(self, df: DataFrame) -> DataFrame:
        """Append transactions with new ids, without validation, and return them as stored."""
        inserted = self.transactions.append(df)
        self._follow_with_totals()
        return inserted

    def merge(self, resolved_changes: DataFrame) -> None:
        """Merge materialized changes, one per id, into the transactions without validation."""
        changes.merge(self.transactions, resolved_changes, "id")
        self._follow_with_totals()

    def delete_before(self, end: date, condition: Column) -> None:
        """Delete the transactions dated before ``end`` that match ``condition``."""
        delete_condition = condition & (F.to_date("timestamp") < end)
        changes.delete_where(
            self.transactions, delete_condition, among=self.between(end=end)
        )
        self._follow_with_totals()

    def refresh_totals(self) -> DataFrame:
        """Build or incrementally refresh the daily transaction counts and totals.

        The totals table records which files it has aggregated for each partition, and only
        partitions whose files changed are recomputed. The totals are therefore never ahead of the
        transactions. If a job fails between the two writes, the next change or refresh catches up.
        """
        transactions = self.transactions
        totals = self.daily_totals
        processed_partitions = totals.notes.get("counted") if totals.exists() else None
        current_partitions = transactions.partitions
        if processed_partitions == current_partitions:
            return totals.read()
        unchanged_partitions = transactions.unchanged_since(processed_partitions or {})
        totals_df = daily_totals(
            transactions.scan().filter(
                ~transactions.in_partitions(unchanged_partitions)
            )
        )
        if unchanged_partitions:
            existing_totals = totals.read().withColumn("timestamp", F.col("sale_date"))
            unchanged_totals = transactions.layout.assign(existing_totals).filter(
                transactions.in_partitions(unchanged_partitions)
            )
            totals_df = totals_df.union(unchanged_totals.select(*totals_df.columns))
        return totals.replace(totals_df, notes={"counted": current_partitions})

    def _follow_with_totals(self) -> None:
        if self.daily_totals.exists():
            self.refresh_totals()


def build_card_status(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Write the status table, recording whether each card with transactions is still active."""
    table = warehouse.table(LAYER, "card_status")
    table.create(CARD_STATUS_SCHEMA)
    return table.replace(compute_card_statuses(transactions).to(CARD_STATUS_SCHEMA))


def build_basket_bridge(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Write the bridge table between transactions and products."""
    return warehouse.table(LAYER, "transaction_products").replace(
        explode_baskets(transactions)
    )


def create_marketing_view(warehouse: Warehouse) -> DataFrame:
    """Create the view of each seller's contact details and average approved purchase amount."""
    tables = build_object_reference(LAYER, "transactions"), build_object_reference(
        LAYER, "companies"
    )
    return warehouse.create_view(LAYER, "marketing", mean_purchase_sql(*tables))
