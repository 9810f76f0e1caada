"""Ledger close: apply all pending corrections in one job and report what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import money_sum
from tillroll.operators.constraints import ConstraintViolation
from tillroll.operators.profiles import union_table_reports
from tillroll.plans import corrections, intake
from tillroll.plans.ledger import Ledger, build_card_status
from tillroll.schemas import MONEY_TOTAL
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Table


def close(
    ledger: Ledger, requests: DataFrame, iban_corrections: DataFrame
) -> DataFrame:
    """Correct IBANs, merge the requests, add placeholder parents, and refresh statuses and totals.

    Returns the added, removed and changed row counts for each of the five tables, plus its final
    row count and control total. Every step is idempotent, so an interrupted close can be rerun,
    and a second run with the same inputs changes no rows.
    """
    if not ledger.daily_totals.exists():
        ledger.refresh_totals()
    if not ledger.card_status.exists():
        build_card_status(ledger.warehouse, ledger.transactions.read())
    trackers = {
        "transactions": _ChangeTracker(ledger.transactions, "id", "amount"),
        "companies": _ChangeTracker(ledger.companies, "id"),
        "cards": _ChangeTracker(ledger.cards, "id"),
        "card_status": _ChangeTracker(ledger.card_status, "card_id"),
        "daily_sales": _ChangeTracker(ledger.daily_totals, "sale_date", "total_sold"),
    }

    # Corrections for unknown cards are ignored, and must stay ignored once a placeholder exists.
    placeholder_cards = intake.get_placeholders(ledger, "card_id").select(
        F.col("id").alias("card_id")
    )
    corrections.correct_ibans(
        ledger, iban_corrections.join(placeholder_cards, "card_id", "left_anti")
    )
    corrections.merge_requests(ledger, requests, check_references=False)
    transactions = ledger.transactions.read()
    intake.add_placeholders(ledger, transactions)
    for column in ledger.parents:
        _enforce_foreign_key(ledger, transactions, column)
    build_card_status(ledger.warehouse, transactions)
    return materialize(
        union_table_reports(
            {name: tracker.settle() for name, tracker in trackers.items()}
        )
    )


class _ChangeTracker:
    """Compares a table with its initial snapshot, skipping partitions whose files are unchanged."""

    def __init__(self, table: Table, key: str, sum_column: str | None = None) -> None:
        self.table = table
        self.key = key
        self.summed = sum_column
        self.partitions = table.partitions
        self.rows = table.scan()

    def settle(self) -> DataFrame:
        is_rewritten = ~self.table.in_partitions(
            self.table.unchanged_since(self.partitions)
        )
        row_struct = F.struct(*self.table.column_types)
        old_df, new_df = (
            df.filter(is_rewritten).select(
                F.col(self.key).alias(f"{side}_key"), row_struct.alias(side)
            )
            for side, df in (("old", self.rows), ("new", self.table.scan()))
        )
        change_counts = old_df.join(
            new_df, F.col("old_key").eqNullSafe(F.col("new_key")), "full"
        ).agg(
            F.count_if(F.col("old").isNull()).alias("added_rows"),
            F.count_if(F.col("new").isNull()).alias("removed_rows"),
            F.count_if(F.col("old") != F.col("new")).alias("changed_rows"),
        )
        control_total = (
            money_sum(self.summed) if self.summed else F.lit(None).cast(MONEY_TOTAL)
        )
        metrics = F.struct(
            F.count("*").alias("row_count"), control_total.alias("control_total")
        )
        current_metrics = self.table.read().agg(metrics).scalar()
        return change_counts.withColumn("now", current_metrics).select(
            *change_counts.columns, "now.*"
        )


def _enforce_foreign_key(ledger: Ledger, transactions: DataFrame, column: str) -> None:
    violations_df = intake.validate_foreign_key(ledger, transactions, column)
    if orphan_count := violations_df.agg(F.sum("transaction_count")).first()[0]:
        raise ConstraintViolation({f"unknown {column}": orphan_count})
