"""Corrections and deletes for the ledger tables.

Change requests have a ``change_id`` that increases over time, a ``batch_id``, a ``change_type`` of
``insert``, ``update`` or ``delete``, and the full new row. They may arrive out of order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import text_equals
from tillroll.operators import changes, constraints
from tillroll.operators.sequences import get_first_per_key
from tillroll.plans.ledger import TRANSACTION_COLUMNS, Ledger
from tillroll.reports import companies
from tillroll.schemas import CARDS
from tillroll.sources.scratch import materialized


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid change requests as merge source rows, along with their ``change_id``."""
    change_type = F.col("change_type")
    return requests.filter(
        F.col("id").isNotNull() & change_type.isin("insert", "update", "delete")
    ).select(
        "change_id",
        *TRANSACTION_COLUMNS,
        (change_type == "delete").alias(changes.REMOVED),
    )


def resolve_latest_outcomes(requests: DataFrame) -> DataFrame:
    """Return the latest valid change for each id."""
    return get_first_per_key(
        get_valid_requests(requests), "id", [F.desc("change_id")]
    ).drop("change_id")


def merge_requests(
    ledger: Ledger, requests: DataFrame, check_references: bool = True
) -> None:
    """Apply inserts, updates and deletes in one merge, after :func:`check_accepted_foreign_keys`."""
    with materialized(resolve_latest_outcomes(requests)) as changes_df:
        if check_references:
            check_accepted_foreign_keys(ledger, changes_df)
        ledger.merge(changes_df)


def check_accepted_foreign_keys(ledger: Ledger, changes_df: DataFrame) -> None:
    """Raise ``ConstraintViolation`` if an upserted row violates an accepted foreign key."""
    accepted_fks = (
        ledger.foreign_keys.read().collect() if ledger.foreign_keys.exists() else []
    )
    parent_tables = {
        fk.child_column: ledger.parents[fk.child_column] for fk in accepted_fks
    }
    foreign_keys = {
        column: table.read().select("id") for column, table in parent_tables.items()
    }
    constraints.check_references(changes.get_upsert_rows(changes_df), foreign_keys)


def apply_delete_requests(ledger: Ledger, requests: DataFrame) -> None:
    """Apply only the delete requests."""
    merge_requests(ledger, requests.filter(F.col("change_type") == "delete"))


def delete_declines(ledger: Ledger, cutoff_date: date) -> None:
    """Delete declined transactions before ``cutoff_date``. Later partitions are not scanned."""
    ledger.delete_before(cutoff_date, F.col("declined") == 1)


def delete_idle_companies(ledger: Ledger, transactions: DataFrame) -> None:
    """Delete the companies that are not referenced by any of the transactions."""
    idle_companies = companies.find_idle_companies(
        transactions, ledger.companies.read()
    )
    changes.delete_keys(ledger.companies, idle_companies, "id")


def normalize_country_spelling(ledger: Ledger, country: str) -> None:
    """Normalize spellings of a country that differ only in case, accents or surrounding spaces."""
    is_variant = text_equals(F.trim("country"), country, exact=False)
    changes.update_where(ledger.companies, is_variant, {"country": F.lit(country)})


def get_valid_iban_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections whose IBAN is non-null and within the length limit."""
    return corrections.filter(F.length("iban") <= CARDS.max_lengths["iban"])


def correct_ibans(ledger: Ledger, corrections: DataFrame) -> None:
    """Update each card's IBAN from its latest valid correction."""
    valid_df = get_valid_iban_corrections(corrections)
    latest_df = get_first_per_key(
        valid_df, "card_id", [F.desc("requested_at"), F.desc("correction_id")]
    )
    changes.update_from(
        ledger.cards, latest_df.select(F.col("card_id").alias("id"), "iban"), "id"
    )


def drop_card_numbers(ledger: Ledger) -> list[str]:
    """Drop ``pan`` from the cards. Return directories of earlier runs that may still contain it."""
    return changes.drop_column(ledger.cards, "pan")
