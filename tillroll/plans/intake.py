"""Insert cards and transactions into the ledger, enforcing primary and foreign key constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.numbers import zero_if_null
from tillroll.operators import changes
from tillroll.operators.combine import union_all
from tillroll.operators.constraints import (
    check_insert,
    find_existing_keys,
    flag_orphans,
    find_orphan_keys,
)
from tillroll.operators.sequences import get_first_per_key
from tillroll.plans.ledger import TRANSACTION_COLUMNS, Ledger
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize, materialized

FOREIGN_KEYS_SCHEMA = schemas.columns(
    child_column=schemas.TEXT, parent_table=schemas.TEXT
)

# Column values of the placeholder rows created for unknown companies and cards.
PLACEHOLDER_VALUES = {
    "business_id": {
        "company_name": "DUMMY",
        "phone": "00 00 00 00 00",
        "email": "DUMMY@DUMMY.com",
        "country": "DUMMY",
        "website": "DUMMY",
    },
    "card_id": {
        "iban": "XXXXXXXXXXXXXXXXXXXXXXXX",
        "pan": "0000000000000000",
        "pin": "0000",
        "cvv": "000",
        "expiring_date": "01/01/01",
    },
}


def add_cards(ledger: Ledger, cards: DataFrame) -> None:
    """Create the card table if it does not exist, and insert the cards with new ids.

    Every column is required. A missing value or duplicate id rejects the entire insert.
    """
    ledger.cards.create(schemas.LEDGER_CARDS)
    existing_cards = ledger.cards.read()
    new_cards = cards.join(existing_cards, "id", "left_anti")
    check_insert(new_cards, existing_cards, "id", required=existing_cards.columns)
    ledger.cards.append(new_cards)


def validate_foreign_key(
    ledger: Ledger, transactions: DataFrame, foreign_key: str
) -> DataFrame:
    """Validate the transactions' ``card_id`` or ``business_id`` against its parent table.

    Returns the orphan keys. The constraint is registered in ``foreign_keys`` only if there are
    none. Once it is registered, merges that would violate it are rejected.
    """
    parent = ledger.parents[foreign_key]
    first_transaction_id = F.min("id").alias("first_transaction_id")
    orphan_keys = materialize(
        find_orphan_keys(
            transactions, foreign_key, parent.read().select("id"), first_transaction_id
        )
    )
    if orphan_keys.isEmpty():
        ledger.foreign_keys.create(FOREIGN_KEYS_SCHEMA)
        constraint = {"child_column": foreign_key, "parent_table": parent.name}
        constraint_df = changes.create_rows_from_values(
            ledger.foreign_keys, [constraint]
        )
        changes.upsert(ledger.foreign_keys, constraint_df, "child_column")
    return orphan_keys.withColumnRenamed("row_count", "transaction_count")


def insert(ledger: Ledger, transactions: DataFrame) -> None:
    """Append transactions, or raise ``ConstraintViolation`` without appending any.

    Missing columns are filled with nulls.
    """
    transactions = ledger.transactions.conform(transactions)
    check_insert(
        transactions, ledger.transactions.read(), "id", _read_parent_keys(ledger)
    )
    ledger.append(transactions)


def insert_batches(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Apply the insert requests, rejecting any batch that contains an invalid row.

    A row is invalid if its id is null, already exists or duplicates an earlier insert, or if it
    references an unknown company or card. Returns each batch's validation counts, whether it was
    accepted and the number of rows inserted.
    """
    inserts = requests.filter(F.col("change_type") == "insert")
    valid_key_flags = _deduplicate_new_inserts(ledger, requests).selectExpr(
        "change_id", "true AS is_free"
    )
    batch_results = materialize(
        flag_orphans(inserts, _read_parent_keys(ledger))
        .join(valid_key_flags, "change_id", "left")
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("offered_rows"),
            F.count_if(F.col("is_free").isNull()).alias("bad_key_rows"),
            F.count_if("is_orphan").alias("orphan_rows"),
        )
        .withColumn("accepted", F.col("bad_key_rows") + F.col("orphan_rows") == 0)
    )
    accepted = inserts.join(batch_results.filter("accepted"), "batch_id", "left_semi")
    inserted = ledger.append(accepted.select(*TRANSACTION_COLUMNS))
    inserted_counts = (
        accepted.join(inserted, "id", "left_semi").groupBy("batch_id").count()
    )
    return batch_results.join(inserted_counts, "batch_id", "left").select(
        *batch_results.columns, zero_if_null(F.col("count")).alias("stored_rows")
    )


def insert_with_placeholders(
    ledger: Ledger, requests: DataFrame
) -> dict[str, DataFrame]:
    """Insert transactions with new ids after :func:`add_placeholders`, and return its result."""
    new_inserts = _deduplicate_new_inserts(ledger, requests).select(
        *TRANSACTION_COLUMNS
    )
    with materialized(new_inserts) as transactions:
        placeholders = add_placeholders(ledger, transactions)
        insert(ledger, transactions)
    return placeholders


def add_placeholders(ledger: Ledger, transactions: DataFrame) -> dict[str, DataFrame]:
    """Insert a placeholder for each unknown company and card that the transactions reference.

    Returns the inserted rows, keyed by foreign key column.
    """

    def append_placeholders(foreign_key: str) -> DataFrame:
        parent_df = ledger.parents[foreign_key].read()
        orphan_keys = find_orphan_keys(
            transactions, foreign_key, parent_df.select("id")
        )
        values = {
            name: F.lit(value)
            for name, value in PLACEHOLDER_VALUES[foreign_key].items()
        }
        placeholders = orphan_keys.withColumnRenamed(foreign_key, "id").withColumns(
            values
        )
        return ledger.parents[foreign_key].append(
            placeholders.select(*parent_df.columns)
        )

    steps = [
        partial(append_placeholders, foreign_key) for foreign_key in PLACEHOLDER_VALUES
    ]
    return dict(
        zip(PLACEHOLDER_VALUES, run_concurrently(ledger.warehouse.spark, steps))
    )


def get_placeholders(ledger: Ledger, foreign_key: str) -> DataFrame:
    """Return the placeholder rows in the parent table referenced by ``foreign_key``."""
    df = ledger.parents[foreign_key].read()
    for name in PLACEHOLDER_VALUES[foreign_key].keys() & df.columns:
        df = df.filter(F.col(name) == PLACEHOLDER_VALUES[foreign_key][name])
    return df


def count_placeholder_usage(
    ledger: Ledger, placeholders: dict[str, DataFrame]
) -> DataFrame:
    """Return each placeholder with its marker value and the count of transactions referencing it."""
    transactions = ledger.transactions.read()

    def count_references(
        foreign_key: str, parent_table: str, marker_column: str
    ) -> DataFrame:
        counts = transactions.groupBy(F.col(foreign_key).alias("id")).count()
        return counts.join(placeholders[foreign_key], "id").select(
            F.lit(parent_table).alias("parent_table"),
            F.col("id").alias("parent_id"),
            F.col(marker_column).alias("marker"),
            F.col("count").alias("transaction_count"),
        )

    return union_all(
        [
            count_references("business_id", "companies", "company_name"),
            count_references("card_id", "cards", "iban"),
        ]
    )


def _read_parent_keys(ledger: Ledger) -> dict[str, DataFrame]:
    return {
        foreign_key: table.read().select("id")
        for foreign_key, table in ledger.parents.items()
    }


def _deduplicate_new_inserts(ledger: Ledger, requests: DataFrame) -> DataFrame:
    inserts = requests.filter(
        (F.col("change_type") == "insert") & F.col("id").isNotNull()
    )
    existing_keys = find_existing_keys(inserts, ledger.transactions.read(), "id")
    return get_first_per_key(inserts, "id", ["change_id"]).join(
        existing_keys, "id", "left_anti"
    )
