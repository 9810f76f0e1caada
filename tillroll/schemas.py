"""Input schemas and constraints for the six CSV exports, the ledger and its change feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Export:
    """Definition of a CSV export: its schema in file order and its source database constraints."""

    name: str
    schema: StructType
    max_lengths: Mapping[str, int]
    required: tuple[str, ...] = ("id",)
    separator: str = ","


TRANSACTIONS = Export(
    name="transactions_raw",
    schema=columns(
        id=TEXT,
        card_id=TEXT,
        business_id=TEXT,
        timestamp=TEXT,
        amount=TEXT,
        declined=IntegerType(),
        product_ids=TEXT,
        user_id=LongType(),
        lat=TEXT,
        longitude=TEXT,
    ),
    max_lengths={"id": 40, "card_id": 9, "business_id": 7, "product_ids": 25},
    separator=";",
)

COMPANIES = Export(
    name="companies_raw",
    schema=columns(
        id=TEXT, company_name=TEXT, phone=TEXT, email=TEXT, country=TEXT, website=TEXT
    ),
    max_lengths={
        "id": 7,
        "company_name": 50,
        "phone": 20,
        "email": 40,
        "country": 25,
        "website": 50,
    },
)


def _make_user_export(name: str) -> Export:
    return Export(
        name=name,
        schema=columns(
            id=LongType(),
            name=TEXT,
            surname=TEXT,
            phone=TEXT,
            email=TEXT,
            birth_date=TEXT,
            country=TEXT,
            city=TEXT,
            postal_code=TEXT,
            address=TEXT,
        ),
        max_lengths={
            "name": 20,
            "surname": 20,
            "phone": 20,
            "email": 40,
            "country": 25,
            "city": 25,
            "postal_code": 15,
            "address": 50,
        },
        required=("id", "name", "surname"),
    )


AMERICAN_USERS = _make_user_export("american_users_raw")
EUROPEAN_USERS = _make_user_export("european_users_raw")

CARDS = Export(
    name="credit_cards_raw",
    schema=columns(
        id=TEXT,
        user_id=LongType(),
        iban=TEXT,
        pan=TEXT,
        pin=TEXT,
        cvv=TEXT,
        track1=TEXT,
        track2=TEXT,
        expiring_date=TEXT,
    ),
    max_lengths={
        "id": 9,
        "iban": 34,
        "pan": 19,
        "pin": 25,
        "cvv": 50,
        "track1": 50,
        "track2": 50,
    },
    required=("id", "iban", "pan", "pin", "cvv", "expiring_date"),
)

PRODUCTS = Export(
    name="products_raw",
    schema=columns(
        id=LongType(),
        product_name=TEXT,
        price=TEXT,
        colour=TEXT,
        weight=DecimalType(4, 1),
        warehouse_id=TEXT,
    ),
    max_lengths={"product_name": 60, "price": 10, "colour": 15, "warehouse_id": 10},
)

EXPORTS = (TRANSACTIONS, COMPANIES, AMERICAN_USERS, EUROPEAN_USERS, CARDS, PRODUCTS)

LEDGER_TRANSACTIONS = columns(
    id=TEXT,
    card_id=TEXT,
    business_id=TEXT,
    timestamp=TimestampNTZType(),
    amount=MONEY,
    declined=IntegerType(),
    product_ids=TEXT,
    user_id=LongType(),
    lat=DoubleType(),
    longitude=DoubleType(),
)
LEDGER_COMPANIES = COMPANIES.schema
LEDGER_CARDS = columns(
    id=TEXT, iban=TEXT, pan=TEXT, pin=TEXT, cvv=TEXT, expiring_date=TEXT
)

TRANSACTION_CHANGES = StructType(
    [
        *columns(change_id=LongType(), batch_id=LongType(), change_type=TEXT),
        *LEDGER_TRANSACTIONS,
    ]
)
IBAN_CORRECTIONS = columns(
    correction_id=LongType(), card_id=TEXT, iban=TEXT, requested_at=TimestampNTZType()
)

INPUT_SCHEMAS = {
    **{export.name: export.schema for export in EXPORTS},
    "ledger_transactions": LEDGER_TRANSACTIONS,
    "ledger_companies": LEDGER_COMPANIES,
    "ledger_cards": LEDGER_CARDS,
    "transaction_changes": TRANSACTION_CHANGES,
    "iban_corrections": IBAN_CORRECTIONS,
}
