"""Query tests on a small synthetic dataset with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from tests.helpers import to_multiset, write_dataset
from tillroll.catalog import QUERIES

JANUARY = datetime(2024, 1, 31, 12)
MARCH = datetime(2024, 3, 1, 12)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def timestamp_after(seconds: int) -> datetime:
    return JANUARY + timedelta(seconds=seconds)


TABLES = {
    "ledger_transactions": rows(
        "id card_id business_id user_id timestamp amount declined product_ids",
        ("t1", "c1", "m1", 1, JANUARY, D("5.00"), 0, "1, 1"),
        ("t2", "c1", "m1", 1, timestamp_after(60), D("4.00"), 0, "01,x,1"),
        ("t3", "c1", "m2", 1, timestamp_after(90), D("1.01"), 1, "1"),
        ("t4", "c1", "m3", 2, timestamp_after(121), D("9.00"), 0, "1,2"),
        ("t5", "c2", "m1", 1, MARCH, None, 0, "1"),
        ("t6", "c3", "m1", 3, MARCH, D("-2.00"), 0, None),
    ),
    "ledger_companies": rows(
        "id company_name country",
        ("m1", "Zelquorin Ltd", "germany "),
        ("m2", "Zelquorin Ltd", "Gérmany"),
        ("m3", "Other", "East Germany"),
        ("m4", "Idle", None),
    ),
    "ledger_cards": rows("id iban", ("c1", "XA"), ("c2", "XA"), ("c3", "XB")),
    "iban_corrections": rows(
        "correction_id card_id iban requested_at",
        (1, "c1", "outbid", timestamp_after(60)),
        (2, "c1", "XC", timestamp_after(60)),
        (3, "c1", "XC", timestamp_after(100)),
        (4, "c1", "XA", MARCH),
        (5, "c2", "XD", None),
        (6, "c3", "XE", JANUARY),
        (7, "c3", "X" * 35, MARCH),
        (8, "c9", "XF", MARCH),
    ),
    "transaction_changes": rows(
        "change_id batch_id change_type id card_id timestamp amount",
        (1, 1, "delete", "t5"),
        (2, 1, "update", "t6", "c9", None, D("1.00")),
    ),
    "transactions_raw": rows(
        "id card_id business_id user_id timestamp amount declined product_ids",
        ("a", "c1", "m1", 1, "2024-02-01 00:00:00", "100000000", 0, "1,,9, 9"),
        ("a", "c1", "m1", 1, "2024-02-01 00:00:00", "100000000", 0, "1,,9, 9"),
        ("b", "c1", "m-too-long", 2, "2024-01-31 23:59:59", "12,50", 0, "é"),
        ("b", "c1", None, 2, "2024-02-30 00:00:00", " ", 1, "2"),
        (None, "C1", None, None, None, "1.5", None, None),
    ),
    "credit_cards_raw": rows(
        "id user_id iban pan expiring_date", ("c1", 1, "XA", " ", "1/31/24")
    ),
    "companies_raw": rows("id", ("m1",)),
    "american_users_raw": rows("id name", (1, "Ann")),
    "european_users_raw": rows("id name", (1, "Anna")),
    "products_raw": rows("id price", (1, "$2.50"), (2, "free")),
}

# Query name -> (columns to select, filter condition, expected rows).
EXPECTED = {
    "avg_by_iban": ("iban avg_amount", "true", [("XA", D("3.34")), ("XB", D("-2.00"))]),
    "basket_price_reconciliation": ("*", "true", [("t2", D(4), 2, D(5), D(-1))]),
    "cohort_retention": (
        "month(cohort) months_later buyers cohort_size",
        "true",
        [(1, 0, 2, 2), (1, 2, 1, 2), (3, 0, 1, 1)],
    ),
    "repeated_card_charges": (
        "id previous_id previous_amount",
        "true",
        [("t2", "t1", D(5))],
    ),
    "irregular_card_use": ("*", "true", [("c1", 1, date(2024, 1, 31), 3, 2, 1)]),
    "country_spelling_update": (
        "id country",
        "true",
        [("m1", "Germany"), ("m2", "Germany"), ("m3", "East Germany"), ("m4", None)],
    ),
    "idle_companies_delete": ("id", "true", [("m1",), ("m2",), ("m3",)]),
    "card_iban_history": (
        "*",
        "true",
        [
            ("c1", 1, "XA", None, timestamp_after(60), 1, D(5)),
            ("c1", 2, "XC", timestamp_after(60), MARCH, 2, D(13)),
            ("c1", 3, "XA", MARCH, None, 0, D(0)),
            ("c2", 1, "XD", None, None, 1, D(0)),
            ("c3", 1, "XB", None, JANUARY, 0, D(0)),
            ("c3", 2, "XE", JANUARY, None, 1, D(-2)),
        ],
    ),
    "ledger_close": (
        "*",
        "true",
        [
            ("transactions", 0, 1, 1, 5, D("20.01")),
            ("companies", 0, 0, 0, 4, None),
            ("cards", 1, 0, 2, 4, None),
            ("card_status", 1, 2, 0, 2, None),
            ("daily_sales", 1, 1, 0, 2, D("20.01")),
        ],
    ),
    "dq_primary_keys": (
        "*",
        "true",
        [
            ("transactions", "a", 2, 1),
            ("transactions", "b", 2, 2),
            ("transactions", None, 1, 1),
            ("all_users", "1", 2, 2),
        ],
    ),
    "dq_foreign_keys": (
        "child_column missing_key row_count",
        "true",
        [("card_id", "C1", 1), ("business_id", "m-too-long", 1), ("user_id", "2", 2)],
    ),
    "dq_required_values": (
        "column_name null_count blank_count",
        "null_count + blank_count > 0",
        [
            ("id", 1, 0),
            ("pan", 0, 1),
            ("pin", 1, 0),
            ("cvv", 1, 0),
            *[("surname", 1, 0)] * 2,
        ],
    ),
    "dq_type_bounds": (
        "column_name violation_count max_length",
        "violation_count > 0",
        [("business_id", 1, 10), ("amount", 2, None)],
    ),
    "dq_unreadable_values": (
        "*",
        "true",
        [
            ("timestamp", 1, 3, 1),
            ("amount", 1, 1, 3),
            ("lat", 5, 0, 0),
            ("longitude", 5, 0, 0),
        ],
    ),
    "dq_lost_basket_pieces": (
        "*",
        "true",
        [
            ("", "empty", 2, 2),
            ("9", "unknown_product", 4, 2),
            ("é", "not_a_number", 1, 1),
        ],
    ),
    "dq_basket_lengths": ("*", "true", [(1, 2, 2), (4, 2, 7)]),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    columns, condition, expected = EXPECTED[name]
    result = QUERIES[name](spark, folder).filter(condition).selectExpr(*columns.split())
    assert to_multiset(result) == to_multiset(expected)
