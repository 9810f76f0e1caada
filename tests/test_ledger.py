"""Tests for ledger inserts and corrections. All card numbers and IBANs are synthetic."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tests.helpers import (
    to_multiset,
    get_executed_plan,
    make_input_df,
    local_path,
    collect_tuples,
)
from tillroll.operators import changes
from tillroll.operators.constraints import ConstraintViolation
from tillroll.plans import closing, corrections, intake
from tillroll.plans.ledger import Ledger, build_card_status, create_marketing_view
from tillroll.reports import sales

CARD = {
    "iban": "XA1",
    "pan": "0000 1",
    "pin": "0042",
    "cvv": "007",
    "expiring_date": "01/01/30",
}
TRANSACTION_DEFAULTS = {"business_id": "m1", "card_id": "c1", "declined": 0}


@pytest.fixture
def ledger(spark, warehouse):
    ledger = Ledger(warehouse)
    ledger.store(
        make_input_df(
            spark,
            "ledger_transactions",
            {
                "id": "t1",
                "timestamp": datetime(2020, 1, 1),
                "amount": D(10),
                **TRANSACTION_DEFAULTS,
            },
            {
                "id": "t2",
                "timestamp": datetime(2021, 1, 1),
                "amount": D(20),
                **TRANSACTION_DEFAULTS,
            },
            {"id": "t3", "card_id": "c2"},
        ),
        make_input_df(spark, "ledger_companies", {"id": "m1", "company_name": "Shop"}),
        make_input_df(spark, "ledger_cards", {"id": "c1", **CARD}),
    )
    return ledger


def make_change_requests(spark, *rows):
    """Build sequentially numbered change requests from (batch_id, change_type, id, values) tuples."""
    records = (
        {
            "change_id": change_id,
            "batch_id": batch_id,
            "change_type": change_type,
            "id": key,
            **values,
        }
        for change_id, (batch_id, change_type, key, values) in enumerate(rows)
    )
    return make_input_df(spark, "transaction_changes", *records)


def ids(table) -> list[str]:
    return sorted(row.id for row in table.read().collect())


def assert_totals_match_full_refresh(ledger):
    assert to_multiset(ledger.daily_totals.read()) == to_multiset(
        sales.daily_totals(ledger.transactions.read())
    )


def test_foreign_key_is_registered_only_without_violations(spark, ledger):
    transactions_df = ledger.transactions.read()
    cards_df = make_input_df(
        spark, "ledger_cards", {"id": "c1", **CARD}, {"id": "c2", **CARD}
    )
    assert collect_tuples(
        intake.validate_foreign_key(ledger, transactions_df, "card_id")
    ) == [("c2", 1, "t3")]
    assert not ledger.foreign_keys.exists()

    for _ in range(2):
        intake.add_cards(ledger, cards_df)
        assert intake.validate_foreign_key(ledger, transactions_df, "card_id").isEmpty()
    assert ids(ledger.cards) == ["c1", "c2"]
    assert collect_tuples(ledger.foreign_keys.read()) == [
        ("card_id", ledger.cards.name)
    ]


def test_batch_insert_is_atomic_and_idempotent(spark, ledger):
    requests_df = make_change_requests(
        spark,
        (1, "insert", "n1", TRANSACTION_DEFAULTS),
        (1, "insert", "n2", {}),
        (2, "insert", "n3", TRANSACTION_DEFAULTS),
        (2, "insert", "t1", {"business_id": "nobody"}),
        (3, "insert", "n3", TRANSACTION_DEFAULTS),
        (4, "delete", "t1", {}),
    )
    first_run_df = intake.insert_batches(ledger, requests_df)
    second_run_df = intake.insert_batches(ledger, requests_df)

    assert sorted(collect_tuples(first_run_df)) == [
        (1, 2, 0, 0, True, 2),
        (2, 2, 1, 1, False, 0),
        (3, 1, 1, 0, False, 0),
    ]
    assert {row.stored_rows for row in second_run_df.collect()} == {0}
    assert ids(ledger.transactions) == ["n1", "n2", "t1", "t2", "t3"]


def test_orphan_is_rejected_until_placeholder_parents_exist(ledger):
    values = {"id": "n1", "business_id": "m9", "card_id": "c9", "lat": 829.999}
    orphan_df = changes.create_rows_from_values(ledger.transactions, [values])
    with pytest.raises(
        ConstraintViolation, match=r"unknown business_id \(1\), unknown card_id"
    ):
        intake.insert(ledger, orphan_df)

    placeholders = intake.add_placeholders(ledger, orphan_df)
    intake.insert(ledger, orphan_df)

    assert collect_tuples(placeholders["business_id"].drop("email")) == [
        ("m9", "DUMMY", "00 00 00 00 00", "DUMMY", "DUMMY")
    ]
    assert collect_tuples(placeholders["card_id"]) == [
        ("c9", "X" * 24, "0" * 16, "0000", "000", "01/01/01")
    ]
    with pytest.raises(ConstraintViolation, match="existing id"):
        intake.insert(ledger, orphan_df)
    assert ids(ledger.transactions) == ["n1", "t1", "t2", "t3"]


def test_insert_with_placeholders_is_idempotent_after_dropping_card_numbers(
    spark, ledger
):
    corrections.drop_card_numbers(ledger)
    requests_df = make_change_requests(
        spark,
        (1, "insert", "n1", {"card_id": "c8"}),
        (1, "insert", "n1", {"card_id": "c9"}),
    )
    for _ in range(2):
        intake.insert_with_placeholders(ledger, requests_df)
    assert (ids(ledger.cards), ids(ledger.companies)) == (["c1", "c8"], ["m1"])
    assert ids(ledger.transactions) == ["n1", "t1", "t2", "t3"]


def test_correct_ibans_applies_latest_valid_correction(spark, ledger):
    common_fields = {"card_id": "c1", "requested_at": datetime(2024, 1, 1)}
    corrections_df = make_input_df(
        spark,
        "iban_corrections",
        {"correction_id": 1, "iban": "XB1", **common_fields},
        {"correction_id": 2, "iban": "XB2", **common_fields},
        {"correction_id": 3, "iban": "X" * 35, **common_fields},
        {"correction_id": 4, "iban": None, **common_fields},
        {"correction_id": 5, "iban": "XB5", "card_id": "c1"},
        {"correction_id": 6, "iban": "XB6", "card_id": "unknown"},
    )
    for _ in range(2):
        corrections.correct_ibans(ledger, corrections_df)
        assert collect_tuples(ledger.cards.read()) == [
            ("c1", "XB2", "0000 1", "0042", "007", "01/01/30")
        ]


def test_single_correction_rewrites_only_one_card_bucket(spark, warehouse):
    ledger = Ledger(warehouse)
    ledger.store(
        cards=make_input_df(
            spark, "ledger_cards", *({"id": f"c{n}", **CARD} for n in range(99))
        )
    )
    files_before = set(ledger.cards.read().inputFiles())

    request = {"correction_id": 1, "card_id": "c7", "iban": "XB1"}
    corrections.correct_ibans(ledger, make_input_df(spark, "iban_corrections", request))

    cards_df = ledger.cards.read()
    assert to_multiset(cards_df.select("iban")) == {("XA1",): 98, ("XB1",): 1}
    assert (len(files_before), len(files_before - set(cards_df.inputFiles()))) == (
        16,
        1,
    )


def test_daily_totals_stay_consistent_after_merge_failure_and_retry(
    spark, ledger, monkeypatch
):
    ledger.refresh_totals()
    requests_df = make_change_requests(
        spark,
        (1, "update", "t1", {"timestamp": datetime(2021, 1, 1, 9), "amount": D(5)}),
        (1, "delete", "t3", {}),
    )
    with monkeypatch.context() as patch:
        patch.setattr(changes, "merge", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            corrections.merge_requests(ledger, requests_df)
    assert ids(ledger.transactions) == ["t1", "t2", "t3"]
    assert_totals_match_full_refresh(ledger)

    for _ in range(2):
        corrections.merge_requests(ledger, requests_df)
        assert collect_tuples(ledger.daily_totals.read()) == [
            (date(2021, 1, 1), 2, D(25))
        ]
    assert_totals_match_full_refresh(ledger)


def test_merge_retry_recovers_from_failed_totals_refresh(spark, ledger, monkeypatch):
    ledger.refresh_totals()
    requests_df = make_change_requests(
        spark, (1, "update", "t1", {"timestamp": datetime(2022, 5, 5)})
    )
    with monkeypatch.context() as patch:
        patch.setattr(ledger, "refresh_totals", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            corrections.merge_requests(ledger, requests_df)
    corrections.merge_requests(ledger, requests_df)
    assert_totals_match_full_refresh(ledger)


def test_insert_rejects_unknown_columns_and_fills_missing_columns_with_null(
    spark, ledger
):
    ledger.refresh_totals()
    with pytest.raises(ValueError, match="no column colour"):
        intake.insert(ledger, spark.sql("SELECT 'n1' AS id, 'red' AS colour"))
    assert_totals_match_full_refresh(ledger)

    intake.insert(ledger, spark.sql("SELECT 'n1' AS id, 5 AS amount"))
    inserted_df = ledger.transactions.read().filter("id = 'n1'")
    assert collect_tuples(inserted_df) == [("n1", None, None, None, D(5), *[None] * 5)]
    assert_totals_match_full_refresh(ledger)


def test_delete_by_date_and_totals_refresh_use_partition_pruning(spark, ledger):
    intake.insert(
        ledger, spark.sql("SELECT 'n1' AS id, 1 AS declined, '2020-01-02' AS timestamp")
    )
    ledger.refresh_totals()
    # Corrupt the file in the 2021 partition so that any attempt to read it fails.
    (pruned_file,) = (
        file for file in ledger.transactions.read().inputFiles() if "=2021" in file
    )
    local_path(pruned_file).write_bytes(b"no Parquet")

    corrections.delete_declines(ledger, date(2020, 6, 1))
    assert to_multiset(ledger.daily_totals.read().select("total_sold")) == to_multiset(
        [(10,), (20,), (None,)]
    )
    january_df = ledger.between(date(2020, 1, 1), date(2020, 1, 2))
    assert [row.id for row in january_df.collect()] == ["t1"]
    assert "PartitionFilters: [isnotnull(period" in get_executed_plan(january_df)


def test_merge_enforces_only_registered_foreign_keys(spark, ledger):
    assert intake.validate_foreign_key(
        ledger, ledger.transactions.read(), "business_id"
    ).isEmpty()
    orphan_df = make_change_requests(spark, (1, "insert", "n1", {"business_id": "m9"}))
    with pytest.raises(ConstraintViolation, match=r"unknown business_id \(1\)"):
        corrections.merge_requests(ledger, orphan_df)
    corrections.merge_requests(
        ledger, make_change_requests(spark, (1, "insert", "n2", {"card_id": "c9"}))
    )
    assert ids(ledger.transactions) == ["n2", "t1", "t2", "t3"]


def test_close_is_idempotent_including_placeholder_rows(spark, ledger):
    requests_df = make_change_requests(
        spark, (1, "insert", "n1", {"business_id": "m9", "lat": float("nan")})
    )
    corrections_df = make_input_df(
        spark, "iban_corrections", {"correction_id": 1, "card_id": "c2", "iban": "XB1"}
    )
    first_run, second_run = (
        sorted(closing.close(ledger, requests_df, corrections_df).collect())
        for _ in range(2)
    )
    assert [row.added_rows for row in first_run] == [1, 1, 1, 0, 1]
    assert second_run == [(row.table_name, 0, 0, 0, *row[4:]) for row in first_run]


def test_daily_totals_update_after_insert_delete_and_overwrite(spark, ledger):
    ledger.refresh_totals()
    values = {
        "id": "n1",
        "timestamp": datetime(2020, 1, 1, 9),
        "amount": D(1),
        "declined": 1,
    }
    declined_df = make_input_df(spark, "ledger_transactions", values)
    steps = [
        lambda: intake.insert(ledger, declined_df),
        lambda: corrections.delete_declines(ledger, date(2021, 1, 1)),
        lambda: ledger.store(declined_df),
    ]
    for step in steps:
        totals_before = to_multiset(ledger.daily_totals.read())
        step()
        expected = to_multiset(sales.daily_totals(ledger.transactions.read()))
        assert to_multiset(ledger.daily_totals.read()) == expected != totals_before


def test_marketing_view_reflects_later_changes(spark, ledger):
    assert collect_tuples(create_marketing_view(ledger.warehouse)) == [
        ("Shop", None, None, D(15))
    ]
    requests_df = make_change_requests(
        spark, (1, "delete", "t1", {}), (1, "update", "t2", {})
    )
    corrections.apply_delete_requests(ledger, requests_df)
    view_df = spark.table(ledger.warehouse.name("ledger", "marketing"))
    assert collect_tuples(view_df) == [("Shop", None, None, D(20))]


def test_rebuilding_card_status_leaves_one_row_per_card(ledger):
    for _ in range(2):
        status_df = build_card_status(ledger.warehouse, ledger.transactions.read())
    assert to_multiset(status_df) == to_multiset([("c1", "ACTIVA"), ("c2", "ACTIVA")])


@pytest.mark.parametrize(
    ("choice", "start"),
    [
        ({}, "2024-03-01"),
        ({"period": "YEAR"}, "2024-01-01"),
        ({"period": "WEEK"}, "2024-03-11"),
    ],
)
def test_partition_period_is_configurable(spark, warehouse, choice, start):
    ledger = Ledger(warehouse)
    transactions_df = make_input_df(
        spark, "ledger_transactions", {"timestamp": datetime(2024, 3, 13)}
    )
    ledger.store(transactions_df, **choice)
    assert list(ledger.transactions.partitions) == [start]
    assert [ledger.between(date(2024, 3, day)).count() for day in (13, 14)] == [1, 0]
