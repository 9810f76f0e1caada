"""Tests for report business rules and parameters, using inputs small enough to verify manually."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tests.helpers import to_multiset, connect_duckdb, make_input_df, collect_tuples
from tillroll.catalog import QUERIES
from tillroll.plans import silver
from tillroll.reports import cards, companies, customers, extracts, products, sales
from tillroll.sources.inputs import Dataset


def make_payments_df(spark, *rows):
    """Build ledger transactions with sequential IDs, approved by default."""
    records = ({"id": f"t{n:02}", "declined": 0, **row} for n, row in enumerate(rows))
    return make_input_df(spark, "ledger_transactions", *records)


def make_companies_df(spark, *ids):
    rows = ({"id": key, "company_name": key, "country": f"Land {key}"} for key in ids)
    return make_input_df(spark, "ledger_companies", *rows)


def make_products_df(spark, *rows):
    records = (
        {"id": key, "product_name": name, "price": price} for key, name, price in rows
    )
    return silver.clean_products(make_input_df(spark, "products_raw", *records))


def make_transactions_df(spark, *baskets):
    rows = ({"product_ids": basket, "amount": "10"} for basket in baskets)
    return silver.clean_transactions(make_input_df(spark, "transactions_raw", *rows))


def test_company_with_only_declines_is_neither_idle_nor_selling(spark):
    payments_df = make_payments_df(
        spark, {"business_id": "a", "declined": 1}, {"business_id": None}
    )
    companies_df = make_companies_df(spark, "a", "b")
    assert collect_tuples(
        companies.find_idle_companies(payments_df, companies_df).select("id")
    ) == [("b",)]
    assert (
        collect_tuples(companies.get_selling_countries(payments_df, companies_df)) == []
    )
    assert collect_tuples(
        companies.get_selling_countries(payments_df, companies_df, approved_only=False)
    ) == [("Land a",)]


def test_overall_mean_includes_unknown_companies_and_comparison_is_strict(spark):
    amounts = [("a", 10), ("a", 30), ("b", 21), ("unknown", 19)]
    payments_df = make_payments_df(
        spark, *({"business_id": key, "amount": D(value)} for key, value in amounts)
    )
    companies_df = make_companies_df(spark, "a", "b")
    assert collect_tuples(
        companies.find_with_mean_above_average(payments_df, companies_df)
    ) == [("b",)]
    assert to_multiset(
        companies.find_with_sale_above_average(payments_df, companies_df)
    ) == to_multiset([("a",), ("b",)])


def test_premium_tier_requires_rounded_mean_above_threshold(spark):
    amounts = [
        ("a", "260.01"),
        ("a", "260"),
        ("a", "260"),
        ("b", "260.01"),
        ("b", "260"),
    ]
    payments_df = make_payments_df(
        spark, *({"business_id": key, "amount": D(value)} for key, value in amounts)
    )
    scorecard_df = companies.compute_scorecard(
        payments_df, make_companies_df(spark, "a", "b", "c")
    )
    tiers = dict(scorecard_df.select("company_id", "client_tier").collect())
    assert tiers == {"a": "Standard", "b": "Premium", "c": "Standard"}


def test_volume_labels_use_configured_threshold(spark):
    payments_df = make_payments_df(
        spark, {"business_id": "b"}, {"business_id": "b"}, {"business_id": "a"}
    )
    assert collect_tuples(
        companies.compute_transaction_volume(
            payments_df, make_companies_df(spark, "a", "b"), busy_above=1
        )
    ) == [
        ("b", "b", 2, "Más de 1"),
        ("a", "a", 1, "1 o menos"),
    ]


def test_country_filter_ignores_case_and_accents_only_when_not_exact(spark):
    payments_df = make_payments_df(spark, {"business_id": "a"})
    companies_df = make_companies_df(spark, "a")
    assert extracts.of_country(payments_df, companies_df, "LÁND A").count() == 0
    assert (
        extracts.of_country(payments_df, companies_df, "LÁND A", exact=False).count()
        == 1
    )


def test_recent_days_filter_includes_start_date_and_future_dates(spark):
    days = [date(2024, 12, 15), date(2024, 12, 16), date(2025, 2, 1)]
    fact_df = spark.createDataFrame(list(enumerate(days)), "id int, sale_date date")
    assert to_multiset(
        extracts.filter_recent_days(fact_df, datetime(2025, 1, 15, 7))
    ) == to_multiset([(1,), (2,)])


def test_card_is_inactive_only_when_last_three_payments_are_declined(spark):
    decline_history = {
        "a": [0, 1, 1, 1],
        "b": [1, 1],
        "c": [1, 1, 1, 0],
        "d": [1, 1, None, 1],
    }
    attempts = [
        (card, flag) for card, flags in decline_history.items() for flag in flags
    ]
    payments_df = make_payments_df(
        spark, *({"card_id": card, "declined": flag} for card, flag in attempts)
    )
    inactive_cards = [
        card
        for card, status in collect_tuples(cards.compute_card_statuses(payments_df))
        if status == cards.INACTIVE
    ]
    assert inactive_cards == ["a"]
    assert collect_tuples(
        cards.count_active_cards(cards.compute_card_statuses(payments_df, n=2))
    ) == [(2,)]


def test_day_over_day_skips_missing_dates_and_year_to_date_resets_annually(spark):
    days = [date(2023, 12, 30), date(2023, 12, 31), date(2024, 1, 2), None]
    totals_df = spark.createDataFrame(
        list(zip(days, map(D, (100, 0, 50, 7)))),
        "sale_date date, total_sold decimal(20,2)",
    )
    assert [
        row[3] for row in collect_tuples(sales.compute_day_over_day(totals_df))
    ] == [None, -100, None]
    assert [
        row[2] for row in sorted(collect_tuples(sales.compute_year_to_date(totals_df)))
    ] == [100, 100, 50]


def test_duplicate_user_rows_do_not_inflate_purchase_count(spark):
    raw_users_df = make_input_df(
        spark, "american_users_raw", {"id": 1, "name": "A", "surname": "B"}
    )
    users_df = silver.combine_users(raw_users_df, raw_users_df)
    rows = [
        {"id": "y", "user_id": 1, "amount": "1.01"},
        {"id": "x", "user_id": 1, "amount": "1"},
    ]
    transactions_df = silver.clean_transactions(
        make_input_df(spark, "transactions_raw", *rows)
    )

    assert collect_tuples(customers.get_nth_purchase(transactions_df, users_df)) == []
    second_purchase = (1, "A B", None, None, D("1.01"), D("1.01"))
    assert (
        collect_tuples(customers.get_nth_purchase(transactions_df, users_df, n=2))
        == [second_purchase] * 2
    )


def test_moving_average_is_unaffected_by_splitting_skewed_keys(spark, datasets):
    payments_df = Dataset(spark, datasets["awkward"])["ledger_transactions"]
    split_result_df = customers.compute_moving_average(payments_df, max_group_rows=5)
    assert to_multiset(split_result_df) == to_multiset(
        customers.compute_moving_average(payments_df)
    )


def test_duplicate_products_fan_out_line_items_but_not_ranking(spark):
    products_df = make_products_df(
        spark, (1, "pen", "1"), (1, "pen", "1"), (2, "pen", "2"), (3, "ink", "3")
    )
    transactions_df = make_transactions_df(spark, "1, 2,2", "9,x", None)
    assert collect_tuples(
        products.get_top_product_names(transactions_df, products_df)
    ) == [("pen", 4)]
    ranking_df = products.sort_by_units_sold(
        products.compute_product_ranking(transactions_df, products_df)
    )
    assert collect_tuples(ranking_df.select("product_id", "total_sold")) == [
        (2, 2),
        (1, 1),
        (3, 0),
    ]


def test_monthly_sales_count_transaction_once_regardless_of_known_product_position(
    spark,
):
    transactions_df = make_transactions_df(
        spark, "1,1,2", "1,1,2", "9, x, 2, 1", "9", "", None
    )
    monthly_sales_df = products.monthly_sales(
        transactions_df, make_products_df(spark, (1, "pen", "0.50"), (2, "ink", None))
    )
    assert collect_tuples(monthly_sales_df) == [
        (None, 3, D(30), 8, 2, D("2.50"), D("3.05"))
    ]


@pytest.mark.parametrize(
    ("name", "column"),
    {
        "sales_by_country": "monto",
        "company_volume": "nro_transacciones",
        "marketing_view": "avg_amount",
        "gold_marketing_kpis": "avg_purchase_amount",
        "gold_daily_sales": "sale_date",
        "gold_product_ranking": "total_sold",
        "top_revenue_days": "ingresos",
        "top_days_of_year": "total_ingresos",
        "approved_in_band": "amount",
        "vip_users": "total_gastat",
        "product_units": "veces_vendido",
        "top_products": "cant_vendes",
    }.items(),
)
def test_ranked_reports_are_sorted_descending_with_nulls_last(
    spark, datasets, name, column
):
    values = [
        row[column] for row in QUERIES[name](spark, datasets["typical"]).collect()
    ]
    non_null_values = [value for value in values if value is not None]
    assert len(non_null_values) > 1
    assert values[: len(non_null_values)] == sorted(non_null_values, reverse=True)


def test_preview_shows_ten_unchanged_rows(spark, datasets):
    preview_rows = to_multiset(QUERIES["bronze_preview"](spark, datasets["awkward"]))
    assert preview_rows.total() == 10
    assert preview_rows <= to_multiset(
        Dataset(spark, datasets["awkward"])["transactions_raw"]
    )


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, datasets):
    return datasets[request.param]


def test_estimated_buyers_are_within_five_percent(spark, folder):
    with connect_duckdb(folder) as connection:
        exact = connection.sql("""
            SELECT country, year("timestamp"), count(*), count(DISTINCT user_id)
            FROM ledger_transactions JOIN ledger_companies AS company ON company.id = business_id
            WHERE declined = 0
            GROUP BY ALL
            """).fetchall()
    estimated = collect_tuples(QUERIES["approx_buyers_by_country"](spark, folder))
    expected = pytest.approx({row[:3]: row[3] for row in exact}, rel=0.05, abs=2)
    assert {row[:3]: row[3] for row in estimated} == expected


def test_estimated_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, folder
):
    with connect_duckdb(folder) as connection:
        exact = connection.sql("""
            SELECT business_id, list(amount ORDER BY amount)
            FROM ledger_transactions
            WHERE declined = 0 AND amount IS NOT NULL AND business_id IS NOT NULL
            GROUP BY business_id
            """).fetchall()
    rows = collect_tuples(QUERIES["approx_amount_quantiles"](spark, folder))
    estimated = {row[0]: row[1:] for row in rows}
    assert len(rows) == len(exact)
    for company, amounts in exact:
        count, *quantiles = estimated[company]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank for rank, amount in enumerate(amounts, start=1) if amount == value
            ]
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )
