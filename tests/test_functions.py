"""Tests for parsers and monetary arithmetic. All malformed values are synthetic."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal as D
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import baskets, dates, numbers, tax, text
from tillroll.plans import gold

# One Spark job per value would be slow, so use a few examples that each hold a batch of values.
BATCH_SETTINGS = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, dtypes=("string",)):
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        schema = ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(dtypes))
        df = spark.createDataFrame(inputs, schema)
        results = df.select(column_fn(*map(F.col, df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def round_to_cents(value: Fraction) -> D:
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return D(cents if value >= 0 else -cents).scaleb(-2)


def test_parse_money_accepts_plain_decimals_and_rounds_half_away_from_zero(check):
    valid = {
        " +12.5 ": D("12.50"),
        "1.005": D("1.01"),
        "-1.005": D("-1.01"),
        "007": D("7.00"),
    }
    invalid = [None, "", "12,50", "€12.50", "12d", "1e2", ".5", "5.", "5\n", "\t5", "٥"]
    boundary_cases = {
        "99999999.994": D("99999999.99"),
        "99999999.995": None,
        "9" * 50: None,
    }
    check(numbers.parse_money, valid | dict.fromkeys(invalid) | boundary_cases)


@BATCH_SETTINGS
@given(st.lists(st.text("0599+-. e", max_size=12), min_size=100, max_size=200))
def test_parse_money_matches_exact_arithmetic(check, texts):
    def reference_parse(raw: str) -> D | None:
        number = raw.strip(" ")
        unsigned = number[1:] if number.startswith(("+", "-")) else number
        if not all(part.isdigit() for part in unsigned.split(".", 1)):
            return None
        value = round_to_cents(Fraction(number))
        return value if abs(value) < 10**8 else None

    check(numbers.parse_money, {raw: reference_parse(raw) for raw in texts})


def test_parse_price_ignores_currency_symbols(check):
    check(
        numbers.parse_price,
        {"$12.50": D("12.50"), "3 €": D("3.00"), "£": None, "free": None},
    )


def test_parse_coordinate_has_no_range_check(check):
    check(
        numbers.parse_coordinate,
        {" 829.999": 829.999, "41d": None, "NaN": None, "4,1": None},
    )


def test_parse_timestamp_converts_to_utc(check):
    check(
        dates.parse_timestamp,
        {
            " 2021-06-01T10:00:00Z ": datetime(2021, 6, 1, 10),
            "2021-12-31 23:30:00-02:00": datetime(2022, 1, 1, 1, 30),
            "2021-06-01 00:00:00-00:30": datetime(2021, 6, 1, 0, 30),
            "2021-06-01 00:00:00+18:00": datetime(2021, 5, 31, 6),
            # This time falls in a DST gap in the test session's time zone.
            "2021-09-26 02:30:00": datetime(2021, 9, 26, 2, 30),
        },
    )


DATETIMES = st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1))
OFFSETS = st.integers(-18 * 60, 18 * 60).map(lambda minutes: timedelta(minutes=minutes))


@BATCH_SETTINGS
@given(
    st.lists(
        st.tuples(DATETIMES, OFFSETS, st.sampled_from(" T")), min_size=50, max_size=100
    )
)
def test_parse_timestamp_round_trips_with_any_offset(check, samples):
    cases = {}
    for timestamp, offset, separator in samples:
        local = timestamp.replace(microsecond=0)
        cases[local.replace(tzinfo=timezone(offset)).isoformat(separator)] = (
            local - offset
        )
    check(dates.parse_timestamp, cases)


def test_parse_timestamp_returns_null_for_invalid_value_or_format(check):
    invalid = [
        "2021-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2021-06-01 24:00:00",
        "2021-06-01",
    ]
    invalid += [
        "2021-06-01 10:00:60",
        "2021-06-01 10:00:00+18:01",
        "01/06/2021 10:00",
        "",
        None,
    ]
    check(dates.parse_timestamp, dict.fromkeys(invalid))


def test_date_prefilter_keeps_timestamps_shifted_into_range_by_offset(check):
    day = date(2022, 3, 12)
    check(
        lambda value: dates.may_be_in_date_range(value, day, day),
        {
            " 2022-03-11 06:00:00-18:00": True,
            "2022-03-13T17:59:59+18:00": True,
            "2022-03-10 23:59:59-18:00": False,
            "2022-03-14 00:00:00+18:00": False,
        },
    )


def test_parse_birth_date(check):
    valid = {"Mar 7, 1991": date(1991, 3, 7), " dEC 01, 2000 ": date(2000, 12, 1)}
    invalid = [
        "Feb 29, 1900",
        "March 7, 1991",
        "Mar 7, 91",
        "1991-03-07",
        "Xyz 1, 2000",
    ]
    check(dates.parse_birth_date, valid | dict.fromkeys(invalid))


def test_expiry_years_range_from_1970_to_2069(check):
    valid = {"01/01/69": date(2069, 1, 1), "1/1/70": date(1970, 1, 1)}
    leap_days = {
        "2/29/96": date(1996, 2, 29),
        "2/29/00": date(2000, 2, 29),
        "2/29/97": None,
    }
    check(
        dates.parse_expiry_date,
        valid | leap_days | {"02/30/24": None, "1/1/2024": None},
    )


def test_pseudorandom_timestamps_are_uniform_with_half_weight_at_endpoints(spark):
    as_of = datetime(2025, 1, 15, 7)
    timestamp_col = dates.pseudorandom_timestamp(F.col("id").cast("string"), as_of, 50)
    counts = dict(spark.range(100_000).groupBy(timestamp_col).count().collect())
    expected = {
        as_of - timedelta(days): 1000 if days in (0, 50) else 2000 for days in range(51)
    }
    assert counts == pytest.approx(expected, rel=0.12)


def test_as_of_time_is_utc_and_defaults_to_now():
    madrid_time = datetime(2025, 1, 15, 8, tzinfo=timezone(timedelta(hours=1)))
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    assert dates.to_naive_utc(madrid_time) == datetime(2025, 1, 15, 7)
    assert abs(dates.to_naive_utc() - now) < timedelta(minutes=1)


def test_basket_entries_keep_duplicates_and_skip_invalid_tokens(check):
    check(
        baskets.basket_entries,
        {
            "1, 2,2": [1, 2, 2],
            " 007 ,,x,3,": [7, 3],
            "1 2,-3,4.0,5;6,7\n," + "1" * 19: [],
            "": [],
            None: None,
            ",".join(map(str, range(5000))): list(range(5000)),
        },
    )


@BATCH_SETTINGS
@given(st.lists(st.text("012 ,x", max_size=12), min_size=50, max_size=100))
def test_basket_entries_match_per_token_parsing(check, texts):
    def parse_per_token(basket):
        return F.array_compact(
            F.transform(baskets.split_basket(basket), baskets.piece_product_id)
        )

    expected = {
        t: [int(token) for token in t.split(",") if token.strip().isdigit()]
        for t in texts
    }
    check(baskets.basket_entries, expected)
    check(parse_per_token, expected)


def test_money_mean_avoids_double_rounding_for_large_groups(check):
    check(
        numbers.money_mean,
        {
            (D("2.01"), 2): D("1.01"),
            (D("-2.01"), 2): D("-1.01"),
            (D("1004999999999.99"), 10**12): D("1.00"),
            (None, 0): None,
        },
        ("decimal(20,2)", "bigint"),
    )


def test_means_are_compared_unrounded(check):
    check(
        numbers.mean_exceeds,
        {
            (D("1"), 3, D("2"), 6): False,
            (D("1"), 3, D("333333333333.33"), 10**12): True,
        },
        ("decimal(20,2)", "bigint") * 2,
    )


TOTALS = st.integers(-(10**19), 10**19).map(lambda cents: D(cents).scaleb(-2))


@BATCH_SETTINGS
@given(st.lists(st.tuples(TOTALS, TOTALS), min_size=50, max_size=100))
def test_percent_change_is_exact(check, pairs):
    below_rounding_midpoint = (D("100004999999999999.99"), D("100000000000000000.00"))
    expected = {
        (current, previous): (
            round_to_cents(100 * (Fraction(current) / Fraction(previous) - 1))
            if previous
            else None
        )
        for current, previous in [*pairs, below_rounding_midpoint, (D(5), D(0))]
    }
    check(numbers.percent_change, expected, ("decimal(20,2)",) * 2)


def test_sql_tax_function_matches_column_function(check, warehouse):
    prices = {D("0.50"): D("0.61"), D("99999999.99"): D("120999999.99"), None: None}
    function_name = warehouse.name("gold", "calculate_tax")
    check(tax.with_tax, prices, ("decimal(10,2)",))
    check(gold.create_tax_function(warehouse), prices, ("decimal(10,2)",))

    gold.create_tax_function(warehouse, D("0.10"))
    assert warehouse.spark.sql(f"SELECT {function_name}(100)").first()[0] == D("110.00")


def test_full_name_propagates_null(check):
    check(
        text.full_name, {("A ", "B"): "A  B", ("A", None): None}, ("string", "string")
    )


def test_email_key_lowercases_only_ascii_letters(check):
    check(text.email_key, {" Ann@X.example ": "ann@x.example", "É@x": "É@x"})


def test_inexact_comparison_ignores_case_and_accents(check):
    check(
        lambda value: text.text_equals(value, "México"),
        {"México": True, "mexico": False},
    )
    check(
        lambda value: text.text_equals(value, "México", exact=False),
        {"mexico": True, "x": False},
    )
