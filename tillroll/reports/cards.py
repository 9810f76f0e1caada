"""Reports on cards and their associated bank accounts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_expiry_date
from tillroll.functions.numbers import money_mean
from tillroll.functions.text import text_equals
from tillroll.operators.combine import join_aggregate
from tillroll.operators.sequences import get_first_n_per_key, with_trailing_window
from tillroll.reports.filters import filter_approved
from tillroll.sources.scratch import materialize

ACTIVE, INACTIVE = "ACTIVA", "INACTIVA"
DECLINES_TO_DEACTIVATE = 3


def get_latest_attempts(
    transactions: DataFrame, n: int = DECLINES_TO_DEACTIVATE
) -> DataFrame:
    """Return each card's latest ``n`` transactions. Null timestamps sort oldest; id breaks ties."""
    attempts = transactions.select("card_id", "timestamp", "id", "declined")
    return get_first_n_per_key(
        attempts, "card_id", [F.desc("timestamp"), F.desc("id")], n
    )


def card_status_expr(n: int = DECLINES_TO_DEACTIVATE) -> Column:
    """Build the aggregate expression for card status over :func:`get_latest_attempts`.

    A card is inactive if it has ``n`` attempts and all of them were declined.
    """
    return F.when(F.count_if(F.col("declined") == 1) == n, INACTIVE).otherwise(ACTIVE)


def compute_card_statuses(
    transactions: DataFrame, n: int = DECLINES_TO_DEACTIVATE
) -> DataFrame:
    """Compute the status of every card with at least one transaction."""
    attempts = get_latest_attempts(transactions, n)
    return attempts.groupBy("card_id").agg(card_status_expr(n).alias("status"))


def collect_latest_attempts(transactions: DataFrame) -> DataFrame:
    """Collect the rows of :func:`get_latest_attempts` into one ``attempts`` array per card."""
    attempts = F.collect_list(F.struct("timestamp", "id", "declined")).alias("attempts")
    return get_latest_attempts(transactions).groupBy("card_id").agg(attempts)


def current_status_sql(attempts_table: str, n: int = DECLINES_TO_DEACTIVATE) -> str:
    """Build the card status query over a table of :func:`collect_latest_attempts` output.

    Duplicate attempts count once.
    """
    return f"""
        SELECT
            card_id,
            if(attempts.declined <=> array_repeat(1, {n}), '{INACTIVE}', '{ACTIVE}') AS status,
            attempts[0].id AS last_transaction_id,
            attempts
        FROM (
            SELECT
                card_id,
                slice(sort_array(array_distinct(flatten(collect_list(attempts))), false), 1, {n})
                    AS attempts
            FROM {attempts_table}
            GROUP BY card_id
        )
    """


def count_active_cards(card_statuses: DataFrame) -> DataFrame:
    """Count the active cards."""
    return card_statuses.filter(F.col("status") == ACTIVE).agg(
        F.count("card_id").alias("activas")
    )


def compute_mean_amount_by_iban(
    transactions: DataFrame,
    cards: DataFrame,
    companies: DataFrame,
    company_name: str,
    exact: bool = True,
) -> DataFrame:
    """Compute the mean amount per IBAN at companies with the given name, including declines."""
    matching_companies = companies.filter(
        text_equals(F.col("company_name"), company_name, exact)
    )
    # Materialize, as Spark cannot estimate the filter's selectivity and would otherwise shuffle
    # every transaction.
    company_ids = materialize(
        matching_companies.select(F.col("id").alias("business_id"))
    )
    card_totals = (
        transactions.join(company_ids, "business_id")
        .groupBy(F.col("card_id").alias("id"))
        .agg(F.sum("amount").alias("total"), F.count("amount").alias("amounts"))
    )
    return (
        card_totals.join(cards, "id")
        .groupBy("iban")
        .agg(money_mean(F.sum("total"), F.sum("amounts")).alias("avg_amount"))
        .select(F.lit(company_name).alias("company_name"), "iban", "avg_amount")
    )


def find_duplicate_charges(
    transactions: DataFrame, max_gap: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find possible duplicates: approved payments within ``max_gap`` of the card's previous one."""

    def get_previous_charge(window: WindowSpec) -> dict[str, Column]:
        return {"previous": F.first(F.struct("id", "timestamp", "amount")).over(window)}

    charges = filter_approved(transactions).dropna(subset=["card_id", "timestamp"])
    charges_with_previous = with_trailing_window(
        charges.select("id", "card_id", "timestamp", "amount"),
        "card_id",
        ["timestamp", "id"],
        width=2,
        measures=get_previous_charge,
    )
    gap = F.col("timestamp") - F.col("previous.timestamp")
    max_interval = F.make_dt_interval(secs=F.lit(max_gap.total_seconds()))
    return charges_with_previous.filter(
        (F.col("place") > 1) & (gap <= max_interval)
    ).select(
        "id",
        "card_id",
        "timestamp",
        "amount",
        F.col("previous.id").alias("previous_id"),
        F.col("previous.amount").alias("previous_amount"),
    )


def irregular_use(clean_transactions: DataFrame, clean_cards: DataFrame) -> DataFrame:
    """Find cards with approved payments made after expiry or by someone other than the owner.

    A card with multiple rows uses its latest expiry date, and has an owner only if the rows agree.
    """
    card_details = clean_cards.groupBy("card_id").agg(
        F.when(F.min("user_id") == F.max("user_id"), F.min("user_id")).alias(
            "owner_id"
        ),
        F.max(parse_expiry_date(F.col("expiring_date"))).alias("expires_on"),
    )
    daily_usage = (
        filter_approved(clean_transactions)
        .groupBy("card_id", "user_id", F.to_date("timestamp").alias("day"))
        .count()
    )

    def count_payments_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    # Grouping by the bare join key would reuse the join's partitioning and prevent Spark from
    # splitting a skewed card_id.
    group_key = F.struct("card_id", "owner_id", "expires_on").alias("card")
    return (
        join_aggregate(daily_usage, card_details, "card_id")
        .groupBy(group_key)
        .agg(
            F.sum("count").alias("payments"),
            count_payments_where(F.col("day") > F.col("expires_on")).alias(
                "after_expiry"
            ),
            count_payments_where(F.col("user_id") != F.col("owner_id")).alias(
                "by_others"
            ),
        )
        .filter((F.col("after_expiry") > 0) | (F.col("by_others") > 0))
        .select("card.*", "payments", "after_expiry", "by_others")
    )
