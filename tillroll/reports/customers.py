"""Reports on customers. Declined payments count as purchases throughout."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.numbers import money_mean, money_sum
from tillroll.functions.text import extract_digits, email_key, full_name
from tillroll.operators.combine import join_aggregate
from tillroll.operators.components import find_connected_components
from tillroll.operators.sequences import (
    MAX_GROUP_ROWS,
    get_first_n_per_key,
    with_trailing_window,
)


def find_frequent_users(
    transactions: DataFrame, users: DataFrame, more_than: int = 80
) -> DataFrame:
    """Return the rows of ``users`` whose transaction count exceeds ``more_than``."""
    counts = transactions.groupBy("user_id").count()
    return join_aggregate(
        users, counts.filter(F.col("count") > more_than), "user_id", "left_semi"
    )


def find_high_spenders(
    clean_transactions: DataFrame, users: DataFrame, more_than: Decimal | int = 500
) -> DataFrame:
    """Return a profile of each user whose total spend exceeds ``more_than``, highest first."""
    spending = clean_transactions.groupBy("user_id").agg(
        F.count("transaction_id").alias("num_compres"),
        money_mean(F.sum("amount"), F.count("amount")).alias("tiquet_mig"),
        F.max("amount").alias("max_compra"),
        money_sum("amount").alias("total_gastat"),
    )
    high_spenders = spending.filter(F.col("total_gastat") > more_than)
    profiles = join_aggregate(_select_contact_details(users), high_spenders, "user_id")
    return profiles.orderBy(F.desc("total_gastat"), "user_id", "nom_complet", "email")


def get_nth_purchase(
    clean_transactions: DataFrame, users: DataFrame, n: int = 3
) -> DataFrame:
    """Return each user's ``n``-th purchase date and amount, and the mean of their first ``n``."""
    first_purchases = get_first_n_per_key(
        clean_transactions, "user_id", ["timestamp", "transaction_id", "amount"], n
    )
    is_nth = F.col("place") == n
    nth_purchases = (
        first_purchases.groupBy("user_id")
        .agg(
            F.max(F.when(is_nth, F.to_date("timestamp"))).alias(f"data_{n}a_compra"),
            F.max(F.when(is_nth, F.col("amount"))).alias(f"import_{n}a_compra"),
            money_mean(F.sum("amount"), F.count("amount")).alias(f"avg_primeres_{n}"),
            F.bool_or(is_nth).alias("reached"),
        )
        .filter("reached")
        .drop("reached")
    )
    return join_aggregate(_select_contact_details(users), nth_purchases, "user_id")


def compute_moving_average(
    transactions: DataFrame, window_size: int = 3, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Number each user's purchases chronologically and average the last ``window_size`` amounts."""

    def compute_window_mean(window: WindowSpec) -> dict[str, Column]:
        total = F.sum("amount").over(window)
        count = F.count("amount").over(window)
        return {"moving_avg": money_mean(total, count)}

    purchases = transactions.filter(F.col("user_id").isNotNull()).select(
        "id", "user_id", "timestamp", "amount"
    )
    return with_trailing_window(
        purchases,
        "user_id",
        ["timestamp", "id"],
        window_size,
        compute_window_mean,
        max_group_rows,
    ).withColumnRenamed("place", "purchase_number")


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Count monthly buyers per cohort, assigning users to cohorts by first purchase month."""
    user_months = (
        transactions.select(
            "user_id", F.trunc(F.to_date("timestamp"), "month").alias("month")
        )
        .dropna()
        .distinct()
    )
    # Both windows have at most one row per month in each partition, regardless of user activity
    # or cohort size.
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort"))
    return (
        user_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_later"),
        )
        .agg(F.count("*").alias("buyers"))
        .withColumn("cohort_size", cohort_size)
    )


def group_duplicate_users(users: DataFrame) -> DataFrame:
    """Group user ids that share an email or phone number, directly or transitively.

    Each id gets its group's smallest id and size. Users sharing a value are linked to the smallest
    id among them rather than pairwise, so even a common placeholder adds only one edge per user.
    """
    users_with_id = users.filter(F.col("user_id").isNotNull())
    match_keys = F.array(email_key(F.col("email")), extract_digits(F.col("phone")))
    contacts = users_with_id.select(
        "user_id", F.posexplode(match_keys).alias("kind", "value")
    ).filter(F.col("value") != "")
    shared_keys = (
        contacts.groupBy("kind", "value")
        .agg(
            F.min("user_id").alias("first_holder"),
            F.max("user_id").alias("last_holder"),
        )
        .filter(F.col("first_holder") < F.col("last_holder"))
    )
    edges = join_aggregate(contacts, shared_keys, ["kind", "value"]).select(
        "user_id", "first_holder"
    )

    non_root_members = find_connected_components(edges).toDF("user_id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = join_aggregate(non_root_members, group_sizes, "group_id").unionByName(
        group_sizes.withColumn("user_id", F.col("group_id"))
    )
    return (
        users_with_id.select("user_id")
        .distinct()
        .join(members, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _select_contact_details(users: DataFrame) -> DataFrame:
    name = full_name(F.col("name"), F.col("surname"))
    return users.select("user_id", name.alias("nom_complet"), "email")
