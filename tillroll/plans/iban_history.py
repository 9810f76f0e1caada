"""IBAN history per card (SCD Type 2), with payment totals for each version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.numbers import money_sum, zero_if_null
from tillroll.operators.sequences import with_trailing_window
from tillroll.plans.corrections import get_valid_iban_corrections
from tillroll.plans.ledger import LAYER
from tillroll.reports.filters import filter_approved
from tillroll.sources.scratch import intermediates, materialize
from tillroll.sources.warehouse import Warehouse

_VERSION_KEY = ["card_id", "version_number"]


def build(warehouse: Warehouse, cards: DataFrame, corrections: DataFrame) -> DataFrame:
    """Write each card's IBAN versions, each valid from its request time until the next version.

    The initial IBAN comes from the card's undated correction, if any, or else from the card record.
    Corrections with the same timestamp are deduplicated by keeping the highest ``correction_id``,
    and one that repeats the current IBAN creates no version. A null ``valid_from`` or ``valid_to``
    means the interval is unbounded on that side.
    """

    def get_previous_iban(window: WindowSpec) -> dict[str, Column]:
        return {"previous": F.first("iban").over(window)}

    original_ibans = cards.select(F.col("id").alias("card_id"), "iban")
    iban_records = (
        get_valid_iban_corrections(corrections)
        .join(original_ibans, "card_id", "left_semi")
        .unionByName(original_ibans, allowMissingColumns=True)
        .groupBy("card_id", F.col("requested_at").alias("valid_from"))
        .agg(F.max(F.struct("correction_id", "iban"))["iban"].alias("iban"))
    )
    with intermediates() as store:
        with_previous = with_trailing_window(
            store(iban_records), "card_id", ["valid_from"], 2, get_previous_iban
        )
        version_starts = with_previous.filter("place = 1 OR iban <> previous").select(
            *iban_records.columns
        )
        numbered = with_trailing_window(
            store(version_starts), "card_id", ["valid_from"], 1, lambda _: {}
        )
        versions = store(
            numbered.withColumn("version_number", F.col("place").cast("int"))
        )
        version_ends = versions.select(
            "card_id", F.col("version_number") - 1, "valid_from"
        )
        history = versions.join(
            version_ends.toDF(*_VERSION_KEY, "valid_to"), _VERSION_KEY, "left"
        )
        columns = [*_VERSION_KEY, "iban", "valid_from", "valid_to"]
        return warehouse.table(LAYER, "iban_history").replace(history.select(*columns))


def with_payment_totals(history: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the count and total of approved payments made while each version was valid.

    A range join would pair every payment of a high-volume card with every one of its versions.
    Instead, payments and version starts are unioned and sorted within each card and day. A second
    window, with one row per card and day, forward-fills the version across days.
    """
    version = F.col("version_number")
    day = F.to_date("timestamp").alias("day")
    payments = filter_approved(transactions).selectExpr(
        "card_id", "timestamp", "amount", "1 AS n"
    )
    version_starts = history.select(
        *_VERSION_KEY, F.col("valid_from").alias("timestamp")
    )
    intraday_window = Window.partitionBy("card_id", "day").orderBy("timestamp")
    daily_version_totals = materialize(
        payments.unionByName(version_starts, allowMissingColumns=True)
        .dropna(subset=["card_id", "timestamp"])
        .select("*", day)
        .withColumn("version_number", F.max(version).over(intraday_window))
        .groupBy(*_VERSION_KEY, "day")
        .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    )
    daily_window = Window.partitionBy("card_id").orderBy("day")
    prior_days_window = daily_window.rowsBetween(Window.unboundedPreceding, -1)
    opening_versions = (
        daily_version_totals.groupBy("card_id", "day")
        .agg(F.max(version).alias("closing"))
        .select(
            "card_id", "day", F.max("closing").over(prior_days_window).alias("opening")
        )
    )
    totals = (
        daily_version_totals.join(opening_versions, ["card_id", "day"])
        .groupBy(
            "card_id", F.coalesce(version, "opening", F.lit(1)).alias("version_number")
        )
        .agg(F.sum("n").alias("n"), money_sum("amount").alias("amount"))
    )
    return history.join(totals, _VERSION_KEY, "left").select(
        *history.columns,
        zero_if_null(F.col("n")).alias("payment_count"),
        zero_if_null(F.col("amount")).alias("payment_total"),
    )
