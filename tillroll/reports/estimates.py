"""Metrics computed from sketches and small partial aggregates to avoid shuffling raw values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.reports.filters import filter_approved
from tillroll.reports.products import count_units_by_product_id

# 2^15 HyperLogLog registers give a standard error of about 0.6%, and are exact for small counts.
SKETCH_BITS = 15
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyers_by_country(transactions: DataFrame, companies: DataFrame) -> DataFrame:
    """Count approved transactions and estimate distinct buyers per country and year."""
    # A sketch is far larger than a row, so join the country before aggregating to build fewer.
    return (
        filter_approved(transactions)
        .join(
            companies.select(F.col("id").alias("business_id"), "country"), "business_id"
        )
        .groupBy("country", F.year("timestamp").alias("sale_year"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).alias(
                "approx_buyers"
            ),
        )
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each company's approved amounts."""
    quantiles = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_approved(transactions)
        .dropna(subset=["business_id", "amount"])
        .groupBy("business_id")
        .agg(
            F.count("*").alias("amount_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_best_sellers(
    transactions: DataFrame, min_share: Decimal = Decimal("0.005")
) -> DataFrame:
    """Find the product ids that account for at least ``min_share`` of all units.

    Per-task partial counts are no larger than a sufficiently accurate frequent-items sketch,
    so units are counted directly and ``approx_units`` is exact.
    """
    unit_counts = count_units_by_product_id(transactions)
    return unit_counts.select(
        "product_id",
        F.col("units").alias("approx_units"),
        unit_counts.agg(F.sum("units")).scalar().alias("total_units"),
    ).filter(F.col("approx_units") >= F.col("total_units") * min_share)
