"""Entry points that run each model on a dataset directory. Later rows are held out for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models import (
    decline_risk,
    forecast,
    product_sets,
    recommendations,
    segments,
)
from tillroll.sources.inputs import Dataset


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product sets of any size that are frequently bought together."""
    return product_sets.find_frequent_product_sets(
        Dataset(spark, data_dir)["ledger_transactions"]
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_buyers(Dataset(spark, data_dir)["ledger_transactions"])


def decline_risk_scores(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict each payment's decline probability from ``first_day`` on, training on earlier ones."""
    return decline_risk.score_transactions_since(
        Dataset(spark, data_dir)["ledger_transactions"], first_day
    )


def country_sales_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 10, 1)
) -> DataFrame:
    """Return four weeks of forecast and actual daily approved revenue per country."""
    dataset = Dataset(spark, data_dir)
    return forecast.forecast_by_country(
        dataset["ledger_transactions"], dataset["ledger_companies"], first_day
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 1, 1)
) -> DataFrame:
    """Recommend five products to each buyer, based on baskets before ``first_day``."""
    transactions = Dataset(spark, data_dir)["ledger_transactions"]
    return recommendations.recommend_products(
        transactions.filter(F.to_date("timestamp") < first_day)
    )
