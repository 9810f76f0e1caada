"""Daily sales aggregates and the trend metrics derived from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import money_sum, percent_change
from tillroll.reports.filters import filter_approved
from tillroll.schemas import MONEY_TOTAL


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction count and amount by day. Null timestamps group under a null date.

    Accepts any batch or streaming DataFrame with ``timestamp`` and ``amount`` columns.
    """
    return transactions.groupBy(F.to_date("timestamp").alias("sale_date")).agg(
        F.count("*").alias("transaction_count"), money_sum("amount").alias("total_sold")
    )


def merge_daily_totals(totals: DataFrame, other_totals: DataFrame) -> DataFrame:
    """Merge two sets of daily totals, summing counts and amounts by date."""
    return (
        totals.unionByName(other_totals)
        .groupBy("sale_date")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            money_sum("total_sold").alias("total_sold"),
        )
    )


def sort_by_date_desc(totals: DataFrame) -> DataFrame:
    """Return daily sales totals sorted by date descending, nulls last."""
    return totals.select("sale_date", "total_sold").orderBy(F.desc("sale_date"))


def get_top_days(
    transactions: DataFrame, k: int = 5, approved_only: bool = True
) -> DataFrame:
    """Return the top ``k`` days by revenue, breaking ties by earliest date."""
    return (
        daily_totals(filter_approved(transactions, approved_only))
        .select(
            F.col("sale_date").alias("fecha"), F.col("total_sold").alias("ingresos")
        )
        .orderBy(F.desc("ingresos"), "fecha")
        .limit(k)
    )


def top_days_of_year(clean_transactions: DataFrame, year: int, k: int = 5) -> DataFrame:
    """Return a year's top ``k`` days by total amount, including declined payments."""
    # A range predicate is pushed down to the Parquet scan; year(timestamp) = ... would not be.
    sale_date = F.to_date("timestamp")
    year_df = clean_transactions.filter(
        sale_date.between(date(year, 1, 1), date(year, 12, 31))
    )
    return get_top_days(year_df, k, approved_only=False).withColumnRenamed(
        "ingresos", "total_ingresos"
    )


def compute_day_over_day(totals: DataFrame) -> DataFrame:
    """Return each day's total, the total of the previous day with sales, and the percent change."""
    # An unpartitioned window is safe here: there is one row per day, regardless of data volume.
    previous_total = F.lag("vendes_avui").over(Window.orderBy("data_venda"))
    return (
        _select_dated_totals(totals)
        .withColumn("vendes_ahir", previous_total)
        .withColumn(
            "diff_percentual",
            percent_change(F.col("vendes_avui"), F.col("vendes_ahir")),
        )
        .orderBy("data_venda")
    )


def compute_year_to_date(totals: DataFrame) -> DataFrame:
    """Return each day's total and the year-to-date running total."""
    ytd_window = (
        Window.partitionBy(F.year("data_venda"))
        .orderBy("data_venda")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.sum("vendes_avui").over(ytd_window).cast(MONEY_TOTAL)
    return _select_dated_totals(totals).withColumn("vendes_ytd", running_total)


def _select_dated_totals(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("sale_date").isNotNull()).select(
        F.col("sale_date").alias("data_venda"), F.col("total_sold").alias("vendes_avui")
    )
