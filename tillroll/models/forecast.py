"""Forecast daily revenue per country for the coming weeks.

A forecast is the product of three factors:

- level: the country's mean daily revenue over the last year;
- uplift: mean revenue in the same weeks of earlier years relative to the year preceding them, which
  captures both seasonality and trend;
- weekday factor: the weekday's relative share of weekly revenue.

The last two are pooled across all countries, since most have too little data to estimate them alone.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import money_sum, zero_if_null
from tillroll.reports.filters import filter_approved
from tillroll.sources.scratch import materialize

# Exactly 52 weeks, so the lagged date falls on the same weekday.
YEAR = 364
# Sparse history gives a noisy uplift, so shrink it toward 1. This many sales days give it half weight.
SMOOTHING_DAYS = 14


def compute_daily_revenue(transactions: DataFrame, companies: DataFrame) -> DataFrame:
    """Aggregate approved revenue by country and day, omitting null countries and days without sales."""
    sales = filter_approved(transactions).dropna(subset=["timestamp", "amount"])
    return (
        sales.groupBy(
            F.col("business_id").alias("id"), F.to_date("timestamp").alias("sale_date")
        )
        .agg(F.sum("amount").alias("total"))
        .join(companies.dropna(subset=["country"]), "id")
        .groupBy("country", "sale_date")
        .agg(money_sum("total").alias("total"))
    )


def forecast_by_country(
    transactions: DataFrame,
    companies: DataFrame,
    first_day: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast ``horizon_days`` days from sales before ``first_day``, alongside the actual totals."""
    daily_revenue = materialize(compute_daily_revenue(transactions, companies))
    history = daily_revenue.filter(F.col("sale_date") < first_day).select(
        "country",
        F.dayofweek("sale_date").alias("weekday"),
        F.datediff(F.lit(first_day), "sale_date").alias("age"),
        F.col("total").cast("double").alias("revenue"),
    )
    history_days = history.agg(F.max("age")).first()[0] or 1
    uplift, weekday_factors = _compute_global_factors(
        history, history_days, horizon_days
    )

    # Days without sales have no row, so divide by calendar days to get the mean.
    level = _sum_revenue_where(F.col("age") <= YEAR) / min(history_days, YEAR)
    levels = history.groupBy("country").agg(level.alias("level"))
    forecast_dates = F.sequence(
        F.lit(first_day), F.lit(first_day + timedelta(days=horizon_days - 1))
    )
    weekday_factor = F.element_at(F.lit(weekday_factors), F.dayofweek("sale_date"))
    return (
        levels.withColumn("sale_date", F.explode(forecast_dates))
        .join(
            daily_revenue.filter(F.col("sale_date") >= first_day),
            ["country", "sale_date"],
            "left",
        )
        .select(
            "country",
            "sale_date",
            zero_if_null(F.col("total")).alias("actual_total"),
            (F.col("level") * uplift * weekday_factor).alias("forecast_total"),
        )
    )


def _sum_revenue_where(condition: Column) -> Column:
    return zero_if_null(F.sum(F.when(condition, F.col("revenue"))))


def _compute_global_factors(
    history: DataFrame, history_days: int, horizon_days: int
) -> tuple[float, list[float]]:
    """Estimate the forecast horizon's uplift over the last year, and the factor for each weekday."""
    # Only use earlier years that are preceded by a full year of history.
    num_years = max(history_days // YEAR - 1, 0)
    age = F.col("age")
    window_days = min(horizon_days, YEAR)
    in_past_horizon = (age <= YEAR * num_years) & (
        F.pmod(-age, F.lit(YEAR)) < window_days
    )
    in_baseline = age.between(YEAR + 1, YEAR * (num_years + 1))

    def count_sales_days(condition: Column) -> Column:
        return F.count_distinct(F.when(condition, age))

    observed_days, horizon_revenue, baseline_revenue, *weekday_revenues = history.agg(
        F.least(count_sales_days(in_past_horizon), count_sales_days(in_baseline)),
        _sum_revenue_where(in_past_horizon) / window_days,
        _sum_revenue_where(in_baseline) / YEAR,
        *(_sum_revenue_where(F.col("weekday") == weekday) for weekday in range(1, 8)),
    ).first()

    weight = observed_days / (observed_days + SMOOTHING_DAYS)
    uplift = (
        (horizon_revenue / baseline_revenue) ** weight
        if min(horizon_revenue, baseline_revenue) > 0
        else 1.0
    )
    if min(weekday_revenues) <= 0:
        return uplift, [1.0] * 7
    return uplift, [7 * revenue / sum(weekday_revenues) for revenue in weekday_revenues]
