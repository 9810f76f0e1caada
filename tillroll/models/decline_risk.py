"""Predict the probability that a payment is declined.

The logistic regression uses four features: the historical decline rates of the card and of the
company, a night-time indicator, and the magnitude of the amount.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize

# Pseudo-counts that smooth each key's rate toward the base rate. Cards vary more than companies.
SMOOTHING_WEIGHTS = {"card_id": 8, "business_id": 50}
NIGHT_END_HOUR = 6
# Features are quantized to this step for training, reducing any history to a small weighted grid.
GRID_STEP = 0.125


@dataclass(frozen=True)
class DeclineModel:
    """Fitted model with the base decline rate, per-card and per-company counts, and coefficients."""

    base_rate: float
    records: dict[str, DataFrame]
    intercept: float
    weights: list[float]

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add a non-null ``risk`` column, computed without using the ``declined`` label."""
        enriched_df, features = _build_features(
            transactions, self.records, self.base_rate
        )
        terms = (weight * feature for weight, feature in zip(self.weights, features))
        log_odds = sum(terms, F.lit(self.intercept))
        return enriched_df.select(
            *transactions.columns, (1 / (1 + F.exp(-log_odds))).alias("risk")
        )


def fit(history: DataFrame) -> DeclineModel:
    """Train the model on all transactions labelled as approved or declined."""
    labelled = history.filter(F.col("declined").isin(0, 1))
    stats_dfs = run_concurrently(
        history.sparkSession,
        [partial(_compute_decline_stats, key, labelled) for key in SMOOTHING_WEIGHTS],
    )
    stats_by_key = dict(zip(SMOOTHING_WEIGHTS, stats_dfs))
    totals = (
        stats_by_key["business_id"].agg(F.sum("payments"), F.sum("declines")).first()
    )
    payments, declines = (total or 0 for total in totals)
    base_rate = (declines + 1) / (payments + 2)
    if declines in (0, payments):
        return DeclineModel(
            base_rate, stats_by_key, math.log(base_rate / (1 - base_rate)), []
        )

    enriched_df, features = _build_features(
        labelled, stats_by_key, base_rate, leave_out_own=True
    )
    cell = F.array(*(F.rint(feature / GRID_STEP) * GRID_STEP for feature in features))
    grid = enriched_df.groupBy(
        cell.alias("cell"), F.col("declined").alias("label")
    ).count()
    grid = materialize(grid.sortWithinPartitions("cell", "label"))
    regression = LogisticRegression(weightCol="count", regParam=1e-3, maxIter=30)
    model = regression.fit(grid.withColumn("features", array_to_vector("cell")))
    # Round for reproducibility: the trailing digits depend on task completion order.
    intercept, *weights = (
        round(float(w), 6) for w in (model.intercept, *model.coefficients)
    )
    return DeclineModel(base_rate, stats_by_key, intercept, weights)


def score_transactions_since(transactions: DataFrame, first_day: date) -> DataFrame:
    """Score transactions on or after ``first_day`` with a model trained on earlier ones."""
    transaction_date = F.to_date("timestamp")
    model = fit(transactions.filter(transaction_date < first_day))
    return model.score(transactions.filter(transaction_date >= first_day)).select(
        "id", "declined", "risk"
    )


def _compute_decline_stats(key: str, labelled: DataFrame) -> DataFrame:
    counts = F.count("*").alias("payments"), F.sum("declined").alias("declines")
    return materialize(labelled.groupBy(key).agg(*counts))


def _build_features(
    df: DataFrame,
    stats_by_key: dict[str, DataFrame],
    base_rate: float,
    leave_out_own: bool = False,
) -> tuple[DataFrame, list[Column]]:
    """Join the decline statistics to ``df`` and return the result with its feature expressions.

    Set ``leave_out_own`` during training to exclude each row from its own statistics (leave-one-out
    encoding), which prevents target leakage.
    """
    features = []
    for key, prior_weight in SMOOTHING_WEIGHTS.items():
        df = df.join(
            stats_by_key[key].toDF(key, f"{key}_payments", f"{key}_declines"),
            key,
            "left",
        )
        payments = F.col(f"{key}_payments")
        declines = F.col(f"{key}_declines")
        if leave_out_own:
            payments = payments - 1
            declines = declines - F.col("declined")
        rate = F.coalesce(
            (declines + prior_weight * base_rate) / (payments + prior_weight),
            F.lit(base_rate),
        )
        features.append(F.log(rate / (1 - rate)))
    is_night = F.when(F.hour("timestamp") < NIGHT_END_HOUR, 1.0).otherwise(0.0)
    log_amount = F.log1p(F.abs(F.col("amount").cast("double")))
    return df, [
        *features,
        is_night,
        F.coalesce(log_amount, F.lit(0.0)),
        log_amount.isNull().cast("double"),
    ]
