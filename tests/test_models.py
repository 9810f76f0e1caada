"""Tests for model quality on holdout data and output validity on dirty or missing data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, connect_duckdb, make_input_df, collect_tuples
from tillroll.definitions import expand_includes
from tillroll.models import decline_risk, forecast, queries, recommendations, segments
from tillroll.sources.inputs import Dataset

parametrize_datasets = pytest.mark.parametrize("kind", ["awkward", "empty"])


def run_duckdb_query(dataset_dir, sql: str) -> list[tuple]:
    with connect_duckdb(dataset_dir) as connection:
        return connection.sql(expand_includes(sql)).fetchall()


# Decline risk


@pytest.mark.parametrize(("kind", "least"), [("typical", 0.6), ("large", 0.72)])
def test_risk_scores_meet_minimum_auc_and_match_decline_rate(
    spark, datasets, kind, least
):
    scores_pdf = queries.decline_risk_scores(spark, datasets[kind]).toPandas().dropna()
    declined_ranks = scores_pdf.risk.rank()[scores_pdf.declined == 1]
    declined_count = len(declined_ranks)
    approved_count = len(scores_pdf) - len(declined_ranks)
    auc = (declined_ranks.sum() - declined_count * (declined_count + 1) / 2) / (
        declined_count * approved_count
    )
    assert auc >= least
    assert scores_pdf.risk.mean() == pytest.approx(scores_pdf.declined.mean(), abs=0.02)


@parametrize_datasets
def test_every_holdout_payment_has_valid_probability(spark, datasets, kind):
    scored_rows = queries.decline_risk_scores(spark, datasets[kind]).collect()
    holdout_sql = (
        "SELECT id, declined FROM ledger_transactions WHERE year(timestamp) >= 2024"
    )
    assert to_multiset([row[:2] for row in scored_rows]) == to_multiset(
        run_duckdb_query(datasets[kind], holdout_sql)
    )
    assert all(0 < row.risk < 1 for row in scored_rows)


def test_holdout_labels_do_not_leak_into_risk_scores(spark, datasets):
    payments_df = Dataset(spark, datasets["awkward"])["ledger_transactions"]
    relabelled_df = payments_df.withColumn(
        "declined", F.expr("if(year(timestamp) < 2024, declined, 1)")
    )
    original_scores, relabelled_scores = (
        dict(
            decline_risk.score_transactions_since(df, date(2024, 1, 1))
            .select("id", "risk")
            .collect()
        )
        for df in (payments_df, relabelled_df)
    )
    assert relabelled_scores == pytest.approx(original_scores, abs=1e-9)


def test_training_without_declines_gives_constant_low_risk(spark):
    payments_df = make_input_df(
        spark, "ledger_transactions", *({"id": str(n), "declined": 0} for n in range(8))
    )
    assert (
        collect_tuples(decline_risk.fit(payments_df).score(payments_df).select("risk"))
        == [(pytest.approx(0.1),)] * 8
    )


# Segments


@pytest.mark.parametrize("kind", ["typical", "large"])
def test_segments_have_low_inertia_and_are_ordered_by_spend(spark, datasets, kind):
    buyers_pdf = (
        queries.customer_segments(spark, datasets[kind]).toPandas().astype(float)
    )
    log_features = np.log1p(buyers_pdf[list(segments.RFM_FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_squared_distances = squared_distances[
        np.arange(len(buyers_pdf)), buyers_pdf.segment.astype(int) - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert buyers_pdf.groupby("segment").total_spent.mean().is_monotonic_increasing
    assert np.mean(assigned_squared_distances <= squared_distances.min(axis=1)) >= 0.97
    assert assigned_squared_distances.sum() <= 0.3 * scaled_features.size


@parametrize_datasets
def test_every_buyer_has_segment_and_rfm_features(spark, datasets, kind):
    rfm_sql = """
        SELECT user_id, count(*), sum(amount), max(max(day)) OVER () - max(day)
        FROM (SELECT *, CAST(timestamp AS DATE) AS day FROM ledger_transactions)
        WHERE declined = 0 AND amount > 0 AND user_id IS NOT NULL AND day IS NOT NULL
        GROUP BY user_id
    """
    buyers_df = queries.customer_segments(spark, datasets[kind])
    assert to_multiset(
        buyers_df.where("segment BETWEEN 1 AND 5").drop("segment")
    ) == to_multiset(run_duckdb_query(datasets[kind], rfm_sql))


@pytest.mark.parametrize(
    ("amounts", "expected"), [([5, 5], [1, 1]), ([9, 5, 9], [2, 1, 2])]
)
def test_buyers_with_identical_features_share_a_segment(spark, amounts, expected):
    common_fields = {"declined": 0, "timestamp": datetime(2024, 1, 1)}
    rows = (
        {"id": str(n), "user_id": n, "amount": D(amount), **common_fields}
        for n, amount in enumerate(amounts)
    )
    buyers_df = segments.segment_buyers(
        make_input_df(spark, "ledger_transactions", *rows)
    )
    assert [row.segment for row in sorted(buyers_df.collect())] == expected


# Forecast

SALES_SQL = """
    SELECT country, CAST(timestamp AS DATE) AS day, sum(amount)
    FROM ${approved_sales}
    WHERE country IS NOT NULL AND day IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
"""
FIRST_DAY = date(2024, 10, 1)


def test_forecast_outperforms_country_mean_baseline(spark, datasets):
    history = [
        row
        for row in run_duckdb_query(datasets["large"], SALES_SQL)
        if row[1] < FIRST_DAY
    ]
    history_days = (FIRST_DAY - min(day for _, day, _ in history)).days
    baseline = Counter()
    for country, _, total in history:
        baseline[country] += float(total) / history_days

    rows = collect_tuples(queries.country_sales_forecast(spark, datasets["large"]))
    forecast_sse = sum(
        (float(actual) - predicted) ** 2 for _, _, actual, predicted in rows
    )
    baseline_sse = sum(
        (float(actual) - baseline[country]) ** 2 for country, _, actual, _ in rows
    )
    assert forecast_sse <= 0.6 * baseline_sse


@parametrize_datasets
def test_forecast_covers_every_country_and_day(spark, datasets, kind):
    totals = {
        (country, day): total
        for country, day, total in run_duckdb_query(datasets[kind], SALES_SQL)
    }
    expected = [
        (country, day, totals.get((country, day), 0))
        for country in {country for country, day in totals if day < FIRST_DAY}
        for day in (date(2024, 10, day_of_month) for day_of_month in range(1, 29))
    ]
    rows = collect_tuples(queries.country_sales_forecast(spark, datasets[kind]))
    assert to_multiset([row[:3] for row in rows]) == to_multiset(expected)
    assert all(math.isfinite(row[3]) for row in rows)


def test_holdout_sales_do_not_leak_into_forecast(spark, datasets):
    dataset = Dataset(spark, datasets["typical"])
    payments_df = dataset["ledger_transactions"]
    companies_df = dataset["ledger_companies"]
    full_data_forecast, history_only_forecast = (
        {
            row[:2]: row[3]
            for row in collect_tuples(
                forecast.forecast_by_country(df, companies_df, FIRST_DAY)
            )
        }
        for df in (payments_df, payments_df.where(F.to_date("timestamp") < FIRST_DAY))
    )
    assert history_only_forecast == pytest.approx(full_data_forecast)


# Recommendations


def get_purchase_split(dataset_dir) -> tuple[dict, dict]:
    """Split each user's purchased products into training (before 2024) and holdout (2024 onwards)."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    purchases_sql = """
        SELECT user_id, entry, year(timestamp)
        FROM ${basket_pieces(ledger_transactions)}
        WHERE declined = 0 AND COLUMNS(['user_id', 'entry', 'timestamp']) IS NOT NULL
    """
    for user, product, year in run_duckdb_query(dataset_dir, purchases_sql):
        (train if year < 2024 else holdout)[user].add(product)
    return train, holdout


def test_recommendations_outperform_popularity_baseline(spark, datasets):
    train, holdout = get_purchase_split(datasets["large"])
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[user].intersection(
                [product for product in popular_products if product not in purchased][
                    :5
                ]
            )
        )
        for user, purchased in train.items()
    )
    recommended = collect_tuples(
        queries.product_recommendations(spark, datasets["large"])
    )
    assert (
        sum(product in holdout[user] for user, _, product in recommended)
        > 1.2 * baseline_hits
    )


@pytest.mark.parametrize("kind", ["typical", "awkward", "empty"])
def test_recommends_up_to_five_unpurchased_products_per_buyer(spark, datasets, kind):
    train, _ = get_purchase_split(datasets[kind])
    sold_products = set().union(*train.values())
    recommended_by_user = defaultdict(dict)
    for user, rank, product in collect_tuples(
        queries.product_recommendations(spark, datasets[kind])
    ):
        assert rank not in recommended_by_user[user]
        recommended_by_user[user][rank] = product

    assert recommended_by_user.keys() <= train.keys()
    for user, purchased in train.items():
        expected_count = min(5, len(sold_products - purchased))
        assert sorted(recommended_by_user[user]) == list(range(1, expected_count + 1))
        assert (
            len(set(recommended_by_user[user].values()) & (sold_products - purchased))
            == expected_count
        )


def test_recommendations_rank_co_purchased_products_above_popular_ones(spark):
    baskets = ["1,2,3"] * 30 + ["7,8"] * 10 + ["7"]
    rows = (
        {"id": str(user), "user_id": user, "declined": 0, "product_ids": basket}
        for user, basket in enumerate(baskets)
    )
    recommended_df = recommendations.recommend_products(
        make_input_df(spark, "ledger_transactions", *rows), k=1
    )
    assert collect_tuples(recommended_df.where("user_id = 40")) == [(40, 1, 8)]
