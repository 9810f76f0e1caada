"""Product recommendations using cluster-based collaborative filtering.

Buyers are clustered by purchase history. Each cluster is seeded with one best seller and refined by
reassigning every buyer to the cluster that maximizes the likelihood of their purchases. Buyers are
then recommended their cluster's top products that they have not bought. The cost is linear in the
number of purchases: no user-user or item-item pairs are computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.baskets import basket_entries
from tillroll.operators.combine import join_aggregate
from tillroll.reports.filters import filter_approved
from tillroll.sources.scratch import materialize

# Average pseudo-count per product added to each cluster, so small clusters are smoothed toward
# overall popularity.
PRIOR_PURCHASES_PER_PRODUCT = 2


def build_purchase_history(transactions: DataFrame) -> DataFrame:
    """Collect each user's ``products`` and purchase counts (``times``) from approved transactions.

    Both arrays are bounded by the catalogue size, regardless of the user's transaction count.
    """
    return (
        filter_approved(transactions)
        .filter(F.col("user_id").isNotNull())
        .select(
            "user_id",
            F.explode(basket_entries(F.col("product_ids"))).alias("product_id"),
        )
        .groupBy("user_id", "product_id")
        .count()
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("product_id", "count")).alias("shelf"))
        .selectExpr("user_id", "shelf.product_id AS products", "shelf.count AS times")
    )


def recommend_products(
    history: DataFrame, k: int = 5, num_clusters: int = 64, num_iterations: int = 1
) -> DataFrame:
    """Return each buyer's top ``k`` products among those that only other buyers have purchased."""
    assignments = _initialize_clusters(
        materialize(build_purchase_history(history)), num_clusters
    )
    for _ in range(num_iterations):
        assignments = materialize(
            _assign_clusters(
                assignments,
                _compute_log_likelihoods(assignments, num_clusters),
                num_clusters,
            )
        )

    # Each window partition has one row per product, regardless of the number of purchases.
    rank_window = Window.partitionBy("taste").orderBy(
        F.desc("likelihood"), "product_id"
    )
    rankings = materialize(
        _compute_log_likelihoods(assignments, num_clusters)
        .select("product_id", F.posexplode("likelihoods").alias("taste", "likelihood"))
        .select("taste", "product_id", F.row_number().over(rank_window).alias("place"))
    )
    # For a buyer with n products, the cluster's top n + k include at least k they have not bought.
    candidate_ranks = F.array_except(
        F.sequence(F.lit(1), F.size("taken") + k), F.col("taken")
    )
    return (
        _explode_user_products(assignments)
        .join(rankings, ["taste", "product_id"])
        .groupBy("user_id", "taste")
        .agg(F.collect_list("place").alias("taken"))
        .select(
            "user_id",
            "taste",
            F.posexplode(F.slice(candidate_ranks, 1, k)).alias("index", "place"),
        )
        .join(rankings, ["taste", "place"])
        .select("user_id", (F.col("index") + 1).alias("suggestion_rank"), "product_id")
    )


def _explode_user_products(assignments: DataFrame) -> DataFrame:
    return assignments.select(
        "user_id", "taste", F.explode("products").alias("product_id")
    )


def _initialize_clusters(buyers: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each buyer to the cluster of the best seller they buy most often.

    Ties go to the less popular product, which is more informative.
    """
    popularity = buyers.select(F.explode("products").alias("id")).groupBy("id").count()
    best_sellers = [
        row.id for row in popularity.orderBy(F.desc("count"), "id").take(num_clusters)
    ]

    def score_product(product_id: Column, purchase_count: Column) -> Column:
        rank = F.array_position(F.lit(best_sellers).cast("array<bigint>"), product_id)
        return F.when(rank > 0, purchase_count * num_clusters + rank - 1).otherwise(0)

    max_score = F.array_max(F.zip_with("products", "times", score_product))
    return buyers.select(
        "user_id", "products", (max_score % num_clusters).cast("int").alias("taste")
    )


def _compute_log_likelihoods(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Compute the log of each product's smoothed purchase share per cluster, as ``likelihoods``."""
    counts = materialize(
        _explode_user_products(assignments).groupBy("product_id", "taste").count()
    )
    cluster_totals = dict(counts.groupBy("taste").sum("count").collect())
    prior_weight = (
        PRIOR_PURCHASES_PER_PRODUCT * counts.select("product_id").distinct().count()
    )
    pseudo_count = F.col("buyers") * (
        prior_weight / max(sum(cluster_totals.values()), 1)
    )

    def log_likelihood(cluster_total: Column, cluster_id: Column) -> Column:
        buyer_count = F.coalesce(F.try_element_at("by_taste", cluster_id), F.lit(0))
        return F.log((buyer_count + pseudo_count) / (cluster_total + prior_weight))

    totals_array = F.lit(
        [float(cluster_totals.get(cluster_id, 0)) for cluster_id in range(num_clusters)]
    )
    return (
        counts.groupBy("product_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("taste", "count"))).alias(
                "by_taste"
            ),
            F.sum("count").alias("buyers"),
        )
        .select(
            "product_id", F.transform(totals_array, log_likelihood).alias("likelihoods")
        )
    )


def _assign_clusters(
    assignments: DataFrame, log_likelihoods: DataFrame, num_clusters: int
) -> DataFrame:
    cluster_scores = F.array(
        *(
            F.expr(f"sum(likelihoods[{cluster_id}])")
            for cluster_id in range(num_clusters)
        )
    )
    best_cluster = F.array_position("fits", F.array_max("fits")).cast("int") - 1
    return (
        join_aggregate(
            _explode_user_products(assignments), log_likelihoods, "product_id"
        )
        .groupBy("user_id")
        .agg(cluster_scores.alias("fits"))
        .select("user_id", best_cluster.alias("taste"))
        .join(assignments.drop("taste"), "user_id")
    )
