"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import money_sum
from tillroll.reports.filters import filter_approved
from tillroll.sources.scratch import materialize

RFM_FEATURES = ("purchase_count", "total_spent", "recency_days")
# Cell width in standard deviations. Buyers in the same cell are fitted as one weighted point, so
# the cost per iteration does not depend on the number of buyers.
GRID_CELL_WIDTH = 0.05


def compute_rfm_features(transactions: DataFrame) -> DataFrame:
    """Compute each user's approved purchase count, total spend and recency.

    Recency is the number of days from the user's last purchase to the latest purchase by any user.
    """
    purchases = (
        filter_approved(transactions)
        .filter("amount > 0")
        .dropna(subset=["user_id", "timestamp"])
    )
    buyers = materialize(
        purchases.groupBy("user_id").agg(
            F.count("*").alias("purchase_count"),
            money_sum("amount").alias("total_spent"),
            F.to_date(F.max("timestamp")).alias("last_day"),
        )
    )
    reference_date = F.lit(buyers.agg(F.max("last_day")).first()[0]).cast("date")
    return buyers.withColumn(
        "recency_days", F.datediff(reference_date, "last_day")
    ).drop("last_day")


def segment_buyers(
    transactions: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each buyer's RFM features and ``segment``, numbered from 1 by ascending mean spend."""
    buyers = compute_rfm_features(transactions)
    if buyers.isEmpty():
        return buyers.withColumn("segment", F.lit(1))
    features = _standardize_features(buyers)
    distances = [
        sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, centroid)
        )
        for centroid in _fit_centroids(buyers, features, num_segments, seed)
    ]
    indexed_distances = (
        F.struct(distance, F.lit(index)) for index, distance in enumerate(distances)
    )
    clustered = buyers.withColumn(
        "cluster", F.array_min(F.array(*indexed_distances))["col2"]
    )

    mean_spend = (
        clustered.groupBy("cluster").agg(F.avg("total_spent").alias("mean")).collect()
    )
    clusters_by_spend = F.lit(
        [
            cluster
            for _, cluster in sorted((row.mean, row.cluster) for row in mean_spend)
        ]
    )
    segment = F.array_position(clusters_by_spend, F.col("cluster")).cast("int")
    return clustered.select(*buyers.columns, segment.alias("segment"))


def _standardize_features(buyers: DataFrame) -> list[Column]:
    """Log-transform the features and scale to zero mean and unit variance, or to 0 if constant."""
    log_features = [F.log1p(F.col(name).cast("double")) for name in RFM_FEATURES]
    moments = buyers.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments)
    ]


def _fit_centroids(
    buyers: DataFrame, features: list[Column], num_clusters: int, seed: int
) -> list[list[float]]:
    cell_cols = [
        F.floor(feature / GRID_CELL_WIDTH).alias(f"cell_{name}")
        for feature, name in zip(features, RFM_FEATURES)
    ]
    grid = buyers.groupBy(*cell_cols).agg(
        array_to_vector(F.array(*map(F.avg, features))).alias("features"),
        F.count("*").alias("buyers"),
    )
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters,
        weightCol="buyers",
        maxIter=100,
        tol=1e-2,
        seed=seed,
        solver="row",
    )
    model = k_means.fit(
        materialize(grid.sortWithinPartitions(*grid.columns[: len(cell_cols)]))
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]
