"""Scalable nearest-cluster assignment using residual vector quantization.

A cluster's centroid is the sum of one centroid from each of a few small codebooks, each fitted by
k-means to the residuals of the previous ones. Three codebooks of 256 centroids encode 16 million
clusters, so the model sent to tasks grows only logarithmically with the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

MAX_CENTROIDS = 256

_LLOYD_STEPS = 8


def train_codebooks(
    sample: np.ndarray,
    n_clusters: int,
    min_distance: float = 0.0,
    seed: int = 0,
    max_centroids: int = MAX_CENTROIDS,
) -> list[np.ndarray]:
    """Train codebooks for about ``n_clusters`` clusters from a sample with one vector per row.

    Initial centroids are at least ``min_distance`` apart, so a dense group of any size isn't split.
    """
    n_codebooks = max(1, math.ceil(math.log(n_clusters, max_centroids)))
    rng = np.random.default_rng(seed)
    codebooks = []
    k = math.ceil(n_clusters ** (1 / n_codebooks))
    for _ in range(n_codebooks):
        codebooks.append(_fit_k_means(sample, k, min_distance, rng))
        sample = (
            sample
            - codebooks[-1][_centroid_distances(sample, codebooks[-1]).argmin(axis=1)]
        )
    return codebooks


def find_nearest_clusters(
    points: np.ndarray, codebooks: Sequence[np.ndarray], n: int
) -> np.ndarray:
    """Return up to ``n`` cluster ids for each point, nearest first."""
    rows = np.arange(len(points))[:, None]
    cluster_ids = np.zeros((len(points), 1), np.int64)
    residuals = points[:, None, :]
    for centroids in codebooks:
        distances = _centroid_distances(residuals, centroids).reshape(len(points), -1)
        parents, codes = np.divmod(np.argsort(distances, axis=1)[:, :n], len(centroids))
        cluster_ids = cluster_ids[rows, parents] * len(centroids) + codes
        residuals = residuals[rows, parents] - centroids[codes]
    return cluster_ids


def get_cluster_centroids(
    cluster_ids: np.ndarray, codebooks: Sequence[np.ndarray]
) -> np.ndarray:
    """Reconstruct the centroids of the given clusters from the codebooks."""
    codes = np.unravel_index(cluster_ids, [len(centroids) for centroids in codebooks])
    return np.sum(
        [centroids[i] for centroids, i in zip(codebooks, codes)], axis=0, dtype=float
    )


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=-1, keepdims=True) + (centroids**2).sum(
        axis=-1
    )
    return squared_norms - 2 * points @ centroids.T


def _fit_k_means(
    points: np.ndarray, k: int, min_distance: float, rng: np.random.Generator
) -> np.ndarray:
    seeds = []
    sq_distances = np.full(len(points), 4.0)
    while len(seeds) < k and sq_distances.any():
        seeds.append(
            points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(sq_distances, ((points - seeds[-1]) ** 2).sum(axis=1))
        sq_distances[sq_distances < min_distance**2] = 0
    centroids = np.array(seeds)
    for _ in range(_LLOYD_STEPS):
        labels = _centroid_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids
