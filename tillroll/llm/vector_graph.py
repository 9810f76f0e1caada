"""Build and range-search a flat proximity graph over one shard of unit vectors.

Pruning and search follow Subramanya et al., "DiskANN" (2019).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import segment_offsets, concat_ranges

_NODE_BATCH_SIZE = 128
_VALUES_PER_BATCH = 2**16


class Graph(NamedTuple):
    """A CSR adjacency list: node n has ``degrees[n]`` ``neighbours``, at offset ``starts[n]``."""

    starts: np.ndarray
    degrees: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def undirected(
        cls, n_nodes: int, sources: np.ndarray, targets: np.ndarray
    ) -> Graph:
        """Build a graph with reverse edges added, so nodes with no incoming edge are reachable."""
        edges = np.unique(
            np.append(sources * n_nodes + targets, targets * n_nodes + sources)
        )
        degrees = np.bincount(edges // n_nodes, minlength=n_nodes)
        return cls(segment_offsets(degrees)[:-1], degrees, edges % n_nodes)


def build_pruned_edges(
    points: np.ndarray, degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most ``degree`` outgoing edges per point, as (sources, targets) sorted by source.

    The candidates are a point's nearest neighbours plus a few random points for long-range edges.
    """
    rng = np.random.default_rng(len(points))
    edges = []
    n_nearest = min(degree + 1, len(points))
    for start in range(0, len(points), _NODE_BATCH_SIZE):
        nodes = np.arange(start, min(start + _NODE_BATCH_SIZE, len(points)))
        nearest = np.argpartition(points[nodes] @ points.T, -n_nearest)[:, -n_nearest:]
        candidates = np.hstack(
            [nearest, rng.integers(len(points), size=(len(nodes), degree))]
        )
        edges.append(robust_prune(points, nodes, candidates, degree, alpha))
    return tuple(np.concatenate(arrays) for arrays in zip(*edges))


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Select candidates nearest first, pruning those ``alpha`` times closer to a selected one."""
    node_dists = _squared_distance(
        np.einsum("ncd,nd->nc", points[candidates], points[nodes])
    )
    order = np.argsort(node_dists, axis=1)
    candidates, node_dists = (
        np.take_along_axis(x, order, axis=1) for x in (candidates, node_dists)
    )
    vectors = points[candidates]
    pairwise_dists = _squared_distance(vectors @ vectors.transpose(0, 2, 1))

    available = candidates != nodes[:, None]
    selected = np.zeros(candidates.shape, bool)
    for rank in range(candidates.shape[1]):
        selected[:, rank] = available[:, rank] & (selected.sum(axis=1) < degree)
        available &= ~(
            selected[:, [rank]] & (alpha**2 * pairwise_dists[:, rank] <= node_dists)
        )
    return np.repeat(nodes, selected.sum(axis=1)), candidates[selected]


def range_search(
    points: np.ndarray,
    graph: Graph,
    queries: np.ndarray,
    min_cosine: float,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-range (query, point) pairs found by a greedy beam search from the medoid.

    Each query expands its best unexplored point as long as that point is among the ``beam_width``
    best seen so far. In-range points are always expanded and do not count towards the beam, so the
    search widens with the number of results and does not cap them.
    """
    query_ids = np.arange(len(queries))
    shape = (len(queries), len(points))
    visited = np.zeros(shape, bool)
    frontier = np.full(shape, -np.inf, np.float32)
    beam = np.full((len(queries), beam_width), -np.inf, np.float32)
    medoid = (points @ points.mean(axis=0)).argmax()
    query = query_ids
    point = np.full(len(queries), medoid)
    matches = []
    while True:
        visited[query, point] = True
        cosine = paired_dots(queries, query, points, point)
        in_range = cosine >= min_cosine
        matches.append((query[in_range], point[in_range]))
        frontier[query, point] = np.where(in_range, -np.inf, cosine)

        best = frontier.argmax(axis=1)
        worst = beam.argmin(axis=1)
        active = np.flatnonzero(frontier[query_ids, best] > beam[query_ids, worst])
        beam[active, worst[active]] = frontier[active, best[active]]
        frontier[active, best[active]] = -np.inf

        query = np.append(query[in_range], active)
        point = np.append(point[in_range], best[active])
        if not len(query):
            return tuple(np.concatenate(arrays) for arrays in zip(*matches))
        reached = np.zeros(shape, bool)
        degrees = graph.degrees[point]
        neighbours = graph.neighbours[concat_ranges(graph.starts[point], degrees)]
        reached[query.repeat(degrees), neighbours] = True
        query, point = np.divmod(np.flatnonzero(reached > visited), len(points))


def paired_dots(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot products of the given row pairs, in batches that fit the CPU cache."""
    dots = np.empty(len(left_rows), left.dtype)
    batch_size = max(1, _VALUES_PER_BATCH // left.shape[1])
    for start in range(0, len(dots), batch_size):
        batch = slice(start, start + batch_size)
        pairs = left.take(left_rows[batch], axis=0), right.take(
            right_rows[batch], axis=0
        )
        dots[batch] = np.einsum("nd,nd->n", *pairs)
    return dots


def _squared_distance(cosine: np.ndarray) -> np.ndarray:
    """Return the squared distance, clamped above zero so near-duplicates don't prune each other."""
    return np.maximum(2 - 2 * cosine, 1e-5)
