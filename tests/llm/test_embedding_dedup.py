import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset
from tests.llm.corpora import find_components, table, with_conflicting_columns
from tillroll.llm import embedding_dedup, queries
from tillroll.llm.embedding_dedup import GraphSearchConfig, find_near_duplicates
from tillroll.llm.vector_clusters import train_codebooks, find_nearest_clusters
from tillroll.llm.vector_graph import (
    Graph,
    build_pruned_edges,
    range_search,
    robust_prune,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_skewed_vectors():
    """Generate random vectors, noisy copies on both sides of the threshold and three dense clusters."""
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(900, 32)))
    noisy = base[:400] + rng.uniform(0.02, 0.1, (400, 1)) * rng.normal(size=(400, 32))
    tight_cluster = base[0] + 0.01 * rng.normal(size=(500, 32))
    loose_cluster = base[2] + rng.uniform(0.02, 0.08, (300, 1)) * rng.normal(
        size=(300, 32)
    )
    duplicates = np.tile(base[1], (200, 1))
    return rng.permutation(
        np.vstack([base, noisy, tight_cluster, loose_cluster, duplicates])
    )


def make_borderline_pairs(n_base, n_pairs):
    """Generate random vectors, then a neighbour at cosine 0.905 for each of the first ``n_pairs``."""
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(n_base, 64)))
    originals = base[:n_pairs]
    orthogonal = rng.normal(size=(n_pairs, 64))
    orthogonal = l2_normalize(
        orthogonal - np.vecdot(orthogonal, originals)[:, None] * originals
    )
    return np.vstack([base, 0.905 * originals + math.sqrt(1 - 0.905**2) * orthogonal])


def run_dedup(spark, vectors, config):
    arrow_table = pa.table(
        {"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}
    )
    return (
        find_near_duplicates(spark.createDataFrame(arrow_table), config)
        .orderBy("vec_id")
        .toPandas()
    )


def brute_force_adjacency(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_robust_prune_drops_occluded_neighbour():
    angles = np.array([0, 0.1, 0.2, -0.3])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    _, targets = robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 0]]), degree=3, alpha=1.2
    )
    assert targets.tolist() == [1, 3]


def test_range_search_results_are_not_limited_by_beam_width():
    points = l2_normalize(make_skewed_vectors()).astype(np.float32)
    sources, targets = build_pruned_edges(points, degree=16, alpha=1.2)
    assert np.bincount(sources).max() <= 16
    cluster_members = np.flatnonzero(brute_force_adjacency(points).sum(axis=1) >= 500)
    graph = Graph.undirected(len(points), sources, targets)
    _, matches = range_search(
        points, graph, points[cluster_members[:1]], 0.9, beam_width=8
    )
    assert set(matches) == set(cluster_members)


def test_small_codebooks_yield_many_clusters_and_colocate_near_duplicates():
    rng = np.random.default_rng(2)
    points = l2_normalize(rng.normal(size=(2000, 16)))
    codebooks = train_codebooks(points, n_clusters=100, max_centroids=8)
    assigned_clusters = find_nearest_clusters(points, codebooks, 4)[:, :1]
    probed_clusters = find_nearest_clusters(
        points + 0.02 * rng.normal(size=points.shape), codebooks, 4
    )
    assert len(codebooks) == 3 and len(np.unique(assigned_clusters)) >= 100
    assert (assigned_clusters == probed_clusters).any(axis=1).mean() > 0.97


@pytest.mark.parametrize(
    "search",
    [
        GraphSearchConfig(shard_size=100),
        GraphSearchConfig(shard_size=100, overlap=1, probes=1, beam_width=2),
    ],
    ids=["split shards", "widened after the audit"],
)
def test_meets_recall_target_without_false_positives(spark, search):
    vectors = make_skewed_vectors()
    embeddings_df = table(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    result = find_near_duplicates(embeddings_df, search).orderBy("vec_id").toPandas()

    adjacency = brute_force_adjacency(vectors)
    n_true = adjacency.sum(axis=1)
    n_found = result.n_links.to_numpy()
    roots = np.array(
        list(
            find_components(
                range(len(vectors)), np.argwhere(adjacency).tolist()
            ).values()
        )
    )
    assert (n_found <= n_true).all() and (roots[result.component_id] == roots).all()
    recall = min(
        n_found.sum() / n_true.sum(), (n_found[n_true > 0] / n_true[n_true > 0]).mean()
    )
    assert recall >= 0.97 and result.audited_recall[0] == pytest.approx(
        recall, abs=0.01
    )
    assert (result.component_id == roots).mean() >= 0.98


def test_dense_cluster_does_not_mask_missed_borderline_pairs(spark):
    dense_cluster = 1 + 0.01 * np.random.default_rng(4).normal(size=(4000, 64))
    vectors = np.vstack([make_borderline_pairs(6000, 100), dense_cluster])
    config = GraphSearchConfig(shard_size=150, overlap=1, probes=2, sample_size=3000)
    result = run_dedup(spark, vectors, config)
    assert (result.component_id[6000:6100] == np.arange(100)).sum() >= 97


def test_recall_audit_samples_until_it_finds_rare_edges(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_enough_probes", lambda *_: 1, raising=False)
    config = GraphSearchConfig(shard_size=200, overlap=1, probes=1, audit_size=200)
    vectors = make_borderline_pairs(1000, 12)
    # Assign the last-sampled IDs to the pairs so that the initial sample has no edges.
    ids = spark.range(len(vectors)).orderBy(F.xxhash64(F.lit(0), "id")).toPandas().id
    result = run_dedup(spark, np.roll(vectors, -12, axis=0)[np.argsort(ids)], config)
    assert result.n_links.sum() == 24 and result.audited_recall[0] == 1


def test_recall_is_unknown_when_partial_audit_finds_no_edges(spark):
    config = GraphSearchConfig(sample_size=100, audit_size=100)
    assert (
        run_dedup(spark, make_borderline_pairs(1000, 0), config)
        .audited_recall.isna()
        .all()
    )


def test_keeps_edge_found_only_from_larger_id(spark, monkeypatch):
    def search_skipping_first_axis_queries(points, graph, query_vectors, *args):
        query_indices, point_indices = range_search(points, graph, query_vectors, *args)
        off_axis_mask = query_vectors[query_indices, 1] != 0
        return query_indices[off_axis_mask], point_indices[off_axis_mask]

    monkeypatch.setattr(
        embedding_dedup, "range_search", search_skipping_first_axis_queries
    )
    vectors = np.array([[1.0, 0], [3, 1], [3, 1], [-1, 0], [0, -1]])
    result = run_dedup(spark, vectors, GraphSearchConfig(min_recall=0))
    assert result.component_id.tolist() == [0, 0, 0, 3, 4]
    assert result.n_links.tolist() == [2, 2, 2, 0, 0]


def test_counts_dense_cluster_edges_without_enumerating_pairs(spark):
    """The cluster has 450 million pairs, far too many to enumerate in a test."""
    noise = ", ".join(f"1 + 0.01 * randn({seed})" for seed in range(0, 800, 100))
    cluster_df = spark.range(30_000).selectExpr(
        "id AS vec_id", f"array({noise}) AS embedding"
    )
    assert to_multiset(
        find_near_duplicates(cluster_df).select("n_links", "component_id")
    ) == {(29_999, 0): 30_000}


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1, None, 0, 0],
        [math.nan, 1, 0, 0],
        [-math.inf, 1, 0, 0],
    ]
    # Cosine similarity to vector 1 is exactly 0.9 for vector 2 and slightly lower for vector 3.
    rows = [(1, [1, 0, 0, 0]), (2, [9, 3, 3, 1]), (3, [9, -3, -3, -1.001]), (4, [1, 0])]
    rows += [
        (5, [0, 0, 1e-300, 0]),
        (6, [0, 0, 1e300, 0]),
        (6, [0, 0, 1e300, 0]),
        (None, [1, 0]),
    ]
    rows += enumerate(invalid_vectors * 2, start=10)
    result = find_near_duplicates(
        with_conflicting_columns(table(spark, EMBEDDING_SCHEMA, rows))
    )
    connected = [(1, 1, 1, True), (2, 1, 1, False), (5, 1, 5, True), (6, 1, 5, False)]
    singletons = [(n, 0, n, True) for n in [3, 4, *range(10, 22)]]
    assert to_multiset(result.drop("audited_recall")) == to_multiset(
        connected + singletons
    )


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    """The last cosine similarity is below 0.9 by a margin too small for single precision."""
    rows = [(1, [1, 0, 0, 0]), (2, [9, 3, 3, 1]), (3, [9, -3, -3, -1 - 2**-23])]
    float_df = table(spark, EMBEDDING_SCHEMA, rows).selectExpr(
        "vec_id", "CAST(embedding AS array<float>)"
    )
    degrees_df = find_near_duplicates(float_df).select("vec_id", "n_links")
    assert to_multiset(degrees_df) == to_multiset([(1, 1), (2, 1), (3, 0)])


def test_duplicate_id_resolves_to_one_valid_vector(spark):
    rows = [
        (1, [1, 0]),
        (1, [0, 1]),
        (1, [math.nan, 1]),
        (1, None),
        (2, [1, 0]),
        (3, [0, 1]),
    ]
    degrees_df = find_near_duplicates(table(spark, EMBEDDING_SCHEMA, rows)).select(
        "vec_id", "n_links"
    )
    assert to_multiset(degrees_df) in (
        to_multiset([(1, 1), (2, 1), (3, 0)]),
        to_multiset([(1, 1), (2, 0), (3, 1)]),
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_handles_empty_input_and_single_distinct_vector(spark, n_rows):
    result = find_near_duplicates(
        table(spark, EMBEDDING_SCHEMA, [(n, [1.0, 2.0]) for n in range(n_rows)])
    )
    assert to_multiset(result) == to_multiset(
        [(n, n_rows - 1, 0, n == 0, 1.0) for n in range(n_rows)]
    )


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    embeddings = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .toPandas()
    )
    result = (
        queries.near_duplicate_embeddings(spark, data_dir).orderBy("vec_id").toPandas()
    )
    assert result.vec_id.tolist() == embeddings.vec_id.tolist()
    adjacency = brute_force_adjacency(np.vstack(embeddings.embedding).astype(float))
    assert (result.n_links == adjacency.sum(axis=1)).all()
