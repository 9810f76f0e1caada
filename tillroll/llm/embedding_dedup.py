"""Find near-duplicate embeddings using robust-pruned graphs over overlapping cluster shards.

1. Deduplicate identical vectors by a 128-bit hash, leaving one node with a copy count.
2. Assign each node to the shards of its nearest clusters. Hash-partition oversized shards.
3. Build a pruned graph per shard, then merge each node's adjacency lists.
4. For each node, search its nearest shards from their medoids, following all merged edges within
   the shard, and verify the candidates in double precision. Tasks return counts and a spanning
   forest, never pairs. Every verified pair is unioned, but counted only in its canonical shard.
5. Sample nodes and compare them against all others until enough have ground-truth links. If recall
   on those links is too low, retry the search with more probes and a wider beam.

Links right at the threshold are the hardest to find, and may be too rare to appear in an audit.
The search is therefore calibrated on synthetic queries at that cosine similarity: the probe count
grows until they share a shard with their source vectors, and each tile widens its beam until they
retrieve those vectors. Synthetic queries are excluded from the result.

A dense group of near-duplicates pulls a cluster's centroid towards it. The nodes within half the
threshold angle of a centroid form its *core*. By the triangle inequality they are all linked, so
their links are counted without a search. The core is indexed as a separate shard, which only nodes
outside it query.

Copy counts, cluster assignments, edges and results are computed on ids. Each vector is shuffled
twice to join with them, then once per shard that indexes it and once per tile that includes it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import segment_offsets, segment_ids
from tillroll.llm.shuffled_order import top_n_by_hash
from tillroll.llm.steps import steps
from tillroll.llm.vector_clusters import (
    get_cluster_centroids,
    train_codebooks,
    find_nearest_clusters,
)
from tillroll.llm.vector_graph import (
    Graph,
    paired_dots,
    build_pruned_edges,
    range_search,
)
from tillroll.operators.combine import join_aggregate
from tillroll.operators.components import find_connected_components
from tillroll.sources.scratch import Materializer, materialize

_EDGES_SCHEMA = "shard long, part long, n_waves long, node long, edges array<long>"
_SEARCH_RESULT_SCHEMA = "node long, root long, n_links long, n_seen long"
_TILE_KEYS = ["shard", "part", "wave"]
_MAX_SEARCHES = 6
_SYNTHETIC_QUERIES_PER_TILE = 256
_QUERY_BATCH_SIZE = 64
_QUERIES_PER_MEMBER = 4
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class GraphSearchConfig:
    """Settings for the near-duplicate graph search.

    Vectors are linked when their cosine similarity is at least ``threshold``. The other settings
    trade runtime against recall.

    Each vector is indexed in ``overlap`` shards of at most about ``shard_size`` vectors, and
    clusters are trained on ``sample_size`` vectors. The search starts with ``probes`` shards and
    ``beam_width``, and widens until it reaches ``min_recall`` on the synthetic and audited links.

    The audit samples blocks of about ``audit_size`` vectors until ``audit_linked`` vectors have
    links outside their core, or it has covered ``audit_share`` of all vectors and at least about
    ``sample_size``.
    """

    threshold: float = 0.9
    shard_size: int = 2048
    overlap: int = 2
    probes: int = 4
    degree: int = 24
    alpha: float = 1.2
    beam_width: int = 12
    sample_size: int = 16_384
    audit_size: int = 2048
    min_recall: float = 0.97
    seed: int = 0
    audit_linked: int = 300
    audit_share: float = 0.05

    def __post_init__(self) -> None:
        if not 1 <= self.overlap <= self.probes:
            raise ValueError(
                "A vector must be indexed somewhere, and search its own shards"
            )

    @property
    def core_angle(self) -> float:
        """The angular radius around any direction within which all vectors are pairwise linked."""
        return math.acos(self.threshold) / 2

    @property
    def step_recall(self) -> float:
        """The recall that routing and graph search must each reach, since a link needs both."""
        return math.sqrt(self.min_recall)


def find_near_duplicates(
    embeddings: DataFrame, config: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Return each vector's ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall``.
    ``component_id`` is the smallest id in the component, and that vector is the one kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different lengths are never linked. Rows are deduplicated by id, keeping the valid
    vector with the greatest hash. Rows with a null id are dropped, other columns are ignored, and
    empty input yields no rows. Raise ``RuntimeError`` if even the widest search misses
    ``min_recall``.

    ``audited_recall`` is the fraction of audited links found, excluding links between exact
    duplicates or within a core, which cannot be missed. If the audit has no links to check, it is
    null, unless every vector was audited, in which case nothing was missed and it is 1.
    """
    fingerprinted = _with_fingerprint(embeddings)
    with steps(embeddings.sparkSession) as store:
        ids = store(
            fingerprinted.groupBy("vec_id").agg(
                F.max("fingerprint").alias("fingerprint")
            )
        )
        duplicate_groups = store(
            ids.dropna()
            .groupBy("fingerprint")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        join_keys = ["node", "fingerprint"]
        representatives = fingerprinted.withColumnRenamed("vec_id", "node").join(
            duplicate_groups, join_keys
        )
        nodes = store(representatives.dropDuplicates(join_keys).drop("fingerprint"))

        results, recall = _search_with_recall_audit(nodes, config, store)
        enriched_groups = duplicate_groups.join(
            _count_links(results), "node", "left"
        ).join(
            find_connected_components(results.select("node", "root")), "node", "left"
        )
        n_exact_duplicates = F.coalesce(F.col("copies") - 1, F.lit(0))
        component = F.coalesce("root", "node", "vec_id")
        return materialize(
            ids.join(enriched_groups, "fingerprint", "left").select(
                "vec_id",
                (F.coalesce("n_links", F.lit(0)) + n_exact_duplicates).alias("n_links"),
                component.alias("component_id"),
                (component == F.col("vec_id")).alias("kept"),
                F.lit(recall).cast("double").alias("audited_recall"),
            )
        )


class _VectorMatrix:
    """A vector column as a dense matrix, zero-padded to ``width``."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, width: int) -> None:
        self.lengths = pc.list_value_length(column).to_numpy()
        values = np.zeros((len(column), width))
        values[np.arange(width) < self.lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.values, axis=1)
        self.directions = (self.values / self.norms[:, None]).astype(np.float32)


class _ClusterAssignments:
    """The clusters that each row of a tile probes and is indexed in. Rows must be sorted by node."""

    def __init__(self, tile: pa.Table, overlap: int) -> None:
        self._ranks = tile["rank"].to_numpy()
        self._searched = (
            pc.list_flatten(tile["clusters"]).to_numpy().reshape(len(tile), -1)
        )
        self._homes = self._searched[:, :overlap].copy()
        self._homes[tile["is_core"].to_numpy(), 1:] = -1

    def meet(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether either row of each pair probes a cluster that indexes the other."""
        return (self._visits(a, b) | self._visits(b, a)).any(axis=1)

    def meet_first_here(self, query: np.ndarray, member: np.ndarray) -> np.ndarray:
        """Return whether this is each pair's canonical occurrence, so it is counted only once.

        That occurrence is in the first cluster that indexes the higher node id and is probed by the
        lower one or, failing that, the first that indexes the lower and is probed by the higher.
        """
        is_first = self._visits(query, member).argmax(axis=1) == self._ranks[member]
        return is_first & ((query < member) | ~self._visits(member, query).any(axis=1))

    def _visits(self, query: np.ndarray, host: np.ndarray) -> np.ndarray:
        index_clusters = self._homes[host]
        return np.any(
            [index_clusters == cluster[query, None] for cluster in self._searched.T],
            axis=0,
        )


def _with_fingerprint(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``vector`` and a ``fingerprint`` that is null for invalid vectors.

    Single-precision vectors are shuffled as is; tasks upcast them losslessly.
    """
    vector = F.col("embedding")
    if dict(embeddings.dtypes)["embedding"] != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    fingerprint = F.array(*(F.xxhash64(F.lit(salt), vector) for salt in range(2)))
    return embeddings.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.when(is_valid, fingerprint).alias("fingerprint"),
    ).dropna(subset="vec_id")


def _count_links(results: DataFrame) -> DataFrame:
    return results.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _search_with_recall_audit(
    nodes: DataFrame, config: GraphSearchConfig, store: Materializer
) -> tuple[DataFrame, float | None]:
    """Search for links, retrying on low recall, and return the results and the audited recall.

    Each result row has a ``node``, a partial ``n_links`` count and a ``root`` connected to it.
    """
    n_nodes, width = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_nodes:
        return nodes.selectExpr("node", "node AS root", "copies AS n_links"), 1.0
    n_samples = config.sample_size + config.audit_size
    sample = top_n_by_hash(nodes, n_samples, _draw(config), ["node"]).toArrow()[
        "vector"
    ]
    # Cluster sizes are skewed; targeting half the shard size keeps most of them in one partition.
    n_clusters = math.ceil(2 * n_nodes * config.overlap / config.shard_size)
    points = _VectorMatrix(sample[: config.sample_size], width).directions
    codebooks = train_codebooks(points, n_clusters, config.core_angle, config.seed)
    # Training vectors lie closer to the centroids and would underestimate the probes needed.
    held_out = _VectorMatrix(sample[-config.audit_size :], width)
    config = replace(config, probes=_enough_probes(held_out, codebooks, config))

    ground_truth = None
    for _ in range(_MAX_SEARCHES):
        assignments = store(_assign_clusters(nodes, codebooks, config, width))
        core_links = store(_count_links_in_cores(assignments))
        if ground_truth is None:
            ground_truth, all_audited = _sample_ground_truth(
                nodes, n_nodes, core_links, config, width
            )
        sharded_nodes = store(nodes.join(_visits(assignments, config, store), "node"))
        adjacency = store(_build_merged_adjacency(sharded_nodes, config, width))
        results = _correct_link_counts(
            store(_search(sharded_nodes, adjacency, config, width)), store
        )
        recall = _compute_recall(ground_truth, results, core_links)
        if recall is None:
            return results.union(core_links), 1.0 if all_audited else None
        if recall >= config.min_recall:
            return results.union(core_links), recall
        config = replace(
            config, probes=2 * config.probes, beam_width=2 * config.beam_width
        )
    raise RuntimeError(f"The search found only {recall:.1%} of the audited links")


def _draw(config: GraphSearchConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "node")


def _make_synthetic_queries(
    vectors: _VectorMatrix, rows: np.ndarray, config: GraphSearchConfig
) -> np.ndarray:
    """Generate a unit vector at the threshold cosine similarity to each of ``rows``.

    Each source vector is rotated along the difference of two random input vectors, since rotating
    out of the subspace spanned by the data would affect neither routing nor graph traversal.
    """
    rng = np.random.default_rng(config.seed)
    points = vectors.directions[rows]
    tangents = np.subtract(*rng.choice(vectors.directions, (2, len(rows))))
    tangents = tangents + _ROUNDING_TOLERANCE * rng.normal(size=points.shape)
    tangents *= np.arange(points.shape[1]) < vectors.lengths[rows, None]
    tangents -= np.vecdot(tangents, points)[:, None] * points
    tangents /= np.maximum(
        np.linalg.norm(tangents, axis=1, keepdims=True), np.finfo(float).tiny
    )
    rotated = config.threshold * points + math.sqrt(1 - config.threshold**2) * tangents
    return rotated.astype(np.float32)


def _enough_probes(
    sample: _VectorMatrix, codebooks: list[np.ndarray], config: GraphSearchConfig
) -> int:
    """Increase the probe count until enough synthetic queries share a shard with their sources."""
    n_rows, width = sample.values.shape
    pairs = np.arange(config.audit_size)
    rows = pairs % n_rows
    endpoints = np.vstack(
        [sample.directions[rows], _make_synthetic_queries(sample, rows, config)]
    )
    vectors = [
        endpoint[:length]
        for endpoint, length in zip(endpoints, np.tile(sample.lengths[rows], 2))
    ]
    blocks = list(_iter_blocks([pa.record_batch({"vector": vectors})]))

    while config.probes < math.prod(map(len, codebooks)):
        assignments = pa.concat_tables(
            pa.table(
                _assign_block_clusters(block, codebooks, config, width)
                | {"rank": np.zeros(len(block), int)}
            )
            for block in blocks
        )
        is_colocated = _ClusterAssignments(assignments, config.overlap).meet(
            pairs, pairs + len(pairs)
        )
        if is_colocated.mean() >= config.step_recall:
            break
        config = replace(config, probes=math.ceil(1.5 * config.probes))
    return config.probes


def _tune_beam_width(
    vectors: _VectorMatrix, members: np.ndarray, graph: Graph, config: GraphSearchConfig
) -> int:
    """Double a tile's beam width until enough synthetic queries retrieve their source members."""
    points = vectors.directions[members]
    min_similarity = config.threshold - _ROUNDING_TOLERANCE
    sources = np.random.default_rng(config.seed).integers(
        len(members), size=_SYNTHETIC_QUERIES_PER_TILE
    )
    queries = _make_synthetic_queries(vectors, members[sources], config)
    beam_width = config.beam_width
    while beam_width < len(members):
        query_idx, point_idx = range_search(
            points, graph, queries, min_similarity, beam_width
        )
        if (point_idx == sources[query_idx]).sum() >= config.step_recall * len(sources):
            break
        beam_width *= 2
    return beam_width


def _sample_ground_truth(
    nodes: DataFrame,
    n_nodes: int,
    core_links: DataFrame,
    config: GraphSearchConfig,
    width: int,
) -> tuple[pa.Table, bool]:
    """Compute the exact link count ``n_true`` for sampled nodes with links outside their core.

    Also return whether every node was sampled.
    """
    n_blocks = max(1, n_nodes // config.audit_size)
    max_fraction = min(1, max(config.audit_share, config.sample_size / n_nodes))
    samples = []
    while len(samples) < max_fraction * n_blocks and sum(map(len, samples)) < max(
        1, config.audit_linked
    ):
        block = nodes.filter(F.pmod(_draw(config), n_blocks) == len(samples)).toArrow()
        if len(block):
            link_counts = _count_links_outside_cores(
                _count_exact_links(nodes, block, config, width), core_links
            )
        else:
            link_counts = nodes.limit(0).withColumnRenamed("copies", "n_true")
        samples.append(link_counts.select("node", "n_true").toArrow())
    return (
        pa.concat_tables(samples, promote_options="default"),
        len(samples) == n_blocks,
    )


def _count_links_outside_cores(
    ground_truth: DataFrame, core_links: DataFrame
) -> DataFrame:
    """Return the audited nodes with links outside their own core, counted in ``n_outside``."""
    n_outside = F.col("n_true") - F.coalesce("n_links", F.lit(0))
    linked_nodes = ground_truth.join(core_links, "node", "left").filter(n_outside > 0)
    return linked_nodes.select("node", "n_true", n_outside.alias("n_outside"))


def _compute_recall(
    ground_truth: pa.Table, results: DataFrame, core_links: DataFrame
) -> float | None:
    """Return the lower of overall and mean per-node recall, or None if no links are expected."""
    if not len(ground_truth):
        return None
    expected = _count_links_outside_cores(
        results.sparkSession.createDataFrame(ground_truth.combine_chunks()), core_links
    )
    n_found = F.coalesce("n_links", F.lit(0))
    n_true = F.col("n_outside")
    recall_exprs = F.sum(n_found) / F.sum(n_true), F.avg(n_found / n_true)
    recall = (
        expected.join(_count_links(results), "node", "left")
        .agg(F.least(*recall_exprs))
        .first()[0]
    )
    return recall and min(recall, 1.0)


def _count_exact_links(
    nodes: DataFrame, audit_sample: pa.Table, config: GraphSearchConfig, width: int
) -> DataFrame:
    """Compute ``n_true`` for each audited node that has a link, by blockwise brute-force search."""
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(
        audit_sample.take(np.arange(len(audit_sample)))
    )

    def count_partition_links(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids = broadcast_sample.value["node"].to_numpy()
        sample = _VectorMatrix(broadcast_sample.value["vector"], width)
        counts = np.zeros(len(ids), np.int64)
        for block in _iter_blocks(batches):
            vectors = _VectorMatrix(block["vector"], width)
            cosines = (
                sample.values @ vectors.values.T / np.outer(sample.norms, vectors.norms)
            )
            is_linked = (cosines >= config.threshold) & (
                sample.lengths[:, None] == vectors.lengths
            )
            is_linked &= ids[:, None] != block["node"].to_numpy()
            counts += is_linked @ block["copies"].to_numpy()
        yield pa.record_batch({"node": ids[counts > 0], "n_true": counts[counts > 0]})

    counts = nodes.mapInArrow(count_partition_links, "node long, n_true long")
    return counts.groupBy("node").agg(F.sum("n_true").alias("n_true"))


def _assign_clusters(
    nodes: DataFrame, codebooks: list[np.ndarray], config: GraphSearchConfig, width: int
) -> DataFrame:
    """Return each node's ``copies``, nearest ``clusters`` and whether it is in the first's core."""

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            assignments = _assign_block_clusters(block, codebooks, config, width)
            yield pa.record_batch(
                {"node": block["node"], "copies": block["copies"]} | assignments
            )

    return nodes.mapInArrow(
        assign_partition,
        "node long, copies long, clusters array<long>, is_core boolean",
    )


def _assign_block_clusters(
    block: pa.RecordBatch,
    codebooks: list[np.ndarray],
    config: GraphSearchConfig,
    width: int,
) -> dict:
    vectors = _VectorMatrix(block["vector"], width)
    clusters = find_nearest_clusters(vectors.directions, codebooks, config.probes)
    centroids = get_cluster_centroids(clusters[:, 0], codebooks)
    core_cosine = math.cos(config.core_angle) + _ROUNDING_TOLERANCE
    min_dot = core_cosine * vectors.norms * np.linalg.norm(centroids, axis=1)
    is_core = (np.vecdot(vectors.values, centroids) > min_dot) & (
        vectors.lengths == width
    )
    return {"clusters": list(clusters), "is_core": is_core}


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], size: int = 256
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, size)
        for batch in batches
        for offset in range(0, batch.num_rows, size)
    )


def _count_links_in_cores(assignments: DataFrame) -> DataFrame:
    core_nodes = assignments.filter("is_core").select(
        "node", "copies", F.col("clusters")[0].alias("core")
    )
    totals = core_nodes.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    with_totals = join_aggregate(core_nodes, totals, "core")
    return with_totals.selectExpr("node", "root", "size - copies AS n_links")


def _visits(
    assignments: DataFrame, config: GraphSearchConfig, store: Materializer
) -> DataFrame:
    """Return each node's clusters and ``visits``: the shards where it is a member, query or both.

    A shard's indexed members are split into ``n_parts`` buckets and its queries into ``n_waves``
    buckets. Shards with no members or no queries are skipped.
    """
    is_core = F.col("is_core")
    is_core_shard = F.col("to_core")
    rank = F.col("rank")
    in_own_core = is_core & is_core_shard & (rank == 0)
    role_columns = {
        "shard": 2 * F.col("cluster") + is_core_shard.cast("long"),
        "is_member": in_own_core
        | (~is_core & ~is_core_shard & (rank < config.overlap)),
        "is_query": ~in_own_core,
    }
    node_shards = (
        assignments.select("*", F.posexplode("clusters").alias("rank", "cluster"))
        .withColumn("to_core", F.explode(F.lit([False, True])))
        .withColumns(role_columns)
    )
    bucket_counts = node_shards.groupBy("shard").agg(
        F.ceil(F.count_if("is_member") / config.shard_size).alias("n_parts"),
        F.ceil(F.count_if("is_query") / _QUERIES_PER_MEMBER / config.shard_size).alias(
            "n_waves"
        ),
    )
    return (
        node_shards.join(
            store(bucket_counts.filter("n_parts > 0 AND n_waves > 0")), "shard"
        )
        .repartition("node")
        .groupBy("node", "clusters", "is_core")
        .agg(
            F.collect_list(F.struct(*role_columns, "rank", "n_parts", "n_waves")).alias(
                "visits"
            )
        )
    )


def _hash_bucket(count: str) -> Column:
    return F.pmod(F.xxhash64("shard", "node"), F.col(count))


def _all_buckets(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _build_merged_adjacency(
    placed: DataFrame, config: GraphSearchConfig, width: int
) -> DataFrame:
    """Return each indexed node's shard partitions (``homes``) and the union of its ``edges``."""
    return (
        placed.select("node", "vector", F.inline("visits"))
        .filter("is_member")
        .select(
            "shard", _hash_bucket("n_parts").alias("part"), "n_waves", "node", "vector"
        )
        .groupBy("shard", "part")
        .applyInArrow(
            lambda partition: _build_adjacency(partition, config, width), _EDGES_SCHEMA
        )
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("shard", "part", "n_waves")).alias("homes"),
            F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges"),
        )
    )


def _build_adjacency(
    partition: pa.Table, config: GraphSearchConfig, width: int
) -> pa.Table:
    partition = partition.sort_by("node")
    ids = partition["node"].to_numpy()
    points = _VectorMatrix(partition["vector"], width).directions
    sources, targets = build_pruned_edges(points, config.degree, config.alpha)
    offsets = segment_offsets(np.bincount(sources, minlength=len(ids)))
    edges = pa.ListArray.from_arrays(offsets, ids[targets])
    return partition.drop_columns("vector").append_column("edges", edges)


def _search(
    placed: DataFrame, adjacency: DataFrame, config: GraphSearchConfig, width: int
) -> DataFrame:
    """Search each shard in tiles of one member bucket (``part``) and one query bucket (``wave``)."""
    member_bucket = _hash_bucket("n_parts")
    query_bucket = _hash_bucket("n_waves")
    member_buckets = F.when(F.col("is_query"), _all_buckets("n_parts")).otherwise(
        F.array(member_bucket)
    )
    query_buckets = F.when(F.col("is_member"), _all_buckets("n_waves")).otherwise(
        F.array(query_bucket)
    )
    tiles = (
        placed.select(
            "node", "vector", "copies", "clusters", "is_core", F.inline("visits")
        )
        .withColumn("part", F.explode(member_buckets))
        .withColumn("is_member", F.col("is_member") & (F.col("part") == member_bucket))
        .withColumn("wave", F.explode(query_buckets))
        .withColumn("is_query", F.col("is_query") & (F.col("wave") == query_bucket))
        .drop("n_parts", "n_waves")
    )
    edges = adjacency.select("node", "edges", F.inline("homes")).select(
        "shard",
        "part",
        F.explode(_all_buckets("n_waves")).alias("wave"),
        "node",
        "edges",
    )
    return (
        tiles.groupBy(_TILE_KEYS)
        .cogroup(edges.groupBy(_TILE_KEYS))
        .applyInArrow(
            lambda tile, tile_edges: _search_tile(tile, tile_edges, config, width),
            _SEARCH_RESULT_SCHEMA,
        )
    )


def _search_tile(
    tile: pa.Table, adjacency: pa.Table, config: GraphSearchConfig, width: int
) -> pa.Table:
    tile = tile.sort_by("node")
    ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    members, queries = (
        np.flatnonzero(tile[role]) for role in ("is_member", "is_query")
    )
    vectors = _VectorMatrix(tile["vector"], width)
    assignments = _ClusterAssignments(tile, config.overlap)
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    n_seen = np.zeros((2, len(ids)), np.int64)
    if len(members):
        points = vectors.directions[members]
        graph = _build_induced_subgraph(adjacency.sort_by("node"))
        min_similarity = config.threshold - _ROUNDING_TOLERANCE
        beam_width = _tune_beam_width(vectors, members, graph, config)
        for query_batch in np.split(
            queries, range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE)
        ):
            a, b = range_search(
                points,
                graph,
                vectors.directions[query_batch],
                min_similarity,
                beam_width,
            )
            a, b = query_batch[a], members[b]
            a, b = _verify_pairs(a[a != b], b[a != b], vectors, config.threshold)
            roots = _merge_components(roots, a, b)
            np.add.at(n_seen[0], a, copies[b])
            np.add.at(n_seen[1], b, copies[a])
            is_canonical = assignments.meet_first_here(a, b)
            a, b = a[is_canonical], b[is_canonical]
            np.add.at(n_links, np.append(a, b), copies[np.append(b, a)])
    results = {
        "node": ids,
        "root": ids[roots],
        "n_links": n_links,
        "n_seen": n_seen.max(axis=0),
    }
    return pa.table(results).filter(n_seen.any(axis=0))


def _correct_link_counts(results: DataFrame, store: Materializer) -> DataFrame:
    """Increase each node's link count to the maximum seen in any one tile, as query or as member.

    A node can be undercounted when a pair is missed at its canonical occurrence but found at another.
    """
    deficits = results.groupBy("node").agg(
        (F.max("n_seen") - F.sum("n_links")).alias("n_links")
    )
    corrections = deficits.filter("n_links > 0").selectExpr(
        "node", "node AS root", "n_links"
    )
    return results.drop("n_seen").union(store(corrections))


def _build_induced_subgraph(members: pa.Table) -> Graph:
    ids = members["node"].to_numpy()
    targets = pc.list_flatten(members["edges"]).to_numpy()
    sources = segment_ids(pc.list_value_length(members["edges"]).to_numpy())
    in_subgraph = np.isin(targets, ids)
    return Graph.undirected(
        len(ids), sources[in_subgraph], np.searchsorted(ids, targets[in_subgraph])
    )


def _verify_pairs(
    a: np.ndarray, b: np.ndarray, vectors: _VectorMatrix, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    dots = paired_dots(vectors.values, a, vectors.values, b)
    is_linked = dots / (vectors.norms[a] * vectors.norms[b]) >= threshold
    is_linked &= vectors.lengths[a] == vectors.lengths[b]
    return a[is_linked], b[is_linked]


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the pairs in ``a`` and ``b``, mapping each row to the smallest row in its component."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
