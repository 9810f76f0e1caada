"""Near-duplicate detection using MinHash sketches, LSH banding and exact shingle-set verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share a band form a bucket. Buckets with the same minimum ``doc_id`` merge
   into one *neighbourhood*, so a duplicate cluster is verified about once instead of once per band.
3. Each neighbourhood is verified in *tiles* of bounded size. A tile returns only its connected
   components, never all matching pairs.
4. A neighbourhood that needs several tiles is first partitioned randomly, which connects a large
   duplicate cluster in linear time. Only documents outside its largest component are then compared
   with all the others.

No bucket is capped or dropped, so every pair that shares a band ends up connected if it is similar.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import segment_ids, split_batches
from tillroll.llm.columns import encode_utf8
from tillroll.llm.sketching import SimilarityConfig, compute_band_keys, compute_sketch
from tillroll.llm.steps import steps
from tillroll.operators.combine import join_aggregate
from tillroll.operators.components import find_connected_components
from tillroll.sources.scratch import Materializer, materialize

BLOCK_SHINGLES = 2**18
BLOCK_DOCUMENTS = 256

_VERSION_KEYS = ["doc_id", "text_hash"]
_PREFILTER_MIN_BLOCKS = 8


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate documents and mark one document to keep per cluster.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` per document.
    ``component_id`` is the minimum id in the connected component, and that document is kept. Null
    texts and texts without words have no shingles and match nothing. Texts are never truncated.

    Rows are deduplicated by id; if their texts differ, the greatest ``text_hash`` is used. Rows
    with a null id are dropped, other columns are ignored, and empty input returns no rows.
    ``block_shingles`` bounds memory per task and does not affect the result.
    """
    texts = docs.select(*_version_columns(), encode_utf8("text").alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    with steps(docs.sparkSession) as store:
        sketches = store(_compute_sketches(texts, similarity))
        representatives = store(
            _deduplicate_by_key(
                sketches.filter("n_shingles > 0"), "fingerprint", "doc_id"
            )
        )
        members = store(_build_neighbourhoods(representatives, block_shingles))
        members = _with_block_count(members, store)

        roots = find_connected_components(
            _verify_candidates(_assign_random_tiles(members), texts, similarity)
        )
        unresolved = _find_unresolved_members(
            members.filter("n_blocks > 1"), roots, store
        )
        if not unresolved.isEmpty():
            unresolved = _prefilter_candidates(unresolved, texts, similarity, store)
            edges = _verify_candidates(
                _assign_exhaustive_tiles(unresolved), texts, similarity
            )
            roots = find_connected_components(edges.union(roots))

        nodes = representatives.select("fingerprint", F.col("doc_id").alias("node"))
        component = F.coalesce("root", "node", "doc_id")
        return materialize(
            sketches.join(
                nodes.join(roots, "node", "left"), "fingerprint", "left"
            ).select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                (component == F.col("doc_id")).alias("kept"),
                "text_hash",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one full row of ``docs`` for each document that :func:`near_duplicates` keeps."""
    kept_docs = near_duplicates(docs, similarity).filter("kept")
    keyed_docs = docs.select(*_version_columns(), F.struct("*").alias("row"))
    return (
        keyed_docs.join(kept_docs, _VERSION_KEYS, "left_semi")
        .dropDuplicates(_VERSION_KEYS)
        .select("row.*")
    )


def _version_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long"),
        F.xxhash64(encode_utf8("text")).alias("text_hash"),
    ]


def _deduplicate_by_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.min_by(F.struct("*"), order_by).alias("row"))
        .select("row.*")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    n_bands = similarity.n_bands
    n_bins = similarity.n_bands * similarity.band_width

    def sketch_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 2**20):
            shingle_sets = [
                similarity.shingles(text) for text in batch["text"].to_pylist()
            ]
            keys = compute_band_keys(
                np.array(
                    [compute_sketch(shingles, n_bins) for shingles in shingle_sets]
                ),
                n_bands,
            )
            columns = {
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "bands": list(keys),
            }
            yield pa.record_batch(
                {name: batch[name] for name in _VERSION_KEYS} | columns
            )

    schema = "doc_id long, text_hash long, n_shingles long, fingerprint binary, bands array<long>"
    return _deduplicate_by_key(
        texts.mapInArrow(sketch_texts, schema), "doc_id", F.bitwise_not("text_hash")
    )


def _build_neighbourhoods(representatives: DataFrame, block_shingles: int) -> DataFrame:
    """Return the members of each ``hood``; ``load`` is the fraction of a block a member uses."""
    banded = representatives.select(
        *_VERSION_KEYS, "n_shingles", F.explode("bands").alias("band")
    )
    buckets = (
        banded.groupBy("band")
        .agg(F.min("doc_id").alias("hood"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    load = F.greatest(F.col("n_shingles") / block_shingles, F.lit(1 / BLOCK_DOCUMENTS))
    members = join_aggregate(banded, buckets, "band")
    return members.select(
        "hood", *_VERSION_KEYS, F.least(load, F.lit(0.5)).alias("load")
    ).distinct()


def _with_block_count(members: DataFrame, store: Materializer) -> DataFrame:
    block_counts = store(
        members.groupBy("hood").agg(_count_blocks(F.lit(True)).alias("n_blocks"))
    )
    return members.join(block_counts, "hood")


def _count_blocks(condition: Column) -> Column:
    """Count the blocks needed for matching members. Sums decimals so retries are deterministic."""
    load = F.when(condition, F.col("load").cast("decimal(8,6)")).otherwise(0)
    return F.ceil(F.sum(load)).cast("long")


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into blocks, twice if it has several so that they overlap."""
    salt = F.explode(F.sequence(F.lit(1), F.least("n_blocks", F.lit(2))))
    block = F.pmod(F.xxhash64("deal", "hood", "doc_id"), F.col("n_blocks"))
    return members.withColumn("deal", salt).select(
        F.array("hood", "deal", block).alias("tile"),
        *_VERSION_KEYS,
        F.col("doc_id").alias("component"),
    )


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, store: Materializer
) -> DataFrame:
    """Return members of multi-component neighbourhoods, flagging those ``outside`` the largest component."""
    labelled = store(
        members.join(roots, F.col("doc_id") == F.col("node"), "left").select(
            "hood",
            *_VERSION_KEYS,
            "load",
            F.coalesce("root", "doc_id").alias("component"),
        )
    )
    largest_components = (
        labelled.groupBy("hood", "component")
        .count()
        .groupBy("hood")
        .agg(
            F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("n")
        )
        .filter("n > 1")
    )
    is_outside = (F.col("component") != F.col("main.component")).alias("outside")
    return store(
        join_aggregate(labelled, largest_components, "hood").select(
            *labelled.columns, is_outside
        )
    )


def _prefilter_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Prune members of skewed neighbourhoods that provably cannot match another component.

    A neighbourhood is skewed when the members outside its largest component fill many blocks, as
    when a shared passage puts otherwise different documents in one bucket. To match another
    component, at least the threshold fraction of a document's shingles must occur outside its own.
    Counting them takes linear time, which pays off once the number of tiles grows quadratically.
    """
    block_counts = members.groupBy("hood").agg(
        _count_blocks(F.col("outside")).alias("n_blocks")
    )
    skewed_neighbourhoods = store(
        block_counts.filter(F.col("n_blocks") >= _PREFILTER_MIN_BLOCKS)
    )
    if skewed_neighbourhoods.isEmpty():
        return members

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        shingle_arrays = (
            similarity.shingles(text).view(np.int64) for text in texts.to_pylist()
        )
        return pa.array(list(shingle_arrays), pa.list_(pa.int64()))

    skewed_members = members.join(skewed_neighbourhoods, "hood", "left_semi")
    shingle_sets = store(
        skewed_members.join(texts, _VERSION_KEYS)
        .dropDuplicates(_VERSION_KEYS)
        .withColumn("set", F.arrow_udf(compute_shingle_sets, "array<long>")("text"))
        .select("doc_id", "component", "set")
    )
    doc_shingles = shingle_sets.select(
        "doc_id", "component", F.size("set").alias("n"), F.explode("set").alias("s")
    )
    shingle_flags = doc_shingles.groupBy("s").agg(
        (F.min("component") != F.max("component")).alias("spread")
    )
    candidates = (
        join_aggregate(doc_shingles, shingle_flags.filter("spread"), "s", "left_semi")
        .groupBy("doc_id", "n")
        .count()
        .filter(similarity.reached(F.col("count"), F.col("n").cast("long")))
    )
    other_members = members.join(skewed_neighbourhoods, "hood", "left_anti")
    return store(
        other_members.unionByName(
            skewed_members.join(candidates, "doc_id", "left_semi")
        )
    )


def _assign_exhaustive_tiles(members: DataFrame) -> DataFrame:
    """Pair each ``outside`` block with every block in its neighbourhood, itself included, as tiles."""
    is_outside, n_outer, n_inner, block = map(
        F.col, ("outside", "n_outer", "n_inner", "block")
    )
    block_counts = members.groupBy("hood").agg(
        _count_blocks(is_outside).alias("n_outer"),
        _count_blocks(~is_outside).alias("n_inner"),
    )
    id_hash = F.xxhash64("doc_id")
    own_block = F.when(is_outside, F.pmod(id_hash, n_outer)).otherwise(
        n_outer + F.pmod(id_hash, n_inner)
    )
    paired_blocks = F.sequence(
        F.lit(0), n_outer - 1 + F.when(is_outside, n_inner).otherwise(0)
    )
    tile = F.array("hood", F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        join_aggregate(members, block_counts.filter(n_outer > 0), "hood")
        .select(
            "*", own_block.alias("block"), F.explode(paired_blocks).alias("partner")
        )
        .select(tile.alias("tile"), *_VERSION_KEYS, "component")
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges from components to the minimum component id they connect to within a tile."""
    tile_texts = tiles.join(texts, _VERSION_KEYS).select(
        "tile", "doc_id", "component", "text"
    )
    return (
        tile_texts.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_verify_tiles, similarity), "node long, root long")
    )


def _verify_tiles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    tiles = (
        {row["doc_id"]: row for row in tile}
        for _, tile in groupby(rows, itemgetter("tile"))
    )
    edges = (
        edge
        for tile in tiles
        for edge in _find_tile_links(similarity, list(tile.values()))
    )
    while chunk := list(islice(edges, 10_000)):
        yield pa.record_batch(dict(zip(("node", "root"), zip(*chunk))))


def _find_tile_links(
    similarity: SimilarityConfig, rows: list[dict]
) -> set[tuple[int, int]]:
    """Find a tile's edges by comparing each document with later ones in other components."""
    shingle_sets = [similarity.shingles(row["text"]) for row in rows]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitsets = _build_shingle_bitsets(shingle_sets)
    initial_labels = np.array([row["component"] for row in rows])
    labels = initial_labels.copy()
    for i in range(len(rows) - 1):
        candidates = i + np.flatnonzero(labels[i:] != labels[i])
        if not len(candidates):
            break
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            similarity.reached(overlap, sizes[candidates] + sizes[i] - overlap)
        ]
        labels_to_merge = labels[np.append(matches, i)]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return {
        edge
        for edge in zip(initial_labels.tolist(), labels.tolist())
        if edge[0] != edge[1]
    }


def _build_shingle_bitsets(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset with one bit per shingle that occurs in at least two sets."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    row = segment_ids(np.array([len(shingles) for shingles in shingle_sets]))[
        is_shared[shingle_ids]
    ]
    column = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (row, column // 64), np.uint64(1) << (column % 64).astype(np.uint64)
    )
    return bitsets
