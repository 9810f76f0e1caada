"""Exact two-pass frequent itemset mining, for baskets and itemsets of any size.

Baskets are hash-partitioned into shards of bounded size. A globally frequent itemset meets the
proportional support threshold in at least one shard, so mining each shard finds every candidate,
and counting the candidates across all baskets gives their exact support (Savasere, Omiecinski and
Navathe, 1995). Only the first pass shuffles baskets. No task holds more than one shard, regardless
of item skew, and baskets are never exploded into item pairs.

MLlib's FP-growth is unsuitable: it sends all baskets containing an item to one task, and a single
basket of a few hundred items overflows the executor's stack.
"""

from __future__ import annotations

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.combine import union_all
from tillroll.sources.scratch import materialized

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SHARD_ENTRIES = 5_000_000
MAX_BROADCAST_ENTRIES = 1_000_000
# With a lower threshold, many itemsets would be locally frequent in some shard by chance.
_MIN_SUPPORT_PER_SHARD = 50
_ITEMSET_COUNTS_SCHEMA = "items array<bigint>, basket_count bigint"

ItemSet = tuple[int, ...]


def find_frequent_itemsets(
    baskets: DataFrame, entry_count: int, min_count: int, num_shards: int | None = None
) -> DataFrame:
    """Return the ``items`` and ``basket_count`` of each itemset in at least ``min_count`` baskets.

    ``baskets`` has ``items``, a sorted array of distinct bigints, and ``draw``, a hash of the
    basket id used for sharding. ``entry_count`` is an upper bound on the total array length.
    Candidates are broadcast for the second pass. If they contain more than
    :data:`MAX_BROADCAST_ENTRIES` items, that pass runs once per chunk of about that size.
    """
    num_shards = num_shards or _choose_shard_count(baskets, entry_count, min_count)
    local_min_count = math.ceil(min_count / num_shards)
    num_partitions = min(
        num_shards, int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def mine_shard(shard: pa.Table) -> pa.Table:
        return _to_arrow_table(
            _count_itemsets(
                shard, lambda prefix, items, counts: counts >= local_min_count
            )
        )

    sharded_df = baskets.select(
        F.pmod("draw", num_shards).cast("int").alias("shard"), "items"
    )
    # Partition by id, because hashing a few shard ids would distribute them unevenly across tasks.
    local_itemsets = (
        sharded_df.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(mine_shard, _ITEMSET_COUNTS_SCHEMA)
    )
    with materialized(local_itemsets.select("items").distinct()) as candidates:
        total_items = candidates.agg(F.sum(F.size("items"))).first()[0] or 1
        num_chunks = math.ceil(total_items / MAX_BROADCAST_ENTRIES)
        chunks = (
            candidates.filter(F.pmod(F.hash("items"), num_chunks) == i)
            for i in range(num_chunks)
        )
        partial_counts = union_all(
            _count_candidates(baskets, chunk.toArrow()["items"]) for chunk in chunks
        )
    return (
        partial_counts.groupBy("items")
        .agg(F.sum("basket_count").alias("basket_count"))
        .filter(F.col("basket_count") >= min_count)
    )


def _count_candidates(baskets: DataFrame, candidates: pa.ChunkedArray) -> DataFrame:
    """Count the candidate itemsets in each partition without shuffling the baskets."""
    broadcast_candidates = baskets.sparkSession.sparkContext.broadcast(candidates)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_set = set(map(tuple, broadcast_candidates.value.to_pylist()))
        extensions = defaultdict(set)
        for items in candidate_set:
            for prefix_length, item in enumerate(items):
                extensions[items[:prefix_length]].add(item)
        totals: Counter[ItemSet] = Counter()
        for shard in _coalesce_batches(batches):
            totals.update(
                _count_itemsets(
                    shard,
                    lambda prefix, items, _: np.isin(items, [*extensions[prefix]]),
                )
            )
        counts = {
            items: count for items, count in totals.items() if items in candidate_set
        }
        yield from _to_arrow_table(counts).to_batches()

    return baskets.select("items").mapInArrow(count_partition, _ITEMSET_COUNTS_SCHEMA)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into shard-sized tables to reduce the number of candidate traversals."""
    buffer, entry_count = [], 0
    for batch in batches:
        buffer.append(batch)
        entry_count += len(batch["items"].flatten())
        if entry_count >= MAX_SHARD_ENTRIES:
            yield pa.Table.from_batches(buffer)
            buffer, entry_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _choose_shard_count(baskets: DataFrame, entry_count: int, min_count: int) -> int:
    """Choose enough shards to bound their size, and to use every core if ``min_count`` allows."""
    parallelism = baskets.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(entry_count / MAX_SHARD_ENTRIES),
        min(parallelism, min_count // _MIN_SUPPORT_PER_SHARD),
        1,
    )


def _count_itemsets(
    shard_baskets: pa.Table,
    keep: Callable[[ItemSet, np.ndarray, np.ndarray], np.ndarray],
) -> dict[ItemSet, int]:
    """Count itemsets in one shard, extending each with the larger items that ``keep`` selects."""
    flat_items = pc.list_flatten(shard_baskets["items"]).to_numpy()
    lengths = pc.list_value_length(shard_baskets["items"]).to_numpy()
    basket_ends = np.repeat(np.cumsum(lengths), lengths)

    def extend_prefix(
        prefix: ItemSet, offsets: np.ndarray
    ) -> Iterator[tuple[ItemSet, int]]:
        """Yield extended itemsets and counts. ``offsets`` index the items after the prefix."""
        offsets = offsets[np.argsort(flat_items[offsets])]
        items, starts, counts = np.unique(
            flat_items[offsets], return_index=True, return_counts=True
        )
        for index in np.flatnonzero(keep(prefix, items, counts)):
            itemset = (*prefix, int(items[index]))
            yield itemset, int(counts[index])
            item_offsets = offsets[starts[index] : starts[index] + counts[index]]
            yield from extend_prefix(
                itemset, _concat_ranges(item_offsets + 1, basket_ends[item_offsets])
            )

    return dict(extend_prefix((), np.arange(len(flat_items))))


def _to_arrow_table(itemset_counts: Mapping[ItemSet, int]) -> pa.Table:
    return pa.table(
        {
            "items": pa.array(list(itemset_counts), pa.list_(pa.int64())),
            "basket_count": pa.array(list(itemset_counts.values()), pa.int64()),
        }
    )


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, stop)`` into one array."""
    sizes = stops - starts
    return np.repeat(stops - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
