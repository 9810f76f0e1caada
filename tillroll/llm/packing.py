"""Pack documents into training batches using optimal length buckets.

Documents are split into sequences of at most the model's context length. Dynamic programming over
the sequence length histogram picks the bucket lengths that minimize padding. Each bucket is then
shuffled with a seed and split into batches that fit a token budget. The histogram has at most one
row per length, and no task holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import segment_offsets
from tillroll.llm.shuffled_order import with_exclusive_prefix_sum
from tillroll.llm.steps import steps
from tillroll.sources.scratch import materialize


def plan_batches(
    docs: DataFrame,
    token_count: Column,
    max_length: int = 2048,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of every document to a batch, given each document's ``token_count``.

    Returns one row per sequence: its document (``doc_id``, ``text_hash``), its ``token_start`` and
    ``n_tokens``, the ``bucket_length`` it is padded to with ``n_padding`` tokens, and its ``slot``
    in batch ``batch_id``. Batches are numbered consecutively from 0 and hold at most
    ``batch_tokens``, padding included; only a bucket's last batch may be partially filled.

    Documents without tokens produce no sequences. Duplicate rows are packed once per occurrence,
    and rows with a null id are included. Other columns are ignored, and empty input returns no rows.
    """
    if n_buckets < 1 or not 0 < max_length <= batch_tokens:
        raise ValueError(
            "There must be a bucket, and a batch must have room for a full sequence"
        )
    size = F.col("size")
    start = F.col("token_start")
    bucket_length = F.col("bucket_length")
    with steps(docs.sparkSession) as store:
        doc_sizes = store(
            docs.select("doc_id", _text_hash(), token_count.cast("long").alias("size"))
        )
        sequences = (
            doc_sizes.filter(size > 0)
            .withColumn(
                "token_start",
                F.explode(F.sequence(F.lit(0), size - 1, F.lit(max_length))),
            )
            .withColumn("n_tokens", F.least(size - start, F.lit(max_length)))
        )
        histogram = dict(sequences.groupBy("n_tokens").count().collect())
        bucket_lengths = find_optimal_buckets(histogram, n_buckets) or [max_length]
        bucket = _assign_bucket(
            F.col("n_tokens"), histogram, bucket_lengths, batch_tokens
        )
        bucketed = sequences.withColumn("bucket", bucket).select(
            *sequences.columns, "bucket.*"
        )

        sequence_keys = ["doc_id", "text_hash", "token_start", "n_tokens"]
        sort_key = F.xxhash64(F.lit(seed), *sequence_keys)
        return materialize(
            with_exclusive_prefix_sum(
                bucketed, "bucket_length", sort_key, sequence_keys, F.lit(1)
            ).select(
                *sequence_keys,
                bucket_length,
                (bucket_length - F.col("n_tokens")).alias("n_padding"),
                F.expr("first_batch + before div n_slots").alias("batch_id"),
                F.expr("before % n_slots").alias("slot"),
            )
        )


def fill_batches(
    docs: DataFrame, plan: DataFrame, token_ids: Column, pad_id: int
) -> DataFrame:
    """Build the planned batches, returning ``batch_id``, ``bucket_length`` and padded ``input_ids``."""
    distinct_texts = docs.select(_text_hash(), "text").dropDuplicates(["text_hash"])
    assignments = plan.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("*")).alias("places")
    )

    def build_padded_sequence(assignment: Column) -> Column:
        ids = F.slice(
            "ids",
            assignment.token_start.cast("int") + 1,
            assignment.n_tokens.cast("int"),
        )
        padded_ids = F.concat(
            ids, F.array_repeat(F.lit(pad_id), assignment.n_padding.cast("int"))
        )
        batch_fields = (
            assignment[name].alias(name)
            for name in ("batch_id", "bucket_length", "slot")
        )
        return F.struct(*batch_fields, padded_ids.alias("row"))

    return (
        materialize(distinct_texts.select("text_hash", token_ids.alias("ids")))
        .join(assignments, "text_hash")
        .select(F.inline(F.transform("places", build_padded_sequence)))
        .groupBy("batch_id", "bucket_length")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "row")))["row"].alias(
                "input_ids"
            )
        )
    )


def find_optimal_buckets(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` bucket lengths that minimize total padding, in ascending order."""
    lengths = sorted(histogram)
    prefix_counts = segment_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    costs = prefix_counts * np.array([0, *lengths])
    backpointers = []
    for _ in range(min(n_buckets, len(lengths)) - 1):
        costs, splits = _solve_next_bucket(costs, lengths, prefix_counts)
        backpointers.append(splits)
    ends = accumulate(
        reversed(backpointers), lambda end, splits: splits[end], initial=len(lengths)
    )
    return sorted({lengths[end - 1] for end in ends if end})


def _solve_next_bucket(
    prev_costs: np.ndarray, lengths: Sequence[int], prefix_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each n, return the minimum padded size of the first n lengths and the last bucket's start.

    Uses divide-and-conquer optimization: the best split point is non-decreasing in n, so solving
    the middle n splits both search ranges.
    """
    min_costs = np.zeros_like(prev_costs)
    splits = np.zeros_like(prev_costs)
    stack = [(1, len(lengths), 0, len(lengths))]
    while stack:
        low, high, min_split, max_split = stack.pop()
        if low <= high:
            end = (low + high) // 2
            starts = np.arange(min_split, min(max_split, end - 1) + 1)
            costs = (
                prev_costs[starts]
                + (prefix_counts[end] - prefix_counts[starts]) * lengths[end - 1]
            )
            min_costs[end], splits[end] = costs.min(), starts[costs.argmin()]
            stack += [
                (low, end - 1, min_split, splits[end]),
                (end + 1, high, splits[end], max_split),
            ]
    return min_costs, splits


def _assign_bucket(
    n_tokens: Column,
    histogram: Mapping[int, int],
    bucket_lengths: Sequence[int],
    batch_tokens: int,
) -> Column:
    """Return the shortest bucket that fits, with its first batch id and slots per batch."""
    buckets, first_batch = [], 0
    for prev_length, length in zip([0, *bucket_lengths], bucket_lengths):
        n_slots = batch_tokens // length
        fields = {
            "bucket_length": length,
            "first_batch": first_batch,
            "n_slots": n_slots,
        }
        bucket = F.struct(
            *(F.lit(value).cast("long").alias(name) for name, value in fields.items())
        )
        buckets.append(F.when(n_tokens <= length, bucket))
        n_sequences = sum(
            count for size, count in histogram.items() if prev_length < size <= length
        )
        first_batch += -(-n_sequences // n_slots)
    return F.coalesce(*buckets)


def _text_hash() -> Column:
    return F.unhex(F.md5("text")).alias("text_hash")
