"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need a shuffle for every merge pass, so the corpus is first
partitioned by content: texts are split into chunks such that equal substrings always fall in chunks
with the same anchor (:mod:`anchors`). Each task builds the BWTs of its chunks shard by shard,
merges them (:mod:`bwt`), and finds repeats from the common prefixes. Three optimizations limit the
work without changing the result:

- an anchor that occurs once in the corpus cannot belong to a repeat, so its chunk is not fetched;
  before a byte-level merge, chunks are filtered again using longer anchors;
- identical chunks are detected by a 128-bit hash and only two are indexed, as more add nothing;
- a skewed anchor with too many distinct chunks, as at the edges of a very common passage, has them
  re-chunked with longer anchors until each anchor's chunks fit in one merge.

A word-level search follows the same steps, with words instead of bytes as the BWT symbols.
Multiple searches share each scan and shuffle of the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import anchors, bwt
from tillroll.llm.arrays import (
    segment_offsets,
    concat_ranges,
    split_batches,
    is_run_start,
    word_bounds,
)
from tillroll.llm.columns import empty_if_null, encode_utf8
from tillroll.llm.steps import steps
from tillroll.operators.combine import join_aggregate
from tillroll.sources.scratch import Materializer, materialize

_CHUNK_COLUMNS = {
    "key": "binary",
    "digest": "binary",
    **dict.fromkeys(
        ["search", "anchor", "start", "length", "overhang", "copies"], "long"
    ),
}
_ANCHOR_KEYS = ["anchor", "search"]
_CHOICES_DIVISOR = 16


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding repeated substrings of at least ``min_bytes`` bytes.

    ``shard_bytes`` and ``merge_bytes`` bound task memory and do not affect the result.

    With ``min_words``, a repeat is instead that many consecutive words, regardless of their byte
    length or the ASCII whitespace between them. Its span runs from the first word to the last.
    """

    min_bytes: int = 400
    shard_bytes: int = 30_000
    merge_bytes: int = 2**18
    min_words: int | None = None

    def __post_init__(self) -> None:
        if min(self.min_bytes, self.shard_bytes, self.merge_bytes) < 1:
            raise ValueError(f"Sizes must be positive: {self}")
        if self.min_words is not None and self.min_words < 2:
            raise ValueError(f"A passage has at least two words: {self}")

    @property
    def window(self) -> int:
        """The minimum repeat length in symbols (words or bytes)."""
        return self.min_words or self.min_bytes

    def choices(self, level: int) -> int:
        """Return the number of candidate anchor positions per window at recursion ``level``."""
        return max((self.window - self.window // 8) // _CHOICES_DIVISOR**level, 1)


def find_repeats(
    docs: DataFrame,
    search: SearchConfig = SearchConfig(),
    mark: SearchConfig | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans``, ``kept`` and ``text``.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    elsewhere, in the same document or another; all occurrences are removed. ``spans`` are the
    maximal removed ranges, as sorted (``begin``, ``end``) with an exclusive end. ``n_bytes`` is the
    original length. ``kept`` holds exactly the remaining bytes; ``text`` is the same content as a
    string, without any characters split by a span boundary.

    ``mark`` is a second search of the input that removes nothing: its spans go in ``marked``.

    Null text is treated as empty, and texts are never truncated. Every input row produces an output
    row, with or without an id; a duplicate row counts as another occurrence of its text. Other
    columns are ignored, and empty input returns no rows.
    """
    searches = {"spans": search} | ({"marked": mark} if mark else {})
    return _with_spans(docs.select("doc_id", "text"), **searches).select(
        "row.doc_id",
        F.length(encode_utf8("row.text")).cast("long").alias("n_bytes"),
        *searches,
        F.arrow_udf(_kept_bytes, "binary")(encode_utf8("row.text"), "spans").alias(
            "kept"
        ),
        empty_if_null(_remaining_text()).alias("text"),
    )


def strip_repeats(docs: DataFrame, search: SearchConfig = SearchConfig()) -> DataFrame:
    """Return ``docs`` with the spans found by :func:`find_repeats` removed from ``text``.

    Characters split by a span boundary are also removed. Rows emptied by the removal are dropped.
    """
    is_fully_removed = F.col("spans") == F.array(
        _span(F.lit(0), F.length(encode_utf8("row.text")))
    )
    stripped_row = F.col("row").withField("text", _remaining_text())
    remaining_docs = _with_spans(docs, spans=search).filter(~is_fully_removed)
    return remaining_docs.select(stripped_row.alias("row")).select("row.*")


def _remaining_text() -> Column:
    """Return ``row.text`` with its ``spans`` removed, dropping partial characters."""
    has_spans = F.size("spans") > 0
    stripped = F.arrow_udf(_kept_text, "string")(
        F.when(has_spans, encode_utf8("row.text")), "spans"
    )
    return F.when(has_spans, stripped).otherwise(F.col("row.text"))


def _with_spans(docs: DataFrame, **searches: SearchConfig) -> DataFrame:
    """Return each input row as a ``row`` struct, plus a span column named after each search."""
    id_and_text = F.concat(
        encode_utf8(F.col("doc_id").cast("string")), F.lit(b":"), encode_utf8("text")
    )
    key = F.unhex(F.md5(id_and_text)).alias("key")
    texts = docs.select(
        key, encode_utf8("text").alias("data"), F.lit(1).alias("copies")
    )
    texts = texts.withColumn("searches", F.lit(list(range(len(searches)))))
    with steps(docs.sparkSession) as checkpoint:
        spans = materialize(
            _find_repeated_spans(texts, list(searches.values()), 0, checkpoint)
        )
    result = docs.select(key, F.struct("*").alias("row"))
    for search_id, name in enumerate(searches):
        search_spans = spans.filter(F.col("search") == search_id).select(
            "key", F.col("spans").alias(name)
        )
        result = result.join(search_spans, "key", "left")
    return result.select(
        "row", *(F.coalesce(name, F.array()).alias(name) for name in searches)
    )


def _find_repeated_spans(
    texts: DataFrame,
    searches: Sequence[SearchConfig],
    level: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the repeated ``spans`` for each ``key`` and ``search`` that has any.

    In ``texts``, ``copies`` is the occurrence count and ``searches`` lists the search ids to run.
    """
    schema = ", ".join(map(" ".join, _CHUNK_COLUMNS.items()))
    chunks = checkpoint(
        texts.mapInArrow(partial(_chunk_texts, searches, level), schema)
    )
    repeated_anchors = (
        chunks.groupBy(_ANCHOR_KEYS).agg(F.sum("copies").alias("n")).filter("n > 1")
    )
    candidates = checkpoint(
        join_aggregate(chunks, repeated_anchors, _ANCHOR_KEYS, "left_semi")
    )

    distinct_chunks = checkpoint(_get_distinct_chunks(candidates, texts))
    anchor_sizes = distinct_chunks.groupBy(_ANCHOR_KEYS).agg(
        F.sum("length").alias("load")
    )
    limits = [
        search.merge_bytes if search.choices(level) > 1 else math.inf
        for search in searches
    ]
    skewed_anchors = checkpoint(
        anchor_sizes.filter(F.col("load") > F.lit(limits)[F.col("search")])
    )
    repeats = checkpoint(
        distinct_chunks.join(skewed_anchors, _ANCHOR_KEYS, "left_anti")
        .repartition(F.xxhash64("anchor"))
        .sortWithinPartitions("search", "anchor")
        .mapInArrow(
            partial(_index_chunks, searches), "digest binary, begin long, end long"
        )
    )
    if not skewed_anchors.isEmpty():
        skewed_chunks = distinct_chunks.join(skewed_anchors, _ANCHOR_KEYS, "left_semi")
        skewed_chunks = skewed_chunks.selectExpr(
            "digest AS key", "data", "copies", "array(search) AS searches"
        )
        next_level_spans = _find_repeated_spans(
            skewed_chunks, searches, level + 1, checkpoint
        )
        repeats = repeats.union(next_level_spans.select("key", F.inline("spans")))

    offset_exprs = "start + begin AS begin", "start + end + overhang AS end"
    return _merge_spans(
        candidates.join(repeats, "digest").selectExpr("key", "search", *offset_exprs)
    )


def _get_distinct_chunks(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate chunks and fetch each one's bytes from one of the texts that contain it."""
    chunk = F.struct(*_ANCHOR_KEYS, "digest", "copies", "length", "place.start")
    chunks_by_text = (
        candidates.groupBy(*_ANCHOR_KEYS, "digest", "length")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("key", "start")).alias("place"),
        )
        .groupBy("place.key")
        .agg(F.collect_list(chunk).alias("pieces"))
    )
    schema = (
        "anchor long, search long, digest binary, copies long, length long, start long"
    )
    source_texts = texts.select("key", "data").join(chunks_by_text, "key")
    return source_texts.mapInArrow(_fetch_chunks, f"{schema}, data binary")


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges into sorted ``spans``."""
    endpoints = ranges.groupBy("key", "search").agg(
        F.sort_array(F.collect_list("begin")).alias("begins"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    # With begins and ends sorted independently, a gap is wherever a begin exceeds the previous end.
    begins = F.filter(
        "begins", lambda begin, i: (i == 0) | (begin > F.get("ends", i - 1))
    )
    last_index = F.size("ends") - 1
    ends = F.filter(
        "ends", lambda end, i: (i == last_index) | (end < F.get("begins", i + 1))
    )
    return endpoints.select(
        "key", "search", F.zip_with(begins, ends, _span).alias("spans")
    )


def _span(begin: Column, end: Column) -> Column:
    return F.struct(begin.cast("long").alias("begin"), end.cast("long").alias("end"))


def _chunk_texts(
    searches: Sequence[SearchConfig], level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per chunk, collapsing consecutive identical chunks (as in periodic text).

    Such chunks all repeat in full, so it is enough to extend the first one's range by ``overhang``.
    Digests are seeded with the search id to keep identical chunks from different searches separate.
    """
    for batch in split_batches(batches, "data", 2**20):
        values = []
        for key, text, copies, search_ids in zip(*batch.to_pydict().values()):
            for search_id in search_ids:
                search = searches[search_id]
                previous = None
                run_start = 0
                chunker = anchors.cut_words if search.min_words else anchors.cut
                for start, data, anchor in chunker(
                    text, search.window, search.choices(level)
                ):
                    if data == previous:
                        values[-2:] = start - run_start, values[-1] + copies
                    else:
                        digest = xxhash.xxh3_128_digest(data, search_id)
                        previous = data
                        run_start = start
                        values += (
                            key,
                            digest,
                            search_id,
                            anchor,
                            start,
                            len(data),
                            0,
                            copies,
                        )
        if values:
            n_cols = len(_CHUNK_COLUMNS)
            yield pa.record_batch(
                {name: values[i::n_cols] for i, name in enumerate(_CHUNK_COLUMNS)}
            )


def _fetch_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(_drop_duplicate_keys(batches), "data", 2**20):
        texts, text_indices = (
            batch["data"].to_pylist(),
            batch["pieces"].value_parent_indices(),
        )
        chunks = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        locations = zip(
            text_indices.to_pylist(),
            chunks["start"].to_pylist(),
            chunks["length"].to_pylist(),
        )
        data = [texts[i][start : start + length] for i, start, length in locations]
        yield chunks.append_column("data", pa.array(data, pa.binary()))


def _drop_duplicate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate by ``key``, so rows with the same id and text emit their chunks once per task."""
    seen: set[bytes] = set()
    for batch in batches:
        new_rows = {
            key: row
            for row, key in enumerate(batch["key"].to_pylist())
            if key not in seen
        }
        seen.update(new_rows)
        if new_rows:
            yield batch.take(list(new_rows.values()))


def _index_chunks(
    searches: Sequence[SearchConfig], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each search's chunks into merge-sized batches and yield the repeats in each batch."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for search_id, search_rows in groupby(rows, itemgetter("search")):
        search, groups = searches[search_id], groupby(search_rows, itemgetter("anchor"))
        chunks = (chunk for _, group in groups for chunk in _expand_occurrences(group))
        if not search.min_words:
            chunks = _prefilter_chunks(chunks, search)
        for chunk_batch in _batch_by_anchor(chunks, search.merge_bytes):
            yield _find_chunk_repeats(chunk_batch, search)


def _batch_by_anchor(chunks: Iterable[dict], target_bytes: int) -> Iterator[list[dict]]:
    """Batch chunks without splitting an anchor, flushing once a batch reaches ``target_bytes``."""
    batch, n_bytes = [], 0
    for _, (*group,) in groupby(chunks, itemgetter("anchor")):
        batch += group
        n_bytes += sum(chunk["length"] for chunk in group)
        if n_bytes >= target_bytes:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _prefilter_chunks(chunks: Iterable[dict], search: SearchConfig) -> Iterator[dict]:
    """Drop chunks whose longer anchors are all unique, since they cannot contain a repeat."""
    for batch in _batch_by_anchor(chunks, search.shard_bytes):
        texts = [chunk["data"] for chunk in batch]
        yield from compress(
            batch, anchors.may_repeat(texts, search.window, search.choices(1))
        )


def _expand_occurrences(chunks: Iterable[dict]) -> Iterator[dict]:
    """Yield each distinct chunk, plus a copy with a null digest if it occurs more than once."""
    for chunk in {chunk["digest"]: chunk for chunk in chunks}.values():
        yield chunk
        if chunk["copies"] > 1:
            yield chunk | {"digest": None}


def _build_chunk_shards(
    chunks: list[dict], search: SearchConfig
) -> tuple[list[dict], list[bwt.Shard]]:
    """Return the chunks in index order, along with their BWT shards."""
    buckets, groups = {}, []
    for chunk in chunks:
        buckets.setdefault((chunk["copies"] > 1, chunk["digest"] is None), []).append(
            chunk
        )
    for bucket in buckets.values():
        n_shards = math.ceil(
            sum(chunk["length"] for chunk in bucket) / search.shard_bytes
        )
        # Assign round-robin, so the long common prefixes of adjacent chunks are left to the merge.
        groups += [bucket[i::n_shards] for i in range(min(n_shards, len(bucket)))]

    # Second copies are sharded like the originals, so they reuse those shards without another sort.
    texts = [tuple(chunk["data"] for chunk in group) for group in groups]
    distinct = list(dict.fromkeys(texts))
    built = (
        bwt.build_word_shards(distinct)
        if search.min_words
        else map(bwt.build_shard, distinct)
    )
    shards = dict(zip(distinct, built))
    return [chunk for group in groups for chunk in group], [
        shards[strings] for strings in texts
    ]


def _find_chunk_repeats(chunks: list[dict], search: SearchConfig) -> pa.RecordBatch:
    """Return the byte ranges covered by repeated windows, for chunks with a non-null digest."""
    window = search.window
    indexed_chunks, shards = _build_chunk_shards(chunks, search)
    merged = bwt.merge_transforms([shard.transform for shard in shards], window)

    offsets = segment_offsets([len(shard.positions) for shard in shards])
    positions = np.concatenate(
        [offset + shard.positions for offset, shard in zip(offsets, shards)]
    )
    rows = merged.interleave[
        concat_ranges(*bwt.find_repeated_intervals(merged.common_prefix, window))
    ]
    is_repeat_start = np.zeros(offsets[-1], bool)
    is_repeat_start[positions[rows]] = True

    starts = segment_offsets([chunk["length"] + 1 for chunk in indexed_chunks])
    begins, ends = (
        np.flatnonzero(np.diff(is_repeat_start, prepend=False)).reshape(-1, 2).T
    )
    ends = ends + window - 1
    if search.min_words:
        bounds = word_bounds(b" ".join(chunk["data"] for chunk in indexed_chunks))
        # Each chunk's terminator is also a symbol, located at the byte after the chunk.
        symbol_bounds = np.sort(
            np.hstack([bounds, [starts[1:] - 1, starts[1:]]]), kind="stable"
        )
        begins = symbol_bounds[0, begins]
        ends = symbol_bounds[1, ends - 1]
    chunk_indices = np.searchsorted(starts, begins, side="right") - 1
    repeats = {
        "digest": pa.array(
            [indexed_chunks[i]["digest"] for i in chunk_indices], pa.binary()
        ),
        "begin": begins - starts[chunk_indices],
        "end": ends - starts[chunk_indices],
    }
    return pa.record_batch(repeats).drop_null()


def _kept_parts(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for data, removed in zip(texts.fill_null(b"").to_pylist(), spans.to_pylist()):
        begins, ends = [0, *(span["end"] for span in removed)], [
            *(span["begin"] for span in removed),
            None,
        ]
        yield [data[begin:end] for begin, end in zip(begins, ends)]


def _kept_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _kept_parts(texts, spans)), pa.binary())


def _kept_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decode = partial(bytes.decode, errors="ignore")
    decoded_texts = ("".join(map(decode, parts)) for parts in _kept_parts(texts, spans))
    return pa.array(decoded_texts, pa.string())
