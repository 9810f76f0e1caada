"""Content-defined chunking that gives identical byte windows the same key at any offset.

A window's *anchor* (minimizer) is the minimum hash of its fixed-length substrings, as in the
winnowing algorithm of Schleimer, Wilkerson and Aiken (2003). It depends only on the window's
content. Adjacent windows usually share an anchor position, and each such run forms one *chunk*.
Every window belongs to exactly one chunk, and two identical windows belong to different chunks with
the same anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import xxhash

from tillroll.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_offsets,
    is_run_start,
    word_bounds,
)

_WINDOW_BATCH_SIZE = 2**15


class Chunk(NamedTuple):
    start: int
    data: bytes
    anchor: int


def cut(data: bytes, window: int, choices: int) -> Iterator[Chunk]:
    """Split a text into chunks and yield them in order.

    ``choices`` is the number of candidate substrings for each window's anchor. Fewer candidates
    mean longer substrings, hence rarer anchors and more chunks; with one, each window is a chunk.
    """
    for offset in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        batch = data[offset : offset + _WINDOW_BATCH_SIZE + window - 1]
        run_offsets, anchors = _find_anchor_runs(
            _hash_substrings(batch, window - choices + 1), choices
        )
        for (start, end), anchor in zip(
            pairwise(run_offsets.tolist()), anchors.tolist()
        ):
            yield Chunk(offset + start, batch[start : end + window - 1], anchor)


def cut_words(data: bytes, window: int, choices: int) -> Iterator[Chunk]:
    """Split a text like :func:`cut`, using windows of words. Chunks align to word boundaries."""
    bounds = word_bounds(data)
    for offset in range(0, bounds.shape[1] - window + 1, _WINDOW_BATCH_SIZE):
        starts, stops = batch_bounds = bounds[
            :, offset : offset + _WINDOW_BATCH_SIZE + window - 1
        ]
        word_hashes = _hash_words(
            data[starts[0] : stops[-1]], *(batch_bounds - starts[0])
        )
        run_offsets, anchors = _find_anchor_runs(
            _sliding_reduce(word_hashes, window - choices + 1, _combine_hashes), choices
        )
        chunk_bounds = (
            starts.take(run_offsets[:-1]).tolist(),
            stops.take(run_offsets[1:] + (window - 2)).tolist(),
        )
        for start, stop, anchor in zip(*chunk_bounds, anchors.tolist()):
            yield Chunk(start, data[start:stop], anchor)


def may_repeat(strings: Sequence[bytes], window: int, choices: int) -> np.ndarray:
    """Flag strings with an anchor that repeats in the input. Each must span at least one window."""
    hashes = _hash_substrings(b"".join(strings), window - choices + 1)
    run_offsets, anchors = _find_anchor_runs(hashes, choices)
    _, anchor_ids, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    repeat_cumsum = segment_offsets(counts[anchor_ids] > 1)
    string_offsets = segment_offsets([*map(len, strings)])
    start_runs = np.searchsorted(run_offsets, string_offsets[:-1], side="right") - 1
    end_runs = np.searchsorted(run_offsets, string_offsets[1:] - window, side="right")
    return repeat_cumsum[end_runs] > repeat_cumsum[start_runs]


def _find_anchor_runs(
    hashes: np.ndarray, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the run offsets (each chunk's first window, then the window count) and anchors."""
    hashes = (hashes * GOLDEN_RATIO_64).view(np.int64)
    anchors = _sliding_reduce(hashes, choices, np.minimum)
    start_mask = is_run_start(anchors)
    start_mask[1:] |= anchors[:-1] == hashes[: len(anchors) - 1]
    (run_starts,) = start_mask.nonzero()
    return np.concatenate([run_starts, [len(anchors)]]), anchors.take(run_starts)


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    span = min(length, 8)
    prefixes = _uint64_windows(data)[: len(data) - span + 1] << np.uint64(64 - 8 * span)
    return _sliding_reduce(prefixes, length, _combine_hashes, span)


def _hash_words(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash words by their first and last 8 bytes; words over 16 bytes are hashed individually."""
    byte_windows = _uint64_windows(data)
    lengths = stops - starts
    spans = np.minimum(lengths, 8)
    unused_bits = (64 - 8 * spans).view(np.uint64)
    hashes = _combine_hashes(
        byte_windows[starts] << unused_bits, byte_windows[stops - spans] << unused_bits
    )
    for i in (lengths > 16).nonzero()[0].tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : stops[i]])
    return hashes + lengths.view(np.uint64)


def _uint64_windows(data: bytes) -> np.ndarray:
    """Return the 8 bytes at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(7), strides=1)


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    span: int = 1,
) -> np.ndarray:
    """Grow sliding aggregates from ``span`` to ``width`` by doubling; combined spans may overlap."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left >> np.uint64(29)
    combined ^= left
    combined *= GOLDEN_RATIO_64
    combined += right
    return combined
