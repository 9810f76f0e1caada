"""Build Burrows-Wheeler transforms (BWTs) of small shards and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). After
h passes, the rows of all shards are correctly interleaved by their first h symbols; each further
pass is a counting sort by BWT symbol followed by an LF-mapping step. As in Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm" (2017), the pass that separates two adjacent
rows gives their longest common prefix (LCP) length, and blocks that cannot change are skipped. The
merge reads only the BWTs, never the source text. The first few passes move nearly every row, so
they are replaced by a single sort on prefixes reconstructed from the LF mapping.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import segment_offsets, is_run_start

SENTINEL = 0


class Shard(NamedTuple):
    """The BWT and suffix array of a set of strings, each terminated by :data:`SENTINEL`.

    ``transform`` holds the symbol preceding each sorted suffix, and ``positions`` holds each
    suffix's start offset. Byte b is encoded as symbol b + 1.
    """

    transform: np.ndarray
    positions: np.ndarray


class MergeResult(NamedTuple):
    """The merged row order and its LCP array.

    ``interleave`` lists the rows in merged order, numbered consecutively across all shards.
    ``common_prefix`` is the number of leading symbols each row shares with the previous row.
    """

    interleave: np.ndarray
    common_prefix: np.ndarray


def build_shard(strings: Sequence[bytes]) -> Shard:
    """Build a byte-level shard. The input must be under 2 MB."""
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
    symbols[segment_offsets([len(string) + 1 for string in strings])[1:] - 1] = SENTINEL
    return _sort_suffixes(symbols)


def build_word_shards(groups: Sequence[Sequence[bytes]]) -> list[Shard]:
    """Build one word-level shard per group, with a shared vocabulary so they can be merged."""
    # The empty word comes first, so it is dictionary-encoded as SENTINEL.
    words, starts = [b""], []
    for strings in groups:
        starts.append(len(words))
        for string in strings:
            words += [*string.split(), b""]
    word_ids = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
    return [_sort_suffixes(symbols) for symbols in np.split(word_ids, starts)[1:]]


def _sort_suffixes(symbols: np.ndarray) -> Shard:
    """Build the suffix array and BWT by re-ranking tied suffixes on increasingly long prefixes."""
    symbols = symbols.astype(np.min_scalar_type(symbols.max()))
    n = len(symbols)
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    index_bits = n.bit_length()
    if 3 * index_bits > 63:
        raise ValueError(f"A shard of {n} symbols is too large")

    # Ranks are 1-based because 0 is reserved for positions past the end.
    ranks = np.append(symbols.astype(np.int64) + 1, 0)
    rank_bits = symbol_bits
    prefix_len = 1
    positions = np.empty(n, np.int64)
    slots = np.arange(n)
    tied = np.arange(n)
    while len(tied):
        # Pack as many consecutive ranks as fit into one sort key, with the position in the low bits.
        n_parts = (63 - index_bits) // rank_bits
        keys = tied.copy()
        for part in range(n_parts):
            part_ranks = ranks[min(part * prefix_len, n) :].take(tied, mode="clip")
            keys |= part_ranks << (index_bits + (n_parts - 1 - part) * rank_bits)
        keys.sort()
        tied = positions[slots] = keys & (2**index_bits - 1)
        is_group_start = is_run_start(keys >> index_bits)
        ranks[tied] = np.maximum.accumulate(slots * is_group_start) + 1
        (still_tied,) = (
            ~(is_group_start & np.append(is_group_start[1:], True))
        ).nonzero()
        slots = slots.take(still_tied)
        tied = tied.take(still_tied)
        rank_bits = index_bits
        prefix_len = prefix_len * n_parts
    return Shard(symbols.take(positions - 1), positions)


def merge_transforms(transforms: Sequence[np.ndarray], depth: int) -> MergeResult:
    """Merge shards by the first ``depth`` symbols of their suffixes, capping LCPs at ``depth``.

    Rows with equal prefixes so far form a *block* of the merged order, identified by its end offset.
    When a block splits, its last sub-block keeps that id. Only rows in the other sub-blocks have
    moved, and only their predecessors in the source strings can be distinguished in the next pass.
    """
    symbols = np.concatenate(transforms)
    n, lf = len(symbols), _lf_mapping(transforms)
    n_passes, rows, bounds, boundary_lcp = _sort_by_packed_prefix(symbols, lf, depth)
    ends = bounds[1:].astype(np.int32)
    sizes = np.diff(bounds)
    is_split = boundary_lcp[1:] == n_passes - 1
    lcp = np.full(n + 1, depth, np.min_scalar_type(depth))
    block_start = np.zeros(n + 1, np.int64)
    block_end = np.empty(n, np.int32)
    lcp[bounds], block_start[bounds[1:]] = boundary_lcp, bounds[:-1]
    block_end[rows] = ends.repeat(sizes)
    moved_rows = rows.compress(is_split.repeat(sizes))
    target_blocks = block_end.take(moved_rows)

    for prefix_len in range(n_passes, depth):
        bwt_symbols = symbols.take(moved_rows)
        order = bwt_symbols.argsort(kind="stable")[
            np.count_nonzero(bwt_symbols == SENTINEL) :
        ]
        if not len(order):
            break
        rows = lf.take(moved_rows).take(order)

        # Move these rows to the front of their blocks, grouped by first symbol and successor block.
        (run_starts,) = (
            is_run_start(bwt_symbols.take(order))
            | is_run_start(target_blocks.take(order))
        ).nonzero()
        sizes = np.append(run_starts[1:], len(rows)) - run_starts
        blocks = block_end.take(rows.take(run_starts))
        is_block_start = is_run_start(blocks)
        starts = (
            block_start.take(blocks)
            + run_starts
            - np.maximum.accumulate(run_starts * is_block_start)
        )
        ends = starts + sizes

        np.maximum.at(block_start, blocks, ends)
        block_start[ends] = starts
        is_split = ends != blocks
        new_ends = ends.compress(is_split)
        lcp[new_ends] = prefix_len
        moved_rows = rows.compress(is_split.repeat(sizes))
        target_blocks = new_ends.astype(np.int32).repeat(sizes.compress(is_split))
        block_end[moved_rows] = target_blocks
    # Each shard's rows are in block order already, so the stable sort only merges those runs.
    return MergeResult(block_end.argsort(kind="stable"), lcp[:-1])


def find_repeated_intervals(
    lcp: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each run of rows that share their first ``length`` symbols."""
    starts = np.flatnonzero(lcp < length)
    sizes = np.diff(starts, append=len(lcp))
    return starts[sizes > 1], sizes[sizes > 1]


def _lf_mapping(transforms: Sequence[np.ndarray]) -> np.ndarray:
    """Map each row to the row of the suffix that starts one symbol earlier."""
    offsets = segment_offsets([len(transform) for transform in transforms])
    lf = np.empty(offsets[-1], np.int64)
    for start, end, transform in zip(offsets, offsets[1:], transforms):
        lf[start:end][transform.argsort(kind="stable")] = np.arange(start, end)
    return lf


def _sort_by_packed_prefix(
    symbols: np.ndarray, lf: np.ndarray, depth: int
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Sort the rows by as many leading symbols as fit in one integer key.

    Return the prefix length, the sorted rows, the block boundaries and the LCP at each boundary.
    A SENTINEL never compares equal to any symbol, so no match spans one.
    """
    n = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 8)
    prefix_len = 1
    successors = np.empty(n, np.int64)
    successors[lf] = np.arange(n)
    keys = symbols.take(successors).astype(np.uint64)
    sentinel_rows = lf.compress(symbols == SENTINEL)
    successors[sentinel_rows] = sentinel_rows
    while 2 * prefix_len <= min(64 // symbol_bits, depth):
        if prefix_len > 1:
            successors = successors.take(successors)
        keys = keys << (symbol_bits * prefix_len) | keys.take(successors)
        prefix_len = 2 * prefix_len
    rows = keys.argsort(kind="stable")
    keys = keys.take(rows)

    # A key's lowest set bit is in its last non-sentinel symbol. Shifting it right by one symbol
    # marks the SENTINEL as a mismatch.
    mismatch_bits = (keys & -keys) >> symbol_bits
    mismatch_bits[1:] |= keys[1:] ^ keys[:-1]
    lcp = np.zeros(n + 1, np.uint8)
    for n_trailing in range(prefix_len):
        lcp[len(sentinel_rows) : n] += mismatch_bits[len(sentinel_rows) :] < 2 ** (
            symbol_bits * n_trailing
        )
    bounds = np.flatnonzero(lcp < prefix_len)
    return prefix_len, rows, bounds, lcp.take(bounds)
