"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SLICE_BYTES = 2**17


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values; each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - segment_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def word_bounds(data: bytes) -> np.ndarray:
    """Return a 2 x N array of start and end offsets for words delimited by ASCII whitespace."""
    byte_values = np.frombuffer(b" %b " % data, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    return np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]).reshape(-1, 2).T


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``target_bytes`` of ``column`` data each, without splitting rows.

    This keeps per-byte and per-word arrays small enough to fit in the CPU cache.
    """
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 64
        slice_starts = np.flatnonzero(
            is_run_start(segment_offsets(lengths)[:-1] // target_bytes)
        )
        for start, end in zip(slice_starts, [*slice_starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
