"""Word shingling, similarity sketches and LSH banding.

The sketch is from Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). In each
round every shingle is hashed to one of t bins, and a bin keeps the minimum value from the earliest
round that reached it. After t random rounds, round t + i assigns every shingle to bin i, so no bin
stays empty, even for a single shingle. Two sets match in a bin with probability equal to their
Jaccard similarity, and the number of matching bins is as concentrated as with t independent hash
functions, at an expected cost of O(n + t log t) instead of O(n t).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import xxhash

from tillroll.llm.arrays import GOLDEN_RATIO_64, mix64

Count = TypeVar("Count")

_EMPTY_BIN = np.iinfo(np.uint64).max
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)
_MIN_BAND_AGREEMENT = 0.3
_MAX_BAND_WIDTH = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace and ASCII-lowercased. The LSH bands are sized so that a pair
    exactly at the threshold shares no band with probability at most ``miss_rate``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def band_width(self) -> int:
        """The most bins per band that still meet ``_MIN_BAND_AGREEMENT`` at the threshold."""
        widths = range(1, _MAX_BAND_WIDTH + 1)
        return max(
            (n for n in widths if self.threshold**n >= _MIN_BAND_AGREEMENT), default=1
        )

    @property
    def n_bands(self) -> int:
        band_miss_rate = max(1 - self.threshold**self.band_width, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate))

    def reached(self, intersection_size: Count, union_size: Count) -> Count:
        """Check whether the Jaccard similarity meets the threshold, in exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. A too-short text forms one shingle."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + len(hashes)]
            )
        hashes = np.sort(hashes)
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def compute_sketch(shingles: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the sketch. Each bin packs the round that filled it, followed by 32 hash bits."""
    bins = np.full(n_bins, _EMPTY_BIN, np.uint64)
    if not len(shingles):
        return bins
    # Later rounds cannot overwrite earlier ones, so batch the rounds that are likely to be needed.
    batch_size = math.ceil(n_bins * math.log(2 * n_bins) / len(shingles))
    for start in range(0, 2 * n_bins, batch_size):
        rounds = np.arange(start, min(start + batch_size, 2 * n_bins), dtype=np.uint64)[
            :, None
        ]
        hashes = mix64(shingles + rounds * GOLDEN_RATIO_64)
        random_bins = ((hashes >> _HALF_BITS) * np.uint64(n_bins)) >> _HALF_BITS
        bin_indices = np.where(rounds < n_bins, random_bins, rounds - np.uint64(n_bins))
        values = (rounds << _HALF_BITS) | (hashes & _LOW_HALF_MASK)
        np.minimum.at(bins, bin_indices.view(np.int64).ravel(), values.ravel())
        if bins.max() != _EMPTY_BIN:
            break
    return bins


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a 64-bit LSH key per band for each row of ``sketches``, seeded by band index."""
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for values in sketches.reshape(len(sketches), n_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys ^ values)
    return keys.view(np.int64)
