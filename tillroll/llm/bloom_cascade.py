"""Exact set membership over a known universe, as a Spark expression.

Implements the filter cascade of Larisch et al., "CRLite" (2017). The first Bloom filter contains
the members. The second contains the first filter's false positives from the universe, the third the
second's false positives among the members, and so on until a level has none. The first level is
sized to produce about as many false positives as there are members, so the cascade grows linearly
with the member count and only logarithmically with the size of the universe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.steps import steps

MAX_CASCADE_BYTES = 16 * 2**20
_LATER_ERROR_RATE = 1 / 32


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter. ``words`` holds its bitset as a constant array of 64-bit integers."""

    depth: int
    n_bits: int
    n_hashes: int
    words: Column

    def admits(self, key: Column) -> Column:
        positions = _bit_positions(key, self.depth, self.n_bits, self.n_hashes)
        bit_checks = (
            F.getbit(F.get(self.words, _word_index(pos)), _bit_offset(pos)) == 1
            for pos in positions
        )
        return reduce(lambda left, right: left & right, bit_checks)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters that alternately encode members and non-members, starting with members."""

    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Check whether a key is a member. The result is exact only for keys in the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = F.when(level.admits(key), ~is_member).otherwise(False)
        return is_member


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade for ``members_df`` over ``universe_df``; both need a non-null ``key`` column.

    Duplicate keys are allowed, and members need not occur in the universe. The universe is counted
    and then filtered once; only the keys that pass the first level are shuffled. The cascade is
    embedded in the query plan, so ``ValueError`` is raised if it would exceed ``max_bytes``.
    """
    levels: list[BloomLevel] = []
    with steps(members_df.sparkSession) as materialize:
        included_df, excluded_df = materialize(
            members_df.select("key").distinct()
        ), universe_df.select("key")
        while n_keys := included_df.count():
            error_rate = _LATER_ERROR_RATE
            if not levels:
                error_rate = min(error_rate, n_keys / max(excluded_df.count(), 1))
            n_hashes = math.ceil(-math.log2(error_rate))
            n_bits = 64 * math.ceil(n_keys * n_hashes / math.log(2) / 64)
            if n_bits + sum(level.n_bits for level in levels) > 8 * max_bytes:
                raise ValueError(f"The keys do not fit a cascade of {max_bytes} bytes")
            levels.append(_build_level(included_df, len(levels), n_bits, n_hashes))
            positives_df = excluded_df.filter(
                levels[-1].admits(F.col("key"))
            ).distinct()
            included_df, excluded_df = (
                materialize(positives_df.exceptAll(included_df)),
                included_df,
            )
    return BloomCascade(tuple(levels))


def _build_level(
    keys_df: DataFrame, depth: int, n_bits: int, n_hashes: int
) -> BloomLevel:
    position = F.col("place")
    words_df = (
        keys_df.select(
            F.explode(F.array(*_bit_positions("key", depth, n_bits, n_hashes))).alias(
                "place"
            )
        )
        .groupBy(_word_index(position))
        .agg(
            F.bit_or(
                F.call_function(
                    "shiftleft", F.lit(1).cast("long"), _bit_offset(position)
                )
            )
        )
    )
    words_by_index = dict(words_df.collect())
    # A single string literal needs only one JVM call, and Spark constant-folds it into an array.
    words_csv = ",".join(str(words_by_index.get(i, 0)) for i in range(n_bits // 64))
    return BloomLevel(
        depth, n_bits, n_hashes, F.split(F.lit(words_csv), ",").cast("array<long>")
    )


def _bit_positions(
    key: Column | str, depth: int, n_bits: int, n_hashes: int
) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(depth), F.lit(i), key), n_bits) for i in range(n_hashes)
    ]


def _word_index(position: Column) -> Column:
    return F.shiftright(position, 6).cast("int")


def _bit_offset(position: Column) -> Column:
    return position.bitwiseAND(63).cast("int")
