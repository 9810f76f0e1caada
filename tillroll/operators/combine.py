"""Putting DataFrames together: labelled unions, and joins whose key may be hot."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_BROADCAST_ENTRY = 64


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of all frames, matched by column name, repeats included."""
    return reduce(DataFrame.unionByName, frames)


def union_with_label(frames: Mapping[str, DataFrame], label: str) -> DataFrame:
    """All rows of all frames, with a last column ``label`` that says which frame each is from."""
    return union_all(
        rows.withColumn(label, F.lit(name)) for name, rows in frames.items()
    )


def fits_broadcast(keys: DataFrame) -> bool:
    """Measure whether a one-column table is small enough to send to every executor."""
    (key,) = keys.columns
    entry_bytes = F.octet_length(F.concat_ws("", key)) + _BYTES_PER_BROADCAST_ENTRY
    return (keys.agg(F.sum(entry_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """A one-column table, marked for broadcast only if :func:`fits_broadcast` allows it."""
    return F.broadcast(keys) if fits_broadcast(keys) else keys


def join_aggregate(
    rows: DataFrame,
    summary: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join rows to an aggregate that is grouped by the join key, even if one key is hot.

    Adaptive execution splits a hot key only when both sides of the join come straight from a
    shuffle. An aggregate is partitioned by its key already, so it would get no shuffle and all of
    that key's rows would meet in one task. Rebalancing the small side restores the shuffle.
    """
    return rows.join(summary.hint("rebalance"), on, how)
