"""Sampling and prefix sums in seeded random order, for data too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROWS_PER_SLICE = 200_000
_MIN_SLICE_BITS = 8
_OVERSAMPLE_MARGIN = 200


def top_n_by_hash(
    df: DataFrame, n: int, row_hash: Column, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows by ``row_hash``, a uniform 64-bit hash, then by ``tiebreakers``.

    A plain top-n sends n rows from every partition to one task. Prefiltering to the lowest hashes
    leaves about 2n rows in total; the probability of fewer than n is below 1e-40. ``df`` is scanned
    twice and should be materialized.
    """
    n_hash_values = 2**64 * (2 * n + _OVERSAMPLE_MARGIN) // max(df.count(), 1)
    return (
        df.filter(row_hash <= min(n_hash_values - 2**63, 2**63 - 1))
        .orderBy(row_hash, *tiebreakers)
        .limit(n)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    row_hash: Column,
    tiebreakers: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add a ``before`` column: the sum of ``amount`` over the preceding rows of the same group.

    Rows are ordered by ``row_hash``, a uniform 64-bit hash, then by the ``tiebreakers`` columns.
    The leading hash bits split each group into evenly sized slices. One window runs within each
    slice and another over the slice totals, so the number of slices does not affect the result.
    ``df`` is scanned three times and should be materialized; ``group_col`` must not contain nulls.
    """
    slice_bits = max(_MIN_SLICE_BITS, (df.count() // _ROWS_PER_SLICE).bit_length())
    sliced = df.withColumns(
        {
            "_draw": row_hash,
            "_slice": F.shiftright(row_hash, 64 - slice_bits),
            "_amount": amount,
        }
    )
    slice_offsets = (
        sliced.groupBy(group_col, "_slice")
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            group_col,
            "_slice",
            _exclusive_prefix_sum([group_col], ["_slice"]).alias("_start"),
        )
    )
    return (
        sliced.join(slice_offsets, [group_col, "_slice"])
        .withColumn(
            "before",
            F.col("_start")
            + _exclusive_prefix_sum([group_col, "_slice"], ["_draw", *tiebreakers]),
        )
        .select(*df.columns, "before")
    )


def _exclusive_prefix_sum(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_amount").over(window) - F.col("_amount")
