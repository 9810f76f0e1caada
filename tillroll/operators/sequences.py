"""Per-key window operations that avoid sending all rows of a skewed key to a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.sources.scratch import materialize

Measures = Callable[[WindowSpec], Mapping[str, Column]]

MAX_GROUP_ROWS = 50_000


def get_first_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based row number in ``place``.

    Spark applies the limit in every input partition before the shuffle, so a skewed key
    contributes at most ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def get_first_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key."""
    return get_first_n_per_key(df, key, order_by, 1).drop("place")


def with_trailing_window(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    width: int,
    measures: Measures,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add a per-key row number (``place``) and measures over the ``width`` rows ending at each row.

    ``order_by`` must have no ties within a key. Keys with up to ``max_group_rows`` rows use a
    regular window. Larger keys are split into blocks, which gives the same result.
    """
    key_counts = df.groupBy(F.col(key).alias("_large_key")).count()
    skewed_keys = materialize(
        key_counts.filter(F.col("count") > max_group_rows).drop("count")
    )
    if skewed_keys.isEmpty():
        return _apply_window_per_key(df, key, order_by, width, measures)

    join_condition = F.col(key).eqNullSafe(F.col("_large_key"))
    regular_df = df.join(skewed_keys, join_condition, "left_anti")
    skewed_df = _number_rows_distributed(
        df.join(skewed_keys, join_condition, "left_semi"), key, order_by
    )
    return _apply_window_per_key(
        regular_df, key, order_by, width, measures
    ).unionByName(
        _apply_window_in_blocks(
            skewed_df, key, width, measures, max(max_group_rows, width)
        )
    )


def _apply_window_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    width: int,
    measures: Measures,
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*order_by)
    row_number = F.row_number().over(window).cast("long")
    return df.withColumns(
        {"place": row_number, **measures(window.rowsBetween(1 - width, 0))}
    )


def _number_rows_distributed(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign per-key row numbers using a distributed sort and cumulative partition row counts."""
    # Range partition boundaries are sampled, so materialize the result before reading it twice.
    sorted_df = materialize(
        df.orderBy(key, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    ).withColumn("_run", F.struct(key, "_slice"))
    partition_stats = sorted_df.groupBy("_run").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(f"_run.{key}").orderBy("_run._slice")
    )
    offsets_df = materialize(
        partition_stats.select(
            "_run", (cumulative_count - F.col("last")).alias("_shift")
        )
    )
    row_number = F.col("_serial") + F.col("_shift")
    return sorted_df.join(offsets_df, "_run").select(
        *df.columns, row_number.alias("place")
    )


def _apply_window_in_blocks(
    numbered_df: DataFrame, key: str, width: int, measures: Measures, block_size: int
) -> DataFrame:
    """Apply the window per block of consecutive rows, copying trailing rows into the next block."""
    block_id = F.expr(f"place div {block_size}")
    last_block_id = F.expr(f"(place + {width - 1}) div {block_size}")
    window = (
        Window.partitionBy(key, "_block").orderBy("place").rowsBetween(1 - width, 0)
    )
    return (
        numbered_df.withColumn("_block", F.explode(F.sequence(block_id, last_block_id)))
        .withColumns(dict(measures(window)))
        .filter(F.col("_block") == block_id)
        .drop("_block")
    )
