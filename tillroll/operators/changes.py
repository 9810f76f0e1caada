"""Update, delete, merge and drop-column operations on stored tables.

Each operation is atomic and rewrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.combine import fits_broadcast
from tillroll.sources.scratch import materialized
from tillroll.sources.tables import PartitionSpec, Table

REMOVED = "removed"


def create_rows_from_values(
    table: Table, values: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from a few literal rows using the table's schema. Omitted columns are null."""
    schema = table.read().schema
    unknown_columns = {name for row in values for name in row} - set(schema.names)
    if unknown_columns:
        raise ValueError(
            f"The table has no column {', '.join(sorted(unknown_columns))}"
        )
    return table.spark.createDataFrame([dict(row) for row in values], schema)


def update_where(
    table: Table, condition: Column, assignments: Mapping[str, Column]
) -> None:
    """Update rows matching ``condition``. All assignments are evaluated against the original row."""
    update_exprs = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    matched = table.read().filter(condition)
    table.rewrite(matched, lambda rows: rows.withColumns(update_exprs), in_place=True)


def update_from(table: Table, new_values: DataFrame, key: str) -> None:
    """Update rows matched on ``key`` with the columns of ``new_values`` (one row per key)."""
    update_columns = [name for name in new_values.columns if name != key]
    upsert(table, table.read().drop(*update_columns).join(new_values, key), key)


def delete_where(
    table: Table, condition: Column, among: DataFrame | None = None
) -> None:
    """Delete rows matching ``condition``. Rows where it evaluates to null are kept.

    ``among`` limits the search to a subset of the table, which must contain all matching rows.
    """
    matched = (table.read() if among is None else among).filter(condition)
    table.rewrite(
        matched, lambda rows: rows.filter(~condition.eqNullSafe(True)), in_place=True
    )


def delete_keys(table: Table, keys: DataFrame, key: str) -> None:
    """Delete rows whose key is in ``keys``. Null, unmatched and duplicate keys are tolerated."""
    with materialized(
        to_merge_outcomes(keys.select(key).distinct(), removed=True)
    ) as outcomes:
        merge(table, outcomes, key)


def upsert(table: Table, rows: DataFrame, key: str) -> None:
    """Insert ``rows`` (one per key), replacing any existing rows with the same key."""
    with materialized(to_merge_outcomes(rows)) as outcomes:
        merge(table, outcomes, key)


def merge(table: Table, outcomes: DataFrame, key: str) -> None:
    """Apply one outcome per key: a full-row upsert, or a delete if ``removed`` is true.

    ``outcomes`` is read several times, so it should be materialized. Existing keys are looked up
    once. If the outcome keys are small enough to broadcast, no existing rows are shuffled;
    otherwise, the rows in the affected partitions are shuffled once.
    """
    keys, upserts, layout = (
        outcomes.select(key),
        get_upsert_rows(outcomes),
        table.layout,
    )
    can_broadcast = fits_broadcast(keys)
    if can_broadcast:
        keys = F.broadcast(keys)
    matched = table.scan().join(keys, key, "left_semi")
    if can_broadcast or layout is None:
        table.rewrite(
            matched,
            lambda rows: rows.join(keys, key, "left_anti"),
            upserts,
            in_place=True,
        )
        return
    with materialized(
        matched.select(key, F.col(layout.column).cast("string"))
    ) as matched_keys:
        anti_join = partial(
            _range_anti_join, leaving=matched_keys, key=key, layout=layout
        )
        table.rewrite(matched_keys, anti_join, upserts, in_place=True)


def to_merge_outcomes(rows: DataFrame, removed: bool = False) -> DataFrame:
    """Convert rows to merge outcomes: all upserts, or all deletes if ``removed`` is true."""
    return rows.withColumn(REMOVED, F.lit(removed))


def get_upsert_rows(outcomes: DataFrame) -> DataFrame:
    """Return the rows to upsert from the merge outcomes."""
    return outcomes.filter(~F.col(REMOVED)).drop(REMOVED)


def drop_column(table: Table, column: str) -> list[str]:
    """Rewrite the table without ``column`` and purge the obsolete files written by this run.

    Returns the directories from earlier runs, which may still contain the column's values.
    """
    if column in table.column_types:
        table.replace(table.read().drop(column), table.layout)
    return table.purge()


def _range_anti_join(
    rows: DataFrame, leaving: DataFrame, key: str, layout: PartitionSpec
) -> DataFrame:
    """Anti join with ``leaving`` using a range shuffle on partition and key that the write reuses."""
    partition = F.col(layout.column).cast("string")
    row = F.struct(*rows.columns).alias("row")
    keyed_rows = layout.assign(rows).select(key, partition, row)
    is_deleted = F.bool_or(F.col("row").isNull()).over(
        Window.partitionBy(layout.column, key)
    )
    return (
        keyed_rows.unionByName(leaving, allowMissingColumns=True)
        .repartitionByRange(layout.column, key)
        .select("row", is_deleted.alias("leaves"))
        .filter("NOT leaves")
        .select("row.*")
    )
