"""Primary key, foreign key and not-null checks, run as jobs because Parquet enforces none."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.combine import (
    broadcast_if_small,
    fits_broadcast,
    union_with_label,
    union_all,
)
from tillroll.session import run_concurrently
from tillroll.sources.scratch import Materializer, materialize

# Maps each foreign key column to a single-column DataFrame of valid parent keys.
ForeignKeys = Mapping[str, DataFrame]

LOADED = "loaded"


class ConstraintViolation(ValueError):
    """Raised when rows are rejected. ``violations`` maps each rule to its invalid row count."""

    def __init__(self, violations: Mapping[str, int]) -> None:
        self.violations = dict(violations)
        details = ", ".join(
            f"{rule} ({count})" for rule, count in sorted(violations.items())
        )
        super().__init__(f"The rows were refused: {details}")


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the primary key values that are duplicated or null.

    ``row_count`` is the number of rows per key and ``version_count`` the number of distinct rows.
    Only rows with a violating key are compared in full; for the rest, only the key is shuffled.
    """
    key_counts = df.groupBy(F.col(key).alias("_suspect")).count()
    invalid_keys = key_counts.filter(
        (F.col("count") > 1) | F.col("_suspect").isNull()
    ).drop("count")
    join_condition = F.col(key).eqNullSafe(F.col("_suspect"))
    return (
        deduplicate_with_counts(
            df.join(
                broadcast_if_small(materialize(invalid_keys)),
                join_condition,
                "left_semi",
            )
        )
        .groupBy(key)
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("version_count"))
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with the number of occurrences in ``row_count``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("row_count"))


def find_orphan_keys(
    child_df: DataFrame, column: str, parent_keys: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return the non-null foreign key values that match no parent key, with their ``row_count``.

    The child table is aggregated to one row per value before the join.
    """
    return (
        child_df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"), *aggregates)
        .join(parent_keys.toDF(column), column, "left_anti")
    )


def find_existing_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming keys already present in ``existing_df``, whose keys must be unique.

    If the incoming keys fit in a broadcast, the existing keys are scanned without a shuffle.
    """
    incoming_keys = broadcast_if_small(incoming_df.select(key).distinct())
    return existing_df.select(key).join(incoming_keys, key, "left_semi")


def check_insert(
    df: DataFrame,
    existing_df: DataFrame,
    key: str,
    foreign_keys: ForeignKeys | None = None,
    required: Sequence[str] = (),
) -> None:
    """Raise ``ConstraintViolation`` if inserting ``df`` into ``existing_df`` violates a rule."""
    incoming_keys = deduplicate_with_counts(df.select(key).dropna())
    checks = {
        f"repeated {key}": incoming_keys.filter(F.col("row_count") > 1),
        f"existing {key}": incoming_keys.join(
            find_existing_keys(df, existing_df, key), key
        ),
    }
    for name, parent_keys in (foreign_keys or {}).items():
        checks[f"unknown {name}"] = find_orphan_keys(df, name, parent_keys)
    counts_df = union_with_label(
        {rule: invalid_df.select("row_count") for rule, invalid_df in checks.items()},
        "rule",
    )
    null_checks = (
        F.when(F.col(name).isNull(), f"missing {name}")
        for name in sorted({key, *required})
    )
    missing_df = df.select(
        F.lit(1).alias("row_count"), F.explode(F.array(*null_checks)).alias("rule")
    )

    violations = dict(
        counts_df.union(missing_df.dropna()).groupBy("rule").sum("row_count").collect()
    )
    if violations:
        raise ConstraintViolation(violations)


def check_references(df: DataFrame, foreign_keys: ForeignKeys) -> None:
    """Raise ``ConstraintViolation`` if any row references a parent that does not exist."""
    orphan_counts = {
        f"unknown {name}": find_orphan_keys(df, name, parent_keys)
        .agg(F.sum("row_count"))
        .first()[0]
        for name, parent_keys in foreign_keys.items()
    }
    if violations := {rule: count for rule, count in orphan_counts.items() if count}:
        raise ConstraintViolation(violations)


def flag_orphans(child_df: DataFrame, foreign_keys: ForeignKeys) -> DataFrame:
    """Add ``is_orphan``: whether any of the row's non-null foreign keys has no parent."""
    return _flag_invalid_rows(
        child_df,
        _measure_invalid_values(
            _find_orphan_keys_by_column(child_df, foreign_keys), materialize
        ),
        "is_orphan",
    )


class StagedRows(NamedTuple):
    """Materialized ``rows``, plus a ``marked`` copy where ``is_suspect`` flags possible duplicates.

    ``all_suspect`` means there were too many duplicate keys to broadcast, so every row is flagged.
    """

    rows: DataFrame
    marked: DataFrame
    all_suspect: bool


def stage_and_flag_duplicates(
    df: DataFrame, key: str, materializer: Materializer
) -> StagedRows:
    """Materialize the incoming rows once and flag possible duplicates for a full-row comparison.

    Only key hashes are shuffled to find duplicates, and only rows with a duplicate hash are
    flagged. If there are too many duplicate hashes to broadcast, all rows are flagged.
    """
    df = materializer(df)
    key_hash = F.xxhash64(key).alias("_mark")
    (duplicate_hashes,) = _measure_invalid_values(
        [df.groupBy(key_hash).count().filter("count > 1").drop("count")], materializer
    )
    if duplicate_hashes.is_small:
        flagged_df = _flag_invalid_rows(
            df.select("*", key_hash), [duplicate_hashes], "is_suspect"
        ).drop("_mark")
    else:
        flagged_df = df.withColumn("is_suspect", F.lit(True))
    return StagedRows(df, flagged_df, all_suspect=not duplicate_hashes.is_small)


def validate_rows(
    staged: StagedRows,
    key: str,
    required: Sequence[str],
    foreign_keys: ForeignKeys,
    materializer: Materializer,
) -> DataFrame:
    """Assign an ``outcome`` to every staged row, using the first rule that matches:

    - ``missing_required``: the key or a required column is null;
    - ``key_conflict``: another complete row has the same key and different values;
    - ``copy``: an exact duplicate (all but one of a set of identical rows);
    - ``orphan``: a foreign key has no parent;
    - ``loaded``.

    ``row_count`` is the number of input rows each output row represents, and is 1 for loaded rows.

    All potentially invalid rows are materialized in one pass. Filtering the result for rejected
    rows reads only those, because the rest are in a union branch with a constant outcome.
    """
    columns = staged.rows.columns
    is_suspect = F.col("is_suspect")
    is_incomplete = reduce(or_, (F.col(name).isNull() for name in (key, *required)))
    may_be_invalid = is_incomplete | is_suspect | F.col("is_orphan")
    orphan_keys = _measure_invalid_values(
        _find_orphan_keys_by_column(staged.rows, foreign_keys), materializer
    )
    flagged_df = _flag_invalid_rows_for_reuse(
        staged.marked, orphan_keys, "is_orphan", materializer
    )
    to_validate_df = (
        flagged_df
        if staged.all_suspect
        else materializer(flagged_df.filter(may_be_invalid))
    )

    deduped_df = materializer(
        deduplicate_with_counts(to_validate_df.filter(is_suspect).drop("is_suspect"))
    )
    version_counts = deduped_df.filter(~is_incomplete).groupBy(key).count()
    conflicting_keys = _measure_invalid_values(
        [version_counts.filter(F.col("count") > 1).select(key)], materializer
    )
    deduped_df = _flag_invalid_rows_for_reuse(
        deduped_df, conflicting_keys, "is_contested", materializer
    )

    def outcome_columns(outcome: Column, row_count: Column) -> list[Column]:
        return [outcome.alias("outcome"), row_count.cast("long").alias("row_count")]

    def to_struct_array(*field_lists: list[Column]) -> Column:
        return F.array(*map(F.struct, field_lists))

    one, occurrences = F.lit(1), F.col("row_count")
    rejection_reason = F.when(is_incomplete, "missing_required").otherwise("orphan")
    first_row_outcome = F.when(F.col("is_orphan"), "orphan").otherwise(LOADED)
    outcomes = (
        F.when(
            is_incomplete,
            to_struct_array(outcome_columns(F.lit("missing_required"), occurrences)),
        )
        .when(
            F.col("is_contested"),
            to_struct_array(outcome_columns(F.lit("key_conflict"), occurrences)),
        )
        .otherwise(
            to_struct_array(
                outcome_columns(first_row_outcome, one),
                outcome_columns(F.lit("copy"), occurrences - 1),
            )
        )
    )
    return union_all(
        [
            deduped_df.select(*columns, F.inline(outcomes)).filter(
                F.col("row_count") > 0
            ),
            to_validate_df.filter(~is_suspect).select(
                *columns, *outcome_columns(rejection_reason, one)
            ),
            flagged_df.filter(~may_be_invalid).select(
                *columns, *outcome_columns(F.lit(LOADED), one)
            ),
        ]
    )


class _InvalidValues(NamedTuple):
    """The invalid values of one column, in a DataFrame that uses the same column name."""

    values: DataFrame
    is_small: bool


def _find_orphan_keys_by_column(
    child_df: DataFrame, foreign_keys: ForeignKeys
) -> list[DataFrame]:
    return [
        find_orphan_keys(child_df, column, parent_keys).select(column)
        for column, parent_keys in foreign_keys.items()
    ]


def _measure_invalid_values(
    invalid_dfs: Sequence[DataFrame], materializer: Materializer
) -> list[_InvalidValues]:
    def materialize_and_measure(values_df: DataFrame) -> _InvalidValues:
        materialized_df = materializer(values_df)
        return _InvalidValues(materialized_df, fits_broadcast(materialized_df))

    jobs = [partial(materialize_and_measure, values_df) for values_df in invalid_dfs]
    return run_concurrently(invalid_dfs[0].sparkSession, jobs) if jobs else []


def _flag_invalid_rows(
    df: DataFrame, invalid_values: Sequence[_InvalidValues], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the row has an invalid value in any column.

    There are far fewer invalid values than parent keys. Joining to them instead of the parent
    tables avoids shuffling data that is mostly valid.
    """
    df = df.withColumn(flag_column, F.lit(False))
    for values_df, is_small in invalid_values:
        (column,) = values_df.columns
        lookup_df = (F.broadcast(values_df) if is_small else values_df).toDF("_fault")
        df = (
            df.join(lookup_df, F.col(column) == F.col("_fault"), "left")
            .withColumn(flag_column, F.col(flag_column) | F.col("_fault").isNotNull())
            .drop("_fault")
        )
    return df


def _flag_invalid_rows_for_reuse(
    df: DataFrame,
    invalid_values: Sequence[_InvalidValues],
    flag_column: str,
    materializer: Materializer,
) -> DataFrame:
    """Like :func:`_flag_invalid_rows`, but materialize if reuse would repeat a shuffle."""
    flagged_df = _flag_invalid_rows(df, invalid_values, flag_column)
    return (
        flagged_df
        if all(invalid.is_small for invalid in invalid_values)
        else materializer(flagged_df)
    )
