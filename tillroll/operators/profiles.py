"""Column-level data profiling, with each profile computed in a single pass over the table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import zero_if_null
from tillroll.functions.text import is_blank
from tillroll.operators.combine import union_all
from tillroll.schemas import TEXT


def aggregate_per_column(
    df: DataFrame, aggregates_by_column: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute each column's aggregates and return one row per ``column_name``."""
    column_structs = [
        F.struct(F.lit(name).alias("column_name"), *aggregates)
        for name, aggregates in aggregates_by_column.items()
    ]
    return df.agg(F.array(*column_structs).alias("entries")).select(F.inline("entries"))


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports, adding ``table_name`` as the first column."""
    return union_all(
        report.select(F.lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )


def list_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, position and data type without reading any rows."""
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(data_type).alias("data_type"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.sparkSession.tvf.inline(F.array(*column_structs))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, row count, non-null count and, for strings, UTF-8 size."""

    def sum_text_bytes(name: str) -> Column:
        if df.schema[name].dataType != TEXT:
            return F.lit(None).cast("long")
        return zero_if_null(F.sum(F.octet_length(name)))

    return aggregate_per_column(
        df,
        {
            name: [
                F.lit(position).alias("column_position"),
                F.count("*").alias("row_count"),
                F.count(name).alias("value_count"),
                sum_text_bytes(name).alias("text_bytes"),
            ]
            for position, name in enumerate(df.columns, start=1)
        },
    )


def count_missing_values(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Count the nulls and blank strings in each required column."""

    def is_blank_string(name: str) -> Column:
        return (
            is_blank(F.col(name)) if df.schema[name].dataType == TEXT else F.lit(False)
        )

    return aggregate_per_column(
        df,
        {
            name: [
                F.count("*").alias("row_count"),
                F.count_if(F.col(name).isNull()).alias("null_count"),
                F.count_if(is_blank_string(name)).alias("blank_count"),
            ]
            for name in required
        },
    )


def count_oversized_values(
    df: DataFrame,
    max_lengths: Mapping[str, int],
    custom_checks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count the values exceeding each column's length limit and report the maximum length.

    ``custom_checks`` maps additional columns to a violation condition; their ``max_length`` is null.
    """

    def build_aggregates(is_violation: Column, max_length: Column) -> list[Column]:
        return [
            F.count_if(is_violation).alias("violation_count"),
            max_length.alias("max_length"),
        ]

    length_aggregates = {
        name: build_aggregates(F.length(name) > limit, F.max(F.length(name)))
        for name, limit in max_lengths.items()
    }
    custom_aggregates = {
        name: build_aggregates(condition, F.lit(None).cast("int"))
        for name, condition in (custom_checks or {}).items()
    }
    return aggregate_per_column(df, length_aggregates | custom_aggregates)


def count_unparseable_values(
    df: DataFrame, parsed_columns: Mapping[str, Column]
) -> DataFrame:
    """Count the missing, parseable and unparseable values in each string column."""

    def build_aggregates(name: str, parsed: Column) -> list[Column]:
        non_blank_count = F.count_if(~is_blank(F.col(name)))
        parsed_count = F.count(parsed)
        return [
            (F.count("*") - non_blank_count).alias("missing_count"),
            parsed_count.alias("readable_count"),
            (non_blank_count - parsed_count).alias("unreadable_count"),
        ]

    return aggregate_per_column(
        df,
        {
            name: build_aggregates(name, parsed)
            for name, parsed in parsed_columns.items()
        },
    )
