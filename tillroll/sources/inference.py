"""Lossless schema inference for CSV files.

Spark's ``inferSchema`` parses the PIN ``0042`` as the number 42 and the typo ``41d`` as 41.0.
This module infers a type only if every value in the column can be cast to it without loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll.functions.dates import ISO_DATE_PATTERN, ISO_TIMESTAMP_PATTERN
from tillroll.schemas import TEXT
from tillroll.sources.csv_files import CsvFormat

INFERRED_TYPES: dict[str, DataType] = {
    "integer": LongType(),
    "number": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "text": TEXT,
}

# Leading zeros indicate an identifier, not a number, and doubles have only 15 digits of precision.
_PATTERNS = {
    "integer": "[+-]?(?:0|[1-9][0-9]*)",
    "number": r"[+-]?(?!.{17})(?:0|[1-9][0-9]*)(?:\.[0-9]+)?",
    "boolean": "(?i:true|false)",
    "date": ISO_DATE_PATTERN,
    "timestamp": ISO_TIMESTAMP_PATTERN,
}
_INITIAL_SAMPLE_ROWS = 1_000

# A (column name, candidate type name) pair.
_TypeCandidate = tuple[str, str]


def infer_schema(
    spark: SparkSession, path: str, dialect: CsvFormat = CsvFormat()
) -> StructType:
    """Infer a schema, taking column names from the header and types from one full scan."""
    raw_df = spark.read.options(**dialect.options).csv(path)
    df = raw_df.toDF(*(f"column_{position}" for position in range(len(raw_df.columns))))
    candidates = [
        (column, type_name) for column in df.columns for type_name in _PATTERNS
    ]
    # One mismatch rules out a type, so a small sample prunes most candidates before the full scan.
    sample_matches = _evaluate_type_candidates(
        df.limit(_INITIAL_SAMPLE_ROWS), candidates
    )
    matches = _evaluate_type_candidates(
        df,
        [
            candidate
            for candidate in candidates
            if sample_matches[candidate] is not False
        ],
    )

    def get_narrowest_type(column: str) -> DataType:
        return INFERRED_TYPES[
            next(
                (
                    type_name
                    for type_name in _PATTERNS
                    if matches.get((column, type_name))
                ),
                "text",
            )
        ]

    return StructType(
        [
            StructField(name, get_narrowest_type(column))
            for name, column in zip(raw_df.columns, df.columns)
        ]
    )


def get_type_name(data_type: DataType) -> str:
    """Return the ``INFERRED_TYPES`` name for a Spark data type."""
    return next(
        type_name
        for type_name, candidate in INFERRED_TYPES.items()
        if candidate == data_type
    )


def _evaluate_type_candidates(
    df: DataFrame, candidates: list[_TypeCandidate]
) -> dict[_TypeCandidate, bool | None]:
    """Map each candidate to whether all non-null values match it, or None if there are none."""
    if not candidates:
        return {}
    checks = (
        F.bool_and(_matches_type(F.col(column), type_name))
        for column, type_name in candidates
    )
    return dict(zip(candidates, df.agg(*checks).first()))


def _matches_type(value: Column, type_name: str) -> Column:
    is_parseable = (
        value.rlike(rf"^(?:{_PATTERNS[type_name]})\z")
        & value.try_cast(INFERRED_TYPES[type_name]).isNotNull()
    )
    return F.when(value.isNotNull(), is_parseable)
