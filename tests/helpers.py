"""Helpers for building small test inputs and comparing results."""

import re
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.schemas import INPUT_SCHEMAS
from tillroll.session import session_settings


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow input table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(spark, table_name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_dataset(folder: Path, **tables) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def collect_tuples(rows: DataFrame) -> list[tuple]:
    return [tuple(row) for row in rows.collect()]


def to_multiset(rows) -> Counter:
    """Count each row's occurrences in a DataFrame or list for order-independent comparison."""
    return Counter(collect_tuples(rows) if isinstance(rows, DataFrame) else rows)


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def failing(rows: DataFrame) -> DataFrame:
    """Add a filter that raises on evaluation to simulate an interrupted job."""
    return rows.where(
        F.assert_true(F.spark_partition_id() < 0, "stopped on purpose").isNull()
    )


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir) -> None:
    """Assert that the columns, types and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = pa.table(connection.sql(sql).arrow())
    actual = result_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        Counter(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    unexpected = list((actual_rows - expected_rows).items())[:3]
    missing = list((expected_rows - actual_rows).items())[:3]
    assert (
        actual_rows == expected_rows
    ), f"unexpected rows {unexpected}, missing rows {missing}"


def get_executed_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scanned_columns(query_df: DataFrame, table_df: DataFrame) -> list[list[str]]:
    """Return the columns read by each of the query's scans of a single-directory table."""
    folder = local_path(table_df.inputFiles()[0]).parent.name
    with session_settings(
        query_df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        plan = query_df._jdf.queryExecution().sparkPlan().toString()
    schemas = re.findall(
        f"FileScan .*/{re.escape(folder)}.* ReadSchema: struct<(.*)>", plan
    )
    return [re.findall(r"(\w+):", schema) for schema in schemas]
