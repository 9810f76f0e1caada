"""Per-file scan metrics for measuring how much data a query reads."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_per_file(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the ``path``, ``bytes``, ``row_count`` and aggregates for each file of a table.

    The count and aggregates are null for files that contribute no rows to ``df``.
    """
    by_file = df.withColumn("path", F.input_file_name()).groupBy("path")
    return _files(df).join(
        by_file.agg(F.count("*").alias("row_count"), *aggregates), "path", "left"
    )


def parquet_column_bytes(path: Column, columns: Sequence[str]) -> Column:
    """Return the bytes needed to read ``columns`` from a Parquet file: column chunks plus footer.

    Footers are read on the executors, one file at a time.
    """
    selected_columns = frozenset(columns)

    @F.pandas_udf("long")
    def needed_bytes(paths: pd.Series) -> pd.Series:
        from pyarrow import fs, parquet

        def get_read_size(uri: str) -> int:
            filesystem, file_path = fs.FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )
            footer = parquet.read_metadata(file_path, filesystem=filesystem)
            chunks = (
                footer.row_group(group_index).column(column_index)
                for group_index in range(footer.num_row_groups)
                for column_index in range(footer.num_columns)
            )
            return footer.serialized_size + sum(
                chunk.total_compressed_size
                for chunk in chunks
                if chunk.path_in_schema.partition(".")[0] in selected_columns
            )

        return paths.map(get_read_size)

    return needed_bytes(path)


def _files(df: DataFrame) -> DataFrame:
    """List the data files in a table's directories without reading their contents."""
    directories = sorted({unquote(uri).rpartition("/")[0] for uri in df.inputFiles()})
    files_df = df.sparkSession.read.format("binaryFile").load(directories)
    return files_df.select(
        F.input_file_name().alias("path"), F.col("length").alias("bytes")
    )
