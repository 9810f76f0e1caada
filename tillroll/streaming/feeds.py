"""File sources for Structured Streaming."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.csv_files import ROWS_PER_FILE, CsvFormat
from tillroll.sources.inputs import Dataset
from tillroll.sources.parquet_files import PARQUET_OPTIONS
from tillroll.sources.scratch import create_scratch_folder

_MIN_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class FileStreamSource:
    """A folder of incoming files: CSV if ``dialect`` is set, otherwise Parquet.

    ``files_per_batch`` limits the micro-batch size when there is a backlog.
    """

    path: str
    schema: StructType
    dialect: CsvFormat | None = None
    files_per_batch: int | None = None

    @property
    def file_format(self) -> str:
        return "csv" if self.dialect else "parquet"

    @property
    def options(self) -> dict[str, str]:
        return self.dialect.options if self.dialect else PARQUET_OPTIONS

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame that reads each file once."""
        if self.dialect:
            self.dialect.warn_if_unsplittable(spark, self.path)
        reader = spark.readStream.options(**self.options)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.path, self.file_format, self.schema)

    def deliver(self, df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Append ``df`` to the source folder as new files."""
        writer = (
            df.select(*self.schema.names).write.mode("append").format(self.file_format)
        )
        writer.options(**self.options, maxRecordsPerFile=rows_per_file).save(self.path)


def create_replay_source(
    dataset: Dataset,
    table_name: str,
    dialect: CsvFormat | None = None,
    batches: int = 3,
) -> FileStreamSource:
    """Create a backfill source that replays an archived table in about ``batches`` micro-batches.

    A table with enough Parquet files is streamed in place. Otherwise, or if CSV is requested, it is
    first staged in a scratch folder.
    """
    df = dataset[table_name]
    source = FileStreamSource(dataset.path(table_name), df.schema, dialect)
    file_count = len(df.inputFiles())
    if dialect or file_count < batches:
        folder = create_scratch_folder(dataset.spark, "feed")
        source = replace(source, path=folder.path)
        source.deliver(df, _compute_rows_per_file(df, batches))
        file_count = sum(file_name.startswith("part-") for file_name in folder.names())
    return replace(source, files_per_batch=math.ceil(file_count / batches))


def _compute_rows_per_file(df: DataFrame, batches: int) -> int:
    """Compute a row limit per file that lets each batch use every core without creating tiny files."""
    rows_per_batch = df.count() // batches + 1
    rows_per_core = math.ceil(
        rows_per_batch / df.sparkSession.sparkContext.defaultParallelism
    )
    return min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_FILE), ROWS_PER_FILE)
