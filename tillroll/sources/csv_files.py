"""Lossless reading and writing of CSV files with a header and ``"`` quoting.

Leading and trailing whitespace, quotes, backslashes, delimiters and line breaks are preserved.
Empty strings and nulls are not distinguished in a file; both are read as null.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.folders import Folder

log = logging.getLogger(__name__)

# Multiline CSV files cannot be split across tasks, so keep each file small.
ROWS_PER_FILE = 1_000_000
LARGE_FILE_BYTES = 2**30


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect settings.

    Disable ``multiline`` for feeds with no embedded line breaks so that Spark can split a large
    file across multiple tasks.
    """

    separator: str = ","
    line_end: str = "\n"
    multiline: bool = True

    @property
    def options(self) -> dict[str, str]:
        """The dialect as options for Spark's CSV reader and writer."""
        return {
            "header": "true",
            "sep": self.separator,
            "lineSep": self.line_end,
            "multiLine": str(self.multiline).lower(),
            "escape": '"',
            # The default is NUL, which would strip NUL characters from quoted values.
            "charToEscapeQuoteEscaping": '"',
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }

    def warn_if_unsplittable(self, spark: SparkSession, path: str) -> None:
        """Log a warning if multiline mode forces a single task to read a large file at ``path``."""
        if self.multiline and (
            size := Folder(spark, path).largest_file(LARGE_FILE_BYTES)
        ):
            hint = "turn multiline off (--single-line) if no value holds a line break"
            log.warning(
                "One task will read a file of %d MB in %s; %s", size >> 20, path, hint
            )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, dialect: CsvFormat = CsvFormat()
) -> DataFrame:
    """Read a CSV file or directory, mapping columns by position. Unparseable values become null."""
    dialect.warn_if_unsplittable(spark, path)
    return spark.read.schema(schema).options(**dialect.options).csv(path)


def create_csv_writer(
    rows: DataFrame,
    dialect: CsvFormat = CsvFormat(),
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrameWriter:
    """Create a CSV writer that preserves row order and writes a header to each file."""
    return rows.write.format("csv").options(
        **dialect.options, maxRecordsPerFile=rows_per_file
    )
