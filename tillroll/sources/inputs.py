"""Input sources: a landing zone of CSV exports, or a dataset of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import EXPORTS, INPUT_SCHEMAS, Export
from tillroll.session import run_concurrently
from tillroll.sources.csv_files import CsvFormat, create_csv_writer, read_csv
from tillroll.sources.scratch import create_scratch_folder


class RawTables(Protocol):
    """Protocol for looking up input DataFrames by table name. A plain dict satisfies it."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class LandingZone:
    """A directory with one subdirectory of CSV files per export, named after the export."""

    spark: SparkSession
    folder: str
    dialect: CsvFormat = CsvFormat()

    def path(self, export: Export) -> str:
        return f"{self.folder}/{export.name}"

    def dialect_of(self, export: Export) -> CsvFormat:
        return replace(self.dialect, separator=export.separator)

    def read(self, export: Export) -> DataFrame:
        """Read an export with its declared schema, mapping columns by position."""
        return read_csv(
            self.spark, self.path(export), export.schema, self.dialect_of(export)
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.read({export.name: export for export in EXPORTS}[name])

    def write(self, export: Export, df: DataFrame) -> None:
        """Write an export to the landing zone, failing if it already exists."""
        export_df = df.select(*export.schema.names)
        create_csv_writer(export_df, self.dialect_of(export)).save(self.path(export))


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each input table as a ``<name>.parquet`` file or subdirectory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def stage(self, *exports: Export) -> LandingZone:
        """Stage archived exports as CSV files in a temporary landing zone for re-ingestion."""
        landing = LandingZone(
            self.spark, create_scratch_folder(self.spark, "landing").path
        )
        run_concurrently(
            self.spark,
            [partial(landing.write, export, self[export.name]) for export in exports],
        )
        return landing
