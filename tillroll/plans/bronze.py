"""The bronze layer: raw CSV exports as tables, with values unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillroll.schemas import EXPORTS, PRODUCTS, Export
from tillroll.sources.csv_files import CsvFormat
from tillroll.sources.inference import infer_schema
from tillroll.sources.inputs import LandingZone
from tillroll.sources.warehouse import Warehouse

LAYER = "bronze"


def register(warehouse: Warehouse, landing: LandingZone, export: Export) -> DataFrame:
    """Register an export as an external table with its declared schema."""
    dialect = landing.dialect_of(export)
    return _register_external_table(
        warehouse, export.name, landing.path(export), export.schema, dialect
    )


def register_inferred(
    warehouse: Warehouse, name: str, path: str, dialect: CsvFormat = CsvFormat()
) -> DataFrame:
    """Register CSV files as an external table, reading them once to infer the schema."""
    return _register_external_table(
        warehouse, name, path, infer_schema(warehouse.spark, path, dialect), dialect
    )


def import_files(
    warehouse: Warehouse, landing: LandingZone, export: Export
) -> DataFrame:
    """Load an export into a Parquet table that does not depend on the source files."""
    return warehouse.table(LAYER, export.name).replace(landing.read(export))


def copy_to_native(warehouse: Warehouse, name: str) -> DataFrame:
    """Write an exact Parquet copy of an external table as ``<name>_native``."""
    external_df = warehouse.spark.table(warehouse.name(LAYER, name))
    return warehouse.table(LAYER, f"{name}_native").replace(external_df)


def build(warehouse: Warehouse, landing: LandingZone) -> dict[str, DataFrame]:
    """Build all six bronze tables and return them by name.

    The product file is imported because it is delivered manually and not kept in the landing zone.
    """
    return {
        export.name: (import_files if export is PRODUCTS else register)(
            warehouse, landing, export
        )
        for export in EXPORTS
    }


def _register_external_table(
    warehouse: Warehouse, name: str, path: str, schema: StructType, dialect: CsvFormat
) -> DataFrame:
    dialect.warn_if_unsplittable(warehouse.spark, path)
    return warehouse.create_external_table(
        LAYER, name, path, schema, "csv", dialect.options
    )
