"""A warehouse with one catalog database and one folder per layer (bronze, silver, gold, ...).

Object definitions are stored alongside the data, so a later session needs only the warehouse
location to query the objects by name.
"""

from __future__ import annotations

import atexit
import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.csv_files import CsvFormat, create_csv_writer
from tillroll.sources.folders import Folder
from tillroll.sources.scratch import create_scratch_folder
from tillroll.sources.tables import Table
from tillroll.sources.versions import VersionLog

log = logging.getLogger(__name__)

EXPORT_LAYER = "export"
TABLE = "table"
EXTERNAL = "external"
FUNCTION = "function"
VIEW = "view"

_OBJECTS_DIR = "_objects"
_PREFIX_PLACEHOLDER = "{prefix}"


class CatalogEntry(NamedTuple):
    """A warehouse object. A table is :data:`EXTERNAL` if its files are outside the warehouse root."""

    layer: str
    name: str
    kind: str


def build_object_reference(layer: str, name: str) -> str:
    """Build a qualified name for use in a saved view, with a placeholder for the database prefix."""
    return f"{_PREFIX_PLACEHOLDER}{layer}.{name}"


class Warehouse:
    """Manages the tables under ``root``. Databases are named ``<prefix><layer>``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.prefix = prefix
        self._databases: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Create a temporary warehouse. Its databases, and by default its files, are removed on exit."""
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        warehouse = cls(
            spark, root or create_scratch_folder(spark, "warehouse").path, prefix
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(warehouse._drop_databases)
        return warehouse

    def name(self, layer: str, name: str) -> str:
        """Return an object's qualified name, creating the layer's database if needed."""
        database = self.prefix + layer
        if database not in self._databases:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder",
                {"folder": (self.root / layer).path},
            )
            self._databases.add(database)
        return f"{database}.{name}"

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a warehouse-managed table, which may not exist yet."""
        return Table(self.name(layer, name), self.root / f"{layer}/{name}")

    def create_view(self, layer: str, name: str, query: str) -> DataFrame:
        """Create or replace a non-materialized view; see :func:`build_object_reference`."""
        statement = (
            f"CREATE OR REPLACE VIEW {build_object_reference(layer, name)} AS {query}"
        )
        self._define(layer, name, {"kind": VIEW, "statement": statement})
        return self.spark.table(self.name(layer, name))

    def create_function(
        self, layer: str, name: str, build_ddl: Callable[[str], str]
    ) -> None:
        """Create or replace a SQL function. ``build_ddl`` returns the DDL for a qualified name."""
        statement = build_ddl(build_object_reference(layer, name))
        self._define(layer, name, {"kind": FUNCTION, "statement": statement})

    def create_external_table(
        self,
        layer: str,
        name: str,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Create or replace an external table over the files at ``path``."""
        location = Folder(self.spark, path).path
        stored_path = location.removeprefix(f"{self.root.path}/")
        storage = {
            "path": stored_path,
            "format": file_format,
            "options": dict(options or {}),
        }
        kind = EXTERNAL if stored_path == location else TABLE
        self._define(
            layer, name, {"kind": kind, "schema": schema.jsonValue(), **storage}
        )
        return self.spark.table(self.name(layer, name))

    def export_csv(
        self, name: str, rows: DataFrame, dialect: CsvFormat = CsvFormat()
    ) -> DataFrame:
        """Replace the named export with new CSV files and return the exported rows.

        Files are written to a new folder under ``export/<name>``, so they never mix with older ones
        and a failed export corrupts nothing. The table ``export.<name>`` and its saved definition
        are then pointed at that folder. Previous exports from this run are deleted; those from
        earlier runs are logged and left to the retention policy.
        """
        output_folder = (self.root / f"{EXPORT_LAYER}/{name}").fresh("csv")
        create_csv_writer(rows, dialect).save(output_folder.path)
        exported_df = self.create_external_table(
            EXPORT_LAYER, name, output_folder.path, rows.schema, "csv", dialect.options
        )
        log.info("Exported %s to %s", name, output_folder.path)
        for stale_path in self._purge_export(name):
            log.warning("An earlier run's export is superseded: %s", stale_path)
        return exported_df

    def restore(self, layer: str, name: str) -> bool:
        """Register a saved view, function or external table. Return whether a definition was found."""
        definition = self._versions(layer, name).latest()
        if definition:
            self._enter(layer, name, definition)
        return bool(definition)

    def reopen(self) -> list[CatalogEntry]:
        """Register all stored objects in the catalog and return them. No files are written or copied."""
        entries = []
        for layer, name in self._stored_tables():
            self.table(layer, name).register()
            entries.append(CatalogEntry(layer, name, TABLE))
        identifiers = (
            qualified_name.split(".")
            for qualified_name in (self.root / _OBJECTS_DIR).names()
        )
        saved_objects = [
            (latest, *parts)
            for parts in identifiers
            if (latest := self._versions(*parts).latest())
        ]
        for definition, layer, name in sorted(
            saved_objects, key=lambda item: item[0]["first_saved"]
        ):
            self._enter(layer, name, definition)
            entries.append(CatalogEntry(layer, name, definition["kind"]))
        return entries

    def purge(self, keep_versions: int = 0) -> list[str]:
        """Purge unreferenced data from all tables and exports; see :meth:`Table.purge`."""
        stale_table_paths = (
            self.table(*parts).purge(keep_versions) for parts in self._stored_tables()
        )
        stale_export_paths = map(self._purge_export, (self.root / EXPORT_LAYER).names())
        return [
            path
            for paths in (*stale_table_paths, *stale_export_paths)
            for path in paths
        ]

    def _stored_tables(self) -> Iterator[tuple[str, str]]:
        for layer in self.root.names():
            for name in (self.root / layer).names():
                if Table(name, self.root / f"{layer}/{name}").exists():
                    yield layer, name

    def _purge_export(self, name: str) -> list[str]:
        current = self._versions(EXPORT_LAYER, name).latest()
        if current is None:
            return []
        retained_folders = {(self.root / current["path"]).name}
        return (self.root / f"{EXPORT_LAYER}/{name}").purge("csv", retained_folders)

    def _versions(self, layer: str, name: str) -> VersionLog:
        return VersionLog(self.root / f"{_OBJECTS_DIR}/{layer}.{name}")

    def _define(self, layer: str, name: str, definition: dict[str, Any]) -> None:
        self._enter(layer, name, definition)
        version_log = self._versions(layer, name)
        # Objects are restored in creation order, so their dependencies are restored first.
        latest = version_log.latest() or {"version": 0, "first_saved": time.time()}
        if latest | definition != latest:
            header = {
                "version": latest["version"] + 1,
                "first_saved": latest["first_saved"],
            }
            version_log.add(header | definition)

    def _enter(self, layer: str, name: str, definition: dict[str, Any]) -> None:
        qualified_name = self.name(layer, name)
        catalog = self.spark.catalog
        if "statement" in definition:
            self.spark.sql(
                definition["statement"].replace(_PREFIX_PLACEHOLDER, self.prefix)
            )
            return
        if catalog.tableExists(qualified_name):
            # Dropping a non-external table would also delete its data.
            if catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} exists and is not an external table"
                )
            self.spark.sql(f"DROP TABLE {qualified_name}")
        path = definition["path"]
        schema = StructType.fromJson(definition["schema"])
        location = path if definition["kind"] == EXTERNAL else (self.root / path).path
        options = definition["options"]
        catalog.createTable(
            qualified_name, location, definition["format"], schema, **options
        )

    def _drop_databases(self) -> None:
        """Drop a scratch warehouse's databases from a persistent metastore."""
        if self.root.is_own and SparkSession.getActiveSession():
            while self._databases:
                self.spark.sql(
                    f"DROP DATABASE IF EXISTS {self._databases.pop()} CASCADE"
                )
