"""Parquet tables that support atomic overwrites and updates with concurrent readers.

Spark overwrites plain Parquet by deleting first, so a job that fails midway loses the table.
Here every write goes to a new folder. Only after it completes is a new table definition (a small
file listing the data folders) committed and the catalog view updated. Readers see the table before
or after a change, never a partial write. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.folders import Folder
from tillroll.sources.parquet_files import parquet_writer
from tillroll.sources.versions import VersionLog

log = logging.getLogger(__name__)

MAX_FOLDERS_PER_PARTITION = 16

_DATA = "data"
_DEFINITIONS = "_definitions"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FILE_METADATA_EXPR = "struct(_metadata.file_path AS path, _metadata.file_size AS bytes, _metadata.row_index)"
_ROW_LOCATION_TYPE = "struct<path:string,bytes:bigint,row_index:bigint>"

TableProperties = Mapping[str, Any]
Partitions = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partitioning and the sort order within its files.

    ``expression`` is SQL that computes a row's partition value as a date or an integer. ``column``
    names the partition folders, and is part of the table schema only if the input already has it.
    With ``sort_by``, each write is range-partitioned by those columns; end with a high-cardinality
    column so that a skewed value can span files. Set ``dictionaries`` to False to disable Parquet
    dictionary encoding if every column has high cardinality within a partition.
    """

    column: str
    expression: str
    sort_by: Sequence[str] = ()
    dictionaries: bool = True

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the partition column to ``rows``."""
        return rows.withColumn(self.column, F.expr(self.expression))


@dataclass(frozen=True)
class _DataDirectory:
    """The output folder of one write, with its active (``live``) and superseded (``retired``) partitions."""

    folder: str
    live: Sequence[str] = ()
    retired: Sequence[str] = ()

    def without(self, partitions: Collection[str]) -> _DataDirectory:
        superseded = set(self.live).intersection(partitions)
        return _DataDirectory(
            self.folder,
            sorted(set(self.live) - superseded),
            sorted({*self.retired, *superseded}),
        )


@dataclass(frozen=True)
class _TableDefinition:
    version: int
    types: dict[str, str]
    layout: PartitionSpec | None
    writes: list[_DataDirectory] = field(default_factory=list)
    notes: TableProperties = field(default_factory=dict)

    def partitions(self) -> Partitions:
        folders: dict[str, list[str]] = {}
        for write in self.writes:
            for value in write.live if self.layout else [_NULL_PARTITION]:
                folders.setdefault(value, []).append(write.folder)
        return folders

    def scattered(self, min_folders: int) -> set[str]:
        """Return the partitions that appends have fragmented across at least ``min_folders`` folders."""
        return {
            value
            for value, folders in self.partitions().items()
            if len(folders) >= min_folders
        }

    @classmethod
    def from_saved(cls, metadata: dict[str, Any]) -> _TableDefinition:
        layout = metadata["layout"] and PartitionSpec(**metadata["layout"])
        return cls(
            **metadata
            | {
                "layout": layout,
                "writes": [_DataDirectory(**w) for w in metadata["writes"]],
            }
        )


class Table:
    """A versioned table registered as ``name`` in the catalog and stored under ``folder``."""

    def __init__(self, name: str, folder: Folder) -> None:
        self.spark = folder.spark
        self.name = name
        self.folder = folder
        self._versions = VersionLog(folder / _DEFINITIONS)

    def exists(self) -> bool:
        return self._saved() is not None

    @property
    def column_types(self) -> dict[str, str]:
        """The SQL type of each column, in schema order."""
        return self._current().types

    @property
    def layout(self) -> PartitionSpec | None:
        return self._current().layout

    @property
    def notes(self) -> TableProperties:
        """Table properties committed atomically with the data, such as job progress."""
        return self._current().notes

    @property
    def partitions(self) -> Partitions:
        """The data folders of each partition. An unpartitioned table counts as one partition."""
        return self._current().partitions()

    def unchanged_since(self, snapshot: Partitions) -> list[str]:
        """Return the partitions whose folders match an earlier snapshot of :attr:`partitions`."""
        return [
            value
            for value, folders in self.partitions.items()
            if snapshot.get(value) == folders
        ]

    def in_partitions(self, values: Collection[str]) -> Column:
        """Build a partition-pruning predicate for :meth:`scan` that selects the given partitions."""
        column = self.layout.column if self.layout else "NULL"
        return F.expr(
            f"{_build_partition_value_sql(column)} IN ({_format_sql_list(values)})"
            if values
            else "false"
        )

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._read(self._current())

    def scan(self) -> DataFrame:
        """Like :meth:`read`, but include the partition column and a ``_place`` metadata column.

        ``_place`` holds the ``path`` and size in ``bytes`` of the row's file, and its ``row_index``
        within that file.
        """
        return self._read(self._current(), placed=True)

    def create(self, schema: StructType, layout: PartitionSpec | None = None) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(_TableDefinition(0, _get_column_types(schema), layout), [])

    def conform(self, rows: DataFrame) -> DataFrame:
        """Cast ``rows`` to the table schema. Missing columns become null; unknown ones raise an error."""
        return _conform_to_schema(rows, self.column_types)

    def replace(
        self,
        rows: DataFrame,
        layout: PartitionSpec | None = None,
        notes: TableProperties | None = None,
    ) -> DataFrame:
        """Create or overwrite the table's data, schema, partitioning and properties. Return the rows."""
        existing = self._saved()
        version = existing.version if existing else 0
        definition = _TableDefinition(
            version, _get_column_types(rows.schema), layout, notes=notes or {}
        )
        new_writes = self._write(_apply_partitioning(rows, layout), layout)
        return self._read(self._publish(definition, new_writes))

    def append(
        self, rows: DataFrame, notes: TableProperties | None = None
    ) -> DataFrame:
        """Atomically append rows and update table properties. Return the appended rows as stored."""
        definition = self._current()
        definition = replace(definition, notes={**definition.notes, **(notes or {})})
        rows = _apply_partitioning(
            _conform_to_schema(rows, definition.types), definition.layout
        )
        new_writes = self._write(rows, definition.layout)
        self._publish(definition, definition.writes + new_writes)
        return self._read(replace(definition, writes=new_writes))

    def rewrite(
        self,
        affected_rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        added: DataFrame | None = None,
        in_place: bool = False,
    ) -> None:
        """Apply ``transform`` to the partitions that ``affected_rows`` map to, and overwrite them.

        Files in other partitions are kept, so the cost scales with the affected partitions
        rather than the size of the table.

        ``added`` rows are inserted in the same commit. Set ``in_place`` if ``transform`` keeps
        rows grouped by partition, to skip the shuffle before writing.
        """
        definition = self._current()
        partitions = {_NULL_PARTITION}
        if definition.layout:
            partitions = _collect_partition_values(affected_rows, definition.layout)
            partitions |= definition.scattered(MAX_FOLDERS_PER_PARTITION)
        if partitions or added is not None:
            transformed_df = _conform_to_schema(
                transform(self._read(definition, partitions)), definition.types
            )
            rows = _apply_partitioning(
                transformed_df, definition.layout, regroup=not in_place
            )
            if added is not None:
                added = _conform_to_schema(added, definition.types)
                rows = rows.union(_apply_partitioning(added, definition.layout))
            self._exchange(definition, partitions, rows)

    def compact(self, min_folders: int = 2) -> None:
        """Compact partitions that span at least ``min_folders`` folders, preserving the layout."""
        definition = self._current()
        if partitions := definition.scattered(min_folders):
            rows = _apply_partitioning(
                self._read(definition, partitions), definition.layout
            )
            self._exchange(definition, partitions, rows)

    def purge(self, keep_versions: int = 0) -> list[str]:
        """Delete data written by this run that no retained version references.

        The current version and the ``keep_versions`` before it are retained. Unreferenced folders
        from earlier runs are never deleted. They are returned for cleanup by the storage
        retention policy or the owner.
        """
        current = self._current()
        older_versions = range(max(current.version - keep_versions, 1), current.version)
        retained = [
            *(
                _TableDefinition.from_saved(self._versions.read(n))
                for n in older_versions
            ),
            current,
        ]
        # A folder only loses partitions, so its oldest retained entry determines what is safe to delete.
        writes = {
            write.folder: write
            for definition in reversed(retained)
            for write in definition.writes
        }
        stale_paths = self.folder.purge(_DATA, keep=writes)
        for write in (write for write in writes.values() if write.retired):
            folder, retired = self.folder / write.folder, set(write.retired)
            stale_paths += folder.prune(
                {n for n in folder.names() if n.partition("=")[2] in retired}
            )
        return stale_paths

    def register(self) -> None:
        """Register the table's view in the catalog, for example in a session without a metastore."""
        self._create_view(self._current())

    def _saved(self) -> _TableDefinition | None:
        metadata = self._versions.latest()
        return _TableDefinition.from_saved(metadata) if metadata else None

    def _current(self) -> _TableDefinition:
        definition = self._saved()
        if definition is None:
            raise FileNotFoundError(
                f"Table {self.name} is not stored in {self.folder.path}"
            )
        return definition

    def _publish(
        self, previous: _TableDefinition, writes: list[_DataDirectory]
    ) -> _TableDefinition:
        definition = replace(previous, version=previous.version + 1, writes=writes)
        self._versions.add(asdict(definition))
        self._create_view(definition)
        log.info("%s is now at version %d", self.name, definition.version)
        return definition

    def _exchange(
        self, definition: _TableDefinition, partitions: Collection[str], rows: DataFrame
    ) -> None:
        updated_writes = (write.without(partitions) for write in definition.writes)
        live_writes = [write for write in updated_writes if write.live]
        self._publish(definition, live_writes + self._write(rows, definition.layout))

    def _write(
        self, rows: DataFrame, layout: PartitionSpec | None
    ) -> list[_DataDirectory]:
        target = self.folder.fresh(_DATA)
        if layout is None:
            parquet_writer(rows).save(target.path)
            return [_DataDirectory(target.name)]
        sorted_df = rows.sortWithinPartitions(layout.column, *layout.sort_by)
        writer = parquet_writer(sorted_df).option(
            "parquet.enable.dictionary", layout.dictionaries
        )
        writer.partitionBy(layout.column).save(target.path)
        partitions = [name.partition("=")[2] for name in target.names() if "=" in name]
        return [_DataDirectory(target.name, partitions)] if partitions else []

    def _read(
        self,
        definition: _TableDefinition,
        partitions: Collection[str] | None = None,
        placed: bool = False,
    ) -> DataFrame:
        types = definition.types
        layout = definition.layout
        schema = ", ".join(
            f"{_quote_identifier(name)} {data_type}"
            for name, data_type in types.items()
        )
        hidden_columns = (
            [layout.column] if placed and layout and layout.column not in types else []
        )
        columns = [
            *map(_quote_identifier, [*types, *hidden_columns]),
            *([f"{_FILE_METADATA_EXPR} AS _place"] if placed else []),
        ]
        scans = []
        for write in definition.writes:
            path = f"{self.folder.path}/{write.folder}"
            paths, selected = [path], [
                value
                for value in write.live
                if partitions is None or value in partitions
            ]
            if write.retired or len(selected) < len(write.live):
                paths = [f"{path}/{layout.column}={value}" for value in selected]
            if paths:
                scan = (
                    self.spark.read.schema(schema)
                    .option("basePath", path)
                    .parquet(*paths)
                )
                scans.append(scan.selectExpr(*columns))
        if not scans:
            extra_types = dict.fromkeys(hidden_columns, "void") | (
                {"_place": _ROW_LOCATION_TYPE} if placed else {}
            )
            return self.spark.sql(_build_empty_table_sql(types | extra_types))
        return reduce(DataFrame.union, scans)

    def _create_view(self, definition: _TableDefinition) -> None:
        columns = ", ".join(
            _build_cast_expressions(definition.types, present=definition.types)
        )
        scans = []
        for write in definition.writes:
            scan = f"SELECT {columns} FROM parquet.{_quote_identifier(f'{self.folder.path}/{write.folder}')}"
            if write.retired:
                retired = _format_sql_list(write.retired)
                scan += f" WHERE {_build_partition_value_sql(definition.layout.column)} NOT IN ({retired})"
            scans.append(scan)
        query = " UNION ALL ".join(scans) or _build_empty_table_sql(definition.types)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _format_sql_list(values: Collection[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


def _build_cast_expressions(
    types: dict[str, str], present: Collection[str]
) -> list[str]:
    return [
        f"CAST({_quote_identifier(name) if name in present else 'NULL'} AS {data_type}) AS {_quote_identifier(name)}"
        for name, data_type in types.items()
    ]


def _conform_to_schema(rows: DataFrame, types: dict[str, str]) -> DataFrame:
    unknown_columns = [name for name in rows.columns if name not in types]
    if unknown_columns:
        raise ValueError(f"The table has no column {', '.join(unknown_columns)}")
    return rows.selectExpr(*_build_cast_expressions(types, present=rows.columns))


def _apply_partitioning(
    rows: DataFrame, layout: PartitionSpec | None, regroup: bool = True
) -> DataFrame:
    """Add the partition column and cluster rows by partition to avoid small files."""
    if layout is None:
        return rows
    rows = layout.assign(rows)
    if layout.sort_by:
        return rows.repartitionByRange(layout.column, *layout.sort_by)
    # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
    return rows.hint("rebalance", layout.column) if regroup else rows


def _build_empty_table_sql(types: dict[str, str]) -> str:
    return f"SELECT {', '.join(_build_cast_expressions(types, present=()))} WHERE false"


def _build_partition_value_sql(expression: str) -> str:
    """Build SQL that formats a partition value as Spark does in partition folder names."""
    return f"coalesce(CAST({expression} AS STRING), '{_NULL_PARTITION}')"


def _collect_partition_values(rows: DataFrame, layout: PartitionSpec) -> set[str]:
    """Collect the distinct partition values to the driver.

    The result is one short string per partition, no more than Spark itself lists to plan a scan.
    """
    partition_df = (
        rows if layout.column in rows.columns else layout.assign(rows)
    ).select(layout.column)
    values_df = partition_df.distinct().selectExpr(
        _build_partition_value_sql(layout.column)
    )
    return {value for (value,) in values_df.collect()}
