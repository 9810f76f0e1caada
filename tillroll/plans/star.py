"""Load the CSV exports into a star schema, enforcing primary and foreign key constraints.

Unlike the silver layer, this load rejects rows that have missing required values, conflict on a
key, duplicate another row, or reference a parent that was not loaded. They are written to
``<table>_rejects`` with the rejection reason, so every input row is accounted for. Unparseable
dates and numbers are loaded as null and do not cause a rejection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import TRANSACTION_PARSERS
from tillroll.functions.dates import parse_birth_date, parse_expiry_date
from tillroll.operators.combine import union_with_label
from tillroll.operators.constraints import (
    LOADED,
    StagedRows,
    validate_rows,
    stage_and_flag_duplicates,
)
from tillroll.operators.profiles import union_table_reports
from tillroll.session import run_concurrently, side_by_side
from tillroll.sources.inputs import RawTables
from tillroll.sources.scratch import Materializer, intermediates
from tillroll.sources.warehouse import Warehouse

LAYER = "star"


@dataclass(frozen=True, eq=False)
class StarTable:
    """Definition of a star schema table: its source, constraints and column parsers."""

    name: str
    rows: Callable[[RawTables], DataFrame]
    key: str = "id"
    required: Sequence[str] = ()
    parents: Mapping[str, StarTable] = field(default_factory=dict)
    parsers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)


def users_by_region(raw: RawTables) -> DataFrame:
    """Union the American and European users, adding a ``region`` column."""
    american_df = raw[schemas.AMERICAN_USERS.name]
    european_df = raw[schemas.EUROPEAN_USERS.name]
    users_df = union_with_label(
        {"America": american_df, "Europe": european_df}, "region"
    )
    return users_df.withColumnRenamed("id", "user_id")


USERS = StarTable(
    name="all_users",
    rows=users_by_region,
    key="user_id",
    required=("name", "surname"),
    parsers={"birth_date": parse_birth_date},
)
COMPANIES = StarTable(
    name="companies",
    rows=lambda raw: raw[schemas.COMPANIES.name].withColumnRenamed("id", "company_id"),
    key="company_id",
)
CARDS = StarTable(
    name="credit_cards",
    rows=lambda raw: raw[schemas.CARDS.name],
    parents={"user_id": USERS},
    parsers={"expiring_date": parse_expiry_date},
)
TRANSACTIONS = StarTable(
    name="transactions",
    rows=lambda raw: raw[schemas.TRANSACTIONS.name],
    parents={"user_id": USERS, "business_id": COMPANIES, "card_id": CARDS},
    parsers=TRANSACTION_PARSERS,
)
PRODUCTS = StarTable(name="products", rows=lambda raw: raw[schemas.PRODUCTS.name])

PAYMENT_TABLES = (USERS, COMPANIES, CARDS, TRANSACTIONS)


def load(
    warehouse: Warehouse, raw: RawTables, tables: Sequence[StarTable] = PAYMENT_TABLES
) -> dict[str, DataFrame]:
    """Create or replace the given tables and return their contents by name.

    Parent tables must precede their children in ``tables`` or already be loaded.
    """

    def load_table(table: StarTable, dependencies: Sequence[Future]) -> DataFrame:
        with intermediates() as materializer:
            # Parsing and deduplication are expensive, so run them before waiting on parent loads.
            staged = stage_and_flag_duplicates(table.rows(raw), table.key, materializer)
            for dependency in dependencies:
                dependency.result()
            return _publish(warehouse, table, staged, materializer)

    futures: dict[str, Future] = {}
    with side_by_side(warehouse.spark) as submit:
        for table in tables:
            dependencies = [
                futures[parent.name]
                for parent in table.parents.values()
                if parent in tables
            ]
            futures[table.name] = submit(load_table, table, dependencies)
    return {name: future.result() for name, future in futures.items()}


def read_rejected_rows(warehouse: Warehouse, table: StarTable) -> DataFrame:
    """Read a table's rejected rows with their raw values, ``outcome`` and ``row_count``."""
    return warehouse.table(LAYER, f"{table.name}_rejects").read()


def summarize_load(
    warehouse: Warehouse, tables: Iterable[StarTable] = PAYMENT_TABLES
) -> DataFrame:
    """Count input rows by table and outcome, using the loaded tables and their reject tables."""

    def count_by_outcome(table: StarTable) -> DataFrame:
        loaded_df = warehouse.table(LAYER, table.name).read()
        return (
            loaded_df.select(
                F.lit(LOADED).alias("outcome"), F.lit(1).alias("row_count")
            )
            .union(read_rejected_rows(warehouse, table).select("outcome", "row_count"))
            .groupBy("outcome")
            .agg(F.sum("row_count").alias("row_count"))
        )

    return union_table_reports(
        {table.name: count_by_outcome(table) for table in tables}
    )


def _publish(
    warehouse: Warehouse,
    table: StarTable,
    staged: StagedRows,
    materializer: Materializer,
) -> DataFrame:
    parent_keys = {
        column: warehouse.table(LAYER, parent.name).read().select(parent.key)
        for column, parent in table.parents.items()
    }
    validated_df = validate_rows(
        staged, table.key, table.required, parent_keys, materializer
    )
    is_loaded = F.col("outcome") == LOADED
    parsed_df = (
        validated_df.filter(is_loaded)
        .drop("outcome", "row_count")
        .withColumns(
            {name: parser(F.col(name)) for name, parser in table.parsers.items()}
        )
    )
    outputs = {
        table.name: parsed_df,
        f"{table.name}_rejects": validated_df.filter(~is_loaded),
    }
    write_tasks = [
        partial(warehouse.table(LAYER, name).replace, df)
        for name, df in outputs.items()
    ]
    loaded_df, _ = run_concurrently(warehouse.spark, write_tasks)
    return loaded_df
