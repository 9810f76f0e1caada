"""Streaming jobs that each maintain one table and resume from a checkpoint.

Payments can arrive years late and must still be counted, so no job uses a watermark. State is
instead bounded by the number of dates or product ids, or to a few values per key. Each job's
checkpoint is stored alongside its table, and batch writes are idempotent.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.functions.baskets import basket_entries
from tillroll.functions.numbers import zero_if_null
from tillroll.plans import gold, mart, silver
from tillroll.plans.corrections import check_accepted_foreign_keys, get_valid_requests
from tillroll.plans.ledger import LAYER as LEDGER_LAYER
from tillroll.plans.ledger import Ledger
from tillroll.reports import cards, sales
from tillroll.session import session_settings
from tillroll.sources.parquet_files import PARQUET_OPTIONS
from tillroll.sources.scratch import materialize, materialized
from tillroll.sources.tables import MAX_FOLDERS_PER_PARTITION, Table
from tillroll.sources.warehouse import Warehouse, build_object_reference
from tillroll.streaming.feeds import FileStreamSource

# A few thousand days or products do not need a state store on every core of the cluster.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}
# State keyed by transaction id is large, so use RocksDB to keep it on disk rather than on the heap.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query, with a ``read`` callable that returns its output table."""

    spark: SparkSession
    writer: DataStreamWriter
    settings: Mapping[str, str]
    read: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If unset, process available files and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        # A query copies the session config on startup, so concurrent starts must be serialized.
        with _QUERY_START_LOCK, session_settings(self.spark, self.settings):
            return self.writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available files and return the output table."""
        self.start().awaitTermination()
        return self.read()


def silver_transactions(
    warehouse: Warehouse, raw_transactions: FileStreamSource
) -> StreamJob:
    """Clean arriving transactions into ``silver.transactions_stream``, each row exactly once."""
    spark = warehouse.spark
    table_name = "transactions_stream"
    folder = warehouse.root / f"{silver.LAYER}/{table_name}"
    output_folder = (folder / "files").create()
    clean_df = silver.clean_transactions(raw_transactions.stream(spark))
    # The file sink logs the files of each committed batch, and readers see only those.
    writer = clean_df.writeStream.format("parquet").options(
        path=output_folder.path,
        checkpointLocation=f"{folder.path}/_checkpoint",
        **PARQUET_OPTIONS,
    )
    warehouse.create_external_table(
        silver.LAYER, table_name, output_folder.path, clean_df.schema
    )

    def read_table() -> DataFrame:
        qualified_name = warehouse.name(silver.LAYER, table_name)
        spark.catalog.refreshTable(qualified_name)
        return spark.table(qualified_name)

    return StreamJob(spark, writer, {}, read_table)


def daily_sales(
    warehouse: Warehouse,
    raw_transactions: FileStreamSource,
    target: Table | None = None,
) -> StreamJob:
    """Build a job that maintains daily sales totals. Late rows update their sale date, however old.

    ``target``, by default ``gold.live_daily_sales``, is overwritten with totals from this source
    only. To add to an existing mart's totals, use :func:`build_sales_mart_job`.
    """
    table = target or warehouse.table(gold.LAYER, "live_daily_sales")
    totals_df = sales.daily_totals(
        silver.clean_transactions(raw_transactions.stream(warehouse.spark))
    )
    table.create(totals_df.schema)
    return _build_foreach_batch_job(
        table, totals_df, "complete", lambda df, _: table.replace(df), _SMALL_STATE_CONF
    )


def build_sales_mart_job(
    warehouse: Warehouse,
    raw_transactions: FileStreamSource,
    target: Table | None = None,
    as_of: datetime | None = None,
) -> StreamJob:
    """Build a job that loads transactions into the mart's fact, taxed line items and daily totals.

    The mart may be missing or come from a batch build; the silver products table must exist.
    Totals are written to ``target``, by default the table that reports read. With ``as_of``,
    transactions are re-dated into the 50 days before it.
    """
    totals_table = target or warehouse.table(gold.LAYER, gold.DAILY_SALES)
    clean_df = silver.clean_transactions(raw_transactions.stream(warehouse.spark))
    if as_of:
        clean_df = silver.redate_transactions(clean_df, as_of)
    mart.create_missing_tables(warehouse, clean_df.schema, totals_table)

    def load_batch(batch_df: DataFrame, batch_key: str) -> None:
        for table in (totals_table, warehouse.table(gold.LAYER, gold.LINE_ITEMS)):
            table.purge()
        mart.add_batch(warehouse, batch_df, totals_table, batch_key)

    job = _build_foreach_batch_job(
        warehouse.table(gold.LAYER, gold.FACT), clean_df, "append", load_batch, {}
    )
    return replace(job, read=totals_table.read)


def product_units(
    warehouse: Warehouse, transactions: FileStreamSource, clean_products: DataFrame
) -> StreamJob:
    """Build a job that maintains units sold per product in a static catalogue, with 0 for unsold ones.

    Basket entries are pre-aggregated in each task before the catalogue join, so the state also holds
    a count for every unknown product id seen in a basket.
    """
    table = warehouse.table(gold.LAYER, "product_units")
    product_ids_df = materialize(
        clean_products.select("product_id").dropna().distinct()
    )
    units_df = (
        transactions.stream(warehouse.spark)
        .select(F.explode(basket_entries(F.col("product_ids"))).alias("product_id"))
        .groupBy("product_id")
        .agg(F.count("*").alias("total_sold"))
    )

    def write_counts(counts_df: DataFrame, _batch_key: str) -> None:
        all_products_df = product_ids_df.join(counts_df, "product_id", "left")
        table.replace(
            all_products_df.withColumn("total_sold", zero_if_null(F.col("total_sold")))
        )

    table.create(units_df.schema)
    return _build_foreach_batch_job(
        table, units_df, "complete", write_counts, _SMALL_STATE_CONF
    )


def card_status(
    warehouse: Warehouse,
    transactions: FileStreamSource,
    fold_every: int = MAX_FOLDERS_PER_PARTITION,
) -> StreamJob:
    """Build a job that maintains ``ledger.live_card_status``, handling out-of-order transactions.

    Each batch is reduced to the latest three attempts per card before the shuffle, then appended to
    ``card_attempts`` as one row per card, so cost scales with batch size rather than total cards. The
    view merges each card's rows. Every ``fold_every`` batches, the table is compacted to one row per card.
    """
    spark = warehouse.spark
    table = warehouse.table(LEDGER_LAYER, "card_attempts")
    view_name = warehouse.name(LEDGER_LAYER, "live_card_status")
    transactions_df = transactions.stream(spark).filter(F.col("card_id").isNotNull())

    def append_attempts(batch_df: DataFrame, _batch_key: str) -> None:
        append_count = table.notes.get("appended", 0) + 1
        table.append(
            cards.collect_latest_attempts(batch_df), {"appended": append_count}
        )
        if append_count >= fold_every:
            table.replace(spark.table(view_name).select("card_id", "attempts"))

    table.create(cards.collect_latest_attempts(transactions_df).schema)
    query = cards.current_status_sql(
        build_object_reference(LEDGER_LAYER, "card_attempts")
    )
    warehouse.create_view(LEDGER_LAYER, "live_card_status", query)
    attempts_df = transactions_df.select("card_id", "timestamp", "id", "declined")
    return replace(
        _build_foreach_batch_job(table, attempts_df, "append", append_attempts, {}),
        read=lambda: spark.table(view_name),
    )


def build_ledger_cdc_job(
    ledger: Ledger, requests: FileStreamSource, state_partitions: int | None = None
) -> StreamJob:
    """Build a job that merges possibly out-of-order change requests into the transactions table.

    The state store tracks and emits only the latest request per id, including deletes, so a late
    request cannot overwrite a newer one. ``state_partitions`` sets the number of state partitions,
    one per core by default, and is fixed by the first run. A batch that violates an accepted
    foreign key fails the stream until the missing parent rows are added.
    """
    spark = ledger.warehouse.spark
    valid_df = get_valid_requests(requests.stream(spark))
    payload = F.struct(*valid_df.drop("change_id", "id").columns)
    latest_df = valid_df.groupBy("id").agg(
        F.max_by(payload, "change_id").alias("outcome")
    )

    def merge_batch(batch_df: DataFrame, _batch_key: str) -> None:
        with materialized(batch_df.select("id", "outcome.*"), spark) as changes_df:
            check_accepted_foreign_keys(ledger, changes_df)
            ledger.merge(changes_df)

    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    settings = {
        **_LARGE_STATE_CONF,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    return _build_foreach_batch_job(
        ledger.transactions, latest_df, "update", merge_batch, settings
    )


def _build_foreach_batch_job(
    table: Table,
    stream_df: DataFrame,
    output_mode: str,
    batch_handler: Callable[[DataFrame, str], object],
    settings: Mapping[str, str],
) -> StreamJob:
    """Build a job that passes each micro-batch to ``batch_handler``, which updates ``table``.

    ``batch_handler`` also receives an idempotency key that repeats only if the batch is replayed.
    """
    checkpoint = table.folder / "_checkpoint"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Purge before writing so readers of the previous version have a full batch in which to finish.
        table.purge()
        stream_id = json.loads(checkpoint.read_text("metadata"))["id"]
        batch_handler(batch_df, f"{stream_id}/{batch_id}")

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .foreachBatch(write_batch)
    )
    return StreamJob(table.spark, writer, settings, table.read)
