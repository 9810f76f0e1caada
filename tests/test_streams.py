"""Tests that streaming jobs match batch results regardless of input splits and restarts."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, to_multiset, make_input_df, local_path
from tillroll.definitions import get_definition
from tillroll.plans import gold, mart, silver
from tillroll.plans.ledger import Ledger
from tillroll.plans.queries import AS_OF
from tillroll.reports import sales
from tillroll.schemas import INPUT_SCHEMAS
from tillroll.sources.csv_files import CsvFormat
from tillroll.sources.inputs import Dataset
from tillroll.sources.tables import Table
from tillroll.streaming import jobs
from tillroll.streaming.feeds import FileStreamSource, create_replay_source


def product_units(warehouse, feed, data):
    return jobs.product_units(
        warehouse, feed, silver.clean_products(data["products_raw"])
    )


def ledger_changes(warehouse, feed, data):
    ledger = Ledger(warehouse)
    if not ledger.transactions.exists():
        ledger.store(data["ledger_transactions"])
    return jobs.build_ledger_cdc_job(ledger, feed)


def adapt_feed_only_job(build_job):
    return lambda warehouse, feed, data: build_job(warehouse, feed)


CASES = {
    "stream_silver_transactions": (
        "transactions_raw",
        adapt_feed_only_job(jobs.silver_transactions),
    ),
    "stream_daily_sales": ("transactions_raw", adapt_feed_only_job(jobs.daily_sales)),
    "stream_product_ranking": ("transactions_raw", product_units),
    "stream_card_status": (
        "ledger_transactions",
        adapt_feed_only_job(jobs.card_status),
    ),
    "stream_changes_merge": ("transaction_changes", ledger_changes),
}


def count_input_rows(job) -> int:
    query = job.start()
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def delete_last_commit(warehouse) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commit = max(local_path(warehouse.root.path).glob("*/*/_checkpoint/commits/[0-9]*"))
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", CASES)
def test_stream_resumes_and_replays_without_data_loss_or_duplicates(
    spark, warehouse, datasets, tmp_path, name
):
    source_table, build_job = CASES[name]
    data = Dataset(spark, datasets["awkward"])
    csv_format = CsvFormat(";") if source_table == "transactions_raw" else None
    feed = FileStreamSource(
        str(tmp_path / "feed"), INPUT_SCHEMAS[source_table], csv_format
    )
    first_split_df, second_split_df = data[source_table].randomSplit([1.0, 1.0], seed=3)

    for batch_df in (second_split_df, first_split_df):
        feed.deliver(batch_df)
        assert count_input_rows(build_job(warehouse, feed, data)) == batch_df.count()
    delete_last_commit(warehouse)
    job = build_job(warehouse, feed, data)
    job.catch_up()

    assert count_input_rows(job) == 0
    result_df = job.read().drop("attempts", "transaction_count")
    assert_matches_sql(result_df, get_definition(name), data.folder)


def test_stream_updates_existing_mart_after_failure_between_table_writes(
    spark, warehouse, datasets, tmp_path, monkeypatch
):
    data = Dataset(spark, datasets["awkward"])
    initial_df, incremental_df = data["transactions_raw"].randomSplit(
        [1.0, 1.0], seed=3
    )
    mart.build(
        warehouse,
        {"transactions_raw": initial_df, "products_raw": data["products_raw"]},
        AS_OF,
    )
    feed = FileStreamSource(str(tmp_path / "feed"), INPUT_SCHEMAS["transactions_raw"])
    feed.deliver(incremental_df)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "replace", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            jobs.build_sales_mart_job(warehouse, feed, as_of=AS_OF).catch_up()
    assert (
        warehouse.table("gold", gold.FACT).read().count()
        == data["transactions_raw"].count()
    )

    jobs.build_sales_mart_job(warehouse, feed, as_of=AS_OF).catch_up()
    assert (
        count_input_rows(jobs.build_sales_mart_job(warehouse, feed, as_of=AS_OF)) == 0
    )
    assert_matches_sql(
        mart.reconcile_daily_totals(warehouse),
        get_definition("stream_sales_mart"),
        data.folder,
    )


def test_card_status_retains_state_files_until_compaction(spark, warehouse, tmp_path):
    feed = FileStreamSource(str(tmp_path), INPUT_SCHEMAS["ledger_transactions"])
    state_table, files_per_batch, statuses = (
        warehouse.table("ledger", "card_attempts"),
        [],
        [],
    )
    for transaction_id in ("t2", "t3", "t1"):
        declined_row = {"id": transaction_id, "card_id": "c", "declined": 1}
        feed.deliver(make_input_df(spark, "ledger_transactions", declined_row))
        statuses += jobs.card_status(warehouse, feed, fold_every=3).catch_up().collect()
        files_per_batch.append(set(state_table.read().inputFiles()))

    expected = [("ACTIVA", "t2"), ("ACTIVA", "t3"), ("INACTIVA", "t3")]
    assert [(row.status, row.last_transaction_id) for row in statuses] == expected
    assert files_per_batch[0] < files_per_batch[1] and state_table.read().count() == 1


def test_out_of_order_update_does_not_restore_deleted_row(spark, warehouse, tmp_path):
    ledger = Ledger(warehouse)
    ledger.store(
        make_input_df(spark, "ledger_transactions", {"id": "t1"}, {"id": "t2"})
    )
    ledger.refresh_totals()
    feed = FileStreamSource(
        str(tmp_path / "feed"), INPUT_SCHEMAS["transaction_changes"]
    )
    for change_id, change_type in ((2, "delete"), (1, "update")):
        change = {
            "change_id": change_id,
            "batch_id": 1,
            "change_type": change_type,
            "id": "t1",
        }
        feed.deliver(make_input_df(spark, "transaction_changes", change))
        remaining_df = jobs.build_ledger_cdc_job(ledger, feed).catch_up()

    assert to_multiset(remaining_df.select("id")) == to_multiset([("t2",)])
    assert to_multiset(ledger.daily_totals.read()) == to_multiset([(None, 1, None)])


def test_daily_sales_stream_accepts_typed_input(spark, warehouse, datasets):
    data = Dataset(spark, datasets["awkward"])
    target = warehouse.table("gold", gold.DAILY_SALES)
    jobs.daily_sales(
        warehouse, create_replay_source(data, "ledger_transactions"), target
    ).catch_up()
    totals_df = target.read()
    assert to_multiset(totals_df) == to_multiset(
        sales.daily_totals(data["ledger_transactions"].fillna({"amount": 0}))
    )


def test_running_stream_publishes_after_each_micro_batch(spark, warehouse, tmp_path):
    feed = FileStreamSource(str(tmp_path), INPUT_SCHEMAS["transactions_raw"])
    job = jobs.daily_sales(warehouse, feed)
    query = job.start(every="100 milliseconds")
    try:
        for expected in (5, 10):
            feed.deliver(make_input_df(spark, "transactions_raw", {"amount": "5"}))
            query.processAllAvailable()
            assert job.read().agg(F.sum("total_sold")).first()[0] == expected
    finally:
        query.stop()


@pytest.mark.parametrize("files", [1, 8])
def test_replay_source_splits_table_into_micro_batches(
    spark, warehouse, datasets, tmp_path, files
):
    source_df = Dataset(spark, datasets["awkward"])["transactions_raw"]
    archive = Dataset(spark, str(tmp_path))
    source_df.repartition(files).write.parquet(archive.path("transactions_raw"))

    feed = create_replay_source(archive, "transactions_raw", batches=4)
    query = jobs.silver_transactions(warehouse, feed).start()
    query.awaitTermination()

    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 4 and sum(batch_sizes) == source_df.count()
    assert feed.path.startswith(archive.folder) == (files > 1)
