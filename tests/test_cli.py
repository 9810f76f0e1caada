"""CLI tests that mimic a scheduler: one invocation per job against a shared warehouse."""

import os
import re
import subprocess
import sys
import uuid
from pathlib import Path

import pytest

from tests.helpers import assert_matches_sql
from tillroll import cli
from tillroll.catalog import QUERIES
from tillroll.definitions import get_definition
from tillroll.plans.ledger import Ledger
from tillroll.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"cli_{uuid.uuid4().hex}_")


@pytest.fixture
def run(spark, warehouse, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def invoke_cli(*args) -> str:
        cli.main(["--prefix", warehouse.prefix, *map(str, args)])
        return capsys.readouterr().out

    return invoke_cli


def run_cli_subprocess(cwd: Path, *args) -> subprocess.CompletedProcess:
    command = [
        sys.executable,
        "-m",
        "tillroll",
        "--master",
        "local[2]",
        *map(str, args),
    ]
    env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    return subprocess.run(command, cwd=cwd, env=env, capture_output=True, text=True)


def test_list_describes_every_query(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_docs_list_every_query():
    markdown = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", markdown, re.MULTILINE) == list(QUERIES)


def test_query_prints_result_or_writes_csv(run, datasets, tmp_path):
    query_args = ("query", "selling_country_count", "--data", datasets["empty"])
    assert "cantidad_paises" in run(*query_args)
    run("--output", tmp_path / "result", *query_args)
    assert [file.read_text() for file in tmp_path.glob("result/*.csv")] == [
        "cantidad_paises\n0\n"
    ]


def test_end_to_end_from_csv_ingestion_to_sql(run, warehouse, datasets, tmp_path):
    landing_args = ("--landing", tmp_path / "landing")
    warehouse_args = ("--warehouse", warehouse.root.path)
    run("stage", "--data", datasets["awkward"], *landing_args)

    assert "product_sales_ranking_csv" in run(
        "medallion", *landing_args, *warehouse_args
    )
    assert "key_conflict" in run("star", *landing_args, *warehouse_args)
    assert "2031-05-01" in run(
        "sales-mart", *landing_args, *warehouse_args, "--as-of", "2031-05-01T07:00"
    )
    run("line-items", *warehouse_args, "--tax-rate", "1")
    feed_args = ("--feed", tmp_path / "landing/transactions_raw")
    run("stream", "product-units", *feed_args, *warehouse_args)
    run("stream", "silver", *feed_args, *warehouse_args, "--single-line")
    assert "rolled_up" in run("sales-cube", *warehouse_args) and "copy_total" in run(
        "reconcile", *warehouse_args
    )
    reports_output = run("reports", *warehouse_args, "--vip-above", 10**15)
    assert "top_products" in reports_output and "vip_users" not in reports_output
    assert "calculate_tax" in run("objects", *warehouse_args)

    price_doubled_sql = "SELECT bool_and(product_price_tax_inc = 2 * product_price)"
    line_items_table = warehouse.name("gold", "dim_transactions_flat")
    assert "true" in run(
        "sql", f"{price_doubled_sql} FROM {line_items_table}", *warehouse_args
    )
    units_df = warehouse.table("gold", "product_units").read()
    assert_matches_sql(
        units_df, get_definition("stream_product_ranking"), datasets["awkward"]
    )

    tables = (
        "bronze.transactions_raw",
        "silver.transactions_stream",
        "gold.v_marketing_kpis",
    )
    non_empty_predicate = " AND ".join(
        f"EXISTS (SELECT 1 FROM {table})" for table in tables
    )
    statement = f"SELECT gold.calculate_tax(21) WHERE {non_empty_predicate}"
    result = run_cli_subprocess(tmp_path, "sql", statement, *warehouse_args)
    assert "42.00" in result.stdout, result.stderr


def test_ledger_correction_workflow(run, warehouse, datasets, tmp_path):
    data_dir = datasets["awkward"]
    warehouse_args = ("--warehouse", warehouse.root.path)
    run("import-ledger", "--data", data_dir, *warehouse_args)
    run(
        "merge-changes",
        "--feed",
        f"{data_dir}/transaction_changes.parquet",
        *warehouse_args,
    )
    run(
        "correct-ibans",
        "--feed",
        f"{data_dir}/iban_corrections.parquet",
        *warehouse_args,
    )
    run("compact", "ledger.transactions", *warehouse_args)

    ledger = Ledger(warehouse)
    assert_matches_sql(
        ledger.transactions.read(),
        get_definition("transaction_changes_merge"),
        data_dir,
    )
    assert_matches_sql(
        ledger.daily_totals.read(),
        get_definition("daily_sales_after_changes"),
        data_dir,
    )
    assert_matches_sql(
        ledger.cards.read(), get_definition("iban_correction_update"), data_dir
    )
    assert "daily_sales" in run("close-ledger", "--data", data_dir, *warehouse_args)

    # Only the run that wrote the old files deletes them; any other run reports their paths and fails.
    other_run = run_cli_subprocess(tmp_path, "drop-card-numbers", *warehouse_args)
    assert other_run.returncode == 1 and "ledger/cards/data-" in other_run.stderr
    assert "pan" not in run("drop-card-numbers", *warehouse_args)
    assert run("unused", *warehouse_args).strip() == ""
