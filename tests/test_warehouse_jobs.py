"""Tests for warehouse jobs: table layouts, exports, rejected rows and rerun behavior."""

import csv
import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    connect_duckdb,
    failing,
    get_executed_plan,
    make_input_df,
    local_path,
    collect_tuples,
)
from tillroll.definitions import get_definition
from tillroll.plans import (
    audits,
    bronze,
    gold,
    inventory,
    mart,
    medallion,
    queries,
    silver,
    star,
    upkeep,
)
from tillroll.schemas import EXPORTS, INPUT_SCHEMAS, PRODUCTS, TRANSACTIONS
from tillroll.session import session_settings
from tillroll.sources.inputs import Dataset
from tillroll.sources.scratch import create_scratch_folder
from tillroll.sources.tables import PartitionSpec
from tillroll.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def data(spark, datasets):
    return Dataset(spark, datasets["awkward"])


@pytest.fixture(scope="module")
def clean(data):
    transactions_df = silver.clean_transactions(data["transactions_raw"])
    return transactions_df, silver.clean_products(data["products_raw"])


def test_medallion_build_creates_three_databases_and_is_idempotent(
    spark, warehouse, data
):
    landing = data.stage(*EXPORTS)
    first_result = to_multiset(medallion.build(warehouse, landing))
    assert to_multiset(medallion.build(warehouse, landing)) == first_result

    def get_table_names(layer):
        tables_df = spark.sql(f"SHOW TABLES IN {warehouse.prefix}{layer}").filter(
            "NOT isTemporary"
        )
        return {row.tableName for row in tables_df.collect()}

    assert get_table_names("bronze") == {export.name for export in EXPORTS}
    assert get_table_names("silver") == set(silver.TABLES)
    assert get_table_names("gold") == {gold.MARKETING_KPIS, gold.PRODUCT_RANKING}
    external_files = spark.table(
        warehouse.name("bronze", "transactions_raw")
    ).inputFiles()
    assert all(
        local_path(file).is_relative_to(local_path(landing.folder))
        for file in external_files
    )


def test_reopen_restores_tables_and_views(spark, warehouse, data):
    silver.build(warehouse, data, ["transactions_clean", "companies_clean"])
    gold.create_marketing_kpis(warehouse)
    files = set(local_path(warehouse.root.path).rglob("*"))
    reopened_warehouse = Warehouse(
        spark, warehouse.root.path, f"{warehouse.prefix}later_"
    )
    assert reopened_warehouse.reopen() == reopened_warehouse.reopen()
    assert set(local_path(warehouse.root.path).rglob("*")) == files

    view_name = reopened_warehouse.name("gold", gold.MARKETING_KPIS)
    assert_matches_sql(
        spark.table(view_name), get_definition("gold_marketing_kpis"), data.folder
    )
    companies_table = reopened_warehouse.table("silver", "companies_clean")
    companies_table.replace(companies_table.read().limit(0))
    assert spark.table(view_name).isEmpty()


@pytest.mark.parametrize(
    ("baskets", "line_count", "total"),
    [
        (["1, 2", "1, 2", "1,x,9", "", None], 5, Decimal("1.83")),
        (["2"], 1, None),
        ([], 0, None),
    ],
)
def test_line_item_and_tax_function_control_totals_share_one_scan(
    spark, warehouse, baskets, line_count, total
):
    transactions_df = make_input_df(
        spark, "transactions_raw", *({"product_ids": basket} for basket in baskets)
    )
    products_df = make_input_df(
        spark, "products_raw", {"id": 1, "price": "0.50"}, {"id": 2}
    )
    gold.build_line_items(
        warehouse,
        silver.clean_transactions(transactions_df),
        silver.clean_products(products_df),
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        totals_df = inventory.compute_control_totals(warehouse, warehouse.reopen())
        scans = re.findall(
            f"FileScan .*/{gold.LINE_ITEMS}/", get_executed_plan(totals_df)
        )

    assert sorted(collect_tuples(totals_df)) == [
        (gold.TAX_FUNCTION, "function", None, total),
        (gold.LINE_ITEMS, "table", line_count, total),
    ]
    assert len(scans) == 1


def test_tax_control_total_calls_registered_function(spark, warehouse):
    def get_control_totals():
        totals_df = inventory.compute_control_totals(warehouse, warehouse.reopen())
        return dict(collect_tuples(totals_df.select("object_name", "control_total")))

    gold.create_tax_function(warehouse)
    assert get_control_totals() == {gold.TAX_FUNCTION: None}

    transactions_df = silver.clean_transactions(
        make_input_df(spark, "transactions_raw", {"product_ids": "1"})
    )
    products_df = silver.clean_products(
        make_input_df(spark, "products_raw", {"id": 1, "price": "100"})
    )
    gold.build_line_items(warehouse, transactions_df, products_df)
    gold.create_tax_function(warehouse, Decimal("0.10"))
    assert get_control_totals() == {gold.LINE_ITEMS: 121, gold.TAX_FUNCTION: 110}


def test_product_ranking_export_is_sorted_by_total_sold_descending(warehouse, clean):
    gold.build_product_ranking(warehouse, *clean)
    exported_df = gold.export_product_ranking(warehouse)
    units_sold = []
    for file in sorted(map(local_path, exported_df.inputFiles())):
        with file.open(newline="", encoding="utf-8") as csv_file:
            units_sold += [int(row["total_sold"]) for row in csv.DictReader(csv_file)]
    assert len(units_sold) == exported_df.count() and units_sold == sorted(
        units_sold, reverse=True
    )


def test_fact_is_partitioned_by_day_and_sorted_by_company_without_stale_partitions(
    warehouse, clean
):
    gold.build_fact(
        warehouse, silver.redate_transactions(clean[0], datetime(2020, 1, 1), days=3)
    )
    fact_df = gold.build_fact(
        warehouse, silver.redate_transactions(clean[0], datetime(2025, 1, 15), days=3)
    )

    files = list(map(local_path, fact_df.inputFiles()))
    assert {file.parent.name for file in files} == {
        f"sale_date=2025-01-{d}" for d in range(12, 16)
    }
    for file in files:
        business_ids = (
            pq.ParquetFile(file).read()["business_id"].drop_null().to_pylist()
        )
        assert business_ids == sorted(business_ids)


def test_skewed_day_is_range_partitioned_by_company_and_audit_reports_file_skipping(
    spark, warehouse
):
    skewed_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS transaction_id",
        "concat('m', if(id % 2 = 0, 500, 100 + id % 900)) AS business_id",
        "TIMESTAMP_NTZ '2024-01-01' AS timestamp",
        "1.00 AS amount",
    )
    unclustered_table = warehouse.table("silver", "plain")
    fact_table = warehouse.table("gold", gold.FACT)
    unclustered_table.replace(skewed_df)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        files = map(local_path, gold.build_fact(warehouse, skewed_df).inputFiles())
    ids_per_file = sorted(
        pq.ParquetFile(file).read()["business_id"].to_pylist() for file in files
    )
    assert len(ids_per_file) == 8 and all(
        a[-1] <= b[0] for a, b in zip(ids_per_file, ids_per_file[1:])
    )

    clustered, unclustered = sorted(
        audits.audit_company_scan(unclustered_table, fact_table, "m101").collect()
    )
    assert clustered[2:6] == (40_000, 45, 45, 45) and unclustered.span_rows > 30_000
    assert (clustered.scanned_files, unclustered.scanned_files) == (1, 8)
    assert clustered.saving_pct > 80
    top_company_scan = min(
        audits.audit_company_scan(unclustered_table, fact_table).collect()
    )
    assert (
        top_company_scan.business_id == "m500"
        and 4 <= top_company_scan.scanned_files <= 6
    )


@pytest.mark.parametrize("kind", ["typical", "awkward", "empty"])
def test_company_scan_audit_matches_top_company_rows_in_both_layouts(
    spark, datasets, kind
):
    top_company_sql = f"""
        SELECT business_id, (SELECT count(*) FROM transactions_raw), count(*) AS n, sum(amount)
        FROM ({get_definition("silver_transactions_clean")})
        WHERE business_id IS NOT NULL GROUP BY 1 ORDER BY n DESC, 1 LIMIT 1
    """
    with connect_duckdb(datasets[kind]) as conn:
        expected = conn.sql(top_company_sql).fetchall()
    audit_rows = sorted(queries.company_scan_audit(spark, datasets[kind]).collect())
    assert [row[1:5] for row in audit_rows] == expected * 2
    assert all(
        r.matching_rows <= r.span_rows <= r.scanned_rows <= r.total_rows
        for r in audit_rows
    )
    assert all(
        r.span_rows == r.matching_rows for r in audit_rows if r.layout == "clustered"
    )


@pytest.mark.parametrize(
    ("layout", "keep_versions", "unordered", "stale"),
    [
        (gold.FACT_LAYOUT, 0, 0, 0),
        (PartitionSpec("sale_date", "sale_date", ["transaction_id"]), 1, 2, 3),
    ],
)
def test_compaction_reports_sort_order_violations_and_stale_files(
    spark, warehouse, layout, keep_versions, unordered, stale
):
    fact_table = warehouse.table("gold", gold.FACT)
    for index, business_id in enumerate(["b", "a", None]):
        row = {"id": str(index), "business_id": business_id, "amount": "2"}
        df = gold.with_sale_date(
            silver.clean_transactions(make_input_df(spark, "transactions_raw", row))
        )
        fact_table.create(df.schema, layout)
        fact_table.append(df)
    report_df = upkeep.compact_fact(fact_table, keep_versions)
    assert collect_tuples(report_df) == [(None, 3, 2, 6, 3, 1, unordered, stale)]


def test_redate_transactions_defaults_to_current_time(clean):
    max_timestamp = (
        silver.redate_transactions(clean[0]).agg(F.max("timestamp")).first()[0]
    )
    assert abs(
        max_timestamp - datetime.now(timezone.utc).replace(tzinfo=None)
    ) < timedelta(minutes=5)


def test_clean_transactions_accepts_typed_columns(data):
    typed_df = data["ledger_transactions"]
    assert to_multiset(silver.clean_transactions(typed_df)) == to_multiset(
        typed_df.fillna({"amount": 0})
    )


def test_line_items_add_tax_column_and_are_preserved_after_failed_rebuild(
    warehouse, clean
):
    transactions_df, products_df = clean
    untaxed_df = gold.build_line_items(
        warehouse, transactions_df, products_df, tax_rate=None
    )
    taxed_df = gold.build_line_items(warehouse, transactions_df, products_df)
    with pytest.raises(Exception, match="stopped on purpose"):
        gold.build_line_items(warehouse, failing(transactions_df), products_df)

    assert taxed_df.columns == [*untaxed_df.columns, "product_price_tax_inc"]
    assert to_multiset(
        warehouse.spark.table(warehouse.name("gold", gold.LINE_ITEMS))
    ) == to_multiset(taxed_df)


def test_daily_rebuild_reproduces_mart_line_items(warehouse, data):
    mart.build(warehouse, data, datetime(2030, 6, 1))
    assert mart.reconcile_daily_totals(warehouse).agg(F.max("sale_date")).first()[
        0
    ] == date(2030, 6, 1)
    expected = to_multiset(warehouse.table("gold", gold.LINE_ITEMS).read())
    assert to_multiset(mart.rebuild_line_items(warehouse)) == expected


@pytest.mark.parametrize("kind", ["awkward", "empty"])
def test_mart_from_silver_tables_matches_mart_from_exports(spark, datasets, kind):
    landing = Dataset(spark, datasets[kind]).stage(TRANSACTIONS, PRODUCTS)
    direct_warehouse = Warehouse.scratch(spark)
    layered_warehouse = Warehouse.scratch(spark)
    mart.build(direct_warehouse, landing, queries.AS_OF)
    silver.build(layered_warehouse, landing, ["transactions_clean", "products_clean"])
    mart.build(layered_warehouse, as_of=queries.AS_OF)

    gold_tables = [
        ("gold", name) for name in (gold.FACT, gold.DAILY_SALES, gold.LINE_ITEMS)
    ]
    for table_id in [("silver", silver.RECENT), *gold_tables]:
        expected_df = direct_warehouse.table(*table_id).read()
        actual_df = layered_warehouse.table(*table_id).read()
        assert actual_df.schema == expected_df.schema and to_multiset(
            actual_df
        ) == to_multiset(expected_df)


def test_warehouse_load_cleans_each_export_in_one_batch_job(spark, data, written):
    totals_df = queries.warehouse_reopen(spark, data.folder)
    assert_matches_sql(totals_df, get_definition("warehouse_reopen"), data.folder)

    def get_source_exports(df):
        files = map(local_path, df.inputFiles())
        return {file.parent.name for file in files if file.suffix == ".csv"}

    parsed_exports = [name for df in written for name in get_source_exports(df)]
    assert to_multiset(parsed_exports) == to_multiset(
        [export.name for export in EXPORTS]
    )


def test_reload_days_overwrites_only_partitions_in_date_range(spark, warehouse, data):
    mart.build(warehouse, data, keep_dates=True)
    initial_df = mart.reconcile_daily_totals(warehouse)
    totals_df = initial_df.select("sale_date", "total_sold")
    assert_matches_sql(totals_df, get_definition("gold_daily_sales"), data.folder)
    tables = [warehouse.table("gold", name) for name in (gold.FACT, gold.LINE_ITEMS)]
    files_before = {file for table in tables for file in table.read().inputFiles()}

    cleared_date = date(2022, 3, 12)
    new_date = date(2022, 3, 13)
    row = {"timestamp": f"{new_date} 10:00:00", "amount": "5"}
    backfill_df = silver.clean_transactions(
        make_input_df(spark, "transactions_raw", row)
    )
    with pytest.raises(ValueError, match="not dated"):
        mart.reload_days(warehouse, backfill_df, cleared_date, cleared_date)
    expected = [day for day in collect_tuples(initial_df) if day[0] != cleared_date] + [
        (new_date, 1, 5, 5, 0, 0)
    ]
    for _ in range(2):
        mart.reload_days(warehouse, backfill_df, cleared_date, new_date)
        assert to_multiset(mart.reconcile_daily_totals(warehouse)) == to_multiset(
            expected
        )

    rewritten_files = files_before.difference(
        *(table.read().inputFiles() for table in tables)
    )
    partitions = sorted(local_path(file).parent.name for file in rewritten_files)
    assert partitions == [f"dates={cleared_date}", f"sale_date={cleared_date}"]


def test_star_load_accepts_or_rejects_each_row_exactly_once(warehouse, data):
    scratch_root = local_path(
        create_scratch_folder(warehouse.spark, "rows").path
    ).parent
    folders_before = set(scratch_root.glob("rows-*"))
    for _ in range(2):
        loaded_df = star.load(warehouse, data, [star.COMPANIES])["companies"]
    assert set(scratch_root.glob("rows-*")) == folders_before
    rejected_rows = collect_tuples(star.read_rejected_rows(warehouse, star.COMPANIES))

    assert {reason for *_, reason, _ in rejected_rows} == {
        "missing_required",
        "key_conflict",
        "copy",
    }
    all_rows = collect_tuples(loaded_df) + [
        tuple(row) for *row, _, count in rejected_rows for _ in range(count)
    ]
    assert to_multiset(all_rows) == to_multiset(data["companies_raw"])


def test_products_are_fully_imported_to_bronze_and_loaded_to_star_by_key(
    warehouse, data
):
    landing = data.stage(PRODUCTS)
    imported_df = bronze.import_files(warehouse, landing, PRODUCTS)
    loaded_df = star.load(warehouse, landing, [star.PRODUCTS])["products"]
    assert_matches_sql(
        imported_df, get_definition("bronze_import_products"), data.folder
    )
    assert_matches_sql(loaded_df, get_definition("star_load_products"), data.folder)


def test_star_load_requires_parent_tables(warehouse, data):
    with pytest.raises(FileNotFoundError, match="all_users"):
        star.load(warehouse, data, [star.CARDS])


@pytest.mark.parametrize("kind", ["typical", "awkward", "empty"])
def test_schema_inference_preserves_row_counts_and_detects_integers(
    spark, datasets, kind
):
    inferred_columns = queries.bronze_infer_schema(spark, datasets[kind]).collect()
    assert len(inferred_columns) == 39
    for table, column, position, row_count, inferred_type in inferred_columns:
        declared_field = INPUT_SCHEMAS[table][position - 1]
        assert column == declared_field.name
        assert (
            row_count == pq.read_metadata(f"{datasets[kind]}/{table}.parquet").num_rows
        )
        if row_count and declared_field.dataType.simpleString() in ("int", "bigint"):
            assert inferred_type == "integer"
        elif column in ("pan", "pin", "postal_code", "amount", "timestamp", "lat"):
            assert inferred_type == "text"


@pytest.mark.parametrize("kind", ["typical", "awkward"])
def test_single_column_scan_needs_fewer_bytes_from_parquet_than_csv(
    spark, datasets, kind
):
    with connect_duckdb(datasets[kind]) as conn:
        counts = conn.sql(
            "SELECT count(*), count(nullif(id, '')) FROM transactions_raw"
        ).fetchall()
    csv_scan, parquet_scan = sorted(
        queries.column_scan_audit(spark, datasets[kind]).collect()
    )

    assert [csv_scan[1:3]] == [parquet_scan[1:3]] == counts
    assert 0 < parquet_scan.needed_bytes < parquet_scan.stored_bytes
    assert parquet_scan.needed_bytes < csv_scan.needed_bytes == csv_scan.stored_bytes


def test_column_scan_audit_measures_files_without_rows(spark, datasets):
    csv_scan, parquet_scan = sorted(
        queries.column_scan_audit(spark, datasets["empty"]).collect()
    )
    header = ";".join(INPUT_SCHEMAS["transactions_raw"].names) + "\n"
    assert csv_scan[1:] == (0, 0, len(header), len(header))
    assert (
        parquet_scan.row_count
        == 0
        < parquet_scan.needed_bytes
        < parquet_scan.stored_bytes
    )


@pytest.mark.parametrize("kind", ["awkward", "empty"])
def test_partition_scan_audit_matches_recent_rows_in_both_layouts(
    spark, datasets, kind
):
    with connect_duckdb(datasets[kind]) as conn:
        recent_count = len(conn.sql(get_definition("recent_transactions")).fetchall())
        total_count = len(conn.table("transactions_raw").fetchall())
    audit_df = queries.partition_scan_audit(spark, datasets[kind])
    expected = [
        ("partitioned", recent_count, recent_count),
        ("plain", recent_count, total_count),
    ]
    assert sorted(row[:3] for row in audit_df.collect()) == expected


def test_partition_scan_audit_includes_files_from_multiple_writes(
    spark, tmp_path, clean
):
    warehouse = Warehouse(spark, str(tmp_path / "with a space"), "audited_")
    gold.build_fact(warehouse, clean[0])
    table = warehouse.table("gold", gold.FACT)
    table.append(gold.with_sale_date(clean[0]))
    files = list(map(local_path, table.read().inputFiles()))

    audit_df = audits.audit_partition_scan(table.read(), table.read(), date(2024, 1, 1))
    partitioned, baseline = sorted(audit_df.collect())

    assert baseline.scanned_rows == 2 * clean[0].count()
    assert baseline.scanned_bytes == sum(file.stat().st_size for file in files)
    assert (
        partitioned.scanned_files
        == sum("=2024" in file.parent.name for file in files)
        == 2
    )


def test_partition_scan_audit_reports_full_scan_for_unpartitioned_fact(
    warehouse, clean
):
    unpartitioned_df = warehouse.table("gold", gold.FACT).replace(
        gold.with_sale_date(clean[0])
    )
    partitioned, baseline = sorted(
        audits.audit_partition_scan(
            unpartitioned_df, unpartitioned_df, date(2024, 1, 1)
        ).collect()
    )
    assert (
        partitioned[1:] == baseline[1:]
        and baseline.matching_rows < baseline.scanned_rows == unpartitioned_df.count()
    )


def test_partition_pruning_skips_about_40_percent_of_fact_for_last_30_days(
    spark, data_root
):
    data_path = str(data_root / "sf0.1")
    audit_df = queries.partition_scan_audit(spark, data_path)
    partitioned, baseline = sorted(audit_df.collect())
    file_partitions = (
        file.parent.name for file in set(map(local_path, audit_df.inputFiles()))
    )
    recent_file_partitions = [
        name for name in file_partitions if name >= "sale_date=2024-12-16"
    ]

    assert (
        baseline.scanned_rows == Dataset(spark, data_path)["transactions_raw"].count()
    )
    assert (
        partitioned.scanned_rows == partitioned.matching_rows == baseline.matching_rows
    )
    assert partitioned.scanned_rows / baseline.scanned_rows == pytest.approx(
        0.61, abs=0.01
    )
    assert (len(set(recent_file_partitions)), partitioned.scanned_files) == (
        31,
        len(recent_file_partitions),
    )
    # A day has an extra file only if one of the seven range partition boundaries falls within it.
    assert len(recent_file_partitions) <= 31 + 7
    saving_pct = 100 * (1 - partitioned.scanned_bytes / baseline.scanned_bytes)
    assert (baseline.saving_pct, partitioned.saving_pct) == (
        0,
        pytest.approx(saving_pct, abs=0.005),
    )
    assert saving_pct > 35
