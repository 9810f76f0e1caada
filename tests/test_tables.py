"""Tests for versioned table storage, DML operations and compaction."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, failing, local_path
from tillroll.operators import changes, combine
from tillroll.operators.constraints import ConstraintViolation, check_insert
from tillroll.session import session_settings
from tillroll.sources import folders, tables
from tillroll.sources.tables import PartitionSpec
from tillroll.sources.warehouse import Warehouse

SCHEMA = "id string, day date, amount int"
BY_YEAR = PartitionSpec("year", "year(day)", sort_by=("id",))
A = ("a", date(2020, 1, 1), 1)
B = ("b", date(2020, 6, 1), None)
C, D = ("c", date(2021, 1, 1), 3), ("d", None, 4)


@pytest.fixture(params=[None, BY_YEAR], ids=["plain", "partitioned"])
def table(request, warehouse):
    table = warehouse.table("test", "payments")
    table.replace(warehouse.spark.createDataFrame([A, B, C, D], SCHEMA), request.param)
    return table


def assert_table_rows(table, expected_rows):
    """Assert that DataFrame and SQL reads return the expected rows and the table's column types."""
    view_df = table.spark.table(table.name)
    assert (
        to_multiset(table.read()) == to_multiset(view_df) == to_multiset(expected_rows)
    )
    assert table.read().dtypes == view_df.dtypes == list(table.column_types.items())


def test_create_initializes_empty_typed_table_only_if_missing(spark, warehouse):
    table = warehouse.table("test", "new")
    df = spark.createDataFrame([A], SCHEMA)
    assert not table.exists()
    table.create(df.schema, BY_YEAR)
    assert_table_rows(table, [])
    table.append(df)
    table.create(df.schema)
    assert_table_rows(table, [A])


def test_missing_table_error_includes_expected_path(warehouse):
    with pytest.raises(FileNotFoundError, match="test/missing"):
        warehouse.table("test", "missing").read()


def test_replace_supports_schema_change_and_reading_from_target(table):
    table.replace(table.read().select(F.upper("id").alias("code")))
    assert_table_rows(table, [("A",), ("B",), ("C",), ("D",)])


def test_append_fills_missing_columns_with_null(spark, table):
    appended_df = table.append(
        spark.createDataFrame([(5, "e")], "amount int, id string")
    )
    assert to_multiset(appended_df) == to_multiset([("e", None, 5)])
    assert_table_rows(table, [A, B, C, D, ("e", None, 5)])
    with pytest.raises(ValueError, match="no column colour"):
        table.append(spark.createDataFrame([("red",)], "colour string"))


def test_failed_write_preserves_previous_version(table):
    failing_writes = [
        lambda: table.replace(failing(table.read())),
        lambda: table.append(failing(table.read())),
        lambda: table.rewrite(table.read(), failing),
    ]
    for write in failing_writes:
        with pytest.raises(Exception, match="stopped on purpose"):
            write()
    assert_table_rows(table, [A, B, C, D])


def test_read_returns_latest_version(spark, warehouse):
    table = warehouse.table("test", "ids")
    for count in range(1, 13):
        table.replace(spark.range(count))
    assert table.read().count() == 12


def test_reads_have_snapshot_isolation(table):
    snapshot_df = table.read()
    changes.delete_where(table, F.lit(True))
    assert to_multiset(snapshot_df) == to_multiset([A, B, C, D])
    assert_table_rows(table, [])


def test_delete_keeps_rows_where_the_condition_is_null(table):
    changes.delete_where(table, F.col("amount") != 3)
    assert_table_rows(table, [B, C])


def test_update_uses_original_values_and_can_move_rows_across_partitions(table):
    assignments = {"id": F.lit("z"), "day": F.lit(C[1]), "amount": F.ascii("id")}
    changes.update_where(table, F.col("id") == "a", assignments)
    assert_table_rows(table, [("z", C[1], 97), B, C, D])
    changes.delete_where(table, F.col("id") == "c")
    assert_table_rows(table, [("z", C[1], 97), B, D])


@pytest.mark.parametrize("broadcast_limit", [combine.MAX_BROADCAST_BYTES, 0])
def test_merge_applies_inserts_updates_and_deletes_idempotently(
    spark, table, broadcast_limit, monkeypatch
):
    monkeypatch.setattr(combine, "MAX_BROADCAST_BYTES", broadcast_limit)
    updated_row = ("a", date(2021, 5, 5), None)
    inserted_row = ("n", date(2030, 1, 1), 9)
    changes_df = spark.createDataFrame(
        [
            (*updated_row, False),
            (*inserted_row, False),
            ("d", None, None, True),
            ("unknown", None, None, True),
        ],
        f"{SCHEMA}, removed boolean",
    )
    for _ in range(2):
        changes.merge(table, changes_df, "id")
        assert_table_rows(table, [updated_row, B, C, inserted_row])


def test_delete_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("test", "payments")
    files_before = set(
        table.replace(spark.createDataFrame([A, B, C, D], SCHEMA), BY_YEAR).inputFiles()
    )
    changes.delete_keys(
        table, spark.createDataFrame([("a",), ("a",), (None,)], "id string"), "id"
    )

    assert_table_rows(table, [B, C, D])
    rewritten_files = files_before - set(table.read().inputFiles())
    assert [local_path(file).parent.name for file in rewritten_files] == ["year=2020"]


@pytest.mark.parametrize(
    "layout", [BY_YEAR, PartitionSpec("year", "year(day)")], ids=["sorted", "not"]
)
def test_upsert_writes_skewed_partition_with_multiple_tasks(spark, warehouse, layout):
    table = warehouse.table("test", "payments")
    table.replace(spark.createDataFrame([A, B], SCHEMA), layout)
    skewed_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "if(id = 0, 'a', md5(string(id))) AS id", "DATE '2024-01-01' AS day"
    )
    size_settings = (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    )
    with session_settings(
        spark, {f"spark.sql.adaptive.{setting}": "200k" for setting in size_settings}
    ):
        changes.upsert(table, skewed_df, "id")
    assert sum("year=2024" in file for file in table.read().inputFiles()) >= 4


def test_compact_consolidates_data_folders_and_purge_removes_stale_ones(spark, table):
    table.append(spark.createDataFrame([A, C, D], SCHEMA))
    table.compact()
    assert table.purge() == []
    assert len(list(local_path(table.folder.path).glob("data-*"))) == 1
    assert_table_rows(table, [A, A, B, C, C, D, D])


def test_compact_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, warehouse
):
    table = warehouse.table("test", "payments")
    files_before = set(
        table.replace(spark.createDataFrame([A, B, C, D], SCHEMA), BY_YEAR).inputFiles()
    )
    table.append(spark.createDataFrame([A], SCHEMA))
    table.compact()
    files_after = set(table.read().inputFiles())
    table.compact()

    def list_data_files():
        return set(local_path(table.folder.path).rglob("*.parquet"))

    assert (
        set(table.read().inputFiles()) == files_after
        and len(files_before & files_after) == 2
    )
    assert table.purge(keep_versions=1) == [] and len(list_data_files()) == 5
    assert table.purge() == [] and list_data_files() == set(
        map(local_path, files_after)
    )
    assert_table_rows(table, [A, A, B, C, D])


def test_check_insert_reports_all_constraint_violations(spark, table):
    foreign_keys = {"amount": spark.createDataFrame([(1,), (None,)], "key int")}
    values = [
        {"id": "a", "amount": 1},
        {"id": "x", "amount": 7},
        {"id": "x"},
        {"day": A[1]},
    ]
    with pytest.raises(ConstraintViolation) as exc_info:
        check_insert(
            changes.create_rows_from_values(table, values),
            table.read(),
            "id",
            foreign_keys,
            ["day"],
        )

    assert exc_info.value.violations == {
        "existing id": 1,
        "repeated id": 2,
        "missing id": 1,
        "missing day": 3,
        "unknown amount": 1,
    }
    check_insert(
        changes.create_rows_from_values(table, [{"id": "x"}]),
        table.read(),
        "id",
        foreign_keys,
    )


def test_repeated_small_upserts_limit_partition_fragmentation(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 2)
    table = warehouse.table("test", "payments")
    rows = [(key, A[1], 1) for key in "abcd"]
    table.create(spark.createDataFrame([], SCHEMA).schema, BY_YEAR)
    for row in rows:
        changes.upsert(table, spark.createDataFrame([row], SCHEMA), "id")
    assert len({local_path(file).parent for file in table.read().inputFiles()}) <= 2
    assert_table_rows(table, rows)


def test_drop_column_removes_column_from_all_data_files(table):
    assert changes.drop_column(table, "amount") == []
    assert_table_rows(table, [row[:2] for row in (A, B, C, D)])
    files = list(local_path(table.folder.path).rglob("*.parquet"))
    assert files and all(pq.read_schema(file).names == ["id", "day"] for file in files)


def test_files_from_previous_run_are_reported_but_not_deleted(table, monkeypatch):
    monkeypatch.setattr(folders, "_made_by_this_process", set())
    (retained_path,) = changes.drop_column(table, "amount")
    assert local_path(retained_path).is_dir()


def test_reopen_discovers_tables_without_metastore(spark, tmp_path):
    root = str(tmp_path / "with a space")
    Warehouse(spark, root, "earlier_").table("gold", "ids").replace(spark.range(2))
    (tmp_path / "with a space/gold/notes.txt").write_text("A stray file is no table.")
    assert Warehouse(spark, root, "later_").reopen() == [("gold", "ids", "table")]
    assert to_multiset(spark.table("later_gold.ids")) == to_multiset([(0,), (1,)])
