"""Tests for CSV I/O, schema inference, external tables and scratch storage."""

import random
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from tests.helpers import to_multiset, failing, local_path, collect_tuples
from tillroll.session import run_concurrently, session_settings
from tillroll.sources import csv_files, folders
from tillroll.sources.csv_files import CsvFormat, create_csv_writer, read_csv
from tillroll.sources.folders import Folder
from tillroll.sources.inference import infer_schema, get_type_name
from tillroll.sources.scratch import materialize, materialized, get_shared_root
from tillroll.sources.warehouse import Warehouse


@pytest.mark.parametrize("separator", [",", ";"])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, separator):
    # Synthetic data: every short combination of characters that CSV parsers often mishandle.
    special_chars = [
        '"',
        "\\",
        ",",
        ";",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "a",
        "\ufeff",
        "\U0001f600",
        "\0",
    ]
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    rows = [*zip(values, random.Random(1).sample(values, len(values))), (None, None)]
    rows.append(("x" * 100_000, None))
    source_df = spark.createDataFrame(rows, "a string, b string")
    path = str(tmp_path / "files")
    csv_format = CsvFormat(separator)
    create_csv_writer(source_df, csv_format).save(path)

    assert to_multiset(
        read_csv(spark, path, source_df.schema, csv_format)
    ) == to_multiset(rows)


def test_read_csv_maps_columns_by_position_and_nulls_invalid_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'code,number\r\n00123,7\r\n"",x\r\n')
    df = read_csv(
        spark, str(tmp_path), "postal string, id int", CsvFormat(line_end="\r\n")
    )
    assert collect_tuples(df) == [("00123", 7), (None, None)]


def test_large_csv_is_split_across_tasks_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id\n" + "".join(f"{number}\n" for number in range(5000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_csv(spark, str(tmp_path), "id int", CsvFormat(multiline=False))
        partition_by_id = dict(
            collect_tuples(df.selectExpr("id", "spark_partition_id()"))
        )
    assert (
        sorted(partition_by_id) == list(range(5000))
        and len(set(partition_by_id.values())) > 4
    )


def test_csv_writer_adds_headers_and_limits_rows_per_file(spark, tmp_path):
    create_csv_writer(spark.range(5).coalesce(1), rows_per_file=2).save(
        str(tmp_path / "files")
    )
    contents = [path.read_text() for path in sorted((tmp_path / "files").glob("*.csv"))]
    assert contents == ["id\n0\n1\n", "id\n2\n3\n", "id\n4\n"]


def test_inferred_types_fit_every_value(spark, tmp_path):
    columns = {
        "count": ("-5", "", "integer"),
        "price": ("5", "2.50", "number"),
        "flag": ("true", "FALSE", "boolean"),
        "day": ("2024-02-29", "2024-01-01", "date"),
        "at": ("2024-01-01 10:00:00", "2024-01-01T10:00:00", "timestamp"),
        "pin": ("1234", "0042", "text"),
        "lat": ("41.5", "41d", "text"),
        "odd.day": ("2024-02-29", "2023-02-29", "text"),
        "huge": ("1", "9" * 20, "text"),
        "blank": ("", "", "text"),
    }
    repeated_row, last_row, expected_types = zip(*columns.values())
    lines = [columns, *[repeated_row] * 3000, last_row]
    (tmp_path / "a.csv").write_text("".join(",".join(line) + "\n" for line in lines))

    schema = infer_schema(spark, str(tmp_path))

    assert [(field.name, get_type_name(field.dataType)) for field in schema] == list(
        zip(columns, expected_types)
    )
    parsed_rows = read_csv(spark, str(tmp_path), schema).tail(2)
    assert [[value is None for value in row] for row in parsed_rows] == [
        [value == "" for value in line] for line in (repeated_row, last_row)
    ]


def test_external_table_is_redefined_without_modifying_files(warehouse, tmp_path):
    (tmp_path / "a.csv").write_text("id\n007\n")
    spark = warehouse.spark
    options = CsvFormat().options
    string_schema = StructType.fromDDL("id string")
    int_schema = StructType.fromDDL("id int")

    original_df = warehouse.create_external_table(
        "bronze", "ids", str(tmp_path), string_schema, "csv", options
    )
    assert collect_tuples(original_df) == [("007",)]
    warehouse.create_external_table(
        "bronze", "ids", str(tmp_path), int_schema, "csv", options
    )
    assert collect_tuples(spark.table(warehouse.name("bronze", "ids"))) == [(7,)]


def test_external_table_cannot_replace_managed_table(warehouse, tmp_path):
    df = warehouse.spark.range(3)
    df.write.saveAsTable(warehouse.name("bronze", "precious"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.create_external_table("bronze", "precious", str(tmp_path), df.schema)
    assert warehouse.spark.table(warehouse.name("bronze", "precious")).count() == 3


def test_export_removes_previous_export_files(warehouse):
    warehouse.export_csv("ids", warehouse.spark.range(100).repartition(4))
    assert collect_tuples(
        warehouse.export_csv("ids", warehouse.spark.range(1).coalesce(1))
    ) == [(0,)]
    files = local_path(warehouse.root.path).rglob("*.csv")
    assert [file.read_text() for file in files] == ["id\n0\n"]


def test_export_from_previous_run_is_superseded_and_reported(
    spark, tmp_path, monkeypatch
):
    previous_warehouse = Warehouse.scratch(spark, str(tmp_path))
    (old_file,) = previous_warehouse.export_csv(
        "ids", spark.range(5).coalesce(1)
    ).inputFiles()
    monkeypatch.setattr(folders, "_made_by_this_process", set())
    Warehouse.scratch(spark, str(tmp_path)).export_csv("ids", spark.range(1))

    reopened_warehouse = Warehouse.scratch(spark, str(tmp_path))
    reopened_warehouse.reopen()
    assert collect_tuples(spark.table(reopened_warehouse.name("export", "ids"))) == [
        (0,)
    ]
    assert list(map(local_path, reopened_warehouse.purge())) == [
        local_path(old_file).parent
    ]
    assert local_path(old_file).exists()


def test_read_csv_warns_on_large_unsplittable_file(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 100)
    (tmp_path / "rows.csv").write_text("id\n" + "1\n" * 100)
    for multiline in (False, True):
        read_csv(
            spark, str(tmp_path), spark.range(0).schema, CsvFormat(multiline=multiline)
        )
        assert ("One task will read" in caplog.text) == multiline


def test_failed_export_preserves_previous_export(warehouse):
    exported_df = warehouse.export_csv("ids", warehouse.spark.range(1))
    with pytest.raises(Exception, match="stopped on purpose"):
        warehouse.export_csv("ids", failing(exported_df))
    assert collect_tuples(warehouse.spark.table(warehouse.name("export", "ids"))) == [
        (0,)
    ]


def test_only_scratch_databases_are_dropped_at_exit(spark, warehouse, tmp_path):
    persistent_warehouse = Warehouse(spark, str(tmp_path), "kept_")
    for target in (warehouse, persistent_warehouse):
        target.table("gold", "ids").replace(spark.range(1))
        target._drop_databases()
    assert not spark.catalog.databaseExists(f"{warehouse.prefix}gold")
    assert spark.table("kept_gold.ids").count() == 1


def test_user_supplied_folder_cannot_be_removed(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove()
    assert tmp_path.exists()


def test_add_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.add_text("note", "second")
    assert folder.read_text("note") == "first"


def test_materialize_writes_under_shared_root(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert all(
        local_path(file).is_relative_to(local_path(get_shared_root(spark)))
        for file in files
    )


def test_materialized_removes_files_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        file = local_path(df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, **settings):
        return SimpleNamespace(conf={"spark.master": master, **settings})

    assert (
        get_shared_root(
            make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///x"})
        )
        == "hdfs:///x"
    )
    assert Path(get_shared_root(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_session("yarn"))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_settings_are_restored(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3", "made.up": "1"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("made.up", None) is None
