"""Compact the fact table to restore its file layout after repeated appends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import money_sum
from tillroll.sources.scratch import materialize, materialized
from tillroll.sources.tables import Table


def compact_fact(fact: Table, keep_versions: int = 0) -> DataFrame:
    """Compact fragmented date partitions, sort them by company, and purge the replaced files.

    Returns one row per partition with post-compaction totals, file counts before and after, and
    counts of out-of-order rows and stale files. Stale files are replaced files that remain in
    storage because they belong to retained versions or earlier runs (see :meth:`Table.purge`).
    """
    with materialized(
        _read_with_file_metadata(fact).select("day", "path").distinct()
    ) as files_before_df:
        fact.compact()
        fact.purge(keep_versions)
        fact_df = _read_with_file_metadata(fact)
        totals_df = fact_df.groupBy("day").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("business_id").alias("company_count"),
            money_sum("amount").alias("total_sold"),
        )
        metrics = [
            totals_df,
            _check_file_sort_order(fact_df),
            _count_replaced_files(files_before_df, fact_df, fact),
        ]
        report_df = reduce(lambda left, right: left.join(right, "day"), metrics)
        file_metric_cols = [
            "files_before",
            "files_after",
            "unordered_rows",
            "stale_files",
        ]
        return materialize(
            report_df.select("day.sale_date", *totals_df.columns[1:], *file_metric_cols)
        )


def _read_with_file_metadata(fact: Table) -> DataFrame:
    """Read rows with their file metadata, wrapping the date in a struct for null-safe joins."""
    partition_key = F.struct("sale_date").alias("day")
    return fact.scan().select(partition_key, "business_id", "amount", "_place.*")


def _check_file_sort_order(fact_df: DataFrame) -> DataFrame:
    sort_key = F.struct("business_id")
    previous_key = F.lag(sort_key).over(Window.partitionBy("path").orderBy("row_index"))
    return (
        fact_df.withColumn("early", sort_key < previous_key)
        .groupBy("day")
        .agg(
            F.count_if(F.col("row_index") == 0).alias("files_after"),
            F.count_if("early").alias("unordered_rows"),
        )
    )


def _count_replaced_files(
    files_before_df: DataFrame, fact_df: DataFrame, fact: Table
) -> DataFrame:
    active_files_df = fact_df.select("path").distinct()
    all_files_df = fact.spark.read.load(
        fact.folder.path, "binaryFile", recursiveFileLookup=True
    )
    stale_files_df = all_files_df.selectExpr("_metadata.file_path AS path").subtract(
        active_files_df
    )
    return (
        files_before_df.join(
            stale_files_df.withColumn("stale", F.lit(True)), "path", "left"
        )
        .groupBy("day")
        .agg(F.count("*").alias("files_before"), F.count("stale").alias("stale_files"))
    )
