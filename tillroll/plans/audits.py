"""Audits that compare the scan cost of the same query across storage formats and layouts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import money_sum, zero_if_null
from tillroll.operators.scans import parquet_column_bytes, aggregate_per_file
from tillroll.sources.tables import Table


def audit_column_scan(
    csv_df: DataFrame, parquet_df: DataFrame, column: str
) -> DataFrame:
    """Compare the cost of reading one column from CSV files and from their Parquet copy.

    CSV requires a full file scan, while Parquet needs only the column chunks and the footer.
    """

    def measure_scan(
        storage_kind: str, df: DataFrame, needed_bytes: Column
    ) -> DataFrame:
        file_stats = aggregate_per_file(df, F.count(column).alias("values")).withColumn(
            "needed", needed_bytes
        )
        return file_stats.agg(
            F.lit(storage_kind).alias("storage_kind"),
            zero_if_null(F.sum("row_count")).alias("row_count"),
            zero_if_null(F.sum("values")).alias(f"{column}_count"),
            zero_if_null(F.sum("bytes")).alias("stored_bytes"),
            zero_if_null(F.sum("needed")).alias("needed_bytes"),
        )

    return measure_scan("external_csv", csv_df, F.col("bytes")).union(
        measure_scan(
            "native", parquet_df, parquet_column_bytes(F.col("path"), [column])
        )
    )


def audit_partition_scan(
    plain_df: DataFrame, fact_df: DataFrame, start_date: date
) -> DataFrame:
    """Compare the rows, files and bytes two layouts scan for transactions since ``start_date``.

    The plain table requires a full scan. A fact table file is pruned only if its partition is
    outside the date range. All rows in the remaining files count, which exposes lost partitioning.
    ``saving_pct`` compares each layout's scanned bytes with the plain table's.
    """

    def measure_scan(layout: str, df: DataFrame, is_scanned: Column) -> DataFrame:
        file_stats = aggregate_per_file(
            df, F.count_if(F.to_date("timestamp") >= start_date).alias("matches")
        )
        return file_stats.filter(is_scanned & (F.col("row_count") > 0)).agg(
            F.lit(layout).alias("layout"),
            zero_if_null(F.sum("matches")).alias("matching_rows"),
            zero_if_null(F.sum("row_count")).alias("scanned_rows"),
            F.count("*").alias("scanned_files"),
            zero_if_null(F.sum("bytes")).alias("scanned_bytes"),
        )

    partition_date = F.regexp_extract("path", "/sale_date=([^/]+)/[^/]+$", 1)
    partition_filter = (partition_date == "") | (
        partition_date.try_cast("date") >= start_date
    )
    baseline_df = measure_scan("plain", plain_df, F.lit(True))
    return _with_saving_pct(
        baseline_df.union(measure_scan("partitioned", fact_df, partition_filter))
    )


def audit_company_scan(
    plain_table: Table, fact_table: Table, company_id: str | None = None
) -> DataFrame:
    """Compare the rows, files and bytes two layouts scan for one company's transactions.

    Defaults to the company with the most transactions; if there is none, the result is empty. A
    file counts as scanned if the company is within its min/max range. ``span_rows`` counts the rows
    from the first to the last match in each file, which a reader with page skipping still scans.
    """
    business_id = F.col("business_id")
    if company_id is None:
        company_counts = (
            plain_table.read()
            .filter(business_id.isNotNull())
            .groupBy(business_id)
            .count()
        )
        company_id = company_counts.agg(
            F.min_by(business_id, F.struct(-F.col("count"), business_id))
        ).first()[0]
    target_id = F.lit(company_id).cast("string")
    match_index = F.when(business_id == target_id, F.col("_place.row_index"))

    def measure_scan(layout: str, table: Table) -> DataFrame:
        file_stats = (
            table.scan()
            .groupBy("_place.path", "_place.bytes")
            .agg(
                F.count("*").alias("rows"),
                F.count(match_index).alias("matches"),
                F.sum(F.when(business_id == target_id, F.col("amount"))).alias(
                    "amount"
                ),
                (F.max(match_index) - F.min(match_index) + 1).alias("span"),
                target_id.between(F.min(business_id), F.max(business_id)).alias(
                    "opened"
                ),
            )
        )
        is_scanned = F.col("opened").cast("int")
        return file_stats.agg(
            F.lit(layout).alias("layout"),
            target_id.alias("business_id"),
            zero_if_null(F.sum("rows")).alias("total_rows"),
            zero_if_null(F.sum("matches")).alias("matching_rows"),
            money_sum("amount").alias("matching_total"),
            zero_if_null(F.sum("span")).alias("span_rows"),
            zero_if_null(F.sum(is_scanned * F.col("rows"))).alias("scanned_rows"),
            F.count_if("opened").alias("scanned_files"),
            zero_if_null(F.sum(is_scanned * F.col("bytes"))).alias("scanned_bytes"),
        )

    metrics_df = measure_scan("plain", plain_table).union(
        measure_scan("clustered", fact_table)
    )
    return _with_saving_pct(metrics_df.filter(business_id.isNotNull()))


def _with_saving_pct(metrics_df: DataFrame) -> DataFrame:
    is_plain = F.col("layout") == "plain"
    plain_bytes = F.max(F.when(is_plain, F.col("scanned_bytes"))).over(
        Window.partitionBy()
    )
    saving_pct = F.try_divide(100 * (plain_bytes - F.col("scanned_bytes")), plain_bytes)
    return metrics_df.withColumn("saving_pct", zero_if_null(F.round(saving_pct, 2)))
