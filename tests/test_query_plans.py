"""Tests for the physical plan properties that jobs need to scale to much larger inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_executed_plan
from tillroll.catalog import QUERIES
from tillroll.operators import combine, components
from tillroll.operators.constraints import find_existing_keys, flag_orphans
from tillroll.reports import (
    cards,
    customers,
    estimates,
    extracts,
    products,
    queries,
    sales,
)
from tillroll.session import session_settings
from tillroll.sources.inputs import Dataset

# Simulate large inputs: disable automatic broadcast joins and lower the skew threshold to 4 KB.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan(spark, datasets):
    def explain(name: str) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            return get_executed_plan(QUERIES[name](spark, datasets["typical"]))

    return explain


@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(queries, name)])
def test_reports_avoid_python_udfs_and_cross_joins(spark, datasets, name):
    report_df = QUERIES[name](spark, datasets["awkward"])
    physical_plan = report_df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan)


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    sales_plan = plan("sales_by_country")
    assert "EqualTo(declined,0)" in sales_plan
    assert "struct<business_id:string,amount:decimal(10,2),declined:int>" in sales_plan
    assert "EqualTo(id,7C41F0E1" in plan("transaction_lines_lookup")
    assert "GreaterThanOrEqual(timestamp,2018-07-20T00:00)" in plan("approved_in_band")


def test_year_filter_is_pushed_down_to_typed_table_as_timestamp_range(spark, datasets):
    payments_df = Dataset(spark, datasets["typical"])["ledger_transactions"]
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        physical_plan = get_executed_plan(sales.top_days_of_year(payments_df, 2021))
    assert "LessThan(timestamp,2022-01-01T00:00)" in physical_plan


def test_recent_transactions_use_partition_pruning(plan):
    partition_filter_pattern = r"PartitionFilters: \[[^]]*sale_date#\d+ >= 2024-12-16"
    assert re.search(partition_filter_pattern, plan("recent_transactions"))


@pytest.mark.parametrize("name", ["third_purchase", "active_card_count"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["top_avg_company", "top_revenue_days", "top_products"]
)
def test_top_n_queries_avoid_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name)


@pytest.mark.parametrize(
    ("key_count", "join"), [(10, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_within_size_limit(spark, key_count, join, monkeypatch):
    monkeypatch.setattr(combine, "MAX_BROADCAST_BYTES", 1000)
    with session_settings(spark, LARGE_SCALE_CONF):
        assert join in get_executed_plan(
            find_existing_keys(spark.range(key_count), spark.range(5000), "id")
        )


def make_skewed_payments(spark):
    """Build payments where a third of the rows share the same company, card, user and product."""
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997)
    return spark.range(0, 30_000, numPartitions=8).select(
        F.md5(F.col("id").cast("string")).alias("id"),
        F.md5(F.col("id").cast("string")).alias("transaction_id"),
        skewed_key.alias("user_id"),
        *(
            skewed_key.cast("string").alias(name)
            for name in ("business_id", "card_id", "product_ids")
        ),
        F.lit(date(2024, 1, 1)).cast("timestamp_ntz").alias("timestamp"),
        (F.col("id") / 100).cast("decimal(10,2)").alias("amount"),
        F.lit(0).alias("declined"),
    )


def make_dimension_df(spark, **columns):
    return spark.range(900).selectExpr(
        *(f"{expr} AS {name}" for name, expr in columns.items())
    )


def make_products_df(spark):
    # Use id % 900 to hide spark.range's partitioning by id, which a stored table would not have.
    return make_dimension_df(
        spark, product_id="id % 900", name="string(id)", price="id * 0.01"
    )


SKEWED_JOINS = {
    "with_company": lambda spark, df: extracts.with_company(
        df,
        make_dimension_df(
            spark, company_id="string(id)", company_name="id", country="'x'"
        ),
    ),
    "of_country": lambda spark, df: extracts.of_country(
        df, make_dimension_df(spark, id="string(id)", country="'x'"), "x"
    ),
    "buyers_by_country": lambda spark, df: estimates.buyers_by_country(
        df, make_dimension_df(spark, id="string(id)", country="id")
    ),
    "line_items": lambda spark, df: products.line_items(df, make_products_df(spark)),
    "price_mismatches": lambda spark, df: products.price_mismatches(
        df, make_products_df(spark)
    ),
    "monthly_sales": lambda spark, df: products.monthly_sales(
        df, make_products_df(spark)
    ),
    "irregular_use": lambda spark, df: cards.irregular_use(
        df.withColumn("user_id", F.xxhash64("id")),
        make_dimension_df(
            spark, card_id="string(id)", user_id="id", expiring_date="'1/1/20'"
        ),
    ),
    "flag_orphans": lambda spark, df: flag_orphans(
        df, {"user_id": make_dimension_df(spark, id="id")}
    ),
    "repeated_users": lambda spark, df: customers.find_frequent_users(
        df, df, more_than=0
    ),
    "graph_hub": lambda spark, df: components._large_star(
        df.select(F.xxhash64("id").alias("high"), F.col("user_id").alias("low"))
    ),
}


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_skew_join_optimization_applies_when_broadcast_is_disabled(
    spark, name, monkeypatch
):
    monkeypatch.setattr(combine, "MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_executed_plan(
            SKEWED_JOINS[name](spark, make_skewed_payments(spark))
        )
