"""Compare the sales cube with a naive distinct-count cube and check its physical plan."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, get_executed_plan
from tillroll.plans import star, star_reports
from tillroll.session import session_settings


def write_star_schema(warehouse, sale_count):
    """Write random sales and their dimensions, and return (sales, companies, users).

    The sales include repeat buyers across years and countries, a skewed user ID, and nulls
    in every column.
    """
    rng = random.Random(sale_count)
    countries = [None, "Spain", "spain", "Italy"]
    column_values = [
        [None, *[0] * 10, *range(40)],
        [None, *"abcdef"],
        [None, *(datetime(year, 6, 1) for year in (2021, 2022, 2023))],
        [None, Decimal("-1.25"), Decimal("9.99")],
        [None, 1, 0, 0, 0],
    ]

    def write_table(table, data, schema):
        data = warehouse.spark.createDataFrame(data, schema)
        return warehouse.table(star.LAYER, table.name).replace(data)

    return (
        write_table(
            star.TRANSACTIONS,
            [tuple(map(rng.choice, column_values)) for _ in range(sale_count)] * 2,
            "user_id long, business_id string, timestamp timestamp_ntz,"
            " amount decimal(10,2), declined int",
        ),
        write_table(
            star.COMPANIES,
            zip("abcdef", countries * 2),
            "company_id string, country string",
        ),
        write_table(
            star.USERS, enumerate(countries * 10), "user_id long, country string"
        ),
    )


@pytest.mark.parametrize("sale_count", [0, 12, 400])
def test_cube_subtotals_count_distinct_buyers(warehouse, sale_count):
    sales_df, companies_df, users_df = write_star_schema(warehouse, sale_count)
    expected_df = (
        sales_df.filter("declined = 0")
        .withColumn("year", F.year("timestamp"))
        .join(companies_df.toDF("business_id", "sold_in"), "business_id", "left")
        .join(users_df, "user_id", "left")
        .cube("year", "sold_in", "country")
        .agg(
            F.count("*"), F.sum("amount"), F.count_distinct("user_id"), F.grouping_id()
        )
    )
    cube_df = star_reports.build_sales_cube(warehouse)
    assert to_multiset(
        cube_df.select(*cube_df.columns[1:], "rolled_up")
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_cube_expand_node_excludes_user_id(spark, warehouse, written, broadcast_limit):
    write_star_schema(warehouse, 50)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        star_reports.build_sales_cube(warehouse)
        plan_lines = get_executed_plan(written[-1]).splitlines()

    (expand_node,) = (line for line in plan_lines if "Expand" in line)
    assert "user_id" not in expand_node
    assert sum("Exchange" in line and "user_id" in line for line in plan_lines) <= 3
