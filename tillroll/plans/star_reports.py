"""Reports built on the star schema: a sales cube and a revenue reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import money_sum, zero_if_null
from tillroll.plans import silver, star
from tillroll.reports.filters import filter_approved
from tillroll.reports.sales import daily_totals
from tillroll.sources.warehouse import Warehouse

CUBE = "sales_cube"

# Maps each outcome excluded from star schema revenue to the column that totals its amounts.
_DISCREPANCY_COLUMNS = {
    "unapproved": "unapproved_total",
    "missing_required": "missing_id_total",
    "key_conflict": "conflict_total",
    "copy": "copy_total",
    "orphan": "orphan_total",
}


def build_sales_cube(warehouse: Warehouse) -> DataFrame:
    """Write a cube of approved sales and buyer counts by year, seller country and buyer country.

    ``rolled_up`` is the grouping id bitmask (4, 2 and 1 for those dimensions, respectively), which
    distinguishes subtotals from null dimension values.

    Sales are pre-aggregated to one row per buyer, year and seller country, which limits skew from
    high-volume buyers. Each buyer is flagged once per year, once per seller country and once
    overall. The user table's primary key guarantees one country per buyer, so these distinct
    counts are additive and only the finest-grain aggregates expand into the eight grouping sets.
    """

    def read_table(table: star.StarTable) -> DataFrame:
        return warehouse.table(star.LAYER, table.name).read()

    def mark_distinct_buyer(*group_cols: str) -> Column:
        order_cols = [
            name for name in ("sale_year", "company_country") if name not in group_cols
        ]
        row_num = F.row_number().over(
            Window.partitionBy("user_id", *group_cols).orderBy(*order_cols)
        )
        return F.when(row_num == 1, F.col("user_id"))

    sellers_df = read_table(star.COMPANIES).selectExpr(
        "company_id", "country AS company_country"
    )
    buyers_df = read_table(star.USERS).selectExpr("user_id", "country AS user_country")
    dimensions = ["sale_year", "company_country", "user_country"]
    base_agg_df = (
        filter_approved(read_table(star.TRANSACTIONS))
        .join(sellers_df, F.col("business_id") == F.col("company_id"), "left")
        .groupBy("user_id", F.year("timestamp").alias("sale_year"), "company_country")
        .agg(F.count("*").alias("sales"), F.sum("amount").alias("amount"))
        .withColumn("overall_buyer", mark_distinct_buyer())
        .withColumn("year_buyer", mark_distinct_buyer("sale_year"))
        .withColumn("country_buyer", mark_distinct_buyer("company_country"))
        .join(buyers_df, "user_id", "left")
        .groupBy(*dimensions)
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("amount").alias("amount"),
            F.count("user_id").alias("buyers"),
            F.count("overall_buyer").alias("overall_buyers"),
            F.count("year_buyer").alias("year_buyers"),
            F.count("country_buyer").alias("country_buyers"),
        )
    )
    all_years = F.grouping("sale_year") == 1
    all_sellers = F.grouping("company_country") == 1
    buyer_count = (
        F.when(all_years & all_sellers, F.sum("overall_buyers"))
        .when(all_years, F.sum("country_buyers"))
        .when(all_sellers, F.sum("year_buyers"))
        .otherwise(F.sum("buyers"))
    )
    cube_df = (
        base_agg_df.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("sales").alias("sale_count"),
            money_sum("amount").alias("revenue"),
            buyer_count.alias("buyer_count"),
        )
        .select("rolled_up", *dimensions, "sale_count", "revenue", "buyer_count")
    )
    return warehouse.table(star.LAYER, CUBE).replace(cube_df)


def reconcile_revenue(warehouse: Warehouse) -> DataFrame:
    """Reconcile daily silver totals with approved star schema revenue, itemizing the difference.

    Each side is read from its own tables. If both loaded the same exports, ``warehouse_total``
    equals ``star_total`` plus the unapproved payments and the four categories of rejected rows.
    """
    loaded_df = warehouse.table(star.LAYER, star.TRANSACTIONS.name).read()
    approval_status = F.when(F.col("declined") == 0, "approved").otherwise("unapproved")
    classified_df = loaded_df.select(
        "timestamp", "amount", approval_status.alias("outcome")
    )
    accepted_df = classified_df.withColumn("row_count", F.lit(1))
    rejected_df = silver.clean_transactions(
        star.read_rejected_rows(warehouse, star.TRANSACTIONS)
    )

    def when_outcome(outcome: str, value: Column) -> Column:
        return F.when(F.col("outcome") == outcome, value)

    amounts = F.col("amount") * F.col("row_count")
    star_daily_df = (
        accepted_df.union(rejected_df.select(*accepted_df.columns))
        .groupBy(F.to_date("timestamp").alias("star_date"))
        .agg(
            F.sum(when_outcome("approved", F.col("row_count"))).alias("star_rows"),
            money_sum(when_outcome("approved", amounts)).alias("star_total"),
            *(
                money_sum(when_outcome(reason, amounts)).alias(name)
                for reason, name in _DISCREPANCY_COLUMNS.items()
            ),
        )
    )
    clean_df = warehouse.table(silver.LAYER, "transactions_clean").read()
    silver_daily_df = daily_totals(clean_df).toDF(
        "sale_date", "warehouse_rows", "warehouse_total"
    )
    metric_cols = [*silver_daily_df.columns[1:], *star_daily_df.columns[1:]]
    return silver_daily_df.join(
        star_daily_df, F.expr("sale_date <=> star_date"), "full"
    ).select(
        F.coalesce("sale_date", "star_date").alias("sale_date"),
        *(zero_if_null(F.col(name)).alias(name) for name in metric_cols),
    )
