"""Reports on product sales. A product that appears twice in a basket counts as two units."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.baskets import basket_entries, split_basket, piece_product_id
from tillroll.functions.numbers import money_sum, zero_if_null
from tillroll.functions.tax import with_tax
from tillroll.operators.combine import join_aggregate
from tillroll.reports.filters import filter_approved
from tillroll.schemas import MONEY_TOTAL

AddTax = Callable[[Column], Column]


def count_units_by_product_id(transactions: DataFrame) -> DataFrame:
    """Count ``units`` per ``product_id`` across baskets, including ids not in the catalogue."""
    # Count the raw tokens first so that each distinct token is parsed only once.
    tokens = transactions.select(
        F.explode(split_basket(F.col("product_ids"))).alias("piece")
    )
    return (
        tokens.groupBy("piece")
        .count()
        .select(F.explode(basket_entries(F.col("piece"))).alias("product_id"), "count")
        .groupBy("product_id")
        .agg(F.sum("count").alias("units"))
    )


def count_units_sold(transactions: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Count units sold for each product with at least one sale, highest first."""
    return (
        clean_products.select("product_id", "name")
        .distinct()
        .join(count_units_by_product_id(transactions), "product_id")
        .toDF("id", "product_name", "veces_vendido")
        .orderBy(F.desc("veces_vendido"), "id")
    )


def compute_product_ranking(
    clean_transactions: DataFrame, clean_products: DataFrame
) -> DataFrame:
    """Compute units sold for every product in the catalogue, with 0 for unsold products."""
    product_columns = ["product_id", "name", "price", "colour"]
    return (
        clean_products.select(*product_columns)
        .distinct()
        .join(count_units_by_product_id(clean_transactions), "product_id", "left")
        .select(*product_columns, zero_if_null(F.col("units")).alias("total_sold"))
    )


def sort_by_units_sold(product_ranking: DataFrame) -> DataFrame:
    """Sort by units sold, highest first. Applied on read, as storage does not preserve order."""
    return product_ranking.orderBy(F.desc("total_sold"), "product_id")


def get_top_product_names(
    clean_transactions: DataFrame, clean_products: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` product names by line item count, summed over ids that share a name."""
    product_sales = clean_products.join(
        count_units_by_product_id(clean_transactions), "product_id"
    )
    return _get_top_by_units(product_sales.withColumnRenamed("name", "product_name"), k)


def get_top_product_names_from_lines(line_items: DataFrame, k: int = 5) -> DataFrame:
    """Compute the result of :func:`get_top_product_names` from stored line items."""
    return _get_top_by_units(line_items.withColumn("units", F.lit(1)), k)


def explode_baskets(transactions: DataFrame) -> DataFrame:
    """Return one row per valid basket entry, with its 1-based position among all its tokens."""
    tokens = F.posexplode(split_basket(F.col("product_ids"))).alias("index", "piece")
    return (
        transactions.select("id", tokens)
        .select(
            F.col("id").alias("transaction_id"),
            (F.col("index") + 1).alias("item_position"),
            piece_product_id(F.col("piece")).alias("product_id"),
        )
        .filter(F.col("product_id").isNotNull())
    )


def line_items(
    clean_transactions: DataFrame,
    clean_products: DataFrame,
    add_tax: AddTax | None = None,
) -> DataFrame:
    """Return one row per basket entry and matching catalogue row.

    The tax-inclusive price is added if ``add_tax`` is given. ``total_ticket`` repeats on each line
    item of a ticket and must not be summed across them.
    """
    catalogue = clean_products.select(
        F.col("product_id").alias("product_sku"),
        F.col("name").alias("product_name"),
        F.col("price").alias("product_price"),
    )
    if add_tax:
        catalogue = catalogue.withColumn(
            "product_price_tax_inc", add_tax(F.col("product_price"))
        )
    entries = clean_transactions.select(
        "transaction_id",
        F.to_date("timestamp").alias("dates"),
        F.col("amount").alias("total_ticket"),
        F.explode(basket_entries(F.col("product_ids"))).alias("entry"),
    )
    return entries.join(catalogue, F.col("entry") == F.col("product_sku")).drop("entry")


def compute_ticket_line_items(
    clean_transactions: DataFrame, clean_products: DataFrame, transaction_id: str
) -> DataFrame:
    """Compute the line items of one transaction.

    The id filter is pushed down to the scan, so only one basket is exploded.
    """
    ticket = clean_transactions.filter(F.col("transaction_id") == transaction_id)
    return line_items(ticket, clean_products)


def filter_ticket_line_items(line_items: DataFrame, transaction_id: str) -> DataFrame:
    """Return the result of :func:`compute_ticket_line_items` from stored line items."""
    return line_items.filter(F.col("transaction_id") == transaction_id).drop(
        "product_price_tax_inc"
    )


def price_mismatches(transactions: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Find approved transactions whose amount differs from the sum of their basket's list prices.

    Duplicate products use their highest price. Baskets with an unpriced entry are excluded.
    """
    prices = clean_products.groupBy("product_id").agg(
        F.max("price").alias("list_price")
    )
    entries = (
        filter_approved(transactions)
        .filter(F.col("amount").isNotNull())
        .select(
            "id",
            "amount",
            F.explode(basket_entries(F.col("product_ids"))).alias("product_id"),
        )
    )
    return (
        join_aggregate(entries, prices, "product_id", "left")
        .groupBy("id", "amount")
        .agg(
            F.count("*").alias("item_count"),
            F.when(
                F.count("list_price") == F.count("*"), money_sum("list_price")
            ).alias("list_total"),
        )
        .withColumn(
            "difference", (F.col("amount") - F.col("list_total")).cast(MONEY_TOTAL)
        )
        .filter(F.col("difference") != 0)
    )


def monthly_sales(
    clean_transactions: DataFrame, clean_products: DataFrame, add_tax: AddTax = with_tax
) -> DataFrame:
    """Aggregate tickets that have line items by month, with those items' units and list value."""
    catalogue = clean_products.groupBy("product_id").agg(
        F.count("*").alias("listings"),
        money_sum("price").alias("net"),
        money_sum(add_tax(F.col("price"))).alias("taxed"),
    )
    tickets = clean_transactions.select(
        F.trunc(F.to_date("timestamp"), "month").alias("month_start"),
        "amount",
        "product_ids",
    )
    monthly_item_totals = (
        tickets.withColumn(
            "product_id", F.explode(basket_entries(F.col("product_ids")))
        )
        .groupBy("month_start", "product_id")
        .agg(F.count("*").alias("entries"))
        .join(catalogue, "product_id")
        .groupBy(F.col("month_start").alias("item_month"))
        .agg(
            F.sum(F.col("entries") * F.col("listings")).alias("units"),
            F.count("*").alias("distinct_products"),
            zero_if_null(money_sum(F.col("entries") * F.col("net"))).alias("net_value"),
            zero_if_null(money_sum(F.col("entries") * F.col("taxed"))).alias(
                "taxed_value"
            ),
        )
    )
    return (
        _aggregate_monthly_tickets(tickets, catalogue.select("product_id"))
        .join(monthly_item_totals, F.col("month_start").eqNullSafe(F.col("item_month")))
        .drop("item_month")
    )


def _get_top_by_units(product_sales: DataFrame, k: int) -> DataFrame:
    totals = product_sales.groupBy("product_name").agg(
        F.sum("units").alias("cant_vendes")
    )
    return totals.orderBy(F.desc("cant_vendes"), "product_name").limit(k)


def _aggregate_monthly_tickets(
    tickets: DataFrame, catalogue_ids: DataFrame
) -> DataFrame:
    """Count and sum the tickets that contain a catalogue product, per month.

    Nearly every basket starts with a catalogue product, so its first token is enough to qualify it.
    Such tickets are pre-aggregated by month and first token before baskets are exploded, which
    avoids shuffling one row per ticket.
    """
    first_token = F.substring_index("product_ids", ",", 1)
    basket_key = F.when(F.col("product_id").isNotNull(), first_token).otherwise(
        F.col("product_ids")
    )
    basket_totals = (
        join_aggregate(
            tickets,
            catalogue_ids,
            piece_product_id(first_token) == F.col("product_id"),
            "left",
        )
        .groupBy("month_start", basket_key.alias("basket"))
        .agg(F.count("*").alias("tickets"), money_sum("amount").alias("total"))
    )
    entries = basket_totals.withColumn(
        "product_id", F.explode(basket_entries(F.col("basket")))
    )
    return (
        join_aggregate(entries, catalogue_ids, "product_id", "left_semi")
        .drop("product_id")
        .distinct()
        .groupBy("month_start")
        .agg(
            F.sum("tickets").alias("ticket_count"),
            money_sum("total").alias("ticket_total"),
        )
    )
