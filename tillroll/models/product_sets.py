"""Frequent itemset mining for products that are often bought together."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.baskets import basket_entries
from tillroll.functions.numbers import zero_if_null
from tillroll.operators.itemsets import find_frequent_itemsets
from tillroll.sources.scratch import materialize


def find_frequent_product_sets(
    transactions: DataFrame,
    min_support: Decimal = Decimal("0.002"),
    min_baskets: int = 5,
) -> DataFrame:
    """Return all frequent sets of two or more products, with exact basket counts.

    A set is frequent if it appears in at least ``min_baskets`` baskets and its support among
    non-empty baskets is at least ``min_support``.
    """
    items = F.sort_array(F.array_distinct(basket_entries(F.col("product_ids"))))
    baskets = materialize(
        transactions.select(F.xxhash64("id").alias("draw"), items.alias("items"))
    )
    size = F.array_size("items")
    basket_count, entry_count = baskets.agg(
        F.count_if(size > 0), zero_if_null(F.sum(size))
    ).first()
    min_count = max(min_baskets, math.ceil(min_support * basket_count))
    return (
        find_frequent_itemsets(baskets.filter(size > 1), entry_count, min_count)
        .filter(size > 1)
        .select(
            F.array_join(F.col("items").cast("array<string>"), ",").alias(
                "product_set"
            ),
            size.alias("set_size"),
            "basket_count",
            F.try_divide("basket_count", F.lit(basket_count)).alias("support"),
        )
    )
