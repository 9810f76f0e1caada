"""Warehouse inventory, with control totals for validating a reopened or restored warehouse."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import money_sum
from tillroll.operators.combine import union_all
from tillroll.plans import gold
from tillroll.schemas import MONEY_TOTAL
from tillroll.sources.warehouse import (
    EXPORT_LAYER,
    FUNCTION,
    TABLE,
    CatalogEntry,
    Warehouse,
)

# The column that is summed as an object's control total.
CONTROL_COLUMNS = {
    "transactions_clean": "amount",
    "transactions_stream": "amount",
    "transactions_recent": "amount",
    gold.FACT: "amount",
    gold.DAILY_SALES: "total_sold",
    gold.PRODUCT_RANKING: "total_sold",
    gold.MARKETING_KPIS: "avg_purchase_amount",
    gold.LINE_ITEMS: "product_price_tax_inc",
}


def compute_control_totals(
    warehouse: Warehouse, entries: Collection[CatalogEntry]
) -> DataFrame:
    """Query each object by name, excluding exports, and return its row count and control total.

    The tax function is applied to every line item, so its total should match the line items'
    control total. Both totals are computed in a single scan of the line items.
    """
    spark = warehouse.spark
    null_total = F.lit(None).cast(MONEY_TOTAL)

    def resolve_measure(entry: CatalogEntry) -> tuple[str | None, Column | str]:
        """Return the table to query for an object, if any, and the column or expression to sum."""
        qualified_name = warehouse.name(entry.layer, entry.name)
        if entry.kind != FUNCTION:
            return qualified_name, CONTROL_COLUMNS.get(entry.name, null_total)
        if (
            entry.name == gold.TAX_FUNCTION
            and (gold.LAYER, gold.LINE_ITEMS, TABLE) in entries
        ):
            return warehouse.name(gold.LAYER, gold.LINE_ITEMS), F.expr(
                f"{qualified_name}(product_price)"
            )
        return None, null_total

    def aggregate_measures(
        table_name: str | None, measures: Mapping[CatalogEntry, Column | str]
    ) -> DataFrame:
        aliases = [f"value_{index}" for index in range(len(measures))]
        df = spark.table(table_name) if table_name else spark.range(0)
        result_structs = [
            F.struct(
                F.lit(entry.name).alias("object_name"),
                F.lit(entry.kind).alias("object_kind"),
                F.when(F.lit(entry.kind != FUNCTION), F.count("*")).alias("row_count"),
                money_sum(alias).alias("control_total"),
            )
            for entry, alias in zip(measures, aliases)
        ]
        return (
            df.select(*measures.values())
            .toDF(*aliases)
            .agg(F.inline(F.array(*result_structs)))
        )

    if not entries:
        raise FileNotFoundError(f"Nothing is stored in {warehouse.root.path}")
    measures_by_table = defaultdict(dict)
    for entry in entries:
        if entry.layer != EXPORT_LAYER:
            table_name, measure = resolve_measure(entry)
            measures_by_table[table_name][entry] = measure
    return union_all(
        aggregate_measures(table_name, measures)
        for table_name, measures in measures_by_table.items()
    )
