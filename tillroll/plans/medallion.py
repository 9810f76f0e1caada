"""The end-to-end warehouse build, exposed as a single entry point for a scheduler."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import money_sum
from tillroll.operators.combine import union_all
from tillroll.plans import bronze, gold, silver
from tillroll.schemas import MONEY_TOTAL
from tillroll.sources.inputs import LandingZone
from tillroll.sources.warehouse import EXPORT_LAYER, Warehouse

# The column that is summed as the control total of a silver table.
_CONTROL_COLUMNS = {"transactions_clean": "amount", "products_clean": "price"}


def build(warehouse: Warehouse, landing_zone: LandingZone) -> DataFrame:
    """Build bronze, silver and gold from the six CSV exports, then export the product ranking.

    Returns the row count and control total of each output, computed by reading it back.
    """
    silver_tables = silver.build(warehouse, bronze.build(warehouse, landing_zone))
    marketing_kpis = gold.create_marketing_kpis(warehouse)
    ranking = gold.build_product_ranking(
        warehouse, silver_tables["transactions_clean"], silver_tables["products_clean"]
    )
    exported_ranking = gold.export_product_ranking(warehouse)
    return union_all(
        [
            *(
                _compute_control_totals(
                    name, silver.LAYER, df, _CONTROL_COLUMNS.get(name)
                )
                for name, df in silver_tables.items()
            ),
            _compute_control_totals(
                gold.MARKETING_KPIS, gold.LAYER, marketing_kpis, "avg_purchase_amount"
            ),
            _compute_control_totals(
                gold.PRODUCT_RANKING, gold.LAYER, ranking, "total_sold"
            ),
            _compute_control_totals(
                f"{gold.PRODUCT_RANKING}_csv",
                EXPORT_LAYER,
                exported_ranking,
                "total_sold",
            ),
        ]
    )


def _compute_control_totals(
    name: str, layer: str, df: DataFrame, control_column: str | None
) -> DataFrame:
    return df.agg(
        F.lit(name).alias("object_name"),
        F.lit(layer).alias("layer"),
        F.count("*").alias("row_count"),
        (
            money_sum(control_column)
            if control_column
            else F.lit(None).cast(MONEY_TOTAL)
        ).alias("control_total"),
    )
