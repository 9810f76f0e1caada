"""Tax-inclusive price calculation, as a column expression and as a persistent SQL function."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TAX_RATE = Decimal("0.21")
_TAXED_PRICE_TYPE = "DECIMAL(11,2)"


def with_tax(price: Column, rate: Decimal = TAX_RATE) -> Column:
    """Return the price including tax, rounded to cents."""
    return F.round(price * F.lit(1 + rate), 2).cast(_TAXED_PRICE_TYPE)


def tax_function_sql(name: str, rate: Decimal = TAX_RATE) -> str:
    """Return the DDL that registers the SQL equivalent of :func:`with_tax` in the catalog.

    It is a SQL function, so Spark inlines its body in the queries that use it.
    """
    return f"""
        CREATE OR REPLACE FUNCTION {name}(price DECIMAL(10,2)) RETURNS {_TAXED_PRICE_TYPE}
        COMMENT 'The price including tax, rounded to cents'
        RETURN round(price * {1 + rate:f}BD, 2)
    """
