"""Exact decimal money arithmetic.

Money is ``decimal(19,4)`` and rates ``decimal(5,4)``. Line amounts are held
at four decimals before summing, and tax and freight are rounded to two
decimals once per order, after the sum. Spark's ``round`` on decimals rounds
half away from zero, which is the rounding these jobs need; ``bround`` (half
even) is never used. No binary floating point touches a money value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"
RATE = "decimal(5,4)"
MONEY_SUM = "decimal(38,4)"

# Order-total rates applied to the subtotal.
TAX_RATE = Decimal("0.08")
FREIGHT_RATE = Decimal("0.025")


def rate(value: Decimal | str) -> Column:
    """A rate literal as ``decimal(5,4)``."""
    return F.lit(Decimal(str(value))).cast(RATE)


def line_amount(
    qty: str | Column = "order_qty",
    price: str | Column = "unit_price",
    discount: str | Column = "unit_price_discount",
) -> Column:
    """qty x price x (1 - discount), exact, rounded to 4 decimals half away from zero."""
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(price) if isinstance(price, str) else price
    d = F.col(discount) if isinstance(discount, str) else discount
    exact = q.cast("decimal(5,0)") * p.cast(MONEY) * (F.lit(1).cast("decimal(1,0)") - d.cast(RATE))
    return F.round(exact, 4).cast(MONEY)


def rated(sub_total: str | Column, value: Decimal | str) -> Column:
    """sub_total x rate rounded to 2 decimals half away from zero, as money."""
    s = F.col(sub_total) if isinstance(sub_total, str) else sub_total
    return F.round(s.cast(MONEY) * rate(value), 2).cast(MONEY)


def zero_money() -> Column:
    return F.lit(Decimal("0")).cast(MONEY)
