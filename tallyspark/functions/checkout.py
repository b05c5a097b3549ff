"""Checkout arithmetic on exact decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tax and service rates of a restaurant bill, both charged on the discounted price.
VAT_RATE = Decimal("0.07")
SERVICE_RATE = Decimal("0.10")


def line_total(qty: Column, unit_price: Column) -> Column:
    """``qty * unit_price`` when both are above zero, else 0 (NULL inputs included)."""
    return F.when((qty > 0) & (unit_price > 0), qty * unit_price).otherwise(F.lit(0)).cast("decimal(25,5)")


def change_due(cost: Column, paid: Column) -> Column:
    """``paid - cost`` when strictly positive; exact payment, underpayment and NULL give 0."""
    diff = paid - cost
    return F.when(paid > cost, diff).otherwise(F.lit(0)).cast("decimal(15,2)")


def bill_total(price: Column, discount_pct: Column) -> Column:
    """Price after a percentage discount, plus VAT and service charged on that discounted price.

    Exact decimal arithmetic, not rounded: 200 with 10% gives 210.60. The discount is not
    range-checked, so above 100% the bill is negative.
    """
    discounted = price * (F.lit(1) - discount_pct * F.lit(Decimal("0.01")))
    total = discounted + discounted * F.lit(VAT_RATE) + discounted * F.lit(SERVICE_RATE)
    return total.cast("decimal(38,8)")
