"""Exact money arithmetic.

Amounts are decimals with two places. Sums are taken over integer cents (``long``)
so that aggregation buffers stay fixed-width and inside whole-stage codegen; wide
decimal sums fall back to arbitrary-precision arithmetic and are several times slower.
Results convert back to ``decimal(38,2)``. Rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def cents(amount: Column) -> Column:
    """A two-place decimal as whole cents."""
    return (amount * 100).cast("long")


def line_cents(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price in cents; null when either side is null."""
    return quantity.cast("long") * cents(unit_price)


def from_cents(total_cents: Column) -> Column:
    """Whole cents back to ``decimal(38,2)``."""
    return (total_cents.cast("decimal(38,0)") / F.lit(100)).cast(MONEY)


def rounded_mean_cents(sum_cents: Column, count: Column) -> Column:
    """Mean of values given in cents, rounded once, half away from zero, to a cent.

    Uses integer arithmetic, ``(2s + sign(s) n) div 2n``, so no intermediate rounding
    can move a value across a half-cent boundary. Null when the count is 0.
    """
    s = sum_cents.cast("long")
    n = count.cast("long")
    signed_n = F.when(s < 0, -n).otherwise(n)
    quotient = F.call_function("div", s * 2 + signed_n, n * 2)
    return F.when(n > 0, quotient)


def rounded_mean(sum_cents: Column, count: Column) -> Column:
    """``rounded_mean_cents`` as ``decimal(38,2)``."""
    return from_cents(rounded_mean_cents(sum_cents, count))
