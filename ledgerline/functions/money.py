"""Exact money arithmetic on decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(c: Column) -> Column:
    """Round half up to cents."""
    return F.round(c, 2)


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor of a / b for whole numbers with b > 0.

    Decimal division rounds its quotient to a fixed scale, so the floor of it
    can be one off when the true quotient sits just below a whole number. The
    remainder check corrects that, using only exact decimal products.
    """
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    q = F.floor(a / b).cast("decimal(38,0)")
    r = a - q * b
    return F.when(r < 0, q - 1).when(r >= b, q + 1).otherwise(q)


def plain(c: Column, scale: int) -> Column:
    """Decimal rendered as plain digits with exactly ``scale`` decimals."""
    return F.round(c, scale).cast(f"decimal(38,{scale})").cast("string")
