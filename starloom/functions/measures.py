"""Sales measures. Monetary amounts stay decimal, so sums do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amount of one order line; null if the quantity or price is null.
LINE_AMOUNT = "product_quantity * product_listprice"


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def exact_sum(column: str) -> Column:
    """Sum a bigint column exactly as ``decimal(38,0)``, even if the result would overflow a bigint.

    Each value is split into three bit ranges that are summed separately, which is much faster than summing decimals.
    The partial sums cannot overflow in groups of up to four trillion rows.
    """
    base = 2**21
    high = F.sum(F.shiftright(column, 42)).cast("decimal(38,0)")
    middle, low = (
        F.sum(F.shiftright(column, shift).bitwiseAND(base - 1)) for shift in (21, 0)
    )
    return (high * base + middle) * base + low


def revenue() -> Column:
    """Sum the amounts of a group of order lines as ``decimal(38,4)``."""
    return total(F.expr(LINE_AMOUNT))


def sales_totals() -> list[Column]:
    """Return the additive measures for a group of order lines: ``line_count``, ``quantity`` and ``revenue``."""
    return [
        F.count("*").alias("line_count"),
        total("product_quantity").alias("quantity"),
        revenue().alias("revenue"),
    ]
