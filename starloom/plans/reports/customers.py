"""Purchase frequency and total spend per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import LINE_AMOUNT, total
from starloom.operators.numbering import add_row_numbers
from starloom.schemas import id_key_columns

# Customer feature columns.
FEATURES = ("amountoforders", "totalpurchaseamount")


def compute_customer_features(
    lines: DataFrame, by_company: bool = False, amount: str = LINE_AMOUNT
) -> DataFrame:
    """Compute ``amountoforders`` (distinct order dates) and ``totalpurchaseamount`` (sum of ``amount``) per customer.

    Matching ids from different companies count as one customer unless ``by_company`` is set. The first shuffle is
    keyed by customer and date, which avoids skew from very large customers.
    """
    key = id_key_columns("customer_id", by_company)
    per_day = (
        lines.filter("customer_id IS NOT NULL")
        .groupBy(*key, "order_date")
        .agg(total(F.expr(amount)).alias("spent"))
    )
    return per_day.groupBy(*key).agg(
        F.count("*").alias("amountoforders"),
        F.sum("spent").alias("totalpurchaseamount"),
    )


def rank_by_spending(customers: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` by descending total spend. Ties are broken by lowest id."""
    return add_row_numbers(
        customers,
        [F.desc("totalpurchaseamount"), *customers.drop(*FEATURES).columns],
        "position",
    )
