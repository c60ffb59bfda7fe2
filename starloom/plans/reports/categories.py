"""Data for the category pie chart. Categories are ranked by order line count, not by units sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.ranking import top_n_per_group


def category_lines(
    facts: DataFrame, products: DataFrame, *group_columns: str
) -> DataFrame:
    """Return each product's ``line_count`` and category. Aggregates before the join to avoid skew."""
    line_counts = facts.groupBy("product_sk", *group_columns).agg(
        F.count("*").alias("line_count")
    )
    return line_counts.join(
        products.select("product_sk", "product_category"), "product_sk"
    )


def rank_categories(
    line_counts: DataFrame, period: Column, count: int = 10
) -> DataFrame:
    """Return each period's top ``count`` categories by line count, with each one's ``share`` of their total."""
    categories = (
        line_counts.filter("product_category IS NOT NULL")
        .withColumn("period", period)
        .groupBy("period", "product_category")
        .agg(F.sum("line_count").alias("line_count"))
    )
    ranked = top_n_per_group(
        categories, ["period"], [F.desc("line_count"), F.asc("product_category")], count
    )
    return ranked.selectExpr(
        "*", "line_count / sum(line_count) OVER (PARTITION BY period) AS share"
    )
