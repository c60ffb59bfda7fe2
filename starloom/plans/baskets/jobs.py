"""Entry points for market-basket analysis. ``data_dir`` is a warehouse directory or contains a warehouse export.

Itemsets are returned as ``|``-delimited strings of names sorted by code point. ``by_company`` treats identical
order ids from different companies as separate orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.categories import normalize_category
from starloom.operators.cooccurrence import top_cooccurring_items
from starloom.operators.itemsets import (
    format_itemset,
    generate_association_rules,
    rule_sort_order,
)
from starloom.operators.numbering import add_row_numbers
from starloom.plans.baskets.orders import Baskets
from starloom.plans.baskets.rules import (
    match_best_rules,
    format_rule_sides,
    compute_yearly_rule_metrics,
)
from starloom.sources.warehouse import read_facts, read_facts_and_products

# Default minimum fraction of orders that must contain an itemset for it to be frequent.
MIN_SUPPORT = 0.02


def _itemset_columns() -> list[Column]:
    return [
        format_itemset("items").alias("itemset"),
        F.size("items").alias("item_count"),
    ]


def _support() -> Column:
    return F.expr("baskets / all_baskets")


def order_baskets(
    spark: SparkSession, data_dir: str, by_company: bool = False
) -> DataFrame:
    """List the distinct product names in each order."""
    baskets_df = Baskets(
        *read_facts_and_products(spark, data_dir), by_company
    ).contents()
    return baskets_df.withColumns(
        {"item_count": F.size("items"), "item_names": format_itemset("items")}
    ).drop("items")


def basket_indicator_matrix(
    spark: SparkSession, data_dir: str, by_company: bool = False
) -> DataFrame:
    """Return the sparse order-by-product indicator matrix, with a column index for each product name."""
    return (
        Baskets(*read_facts_and_products(spark, data_dir), by_company)
        .indicator_cells()
        .withColumnRenamed("item", "product_name")
    )


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    by_company: bool = False,
) -> DataFrame:
    """Find all product itemsets that occur in at least a ``min_support`` fraction of the orders."""
    itemsets_df = (
        Baskets(*read_facts_and_products(spark, data_dir), by_company)
        .mine(min_support)
        .itemsets
    )
    return itemsets_df.select(
        *_itemset_columns(), "baskets", _support().alias("support")
    )


def frequent_itemsets_by_source(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine each company's orders separately so that patterns in smaller companies are also detected."""
    itemsets_df = (
        Baskets(*read_facts_and_products(spark, data_dir), by_company=True)
        .mine(min_support, separate_markets=True)
        .itemsets
    )
    return itemsets_df.select(
        F.col("market").alias("source"),
        *_itemset_columns(),
        "baskets",
        _support().alias("support"),
    )


def approx_frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Estimate the support of frequent itemsets from their exact counts and an approximate distinct order count."""
    itemsets_df = (
        Baskets(*read_facts_and_products(spark, data_dir))
        .mine(min_support, estimate=True)
        .itemsets
    )
    return itemsets_df.select(
        *_itemset_columns(), F.least(_support(), F.lit(1.0)).alias("support_estimate")
    )


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    by_company: bool = False,
) -> DataFrame:
    """Mine all product association rules with a lift of at least 1, ranked by confidence and then lift."""
    rules_df = generate_association_rules(
        Baskets(*read_facts_and_products(spark, data_dir), by_company)
        .mine(min_support)
        .itemsets
    )
    return format_rule_sides(
        add_row_numbers(rules_df, rule_sort_order(), "position")
    ).select(
        F.col("position").cast("int"),
        "antecedents",
        "consequents",
        "antecedent_support",
        "consequent_support",
        "support",
        "confidence",
        "lift",
        "leverage",
        "conviction",
        "zhangs_metric",
    )


def category_rules(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine association rules between product categories, where consequents often contain several items."""
    baskets = Baskets(
        *read_facts_and_products(spark, data_dir),
        by_company=True,
        item=normalize_category(F.col("product_category")),
    )
    rules_df = generate_association_rules(baskets.mine(min_support).itemsets)
    return format_rule_sides(rules_df).select(
        "antecedents", "consequents", "support", "confidence", "lift"
    )


def basket_suggestions(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    by_company: bool = False,
) -> DataFrame:
    """Recommend additional products for each order using its highest-ranked matching rule."""
    baskets = Baskets(*read_facts_and_products(spark, data_dir), by_company)
    matched_df = match_best_rules(baskets.mine(min_support))
    return format_rule_sides(matched_df).select(
        *baskets.key, "antecedents", "consequents", "confidence", "lift"
    )


def rule_strength_by_year(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    by_company: bool = False,
) -> DataFrame:
    """Compute yearly metrics for each product rule mined from the full history, to show its stability over time."""
    baskets = Baskets(*read_facts_and_products(spark, data_dir), by_company)
    return format_rule_sides(
        compute_yearly_rule_metrics(baskets.mine(min_support), baskets.years())
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find the top ``count`` co-purchased products for each product, with no minimum support."""
    lines_df = (
        read_facts(spark, data_dir)
        .filter("product_sk IS NOT NULL")
        .withColumnRenamed("product_sk", "item")
    )
    cooccurrence_df = top_cooccurring_items(lines_df, ["order_id", "source"], count)
    return cooccurrence_df.withColumnsRenamed(
        {"item": "product_sk", "partner": "partner_sk"}
    )
