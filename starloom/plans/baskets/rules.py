"""Apply mined association rules to baskets.

Many baskets are identical once pruned to their frequent items, so baskets are deduplicated before rule matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.itemsets import (
    format_itemset,
    join_contained_itemsets,
    generate_association_rules,
    rule_sort_order,
)
from starloom.operators.joins import lookup_join
from starloom.operators.ranking import first_row_per_key
from starloom.plans.baskets.orders import MiningResult
from starloom.sources.scratch import materialize


def format_rule_sides(rules_df: DataFrame) -> DataFrame:
    """Format the ``antecedents`` and ``consequents`` arrays as strings."""
    return rules_df.withColumns(
        {side: format_itemset(side) for side in ("antecedents", "consequents")}
    )


def match_best_rules(mining_result: MiningResult) -> DataFrame:
    """Join each basket to the top-ranked rule for which it contains all antecedents and no consequents."""
    rules_df = materialize(
        generate_association_rules(mining_result.itemsets).drop("items"), "rules"
    )
    distinct_baskets_df = mining_result.baskets.select("items").distinct()
    matched_df = join_contained_itemsets(
        distinct_baskets_df, rules_df, "antecedents"
    ).filter("NOT arrays_overlap(items, consequents)")
    best_rules_df = materialize(
        first_row_per_key(matched_df, ["items"], rule_sort_order()), "best-rules"
    )
    return lookup_join(mining_result.baskets, best_rules_df, ["items"], "inner")


def compute_yearly_rule_metrics(
    mining_result: MiningResult, basket_years_df: DataFrame
) -> DataFrame:
    """Compute counts, confidence and lift in each year that has baskets, for every rule mined from the full history."""
    join_keys = basket_years_df.drop("order_year").columns
    basket_counts_df = (
        basket_years_df.join(mining_result.baskets, join_keys, "left")
        .groupBy("order_year", "items")
        .count()
    )
    basket_counts_df = materialize(basket_counts_df, "yearly-baskets")
    yearly_totals = basket_counts_df.groupBy("order_year").sum("count").collect()
    totals_by_year = F.create_map(
        *(F.lit(value) for row in yearly_totals for value in row)
    ).cast("map<int, bigint>")

    matched_df = join_contained_itemsets(
        basket_counts_df,
        mining_result.itemsets.selectExpr("items AS itemset"),
        "itemset",
    )
    itemset_counts_df = materialize(
        matched_df.groupBy("order_year", "itemset").agg(F.sum("count").alias("held")),
        "yearly-itemsets",
    )
    count_columns = {
        "antecedents": "antecedent_baskets",
        "consequents": "consequent_baskets",
        "items": "rule_baskets",
    }
    metrics_df = generate_association_rules(mining_result.itemsets).select(
        *count_columns, F.explode(totals_by_year).alias("order_year", "year_baskets")
    )
    for itemset_col, count_col in count_columns.items():
        metrics_df = metrics_df.join(
            itemset_counts_df.toDF("order_year", itemset_col, count_col),
            ["order_year", itemset_col],
            "left",
        )
    return metrics_df.fillna(0, list(count_columns.values())).selectExpr(
        "antecedents",
        "consequents",
        "order_year",
        "antecedent_baskets",
        "rule_baskets",
        "try_divide(rule_baskets, antecedent_baskets) AS confidence",
        "try_divide(try_divide(rule_baskets, antecedent_baskets), consequent_baskets / year_baskets) AS lift",
    )
