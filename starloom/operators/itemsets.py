"""Frequent itemset and association rule mining. Itemsets are always represented as sorted arrays."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import fan_out_join


def min_support_count(min_support: float, total_baskets: int) -> int:
    """Return the minimum basket count that meets ``min_support``.

    Uses exact arithmetic, since floating-point error can push a product such as 2% of 350 above 7.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support is a share of the baskets, above 0 and at most 1, not {min_support}."
        )
    return max(1, math.ceil(Fraction(str(min_support)) * total_baskets))


def find_frequent_itemsets(
    baskets: DataFrame, total_baskets: int, min_support: float
) -> DataFrame:
    """Return the itemsets that meet ``min_support`` as ``items``, ``baskets`` (count) and ``all_baskets`` (total).

    The input must have an ``items`` array without duplicates and is scanned several times. Items and baskets that
    cannot contribute to a frequent itemset may be filtered out first, since support is relative to ``total_baskets``.
    """
    input_count = max(1, baskets.count())
    min_count = min_support_count(min_support, total_baskets)
    # FP-growth takes a fraction and rounds the resulting count up, so subtract 0.5 to avoid overshooting.
    model = FPGrowth(
        itemsCol="items", minSupport=min(1.0, (min_count - 0.5) / input_count)
    ).fit(baskets)
    return model.freqItemsets.filter(F.col("freq") >= min_count).selectExpr(
        "sort_array(items) AS items",
        "freq AS baskets",
        f"{total_baskets}L AS all_baskets",
    )


def generate_association_rules(itemsets: DataFrame) -> DataFrame:
    """Return every split of a frequent itemset into ``antecedents`` and ``consequents`` with a lift of at least 1.

    MLlib only generates single-consequent rules. Here a bitmask assigns each item to one side of the rule. Both sides
    are themselves frequent, so their counts are looked up in ``itemsets``. The lift filter uses exact counts.
    """
    splits = (
        itemsets.filter("size(items) > 1")
        .selectExpr(
            "*", "explode(sequence(1L, shiftleft(1L, size(items)) - 2)) AS sides"
        )
        .selectExpr(
            "*",
            "filter(items, (item, place) -> getbit(sides, place) = 1) AS antecedents",
            "filter(items, (item, place) -> getbit(sides, place) = 0) AS consequents",
        )
    )
    for side in ("antecedent", "consequent"):
        splits = splits.join(
            itemsets.selectExpr(f"items AS {side}s", f"baskets AS {side}_baskets"),
            f"{side}s",
        )
    rules = splits.drop("sides").filter(
        "CAST(baskets AS DECIMAL(19)) * all_baskets >= CAST(antecedent_baskets AS DECIMAL(19)) * consequent_baskets"
    )
    with_support = rules.selectExpr(
        "*",
        "antecedent_baskets / all_baskets AS antecedent_support",
        "consequent_baskets / all_baskets AS consequent_support",
        "baskets / all_baskets AS support",
        "baskets / antecedent_baskets AS confidence",
    )
    leverage = "support - antecedent_support * consequent_support"
    zhangs_denominator = "greatest(support * (1 - antecedent_support), antecedent_support * (consequent_support - support))"
    return with_support.selectExpr(
        "*",
        "confidence / consequent_support AS lift",
        f"{leverage} AS leverage",
        "coalesce(try_divide(1 - consequent_support, 1 - confidence), double('inf')) AS conviction",
        f"coalesce(try_divide({leverage}, {zhangs_denominator}), 0) AS zhangs_metric",
    )


def format_itemset(column: str) -> Column:
    """Format an itemset column as a ``|``-delimited string."""
    return F.array_join(column, "|")


def rule_sort_order() -> list[Column]:
    """Return the sort order for rules: confidence descending, lift descending, then the formatted itemsets.

    Confidence is computed to 25 decimal places, enough to distinguish any two ratios of up to a trillion baskets.
    At equal confidence, less frequent consequents have higher lift.
    """
    confidence = F.expr(
        "CAST(baskets AS DECIMAL(13)) / CAST(antecedent_baskets AS DECIMAL(24))"
    )
    return [
        confidence.desc(),
        F.col("consequent_baskets"),
        format_itemset("antecedents"),
        format_itemset("consequents"),
    ]


def join_contained_itemsets(
    baskets: DataFrame, itemsets: DataFrame, column: str
) -> DataFrame:
    """Join each basket to every row of ``itemsets`` whose array ``column`` is a subset of the basket's ``items``.

    The join key is the itemset's first item, so a basket is only compared with itemsets whose first item it contains.
    """
    exploded = baskets.withColumn("_item", F.explode("items"))
    candidates = fan_out_join(
        exploded, itemsets.withColumn("_item", F.get(column, 0)), ["_item"]
    )
    return candidates.filter(f"size(array_except({column}, items)) = 0").drop("_item")
