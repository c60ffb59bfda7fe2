import math
import random
from collections import Counter
from itertools import combinations

import pytest

from starloom.operators.itemsets import (
    join_contained_itemsets,
    find_frequent_itemsets,
    min_support_count,
    generate_association_rules,
)
from tests.support import create_df


def list_nonempty_subsets(items):
    return [
        subset
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(items), size)
    ]


def create_baskets_df(spark, baskets, column="items"):
    return create_df(
        spark, [(sorted(basket),) for basket in baskets], f"{column} array<string>"
    )


def mine_itemsets(spark, baskets, min_support):
    return find_frequent_itemsets(
        create_baskets_df(spark, filter(None, baskets)), len(baskets), min_support
    )


def collect_rules_by_items(rules_df):
    return {
        ("".join(rule.antecedents), "".join(rule.consequents)): rule
        for rule in rules_df.collect()
    }


@pytest.mark.parametrize(("baskets", "needed"), [(350, 7), (351, 8), (50, 1), (0, 1)])
def test_min_support_threshold_is_inclusive(baskets, needed):
    assert min_support_count(0.02, baskets) == needed


@pytest.mark.parametrize("min_support", [0, 2])
def test_rejects_out_of_range_min_support(min_support):
    with pytest.raises(ValueError, match="share"):
        min_support_count(min_support, 100)


def test_itemsets_and_rules_match_brute_force(spark):
    rng = random.Random(5)
    baskets = [rng.sample("abcdefg", rng.randint(0, 6)) for _ in range(100)]
    counts = Counter(
        subset for basket in baskets for subset in list_nonempty_subsets(basket)
    )
    expected_itemsets = {
        subset: count for subset, count in counts.items() if count >= 10
    }
    itemsets_df = mine_itemsets(spark, baskets, 0.1)
    assert {
        tuple(row["items"]): row.baskets for row in itemsets_df.collect()
    } == expected_itemsets

    candidate_rules = [
        (itemset, lhs, tuple(sorted({*itemset} - {*lhs})))
        for itemset in expected_itemsets
        for lhs in list_nonempty_subsets(itemset)[:-1]
    ]
    expected_rules = {
        ("".join(lhs), "".join(rhs))
        for itemset, lhs, rhs in candidate_rules
        if counts[itemset] * 100 >= counts[lhs] * counts[rhs]
    }
    assert (
        set(collect_rules_by_items(generate_association_rules(itemsets_df)))
        == expected_rules
    )
    assert any(len(consequents) > 2 for _, consequents in expected_rules)


def test_association_rule_metrics(spark):
    rules = collect_rules_by_items(
        generate_association_rules(mine_itemsets(spark, ["abc", "abc", "a", "d"], 0.5))
    )
    assert len(rules) == 12
    rule = rules["a", "bc"]
    metrics = (
        rule.support,
        rule.confidence,
        rule.lift,
        rule.leverage,
        rule.conviction,
        rule.zhangs_metric,
    )
    assert metrics == pytest.approx((1 / 2, 2 / 3, 4 / 3, 1 / 8, 3 / 2, 1))
    assert rules["b", "a"].conviction == math.inf


def test_generates_rules_for_independent_but_not_negatively_correlated_items(spark):
    independent_baskets = ["ab"] * 3 + ["a"] * 7 + ["b"] * 6 + [""] * 14
    assert set(
        collect_rules_by_items(
            generate_association_rules(mine_itemsets(spark, independent_baskets, 0.1))
        )
    ) == {("a", "b"), ("b", "a")}
    assert generate_association_rules(
        mine_itemsets(spark, independent_baskets[:-1], 0.1)
    ).isEmpty()


def test_joins_baskets_to_contained_itemsets(spark):
    joined_df = join_contained_itemsets(
        create_baskets_df(spark, ["abc", "ac", ""]),
        create_baskets_df(spark, ["a", "ab", "cd"], "within"),
        "within",
    )
    assert sorted(tuple(map("".join, row)) for row in joined_df.collect()) == [
        ("abc", "a"),
        ("abc", "ab"),
        ("ac", "a"),
    ]
