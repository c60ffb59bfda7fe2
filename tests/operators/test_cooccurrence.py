import random
from collections import Counter
from itertools import permutations

import pytest

from starloom.operators import cooccurrence
from starloom.operators.cooccurrence import top_cooccurring_items
from tests.support import assert_same_rows, recording_stages, create_df


def brute_force_cooccurrences(baskets, top_n):
    basket_sets = [set(basket) for basket in baskets]
    item_counts = Counter(item for basket in basket_sets for item in basket)
    pair_counts = Counter(
        pair for basket in basket_sets for pair in permutations(basket, 2)
    )
    for item, item_count in item_counts.items():
        partners = sorted(
            (-pair_counts[item, other], other)
            for other in item_counts
            if pair_counts[item, other]
        )
        for rank, (_, partner) in enumerate(partners[:top_n], start=1):
            confidence = pair_counts[item, partner] / item_count
            lift = confidence * len(basket_sets) / item_counts[partner]
            yield item, rank, partner, pair_counts[item, partner], confidence, lift


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, rows, "basket long, item long")


@pytest.mark.parametrize("long_baskets", [0, 1, 6, 80])
def test_top_cooccurring_items_match_brute_force(spark, long_baskets):
    rng = random.Random(long_baskets)
    baskets = [rng.choices(range(60), k=rng.randint(1, 5)) for _ in range(70)]
    baskets += [
        rng.choices(range(20, 120), k=rng.randint(6, 40)) for _ in range(long_baskets)
    ]
    result_df = top_cooccurring_items(
        create_basket_items_df(spark, baskets), ["basket"], count=3, block_size=5
    )
    assert_same_rows(result_df, list(brute_force_cooccurrences(baskets, 3)))


def test_basket_exceeding_block_size_only_due_to_duplicates(spark, no_broadcasts):
    baskets = [[1] * 50, [1, 2] * 50, [2, 3], [4]]
    result_df = top_cooccurring_items(
        create_basket_items_df(spark, baskets), ["basket"], count=3, block_size=5
    )
    assert_same_rows(result_df, list(brute_force_cooccurrences(baskets, 3)))


@pytest.mark.parametrize(
    "long_baskets", [[], [range(300)]], ids=["ordinary baskets", "also a long one"]
)
def test_task_count_scales_with_pair_count(
    spark, no_broadcasts, monkeypatch, long_baskets
):
    monkeypatch.setattr(cooccurrence, "_PAIRS_PER_TASK", 10_000, raising=False)
    # About 300,000 pairs from 6,000 rows, with two hot items that appear in every basket.
    baskets = [
        [0, 1, *range(start, start + 100)] for start in range(100, 5500, 90)
    ] + long_baskets
    with recording_stages(spark) as stages:
        result_table = top_cooccurring_items(
            create_basket_items_df(spark, baskets), ["basket"], count=1
        ).toArrow()
    for stage in stages:
        records_generated = stage.shuffleWriteRecords() - stage.inputRecords()
        records_read = stage.shuffleReadRecords()
        assert max(records_generated, records_read) / stage.numTasks() < 25_000

    item_counts = Counter(item for basket in baskets for item in basket)
    assert_same_rows(
        result_table,
        [
            (item, 1, int(item == 0), item_count, 1.0, 1.0)
            for item, item_count in item_counts.items()
        ],
    )


@pytest.mark.parametrize("long_baskets", [0, 6])
def test_hot_item_ranked_across_tasks_matches_brute_force(
    spark, no_broadcasts, long_baskets
):
    rng = random.Random(long_baskets)
    baskets = [[50, *rng.choices(range(200), k=2)] for _ in range(8000)]
    baskets += [rng.choices(range(200), k=40) for _ in range(long_baskets)]
    result_df = top_cooccurring_items(
        create_basket_items_df(spark, baskets), ["basket"], count=3, block_size=5
    )
    assert_same_rows(result_df, list(brute_force_cooccurrences(baskets, 3)))


def test_avoids_pair_explosion_for_huge_baskets(spark):
    # Enumerating all pairs would produce about ten billion rows.
    basket_items_df = spark.range(200_000).selectExpr(
        "id DIV 100000 AS basket", "id % 100000 AS item"
    )
    result_df = top_cooccurring_items(basket_items_df, ["basket"], count=2)
    assert dict(result_df.groupBy("shared_baskets").count().collect()) == {2: 200_000}
    assert dict(result_df.groupBy("partner").count().collect()) == {
        0: 99_999,
        1: 99_999,
        2: 2,
    }
