import pytest

from starloom.plans.baskets import jobs
from starloom.plans.baskets.orders import Baskets
from tests.support import make_order_lines, collect_sorted_rows, make_product_rows


def create_products_df(spark, count):
    return spark.range(count).selectExpr(
        "id AS product_sk", "string(id) AS product_name"
    )


def collect_itemset_supports(mining_result):
    return {
        "|".join(row["items"]): row.baskets / row.all_baskets
        for row in mining_result.itemsets.collect()
    }


def test_same_order_id_across_companies_shares_basket_unless_by_company(
    spark, make_data
):
    data_dir = make_data(
        dw_order_details=make_order_lines(
            {"order_id": 7}, {"order_id": 7, "source": "NW", "product_sk": 2}
        ),
        dw_product=make_product_rows({"product_name": "Bell"}, {"product_name": "Axe"}),
    )
    assert collect_sorted_rows(jobs.order_baskets(spark, data_dir)) == [
        (7, 2, "Axe|Bell")
    ]
    by_company_df = jobs.order_baskets(spark, data_dir, by_company=True)
    assert collect_sorted_rows(by_company_df) == [
        (7, "AW", 1, "Bell"),
        (7, "NW", 1, "Axe"),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_itemsets_match_exact_itemsets_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = dict(
        jobs.frequent_itemsets(spark, data_dir, 0.015)
        .select("itemset", "support")
        .collect()
    )
    estimated = dict(
        jobs.approx_frequent_itemsets(spark, data_dir).drop("item_count").collect()
    )
    assert (
        {itemset for itemset, support in exact.items() if support >= 0.025}
        <= set(estimated)
        <= set(exact)
    )
    assert estimated == pytest.approx(
        {itemset: exact[itemset] for itemset in estimated}, rel=0.06
    )


def test_approx_mining_counts_every_basket_in_large_input(spark):
    products_expr = "CASE WHEN id % 40 = 0 THEN array(1, 2) WHEN id % 2 = 0 THEN array(3) ELSE array(99) END"
    facts_df = spark.range(400_000).selectExpr(
        "'AW' AS source", "id AS order_id", f"explode({products_expr}) AS product_sk"
    )
    result = Baskets(facts_df, create_products_df(spark, 4)).mine(0.02, estimate=True)
    assert sorted(row.baskets for row in result.itemsets.collect()) == [
        10_000,
        10_000,
        10_000,
        190_000,
    ]
    assert collect_itemset_supports(result) == pytest.approx(
        {"1": 0.05, "2": 0.05, "1|2": 0.05, "3": 0.95}, rel=0.06
    )


def test_infrequent_items_are_pruned_from_large_basket_before_mining(
    spark, no_broadcasts
):
    large_order_df = spark.range(20_000).selectExpr(
        "'AW' AS source", "-1L AS order_id", "id AS product_sk"
    )
    small_orders_df = spark.range(999).selectExpr(
        "'AW'", "id", "explode(array(1L, 2L))"
    )
    result = Baskets(
        large_order_df.union(small_orders_df), create_products_df(spark, 20_000)
    ).mine(0.02)
    assert collect_sorted_rows(result.baskets.filter("order_id = -1")) == [
        (-1, ["1", "2"])
    ]
    assert collect_itemset_supports(result) == {"1": 1, "2": 1, "1|2": 1}
