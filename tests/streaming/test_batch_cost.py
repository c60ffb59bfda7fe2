"""Test that a small micro-batch reads and writes few rows, regardless of the size of the stored state."""

import random

import pytest

from starloom.streaming import jobs, leaderboard, sql
from starloom.streaming.order_matching import OrderMatcher
from tests.support import (
    assert_matches_sql,
    counting_rows,
    make_order_lines,
    make_product_rows,
    write_part_file,
)

EXISTING_IDS = range(1, 60_001)
SCATTERED_IDS = EXISTING_IDS[::6000]


@pytest.fixture(autouse=True)
def small_pages(spark):
    """Shrink Parquet pages so that the page-to-table size ratio matches that of production tables."""
    spark.conf.set("parquet.page.row.count.limit", "100")
    yield
    spark.conf.unset("parquet.page.row.count.limit")


def run_second_batch(spark, job, data_dir, output_dir, **arrivals):
    job(spark, data_dir, output_dir)
    for table_name, rows in arrivals.items():
        write_part_file(data_dir, table_name, rows, part=1)
    with counting_rows(spark) as row_counts:
        result_df = job(spark, data_dir, output_dir)
    assert (
        0 < row_counts["read"] < len(EXISTING_IDS) / 4
        and 0 < row_counts["written"] < len(EXISTING_IDS) / 40
    )
    return result_df


def make_sales(quantities):
    """Build one order line per product ID, each with a distinct customer."""
    lines = (
        {"product_productid": key, "customer_id": str(key), "product_sk": key % 500}
        for key in quantities
    )
    return make_order_lines(
        *(
            {**line, "product_quantity": quantity}
            for line, quantity in zip(lines, quantities.values())
        )
    )


def make_named_products():
    return make_product_rows(
        *({"product_name": f"product {key % 50}"} for key in range(500))
    )


def test_customer_keys(spark, make_data, output_dir):
    def make_customers(ids):
        return [{"source": "AW", "customer_id": str(key)} for key in ids]

    data_dir = make_data(src_customer=make_customers(EXISTING_IDS))
    keys_df = run_second_batch(
        spark,
        jobs.stream_customer_keys,
        data_dir,
        output_dir,
        src_customer=make_customers([*SCATTERED_IDS, 0]),
    )
    assert (keys_df.count(), keys_df.filter("skipped_rows = 1").count()) == (
        len(EXISTING_IDS) + 1,
        len(SCATTERED_IDS),
    )


def test_order_matching(spark, make_data, output_dir):
    def make_orders(source, ids):
        return [{"source": source, "order_id": key} for key in ids]

    data_dir = make_data(
        src_order=make_orders("AW", EXISTING_IDS),
        src_order_line=make_orders("NW", EXISTING_IDS),
    )
    late_arrivals = {
        "src_order": make_orders("NW", SCATTERED_IDS),
        "src_order_line": make_orders("AW", SCATTERED_IDS),
    }
    matched_df = run_second_batch(
        spark, jobs.stream_match_orders_and_lines, data_dir, output_dir, **late_arrivals
    )
    assert matched_df.count() == 2 * len(SCATTERED_IDS)
    assert OrderMatcher(spark, output_dir).waiting().count() == len(EXISTING_IDS) - len(
        SCATTERED_IDS
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.stream_top_products, sql.BEST_SELLING_NAMES),
        (jobs.stream_customer_features, sql.COMPANY_CUSTOMER_FEATURES),
    ],
    ids=["best sellers", "customer features"],
)
def test_aggregations(spark, make_data, output_dir, job, statement):
    data_dir = make_data(
        dw_order_details=make_sales({key: key for key in EXISTING_IDS}),
        dw_product=make_named_products(),
    )
    late_sales = make_sales(dict.fromkeys(SCATTERED_IDS, 30_000))
    assert_matches_sql(
        run_second_batch(spark, job, data_dir, output_dir, dw_order_details=late_sales),
        statement,
        data_dir,
    )


def test_top_products_stay_exact_with_small_shortlist_and_negative_quantities(
    spark, make_data, output_dir, monkeypatch
):
    monkeypatch.setattr(leaderboard, "_SHORTLISTED_PER_PLACE", 2)
    data_dir = make_data(dw_product=make_named_products())
    rng = random.Random(0)
    for part, (min_qty, max_qty) in enumerate(
        [(0, 9), (-3, 3), (-30, -20), (-3, 3), (-30, -20), (0, 40)], start=1
    ):
        quantities = {
            key: rng.randint(min_qty, max_qty) for key in rng.sample(range(60), 40)
        }
        write_part_file(
            data_dir,
            "dw_order_details",
            make_sales(quantities) + make_order_lines({"product_productid": None}),
            part,
        )
        assert_matches_sql(
            jobs.stream_top_products(spark, data_dir, output_dir),
            sql.BEST_SELLING_NAMES,
            data_dir,
        )
