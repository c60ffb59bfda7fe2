"""Tests on small datasets with hand-calculated expected results. All names are fictional."""

from datetime import date

import pytest

from starloom.plans.baskets import jobs as baskets
from starloom.plans.load import jobs as load
from starloom.plans.quality import jobs as quality
from starloom.plans.reports import jobs as reports
from starloom.plans.reports.best_sellers import SalesSnapshot
from starloom.sources.catalog import read_table
from tests.support import (
    assert_same_rows,
    make_order_lines,
    make_product_rows,
    create_df,
)

ORDER_DATE_2021 = {"order_date": date(2021, 6, 1)}


def make_sale(product, quantity=1, price=10, **overrides):
    keys = {"product_productid": product, "product_sk": product}
    return {
        **keys,
        "product_quantity": quantity,
        "product_listprice": price,
        **overrides,
    }


@pytest.fixture
def shop(make_data):
    """Sales of five Axes, four Bells, no Caps, and one unit of an unknown product with a null price."""
    return make_data(
        dw_product=make_product_rows(
            {
                "product_name": "Axe",
                "product_category": "Tools",
                "product_standardcost": 4,
            },
            {"product_name": "Bell", "product_category": "Bikes"},
            {"product_name": "Cap", "product_standardcost": 1},
        ),
        dw_order_details=make_order_lines(
            make_sale(1, 2, 10, order_id=1),
            make_sale(2, 4, 30, order_id=1),
            make_sale(1, 3, 12, order_id=1, source="NW", **ORDER_DATE_2021),
            make_sale(9, 1, None, order_id=2),
        ),
    )


@pytest.fixture
def pairs(make_data):
    """Baskets AB, AB, A and C in 2020, and baskets B and C in 2021."""
    orders = ["AB", "AB", "A", "C", "B", "C"]
    lines = [
        make_sale(
            "ABC".index(name) + 1,
            order_id=order_id,
            **(ORDER_DATE_2021 if order_id > 4 else {}),
        )
        for order_id, basket in enumerate(orders, start=1)
        for name in basket
    ]
    products = make_product_rows(*({"product_name": name} for name in "ABC"))
    return make_data(dw_product=products, dw_order_details=make_order_lines(*lines))


def test_sales_cube(spark, shop):
    assert_same_rows(
        reports.sales_cube(spark, shop).filter("total_level IN (0, 3, 5, 6, 7)"),
        [
            (0, "AW", 2020, "Tools", 1, 1, 2, 20),
            (0, "AW", 2020, "Bikes", 1, 1, 4, 120),
            (0, "AW", 2020, None, 1, 1, 1, 0),
            (0, "NW", 2021, "Tools", 1, 1, 3, 36),
            (3, "AW", None, None, 3, 2, 7, 140),
            (3, "NW", None, None, 1, 1, 3, 36),
            (5, None, 2020, None, 3, 2, 7, 140),
            (5, None, 2021, None, 1, 1, 3, 36),
            (6, None, None, "Tools", 2, 2, 5, 56),
            (6, None, None, "Bikes", 1, 1, 4, 120),
            (6, None, None, None, 1, 1, 1, 0),
            (7, None, None, None, 4, 3, 10, 176),
        ],
    )


def test_product_profit(spark, shop):
    expected = [
        (1, "Axe", 5, 56, 20, 36, True),
        (2, "Bell", 4, 120, 0, 120, False),
        (3, "Cap", 0, 0, 0, 0, True),
    ]
    assert_same_rows(reports.product_profit(spark, shop), expected)


def test_product_year_series(spark, shop):
    expected = [
        ("Axe", 2020, 1, 5, 2),
        ("Axe", 2021, 1, 5, 3),
        ("Bell", 2020, 1, 4, 4),
        (None, 2020, 1, 1, 1),
    ]
    assert_same_rows(reports.product_year_series(spark, shop), expected)


def test_stacked_quantity_is_exact_beyond_64_bits(spark):
    num_lines, quantity = 100_000, 2**31 - 1
    exprs = (
        "1L AS product_productid",
        "1L AS product_sk",
        "2020 AS order_year",
        f"{quantity} AS product_quantity",
    )
    facts_df = spark.range(num_lines).selectExpr("id AS order_id", *exprs)
    products_df = create_df(
        spark, [], "product_sk long, product_name string, product_category string"
    )
    assert (
        SalesSnapshot(facts_df, products_df).year_series().first().stacked_quantity
        == num_lines * num_lines * quantity
        > 2**64
    )


def test_top_products_sorted(spark, shop):
    axe = ("Axe", 5, 50)
    bell = ("Bell", 4, 120)
    unknown = (None, 1, None)
    sort_orders = {
        "none": [axe, bell, unknown],
        "quantity": [unknown, bell, axe],
        "winst": [axe, bell, unknown],
    }
    expected = [
        (name, rank, *row)
        for name, rows in sort_orders.items()
        for rank, row in enumerate(rows, start=1)
    ]
    assert_same_rows(reports.top_products_sorted(spark, shop), expected)


def test_top_products_by_source_year(spark, shop):
    assert_same_rows(
        reports.top_products_by_source_year(spark, shop),
        [
            ("AW", 2020, 1, 2, "Bell", 4, 120),
            ("AW", 2020, 2, 1, "Axe", 2, 20),
            ("AW", 2020, 3, 9, None, 1, 0),
            ("NW", 2021, 1, 1, None, 3, 36),
        ],
    )


def test_wide_sales(spark, shop):
    wide_df = reports.publish_wide_sales(spark, shop).select(
        "order_details_sk", "order_year", "revenue", "product_name"
    )
    assert_same_rows(
        wide_df,
        [
            (1, 2020, 20, "Axe"),
            (2, 2020, 120, "Bell"),
            (3, 2021, 36, "Axe"),
            (4, 2020, None, None),
        ],
    )


def test_basket_suggestions(spark, pairs):
    expected = [(3, "A", "B", 2 / 3, 4 / 3), (5, "B", "A", 2 / 3, 4 / 3)]
    assert_same_rows(baskets.basket_suggestions(spark, pairs), expected)


def test_rule_strength_by_year(spark, pairs):
    assert_same_rows(
        baskets.rule_strength_by_year(spark, pairs),
        [
            ("A", "B", 2020, 3, 2, 2 / 3, 4 / 3),
            ("A", "B", 2021, 0, 0, None, None),
            ("B", "A", 2020, 2, 2, 1.0, 4 / 3),
            ("B", "A", 2021, 1, 0, 0.0, None),
        ],
    )


@pytest.fixture
def loose_ends(make_data):
    """Orders without lines, orphaned lines, duplicate AC rows, and IDs that exist only in another source."""
    return make_data(
        src_order=[
            {"source": "AW", "order_id": 1, "customer_id": "7", "employee_id": 3},
            {"source": "AW", "order_id": 2, "customer_id": "07"},
        ],
        src_order_line=[
            {"source": source, "order_id": 1, "product_id": 1}
            for source in ("AW", "AW", "NW")
        ],
        ac_sales_order=[{"id": 1, "cust_id": "7", "sales_rep": 3}] * 2,
        ac_sales_order_item=[
            {"id": 1, "prod_id": 1},
            {"id": 1, "prod_id": 8},
            {"id": 1},
            {"id": 5, "prod_id": 8},
        ],
        src_product=[{"source": "AC", "product_id": 1}] * 3
        + [{"source": "NW", "product_id": 1}],
        src_customer=[{"source": "AW", "customer_id": "7"}],
        src_employee=[{"source": "AC", "employee_id": 3}],
    )


def test_reconcile_order_lines(spark, loose_ends):
    expected = [
        ("AW", 2, 0, 0, 0, 1, 3),
        ("NW", 1, 1, 0, 0, 0, 0),
        ("AC", 4, 1, 2, 5, 0, 6),
    ]
    assert_same_rows(quality.reconcile_order_lines(spark, loose_ends), expected)


def test_unmatched_references(spark, loose_ends):
    assert_same_rows(
        quality.unmatched_references(spark, loose_ends),
        [
            ("product", "AW", "1", 2),
            ("product", "AC", "8", 2),
            ("customer", "AW", "07", 1),
            ("customer", "AC", "7", 2),
            ("employee", "AW", "3", 1),
        ],
    )


def test_staged_employee_rows(spark, make_data):
    data_dir = make_data(
        src_employee=[
            {
                "source": "AC",
                "employee_id": 1,
                "state_code": "ON",
                "hire_date": "5-mar-2024 12:00:00 AM",
            },
            {"source": "AC", "employee_id": 2, "state_code": "9"},
            {
                "source": "AW",
                "employee_id": 3,
                "hire_date": "2020-01-31",
                "birth_date": "1990-02-30",
            },
            {"source": "AW", "employee_id": 4},
            {"source": "NW", "employee_id": 5, "birth_date": "1970-12-08 14:30:00"},
        ],
        aw_entity=[
            {"entity_id": 3, "kind": "address", "state_code": code}
            for code in ("9", "9", "ON")
        ],
        src_lookup=[
            {"source": "AC", "kind": "state", "code": "ON"},
            {"source": "AW", "kind": "state", "code": "9"},
        ],
    )
    assert_same_rows(
        load.staged_employee_rows(spark, data_dir),
        [
            (0, "NW", 5, None, "08-12-1970", None, "1970-12-08"),
            (1, "AW", 3, "31-01-2020", None, "2020-01-31", None),
            (2, "AW", 3, "31-01-2020", None, "2020-01-31", None),
            (3, "AC", 1, "05-03-2024", None, "2024-03-05", None),
        ],
    )


def test_constraint_failures_are_counted_and_stored_with_their_keys(
    spark, make_data, output_dir
):
    data_dir = make_data(
        dw_product=make_product_rows({}, {"product_sk": 8, "product_productid": 1}),
        dw_order_details=make_order_lines(
            {
                "customer_id": None,
                "customer_sk": None,
                "shipping_date": date(2020, 1, 15),
            },
            {"product_sk": None, "customer_sk": None},
            {"product_sk": 5},
            {"source": "NW", "shipping_date": date(2020, 1, 14)},
            {"product_productid": None},
        ),
    )
    failures = {
        "missing_product_key": [2],
        "missing_customer_key": [2],
        "missing_employee_key": [],
        "unknown_product_key": [3],
        "wrong_product_key": [4, 5],
        "shipped_before_ordered": [4],
    }
    summary_df = quality.check_warehouse_constraints(spark, data_dir, output_dir)
    assert_same_rows(
        summary_df,
        [
            *((name, 5, len(keys)) for name, keys in failures.items()),
            ("repeated_product", 2, 1),
        ],
    )
    stored_df = read_table(spark, f"{output_dir}/constraint_failures")
    expected = [(name, key) for name, keys in failures.items() for key in keys] + [
        ("repeated_product", 8)
    ]
    assert_same_rows(
        stored_df.select("check_name", *stored_df.drop("check_name").columns), expected
    )
