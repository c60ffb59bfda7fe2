"""Test the physical plans produced when no table is small enough to broadcast."""

import re

import pytest

from starloom.plans.baskets import jobs as baskets
from starloom.plans.models import jobs as models
from starloom.plans.reports import jobs as reports
from tests.support import get_physical_plan

SALE_COLUMNS = {"product_quantity", "product_listprice"}
FACT_COLUMNS = {
    reports.top_categories: {"product_sk"},
    reports.product_profit: {"product_sk", *SALE_COLUMNS},
    reports.sales_cube: {
        "source",
        "order_id",
        "order_date",
        "product_sk",
        *SALE_COLUMNS,
    },
    reports.approx_customers_per_category: {
        "source",
        "customer_id",
        "order_date",
        "product_sk",
    },
    reports.approx_hot_products: {"source", "product_productid"},
    models.season_examples: {
        "order_details_sk",
        "product_productid",
        "order_date",
        "product_quantity",
    },
    models.monthly_demand: {
        "order_date",
        "product_sk",
        "customer_sk",
        "employee_sk",
        *SALE_COLUMNS,
    },
    models.segment_category_mix: {"customer_id", "product_sk", *SALE_COLUMNS},
    baskets.order_baskets: {"order_id", "product_sk"},
}


def parse_fact_scans(plan):
    """Return the pushed filters and the columns read for each scan of the fact table."""
    scans = re.findall(
        r"Location: .*dw_order_details.*\n(?:PushedFilters: (.*)\n)?ReadSchema: (.*)",
        plan,
    )
    return [(filters, set(re.findall(r"(\w+):", schema))) for filters, schema in scans]


@pytest.mark.parametrize("job", FACT_COLUMNS, ids=lambda job: job.__name__)
def test_scans_facts_once_with_column_pruning_and_broadcasts_only_hot_keys(
    spark, sample_dir, no_broadcasts, job
):
    plan = get_physical_plan(job(spark, sample_dir))
    assert [columns for _, columns in parse_fact_scans(plan)] == [FACT_COLUMNS[job]]
    assert set(re.findall(r"BroadcastExchange \(\d+\)\n\W+(\w+)", plan)) <= {
        "LocalTableScan"
    }


def test_top_products_pushes_down_order_id_filter(spark, sample_dir, no_broadcasts):
    ((filters, _),) = parse_fact_scans(
        get_physical_plan(reports.top_products(spark, sample_dir))
    )
    assert "In(order_id" in filters


def test_sales_lines_are_shuffled_once_with_salted_hot_keys(
    spark, sample_dir, no_broadcasts
):
    plan = get_physical_plan(reports.report_sales_lines(spark, sample_dir))
    shuffles = re.findall(r"Arguments: hashpartitioning\((.*)", plan)
    assert len(shuffles) == 2 and all("_slice" in keys for keys in shuffles)
    assert "Window" not in plan
