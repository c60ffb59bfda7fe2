"""Entry points for the data quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import map_concurrently
from starloom.plans.load.feeds import FEEDS, ORDER_FEED
from starloom.plans.quality.extracts import (
    count_candidates,
    reconcile_line_counts,
    find_missing_ids,
)
from starloom.plans.quality.warehouse import (
    find_constraint_failures,
    summarize_constraints,
    find_shared_ids,
)
from starloom.sources.inputs import read_inputs
from starloom.sources.published import publish
from starloom.sources.scratch import scratch_scope
from starloom.sources.warehouse import read_facts, read_facts_and_products


def preview_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate rows per target table, company and rejection reason, without loading them."""
    counts = map_concurrently(
        spark,
        lambda feed: count_candidates(feed, feed.candidates(spark, data_dir)),
        FEEDS,
    )
    return reduce(DataFrame.union, counts.values())


def reconcile_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each company's extracted order line count with the load's fact candidate count."""
    return reconcile_line_counts(*read_inputs(spark, data_dir, *ORDER_FEED.inputs))


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product, customer and employee ids that orders reference but that are missing from the extracts."""
    headers, lines, ac_headers, ac_items, products = read_inputs(
        spark, data_dir, *ORDER_FEED.inputs
    )
    customers, employees = read_inputs(spark, data_dir, "src_customer", "src_employee")
    return (
        find_missing_ids("product", lines, ac_items.select("prod_id"), known=products)
        .union(
            find_missing_ids(
                "customer", headers, ac_headers.select("cust_id"), known=customers
            )
        )
        .union(
            find_missing_ids(
                "employee", headers, ac_headers.select("sales_rep"), known=employees
            )
        )
    )


def ids_shared_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order, product and customer ids shared by several companies, which collide in reports keyed on id alone."""
    return find_shared_ids(read_facts(spark, data_dir))


def check_warehouse_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the key and date faults in the warehouse, and store each failing row in ``constraint_failures``."""
    facts, products = read_facts_and_products(spark, data_dir)
    with scratch_scope(spark):
        failures = publish(
            find_constraint_failures(facts, products), output_dir, "constraint_failures"
        )
    return summarize_constraints(facts, products, failures)
