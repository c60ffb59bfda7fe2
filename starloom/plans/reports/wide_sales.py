"""The star schema denormalized into one wide table, for tools that do not support joins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from starloom.functions.measures import LINE_AMOUNT
from starloom.operators.joins import KeySample, fits_broadcast, lookup_join

_PRODUCT_COLUMNS = (
    "product_name",
    "product_category",
    "product_subcategory",
    "product_standardcost",
)
_CUSTOMER_COLUMNS = ("customer_company_name", "customer_city", "customer_zip")
_EMPLOYEE_COLUMNS = ("employee_title", "employee_city", "employee_country")
# Each task sorts its rows for a join, then again with all string columns attached for the write partitioned by year.
_FACTS_PER_TASK = 250_000


def wide_sales(
    facts: DataFrame, products: DataFrame, customers: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return one row per fact with its customer, product and employee attributes, or nulls for unmatched keys."""
    # Join the largest dimension first so that its shuffle does not include the other dimensions' string columns.
    lookups = {
        "customer_sk": customers.select("customer_sk", *_CUSTOMER_COLUMNS),
        "product_sk": products.select("product_sk", *_PRODUCT_COLUMNS),
        "employee_sk": employees.select("employee_sk", *_EMPLOYEE_COLUMNS),
    }
    enriched = facts
    key_sample = KeySample(facts.select(*lookups))
    num_tasks = max(math.ceil(facts.count() / _FACTS_PER_TASK), 1)
    if num_tasks > 1 and all(map(fits_broadcast, lookups.values())):
        # Broadcast joins do not shuffle, so without a repartition each task would get a whole compressed file split.
        enriched = facts.repartition(num_tasks, "order_details_sk")
    for join_key, lookup in lookups.items():
        enriched = lookup_join(
            enriched, lookup, [join_key], probe=key_sample, min_tasks=num_tasks
        )
    return enriched.selectExpr(
        "order_details_sk",
        "source",
        "order_id",
        "order_date",
        "order_year",
        "shipping_date",
        "product_quantity AS quantity",
        "product_listprice AS price",
        f"CAST({LINE_AMOUNT} AS DECIMAL(38, 4)) AS revenue",
        "product_productid",
        *_PRODUCT_COLUMNS,
        "customer_id",
        *_CUSTOMER_COLUMNS,
        "employee_employeeid",
        *_EMPLOYEE_COLUMNS,
    )
