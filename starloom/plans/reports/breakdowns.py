"""Sales breakdowns by company, year, product, category and country. Ids are scoped per company in these reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.id_sets import id_block, id_set
from starloom.functions.measures import sales_totals
from starloom.functions.periods import order_year
from starloom.operators.joins import lookup_join
from starloom.operators.ranking import first_row_per_key, top_n_per_group


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Replace each line's ``product_sk`` with its ``product_category``, or null if the product is unknown."""
    return lookup_join(
        lines, products.select("product_sk", "product_category"), ["product_sk"]
    ).drop("product_sk")


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def compute_control_totals(facts: DataFrame) -> DataFrame:
    """Compute yearly control totals for reconciling a copy of the facts."""
    per_block = facts.groupBy(id_block("order_id"), "source", "order_year").agg(
        *sales_totals(),
        id_set("order_id"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return per_block.groupBy("order_year").agg(
        F.sum("line_count").alias("line_count"),
        F.sum(F.bit_count("id_set")).alias("order_count"),
        F.sum("revenue").alias("revenue"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def build_sales_cube(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales for every combination of company, year and category, with exact distinct order counts.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4 for company, 2 for year and 1 for category.

    Lines are pre-aggregated per block of order ids, so the grouping sets only expand that smaller table. Each order
    belongs to one company, so the cross-company levels are plain sums of the per-company levels.
    """
    year, category = "order_year", "product_category"
    lines = facts.select(
        "source",
        "order_id",
        year,
        "product_sk",
        "product_quantity",
        "product_listprice",
    )
    per_block = (
        with_category(lines, products)
        .groupBy(id_block("order_id"), "source", year, category)
        .agg(*sales_totals(), id_set("order_id"))
    )
    block_key = ["id_block", "source"]
    grouping_sets = [
        [*block_key, year, category],
        [*block_key, year],
        [*block_key, category],
        block_key,
    ]
    per_level = per_block.groupingSets(grouping_sets, *block_key, year, category).agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.bit_count(F.bit_or("id_set")).alias("order_count"),
        *_sums("line_count", "quantity", "revenue"),
    )
    cube_key = ["total_level", "source", year, category]
    measures = ["line_count", "order_count", "quantity", "revenue"]
    per_company = per_level.groupBy(*cube_key).agg(*_sums(*measures))
    rollup_expr = "inline(array((total_level, source), (total_level + 4 AS total_level, NULL AS source)))"
    return (
        per_company.selectExpr(rollup_expr, year, category, *measures)
        .groupBy(*cube_key)
        .agg(*_sums(*measures))
    )


def rank_products_by_company_and_year(
    facts: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by units sold per company and year, using each product's first stored name."""
    product_key = ["product_productid", "source"]
    sales = (
        facts.filter("product_productid IS NOT NULL")
        .groupBy(*product_key, "order_year")
        .agg(*sales_totals())
    )
    ranked = top_n_per_group(
        sales,
        ["source", "order_year"],
        [F.desc("quantity"), F.asc("product_productid")],
        count,
    )
    names = products.selectExpr(
        "product_source AS source", "product_productid", "product_sk", "product_name"
    )
    earliest_names = first_row_per_key(names, product_key, [F.asc("product_sk")])
    return ranked.join(earliest_names, product_key, "left").select(
        "source",
        "order_year",
        "position",
        "product_productid",
        "product_name",
        "quantity",
        "revenue",
    )


def compute_product_profit(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue minus standard cost for every product, using only lines with both a quantity and a price.

    The load stores an unknown cost as 0, in which case ``cost_known`` is false and profit equals revenue.
    """
    priced_lines = facts.dropna(subset=["product_quantity", "product_listprice"])
    sales = priced_lines.groupBy("product_sk").agg(*sales_totals())
    products_with_sales = products.join(sales, "product_sk", "left").withColumns(
        {"quantity": F.zeroifnull("quantity"), "revenue": F.zeroifnull("revenue")}
    )
    return products_with_sales.selectExpr(
        "product_sk",
        "product_name",
        "quantity",
        "revenue",
        "quantity * product_standardcost AS cost",
        "revenue - quantity * product_standardcost AS profit",
        "product_standardcost <> 0 AS cost_known",
    )


def aggregate_sales_by_country(
    lines: DataFrame, products: DataFrame, customers: DataFrame, employees: DataFrame
) -> DataFrame:
    """Aggregate line count, revenue, and distinct customers and cities by year, employee country and category.

    The dimensions must have one row per natural key. Each customer has one city, so both distinct counts come
    from a multi-stage aggregation: per customer, then per city, then per group.
    """
    categories = products.selectExpr(
        "product_source AS source", "product_productid", "product_category"
    )
    countries = employees.selectExpr(
        "employee_source AS source", "employee_employeeid", "employee_country"
    )
    cities = customers.selectExpr(
        "customer_source AS source", "customer_id", "customer_city", "true AS is_known"
    )
    id_columns = ["source", "product_productid", "customer_id", "employee_employeeid"]
    lines = lines.select(
        *id_columns, order_year(), "product_quantity", "product_listprice"
    )
    enriched = lookup_join(lines, categories, ["product_productid", "source"])
    enriched = lookup_join(
        enriched, countries, ["employee_employeeid", "source"], probe=lines
    )

    group_key = ["order_year", "employee_country", "product_category"]
    customer_key = ["customer_id", "source"]
    sums = _sums("line_count", "revenue")
    per_customer = (
        enriched.groupBy(*group_key, *customer_key)
        .agg(*sales_totals())
        .join(cities, customer_key, "left")
    )
    per_city = per_customer.groupBy(*group_key, "customer_city").agg(
        *sums, F.count("is_known").alias("customer_count")
    )
    return per_city.groupBy(*group_key).agg(
        *sums, *_sums("customer_count"), F.count("customer_city").alias("city_count")
    )
