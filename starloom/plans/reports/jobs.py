"""Report entry points. ``data_dir`` is a warehouse directory or contains a warehouse export.

``by_company`` treats matching product or customer ids from different companies as distinct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import map_concurrently, run_concurrently
from starloom.functions.periods import report_period
from starloom.plans.load.dimensions import DIMENSIONS
from starloom.plans.load.feeds import (
    CUSTOMER_FEED,
    EMPLOYEE_FEED,
    ORDER_FEED,
    PRODUCT_FEED,
    Feed,
)
from starloom.plans.load.stages import run_stages
from starloom.plans.reports import breakdowns, estimates
from starloom.plans.reports.best_sellers import (
    SalesSnapshot,
    TotalsScope,
    expand_sort_orders,
    build_sales_lines,
)
from starloom.plans.reports.categories import category_lines, rank_categories
from starloom.plans.reports.customers import (
    FEATURES,
    compute_customer_features,
    rank_by_spending,
)
from starloom.plans.reports.dashboard import dashboard_views
from starloom.plans.reports.wide_sales import wide_sales
from starloom.sources.published import publish
from starloom.sources.scratch import materialize, resolve_output_dir, scratch_scope
from starloom.sources.warehouse import (
    Warehouse,
    read_facts,
    read_snapshot,
    read_facts_and_products,
)

_LINE_COLUMNS = (
    "product_name",
    "product_category",
    "order_id",
    "total_quantity",
    "total_winst",
)
_CATEGORY_SHARE_COLUMNS = ("position", "product_category", "line_count", "share")


def _filter_by_year(df: DataFrame, year: int | None) -> DataFrame:
    return df if year is None else df.filter(df.order_year == year)


def sales_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 10,
    by_company: bool = False,
) -> DataFrame:
    """Publish the top products and top categories, all-time and per year, from a single snapshot.

    Writes ``dashboard_views``, partitioned by period, and ``dashboard_years``, the selectable years.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    with scratch_scope(spark):
        snapshot = SalesSnapshot(
            *read_facts_and_products(spark, data_dir), TotalsScope(by_company)
        )
        views, _ = run_concurrently(
            spark,
            lambda: publish(
                dashboard_views(snapshot, count),
                resolved_dir,
                "dashboard_views",
                partition_by="period",
            ),
            lambda: publish(snapshot.years(), resolved_dir, "dashboard_years"),
        )
    return views


def report_sales_lines(
    spark: SparkSession, data_dir: str, by_company: bool = False
) -> DataFrame:
    """List every order line with its product, its year and the product's all-time quantity."""
    return build_sales_lines(
        *read_facts_and_products(spark, data_dir), TotalsScope(by_company)
    )


def top_products(
    spark: SparkSession, data_dir: str, count: int = 10, by_company: bool = False
) -> DataFrame:
    """Rank the best-selling product names of all time."""
    snapshot = SalesSnapshot(
        *read_facts_and_products(spark, data_dir), TotalsScope(by_company), yearly=False
    )
    return snapshot.best_sellers(report_period(yearly=False), count).select(
        "position", *_LINE_COLUMNS, "order_year"
    )


def top_products_sorted(
    spark: SparkSession, data_dir: str, count: int = 10, by_company: bool = False
) -> DataFrame:
    """Return the all-time best sellers in each of the dashboard's three sort orders."""
    expanded = expand_sort_orders(top_products(spark, data_dir, count, by_company))
    return expanded.select(
        "sort_by", "position", "product_name", "total_quantity", "total_winst"
    )


def top_products_by_year(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    year: int | None = None,
    by_company: bool = False,
    yearly_totals: bool = False,
) -> DataFrame:
    """Rank the best sellers among the products ordered in each year, or in a single ``year``.

    The ranking still uses all-time quantity unless ``yearly_totals`` is set.
    """
    snapshot = SalesSnapshot(
        *read_facts_and_products(spark, data_dir),
        TotalsScope(by_company, by_year=yearly_totals),
    )
    if year is not None:
        snapshot = snapshot.in_year(year)
    return snapshot.best_sellers(report_period(all_time=False), count).select(
        "order_year", "position", *_LINE_COLUMNS
    )


def top_categories(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Rank the top categories by order line count, with their pie chart shares."""
    line_counts = category_lines(*read_facts_and_products(spark, data_dir))
    return rank_categories(line_counts, report_period(yearly=False), count).select(
        *_CATEGORY_SHARE_COLUMNS
    )


def top_categories_by_year(
    spark: SparkSession, data_dir: str, count: int = 10, year: int | None = None
) -> DataFrame:
    """Rank the top categories by order line count for each year, or a single ``year``, with their pie chart shares."""
    facts, products = read_facts_and_products(spark, data_dir)
    line_counts = category_lines(_filter_by_year(facts, year), products, "order_year")
    ranked = rank_categories(line_counts, report_period(all_time=False), count)
    return ranked.selectExpr("int(period) AS order_year", *_CATEGORY_SHARE_COLUMNS)


def product_year_series(
    spark: SparkSession, data_dir: str, by_company: bool = False
) -> DataFrame:
    """Return the data for the stacked chart of products by year, along with the actual quantity sold each year."""
    return SalesSnapshot(
        *read_facts_and_products(spark, data_dir), TotalsScope(by_company)
    ).year_series()


def order_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct order years, which populate the dashboard's year filter."""
    return read_facts(spark, data_dir).select("order_year").distinct()


def publish_facts_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the facts as ``facts_by_year``, partitioned by year for pruning, and return yearly control totals."""
    published = publish(
        read_facts(spark, data_dir),
        output_dir,
        "facts_by_year",
        partition_by="order_year",
    )
    return breakdowns.compute_control_totals(published)


def publish_wide_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every fact with its product, customer and employee as ``wide_sales``, partitioned by order year."""
    tables = read_snapshot(
        spark, data_dir, "order_details", "product", "customer", "employee"
    )
    with scratch_scope(spark):
        return publish(
            wide_sales(*tables.values()),
            output_dir,
            "wide_sales",
            partition_by="order_year",
        )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of company, year and category, to support ad hoc dashboard filters."""
    return breakdowns.build_sales_cube(*read_facts_and_products(spark, data_dir))


def top_products_by_source_year(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank each company's best sellers per year by the quantity sold in that year."""
    return breakdowns.rank_products_by_company_and_year(
        *read_facts_and_products(spark, data_dir), count
    )


def product_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's profit as revenue minus standard cost."""
    return breakdowns.compute_product_profit(*read_facts_and_products(spark, data_dir))


def customer_ranking(
    spark: SparkSession, data_dir: str, by_company: bool = False
) -> DataFrame:
    """Rank all customers by total spend, and include their number of distinct order dates."""
    return rank_by_spending(
        compute_customer_features(read_facts(spark, data_dir), by_company)
    )


def load_and_rank_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load products and facts from the raw extracts in ``data_dir``, then return the ten best sellers."""
    warehouse = Warehouse(spark, output_dir)
    run_stages(warehouse, data_dir, "product", "order_details")
    return top_products(spark, warehouse.folder).drop("product_category", "order_year")


def star_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year, employee country and product category, from a warehouse or directly from extracts."""
    warehouse = Warehouse(spark, data_dir)
    feeds = [ORDER_FEED, PRODUCT_FEED, CUSTOMER_FEED, EMPLOYEE_FEED]
    if warehouse.order_details.exists():
        return breakdowns.aggregate_sales_by_country(
            *(warehouse.tables[feed.table].read() for feed in feeds)
        )

    def read_conformed_feed(feed: Feed) -> DataFrame:
        df = feed.accepted(spark, data_dir)
        if feed.table in DIMENSIONS:
            return materialize(DIMENSIONS[feed.table].one_per_key(df), feed.table)
        return materialize(df.drop("order_id", "shipping_date", "copies"), feed.table)

    return breakdowns.aggregate_sales_by_country(
        *map_concurrently(spark, read_conformed_feed, feeds).values()
    )


def approx_customers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count of each category, per year and all-time."""
    return estimates.estimate_customers_per_category(
        *read_facts_and_products(spark, data_dir)
    )


def approx_hot_products(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the most frequent products (heavy hitters) in the order lines without counting every product."""
    return estimates.estimate_frequent_products(read_facts(spark, data_dir), share)


def approx_customer_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    by_company: bool = False,
) -> DataFrame:
    """Estimate percentiles of purchase frequency and spend, to spot outliers before clustering."""
    return estimates.estimate_quantiles(
        compute_customer_features(read_facts(spark, data_dir), by_company),
        FEATURES,
        percentiles,
    )
