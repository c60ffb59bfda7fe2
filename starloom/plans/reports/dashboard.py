"""All sales dashboard views, combined into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.periods import report_period
from starloom.plans.reports.best_sellers import SalesSnapshot
from starloom.plans.reports.categories import rank_categories


def dashboard_views(snapshot: SalesSnapshot, count: int = 10) -> DataFrame:
    """Build the ``products`` and ``categories`` views, all-time and per year, as ranked labels with a measure."""
    products = snapshot.best_sellers(report_period(), count).selectExpr(
        "'products' AS view_name",
        "period",
        "position",
        "product_name AS label",
        "total_quantity AS measure",
        "total_winst",
    )
    categories = rank_categories(
        snapshot.category_lines(), report_period(), count
    ).selectExpr(
        "'categories' AS view_name",
        "period",
        "position",
        "product_category AS label",
        "line_count AS measure",
    )
    return products.unionByName(categories, allowMissingColumns=True)
