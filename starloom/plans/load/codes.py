"""Build lookup tables from the companies' reference codes, which arrive unioned in a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def build_category_lookup(codes_df: DataFrame) -> DataFrame:
    """Map each company's ``category_code`` to its category and subcategory.

    An NW code identifies a category. An AW code identifies a subcategory, included only if its parent category exists.
    """
    categories_df = codes_df.filter("kind = 'category'")
    parent_categories_df = categories_df.filter("source = 'AW'").selectExpr(
        "code AS parent_code", "label AS coded_category"
    )
    aw_df = (
        codes_df.filter("kind = 'subcategory' AND source = 'AW'")
        .join(parent_categories_df, "parent_code")
        .selectExpr(
            "source", "code AS category_code", "coded_category", "label AS subcategory"
        )
    )
    nw_df = categories_df.filter("source = 'NW'").selectExpr(
        "source", "code AS category_code", "label AS coded_category"
    )
    return aw_df.unionByName(nw_df, allowMissingColumns=True)


def build_state_country_lookup(codes_df: DataFrame, source: str) -> DataFrame:
    """Map each ``state_code`` of the given source to its ``country``."""
    states_df = codes_df.filter(
        (codes_df.kind == "state") & (codes_df.source == source)
    )
    return states_df.selectExpr("code AS state_code", "label AS country")
