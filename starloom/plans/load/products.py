"""Conform the product catalogues from the three sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import parse_number, parse_whole_number
from starloom.operators.joins import lookup_join
from starloom.operators.validation import ColumnCheck, validate
from starloom.plans.load.codes import build_category_lookup
from starloom.schemas import COMPANIES

_CHECKS = (
    ColumnCheck("list_price", "product_listprice"),
    ColumnCheck("stock", "product_quantity", required=True),
)


def product_candidates(
    catalogue: DataFrame, inventory: DataFrame, codes: DataFrame
) -> DataFrame:
    """Build one candidate per catalogue row.

    AW tracks stock per location, so it is summed per product and defaults to 0. NW and AC provide stock as a
    required string. Products with an unknown category code are kept with a null category. A null cost defaults to 0.
    """
    aw_stock_df = inventory.groupBy(F.lit("AW").alias("source"), "product_id").agg(
        F.sum("quantity").alias("on_hand")
    )
    known_source_df = catalogue.filter(catalogue.source.isin(*COMPANIES))
    products_df = lookup_join(
        known_source_df, build_category_lookup(codes), ["category_code", "source"]
    )
    products_df = lookup_join(
        products_df, aw_stock_df, ["product_id", "source"], probe=known_source_df
    )
    stock = F.when(F.expr("source = 'AW'"), F.zeroifnull("on_hand")).otherwise(
        parse_whole_number("stock")
    )
    typed_df = products_df.withColumns(
        {"product_listprice": parse_number("list_price"), "product_quantity": stock}
    )
    return validate(typed_df, _CHECKS, original=catalogue.columns).selectExpr(
        "source AS product_source",
        "product_id AS product_productid",
        "name AS product_name",
        "color AS product_color",
        "coalesce(standard_cost, 0) AS product_standardcost",
        "product_listprice",
        "if(source = 'AC', category, coded_category) AS product_category",
        "subcategory AS product_subcategory",
        "product_quantity",
        "1L AS copies",
        "fault",
        "original",
    )
