"""Conform orders from the three sources to one row per order line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.text import parse_clock_date, parse_number, parse_whole_number
from starloom.operators.joins import NO_HOT_KEYS, KeySample, fan_out_join
from starloom.operators.validation import ColumnCheck, validate

_ORDER_DATE_CHECK = ColumnCheck("order_date", "order_day", required=True)
_TEXT_CHECKS = (
    _ORDER_DATE_CHECK,
    ColumnCheck("ship_date", "shipping_date"),
    ColumnCheck("quantity", "product_quantity"),
    ColumnCheck("list_price", "product_listprice"),
)


def _to_candidates(validated_df: DataFrame) -> DataFrame:
    lines_df = validated_df.withColumn("order_date", F.col("order_day"))
    return lines_df.selectExpr(
        *schemas.ORDER_LINE.names, "1L AS copies", "fault", "original"
    )


def build_database_order_candidates(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Join AW and NW order headers to their lines. An order without lines yields one row with a null product."""
    joined_df = fan_out_join(
        headers, lines, ["order_id", "source"], "left", probe=NO_HOT_KEYS
    )
    typed_df = joined_df.selectExpr(
        "*",
        "product_id AS product_productid",
        "quantity AS product_quantity",
        "unit_price AS product_listprice",
        "date(order_date) AS order_day",
        "date(ship_date) AS shipping_date",
        "employee_id AS employee_employeeid",
    )
    return _to_candidates(
        validate(typed_df, [_ORDER_DATE_CHECK], original=joined_df.columns)
    )


def build_file_order_candidates(
    headers: DataFrame, items: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Join AC order items to their headers and catalogue prices, dropping items with no matching header or product.

    Strings are parsed before the joins, so each order date is parsed once per order and each price once per product.
    """
    prices_df = catalogue.filter("source = 'AC'").selectExpr(
        "source", "product_id AS prod_id", "list_price"
    )
    original_columns = list(
        dict.fromkeys([*headers.columns, *items.columns, "list_price"])
    )
    typed_items_df = items.withColumns(
        {
            "product_quantity": parse_whole_number("quantity"),
            "shipping_date": parse_clock_date("ship_date"),
        }
    )
    typed_headers_df = headers.withColumn("order_day", parse_clock_date("order_date"))
    typed_prices_df = prices_df.withColumn(
        "product_listprice", parse_number("list_price")
    )
    key_sample = KeySample(items.select("id", "prod_id"))
    with_header_df = fan_out_join(
        typed_items_df, typed_headers_df, ["id"], probe=key_sample
    )
    joined_df = fan_out_join(
        with_header_df, typed_prices_df, ["prod_id"], probe=key_sample
    )
    aliased_df = joined_df.selectExpr(
        "*",
        "id AS order_id",
        "prod_id AS product_productid",
        "cust_id AS customer_id",
        "sales_rep AS employee_employeeid",
    )
    return _to_candidates(validate(aliased_df, _TEXT_CHECKS, original_columns))


def order_candidates(
    headers: DataFrame,
    lines: DataFrame,
    ac_headers: DataFrame,
    ac_items: DataFrame,
    catalogue: DataFrame,
) -> DataFrame:
    """Build one candidate per order line across all sources."""
    return build_database_order_candidates(headers, lines).unionByName(
        build_file_order_candidates(ac_headers, ac_items, catalogue)
    )
