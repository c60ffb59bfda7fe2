"""Parse and validate AC's exported order files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.text import parse_clock_time, parse_whole_number
from starloom.operators.joins import fan_out_join
from starloom.operators.validation import ColumnCheck, validate

_CHECKS = (
    ColumnCheck("order_date", "order_time", required=True),
    ColumnCheck("ship_date", "ship_time"),
    ColumnCheck("quantity", "units"),
)


def parse_orders(headers_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Parse order headers and items, left join them and validate the result. Timestamps keep their time of day."""
    parsed_headers_df = headers_df.withColumn(
        "order_time", parse_clock_time("order_date")
    )
    parsed_items_df = items_df.withColumns(
        {
            "units": parse_whole_number("quantity"),
            "ship_time": parse_clock_time("ship_date"),
        }
    )
    joined_df = fan_out_join(parsed_headers_df, parsed_items_df, ["id"], "left")
    return validate(
        joined_df, _CHECKS, original=[*headers_df.columns, *items_df.drop("id").columns]
    )
