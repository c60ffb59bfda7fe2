"""An incrementally maintained summary table of sales per company and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import sales_totals
from starloom.plans.load.facts import find_new_lines
from starloom.schemas import (
    DATE,
    INT,
    LONG,
    MONEY,
    MONEY_SUM,
    TEXT,
    make_schema,
    extend,
)
from starloom.sources.scratch import materialize
from starloom.sources.stored_table import Batch, StoredTable
from starloom.sources.summary_table import SummaryTable

_MONTH_KEY = ("source", "order_month")
_SUMMARY_SCHEMA = make_schema(
    source=TEXT,
    order_month=DATE,
    line_count=LONG,
    quantity=LONG,
    revenue=MONEY_SUM,
    added_lines=LONG,
)
_LINE_SCHEMA = make_schema(
    source=TEXT,
    order_id=LONG,
    product_productid=LONG,
    order_date=DATE,
    product_quantity=INT,
    product_listprice=MONEY,
)


def _group_by_month(lines_df: DataFrame) -> GroupedData:
    return lines_df.groupBy(
        "source", F.trunc("order_date", "month").alias("order_month")
    )


class MonthlySales:
    """Maintains the ``monthly_sales`` table in ``base_dir``.

    The summary covers the facts it was built from, up to the high-water mark ``last_fact``, plus the lines added
    since, which are tracked in ``monthly_sales_additions``. Each line is therefore counted exactly once, even if
    extracts overlap or are loaded into the fact table between refreshes.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._summary = SummaryTable(
            spark,
            f"{base_dir}/monthly_sales",
            extend(_SUMMARY_SCHEMA, last_fact=LONG),
            _MONTH_KEY,
        )
        self._additions = StoredTable(
            spark,
            f"{base_dir}/monthly_sales_additions",
            extend(_LINE_SCHEMA, addition_no=LONG),
            surrogate_key="addition_no",
        )

    def read(self) -> DataFrame:
        """Return one row per company and month. ``added_lines`` counts the lines merged since the initial build."""
        return self._summary.read().select(*_SUMMARY_SCHEMA.names)

    def build(self, facts_df: DataFrame) -> None:
        """Write the initial summary if it does not already exist."""
        tracking_columns = [
            F.lit(0).alias("added_lines"),
            F.max("order_details_sk").alias("last_fact"),
        ]
        if not self._summary.exists():
            self._summary.merge(
                _group_by_month(facts_df).agg(*sales_totals(), *tracking_columns),
                Batch("facts", 0),
            )

    def add(self, extracted_df: DataFrame, facts_df: DataFrame) -> None:
        """Merge the lines of ``extracted_df`` that are not yet counted, writing only the affected months."""
        # The previous run may have been interrupted between appending its lines and merging them into the summary.
        self._fold_last_addition()
        high_water_mark = self._summary.read().agg(F.max("last_fact")).first()[0]
        initial_facts_df = facts_df.filter(
            facts_df.order_details_sk <= F.lit(high_water_mark)
        )
        counted_df = initial_facts_df.select(*_LINE_SCHEMA.names).union(
            self._additions.read().select(*_LINE_SCHEMA.names)
        )
        new_lines_df = find_new_lines(
            materialize(extracted_df.select(*_LINE_SCHEMA.names), "extracted-lines"),
            counted_df,
        )
        self._additions.append(
            new_lines_df.withColumn("addition_no", F.lit(self._additions.next_key()))
        )
        self._fold_last_addition()

    def _fold_last_addition(self) -> None:
        batch_id = self._additions.next_key() - 1
        if batch_id > 0:
            lines_df = self._additions.read().filter(F.col("addition_no") == batch_id)
            increment_df = _group_by_month(lines_df).agg(
                *sales_totals(), F.count("*").alias("added_lines")
            )
            self._summary.merge(
                increment_df.withColumn("last_fact", F.lit(None)),
                Batch("additions", batch_id),
            )
