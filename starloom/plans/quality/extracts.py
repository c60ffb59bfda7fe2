"""Pre-load checks that count how extracted rows would be loaded, without writing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.joins import lookup_join
from starloom.plans.load.feeds import Feed
from starloom.schemas import COMPANIES, TEXT, make_schema
from starloom.sources.inputs import create_literal_df

_COUNT_COLUMNS = (
    "source_lines",
    "no_header",
    "no_product",
    "multiplied",
    "empty_orders",
)


def _count_database_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    headers_and_lines = headers.selectExpr(
        "source", "order_id", "true AS is_header"
    ).union(lines.selectExpr("source", "order_id", "false"))
    counts_per_order = (
        headers_and_lines.filter("source IN ('AW', 'NW')")
        .groupBy("source", "order_id")
        .agg(
            F.expr("count_if(is_header) AS headers"),
            F.expr("count_if(NOT is_header) AS lines"),
        )
    )
    return counts_per_order.selectExpr(
        "source",
        "lines AS source_lines",
        "if(headers = 0, lines, 0) AS no_header",
        "lines * greatest(headers - 1, 0) AS multiplied",
        "if(lines = 0, headers, 0) AS empty_orders",
    )


def _count_file_lines(
    headers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    header_counts = headers.groupBy("id").agg(F.count("*").alias("headers"))
    ac_products = products.filter("source = 'AC'").selectExpr("product_id AS prod_id")
    product_counts = ac_products.groupBy("prod_id").agg(F.count("*").alias("products"))
    with_headers = lookup_join(items.select("id", "prod_id"), header_counts, ["id"])
    return lookup_join(
        with_headers, product_counts, ["prod_id"], probe=items
    ).selectExpr(
        "'AC' AS source",
        "1 AS source_lines",
        "int(headers IS NULL) AS no_header",
        "int(headers IS NOT NULL AND products IS NULL) AS no_product",
        "headers * products - 1 AS multiplied",
    )


def reconcile_line_counts(
    headers: DataFrame,
    lines: DataFrame,
    ac_headers: DataFrame,
    ac_items: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Reconcile extracted lines with fact candidates per company: unmatched lines, join fan-out and empty orders."""
    companies = create_literal_df(
        headers.sparkSession,
        [(company,) for company in COMPANIES],
        make_schema(source=TEXT),
    )
    counts = (
        _count_database_lines(headers, lines)
        .unionByName(
            _count_file_lines(ac_headers, ac_items, products), allowMissingColumns=True
        )
        .unionByName(companies, allowMissingColumns=True)
    )
    return (
        counts.groupBy("source")
        .agg(*(total(name).alias(name) for name in _COUNT_COLUMNS))
        .selectExpr(
            "*",
            "source_lines - no_header - no_product + multiplied + empty_orders AS candidates",
        )
    )


def find_missing_ids(
    kind: str, references: DataFrame, ac_references: DataFrame, known: DataFrame
) -> DataFrame:
    """Return the ids of one ``kind`` that orders reference but ``known`` lacks, with their reference counts.

    ``references`` and ``known`` need ``source`` and ``<kind>_id`` columns. ``ac_references`` has one column of AC ids.
    """
    join_keys = [f"{kind}_id", "source"]
    reference_counts = (
        references.select(*join_keys)
        .union(ac_references.select("*", F.lit("AC")))
        .dropna()
        .groupBy(*join_keys)
        .count()
    )
    return reference_counts.join(
        known.select(*join_keys).distinct(), join_keys, "left_anti"
    ).select(
        F.lit(kind).alias("kind"),
        "source",
        F.col(f"{kind}_id").cast("string").alias("missing_id"),
        F.col("count").alias("reference_count"),
    )


def count_candidates(feed: Feed, candidates: DataFrame) -> DataFrame:
    """Count a feed's candidates by company and validation error. Valid rows have null ``bad_column`` and ``reason``."""
    grouped = candidates.groupBy(
        F.lit(feed.table).alias("table_name"),
        F.col(feed.source).alias("source"),
        F.col("fault.bad_column").alias("bad_column"),
        F.col("fault.reason").alias("reason"),
    )
    return grouped.agg(F.sum("copies").alias("candidates"))
