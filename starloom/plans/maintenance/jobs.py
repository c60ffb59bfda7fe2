"""Entry points for warehouse maintenance jobs.

Jobs that modify a table operate on the warehouse in ``output_dir``. If the table does not exist there, they start
from a copy of the one in ``data_dir``. Each change is one atomic commit, so an interrupted job leaves either the
old or the new version of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import run_concurrently
from starloom.operators.validation import accepted
from starloom.plans.load.dimensions import DIMENSIONS
from starloom.plans.load.feeds import (
    CUSTOMER_FEED,
    ORDER_FEED,
    PRODUCT_FEED,
    Feed,
    quarantine_invalid_rows,
)
from starloom.plans.maintenance.dimensions import (
    deduplicate_dimensions,
    upsert_dimension,
)
from starloom.plans.maintenance.facts import (
    find_key_repairs,
    find_shipping_date_changes,
    update_facts,
    deduplicate_facts,
)
from starloom.plans.maintenance.monthly_sales import MonthlySales
from starloom.schemas import ORDER_DETAILS, TEXT, make_schema
from starloom.sources.catalog import tables_in
from starloom.sources.inputs import create_literal_df, read_inputs
from starloom.sources.published import publish
from starloom.sources.scratch import materialize, resolve_output_dir, scratch_scope
from starloom.sources.warehouse import Warehouse, read_facts


def upsert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert products, preserving existing surrogate keys. The ``action`` column gives the outcome for each row."""
    return _upsert(Warehouse(spark, output_dir), data_dir, PRODUCT_FEED)


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert customers, updating names, addresses and phone numbers while preserving existing surrogate keys."""
    return _upsert(Warehouse(spark, output_dir), data_dir, CUSTOMER_FEED)


def _upsert(warehouse: Warehouse, data_dir: str, feed: Feed) -> DataFrame:
    spark = warehouse.spark
    dimension = DIMENSIONS[feed.table]
    table = warehouse.tables[feed.table]
    candidates_df, _ = run_concurrently(
        spark,
        lambda: feed.stored_candidates(spark, data_dir),
        lambda: warehouse.adopt(data_dir, feed.table),
    )
    incoming_df = dimension.one_per_key(accepted(candidates_df))
    merged_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            upsert_dimension(dimension, table, incoming_df), f"merged-{feed.table}"
        ),
        lambda: quarantine_invalid_rows(warehouse.rejects, {feed: candidates_df}),
    )
    table.replace(merged_df)
    return merged_df


def merge_repeated_dimension_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate products, customers and employees stored under several surrogate keys, and remap their facts.

    The lowest key is retained. The result lists each removed row, the number of facts remapped from it, and the
    number of facts that now reference the retained row.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.adopt(data_dir, *DIMENSIONS, "order_details")
    return deduplicate_dimensions(warehouse)


def merge_shipping_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving shipping dates into facts loaded before they shipped, and return the changed rows."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.adopt(data_dir, "order_details")
    extract_dfs = read_inputs(spark, data_dir, "src_order", "ac_sales_order_item")
    fact_table = warehouse.order_details
    changes_df = materialize(
        find_shipping_date_changes(fact_table.read_with_folders(), *extract_dfs),
        "shipping-dates",
    )
    update_facts(fact_table, changes_df, ["shipping_date"])
    return changes_df.select(
        "order_details_sk", "source", "order_id", "old_shipping_date", "shipping_date"
    )


def repair_product_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the product key on facts loaded before their product, and return the rows that needed repair."""
    return _repair_keys(Warehouse(spark, output_dir), data_dir, "product").selectExpr(
        "order_details_sk",
        "source",
        "product_productid",
        "product_sk",
        "product_repaired AS is_repaired",
    )


def repair_customer_and_employee_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing or stale customer and employee keys on the facts, and return the rows that needed repair."""
    return _repair_keys(
        Warehouse(spark, output_dir), data_dir, "customer", "employee"
    ).select(
        "order_details_sk",
        "source",
        "customer_id",
        "employee_employeeid",
        "customer_sk",
        "employee_sk",
        "customer_repaired",
        "employee_repaired",
    )


def _repair_keys(warehouse: Warehouse, data_dir: str, *names: str) -> DataFrame:
    warehouse.adopt(data_dir, *names, "order_details")
    fact_table = warehouse.order_details
    dimension_dfs = {name: warehouse.tables[name].read() for name in names}
    repairs_df = materialize(
        find_key_repairs(fact_table.read_with_folders(), dimension_dfs), "repairs"
    )
    update_facts(
        fact_table,
        repairs_df.filter("is_changed"),
        [DIMENSIONS[name].surrogate_key for name in names],
    )
    return repairs_df


def remove_reloaded_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the facts without the duplicates that repeated loads inserted under new surrogate keys.

    Legitimately identical lines are indistinguishable from duplicates, so the result is written to a separate
    table, ``distinct_order_details``, and the fact table is left unchanged.
    """
    deduplicated_df = deduplicate_facts(read_facts(spark, data_dir)).select(
        *ORDER_DETAILS.names, "removed_copies"
    )
    published_df = publish(deduplicated_df, output_dir, "distinct_order_details")
    return published_df.select(
        "order_details_sk", "source", "order_id", "product_productid", "removed_copies"
    )


def refresh_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Merge newly extracted order lines, including late-arriving ones, into the ``monthly_sales`` summary table.

    The first run builds the summary from the facts in ``warehouse_dir``, which defaults to ``data_dir``.
    """
    summary = MonthlySales(spark, resolve_output_dir(spark, output_dir))
    facts_df = read_facts(spark, warehouse_dir or data_dir)
    summary.build(facts_df)
    with scratch_scope(spark):
        summary.add(ORDER_FEED.accepted(spark, data_dir), facts_df)
    return summary.read()


def compact_tables(
    spark: SparkSession, data_dir: str, max_small_folders: int = 16
) -> DataFrame:
    """Compact the small files that repeated loads or micro-batches have left in the tables in ``data_dir``.

    Nothing is deleted. The result lists the folders that are no longer part of any table and can be purged.
    """
    superseded_folders = []
    for name, table in tables_in(spark, data_dir).items():
        table.compact(max_small_folders)
        superseded_folders += [(name, folder) for folder in table.superseded_folders()]
    return create_literal_df(
        spark, superseded_folders, make_schema(table_name=TEXT, superseded_folder=TEXT)
    )
