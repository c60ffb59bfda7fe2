"""Entry points for the warehouse load.

``data_dir`` holds the extracts and ``output_dir`` is the warehouse directory. All loads are insert-only and
idempotent: rerunning on the same extracts adds no rows and changes no keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently
from starloom.plans.load.customers import build_contact_rows
from starloom.plans.load.dimensions import DIMENSIONS, with_dimension_keys
from starloom.plans.load.employees import build_numbered_employees
from starloom.plans.load.feeds import (
    CUSTOMER_FEED,
    EMPLOYEE_FEED,
    FEEDS,
    ORDER_FEED,
    PRODUCT_FEED,
    Feed,
    quarantine_invalid_rows,
)
from starloom.plans.load.stages import (
    STAGES,
    summarize_load,
    list_appended_rows,
    run_stages,
)
from starloom.schemas import INT, LONG, ORDER_LINE, TEXT, make_schema
from starloom.sources.inputs import create_literal_df, read_inputs
from starloom.sources.published import publish
from starloom.sources.scratch import materialize, resolve_output_dir
from starloom.sources.warehouse import Warehouse

_KEYED_LINE_COLUMNS = ("order_details_sk", *ORDER_LINE.names)


def load_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all five tables and return a summary that counts every candidate as inserted, skipped or rejected.

    The latest run's summary is also saved in the warehouse as the ``last_load`` table.
    """
    warehouse = Warehouse(spark, output_dir)
    summary_df = publish(
        summarize_load(spark, run_stages(warehouse, data_dir, *STAGES)),
        warehouse.folder,
        "last_load",
    )
    # The next load overwrites last_load, so collect its five rows to keep the result independent of those files.
    return create_literal_df(spark, summary_df.collect(), summary_df.schema)


def reload_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load all five tables of an existing warehouse and return the appended rows with their keys.

    Missing tables are first seeded from their ``dw_`` exports in ``data_dir``.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.adopt(data_dir, *warehouse.tables)
    return list_appended_rows(run_stages(warehouse, data_dir, *STAGES))


def load_warehouse_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 3,
) -> DataFrame:
    """Simulate failure recovery: interrupt a load, resume it, rerun it, and return table row counts after each run.

    Run 1 stops after ``stop_after`` commits. Each run reopens the warehouse and relies only on persisted state.
    """
    warehouse_dir = resolve_output_dir(spark, output_dir)
    run_counts = []
    counts_before = Warehouse(spark, warehouse_dir).row_counts()
    for run_no, stages in enumerate(
        [list(STAGES)[:stop_after], STAGES, STAGES], start=1
    ):
        run_stages(Warehouse(spark, warehouse_dir), data_dir, *stages)
        counts_after = Warehouse(spark, warehouse_dir).row_counts()
        run_counts += [
            (run_no, name, row_count - counts_before[name], row_count)
            for name, row_count in counts_after.items()
        ]
        counts_before = counts_after
    return create_literal_df(
        spark,
        run_counts,
        make_schema(run_no=INT, table_name=TEXT, inserted=LONG, total_rows=LONG),
    )


def load_product_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the product dimension from the three catalogues, including stock and categories."""
    warehouse = Warehouse(spark, output_dir)
    run_stages(warehouse, data_dir, "product")
    return warehouse.product.read()


def load_customer_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the customer dimension from the three sources, keeping one set of contact details per customer."""
    warehouse = Warehouse(spark, output_dir)
    run_stages(warehouse, data_dir, "customer")
    return warehouse.customer.read()


def load_employee_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the employee dimension from the three sources, with resolved locations and parsed dates."""
    warehouse = Warehouse(spark, output_dir)
    run_stages(warehouse, data_dir, "employee")
    return warehouse.employee.read()


def load_date_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the date dimension with every hire, birth, order and shipping date found in valid rows."""
    warehouse = Warehouse(spark, output_dir)
    run_stages(warehouse, data_dir, "employee_dates", "order_dates")
    return warehouse.date_table.read()


def load_order_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the fact table from the order headers and lines of the three sources."""
    warehouse = Warehouse(spark, output_dir)
    run_stages(warehouse, data_dir, "order_details")
    return warehouse.order_details.read().select(*_KEYED_LINE_COLUMNS)


def load_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every row that fails validation, recording the failing column, its value and the reason.

    The stored table also keeps each row's original values as JSON in the ``original`` column.
    """
    rejects_table = Warehouse(spark, output_dir).rejects
    validated_feeds = [PRODUCT_FEED, EMPLOYEE_FEED, ORDER_FEED]
    quarantine_invalid_rows(
        rejects_table,
        map_concurrently(
            spark, lambda feed: feed.candidates(spark, data_dir), validated_feeds
        ),
    )
    return rejects_table.read().drop("original")


def load_new_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new products with new surrogate keys and return the full table, with ``is_new`` flagging the inserts.

    A missing product table is first seeded from the ``dw_product`` export in ``data_dir``.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.adopt(data_dir, "product")
    first_new_key = warehouse.product.next_key()
    run_stages(warehouse, data_dir, "product")
    return warehouse.product.read().withColumn(
        "is_new", F.col("product_sk") >= first_new_key
    )


def load_new_order_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load new order lines, including late-arriving ones, and return only the inserted rows.

    A missing product or fact table is first seeded from its ``dw_`` export in ``data_dir``.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.adopt(data_dir, "product", "order_details")
    (stage_result,) = run_stages(warehouse, data_dir, "order_details")
    return stage_result.inserted.select(*_KEYED_LINE_COLUMNS, "product_sk")


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the product, customer and employee keys an initial load would give each order line, without loading."""
    id_columns = [
        "source",
        "order_id",
        *(dimension.id for dimension in DIMENSIONS.values()),
    ]

    def build_keys_df(feed: Feed) -> DataFrame:
        valid_df = feed.accepted(spark, data_dir)
        if feed is ORDER_FEED:
            return materialize(valid_df.select(*id_columns), "line-ids")
        dimension = DIMENSIONS[feed.table]
        return dimension.with_keys(valid_df.select(*dimension.natural_key).distinct())

    keys_by_table = {
        feed.table: df
        for feed, df in map_concurrently(spark, build_keys_df, FEEDS).items()
    }
    keyed_df = with_dimension_keys(keys_by_table.pop(ORDER_FEED.table), keys_by_table)
    return keyed_df.select(
        *id_columns, *(dimension.surrogate_key for dimension in DIMENSIONS.values())
    )


def customer_contact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every phone and address combination for AW customers. The load keeps only one per customer."""
    return build_contact_rows(*read_inputs(spark, data_dir, *CUSTOMER_FEED.inputs))


def staged_employee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the merged employees from 0 and normalize their mixed-format dates to day-first and ISO strings."""
    return build_numbered_employees(
        *read_inputs(spark, data_dir, *EMPLOYEE_FEED.inputs)
    )
