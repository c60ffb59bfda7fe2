"""Storage for the star schema's fact and dimension tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from starloom import schemas
from starloom.concurrency import map_concurrently
from starloom.functions.periods import order_year
from starloom.sources.inputs import read_input
from starloom.sources.scratch import resolve_output_dir
from starloom.sources.stored_table import StoredTable

FACT_SCHEMA = schemas.extend(schemas.ORDER_DETAILS, order_year=schemas.INT)

_EXPORT_NAMES = {
    "product": "dw_product",
    "customer": "dw_customer",
    "employee": "dw_employee",
    "date_table": "dw_date",
    "order_details": "dw_order_details",
}
_IS_OPEN = """shipping_date IS NULL
    OR product_productid IS NOT NULL AND product_sk IS NULL
    OR customer_id IS NOT NULL AND customer_sk IS NULL
    OR employee_employeeid IS NOT NULL AND employee_sk IS NULL"""


class FactTable(StoredTable):
    """Order lines, partitioned by year and sorted by order id within each file to enable data skipping on both.

    Lines with an unresolved dimension key or no shipping date are *open* and go in separate ``is_open`` partitions.
    Backfilling those values then rewrites only these few lines instead of entire years.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = schemas.extend(FACT_SCHEMA, is_open=BooleanType())
        super().__init__(
            spark, path, schema, ["order_year", "is_open"], "order_details_sk"
        )

    def _write(self, df: DataFrame) -> list[str]:
        flagged_df = df.withColumn("is_open", F.expr(_IS_OPEN))
        return super()._write(
            flagged_df.sortWithinPartitions(*self.partition_by, "order_id")
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return super()._read(folders).drop("is_open")


class Warehouse:
    """The five star schema tables and the rejects table, stored under one directory.

    If ``warehouse_dir`` is omitted, the warehouse starts empty at a new path under the session's scratch root.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = resolve_output_dir(spark, warehouse_dir)
        self.product = self._table(
            "product", schemas.PRODUCT, surrogate_key="product_sk"
        )
        self.customer = self._table(
            "customer", schemas.CUSTOMER, surrogate_key="customer_sk"
        )
        self.employee = self._table(
            "employee", schemas.EMPLOYEE, surrogate_key="employee_sk"
        )
        self.date_table = self._table("date_table", schemas.DATE_TABLE)
        self.order_details = FactTable(spark, f"{self.folder}/order_details")
        self.rejects = self._table(
            "rejects", schemas.REJECTS, partition_by=["table_name"]
        )
        self.tables = {
            "product": self.product,
            "customer": self.customer,
            "employee": self.employee,
            "date_table": self.date_table,
            "order_details": self.order_details,
        }

    def _table(self, name: str, schema: StructType, **layout: Any) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, **layout)

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each star schema table, using 0 for tables that do not exist."""
        return map_concurrently(
            self.spark, lambda name: self.tables[name].read().count(), self.tables
        )

    def adopt(self, data_dir: str, *names: str) -> None:
        """Bootstrap the named tables by copying them from ``data_dir``, skipping any that already exist."""
        missing_names = [name for name in names if not self.tables[name].exists()]
        snapshot = read_snapshot(self.spark, data_dir, *missing_names)
        map_concurrently(
            self.spark,
            lambda name: self.tables[name].append(snapshot[name]),
            missing_names,
        )


def read_snapshot(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read a consistent snapshot of the named :class:`Warehouse` tables, falling back to their ``dw_`` exports.

    Table versions are read twice, and the read is retried if a job committed to any of the tables in between.
    """

    def open_tables() -> dict[str, StoredTable]:
        return {name: Warehouse(spark, data_dir).tables[name] for name in names}

    def read_export(name: str) -> DataFrame:
        df = read_input(spark, data_dir, _EXPORT_NAMES[name])
        return df.select("*", order_year()) if name == "order_details" else df

    while True:
        tables = open_tables()
        if [table.version for table in tables.values()] == [
            table.version for table in open_tables().values()
        ]:
            return {
                name: table.read() if table.exists() else read_export(name)
                for name, table in tables.items()
            }


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product dimension from a warehouse or its export."""
    return read_snapshot(spark, data_dir, "product")["product"]


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table, including ``order_year``, from a warehouse or its export."""
    return read_snapshot(spark, data_dir, "order_details")["order_details"]


def read_facts_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the fact table and the product dimension from the same snapshot."""
    facts_df, products_df = read_snapshot(
        spark, data_dir, "order_details", "product"
    ).values()
    return facts_df, products_df
