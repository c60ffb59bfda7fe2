"""Map source extracts to their target tables and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators.copies import spell_out_copies, subtract_copies
from starloom.operators.numbering import with_partition_offsets
from starloom.operators.validation import accepted, rejected
from starloom.plans.load.customers import customer_candidates
from starloom.plans.load.dates import one_row_per_date
from starloom.plans.load.dimensions import CUSTOMERS, EMPLOYEES, PRODUCTS
from starloom.plans.load.employees import employee_candidates
from starloom.plans.load.orders import order_candidates
from starloom.plans.load.products import product_candidates
from starloom.sources.inputs import read_inputs
from starloom.sources.scratch import materialize
from starloom.sources.stored_table import StoredTable


class Feed(NamedTuple):
    """A source-to-target mapping: ``conform`` transforms the ``inputs`` extracts into candidate rows for ``table``.

    ``source_id`` and ``source`` name the candidate columns that trace a row back to its source system.
    """

    table: str
    inputs: tuple[str, ...]
    conform: Callable[..., DataFrame]
    source_id: str
    source: str

    def candidates(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the extracts in ``data_dir`` and return the candidates with their validation results."""
        return self.conform(*read_inputs(spark, data_dir, *self.inputs))

    def accepted(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the candidates that pass validation."""
        return accepted(self.candidates(spark, data_dir))

    def stored_candidates(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Materialize the candidates with their partition offsets, so a job can reread them without recomputing."""
        return materialize(
            with_partition_offsets(self.candidates(spark, data_dir)),
            f"{self.table}-candidates",
        )

    def rejects(self, candidates_df: DataFrame) -> DataFrame:
        """Return the invalid candidates in the reject table's schema, plus their ``copies`` count.

        A non-numeric customer id is preserved only in the ``original`` column.
        """
        lineage_columns = {
            "table_name": F.lit(self.table),
            "source": F.col(self.source),
            "source_id": F.col(self.source_id).try_cast("bigint"),
        }
        return (
            rejected(candidates_df)
            .withColumns(lineage_columns)
            .select(*schemas.REJECTS.names, "copies")
        )


PRODUCT_FEED = Feed(
    table="product",
    inputs=("src_product", "aw_inventory", "src_lookup"),
    conform=product_candidates,
    source_id=PRODUCTS.id,
    source=PRODUCTS.source,
)
CUSTOMER_FEED = Feed(
    table="customer",
    inputs=("src_customer", "aw_entity"),
    conform=customer_candidates,
    source_id=CUSTOMERS.id,
    source=CUSTOMERS.source,
)
EMPLOYEE_FEED = Feed(
    table="employee",
    inputs=("src_employee", "aw_entity", "src_lookup"),
    conform=employee_candidates,
    source_id=EMPLOYEES.id,
    source=EMPLOYEES.source,
)
ORDER_FEED = Feed(
    table="order_details",
    inputs=(
        "src_order",
        "src_order_line",
        "ac_sales_order",
        "ac_sales_order_item",
        "src_product",
    ),
    conform=order_candidates,
    source_id="order_id",
    source="source",
)
FEEDS = (PRODUCT_FEED, CUSTOMER_FEED, EMPLOYEE_FEED, ORDER_FEED)


class CandidateBatch:
    """A feed's ``candidates``, with the accessors used by the load stages."""

    def __init__(self, candidates_df: DataFrame) -> None:
        self.candidates = candidates_df

    def suspects(self) -> DataFrame:
        """Return a subset of the candidates that includes every invalid row and may include valid ones."""
        return self.candidates

    def dates(self, columns: Sequence[str]) -> DataFrame:
        """Return each ``date_date`` found in ``columns`` of the valid candidates, with its ``copies`` count.

        The result is materialized, so it is cheap to reread.
        """
        dates_df = one_row_per_date(accepted(self.candidates), columns)
        return materialize(
            dates_df.groupBy("date_date").agg(F.sum("copies").alias("copies")), "dates"
        )


def quarantine_invalid_rows(
    table: StoredTable, candidates_by_feed: Mapping[Feed, DataFrame]
) -> None:
    """Append invalid candidates to the reject table, skipping occurrences already stored by an earlier run."""
    if not candidates_by_feed:
        return
    rejects_df = reduce(
        DataFrame.union, (feed.rejects(df) for feed, df in candidates_by_feed.items())
    )
    if table.exists():
        stored_df = table.read().filter(
            F.col("table_name").isin([feed.table for feed in candidates_by_feed])
        )
        rejects_df = subtract_copies(rejects_df, stored_df)
    table.append(spell_out_copies(rejects_df))
