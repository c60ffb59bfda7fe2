"""Match order lines with headers that may arrive before or after them, with unbounded delay.

A stream-stream join without a watermark would keep every line in state indefinitely and send all lines of an order
to one task. Here only the lines that arrive before their header are buffered. Each header arrives once, so its
buffered lines are matched once and never need to be deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import anti_join_history, build_value_filter, lookup_join
from starloom.schemas import DATE, INT, LONG, MONEY, TEXT, make_schema
from starloom.sources.scratch import materialize
from starloom.sources.stored_table import Batch, StoredTable

_ORDER_KEY = ("order_id", "source")
_ORDER = {"source": TEXT, "order_id": LONG}
_LINE = {"product_id": LONG, "quantity": INT, "unit_price": MONEY}
_HEADER = {
    "customer_id": TEXT,
    "employee_id": LONG,
    "order_date": DATE,
    "ship_date": DATE,
}


def union_headers_and_lines(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Union headers and lines, flagged by ``is_header``, so that a single checkpoint covers both."""
    typed_headers_df = headers_df.withColumns(
        {name: F.col(name).cast("date") for name in ("order_date", "ship_date")}
    )
    return typed_headers_df.withColumn("is_header", F.lit(True)).unionByName(
        lines_df.withColumn("is_header", F.lit(False)), allowMissingColumns=True
    )


class OrderMatcher:
    """Maintains the tables of received headers, early-arriving lines and matched lines under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.headers = StoredTable(
            spark, f"{base_dir}/order_headers", make_schema(**_ORDER, **_HEADER)
        )
        self.early = StoredTable(
            spark, f"{base_dir}/early_lines", make_schema(**_ORDER, **_LINE)
        )
        self.matched = StoredTable(
            spark,
            f"{base_dir}/matched_lines",
            make_schema(**_ORDER, **_LINE, **_HEADER),
        )

    def waiting(self) -> DataFrame:
        """Return the lines whose header has not arrived yet."""
        return anti_join_history(self.early.read(), self.headers.read(), _ORDER_KEY)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Process one micro-batch of :func:`union_headers_and_lines`.

        Each table is committed after the tables derived from it, so a partially applied batch can be resumed from
        the tables' current state.
        """
        if self.headers.has_batch(batch):
            return
        batch_df = materialize(batch_df, "arrivals")
        new_headers_df = batch_df.filter("is_header").select(*_ORDER, *_HEADER)
        new_lines_df = batch_df.filter("NOT is_header").select(*_ORDER, *_LINE)
        headers_df = new_headers_df
        lines_df = new_lines_df
        if self.headers.exists():
            headers_df = headers_df.union(
                self.headers.read().filter(build_value_filter(new_lines_df, "order_id"))
            )
            candidate_lines_df = self.early.read().filter(
                build_value_filter(new_headers_df, "order_id")
            )
            lines_df = lines_df.unionByName(
                lookup_join(candidate_lines_df, new_headers_df, _ORDER_KEY, "left_semi")
            )

        if not self.matched.has_batch(batch):
            self.matched.append(
                lookup_join(lines_df, headers_df, _ORDER_KEY, "inner"), batch
            )
        if not self.early.has_batch(batch):
            self.early.append(
                anti_join_history(
                    new_lines_df, headers_df, _ORDER_KEY
                ).sortWithinPartitions("order_id"),
                batch,
            )
        self.headers.append(new_headers_df.sortWithinPartitions("order_id"), batch)
