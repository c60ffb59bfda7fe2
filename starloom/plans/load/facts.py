"""Load order lines into the fact table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.periods import order_year
from starloom.operators.joins import (
    NULL_SAFE_KEY,
    KeySample,
    anti_join_history,
    build_range_filter,
    build_filter_from_ranges,
    is_sampled,
    null_safe_key,
)
from starloom.operators.numbering import offsets_to_row_numbers
from starloom.operators.validation import accepted
from starloom.plans.load.dates import ORDER_DATES
from starloom.plans.load.dimensions import DIMENSIONS, with_dimension_keys
from starloom.plans.load.feeds import CandidateBatch
from starloom.sources.scratch import materialize
from starloom.sources.stored_table import Batch
from starloom.sources.warehouse import Warehouse


def find_new_lines(
    incoming_df: DataFrame, stored_df: DataFrame, range_filter: Column | None = None
) -> DataFrame:
    """Return the incoming lines with no stored match on source, order and product (null-safe on product).

    Lines have no line number, so incoming duplicates are all kept. Dates are not compared, so late-arriving orders
    are found too. ``range_filter`` is an optional precomputed filter for the incoming order id ranges.
    """
    stored_in_range_df = stored_df.filter(
        build_range_filter(incoming_df, "order_id", per=["source"])
        if range_filter is None
        else range_filter
    )
    # Most new orders have higher ids than any stored order, so they can skip the anti join.
    in_stored_range = build_range_filter(stored_in_range_df, "order_id", per=["source"])
    out_of_range_df = incoming_df.filter(~in_stored_range.eqNullSafe(True))
    product_key = null_safe_key("product_productid")
    overlapping_df = incoming_df.filter(in_stored_range).select("*", product_key)
    unmatched_df = anti_join_history(
        overlapping_df,
        stored_in_range_df.select("*", product_key),
        ["order_id", "source", NULL_SAFE_KEY],
    )
    return unmatched_df.select(*incoming_df.columns).union(out_of_range_df)


def _summary(candidates_df: DataFrame) -> DataFrame:
    """Compute line counts and order id ranges by stored partition, source, validity, date column and date."""
    lines_df = candidates_df.withColumn("is_faulty", F.isnotnull("fault.reason"))
    unpivoted_df = lines_df.unpivot(
        ["_range", "source", "is_faulty", "order_id"],
        ORDER_DATES,
        "date_column",
        "date_date",
    )
    return unpivoted_df.groupBy(*unpivoted_df.drop("order_id").columns).agg(
        F.count("*").alias("copies"),
        F.min("order_id").alias("first_id"),
        F.max("order_id").alias("last_id"),
    )


class StagedOrderLines(CandidateBatch):
    """Order candidates that have been materialized with their partition offsets.

    This is by far the largest feed, so it is scanned only twice before loading: once to compute summary statistics,
    and once to extract the invalid rows along with a sample for hot key detection.
    """

    def __init__(self, candidates_df: DataFrame) -> None:
        super().__init__(candidates_df)
        sampled_or_invalid_df = candidates_df.withColumn(
            "is_sampled", is_sampled()
        ).filter("is_sampled OR fault IS NOT NULL")
        self._summary, self._notable = run_concurrently(
            candidates_df.sparkSession,
            lambda: materialize(_summary(candidates_df), "line-summary"),
            lambda: materialize(sampled_or_invalid_df, "notable-lines"),
        )
        partition_stats = self._summary.filter("date_column = 'order_date'").groupBy(
            "_range", "source", "is_faulty"
        )
        partition_stats = partition_stats.agg(
            F.sum("copies"), F.min("first_id"), F.max("last_id")
        )
        partition_sizes: Counter[int] = Counter()
        id_bounds_by_source: dict[str, list[int]] = {}
        self.rejected = 0
        for (
            partition_id,
            source,
            is_invalid,
            row_count,
            *id_bounds,
        ) in partition_stats.collect():
            partition_sizes[partition_id] += row_count
            self.rejected += row_count if is_invalid else 0
            id_bounds_by_source.setdefault(source, []).extend(id_bounds)
        self.count = partition_sizes.total()
        self._in_range = build_filter_from_ranges(
            [
                (name, min(bounds), max(bounds))
                for name, bounds in id_bounds_by_source.items()
            ],
            "order_id",
            ["source"],
        )
        self._lines = offsets_to_row_numbers(
            accepted(candidates_df).drop("copies"), partition_sizes, "line_no", start=0
        )

    def suspects(self) -> DataFrame:
        return self._notable

    def dates(self, columns: Sequence[str]) -> DataFrame:
        dates_df = self._summary.filter("NOT is_faulty AND date_date IS NOT NULL")
        return dates_df.filter(F.col("date_column").isin(*columns)).select(
            "date_date", "copies"
        )

    def append_to(
        self, warehouse: Warehouse, skip_stored: bool = True, batch: Batch | None = None
    ) -> DataFrame:
        """Append the valid lines with surrogate keys from the dimensions loaded so far, and return the appended rows.

        Every candidate consumes one ``order_details_sk``, so only rejected and skipped rows leave gaps in the sequence.
        """
        table = warehouse.order_details
        lines_df = self._lines
        if skip_stored and table.exists():
            lines_df = find_new_lines(lines_df, table.read(), self._in_range)
        dimension_dfs = {
            name: warehouse.tables[name].read()
            for name in DIMENSIONS
            if warehouse.tables[name].exists()
        }
        surrogate_key = (F.col("line_no") + table.next_key()).alias("order_details_sk")
        key_sample = KeySample(self._notable.filter("is_sampled"), is_drawn=True)
        facts_df = with_dimension_keys(lines_df, dimension_dfs, key_sample).select(
            "*", order_year(), surrogate_key
        )
        return table.append(
            facts_df, batch, highest_key=table.next_key() + self.count - 1
        )
