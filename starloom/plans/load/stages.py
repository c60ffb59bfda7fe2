"""Warehouse load stages, each committed independently.

Every stage is idempotent and inserts only rows that are not stored yet. An interrupted load can therefore be
completed by rerunning it, with no state other than the extracts and the warehouse.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently, run_concurrently
from starloom.functions.measures import total
from starloom.operators.validation import accepted, mark_all_valid
from starloom.plans.load.dates import EMPLOYEE_DATES, ORDER_DATES, unseen_dates
from starloom.plans.load.dimensions import DIMENSIONS
from starloom.plans.load.facts import StagedOrderLines
from starloom.plans.load.feeds import (
    CUSTOMER_FEED,
    EMPLOYEE_FEED,
    ORDER_FEED,
    PRODUCT_FEED,
    Feed,
    CandidateBatch,
    quarantine_invalid_rows,
)
from starloom.schemas import LONG, TEXT, make_schema
from starloom.sources.inputs import create_literal_df
from starloom.sources.scratch import scratch_scope
from starloom.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


class CandidateCounts(NamedTuple):
    """The number of candidate rows in a stage, and how many of them failed validation."""

    candidates: int
    rejected: int

    @classmethod
    def of(cls, candidates_df: DataFrame) -> CandidateCounts:
        """Count total and rejected candidates, weighting each row by its ``copies``."""
        return cls(
            *candidates_df.agg(
                total("copies"), total(F.expr("if(fault.reason IS NULL, 0, copies)"))
            ).first()
        )


class StageResult(NamedTuple):
    """A stage's candidate counts for ``table``, its inserted rows, and their count if known without a scan."""

    table: str
    tally: CandidateCounts
    inserted: DataFrame
    added: int | None = None


# Appends a stage's rows. Must be called after all earlier stages have committed.
CommitFn = Callable[[], StageResult]


@dataclass(frozen=True)
class Stage(ABC):
    """A load step that writes candidates from ``feed`` to ``table`` in a single commit."""

    table: str
    feed: Feed

    @abstractmethod
    def prepare(self, warehouse: Warehouse, batch: CandidateBatch) -> CommitFn:
        """Run the work that is independent of other stages and return the commit function."""


class DimensionStage(Stage):
    """Inserts one row with a surrogate key for each new natural key (company and id)."""

    def prepare(self, warehouse: Warehouse, batch: CandidateBatch) -> CommitFn:
        dimension = DIMENSIONS[self.table]
        table = warehouse.tables[self.table]
        new_df, new_count = dimension.keyed_if_unseen(
            dimension.one_per_key(accepted(batch.candidates)), table
        )
        counts = CandidateCounts.of(batch.candidates)
        highest_key = table.next_key() + new_count - 1
        return lambda: StageResult(
            self.table, counts, table.append(new_df, highest_key=highest_key), new_count
        )


@dataclass(frozen=True)
class DateStage(Stage):
    """Inserts the new dates found in ``columns``. Every date of a valid input row counts as a candidate."""

    columns: tuple[str, ...]

    def prepare(self, warehouse: Warehouse, batch: CandidateBatch) -> CommitFn:
        dates_df = batch.dates(self.columns)
        table = warehouse.date_table
        counts = CandidateCounts.of(mark_all_valid(dates_df))
        return lambda: StageResult(
            self.table, counts, table.append(unseen_dates(dates_df, table.read()))
        )


class FactStage(Stage):
    """Inserts new order lines, resolving surrogate keys against the dimensions committed so far."""

    def prepare(self, warehouse: Warehouse, batch: StagedOrderLines) -> CommitFn:
        new_count = (
            None if warehouse.order_details.exists() else batch.count - batch.rejected
        )
        return lambda: StageResult(
            self.table,
            CandidateCounts(batch.count, batch.rejected),
            batch.append_to(warehouse),
            new_count,
        )


# Listed in commit order, so referenced rows are stored before the rows that reference them.
STAGES: Mapping[str, Stage] = {
    "product": DimensionStage("product", PRODUCT_FEED),
    "customer": DimensionStage("customer", CUSTOMER_FEED),
    "employee_dates": DateStage("date_table", EMPLOYEE_FEED, EMPLOYEE_DATES),
    "employee": DimensionStage("employee", EMPLOYEE_FEED),
    "order_dates": DateStage("date_table", ORDER_FEED, ORDER_DATES),
    "order_details": FactStage("order_details", ORDER_FEED),
}


def run_stages(
    warehouse: Warehouse, data_dir: str, *stage_names: str
) -> list[StageResult]:
    """Run the named :data:`STAGES` on the extracts in ``data_dir``.

    The stages are prepared concurrently, then committed sequentially in the given order.
    """
    spark = warehouse.spark
    stages = [STAGES[name] for name in stage_names]
    # A feed that only supplies dates in this run is read once; its own table's stage quarantines its invalid rows.
    loaded_feeds = {stage.feed for stage in stages if stage.table == stage.feed.table}

    def read_batch(feed: Feed) -> CandidateBatch:
        if feed not in loaded_feeds:
            return CandidateBatch(feed.candidates(spark, data_dir))
        return (StagedOrderLines if feed is ORDER_FEED else CandidateBatch)(
            feed.stored_candidates(spark, data_dir)
        )

    results = []
    with scratch_scope(spark):
        batches = map_concurrently(spark, read_batch, [stage.feed for stage in stages])
        commits, _ = run_concurrently(
            spark,
            lambda: map_concurrently(
                spark,
                lambda stage: stage.prepare(warehouse, batches[stage.feed]),
                stages,
            ),
            lambda: quarantine_invalid_rows(
                warehouse.rejects,
                {feed: batches[feed].suspects() for feed in loaded_feeds},
            ),
        )
        for stage, commit in commits.items():
            results.append(commit())
            _log.info(
                "Committed %s: %d candidates, %d rejected.",
                stage.table,
                *results[-1].tally,
            )
    return results


def list_appended_rows(results: Sequence[StageResult]) -> DataFrame:
    """Return the table name, company, natural id and any dimension surrogate keys of each inserted row."""
    natural_keys = {
        name: (dimension.source, dimension.id) for name, dimension in DIMENSIONS.items()
    }
    natural_keys |= {
        "date_table": ("NULL", "date_date"),
        "order_details": ("source", "order_id"),
    }
    surrogate_keys = [dimension.surrogate_key for dimension in DIMENSIONS.values()]

    def select_keys(table_name: str, df: DataFrame) -> DataFrame:
        source, natural_id = natural_keys[table_name]
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            f"string({source}) AS source",
            f"string({natural_id}) AS natural_id",
            *(
                key if key in df.columns else f"bigint(NULL) AS {key}"
                for key in surrogate_keys
            ),
        )

    return reduce(
        DataFrame.union,
        (select_keys(result.table, result.inserted) for result in results),
    )


def summarize_load(spark: SparkSession, results: Sequence[StageResult]) -> DataFrame:
    """Return the candidate, inserted, skipped (duplicate key) and rejected row counts for each table."""
    counts_df = create_literal_df(
        spark,
        [(result.table, *result.tally, result.added or 0) for result in results],
        make_schema(table_name=TEXT, offered=LONG, refused=LONG, added=LONG),
    )
    uncounted_results = [result for result in results if result.added is None]
    inserted_dfs = [
        result.inserted.select(*map(F.lit, (result.table, 0, 0, 1)))
        for result in uncounted_results
    ]
    return (
        reduce(DataFrame.union, inserted_dfs, counts_df)
        .groupBy("table_name")
        .agg(
            F.expr("sum(offered) AS candidates"),
            F.expr("sum(added) AS inserted"),
            F.expr("sum(offered - refused - added) AS skipped"),
            F.expr("sum(refused) AS rejected"),
        )
    )
