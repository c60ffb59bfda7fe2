"""Incremental top-N ranking of best sellers that avoids re-ranking all products after every micro-batch.

Quantities are stored for all products, since returns can lower any product's rank. A separate *shortlist* holds every
product that ranks at or above its last entry. Each batch looks up the totals of its own products and uses them to
update the shortlist. All products are re-ranked only when the shortlist has too few distinct product names left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import build_value_filter
from starloom.plans.reports.best_sellers import rank_product_names, compute_named_totals
from starloom.schemas import INT, LONG, TEXT, make_schema
from starloom.sources.scratch import materialize
from starloom.sources.stored_table import Batch, StoredTable
from starloom.sources.summary_table import SummaryTable

PRODUCT_KEY = ["product_productid", "product_sk"]

_SHORTLISTED_PER_PLACE = 100
_QUANTITIES_SCHEMA = make_schema(
    product_productid=LONG, product_sk=LONG, product_quantity=LONG
)
_SHORTLIST_SCHEMA = make_schema(
    product_productid=LONG, product_name=TEXT, total_quantity=LONG
)
_BEST_SELLERS_SCHEMA = make_schema(position=INT, product_name=TEXT, total_quantity=LONG)


def _ranking_sort_key() -> Column:
    """Build an ascending sort key that orders by total descending, then name (nulls last for both), then id."""
    return F.expr(
        "(isnull(total_quantity), -total_quantity, isnull(product_name), product_name, product_productid)"
    )


class Leaderboard:
    """Maintains the top ``count`` products in ``best_sellers``, along with its state tables, under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, count: int) -> None:
        self.best_sellers = StoredTable(
            spark, f"{folder}/best_sellers", _BEST_SELLERS_SCHEMA
        )
        self._quantities = SummaryTable(
            spark, f"{folder}/product_quantities", _QUANTITIES_SCHEMA, PRODUCT_KEY
        )
        self._shortlist = StoredTable(
            spark, f"{folder}/product_shortlist", _SHORTLIST_SCHEMA
        )
        self._count = count

    def apply(self, facts_df: DataFrame, products_df: DataFrame, batch: Batch) -> None:
        """Process one batch of facts. The shortlist is committed last, so a retry starts from its previous version."""
        if self._shortlist.has_batch(batch):
            return
        self._quantities.merge(
            facts_df.groupBy(*PRODUCT_KEY).agg(
                F.sum("product_quantity").alias("product_quantity")
            ),
            batch,
        )
        shortlist_df, has_enough_names = None, False
        if self._shortlist.exists():
            shortlist_df, has_enough_names = self._leading(
                self._updated_shortlist(facts_df, products_df)
            )
        candidates_df = shortlist_df
        if not has_enough_names:
            all_totals_df = compute_named_totals(self._quantities.read(), products_df)
            shortlist_df, has_enough_names = self._leading(all_totals_df)
            candidates_df = shortlist_df if has_enough_names else all_totals_df
        if not self.best_sellers.has_batch(batch):
            self.best_sellers.replace(
                rank_product_names(candidates_df, self._count), batch
            )
        self._shortlist.replace(shortlist_df, batch)

    def _updated_shortlist(
        self, facts_df: DataFrame, products_df: DataFrame
    ) -> DataFrame:
        is_in_batch = build_value_filter(facts_df, "product_productid")
        previous_df = self._shortlist.read()
        quantities_df = materialize(
            self._quantities.read().filter(is_in_batch), "touched-products"
        )
        totals_df = compute_named_totals(
            quantities_df,
            products_df.filter(build_value_filter(quantities_df, "product_sk")),
        )
        qualifying_df = totals_df.filter(
            _ranking_sort_key() <= previous_df.agg(F.max(_ranking_sort_key())).scalar()
        )
        return previous_df.filter(~is_in_batch.eqNullSafe(True)).unionByName(
            qualifying_df
        )

    def _leading(self, totals_df: DataFrame) -> tuple[DataFrame, bool]:
        """Return the top rows up to the shortlist size, and whether they have at least ``count`` distinct names."""
        top_rows = (
            totals_df.orderBy(_ranking_sort_key())
            .limit(_SHORTLISTED_PER_PLACE * self._count)
            .toArrow()
        )
        shortlist_df = totals_df.sparkSession.createDataFrame(
            top_rows, _SHORTLIST_SCHEMA
        ).coalesce(1)
        return shortlist_df, len(top_rows["product_name"].unique()) >= self._count
