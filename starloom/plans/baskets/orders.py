"""Group order lines into baskets for itemset mining."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently
from starloom.functions.id_sets import id_block, id_set
from starloom.operators.itemsets import find_frequent_itemsets, min_support_count
from starloom.operators.joins import lookup_join, materialize_if_large
from starloom.operators.numbering import add_row_numbers
from starloom.schemas import id_key_columns
from starloom.sources.scratch import materialize

_GLOBAL_MARKET = "all"


class MiningResult(NamedTuple):
    """The frequent ``itemsets`` and their source ``baskets``, pruned to the items that could be frequent."""

    itemsets: DataFrame
    baskets: DataFrame


class Baskets:
    """One basket per order that has at least one line matching the product dimension.

    An item is the value of ``item`` for a line's product, so products with the same name are one item. Null items
    are ignored, but their baskets still count. Identical order ids from different companies are merged into one
    basket unless ``by_company`` is set.
    """

    def __init__(
        self,
        facts_df: DataFrame,
        products_df: DataFrame,
        by_company: bool = False,
        item: Column | str = "product_name",
    ) -> None:
        self._facts = facts_df.filter("product_sk IS NOT NULL")
        self._items = products_df.select("product_sk", item).toDF("product_sk", "item")
        self._by_company = by_company
        self.key = id_key_columns("order_id", by_company)

    def contents(self) -> DataFrame:
        """Return each basket with all its ``items``."""
        return _collect_baskets(self._lines_with(self._items), self.key)

    def years(self) -> DataFrame:
        """Return each basket with the ``order_year`` of its earliest line."""
        return (
            self._known_lines("order_year")
            .groupBy(*self.key)
            .agg(F.min("order_year").alias("order_year"))
        )

    def indicator_cells(self) -> DataFrame:
        """Return the nonzero entries of the basket-by-item matrix. ``column_no`` indexes the items sold, from 0."""
        sold_df = self._sold.filter("item IS NOT NULL").select("product_sk", "item")
        item_index_df = add_row_numbers(
            sold_df.select("item").distinct(), ["item"], "column_no", start=0
        )
        indexed_products_df = materialize(
            lookup_join(sold_df, item_index_df, ["item"], "inner"), "item-columns"
        )
        return (
            self._lines_with(indexed_products_df)
            .select(*self.key, "column_no", "item")
            .distinct()
        )

    def mine(
        self, min_support: float, separate_markets: bool = False, estimate: bool = False
    ) -> MiningResult:
        """Find the itemsets that occur in at least a ``min_support`` fraction of the baskets in their ``market``.

        All baskets form one market, or one per company with ``separate_markets``. An item's line count is an upper
        bound on its basket count, so items with too few lines are pruned before baskets are built. At most
        (mean lines per basket) / min_support items remain, which bounds the basket size of even the largest order.

        Itemset counts are always exact. With ``estimate``, the total basket count comes from a HyperLogLog sketch
        with a standard error under 2%, which avoids shuffling the ids of orders that have no frequent item.
        """
        market = (F.col("source") if separate_markets else F.lit(_GLOBAL_MARKET)).alias(
            "market"
        )
        basket_counts = self._count_per(market, estimate) or {_GLOBAL_MARKET: 0}
        min_counts = F.map_from_arrays(
            F.lit(list(basket_counts)),
            F.lit([min_support_count(min_support, n) for n in basket_counts.values()]),
        )

        sold_df = self._sold.filter("item IS NOT NULL")
        line_counts_df = sold_df.groupBy(market, "item").agg(
            F.sum("lines").alias("lines")
        )
        candidate_items_df = line_counts_df.filter(
            line_counts_df.lines >= min_counts[line_counts_df.market]
        ).select("item")
        candidate_products_df = lookup_join(
            sold_df.select("product_sk", "item"),
            candidate_items_df,
            ["item"],
            "left_semi",
        )
        lines_df = self._lines_with(
            materialize_if_large(candidate_products_df, "common-products"), market
        )
        pruned_df = materialize(
            _collect_baskets(lines_df, ["market", *self.key]), "baskets"
        )

        def mine_market(name: str) -> DataFrame:
            market_itemsets_df = find_frequent_itemsets(
                pruned_df.filter(pruned_df.market == name),
                basket_counts[name],
                min_support,
            )
            return market_itemsets_df.withColumn("market", F.lit(name))

        itemsets_df = reduce(
            DataFrame.union,
            map_concurrently(
                pruned_df.sparkSession, mine_market, basket_counts
            ).values(),
        )
        return MiningResult(
            materialize(itemsets_df, "itemsets"), pruned_df.drop("market")
        )

    @cached_property
    def _sold(self) -> DataFrame:
        """The ``lines`` count per company and product key. ``item`` and ``is_known`` are null for unmatched keys."""
        line_counts_df = self._facts.groupBy("source", "product_sk").agg(
            F.count("*").alias("lines")
        )
        known_products_df = self._items.withColumn("is_known", F.lit(True))
        return materialize(
            line_counts_df.join(known_products_df, "product_sk", "left"),
            "sold-products",
        )

    def _count_per(self, market: Column, estimate: bool) -> dict[str, int]:
        """Count the baskets in each market."""
        lines_df = self._known_lines(market)
        if estimate:
            return dict(
                lines_df.groupBy("market")
                .agg(F.approx_count_distinct(F.xxhash64(*self.key), 0.02))
                .collect()
            )
        bitmaps_df = lines_df.groupBy(
            id_block("order_id"), *lines_df.drop("order_id").columns
        ).agg(id_set("order_id"))
        return dict(
            bitmaps_df.groupBy("market").agg(F.sum(F.bit_count("id_set"))).collect()
        )

    def _known_lines(self, *columns: Column | str) -> DataFrame:
        """Return lines with a known product. Anti-joining the few unmatched keys avoids shuffling lines by product."""
        unmatched_df = materialize_if_large(
            self._sold.filter("is_known IS NULL").select("product_sk"),
            "unknown-products",
        )
        return self._lines_with(unmatched_df, *columns, how="left_anti").drop(
            "product_sk"
        )

    def _lines_with(
        self, products_df: DataFrame, *columns: Column | str, how: str = "inner"
    ) -> DataFrame:
        return lookup_join(
            self._facts.select(*self.key, "product_sk", *columns),
            products_df,
            ["product_sk"],
            how,
        )


def _collect_baskets(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lines_df.groupBy(*keys).agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
