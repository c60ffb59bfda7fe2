"""Best-seller reports.

Products are ranked by ``total_quantity``: the units sold for a line's product id, across all years and companies
unless :class:`TotalsScope` narrows the scope. ``total_winst`` is that total multiplied by the line's own price; it
measures revenue and does not account for cost.
"""

from __future__ import annotations

from copy import copy
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.joins import (
    NULL_SAFE_KEY,
    fits_broadcast,
    lookup_join,
    prefilter_by_keys,
    null_safe_key,
)
from starloom.operators.ranking import (
    asc_nulls_last,
    first_row_per_key,
    top_n_per_group,
)
from starloom.plans.reports.breakdowns import with_category
from starloom.schemas import id_key_columns
from starloom.sources.scratch import materialize

# Maps each dashboard sort option to the column it sorts by, in ascending order.
SORT_ORDERS = {"quantity": "total_quantity", "winst": "total_winst", "none": "position"}
_LABEL_COLUMNS = ("product_name", "product_category")
_SHORTLISTED_PER_PLACE = 100


class TotalsScope(NamedTuple):
    """Aggregation scope of ``total_quantity``. Defaults to one total per product id across all companies and years."""

    by_company: bool = False
    by_year: bool = False

    @property
    def key(self) -> list[str]:
        """The grouping columns for this scope."""
        return id_key_columns("product_productid", self.by_company) + (
            ["order_year"] if self.by_year else []
        )

    def of(self, df: DataFrame) -> DataFrame:
        """Compute ``total_quantity`` per grouping key."""
        with_product_id = df.filter("product_productid IS NOT NULL")
        return with_product_id.groupBy(*self.key).agg(
            total("product_quantity").alias("total_quantity")
        )


def _with_total_and_name(
    df: DataFrame, totals: DataFrame, products: DataFrame
) -> DataFrame:
    """Add totals and product labels. Uses a join because a window over the product id would skew on best sellers."""
    with_total = lookup_join(df, totals, totals.drop("total_quantity").columns)
    return lookup_join(
        with_total,
        products.select("product_sk", *_LABEL_COLUMNS),
        ["product_sk"],
        probe=df,
    )


def _total_sort_order(*tie_breakers: str) -> list[Column]:
    return [F.desc_nulls_last("total_quantity"), *asc_nulls_last(*tie_breakers)]


def build_sales_lines(
    facts: DataFrame, products: DataFrame, scope: TotalsScope = TotalsScope()
) -> DataFrame:
    """Return every order line with its product name and category, ``total_quantity`` and ``total_winst``."""
    columns = [
        "order_details_sk",
        "order_id",
        "order_year",
        "product_sk",
        "product_listprice",
        *scope.key,
    ]
    lines = facts.select(*dict.fromkeys(columns))
    if fits_broadcast(products.select("product_sk", *_LABEL_COLUMNS)):
        enriched = _with_total_and_name(
            lines, materialize(scope.of(facts), "product-totals"), products
        )
    else:
        # Both joins would shuffle every line, so run them on the aggregates and join the result back once.
        enriched = SalesSnapshot(facts, products, scope, yearly=False).describe(lines)
    return enriched.selectExpr(
        "order_details_sk",
        "order_id",
        "product_name",
        "product_category",
        "total_quantity",
        "total_quantity * product_listprice AS total_winst",
        "order_year",
    )


def compute_named_totals(quantities: DataFrame, products: DataFrame) -> DataFrame:
    """Pair each product id's total with each of its names, given ``product_quantity`` per id and surrogate key."""
    enriched = _with_total_and_name(quantities, TotalsScope().of(quantities), products)
    return enriched.select("product_productid", "product_name", "total_quantity")


def rank_product_names(named_totals: DataFrame, count: int = 10) -> DataFrame:
    """Rank product names by all-time quantity, given the output of :func:`compute_named_totals`."""
    per_name = named_totals.groupBy("product_name").agg(
        F.max("total_quantity").alias("total_quantity")
    )
    sort_order = _total_sort_order("product_name")
    return top_n_per_group(
        per_name.orderBy(*sort_order).limit(count), [], sort_order, count
    )


class SalesSnapshot:
    """Facts pre-aggregated per product (and per year if ``yearly``) in a single scan, for reuse across reports."""

    def __init__(
        self,
        facts: DataFrame,
        products: DataFrame,
        scope: TotalsScope = TotalsScope(),
        yearly: bool = True,
    ) -> None:
        self._facts = facts
        self._products = products
        self._grain = list(
            dict.fromkeys(
                [*scope.key, "product_sk", *(["order_year"] if yearly else [])]
            )
        )
        aggregates = facts.groupBy(*self._grain).agg(
            F.count("*").alias("line_count"),
            F.sum("product_quantity").alias("product_quantity"),
            F.min("order_id").alias("order_id"),
        )
        self._sums = materialize(aggregates, "product-sums")
        self._total_key, self._totals = scope.key, scope.of(self._sums)

    def in_year(self, year: int) -> SalesSnapshot:
        """Return a copy of the snapshot filtered to one year. The totals are not recomputed."""
        filtered = copy(self)
        filtered._facts, filtered._sums = (
            df.filter(df.order_year == year) for df in (self._facts, self._sums)
        )
        return filtered

    def years(self) -> DataFrame:
        """Return the distinct order years."""
        return self._sums.select("order_year").distinct()

    def category_lines(self) -> DataFrame:
        """Return the ``line_count`` per product and year, with the product's category."""
        return with_category(
            self._sums.select("product_sk", "order_year", "line_count"), self._products
        )

    def describe(self, lines: DataFrame) -> DataFrame:
        """Enrich fact rows with ``total_quantity``, product name and category."""
        join_key = null_safe_key(*self._grain)
        lookup = materialize(
            self._all_products().select(join_key, "total_quantity", *_LABEL_COLUMNS),
            "descriptions",
        )
        return lookup_join(
            lines.select("*", join_key), lookup, [NULL_SAFE_KEY], "inner"
        ).drop(NULL_SAFE_KEY)

    def best_sellers(self, period: Column, count: int = 10) -> DataFrame:
        """Return the top line for each period's ``count`` best-selling names, with ``period`` and ``position``.

        A name's top line has the highest total, with ties broken by lowest order id, product key and price.
        The aggregates resolve everything except the price, so they identify the orders containing these lines: at
        most ``count`` per period. Only those orders are read from the facts, which avoids sorting every line.
        """
        top_rows = self._leaders(period, count)
        order_ids = top_rows.agg(F.collect_set("order_id")).first()[0]
        join_key = null_safe_key(*self._grain, "order_id")
        lines = self._facts.filter(F.col("order_id").isin(order_ids))
        tied_lines = lookup_join(
            lines.select(
                join_key,
                "order_details_sk",
                "order_id",
                "order_year",
                "product_listprice",
            ),
            top_rows.select(
                join_key, "period", "position", "total_quantity", *_LABEL_COLUMNS
            ),
            [NULL_SAFE_KEY],
            "inner",
        )
        top_lines = first_row_per_key(
            tied_lines,
            ["period", "position"],
            asc_nulls_last("product_listprice", "order_details_sk"),
        )
        return top_lines.selectExpr(
            "*", "total_quantity * product_listprice AS total_winst"
        ).drop(NULL_SAFE_KEY)

    def year_series(self) -> DataFrame:
        """Return the line count, sum of the lines' totals, and actual units sold per product name and year."""
        return (
            self._all_products()
            .groupBy("product_name", "order_year")
            .agg(
                F.sum("line_count").alias("line_count"),
                total(F.expr("CAST(line_count AS DECIMAL(19)) * total_quantity")).alias(
                    "stacked_quantity"
                ),
                total("product_quantity").alias("year_quantity"),
            )
        )

    def _leaders(self, period: Column, count: int) -> DataFrame:
        """Return the top aggregate rows. Large catalogues try a shortlist first, exact if it fills every position."""
        if not fits_broadcast(self._sums):
            top_rows = _select_top_rows(
                self._highest_products(_SHORTLISTED_PER_PLACE * count), period, count
            )
            complete_periods = (
                top_rows.filter(top_rows.position == count).select("period").distinct()
            )
            if complete_periods.count() == self._sums.select(period).distinct().count():
                return top_rows
        return _select_top_rows(self._all_products(), period, count)

    def _all_products(self) -> DataFrame:
        return _with_total_and_name(self._sums, self._totals, self._products)

    def _highest_products(self, limit: int) -> DataFrame:
        """Like :meth:`_all_products`, restricted to fewer than ``limit`` totals that strictly exceed all others."""
        top_totals = materialize(
            self._totals.orderBy(F.desc("total_quantity")).limit(limit),
            "highest-totals",
        )
        # Drop the lowest total, since it may tie with rows cut off by the limit.
        top_totals = top_totals.filter(
            top_totals.total_quantity
            > top_totals.agg(F.min("total_quantity")).first()[0]
        )
        aggregates = materialize(
            lookup_join(self._sums, top_totals, self._total_key, "left_semi"),
            "highest-sums",
        )
        return _with_total_and_name(
            aggregates,
            top_totals,
            prefilter_by_keys(self._products, aggregates, ["product_sk"]),
        )


def _select_top_rows(aggregates: DataFrame, period: Column, count: int) -> DataFrame:
    """For each period's top ``count`` names, keep the rows with the highest total, then lowest order id and key."""
    sort_order = _total_sort_order("order_id", "product_sk")
    per_name = first_row_per_key(
        aggregates.withColumn("period", period),
        ["product_name", "period"],
        sort_order,
        with_ties=True,
    )
    top_rows = top_n_per_group(
        per_name,
        ["period"],
        _total_sort_order("product_name"),
        count,
        ranking=F.dense_rank,
    )
    return materialize(top_rows, "leaders")


def expand_sort_orders(best_sellers: DataFrame) -> DataFrame:
    """Repeat and re-rank one period's best sellers for each ``sort_by`` in :data:`SORT_ORDERS`. The sort is stable."""
    sort_keys = [
        F.struct(
            F.lit(name).alias("sort_by"),
            F.col(column).cast("decimal(38,4)").alias("sort_value"),
        )
        for name, column in SORT_ORDERS.items()
    ]
    position = F.expr(
        "row_number() OVER (PARTITION BY sort_by ORDER BY sort_value NULLS LAST, position)"
    )
    return (
        best_sellers.select("*", F.inline(F.array(*sort_keys)))
        .withColumn("position", position)
        .drop("sort_value")
    )
