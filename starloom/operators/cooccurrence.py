"""Compute the exact top co-occurring items for each item without enumerating all pairs in very large baskets.

Items in a *small* basket, which has at most ``block_size`` lines, are paired directly. Items in *large* baskets are
paired by *equivalence class*: items that appear in exactly the same large baskets are interchangeable there, so a
single large basket reduces to one class regardless of its size. If a basket still has many classes, they are split
into blocks of about ``block_size``, and the block pairs are distributed across the cluster.

The co-occurrence count of two items is the number of small baskets they share plus the number of large baskets their
classes share. A top partner that shares no small basket must be among the lowest-sorting items of its class, so the
rest of the class can be pruned.

Pairs far outnumber the input lines, which Spark cannot account for when sizing tasks. The pair count is therefore
computed up front from the basket sizes, so that more pairs mean more tasks rather than larger ones. Pairs are
partitioned into grid *cells*: items are hashed into buckets, and each cell holds the pairs between two buckets. This
spreads a hot item over a whole row of cells, while each item appears in few enough cells that most of its pairs are
pruned locally before the next shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join, materialize_for_join
from starloom.operators.ranking import top_n_per_group
from starloom.sources.scratch import materialize

_PAIRS_PER_TASK = 1_000_000


def top_cooccurring_items(
    lines: DataFrame, basket_cols: Sequence[str], count: int, block_size: int = 256
) -> DataFrame:
    """Return the top ``count`` partners of each ``item`` by shared basket count, breaking ties by lowest partner.

    ``lines`` must contain ``basket_cols`` and ``item``, all non-null; duplicates are ignored. The result has the
    columns ``item``, ``position``, ``partner``, ``shared_baskets``, ``confidence`` and ``lift``.
    """
    basket_cols = list(basket_cols)
    lines = lines.select(*basket_cols, "item")
    large_baskets = materialize(
        lines.groupBy(*basket_cols).count().filter(F.col("count") > block_size),
        "long-baskets",
    )
    small_baskets = lookup_join(lines, large_baskets, basket_cols, "left_anti").groupBy(
        *basket_cols
    )
    small_baskets = materialize(
        small_baskets.agg(F.collect_set("item").alias("items")), "baskets"
    )
    num_tasks = _estimate_pair_tasks(small_baskets.select(F.size("items")))
    pairs = _count_pairs(
        small_baskets.filter("size(items) > 1").withColumn("partners", F.col("items")),
        num_tasks,
    )
    occurrences = small_baskets.selectExpr("explode(items) AS item")

    large_basket_count = large_baskets.count()
    if large_basket_count:
        members = materialize(
            lookup_join(lines, large_baskets, basket_cols, "left_semi").distinct(),
            "long-basket-items",
        )
        top_pairs = _LargeBasketIndex(members, basket_cols, block_size).best_partners(
            pairs, count, num_tasks, probe=occurrences
        )
        occurrences = occurrences.union(members.select("item"))
    else:
        top_pairs = _top_pairs_two_phase(
            _symmetrize_pairs(pairs), "item", count, num_tasks
        )
    return _with_confidence_and_lift(
        top_pairs, occurrences, small_baskets.count() + large_basket_count
    )


class _LargeBasketIndex:
    """Index of each large-basket item's equivalence class and the number of large baskets any two classes share."""

    def __init__(
        self, members: DataFrame, basket_cols: list[str], block_size: int
    ) -> None:
        # An item can appear in any number of large baskets, so identify its basket set by a 128-bit hash.
        basket_set_hash = F.struct(
            *(F.bit_xor(F.xxhash64(F.lit(seed), *basket_cols)) for seed in (1, 2))
        )
        classes = members.groupBy("item").agg(
            basket_set_hash.alias("class"), F.count("*").alias("baskets")
        )
        classes = materialize(classes, "item-classes")
        self._classes = classes.drop("baskets")

        basket_classes = lookup_join(
            members, self._classes, ["item"], "inner"
        ).selectExpr(*basket_cols, "class AS item")
        basket_classes = materialize(basket_classes.distinct(), "basket-classes")
        self._tasks = _estimate_pair_tasks(
            basket_classes.groupBy(*basket_cols).count().select("count")
        )
        inter_class = _count_pairs(
            _build_block_pairs(basket_classes, basket_cols, block_size), self._tasks
        )
        intra_class = classes.select("class", "class", "baskets").distinct()
        overlaps = (
            _symmetrize_pairs(inter_class.drop("_cell"))
            .union(intra_class)
            .toDF("class", "partner_class", "overlap")
        )
        self._overlaps = materialize(overlaps, "class-overlaps")

    def best_partners(
        self,
        small_basket_pairs: DataFrame,
        count: int,
        num_tasks: int,
        probe: DataFrame,
    ) -> DataFrame:
        """Return each item's top ``count`` partners across all baskets. ``probe`` is sampled to detect hot items."""
        pairs = lookup_join(
            small_basket_pairs.drop("_cell"),
            self._classes,
            ["item"],
            probe=probe,
            min_tasks=num_tasks,
        )
        partner_classes = self._classes.toDF("partner", "partner_class")
        pairs = lookup_join(
            pairs,
            partner_classes,
            ["partner"],
            probe=probe.toDF("partner"),
            min_tasks=num_tasks,
        )
        pairs = materialize_for_join(pairs, self._overlaps)
        pairs = lookup_join(
            pairs, self._overlaps, ["class", "partner_class"], min_tasks=num_tasks
        )
        pairs = pairs.selectExpr(
            "item", "partner", "shared_baskets + coalesce(overlap, 0) AS shared_baskets"
        )
        candidates = _top_pairs_two_phase(
            _symmetrize_pairs(_repartition_by_cell(pairs, "item", num_tasks)),
            "item",
            count,
            num_tasks,
        ).drop("position")
        candidates = candidates.union(self._leading_pairs(count)).groupBy(
            "item", "partner"
        )
        return _top_pairs(
            candidates.agg(F.max("shared_baskets").alias("shared_baskets")),
            ["item"],
            count,
        )

    def _leading_pairs(self, count: int) -> DataFrame:
        """Return candidate pairs that include each item's top ``count`` partners, counting only large baskets."""
        # Keep one extra, since an item can be among the top partners of its own class.
        lowest_items = top_n_per_group(
            self._classes, ["class"], [F.asc("item")], count + 1
        )
        partners = lowest_items.selectExpr("class AS partner_class", "item AS partner")
        candidates = lookup_join(
            self._overlaps, partners, ["partner_class"], "inner", min_tasks=self._tasks
        )
        candidates = candidates.selectExpr(
            "class", "partner", "overlap AS shared_baskets"
        )
        top_per_class = _top_pairs_two_phase(
            _repartition_by_cell(candidates, "class", self._tasks),
            "class",
            count + 1,
            self._tasks,
        )
        item_pairs = lookup_join(
            self._classes,
            materialize(top_per_class, "best-overlaps"),
            ["class"],
            "inner",
        )
        return item_pairs.filter("item <> partner").select(
            "item", "partner", "shared_baskets"
        )


def _build_block_pairs(
    members: DataFrame, basket_cols: list[str], block_size: int
) -> DataFrame:
    """Split each basket into blocks and return ``items`` and ``partners`` arrays that cover each of its pairs once."""
    block_counts = members.groupBy(*basket_cols).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    blocks = (
        lookup_join(members, block_counts, basket_cols)
        .groupBy(
            *basket_cols,
            "blocks",
            F.expr("pmod(xxhash64(item), blocks)").alias("block"),
        )
        .agg(F.collect_list("item").alias("items"))
    )
    replicated = blocks.selectExpr(
        *basket_cols, "block", "explode(sequence(0, blocks - 1)) AS other", "items"
    )
    block_pairs = replicated.join(
        replicated.toDF(*basket_cols, "other", "block", "partners"),
        [*basket_cols, "block", "other"],
    )
    return block_pairs.select(*basket_cols, "items", "partners")


def _estimate_pair_tasks(basket_sizes: DataFrame) -> int:
    """Estimate the number of tasks needed for the pairs in baskets of the given sizes, with at least one per core."""
    num_pairs = (
        basket_sizes.toDF("size").agg(F.expr("sum(size / 2 * (size - 1))")).first()[0]
        or 0
    )
    return max(
        math.ceil(num_pairs / _PAIRS_PER_TASK),
        basket_sizes.sparkSession.sparkContext.defaultParallelism,
    )


def _count_pairs(blocks: DataFrame, num_tasks: int) -> DataFrame:
    """Count ``shared_baskets`` for each pair with ``item < partner``. The result is partitioned by ``_cell``."""
    partitioned = blocks.withColumn(
        "_task", F.pmod(F.hash(*blocks.columns), F.lit(num_tasks))
    ).repartitionById(num_tasks, "_task")
    pairs = partitioned.selectExpr("_task", "explode(items) AS item", "partners")
    pairs = pairs.selectExpr("_task", "item", "explode(partners) AS partner").filter(
        "item < partner"
    )
    # Pre-aggregate within each task, so even a pair that occurs in every basket shuffles only one row per task.
    partial_counts = _repartition_by_cell(
        pairs.groupBy("_task", "item", "partner").count().drop("_task"),
        "item",
        num_tasks,
    )
    return partial_counts.groupBy("_cell", "item", "partner").agg(
        F.sum("count").alias("shared_baskets")
    )


def _repartition_by_cell(pairs: DataFrame, key: str, num_tasks: int) -> DataFrame:
    """Repartition ``key``/``partner`` pairs into one partition per ``_cell``, using at least ``num_tasks`` cells."""
    num_buckets = math.ceil(math.sqrt(2 * num_tasks))
    buckets_sql = (
        f"pmod(xxhash64({key}), {num_buckets}), pmod(xxhash64(partner), {num_buckets})"
    )
    cell = F.expr(
        f"int(greatest({buckets_sql}) * (greatest({buckets_sql}) + 1) DIV 2 + least({buckets_sql}))"
    )
    return pairs.withColumn("_cell", cell).repartitionById(
        num_buckets * (num_buckets + 1) // 2, "_cell"
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    other_cols = pairs.drop("item", "partner").columns
    return pairs.selectExpr(
        "inline(array((item, partner), (partner AS item, item AS partner)))",
        *other_cols,
    )


def _top_pairs(pairs: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    return top_n_per_group(
        pairs, keys, [F.desc("shared_baskets"), F.asc("partner")], count
    )


def _top_pairs_two_phase(
    pairs: DataFrame, key: str, count: int, num_tasks: int
) -> DataFrame:
    """Return the top ``count`` partners per key, ranking within each ``_cell`` first and then globally."""
    top_per_cell = _top_pairs(pairs, [key, "_cell"], count).drop("_cell", "position")
    return _top_pairs(top_per_cell.repartition(num_tasks, key), [key], count)


def _with_confidence_and_lift(
    top_pairs: DataFrame, occurrences: DataFrame, total_baskets: int
) -> DataFrame:
    item_counts = materialize(
        occurrences.groupBy("item").agg(F.count("*").alias("item_baskets")),
        "item-baskets",
    )
    with_counts = materialize_for_join(top_pairs.join(item_counts, "item"), item_counts)
    return lookup_join(
        with_counts, item_counts.toDF("partner", "partner_baskets"), ["partner"]
    ).selectExpr(
        "item",
        "position",
        "partner",
        "shared_baskets",
        "shared_baskets / item_baskets AS confidence",
        f"shared_baskets / item_baskets / (partner_baskets / {total_baskets}) AS lift",
    )
