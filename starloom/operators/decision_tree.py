"""A weighted Gini decision tree on a single low-cardinality numeric feature.

The tree depends only on the total example weight per feature value and class. Spark aggregates any number of
examples into that small histogram, and the splits are then chosen using exact arithmetic. By contrast, MLlib's tree
derives thresholds from a sample, scans the examples once per level and merges leaves that predict the same class.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import DOUBLE, INT, LONG, TEXT, make_schema
from starloom.sources.inputs import create_literal_df

NODE_SCHEMA = make_schema(
    node_path=TEXT,
    threshold=DOUBLE,
    examples=LONG,
    weight=LONG,
    gini=DOUBLE,
    predicted_code=INT,
)
_ROOT = "root"


class Bin(NamedTuple):
    """A histogram bin: the example count and total weight (positive) for one feature value and class."""

    value: int
    code: int
    examples: int
    weight: int


class Node(NamedTuple):
    """A tree node, identified by its path from the root.

    In the path, ``L`` means at or below the threshold and ``R`` means above it. Leaves have no threshold.
    """

    node_path: str
    threshold: float | None
    examples: int
    weight: int
    gini: float
    predicted_code: int


@dataclass(frozen=True)
class DecisionTree:
    """A fitted decision tree. A tree fitted on no examples has no nodes and predicts null."""

    nodes: Sequence[Node]

    @classmethod
    def fit(cls, histogram: DataFrame, max_depth: int) -> DecisionTree:
        """Fit a tree on a DataFrame of :class:`Bin` rows. Ties go to the lowest threshold and the lowest class."""
        bins = [Bin(*row) for row in histogram.collect()]
        return cls(list(_grow_tree(bins, "", max_depth)) if bins else [])

    @classmethod
    def from_table(cls, df: DataFrame) -> DecisionTree:
        """Load a tree from the output of :meth:`to_table`."""
        return cls([Node(*row) for row in df.select(*Node._fields).collect()])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the tree as a DataFrame with one row per node."""
        return create_literal_df(spark, self.nodes, NODE_SCHEMA)

    def predict(self, feature: Column) -> Column:
        """Return a column expression for the predicted class of ``feature``."""
        nodes_by_path = {node.node_path: node for node in self.nodes}

        def build_expr(path: str) -> Column:
            node = nodes_by_path[path or _ROOT]
            if node.threshold is None:
                return F.lit(node.predicted_code)
            return F.when(feature <= node.threshold, build_expr(f"{path}L")).otherwise(
                build_expr(f"{path}R")
            )

        return build_expr("") if self.nodes else F.lit(None).cast("int")


def _class_weights(bins: Sequence[Bin]) -> Counter[int]:
    weights: Counter[int] = Counter()
    for entry in bins:
        weights[entry.code] += entry.weight
    return weights


def _weighted_gini_impurity(bins: Sequence[Bin]) -> Fraction:
    weights = _class_weights(bins)
    return weights.total() - Fraction(
        sum(weight**2 for weight in weights.values()), weights.total()
    )


def _split_bins(bins: Sequence[Bin], threshold: float) -> tuple[list[Bin], list[Bin]]:
    return [entry for entry in bins if entry.value <= threshold], [
        entry for entry in bins if entry.value > threshold
    ]


def _grow_tree(bins: Sequence[Bin], path: str, max_depth: int) -> Iterator[Node]:
    weights = _class_weights(bins)
    threshold = None
    if len(path) < max_depth and len(weights) > 1:
        midpoints = [
            (low + high) / 2
            for low, high in pairwise(sorted({entry.value for entry in bins}))
        ]
        threshold = min(
            midpoints,
            key=lambda split: sum(
                map(_weighted_gini_impurity, _split_bins(bins, split))
            ),
            default=None,
        )
    yield Node(
        node_path=path or _ROOT,
        threshold=threshold,
        examples=sum(entry.examples for entry in bins),
        weight=weights.total(),
        gini=float(_weighted_gini_impurity(bins) / weights.total()),
        predicted_code=min(weights, key=lambda code: (-weights[code], code)),
    )
    if threshold is not None:
        for branch, child_bins in zip("LR", _split_bins(bins, threshold)):
            yield from _grow_tree(child_bins, path + branch, max_depth)
