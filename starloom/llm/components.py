"""Distributed connected components, with each component labelled by its minimum vertex id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import materialize_to_scratch
from starloom.operators.joins import lookup_join

_EDGE_SCHEMA = "vertex bigint, parent bigint"


def local_connected_components(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex of an in-memory graph with the minimum vertex id in its component."""
    labels = np.arange(num_vertices)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``vertex`` and ``component`` for every vertex except the minimum vertex of each component.

    ``edges_df`` has two non-null bigint columns and is read twice. In each iteration, every task contracts about
    ``edges_per_task`` edges into stars. Joins then merge stars that share a vertex and halve the resulting trees' depth.
    """
    edges_df = edges_df.toDF("vertex", "parent")
    while True:
        num_partitions = edges_df.count() // edges_per_task + 1
        partitioned_df = (
            edges_df.repartition(num_partitions, "vertex", "parent")
            if num_partitions > 1
            else edges_df.coalesce(1)
        )
        edges_df = materialize_to_scratch(
            partitioned_df.mapInArrow(_contract_to_stars, _EDGE_SCHEMA), "stars"
        )
        if num_partitions == 1 or _has_converged(edges_df):
            return edges_df.withColumnRenamed("parent", "component")
        edges_df = materialize_to_scratch(_hook_and_shortcut(edges_df), "edges")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        vertices, vertex_indices = np.unique(
            np.hstack(endpoints).ravel(), return_inverse=True
        )
        parents = vertices[
            local_connected_components(len(vertices), *vertex_indices.reshape(2, -1))
        ]
        yield pa.record_batch(
            {
                "vertex": vertices[parents < vertices],
                "parent": parents[parents < vertices],
            }
        )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every vertex that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("vertex", "parent")).alias("side", "vertex")
    )
    degrees_df = endpoints_df.groupBy("vertex").agg(
        F.min("side").alias("side"), F.count("*").alias("count")
    )
    return degrees_df.filter("side = 0 AND count > 1").isEmpty()


def _hook_and_shortcut(edges_df: DataFrame) -> DataFrame:
    """Attach each vertex's other parents to its minimum parent, then apply one round of pointer jumping."""
    min_parent_df = materialize_to_scratch(
        edges_df.groupBy("vertex").agg(F.min("parent").alias("least")), "parents"
    )
    child = F.when(F.col("parent") == F.col("least"), F.col("vertex")).otherwise(
        F.col("parent")
    )
    hooked_df = lookup_join(edges_df, min_parent_df, ["vertex"], "inner").select(
        child.alias("child"), F.col("least").alias("vertex")
    )
    shortcut_df = lookup_join(
        hooked_df,
        min_parent_df,
        ["vertex"],
        probe=edges_df.select(F.col("parent").alias("vertex")),
    )
    return shortcut_df.select(
        F.col("child").alias("vertex"), F.coalesce("least", "vertex").alias("parent")
    ).distinct()
