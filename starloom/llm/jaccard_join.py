"""Exact near-duplicate clustering using a partition-based Jaccard similarity join on word shingles.

A set that may differ from a match by up to ``d`` elements needs ``d + 1`` *probe steps* across its segments (see
``shingle_sets``). The first step on a segment finds sets with an identical segment, and the second finds those that
differ by one element. By the pigeonhole principle, any choice of that many steps finds every match.

1. Count segment signatures. A set with more than ``d`` unshared segments cannot have a match, which prunes most of a
   corpus. The remaining sets are deduplicated.
2. Build an inverted index of their segments and one-deletion neighbourhoods. A step costs the length of the posting
   lists it reads, and each set picks its cheapest steps, which skips passages shared by many documents.
3. Verify each set against its *leader*, the first set in its posting lists. Sets that match the leader form one group
   (a ``family``), which is already connected and needs no internal comparisons. The rest form a second group.
4. Join the probes to the index by group rather than by set. Candidate group pairs are verified exactly in grid cells
   of bounded size, each of which emits a spanning forest and a link count per set. The full list of pairs is never
   materialised, however large a cluster is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.components import connected_components, local_connected_components
from starloom.llm.corpus import ROW_KEY, row_key, materialize_to_scratch
from starloom.llm.shingle_sets import (
    BandEntries,
    Segments,
    ShingleSets,
    SimilarityConfig,
    count_intersections,
)
from starloom.llm.text_arrays import split_batches
from starloom.operators.joins import lookup_join

_CHUNK_BYTES = 1024 * 1024
_SETS_PER_CELL = 1000
_SIGNATURE_SCHEMA = "row_id bigint, row_version int, lower boolean, signature bigint"
_SET_SCHEMA = "doc_id bigint, n_shingles bigint, in_own boolean, in_lower boolean, shingles binary"
_POSTING_SCHEMA = "node bigint, lower boolean, segment int, spare int, deleted boolean, signature bigint"
_MEMBER_COLUMNS = ["node", "doc_id", "copies", "n_shingles", "shingles"]
_MEMBER_SCHEMA = "node bigint, doc_id bigint, copies bigint, n_shingles bigint, shingles binary, leader bigint, root bigint"
_LINK_SCHEMA = "node bigint, doc_id bigint, root bigint, n_links bigint"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_shingles: int = 400_000,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its cluster) for each input row.

    ``cell_shingles`` limits the size of each side of a verification cell and does not affect the result. Shingles are
    compared by 64-bit hash. Two rows are linked if their similarity is at or above the threshold.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row, counting every duplicate.
    This also requires comparing sets within each group, which is quadratic in the group's distinct sets.

    Null, empty and blank texts have no shingles and never match; long texts are not truncated. Rows that share an id
    are treated as one document with the links of all its texts. Rows with a null id never match and get a null
    ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    sets = materialize_to_scratch(
        _build_candidate_sets(docs, similarity), "shingle-sets"
    )
    candidates = sets.filter("shingles IS NOT NULL AND doc_id IS NOT NULL")
    nodes = materialize_to_scratch(
        _deduplicate_sets(candidates), "distinct-sets", digest_of=sets
    )
    representatives = nodes.select("digest", F.col("doc_id").alias("root"))
    exact_duplicates = lookup_join(
        candidates.select("digest", "doc_id"), representatives, ["digest"], "inner"
    )

    groups, group_pairs = _find_candidate_group_pairs(
        nodes, similarity, within_all=count_links
    )
    verified, doc_stats = _verify_candidates(
        groups, group_pairs, similarity, cell_shingles
    ), sets.select("doc_id", "n_shingles")
    if count_links:
        verified = materialize_to_scratch(verified, "verified-sets")
        doc_stats = _with_link_counts(sets, nodes, verified)

    edges = reduce(
        DataFrame.union,
        (df.select("doc_id", "root") for df in (exact_duplicates, groups, verified)),
    )
    edges = materialize_to_scratch(
        edges.filter("doc_id != root").distinct(), "links", digest_of=sets
    )
    components = connected_components(edges).withColumnRenamed("vertex", "doc_id")
    clustered = doc_stats.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component", "doc_id")
    )
    return clustered.select(
        "doc_id", "n_shingles", "component_id", *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the lowest id in each cluster from :func:`cluster_near_duplicates`, preserving all columns."""
    duplicate_ids = (
        cluster_near_duplicates(docs, similarity)
        .filter("component_id < doc_id")
        .select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").select(
        *(docs[f"`{name}`"] for name in docs.columns)
    )


def _build_candidate_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's set size and the bands where it may have a match, plus its shingles if any band qualifies."""
    texts = docs.select(*row_key(), F.col("doc_id").cast("bigint"), "text")
    unshared_counts = (
        texts.mapInArrow(
            partial(_generate_signature_rows, similarity), _SIGNATURE_SCHEMA
        )
        .groupBy("signature")
        .agg(
            F.count("*").alias("count"),
            *(F.max(name).alias(name) for name in (*ROW_KEY, "lower")),
        )
        .filter("count = 1")
        .groupBy(*ROW_KEY)
        .agg(
            F.count_if(~F.col("lower")).alias("own"), F.count_if("lower").alias("lower")
        )
    )
    texts_with_counts = texts.join(
        materialize_to_scratch(unshared_counts, "unshared-segments", digest_of=docs),
        ROW_KEY,
        "left",
    )
    sets = texts_with_counts.mapInArrow(
        partial(_generate_set_rows, similarity), _SET_SCHEMA
    )
    return sets.withColumn("digest", F.unhex(F.md5("shingles")))


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Return one row per distinct set, with its lowest ``doc_id``, number of ``copies`` and a unique ``node`` id."""
    first_values = (
        F.first(name).alias(name)
        for name in ("n_shingles", "in_own", "in_lower", "shingles")
    )
    distinct_sets = sets.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *first_values
    )
    return distinct_sets.withColumn("node", F.monotonically_increasing_id())


def _with_link_counts(
    sets: DataFrame, nodes: DataFrame, verified: DataFrame
) -> DataFrame:
    """Add ``n_links`` to each row: the number of other copies of its set plus all copies of the sets linked to it."""
    neighbour_counts = verified.groupBy("node").agg(F.sum("n_links").alias("others"))
    link_counts = nodes.join(neighbour_counts, "node", "left").selectExpr(
        "digest", "copies - 1 + coalesce(others, 0) AS n_links"
    )
    sets_with_counts = lookup_join(
        sets.select("doc_id", "n_shingles", "digest"), link_counts, ["digest"]
    )
    return sets_with_counts.selectExpr(
        "doc_id", "n_shingles", "nvl2(doc_id, coalesce(n_links, 0), 0) AS n_links"
    )


def _find_candidate_group_pairs(
    nodes: DataFrame, similarity: SimilarityConfig, within_all: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the sets with their group ids, and the (``host``, ``family``) group pairs that may contain a match.

    A group whose sets match their leader is already connected, so it is only paired with itself if ``within_all``.
    """
    index = materialize_to_scratch(
        _with_probes(_find_shared_postings(nodes, similarity)), "segment-index"
    )
    postings = index.filter("NOT wants_deleted").select("node", "signature", "deleted")
    probes = index.filter("is_probe").select(
        "node", "signature", F.col("wants_deleted").alias("deleted"), "first_node"
    )
    groups = materialize_to_scratch(
        _group_by_leader(nodes, probes, similarity), "families"
    )

    def to_group_signatures(df: DataFrame) -> DataFrame:
        return (
            df.join(groups, "node").select("signature", "deleted", "family").distinct()
        )

    # Both sets of a matching pair find each other, so one direction is enough.
    group_pairs = to_group_signatures(probes).join(
        to_group_signatures(postings).withColumnRenamed("family", "host"),
        ["signature", "deleted"],
    )
    group_pairs = group_pairs.filter(
        "host <= family"
        if within_all
        else "host < family OR (host = family AND family % 2 = 1)"
    )
    return groups, materialize_to_scratch(
        group_pairs.select("host", "family").distinct(), "meetings", digest_of=nodes
    )


def _group_by_leader(
    nodes: DataFrame, probes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a ``family`` id to each probing set.

    If the set matches its leader, the id is even and ``root`` is the leader's ``doc_id``. Otherwise the id is odd.
    """
    assignments = materialize_to_scratch(
        probes.groupBy("node").agg(F.min("first_node").alias("leader")),
        "leaders",
        digest_of=nodes,
    )
    leaders = nodes.selectExpr(
        "node AS leader", "doc_id AS root", "shingles AS leader_shingles"
    )
    members = assignments.join(nodes.select(*_MEMBER_COLUMNS), "node")
    pairs = lookup_join(members, leaders, ["leader"], "inner", probe=assignments)
    compared = pairs.mapInArrow(
        partial(_generate_member_rows, similarity), _MEMBER_SCHEMA
    )
    return compared.withColumn(
        "family", 2 * F.col("leader") + F.isnull("root").cast("bigint")
    ).drop("leader")


def _find_shared_postings(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the segments and one-deletion variants shared with another set, with their posting list lengths."""
    postings = nodes.drop("digest").mapInArrow(
        partial(_generate_posting_rows, similarity), _POSTING_SCHEMA
    )
    signature_stats = postings.groupBy("signature").agg(
        F.count_if(~F.col("deleted")).alias("whole"),
        F.count_if("deleted").alias("shortened"),
        F.min("node").alias("first_node"),
    )
    shared_signatures = materialize_to_scratch(
        signature_stats.filter("whole > 0 AND whole + shortened > 1"),
        "segment-lists",
        digest_of=nodes,
    )
    return lookup_join(postings, shared_signatures, ["signature"], "inner")


def _with_probes(index: DataFrame) -> DataFrame:
    """Expand each posting into probes against full segments and against deletion variants (``wants_deleted``).

    ``is_probe`` marks the selected probes: all except those in the set's ``spare`` most expensive steps.
    """

    def build_probe(step: Column, deleted: bool, cost: Column) -> Column:
        return F.struct(
            step.alias("step"),
            F.lit(deleted).alias("wants_deleted"),
            cost.alias("cost"),
        )

    is_full_segment = (~F.col("deleted")).cast("int")
    segment_probe = build_probe(
        2 - is_full_segment, False, F.col("whole") - is_full_segment
    )
    deletion_probe = build_probe(F.lit(2), True, F.col("shortened") * is_full_segment)
    partition_keys = ["node", "lower"]
    # Costs are cumulative, so a segment's second step is never selected without its first.
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy(*partition_keys, "segment").orderBy("step")
    )
    cost_desc_window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("price"), F.desc("step"), "segment"
    )
    return (
        index.repartition(*partition_keys)
        .select("*", F.inline(F.array(segment_probe, deletion_probe)))
        .withColumn("price", cumulative_cost)
        .withColumn("rank", F.dense_rank().over(cost_desc_window))
        .withColumn("is_probe", F.expr("rank > spare AND cost > 0"))
        .filter("is_probe OR NOT wants_deleted")
        .select(
            "node", "signature", "deleted", "wants_deleted", "is_probe", "first_node"
        )
    )


def _verify_candidates(
    groups: DataFrame,
    group_pairs: DataFrame,
    similarity: SimilarityConfig,
    cell_shingles: int,
) -> DataFrame:
    """Compare each ``host`` group with its candidate groups, partitioning the work into a grid of bounded-size cells.

    Returns one row per set and cell, with the lowest connected id (``root``) and the ``n_links`` within that cell.
    """
    set_load = F.least(
        F.greatest("n_shingles", F.lit(cell_shingles // _SETS_PER_CELL)),
        F.lit(cell_shingles),
    )
    group_loads = groups.groupBy("family").agg(F.sum(set_load).alias("load"))
    hosts = group_pairs.selectExpr("host", "host AS family", "true AS is_host")
    join_sides = hosts.unionByName(group_pairs.withColumn("is_host", F.lit(False)))
    is_host = F.col("is_host")
    grid_sizes = (
        join_sides.join(group_loads, "family")
        .groupBy("host")
        .agg(
            F.ceil(F.max(F.when(is_host, F.col("load"))) / cell_shingles).alias("rows"),
            F.ceil(F.sum(F.when(~is_host, F.col("load"))) / cell_shingles).alias(
                "columns"
            ),
        )
    )
    grid_assignments = materialize_to_scratch(
        join_sides.distinct().join(grid_sizes, "host"), "grids", digest_of=group_pairs
    )
    n_buckets, n_replicas = (
        F.when(side, F.col("rows")).otherwise(F.col("columns"))
        for side in (is_host, ~is_host)
    )
    cells = (
        lookup_join(groups, grid_assignments, ["family"], "inner")
        .withColumn("own", F.pmod(F.xxhash64("node"), n_buckets))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .withColumn(
            "cell",
            F.when(is_host, F.array("own", "other")).otherwise(F.array("other", "own")),
        )
        .select(
            "host", "cell", "is_host", "family", "node", "doc_id", "copies", "shingles"
        )
    )
    return cells.groupBy("host", "cell").applyInArrow(
        lambda cell: _build_spanning_forest(similarity, cell), _LINK_SCHEMA
    )


def _build_spanning_forest(similarity: SimilarityConfig, cell: pa.Table) -> pa.Table:
    cell = (
        cell.sort_by([("doc_id", "ascending"), ("node", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    node_indices = cell["node"].dictionary_encode().indices.to_numpy()
    is_host = cell["is_host"].to_numpy(zero_copy_only=False)
    hosts = node_indices[is_host]
    candidates = node_indices[~is_host]
    members = cell.take(np.unique(node_indices, return_index=True)[1])

    sets = ShingleSets.from_arrow(members["shingles"])
    intersection_sizes = count_intersections(sets, hosts, candidates)
    adjacency = similarity.links(
        intersection_sizes, sets.sizes[hosts, None], sets.sizes[candidates]
    ) & (hosts[:, None] != candidates)
    host_idx, candidate_idx = np.nonzero(adjacency)
    roots = members["doc_id"].take(
        local_connected_components(
            len(members), hosts[host_idx], candidates[candidate_idx]
        )
    )

    copies = members["copies"].to_numpy()
    group_ids = members["family"].to_numpy()
    n_links = np.zeros(len(members), np.int64)
    n_links[hosts] = adjacency @ copies[candidates]
    # Skip candidates from the host group itself: their links are counted in the cells where they are on the host side.
    n_links[candidates] += (
        copies[hosts] @ adjacency * (group_ids[candidates] != cell["host"][0].as_py())
    )
    return pa.table(
        {
            "node": members["node"],
            "doc_id": members["doc_id"],
            "root": roots,
            "n_links": n_links,
        }
    )


def _generate_member_rows(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _CHUNK_BYTES, "shingles"):
        sets, leaders = (
            ShingleSets.from_arrow(batch[name])
            for name in ("shingles", "leader_shingles")
        )
        intersection_sizes = np.array(
            [
                len(np.intersect1d(*pair, assume_unique=True))
                for pair in zip(sets.each(), leaders.each())
            ]
        )
        root = pc.if_else(
            similarity.links(intersection_sizes, sets.sizes, leaders.sizes),
            batch["root"],
            None,
        )
        yield batch.select([*_MEMBER_COLUMNS, "leader"]).append_column("root", root)


def _generate_signature_rows(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _CHUNK_BYTES):
        sets = ShingleSets.of_texts(batch["text"], similarity.shingle_words)
        entries = BandEntries.of(sets.sizes, similarity)
        segments = Segments.of(sets, entries)
        key_columns = {
            name: batch[name].to_numpy()[entries.row][segments.entry]
            for name in ROW_KEY
        }
        is_lower_band = entries.lower.astype(bool)[segments.entry]
        yield pa.record_batch(
            key_columns
            | {"lower": is_lower_band, "signature": segments.signature.view(np.int64)}
        )


def _generate_set_rows(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _CHUNK_BYTES):
        sets = ShingleSets.of_texts(batch["text"], similarity.shingle_words)
        entries = BandEntries.of(sets.sizes, similarity)
        unshared_counts = np.column_stack(
            [batch[band].fill_null(0).to_numpy() for band in ("own", "lower")]
        )
        is_candidate = np.zeros(unshared_counts.shape, bool)
        is_candidate[entries.row, entries.lower] = (
            unshared_counts[entries.row, entries.lower] <= entries.max_difference
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "in_own": is_candidate[:, 0],
                "in_lower": is_candidate[:, 1],
                "shingles": pc.if_else(is_candidate.any(axis=1), sets.to_arrow(), None),
            }
        )


def _generate_posting_rows(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _CHUNK_BYTES, "shingles"):
        sets = ShingleSets.from_arrow(batch["shingles"])
        is_candidate = np.column_stack(
            [
                batch[band].to_numpy(zero_copy_only=False)
                for band in ("in_own", "in_lower")
            ]
        )
        entries = BandEntries.of(sets.sizes, similarity, is_candidate)
        segments = Segments.of(sets, entries)
        spare_steps = 2 * entries.segments - entries.max_difference - 1
        full_segments = np.arange(len(segments.entry)), segments.signature
        for deleted, (segment_idx, signature) in (
            (False, full_segments),
            (True, segments.deletions()),
        ):
            entry_idx = segments.entry[segment_idx]
            yield pa.record_batch(
                {
                    "node": batch["node"].to_numpy()[entries.row][entry_idx],
                    "lower": entries.lower.astype(bool)[entry_idx],
                    "segment": segments.number.astype(np.int32)[segment_idx],
                    "spare": spare_steps.astype(np.int32)[entry_idx],
                    "deleted": np.full(len(entry_idx), deleted),
                    "signature": signature.view(np.int64),
                }
            )
