"""Exact substring deduplication of a corpus, using suffix arrays over bounded-size blocks.

A *window* is a substring of the minimum length. Its *anchor* is its minimizer, the smallest hash of the k-grams inside
it, so equal windows have equal anchors. Consecutive windows with the same anchor form a *segment*.

1. Count the anchors. If an anchor occurs once, its windows are unique, which resolves most of a corpus.
2. Deduplicate the remaining segments and partition them by anchor, so that equal windows are co-located.
3. Build a suffix array and an LCP array over each block of segments to find the unique windows.
4. Split any anchor whose segments exceed one block across as many blocks as needed. These blocks emit a 128-bit
   digest for each of its distinct windows, and a final count by digest finds the unique ones.

Only *unique* windows are joined back to the documents, each to exactly one. A passage shared by a third of the corpus
is therefore counted by partial aggregation and never becomes a skewed join key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import ROW_KEY, row_key, materialize_to_scratch, text_or_empty
from starloom.llm.suffix_sort import MAX_BYTES, build_lcp_array, build_suffix_array
from starloom.llm.text_arrays import (
    GOLDEN_RATIO_64,
    Spans,
    TextBatch,
    lengths_to_bounds,
    run_start_mask,
    split_batches,
    sliding_uint64,
    to_list_array,
    mix64,
    bounds_to_segment_ids,
    segment_sums,
)
from starloom.operators.joins import lookup_join

_CHUNK_BYTES = 256 * 1024
_MIN_LENGTHS = range(8, 100_001)
_RUN_COLUMNS = [*ROW_KEY, "start", "windows"]
_RUN_SCHEMA = "row_id bigint, row_version int, start bigint, windows bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start: bigint, length: bigint>>"


def remove_repeated_passages(
    docs: DataFrame, min_length: int = 200, block_bytes: int = MAX_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never span two
    documents. Returns one row per input row: ``doc_id``, ``n_bytes``, ``kept`` (binary, because a removal may split a
    multi-byte character) and ``removed``, the maximal removed spans. ``block_bytes`` limits the size of each suffix
    array and does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Every row is a separate document, even if its id
    is null or duplicated, so duplicate rows count as repeats of each other. Other columns are ignored, and empty
    input produces empty output.
    """
    if min_length not in _MIN_LENGTHS:
        raise ValueError(
            f"min_length must be between {_MIN_LENGTHS[0]} and {_MIN_LENGTHS[-1]}."
        )
    texts = docs.select(
        *row_key(),
        F.col("doc_id").cast("bigint"),
        text_or_empty().cast("binary").alias("text"),
    )

    anchors = texts.mapInArrow(
        partial(_generate_anchor_rows, min_length),
        f"{_RUN_SCHEMA}, anchor bigint, copies bigint",
    )
    unique_by_anchor = materialize_to_scratch(
        _collect_runs_per_document(_filter_unique_runs(anchors, "anchor"), "unique"),
        "unique-anchors",
    )
    texts_with_unique_runs = texts.join(unique_by_anchor, ROW_KEY, "left")

    # Small blocks sort fastest, so a block exceeds a quarter of the limit only to avoid splitting an anchor.
    usual_bytes = block_bytes // 4
    window_runs = (
        _deduplicate_segments(
            texts_with_unique_runs, min_length, anchor_bytes=block_bytes - usual_bytes
        )
        .repartition("anchor", F.pmod(F.xxhash64("text"), "slices"))
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_generate_window_rows, min_length, usual_bytes),
            f"{_RUN_SCHEMA}, digest binary, copies bigint",
        )
    )
    unique_by_digest = _collect_runs_per_document(
        _filter_unique_runs(window_runs, "digest"), "found"
    )
    return (
        texts_with_unique_runs.join(unique_by_digest, ROW_KEY, "left")
        .select(
            "doc_id",
            "text",
            F.flatten(F.array_compact(F.array("unique", "found"))).alias("unique"),
        )
        .mapInArrow(partial(_generate_result_rows, min_length), _RESULT_SCHEMA)
    )


def _filter_unique_runs(runs: DataFrame, key: str) -> DataFrame:
    counts = runs.groupBy(key).agg(
        F.sum("copies").alias("copies"),
        *(F.max(name).alias(name) for name in _RUN_COLUMNS),
    )
    return counts.filter("copies = 1").select(*_RUN_COLUMNS)


def _collect_runs_per_document(runs: DataFrame, output_col: str) -> DataFrame:
    return runs.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct(*runs.drop(*ROW_KEY).columns)).alias(output_col)
    )


def _deduplicate_segments(
    texts: DataFrame, min_length: int, anchor_bytes: int
) -> DataFrame:
    """Return one row per distinct unresolved segment, with its ``text``, ``copies`` and its anchor's ``slices``.

    Segments are deduplicated by digest before their text is joined back in.
    """
    distinct_segments = (
        texts.mapInArrow(
            partial(_generate_unresolved_rows, min_length),
            f"{_RUN_SCHEMA}, anchor bigint, digest binary",
        )
        .groupBy("anchor", "digest")
        .agg(
            F.min(F.struct(*_RUN_COLUMNS)).alias("first"), F.count("*").alias("copies")
        )
    )
    distinct_segments = materialize_to_scratch(
        distinct_segments.select("first.*", "anchor", "copies"), "segments"
    )
    length = F.col("windows") + min_length - 1
    slice_counts = distinct_segments.groupBy("anchor").agg(
        F.ceil(F.sum(length) / anchor_bytes).alias("slices")
    )
    skewed_anchors = materialize_to_scratch(
        slice_counts.filter("slices > 1"),
        "crowded-anchors",
        digest_of=distinct_segments,
    )
    segments_with_slices = lookup_join(
        distinct_segments, skewed_anchors, ["anchor"]
    ).fillna({"slices": 1})
    return (
        texts.join(
            _collect_runs_per_document(segments_with_slices, "segments"), ROW_KEY
        )
        .select(*ROW_KEY, "doc_id", "text", F.inline("segments"))
        .withColumn("text", F.substring("text", F.col("start") + 1, length))
    )


def _batch_by_anchor(
    batches: Iterator[pa.RecordBatch], usual_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by anchor into blocks, never splitting a single-slice anchor across blocks."""
    carryover: list[pa.RecordBatch] = []
    for chunk in split_batches(batches, usual_bytes):
        block = pa.concat_batches([*carryover, chunk])
        anchors = block["anchor"].to_numpy()
        end = (
            len(block)
            if block["slices"][-1].as_py() > 1
            else int(np.searchsorted(anchors, anchors[-1]))
        )
        carryover = [block[end:]] if end < len(block) else []
        if end:
            yield block[:end]
    yield from carryover


def _window_start_mask(texts: TextBatch, min_length: int) -> np.ndarray:
    """Return a mask of the byte positions where a full window starts."""
    window_counts = np.maximum(texts.lengths - min_length + 1, 0)
    return np.repeat(
        np.tile([True, False], len(texts)),
        np.column_stack([window_counts, texts.lengths - window_counts]).ravel(),
    )


def _split_into_segments(
    texts: TextBatch, min_length: int
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return each segment's span of window starts, its anchor, and the occurrence count of the anchor's k-gram."""
    hashes = mix64(sliding_uint64(texts.raw + bytes(min_length)).copy())
    width = 8
    while 6 * width <= min_length:
        hashes = hashes[:-width] * (GOLDEN_RATIO_64 + np.uint64(width)) + hashes[width:]
        hashes ^= hashes >> np.uint64(32)
        width *= 2
    minimizers = hashes
    covered = 1
    kgrams_per_window = min_length - width + 1
    while covered < kgrams_per_window:
        step = min(covered, kgrams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    is_window_start = _window_start_mask(texts, min_length)
    minimizers = minimizers[: len(is_window_start)]
    boundaries = np.append(
        np.flatnonzero(run_start_mask(minimizers) | run_start_mask(is_window_start)),
        len(is_window_start),
    )
    is_segment = is_window_start[boundaries[:-1]]
    segments = Spans(
        texts, boundaries[:-1][is_segment], boundaries[1:][is_segment]
    ).cut(min_length)

    # If a segment contains two equal windows, its anchor reappears as the last k-gram of a later window.
    entry_positions = np.flatnonzero(
        minimizers == hashes[kgrams_per_window - 1 :][: len(minimizers)]
    )
    repeat_counts = np.searchsorted(entry_positions, segments.ends) - np.searchsorted(
        entry_positions, segments.starts, "right"
    )
    return segments, minimizers[segments.starts].view(np.int64), 1 + repeat_counts


def _run_columns(batch: pa.RecordBatch, runs: Spans) -> dict[str, np.ndarray]:
    """Build the row key, document-relative ``start`` and ``windows`` columns for runs of window starts.

    If the input rows are segments, their own ``start`` is added as an offset.
    """
    row_indices = bounds_to_segment_ids(runs.bounds)
    offset = (
        batch["start"].to_numpy()[row_indices] if "start" in batch.schema.names else 0
    )
    key_columns = {name: batch[name].to_numpy()[row_indices] for name in ROW_KEY}
    return key_columns | {
        "start": runs.starts - runs.texts.bounds[row_indices] + offset,
        "windows": runs.lengths,
    }


def _compute_digests(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    digests = [
        xxhash.xxh3_128_digest(raw[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return pa.array(digests, pa.binary())


def _get_unique_run_bounds(
    batch: pa.RecordBatch, texts: TextBatch
) -> tuple[np.ndarray, np.ndarray]:
    runs = batch["unique"].flatten()
    counts = pc.list_value_length(batch["unique"]).fill_null(0).to_numpy()
    starts = runs.field("start").to_numpy() + np.repeat(texts.bounds[:-1], counts)
    return starts, starts + runs.field("windows").to_numpy()


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by at least one range. Ranges may overlap."""
    boundaries = np.concatenate([[0], starts, ends])
    deltas = np.repeat([0, 1, -1], [1, len(starts), len(ends)])
    order = np.argsort(boundaries, kind="stable")
    return np.repeat(
        np.cumsum(deltas[order]) > 0, np.diff(boundaries[order], append=size)
    )


def _generate_anchor_rows(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _CHUNK_BYTES):
        segments, anchors, copies = _split_into_segments(
            TextBatch.of(batch["text"]), min_length
        )
        yield pa.record_batch(
            _run_columns(batch, segments) | {"anchor": anchors, "copies": copies}
        )


def _generate_unresolved_rows(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _CHUNK_BYTES):
        texts = TextBatch.of(batch["text"])
        segments, anchors, _ = _split_into_segments(texts, min_length)
        is_unresolved = ~np.isin(
            segments.starts, _get_unique_run_bounds(batch, texts)[0]
        )
        segments = Spans(
            texts, segments.starts[is_unresolved], segments.ends[is_unresolved]
        )
        digests = _compute_digests(
            texts.raw, segments.starts, segments.ends + min_length - 1
        )
        yield pa.record_batch(
            _run_columns(batch, segments)
            | {"anchor": anchors[is_unresolved], "digest": digests}
        )


def _generate_window_rows(
    min_length: int, usual_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block, yield the runs of unique windows and one row per distinct window of a split anchor."""
    for block in _batch_by_anchor(batches, usual_bytes):
        texts = TextBatch.of(block["text"])
        suffix_array = build_suffix_array(texts.raw)
        group_ids = np.cumsum(build_lcp_array(texts.raw, suffix_array) < min_length)
        is_window = _window_start_mask(texts, min_length)[suffix_array]
        window_starts = suffix_array[is_window]
        group_ids = group_ids[is_window]

        segment_ids = bounds_to_segment_ids(texts.bounds)[window_starts]
        group_starts = np.flatnonzero(run_start_mask(group_ids))
        copies = np.add.reduceat(block["copies"].to_numpy()[segment_ids], group_starts)
        is_split = block["slices"].to_numpy()[segment_ids[group_starts]] > 1
        window_starts = window_starts[group_starts]

        is_unique = np.zeros(len(texts.raw), bool)
        is_unique[window_starts[~is_split & (copies == 1)]] = True
        unique_runs = texts.runs(is_unique)
        order = np.flatnonzero(is_split)[np.argsort(window_starts[is_split])]
        split_windows = Spans(texts, window_starts[order], window_starts[order] + 1)
        for runs, counts in (
            (unique_runs, np.ones_like(unique_runs.starts)),
            (split_windows, copies[order]),
        ):
            digests = _compute_digests(texts.raw, runs.starts, runs.starts + min_length)
            yield pa.record_batch(
                _run_columns(block, runs) | {"digest": digests, "copies": counts}
            )


def _generate_result_rows(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 4 * _CHUNK_BYTES):
        texts = TextBatch.of(batch["text"])
        size = len(texts.raw)
        duplicate_runs = texts.runs(
            _window_start_mask(texts, min_length)
            & ~_coverage_mask(*_get_unique_run_bounds(batch, texts), size)
        )
        is_removed = _coverage_mask(
            duplicate_runs.starts, duplicate_runs.ends + min_length - 1, size
        )
        spans = texts.runs(is_removed)
        kept_texts = TextBatch(
            texts.data[~is_removed].tobytes(),
            lengths_to_bounds(
                texts.lengths - segment_sums(spans.lengths, spans.bounds)
            ),
        )
        starts = spans.starts - texts.bounds[bounds_to_segment_ids(spans.bounds)]
        removed_spans = to_list_array(
            pa.StructArray.from_arrays([starts, spans.lengths], ["start", "length"]),
            spans.bounds,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.lengths,
                "kept": kept_texts.to_arrow(),
                "removed": removed_spans,
            }
        )
