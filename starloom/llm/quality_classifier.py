"""Document quality scoring based on the fraction of text in high-quality lines.

The line-level model has a few dozen weights and is fitted on a bounded sample. Texts are scored within their
partitions, and only the labels are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.learning import SampleLimits, collect_labelled_sample
from starloom.llm.line_crf import LineCrf, LineBatch, fit_line_crf
from starloom.llm.text_arrays import split_batches, to_list_array, segment_sums

_CHUNK_BYTES = 2 * 1024 * 1024
_SCORE_SCHEMA = "doc_id bigint, score double, line_scores array<double>"


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(documents=4000),
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``line_scores`` for each row of ``docs``, based only on its text.

    ``labels`` holds the training labels as ``doc_id`` and ``label`` (1 for high quality). For each line that contains
    a word, ``line_scores`` gives the probability that it is high quality. ``score`` is their length-weighted mean.

    Null, empty and blank texts score 0. Long texts are never truncated, and identical texts get the same score. Ids
    are passed through, including nulls and duplicates. Null labels are skipped; with no labels, every line scores
    0.5. Other columns are ignored. Empty input produces empty output.
    """
    model = fit_line_crf(collect_labelled_sample(docs, labels, sample_limits))
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        partial(_generate_score_rows, model), _SCORE_SCHEMA
    )


def _generate_score_rows(
    model: LineCrf, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _CHUNK_BYTES):
        lines = LineBatch.of(batch["text"])
        line_scores, _ = model.marginals(lines)
        doc_scores = segment_sums(
            line_scores * lines.lengths, lines.bounds
        ) / np.maximum(segment_sums(lines.lengths, lines.bounds), 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": doc_scores,
                "line_scores": to_list_array(line_scores, lines.bounds),
            }
        )
