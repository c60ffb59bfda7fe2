"""Score documents for toxicity with a CNN classifier and flag them using per-language thresholds.

The model is trained on a bounded sample and is a few megabytes regardless of corpus size. Texts are scored without
a shuffle. Thresholds are calibrated on a histogram of the scores of all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import materialize_to_scratch
from starloom.llm.learning import SampleLimits, clean_labels, collect_labelled_sample
from starloom.llm.text_arrays import split_batches
from starloom.llm.text_cnn import TextCnn, fit_text_cnn
from starloom.operators.joins import lookup_join

DEFAULT_THRESHOLD = 0.5

_CHUNK_BYTES = 256 * 1024
_THRESHOLD_STEPS = 100
_SCORE_SCHEMA = "doc_id bigint, lang string, score double"


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    min_toxic: int = 10,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score`` (0 to 1), the language's ``threshold`` and ``flagged`` for each document.

    ``labels`` holds the training labels as ``doc_id`` and ``label`` (1 for toxic). A score depends only on the text.
    A null language, or one with fewer than ``min_toxic`` toxic examples, uses the default threshold of 0.5. Scores
    at or above the threshold are flagged.

    Null texts are scored as empty strings, and long texts are not truncated. IDs are passed through, including nulls
    and duplicates. Null labels are dropped; if no labels remain, every score is 0.5. Other columns are ignored, and
    empty input produces empty output.
    """
    model = fit_text_cnn(collect_labelled_sample(docs, labels, sample_limits))
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), "text"
    )
    scores = materialize_to_scratch(
        texts.mapInArrow(partial(_generate_score_rows, model), _SCORE_SCHEMA),
        "toxicity",
    )
    thresholds = materialize_to_scratch(
        calibrate_thresholds(scores.join(clean_labels(labels), "doc_id"), min_toxic),
        "thresholds",
    )
    with_thresholds = lookup_join(scores, thresholds, ["lang"]).fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return with_thresholds.select(
        "doc_id", "lang", "score", "threshold", F.expr("score >= threshold AS flagged")
    )


def calibrate_thresholds(labelled_scores: DataFrame, min_toxic: int) -> DataFrame:
    """Return the ``threshold`` on ``score``, in steps of 0.01, that maximizes F1 against ``label`` for each ``lang``.

    Ties go to the threshold closest to 0.5, then to the lowest.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    by_bin = labelled_scores.dropna(subset="lang").groupBy("lang", score_bin)
    histogram = by_bin.agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))

    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    total_toxic = F.sum("toxic").over(lang_window)
    true_positives = F.sum("toxic").over(desc_window)
    f1 = 2 * true_positives / (total_toxic + F.sum("n").over(desc_window))
    # All thresholds between this bin and the next lower non-empty bin flag the same documents.
    min_step = F.lead("step", default=-1).over(desc_window) + 1
    threshold = (
        F.least(
            "step", F.greatest(min_step, F.lit(DEFAULT_THRESHOLD * _THRESHOLD_STEPS))
        )
        / _THRESHOLD_STEPS
    )
    candidates = histogram.select(
        "lang",
        total_toxic.alias("all_toxic"),
        f1.alias("f1"),
        threshold.alias("threshold"),
    )
    sort_key = F.struct(
        -F.col("f1"),
        F.round(F.abs(F.col("threshold") - DEFAULT_THRESHOLD), 6),
        "threshold",
    )
    eligible_by_lang = candidates.filter(F.col("all_toxic") >= min_toxic).groupBy(
        "lang"
    )
    return eligible_by_lang.agg(F.min_by("threshold", sort_key).alias("threshold"))


def _generate_score_rows(
    model: TextCnn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _CHUNK_BYTES):
        yield batch.drop_columns("text").append_column(
            "score", pa.array(model.scores(batch["text"]))
        )
