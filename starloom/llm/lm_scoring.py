"""Document scoring with a context-mixing language model and a word unigram baseline.

Both models are fitted on all training texts. N-grams are counted with a shuffle and aggregated into a fixed-size hash
table of bit counters. The mixer is trained online on shards of the n-grams, and the per-shard weights are averaged.
The vocabulary is unbounded: the most frequent words are shipped in the task closure, and the remaining words, none of
which can be a hot key, are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.context_mixing import (
    Mixer,
    compute_code_lengths,
    compute_counter_indices,
    extract_ngrams,
    train_mixer,
)
from starloom.llm.corpus import materialize_to_scratch
from starloom.llm.text_arrays import (
    TextBatch,
    lengths_to_bounds,
    split_batches,
    to_list_array,
    bounds_to_segment_ids,
    segment_sums,
)

_CHUNK_BYTES = 4 * 1024 * 1024
_NGRAMS_PER_SHARD = 200_000
_SMOOTHING = 0.1
_END_WORD = pa.array([b""])
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_bytes bigint, bits double, n_tokens bigint, "
    "n_known bigint, log_counts double, rare_words array<binary>"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    table_bits: int = 22,
    frequent_word_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Score each row of ``docs`` with models trained on the rows where ``held_out`` is false, lowercasing A to Z.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words plus an end token), ``n_known``, ``train_tokens``,
    ``base_score`` (log10 probability under the unigram model with add-0.1 smoothing), ``score`` (log10 probability
    of the bytes under the context mixer) and ``bits_per_byte``, which counts the end token as one byte.

    The mixer has ``2 ** table_bits`` counters. At most ``frequent_word_bytes`` of the vocabulary are collected to the
    driver; this limit does not affect the result. A null text is treated as empty, so only its end token is scored.
    Long texts are never truncated. Ids are passed through, including nulls and duplicates, and duplicate rows are each
    counted. A null ``held_out`` is treated as true. With no training rows, each byte costs eight bits. Other columns
    are ignored. Empty input produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        "text",
    )
    vocabulary = _count_words(texts)
    frequent, train_tokens, train_vocab_size = _summary(vocabulary, frequent_word_bytes)
    counters, mixer = _fit_mixer(
        texts.filter("NOT held_out").select("text"), table_bits
    )

    scored = texts.mapInArrow(
        partial(_generate_score_rows, counters, mixer, frequent), _SCORE_SCHEMA
    )
    scored = materialize_to_scratch(
        scored.withColumn("row", F.monotonically_increasing_id()), "lm-scores"
    )
    # Rare words were scored as out-of-vocabulary above, so correct for those seen in training.
    rare_word_corrections = (
        scored.select("row", F.explode("rare_words").alias("word"))
        .join(vocabulary.filter("count > 0"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") / _SMOOTHING + 1)).alias("rare_gain"),
        )
    )
    log_total = math.log10(train_tokens + _SMOOTHING * (train_vocab_size + 1))
    return (
        scored.join(rare_word_corrections, "row", "left")
        .fillna(0, ["n_rare", "rare_gain"])
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + F.col("n_rare")).alias("n_known"),
            F.lit(train_tokens).cast("bigint").alias("train_tokens"),
            (
                F.col("log_counts") + F.col("rare_gain") - F.col("n_tokens") * log_total
            ).alias("base_score"),
            (-F.col("bits") * math.log10(2)).alias("score"),
            (F.col("bits") / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
        )
    )


@dataclass(frozen=True)
class _SparseCounters:
    """The non-zero entries of a table of ``2 ** table_bits`` bit counters."""

    table_bits: int
    numbers: np.ndarray
    counts: np.ndarray

    def table(self) -> np.ndarray:
        table = np.zeros(2**self.table_bits, np.float32)
        table[self.numbers] = self.counts
        return table


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each ``word`` in the training texts (``count``) and in all texts (``total``); the end token is empty."""
    partial_counts = texts.mapInArrow(
        _generate_word_rows, "word binary, count bigint, total bigint"
    )
    return materialize_to_scratch(
        partial_counts.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in ("count", "total"))
        ),
        "vocabulary",
    )


def _summary(vocabulary: DataFrame, max_bytes: int) -> tuple[pa.Table, int, int]:
    """Return the most frequent words that fit in ``max_bytes``, and the total and distinct training token counts."""
    tier = F.floor(F.log2("total")).alias("tier")
    aggregates = (
        F.sum(F.length("word") + 12),
        F.sum("count"),
        F.count_if(F.col("count") > 0),
    )
    tier_stats = sorted(
        vocabulary.groupBy(tier).agg(*aggregates).collect(), reverse=True
    )
    selected_tiers = [
        row.tier
        for row, size in zip(tier_stats, accumulate(row[1] for row in tier_stats))
        if size <= max_bytes
    ]
    frequent = (
        vocabulary.filter(tier.isin(selected_tiers)).select("word", "count").toArrow()
    )
    return (
        frequent,
        sum(row[2] for row in tier_stats),
        sum(row[3] for row in tier_stats),
    )


def _fit_mixer(texts: DataFrame, table_bits: int) -> tuple[_SparseCounters, Mixer]:
    partial_counts = texts.mapInArrow(_generate_ngram_rows, "gram bigint, count bigint")
    ngrams = materialize_to_scratch(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")), "grams"
    )
    partial_counters = ngrams.mapInArrow(
        partial(_generate_counter_rows, table_bits), "number int, count bigint"
    )
    counter_totals = (
        partial_counters.groupBy("number").agg(F.sum("count").cast("float")).toArrow()
    )
    counters = _SparseCounters(
        table_bits, *(column.to_numpy() for column in counter_totals.columns)
    )
    if not counter_totals.num_rows:
        return counters, Mixer.untrained()

    def train_shard(shard: pa.Table) -> pa.Table:
        weights = train_mixer(
            shard["gram"].to_numpy(), shard["count"].to_numpy(), counters.table()
        ).to_vector()
        return pa.table({"place": np.arange(len(weights)), "value": weights})

    shard_id = F.pmod(
        F.xxhash64("gram"), F.lit(ngrams.count() // _NGRAMS_PER_SHARD + 1)
    )
    shard_weights = (
        ngrams.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(train_shard, "place bigint, value double")
    )
    mean_weights = (
        shard_weights.groupBy("place")
        .agg(F.avg("value").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    return counters, Mixer.from_vector(mean_weights["value"].to_numpy())


def _tokenize(texts: TextBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each occurrence's index into them, and each text's bounds in those indices."""
    words = texts.words()
    distinct_words, token_ids = words.distinct()
    token_ids = np.insert(token_ids, words.bounds[1:], len(distinct_words))
    return (
        pa.concat_arrays([distinct_words, _END_WORD]),
        token_ids,
        words.bounds + np.arange(len(texts) + 1),
    )


def _generate_word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _CHUNK_BYTES):
        distinct_tokens, token_ids, bounds = _tokenize(
            TextBatch.of(batch["text"]).lowered()
        )
        is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)[
            bounds_to_segment_ids(bounds)
        ]
        train_counts, total_counts = (
            np.bincount(ids, minlength=len(distinct_tokens))
            for ids in (token_ids[is_training], token_ids)
        )
        yield pa.record_batch(
            {"word": distinct_tokens, "count": train_counts, "total": total_counts}
        )


def _generate_ngram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _CHUNK_BYTES):
        ngrams, ngram_ids = extract_ngrams(TextBatch.of(batch["text"]).lowered())
        yield pa.record_batch({"gram": ngrams, "count": np.bincount(ngram_ids)})


def _generate_counter_rows(
    table_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    table = np.zeros(2**table_bits, np.int64)
    for batch in batches:
        counter_indices = compute_counter_indices(
            batch["gram"].to_numpy(), table_bits
        ).reshape(batch.num_rows, -1)
        np.add.at(
            table,
            counter_indices.ravel(),
            np.repeat(batch["count"].to_numpy(), counter_indices.shape[1]),
        )
    yield pa.record_batch(
        {"number": np.flatnonzero(table).astype(np.int32), "count": table[table > 0]}
    )


def _generate_score_rows(
    counters: _SparseCounters,
    mixer: Mixer,
    frequent: pa.Table,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    table = counters.table()
    frequent_counts = frequent["count"].to_numpy()
    for batch in split_batches(batches, _CHUNK_BYTES):
        texts = TextBatch.of(batch["text"]).lowered()
        bits = compute_code_lengths(texts, table, mixer)
        distinct_tokens, token_ids, bounds = _tokenize(texts)
        frequent_ids = (
            pc.index_in(frequent["word"], distinct_tokens).fill_null(-1).to_numpy()
        )
        counts = np.full(len(distinct_tokens), -1)
        counts[frequent_ids[frequent_ids >= 0]] = frequent_counts[frequent_ids >= 0]
        is_rare = (counts < 0)[token_ids]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_bytes": texts.lengths,
                "bits": bits,
                "n_tokens": np.diff(bounds),
                "n_known": segment_sums((counts > 0)[token_ids], bounds),
                "log_counts": segment_sums(
                    np.log10(np.maximum(counts, 0) + _SMOOTHING)[token_ids], bounds
                ),
                "rare_words": to_list_array(
                    distinct_tokens.take(token_ids[is_rare]),
                    lengths_to_bounds(is_rare)[bounds],
                ),
            }
        )
