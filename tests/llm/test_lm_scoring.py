import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import context_mixing, jobs
from starloom.llm.context_mixing import (
    Mixer,
    compute_code_lengths,
    compute_counter_indices,
    extract_ngrams,
    compute_logit_terms,
    train_mixer,
)
from starloom.llm.lm_scoring import score_documents
from starloom.llm.text_arrays import TextBatch
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows

BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


@pytest.fixture(scope="module")
def model():
    ngrams, ngram_ids = extract_ngrams(
        TextBatch.of(pa.array([generate_text(seed, 300) for seed in range(200)]))
    )
    occurrences = np.bincount(ngram_ids)
    counter_indices = compute_counter_indices(ngrams, 20)
    counts = np.bincount(
        counter_indices.ravel(), np.repeat(occurrences, counter_indices[0].size), 2**20
    ).astype(np.float32)
    return counts, Mixer.from_vector(
        train_mixer(ngrams, occurrences, counts).to_vector()
    )


def encode_reference_ngrams(text):
    order = context_mixing.MAX_ORDER
    end_byte = bytes([context_mixing.END_BYTE])
    padded = end_byte * order + text.encode() + end_byte
    return np.array(
        [
            int.from_bytes(padded[start : start + order + 1], "little")
            for start in range(len(padded) - order)
        ]
    )


def compute_unigram_scores(rows, is_held_out):
    tokenized_docs = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),)
        for doc_id, tokens in tokenized_docs
    ]


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b" the", b"\xff\xff\xff\xff", b"qqqq"):
        ngrams = np.array(
            [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
        )
        bit_probabilities = 1 / (
            1 + np.exp(-compute_logit_terms(ngrams, *model).sum(axis=2))
        )
        assert bit_probabilities.prod(axis=1).sum() == pytest.approx(1, abs=1e-5)


def test_code_lengths_match_bitwise_reference_coder(model):
    def compute_reference_length(text):
        terms = compute_logit_terms(encode_reference_ngrams(text), *model).astype(float)
        total_bits = 0.0
        gains = np.ones(terms.shape[2])
        gradient = 0
        for bit_count, inputs in enumerate(terms.reshape(-1, len(gains)), start=1):
            probability = 1 / (
                1
                + math.exp(
                    -np.clip(
                        inputs @ gains,
                        -context_mixing.MAX_LOGIT,
                        context_mixing.MAX_LOGIT,
                    )
                )
            )
            total_bits = total_bits - math.log2(probability)
            gradient = gradient + (1 - probability) * inputs
            if bit_count % (8 * context_mixing.BLOCK_BYTES) == 0:
                max_step = context_mixing.MAX_GAIN_STEP
                gains = gains + np.clip(
                    context_mixing.GAIN_RATE * gradient, -max_step, max_step
                )
                gradient = 0
        return total_bits

    texts = [
        "",
        "é😀",
        "q" * 700,
        generate_text(500, 200),
        *(generate_text(length, 60)[:length] for length in range(90, 135)),
    ]
    assert compute_code_lengths(TextBatch.of(pa.array(texts)), *model) == pytest.approx(
        list(map(compute_reference_length, texts)), rel=1e-4
    )


def test_training_and_adaptation_reduce_code_length(model, monkeypatch):
    unseen_batch = TextBatch.of(
        pa.array([generate_text(999, 2000), generate_text(999, 2000)[::-1]])
    )
    adapted_lengths = compute_code_lengths(unseen_batch, *model)
    monkeypatch.setattr(context_mixing, "GAIN_RATE", 0)
    frozen_lengths = compute_code_lengths(unseen_batch, *model)
    assert (
        frozen_lengths[0]
        < compute_code_lengths(unseen_batch, model[0], Mixer.untrained())[0]
    )
    assert 2 * adapted_lengths[0] < adapted_lengths[1] < 0.9 * frozen_lengths[1]


def test_held_out_documents_do_not_leak_into_training(spark):
    rows = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(40)]
    shuffled_text = "".join(random.Random(0).sample(generate_text(50, 100), 400))
    scores_before = dict(
        score_documents(documents(spark, rows), F.col("doc_id") >= 30)
        .select("doc_id", "score")
        .collect()
    )
    docs_df = documents(
        spark,
        [*rows, (50, generate_text(50, 100)[:400]), (51, shuffled_text)],
        partitions=5,
    )
    scores_after = dict(
        score_documents(docs_df, F.col("doc_id") >= 30)
        .select("doc_id", "score")
        .collect()
    )
    assert scores_after.pop(51) < 2 * scores_after.pop(50) < 0
    assert scores_after == pytest.approx(scores_before, rel=1e-6)


@pytest.mark.parametrize("frequent_word_bytes", [0, 2000])
def test_edge_case_rows_with_small_or_zero_frequent_word_budget(
    spark, frequent_word_bytes
):
    scores_df = score_documents(
        documents(spark, make_edge_case_rows()),
        F.col("doc_id") % 2 == 1,
        18,
        frequent_word_bytes,
    )
    assert_same_rows(
        scores_df.select(BASE_COLUMNS),
        compute_unigram_scores(
            make_edge_case_rows(), lambda doc_id: doc_id is None or doc_id % 2 == 1
        ),
    )
    assert all(
        -math.inf < row.score < 0 < row.bits_per_byte for row in scores_df.collect()
    )


def test_empty_input_and_empty_training_set(spark):
    assert score_documents(documents(spark, []), F.lit(False)).count() == 0
    row = score_documents(documents(spark, [(1, "two words")]), F.lit(True)).first()
    assert (
        row.n_tokens,
        row.n_known,
        row.train_tokens,
        row.base_score,
        row.bits_per_byte,
    ) == (3, 0, 0, 0, 8)


def test_job_matches_unigram_reference_and_compresses_held_out_text(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    scores_df = jobs.language_model_scores(spark, sample_dir)
    assert_same_rows(
        scores_df.select(BASE_COLUMNS),
        compute_unigram_scores(
            rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0
        ),
    )
    assert scores_df.filter("held_out").agg(F.median("bits_per_byte")).first()[0] < 2.5
