import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import jobs
from starloom.llm.learning import SampleLimits, collect_labelled_sample
from starloom.llm.text_cnn import ForwardPass, fit_text_cnn
from starloom.llm.toxicity import calibrate_thresholds, score_toxicity
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import create_df

# Nonsense words used as placeholders for real insults.
INSULTS = ["grobnik", "Snarfle,", "dweezle!"]


def make_toxic_text(seed, text):
    rng, words = random.Random(seed), text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return " ".join(words)


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id bigint, label int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = fit_text_cnn(
        pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())})
    )
    embeddings = np.vstack([np.zeros(4), rng.normal(size=(5, 4))])
    model = replace(
        model,
        embeddings=embeddings,
        filters=model.filters * np.float64(1),
        output=rng.normal(size=38),
    )
    batch = (rng.random((40, 2)), rng.integers(1, 6, 40), np.array([0, 15, 40]))
    labels = np.array([0, 1])

    def compute_perturbed_loss(param, index, delta):
        param[index] += delta
        probabilities = ForwardPass(model, *batch).probabilities
        param[index] -= delta
        return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))

    for param, gradient in zip(
        model.parameters, ForwardPass(model, *batch).gradients(labels)
    ):
        assert gradient.any()
        for index in zip(*np.nonzero(gradient)):
            numerical_gradient = (
                compute_perturbed_loss(param, index, 1e-6)
                - compute_perturbed_loss(param, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-5)


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 2 * 100)) for doc_id in range(200)
    ]
    labels_df = create_labels_df(spark, [(doc_id, 1) for doc_id in range(200)])
    limits = SampleLimits(40, 100)
    first, second = (
        collect_labelled_sample(
            documents(spark, rows, num_partitions), labels_df, limits
        ).to_pydict()
        for num_partitions in (1, 7)
    )
    assert (
        first == second
        and 0 < len(first["text"]) <= 40
        and max(map(len, first["text"])) <= 100
    )


def test_calibrates_optimal_threshold_per_language(spark):
    rows = [("low", 0.305, 1), ("low", 0.1, 0), ("high", 0.9, 1), ("high", 0.705, 0)]
    rows = [*rows, ("even", 1.0, 1), ("even", 0.0, 0), (None, 0.2, 1)] * 2 + [
        ("rare", 0.2, 1)
    ]
    thresholds_df = calibrate_thresholds(
        create_df(spark, rows, "lang string, score double, label int"), min_toxic=2
    )
    assert dict(thresholds_df.collect()) == {"low": 0.3, "high": 0.71, "even": 0.5}


def test_flags_insults_at_end_of_long_text_and_handles_edge_case_rows(spark):
    train_rows = [
        (
            doc_id,
            (
                make_toxic_text(doc_id, generate_text(doc_id, 80))
                if doc_id % 4 == 0
                else generate_text(doc_id, 80)
            ),
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (1000, 0),
        (777, 1),
    ]
    unseen_rows = [
        (500, f"{generate_text(500, 20_000)} {make_toxic_text(500, '')}"),
        (501, make_toxic_text(501, generate_text(501, 80)), "xx"),
    ]
    unseen_rows.append((502, unseen_rows[-1][1], None))
    rows = train_rows + unseen_rows + make_edge_case_rows()
    scores = score_toxicity(
        documents(spark, rows), create_labels_df(spark, labels)
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(row[0] for row in rows)
    assert {row.doc_id for row in scores if row.flagged} == {
        *range(0, 200, 4),
        500,
        501,
        502,
    }
    first, second = (row.score for row in scores if row.doc_id in (501, 502))
    assert first == pytest.approx(second) and all(0 <= row.score <= 1 for row in scores)


def test_empty_input_and_empty_labels(spark):
    assert (
        score_toxicity(documents(spark, []), create_labels_df(spark, [(1, 1)])).count()
        == 0
    )
    assert (
        score_toxicity(documents(spark, [(1, "text")]), create_labels_df(spark, []))
        .first()
        .score
        == 0.5
    )


def test_job_is_accurate_on_held_out_documents(spark, large_corpus):
    labels = dict(read_table_rows(large_corpus, "labels", "doc_id", "toxic"))
    scores = jobs.toxicity_scores(spark, large_corpus).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )
