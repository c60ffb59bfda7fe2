from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import jobs
from starloom.llm.line_crf import LineCrf, LineBatch
from starloom.llm.quality_classifier import score_quality
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import create_df


def make_spam_text(text):
    """Simulate low-quality text by uppercasing it and inserting exclamation marks."""
    return text.upper().replace(" ", "!! ")


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id bigint, label int")


def test_marginals_match_brute_force_enumeration():
    lines = LineBatch.of(
        pa.array(
            [
                generate_text(1, 30, 5),
                None,
                "one line",
                f"{make_spam_text(generate_text(2, 9, 3))}\n \n\n{generate_text(3, 8, 4)}\n",
            ]
        )
    )
    assert np.diff(lines.bounds).tolist() == [6, 0, 1, 5]
    model = LineCrf(
        np.random.default_rng(0).normal(0, 0.2, lines.inputs.shape[1]), np.array([0.8])
    )
    line_marginals, agreement_marginals = [], []
    for start, end in pairwise(np.unique(lines.bounds)):
        labellings = np.array(list(product([0, 1], repeat=end - start)))
        same_as_previous = labellings[:, 1:] == labellings[:, :-1]
        weights = np.exp(
            labellings @ lines.inputs[start:end] @ model.weights
            + model.coupling * same_as_previous.sum(axis=1)
        )
        line_marginals += list(weights @ labellings / weights.sum())
        agreement_marginals += list(weights @ same_as_previous / weights.sum())
    assert [actual.tolist() for actual in model.marginals(lines)] == [
        pytest.approx(line_marginals),
        pytest.approx(agreement_marginals),
    ]


def test_weights_line_scores_by_length_and_handles_edge_case_rows(spark):
    train_rows = [(doc_id, generate_text(doc_id, 80, 20)) for doc_id in range(150)]
    train_rows += [
        (
            doc_id,
            f"{make_spam_text(generate_text(doc_id, 60, 20))}\n{generate_text(-doc_id, 20)}",
        )
        for doc_id in range(150, 170)
    ]
    train_rows += [
        (
            doc_id,
            f"{generate_text(-doc_id, 20)}\n{make_spam_text(generate_text(doc_id, 60, 20))}",
        )
        for doc_id in range(170, 190)
    ]
    labels = [(doc_id, int(doc_id < 150)) for doc_id, _ in train_rows] + [
        (0, 0),
        (1, None),
        (None, 1),
        (1000, 0),
        (777, 1),
    ]
    mixed_lines = [
        generate_text(500, 60),
        make_spam_text(generate_text(501, 20)),
        make_spam_text(generate_text(502, 10)),
        generate_text(503, 30),
    ]
    rows = [
        *train_rows,
        (500, "\n".join(mixed_lines)),
        (501, generate_text(504, 30_000, 10)),
        *make_edge_case_rows(),
    ]

    scores = score_quality(
        documents(spark, rows), create_labels_df(spark, labels)
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    scores_by_id = {row.doc_id: row for row in scores}
    assert np.round(scores_by_id[500].line_scores).tolist() == [1, 0, 0, 1]
    assert scores_by_id[500].score == pytest.approx(
        np.average(scores_by_id[500].line_scores, weights=list(map(len, mixed_lines)))
    )
    assert len(scores_by_id[501].line_scores) == 3000 and scores_by_id[501].score > 0.9
    assert [scores_by_id[doc_id].score for doc_id in (1000, 1001, 1002)] == [0, 0, 0]
    assert all(0 <= row.score <= 1 for row in scores)


def test_empty_input_and_empty_labels(spark):
    assert (
        score_quality(documents(spark, []), create_labels_df(spark, [(1, 1)])).count()
        == 0
    )
    scores_df = score_quality(
        documents(spark, [(1, "text"), (2, None)]), create_labels_df(spark, [])
    )
    assert dict(scores_df.select("doc_id", "score").collect()) == {1: 0.5, 2: 0}


def test_job_is_accurate_on_held_out_documents(spark, large_corpus):
    labels = dict(read_table_rows(large_corpus, "labels", "doc_id", "quality"))
    scores = jobs.quality_scores(spark, large_corpus).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in scores if row.doc_id in labels
    )
    assert (
        confusion_matrix[0, 0] >= 9 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] >= 99 * confusion_matrix[1, 0]
    )
