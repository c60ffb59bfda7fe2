from collections import Counter
from functools import cache

import pytest
import sentencepiece

from starloom.llm import jobs
from starloom.llm.corpus import tokenizer_path
from starloom.llm.token_counts import (
    MAX_PRETOKEN_BYTES,
    WORD_BOUNDARY_MARKER,
    count_tokens,
    read_piece_scores,
)
from tests.llm.support import documents, make_edge_case_rows, read_table_rows


@pytest.fixture(scope="module")
def scores():
    return read_piece_scores(tokenizer_path(jobs.COUNTING_VOCABULARY))


def brute_force_token_counts(rows, piece_scores):
    fallback_score = min(piece_scores.values()) - 10

    @cache
    def find_best_path(word):
        best_paths = [(0, 0)]
        for end in range(1, len(word) + 1):
            candidates = (
                (
                    start,
                    piece_scores.get(
                        word[start:end], fallback_score if start == end - 1 else None
                    ),
                )
                for start in range(end)
            )
            best_paths.append(
                min(
                    (
                        best_paths[start][0] + round(-1e6 * score),
                        best_paths[start][1] + 1,
                    )
                    for start, score in candidates
                    if score
                )
            )
        return best_paths[-1]

    for doc_id, text in rows:
        text_bytes, chunk_size = (text or "").encode(), MAX_PRETOKEN_BYTES
        paths = [
            find_best_path(WORD_BOUNDARY_MARKER + word[start : start + chunk_size])
            for word in text_bytes.split()
            for start in range(0, len(word), chunk_size)
        ]
        yield doc_id, len(text_bytes), len(paths), sum(
            count for _, count in paths
        ), -sum(cost for cost, _ in paths) / 1e6


def test_selects_most_likely_segmentation_and_breaks_ties_by_fewest_tokens(spark):
    piece_scores = {
        WORD_BOUNDARY_MARKER: -1.0,
        b"a": -1.0,
        b"b": -1.0,
        b"ab": -2.0,
        b"abb": -9.0,
    }
    actual = count_tokens(
        documents(spark, [(1, "ab"), (2, "abb"), (3, "a z")]), piece_scores
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 2, 1, 2, -3.0),
        (2, 3, 1, 3, -4.0),
        (3, 3, 2, 4, -22.0),
    ]


def test_edge_case_rows(spark, scores):
    actual = count_tokens(documents(spark, make_edge_case_rows()), scores).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_token_counts(make_edge_case_rows(), scores)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_input_or_blank_text(spark, scores, rows):
    assert [
        row.n_tokens for row in count_tokens(documents(spark, rows), scores).collect()
    ] == [0] * len(rows)


def test_job_matches_brute_force_and_approximates_bpe_count(
    spark, small_corpus, scores
):
    rows = read_table_rows(small_corpus, "documents", "doc_id", "text")
    actual = jobs.token_counts(spark, small_corpus).collect()
    assert set(map(tuple, actual)) == set(brute_force_token_counts(rows, scores))

    bpe_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(jobs.COUNTING_VOCABULARY)
    )
    bpe_token_count = sum(
        len(bpe_tokenizer.encode(" ".join(text.split()))) for _, text in rows
    )
    assert sum(row.n_tokens for row in actual) == pytest.approx(
        bpe_token_count, rel=0.1
    )
