import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import jobs
from starloom.llm.suffix_dedup import remove_repeated_passages
from starloom.llm.suffix_sort import build_lcp_array, build_suffix_array
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

BYTE_RUNS_STRATEGY = st.lists(
    st.tuples(st.sampled_from(b"\x00\x01ab\xff"), st.integers(1, 14)), max_size=14
)


@settings(max_examples=300, deadline=None)
@given(BYTE_RUNS_STRATEGY, st.integers(1, 4), st.binary(max_size=6))
def test_suffix_and_lcp_arrays_match_naive_sort(runs, copies, tail):
    data = b"".join(bytes([byte]) * length for byte, length in runs) * copies + tail
    expected_suffixes = sorted(range(len(data)), key=lambda start: data[start:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected_suffixes
    expected_lcp = [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *expected_suffixes], expected_suffixes)
    ]
    assert build_lcp_array(data, suffix_array).tolist() == expected_lcp


def brute_force_substring_dedup(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if substring_counts[text[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        removed_runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), deduplicated, tuple(
            (run[0], len(run)) for run in removed_runs
        )


def assert_matches_brute_force(spark, rows, min_length, **options):
    actual = remove_repeated_passages(
        documents(spark, rows), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, bytes(row.kept), tuple(map(tuple, row.removed)))
        for row in actual
    ]
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, min_length))


def test_duplicate_must_reach_min_length_within_one_document(spark):
    passage = generate_text(1, 60)[:200]
    short_passage = generate_text(2, 60)[:199]
    rows = [
        (1, f"A{passage}B"),
        (2, f"C{passage}D"),
        (3, f"E{short_passage}F"),
        (4, f"G{short_passage}H"),
        (5, passage[:100]),
    ]
    rows += [(6, passage[100:]), (7, "ab" * 101), (8, "cd" * 100 + "c")]
    actual = {
        row.doc_id: row.kept.decode()
        for row in remove_repeated_passages(documents(spark, rows, 1)).collect()
    }
    assert actual == dict(rows) | {1: "AB", 2: "CD", 7: ""}


@pytest.mark.parametrize("length", [8, 13])
def test_dense_overlapping_duplicates(spark, length):
    rng = random.Random(length)
    alphabet = "aé" if length > 8 else "abc"
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(60))))
        for doc_id in range(90)
    ]
    assert_matches_brute_force(spark, rows, length, block_bytes=400)


def test_deduplicates_passage_in_many_contexts_across_blocks(spark):
    passage = generate_text(0, 12)
    rows = [
        (
            doc_id,
            generate_text(doc_id, 9)
            + passage[doc_id % 25 :]
            + generate_text(-doc_id - 1, 9),
        )
        for doc_id in range(1, 300)
    ]
    assert_matches_brute_force(spark, rows, 50, block_bytes=1000)


def test_edge_case_rows(spark):
    assert_matches_brute_force(spark, make_edge_case_rows(), 200)


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_job_hashes_deduplicated_text(spark, small_corpus):
    expected = {
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, deduplicated, spans in brute_force_substring_dedup(
            read_table_rows(small_corpus, "documents", "doc_id", "text"), 200
        )
    }
    assert (
        set(map(tuple, jobs.repeated_passages(spark, small_corpus).collect()))
        == expected
    )
