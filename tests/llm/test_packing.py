import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import jobs
from starloom.llm.corpus import tokenizer_path
from starloom.llm.encoding import Encoder
from starloom.llm.packing import (
    PackingRules,
    solve_subset_sum,
    pack_documents,
    plan_sequences,
)
from tests.llm.support import documents, make_edge_case_rows, read_table_rows

FRAGMENTS = [
    *"aB7 \t\n\r\v\f.,'!Σİé漢😀\x00\x1c\x85 ́ ",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path(jobs.PACKING_VOCABULARY)


@pytest.fixture(scope="module", params=[jobs.PACKING_VOCABULARY, "byte_bpe_50k.json"])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    return tokenizer, Encoder(tokenizer.to_str())


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_ids_match_tokenizer(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text_token_ids.tolist() for text_token_ids in np.split(token_ids, offsets[1:-1])
    ] == expected


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 3), max_size=5),
    st.integers(0, 90),
)
def test_subset_sum_minimizes_slack(length_counts, capacity):
    selected = solve_subset_sum(length_counts.items(), capacity)
    totals = (
        np.dot(counts, list(length_counts))
        for counts in product(*(range(count + 1) for count in length_counts.values()))
    )
    assert selected <= Counter(length_counts)
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )


def test_packs_without_splitting_where_first_fit_leaves_slack():
    sequences = plan_sequences(
        np.array([5, 4, 4, 3, 2, 2]), PackingRules(capacity=10, max_slack=0)
    )
    assert [sorted(length for _, length in sequence) for sequence in sequences] == [
        [2, 3, 5],
        [2, 4, 4],
    ]


def test_splits_documents_when_none_fits_remaining_capacity():
    sequences = plan_sequences(np.full(100, 1100), PackingRules())
    assert len(sequences) == 54
    covered_positions = sorted(
        pos
        for sequence in sequences
        for start, length in sequence
        for pos in range(start, start + length)
    )
    assert covered_positions == list(range(110_000))


def get_sequence_lengths(segments):
    lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id]
        lengths[segment.sequence_id] += segment.length
    return list(lengths.values())


def test_preserves_all_tokens_of_edge_case_rows(spark, vocabulary):
    rows = make_edge_case_rows()
    tokenizer = Tokenizer.from_file(vocabulary)
    segments = pack_documents(
        documents(spark, rows), vocabulary, PackingRules(capacity=64, pool_tokens=1)
    ).collect()
    packed_counts = Counter(
        (segment.doc_id, token)
        for segment in segments
        for token in np.frombuffer(segment.ids, "<u4").tolist()
    )
    assert packed_counts == Counter(
        (doc_id, token)
        for doc_id, text in rows
        for token in [*tokenizer.encode(text or "").ids, 1]
    )
    assert max(get_sequence_lengths(segments)) == 64


def test_empty_input(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).count() == 0


def test_job_packs_each_document_once_with_little_padding(
    spark, sample_dir, vocabulary
):
    tokenizer = Tokenizer.from_file(vocabulary)
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    segments = jobs.packed_sequences(spark, sample_dir).collect()

    packed_counts = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids = token_ids_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            np.array(
                token_ids[segment.start : segment.start + segment.length], "<u4"
            ).tobytes()
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    lengths = get_sequence_lengths(segments)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.995 * 2048
