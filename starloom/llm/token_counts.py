"""Token counting for a unigram tokenizer (Kudo, 2018) that segments each distinct word only once per chunk.

Each task builds a trie of the distinct pre-tokens in a chunk of texts. The Viterbi score of a prefix depends only on
that prefix, so it is computed once per trie node, level by level. The terminal node of a pre-token holds its token
count, and a document's count is a sum of lookups. No shuffle is required.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text_arrays import (
    TextBatch,
    lengths_to_bounds,
    run_start_mask,
    split_batches,
    concat_ranges,
    segment_sums,
)

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}".encode()
MAX_PRETOKEN_BYTES = 256

_CHUNK_BYTES = 4 * 1024 * 1024
_FALLBACK_PENALTY = 10.0
# A path cost packs the negative log probability in millionths (high bits) and the token count (low bits) into one
# integer. This keeps sums exact and breaks ties between equally likely segmentations in favor of fewer tokens.
_COST_SCALE = 1_000_000
_COUNT_RANGE = 1024
_COUNT_SCHEMA = "doc_id bigint, n_bytes bigint, n_pretokens bigint, n_tokens bigint, log_probability double"


def read_piece_scores(model_file: str) -> dict[bytes, float]:
    """Read the natural log probability of each normal piece in a SentencePiece model.

    Unigram models store these directly. BPE models store integer merge ranks, which are converted to probabilities
    using Zipf's law. The resulting counts are those of a unigram tokenizer with the same vocabulary, not of BPE itself.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores = {
        model.id_to_piece(piece_id).encode(): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
            or model.is_unused(piece_id)
        )
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    normalizer = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * normalizer)
        for rank, piece in enumerate(ranked_pieces, start=1)
    }


def count_tokens(docs: DataFrame, piece_scores: Mapping[bytes, float]) -> DataFrame:
    """Count the tokens in the most likely segmentation of each document, preferring fewer tokens on ties.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_pretokens``, ``n_tokens`` and ``log_probability``.

    A pre-token is :data:`WORD_BOUNDARY_MARKER` followed by a word delimited by ASCII whitespace. Words longer than
    :data:`MAX_PRETOKEN_BYTES` are split into several pre-tokens. An out-of-vocabulary byte falls back to a single-byte
    token that is less likely than any piece.

    Null and empty texts have a count of 0, and long texts are not truncated. Ids are passed through, even if null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        partial(_generate_count_rows, _VocabularyTrie.of(piece_scores)), _COUNT_SCHEMA
    )


@dataclass(frozen=True)
class _VocabularyTrie:
    """An array-backed trie of the vocabulary. Each state is a piece prefix, and edge ``i`` leads to state ``i + 1``."""

    edges: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(cls, scores: Mapping[bytes, float]) -> _VocabularyTrie:
        fallback_score = min(scores.values(), default=0.0) - _FALLBACK_PENALTY
        scores = {bytes([byte]): fallback_score for byte in range(256)} | dict(scores)
        prefixes = sorted(
            {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        )
        state_by_prefix = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        costs = np.full(len(state_by_prefix), 2**61)
        for piece, score in scores.items():
            costs[state_by_prefix[piece]] = (
                round(-score * _COST_SCALE) * _COUNT_RANGE + 1
            )
        return cls(
            np.array(
                [
                    state_by_prefix[prefix[:-1]] * 256 + prefix[-1]
                    for prefix in state_by_prefix
                    if prefix
                ]
            ),
            costs,
        )

    def follow(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one byte, returning 0 where no transition exists."""
        edge_keys = states * 256 + next_bytes
        edge_ids = np.searchsorted(self.edges, edge_keys)
        return np.where(
            self.edges.take(edge_ids, mode="clip") == edge_keys, edge_ids + 1, 0
        )


def _compute_viterbi_costs(pieces: _VocabularyTrie, pretokens: TextBatch) -> np.ndarray:
    """Return the cost of the best path to each pre-token's terminal trie node. The pre-tokens must be sorted.

    Each node inherits its parent's partial matches: the pieces that start at an ancestor, along with the best cost up
    to that ancestor.
    """
    data, lengths = pretokens.data, pretokens.lengths
    terminal_costs = np.zeros(len(pretokens), np.int64)
    active = np.arange(len(pretokens))
    node_ids = np.zeros(len(pretokens), np.int64)
    states = np.zeros(1, np.int64)
    prefix_costs = np.zeros(1, np.int64)
    match_bounds = np.array([0, 1])
    for depth in range(lengths.max(initial=0)):
        edge_keys = node_ids * 256 + data[pretokens.bounds[active] + depth]
        is_new_node = run_start_mask(edge_keys)
        node_ids = np.cumsum(is_new_node) - 1
        parents, last_bytes = np.divmod(edge_keys[is_new_node], 256)

        match_counts = np.diff(match_bounds)[parents]
        parent_matches = concat_ranges(match_bounds[parents], match_counts)
        bounds = lengths_to_bounds(match_counts)
        states = pieces.follow(
            states[parent_matches], np.repeat(last_bytes, match_counts)
        )
        prefix_costs = prefix_costs[parent_matches]
        best_costs = np.minimum.reduceat(
            prefix_costs + pieces.costs[states], bounds[:-1]
        )

        has_transition = states > 0
        bounds = lengths_to_bounds(has_transition)[bounds]
        states = np.insert(states[has_transition], bounds[1:], 0)
        prefix_costs = np.insert(prefix_costs[has_transition], bounds[1:], best_costs)
        match_bounds = bounds + np.arange(len(bounds))

        is_terminal = lengths[active] == depth + 1
        terminal_costs[active[is_terminal]] = best_costs[node_ids[is_terminal]]
        active = active[~is_terminal]
        node_ids = node_ids[~is_terminal]
    return terminal_costs


def _generate_count_rows(
    pieces: _VocabularyTrie, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _CHUNK_BYTES):
        texts = TextBatch.of(batch["text"])
        words = texts.words().cut(MAX_PRETOKEN_BYTES)
        distinct_words, word_ids = words.distinct()
        order = pc.sort_indices(distinct_words).to_numpy()
        pretokens = TextBatch.of(
            pc.binary_join_element_wise(
                WORD_BOUNDARY_MARKER, distinct_words.take(order), b""
            )
        )
        costs = np.empty(len(order), np.int64)
        costs[order] = _compute_viterbi_costs(pieces, pretokens)
        neg_log_probs, token_counts = np.divmod(costs, _COUNT_RANGE)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.lengths,
                "n_pretokens": np.diff(words.bounds),
                "n_tokens": segment_sums(token_counts[word_ids], words.bounds),
                "log_probability": -segment_sums(neg_log_probs[word_ids], words.bounds)
                / _COST_SCALE,
            }
        )
