"""A byte-level context-mixing language model that combines bit predictors in the logistic domain (after Mahoney, 2005).

A text is encoded as its UTF-8 bytes plus an end byte, and each byte as eight binary decisions. One predictor per
context order looks up how often each bit value followed its hashed context. The predictors' logits are summed using a
weight set that a *gate* selects by bit position and context confidence. An adaptive probability map (APM) then refines
the sum. During scoring, a gain on each of these terms is updated online. The gains are reset for every text, so a
text's score does not depend on the other texts being scored.

A byte's prediction depends only on its *n-gram*: the byte and the four preceding bytes, packed into one integer.
Bit-level predictions are therefore computed once per distinct n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starloom.llm.learning import sigmoid
from starloom.llm.text_arrays import (
    GOLDEN_RATIO_64,
    TextBatch,
    lengths_to_bounds,
    sliding_uint64,
    mix64,
    concat_ranges,
)

END_BYTE = 0xFF
MAX_ORDER = 4
BLOCK_BYTES = 128
GAIN_RATE, MAX_GAIN_STEP = 0.002, 0.1
MAX_LOGIT = 10.0

_ORDERS = np.arange(MAX_ORDER + 1, dtype=np.uint64)
_PRIOR_COUNT = 0.4
_CONFIDENCE_LEVELS = 20
_MAP_BUCKETS = 24
_NGRAMS_PER_STEP = 128
_NGRAMS_PER_CHUNK = 4096
_MIXER_LEARNING_RATE = 0.05


def extract_ngrams(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the n-gram index of every byte, including each text's end byte.

    The end byte never occurs in UTF-8, so it also serves as left padding for each text.
    """
    padded = np.insert(texts.data, np.repeat(texts.bounds, MAX_ORDER), END_BYTE)
    is_ngram = np.ones(len(padded) - MAX_ORDER, bool)
    is_ngram[
        lengths_to_bounds(texts.lengths + MAX_ORDER)[1:, None] - np.arange(1, MAX_ORDER)
    ] = False
    ngrams = sliding_uint64(padded.tobytes())[: len(is_ngram)][is_ngram]
    ngrams &= np.uint64(256 ** (MAX_ORDER + 1) - 1)
    encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def compute_counter_indices(ngrams: np.ndarray, table_bits: int) -> np.ndarray:
    """Return the observed bit value's counter index per n-gram, bit and order. ``index ^ 1`` counts the opposite value."""
    target_byte, prefix = np.divmod(ngrams, 256**MAX_ORDER)
    contexts = prefix.astype(np.uint64)[:, None] >> (np.uint64(8) * _ORDERS[::-1])
    base_indices = (
        mix64(contexts + _ORDERS * GOLDEN_RATIO_64) >> np.uint64(65 - table_bits)
    ).astype(np.int32) * 2
    bit_prefixes = ((target_byte[:, None] + 256) >> np.arange(7, -1, -1)).astype(
        np.int32
    )
    return (base_indices[:, None, :] + bit_prefixes[:, :, None]) & (2**table_bits - 1)


@dataclass(frozen=True)
class Mixer:
    """Mixer parameters: ``weights`` indexed by gate and order, and APM ``refinements`` by confidence and mixed logit."""

    weights: np.ndarray
    refinements: np.ndarray

    @classmethod
    def untrained(cls) -> Mixer:
        initial_weights = 2.0**_ORDERS / np.sum(2.0**_ORDERS)
        return cls(
            np.tile(initial_weights, (_CONFIDENCE_LEVELS * 8, 1)),
            np.zeros(_CONFIDENCE_LEVELS * _MAP_BUCKETS),
        )

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> Mixer:
        weights, refinements = np.split(
            vector.astype(np.float32), [-_CONFIDENCE_LEVELS * _MAP_BUCKETS]
        )
        return cls(weights.reshape(-1, len(_ORDERS)), refinements)

    def to_vector(self) -> np.ndarray:
        return np.append(self.weights, self.refinements)


@dataclass(frozen=True)
class _Prediction:
    """Forward pass results per n-gram and bit: the predictors' logits for the observed bit (``votes``), the selected
    ``gate`` and APM ``cell``, the bit's ``sign``, and the weighted logits followed by the APM refinement (``terms``).
    """

    votes: np.ndarray
    gate: np.ndarray
    cell: np.ndarray
    sign: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, counts: np.ndarray, mixer: Mixer, leave_out: int = 0
    ) -> _Prediction:
        counter_indices = compute_counter_indices(ngrams, len(counts).bit_length() - 1)
        observed_counts = counts[counter_indices] - leave_out
        opposite_counts = counts[counter_indices ^ 1]
        logits = np.log(
            (observed_counts + _PRIOR_COUNT) / (opposite_counts + _PRIOR_COUNT)
        )
        context_counts = observed_counts + opposite_counts
        num_seen_orders = sum(
            (context_counts[..., order] > 0).astype(np.int32)
            for order in range(MAX_ORDER)
        )
        confidence = np.minimum(
            num_seen_orders + np.frexp(context_counts[..., MAX_ORDER])[1],
            _CONFIDENCE_LEVELS - 1,
        )
        gate = confidence * 8 + np.arange(8)
        sign = (counter_indices[..., 0] & 1) * 2 - 1

        weighted_logits = logits * mixer.weights.take(gate, axis=0)
        mixed_logit = np.einsum("gbo->gb", weighted_logits) * sign
        cell = confidence * _MAP_BUCKETS + np.clip(
            mixed_logit + _MAP_BUCKETS / 2, 0, _MAP_BUCKETS - 1
        ).astype(np.int32)
        terms = np.concatenate(
            [weighted_logits, (mixer.refinements[cell] * sign)[..., None]],
            axis=2,
            dtype=np.float32,
        )
        return cls(logits, gate, cell, sign, terms)


def compute_logit_terms(
    ngrams: np.ndarray, counts: np.ndarray, mixer: Mixer
) -> np.ndarray:
    """Return, per n-gram and bit, the terms that sum to the bit's logit before any per-text adaptation."""
    chunks = np.array_split(ngrams, len(ngrams) // _NGRAMS_PER_CHUNK + 1)
    return np.concatenate(
        [_Prediction.of(chunk, counts, mixer).terms for chunk in chunks]
    )


def train_mixer(
    ngrams: np.ndarray, occurrences: np.ndarray, counts: np.ndarray
) -> Mixer:
    """Train the mixer with one online AdaGrad pass over n-grams that are already included in ``counts``.

    Predictions use leave-one-out counts; otherwise the longest context would always appear to be correct.
    """
    mixer = Mixer.untrained()
    accumulators = [
        np.full_like(param, 1e-3) for param in (mixer.weights, mixer.refinements)
    ]
    shuffled_indices = np.argsort(mix64(ngrams.astype(np.uint64)))
    for batch in np.array_split(
        shuffled_indices, len(shuffled_indices) // _NGRAMS_PER_STEP + 1
    ):
        prediction = _Prediction.of(ngrams[batch], counts, mixer, leave_out=1)
        errors = sigmoid(-prediction.terms.sum(axis=2)) * occurrences[batch, None]
        weight_grads = (
            prediction.gate[..., None] * len(_ORDERS) + np.arange(len(_ORDERS)),
            errors[..., None] * prediction.votes,
        )
        apm_grads = prediction.cell, errors * prediction.sign
        for param, accumulator, (indices, values) in zip(
            (mixer.weights, mixer.refinements), accumulators, (weight_grads, apm_grads)
        ):
            gradient = np.bincount(indices.ravel(), values.ravel(), param.size).reshape(
                param.shape
            )
            accumulator += gradient**2
            param += _MIXER_LEARNING_RATE * gradient / np.sqrt(accumulator)
    return mixer


def compute_code_lengths(
    texts: TextBatch, counts: np.ndarray, mixer: Mixer
) -> np.ndarray:
    """Return the code length of each text in bits, including its end byte.

    Texts are processed block by block, vectorized across texts. Each block is coded with the gains learned from the
    preceding blocks of the same text.
    """
    ngrams, ngram_indices = extract_ngrams(texts)
    terms = np.zeros((len(_ORDERS) + 1, len(ngrams) + 1, 8), np.float32)
    terms[:, :-1] = compute_logit_terms(ngrams, counts, mixer).transpose(2, 0, 1)
    lengths = texts.lengths + 1
    num_blocks = -(-lengths // BLOCK_BYTES)
    # The padding in a text's last block has all-zero terms, so it costs exactly eight bits per byte.
    padding = num_blocks * BLOCK_BYTES - lengths
    ngram_indices = np.insert(
        ngram_indices, np.repeat(lengths_to_bounds(lengths)[1:], padding), len(ngrams)
    ).reshape(-1, BLOCK_BYTES)

    text_indices = np.repeat(np.arange(len(texts)), num_blocks)
    block_positions = concat_ranges(0, num_blocks)
    block_order = np.argsort(block_positions, kind="stable")
    batch_starts = np.union1d(
        lengths_to_bounds(np.bincount(block_positions))[:-1],
        np.arange(0, len(block_positions), _NGRAMS_PER_CHUNK // BLOCK_BYTES),
    )
    code_lengths = -8.0 * padding
    gains = np.ones((len(texts), 1, len(terms)), np.float32)
    for batch in np.split(block_order, batch_starts[1:]):
        batch_text_indices = text_indices[batch]
        inputs = (
            terms.take(ngram_indices[batch], axis=1)
            .reshape(len(terms), len(batch), -1)
            .transpose(1, 0, 2)
        )
        odds_against = np.exp(
            np.clip(-gains[batch_text_indices] @ inputs, -MAX_LOGIT, MAX_LOGIT)
        )
        inverse_probs = 1 + odds_against
        code_lengths[batch_text_indices] += np.log2(
            inverse_probs.reshape(len(batch), 8, -1).prod(axis=1)
        ).sum(axis=1, dtype=np.float64)
        gradient = (odds_against / inverse_probs) @ inputs.transpose(0, 2, 1)
        gains[batch_text_indices] += np.clip(
            GAIN_RATE * gradient, -MAX_GAIN_STEP, MAX_GAIN_STEP
        )
    return code_lengths
