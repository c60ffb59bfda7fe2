"""A NumPy convolutional text classifier over hashed words, based on Kim (2014).

Each word embedding has two channels. The static channel holds evidence scores for how strongly the word and its prefix
are associated with positive texts. Without it, max pooling trained on a small sample rarely finds the few predictive
words among thousands. The learned channel covers only words frequent enough not to identify individual texts. Filters
of several widths are convolved over the embeddings, followed by k-max pooling (Kalchbrenner et al., 2014) and a
logistic output layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starloom.llm.learning import Adam, sigmoid
from starloom.llm.text_arrays import (
    Spans,
    TextBatch,
    lengths_to_bounds,
    split_batches,
    bounds_to_segment_ids,
    concat_ranges,
)

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
TOP_K_ACTIVATIONS = 3

_HASH_BUCKETS = 2**19
_STEM_BYTES = 6
_EMBEDDING_DIM = 4
_MIN_EMBEDDING_DOC_FREQ = 30
# Priors: the positive rate of texts that contain a predictive word, and the number of words per predictive word.
_TELLING_SHARE, _WORDS_PER_TELLING = 0.9, 1000
_STEPS, _TEXTS_PER_STEP = 600, 24
_RATE = 0.02
_EMBEDDING_RATE = 0.0003
_DECAY = 1e-4
_WORD_BYTE_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


@dataclass(frozen=True)
class HashedWords:
    """Two hash ``buckets`` per word (the full word and its stem), with the word offsets of each text in ``bounds``."""

    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> HashedWords:
        texts = TextBatch.of(column).lowered()
        words = texts.runs(texts.marked(_WORD_BYTE_TABLE))
        stems = Spans(
            texts, words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)
        )
        hashes = np.column_stack([words.hashes(), stems.hashes()]) & np.uint64(
            _HASH_BUCKETS - 1
        )
        return cls(
            hashes.astype(np.int32) + np.array([0, _HASH_BUCKETS], np.int32),
            words.bounds,
        )


@dataclass(frozen=True)
class TextCnn:
    """Weights of the text classifier.

    Attributes:
        evidence: Static evidence score of each hash bucket.
        rows: Index into ``embeddings`` for each word hash bucket.
        embeddings: Learned embedding table.
        filters: Convolution weights indexed by (offset, filter, dimension), zero beyond each filter's width.
        biases: Bias of each filter.
        output: Output layer weights for the pooled activations, the text length and an intercept.
    """

    evidence: np.ndarray
    rows: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        words = HashedWords.of(column)
        return ForwardPass(
            self,
            self.evidence[words.buckets],
            self.rows[words.buckets[:, 0]],
            words.bounds,
        ).probabilities

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, self.filters, self.biases, self.output]


def _filter_width_mask() -> np.ndarray:
    return (
        np.arange(max(FILTER_WIDTHS))[:, None]
        < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    )[..., None]


class ForwardPass:
    """A forward pass over a batch of texts that caches the intermediate values needed for backpropagation."""

    def __init__(
        self,
        model: TextCnn,
        evidence: np.ndarray,
        embedding_ids: np.ndarray,
        bounds: np.ndarray,
    ):
        # Zero-pad each text so that filters never overlap the next one and empty texts still have activations to pool.
        max_offset = max(FILTER_WIDTHS) - 1
        lengths = np.diff(bounds)
        padded_bounds = lengths_to_bounds(lengths + TOP_K_ACTIVATIONS + max_offset)
        word_positions = concat_ranges(padded_bounds[:-1], lengths)
        self._model = model
        self._rows = np.zeros(padded_bounds[-1], np.int32)
        self._rows[word_positions] = embedding_ids
        self._inputs = np.zeros(
            (padded_bounds[-1], model.filters.shape[2]), model.filters.dtype
        )
        self._inputs[word_positions] = np.hstack(
            [evidence, model.embeddings.take(embedding_ids, axis=0)]
        )

        num_windows = padded_bounds[-1] - max_offset
        activations = sum(
            weights @ self._inputs[offset : offset + num_windows].T
            for offset, weights in enumerate(model.filters)
        )
        top_k_positions = np.array(
            [
                start
                + activations[:, start : end - max_offset].argpartition(
                    -TOP_K_ACTIVATIONS
                )[:, -TOP_K_ACTIVATIONS:]
                for start, end in pairwise(padded_bounds.tolist())
            ]
        )
        filter_ids = np.arange(len(activations))[:, None]
        self._largest = np.take_along_axis(
            top_k_positions, activations[filter_ids, top_k_positions].argsort(), axis=2
        )
        self._pooled = np.maximum(
            activations[filter_ids, self._largest] + model.biases[:, None], 0
        )
        self._features = np.column_stack(
            [
                self._pooled.reshape(len(lengths), -1),
                np.log1p(lengths) / 4,
                np.ones(len(lengths)),
            ]
        )
        self.probabilities = sigmoid(self._features @ model.output)

    def gradients(self, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each model parameter."""
        model = self._model
        logit_grad = (self.probabilities - labels) / len(labels)
        pooled_grad = (
            logit_grad[:, None, None]
            * model.output[:-2].reshape(-1, TOP_K_ACTIVATIONS)
            * (self._pooled > 0)
        )
        input_positions = self._largest[..., None] + np.arange(max(FILTER_WIDTHS))
        embedding_grad = np.zeros_like(model.embeddings)
        learned_channel_weights = model.filters[..., -embedding_grad.shape[1] :]
        np.add.at(
            embedding_grad,
            self._rows[input_positions],
            np.einsum("tfk,ofd->tfkod", pooled_grad, learned_channel_weights),
        )
        embedding_grad[0] = 0
        filter_grad = (
            np.einsum("tfk,tfkod->ofd", pooled_grad, self._inputs[input_positions])
            * _filter_width_mask()
        )
        return [
            embedding_grad,
            filter_grad,
            pooled_grad.sum(axis=(0, 2)),
            logit_grad @ self._features,
        ]


def fit_text_cnn(sample: pa.Table, seed: int = 0) -> TextCnn:
    """Train on a table with ``text`` and ``label`` columns. If the table is empty, the model scores every text 0.5."""
    hashed_batches = [
        HashedWords.of(batch["text"])
        for batch in split_batches(sample.to_batches(), 1024 * 1024)
    ]
    labels = sample["label"].to_numpy()
    neg_doc_freq, pos_doc_freq = _count_document_frequencies(hashed_batches, labels)
    base_rate = min(
        (pos_doc_freq.sum() + 1) / (pos_doc_freq.sum() + neg_doc_freq.sum() + 2),
        _TELLING_SHARE,
    )

    def compute_evidence(pos_counts: np.ndarray, neg_counts: np.ndarray) -> np.ndarray:
        pos_weight = np.log(_TELLING_SHARE / base_rate)
        neg_weight = np.log((1 - base_rate) / (1 - _TELLING_SHARE))
        return sigmoid(
            (
                pos_counts * pos_weight
                - neg_counts * neg_weight
                - np.log(_WORDS_PER_TELLING)
            )
            / 3
        ).astype(np.float32)

    rng = np.random.default_rng(seed)
    has_embedding = (pos_doc_freq + neg_doc_freq)[
        :_HASH_BUCKETS
    ] >= _MIN_EMBEDDING_DOC_FREQ
    model = _init_model(
        compute_evidence(pos_doc_freq, neg_doc_freq),
        (np.cumsum(has_embedding) * has_embedding).astype(np.int32),
        rng,
    )
    if not hashed_batches:
        return model

    buckets = np.concatenate([words.buckets for words in hashed_batches])
    lengths = np.concatenate([np.diff(words.bounds) for words in hashed_batches])
    starts = lengths_to_bounds(lengths)
    optimizer = Adam(model.parameters, [_EMBEDDING_RATE, _RATE, _RATE, _RATE])
    for step, text_ids in enumerate(
        rng.integers(len(labels), size=(_STEPS, _TEXTS_PER_STEP))
    ):
        batch_buckets = buckets[concat_ranges(starts[text_ids], lengths[text_ids])]
        word_labels = np.repeat(labels[text_ids], lengths[text_ids])[:, None]
        # Leave-one-out: exclude each text's own label from its evidence to avoid target leakage and match inference.
        loo_evidence = compute_evidence(
            pos_doc_freq[batch_buckets] - word_labels,
            neg_doc_freq[batch_buckets] - (1 - word_labels),
        )
        gradients = ForwardPass(
            model,
            loo_evidence,
            model.rows[batch_buckets[:, 0]],
            lengths_to_bounds(lengths[text_ids]),
        ).gradients(labels[text_ids])
        regularized_gradients = [
            gradient + _DECAY * param
            for gradient, param in zip(gradients, model.parameters)
        ]
        optimizer.descend(regularized_gradients, pace=min(1, 2 - 2 * step / _STEPS))
    return model


def _count_document_frequencies(
    hashed_batches: Sequence[HashedWords], labels: np.ndarray
) -> np.ndarray:
    """Return the document frequency of each hash bucket, with one row per label (0 and 1)."""
    counts = np.zeros((2, 2 * _HASH_BUCKETS), np.int32)
    text_offset = 0
    for words in hashed_batches:
        pairs = np.unique_counts(
            (text_offset + bounds_to_segment_ids(words.bounds))[:, None]
            * 2
            * _HASH_BUCKETS
            + words.buckets
        ).values
        text_ids, buckets = np.divmod(pairs, 2 * _HASH_BUCKETS)
        np.add.at(counts, (labels[text_ids], buckets), 1)
        text_offset += len(words.bounds) - 1
    return counts


def _init_model(
    evidence: np.ndarray, embedding_ids: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    num_filters = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
    embeddings = rng.normal(0, 0.01, (embedding_ids.max() + 1, _EMBEDDING_DIM)).astype(
        np.float32
    )
    embeddings[0] = 0
    filters = rng.normal(
        0, 0.1, (max(FILTER_WIDTHS), num_filters, 2 + _EMBEDDING_DIM)
    ).astype(np.float32)
    filters[0, :, :2] = rng.uniform(0, 1, (num_filters, 2))
    biases = -rng.uniform(0, 0.5, num_filters) * filters[0, :, :2].sum(axis=1)
    return TextCnn(
        evidence,
        embedding_ids,
        embeddings,
        filters * _filter_width_mask(),
        biases,
        np.zeros(num_filters * TOP_K_ACTIVATIONS + 2),
    )
