"""A linear-chain conditional random field (Lafferty et al., 2001) that labels each line of a text as good or bad.

The score of a label sequence is the weighted sum of its good lines' features, plus a transition weight (``coupling``)
for each adjacent pair with the same label. Each line uses features of the current, previous and next line. With binary
labels, forward-backward messages are scalar log-odds, and inference is vectorised across all texts in a batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from starloom.llm.learning import Adam, sigmoid
from starloom.llm.text_arrays import (
    Spans,
    TextBatch,
    lengths_to_bounds,
    run_start_mask,
    split_batches,
    bounds_to_segment_ids,
    concat_ranges,
    segment_sums,
)

# Uppercase letters, digits, punctuation, exclamation and question marks, symbols, and non-ASCII UTF-8 lead bytes.
_BYTE_CLASSES = (
    range(65, 91),
    range(48, 58),
    b".,;:",
    b"!?",
    b"#*$%&|<>=_~^\\{}",
    range(0xC0, 0x100),
)
_CLASS_TABLES = [
    bytes(byte in byte_class for byte in range(256)) for byte_class in _BYTE_CLASSES
]
_SHORT_WORD_MAX_BYTES = 3
_STEPS, _RATE, _DECAY = 120, 0.15, 1e-4
_GOOD_LINE_THRESHOLD = 0.9


@dataclass(frozen=True)
class LineBatch:
    """The non-blank lines of a batch: per-line ``features`` and byte ``lengths``, and per-text offsets (``bounds``)."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> LineBatch:
        texts = TextBatch.of(column)
        words = texts.words()
        first_word_indices = np.searchsorted(
            words.starts, texts.runs(texts.data != ord("\n")).starts
        )
        word_bounds = np.union1d(first_word_indices, [len(words.starts)])
        lines = Spans(
            texts, words.starts[word_bounds[:-1]], words.ends[word_bounds[1:] - 1]
        )
        n_words = np.diff(word_bounds)
        word_bytes = segment_sums(words.lengths, word_bounds)
        hashes = words.hashes()
        byte_bounds = np.append(lines.starts, len(texts.raw))
        word_positions = concat_ranges(0, n_words)

        ratios = [
            segment_sums(texts.marked(table), byte_bounds) / word_bytes
            for table in _CLASS_TABLES
        ]
        ratios += [
            segment_sums(
                (hashes == np.roll(hashes, lag)) & (word_positions >= lag), word_bounds
            )
            / n_words
            for lag in (1, 2)
        ]
        ratios.append(
            segment_sums(words.lengths <= _SHORT_WORD_MAX_BYTES, word_bounds) / n_words
        )
        ends_sentence = np.isin(texts.data[lines.ends - 1], list(b".?!"))
        other_features = [
            np.log(word_bytes / n_words),
            np.log(n_words) / 4,
            ends_sentence,
            _flag_duplicate_lines(lines),
        ]
        return cls(
            np.column_stack([*(4 * np.sqrt(ratios)), *other_features]),
            lines.lengths,
            lines.bounds,
        )

    @classmethod
    def joined(cls, batches: Sequence[LineBatch]) -> LineBatch:
        features, lengths, line_counts = zip(
            *(
                (batch.features, batch.lengths, np.diff(batch.bounds))
                for batch in batches
            )
        )
        return cls(
            np.concatenate(features),
            np.concatenate(lengths),
            lengths_to_bounds(np.concatenate(line_counts)),
        )

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each line from the start and from the end of its text."""
        line_counts = np.diff(self.bounds)
        return np.array(
            [
                concat_ranges(0, line_counts),
                -concat_ranges(1 - line_counts, line_counts),
            ]
        )

    @cached_property
    def turns(self) -> list[list[np.ndarray]]:
        """The indices of the lines that receive a message at each step of the forward and backward passes."""
        return [
            np.split(np.argsort(positions), np.cumsum(np.bincount(positions)))[1:-1]
            for positions in self.places
        ]

    @cached_property
    def inputs(self) -> np.ndarray:
        """The features of the current, previous and next line, each with a presence indicator."""
        current = np.column_stack([self.features, np.ones(len(self.features))])
        neighbours = (
            np.roll(current, shift, axis=0) * (positions > 0)[:, None]
            for shift, positions in zip((1, -1), self.places)
        )
        return np.hstack([current, *neighbours])


def _flag_duplicate_lines(lines: Spans) -> np.ndarray:
    keys = bounds_to_segment_ids(lines.bounds) * len(lines.starts) + lines.distinct()[1]
    order = np.argsort(keys, kind="stable")
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = ~run_start_mask(keys[order])
    return is_duplicate


@dataclass(frozen=True)
class LineCrf:
    """CRF parameters: the feature ``weights`` and the transition weight ``coupling``, a single-element array."""

    weights: np.ndarray
    coupling: np.ndarray

    def marginals(self, lines: LineBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability that each line is good, and that each pair of adjacent lines has the same label."""
        unary = lines.inputs @ self.weights
        forward, backward = np.zeros((2, len(unary)))
        for messages, offset, schedule in zip(
            (forward, backward), (-1, 1), lines.turns
        ):
            for indices in schedule:
                source_logits = unary[indices + offset] + messages[indices + offset]
                messages[indices] = np.logaddexp(
                    source_logits + self.coupling, 0
                ) - np.logaddexp(source_logits, self.coupling)

        right_indices = np.flatnonzero(lines.places[0])
        left = (unary + forward)[right_indices - 1]
        right = (unary + backward)[right_indices]
        p_same_label = sigmoid(
            self.coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        return sigmoid(unary + forward + backward), p_same_label

    @classmethod
    def fit(cls, lines: LineBatch, is_good: np.ndarray) -> LineCrf:
        """Maximise the conditional likelihood of the lines' labels."""
        model = cls(np.zeros(lines.inputs.shape[1]), np.zeros(1))
        optimizer = Adam([model.weights, model.coupling], [_RATE, _RATE])
        n_same_label_pairs = np.sum(
            (is_good == np.roll(is_good, 1)) & (lines.places[0] > 0)
        )
        for step in range(_STEPS if len(is_good) else 0):
            p_good, p_same_label = model.marginals(lines)
            weights_grad = (p_good - is_good) @ lines.inputs / len(
                p_good
            ) + _DECAY * model.weights
            coupling_grad = (p_same_label.sum() - n_same_label_pairs) / len(
                p_good
            ) + _DECAY * model.coupling
            optimizer.descend(
                [weights_grad, coupling_grad], pace=min(1, 2 - 2 * step / _STEPS)
            )
        return model


def fit_line_crf(sample: pa.Table) -> LineCrf:
    """Train a line-level CRF from a table of ``text`` and document-level ``label``.

    Lines inherit their document's label, but a bad document can contain good lines. A first model therefore scores each
    line independently, and high-scoring lines are relabelled as good, except for the worst line of each bad document.
    """
    columns = [
        batch["text"] for batch in split_batches(sample.to_batches(), 1024 * 1024)
    ] or [pa.array([], pa.string())]
    lines = LineBatch.joined([LineBatch.of(column) for column in columns])
    doc_indices = bounds_to_segment_ids(lines.bounds)
    weak_labels = sample["label"].to_numpy()[doc_indices] == 1

    independent_lines = LineBatch(
        lines.features, lines.lengths, np.arange(len(doc_indices) + 1)
    )
    line_scores, _ = LineCrf.fit(independent_lines, weak_labels).marginals(
        independent_lines
    )
    min_scores = np.ones(sample.num_rows)
    np.minimum.at(min_scores, doc_indices, line_scores)
    return LineCrf.fit(
        lines,
        weak_labels
        | (line_scores > np.maximum(min_scores[doc_indices], _GOOD_LINE_THRESHOLD)),
    )
