"""Sequence packing of tokenized documents with the minimum bin slack heuristic (Gupta and Ho, 1999).

Each task tokenizes its own documents and packs them in bounded-size pools, so tokens are never shuffled.
A pool of a few thousand documents has enough distinct lengths to fill nearly every sequence exactly.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import estimate_task_count, text_or_empty
from starloom.llm.encoding import Encoder
from starloom.llm.text_arrays import lengths_to_bounds, split_batches

_CHUNK_BYTES = 2 * 1024 * 1024
_MIN_TASK_BYTES = 16 * 1024 * 1024
_SEQUENCES_PER_BATCH = 256
_SEQUENCES_PER_TASK = 2**32
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class PackingRules:
    """Configuration for sequence packing.

    A sequence holds at most ``capacity`` tokens, and ``end_id`` is appended to each document. If no combination of
    whole remainders comes within ``max_slack`` tokens of the capacity, another remainder is split to fill the gap.
    A task packs its pool whenever it has buffered ``pool_tokens`` tokens.
    """

    capacity: int = 2048
    end_id: int = 1
    max_slack: int = 8
    pool_tokens: int = 4_000_000


def pack_documents(
    docs: DataFrame, tokenizer_file: str, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Pack documents into training sequences, returning one row per document piece with its assigned sequence.

    Columns: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids`` (little-endian uint32),
    ``doc_tokens``, ``sequence_id`` (unique but not consecutive) and ``offset`` in the sequence. Packing is
    deterministic for the same partitions, so task retries are safe. Ties in length are broken by ``doc_id``.

    A null or empty text produces only the end token. A long text is split into full sequences and one remainder.
    Every row is packed, including those with null or duplicate ids. Other columns are ignored. Empty input produces
    empty output.
    """
    # Coalesce very small partitions, since each task ends with one partially filled sequence.
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty()).coalesce(
        estimate_task_count(docs, _MIN_TASK_BYTES)
    )
    pack_partition = partial(
        _generate_piece_rows, Path(tokenizer_file).read_text(encoding="utf-8"), rules
    )
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Choose how many of each (length, count) item to take to maximize the total without exceeding ``capacity``.

    Reachable sums are tracked in a bitset, where bit ``s`` is set if the sum ``s`` is reachable. The search stops as
    soon as ``capacity`` is reachable, so earlier lengths are preferred.
    """
    reachable, mask = 1, (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        history.append((length, reachable))
        for _ in range(min(count, capacity // length)):
            reachable |= (reachable << length) & mask
        if reachable >> capacity:
            break

    selected: Counter[int] = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


class _RemainderPool:
    """Token spans not yet assigned to a sequence, indexed by length."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._starts: dict[int, list[int]] = {}

    def add(self, start: int, length: int) -> None:
        if length not in self._starts:
            insort(self.lengths, length)
        self._starts.setdefault(length, []).append(start)

    def take(self, length: int) -> tuple[int, int]:
        start = self._starts[length].pop()
        if not self._starts[length]:
            del (
                self._starts[length],
                self.lengths[bisect_right(self.lengths, length) - 1],
            )
        return start, length

    def longest_first(self, max_length: int) -> Iterator[tuple[int, int]]:
        for length in reversed(self.lengths[: bisect_right(self.lengths, max_length)]):
            yield length, len(self._starts[length])


def plan_sequences(
    lengths: np.ndarray, rules: PackingRules
) -> list[list[tuple[int, int]]]:
    """Return the (start, length) pieces of each sequence, with starts relative to the concatenated documents.

    Each sequence starts with the longest remainder, which saves the short ones for filling gaps.
    """
    sequences, remainders = [], _RemainderPool()
    for start, length in zip(lengths_to_bounds(lengths).tolist(), lengths.tolist()):
        n_full, remainder = divmod(length, rules.capacity)
        sequences += [
            [(start + i * rules.capacity, rules.capacity)] for i in range(n_full)
        ]
        if remainder:
            remainders.add(start + length - remainder, remainder)

    while remainders.lengths:
        slack = rules.capacity - remainders.lengths[-1]
        pieces = [remainders.take(remainders.lengths[-1])]
        for length in solve_subset_sum(
            remainders.longest_first(slack), slack
        ).elements():
            pieces.append(remainders.take(length))
            slack -= length
        if slack > rules.max_slack and remainders.lengths:
            start, length = remainders.take(remainders.lengths[-1])
            pieces.append((start, slack))
            remainders.add(start + slack, length - slack)
        sequences.append(pieces)
    return sequences


def _tokenize_into_pools(
    encoder: Encoder, rules: PackingRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and document lengths of each pool."""
    pending_batches = split_batches(batches, _CHUNK_BYTES)
    while True:
        doc_ids, token_ids, lengths = [], [], []
        for batch in pending_batches:
            encoded, bounds = encoder.encode(batch["text"])
            doc_ids += batch["doc_id"].to_pylist()
            token_ids.append(np.insert(encoded, bounds[1:], rules.end_id))
            lengths.append(np.diff(bounds) + 1)
            if sum(map(len, token_ids)) >= rules.pool_tokens:
                break
        if not doc_ids:
            return
        yield pa.array(doc_ids, pa.int64()), np.concatenate(
            token_ids, dtype="<u4"
        ), np.concatenate(lengths)


def _generate_piece_rows(
    definition: str, rules: PackingRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
    for doc_ids, token_ids, doc_lengths in _tokenize_into_pools(
        Encoder(definition), rules, batches
    ):
        sequences = plan_sequences(doc_lengths, rules)
        doc_bounds = lengths_to_bounds(doc_lengths)
        for batch_start in range(0, len(sequences), _SEQUENCES_PER_BATCH):
            batch_sequences = sequences[
                batch_start : batch_start + _SEQUENCES_PER_BATCH
            ]
            pieces = [piece for sequence in batch_sequences for piece in sequence]
            piece_counts = np.array([len(sequence) for sequence in batch_sequences])
            starts, lengths = np.array(pieces).T
            doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
            piece_offsets = lengths_to_bounds(lengths)[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "start": starts - doc_bounds[doc_indices],
                    "length": lengths,
                    "ids": [
                        token_ids[start : start + length].tobytes()
                        for start, length in pieces
                    ],
                    "doc_tokens": doc_lengths[doc_indices],
                    "sequence_id": next_sequence_id
                    + np.repeat(np.arange(len(batch_sequences)), piece_counts),
                    "offset": piece_offsets
                    - np.repeat(
                        piece_offsets[lengths_to_bounds(piece_counts)[:-1]],
                        piece_counts,
                    ),
                }
            )
            next_sequence_id += len(batch_sequences)
