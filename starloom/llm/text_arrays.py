"""Vectorized operations on text batches stored as flat NumPy arrays, avoiding Python loops over bytes or words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_NON_SPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``max_bytes`` in ``column``. An oversized value gets its own batch."""
    for batch in batches:
        bounds = lengths_to_bounds(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    totals = np.zeros(
        len(bounds) - 1, np.int64 if values.dtype.kind in "bi" else values.dtype
    )
    non_empty = bounds[1:] > bounds[:-1]
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for every value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(raw: bytes) -> np.ndarray:
    """Return the eight bytes at each offset from 0 to ``len(raw)`` inclusive as a zero-padded little-endian integer."""
    return np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


@dataclass(frozen=True)
class TextBatch:
    """UTF-8 texts concatenated into one buffer; text ``i`` is ``raw[bounds[i]:bounds[i + 1]]``."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, values = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            values[bounds[0] : bounds[-1]].to_pybytes() if values else b"",
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(self.raw.lower(), self.bounds)

    def marked(self, lookup_table: bytes) -> np.ndarray:
        """Return a per-byte mask by mapping each byte through the 256 flags of ``lookup_table``."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true, without crossing text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return Spans(
            self,
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def words(self) -> Spans:
        """Return the spans of words, split on ASCII whitespace."""
        return self.runs(self.marked(_NON_SPACE_TABLE))

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.raw),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


@dataclass(frozen=True)
class Spans:
    """Sorted, non-empty, non-overlapping byte ranges of ``texts.raw``."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def bounds(self) -> np.ndarray:
        """Span offsets per text; text ``i`` contains spans ``bounds[i]:bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.texts.bounds)

    def cut(self, max_length: int) -> Spans:
        """Split long spans into chunks of at most ``max_length`` bytes."""
        chunk_counts = -(-self.lengths // max_length)
        if chunk_counts.max(initial=1) == 1:
            return self
        starts = np.repeat(self.starts, chunk_counts) + max_length * concat_ranges(
            0, chunk_counts
        )
        return Spans(
            self.texts,
            starts,
            np.minimum(starts + max_length, np.repeat(self.ends, chunk_counts)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each span."""
        lanes = sliding_uint64(self.texts.raw)
        lengths = self.lengths
        hashes = (
            mix64(lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_span_ids = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_span_ids] - 1) // 8
        span_ids = np.repeat(long_span_ids, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_lanes = (
            lanes[self.starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_span_ids] += segment_sums(
            mix64(mix64(tail_lanes) + offsets.astype(np.uint64)),
            lengths_to_bounds(tail_counts),
        )
        return mix64(hashes)

    def to_arrow(self) -> pa.BinaryArray:
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return (
            TextBatch(self.texts.raw, offsets)
            .to_arrow()
            .take(np.arange(1, len(offsets) - 1, 2))
        )

    def distinct(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """Dictionary-encode the spans, returning the distinct values and each span's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
