"""Word shingle sets and their partitioning into segments for set similarity joins (Deng, Li, Wen and Feng, 2015).

Two sets that meet the similarity threshold differ in at most ``d`` elements, where ``d`` depends on the size of the
smaller set. Set sizes are grouped into *bands*, and each band partitions the shingle hash space into more than ``d``
*segments*. A pair is compared in the band of its smaller set, so each set is assigned to its own band and, if its size
is close to the boundary, to the band below as well.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starloom.llm.text_arrays import (
    GOLDEN_RATIO_64,
    TextBatch,
    lengths_to_bounds,
    run_start_mask,
    mix64,
    bounds_to_segment_ids,
    concat_ranges,
    segment_sums,
)

_BAND_RATIO = Fraction(3, 2)
_MAX_SET_SIZE = 2**31
# Add one spare segment per this many required, so even a band's largest sets can skip their most frequent segments.
_SEGMENTS_PER_SPARE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have at least ``percent``% Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive and percent between 1 and 100."
            )

    def links(
        self, intersection_sizes: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.percent * (
            sizes + other_sizes - intersection_sizes
        )

    def max_difference(self, smaller_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference of a matching pair."""
        return smaller_sizes * (100 - self.percent) // self.percent

    def band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band."""
        ratio = max(_BAND_RATIO, Fraction(100, self.percent))
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(math.ceil(upper_bounds[-1] * ratio))
        return np.array(upper_bounds)


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes; set ``i`` is the sorted slice ``elements[bounds[i]:bounds[i + 1]]``."""

    elements: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, column: pa.Array, shingle_words: int) -> ShingleSets:
        """Build the shingle set of each text, lowercasing ASCII letters only.

        A text with fewer than ``shingle_words`` words yields one shingle, and a text with no words yields none.
        """
        words = TextBatch.of(column).lowered().words()
        hashes = words.hashes()
        word_counts = np.diff(words.bounds)
        shingle_counts = np.maximum(
            word_counts - shingle_words + 1, np.minimum(word_counts, 1)
        )
        # Zero-pad each text's word hashes so that a short text still fills one shingle.
        padded = np.insert(hashes, np.repeat(words.bounds[1:], shingle_words), 0)
        shingles = np.zeros(len(padded) - shingle_words + 1, np.uint64)
        for offset in range(shingle_words):
            shingles = mix64(shingles + padded[offset : offset + len(shingles)])
        shingles = shingles[
            concat_ranges(
                lengths_to_bounds(word_counts + shingle_words)[:-1], shingle_counts
            )
        ]

        bounds = lengths_to_bounds(shingle_counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first = run_start_mask(shingles)
        is_first[bounds[:-1][shingle_counts > 0]] = True
        return cls(shingles[is_first], lengths_to_bounds(is_first)[bounds])

    @classmethod
    def from_arrow(cls, column: pa.Array) -> ShingleSets:
        packed = TextBatch.of(column)
        return cls(np.frombuffer(packed.raw, "<u8"), packed.bounds // 8)

    def to_arrow(self) -> pa.BinaryArray:
        return TextBatch(
            self.elements.astype("<u8").tobytes(), 8 * self.bounds
        ).to_arrow()

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        return np.split(self.elements, self.bounds[1:-1])

    def take(self, rows: np.ndarray) -> ShingleSets:
        return ShingleSets(
            self.elements[concat_ranges(self.bounds[rows], self.sizes[rows])],
            lengths_to_bounds(self.sizes[rows]),
        )


@dataclass(frozen=True)
class BandEntries:
    """Assignments of sets to size bands, with one entry per (set, band) pair.

    Attributes:
        row: Index of the set.
        lower: 1 if the band is the one below the set's own band, otherwise 0.
        top: Maximum set size of the band.
        segments: Number of segments in the band.
        max_difference: Maximum symmetric difference between the set and any match in this band.
    """

    row: np.ndarray
    lower: np.ndarray
    top: np.ndarray
    segments: np.ndarray
    max_difference: np.ndarray

    @classmethod
    def of(
        cls,
        sizes: np.ndarray,
        similarity: SimilarityConfig,
        band_mask: np.ndarray | bool = True,
    ) -> BandEntries:
        """Assign sets to bands by size. ``band_mask`` has two flags per set: its own band and the lower band."""
        upper_bounds = similarity.band_tops()
        own_band = np.searchsorted(upper_bounds, sizes)
        in_lower_band = (own_band > 0) & (
            100 * upper_bounds[own_band - 1] >= similarity.percent * sizes
        )
        row, lower = np.nonzero(np.column_stack([sizes > 0, in_lower_band]) & band_mask)
        upper_bound = upper_bounds[own_band[row] - lower]
        min_segments = similarity.max_difference(upper_bound) + 1
        max_difference = similarity.max_difference(np.minimum(upper_bound, sizes[row]))
        return cls(
            row,
            lower,
            upper_bound,
            min_segments + min_segments // _SEGMENTS_PER_SPARE,
            max_difference,
        )


@dataclass(frozen=True)
class Segments:
    """The segments of a batch of band entries.

    Attributes:
        entry: Index of the band entry that the segment belongs to.
        number: Index of the segment within that entry.
        signature: Sum of the segment's elements and a salt derived from its band and number.
        parts: Elements of each segment.
    """

    entry: np.ndarray
    number: np.ndarray
    signature: np.ndarray
    parts: ShingleSets

    @classmethod
    def of(cls, sets: ShingleSets, entries: BandEntries) -> Segments:
        entry_sets = sets.take(entries.row)
        bounds = lengths_to_bounds(entries.segments)
        local_ids = (entry_sets.elements >> np.uint64(33)).view(np.int64) * np.repeat(
            entries.segments, entry_sets.sizes
        ) >> 31
        sizes = np.bincount(
            local_ids + np.repeat(bounds[:-1], entry_sets.sizes), minlength=bounds[-1]
        )
        parts = ShingleSets(entry_sets.elements, lengths_to_bounds(sizes))
        entry_ids = bounds_to_segment_ids(bounds)
        segment_numbers = concat_ranges(0, entries.segments)
        salt = mix64(
            entries.top[entry_ids].astype(np.uint64) * GOLDEN_RATIO_64
            + segment_numbers.astype(np.uint64)
        )
        return cls(
            entry_ids,
            segment_numbers,
            segment_sums(parts.elements, parts.bounds) + salt,
            parts,
        )

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's segment index and the signature of that segment with the element deleted."""
        segment_ids = bounds_to_segment_ids(self.parts.bounds)
        return segment_ids, self.signature[segment_ids] - self.parts.elements


def count_intersections(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray, chunk_size: int = 2048
) -> np.ndarray:
    """Return the intersection size of each set in ``left`` with each set in ``right``.

    The count for a set paired with itself is not meaningful.
    """
    _, col_ids = np.unique(sets.elements, return_inverse=True)
    row_ids = bounds_to_segment_ids(sets.bounds)
    is_shared = np.bincount(col_ids) > 1
    for side in (left, right):
        is_shared &= np.bincount(col_ids, np.isin(row_ids, side)) > 0
    row_ids = row_ids[is_shared[col_ids]]
    col_ids = (np.cumsum(is_shared) - 1)[col_ids[is_shared[col_ids]]]

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    num_cols = int(is_shared.sum())
    for start in range(0, num_cols, chunk_size):
        in_chunk = (col_ids >= start) & (col_ids < start + chunk_size)
        matrix = np.zeros(
            (len(sets.sizes), min(chunk_size, num_cols - start)), np.float32
        )
        matrix[row_ids[in_chunk], col_ids[in_chunk] - start] = 1
        intersection_sizes += (matrix[left] @ matrix[right].T).astype(np.int64)
    return intersection_sizes
