"""Two-stage suffix sorting (Itoh and Tanaka, 1999) and longest common prefix (LCP) arrays for one block of bytes."""

from __future__ import annotations

import numpy as np

from starloom.llm.text_arrays import lengths_to_bounds, run_start_mask, sliding_uint64

# A sort key packs a rank followed by either up to five bytes and their count, or two more ranks.
_RANK_BITS = 21
_DETAIL_BITS = 43
_KEY_BYTES = 5
_BYTE_PLACE_VALUES = 256 ** np.arange(8, dtype=np.uint64)

MAX_BYTES = 2**_RANK_BITS - 1


def build_suffix_array(raw: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Only S-type suffixes (those smaller than the next suffix) are sorted directly. The order of the remaining L-type
    suffixes is induced from them in a single scan.
    """
    if len(raw) > MAX_BYTES:
        raise ValueError(f"A block holds at most {MAX_BYTES} bytes.")
    data = np.frombuffer(raw, np.uint8)
    run_starts = np.flatnonzero(run_start_mask(data))
    is_ascending = np.diff(data[run_starts].astype(np.int16), append=-1) > 0
    is_s_type = np.repeat(is_ascending, np.diff(run_starts, append=len(data)))
    return _induced_sort(
        data, is_s_type, _sort_sampled_suffixes(raw, np.flatnonzero(is_s_type))
    )


def build_lcp_array(raw: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return the length of the common prefix of each sorted suffix and the previous one, or 0 for the first.

    Most values are reducible: one less than the value of the suffix that starts one byte earlier. Only the irreducible
    values are computed by comparing bytes (Kärkkäinen et al., 2009).
    """
    data = np.frombuffer(raw, np.uint8)
    lanes = sliding_uint64(raw)
    size = len(raw)
    prev_suffix = np.full(size, size)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (prev_suffix[1:] == prev_suffix[:-1] + 1) & (
        data[:-1] == data[np.minimum(prev_suffix[:-1], size - 1)]
    )

    match_ends = np.arange(size)
    pending = np.flatnonzero(~is_reducible)
    while len(pending):
        pos = match_ends[pending]
        prev_pos = prev_suffix[pending] + pos - pending
        matched_bytes = 8 - np.searchsorted(
            _BYTE_PLACE_VALUES, (lanes[pos] ^ lanes[prev_pos]).byteswap(), "right"
        )
        matched_bytes = np.minimum(matched_bytes, size - np.maximum(pos, prev_pos))
        match_ends[pending] += matched_bytes
        pending = pending[matched_bytes == 8]
    return (np.maximum.accumulate(match_ends) - np.arange(size))[suffix_array]


class _PartitionRefinement:
    """An incrementally refined ordering of items. Tied items share a rank, the first position of their group."""

    def __init__(self, count: int):
        self.items = np.arange(count)
        self.ranks = np.zeros(count, np.uint64)

    def refine(self, positions: np.ndarray, secondary_keys: np.ndarray) -> np.ndarray:
        """Break ties at ``positions`` using ``secondary_keys``, and return the positions that are still tied.

        ``positions`` must cover complete groups of tied items.
        """
        items = self.items[positions]
        keys = self.ranks[items] << np.uint64(_DETAIL_BITS) | secondary_keys
        order = np.argsort(keys, kind="stable")
        items = items[order]
        is_group_start = run_start_mask(keys[order])
        self.items[positions] = items
        self.ranks[items] = np.maximum.accumulate(positions * is_group_start)
        return positions[~(is_group_start & np.roll(is_group_start, -1))]


def _sort_sampled_suffixes(raw: bytes, starts: np.ndarray) -> np.ndarray:
    """Sort sampled suffixes by their bytes up to the next sample, then by the ranks of the following samples."""
    lanes, count = sliding_uint64(raw), len(starts)
    gaps = np.diff(starts, append=len(raw))
    ordering = _PartitionRefinement(count)

    tied, depth = np.arange(count), 0
    while len(tied):
        offsets = np.minimum(starts[ordering.items[tied]] + depth, len(raw))
        key_lengths = np.minimum(len(raw) - offsets, _KEY_BYTES).astype(np.uint64)
        tied = ordering.refine(
            tied,
            lanes[offsets].byteswap() >> np.uint64(64 - 8 * _KEY_BYTES) << np.uint64(3)
            | key_lengths,
        )
        depth += _KEY_BYTES
        items = ordering.items[tied]
        needs_more_bytes = np.zeros(count, bool)
        needs_more_bytes[ordering.ranks[items[gaps[items] >= depth]]] = True
        tied = tied[needs_more_bytes[ordering.ranks[items]]]

    tied, stride = np.arange(count), 1
    while len(tied):
        items = ordering.items[tied]
        second_ranks, third_ranks = (
            ordering.ranks.take(items + steps * stride, mode="clip") for steps in (1, 2)
        )
        tied = ordering.refine(
            tied, second_ranks << np.uint64(_RANK_BITS) | third_ranks
        )
        stride *= 3
    return starts[ordering.items]


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the full suffix array from the sorted S-type suffixes.

    Scans the first-byte buckets in ascending order. Each suffix's predecessor, if L-type, is placed at the head of
    the predecessor's bucket.
    """
    bucket_bounds = lengths_to_bounds(np.bincount(data, minlength=256))
    bucket_heads = bucket_bounds[:-1].copy()
    suffix_array = np.empty(len(data), np.int64)
    cumulative_l_counts = np.cumsum(np.bincount(data[~is_s_type], minlength=256))
    suffix_array[
        np.arange(len(sorted_s_suffixes)) + cumulative_l_counts[data[sorted_s_suffixes]]
    ] = sorted_s_suffixes

    def place_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        counts = np.bincount(data[predecessors], minlength=256)
        suffix_array[
            np.repeat(bucket_heads - lengths_to_bounds(counts)[:-1], counts)
            + np.arange(len(predecessors))
        ] = predecessors
        bucket_heads[:] += counts

    place_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_bounds)):
        cursor = bucket_bounds[byte]
        while cursor < bucket_heads[byte]:
            start, cursor = cursor, bucket_heads[byte]
            place_predecessors(suffix_array[start:cursor])
        place_predecessors(suffix_array[cursor : bucket_bounds[byte + 1]])
    return suffix_array
