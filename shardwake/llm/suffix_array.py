"""Per-shard suffix array construction by induced sorting (SA-IS), and the permuted longest-common-prefix (PLCP) array.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

from __future__ import annotations

import numpy as np

from shardwake.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    expand_ranges,
    run_start_mask,
)

_EMPTY = -1
# Below this many suffixes, a plain loop is faster than vectorized operations.
_SMALL_BATCH_SIZE = 64


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic suffix order."""
    if not len(data):
        return np.empty(0, np.int64)
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each position, return the common prefix length of its suffix and the preceding one in the suffix array.

    A value is reducible if its suffix pair is the previous position's pair minus a matching first byte, in which
    case it is the previous value minus one. Only irreducible values are computed by comparing bytes.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    reducible = np.zeros(size, bool)
    reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~reducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must have at least two symbols and end with a unique 0 sentinel."""
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    substring_order = buckets.induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = substring_order[is_lms[substring_order]]
    reduced_text = _rank_lms_substrings(
        text, lms_positions, (np.cumsum(is_lms) - 1)[sorted_lms]
    )
    if int(reduced_text.max()) + 1 < len(reduced_text):
        sorted_lms = lms_positions[_sort_suffixes(reduced_text)]
    return buckets.induce(sorted_lms)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag the S-type suffixes (smaller than the next suffix). A run of equal symbols takes its last suffix's type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the substrings from each leftmost S-type (LMS) position through the next. Equal substrings share a rank."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    is_new = run_start_mask(lengths)
    same_length = np.flatnonzero(~is_new)
    if len(same_length):
        positions = expand_ranges(starts[same_length], lengths[same_length])
        prev_positions = positions + np.repeat(
            starts[same_length - 1] - starts[same_length], lengths[same_length]
        )
        is_new[same_length] = np.logical_or.reduceat(
            text[positions] != text[prev_positions],
            lengths_to_offsets(lengths[same_length])[:-1],
        )
    ranks = np.cumsum(is_new) - 1
    reduced_text = np.empty(len(order), np.int16 if ranks[-1] < 1 << 15 else np.int32)
    reduced_text[order] = ranks
    return reduced_text


class _Buckets:
    """Suffix array slots bucketed by first symbol, with L-type suffixes before S-type suffixes in each bucket."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        self._text = text
        sizes = np.bincount(
            2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
        )
        self._bounds = lengths_to_offsets(sizes)[::2]
        self._holds_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # For each suffix i, the bucket of suffix i - 1 if it has the type (L or S) induced by that pass.
        self._larger_before = np.insert(
            np.where(is_s_type[:-1], _EMPTY, text[:-1]), 0, _EMPTY
        )
        self._smaller_before = np.insert(
            np.where(is_s_type[:-1], text[:-1], _EMPTY), 0, _EMPTY
        )

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the order of the LMS suffixes, with one pass in each direction."""
        # Suffix 0 has no predecessor in the text, so it serves as a placeholder in slots the first pass must skip.
        slots = np.where(self._holds_smaller, 0, _EMPTY)
        symbols = self._text[sorted_lms[::-1]].astype(np.int64)
        slots[self._bounds[symbols + 1] - 1 - _positions_in_runs(symbols)] = sorted_lms[
            ::-1
        ]
        _induce_pass(slots, self._bounds[:-1].copy(), self._larger_before)
        np.copyto(slots[1:], _EMPTY, where=self._holds_smaller[1:])
        _induce_pass(slots[::-1], len(slots) - self._bounds[1:], self._smaller_before)
        return slots


def _induce_pass(
    slots: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Scan the slots in order and, for each suffix i, insert suffix i - 1 at the head of its bucket.

    All slots up to the next empty one are final, so they are processed as a batch.
    """
    slot_view = memoryview(slots)
    head_view = memoryview(heads)
    bucket_view = memoryview(prev_buckets)
    cursor = batch_size = 0
    while cursor < len(slots):
        lookahead = slots[cursor : cursor + 2 * batch_size + 32 * _SMALL_BATCH_SIZE]
        min_index = int(lookahead.argmin())
        batch_size = min_index if lookahead[min_index] == _EMPTY else len(lookahead)
        if batch_size < _SMALL_BATCH_SIZE:
            batch_size = _SMALL_BATCH_SIZE
            for suffix in slot_view[cursor : cursor + batch_size]:
                if (bucket := bucket_view[suffix]) != _EMPTY:
                    slot_view[head_view[bucket]] = suffix - 1
                    head_view[bucket] += 1
        else:
            buckets = prev_buckets[lookahead[:batch_size]]
            order = buckets.argsort(kind="stable")[
                np.count_nonzero(buckets == _EMPTY) :
            ]
            buckets = buckets[order].astype(np.int64)
            slots[heads[buckets] + _positions_in_runs(buckets)] = lookahead[order] - 1
            np.add.at(heads, buckets, 1)
        cursor += batch_size


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    index = np.arange(len(values))
    return index - np.maximum.accumulate(index * run_start_mask(values))


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair. Each iteration compares more bytes as fewer pairs remain."""
    uint64_windows = sliding_uint64(data)
    limits = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    while len(pending):
        steps = 8 * np.arange(max(4096 // len(pending), 1))[:, None]
        offsets = np.minimum(lengths[pending] + steps, limits[pending])
        diff_bits = (
            uint64_windows[left[pending] + offsets]
            ^ uint64_windows[right[pending] + offsets]
        )
        equal_bytes = np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) // 8
        matched_bytes = np.where(
            equal_bytes < 8, steps + equal_bytes, 8 * len(steps)
        ).min(axis=0)
        lengths[pending] += matched_bytes
        pending = pending[
            (matched_bytes == 8 * len(steps)) & (lengths[pending] < limits[pending])
        ]
    return np.minimum(lengths, limits)
