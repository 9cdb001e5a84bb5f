"""Split texts into segments so that identical byte windows have the same anchor regardless of position.

A window's *anchor* (its minimizer) is the minimum hash of the substrings that start in its first ``reach``
bytes and end inside it. It depends only on the window's content, and adjacent windows usually share it.
See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shardwake.llm.arrays import (
    ODD_MULTIPLIER,
    flatten,
    mix64,
    run_start_mask,
    build_struct_lists,
)

SEGMENTS_SCHEMA = "array<struct<start: int, end: int, anchor: long, sightings: int>>"

_BLOCK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)
MAX_REACH = 256
# Periodic text has the same anchor throughout, so start a new segment after roughly this many windows.
_PERIODIC_WINDOWS = 1024


class Segmenter:
    """Splits texts into segments for a given window size and reach."""

    def __init__(self, window_bytes: int, reach: int) -> None:
        self._window_bytes = window_bytes
        self._reach = reach
        inverse = np.uint64(pow(int(ODD_MULTIPLIER), -1, 1 << 64))
        self._powers = (
            np.cumprod(np.full(_BLOCK_WINDOWS + window_bytes, ODD_MULTIPLIER))
            * ODD_MULTIPLIER
        )
        self._inverse_powers = np.cumprod(np.full(_BLOCK_WINDOWS + reach, inverse))

    def segments(self, texts: pa.Array) -> pa.Array:
        """Return each text's runs of window starts that share an anchor, with the anchor's occurrence count per run."""
        data, offsets = flatten(texts)
        empty_arrays = (np.empty(0, np.int64),) * 3
        block_starts = range(0, len(data) - self._window_bytes + 1, _BLOCK_WINDOWS)
        changes = zip(
            empty_arrays,
            *(self._changes(data, start, offsets) for start in block_starts),
            strict=True,
        )
        starts, anchor_positions, anchors = map(np.concatenate, changes)

        rows = np.searchsorted(offsets, starts, "right") - 1
        n_windows = np.diff(offsets) - self._window_bytes + 1
        starts -= offsets[rows]
        valid_mask = (starts < n_windows[rows]) & (
            run_start_mask(anchor_positions) | run_start_mask(rows)
        )
        rows = rows[valid_mask]
        starts = starts[valid_mask]
        anchors = anchors[valid_mask]

        run_starts = np.flatnonzero(
            run_start_mask(rows)
            | run_start_mask(anchors)
            | run_start_mask(starts // _PERIODIC_WINDOWS)
        )
        occurrence_counts = np.diff(run_starts, append=len(rows))
        rows = rows[run_starts]
        starts = starts[run_starts]
        ends = np.where(
            np.roll(run_start_mask(rows), -1), n_windows[rows], np.roll(starts, -1)
        )
        return build_struct_lists(
            rows,
            len(texts),
            start=starts.astype(np.int32),
            end=ends.astype(np.int32),
            anchor=anchors[run_starts],
            sightings=occurrence_counts.astype(np.int32),
        )

    def _changes(
        self, data: np.ndarray, block_start: int, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a block's windows where a text starts or the anchor moves, with each anchor's position and hash."""
        block = data[
            block_start : block_start + _BLOCK_WINDOWS + self._window_bytes - 1
        ]
        ngram_size = self._window_bytes - self._reach + 1
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * self._powers[: len(block)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        ) * self._inverse_powers[: len(prefix_sums) - ngram_size]

        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while step := min(span, self._reach - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span += step

        changed = run_start_mask(minimizers)
        changed[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [block_start, block_start + len(minimizers)]
                    )
                )
            ]
            - block_start
        ] = True
        starts = np.flatnonzero(changed)
        anchor_positions = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
        return (
            block_start + starts,
            block_start + anchor_positions,
            mix64(hashes[anchor_positions]).view(np.int64),
        )
