"""Multi-pattern glob matching with a bit-parallel Shift-And automaton.

See Navarro and Raffinot, "Flexible Pattern Matching in Strings" (2002), chapter 4.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from shardwake.llm.arrays import flatten

NO_MATCH = -1

_TOKEN = re.compile(r"\*+|\\?.", re.DOTALL)
_BYTES = np.arange(256)
_NOT_SLASH = _BYTES != ord("/")
_CONTINUATION = _BYTES & 0xC0 == 0x80
_STATE_WORDS_PER_BATCH = 1 << 16


def escape(text: str) -> str:
    """Escape glob metacharacters so the result matches ``text`` literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class GlobAutomaton:
    """An automaton that finds the first glob to match an entire string.

    ``?`` matches one character and ``*`` matches zero or more, both excluding ``/``; ``**`` also matches ``/``. A
    backslash escapes the next character.

    Each glob has one start state plus one state per literal byte or ``?``. The states of all globs are packed as bits
    into an array of 64-bit words. For each input byte, ``_enters`` masks the forward transitions and ``_stays`` masks
    the self-loops.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        n_bits = 64 * (sum(len(glob.encode()) + 1 for glob in globs) // 64 + 1)
        transitions, self_loops = np.zeros((2, 256, n_bits), bool)
        initial = np.zeros(n_bits, bool)
        self._glob_ending_at = np.full(n_bits, NO_MATCH, np.int32)
        bit = 0
        for glob_index, glob in enumerate(globs):
            initial[bit] = True
            for token in _TOKEN.findall(glob):
                if token.startswith("*"):
                    self_loops[:, bit] |= _NOT_SLASH | (token != "*")
                elif token == "?":
                    bit += 1
                    transitions[:, bit], self_loops[:, bit] = (
                        _NOT_SLASH & ~_CONTINUATION,
                        _CONTINUATION,
                    )
                else:
                    for byte in token[-1].encode():
                        bit += 1
                        transitions[byte, bit] = True
            self._glob_ending_at[bit] = glob_index
            bit += 1
        masks = (transitions, self_loops, initial, self._glob_ending_at != NO_MATCH)
        self._enters, self._stays, self._initial, self._final = (
            np.packbits(mask, axis=-1, bitorder="little").view("<u8") for mask in masks
        )

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each text, or ``NO_MATCH``. Nulls are treated as empty."""
        data, offsets = flatten(texts)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int32)
        batch_size = max(_STATE_WORDS_PER_BATCH // len(self._initial), 1)
        for batch_start in range(0, len(texts), batch_size):
            rows = longest_first[batch_start : batch_start + batch_size]
            accepted = self._run(data, offsets[rows], lengths[rows]) & self._final
            bits = np.unpackbits(accepted.view(np.uint8), axis=1, bitorder="little")
            matches[rows] = np.where(
                accepted.any(axis=1),
                self._glob_ending_at[bits.argmax(axis=1)],
                NO_MATCH,
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run all texts in lockstep and return the resulting states. Texts must be sorted by descending length."""
        states = np.tile(self._initial, (len(starts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            states[:n_active] = shifted & self._enters[byte] | state & self._stays[byte]
        return states
