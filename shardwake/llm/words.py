"""Word tokenization for text comparison.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shardwake.llm.arrays import (
    ODD_MULTIPLIER,
    sliding_uint64,
    flatten,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maps word bytes to lowercase and separator bytes to 0.
_CASE_FOLD_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column) -> Column:
    """Tokenize text into an array of words."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


class Words:
    """A batch of texts tokenized into words, in input order.

    Per-word arrays: ``starts`` and ``ends`` (byte offsets into ``data``), ``row`` (index of the text), ``position``
    (index within the text) and ``remaining`` (words left in the text, including this one).
    Per-text arrays: ``counts`` (number of words) and ``offsets`` (index of the first word).
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, byte_offsets = flatten(texts)
        normalized = np.frombuffer(
            self.data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
        )
        is_word_byte = np.concatenate(([False], normalized != 0, [False]))
        continues_word = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte[1:] & ~continues_word)
        self.ends = np.flatnonzero(is_word_byte[:-1] & ~continues_word)
        self.offsets = np.searchsorted(self.starts, byte_offsets)
        self.counts = np.diff(self.offsets)
        self.row = offsets_to_row_indices(self.offsets)
        self.position = np.arange(len(self.row)) - self.offsets[self.row]
        self.remaining = self.counts[self.row] - self.position
        self._hashes = _hash_spans(normalized, self.starts, self.ends - self.starts)

    def shingles(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of the ``size``-word shingle starting at each word, truncated at the end of its text."""
        hashes = self._hashes.copy()
        for shift in range(1, size):
            extended_hashes = hashes[:-shift] * ODD_MULTIPLIER + self._hashes[shift:]
            np.copyto(
                hashes[:-shift], extended_hashes, where=self.remaining[:-shift] > shift
            )
        return mix64(hashes)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each non-empty span in 8-byte blocks. Most words fit in a single block."""
    windows = sliding_uint64(data)

    def hash_block(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            windows[positions]
            << (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
        )

    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    block_offsets = lengths_to_offsets((lengths[long_spans] - 1) // 8)
    span_indexes = offsets_to_row_indices(block_offsets)
    byte_offsets = 8 * (np.arange(len(span_indexes)) - block_offsets[span_indexes] + 1)
    tail_hashes = hash_block(
        starts[long_spans][span_indexes] + byte_offsets,
        lengths[long_spans][span_indexes] - byte_offsets,
    )
    np.add.at(
        hashes,
        long_spans[span_indexes],
        mix64(tail_hashes + byte_offsets.astype(np.uint64)),
    )
    return hashes
