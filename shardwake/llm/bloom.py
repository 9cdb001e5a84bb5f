"""A Bloom filter of bounded size, built by Spark and probed inside Arrow tasks."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIN_WORDS, _MAX_WORDS = 1 << 16, 1 << 22
# Each hash sets four bits in one 64-bit word. Its low bits select the word; the six bits at each shift select a bit.
_BIT_SHIFTS = (40, 46, 52, 58)


class BloomFilter:
    """Approximate membership test for a column of 64-bit hashes, with no false negatives.

    The filter is capped at 32 MiB regardless of row count. Saturation only raises the false positive rate, which
    sends more rows to the downstream join.
    """

    def __init__(self, df: DataFrame, column: str) -> None:
        n_words = min(max(1 << df.count().bit_length(), _MIN_WORDS), _MAX_WORDS)
        bit_positions = (
            F.shiftright(column, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_SHIFTS
        )
        bit_masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        nonzero_words = (
            df.groupBy(F.col(column).bitwiseAND(n_words - 1).alias("word"))
            .agg(
                F.bit_or(
                    reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
                ).alias("bits")
            )
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._words = df.sparkSession.sparkContext.broadcast(words)

    def matches(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that may be in the filter."""
        words = self._words.value
        probed_words = words[hashes & (len(words) - 1)]
        candidates = np.flatnonzero(probed_words)
        for shift in _BIT_SHIFTS:
            candidates = candidates[
                probed_words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates
