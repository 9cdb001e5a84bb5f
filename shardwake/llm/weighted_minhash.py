"""Weighted MinHash using improved consistent weighted sampling (ICWS).

The probability that two vectors collide on a sample equals their weighted Jaccard similarity.
See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
"""

from __future__ import annotations

import numpy as np

from shardwake.llm.arrays import ODD_MULTIPLIER, mix64

_TABLE_BITS = 13
_ELEMENTS_PER_BATCH = 1024


class WeightedSampler:
    """Computes MinHash signatures of ``n_bands * samples_per_band`` samples for weighted sets.

    Each element needs three random numbers per sample. They come from three precomputed tables, indexed by different
    bits of the element's hash, which is much faster than generating them on demand.
    """

    def __init__(self, n_bands: int, samples_per_band: int) -> None:
        self._bands = n_bands

        def draw_uniform(seed: int) -> np.ndarray:
            # Raw bit generator output is stable across NumPy versions, so every executor builds the same tables.
            bits = (
                np.random.PCG64(seed)
                .random_raw((1 << _TABLE_BITS - 1, n_bands * samples_per_band))
                .view(np.uint32)
            )
            return (
                (bits.reshape(1 << _TABLE_BITS, -1) >> 9).astype(np.float32) + 0.5
            ) / (1 << 23)

        self._rate = -np.log(draw_uniform(1) * draw_uniform(2))
        self._log_scale = np.log(-np.log(draw_uniform(3) * draw_uniform(4)))
        self._phase = draw_uniform(5)

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of the selected element and its quantized weight for each sample. Weights must be positive."""
        sample_ids = np.arange(self._rate.shape[1])
        min_scores = np.full(len(sample_ids), np.inf, np.float32)
        signature = np.zeros(len(sample_ids), np.uint64)
        for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
            batch = slice(start, start + _ELEMENTS_PER_BATCH)
            hashes = mix64(elements[batch])
            rate, log_scale, phase = (
                table[
                    (hashes >> table_index * _TABLE_BITS).astype(np.int64)
                    & len(table) - 1
                ]
                for table_index, table in enumerate(
                    (self._rate, self._log_scale, self._phase)
                )
            )
            quantized_weights = np.floor(
                np.log(weights[batch], dtype=np.float32)[:, None] / rate + phase
            )
            scores = log_scale - rate * (quantized_weights - phase + 1)
            min_rows = scores.argmin(axis=0)
            candidates = hashes[min_rows] + quantized_weights[
                min_rows, sample_ids
            ].astype(np.int64).view(np.uint64)
            signature = np.where(
                scores[min_rows, sample_ids] < min_scores, candidates, signature
            )
            min_scores = np.minimum(scores[min_rows, sample_ids], min_scores)
        return mix64(signature + sample_ids.astype(np.uint64) * ODD_MULTIPLIER)

    def band_hashes(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per LSH band. Two vectors share a band hash if all samples in that band match."""
        return (
            self.samples(elements, weights)
            .reshape(self._bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )
