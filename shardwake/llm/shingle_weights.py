"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus.

A corpus has about as many shingles as words, and nearly all occur once. One row per shingle would be many times
larger than the text, so shingles are shuffled as packed arrays:

1. Each *block* of texts pre-aggregates its shingle counts and partitions them into hash *buckets*. Even a shingle
   that occurs in every text is shuffled only once per block.
2. Each bucket sums the partial counts and returns to each block only the shingles that occur in multiple texts.
3. Each block computes the TF-IDF weights of its texts.

The packed arrays shrink as the number of buckets grows. Beyond a few terabytes each holds a single shingle, and this
becomes an ordinary shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shardwake.llm.arrays import (
    build_binary_array,
    flatten,
    lengths_to_offsets,
    run_start_mask,
    slice_by_bytes,
)
from shardwake.llm.corpus import build_keyed_schema
from shardwake.llm.words import Words

# A shingle code holds the bucket in its high bits and the hash in its low five bytes. Buckets hold about a million
# shingles regardless of corpus size, so about one shingle in a million has a code collision.
_HASH_BYTES = 5
_HASH_BITS = 8 * _HASH_BYTES


def inverse_document_frequency(
    frequencies: np.ndarray, n_texts: int, smoothing: float
) -> np.ndarray:
    """Compute the smoothed IDF ``1 + ln((n_texts + k) / (frequency + k))``, where ``k = 1 + smoothing * n_texts``.

    This is equivalent to adding ``k`` texts that contain every shingle. Near duplicates inflate the frequency of
    the shingles they share, so without ``smoothing`` their few differences gain weight as the corpus grows, until
    the largest clusters split. With it, a weight depends on the fraction of texts containing the shingle rather
    than on corpus size, and lies between 1 and ``1 + ln(1 + 1 / smoothing)``.
    """
    pseudocount = 1 + smoothing * n_texts
    return 1 + np.log((n_texts + pseudocount) / (frequencies + pseudocount))


def weigh_shingles(
    texts: DataFrame,
    n_texts: int,
    n_buckets: int,
    shingle_words: int,
    smoothing: float,
    min_shared_ratio: float,
) -> DataFrame:
    """Compute TF-IDF vectors for the distinct ``texts`` (``block``, ``key``, ``text``) that may be near duplicates.

    A shingle's weight is its term frequency times its ``inverse_document_frequency`` over all ``n_texts`` texts. A
    text shorter than a shingle counts as one shingle if it has at least one word.

    The result contains ``key``, the packed ``shingles`` (uint64) shared with other texts, their packed ``weights``
    (float32), ``own_weight`` (summed over unshared shingles) and ``total_weight`` (summed over all shingles). The
    shared fraction of the weight is an upper bound on weighted Jaccard similarity, so texts where it is below
    ``min_shared_ratio`` are dropped.
    """

    def count_shingles(block: pa.Table) -> pa.Table:
        _, codes, _ = _count_terms(block["text"], shingle_words, n_buckets)
        return _pack_counts(block["block"][0], codes)

    def compute_vectors(block: pa.Table, shared_frequencies: pa.Table) -> pa.Table:
        row_indices, codes, term_counts = _count_terms(
            block["text"], shingle_words, n_buckets
        )
        frequencies = _resolve_document_frequencies(codes, shared_frequencies)
        weights = (
            term_counts * inverse_document_frequency(frequencies, n_texts, smoothing)
        ).astype(np.float32)
        return _pack_vectors(
            block["key"], row_indices, codes, weights, frequencies > 1, min_shared_ratio
        )

    partial_counts = texts.groupBy("block").applyInArrow(
        count_shingles, "bucket long, sender long, codes binary, counts binary"
    )
    shared_shingles = partial_counts.groupBy("bucket").applyInArrow(
        _add_up, "sender long, codes binary, frequencies binary"
    )
    schema = build_keyed_schema(
        texts, "shingles binary, weights binary, own_weight double, total_weight double"
    )
    return (
        texts.groupBy("block")
        .cogroup(shared_shingles.groupBy("sender"))
        .applyInArrow(compute_vectors, schema)
    )


def _count_terms(
    texts: pa.ChunkedArray, shingle_words: int, n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, shingle code and term frequency of each distinct (text, shingle) pair, sorted by code."""
    row_indices = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for row_slice in slice_by_bytes(texts, 1 << 19):
        words = Words(texts[row_slice])
        is_shingle = (words.remaining >= shingle_words) | (words.position == 0)
        row_indices.append(words.row[is_shingle] + row_slice.start)
        hashes.append(words.shingles(shingle_words)[is_shingle])
    high_bits, low_bits = np.divmod(np.concatenate(hashes), np.uint64(1 << _HASH_BITS))
    codes, code_indices = np.unique(
        high_bits % np.uint64(n_buckets) << _HASH_BITS | low_bits, return_inverse=True
    )
    pairs, offsets = _find_runs(
        np.sort(code_indices << 32 | np.concatenate(row_indices))
    )
    return pairs & 0xFFFFFFFF, codes[pairs >> 32], np.diff(offsets)


def _pack_counts(block_id: pa.Scalar, codes: np.ndarray) -> pa.Table:
    """Count a block's sorted codes, and pack the distinct codes and their counts into one row per bucket."""
    codes, offsets = _find_runs(codes)
    buckets, bucket_offsets = _find_runs((codes >> _HASH_BITS).astype(np.int64))
    low_bytes = (
        codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].ravel()
    )
    return pa.table(
        {
            "bucket": buckets,
            "sender": pa.repeat(block_id, len(buckets)),
            "codes": build_binary_array(low_bytes, _HASH_BYTES * bucket_offsets),
            "counts": build_binary_array(
                np.diff(offsets).astype(np.uint32), bucket_offsets
            ),
        }
    )


def _add_up(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts, and return each source block's shared shingles with their document frequencies.

    A shingle is shared if it occurs in multiple texts. Blocks with no shared shingles are omitted.
    """
    counts, offsets = flatten(bucket["counts"], np.uint32)
    padded = np.zeros((len(counts), 8), np.uint8)
    padded[:, :_HASH_BYTES] = flatten(bucket["codes"])[0].reshape(-1, _HASH_BYTES)
    codes = padded.view("<u8").ravel() | np.uint64(
        bucket["bucket"][0].as_py() << _HASH_BITS
    )
    _, code_indices = np.unique(codes, return_inverse=True)
    frequencies = np.bincount(code_indices, counts)[code_indices]
    shared_indices = np.flatnonzero(frequencies > 1)
    shared_offsets = np.searchsorted(shared_indices, offsets)
    shared_frequencies = pa.table(
        {
            "sender": bucket["sender"],
            "codes": build_binary_array(codes[shared_indices], shared_offsets),
            "frequencies": build_binary_array(
                frequencies[shared_indices].astype(np.float32), shared_offsets
            ),
        }
    )
    return shared_frequencies.filter(np.diff(shared_offsets) > 0)


def _resolve_document_frequencies(
    codes: np.ndarray, shared_frequencies: pa.Table
) -> np.ndarray:
    """Look up the document frequency of each of a block's sorted codes, defaulting to 1."""
    distinct_codes, offsets = _find_runs(codes)
    frequencies = np.ones(len(distinct_codes))
    shared_indices = np.searchsorted(
        distinct_codes, flatten(shared_frequencies["codes"], np.uint64)[0]
    )
    frequencies[shared_indices] = flatten(
        shared_frequencies["frequencies"], np.float32
    )[0]
    return np.repeat(frequencies, np.diff(offsets))


def _pack_vectors(
    keys: pa.ChunkedArray,
    row_indices: np.ndarray,
    codes: np.ndarray,
    weights: np.ndarray,
    is_shared: np.ndarray,
    min_shared_ratio: float,
) -> pa.Table:
    total_weight = np.bincount(row_indices, weights, len(keys)).astype(float)
    own_weight = np.bincount(row_indices, weights * ~is_shared, len(keys)).astype(float)
    is_candidate = (total_weight > own_weight) & (
        total_weight - own_weight >= min_shared_ratio * total_weight
    )
    selected = np.flatnonzero(is_candidate[row_indices] & is_shared)
    selected = selected[np.argsort(row_indices[selected], kind="stable")]
    offsets = lengths_to_offsets(
        np.bincount(row_indices[selected], minlength=len(keys))
    )
    vectors = pa.table(
        {
            "key": keys,
            "shingles": build_binary_array(codes[selected], offsets),
            "weights": build_binary_array(weights[selected], offsets),
            "own_weight": own_weight,
            "total_weight": total_weight,
        }
    )
    return vectors.filter(is_candidate)


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets of their runs."""
    starts = np.flatnonzero(run_start_mask(values))
    return values[starts], np.append(starts, len(values))
