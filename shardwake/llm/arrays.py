"""Utilities for representing text batches as flat NumPy arrays, so Arrow tasks can vectorize over bytes and words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def prefetch_when_idle(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield batches, prefetching the next one if the consumer does not request it within a second.

    This avoids a deadlock. A task whose output is larger than its input can fill its socket in both directions, and
    some kernels then stall the connection until the task reads again, which it cannot do while blocked on a write.
    """
    prefetched = []
    while (
        batch := prefetched.pop() if prefetched else next(batches, None)
    ) is not None:
        timer = Timer(1.0, lambda: prefetched.append(next(batches, None)))
        timer.start()
        try:
            yield batch
        finally:
            timer.cancel()
            timer.join()


def slice_by_length(lengths: np.ndarray, limit: int) -> list[slice]:
    """Split rows into consecutive slices whose total length exceeds ``limit`` by at most one row."""
    slice_ids = lengths_to_offsets(lengths + 1)[:-1] // limit
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(slice_ids)).tolist(), len(lengths)]
        )
    ]


def slice_by_bytes(texts: pa.Array, limit: int) -> list[slice]:
    """Apply ``slice_by_length`` to the byte lengths of a string or binary array."""
    return slice_by_length(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``limit`` bytes of ``text`` to bound a task's memory usage."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], limit)
    )


def flatten(
    values: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a flat ``dtype`` array and row offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if values.null_count:
        values = values.fill_null(b"")
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def build_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose row ``i`` holds ``items[offsets[i]:offsets[i + 1]]``. Inverse of ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_struct_lists(
    row_indices: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build one list of structs per row. The inputs must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, with the total length as the last element."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each item in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges into a single concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset from 0 through ``len(data)``, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
