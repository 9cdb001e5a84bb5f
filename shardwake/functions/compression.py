"""A converter for applications that store compressed text in binary attributes."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BATCH_CHARACTERS = 16 << 20


def inflate_text(base64_payload: Column) -> Column:
    """Decompress a base64 payload to UTF-8 text; null unless it starts with an intact zlib (RFC 1950) stream."""
    return F.arrow_udf(_decompress_batches, "string")(F.unbase64(base64_payload))


def _decompress_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Decompress each batch, flushing output at a size threshold because text can expand by a factor of 1,000."""
    for batch in batches:
        texts, buffered_chars = [], 0
        for value in batch.to_pylist():
            texts.append(_decompress(value) if value else None)
            buffered_chars += len(texts[-1] or "")
            if buffered_chars >= _BATCH_CHARACTERS:
                yield pa.array(texts, pa.string())
                texts, buffered_chars = [], 0
        if texts:
            yield pa.array(texts, pa.string())


def _decompress(value: bytes) -> str | None:
    try:
        return zlib.decompress(value).decode()
    except (zlib.error, UnicodeDecodeError):
        return None
