"""Count tokens per document without encoding the documents.

A text's token count is the sum of frequency times piece count over its distinct pre-tokens. Each distinct
pre-token in the corpus is tokenized once, and per-document token ids are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwake.llm.arrays import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    split_batches,
    build_struct_lists,
)
from shardwake.llm.corpus import build_keyed_schema, select_keyed_texts
from shardwake.llm.pre_tokens import TokenizerFile
from shardwake.session import materialize_as_table


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast_bytes: int = 16 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text of each input row.

    Counts match the ``tokenizers`` library for a ``.json`` file and ``sentencepiece`` for a ``.model`` file, without
    BOS/EOS tokens, truncation or padding. Special tokens in the text follow the library's default handling. Null text
    is treated as empty. Rows are counted independently regardless of their id, and other columns are ignored.

    The most frequent pre-tokens, up to ``max_broadcast_bytes``, are broadcast and joined map-side, which keeps hot
    keys out of the shuffle join used for the rest. The limit does not affect the result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer = TokenizerFile(tokenizer_path)
    texts = select_keyed_texts(docs)
    vocabulary = materialize_as_table(_count_pieces_per_pre_token(texts, tokenizer))
    frequent_lookup = docs.sparkSession.sparkContext.broadcast(
        _select_frequent_pre_tokens(vocabulary, max_broadcast_bytes)
    )
    # Materialize the generated row id so it stays stable if a downstream task is retried.
    partial_counts = materialize_as_table(
        _count_frequent_tokens(texts, tokenizer, frequent_lookup).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_counts = (
        partial_counts.select("row", F.inline("rare"))
        .join(vocabulary.select("pre_token", "n_pieces"), "pre_token")
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("n_pieces")).alias("n_rare"))
    )
    n_tokens = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))
    return partial_counts.join(rare_counts, "row", "left").select(
        "key.doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _count_pieces_per_pre_token(
    texts: DataFrame, tokenizer: TokenizerFile
) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus ``frequency`` and ``n_pieces``."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, BATCH_BYTES):
            pre_tokens = tokenizer.split(chunk["text"])
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.distinct,
                    "frequency": np.bincount(pre_tokens.indexes),
                }
            )

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_pieces = None
        for batch in batches:
            count_pieces = count_pieces or tokenizer.piece_counter()
            pre_tokens = batch["pre_token"].to_numpy(zero_copy_only=False)
            yield batch.append_column(
                "n_pieces", pa.array(map(count_pieces, pre_tokens), pa.int64())
            )

    return (
        texts.select("text")
        .mapInArrow(count_pre_tokens, "pre_token binary, frequency long")
        .groupBy("pre_token")
        .agg(F.sum("frequency").alias("frequency"))
        .mapInArrow(add_piece_counts, "pre_token binary, frequency long, n_pieces long")
    )


def _select_frequent_pre_tokens(vocabulary: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent pre-tokens, using the lowest power-of-two frequency cutoff that fits ``max_bytes``."""
    frequency_bucket = F.floor(F.log2("frequency"))
    sizes = (
        vocabulary.groupBy(frequency_bucket)
        .agg(F.sum(F.length("pre_token") + 12))
        .collect()
    )
    top_buckets = [
        bucket
        for bucket, _ in sizes
        if sum(size for other, size in sizes if other >= bucket) <= max_bytes
    ]
    return (
        vocabulary.where(frequency_bucket.isin(top_buckets))
        .select("pre_token", "n_pieces")
        .toArrow()
        .combine_chunks()
    )


def _count_frequent_tokens(
    texts: DataFrame, tokenizer: TokenizerFile, frequent_lookup: Broadcast[pa.Table]
) -> DataFrame:
    """For each text, count the tokens from frequent pre-tokens and list the ``rare`` ones with their frequencies."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, BATCH_BYTES):
            pre_tokens = tokenizer.split(chunk["text"])
            packed_keys, frequencies = np.unique(
                pre_tokens.rows << 32 | pre_tokens.indexes, return_counts=True
            )
            rows = packed_keys >> 32
            indexes = packed_keys & 0xFFFFFFFF
            n_pieces = _look_up_piece_counts(
                pre_tokens.distinct, frequent_lookup.value
            )[indexes]
            is_rare = n_pieces < 0
            rare_fields = {
                "pre_token": pre_tokens.distinct.take(indexes[is_rare]),
                "frequency": frequencies[is_rare],
            }
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                    "n_frequent": np.bincount(
                        rows, frequencies * n_pieces * ~is_rare, len(chunk)
                    ).astype(np.int64),
                    "rare": build_struct_lists(
                        rows[is_rare], len(chunk), **rare_fields
                    ),
                }
            )

    fields = "n_bytes long, n_frequent long, rare array<struct<pre_token: binary, frequency: long>>"
    return texts.mapInArrow(count_partition, build_keyed_schema(texts, fields))


def _look_up_piece_counts(pre_tokens: pa.Array, lookup: pa.Table) -> np.ndarray:
    """Return ``n_pieces`` for each of the distinct ``pre_tokens``, or -1 if it is missing from ``lookup``."""
    indexes = pc.index_in(lookup["pre_token"], pre_tokens)
    n_pieces = np.full(len(pre_tokens), -1)
    n_pieces[indexes.drop_null().to_numpy()] = (
        lookup["n_pieces"].filter(indexes.is_valid()).to_numpy()
    )
    return n_pieces
