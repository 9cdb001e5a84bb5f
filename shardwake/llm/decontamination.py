"""Benchmark contamination detection using a set similarity join with prefix filtering.

A benchmark window is a set of word shingles. A passage that contains enough of them must contain one of the window's
rarest shingles, its *prefix*, so only prefix shingles are joined with the corpus:

1. The first scan counts the corpus frequency of each benchmark shingle, to rank them by rarity.
2. The second scan extracts occurrences of prefix shingles with their surrounding context.
3. These candidates are joined to the windows, filtered by length and position, and verified word by word.

The texts are never shuffled. See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.functions.binding import let
from shardwake.llm.arrays import (
    limit_arrow_batch_size,
    split_batches,
    build_struct_lists,
)
from shardwake.llm.bloom import BloomFilter
from shardwake.llm.corpus import (
    join_by_key,
    build_keyed_schema,
    select_keyed_texts,
    text_or_empty,
)
from shardwake.llm.spans import covered_length, merge_spans, spans_or_empty, span
from shardwake.llm.words import Words, extract_words
from shardwake.session import SizedDataFrame, prepare_lookup, materialize

_CHUNK_BYTES = 1 << 19
_PROBES_SCHEMA = (
    "array<struct<position: int, shingle: long, context_start: int, context: binary>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find the spans of each document that match a window of a ``benchmark`` item (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches a passage
    of the same length when the fraction of its shingles found at the same positions is at least ``containment``. A
    value of 1 requires an exact word match; lower values tolerate substitutions.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``hit_spans`` (merged spans of matched words),
    ``n_hit`` (matched word count), ``item_ids`` (distinct, as sorted strings) and ``contaminated``.

    Null and empty texts in either input have no words, and an empty benchmark matches nothing. Items with a null id
    can match but are omitted from ``item_ids``. A document's result depends only on its text, so null ids and
    duplicate rows get no special handling. Other columns are ignored.
    """
    word_counts, hits = _search(
        docs, benchmark, window_words, shingle_words, containment
    )
    spans = spans_or_empty(F.col("hit_spans"))
    return word_counts.join(hits, "key", "left").select(
        "key.doc_id",
        "n_words",
        spans.alias("hit_spans"),
        covered_length(spans).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("hit_spans").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would flag, preserving all columns."""
    _, hits = _search(docs, benchmark, window_words, shingle_words, containment)
    return join_by_key(docs, hits.select("key"), "left_anti")


def _search(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    containment: float,
) -> tuple[DataFrame, DataFrame]:
    """Return ``key`` and ``n_words`` for every row, and ``hit_spans`` and ``item_ids`` for each contaminated key."""
    if not (1 <= shingle_words <= window_words and 0 < containment <= 1):
        raise ValueError(
            "shingles must fit into windows, and containment must be above 0 and at most 1"
        )
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_keyed_texts(docs)
    item_windows = materialize(
        _build_benchmark_windows(benchmark, window_words, shingle_words)
    )
    sizes = [
        row.shingle_words
        for row in item_windows.select("shingle_words").distinct().collect()
    ] or [shingle_words]

    min_overlap = F.greatest(
        F.ceil(F.size("shingles") * containment - 1e-9), F.lit(1)
    ).cast("int")
    windows = item_windows.drop("item_id").distinct().withColumn("needed", min_overlap)
    all_shingles = item_windows.select(F.explode("shingles").alias("shingle"))
    prefixes = SizedDataFrame(
        _select_prefix_shingles(
            windows, _count_shingles(texts, BloomFilter(all_shingles, "shingle"), sizes)
        )
    )
    doc_probes = materialize(
        _extract_probes(
            texts, BloomFilter(prefixes.rows, "shingle"), sizes, window_words
        )
    )

    start = F.col("position") - F.col("offset")
    length = F.size("window")
    passage = F.slice(
        extract_words(F.col("context").cast("string")),
        start - F.col("context_start") + 1,
        length,
    )
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    occurrences = (
        doc_probes.select("key", "n_words", F.inline("probes"))
        .join(prefixes.join_side(), "shingle")
        .where(
            F.when(in_bounds, let(passage, _count_aligned_shingles) >= F.col("needed"))
        )
        .select("key", "window", span(start, start + length).alias("span"))
    )
    hits = (
        occurrences.join(
            prepare_lookup(item_windows.select("window", "item_id").distinct()),
            "window",
        )
        .groupBy("key")
        .agg(
            merge_spans(F.collect_set("span")).alias("hit_spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return doc_probes.select("key", "n_words"), hits


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Build one row per item and window, with its words (``window``), hashed ``shingles`` and ``shingle_words``."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            words = Words(chunk["text"])
            hashes = words.shingles(shingle_words).view(np.int64)
            yield chunk.append_column(
                "hashes",
                pa.ListArray.from_arrays(words.offsets.astype(np.int32), hashes),
            )

    def build_windows(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(window_words))
        shingle_size = F.least(length, F.lit(shingle_words))
        return F.transform(
            F.slice(words, 1, F.size(words) - length + 1),
            lambda _, start: F.struct(
                F.slice(words, start + 1, length).alias("window"),
                F.slice("hashes", start + 1, length - shingle_size + 1).alias(
                    "shingles"
                ),
                shingle_size.alias("shingle_words"),
            ),
        )

    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    hashed_items = items.mapInArrow(
        hash_items, "item_id string, text string, hashes array<long>"
    )
    return hashed_items.select(
        "item_id", F.inline(let(extract_words(F.col("text")), build_windows))
    )


def _select_prefix_shingles(windows: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, one more than the allowed mismatches, with their ``offset``."""
    window_shingles = windows.select(
        "window",
        "shingle_words",
        "needed",
        (F.size("shingles") - F.col("needed") + 1).alias("prefix_length"),
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    sort_key = F.struct(
        F.coalesce("frequency", F.lit(0)).alias("frequency"), "shingle", "offset"
    )
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("window", "shingle_words", "needed", "prefix_length")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("ordered"))
        .select(
            "window",
            "shingle_words",
            "needed",
            F.inline(F.slice("ordered", 1, F.col("prefix_length"))),
        )
        .where(F.col("frequency") > 0)
    )


def _count_aligned_shingles(passage: Column) -> Column:
    """Count positions where ``window`` and an equal-length passage share a shingle, comparing words, not hashes."""
    size = F.col("shingle_words")
    starts = F.sequence(F.lit(1), F.size("window") - size + 1)
    return F.size(
        F.filter(
            starts,
            lambda start: F.slice(passage, start, size)
            == F.slice("window", start, size),
        )
    )


def _filter_shingles(
    words: Words, bloom_filter: BloomFilter, sizes: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of each shingle that passes the Bloom filter, sorted by index."""
    word_indices, hashes = [], []
    for size in sizes:
        shingles = words.shingles(size).view(np.int64)
        candidates = bloom_filter.matches(shingles)
        word_indices.append(candidates[words.remaining[candidates] >= size])
        hashes.append(shingles[word_indices[-1]])
    order = np.argsort(np.concatenate(word_indices), kind="stable")
    return np.concatenate(word_indices)[order], np.concatenate(hashes)[order]


def _count_shingles(
    texts: DataFrame, bloom_filter: BloomFilter, sizes: list[int]
) -> DataFrame:
    """Count the corpus ``frequency`` of each ``shingle`` in the texts that passes the Bloom filter."""

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            _, hashes = _filter_shingles(Words(chunk["text"]), bloom_filter, sizes)
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "frequency"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_per_chunk, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _extract_probes(
    texts: DataFrame, bloom_filter: BloomFilter, sizes: list[int], window_words: int
) -> DataFrame:
    """Return each text's ``n_words`` and ``probes``: candidate shingles with enough context to verify any window."""

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            words = Words(chunk["text"])
            word_indices, hashes = _filter_shingles(words, bloom_filter, sizes)
            first_word = word_indices - np.minimum(
                words.position[word_indices], window_words - 1
            )
            last_word = (
                word_indices
                + np.minimum(words.remaining[word_indices], window_words)
                - 1
            )
            bounds = zip(words.starts[first_word], words.ends[last_word], strict=True)
            probes = build_struct_lists(
                words.row[word_indices],
                len(chunk),
                position=words.position[word_indices].astype(np.int32),
                shingle=hashes,
                context_start=words.position[first_word].astype(np.int32),
                context=pa.array(
                    [words.data[start:end].tobytes() for start, end in bounds],
                    pa.binary(),
                ),
            )
            yield pa.record_batch(
                {"key": chunk["key"], "n_words": words.counts, "probes": probes}
            )

    return texts.mapInArrow(
        build_probes,
        build_keyed_schema(texts, f"n_words long, probes {_PROBES_SCHEMA}"),
    )
