"""Deduplication of long substrings across a corpus, using sharded suffix arrays.

A suffix array covers only one shard, so the text is partitioned by content to co-locate all occurrences of a window.

1. Every window is assigned an anchor (see ``anchors``). A window whose anchor occurs once in the corpus cannot repeat.
2. The remaining windows are grouped by the text region where their anchor first occurs, so overlapping texts are
   co-located as long *pieces*. Each high-frequency anchor gets its own group.
3. Identical pieces are deduplicated and counted before sorting. Each shard's suffix array and longest common
   prefixes (LCP) identify the repeated windows.
4. A skewed group is spread over several shards, so shard size does not grow with the number of texts containing a
   passage. Each of those shards deduplicates its windows locally, and the results are compared by 128-bit hash.

Passages shared between documents are found by the same steps, with each word encoded as a fixed-width code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.functions.binding import let
from shardwake.llm.anchors import MAX_REACH, SEGMENTS_SCHEMA, Segmenter
from shardwake.llm.arrays import (
    BATCH_BYTES,
    build_binary_array,
    limit_arrow_batch_size,
    split_batches,
    prefetch_when_idle,
    flatten,
    offsets_to_row_indices,
    run_start_mask,
    build_struct_lists,
)
from shardwake.llm.corpus import (
    WIDE_HASH_FIELDS,
    build_keyed_schema,
    select_keyed_texts,
    deduplicate_by_key,
    wide_hash,
)
from shardwake.llm.spans import (
    SPANS_SCHEMA,
    find_gaps,
    merge_spans,
    spans_or_empty,
    span,
)
from shardwake.llm.suffix_array import permuted_lcp, suffix_array
from shardwake.llm.words import Words
from shardwake.session import (
    fixed_parallelism,
    prepare_lookup,
    materialize,
    materialize_with_metric,
)

# Anchors with more segments than this are common. Together with the region size, this bounds the group size for
# all other anchors.
_COMMON_SEGMENTS = 32
_STRETCH_BITS = 14
_SEARCH_RESULT_SCHEMA = f"digest binary, owner long, repeats {SPANS_SCHEMA}, undecided {SPANS_SCHEMA}, text binary"
# A word code collision only causes a false match if all other words in the window also match.
_WORD_CODE_BYTES = 6


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 1 << 19,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere in the corpus.

    Texts are treated as UTF-8 bytes, and null as empty. All occurrences are removed, including the first, those
    within a single document and those that overlap. Substrings never cross document boundaries and are matched
    against the original input. ``shard_bytes`` is the target input size of a suffix array, which needs about 100
    times as much memory; it does not affect the result.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``removed_spans`` (merged spans of removed bytes),
    ``kept_bytes`` and ``text``, which is ``kept_bytes`` with U+FFFD wherever a removal split a character. Ids do not
    affect matching: they may be null, and a duplicate row counts as another copy of its text. Other columns are
    ignored.

    A passage of many short words may fall below ``min_bytes``. If ``passage_words`` is set, a second search adds
    ``shared_passages``: the merged spans of word positions covered by that many consecutive words that also occur
    in another document. Case and punctuation are ignored (see ``words``), words are compared by 48-bit hash, and
    duplicate rows count as one document. This search does not affect which bytes are removed.
    """
    if min_bytes < 2:
        raise ValueError("a repeated string needs at least two bytes")
    if passage_words is not None and passage_words < 1:
        raise ValueError("a passage needs at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    annotated = texts.join(
        prepare_lookup(_find_repeated_substrings(texts, min_bytes, shard_bytes)),
        "key",
        "left",
    )
    passage_cols = []
    if passage_words is not None:
        annotated = annotated.join(
            prepare_lookup(_find_shared_passages(texts, passage_words, shard_bytes)),
            "key",
            "left",
        )
        passage_cols = [
            spans_or_empty(F.col("shared_passages")).alias("shared_passages")
        ]
    removed_spans = F.col("removed_spans")
    kept_bytes = F.when(removed_spans.isNull(), F.col("text")).otherwise(
        let(F.col("text"), lambda text: _remove_byte_spans(text, removed_spans))
    )
    return annotated.select(
        "key.doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        spans_or_empty(removed_spans).alias("removed_spans"),
        kept_bytes.alias("kept_bytes"),
        *passage_cols,
    ).withColumn("text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))


def _find_repeated_substrings(
    texts: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the ``removed_spans`` for each ``key`` that has repeated substrings."""
    candidates = texts.join(
        prepare_lookup(
            _find_candidate_runs(materialize(_segment_texts(texts, min_bytes)))
        ),
        "key",
    )
    windows = _find_repeated_windows(
        candidates, min_bytes, shard_bytes, across_documents=False
    )
    return windows.groupBy("key").agg(
        _merge_window_spans(min_bytes).alias("removed_spans")
    )


def _find_shared_passages(
    texts: DataFrame, n_words: int, shard_bytes: int
) -> DataFrame:
    """Return the ``shared_passages`` for each ``key`` that shares a passage with another document."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(prefetch_when_idle(batches), BATCH_BYTES):
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "text": _encode_words(chunk["text"]),
                    "runs": chunk["runs"],
                }
            )

    window_bytes = n_words * _WORD_CODE_BYTES
    candidates = texts.join(
        prepare_lookup(
            _find_candidate_runs(
                materialize(_segment_texts(texts, window_bytes, _encode_words))
            )
        ),
        "key",
    )
    windows = _find_repeated_windows(
        candidates.mapInArrow(encode_batches, candidates.schema),
        window_bytes,
        shard_bytes,
        across_documents=True,
    )
    # Convert byte offsets to word positions. Only windows aligned to a code boundary represent whole words.
    word_windows = windows.withColumns(
        {bound: F.ceil(F.col(bound) / _WORD_CODE_BYTES) for bound in ("start", "end")}
    )
    return (
        word_windows.where(F.col("start") < F.col("end"))
        .groupBy("key")
        .agg(_merge_window_spans(n_words).alias("shared_passages"))
    )


def _encode_words(texts: pa.Array) -> pa.Array:
    """Encode each text as the concatenation of its fixed-width word codes."""
    words = Words(texts)
    codes = words.shingles(1).view(np.uint8).reshape(-1, 8)[:, :_WORD_CODE_BYTES]
    return build_binary_array(codes.ravel(), words.offsets * _WORD_CODE_BYTES)


def _find_repeated_windows(
    candidates: DataFrame, min_bytes: int, shard_bytes: int, across_documents: bool
) -> DataFrame:
    """Narrow the candidate ``runs`` of each ``text`` to runs of repeated window starts: ``key``, ``start``, ``end``."""
    pieces, total_bytes = _extract_pieces(candidates, min_bytes)
    n_shards = max(
        total_bytes // shard_bytes, fixed_parallelism(candidates.sparkSession)
    )
    shards = _assign_shards(pieces, n_shards, total_bytes // n_shards + 1)
    shard_results = materialize(_search_shards(shards, min_bytes, across_documents))
    cross_shard_repeats = _find_cross_shard_repeats(
        shard_results, min_bytes, across_documents
    )
    repeats = shard_results.select("digest", "repeats").unionByName(cross_shard_repeats)
    return (
        pieces.select("key", "start", "digest")
        .join(repeats.where(F.size("repeats") > 0), "digest")
        .select("key", "start", F.explode("repeats").alias("repeat"))
        .select(
            "key",
            *(
                (F.col("start") + F.col("repeat")[bound]).alias(bound)
                for bound in ("start", "end")
            ),
        )
    )


def _merge_window_spans(size: int) -> Column:
    """Aggregate runs of window starts into the merged spans covered by their windows."""
    return merge_spans(F.collect_set(span(F.col("start"), F.col("end") + size - 1)))


def _segment_texts(
    texts: DataFrame,
    min_bytes: int,
    encode: Callable[[pa.Array], pa.Array] = lambda text: text,
) -> DataFrame:
    """Apply ``encode`` to each text and segment the result, returning ``key`` and ``segments``."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(min_bytes, reach=min(2 * min_bytes // 3, MAX_REACH))
        for chunk in split_batches(batches, BATCH_BYTES):
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "segments": segmenter.segments(encode(chunk["text"])),
                }
            )

    return texts.mapInArrow(
        segment_batches, build_keyed_schema(texts, f"segments {SEGMENTS_SCHEMA}")
    )


def _find_candidate_runs(segmented: DataFrame) -> DataFrame:
    """For each ``key``, return the ``runs`` of window starts that may repeat, each with its ``group``."""
    segments = segmented.select("key", F.inline("segments"))
    # Region ids sort by document first, so documents rank in the same order for every anchor.
    region_id = F.shiftleft(F.xxhash64("key"), 31 - _STRETCH_BITS).bitwiseOR(
        F.shiftright("start", _STRETCH_BITS)
    )
    is_common = F.count("*") > _COMMON_SEGMENTS
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(
            is_common.alias("is_common"),
            F.when(is_common, F.col("anchor"))
            .otherwise(F.min(region_id))
            .alias("group"),
            F.sum("sightings").alias("all_sightings"),
        )
        .where(F.col("all_sightings") > 1)
    )
    return (
        deduplicate_by_key(segmented, segmented)
        .select("key", F.inline("segments"))
        .join(prepare_lookup(repeated_anchors), "anchor")
        .repartition("key")
        .groupBy(
            "key", "group", "is_common", F.when(F.col("is_common"), F.col("start"))
        )
        .agg(
            merge_spans(F.collect_set(span(F.col("start"), F.col("end")))).alias(
                "merged"
            )
        )
        .select("key", "group", "is_common", F.inline("merged"))
        .groupBy("key")
        .agg(
            F.collect_list(F.struct("start", "end", "group", "is_common")).alias("runs")
        )
    )


def _extract_pieces(texts: DataFrame, min_bytes: int) -> tuple[DataFrame, int]:
    """Materialize one piece of ``text`` per entry in ``runs``, and return the pieces and their total bytes."""

    def extract_piece(text: Column, run: Column) -> Column:
        return run.withField(
            "text",
            F.substring(
                text, run["start"] + 1, run["end"] - run["start"] + min_bytes - 1
            ),
        )

    pieces = let(
        F.col("text"),
        lambda text: F.transform("runs", lambda run: extract_piece(text, run)),
    )
    piece_rows = texts.select("key", F.inline(pieces)).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    return materialize_with_metric(piece_rows, F.sum(F.length("text")))


def _assign_shards(pieces: DataFrame, n_shards: int, shard_bytes: int) -> DataFrame:
    """Assign each piece a ``shard``, salting skewed groups, then deduplicate the pieces and count their ``copies``.

    ``is_spread`` flags pieces from a salted group. ``owner`` and ``last_owner`` are the minimum and maximum hash
    of the documents containing the piece.
    """
    skewed_groups = (
        pieces.where("is_common")
        .select("group", "digest", F.length("text").alias("size"))
        .distinct()
        .groupBy("group")
        .agg(F.ceil(F.sum("size") / shard_bytes).alias("n_parts"))
        .where(F.col("n_parts") > 1)
    )
    salt = F.pmod(F.xxhash64("digest"), F.coalesce("n_parts", F.lit(1)))
    shard = (F.pmod(F.xxhash64("group"), F.lit(n_shards)) + salt) % n_shards
    doc_hash = F.xxhash64("key")
    return (
        pieces.join(prepare_lookup(skewed_groups), "group", "left")
        .groupBy(
            shard.alias("shard"),
            F.col("n_parts").isNotNull().alias("is_spread"),
            "digest",
            "text",
        )
        .agg(
            F.count("*").alias("copies"),
            F.min(doc_hash).alias("owner"),
            F.max(doc_hash).alias("last_owner"),
        )
    )


def _search_shards(
    pieces: DataFrame, min_bytes: int, across_documents: bool
) -> DataFrame:
    """Find the windows that repeat within each shard, and return runs of their starts per piece as ``repeats``.

    For salted groups, one occurrence of each distinct window is also listed in ``undecided``, along with the
    ``text``. With ``across_documents``, so is every occurrence of a window found in only one document in the shard.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        data, offsets = flatten(shard["text"])
        piece_indices = offsets_to_row_indices(offsets)

        def mask_to_runs(mask: np.ndarray) -> pa.Array:
            bounds = (
                np.flatnonzero(np.diff(mask, prepend=False, append=False))
                .reshape(-1, 2)
                .T
            )
            starts, ends = (bounds - offsets[piece_indices[bounds[0]]]).astype(np.int32)
            return build_struct_lists(
                piece_indices[bounds[0]], len(shard), start=starts, end=ends
            )

        is_window_start = np.arange(len(data)) + min_bytes <= offsets[piece_indices + 1]
        positions, window_ids = _group_equal_windows(data, is_window_start, min_bytes)
        is_repeated, is_selected = np.zeros((2, len(data)), bool)
        is_repeated[positions] = _is_repeated(
            shard, piece_indices[positions], window_ids, across_documents
        )
        is_selected[positions] = run_start_mask(window_ids) | ~is_repeated[positions]
        return pa.table(
            {
                "digest": shard["digest"],
                "owner": shard["owner"],
                "repeats": mask_to_runs(is_repeated),
                "undecided": mask_to_runs(
                    is_selected & shard["is_spread"].to_numpy()[piece_indices]
                ),
                "text": pc.if_else(shard["is_spread"], shard["text"], None),
            }
        )

    return pieces.groupBy("shard").applyInArrow(search_shard, _SEARCH_RESULT_SCHEMA)


def _group_equal_windows(
    data: np.ndarray, is_window_start: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all window starts sorted by window content, each with an id shared by identical windows.

    Suffixes with a common prefix of ``min_bytes`` are adjacent in the suffix array. Windows that would cross into
    the next piece are filtered out, so no separator is needed between pieces.
    """
    suffixes = suffix_array(data)
    window_ids = np.cumsum((permuted_lcp(data, suffixes) < min_bytes)[suffixes])
    is_valid = is_window_start[suffixes]
    return suffixes[is_valid], window_ids[is_valid]


def _is_repeated(
    shard: pa.Table,
    piece_indices: np.ndarray,
    window_ids: np.ndarray,
    across_documents: bool,
) -> np.ndarray:
    """Flag the sorted windows that repeat within the shard (in another document, if ``across_documents`` is set)."""
    if not across_documents:
        return (np.bincount(window_ids, shard["copies"].to_numpy()[piece_indices]) > 1)[
            window_ids
        ]
    group_starts = np.flatnonzero(run_start_mask(window_ids))
    min_doc_hash = np.minimum.reduceat(
        shard["owner"].to_numpy()[piece_indices], group_starts
    )
    max_doc_hash = np.maximum.reduceat(
        shard["last_owner"].to_numpy()[piece_indices], group_starts
    )
    return np.repeat(
        min_doc_hash < max_doc_hash, np.diff(group_starts, append=len(window_ids))
    )


def _find_cross_shard_repeats(
    shard_results: DataFrame, min_bytes: int, across_documents: bool
) -> DataFrame:
    """For each ``digest``, return the ``undecided`` windows that also occur in another shard as ``repeats``."""

    def hash_window(text: Column, start: Column) -> Column:
        return F.struct(
            start.alias("start"),
            wide_hash(F.substring(text, start + 1, min_bytes)).alias("hash"),
        )

    starts = F.flatten(
        F.transform("undecided", lambda run: F.sequence(run["start"], run["end"] - 1))
    )
    hashed_windows = let(
        F.col("text"),
        lambda text: F.transform(starts, lambda start: hash_window(text, start)),
    )
    windows = shard_results.select(
        "digest", "owner", "repeats", F.inline(hashed_windows)
    ).select("*", "hash.*")
    is_repeated = F.count("*") > 1
    if across_documents:
        shared_in_shard = F.exists(
            "repeats", lambda run: F.col("start").between(run["start"], run["end"] - 1)
        )
        is_repeated &= F.bool_or(shared_in_shard) | (F.min("owner") < F.max("owner"))
    repeated_hashes = (
        windows.groupBy(*WIDE_HASH_FIELDS)
        .agg(is_repeated.alias("is_repeated"))
        .where("is_repeated")
    )
    return (
        windows.join(prepare_lookup(repeated_hashes), WIDE_HASH_FIELDS, "left_semi")
        .groupBy("digest")
        .agg(
            merge_spans(F.collect_list(span(F.col("start"), F.col("start") + 1))).alias(
                "repeats"
            )
        )
    )


def _remove_byte_spans(text: Column, runs: Column) -> Column:
    """Remove the bytes covered by ``runs`` from ``text``. Casting between binary and string preserves the bytes."""

    def extract_gap(gap: Column) -> Column:
        return F.substring(text, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        )

    return F.concat_ws(
        "", F.transform(find_gaps(runs, F.length(text)), extract_gap)
    ).cast("binary")
