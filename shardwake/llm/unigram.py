"""Encode text to SentencePiece ids with unigram Viterbi search, and decode ids back to text.

See Kudo, "Subword Regularization" (2018). Encoding and decoding are single-column Arrow UDFs and need no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shardwake.llm.arrays import (
    BATCH_BYTES,
    build_binary_array,
    limit_arrow_batch_size,
    prefetch_when_idle,
    flatten,
    lengths_to_offsets,
    expand_ranges,
    slice_by_bytes,
)
from shardwake.llm.corpus import once
from shardwake.llm.piece_trie import PieceTrie

WHITESPACE_MARKER = "▁"
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_SPACE = ord(" ")
_UNKNOWN_SURFACE = "\N{REPLACEMENT CHARACTER}".encode()
_FALLBACK = -1
# An out-of-vocabulary character scores this much lower than the rarest piece.
_FALLBACK_PENALTY = 10.0
_LATTICE_BYTES = 1 << 16


class UnigramModel:
    """A unigram tokenizer built from all ``pieces``, indexed by id, and the log ``scores`` of the text pieces.

    The pieces ``<0x00>`` to ``<0xFF>`` provide byte fallback for out-of-vocabulary characters. Other ids without a
    score are control symbols, which encoding never emits and which decode to an empty string.
    """

    def __init__(self, pieces: Sequence[str], scores: Mapping[int, float]) -> None:
        byte_ids = {
            int(match[1], 16): i
            for i, piece in enumerate(pieces)
            if (match := _BYTE_PIECE.fullmatch(piece))
        }
        if len(byte_ids) < 256:
            raise ValueError("the vocabulary needs the 256 byte pieces to fall back on")
        text_surfaces = {
            i: pieces[i].replace(WHITESPACE_MARKER, " ").encode() for i in scores
        }
        surfaces = text_surfaces | {i: bytes([byte]) for byte, i in byte_ids.items()}
        self._surfaces = pa.array(
            [*(surfaces.get(i, b"") for i in range(len(pieces))), _UNKNOWN_SURFACE]
        )
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        self._trie = PieceTrie({surface: i for i, surface in text_surfaces.items()})
        self._splits_at_spaces = not any(
            b" " in surface.lstrip(b" ") for surface in text_surfaces.values()
        )
        self.scores = np.full(
            len(pieces) + 1, min(scores.values(), default=0.0) - _FALLBACK_PENALTY
        )
        self.scores[list(scores)] = list(scores.values())

    @classmethod
    def load(cls, path: str) -> UnigramModel:
        """Load the vocabulary from a SentencePiece ``.model`` file.

        Unigram models store log probabilities as scores. BPE models store integer merge ranks instead, so their
        pieces are assigned log probabilities by rank using Zipf's law. In that case the ids match the original model,
        but text is segmented by maximum likelihood rather than by applying the merges.
        """
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        scores = {
            i: processor.get_score(i)
            for i in ids
            if not any(is_special(i) for is_special in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = dict(
                zip(scores, np.log(zipf_weights / zipf_weights.sum()), strict=True)
            )
        return cls([processor.id_to_piece(i) for i in ids], scores)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids. If no piece spans a space, each distinct word is segmented only once."""
        data, offsets = flatten(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_spaces:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = build_binary_array(data, boundaries).dictionary_encode()
        id_chunks = (
            self._search(words.dictionary[chunk])
            for chunk in slice_by_bytes(words.dictionary, _LATTICE_BYTES)
        )
        encoded = pa.concat_arrays(
            [pa.array([], pa.list_(pa.int32())), *id_chunks]
        ).take(words.indices)
        text_offsets = encoded.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(
            text_offsets, encoded.values, mask=texts.is_null()
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, stripping the leading space added by encoding."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._surfaces) - 1
        data, offsets = flatten(
            self._surfaces.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        decoded = build_binary_array(
            data,
            offsets[
                lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
            ],
        )
        texts = pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )
        return pc.if_else(encoded.is_valid(), texts, None)

    def _search(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word's highest-scoring segmentation."""
        data, offsets = flatten(words)
        is_char_boundary = np.append(data & 0xC0 != 0x80, True)
        is_char_boundary[offsets] = True
        char_offsets = np.flatnonzero(is_char_boundary)
        char_starts = char_offsets[:-1]
        char_ends = char_offsets[1:]
        starts, ends, ids = self._trie.matches(
            data, char_starts, np.repeat(offsets[1:], np.diff(offsets))[char_starts]
        )
        is_aligned = is_char_boundary[ends]
        starts = np.concatenate((char_starts, starts[is_aligned]))
        ends = np.concatenate((char_ends, ends[is_aligned]))
        ids = np.concatenate((np.full(len(char_starts), _FALLBACK), ids[is_aligned]))

        path = _viterbi_path(starts, ends, self.scores[ids], len(data))
        ids_by_position = np.full(len(data), _FALLBACK, np.int32)
        ids_by_position[starts[path]] = ids[path]
        fallback_edges = path[ids[path] == _FALLBACK]
        fallback_positions = expand_ranges(
            starts[fallback_edges], ends[fallback_edges] - starts[fallback_edges]
        )
        ids_by_position[fallback_positions] = self._byte_ids[data[fallback_positions]]
        positions = np.flatnonzero(ids_by_position != _FALLBACK)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets).astype(np.int32),
            ids_by_position[positions],
        )


def encode_texts(
    docs: DataFrame,
    model: UnigramModel,
    source: str = "text",
    target: str = "token_ids",
) -> DataFrame:
    """Add or replace the ``target`` column with the token ids of the best segmentation of the full text.

    Spaces are encoded as the whitespace marker, and one marker is prepended to the text. No normalization is applied
    and literal markers in the text use byte fallback, so ``decode_ids`` restores every text exactly. Null text encodes
    to null and empty text to an empty list. Ties go to the segmentation with the longer last piece. Rows are encoded
    independently, and all other columns are unchanged.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            model.encode(texts[chunk])
            for texts in prefetch_when_idle(batches)
            for chunk in slice_by_bytes(texts, BATCH_BYTES)
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(target, once(encode(F.col(source).cast("string"))))


def decode_ids(
    docs: DataFrame,
    model: UnigramModel,
    source: str = "token_ids",
    target: str = "text",
) -> DataFrame:
    """Add or replace the ``target`` column with the text decoded from the token ids.

    A null list decodes to null, and control symbols are skipped. Null ids, out-of-vocabulary ids and byte pieces that
    form invalid UTF-8 decode to U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.decode, prefetch_when_idle(batches))

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(target, F.make_valid_utf8(decode(source).cast("string")))


def encode_and_verify(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` (0 for null) and the round-trip check ``restores_text`` per row.

    Combines ``encode_texts`` and ``decode_ids`` in one UDF so the ids cross the Python/JVM boundary only once.
    """

    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        restores_text = pc.equal(model.decode(ids), texts.cast(pa.binary())).fill_null(
            True
        )
        n_tokens = ids.value_lengths().fill_null(0).cast(pa.int64())
        return pa.StructArray.from_arrays(
            [ids, n_tokens, restores_text], ["token_ids", "n_tokens", "restores_text"]
        )

    @F.arrow_udf(
        "struct<token_ids: array<int>, n_tokens: long, restores_text: boolean>"
    )
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            encode_and_verify_batch(texts[chunk])
            for texts in prefetch_when_idle(batches)
            for chunk in slice_by_bytes(texts, BATCH_BYTES)
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        "doc_id", F.inline(F.array(encode(F.col("text").cast("string"))))
    )


def _viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edge indexes of the highest-scoring path from 0 to ``size``. Ties at a node go to the last edge listed.

    The lattice splits into independent segments at positions that no edge spans. The forward pass is vectorized across
    segments and advances one byte per step.
    """
    max_ends = np.zeros(size + 1, np.int64)
    np.maximum.at(max_ends, starts + 1, ends)
    positions = np.arange(size + 1)
    is_boundary = np.maximum.accumulate(max_ends) <= positions
    depths = (positions - np.maximum.accumulate(positions * is_boundary))[starts]

    order = np.argsort(depths.astype(np.min_scalar_type(depths.max())), kind="stable")
    # Every segment takes its initial score from position 0.
    sources = np.where(depths == 0, 0, starts)[order]
    targets = ends[order]
    edge_scores = scores[order]
    best_scores = np.append(0.0, np.full(size, -np.inf))
    for start, stop in pairwise(lengths_to_offsets(np.bincount(depths)).tolist()):
        np.maximum.at(
            best_scores,
            targets[start:stop],
            best_scores[sources[start:stop]] + edge_scores[start:stop],
        )

    backpointers = np.zeros(size + 1, np.int64)
    best_edges = np.flatnonzero(
        best_scores[sources] + edge_scores == best_scores[targets]
    )
    np.maximum.at(backpointers, targets[best_edges], order[best_edges])
    on_path = np.zeros(len(starts), bool)
    frontier = np.flatnonzero(is_boundary)[1:]
    while len(frontier):
        edges = backpointers[frontier]
        on_path[edges] = True
        frontier = starts[edges[depths[edges] > 0]]
    return np.flatnonzero(on_path)
