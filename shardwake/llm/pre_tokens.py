"""Pre-tokenize texts at guaranteed token boundaries and count each pre-token's pieces with the tokenizer library."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise, product
from pathlib import Path
from string import ascii_letters, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shardwake.llm.arrays import (
    build_binary_array,
    flatten,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from shardwake.llm.unigram import WHITESPACE_MARKER

# This byte never occurs in UTF-8. It marks a text's first pre-token, which some tokenizers prefix with a space.
_START_MARKER = b"\xff"
# Left context prepended to every non-initial pre-token when counting its pieces.
_CONTEXT = "a"
_SPACE = ord(" ")
# Non-ASCII characters that some tokenizers treat as whitespace. U+3000 is the highest Unicode whitespace code point.
_UNICODE_WHITESPACE = [
    *filter(str.isspace, map(chr, range(0x80, 0x3001))),
    *"\u180e\u200b\ufeff",
    WHITESPACE_MARKER,
]


class PreTokens(NamedTuple):
    """A batch's dictionary-encoded pre-tokens: the ``distinct`` values, plus each occurrence's index and source row."""

    distinct: pa.Array
    indexes: np.ndarray
    rows: np.ndarray


class TokenizerFile:
    """A ``tokenizers`` ``.json`` or ``sentencepiece`` ``.model`` file, serialized with the tasks that use it.

    Texts are split only between bytes that the tokenizer is known never to merge: after a word, before whitespace or
    punctuation. Running the tokenizer's own pattern in another regex engine would give incorrect splits wherever their
    Unicode tables differ. Any remaining splits are left to the library, so the counts always sum to the correct total.
    """

    def __init__(self, path: str) -> None:
        self._is_json = Path(path).suffix == ".json"
        if not self._is_json and Path(path).suffix != ".model":
            raise ValueError(f"expected a .json or .model file, not {path}")
        self._content = Path(path).read_bytes()
        self._splits = self._json_splits() if self._is_json else self._model_splits()
        self._ends_blank = np.zeros((256, 256), bool)
        for char in _UNICODE_WHITESPACE:
            self._ends_blank[tuple(char.encode()[-2:])] = True

    def split(self, texts: pa.Array) -> PreTokens:
        """Split a batch of texts into pre-tokens. Null and empty texts produce none."""
        data, offsets = flatten(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], _START_MARKER[0])
        offsets = offsets + lengths_to_offsets(is_nonempty)
        candidate_mask = (
            data[1:].tobytes().translate(self._splits.any(axis=0).tobytes())
        )
        candidates = np.flatnonzero(np.frombuffer(candidate_mask, bool)) + 1
        prev_bytes = data[candidates - 1]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = (
            self._splits[prev_bytes, data[candidates]]
            & ~self._ends_blank[data[candidates - 2], prev_bytes]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = build_binary_array(data, boundaries).dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets_to_row_indices(np.searchsorted(boundaries, offsets)),
        )

    def piece_counter(self) -> Callable[[bytes], int]:
        """Return a function that counts the pieces in a pre-token."""
        if self._is_json:
            encode = partial(self._json_tokenizer().encode, add_special_tokens=False)
        else:
            encode = SentencePieceProcessor(model_proto=self._content).encode
        n_context_pieces = len(encode(_CONTEXT))

        def count_pieces(pre_token: bytes) -> int:
            if pre_token.startswith(_START_MARKER):
                return len(encode(pre_token[1:].decode(errors="replace")))
            return (
                len(encode(_CONTEXT + pre_token.decode(errors="replace")))
                - n_context_pieces
            )

        return count_pieces

    def _json_tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _json_splits(self) -> np.ndarray:
        """Return a mask of the byte pairs that the pre-tokenizer splits and no added token spans."""
        tokenizer = self._json_tokenizer()
        splits = np.zeros((256, 256), bool)
        if tokenizer.pre_tokenizer is None:
            return splits

        def is_boundary(before: str, after: str) -> bool:
            probe = before + after + _CONTEXT
            normalized = (
                tokenizer.normalizer.normalize_str(probe)
                if tokenizer.normalizer
                else probe
            )
            pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            return all(end <= 1 or start >= 1 for _, (start, end) in pre_tokens)

        alphanumerics = ascii_letters + digits
        for before, after in [
            *product(alphanumerics, punctuation),
            *product(alphanumerics + punctuation, " \t\r\n"),
        ]:
            splits[ord(before), ord(after)] = is_boundary(
                before, after
            ) and is_boundary(_CONTEXT, after)
        splits[0x80:0xC0, _SPACE] = all(
            is_boundary(before, " ") for before in _CONTEXT + "ß€"
        )
        for token in tokenizer.get_added_tokens_decoder().values():
            for case_variant in {
                token.content.encode(),
                token.content.upper().encode(),
                token.content.lower().encode(),
            }:
                for pair in pairwise(case_variant):
                    splits[pair] = False
                splits[case_variant[-1], :] &= not (token.rstrip or token.single_word)
                splits[:, case_variant[0]] &= not token.single_word
        return splits & splits[ord(_CONTEXT)]

    def _model_splits(self) -> np.ndarray:
        """Return a mask that splits between a visible character and a space, unless any piece spans a space."""
        model = SentencePieceProcessor(model_proto=self._content)
        pieces = map(model.id_to_piece, range(model.get_piece_size()))
        splits = np.zeros((256, 256), bool)
        if not any(
            WHITESPACE_MARKER in piece.lstrip(WHITESPACE_MARKER) for piece in pieces
        ):
            splits[0x21:0x7F, _SPACE] = splits[0x80:0xC0, _SPACE] = True
        return splits
