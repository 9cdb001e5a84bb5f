import time
from functools import cache
from operator import length_hint

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shardwake.llm import UnigramModel, decode_ids, encode_and_verify, encode_texts
from shardwake.llm.arrays import prefetch_when_idle
from shardwake.llm.piece_trie import PieceTrie
from shardwake.llm.queries import PIECE_MODEL, piece_encoding, tokenizer_path
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    table,
    collect_multiset,
)
from tests.support.rows import get_query_plan

BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]


@cache
def public_model():
    path = tokenizer_path(PIECE_MODEL)
    return UnigramModel.load(path), SentencePieceProcessor(model_file=path)


def segment(scores, texts):
    """Segment each text into pieces using a synthetic vocabulary."""
    pieces = [*scores, *BYTE_PIECES]
    model = UnigramModel(pieces, dict(enumerate(scores.values())))
    return [
        [pieces[i] for i in ids]
        for ids in model.encode(pa.array(texts, pa.string())).to_pylist()
    ]


def brute_force_segment(scores, text):
    """Return the highest-scoring segmentation using dynamic programming over prefixes."""
    text = text and "▁" + text.replace(" ", "▁")
    best = [(0, [])]
    for end in range(1, len(text) + 1):
        candidates = [
            (start, scores[piece], [piece])
            for start in range(end)
            if (piece := text[start:end]) in scores
        ]
        byte_fallback = [
            BYTE_PIECES[byte] for byte in text[end - 1].replace("▁", " ").encode()
        ]
        candidates.append((end - 1, min(scores.values()) - 10, byte_fallback))
        start, score, pieces = max(
            candidates, key=lambda candidate: best[candidate[0]][0] + candidate[1]
        )
        best.append((best[start][0] + score, best[start][1] + pieces))
    return best[-1][1]


@settings(deadline=None, derandomize=True)
@given(st.sets(st.binary(min_size=1, max_size=4), min_size=1, max_size=60))
def test_trie_finds_every_piece_at_every_position(pieces):
    ids = {piece: i for i, piece in enumerate(sorted(pieces))}
    text = b"".join(ids)
    matches = PieceTrie(ids).matches(
        np.frombuffer(text, np.uint8),
        np.arange(len(text)),
        np.full(len(text), len(text)),
    )
    expected = {
        (start, start + len(piece), i)
        for piece, i in ids.items()
        for start in range(len(text))
        if text.startswith(piece, start)
    }
    assert set(zip(*(column.tolist() for column in matches))) == expected


@settings(deadline=None, max_examples=200, derandomize=True)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4),
        st.integers(-9, -1),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.text("aabbé 😀", max_size=25), max_size=5),
)
def test_viterbi_finds_best_segmentation(scores, texts):
    assert segment(scores, texts) == [
        brute_force_segment(scores, text) for text in texts
    ]


def test_prefers_highest_scoring_path_over_longest_match():
    scores = {"▁": -1, "▁un": -2, "▁unl": -3, "ock": -9, "lock": -2}
    assert segment(scores, ["unlock é"]) == [["▁un", "lock", "▁", "<0xC3>", "<0xA9>"]]


def test_token_ids_match_sentencepiece_given_same_scores(sample_dir):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model, processor = public_model()
    unigram_proto = model_pb2.ModelProto.FromString(processor.serialized_model_proto())
    unigram_proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece, score in zip(unigram_proto.pieces, model.scores):
        piece.score = score
    # SentencePiece sums scores in single precision, so it is exact only for short texts.
    texts = [" ".join(text.split()[:4]) for _, text in support.load_texts(sample_dir)]
    expected = SentencePieceProcessor(
        model_proto=unigram_proto.SerializeToString()
    ).encode(texts)
    actual = model.encode(pa.array(texts)).to_pylist()
    assert list(map(sorted, actual)) == list(map(sorted, expected))


def test_edge_case_and_long_texts_round_trip(spark):
    model, processor = public_model()
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces  ",
        "\U0010ffff\ufffd",
        random_text(1, 200_000),
        "a" * 30_000,
        "中文" * 50_000,
    ]
    docs = support.with_conflicting_columns(
        table(spark, [*enumerate(texts), (None, "no id"), (1, "")])
    )
    encoded = encode_texts(docs.selectExpr("*", "0 AS token_ids"), model)
    support.assert_conflicting_columns_preserved(encoded)
    rows = decode_ids(encoded, model, target="decoded").collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row.decoded == row.text
        assert (
            row.token_ids is None
            if row.text is None
            else processor.decode(row.token_ids) == row.text
        )


def test_decode_handles_special_and_invalid_token_ids(spark):
    model, processor = public_model()
    word_id = processor.piece_to_id("▁the")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    id_sequences = [
        [processor.bos_id(), word_id, processor.eos_id()],
        [word_id, None, -1, 10**6],
        [lead_byte_id],
        [],
    ]
    decoded = decode_ids(
        spark.createDataFrame(
            list(enumerate(id_sequences)), "n int, token_ids array<int>"
        ),
        model,
    )
    assert [row.text for row in decoded.orderBy("n").collect()] == [
        "the",
        "the" + 3 * "\ufffd",
        "\ufffd",
        "",
    ]


def test_prefetches_input_while_consumer_is_blocked():
    source = iter(range(4))
    batches = prefetch_when_idle(source)
    assert next(batches) == 0
    deadline = time.monotonic() + 30
    while length_hint(source) == 3 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert length_hint(source) == 2 and list(batches) == [1, 2, 3]


def test_empty_input_returns_empty_result(spark):
    assert encode_and_verify(corpus(spark, []), public_model()[0]).isEmpty()


def test_query_encodes_each_text_once_with_token_count_close_to_sentencepiece(
    spark, sample_dir, capsys
):
    encoded = piece_encoding(spark, sample_dir)
    assert get_query_plan(encoded, capsys).count("encode(") == 1
    texts = dict(support.load_texts(sample_dir))
    processor = public_model()[1]
    rows = list(collect_multiset(encoded))
    assert {doc_id: processor.decode(list(ids)) for doc_id, ids, _, _ in rows} == texts
    assert all(
        len(ids) == n_tokens and round_trips for _, ids, n_tokens, round_trips in rows
    )
    assert sum(row[2] for row in rows) < 1.02 * sum(
        map(len, processor.encode(list(texts.values())))
    )
