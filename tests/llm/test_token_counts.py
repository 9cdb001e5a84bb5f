from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shardwake.llm import count_tokens
from shardwake.llm.pre_tokens import TokenizerFile
from shardwake.llm.queries import (
    COUNTING_TOKENIZER,
    PIECE_MODEL,
    token_counts,
    tokenizer_path,
)
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    table,
    collect_multiset,
)

FRAGMENTS = [" ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u2003", "\u0085", "\x1c", "▁"]
FRAGMENTS += ["a", "The", "é", "\u0301", "42", "'"]
FRAGMENTS += [
    "'s",
    "'ll",
    "s",
    ".",
    ",",
    "!?",
    "<",
    "=",
    "\u0338",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<s>",
    "中",
    "😀",
]


@cache
def library_count(name):
    path = tokenizer_path(name)
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def splitter(name):
    tokenizer = TokenizerFile(tokenizer_path(name))
    return tokenizer, tokenizer.piece_counter()


def expected_counts(rows, name):
    return [
        (doc_id, len((text or "").encode()), library_count(name)(text or ""))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, "word_bpe_49k.json", PIECE_MODEL])
@settings(deadline=None, max_examples=400, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        max_size=4,
    )
)
def test_counts_per_pre_token_sum_to_full_text_count(name, texts):
    tokenizer, count_pieces = splitter(name)
    pre_tokens = tokenizer.split(pa.array(texts, pa.string()))
    totals = [0] * len(texts)
    for row_index, pre_token in zip(
        pre_tokens.rows, pre_tokens.distinct.take(pre_tokens.indexes).to_pylist()
    ):
        totals[row_index] += count_pieces(pre_token)
    assert totals == list(map(library_count(name), texts))


def test_texts_are_split_into_words_and_punctuation():
    pre_tokens = splitter(COUNTING_TOKENIZER)[0].split(
        pa.array(["So it's café, is it?\n"])
    )
    assert pre_tokens.distinct.to_pylist()[1:] == [
        text.encode() for text in (" it", "'s", " café,", " is", "?", "\n")
    ]


@pytest.mark.parametrize(
    ("name", "frequent_bytes"),
    [(COUNTING_TOKENIZER, 0), (COUNTING_TOKENIZER, 9000), (PIECE_MODEL, 10**7)],
)
def test_counts_match_reference_tokenizer_on_edge_case_and_long_texts(
    spark, name, frequent_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(FRAGMENTS),
        "a<|endoftext|> b",
        random_text(1, 20_000, 9) * 8,
        "x" * 20_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, "other text"), (0, "other text")]
    counts = count_tokens(
        support.with_conflicting_columns(table(spark, rows)),
        tokenizer_path(name),
        frequent_bytes,
    )
    assert collect_multiset(counts) == Counter(expected_counts(rows, name))


def test_empty_input_returns_empty_result(spark):
    assert count_tokens(corpus(spark, []), tokenizer_path(COUNTING_TOKENIZER)).isEmpty()


def test_query_matches_reference_tokenizer(spark, sample_dir):
    expected = expected_counts(support.load_texts(sample_dir), COUNTING_TOKENIZER)
    assert collect_multiset(token_counts(spark, sample_dir)) == Counter(
        (*row, row[2] > 512) for row in expected
    )
