import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shardwake.llm import queries, remove_repeated_substrings, substring_dedup
from shardwake.llm.anchors import Segmenter
from shardwake.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    reference_tokenize,
    random_text,
    contiguous_ranges,
    table,
    collect_multiset,
)

COLUMNS = ["doc_id", "n_bytes", "removed_spans", "kept_bytes"]


def brute_force_substring_dedup(rows, window_size):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(data[i : i + window_size])
        for _, data in encoded
        for i in range(len(data) - window_size + 1)
    )
    for doc_id, data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if window_counts[hash(data[start : start + window_size])] > 1:
                removed_mask[start : start + window_size] = True
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(data), contiguous_ranges(
            set(np.flatnonzero(removed_mask).tolist())
        ), kept_bytes


def shared_passages(rows, ngram_size):
    def hash_ngrams(text):
        words = reference_tokenize(text)
        return [
            hash(tuple(words[start : start + ngram_size]))
            for start in range(len(words) - ngram_size + 1)
        ]

    docs_by_ngram = defaultdict(set)
    for row in rows:
        for ngram_hash in hash_ngrams(row[1]):
            docs_by_ngram[ngram_hash].add(row)
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram_hash in enumerate(hash_ngrams(text))
            if len(docs_by_ngram[ngram_hash]) > 1
        ]
        yield doc_id, contiguous_ranges(
            {start + offset for start in starts for offset in range(ngram_size)}
        )


@settings(deadline=None, max_examples=150, derandomize=True)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"abaab" * 9]), max_size=60
    ).map(b"".join)
)
@example(b"\0" * 3000)
@example((random_text(1, 700) * 3 + "ab" * 900).encode())
def test_suffix_array_and_lcp_match_naive_sort(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    data = np.frombuffer(text, np.uint8)
    suffixes = suffix_array(data)
    assert suffixes.tolist() == expected
    plcp = permuted_lcp(data, suffixes)
    for start, prev_start in zip(expected, [len(text), *expected]):
        length = plcp[start]
        assert text[start : start + length] == text[
            prev_start : prev_start + length
        ] and prev_start + length <= len(text)
        assert not os.path.commonprefix(
            [text[start + length :][:1], text[prev_start + length :][:1]]
        )


def test_suffix_array_handles_ranks_exceeding_16_bits():
    random_bytes = random.Random(1).randbytes(150_000)
    text = random_bytes + random_bytes[:30]
    expected = sorted(range(len(text)), key=lambda start: text[start : start + 40])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@pytest.mark.parametrize(("size", "reach"), [(30, 20), (30, 1), (400, 256)])
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(size, reach):
    texts = [
        random_text(1, 6000),
        "",
        "x" * 3000,
        random_text(2, 3) + random_text(1, 6000),
        "abc" * 900,
        "short",
        "y" * size,
    ]
    anchors = {}
    for text, segments in zip(
        texts, Segmenter(size, reach).segments(pa.array(texts)).to_pylist()
    ):
        data = text.encode()
        starts = [
            (start, segment["anchor"])
            for segment in segments
            for start in range(segment["start"], segment["end"])
        ]
        assert [start for start, _ in starts] == list(range(len(data) - size + 1))
        assert all(
            anchors.setdefault(data[start : start + size], anchor) == anchor
            for start, anchor in starts
        )


@pytest.mark.parametrize("size", [2, 12])
def test_dedup_matches_brute_force_on_random_and_edge_case_rows(strained_session, size):
    rng = random.Random(size)
    texts = [
        "".join(rng.choices(["a", "b", "é", "abab"], k=rng.randint(0, 40)))
        for _ in range(300)
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, random_text(1, 9)),
        (0, random_text(2, 9)),
        *[(1, random_text(3, 9))] * 2,
    ]
    docs = support.with_conflicting_columns(table(strained_session(), rows))
    assert collect_multiset(
        remove_repeated_substrings(docs, size, shard_bytes=300), *COLUMNS
    ) == Counter(brute_force_substring_dedup(rows, size))


def test_min_length_is_exact_and_repeats_may_overlap_but_not_span_documents(spark):
    first, second, third = (
        random_text(seed, 200).encode("ascii", "ignore").decode() for seed in (1, 2, 3)
    )
    texts = [
        f"1{first[:400]}1",
        f"2{first[:400]}2",
        f"3{second[:399]}3",
        f"4{second[:399]}4",
        "z" * 400,
        "y" * 401,
    ]
    texts += [
        third[:300],
        third[300:600],
        third[:600],
        f"{random_text(4, 90_000)} {random_text(5, 70)}",
        random_text(5, 70),
    ]
    actual = collect_multiset(
        remove_repeated_substrings(corpus(spark, texts)), *COLUMNS
    )
    assert actual == Counter(brute_force_substring_dedup(enumerate(texts), 400))
    assert sorted(row[0] for row in actual if row[2]) == [0, 1, 5, 9, 10]


def test_passage_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    def spy_search_shards(segments, *args):
        shard_sizes.extend(
            row[1]
            for row in segments.groupBy("shard").agg(F.sum(F.length("text"))).collect()
        )
        return original_search_shards(segments, *args)

    shard_sizes = []
    original_search_shards = substring_dedup._search_shards
    monkeypatch.setattr(substring_dedup, "_search_shards", spy_search_shards)
    texts = [
        f"{random_text(n, 50)} {random_text('shared', 80)} {random_text(-n - 0.5, 50)}"
        for n in range(400)
    ]
    result = remove_repeated_substrings(corpus(spark, texts), shard_bytes=3000)
    assert collect_multiset(result, *COLUMNS) == Counter(
        brute_force_substring_dedup(enumerate(texts), 400)
    )
    assert max(shard_sizes) <= 20_000


def test_removes_text_from_every_copy_of_duplicate_row(spark):
    text = random_text(1, 100)
    rows = (
        [(None, text)] * 900
        + [(3, random_text(3, 100))] * 2
        + [(1, f"{text} again"), (2, random_text(2, 100))]
    )
    assert collect_multiset(
        remove_repeated_substrings(table(spark, rows)), *COLUMNS
    ) == Counter(brute_force_substring_dedup(rows, 400))


def test_splitting_multibyte_character_yields_valid_text(spark):
    result = remove_repeated_substrings(corpus(spark, ["1abcé", "2abcü"]), 4)
    assert sorted(collect_multiset(result, "kept_bytes", "text")) == [
        (b"1\xa9", "1\ufffd"),
        (b"2\xbc", "2\ufffd"),
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_substrings(corpus(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [1, 7])
def test_shared_passages_match_brute_force_on_random_and_edge_case_rows(
    strained_session, size
):
    rng = random.Random(size)
    texts = [
        "".join(rng.choices(["a ", "A, ", "b\n", "é ", "c "], k=rng.randint(0, 40)))
        for _ in range(200)
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, random_text(1, 9)),
        (None, random_text(1, 12)),
        *[(1, random_text(3, 9))] * 2,
    ]
    docs = support.with_conflicting_columns(table(strained_session(), rows))
    result = remove_repeated_substrings(docs, shard_bytes=300, passage_words=size)
    assert collect_multiset(result, "doc_id", "shared_passages") == Counter(
        shared_passages(rows, size)
    )


def test_passage_spanning_shards_is_shared_only_if_in_multiple_documents(spark):
    def make_repetitive_text(seed):
        return " ".join(
            f"{random_text(seed, 60)} {random_text(f'{seed}{n}', 40)}"
            for n in range(60)
        )

    texts = [
        make_repetitive_text("alone"),
        make_repetitive_text("quoted"),
        random_text("quoted", 55),
    ]
    texts += [
        f"{random_text(n, 40)} {random_text('everywhere', 51)} {random_text(-n - 0.5, 40)}"
        for n in range(60)
    ]
    result = remove_repeated_substrings(
        corpus(spark, texts), shard_bytes=1000, passage_words=51
    )
    passages = collect_multiset(result, "doc_id", "shared_passages")
    assert passages == Counter(shared_passages(list(enumerate(texts)), 51))
    assert [doc_id for doc_id, spans in passages if not spans] == [0]


@pytest.mark.parametrize("texts", [[], [None, "", "?!"]])
def test_input_without_words_has_no_shared_passages(spark, texts):
    result = remove_repeated_substrings(corpus(spark, texts), passage_words=51)
    assert [row.shared_passages for row in result.collect()] == [[]] * len(texts)


def test_query_reports_shared_passage_below_removal_threshold(spark, tmp_path):
    long_passage, short_passage, unshared_passage = (
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in [("a", 51), ("b", 50), ("c", 60)]
    )
    texts = [
        f"one {long_passage} two",
        f"three {long_passage}",
        f"four {short_passage}",
        f"{short_passage} five",
        f"{unshared_passage} six {unshared_passage}",
        random_text(1, 300),
    ]
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.substring_dedup(spark, str(tmp_path))
    expected = [
        (0, 0, 51, True),
        (1, 0, 51, True),
        *((doc_id, 0, 0, False) for doc_id in range(2, 6)),
    ]
    assert collect_multiset(
        result, "doc_id", "n_removed", "n_shared_words", "shares_passage"
    ) == Counter(expected)


def test_query_matches_brute_force(spark, sample_dir):
    rows = support.load_texts(sample_dir)
    shared_word_counts = [
        sum(end - start for start, end in spans)
        for _, spans in shared_passages(rows, 51)
    ]
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_words,
            n_words > 0,
        )
        for (doc_id, n_bytes, removed_spans, kept_bytes), n_words in zip(
            brute_force_substring_dedup(rows, 400), shared_word_counts, strict=True
        )
    )
    assert collect_multiset(queries.substring_dedup(spark, sample_dir)) == expected
