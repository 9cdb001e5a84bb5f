import random
from collections import Counter

import pytest

from shardwake.llm import remove_repeated_lines
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    contiguous_ranges,
    table,
    collect_multiset,
)


def brute_force_line_dedup(texts, window_size):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [
            index for index, line in enumerate(lines) if line.strip(" \t\v\f\r")
        ]
        for indices in zip(
            *(non_blank_indices[offset:] for offset in range(window_size))
        ):
            window = tuple(lines[index] for index in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduplicated = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        yield doc_id, text and deduplicated, contiguous_ranges(removed)


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\n\nc\nd\n\ny",
        "a\nb\nz\nc\nd",
        "p\nq\nr\np\nq\nr",
        "a\nb\nc\nd",
    ]
    assert sorted(collect_multiset(remove_repeated_lines(corpus(spark, texts)))) == [
        (0, texts[0], ()),
        (1, "x\n\ny", ((1, 6),)),
        (2, texts[2], ()),
        (3, "p\nq\nr", ((3, 6),)),
        (4, "", ((0, 4),)),
    ]


@pytest.mark.parametrize("size", [1, 3])
def test_matches_brute_force_on_random_edge_case_and_long_texts(strained_session, size):
    rng = random.Random(size)
    lines = ["a", "b", "ab", "a ", "é", "", " ", "b\r", "c"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, random_text(1, 60_000, 2), random_text(1, 90_000, 2)]
    result = remove_repeated_lines(corpus(strained_session(), texts), size)
    assert collect_multiset(result) == Counter(brute_force_line_dedup(texts, size))


def test_null_ids_sort_first_and_duplicate_rows_count_as_one_occurrence(spark):
    rows = [
        (1, "a\nb\nc"),
        (None, "a\nb\nc"),
        (2, "x\ny\nz"),
        (2, "x\ny\nz"),
        (2, "w\na\nb\nc"),
        (None, None),
    ]
    expected = [
        (1, ""),
        (None, "a\nb\nc"),
        (2, "x\ny\nz"),
        (2, "x\ny\nz"),
        (2, "w"),
        (None, None),
    ]
    docs = support.with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "1 AS removed_lines"
    )
    cleaned = remove_repeated_lines(docs)
    assert collect_multiset(cleaned, "doc_id", "text") == Counter(expected)
    assert cleaned.columns == docs.columns
    support.assert_conflicting_columns_preserved(cleaned)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(corpus(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    support.assert_matches_sql(spark, "line_dedup", sample_dir)
