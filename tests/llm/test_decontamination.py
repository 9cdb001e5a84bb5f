import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardwake.llm import drop_contaminated, find_contamination
from shardwake.llm.bloom import BloomFilter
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


def brute_force_decontaminate(
    rows, items, window_words=10, shingle_words=3, containment=1.0
):
    def is_match(window, passage):
        size = min(shingle_words, len(window))
        shingle_matches = [
            window[i : i + size] == passage[i : i + size]
            for i in range(len(window) - size + 1)
        ]
        return sum(shingle_matches) >= math.ceil(containment * len(shingle_matches))

    for doc_id, text in rows:
        words = reference_tokenize(text)
        hit_positions = set()
        item_ids = set()
        for item_id, item_words in (
            (item_id, reference_tokenize(item_text)) for item_id, item_text in items
        ):
            length = min(len(item_words), window_words)
            for item_start in range(len(item_words) - length + 1 if item_words else 0):
                for doc_start in range(len(words) - length + 1):
                    if is_match(
                        item_words[item_start : item_start + length],
                        words[doc_start : doc_start + length],
                    ):
                        hit_positions.update(range(doc_start, doc_start + length))
                        item_ids.add(item_id)
        yield doc_id, len(words), contiguous_ranges(hit_positions), len(
            hit_positions
        ), tuple(sorted(map(str, item_ids - {None}))), bool(hit_positions)


@pytest.mark.parametrize("options", [(10, 3, 1.0), (7, 2, 0.5)])
def test_matches_brute_force_on_random_and_edge_case_texts(strained_session, options):
    rng, spark = random.Random(5), strained_session()

    def sample_words(max_words):
        return rng.choices(
            ["to", "BE", "or", "not", "É", "é", "x1", "extraordinarily"],
            k=rng.randint(0, max_words),
        )

    passages = [sample_words(16) for _ in range(25)]
    items = [
        (n, " ".join(passage)) for n, passage in enumerate(passages) if len(passage) > 3
    ]
    items += [
        (100, items[0][1]),
        items[1],
        (None, "nameless item"),
        (101, None),
        (102, "?!"),
        (103, "Zebra"),
    ]
    texts = [
        rng.choice(" ,\n_").join(
            sample_words(6)
            + rng.choice(passages)[rng.randint(0, 3) :]
            + sample_words(6)
        )
        for _ in range(80)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "zebra", "zebras", "a NAMELESS-item"]),
        (None, "Zebra!"),
        (0, "zebra"),
    ]
    rows.append(rows[1])
    docs = support.with_conflicting_columns(table(spark, rows))
    result = find_contamination(
        docs, support.with_conflicting_columns(table(spark, items, "item_id")), *options
    )
    assert collect_multiset(result) == Counter(
        brute_force_decontaminate(rows, items, *options)
    )


def test_detects_passage_at_end_of_long_document_but_not_across_documents(spark):
    item_words = random_text(1, 12).split()
    texts = [
        f"{random_text(2, 200_000)} {' '.join(item_words)}",
        " ".join(item_words[:6]),
        " ".join(item_words[6:]),
        " ".join(item_words[:9]),
    ]
    docs = corpus(spark, texts)
    benchmark = table(spark, [(7, " ".join(item_words))], "item_id")
    contaminated = find_contamination(docs, benchmark).where("contaminated")
    assert list(collect_multiset(contaminated)) == [
        (0, 200_012, ((200_000, 200_012),), 12, ("7",), True)
    ]

    cleaned = drop_contaminated(support.with_conflicting_columns(docs), benchmark)
    assert sorted(collect_multiset(cleaned, "doc_id")) == [(1,), (2,), (3,)]
    support.assert_conflicting_columns_preserved(cleaned)


def test_empty_inputs_produce_no_matches(spark):
    assert find_contamination(
        corpus(spark, []), table(spark, [(1, "a b")], "item_id")
    ).isEmpty()
    result = find_contamination(corpus(spark, ["a b"]), table(spark, [], "item_id"))
    assert list(collect_multiset(result)) == [(0, 2, (), 0, (), False)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(60_000).select("id", F.xxhash64("id").alias("hash"))
    values = hashes.orderBy("id").toArrow()["hash"].to_numpy()
    matched_indices = BloomFilter(hashes.where("id < 30000"), "hash").matches(values)
    assert (
        np.array_equal(matched_indices[:30_000], np.arange(30_000))
        and len(matched_indices) < 30_030
    )


def test_query_matches_reference_sql(spark, sample_dir):
    support.assert_matches_sql(spark, "benchmark_overlap", sample_dir)
