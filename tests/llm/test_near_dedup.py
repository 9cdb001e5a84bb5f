import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shardwake.llm import drop_near_duplicates, near_dedup, near_duplicate_classes
from shardwake.llm.components import connected_components
from shardwake.llm.queries import near_duplicates
from shardwake.llm.shingle_weights import inverse_document_frequency, weigh_shingles
from shardwake.llm.weighted_minhash import WeightedSampler
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    reference_tokenize,
    random_text,
    table,
    collect_multiset,
)


def brute_force_similar_pairs(rows, smoothing=0.1):
    """Compute the expected near-duplicate classes by comparing every pair of texts that share a shingle."""
    classes = {}
    for doc_id, text in sorted(rows):
        classes.setdefault(text or "", doc_id)
    counts, inverted_index = {}, defaultdict(list)
    for text in classes:
        words = reference_tokenize(text)
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
        for shingle in counts[text]:
            inverted_index[shingle].append(text)

    def total_weight(shingles):
        pseudocount = 1 + smoothing * len(classes)
        return sum(
            n
            * (
                1
                + math.log(
                    (pseudocount + len(classes))
                    / (pseudocount + len(inverted_index[s]))
                )
            )
            for s, n in shingles.items()
        )

    for left, right in {
        pair for texts in inverted_index.values() for pair in combinations(texts, 2)
    }:
        common = counts[left] & counts[right]
        if 8 * common.total() > counts[left].total() and total_weight(
            common
        ) >= 0.8 * total_weight(counts[left] | counts[right]):
            low, high = sorted((classes[left], classes[right]))
            classes = {
                text: low if class_id == high else class_id
                for text, class_id in classes.items()
            }
    return Counter(
        (doc_id, classes[text or ""], doc_id == classes[text or ""])
        for doc_id, text in rows
    )


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng.random(), 1)
    return " ".join(words)


@pytest.mark.parametrize("size", [6, 3000])
def test_minhash_agreement_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    sampler = WeightedSampler(100, 5)
    errors = []
    for _ in range(8):
        elements = rng.integers(0, 2**63, size).astype(np.uint64)
        weights_a = rng.exponential(5, size)
        weights_b = weights_a * rng.choice([0.2, 1, 1, 3], size)
        agreement = np.mean(
            sampler.samples(elements, weights_a)
            == sampler.samples(elements[::-1], weights_b[::-1])
        )
        errors.append(
            agreement
            - np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
    assert abs(np.mean(errors)) < 0.025 and np.abs(errors).max() < 0.09


@pytest.mark.parametrize(
    ("block_bytes", "smoothing"), [(4 << 20, 0), (60_000, 0), (60_000, 0.1)]
)
def test_near_duplicates_around_threshold_match_brute_force(
    spark, block_bytes, smoothing
):
    """Small blocks split the large cluster, so edges outside its main class cross the split boundaries."""
    rng = random.Random(2)
    texts = [random_text(n, 100) for n in range(60)]
    for seed, n_copies in enumerate([120, 9, 5, 3, 2, 2]):
        cluster = [random_text(f"family {seed}", 260)]
        for _ in range(n_copies):
            cluster.append(
                apply_random_edits(
                    rng.choice(cluster[:25]), rng, rng.choice([0, 1, 1, 2, 3, 5, 7])
                )
            )
        texts += cluster
    rng.shuffle(texts)
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "A!", "one two", "two one"]))
    actual = collect_multiset(
        near_duplicate_classes(
            table(spark, rows), block_bytes=block_bytes, smoothing=smoothing
        )
    )
    assert actual == brute_force_similar_pairs(rows, smoothing)
    assert 70 < len({class_id for _, class_id, _ in actual}) < len(set(texts)) - 30


@pytest.mark.parametrize("n_texts", [30, 30_000, 3 * 10**10])
def test_90_percent_shingle_overlap_meets_threshold_at_any_corpus_size(n_texts):
    unique_idf, shared_idf = inverse_document_frequency(
        np.array([1, n_texts / 3]), n_texts, 0.1
    )
    assert (
        unique_idf > shared_idf
        and 9 * shared_idf / (9 * shared_idf + unique_idf) >= 0.8
    )


def test_cluster_covering_a_third_of_corpus_forms_one_class(spark):
    original = random_text("original", 104)
    cluster = [f"{original} {random_text(f'signature {n}', 5)}" for n in range(150)]
    classes = near_duplicate_classes(
        corpus(spark, [*cluster, *(random_text(n, 100) for n in range(300))])
    )
    assert collect_multiset(classes, "class_id") == Counter(
        {(0,): 150} | {(n,): 1 for n in range(150, 450)}
    )


@pytest.mark.parametrize(("smoothing", "edits"), [(0, [1, 2, 3]), (0.1, [1, 2, 7])])
def test_prunes_comparisons_between_heavily_edited_copies_and_large_cluster(
    spark, monkeypatch, smoothing, edits
):
    def spy_remaining_tiles(*args):
        tiles = original_remaining_tiles(*args)
        tile_row_counts.append(tiles.count())
        return tiles

    tile_row_counts = []
    original_remaining_tiles = near_dedup._remaining_tiles
    monkeypatch.setattr(near_dedup, "_remaining_tiles", spy_remaining_tiles)
    rng = random.Random(4)
    original = random_text("original", 260)
    cluster = [apply_random_edits(original, rng, rng.choice(edits)) for _ in range(200)]
    rows = list(
        enumerate([original, *cluster, *(random_text(n, 9) for n in range(1500))])
    )
    result = near_duplicate_classes(
        table(spark, rows), block_bytes=120_000, smoothing=smoothing
    )
    assert collect_multiset(result) == brute_force_similar_pairs(rows, smoothing)
    assert tile_row_counts[0] < 2 * len(cluster)


def test_keeps_one_row_per_class_with_null_or_duplicate_ids(strained_session):
    long_text = random_text(1, 150_000)
    short_text = random_text(2, 90)
    rows = [
        (5, long_text),
        (4, f"{long_text} the end"),
        (None, short_text),
        (3, short_text),
        (7, "twice"),
        (7, "twice"),
        (7, "same id"),
    ]
    docs = support.with_conflicting_columns(
        table(strained_session(), [*rows, (8, None), (9, "")])
    )
    deduplicated = drop_near_duplicates(docs)
    assert collect_multiset(deduplicated, "doc_id", "text") == Counter(
        [rows[1], rows[2], rows[4], rows[6], (8, None)]
    )
    assert deduplicated.columns == docs.columns
    support.assert_conflicting_columns_preserved(deduplicated)


def test_exact_duplicates_are_collapsed_before_blocking(spark, monkeypatch):
    def spy_weigh_shingles(texts, *args):
        assert collect_multiset(texts, "key.doc_id") == Counter([(None,), (1,), (2,)])
        return weigh_shingles(texts, *args)

    monkeypatch.setattr(near_dedup, "weigh_shingles", spy_weigh_shingles)
    text = random_text(1, 100)
    rows = (
        [(None, text)] * 900
        + [(3, text)] * 50
        + [(1, f"{text} again"), (2, random_text(2, 100))]
    )
    actual = collect_multiset(
        near_duplicate_classes(table(spark, rows)), "doc_id", "class_id"
    )
    assert actual == Counter(
        {(None, None): 900, (3, None): 50, (1, None): 1, (2, 2): 1}
    )


def test_connected_components_resolves_long_chain_to_single_root(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        (max(pair), min(pair)) for pair in [*zip(chain, chain[1:]), (70, 71), (70, 71)]
    ]
    roots = connected_components(spark.createDataFrame(edges, "key long, root long"))
    assert collect_multiset(roots) == Counter(
        [*((key, 0) for key in range(1, 60)), (71, 70)]
    )


def test_empty_input_returns_empty_result(spark):
    assert near_duplicate_classes(corpus(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    assert collect_multiset(
        near_duplicates(spark, sample_dir)
    ) == brute_force_similar_pairs(support.load_texts(sample_dir))
