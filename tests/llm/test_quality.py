import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shardwake.llm import (
    DecisionList,
    drop_low_quality,
    judge_quality,
    learn_quality_rules,
)
from shardwake.llm.corpus import read_table
from shardwake.llm.decision_list import Condition, learn_decision_list
from shardwake.llm.queries import quality_verdicts
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    table,
    collect_multiset,
)
from tests.support.rows import get_query_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
SYMBOL_RATIO_RULES = DecisionList(((Condition("symbols_per_word", True, 0.5),),))


def brute_force_quality_stats(rows):
    for doc_id, text in rows:
        words = re.findall("[^ \t-\r]+", text or "")
        lines = [
            line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)
        ]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        n_repeat_words = len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        )
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
        yield doc_id, len(words), len("".join(words)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeat_words, base_failed


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_stats_match_brute_force_on_random_edge_case_and_long_texts(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "😀", "#<", " ", " ", "\n", "\r\n", "\x0b", "\u00a0", "\x1c"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(150)]
    # With 200,000 trigrams, some of the short hashes collide. Collisions must not count as repeats.
    texts += [*EDGE_CASE_TEXTS, random_text(4, 200_000)]
    texts += [
        random_text(1, 49),
        random_text(1, 50),
        f"{random_text(2, 25)} {random_text(3, 50)} {random_text(2, 25)}",
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    verdicts = judge_quality(
        support.with_conflicting_columns(table(spark, rows)), DecisionList()
    )
    assert collect_multiset(verdicts, *BASE_COLUMNS, "kept") == Counter(
        (*row, not row[-1]) for row in brute_force_quality_stats(rows)
    )


def test_sequential_covering_learns_conjunctions_and_ignores_noise():
    def ground_truth(samples):
        return (samples[:, 0] > 0.5) & (samples[:, 1] <= 0.4) | (samples[:, 2] > 0.9)

    rng = np.random.default_rng(0)
    train = rng.random((3000, 4))
    model = learn_decision_list(
        list("abcd"), train, ground_truth(train) ^ (rng.random(3000) < 0.02)
    )
    rounded_rules = [
        {
            (condition.feature, condition.above, round(condition.threshold, 1))
            for condition in rule
        }
        for rule in model.rules
    ]
    assert sorted(rounded_rules[:2], key=len) == [
        {("c", True, 0.9)},
        {("a", True, 0.5), ("b", False, 0.4)},
    ]
    holdout = rng.random((3000, 4))
    features = np.rec.fromarrays(holdout.T, names=list("abcd"))
    rejected = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in model.rules
        ],
        axis=0,
    )
    assert np.mean(rejected == ground_truth(holdout)) > 0.99
    assert DecisionList.from_json(model.to_json()) == model
    assert not learn_decision_list(list("abcd"), train, rng.random(3000) < 0.1).rules


def test_rejected_by_reports_first_matching_rule(spark):
    uppercase_rule = (
        Condition("capital_share", True, 0.5),
        Condition("digit_share", False, 0),
    )
    rules = DecisionList((*SYMBOL_RATIO_RULES.rules, uppercase_rule))
    text = random_text(1, 80)
    texts = [
        text,
        text.upper().replace(" ", "# "),
        text.upper(),
        text.upper() + " 1",
        "# #",
    ]
    assert sorted(
        collect_multiset(
            judge_quality(corpus(spark, texts), rules), "doc_id", "kept", "rejected_by"
        )
    ) == [
        (0, True, None),
        (1, False, "symbols_per_word > 0.5"),
        (2, False, "capital_share > 0.5 and digit_share <= 0"),
        (3, True, None),
        (4, False, None),
    ]


def test_rules_generalize_to_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    is_held_out = F.xxhash64("doc_id") % 3 == 0
    verdicts = judge_quality(
        docs, learn_quality_rules(docs, labels_df.where(~is_held_out))
    ).where("NOT base_failed")
    confusion_matrix = collect_multiset(
        verdicts.join(labels_df.where(is_held_out), "doc_id"), "quality", "kept"
    )
    assert (
        confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 5
    )
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]


def test_ignores_invalid_labels_and_resolves_conflicts_to_lower_quality(spark):
    texts = [
        random_text(n, 60).replace(" ", " # " if n < 6 else " ") for n in range(12)
    ]
    docs = support.with_conflicting_columns(
        table(spark, [*enumerate(texts), (None, texts[0]), (0, texts[0]), (12, None)])
    )
    label_rows = [
        *((n, 0) for n in range(6)),
        *((n, 1) for n in range(13)),
        (None, 0),
        (7, None),
        (99, 0),
    ]
    [[condition]] = learn_quality_rules(
        docs, support.with_conflicting_columns(labels(spark, label_rows))
    ).rules
    assert (condition.feature, condition.above) == ("symbols_per_word", True)
    assert not learn_quality_rules(docs, labels(spark, [])).rules
    assert not learn_quality_rules(corpus(spark, []), labels(spark, label_rows)).rules
    assert judge_quality(corpus(spark, []), SYMBOL_RATIO_RULES).isEmpty()


def test_filter_preserves_columns_and_computes_stats_once_in_jvm(spark, capsys):
    docs = support.with_conflicting_columns(
        corpus(spark, [random_text(1, 60), random_text(2, 60).replace(" ", "# "), None])
    )
    filtered = drop_low_quality(docs, SYMBOL_RATIO_RULES)
    plan = get_query_plan(filtered, capsys)
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("[#*$%&|<>]") == 1
    )
    assert filtered.columns == docs.columns and list(
        collect_multiset(filtered, "doc_id")
    ) == [(0,)]
    support.assert_conflicting_columns_preserved(filtered)


def test_query_matches_brute_force(spark, sample_dir):
    verdicts = quality_verdicts(spark, sample_dir)
    assert verdicts.columns[:8] == [*BASE_COLUMNS, "kept"]
    assert collect_multiset(verdicts, *BASE_COLUMNS) == Counter(
        brute_force_quality_stats(support.load_texts(sample_dir))
    )
