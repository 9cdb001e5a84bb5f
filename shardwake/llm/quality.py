"""Document quality filtering on text statistics: two fixed rules, then a decision list learned from labels.

Statistics and rules are evaluated per row with built-in expressions, so classifying a corpus requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.functions.binding import let
from shardwake.llm.corpus import once, unique_column_name, text_or_empty
from shardwake.llm.decision_list import DecisionList, learn_decision_list
from shardwake.llm.spans import covered_length, merge_spans, span
from shardwake.session import materialize_with_metric

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW_WORDS = 3

# Features available to learned rules, each defined as a (numerator, denominator) pair of statistics.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the whole text, all 0 for null. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (total code points in words)
    - ``n_symbols`` (characters in ``#*$%&|<>``), ``n_capitals`` and ``n_digits``
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (non-blank lines that duplicate an earlier line)
    - ``n_repeat_words``: words covered by repeated three-word windows, including the first occurrence
    - ``n_doubled_words``: words equal to the preceding word
    """

    def build_stats(full_text: Column, words: Column, lines: Column) -> Column:
        def count_chars(char_class: str) -> Column:
            return F.length(
                F.concat_ws(
                    "", F.regexp_extract_all(full_text, F.lit(f"{char_class}+"), 0)
                )
            )

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_doubled_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("[0-9]"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def split_and_count(full_text: Column) -> Column:
        words = F.regexp_extract_all(full_text, F.lit(r"\S+"), 0)
        lines = F.filter(F.split(full_text, "\n"), lambda line: line.rlike(r"\S"))
        return let(
            words,
            lambda words: let(
                lines, lambda lines: build_stats(full_text, words, lines)
            ),
        )

    return let(text_or_empty(text), split_and_count)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rejection rules from ``labels`` (``doc_id``, ``quality`` 0 or 1) for documents that pass the fixed rules.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of the id so that the result is
    deterministic. Labels with a null field or no matching document are ignored, and conflicting labels resolve to
    the lowest quality. Duplicate rows count as one example. No rules are learned unless both classes are present.
    """
    labelled, n_labelled = materialize_with_metric(
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min(F.col("quality").cast("int")) == 0).alias("rejected"))
        .join(docs.select("doc_id"), "doc_id", "left_semi"),
        F.count("*"),
    )
    # Pre-filter by hash so the single task that selects the sample only receives about twice the sample size.
    sample_hash = F.xxhash64("doc_id")
    candidates = labelled.where(
        (sample_hash / 2.0**64 + 0.5) * n_labelled <= 2 * max_examples + 100
    )
    sample = candidates.orderBy(sample_hash).limit(max_examples)
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select(
            "doc_id",
            "rejected",
            once(text_statistics(F.col("text"))).alias("statistics"),
        )
        .where(~_fails_base_rules(F.col("statistics")))
        .select(
            sample_hash.alias("draw"),
            _compute_features(F.col("statistics")).alias("features"),
            "rejected",
        )
        .distinct()
        .orderBy("draw", "features")
        .limit(max_examples)
        .collect()
    )
    return learn_decision_list(
        list(FEATURES),
        [row.features for row in examples],
        [row.rejected for row in examples],
    )


def judge_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` fields, ``base_failed``, ``kept`` and ``rejected_by`` for each row.

    ``base_failed`` flags texts with fewer than 50 words (including null and empty texts) or with more than half of
    their words in repeated windows. For all other texts, ``rejected_by`` is the first learned rule that matches.
    Rows are evaluated independently, regardless of id, and other columns are ignored.
    """
    statistics = F.col("statistics")
    base_failed = _fails_base_rules(statistics)
    rejected_by = F.when(~base_failed, rules.first_match(_compute_features(statistics)))
    return docs.select(
        "doc_id", once(text_statistics(F.col("text"))).alias("statistics")
    ).select(
        "doc_id",
        "statistics.*",
        base_failed.alias("base_failed"),
        _passes_quality_rules(statistics, rules).alias("kept"),
        rejected_by.alias("rejected_by"),
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Filter ``docs`` to the rows that ``judge_quality`` keeps, preserving all columns."""
    stats_col = unique_column_name(docs, "statistics")
    return (
        docs.withColumn(stats_col, once(text_statistics(F.col("text"))))
        .where(_passes_quality_rules(F.col(stats_col), rules))
        .drop(stats_col)
    )


def _passes_quality_rules(statistics: Column, rules: DecisionList) -> Column:
    return (
        ~_fails_base_rules(statistics)
        & rules.first_match(_compute_features(statistics)).isNull()
    )


def _fails_base_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _compute_features(statistics: Column) -> Column:
    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))

    return F.struct(
        *(ratio(*operands).alias(name) for name, operands in FEATURES.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, using an O(n log n) sort to find duplicates.

    All windows are first sorted as integers, with a hash in the high bits and the position in the low bits. Only
    windows with a duplicate hash are then sorted by their words, which rules out hash collisions.
    """

    def get_window(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, REPEAT_WINDOW_WORDS)),
        ]

    def pack_window(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_window(start)), 32).bitwiseOR(start)

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW_WORDS + 1, F.lit(0))
    )
    candidates = _repeated(
        F.transform(start_words, pack_window), lambda packed: F.shiftright(packed, 32)
    )
    repeats = _repeated(
        F.transform(candidates, unpack_window), lambda window: window["words"]
    )
    return covered_length(
        merge_spans(
            F.transform(
                repeats["start"], lambda start: span(start, start + REPEAT_WINDOW_WORDS)
            )
        )
    )


def _repeated(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be the leading part of their sort order."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key_fn(F.get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return (key_fn(item) == prev_key) | (key_fn(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), select_duplicates)
