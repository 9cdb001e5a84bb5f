"""Candidate passage extraction for license detection, prefiltered by the terms of the license templates."""

from __future__ import annotations

import json
import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import partial
from itertools import groupby
from typing import Any

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from shardwake.functions.binding import let
from shardwake.llm.spans import merge_spans, span

# Lines that resemble the templates are merged into one header if they are at most this many lines apart.
_HEADER_GAP = 4
_SENTENCE_END = r"(?<=\.)\s+"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}]*\n"
_LINE_COMMENT_BLOCK = r"(?md)(?:^\h*+[^\p{L}\p{N}\s].*+\n?)++"
_ENCLOSED_COMMENT = (
    r"""(?s)/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|("{3}|'{3}).*?(?:\1|\z)"""
)
# The maximum of (1 + ln n)^2 / n: an upper bound on the squared sublinear term frequency per occurrence.
_SQUARE_PER_OCCURRENCE = 4 / math.e
# Cosine similarities are rounded to six decimal places before comparison.
_ROUNDING_TOLERANCE = 1e-6
_KEYS_PER_BUCKET = 2
# Shares are encoded in fixed point as template_index * stride + share * scale, so they sort by template.
_SHARE_SCALE = 1_000_000
_TEMPLATE_STRIDE = 100 * _SHARE_SCALE


def extract_terms(text: Column) -> Column:
    """Extract all unigrams and bigrams, including duplicates. A version number counts as one token."""
    return let(_words(text), lambda words: F.concat(words, _bigrams(words)))


def least_share(min_cosine: float) -> float:
    """Return the minimum share of each vector's squared norm that common terms must cover to reach ``min_cosine``."""
    return max(min_cosine - _ROUNDING_TOLERANCE, 0) ** 2


def find_candidate_passages(
    text: Column, postings: list[Row], unknown_idf: float, min_cosine: float
) -> Column:
    """Split a text into passages, pruning only those that provably score below ``min_cosine`` for every template.

    ``postings`` has one row per ``template`` and ``term``, with its ``idf`` and ``weight``. ``unknown_idf`` is the IDF
    of terms that appear in no template.
    """
    min_share = least_share(min_cosine)
    idfs = _build_hash_table(
        {posting.term: posting.idf for posting in postings}, "double"
    )
    shares = _build_hash_table(_compute_word_shares(postings), "array<long>")
    key_pattern = _build_term_pattern(_select_key_terms(postings, min_share))
    # When Spark renders a query plan, it copies a literal once per reference and per enclosing expression. The lookup
    # tables are large, so bind them only once, at the outermost level.
    tables = F.struct(idfs.alias("idfs"), shares.alias("shares"))
    return let(
        tables,
        lambda tables: PassageFinder(
            tables, key_pattern, unknown_idf, min_share
        ).passages(text),
    )


class PassageFinder:
    """Expression builder for ``find_candidate_passages``, using the ``idfs`` and ``shares`` lookups and key terms."""

    def __init__(
        self, tables: Column, key_pattern: str, unknown_idf: float, min_share: float
    ) -> None:
        self._idf = partial(_look_up, tables["idfs"])
        self._shares = partial(_look_up, tables["shares"])
        self._key_pattern = key_pattern
        self._unknown_idf = unknown_idf
        self._min_share = min_share

    def passages(self, text: Column) -> Column:
        """Return the distinct candidates among the full text, its blocks, headers and lines, and their sentences."""

        def extract_candidates(text: Column) -> Column:
            parts = F.concat(
                F.array(text),
                F.split(text, _PARAGRAPH_BREAK),
                F.regexp_extract_all(text, F.lit(_LINE_COMMENT_BLOCK), 0),
                F.regexp_extract_all(text, F.lit(_ENCLOSED_COMMENT), 0),
                let(
                    F.split(text, "\n"),
                    lambda lines: F.concat(lines, self._headers(lines)),
                ),
            )
            segments = F.transform(
                F.array_distinct(parts),
                lambda x: F.array_append(F.split(x, _SENTENCE_END), x),
            )
            all_passages = F.array_distinct(F.flatten(segments))
            filtered = F.filter(
                F.filter(F.array_remove(all_passages, text), self._has_key_term),
                self._may_match,
            )
            # Skip filtering if the full text may match, since very few of its passages would be pruned.
            return F.when(self._may_match(text), all_passages).otherwise(filtered)

        candidates = let(F.regexp_replace(text, r"\r\n?", "\n"), extract_candidates)
        return F.when(self._covers_a_template(text), candidates).otherwise(F.array())

    def _has_key_term(self, text: Column) -> Column:
        return _normalize_spelling(text).rlike(self._key_pattern)

    def _covers_a_template(self, text: Column) -> Column:
        """Check whether the text's words cover ``min_share`` of any template. If not, none of its passages can."""
        threshold = math.floor(self._min_share * _SHARE_SCALE)

        def meets_threshold(total: Column) -> Column:
            return total % _TEMPLATE_STRIDE >= threshold

        def add_share(acc: Column, encoded_share: Column) -> Column:
            share = encoded_share % _TEMPLATE_STRIDE
            is_same_template = acc >= encoded_share - share
            return (
                F.when(is_same_template, acc + share)
                .when(meets_threshold(acc), acc)
                .otherwise(encoded_share)
            )

        shares = F.flatten(
            F.array_compact(F.transform(F.array_distinct(_words(text)), self._shares))
        )
        return F.aggregate(
            F.sort_array(shares), F.lit(0).cast("long"), add_share, meets_threshold
        )

    def _headers(self, lines: Column) -> Column:
        """Extract runs of lines whose bigrams mostly appear in the templates, to find notices without delimiters.

        Each run is returned both with and without the following lines, since its last sentence may end there.
        """

        def is_mostly_known(bigrams: Column) -> Column:
            return 2 * F.size(
                F.filter(bigrams, lambda bigram: self._idf(bigram).isNotNull())
            ) > F.size(bigrams)

        def get_line_span(line: Column, index: Column) -> Column:
            # Line wrapping can leave a single word on a line, so pair it with the last word of the previous line.
            prev_word = F.try_element_at(_words(F.get(lines, index - 1)), F.lit(-1))
            words = let(
                _words(line),
                lambda x: F.when(F.size(x) == 1, F.array(prev_word, x[0])).otherwise(x),
            )
            return F.when(
                let(let(words, _bigrams), is_mostly_known),
                span(index, index + _HEADER_GAP),
            )

        def get_run_texts(run: Column) -> Column:
            start = run["start"] + 1
            length = run["end"] - run["start"] + 1
            return F.array(
                *(
                    F.array_join(F.slice(lines, start, n), "\n")
                    for n in (length - _HEADER_GAP, length)
                )
            )

        return F.flatten(
            F.transform(
                merge_spans(F.array_compact(F.transform(lines, get_line_span))),
                get_run_texts,
            )
        )

    def _may_match(self, passage: Column) -> Column:
        """Check whether an upper bound on the passage's cosine similarity reaches the threshold.

        The squared cosine is at most the share of the passage's squared norm that comes from template terms.
        """

        def meets_min_share(terms: Column, idfs: Column) -> Column:
            sum_squares = F.aggregate(
                F.array_compact(idfs), F.lit(0.0), lambda acc, idf: acc + idf * idf
            )
            unknown_terms = F.array_distinct(
                F.filter(terms, lambda _, i: idfs[i].isNull())
            )
            max_known = sum_squares * _SQUARE_PER_OCCURRENCE
            min_unknown = F.size(unknown_terms) * self._unknown_idf**2
            return (F.size(terms) > 0) & (
                max_known * (1 - self._min_share) >= min_unknown * self._min_share
            )

        return let(
            extract_terms(passage),
            lambda terms: let(
                F.transform(terms, self._idf), partial(meets_min_share, terms)
            ),
        )


def _select_key_terms(postings: list[Row], min_share: float) -> set[str]:
    """Select key terms such that every matching passage contains at least one.

    The squared cosine is at most the share of the template's squared norm that comes from the passage's terms, so
    terms are selected from each template until the rest account for less than ``min_share``. Longer terms are
    preferred because they tend to be rarer in unrelated text.
    """
    squared_norms = Counter()
    for posting in postings:
        squared_norms[posting.template] += posting.weight**2
    key_terms, running_totals = set(), Counter()
    for posting in sorted(
        postings, key=lambda posting: (len(posting.term), posting.term)
    ):
        running_totals[posting.template] += posting.weight**2
        if (
            running_totals[posting.template]
            >= min_share * squared_norms[posting.template]
        ):
            key_terms.add(posting.term)
    # A bigram is redundant if one of its words is already a key term.
    return {
        term
        for term in key_terms
        if " " not in term or key_terms.isdisjoint(term.split(" "))
    }


def _compute_word_shares(postings: list[Row]) -> dict[str, list[int]]:
    """Map each word to its encoded share of each template's squared norm, rounded up.

    A text can only cover that share if it contains the word. Each bigram is attributed to its longer word, which
    tends to be rarer in unrelated text.
    """
    squared_weights = defaultdict(Counter)
    for posting in postings:
        squared_weights[posting.template][max(posting.term.split(" "), key=len)] += (
            posting.weight**2
        )
    shares = defaultdict(list)
    for template_index, words in enumerate(squared_weights.values()):
        total = words.total()
        for word, squared_weight in words.items():
            shares[word].append(
                template_index * _TEMPLATE_STRIDE
                + math.ceil(squared_weight / total * _SHARE_SCALE)
            )
    return shares


def _build_term_pattern(terms: Iterable[str]) -> str:
    """Build a regex that finds any of the terms in untokenized text, with no false negatives and few false positives.

    Terms with a common prefix share a branch, as in a trie, so matching thousands is barely slower than matching a few.
    """

    def build_trie_pattern(suffixes: list[str], prev_char: str) -> str:
        if len(suffixes) == 1:
            # Only a term that ends in a digit, such as a version number, may be followed directly by a letter.
            return to_regex(suffixes[0]) + (
                "" if (prev_char + suffixes[0])[-1].isdigit() else "(?![a-z])"
            )
        branches = [
            to_regex(first_char)
            + build_trie_pattern(
                [suffix[1:] for suffix in group], first_char or prev_char
            )
            for first_char, group in groupby(suffixes, key=lambda suffix: suffix[:1])
        ]
        return (
            branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches) or '(?!)'})"
        )

    def to_regex(fragment: str) -> str:
        return r"[\W_]*".join(map(re.escape, fragment.split(" ")))

    return "(?<![a-z])" + build_trie_pattern(sorted(terms), "")


def _build_hash_table(entries: Mapping[str, Any], value_type: str) -> Column:
    """Build a constant hash table for ``_look_up``. Spark scans maps linearly, so keys are bucketed into small maps."""
    buckets = [{} for _ in range(len(entries) // _KEYS_PER_BUCKET + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    return F.from_json(
        F.lit(json.dumps(buckets, separators=(",", ":"))),
        f"array<map<string, {value_type}>>",
    )


def _look_up(table: Column, key: Column) -> Column:
    """Return the value for ``key``, or null if it is missing."""
    return F.try_element_at(
        F.get(table, (F.crc32(key) % F.size(table)).cast("int")), key
    )


def _normalize_spelling(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        _normalize_spelling(text), F.lit(r"\d+\.\d+|[\p{L}\p{N}]+"), 0
    )


def _bigrams(words: Column) -> Column:
    return F.array_compact(
        F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
    )
