"""Allow or block pages using URL rules. All rules are matched in one pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.llm.arrays import slice_by_length
from shardwake.llm.corpus import unique_column_name, text_or_empty
from shardwake.llm.globs import NO_MATCH, GlobAutomaton, escape
from shardwake.llm.words import ascii_lower

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# An automaton for this many bytes of globs uses 4 MiB. Larger rule sets are split across multiple automata.
_GLOB_BYTES_PER_AUTOMATON = 1 << 16


@dataclass(frozen=True)
class UrlRule:
    """A named rule that allows or blocks canonical URLs matching any of its globs (see ``GlobAutomaton``)."""

    name: str
    verdict: str
    globs: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


def site_rules(sites: Iterable[tuple[str, str]]) -> list[UrlRule]:
    """Rules from pairs such as ``("block", "example.com/en/")``, ordered so that the longest that fits wins.

    A rule fits its host and all subdomains, if the URL's path starts with the rule's. Of equally long ones the first
    given wins.
    """

    def build_rule(verdict: str, site: str) -> UrlRule:
        host, slash, path = site.partition("/")
        host = escape(host.encode().lower().decode())
        path_globs = [f"/{escape(path)}**"] if slash else ["", "/**"]
        return UrlRule(
            site,
            verdict,
            tuple(
                f"{prefix}{host}{path}" for prefix in ("", "*.") for path in path_globs
            ),
        )

    return sorted(
        (build_rule(*site) for site in sites), key=lambda rule: -len(rule.name)
    )


def host_word_rule(name: str, verdict: str, words: Iterable[str]) -> UrlRule:
    """Build a rule matching hosts with any of ``words`` as a dot- or hyphen-delimited token other than the last."""
    host_globs = map(
        "".join, product(("", "*.", "*-"), map(escape, words), (".*", "-*"))
    )
    return UrlRule(
        name, verdict, tuple(host + path for host in host_globs for path in ("", "/**"))
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Apply the first matching rule to each page, adding or replacing ``host``, ``path``, ``rule`` and ``verdict``.

    The host is the part of ``url`` from the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lowercased.
    The path follows it, up to ``?``, ``#`` or the end. Together they form the canonical URL, which must match in full.
    Both are empty if the URL is null or has no ``://``. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Rows are evaluated independently, and all other columns are unchanged.
    """
    glob_rules = [(glob, rule) for rule in rules for glob in rule.globs]
    chunks = slice_by_length(
        np.array([len(glob.encode()) for glob, _ in glob_rules], int),
        _GLOB_BYTES_PER_AUTOMATON,
    )
    default_result = F.struct(
        F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict")
    )
    first_match = F.coalesce(
        *(
            _find_first_matching_rule(F.concat("host", "path"), glob_rules[chunk])
            for chunk in chunks
        ),
        default_result,
    )
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    match_col = unique_column_name(pages, "match")
    return (
        pages.withColumns({"host": ascii_lower(host), "path": path})
        .withColumn(match_col, first_match)
        .withColumns(
            {"rule": F.col(match_col)["rule"], "verdict": F.col(match_col)["verdict"]}
        )
        .drop(match_col)
    )


def _find_first_matching_rule(
    canonical_url: Column, glob_rules: Sequence[tuple[str, UrlRule]]
) -> Column:
    automaton = GlobAutomaton([glob for glob, _ in glob_rules])
    results = pa.array(
        [{"rule": rule.name, "verdict": rule.verdict} for _, rule in glob_rules]
    )

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def match_first_rule(urls: pa.Array) -> pa.Array:
        matches = automaton.first_match(urls)
        return results.take(pa.array(matches, mask=matches == NO_MATCH))

    return match_first_rule(canonical_url)
