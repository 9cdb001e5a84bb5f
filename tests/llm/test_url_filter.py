import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shardwake.llm import UrlRule, judge_urls, site_rules
from shardwake.llm.globs import NO_MATCH, GlobAutomaton
from shardwake.llm.queries import CATEGORY_RULES, SITE_RULES
from tests.llm import support
from tests.llm.support import table, collect_multiset

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
URLS = {
    "https://WWW.Example.com/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "https://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/x": (
        "awww.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/x": ("example.com", "/EN/x", "com/", "allow"),
    "http://notexample.com/en/x": ("notexample.com", "/en/x", "com/", "allow"),
    "http://example.com?to=/en/": ("example.com", "", None, "allow"),
    "http://example.org/.example.com/en/": (
        "example.org",
        "/.example.com/en/",
        None,
        "allow",
    ),
    "http://example.net:80/fr/": ("example.net:80", "/fr/", None, "allow"),
    "x?y=://É.example.NET/es/\n://z": (
        "É.example.net",
        "/es/\n://z",
        "net/es/",
        "block",
    ),
    "http://net/fr/"
    + "long/" * 4000: ("net", "/fr/" + "long/" * 4000, "net/fr/", "block"),
    "http://free-casino.example.org": (
        "free-casino.example.org",
        "",
        "gambling",
        "block",
    ),
    "http://casino.example.com/": ("casino.example.com", "/", "com/", "allow"),
    "http://roads.example.org/ads-x": ("roads.example.org", "/ads-x", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
TOKENS = {
    "a": "a",
    "é": "é",
    "/": "/",
    "a*": "a[^/]*",
    "é**": "é.*",
    "?": "[^/]",
    "?*": "[^/]+",
    "\\*": r"\*",
}


@settings(deadline=None, max_examples=200, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(list(TOKENS)), max_size=6), max_size=30),
    st.lists(st.text("aé/*", max_size=7), max_size=20),
    st.integers(0, 130),
)
def test_glob_automaton_matches_regex_across_machine_word_boundaries(
    globs, texts, padding
):
    globs = [["a"] * padding, *globs]
    patterns = ["".join(map(TOKENS.get, glob)) for glob in globs]
    expected = [
        next(
            (n for n, pattern in enumerate(patterns) if re.fullmatch(pattern, text)),
            NO_MATCH,
        )
        for text in texts
    ]
    assert (
        GlobAutomaton(list(map("".join, globs)))
        .first_match(pa.array(texts, pa.string()))
        .tolist()
        == expected
    )


def test_applies_longest_site_rule_and_falls_back_to_category_rules(spark):
    rows = [*enumerate(URLS), (None, None), (0, next(iter(URLS)))]
    pages = support.with_conflicting_columns(
        table(spark, rows, "page_id", "url")
    ).selectExpr("*", "1 host", "2 verdict")
    verdicts = judge_urls(pages, SITE_RULES + CATEGORY_RULES)
    assert collect_multiset(
        verdicts, "page_id", "host", "path", "rule", "verdict"
    ) == Counter((n, *URLS[url]) for n, url in rows)
    support.assert_conflicting_columns_preserved(verdicts)


def test_large_rule_set_preserves_precedence_across_automata(spark):
    rules = site_rules(
        [
            ("allow", "Example.org"),
            *(("block", f"s{n}.example.org/a*") for n in range(2000)),
        ]
    )
    urls = [
        "x://s1999.example.org/a*b",
        "x://s0.example.org/a*",
        "x://s0.example.org/ab",
        "x://example.org",
        "x://y",
    ]
    verdicts = judge_urls(
        table(spark, enumerate(urls), "page_id", "url"), rules, default="block"
    )
    assert [
        row[1:]
        for row in sorted(collect_multiset(verdicts, "page_id", "rule", "verdict"))
    ] == [
        ("s1999.example.org/a*", "block"),
        ("s0.example.org/a*", "block"),
        ("Example.org", "allow"),
        ("Example.org", "allow"),
        (None, "block"),
    ]


def test_handles_empty_inputs_and_rejects_invalid_verdict(spark):
    assert list(
        collect_multiset(
            judge_urls(table(spark, [(1, "x://y")], "page_id", "url"), []), "verdict"
        )
    ) == [("allow",)]
    assert judge_urls(table(spark, [], "page_id", "url"), SITE_RULES).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("typo", "deny", ("*",))


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    pq.write_table(
        pa.table({"page_id": range(len(URLS)), "url": list(URLS)}),
        tmp_path / "pages.parquet",
    )
    for data_dir in (sample_dir, tmp_path):
        support.assert_matches_sql(spark, "url_verdicts", data_dir)
