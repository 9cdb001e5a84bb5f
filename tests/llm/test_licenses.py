"""Tests for license scanning. The files, copyright holders and custom license terms are fictional."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shardwake.llm import licenses, scan_licenses
from shardwake.llm.license_passages import (
    PassageFinder,
    _build_term_pattern,
    find_candidate_passages,
    extract_terms,
)
from shardwake.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    STANDARD_TEXTS,
    TEMPLATES,
)
from shardwake.llm.license_texts import FULL_TEXTS
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, random_text, collect_multiset
from tests.support.rows import create_df, get_query_plan


def make_files_df(spark, rows):
    records = (dict(zip(("doc_id", "path", "text"), row)) for row in rows)
    return create_df(spark, "doc_id long, path string, text string", records)


def make_source_with_header(text):
    header = textwrap.wrap(text, 76, initial_indent=" * ", subsequent_indent=" * ")
    return "\n".join(
        [
            "/* Copyright 2024 Nobody Ltd. All rights reserved.",
            " *",
            *header,
            " */",
            random_text(1, 400, 5),
        ]
    )


def test_classifies_notices_and_rewrapped_headers(spark):
    cases = [
        (make_source_with_header(text), name) for name, text in STANDARD_TEXTS.items()
    ] + [
        ("// SPDX-License-Identifier: LGPL-2.1\nint x;", "LGPL-2.1"),
        ("Licenced under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("(c) 2024 Nobody Ltd. All rights reserved.", ALL_RIGHTS_RESERVED),
        (f"{random_text(2, 150_000, 10)}\nReleased under the MIT License.", "MIT"),
        ("They lost their driving license under the bridge.", None),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    result = scan_licenses(
        make_files_df(spark, [(n, f"f{n}", text) for n, (text, _) in enumerate(cases)])
    )
    assert sorted(collect_multiset(result, "doc_id", "license")) == [
        (n, name) for n, (_, name) in enumerate(cases)
    ]


def test_detects_every_template_in_source_files_with_and_without_wrapping(spark):
    code = "\n".join(f"int x{n} = y{n};" for n in range(40))

    def make_layout_variants(text):
        lines = textwrap.wrap(text, min(72, len(text) * 4 // 5))
        wrapped = "\n".join(lines)
        commented = "\r\n".join(f"// {line}" for line in lines)
        return [
            " ".join(text.split()),
            wrapped,
            f"{code}\n{wrapped}\n{code}",
            f"{code}\n{commented}\n{code}",
        ]

    cases = [
        (variant, name)
        for name, text in TEMPLATES
        for variant in make_layout_variants(text)
    ] + [
        ("Licensed under the GNU General Public License,\nversion 2.", "GPL-2.0"),
        (
            f"{code}\nLicensed under the GNU General Public License,\nversion 2. Ask Nobody Ltd for help.",
            "GPL-2.0",
        ),
    ]
    rows = [(n, f"f{n}.c", text) for n, (text, _) in enumerate(cases)]
    result = scan_licenses(
        make_files_df(spark, [*rows, (-1, "LICENSE", STANDARD_TEXTS["MIT"])])
    ).where("doc_id >= 0")
    expected = [(n, name, f"f{n}.c") for n, (_, name) in enumerate(cases)]
    assert (
        sorted(collect_multiset(result, "doc_id", "license", "license_path"))
        == expected
    )


@pytest.mark.parametrize("min_cosine", [0.3, 0.7])
def test_prefilters_keep_all_passages_matching_custom_templates(
    spark, monkeypatch, min_cosine
):
    templates = {
        "A": "frei für alle und frei für immer",
        "B": "nur für uns",
        "C": "auf eigene Gefahr",
    }
    templates_df = spark.createDataFrame(
        list(templates.items()), "license string, text string"
    )
    rng = random.Random(1)

    def add_noise(text):
        return " ".join(
            rng.choice([*[word] * 3, f"{word} {word}", f"{word}.", "x", "\n"])
            for word in text.split()
        )

    texts = [
        *templates.values(),
        *(add_noise(text) for text in templates.values() for _ in range(100)),
    ]
    files = make_files_df(spark, [(n, f"f{n}", text) for n, text in enumerate(texts)])
    result = collect_multiset(
        scan_licenses(files, templates_df, min_cosine), "doc_id", "license", "cosine"
    )
    assert {(0, "A", 1.0), (1, "B", 1.0), (2, "C", 1.0)} <= set(result)
    for prefilter in ("_has_key_term", "_may_match", "_covers_a_template"):
        monkeypatch.setattr(PassageFinder, prefilter, lambda self, value: F.lit(True))
    assert result == collect_multiset(
        scan_licenses(files, templates_df, min_cosine), "doc_id", "license", "cosine"
    )


def test_files_inherit_from_nearest_license_file(strained_session, capsys):
    cases = [
        ("LICENSE", STANDARD_TEXTS["MIT"], "MIT", "LICENSE"),
        ("main.c", "int x;", "MIT", "LICENSE"),
        ("main.c", "int x;", "MIT", "LICENSE"),
        ("main.c", "Licensed under CC BY 4.0.", "CC-BY-4.0", "main.c"),
        ("lib/COPYING.txt", STANDARD_TEXTS["GPL-2.0"], "GPL-2.0", "lib/COPYING.txt"),
        ("./lib//deep/er/a.c", None, "GPL-2.0", "lib/COPYING.txt"),
        ("lib/license.py", "", "GPL-2.0", "lib/COPYING.txt"),
        ("library/a.c", "", "MIT", "LICENSE"),
        ("other/lib/a.c", "", "MIT", "LICENSE"),
        (
            "vendor/Licence.md",
            "Read on the premises only.",
            "NOASSERTION",
            "vendor/Licence.md",
        ),
        ("vendor/a.c", "", "NOASSERTION", "vendor/Licence.md"),
        ("dual/LICENSE-ISC", STANDARD_TEXTS["ISC"], "ISC", "dual/LICENSE-ISC"),
        ("dual/LICENSE-MIT", STANDARD_TEXTS["MIT"], "MIT", "dual/LICENSE-MIT"),
        ("dual/a.c", "", "MIT", "dual/LICENSE-MIT"),
        ("", "", "MIT", "LICENSE"),
        (None, "", None, None),
        (None, "Released under the MIT License.", "MIT", None),
    ]
    files = make_files_df(
        strained_session(), [(None, path, text) for path, text, _, _ in cases]
    )
    result = scan_licenses(
        support.with_conflicting_columns(files).selectExpr(
            "*", "1 AS license", "2 AS directory"
        )
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_query_plan(result, capsys)
    )
    assert collect_multiset(result, "path", "license", "license_path") == Counter(
        (path, *expected) for path, _, *expected in cases
    )


def test_full_length_license_files_are_detected_and_inherited(spark):
    def get_text_without_appendix(name):
        return FULL_TEXTS[name].partition("END OF TERMS AND CONDITIONS")[0]

    common_licenses = [
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    cases = [
        *FULL_TEXTS.items(),
        *(
            (
                name,
                f"Copyright 2024 Nobody Ltd.\n\n{textwrap.fill(get_text_without_appendix(name), 100)}",
            )
            for name in common_licenses
        ),
        ("LGPL-3.0", FULL_TEXTS["GPL-3.0"] + FULL_TEXTS["LGPL-3.0"]),
    ]
    rows = [(n, f"p{n}/COPYING", text) for n, (_, text) in enumerate(cases)]
    result = scan_licenses(
        make_files_df(
            spark, [*rows, *((n, f"p{n}/src/a.c", "int x;") for n in range(len(cases)))]
        )
    )
    assert collect_multiset(result, "doc_id", "license") == {
        (n, name): 2 for n, (name, _) in enumerate(cases)
    }


def test_cosine_similarity_matches_dense_tf_idf_reference(spark):
    templates = {
        "A": "free to use and free to share",
        "B": "not to share at all",
        "C": "use at own risk",
    }
    text = "free to use and to share at will"

    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text):
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected = sum(
        weight * vectorize(text).get(term, 0)
        for term, weight in vectorize(templates["A"]).items()
    )
    templates_df = spark.createDataFrame(
        [*templates.items(), (None, text), ("D", None)], "license string, text string"
    )
    row = scan_licenses(
        make_files_df(spark, [(1, "LICENSE", text)]), templates_df, min_cosine=0.1
    ).first()
    assert (row.license, row.cosine) == ("A", pytest.approx(expected, abs=1e-6))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_files_df(spark, [])).isEmpty()


def test_term_lookup_appears_once_in_query_plan(spark, monkeypatch, capsys):
    plans = []
    original_materialize = licenses.materialize_as_table
    monkeypatch.setattr(
        licenses,
        "materialize_as_table",
        lambda df: plans.append(get_query_plan(df, capsys)) or original_materialize(df),
    )
    templates_df = spark.createDataFrame(
        [("A", "quux corge grault")], "license string, text string"
    )
    assert (
        scan_licenses(
            make_files_df(spark, [(1, "f", "Quux, corge: grault")]), templates_df
        )
        .first()
        .license
        == "A"
    )
    assert [plan.count("quux corge") for plan in plans] == [1]


def test_term_pattern_has_no_false_negatives(spark):
    terms = ["a", "ab", "b 2.0", "2.0 c", "c ü", "c üb", "3"]
    rng = random.Random(2)
    fragments = ["a", "b", "c", "ü", "2.0", "3", ".", " ", "_", "\n", "x"]
    files = make_files_df(
        spark, [(n, "f", "".join(rng.choices(fragments, k=5))) for n in range(5000)]
    )
    matches_pattern = F.col("text").rlike(_build_term_pattern(terms))
    has_term = F.arrays_overlap(extract_terms(F.col("text")), F.lit(terms))
    assert set(map(tuple, files.select(has_term, matches_pattern).collect())) == {
        (True, True),
        (False, True),
        (False, False),
    }
    assert files.where(F.col("text").rlike(_build_term_pattern([]))).isEmpty()


def test_candidate_passages_require_enough_words_from_one_template(spark):
    templates = {
        "A": "one two three four five six seven eight",
        "B": "red green blue black white brown grey pink",
    }
    templates_df = spark.createDataFrame(
        list(templates.items()), "license string, text string"
    )
    postings, unknown_idf = licenses._build_postings(templates_df)
    texts = [
        "Seven eight.\nHello.",
        "Seven eight.\nWhite brown.",
        "Seven eight. " * 9,
        f"Hello.\n{templates['B']}",
    ]
    passages = find_candidate_passages(
        F.col("text"), postings.collect(), unknown_idf, 0.7
    )
    files = make_files_df(spark, [(n, "f", text) for n, text in enumerate(texts)])
    assert sorted(collect_multiset(files.where(F.size(passages) > 0), "doc_id")) == [
        (3,)
    ]


def test_passage_is_tokenized_once_for_dot_products_and_norm(spark, capsys):
    templates_df = spark.createDataFrame(
        [("A", "quux corge grault")], "license string, text string"
    )
    passages = spark.createDataFrame(
        [(1, "Quux, corge: grault")], "passage long, text string"
    )
    best_matches = licenses._match_templates(
        passages, *licenses._build_postings(templates_df), 0.7
    )
    assert get_query_plan(best_matches, capsys).count("regexp_extract_all") == 1
    assert collect_multiset(
        best_matches, "passage", "license", "cosine", "n_terms"
    ) == {(1, "A", 1.0, 5): 1}


@pytest.mark.parametrize("min_cosine", [0.5, 0.7, 1.0])
def test_pruning_preserves_results_for_partial_builtin_notices(
    spark, monkeypatch, min_cosine
):
    rng = random.Random(3)
    notices = [text.split() for _, text in TEMPLATES if len(text) < 2000]
    texts = [
        " ".join(word for word in words if rng.random() < keep_prob)
        for words in notices
        for keep_prob in (0.5, 0.8, 1)
    ]
    files = make_files_df(spark, [(n, f"f{n}", text) for n, text in enumerate(texts)])
    result = collect_multiset(
        scan_licenses(files, min_cosine=min_cosine), "doc_id", "license", "cosine"
    )
    assert len(notices) <= sum(name is not None for _, name, _ in result) < len(texts)
    for prefilter in ("_has_key_term", "_may_match", "_covers_a_template"):
        monkeypatch.setattr(PassageFinder, prefilter, lambda self, value: F.lit(True))
    monkeypatch.setattr(licenses, "least_share", lambda _: 0.0)
    assert result == collect_multiset(
        scan_licenses(files, min_cosine=min_cosine), "doc_id", "license", "cosine"
    )
