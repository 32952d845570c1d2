"""Tests for license detection. The statements are synthetic and do not apply to this repository."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import queries
from matchlake.llm.licenses import (
    CONFIDENCE_BY_KIND,
    Rule,
    scan_licenses,
    load_default_rules,
)
from tests.llm import corpus
from tests.support import assert_same_rows, to_sorted_tuples

LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache\n  License, Version 2.0.": ["apache-2.0"],
    "under the GNU General Public License, version 3.": ["gpl-3.0"],
    "See the GNU Lesser General Public License.": ["lgpl"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "CC BY-NC-SA 4.0, or CC BY 4.0": ["cc-by", "cc-by-nc-sa"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "Copyright (c) 2020 Nobody. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright",
    ],
    "This is not licensed under the MIT License.": [],
    "Submit license plates. Ein Fahrer mit Lizenz. The general public licensed it.": [],
    "MİT license, mit\u00a0license": [],
}


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.lower_ascii(text))


def brute_force_rule_matches(text, rules):
    normalized, hits = " ".join(split_words(text)), []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(
            rf"(?<!\S)(?:{rule.signature})(?!\S)".replace(r"\w", r"\S"), normalized
        ):
            start = normalized.count(" ", 0, match.start())
            end = start + len(match[0].split(" "))
            hits.append(
                (start, end, rule_index, list(CONFIDENCE_BY_KIND).index(rule.kind))
            )

    def suppresses(a, b):
        if a[3] != b[3]:
            return a[3] > b[3] and a[0] < b[1] and b[0] < a[1]
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])

    return [
        (*hit[:3], any(suppresses(other, hit) for other in hits))
        for hit in sorted(hits)
    ]


def test_detects_licenses_in_hand_labeled_statements(spark):
    docs = corpus.with_clashing_columns(
        corpus.make_documents(spark, [*LICENSE_STATEMENTS, None, ""] * 2)
    )
    scanned = scan_licenses(docs)
    expected = [*LICENSE_STATEMENTS.items(), (None, []), ("", [])] * 2
    assert_same_rows(scanned.select("text", "licenses"), expected)
    assert all((row.score > 0) == bool(row.licenses) for row in scanned.collect())
    corpus.assert_clashing_columns_kept(scanned)
    assert corpus.assert_jvm_only_plan(scanned).count("translate") == 1


def test_keyword_prefilter_and_suppression_match_brute_force(spark):
    rng = random.Random(8)
    rules = load_default_rules()
    words = "gnu lesser 2 1 0 version mit license cc by nc nd gpl not licensed under".split()
    fragments = [*LICENSE_STATEMENTS, *words]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(fragments, k=25)) for _ in range(80)),
    ]
    actual = scan_licenses(corpus.make_documents(spark, texts)).selectExpr(
        "doc_id", "inline(detections)"
    )
    reference_hits = (brute_force_rule_matches(text, rules) for text in texts)
    expected = [
        (doc_id, *hit) for doc_id, hits in enumerate(reference_hits) for hit in hits
    ]
    assert_same_rows(
        actual.select("doc_id", "start", "end", "rule", "suppressed"), expected
    )


def test_earlier_rule_takes_precedence_on_ties(spark):
    rules = [
        Rule("name", "second", ["b"], r"a \w+"),
        Rule("name", "first", ["b"], "a b"),
    ]
    scanned = scan_licenses(corpus.make_documents(spark, ["a b", "a c"]), rules=rules)
    assert to_sorted_tuples(scanned.select("doc_id", "licenses")) == [
        (0, ["second"]),
        (1, []),
    ]


def test_every_default_rule_match_contains_one_of_its_keywords():
    rules = load_default_rules()
    assert len({rule.signature for rule in rules}) == len(rules) > 200
    for rule in rules:

        @settings(max_examples=12, deadline=None, database=None, derandomize=True)
        @given(
            st.just(rule),
            st.from_regex(rule.signature.replace(r"\w+", "x"), fullmatch=True),
        )
        def check(rule, match):
            assert set(rule.keywords) & set(match.split(" ")), rule
            assert split_words(match) == match.split(" "), rule

        check()


def test_base_phrases_are_counted_even_when_suppressed(spark, tmp_path):
    texts = [
        None,
        "x-Lesser General Public LICENSE; apache license",
        "mit license " * 30_000,
    ]
    corpus.make_documents(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_sorted_tuples(queries.license_statements(spark, str(tmp_path))) == [
        (0, 0, 0, None, None, "", "", 0.0),
        (1, 7, 2, 2, 5, "apache,gpl", "apache,gpl,lgpl", 0.6),
        (2, 60_000, 30_000, 0, 59_998, "mit", "mit", 0.6),
    ]
