"""Tests for URL filtering. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from matchlake.frames import create_small_df
from matchlake.llm import bloom_cascade
from matchlake.llm.bloom_cascade import Cascade
from matchlake.llm.queries import URL_RULES
from matchlake.llm.url_filter import apply_url_rules, create_rules_df
from tests.llm import corpus
from tests.support import assert_same_rows, to_sorted_tuples

CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/x", "", "", None, "allow"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?to=/en/", "example.net", "", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://internet/", "internet", "/", None, "allow"),
    (
        "HTTP://A.Example.NET/en/1#x",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://a.example.net/EN/1", "a.example.net", "/EN/1", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net:80/en/", "example.net:80", "/en/", None, "allow"),
    (
        "x://example.com/de/?u=y://z.org/fr/",
        "example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("://É.org/fr/a\nb", "É.org", "/fr/a\nb", "org/fr/", "allow"),
    (
        f"x://{'a.' * 9999}net{'/p' * 9999}",
        f"{'a.' * 9999}net",
        "/p" * 9999,
        "net/",
        "block",
    ),
]


def test_url_rules_match_hand_computed_cases(spark):
    pages_df = create_small_df(spark, [case[:1] for case in CASES * 2], "url STRING")
    result_df = apply_url_rules(
        corpus.with_clashing_columns(pages_df), create_rules_df(spark, URL_RULES)
    )
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), CASES * 2
    )
    corpus.assert_clashing_columns_kept(result_df)


def test_many_rules_match_brute_force_without_a_join(spark, tmp_path):
    rng = random.Random(5)

    def generate_host_and_path():
        host = ".".join(rng.choices("abcdefg", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(400)
    ]
    expected = []
    for host, path in (generate_host_and_path() for _ in range(2000)):
        matching_rules = [
            (len(domain + path_prefix), verdict, domain, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "block", "", None))
        expected.append((f"https://{host}{path}?q", host, path, rule, verdict))

    create_small_df(spark, [row[:1] for row in expected], "url STRING").write.parquet(
        f"{tmp_path}/p"
    )
    pages_df = spark.read.parquet(f"{tmp_path}/p")
    result_df = apply_url_rules(
        pages_df, create_rules_df(spark, rules), default="block"
    )
    plan = corpus.assert_jvm_only_plan(result_df)
    assert "Join" not in plan and "Exchange" not in plan
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("level_bits", [1 << 27, 4096])
def test_bloom_cascade_is_exact_over_key_universe(spark, monkeypatch, level_bits):
    monkeypatch.setattr(bloom_cascade, "MAX_LEVEL_BITS", level_bits)
    universe_df = spark.range(8000).toDF("key")
    cascade = Cascade.of(universe_df.filter("key % 8 = 0"), universe_df)
    assert len(cascade.levels) > 2
    assert_same_rows(
        universe_df.filter(cascade.contains(col("key"))), zip(range(0, 8000, 8))
    )


def test_handles_null_conflicting_empty_and_invalid_rules(spark):
    pages_df = create_small_df(
        spark, [("x://a.org",), ("x://b.org/",), ("x://c.org/",)], "url STRING"
    )
    rules = [("block", "A.org", None), ("allow", "b.org", "/"), ("block", "b.org", "/")]
    rules += [(None, "c.org", "/"), ("block", None, "/")]
    result_df = apply_url_rules(pages_df, create_rules_df(spark, rules)).select(
        "rule", "verdict"
    )
    assert to_sorted_tuples(result_df) == [
        (None, "allow"),
        ("a.org", "block"),
        ("b.org/", "block"),
    ]
    assert (
        to_sorted_tuples(
            apply_url_rules(pages_df, create_rules_df(spark, [])).select("verdict")
        )
        == [("allow",)] * 3
    )
    with pytest.raises(ValueError, match="maybe"):
        apply_url_rules(pages_df, create_rules_df(spark, [("maybe", "a.org", "/")]))
