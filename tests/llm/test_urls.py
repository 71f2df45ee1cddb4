import random

import pytest
from pyspark.sql import functions as F

from logweir.llm import urls
from logweir.llm.bloom_cascade import build_cascade
from tests.llm.support import (
    collect_dicts,
    preserves_conflicting_columns,
    get_executed_plan,
    add_conflicting_columns,
)

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("Example.COM", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def judge(spark, page_urls, rules=RULES):
    pages_df = spark.createDataFrame(
        list(enumerate(page_urls)), "page_id long, url string"
    )
    evaluated_df = urls.evaluate_urls(
        pages_df,
        spark.createDataFrame(rules, "host string, path string, verdict string"),
    )
    assert not any(
        node in get_executed_plan(evaluated_df)
        for node in ("Join", "Exchange", "Python")
    )
    return [tuple(row)[2:] for row in evaluated_df.orderBy("page_id").collect()]


def test_bloom_cascade_is_compact_and_exact_for_known_keys(spark):
    keys_df = spark.range(60_000).select(
        F.col("id").cast("string").alias("key"), (F.col("id") % 12 == 0).alias("listed")
    )
    cascade = build_cascade(keys_df.filter("listed"), keys_df)
    assert len(cascade.levels) >= 4
    assert keys_df.filter(cascade.contains(F.col("key")) != F.col("listed")).isEmpty()
    assert sum(64 * len(level.words) for level in cascade.levels) < 12 * 5_000


def test_url_parsing_and_rule_precedence(spark):
    cases = {
        "http://a.b.NET/x?y#z": ("a.b.net", "/x", "net/", "block"),
        "https://www.example.net/en/1": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://notexample.net/en/1": ("notexample.net", "/en/1", "net/", "block"),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "x?u=http://É.org/fr/\n://b.net/": (
            "É.org",
            "/fr/\n://b.net/",
            "org/fr/",
            "allow",
        ),
        "http://net/" + "a" * 200_000: ("net", "/" + "a" * 200_000, "net/", "block"),
        "a.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judge(spark, [*cases, *cases]) == [*cases.values(), *cases.values()]


def test_ties_resolve_to_block_and_invalid_rules_are_ignored(spark):
    rules = [
        ("a.io", None, "allow"),
        ("a.io", "", "block"),
        (None, "/", "block"),
        ("b.io", "/", None),
        ("b.i", "o/", "block"),
    ]
    assert [
        row[2:] for row in judge(spark, ["http://a.io", "http://b.io/"], rules)
    ] == [("a.io", "block"), (None, "allow")]


@pytest.mark.parametrize(
    ("rules_per_pass", "few_path_lengths"),
    [(1_000, 4), (80, 4), (1_000, 0)],
    ids=["at once", "in parts", "by domain"],
)
def test_matches_brute_force(spark, monkeypatch, rules_per_pass, few_path_lengths):
    monkeypatch.setattr(urls, "RULES_PER_PASS", rules_per_pass)
    monkeypatch.setattr(urls, "FEW_PATH_LENGTHS", few_path_lengths)
    rng = random.Random(0)

    def generate_host_and_path(max_labels: int) -> tuple[str, str]:
        return ".".join(
            rng.choices("abcde", k=rng.randint(1, max_labels))
        ), "/" + "".join(rng.choices("xy/", k=rng.randint(1, 4)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    for host, path, rule, verdict in judge(
        spark,
        ["http://" + "".join(generate_host_and_path(5)) for _ in range(2_000)],
        rules,
    ):
        matching_rules = [
            (len(h + p), v, h + p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert (verdict, rule) == max(matching_rules, default=(0, "allow", None))[1:]


def test_handles_empty_inputs_and_conflicting_columns(spark):
    assert judge(spark, []) == []
    assert judge(spark, ["http://a.net/"], []) == [("a.net", "/", None, "allow")]
    pages_df = add_conflicting_columns(
        spark.createDataFrame([("http://a.net/",), ("http://a.org/",)], "url string"),
        "host",
        "rule",
    )
    (allowed_row,) = collect_dicts(
        urls.drop_blocked(
            pages_df,
            spark.createDataFrame(RULES, "host string, path string, verdict string"),
        )
    )
    assert (allowed_row["url"], allowed_row["host"], allowed_row["rule"]) == (
        "http://a.org/",
        "mine",
        "mine",
    ) and preserves_conflicting_columns([allowed_row])
