"""URL allowlists and blocklists, applied with Bloom filter cascades using built-in DataFrame functions."""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.bloom_cascade import (
    MAX_LISTED_KEYS,
    build_cascade,
    integer_array_literal,
)
from logweir.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Larger rule lists are hash-partitioned and applied one partition per pass.
RULES_PER_PASS = MAX_LISTED_KEYS * 9 // 10

# Above this many distinct rule path lengths, it is cheaper to filter out domains without any rules first.
FEW_PATH_LENGTHS = 4

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` based on each row's `url`, replacing existing columns with those names.

    The host follows the first `://` and is lowercased (ASCII only); the path ends before `?` or `#`. Both are empty
    for a URL that is null or lacks `://`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path is a prefix of
    the URL's; a null path matches every path. The longest match wins, and is reported as host plus path. Ties go
    to `block`, then to the last rule in alphabetical order. If no rule matches, `rule` is null and the verdict is
    `default`. Rules without a host or a known verdict are ignored.

    Rows are evaluated independently, so duplicates are preserved and `pages` is never shuffled. Its `url` column is
    scanned several times, so the data must not change between scans.
    """
    rules = _normalize_rules(rules)
    url = F.coalesce("url", F.lit(""))
    evaluated = pages.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
            "rule": F.lit(None).cast("string"),
            "verdict": F.lit(default),
        }
    )
    n_passes = math.ceil(rules.count() / RULES_PER_PASS)
    for pass_index in range(n_passes):
        evaluated = materialize(evaluated) if pass_index else evaluated
        evaluated = _apply_rules(
            evaluated,
            rules.filter(F.pmod(F.xxhash64("key"), F.lit(n_passes)) == pass_index),
        )
    return evaluated


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows that `evaluate_urls` allows, with their original columns."""
    evaluated = evaluate_urls(
        pages.select(F.struct("*").alias("page"), "url"), rules, default
    )
    return evaluated.filter(F.col("verdict") == ALLOW).select("page.*")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    return rules.filter(is_valid & F.col("verdict").isin(ALLOW, BLOCK)).select(
        F.concat(host, path).alias("key"),
        host.alias("host"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        "verdict",
    )


def _apply_rules(evaluated: DataFrame, rules: DataFrame) -> DataFrame:
    """Update each row's rule and verdict where `rules` contains a higher-precedence match."""
    label_counts, path_lengths = rules.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()
    if not label_counts:
        return evaluated
    candidate_keys = _candidate_rule_keys(
        evaluated, rules, sorted(label_counts), sorted(path_lengths)
    )
    rule_filter = build_cascade(
        rules, evaluated.select(F.explode(candidate_keys).alias("key"))
    )
    block_filter = build_cascade(rules.filter(F.col("verdict") == BLOCK), rules)

    matches = F.transform(
        F.filter(candidate_keys, lambda key: rule_filter.contains(key)),
        lambda key: _precedence_key(
            key, F.when(block_filter.contains(key), BLOCK).otherwise(ALLOW)
        ),
    )
    best_match = F.greatest(
        F.array_max(matches), _precedence_key(F.col("rule"), F.col("verdict"))
    )
    return evaluated.withColumn("rule", best_match).withColumns(
        {"rule": F.col("rule.key"), "verdict": F.col("rule.verdict")}
    )


def _candidate_rule_keys(
    evaluated: DataFrame,
    rules: DataFrame,
    label_counts: list[int],
    path_lengths: list[int],
) -> Column:
    """Build a URL's candidate keys from its host suffixes and path prefixes, at the lengths that occur in `rules`."""
    domains = F.array_distinct(
        F.transform(
            integer_array_literal(label_counts, "int"),
            lambda count: F.call_function(
                "substring_index", F.col("host"), F.lit("."), -count
            ),
        )
    )
    if len(path_lengths) > FEW_PATH_LENGTHS:
        hosts = rules.select(F.col("host").alias("key"))
        host_filter = build_cascade(
            hosts, evaluated.select(F.explode(domains).alias("key"))
        )
        domains = F.filter(domains, lambda domain: host_filter.contains(domain))
    prefix_lengths = F.filter(
        integer_array_literal(path_lengths, "int"),
        lambda length: length <= F.octet_length("path"),
    )

    def append_path_prefixes(domain: Column) -> Column:
        return F.transform(
            prefix_lengths, lambda length: F.concat(domain, F.left("path", length))
        )

    return F.flatten(F.transform(domains, append_path_prefixes))


def _precedence_key(key: Column, verdict: Column) -> Column:
    return F.struct(
        F.length(key).alias("length"), verdict.alias("verdict"), key.alias("key")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
