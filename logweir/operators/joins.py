"""Equi-joins that handle key skew and avoid per-group Cartesian products."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.hints import is_small
from logweir.operators.sketches import (
    bloom_block_count,
    build_bloom_filter,
    find_frequent_values,
    probe_bloom_filter,
)

HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 1_000
MAX_SALTS = 4_096

# Broadcast limits for `prefilter_by_keys` and `semi_join`. A key is 8 bytes and a Bloom filter block is 72 bytes.
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_BLOCKS = 2_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but with null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Full outer join DataFrames that are unique on `keys`, using a single shuffle. `keys` may be empty."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    value_columns = [column for column in unioned.columns if column not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.max(column).alias(column) for column in value_columns)
    )


def prefilter_by_keys(
    df: DataFrame, key: str, keys_df: DataFrame, count: int
) -> DataFrame:
    """Filter `df`, without shuffling it, to rows whose integer `key` is in `keys_df`. May keep false positives.

    `count` is the row count of `keys_df`. Small key sets are broadcast directly, and larger ones as a Bloom filter.
    The false positive rate is about 0.1% for up to 64 million keys, and rises beyond that as the filter size is capped.
    """
    if count <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(keys_df.select(key)), key, "left_semi")
    num_blocks = min(bloom_block_count(count), MAX_BROADCAST_BLOCKS)
    bloom_filter = F.broadcast(build_bloom_filter(keys_df, key, num_blocks))
    return (
        probe_bloom_filter(df, key, bloom_filter, num_blocks, "_is_wanted")
        .filter("_is_wanted")
        .drop("_is_wanted")
    )


def semi_join(df: DataFrame, key: str, keys_df: DataFrame, count: int) -> DataFrame:
    """Left semi join `df` to `keys_df` on an integer `key`, broadcasting the keys if their `count` is small."""
    keys = keys_df.select(key)
    return df.join(
        F.broadcast(keys) if count <= MAX_BROADCAST_KEYS else keys, key, "left_semi"
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `df` to a lookup `table` with one row per key, using null-safe equality.

    A small table is broadcast. Otherwise, one pass over `df` detects hot keys. Rows with a hot key are salted
    with a hash of `salt_columns` to spread them across tasks, and only the matching table rows are replicated.
    """
    if is_small(table):
        return join_null_safe(df, F.broadcast(table), keys, how)

    key_hash = F.xxhash64(*keys)
    frequent_keys = find_frequent_values(df, key_hash, MAX_HOT_KEYS)
    hot_keys = frequent_keys.filter(F.col("estimated_rows") > HOT_KEY_ROWS).collect()
    if not hot_keys:
        return join_null_safe(df, table, keys, how)

    required_salts = math.ceil(
        max(key.estimated_rows for key in hot_keys) / HOT_KEY_ROWS
    )
    num_salts = F.when(
        key_hash.isin(*(key.value for key in hot_keys)), min(required_salts, MAX_SALTS)
    ).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(*salt_columns), num_salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")
