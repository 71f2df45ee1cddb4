"""Mergeable, bounded-size sketches for approximate queries."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName, as_column
from logweir.schemas import LONG, build_schema

# With this many counters, the count error is at most 0.022% of the total row count.
MAX_TRACKED_VALUES = 10_000
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256

# 2^14 one-byte registers: at most 16 KB per sketch, with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Split-block Bloom filter. 32 keys per 512-bit block gives a false positive rate of about 0.1%.
_BLOOM_WORDS = tuple(f"word_{index}" for index in range(8))
_KEYS_PER_BLOCK = 32
BLOOM_FILTER_SCHEMA = build_schema(block=LONG, **dict.fromkeys(_BLOOM_WORDS, LONG))


def find_frequent_values(df: DataFrame, value: ColumnOrName, k: int) -> DataFrame:
    """Return the approximate top `k` non-null values as `value`, `estimated_rows` and the exact `total_rows`."""
    max_tracked = F.lit(max(MAX_TRACKED_VALUES, k))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), max_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k))
    return (
        df.select(
            as_column(value).alias("value"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .filter(F.col("value").isNotNull())
        .groupBy("group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("total_rows"))
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select(F.inline(top_k).alias("value", "estimated_rows"), "total_rows")
    )


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed so that empty strings are not skipped."""
    hashed = F.when(as_column(value).isNotNull(), F.xxhash64(value))
    return F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)


def bloom_block_count(expected_keys: int) -> int:
    return max(1, math.ceil(expected_keys / _KEYS_PER_BLOCK))


def build_bloom_filter(df: DataFrame, key: ColumnOrName, num_blocks: int) -> DataFrame:
    """Return a Bloom filter as a DataFrame with one row per block, so that it can be built and probed in parallel."""
    words = [
        F.bit_or(mask).alias(word) for word, mask in zip(_BLOOM_WORDS, _bloom_bits(key))
    ]
    return df.groupBy(_bloom_block_index(key, num_blocks).alias("block")).agg(*words)


def probe_bloom_filter(
    df: DataFrame,
    key: str,
    bloom_filter: DataFrame,
    num_blocks: int,
    output_column: str,
) -> DataFrame:
    """Add a boolean `output_column` that is false only if `key` is definitely not in the filter."""
    bits_set = (
        F.col(word).bitwiseAND(mask) != 0
        for word, mask in zip(_BLOOM_WORDS, _bloom_bits(key))
    )
    probed = df.join(
        bloom_filter, _bloom_block_index(key, num_blocks) == F.col("block"), "left"
    )
    return probed.select(
        *df.columns,
        F.coalesce(reduce(and_, bits_set), F.lit(False)).alias(output_column),
    )


def _bloom_block_index(key: ColumnOrName, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bloom_bits(key: ColumnOrName) -> Sequence[Column]:
    """Return a single-bit mask for each word in a block, using a hash independent of the block index hash."""
    key_hash = F.xxhash64(F.lit("bits"), key)
    positions = (
        F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(len(_BLOOM_WORDS))
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
