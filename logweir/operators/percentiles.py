"""Exact integer percentiles that avoid collecting a group's values in one task.

Spark's `percentile` buffers every distinct value of a group in one reducer. This module builds a histogram,
sums the counts per block to locate the few blocks that contain a target rank, and sorts only those blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName, as_column
from logweir.functions.numbers import int_div
from logweir.operators.joins import join_null_safe

LATENCY_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

_BLOCK_BITS = 16

# Maps a group's value count to a 0-based index into its sorted values.
Rank = Callable[[Column], Column]


def interpolated_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    percentiles: Mapping[str, float] = LATENCY_PERCENTILES,
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Compute percentiles by linear interpolation at position p * (n - 1): the median of 10, 20, 30, 40 is 25.

    Null values are ignored, and groups with no values are omitted. `weight` is an optional frequency per row.
    """
    ranks: dict[str, Rank] = {}
    results = []
    for name, fraction in _to_fractions(percentiles).items():
        ranks[f"{name}_below"] = lambda n, p=fraction: _multiply_by_fraction(n - 1, p)
        ranks[f"{name}_above"] = lambda n, p=fraction: F.least(
            _multiply_by_fraction(n - 1, p) + 1, n - 1
        )
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        remainder = (F.col("_total") - 1) * fraction.numerator % fraction.denominator
        results.append(
            (
                lower
                + (upper - lower).cast("double") * remainder / fraction.denominator
            ).alias(name)
        )
    return _get_values_at_ranks(df, keys, value, weight, ranks).select(*keys, *results)


def indexed_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    percentiles: Mapping[str, float] = LATENCY_PERCENTILES,
) -> DataFrame:
    """Compute percentiles at index floor(n * p), matching load test clients: the median of 10, 20, 30, 40 is 30."""
    ranks = {
        name: lambda n, p=fraction: F.least(_multiply_by_fraction(n, p), n - 1)
        for name, fraction in _to_fractions(percentiles).items()
    }
    return _get_values_at_ranks(df, keys, value, None, ranks).drop("_total")


def _to_fractions(percentiles: Mapping[str, float]) -> dict[str, Fraction]:
    if not all(0 <= p <= 1 for p in percentiles.values()):
        raise ValueError(f"percentiles must lie between 0 and 1: {dict(percentiles)}")
    return {
        name: Fraction(p).limit_denominator(1_000_000)
        for name, p in percentiles.items()
    }


def _multiply_by_fraction(count: Column, fraction: Fraction) -> Column:
    return int_div(count * fraction.numerator, fraction.denominator)


def _get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    weight: ColumnOrName | None,
    ranks: Mapping[str, Rank],
) -> DataFrame:
    """Return each group's value count as `_total` and its value at each of `ranks`."""
    histogram = (
        df.groupBy(*keys, as_column(value).cast("long").alias("_value"))
        .agg((F.count("*") if weight is None else F.sum(weight)).alias("_count"))
        .filter(F.col("_value").isNotNull())
        .withColumn("_block", F.shiftright("_value", _BLOCK_BITS))
    )

    group_window = Window.partitionBy(*keys)
    start = F.col("_start")
    end = F.col("_start") + F.col("_size")
    targets = {name: rank(F.col("_total")) for name, rank in ranks.items()}
    target_blocks = (
        histogram.groupBy(*keys, "_block")
        .agg(F.sum("_count").alias("_size"))
        .withColumn(
            "_start",
            F.sum("_size").over(group_window.orderBy("_block")) - F.col("_size"),
        )
        .withColumn("_total", F.sum("_size").over(group_window))
        .filter(
            reduce(or_, ((start <= rank) & (rank < end) for rank in targets.values()))
        )
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy("_value")
    return (
        join_null_safe(histogram, target_blocks, [*keys, "_block"])
        .withColumn("_through", start + F.sum("_count").over(block_window))
        .groupBy(*keys, "_total")
        .agg(
            *(
                F.min(F.when(F.col("_through") > rank, F.col("_value"))).alias(name)
                for name, rank in targets.items()
            )
        )
    )
