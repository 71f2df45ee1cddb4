"""Test skew-resistant operators against brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweir.functions.numbers import ratio_to_tenths, truncated_mean
from logweir.operators.chains import greedy_chain
from logweir.operators.joins import salted_join
from logweir.operators.ordered import GroupOrder, group_sum, max_before, sum_before
from logweir.operators.percentiles import indexed_percentiles, interpolated_percentiles
from logweir.operators.ranges import (
    CELL_COLUMNS,
    explode_point_cells,
    explode_range_cells,
)
from logweir.operators.regression import fit_linear_regression
from tests.support import collect_single_row, collect_sorted_rows


def table(spark, columns: str, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in rows])
    )


def test_sliced_running_aggregates_match_brute_force(spark, everything_is_large):
    rng = random.Random(0)
    keys = [rng.choice(["hot", "hot", None, f"k{n % 90}"]) for n in range(400)]
    rows = [
        (n, key, rng.randrange(4), rng.randint(-9, 9)) for n, key in enumerate(keys)
    ]
    preceding_values, expected = defaultdict(list), []
    for n, key, _, value in sorted(rows, key=lambda row: (row[2], row[0])):
        total = sum(row[3] for row in rows if row[1] == key)
        expected.append(
            (
                n,
                sum(preceding_values[key]),
                max(preceding_values[key], default=None),
                total,
            )
        )
        preceding_values[key].append(value)

    df = table(spark, "n key time value", rows)
    order = GroupOrder.sampled(df, ["key"], ["time", "n"])
    result_df = order.scan(
        df, sum=sum_before("value"), max=max_before("value"), total=group_sum("value")
    )
    assert order.cut is not None
    assert collect_sorted_rows(result_df, "n", "sum", "max", "total") == sorted(
        expected
    )


def test_hot_key_is_sliced_evenly_when_all_timestamps_tie(spark):
    df = spark.range(1_500_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    order = GroupOrder.sampled(df, ["key"], [F.lit(0), "id"])
    assert (
        order.cut(df).groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 100_000
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_dict_lookup(spark, everything_is_large, how):
    labels = {"hot": 1, None: 2, "k3": 3, "unused": 4}
    rows = [(n, ["hot", None, f"k{n + 1}"][n % 3]) for n in range(300)]
    joined_df = salted_join(
        table(spark, "n key", rows),
        table(spark, "key label", labels.items()),
        ["key"],
        ["n"],
        how,
    )
    assert collect_sorted_rows(joined_df, "n", "label") == [
        (n, labels.get(key)) for n, key in rows if how == "left" or key in labels
    ]


def test_range_join_matches_each_point_to_each_containing_range_once(spark):
    rng = random.Random(0)
    boundaries = [
        -4097,
        -4096,
        -65,
        -64,
        -1,
        0,
        1,
        63,
        64,
        65,
        127,
        128,
        4095,
        4096,
        4097,
        2**18,
        2**40,
        2**61,
    ]
    points = sorted({*boundaries, *rng.sample(range(-5000, 9000), 200)})
    ranges = [
        (n, rng.choice(boundaries + points[::9]), rng.choice(boundaries + points[::9]))
        for n in range(300)
    ]
    ranges_df = table(spark, "n low high", ranges)
    point_cells_df = explode_point_cells(
        table(spark, "point", zip(points)), "point", ranges_df, "low", "high"
    )
    pairs = collect_sorted_rows(
        point_cells_df.join(
            explode_range_cells(ranges_df, "low", "high"), list(CELL_COLUMNS)
        ),
        "n",
        "point",
    )
    assert pairs == [
        (n, point)
        for n, low, high in ranges
        for point in points
        if low <= point <= high
    ]


def test_greedy_chain_across_blocks_matches_brute_force(spark, everything_is_large):
    rng = random.Random(0)
    groups = {
        "dense": range(-200, 400),
        "sparse": sorted(rng.sample(range(1500), 300)),
        "single": [5],
    }
    rows = [
        (key, position, position + rng.choice([3, 7, 7]))
        for key, positions in groups.items()
        for position in positions
    ]
    next_eligible = {}
    pick_counts = Counter()
    expected = []
    for key, position, end in rows:
        if is_picked := position >= next_eligible.get(key, position):
            next_eligible[key] = end
            pick_counts[key] += 1
        expected.append((key, position, is_picked, pick_counts[key]))

    chain_df = greedy_chain(
        table(spark, "key at reach", rows),
        ["key"],
        F.col("at"),
        F.col("reach"),
        max_step=7,
    )
    assert collect_sorted_rows(chain_df, "key", "at", "picked", "picks") == sorted(
        expected
    )


def test_interpolated_and_indexed_percentiles(spark):
    df = table(spark, "value", zip([10, 20, 30, 40, None]))
    assert collect_sorted_rows(interpolated_percentiles(df, [], "value")) == [
        (25, 38.5, 39.7)
    ]
    assert collect_sorted_rows(indexed_percentiles(df, [], "value")) == [(30, 40, 40)]
    assert collect_sorted_rows(
        indexed_percentiles(df, [], "value", {"least": 0, "most": 1})
    ) == [(10, 40)]
    assert interpolated_percentiles(df.limit(0), [], "value").isEmpty()


def test_weighted_percentiles_across_blocks_match_statistics_quantiles(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, "a"]), rng.randint(-(10**6), 10**6), rng.randint(1, 4))
        for _ in range(500)
    ]
    result_df = interpolated_percentiles(
        table(spark, "key value weight", rows), ["key"], "value", weight="weight"
    )
    assert result_df.count() == 2
    for key, *actual in result_df.collect():
        values = [
            value
            for row_key, value, weight in rows
            if row_key == key
            for _ in range(weight)
        ]
        quantiles = statistics.quantiles(values, n=100, method="inclusive")
        assert actual == pytest.approx([quantiles[49], quantiles[94], quantiles[98]])


def test_means_truncate_toward_zero_and_do_not_overflow(spark):
    groups = {"a": [1, 2], "b": [-1, -2], "c": [2**62, 2**62, 2**62 + 3], "d": [None]}
    df = table(
        spark,
        "key value",
        [(key, value) for key, group in groups.items() for value in group],
    )
    means = collect_sorted_rows(df.groupBy("key").agg(truncated_mean("value")))
    assert means == [("a", 1), ("b", -1), ("c", 2**62 + 1), ("d", None)]


def test_ratio_to_tenths_rounds_half_away_from_zero(spark):
    df = table(spark, "n count divisor", [(0, 1, 4), (1, 1, -4), (2, 1, 0), (3, 2, 3)])
    ratios = collect_sorted_rows(
        df.select("n", ratio_to_tenths("count", "divisor").cast("string"))
    )
    assert [ratio for _, ratio in ratios] == ["0.3", "-0.3", None, "0.7"]


def test_regression_on_exactly_linear_data_has_no_residual(spark):
    points_df = spark.range(1000).withColumn("key", F.lit("a"))
    fit = collect_single_row(
        fit_linear_regression(
            points_df, ["key"], F.col("id") / 7, F.col("id") * 3000 + 1e6
        )
    )
    assert (fit["intercept"], fit["slope"], fit["x_values"]) == pytest.approx(
        (1e6, 21_000, 3)
    )
    assert fit["rmse"] < 1e-7
