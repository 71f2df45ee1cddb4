"""Running aggregates over skewed groups that may be too large for one task.

A window function processes each group in a single task, and one tenant or partition can hold a third of all
rows. Large groups are therefore split into consecutive slices. Each slice is windowed independently and then
combined with the aggregate of the preceding slices, computed by a second window over one row per slice.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName, as_column
from logweir.functions.numbers import coalesce_zero
from logweir.functions.times import DAY, bucket_number
from logweir.operators.joins import join_null_safe

SLICE_ROWS = 50_000
MAX_SPLIT_POINTS = 8_191
_SAMPLES_PER_SLICE = 32


class RunningAggregate(NamedTuple):
    """A window aggregate whose partial results can be merged across row ranges."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame_end: int = -1

    def over(self, value: Column, window: WindowSpec) -> Column:
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, self.frame_end)
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce_zero(left) + coalesce_zero(right)


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum `value` over the preceding rows in the group. The first row gets 0."""
    return RunningAggregate(as_column(value), F.sum, _null_safe_add)


def count_before() -> RunningAggregate:
    return sum_before(F.lit(1))


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum over the group's preceding rows. Acts as `lag` for a struct that starts with the sort key."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def min_before(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.min, F.least)


def group_sum(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(
        as_column(value), F.sum, _null_safe_add, Window.unboundedFollowing
    )


@dataclass(frozen=True, eq=False)
class GroupOrder:
    """Specifies how rows are grouped, ordered and sliced. Split points affect task balance but never results."""

    keys: Sequence[str]
    order: Sequence[Column]
    # Adds the `_slice` column, which is non-decreasing within a group. None if no group needs splitting.
    cut: Callable[[DataFrame], DataFrame] | None = None
    is_hot: Column | None = None
    has_few_slices: bool = False

    @classmethod
    def sampled(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        count: int | None = None,
    ) -> "GroupOrder":
        """Sample `rows` to choose split points for large groups. The `order` columns must be integer-valued.

        Only `keys` and `order` are read, so `rows` may be a cheaper proxy for the DataFrame passed to `scan`,
        such as unparsed requests. `count` is the row count, if known.
        """
        order = [as_column(column) for column in order]
        sort_key = F.array(
            F.xxhash64(*keys), *(column.cast("long") for column in order)
        )
        split_points = _find_split_points(
            rows, sort_key, rows.count() if count is None else count
        )
        if not split_points:
            return cls(keys, order)
        is_hot = F.xxhash64(*keys).isin(*{point[0] for point in split_points})
        # There are at most MAX_SPLIT_POINTS split points, and each produces at most two slices.
        return cls(
            keys,
            order,
            partial(_assign_slices, F.when(is_hot, sort_key), split_points),
            is_hot,
            has_few_slices=True,
        )

    @classmethod
    def by_day(cls, keys: Sequence[str], time: str) -> "GroupOrder":
        """Split groups by date. Suits time series with one row per bucket and few buckets per day."""
        return cls(
            keys,
            [F.col(time)],
            lambda rows: rows.withColumn("_slice", bucket_number(time, DAY)),
        )

    def within(self, *keys: str) -> "GroupOrder":
        """Return a copy that also groups by `keys`, keeping the same ordering and split points."""
        return replace(self, keys=[*self.keys, *keys], has_few_slices=False)

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add the named running aggregates to `rows`."""
        if self.cut is None:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {
                    name: agg.combine(agg.over(agg.value, group_window), F.lit(None))
                    for name, agg in aggregates.items()
                }
            )

        sliced = self.cut(rows)
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        partials = sliced.withColumns(
            {
                name: agg.over(agg.value, slice_window)
                for name, agg in aggregates.items()
            }
        )
        return (
            join_null_safe(
                partials,
                self._carried(sliced, aggregates),
                [*self.keys, "_slice"],
                "left",
            )
            .withColumns(
                {name: self._corrected(name, agg) for name, agg in aggregates.items()}
            )
            .drop("_slice", *(f"_carried_{name}" for name in aggregates))
        )

    def _carried(
        self, sliced: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per slice, with each aggregate computed over the slices in its window frame."""
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        hot_rows = sliced if self.is_hot is None else sliced.filter(self.is_hot)
        totals = (
            agg.over(agg.aggregate(agg.value), window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        )
        carried = hot_rows.groupBy(*self.keys, "_slice").agg(*totals)
        return F.broadcast(carried) if self.has_few_slices else carried

    @staticmethod
    def _corrected(name: str, agg: RunningAggregate) -> Column:
        local = F.col(name)
        carried = F.col(f"_carried_{name}")
        spans_whole_group = agg.frame_end == Window.unboundedFollowing
        return (
            F.coalesce(carried, local)
            if spans_whole_group
            else agg.combine(local, carried)
        )


def _find_split_points(rows: DataFrame, place: Column, total: int) -> list[list[int]]:
    """Return sorted values of the sort key `place`, about one slice apart. Groups smaller than a slice get none."""
    if total <= SLICE_ROWS:
        return []
    rows_per_slice = max(SLICE_ROWS, 2 * total // MAX_SPLIT_POINTS)
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    group_window = Window.partitionBy(F.col("place")[0]).orderBy("place")
    return (
        rows.select(place.alias("place"))
        .sample(stride / rows_per_slice, seed=0)
        .withColumn("rank", F.row_number().over(group_window))
        .filter(F.col("rank") % stride == 0)
        .agg(F.slice(F.sort_array(F.collect_set("place")), 1, MAX_SPLIT_POINTS))
        .first()[0]
    )


def _assign_slices(place: Column, cuts: list[list[int]], rows: DataFrame) -> DataFrame:
    """Set each row's `_slice` to the number of split points at or before its sort key `place`.

    The binary search is unrolled into projections because a loop expression would not support code generation.
    """
    split_points = F.from_json(F.lit(json.dumps(cuts)), "array<array<bigint>>")
    rows = rows.withColumns({"_place": place, "_slice": F.lit(0)})
    for bit in reversed(range(len(cuts).bit_length())):
        candidate = F.col("_slice") + (1 << bit)
        is_at_or_after_split = F.get(split_points, candidate - 1) <= F.col("_place")
        rows = rows.withColumn(
            "_slice", F.when(is_at_or_after_split, candidate).otherwise(F.col("_slice"))
        )
    return rows.drop("_place")
