"""Point-in-range joins on integers, implemented as equi-joins.

Integers are bucketed into aligned cells of size 1, 64, 4,096, and so on. Each range decomposes exactly into
a few cells, and each point belongs to one cell of each size. A range contains a point if and only if they
share a cell, and they never share more than one. Either side can be pre-aggregated per cell before the join,
so the cost stays linear regardless of range length or overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import int_div, coalesce_zero

CELL_COLUMNS = ("cell_bits", "cell")

_STEP_BITS = 6


def explode_range_cells(
    ranges: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Explode each inclusive range into one row per covering cell. Reversed ranges produce no rows."""
    start = F.col(start_column)
    end = F.col(end_column) + 1
    bits = F.col("cell_bits")

    def get_full_cell_bounds(size_bits: Column) -> tuple[Column, Column]:
        return _shift_right(start - 1, size_bits) + 1, _shift_right(end, size_bits)

    low, high = get_full_cell_bounds(bits)
    # Exclude the span already covered by cells of the next larger size.
    inner_low, inner_high = (
        F.shiftleft(bound, _STEP_BITS)
        for bound in get_full_cell_bounds(bits + _STEP_BITS)
    )
    cells = F.when(
        inner_low < inner_high,
        F.concat(_half_open_range(low, inner_low), _half_open_range(inner_high, high)),
    )
    return (
        ranges.filter(start < end)
        .withColumn(
            "cell_bits", _explode_cell_bits(_max_cell_bits(start_column, end_column))
        )
        .withColumn("cell", F.explode(cells.otherwise(_half_open_range(low, high))))
    )


def explode_point_cells(
    points: DataFrame,
    point_column: str,
    ranges: DataFrame,
    start_column: str,
    end_column: str,
) -> DataFrame:
    """Explode each point into one row per containing cell, for the cell sizes that `ranges` requires."""
    valid_ranges = ranges.filter(F.col(start_column) <= F.col(end_column))
    max_bits = valid_ranges.agg(
        coalesce_zero(F.max(_max_cell_bits(start_column, end_column)))
    ).scalar()
    exploded = points.withColumn("cell_bits", _explode_cell_bits(max_bits))
    return exploded.withColumn(
        "cell", _shift_right(F.col(point_column), F.col("cell_bits"))
    )


def _max_cell_bits(start_column: str, end_column: str) -> Column:
    log2_length = F.length(F.bin(F.col(end_column) - F.col(start_column) + 1)) - 1
    return (int_div(log2_length, _STEP_BITS) * _STEP_BITS).cast("int")


def _explode_cell_bits(max_bits: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), max_bits, F.lit(_STEP_BITS)))


def _shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def _half_open_range(low: Column, high: Column) -> Column:
    return F.when(low < high, F.sequence(low, high - 1)).otherwise(
        F.array().cast("array<bigint>")
    )
