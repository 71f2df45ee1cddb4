"""Exact integer arithmetic and ratio helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName, as_column

_LOW_BITS = 20


def _to_operand(value: ColumnOrName | int) -> Column:
    return F.lit(value) if isinstance(value, int) else as_column(value)


def int_div(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Divide and truncate toward zero, without converting to floating point."""
    return F.call_function("div", as_column(dividend), _to_operand(divisor))


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    return int_div(as_column(dividend) - F.pmod(dividend, F.lit(divisor)), divisor)


def ceil_div(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Divide non-negative integers, rounding up."""
    return int_div(as_column(dividend) + _to_operand(divisor) - 1, divisor)


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the floating-point quotient; null where the divisor is 0."""
    return F.try_divide(as_column(dividend).cast("double"), divisor)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    return ratio(as_column(part) * 100.0, total)


def ratio_to_tenths(count: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return `count / divisor` as decimal(10,1), rounded half away from zero; null where the divisor is 0."""
    divisor = F.nullif(as_column(divisor), F.lit(0))
    tenths = int_div(as_column(count) * 20 + F.abs(divisor), divisor * 2)
    return (tenths.cast("decimal(20,0)") / 10).try_cast("decimal(10,1)")


def overflow_safe_sum(value: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of bigints as a decimal.

    A few hundred million events arriving a year late overflow a bigint sum of milliseconds. Summing the high and
    low bits separately avoids that and, unlike a decimal sum, keeps the aggregation buffer primitive.
    """
    high_bits_sum = F.sum(F.shiftright(value, _LOW_BITS))
    low_bits_sum = F.sum(as_column(value).bitwiseAND((1 << _LOW_BITS) - 1))
    return high_bits_sum.cast("decimal(20,0)") * (1 << _LOW_BITS) + low_bits_sum


def truncated_mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean of the non-null bigints, truncated toward zero; null if there are none."""
    return F.when(F.count(value) > 0, int_div(overflow_safe_sum(value), F.count(value)))
