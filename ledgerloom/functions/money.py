"""Order-independent sum and mean aggregations for monetary amounts.

Floating-point sums vary in their last digits with partitioning, which reorders tied ranks
between runs. Each amount is split into fixed-point units of 0.0001, which sum exactly for
totals under 900 billion, and a remainder that is zero for typical amounts.
Unlike a decimal type, this neither overflows nor rounds unusual amounts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

_FIXED_POINT_SCALE = 10_000.0
_MAX_EXACT_AMOUNT = 2.0**53 / _FIXED_POINT_SCALE


def total(amount: Column) -> Column:
    """Return the sum of the non-null amounts in a group, or 0 if there are none."""
    units, remainder = _split_units_and_remainder(amount)
    return coalesce(F.sum(units) / _FIXED_POINT_SCALE + F.sum(remainder), lit(0.0))


def mean(amount: Column, count: Column | None = None) -> Column:
    """Return the mean of the non-null amounts in a group, or null if there are none.

    If `amount` holds subtotals, pass an aggregate counting the underlying amounts as `count`.
    """
    units, remainder = _split_units_and_remainder(amount)
    count = F.count(amount) if count is None else count
    return when(
        count > 0,
        F.sum(units) / (count * _FIXED_POINT_SCALE) + F.sum(remainder) / count,
    )


def _split_units_and_remainder(amount: Column) -> tuple[Column, Column]:
    units = when(
        F.abs(amount) < _MAX_EXACT_AMOUNT, rint(amount * _FIXED_POINT_SCALE)
    ).otherwise(0.0)
    return units, amount - units / _FIXED_POINT_SCALE
