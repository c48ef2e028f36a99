"""Safe arithmetic expressions that return null on invalid input instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, try_divide, when

from quotelake.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check that ``value`` is neither infinite nor NaN.

    Both comparisons can be pushed down to a Parquet scan. NaN is excluded because Spark orders it above infinity.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Check that ``value`` is finite and greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), as_column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    return when(is_positive(value), as_column(value))


def simple_return(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``new / old - 1``; null if ``old`` is zero."""
    return try_divide(new, old) - 1


def percentage_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``100 * (new - old) / old``; null if ``old`` is zero."""
    return try_divide(100 * (as_column(new) - as_column(old)), old)


def whole_number(value: ColumnOrName) -> Column:
    """Truncate a double toward zero to a bigint; null if it is not finite or overflows 64 bits."""
    value = as_column(value)
    return when((value >= -(2.0**63)) & (value < 2.0**63), value.try_cast("bigint"))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
