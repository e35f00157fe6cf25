"""Deterministic arithmetic that does not depend on partitioning or row order.

Floating-point addition is order-dependent, so a mean can cross a rounding boundary and change
between runs. Measures are therefore treated as fixed-point values with six decimal places. The
integer parts and millionths are summed as two longs, which is several times faster than Spark's
high-precision decimals. Values too large for an exact result fail the query rather than falling
back to floating point.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    raise_error,
    signum,
    try_divide,
    try_sum,
    when,
)

_DECIMAL_PLACES = 6
# Results are scaled to integers by 10**places, and the scaled value must fit in a long.
_MAX_SCALED_VALUE = 9e18


def _integer_part(value: Column) -> Column:
    return value.try_cast("long")


def _fractional_millionths(value: Column) -> Column:
    return (
        (value - _integer_part(value)) * 10.0**_DECIMAL_PLACES + signum(value) * 0.5
    ).try_cast("long")


def _rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero."""
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return call_function("div", dividend * 2 + rounding_offset, divisor * 2)


def _exact_quotient(
    value: Column, sum_fn: Callable[[Column], Column], divisor: Column, places: int
) -> Column:
    if not 0 <= places <= _DECIMAL_PLACES:
        raise ValueError(
            f"places must be between 0 and {_DECIMAL_PLACES}, got {places}"
        )
    total = sum_fn(_integer_part(value)).cast(
        "decimal(19)"
    ) * 10**_DECIMAL_PLACES + sum_fn(_fractional_millionths(value))
    scaled_result = _rounded_quotient(total, divisor * 10 ** (_DECIMAL_PLACES - places))
    may_overflow = sum_fn(F.abs(value)) > _MAX_SCALED_VALUE / 10**places
    overflow_error = raise_error(
        "A measure is too large to be rounded or added up exactly"
    )
    return when(may_overflow, overflow_error).otherwise(scaled_result / 10.0**places)


def stable_round(value: Column, places: int = 1) -> Column:
    """Round a double half away from zero, treating it as a decimal with six places."""
    return _exact_quotient(value, lambda x: x, lit(1), places)


def stable_sum(value: Column, places: int = 1) -> Column:
    """Return the exact sum of a group, rounded once, or null if it has no non-null values."""
    return _exact_quotient(value, try_sum, lit(1), places)


def stable_mean(value: Column, places: int = 1) -> Column:
    """Return the exact mean of a group, rounded once, or null if it has no non-null values."""
    return _exact_quotient(value, try_sum, F.count(value), places)


def percentage(count: Column, total: Column) -> Column:
    """Return the exact percentage rounded to one decimal place, or null if ``total`` is 0."""
    return when(total > 0, _rounded_quotient(count.cast("long") * 1000, total) / 10.0)


def safe_ratio(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or null if either operand is null or the divisor is 0."""
    return try_divide(dividend, divisor)


def relative_difference(value: Column, baseline: Column) -> Column:
    """Return ``|value - baseline| / baseline``, or infinity for any difference from a zero baseline."""
    difference = F.abs(value - baseline)
    return when((baseline == 0) & (difference > 0), float("inf")).otherwise(
        safe_ratio(difference, baseline)
    )
