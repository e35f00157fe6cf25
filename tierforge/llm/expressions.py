"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    inline,
    lit,
    regexp_count,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression at every reference, even for each array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns without Spark re-evaluating it when filtering on a field."""
    return inline(array(struct))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def running_total(value: Column | str, window_spec: WindowSpec) -> Column:
    """Return the cumulative sum of ``value`` up to and including the current row."""
    return F.sum(value).over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of non-negative longs; ``/`` would use floating point."""
    return call_function("div", dividend, lit(divisor))
