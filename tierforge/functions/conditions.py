"""Predicate and labelling helpers. Following SQL's three-valued logic, null never counts as true."""

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default`` if none match."""
    labels = [when(condition, label) for label, condition in rules.items()]
    return coalesce(*labels, lit(default).cast("string"))


@dataclass(frozen=True)
class Bounds:
    """Valid range for a measure. A bound of ``None`` leaves that side unbounded."""

    low: float | None = None
    high: float | None = None
    low_included: bool = True

    def excludes(self, value: Column) -> Column:
        """Return true if ``value`` is non-null and out of bounds."""
        violations = []
        if self.low is not None:
            violations.append(
                value < self.low if self.low_included else value <= self.low
            )
        if self.high is not None:
            violations.append(value > self.high)
        return any_of(violations)

    def includes(self, value: Column) -> Column:
        """Return true if ``value`` is non-null and within bounds."""
        return value.isNotNull() & ~self.excludes(value)

    def or_null(self, value: Column) -> Column:
        """Return ``value`` if it is within bounds, otherwise null."""
        return when(self.includes(value), value)


def out_of_bounds(column_bounds: Mapping[str, Bounds]) -> Column:
    """Return true if any of the given columns is outside its bounds."""
    return any_of(bounds.excludes(col(name)) for name, bounds in column_bounds.items())
