"""Declarative data quality checks. Checks reference tables by name and hold no data."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tierforge.functions.conditions import Bounds, out_of_bounds
from tierforge.operators.series import find_duplicate_timestamps
from tierforge.quality import violations

PASS, WARN, ERROR = "pass", "warn", "error"

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a check on ``table``. ``severity`` is the status reported on failure."""

    table: str
    severity: str = field(default=ERROR, kw_only=True)

    def __post_init__(self):
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"Severity must be {WARN!r} or {ERROR!r}, got {self.severity!r}"
            )

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return the rows or values that fail the check."""

    def weight(self) -> Column:
        """Return the number of failures that each row of ``violations`` represents."""
        return lit(1)


class RowCheck(Check):
    """A check evaluated independently on each row. All row checks on a table share one scan."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].where(self.fails())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that ``column`` is not null in rows matching the optional SQL predicate ``where``."""

    name = "not_null"
    column: str
    where: str | None = None

    def fails(self) -> Column:
        return violations.is_missing(self.column, self.where)


@dataclass(frozen=True)
class InRanges(RowCheck):
    """Check that columns are within their ``bounds``. Each out-of-range row is one failure."""

    column = ""
    name: str
    bounds: Mapping[str, Bounds]

    def fails(self) -> Column:
        return out_of_bounds(self.bounds)


@dataclass(frozen=True)
class UniqueTimes(Check):
    """Check that (``key``, ``time``) pairs are unique. Each duplicated pair is one failure."""

    column = ""
    name: str
    key: str
    time: str

    def violations(self, tables: Tables) -> DataFrame:
        return find_duplicate_timestamps(tables[self.table], [self.key], self.time)


@dataclass(frozen=True)
class Unique(Check):
    """Check that ``column`` is unique. Each duplicated value is one failure."""

    name = "unique"
    column: str

    def violations(self, tables: Tables) -> DataFrame:
        return violations.check_unique(tables[self.table], self.column)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that ``column`` contains only ``values``. Each distinct bad value is one failure."""

    name = "accepted_values"
    column: str
    values: Sequence

    def violations(self, tables: Tables) -> DataFrame:
        return violations.check_accepted_values(
            tables[self.table], self.column, self.values
        )


@dataclass(frozen=True)
class Relationships(Check):
    """Check the foreign key ``column`` against ``parent``. Each orphaned row is one failure."""

    name = "relationships"
    column: str
    parent: str
    parent_column: str | None = None

    def violations(self, tables: Tables) -> DataFrame:
        return violations.check_relationships(
            tables[self.table],
            self.column,
            tables[self.parent],
            self.parent_column or self.column,
        )

    def weight(self) -> Column:
        return col("rows_found")


@dataclass(frozen=True)
class Assertion(Check):
    """A custom check: ``find`` takes the table, then ``also_reads``, and returns the violations."""

    column = ""
    name: str
    find: Callable[..., DataFrame]
    also_reads: Sequence[str] = ()

    def violations(self, tables: Tables) -> DataFrame:
        return self.find(*(tables[name] for name in (self.table, *self.also_reads)))


def required(table: str, *columns: str) -> list[Check]:
    """Return a not-null check for each column."""
    return [NotNull(table, column) for column in columns]


def primary_key(table: str, column: str) -> list[Check]:
    """Return the not-null and uniqueness checks for a primary key column."""
    return [NotNull(table, column), Unique(table, column)]


def filter_checks_by_type(
    check_type: type[Check], *suites: Sequence[Check]
) -> list[Check]:
    """Return all checks of ``check_type`` from the given suites."""
    return [
        check for suite in suites for check in suite if isinstance(check, check_type)
    ]
