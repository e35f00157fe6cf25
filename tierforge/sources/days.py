"""Date ranges and partition filters for reading raw and stored tables."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def day_of(folder: str) -> date | None:
    """Parse the date of a partition such as ``dt=2026-01-31``; the null partition gives None."""
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def select_days(df: DataFrame, column: str, days: Collection[date | None]) -> DataFrame:
    """Filter to rows whose date string ``column`` is in ``days``, pruning other partitions."""
    in_days = col(column).isin([day.isoformat() for day in days if day])
    return df.where(in_days | col(column).isNull() if None in days else in_days)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. None leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self):
        if self.first and self.last and self.last < self.first:
            raise ValueError(
                f"The range ends on {self.last}, before its start on {self.first}"
            )

    def __contains__(self, day: date | None) -> bool:
        if day is None:
            return self == ALL_DAYS
        return (self.first or day) <= day <= (self.last or day)

    def select(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to the range. The date or string column is not cast, so partitions are pruned."""
        if self.first:
            df = df.where(col(column) >= self.first.isoformat())
        if self.last:
            df = df.where(col(column) <= self.last.isoformat())
        return df


ALL_DAYS = DayRange()
