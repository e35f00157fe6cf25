"""Indicator catalog that defines the yearly table's columns and their minimum coverage."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, inline, lit, map_from_arrays

from tierforge.sources.schemas import LOOKUPS

# Each indicator becomes a column, so a larger catalog is assumed to be a mistake and is
# rejected without being collected in full.
MAX_INDICATORS = 1000

_FIELDS = LOOKUPS["indicator_catalog"]
_COLUMN_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_RESERVED_NAMES = {
    "country_key",
    "country_iso3",
    "year",
    "dt",
    "expected",
    "gdp_per_capita_usd",
    "indicators_available",
    "indicators_expected",
}


@dataclass(frozen=True)
class Indicator:
    """A single row of the indicator catalog."""

    indicator_id: str
    column_name: str
    description: str | None = None
    unit: str | None = None
    min_coverage_pct: float | None = None


class IndicatorCatalog:
    """Indicators sorted by column name. Raises ValueError on invalid or duplicate entries."""

    def __init__(self, indicators: Iterable[Indicator]):
        indicators = list(indicators)
        if not 1 <= len(indicators) <= MAX_INDICATORS:
            raise ValueError(
                f"The catalog must list between 1 and {MAX_INDICATORS} indicators"
            )
        for indicator in indicators:
            if indicator.indicator_id is None:
                raise ValueError(
                    f"Indicator {indicator.column_name!r} has no indicator_id"
                )
            name = indicator.column_name or ""
            if not _COLUMN_NAME.fullmatch(name) or name.lower() in _RESERVED_NAMES:
                raise ValueError(
                    f"{indicator.column_name!r} cannot be an indicator's column_name"
                )
        _require_unique(
            "indicator_id", (indicator.indicator_id for indicator in indicators)
        )
        # Spark resolves column names case-insensitively.
        _require_unique(
            "column_name", (indicator.column_name.lower() for indicator in indicators)
        )
        self.indicators = tuple(
            sorted(indicators, key=lambda indicator: indicator.column_name)
        )

    @classmethod
    def read(cls, catalog_df: DataFrame) -> "IndicatorCatalog":
        """Load the catalog from the ``indicator_catalog`` lookup table."""
        rows = catalog_df.select(*_FIELDS).take(MAX_INDICATORS + 1)
        return cls(Indicator(*row) for row in rows)

    @property
    def ids(self) -> list[str]:
        return [indicator.indicator_id for indicator in self.indicators]

    @property
    def columns(self) -> list[str]:
        return [indicator.column_name for indicator in self.indicators]

    @property
    def ids_by_column(self) -> dict[str, str]:
        return dict(zip(self.columns, self.ids))

    def attribute(self, field_name: str, column_name: Column) -> Column:
        """Look up a catalog field by indicator column name, using a map literal to avoid a join."""
        return map_from_arrays(lit(self.columns), self._field(field_name))[
            column_name
        ].alias(field_name)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the catalog as a DataFrame with the lookup table's schema."""
        field_arrays = (
            self._field(field_name).alias(field_name) for field_name in _FIELDS
        )
        return spark.range(1, numPartitions=1).select(inline(arrays_zip(*field_arrays)))

    def _field(self, field_name: str) -> Column:
        values = (getattr(indicator, field_name) for indicator in self.indicators)
        return array(*(lit(value).cast(_FIELDS[field_name]) for value in values))


def _require_unique(field_name: str, values: Iterable[str]) -> None:
    if duplicates := sorted(
        value for value, count in Counter(values).items() if count > 1
    ):
        raise ValueError(f"The catalog repeats {field_name} {duplicates}")


@dataclass(frozen=True)
class CoverageWindow:
    """The range of years over which indicator coverage is evaluated.

    Indicators are published with a lag, so the window ends ``lag_years`` before the run year.
    """

    run_date: date
    lag_years: int = 2
    span_years: int = 5

    def __post_init__(self):
        if self.span_years < 1:
            raise ValueError(
                f"The window must span at least one year, got {self.span_years}"
            )

    @property
    def years(self) -> range:
        end_year = self.run_date.year - self.lag_years
        return range(end_year - self.span_years + 1, end_year + 1)
