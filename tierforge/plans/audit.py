"""Data quality assertions and reports over stored lake tables.

After a lookback or a backfill, stored rows can differ from a fresh build of the raw tables. These
queries read only the lake, so they show what consumers see and why a quality gate failed.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tierforge.countries import checks as country_checks
from tierforge.countries.catalog import CoverageWindow
from tierforge.countries.models import (
    DQ_INDICATOR_COVERAGE,
    coverage_report,
    grade_coverage,
)
from tierforge.operators.cleaning import union_all
from tierforge.plans import countries, weather
from tierforge.plans.layers import new_run_id
from tierforge.quality.checks import ERROR, Check
from tierforge.session import size_shuffle_partitions, run_concurrently
from tierforge.sources import Lake
from tierforge.sources.lake import OPERATIONS
from tierforge.weather import checks as weather_checks
from tierforge.weather.models import DIM_CITY, FCT_WEATHER_DAILY
from tierforge.weather.reports import build_daily_report

_TABLE_SPECS = {spec.name: spec for spec in (*weather.TABLES, *countries.TABLES)}

# Schema of the combined violation listing: each column's type and its possible source columns.
_LISTING_COLUMNS = {
    "entity": ("string", ["city", "world_bank_iso3", "country_key", "indicator_id"]),
    "observed_at": ("timestamp_ntz", ["observed_at"]),
    "observed_date": ("date", ["observed_date"]),
    "year": ("int", ["year", "world_bank_year"]),
}


@dataclass(frozen=True)
class AuditResult:
    """An audit's output ``folder``, combined ``listing`` of violations, and pass/fail status.

    ``skipped`` lists the assertions whose tables have not been built yet.
    """

    folder: str
    listing: DataFrame
    skipped: list[str]

    @property
    def succeeded(self) -> bool:
        """Whether the audit found no error-severity violations."""
        return self.listing.where(col("severity") == ERROR).isEmpty()


@dataclass(frozen=True)
class StoredLake:
    """A view of a lake's tables for the given dates. Never writes to model tables.

    Completeness is checked from ``start`` to ``end``, defaulting to the latest day. Coverage grades
    are recomputed for ``graded_years`` if set; otherwise the stored grades are used.
    """

    lake: Lake
    start: date | None = None
    end: date | None = None
    graded_years: CoverageWindow | None = None

    def table(self, name: str) -> DataFrame:
        """Read a stored model or lookup table."""
        df = self.lake.table(_TABLE_SPECS[name]).read()
        if name == DQ_INDICATOR_COVERAGE.name and self.graded_years:
            return grade_coverage(df, self.graded_years)
        return df

    def queries(self) -> Mapping[str, Callable[[], DataFrame]]:
        """Return the available queries by name: tables, assertions and both reports."""
        latest_day_check = weather_checks.build_completeness_check()
        report_tables = FCT_WEATHER_DAILY.name, DIM_CITY.name
        return {
            **{name: partial(self.table, name) for name in _TABLE_SPECS},
            **{
                f"assert_{c.name}": partial(self._violations, c)
                for c in self._assertions()
            },
            "assert_newest_day_complete": partial(self._violations, latest_day_check),
            "weather_report": lambda: build_daily_report(
                *map(self.table, report_tables)
            ),
            "coverage_report": lambda: coverage_report(
                self.table(DQ_INDICATOR_COVERAGE.name)
            ),
        }

    def audit(self) -> AuditResult:
        """Run every assertion whose tables exist, and write its violating rows in full."""
        spark = self.lake.spark
        folder = f"{self.lake.location(OPERATIONS)}/audits/{new_run_id()}"

        def write_violations(check: Check) -> DataFrame:
            violations = self._violations(check)
            path = f"{folder}/{check.name}"
            size_shuffle_partitions(violations).write.parquet(path)
            return _listed(
                spark.read.schema(violations.schema).parquet(path),
                check.name,
                check.severity,
            )

        existing_tables = {
            name
            for name, spec in _TABLE_SPECS.items()
            if self.lake.table(spec).exists()
        }
        runnable = [
            check
            for check in self._assertions()
            if existing_tables.issuperset(_get_required_tables(check))
        ]
        skipped = [
            c.name
            for c in self._assertions()
            if not existing_tables.issuperset(_get_required_tables(c))
        ]
        listings = run_concurrently(
            spark, *(partial(write_violations, check) for check in runnable)
        )
        return AuditResult(
            folder, union_all(_listed(spark.range(0), "", ""), *listings), skipped
        )

    def _assertions(self) -> list[Check]:
        """Return the declared checks, excluding single-column checks."""
        checks = (
            *weather_checks.SILVER_CHECKS,
            *weather_checks.build_gold_checks(self.start, self.end),
            *country_checks.SILVER_CHECKS,
            *country_checks.GOLD_CHECKS,
        )
        return [check for check in checks if not check.column]

    def _violations(self, check: Check) -> DataFrame:
        return check.violations(
            {name: self.table(name) for name in _get_required_tables(check)}
        )


def _get_required_tables(check: Check) -> list[str]:
    return [check.table, *getattr(check, "also_reads", ())]


def _listed(violations: DataFrame, assertion: str, severity: str) -> DataFrame:
    columns = [lit(assertion).alias("assertion"), lit(severity).alias("severity")]
    for column, (data_type, source_names) in _LISTING_COLUMNS.items():
        source_columns = [
            col(name) for name in source_names if name in violations.columns
        ]
        columns.append(
            coalesce(*source_columns, lit(None)).cast(data_type).alias(column)
        )
    return violations.select(columns)
