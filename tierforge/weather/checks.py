"""Data quality checks for the bronze, silver and gold weather tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tierforge.functions.dates import HOURS_PER_DAY
from tierforge.operators.cleaning import filter_latest_snapshot, union_all
from tierforge.operators.joins import find_missing_keys
from tierforge.operators.panel import date_spine
from tierforge.operators.summaries import find_duplicate_keys
from tierforge.quality.checks import (
    AcceptedValues,
    Assertion,
    Check,
    InRanges,
    Relationships,
    UniqueTimes,
    primary_key,
    required,
)
from tierforge.quality.violations import check_ranges
from tierforge.sources.days import DayRange
from tierforge.weather.models import PHYSICAL_RANGES, READING_KEY

# Brazil's five regions.
REGIONS = ("Norte", "Nordeste", "Centro-Oeste", "Sudeste", "Sul")
# Published labels for a day with no data and for a city without exactly 24 hourly readings.
DAY_WITHOUT_DATA = "dia sem dados na gold"
CITY_WITH_MISSING_HOURS = "cidade sem as 24 horas"

REQUIRED_RAW_COLUMNS = ("city", "observed_at", "dt")


def find_duplicate_city_hours(hourly: DataFrame) -> DataFrame:
    """Return the (city, timestamp) keys that have more than one row."""
    return find_duplicate_keys(hourly, READING_KEY)


def find_out_of_range_readings(hourly: DataFrame) -> DataFrame:
    """Return the readings with a measure outside its physically possible range."""
    return check_ranges(hourly, PHYSICAL_RANGES)


def incomplete_days(
    daily: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the days with no rows and the city-days without exactly 24 hours in the date range.

    Without ``start``, the latest stored day is checked, and an empty table yields one missing
    day with a null date. Cities with no rows for a day are handled by ``city_day_gaps``.
    """
    if start is None:
        expected = daily.agg(F.max("observed_date").alias("observed_date"))
        actual = filter_latest_snapshot(daily, "observed_date")
        missing = expected.where(col("observed_date").isNull())
    else:
        expected = date_spine(daily.sparkSession, start, end or start, "observed_date")
        actual = DayRange(start, end or start).select(daily, "observed_date")
        missing = find_missing_keys(expected, actual, ["observed_date"])
    hour_mismatches = actual.where(col("hours_observed") != HOURS_PER_DAY)
    return union_all(
        missing.withColumn("problem", lit(DAY_WITHOUT_DATA)),
        hour_mismatches.withColumn("problem", lit(CITY_WITH_MISSING_HOURS)),
    ).select("observed_date", "problem", "city", "hours_observed")


BRONZE_CHECKS = (
    *required("weather_hourly", *REQUIRED_RAW_COLUMNS),
    *required("weather_locations", "city", "dt"),
    *primary_key("weather_codes", "weather_code"),
)

SILVER_CHECKS = (
    *primary_key("stg_locations", "city"),
    *required("stg_locations", "state", "region"),
    *required("int_weather_hourly", "city", "observed_at", "observed_date"),
    Relationships("int_weather_hourly", "city", parent="stg_locations"),
    Relationships("int_weather_hourly", "weather_code", parent="weather_codes"),
    UniqueTimes("int_weather_hourly", "one_row_per_city_hour", *READING_KEY),
    InRanges("int_weather_hourly", "weather_ranges", PHYSICAL_RANGES),
)


def build_completeness_check(
    start: date | None = None, end: date | None = None
) -> Check:
    """Build a check that the daily table is complete for a run's date range."""
    find_violations = partial(incomplete_days, start=start, end=end)
    return Assertion("fct_weather_daily", "days_complete", find_violations)


def build_gold_checks(
    start: date | None = None, end: date | None = None
) -> tuple[Check, ...]:
    """Build the gold-layer checks for a run over the given date range."""
    return (
        *primary_key("dim_city", "city"),
        AcceptedValues("dim_city", "region", REGIONS),
        *required("fct_weather_daily", "city", "observed_date"),
        Relationships("fct_weather_daily", "city", parent="dim_city"),
        build_completeness_check(start, end),
    )
