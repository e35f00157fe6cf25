"""Weather report and audit queries, each taking a Spark session and a directory of input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tierforge.functions.conditions import out_of_bounds
from tierforge.operators.joins import filter_groups_with_match
from tierforge.operators.sketches import distinct_growth
from tierforge.quality import violations
from tierforge.sources import Inputs, Sources
from tierforge.weather import audits, checks, models, reports, sites

FIRST_DAY = date(2025, 12, 22)
LAST_DAY = date(2026, 2, 1)
LAST_FULL_LOAD = datetime(2026, 1, 25)


def _read_input(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    return Sources.of(spark, inputs).read(name)


def _read_staged_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return models.STG_WEATHER_HOURLY.read(Sources.of(spark, inputs))


def _readings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return models.deduplicate_readings_by_day(_read_staged_weather(spark, inputs))


def _build_city_dimension(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return models.dim_city(models.STG_LOCATIONS.read(Sources.of(spark, inputs)))


def stg_weather_hourly(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish and return the staging view of raw readings, with units in the column names."""
    return models.STG_WEATHER_HOURLY.publish(Sources.of(spark, inputs))


def stg_locations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish and return the staging view with the latest snapshot of every city ever listed."""
    return models.STG_LOCATIONS.publish(Sources.of(spark, inputs))


def fct_weather_daily(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the daily summary per city directly from raw readings, without writing a table."""
    codes_df = _read_input(spark, inputs, "weather_codes")
    return models.fct_weather_daily(_readings(spark, inputs), codes_df)


def weather_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each listed city's daily high, precipitation and worst condition, latest day first."""
    return reports.build_daily_report(
        fct_weather_daily(spark, inputs), _build_city_dimension(spark, inputs)
    )


def region_weather_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Roll up weekly weather by state, by region and overall."""
    daily_df = models.aggregate_daily_measures(_readings(spark, inputs))
    return reports.build_weekly_rollup(daily_df, _build_city_dimension(spark, inputs))


def city_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the SCD Type 2 history of each city's state, region and coordinates."""
    return reports.build_city_history(_read_input(spark, inputs, "weather_locations"))


def weather_daily_as_listed(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the daily summary with each city's state and region as of the observation date."""
    daily_df = fct_weather_daily(spark, inputs)
    return reports.join_city_history(daily_df, city_history(spark, inputs))


def weather_spells(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find runs of consecutive wet or dry days for each city."""
    return reports.find_precipitation_spells(
        models.aggregate_daily_measures(_readings(spark, inputs))
    )


def weather_hourly_gap_fill(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resample each city's temperatures hourly, interpolating and flagging short gaps."""
    return reports.resample_temperatures(_read_staged_weather(spark, inputs))


def approx_weather_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each measure per city."""
    return reports.estimate_measure_quantiles(_readings(spark, inputs))


def approx_reading_growth(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the distinct reading count per daily load and cumulatively."""
    return distinct_growth(
        _read_staged_weather(spark, inputs), "dt", models.READING_KEY
    )


def check_not_null(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return raw readings with nulls in required columns, one row per null column."""
    raw_df = _read_input(spark, inputs, "weather_hourly")
    return violations.check_not_null(raw_df, checks.REQUIRED_RAW_COLUMNS)


def assert_one_row_per_city_hour(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the (city, timestamp) keys that have multiple raw rows and need deduplication."""
    return checks.find_duplicate_city_hours(
        _read_input(spark, inputs, "weather_hourly")
    )


def assert_weather_ranges(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return deduplicated readings with a measure outside its physically valid range."""
    # Prefilter the keys: a reading can only be out of range if one of its key's raw rows is.
    is_out_of_range = out_of_bounds(models.PHYSICAL_RANGES)
    candidates_df = filter_groups_with_match(
        _read_staged_weather(spark, inputs), models.READING_KEY, is_out_of_range
    )
    codes_df = _read_input(spark, inputs, "weather_codes")
    return checks.find_out_of_range_readings(
        models.int_weather_hourly(candidates_df, codes_df)
    )


def assert_days_complete(
    spark: SparkSession, inputs: Inputs, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Return days with no data and city-days without exactly 24 hours, within a date range."""
    return checks.incomplete_days(
        models.daily_hours(_read_staged_weather(spark, inputs)), start, end
    )


def assert_newest_day_complete(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the cities that do not have exactly 24 hours on the latest day."""
    return checks.incomplete_days(
        models.daily_hours(_read_staged_weather(spark, inputs))
    )


def incremental_drift_audit(
    spark: SparkSession, inputs: Inputs, last_full_load: datetime = LAST_FULL_LOAD
) -> DataFrame:
    """Find readings that a lookback run misses or leaves stale, with the date to backfill."""
    return audits.find_lookback_drift(
        _read_staged_weather(spark, inputs), last_full_load
    )


def weather_backfill_plan(
    spark: SparkSession, inputs: Inputs, last_full_load: datetime = LAST_FULL_LOAD
) -> DataFrame:
    """Compute the backfill date ranges for readings that a lookback run misses or leaves stale."""
    return audits.compute_backfill_windows(
        incremental_drift_audit(spark, inputs, last_full_load)
    )


def city_name_variants(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find city names missing from the locations table, with the likely match for each."""
    locations_df = _read_input(spark, inputs, "weather_locations")
    return audits.find_misspelt_cities(
        _read_staged_weather(spark, inputs), locations_df
    )


def late_arrival_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize the delay in days from observation to first and last ingestion."""
    return audits.summarize_arrival_delays(_read_staged_weather(spark, inputs))


def weather_reingestion_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize how each reingested reading changed across loads."""
    return audits.summarize_reingestion_changes(_read_staged_weather(spark, inputs))


def city_day_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the expected days on which a monitored city has missing or incomplete data."""
    locations_df = _read_input(spark, inputs, "weather_locations")
    return audits.find_incomplete_city_days(
        _read_staged_weather(spark, inputs), locations_df
    )


def weather_outages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find runs of consecutive missing hours for each city."""
    return audits.find_outages(_read_staged_weather(spark, inputs))


def weather_measure_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the percentage of non-null values per region, day and measure."""
    return audits.compute_measure_coverage(
        _readings(spark, inputs), _build_city_dimension(spark, inputs)
    )


def city_site_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster city names into sites by geographic proximity."""
    sources = Sources.of(spark, inputs)
    return sites.group_cities_by_site(
        sources.read("weather_hourly"), sources.read("weather_locations")
    )
