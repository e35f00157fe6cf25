"""Pipeline and data quality entry points that take a SparkSession and an input directory.

Entry points that write tables create a new lake under the session's scratch directory.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierforge.countries import checks as country_checks
from tierforge.countries import models as country_models
from tierforge.countries.catalog import CoverageWindow
from tierforge.countries.queries import GRADED_YEARS
from tierforge.plans import countries, monitoring, weather
from tierforge.plans.domains import build_domains
from tierforge.plans.layers import Gate, build_summary
from tierforge.plans.publish import (
    Published,
    data_dictionary,
    publish_lake,
    published_row_counts,
)
from tierforge.plans.quarantine import load_with_quarantine
from tierforge.quality.checks import (
    AcceptedValues,
    Check,
    Relationships,
    filter_checks_by_type,
)
from tierforge.quality.report import offending_values, quality_report
from tierforge.session import materialize, run_concurrently
from tierforge.sources import Inputs, Lake, Sources
from tierforge.sources.lake import BRONZE, SILVER
from tierforge.sources.schemas import INPUTS
from tierforge.weather import checks as weather_checks
from tierforge.weather import models as weather_models

CHECK_TIME = datetime(2026, 2, 2, 12)
_NON_BLOCKING_GATE = Gate(stop_on_error=False)


def weather_build(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the weather domain with non-blocking checks and return the daily fact table."""
    lake = Lake.scratch(spark)
    weather.build_weather(Sources.of(spark, inputs), lake, gate=_NON_BLOCKING_GATE)
    return lake.table(weather_models.FCT_WEATHER_DAILY).read()


def int_weather_hourly(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load and return the last-ingested reading per city and timestamp, partitioned by day."""
    return weather.load_hourly(Sources.of(spark, inputs), Lake.scratch(spark)).read()


def dim_city(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load and return the city dimension, using the latest snapshot of each city."""
    return weather.load_cities(Sources.of(spark, inputs), Lake.scratch(spark)).read()


def weather_quarantine_load(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load valid readings, quarantine invalid ones, and return daily row counts by outcome."""
    return load_with_quarantine(Sources.of(spark, inputs), Lake.scratch(spark))


def countries_build(
    spark: SparkSession, inputs: Inputs, window: CoverageWindow = GRADED_YEARS
) -> DataFrame:
    """Build the countries domain with non-blocking checks and return the coverage table."""
    lake = Lake.scratch(spark)
    countries.build_countries(
        Sources.of(spark, inputs), lake, window, _NON_BLOCKING_GATE
    )
    return lake.table(country_models.DQ_INDICATOR_COVERAGE).read()


def build_all_domains(
    spark: SparkSession, inputs: Inputs, window: CoverageWindow = GRADED_YEARS
) -> DataFrame:
    """Build both domains with quality gates and return a summary of each layer.

    For the countries domain, only gold checks can fail the build.
    """
    results = build_domains(
        Sources.of(spark, inputs),
        Lake.scratch(spark),
        coverage_window=window,
        gates={countries.DOMAIN: Gate(warn_only=(BRONZE, SILVER))},
    )
    return build_summary(spark, results)


def publish_layers(
    spark: SparkSession,
    inputs: Inputs,
    prefix: str = "dev_",
    window: CoverageWindow = GRADED_YEARS,
) -> DataFrame:
    """Build and publish all models, and return the row count of each published model."""
    return published_row_counts(
        spark, _build_and_publish(spark, inputs, prefix, window)
    )


def lake_data_dictionary(
    spark: SparkSession,
    inputs: Inputs,
    prefix: str = "dev_",
    window: CoverageWindow = GRADED_YEARS,
) -> DataFrame:
    """Build and publish all models, and return each column's description and null statistics."""
    return data_dictionary(spark, _build_and_publish(spark, inputs, prefix, window))


def _build_and_publish(
    spark: SparkSession, inputs: Inputs, prefix: str, window: CoverageWindow
) -> list[Published]:
    sources = Sources.of(spark, inputs)
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        partial(weather.refresh_weather, sources, lake),
        partial(weather.load_cities, sources, lake),
        partial(weather.load_codes, sources, lake),
        partial(countries.replace_country_tables, sources, lake, window),
    )
    return publish_lake(sources, lake, prefix)


def source_freshness(
    spark: SparkSession, inputs: Inputs, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Return the freshness status of each raw table at ``as_of``."""
    return monitoring.check_freshness(Sources.of(spark, inputs), as_of).report


def source_volume_check(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check each raw table's daily load volume against its previous loads."""
    return monitoring.load_volumes(Sources.of(spark, inputs))


def approx_source_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return null and approximate distinct counts per column for the two large raw tables."""
    sources = Sources.of(spark, inputs)
    return monitoring.column_profiles(
        sources, "weather_hourly", "world_bank_indicators"
    )


def source_checks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the data quality report for the raw and lookup tables."""
    sources = Sources.of(spark, inputs)
    checks = [*weather_checks.BRONZE_CHECKS, *country_checks.BRONZE_CHECKS]
    return quality_report(checks, {name: sources.read(name) for name in INPUTS})


def weather_model_checks(
    spark: SparkSession, inputs: Inputs, extra_checks: Sequence[Check] = ()
) -> DataFrame:
    """Report on the weather model checks and any ``extra_checks``, without creating a lake."""
    sources = Sources.of(spark, inputs)
    codes = sources.read("weather_codes")
    locations = weather_models.STG_LOCATIONS.read(sources)
    staged = weather_models.STG_WEATHER_HOURLY.read(sources)
    locations, hourly = run_concurrently(
        spark,
        partial(materialize, locations, "locations"),
        partial(
            materialize, weather_models.int_weather_hourly(staged, codes), "hourly"
        ),
    )
    tables = {
        "weather_codes": codes,
        "stg_locations": locations,
        "int_weather_hourly": hourly,
        "dim_city": weather_models.dim_city(locations),
        "fct_weather_daily": materialize(
            weather_models.fct_weather_daily(hourly, codes), "daily"
        ),
    }
    checks = [
        *weather_checks.SILVER_CHECKS,
        *weather_checks.build_gold_checks(),
        *extra_checks,
    ]
    return quality_report(checks, tables)


def country_model_checks(
    spark: SparkSession, inputs: Inputs, window: CoverageWindow = GRADED_YEARS
) -> DataFrame:
    """Return the data quality report for the country models."""
    tables = countries.replace_country_tables(
        Sources.of(spark, inputs), Lake.scratch(spark), window
    )
    return quality_report(
        [*country_checks.SILVER_CHECKS, *country_checks.GOLD_CHECKS], tables
    )


def check_accepted_values(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the city regions and code statuses that fail their accepted-values checks."""
    sources = Sources.of(spark, inputs)
    tables = {
        "dim_city": weather_models.dim_city(weather_models.STG_LOCATIONS.read(sources)),
        "rest_countries": sources.read("rest_countries"),
    }
    checks = filter_checks_by_type(
        AcceptedValues, weather_checks.build_gold_checks(), country_checks.BRONZE_CHECKS
    )
    return offending_values(checks, tables, "bad_value")


def check_relationships(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the city, weather code and indicator foreign keys missing from their parent tables."""
    sources = Sources.of(spark, inputs)
    hourly = weather_models.deduplicate_readings(
        weather_models.STG_WEATHER_HOURLY.read(sources)
    )
    locations = weather_models.STG_LOCATIONS.read(sources)
    tables = {name: sources.read(name) for name in INPUTS} | {
        "stg_locations": locations,
        "dim_city": weather_models.dim_city(locations),
        "int_weather_hourly": hourly,
        "fct_weather_daily": weather_models.aggregate_daily_measures(hourly),
    }
    model_checks = [*weather_checks.SILVER_CHECKS, *weather_checks.build_gold_checks()]
    checks = filter_checks_by_type(
        Relationships, model_checks, country_checks.BRONZE_CHECKS
    )
    return offending_values(checks, tables, "orphan_value")
