"""Entry points for the ML models, each taking a Spark session and a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierforge.countries.indicators import pivot_country_years
from tierforge.countries.queries import CountryData
from tierforge.learning.climate import cluster_climates
from tierforge.learning.faults import find_faults
from tierforge.learning.matching import review_matches
from tierforge.learning.poverty import impute_poverty
from tierforge.learning.rain import forecast_rain
from tierforge.learning.ranges import temperature_bands
from tierforge.sources import Inputs, Sources
from tierforge.weather.models import (
    STG_WEATHER_HOURLY,
    deduplicate_readings,
    deduplicate_readings_by_day,
    get_valid_temperatures,
)

FIRST_TEST_DAY = date(2026, 1, 22)
LAST_TRAINING_YEAR = 2021


def _read_staged_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return STG_WEATHER_HOURLY.read(Sources.of(spark, inputs))


def poverty_imputation_model(
    spark: SparkSession, inputs: Inputs, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Estimate the poverty rate for every country and year from the other indicators."""
    data = CountryData(spark, inputs)
    return impute_poverty(
        pivot_country_years(data.indicators, data.catalog), last_training_year
    )


def country_match_model(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag doubtful matches between the registries and rank candidates for unresolved countries."""
    data = CountryData(spark, inputs)
    is_population = col("indicator_id") == data.catalog.ids_by_column["population"]
    population_df = data.indicators.where(is_population)
    return review_matches(data.bank, data.rest, data.crosswalk, population_df)


def weather_learned_ranges(
    spark: SparkSession, inputs: Inputs, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Fit a temperature band per city and hour of day, and evaluate it on later readings."""
    return temperature_bands(
        get_valid_temperatures(_read_staged_weather(spark, inputs)), first_test_day
    )


def rain_next_day_model(
    spark: SparkSession, inputs: Inputs, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Predict each city's daily rain probability from the data available the evening before."""
    return forecast_rain(
        deduplicate_readings(_read_staged_weather(spark, inputs)), first_test_day
    )


def city_climate_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster the cities into four climate types."""
    return cluster_climates(deduplicate_readings(_read_staged_weather(spark, inputs)))


def weather_feed_fault_model(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect periods of stuck, drifting or misplaced readings that pass the range checks."""
    locations_df = Sources.of(spark, inputs).read("weather_locations")
    return find_faults(
        deduplicate_readings_by_day(_read_staged_weather(spark, inputs)), locations_df
    )
