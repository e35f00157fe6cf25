"""Weather models, from raw readings and location snapshots to the daily summary.

A *reading* is the last-ingested row for a city and observation time. Names and timestamps are
matched exactly, and a null city is treated as its own key: the models preserve dirty data so that
the data quality checks can report it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from tierforge.functions.conditions import Bounds
from tierforge.functions.dates import seconds_past_hour
from tierforge.functions.numeric import stable_mean, stable_round, stable_sum
from tierforge.operators.cleaning import filter_valid_rows, standardize
from tierforge.operators.joins import lookup_enrich
from tierforge.operators.latest import dedup_latest, dedup_latest_by_day
from tierforge.operators.series import count_timestamps_per_day
from tierforge.operators.summaries import count_positive, summarize
from tierforge.sources.lake import GOLD, SILVER, TableSpec
from tierforge.sources.staging import StagingModel
from tierforge.sources.tables import StoredTable

READING_KEY = ("city", "observed_at")
DAILY_KEY = ("city", "observed_date")
CITY_ATTRIBUTES = ("state", "region", "latitude", "longitude")

INT_WEATHER_HOURLY = TableSpec(
    SILVER, "int_weather_hourly", "observed_date", READING_KEY, "city"
)
DIM_CITY = TableSpec(GOLD, "dim_city")
FCT_WEATHER_DAILY = TableSpec(GOLD, "fct_weather_daily", "observed_date", ("city",))

# Physically valid range for each measure.
PHYSICAL_RANGES = {
    "temperature_c": Bounds(-60, 60),
    "relative_humidity_pct": Bounds(0, 100),
    "precipitation_mm": Bounds(low=0),
    "wind_speed_kmh": Bounds(low=0),
}
MEASURES = tuple(PHYSICAL_RANGES)
OBSERVED_VALUES = (*MEASURES, "weather_code")
# Deduplication keeps the row that sorts highest by these columns for each city and timestamp.
DEDUP_ORDER_COLUMNS = ("ingested_at", "latitude", "longitude", *OBSERVED_VALUES)

# Maps each measure to its column name in the raw table.
RAW_COLUMN_NAMES = {
    "temperature_c": "temperature_2m",
    "relative_humidity_pct": "relative_humidity_2m",
    "precipitation_mm": "precipitation",
    "wind_speed_kmh": "wind_speed_10m",
}

STG_WEATHER_HOURLY = StagingModel(
    "stg_weather_hourly",
    f"""
    SELECT city, latitude, longitude, observed_at,
           {", ".join(f"{raw_name} AS {measure}" for measure, raw_name in RAW_COLUMN_NAMES.items())},
           weather_code, ingested_at, dt
    FROM {{weather_hourly}}
    """,
)

# Take the latest snapshot per city, so a city dropped from the feed keeps its last known location.
STG_LOCATIONS = StagingModel(
    "stg_locations",
    """
    SELECT city, newest.state, newest.region, newest.latitude, newest.longitude
    FROM (SELECT city, max(struct(dt, ingested_at, state, region, latitude, longitude)) AS newest
          FROM {weather_locations} GROUP BY city)
    """,
    grouped_by=("city",),
)


def deduplicate_readings(staged_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Keep the latest staged row per city and non-null timestamp, and add ``observed_date``.

    ``carry`` lists additional columns to keep from that row, such as ``dt``.
    """
    latest_df = dedup_latest(_select_timestamped_rows(staged_df, carry), READING_KEY)
    return latest_df.withColumn("observed_date", to_date("observed_at"))


def deduplicate_readings_by_day(
    staged_df: DataFrame,
    carry: Sequence[str] = (),
    replacing: StoredTable | None = None,
    merging_into: StoredTable | None = None,
) -> DataFrame:
    """Deduplicate readings, partitioned to reduce shuffling when aggregating by city and day.

    Returns the same rows as ``deduplicate_readings``. If a target table is passed as ``replacing``
    or ``merging_into``, the output is distributed to match that table's partition layout.
    """

    def add_observed_date(df: DataFrame) -> DataFrame:
        return df.withColumn("observed_date", to_date("observed_at"))

    def repartition_for_target(df: DataFrame) -> DataFrame:
        if replacing:
            return replacing.gather(add_observed_date(df))
        return merging_into.gather_batch(add_observed_date(df)) if merging_into else df

    return add_observed_date(
        dedup_latest_by_day(
            _select_timestamped_rows(staged_df, carry),
            ["city"],
            "observed_at",
            gather=repartition_for_target,
        )
    )


def _select_timestamped_rows(
    staged_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    columns = [
        "city",
        "latitude",
        "longitude",
        "observed_at",
        *OBSERVED_VALUES,
        "ingested_at",
    ]
    return filter_valid_rows(staged_df, ["observed_at"]).select(*columns, *carry)


def get_valid_temperatures(staged_df: DataFrame) -> DataFrame:
    """Return deduplicated on-the-hour readings with a non-null city and an in-range temperature."""
    is_on_the_hour = seconds_past_hour(col("observed_at")) == 0
    hourly_df = deduplicate_readings(
        filter_valid_rows(staged_df, ["city"]).where(is_on_the_hour)
    )
    return hourly_df.where(
        PHYSICAL_RANGES["temperature_c"].includes(col("temperature_c"))
    )


def int_weather_hourly(
    staged_df: DataFrame,
    codes_df: DataFrame,
    carry: Sequence[str] = (),
    replacing: StoredTable | None = None,
    merging_into: StoredTable | None = None,
) -> DataFrame:
    """Enrich the output of ``deduplicate_readings_by_day`` with weather code descriptions."""
    latest_df = deduplicate_readings_by_day(staged_df, carry, replacing, merging_into)
    enriched_df = lookup_enrich(
        latest_df, codes_df, "weather_code", {"description": "weather_description"}
    )
    return enriched_df.select(
        "city",
        "latitude",
        "longitude",
        "observed_at",
        "observed_date",
        *OBSERVED_VALUES,
        "weather_description",
        "ingested_at",
        *carry,
    )


def dim_city(locations_df: DataFrame) -> DataFrame:
    """Build the city dimension: every city ever listed, with its state, region and coordinates."""
    return standardize(locations_df, ["city", *CITY_ATTRIBUTES])


def aggregate_daily_measures(hourly_df: DataFrame) -> DataFrame:
    """Aggregate readings by city and day. Null measures are ignored, but their hours count."""
    temperature, humidity, precipitation, wind_speed = map(col, MEASURES)
    aggregations = {
        "hours_observed": count("*"),
        "temperature_min_c": stable_round(F.min(temperature)),
        "temperature_max_c": stable_round(F.max(temperature)),
        "temperature_avg_c": stable_mean(temperature),
        "precipitation_total_mm": stable_sum(precipitation),
        "hours_with_precipitation": count_positive(precipitation),
        "humidity_avg_pct": stable_mean(humidity),
        "wind_speed_max_kmh": stable_round(F.max(wind_speed)),
        "most_severe_weather_code": F.max("weather_code"),
    }
    return summarize(hourly_df, DAILY_KEY, aggregations)


def daily_hours(staged_df: DataFrame) -> DataFrame:
    """Compute only ``hours_observed`` per city and day, which needs no prior deduplication."""
    return count_timestamps_per_day(staged_df, ["city"], "observed_at").select(
        "city", col("day").alias("observed_date"), col("times").alias("hours_observed")
    )


def fct_weather_daily(hourly_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Build the daily summary, with the description of each day's most severe (highest) code."""
    return lookup_enrich(
        aggregate_daily_measures(hourly_df),
        codes_df,
        on="most_severe_weather_code",
        columns={"description": "most_severe_weather_description"},
        lookup_key="weather_code",
    )
