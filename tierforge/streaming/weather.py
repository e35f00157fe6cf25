"""Streaming jobs that incrementally update the weather models.

Batch loads are last-write-wins. Streamed rows can arrive out of order, so stored and incoming rows
are deduplicated by the models' own ordering, and a late-arriving older version has no effect.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tierforge.operators.incremental import merge_newer
from tierforge.operators.latest import latest_per_key
from tierforge.plans.weather import catch_up_daily
from tierforge.sources import Lake, Sources
from tierforge.sources.lake import GOLD, TableSpec
from tierforge.streaming.runner import Pace, start_stream
from tierforge.weather import models
from tierforge.weather.models import (
    CITY_ATTRIBUTES,
    FCT_WEATHER_DAILY,
    INT_WEATHER_HOURLY,
)

TRACKED_CITIES = TableSpec(GOLD, "dim_city_tracked")


def _merge_readings(
    sources: Sources, lake: Lake, batch: DataFrame, notes: dict
) -> None:
    """Upsert the readings in a raw batch that are new or supersede the stored version."""
    staged = models.STG_WEATHER_HOURLY.read(sources, weather_hourly=batch)
    table = lake.table(INT_WEATHER_HOURLY)
    target_kwargs = {"merging_into" if table.exists() else "replacing": table}
    updates = models.int_weather_hourly(
        staged, sources.read("weather_codes"), **target_kwargs
    )
    merge_newer(
        table,
        updates,
        models.READING_KEY,
        models.DEDUP_ORDER_COLUMNS,
        notes,
        arranged=True,
    )


def update_hourly(sources: Sources, lake: Lake, pace: Pace = Pace()) -> StreamingQuery:
    """Start a stream that keeps the hourly table equal to a full refresh of all raw readings."""
    write_batch = partial(_merge_readings, sources, lake)
    stream = sources.read_stream("weather_hourly", pace.files_per_batch)
    return start_stream(stream, lake, INT_WEATHER_HOURLY, write_batch, pace)


def update_daily(sources: Sources, lake: Lake, pace: Pace = Pace()) -> StreamingQuery:
    """Start a stream that updates the hourly and daily tables; use instead of ``update_hourly``.

    A running aggregate cannot retract a superseded minimum, so changed partitions are
    re-aggregated from their readings. The merge is idempotent, so a failure between the two table
    writes is safe.
    """

    def write_batch(batch: DataFrame, notes: dict) -> None:
        _merge_readings(sources, lake, batch, notes={})
        catch_up_daily(sources, lake, notes)

    stream = sources.read_stream("weather_hourly", pace.files_per_batch)
    return start_stream(stream, lake, FCT_WEATHER_DAILY, write_batch, pace)


def update_cities(sources: Sources, lake: Lake, pace: Pace = Pace()) -> StreamingQuery:
    """Start a stream that tracks each city's latest location and first and last listing dates."""
    table = lake.table(TRACKED_CITIES)

    def write_batch(batch: DataFrame, notes: dict) -> None:
        df = batch.withColumn("first_dt", col("dt")).withColumnRenamed("dt", "last_dt")
        if table.exists():
            df = df.unionByName(table.read())
        latest_df = latest_per_key(
            df, ["city"], ["last_dt", "ingested_at"], since=F.min("first_dt")
        )
        table.replace(
            latest_df.withColumn("first_dt", col("since")).drop("since"), notes
        )

    stream = sources.read_stream("weather_locations", pace.files_per_batch)
    return start_stream(stream, lake, TRACKED_CITIES, write_batch, pace)


def read_tracked_cities(lake: Lake) -> DataFrame:
    """Read the city dimension maintained by ``update_cities``."""
    return (
        lake.table(TRACKED_CITIES)
        .read()
        .select("city", *CITY_ATTRIBUTES, "first_dt", "last_dt")
    )
