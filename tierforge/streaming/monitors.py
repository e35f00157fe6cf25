"""Streaming monitors for raw readings: hourly fault counts and per-city freshness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tierforge.functions.dates import seconds_between
from tierforge.operators.cleaning import filter_valid_rows
from tierforge.operators.latest import latest_per_key
from tierforge.operators.summaries import high_water_mark, summarize
from tierforge.quality.freshness import FreshnessLimits
from tierforge.sources import Lake, Sources
from tierforge.sources.lake import OPERATIONS, TableSpec
from tierforge.streaming.runner import Pace, start_stream
from tierforge.weather.screening import fault_counts, sum_fault_counts

FAULTS_PER_HOUR = TableSpec(OPERATIONS, "weather_faults_per_hour")
CITY_ACTIVITY = TableSpec(OPERATIONS, "weather_city_activity")


def count_faults(sources: Sources, lake: Lake, pace: Pace = Pace()) -> StreamingQuery:
    """Start a stream that counts raw readings and each fault type per ingestion hour."""
    table = lake.table(FAULTS_PER_HOUR)

    def write_batch(batch: DataFrame, notes: dict) -> None:
        counts = fault_counts(
            batch, *map(sources.read, ["weather_locations", "weather_codes"])
        )
        if table.exists():
            counts = sum_fault_counts(counts.unionByName(table.read()))
        table.replace(counts, notes)

    stream = sources.read_stream("weather_hourly", pace.files_per_batch)
    # Drop unused columns here because Spark cannot prune them across foreachBatch.
    pruned_stream = stream.drop("latitude", "longitude", "dt")
    return start_stream(pruned_stream, lake, FAULTS_PER_HOUR, write_batch, pace)


def track_city_activity(
    sources: Sources, lake: Lake, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that tracks each city's last ingestion, last observation and row count.

    Spark's state store holds the running aggregates, one small row per city, and each micro-batch
    emits only the cities that it updated.
    """
    table = lake.table(CITY_ACTIVITY)

    def write_batch(batch: DataFrame, notes: dict) -> None:
        if table.exists():
            batch = latest_per_key(
                batch.unionByName(table.read()), ["city"], ["rows_seen"]
            )
        table.replace(batch, notes)

    aggs = {
        "last_ingested_at": F.max("ingested_at"),
        "last_observed_at": F.max("observed_at"),
        "rows_seen": count("*"),
    }
    stream = sources.read_stream("weather_hourly", pace.files_per_batch)
    return start_stream(
        summarize(stream, ["city"], aggs), lake, CITY_ACTIVITY, write_batch, pace
    )


def grade_city_freshness(
    lake: Lake, thresholds: FreshnessLimits = FreshnessLimits()
) -> DataFrame:
    """Assign each tracked city a freshness status based on its ingestion lag behind the feed.

    The status is computed at read time, because a city becomes stale without receiving any rows.
    """
    activity = lake.table(CITY_ACTIVITY).read()
    lag = seconds_between(
        col("last_ingested_at"), high_water_mark(activity, "last_ingested_at")
    )
    return filter_valid_rows(activity, ["city"]).withColumn(
        "status", thresholds.grade(lag)
    )
