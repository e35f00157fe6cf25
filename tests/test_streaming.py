"""Streaming jobs match the batch results regardless of row order or where they are interrupted."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests import datasets
from tests.datasets import (
    make_timestamp,
    make_indicator,
    make_reading,
    collect_sorted_rows,
)
from tierforge.sources import Lake, Sources, files
from tierforge.streaming import Pace, indicators, monitors, weather
from tierforge.weather import models
from tierforge.weather.screening import fault_counts

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture(scope="module")
def whole(spark, small_dir, tmp_path_factory):
    return Sources(
        spark, datasets.write_dirty_copy(small_dir, tmp_path_factory.mktemp("shuffled"))
    )


@pytest.fixture
def interrupted(whole, lake, tmp_path, monkeypatch):
    """Stream a table as three random splits, crash the job after its n-th commit and restart it."""

    def run(job, name, crash_after=2):
        table = pq.read_table(whole.location(name))
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        rows_per_file = len(table) // 3 + 1
        for part in range(3):
            pq.write_table(
                table.slice(part * rows_per_file, rows_per_file),
                landing_dir / f"{part}.parquet",
            )
        sources = whole.using(**{name: str(landing_dir)})
        commit = files.create_text
        commits = []

        def commit_then_crash(*args):
            commits.append(commit(*args))
            if len(commits) == crash_after:
                raise ConnectionError("a crash made up for the test")

        monkeypatch.setattr(files, "create_text", commit_then_crash)
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            job(sources, lake, ONE_FILE_PER_BATCH).awaitTermination()
        job(sources, lake, ONE_FILE_PER_BATCH).awaitTermination()

    return run


def batch_hourly(sources):
    return models.int_weather_hourly(
        models.STG_WEATHER_HOURLY.read(sources), sources.read("weather_codes")
    )


def test_hourly_stream_matches_batch_model(whole, lake, interrupted):
    interrupted(weather.update_hourly, "weather_hourly")
    assert collect_sorted_rows(
        lake.table(models.INT_WEATHER_HOURLY).read()
    ) == collect_sorted_rows(batch_hourly(whole))


def test_daily_stream_recovers_from_crash_between_table_commits(
    whole, lake, interrupted
):
    interrupted(weather.update_daily, "weather_hourly", crash_after=3)
    expected = models.fct_weather_daily(
        batch_hourly(whole), whole.read("weather_codes")
    )
    assert collect_sorted_rows(
        lake.table(models.FCT_WEATHER_DAILY).read()
    ) == collect_sorted_rows(expected)


def test_city_stream_matches_batch_dimension(whole, lake, interrupted):
    interrupted(weather.update_cities, "weather_locations")
    cities_df = weather.read_tracked_cities(lake)
    assert collect_sorted_rows(
        cities_df.drop("first_dt", "last_dt")
    ) == collect_sorted_rows(models.STG_LOCATIONS.read(whole))
    date_ranges_df = (
        whole.read("weather_locations").groupBy("city").agg(F.min("dt"), F.max("dt"))
    )
    assert collect_sorted_rows(
        cities_df, "city", "first_dt", "last_dt"
    ) == collect_sorted_rows(date_ranges_df)


def test_replayed_batch_is_not_double_counted(whole, lake, interrupted):
    interrupted(monitors.count_faults, "weather_hourly")
    expected = fault_counts(
        *map(whole.read, ["weather_hourly", "weather_locations", "weather_codes"])
    )
    assert collect_sorted_rows(
        lake.table(monitors.FAULTS_PER_HOUR).read()
    ) == collect_sorted_rows(expected)


def test_city_state_is_correct_after_batch_replay(whole, lake, interrupted):
    interrupted(monitors.track_city_activity, "weather_hourly")
    non_null_city_df = whole.read("weather_hourly").where("city IS NOT NULL")
    expected = non_null_city_df.groupBy("city").agg(
        F.max("ingested_at"), F.max("observed_at"), count("*")
    )
    assert collect_sorted_rows(
        monitors.grade_city_freshness(lake).drop("status")
    ) == collect_sorted_rows(expected)


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Write one landing file per batch, each with an mtime a month earlier, then run a job."""
    landed_files = []

    def run(job, name, *batches, lake=lake):
        for rows in batches:
            landed_files.append(tmp_path / "landing" / f"{len(landed_files)}.parquet")
            datasets.write_rows(landed_files[-1], name, rows)
            os.utime(landed_files[-1], (0, 1.7e9 - len(landed_files) * 30 * 86400))
        sources = datasets.make_sources(spark).using(
            **{name: str(tmp_path / "landing")}
        )
        job(sources, lake, ONE_FILE_PER_BATCH).awaitTermination()

    return run


def test_duplicate_batch_writes_no_files_and_late_reading_rewrites_one_bucket(
    lake, deliver
):
    rows = [
        make_reading(str(city), make_timestamp(day_num))
        for city in range(20)
        for day_num in (1, 2)
    ]
    hourly = lake.table(models.INT_WEATHER_HOURLY)
    daily = lake.table(models.FCT_WEATHER_DAILY)

    def ingest_and_count_files(batch):
        deliver(weather.update_daily, "weather_hourly", batch)
        return [
            len(list(Path(table.path).rglob("*.parquet"))) for table in (hourly, daily)
        ]

    assert ingest_and_count_files(rows) == ingest_and_count_files(rows[::3]) == [8, 2]
    assert ingest_and_count_files([make_reading("7", make_timestamp(1, 5))]) == [9, 3]
    assert collect_sorted_rows(daily.read().where("hours_observed > 1"), "city") == [
        ("7",)
    ]


def test_fault_counts_match_expected_values(lake, deliver):
    def make_ingested_reading(
        minute, city="A", observed_at=make_timestamp(1), **overrides
    ):
        return make_reading(
            city, observed_at, ingested_at=make_timestamp(2, minute / 60), **overrides
        )

    all_faults_row = make_ingested_reading(
        59, "a", None, weather_code=2, precipitation=-1.0, temperature_2m=61.0
    )
    boundary_row = make_ingested_reading(
        0, temperature_2m=-60.0, relative_humidity_2m=100.0, weather_code=None
    )
    first_batch = [
        boundary_row,
        all_faults_row,
        make_ingested_reading(60, None, wind_speed_10m=None),
    ]
    deliver(monitors.count_faults, "weather_hourly", first_batch, [all_faults_row])
    assert collect_sorted_rows(lake.table(monitors.FAULTS_PER_HOUR).read()) == [
        (make_timestamp(2), 3, 2, 2, 2, 2),
        (make_timestamp(2, 1), 1, 1, 0, 0, 0),
    ]


def test_keeps_only_latest_snapshot(lake, deliver):
    def ingest_and_summarize(*batches):
        deliver(indicators.keep_newest_indicators, "world_bank_indicators", *batches)
        return collect_sorted_rows(
            indicators.summarize_snapshot(lake),
            "dt",
            "row_count",
            "countries_with_value",
        )

    def make_snapshot(day_num, country="AAA"):
        return [make_indicator(country, "GDP", 2020, 1.0, day_num)]

    assert ingest_and_summarize([]) == []
    assert ingest_and_summarize(
        make_snapshot(2), make_snapshot(1), make_snapshot(2)
    ) == [("2026-01-02", 2, 1)]
    assert ingest_and_summarize(make_snapshot(4, country="AGGREGATE")) == []
    assert ingest_and_summarize(make_snapshot(3), make_snapshot(4)) == [
        ("2026-01-04", 1, 1)
    ]


def test_city_becomes_stale_without_new_rows(lake, deliver):
    for hours, status in ((24, "pass"), (48, "warn"), (49, "error")):
        rows = [
            make_reading(None, None, ingested_at=make_timestamp(1, hours)),
            make_reading("A", None, ingested_at=make_timestamp(1)),
        ]
        deliver(
            monitors.track_city_activity,
            "weather_hourly",
            rows if hours == 24 else rows[:1],
        )
        assert collect_sorted_rows(monitors.grade_city_freshness(lake)) == [
            ("A", make_timestamp(1), None, 1, status)
        ]


@pytest.mark.parametrize(
    "lost_layer", ["operations", "silver"], ids=["checkpoint", "table"]
)
def test_stream_fails_when_checkpoint_or_table_is_missing(
    spark, lake, deliver, lost_layer
):
    rows = [make_indicator("AAA", "GDP", 2020, 1.0)]
    deliver(indicators.keep_newest_indicators, "world_bank_indicators", rows)
    relocated_lake = Lake(spark, lake.root, {lost_layer: f"{lake.root}/elsewhere"})
    with pytest.raises(
        StreamingQueryException, match="not built from this stream's checkpoint"
    ):
        deliver(
            indicators.keep_newest_indicators,
            "world_bank_indicators",
            rows,
            lake=relocated_lake,
        )
    assert lake.table(indicators.LATEST_INDICATORS).read().count() == 1
