"""Lake maintenance: repairs, relabelling, audits, the data dictionary and daily check counts."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests import datasets
from tests.datasets import (
    make_timestamp,
    day,
    create_df,
    location,
    make_reading,
    make_sources,
    collect_sorted_rows,
    make_day_readings,
)
from tierforge import cli
from tierforge.functions.dates import utc_timestamp
from tierforge.operators.incremental import LoadWindow
from tierforge.plans import Gate, StoredLake, build_weather, refresh_weather
from tierforge.plans.lookups import InvalidLookupError
from tierforge.plans.queries import lake_data_dictionary
from tierforge.plans.repair import apply_code_edits, relabel_weather, repair_weather
from tierforge.quality import quality_report
from tierforge.sources import Sources
from tierforge.sources.days import DayRange
from tierforge.weather import checks, models, queries
from tierforge.weather.models import FCT_WEATHER_DAILY, INT_WEATHER_HOURLY


def list_model_files(lake) -> set[Path]:
    tables = (lake.table(spec) for spec in (INT_WEATHER_HOURLY, FCT_WEATHER_DAILY))
    return {file for table in tables for file in Path(table.path).rglob("*.parquet")}


def test_repairing_planned_windows_matches_full_refresh(spark, lake, medium_dir):
    sources = Sources(spark, medium_dir)
    before_last_full_load = col("ingested_at") < utc_timestamp(queries.LAST_FULL_LOAD)
    refresh_weather(
        sources.using(
            weather_hourly=sources.read("weather_hourly").where(before_last_full_load)
        ),
        lake,
    )
    hourly, daily = refresh_weather(sources, lake)
    codes_df = sources.read("weather_codes")
    expected_hourly_df = models.int_weather_hourly(
        models.STG_WEATHER_HOURLY.read(sources), codes_df
    )
    assert not expected_hourly_df.exceptAll(hourly.read()).isEmpty()

    for window in queries.weather_backfill_plan(spark, medium_dir).collect():
        repair_weather(sources, lake, DayRange(window.start_date, window.end_date))
    assert collect_sorted_rows(hourly.read()) == collect_sorted_rows(expected_hourly_df)
    assert collect_sorted_rows(daily.read()) == collect_sorted_rows(
        models.fct_weather_daily(expected_hourly_df, codes_df)
    )


def test_repair_counts_changes_keeps_latest_records_and_is_idempotent(spark, lake):
    revision = make_reading(
        "A",
        make_timestamp(1),
        temperature_2m=2.0,
        dt="2026-01-05",
        ingested_at=make_timestamp(6),
    )
    stored_rows = [
        revision,
        make_reading(None, make_timestamp(2), precipitation=None),
        make_reading("A", make_timestamp(3)),
    ]
    hourly, _ = refresh_weather(make_sources(spark, weather_hourly=stored_rows), lake)
    missed_rows = [
        make_reading("A", make_timestamp(1), temperature_2m=9.0),
        make_reading(None, make_timestamp(2)),
        make_reading("B", make_timestamp(2)),
        make_reading("A", make_timestamp(3), ingested_at=make_timestamp(9)),
    ]
    sources = make_sources(spark, weather_hourly=stored_rows + missed_rows)
    assert collect_sorted_rows(repair_weather(sources, lake)) == [
        (day(1), 1, 0, 0, 1, 0, 0),
        (day(2), 2, 1, 1, 2, 1, 1),
        (day(3), 1, 0, 1, 1, 0, 0),
    ]
    assert hourly.days(written_after=1) == {day(2), day(3)}
    assert lake.table(FCT_WEATHER_DAILY).days(written_after=1) == {day(2)}
    files_before = list_model_files(lake)
    assert (
        collect_sorted_rows(
            repair_weather(sources, lake), "hourly_added", "daily_replaced"
        )
        == [(0, 0)] * 3
    )
    assert list_model_files(lake) == files_before


def test_relabel_updates_existing_rows_and_rewrites_only_affected_days(spark, lake):
    codes_by_day = {1: 1, 2: 65, 3: 80, 4: 7, 5: None}
    rows = [
        make_reading("A", make_timestamp(day_num), weather_code=code)
        for day_num, code in codes_by_day.items()
    ]
    sources = make_sources(
        spark,
        weather_hourly=[*rows, make_reading(None, make_timestamp(2), weather_code=65)],
    )
    hourly, daily = refresh_weather(sources, lake)
    codes_df = apply_code_edits(
        sources.read("weather_codes"), {65: "Soaked", 80: None, 7: "Dust"}
    )
    expected = [
        (None, None, 1, 0),
        (1, "Fair", 1, 0),
        (7, "Dust", 1, 1),
        (65, "Soaked", 2, 2),
    ]
    assert [
        row[1:] for row in collect_sorted_rows(relabel_weather(lake, codes_df))
    ] == 2 * [
        *expected,
        (80, None, 1, 1),
    ]
    assert (
        hourly.days(written_after=1)
        == daily.days(written_after=1)
        == {day(2), day(3), day(4)}
    )

    files_before = list_model_files(lake)
    assert set(
        collect_sorted_rows(relabel_weather(lake, codes_df), "rows_relabelled")
    ) == {(0,)}
    with pytest.raises(InvalidLookupError):
        relabel_weather(
            lake,
            create_df(spark, "weather_code long, description string", [(1, "a")] * 2),
        )
    assert list_model_files(lake) == files_before


def test_audit_detects_corrupted_table_without_raw_sources(spark, lake, tmp_path):
    target_args = ["--target", lake.root]
    raw_dir = datasets.write_inputs(tmp_path / "raw")
    assert (
        cli.main(
            ["build", "--sources", raw_dir, *target_args, "--domain", "weather"], spark
        )
        == 0
    )
    assert cli.main(["audit", *target_args], spark) == 0

    # Simulate corruption by appending a duplicate reading with an out-of-range temperature.
    hourly = lake.table(INT_WEATHER_HOURLY)
    first_reading_df = hourly.read().where("city = 'B'").orderBy("observed_at").limit(1)
    hourly.append(first_reading_df.withColumn("temperature_c", lit(99.0)))
    result = StoredLake(lake, day(2), day(3)).audit()
    assert collect_sorted_rows(result.listing) == [
        ("days_complete", "error", None, None, day(3), None),
        ("one_row_per_city_hour", "error", "B", make_timestamp(1), None, None),
        ("weather_ranges", "error", "B", make_timestamp(1), day(1), None),
    ]
    assert not result.succeeded and len(result.skipped) == 5

    output_path = str(tmp_path / "hot")
    assert (
        cli.main(
            ["query", "assert_weather_ranges", *target_args, "--output", output_path],
            spark,
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "city", "temperature_c"
    ) == [("B", 99.0)]
    report_rows = StoredLake(lake).queries()["weather_report"]().collect()
    assert report_rows == queries.weather_report(spark, raw_dir).collect()
    assert cli.main(["query", "coverage_report", *target_args], spark) == 2


def test_query_command_accepts_source_overrides_and_date_range(spark, tmp_path):
    raw_dir = datasets.write_inputs(tmp_path)
    output_path = str(tmp_path / "gaps")
    datasets.write_rows(
        tmp_path / "other.parquet", "weather_hourly", make_day_readings("A", 5)
    )
    source_args = ["--sources", raw_dir, "--source", "weather_hourly=other.parquet"]
    date_args = ["--start-date", "2026-01-04", "--end-date", "2026-01-05"]
    query_args = [
        "query",
        "assert_days_complete",
        *source_args,
        *date_args,
        "--output",
        output_path,
    ]
    assert cli.main(query_args, spark) == 0
    assert collect_sorted_rows(spark.read.parquet(output_path), "observed_date") == [
        (date(2026, 1, 4),)
    ]
    assert cli.main(["query", "weather_outages", *source_args, *date_args], spark) == 2


def test_data_dictionary_reflects_catalog_after_republishing(spark, tmp_path):
    raw_dir = datasets.write_inputs(
        tmp_path,
        weather_hourly=[make_reading("", make_timestamp(1), precipitation=None)] * 2,
    )
    lake_data_dictionary(spark, raw_dir, "described_")
    rows = lake_data_dictionary(spark, raw_dir, "described_").collect()
    entries = {(row.table_name, row.column_name): row for row in rows}
    tables = {(row.table_name, row.table_description) for row in rows}
    assert (
        len(tables)
        == len({description for _, description in tables if description})
        == 15
    )
    assert entries["stg_weather_hourly", "precipitation_mm"][-2:] == (2, 2)
    assert entries["int_weather_hourly", "city"][-3:] == (None, 1, 0)
    assert "km/h" in entries["stg_weather_hourly", "wind_speed_kmh"].column_description
    assert "24" in entries["fct_weather_daily", "hours_observed"].column_description
    assert sum(table == "int_weather_hourly" for table, _ in entries) == 12


def test_daily_build_checks_full_history_without_rescanning_it(spark, lake, tmp_path):
    def write_landing_file(day_num, name, rows):
        path = tmp_path / "landing" / f"dt={day(day_num)}" / f"{name}.parquet"
        datasets.write_rows(path, "weather_hourly", rows)

    def run_daily_build(sources, day_num):
        result = build_weather(
            sources, lake, LoadWindow(day(day_num)), Gate(stop_on_error=False)
        )
        return sorted(row[:5] for layer in result.layers[:2] for row in layer.checks)

    invalid_rows = [
        make_reading(None, make_timestamp(1)),
        make_reading("B", make_timestamp(1), weather_code=7, temperature_2m=99.0),
    ]
    write_landing_file(1, "first", invalid_rows)
    write_landing_file(2, "first", make_day_readings("A", 2))
    sources = make_sources(spark).using(weather_hourly=str(tmp_path / "landing"))
    run_daily_build(sources, 2)

    # Zero out the first day's files, preserving size and mtime, so that any read of them fails.
    first_day_files = tmp_path.glob("**/*=2026-01-01/**/*.parquet")
    original_contents = {
        file: file.read_bytes() for file in first_day_files if "gold" not in file.parts
    }
    assert len(original_contents) >= 2
    for file, content in original_contents.items():
        datasets.overwrite_preserving_mtime(file, bytes(len(content)))
    write_landing_file(2, "late", [make_reading("A", None, dt="2026-01-02")])
    write_landing_file(
        9, "first", [make_reading("A", make_timestamp(9), weather_code=7)]
    )
    single_location_sources = sources.using(
        weather_locations=sources.read("weather_locations").where("city = 'A'")
    )
    check_results = run_daily_build(single_location_sources, 9)
    for file, content in original_contents.items():
        datasets.overwrite_preserving_mtime(file, content)

    tables = {
        name: single_location_sources.read(name)
        for name in ("weather_hourly", "weather_codes")
    }
    tables["weather_locations"] = tables["stg_locations"] = make_sources(
        spark, weather_locations=[location("A")]
    ).read("weather_locations")
    tables["int_weather_hourly"] = lake.table(INT_WEATHER_HOURLY).read()
    assert check_results == collect_sorted_rows(
        quality_report([*checks.BRONZE_CHECKS, *checks.SILVER_CHECKS], tables)
    )
    assert sorted(row[3] for row in check_results if row[3]) == [1, 1, 1, 1, 1, 2]
