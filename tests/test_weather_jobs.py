"""Tests for incremental weather loads, daily aggregation and quarantine, using synthetic data."""

import random

import pytest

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
from tierforge.operators.incremental import LoadWindow
from tierforge.plans import (
    check_history,
    load_with_quarantine,
    refresh_weather,
    run_weather_days,
)
from tierforge.plans.quarantine import QUARANTINE, SCREENED_HOURLY
from tierforge.plans.weather import catch_up_daily, load_daily, load_hourly
from tierforge.weather import audits, checks, models


def make_weather_sources(spark, *rows):
    return make_sources(spark, weather_hourly=list(rows))


def get_stored_days(table):
    return sorted({row.observed_date.day for row in table.read().collect()})


def test_daily_summary_skips_null_measures_but_counts_their_hours(spark):
    sources = make_weather_sources(
        spark,
        make_reading(
            "A",
            make_timestamp(1, 10),
            temperature_2m=20.05,
            precipitation=None,
            weather_code=65,
        ),
        make_reading(
            "A",
            make_timestamp(1, 10.5),
            temperature_2m=None,
            precipitation=None,
            weather_code=80,
        ),
        make_reading(
            "A",
            make_timestamp(1, 11),
            temperature_2m=-0.35,
            precipitation=None,
            weather_code=None,
        ),
        make_reading("A", None),
        make_reading(None, make_timestamp(1), precipitation=0.25, weather_code=99),
    )
    hourly_df = models.deduplicate_readings(models.STG_WEATHER_HOURLY.read(sources))
    assert collect_sorted_rows(
        models.fct_weather_daily(hourly_df, sources.read("weather_codes"))
    ) == [
        (None, day(1), 1, 20.0, 20.0, 20.0, 0.3, 1, 50.0, 5.0, 99, None),
        ("A", day(1), 3, -0.4, 20.1, 9.9, None, 0, 50.0, 5.0, 80, "Wild"),
    ]


def test_initial_load_ignores_window_and_end_only_window_uses_lookback(spark, lake):
    initial_sources = make_weather_sources(
        spark,
        make_reading("A", make_timestamp(1)),
        make_reading("A", make_timestamp(10)),
    )
    refresh_weather(initial_sources, lake, LoadWindow(start=day(10)))
    incremental_sources = make_weather_sources(
        spark,
        *(make_reading("B", make_timestamp(day_number)) for day_number in (6, 7, 12))
    )
    hourly_table, daily_table = refresh_weather(
        incremental_sources, lake, LoadWindow(end=day(8))
    )
    assert (
        get_stored_days(hourly_table) == get_stored_days(daily_table) == [1, 7, 10, 12]
    )


@pytest.mark.parametrize(
    ("window", "days"), [(LoadWindow(), [1, 20]), (LoadWindow(day(20)), [20])]
)
def test_empty_table_skips_lookback_but_respects_explicit_window(
    spark, lake, window, days
):
    load_hourly(make_weather_sources(spark), lake)
    table = load_hourly(
        make_weather_sources(
            spark,
            make_reading("A", make_timestamp(1)),
            make_reading("A", make_timestamp(20)),
        ),
        lake,
        window,
    )
    assert get_stored_days(table) == days


def test_backfill_overwrites_more_recently_ingested_reading(spark, lake):
    original = make_reading("A", make_timestamp(1), temperature_2m=1.0)
    revised = make_reading(
        "A",
        make_timestamp(1),
        temperature_2m=2.0,
        dt="2026-01-05",
        ingested_at=make_timestamp(6),
    )
    sources = make_weather_sources(spark, original, revised)
    assert collect_sorted_rows(load_hourly(sources, lake).read(), "temperature_c") == [
        (2.0,)
    ]
    assert collect_sorted_rows(
        load_hourly(sources, lake, LoadWindow(day(1))).read(), "temperature_c"
    ) == [(1.0,)]


def test_scheduled_run_aggregates_and_checks_only_its_run_date(spark, lake):
    refresh_weather(
        make_weather_sources(spark, make_reading("A", make_timestamp(1))), lake
    )
    late_reading = make_reading("A", make_timestamp(1, 5), dt="2026-01-09")
    sources = make_weather_sources(
        spark, late_reading, *make_day_readings("A", 9), *make_day_readings("A", 11)
    )
    assert run_weather_days(sources, lake, day(9)).status == "pass"
    assert run_weather_days(sources, lake, day(10)).status == "error"

    hourly_df, daily_df = (
        lake.table(spec).read()
        for spec in (models.INT_WEATHER_HOURLY, models.FCT_WEATHER_DAILY)
    )
    reconciliation_df = audits.reconcile_layers(hourly_df, daily_df)
    assert collect_sorted_rows(
        reconciliation_df, "observed_date", "hourly_rows", "daily_hours"
    ) == [
        (day(1), 2, 1),
        (day(9), 24, 24),
    ]
    assert collect_sorted_rows(
        check_history(lake), "run_date", "check_name", "failures"
    ) == [
        (day(9), "days_complete", 0),
        (day(10), "days_complete", 1),
    ]


def test_catch_up_rewrites_only_days_with_late_arriving_readings(spark, lake):
    refresh_weather(
        make_weather_sources(
            spark,
            make_reading("A", make_timestamp(1)),
            make_reading("A", make_timestamp(2)),
        ),
        lake,
    )
    sources = make_weather_sources(
        spark, make_reading("A", make_timestamp(1, 5), dt="2026-01-09")
    )
    _, daily_table = refresh_weather(sources, lake, LoadWindow(day(9)))
    for expected_days in ({day(1)}, set()):
        version = daily_table.version()
        assert (
            catch_up_daily(sources, lake).days(written_after=version) == expected_days
        )
    assert collect_sorted_rows(
        daily_table.read(), "observed_date", "hours_observed"
    ) == [(day(1), 2), (day(2), 1)]


def test_catch_up_completes_full_refresh_interrupted_after_hourly_load(spark, lake):
    refresh_weather(
        make_weather_sources(
            spark,
            make_reading("A", make_timestamp(1)),
            make_reading("A", make_timestamp(2)),
        ),
        lake,
    )
    remaining_sources = make_weather_sources(
        spark, make_reading("A", make_timestamp(2))
    )
    load_hourly(remaining_sources, lake, LoadWindow(full_refresh=True))
    assert get_stored_days(catch_up_daily(remaining_sources, lake)) == [2]


def test_incremental_loads_match_full_refresh_when_late_data_is_within_lookback(
    spark, lake
):
    rng = random.Random(3)
    readings = [
        make_reading(
            city,
            make_timestamp(day_number, rng.randrange(3)),
            temperature_2m=rng.choice([1.0, 2.0, None]),
            ingested_at=make_timestamp(day_number + rng.randrange(4)),
        )
        for city in ["A", "B", None] * 4
        for day_number in range(1, 13)
    ]
    for run_day in (5, 10, 15):
        sources = make_weather_sources(
            spark,
            *(row for row in readings if row["ingested_at"] <= make_timestamp(run_day))
        )
        hourly_table, daily_table = refresh_weather(sources, lake)
    incremental_rows = collect_sorted_rows(hourly_table.read()), collect_sorted_rows(
        daily_table.read()
    )
    refresh_weather(sources, lake, LoadWindow(full_refresh=True))
    assert (
        collect_sorted_rows(hourly_table.read()),
        collect_sorted_rows(daily_table.read()),
    ) == incremental_rows


def test_each_table_computes_lookback_from_its_own_latest_date(spark, lake):
    refresh_weather(
        make_weather_sources(spark, make_reading("A", make_timestamp(5))), lake
    )
    sources = make_weather_sources(
        spark,
        make_reading("A", make_timestamp(6)),
        make_reading("A", make_timestamp(20)),
    )
    load_hourly(sources, lake)
    assert get_stored_days(load_daily(sources, lake)) == [5, 6, 20]


def test_full_refresh_drops_expired_rows_and_ignores_window(spark, lake):
    hourly_table, _ = refresh_weather(
        make_weather_sources(
            spark, *(make_reading("A", make_timestamp(n)) for n in (1, 2, 3))
        ),
        lake,
    )
    before_df = hourly_table.read()
    remaining_sources = make_weather_sources(
        spark,
        make_reading("A", make_timestamp(2)),
        make_reading("A", make_timestamp(3)),
    )
    _, daily_table = refresh_weather(
        remaining_sources, lake, LoadWindow(day(3), full_refresh=True)
    )
    counts_df = audits.count_rows_per_day(
        before=before_df, after=hourly_table.read(), daily=daily_table.read()
    )
    assert collect_sorted_rows(counts_df) == [
        (day(1), 1, 0, 0),
        (day(2), 1, 1, 1),
        (day(3), 1, 1, 1),
    ]


def test_completeness_reports_missing_days_and_wrong_hour_counts_but_not_absent_cities(
    spark,
):
    rows = [("A", day(1), 24), ("B", day(1), 23), (None, day(3), 25), ("A", day(9), 1)]
    daily_df = create_df(
        spark, "city string, observed_date date, hours_observed bigint", rows
    )
    missing_hours = checks.CITY_WITH_MISSING_HOURS
    missing_day = checks.DAY_WITHOUT_DATA
    assert collect_sorted_rows(checks.incomplete_days(daily_df, day(1), day(3))) == [
        (day(1), missing_hours, "B", 23),
        (day(2), missing_day, None, None),
        (day(3), missing_hours, None, 25),
    ]
    assert collect_sorted_rows(checks.incomplete_days(daily_df)) == [
        (day(9), missing_hours, "A", 1)
    ]
    assert collect_sorted_rows(checks.incomplete_days(daily_df.limit(0))) == [
        (None, missing_day, None, None)
    ]


def test_quarantine_accounts_for_every_row_and_is_idempotent(spark, lake):
    invalid_readings = [
        make_reading(None, make_timestamp(1), weather_code=7),
        make_reading("a", make_timestamp(1), weather_code=7),
        make_reading("A", make_timestamp(1, 1), weather_code=7, wind_speed_10m=-1.0),
        make_reading(
            "A", make_timestamp(1), temperature_2m=-999.0, ingested_at=make_timestamp(9)
        ),
    ]
    valid_reading = make_reading(
        "A",
        make_timestamp(1),
        temperature_2m=60.0,
        weather_code=None,
        precipitation=None,
    )
    sources = make_sources(
        spark,
        weather_hourly=[*invalid_readings, valid_reading, valid_reading],
        weather_locations=[location("A"), location("A"), location(None)],
    )
    outcomes = [
        "loaded",
        "null_key",
        "out_of_range",
        "superseded",
        "unknown_city",
        "unknown_code",
    ]
    for _ in range(2):
        counts_df = load_with_quarantine(sources, lake)
        assert collect_sorted_rows(counts_df) == [
            ("2026-01-01", outcome, 1) for outcome in outcomes
        ]
    assert collect_sorted_rows(lake.table(SCREENED_HOURLY).read(), "temperature_c") == [
        (60.0,)
    ]
    quarantined_df = lake.table(QUARANTINE).read().drop("outcome")
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        make_weather_sources(spark, *invalid_readings).read("weather_hourly")
    )


def test_drift_audit_predicts_rows_missed_by_incremental_load(spark, lake):
    # B's revision is in a dt partition outside the computed backfill window.
    revised_readings = [
        make_reading("B", make_timestamp(2)),
        make_reading(
            "B", make_timestamp(2), ingested_at=make_timestamp(6), dt="2026-01-05"
        ),
    ]
    initial_readings = [
        make_reading("A", make_timestamp(1)),
        make_reading("A", make_timestamp(10)),
        *revised_readings,
    ]
    late_readings = [
        make_reading("A", make_timestamp(1), ingested_at=make_timestamp(15)),
        make_reading(None, make_timestamp(2), ingested_at=make_timestamp(15)),
        make_reading(
            "A", make_timestamp(3), ingested_at=make_timestamp(15), dt="2026-01-07"
        ),
    ]
    full_sources = make_weather_sources(spark, *initial_readings, *late_readings)
    staged_df = models.STG_WEATHER_HOURLY.read(full_sources)
    drift_df = audits.find_lookback_drift(staged_df, last_full_load=make_timestamp(12))
    assert collect_sorted_rows(drift_df, "city", "problem", "backfill_dt") == [
        (None, "missing", "2026-01-02"),
        ("A", "stale", "2026-01-01"),
    ]
    load_hourly(make_weather_sources(spark, *initial_readings), lake)
    version_columns = ["city", "observed_at", "ingested_at"]
    stored_df = load_hourly(full_sources, lake).read().select(version_columns)
    missing_df = (
        models.deduplicate_readings(staged_df)
        .select(version_columns)
        .subtract(stored_df)
    )
    assert collect_sorted_rows(missing_df) == collect_sorted_rows(
        drift_df, "city", "observed_at", "newest_ingested_at"
    )

    assert collect_sorted_rows(audits.compute_backfill_windows(drift_df)) == [
        (day(1), day(2), 1, 1)
    ]
    repaired_df = load_hourly(
        full_sources, lake, LoadWindow(day(1), day(2), repair=True)
    ).read()
    assert collect_sorted_rows(repaired_df, *version_columns) == collect_sorted_rows(
        models.deduplicate_readings(staged_df), *version_columns
    )


def test_misspelt_cities_map_to_listed_name_only_when_match_is_unique(spark):
    reported_cities = [
        "São Luís",
        "SÃO LUÍS",
        "Sa\u0303o Lui\u0301s",
        "São Luís ",
        "para",
        "Other",
        None,
    ]
    sources = make_sources(
        spark,
        weather_hourly=[
            make_reading(city, make_timestamp(1)) for city in reported_cities
        ],
        weather_locations=[
            location(city) for city in ("São Luís", "São Luís", "Pará", "Para")
        ],
    )
    variants_df = audits.find_misspelt_cities(
        *map(sources.read, ["weather_hourly", "weather_locations"])
    )
    assert collect_sorted_rows(variants_df, "city", "listed_city", "names_alike") == [
        ("Other", None, 0),
        *((city, "São Luís", 1) for city in sorted(reported_cities[1:4])),
        ("para", None, 2),
    ]
