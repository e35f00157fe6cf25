"""Test reports and audits against hand-computed results, covering nulls, ties and edge cases."""

from datetime import date

import pytest

from tests.datasets import (
    make_timestamp,
    bank_country,
    day,
    make_indicator,
    location,
    make_reading,
    make_rest_country,
    make_sources,
    collect_sorted_rows,
    make_day_readings,
)
from tierforge.countries import queries as countries
from tierforge.plans import queries as plans
from tierforge.weather import queries as weather


@pytest.fixture
def answer(spark):
    """Return a helper that collects a query's sorted rows for named inputs, optionally selecting columns."""
    return lambda query, *columns, **rows: collect_sorted_rows(
        query(spark, make_sources(spark, **rows)), *columns
    )


def test_attribute_conflicts(answer):
    renamed = bank_country("OLD", name=" ÎLE ", iso2="XX", capital_city=None)
    assert answer(
        countries.country_attribute_conflicts,
        rest_countries=[
            make_rest_country("NEW", name_common="île", alpha_2="NW", capital="Port"),
            make_rest_country("NIL"),
            make_rest_country("SUM"),
            make_rest_country("AAA", 1),
        ],
        world_bank_countries=[
            *(renamed, renamed, bank_country("NIL"), bank_country("AAA")),
            bank_country("SUM", is_aggregate=True),
        ],
        country_code_crosswalk=[
            ("OLD", "\tNEW ", "renamed"),
            ("NIL", " ", "no equivalent"),
        ],
    ) == [
        ("OLD", "NEW", "alpha_2", "NW", "XX", False),
        ("OLD", "NEW", "name", "île", " ÎLE ", True),
    ]


def test_group_indicators(answer):
    values = {
        "A": [
            ("POP", 5.0),
            ("POP", 10.0),
            ("GDP", 50.0),
            ("AGE", 100.0),
            ("POOR", 100.5),
        ],
        "B": [("POP", 30.0), ("POP", None), ("GDP", 0.0), ("AGE", 10.0), ("POOR", 0.0)],
        "C": [("POP", 0.0), ("GDP", 9.0)],
        "D": [("POP", 1.0), ("AGE", 9.9)],
    }
    assert answer(
        countries.country_group_indicators,
        world_bank_countries=[
            *(bank_country(c, region="R") for c in "ABC"),
            *map(bank_country, "AD"),
        ],
        world_bank_indicators=[
            *(
                make_indicator(code, name, 2020, x)
                for code in values
                for name, x in values[code]
            ),
            make_indicator("A", "POP", None, 7.0),
        ],
    ) == [
        (None, None, 2020, 1, 1.0, None, None, None),
        ("R", None, 2020, 2, 40.0, 5.0, 32.5, 0.0),
    ]


def test_code_families(answer):
    numeric_codes = [
        ("B", 1, "07"),
        ("C", 2, "07"),
        ("D", 2, "7"),
        ("E", 2, ""),
        ("F", 2, ""),
    ]
    assert answer(
        countries.country_code_families,
        rest_countries=[
            make_rest_country(code, n, numeric_code=text)
            for code, n, text in numeric_codes
        ],
        world_bank_countries=[
            bank_country("a", 1),
            bank_country("G", is_aggregate=True),
        ],
        country_code_crosswalk=[
            ("a", " C", "-"),
            ("B", "a", "-"),
            ("D", "G", "-"),
            ("G", "E", "-"),
        ],
    ) == [
        ("B", "B", 3),
        ("C", "B", 3),
        ("D", "D", 1),
        ("E", "E", 1),
        ("F", "F", 1),
        ("a", "B", 3),
    ]


def test_crosswalk_candidates(answer):
    names = {"TWO": "Maritéa ", "THREE": "Marxyza", "NONE": ", Rep."}
    assert answer(
        countries.crosswalk_candidates,
        world_bank_countries=[
            bank_country("B", name="MARENIA, Rep.", iso2="MR"),
            bank_country("B", name="Maritana"),
            bank_country("RULED", name="Maritéa"),
        ],
        rest_countries=[
            *(
                make_rest_country(code, name_common=name)
                for code, name in names.items()
            ),
            make_rest_country("NONE", name_common=None, alpha_2="MR"),
            make_rest_country("FAR", name_common="Mar", alpha_2="MR"),
        ],
        country_code_crosswalk=[("RULED", "", "no equivalent")],
    ) == [("B", "FAR", 4, True), ("B", "NONE", None, True), ("B", "TWO", 2, False)]


def test_coverage_by_snapshot(answer):
    rows = answer(
        countries.coverage_by_snapshot,
        world_bank_countries=[
            *(bank_country(c, 2) for c in "ABCC"),
            bank_country("A", 5),
        ],
        world_bank_indicators=[
            make_indicator("A", "GDP", 2020, 1.0, 1),
            *(make_indicator(code, "GDP", 2020, 1.0, 2) for code in "AAB"),
            make_indicator("C", "OTHER", 2021, None, 3),
            *(
                make_indicator("A", "GDP", 2020, None, 5),
                make_indicator("B", "GDP", 2019, 1.0, 5),
            ),
        ],
    )
    assert len(rows) == 15 and [row for row in rows if row[1] == "GDP"] == [
        ("2026-01-02", "GDP", 2020, 3, 2, 66.7, None),
        ("2026-01-03", "GDP", 2021, 3, 0, 0.0, None),
        ("2026-01-05", "GDP", 2020, 1, 0, 0.0, -2),
    ]


def test_missing_indicator_cells(answer):
    values = [
        (2015, 1.0),
        (2021, None),
        (2021, 2.0),
        (2022, None),
        (2023, 3.0),
        (2025, 4.0),
    ]
    rows = answer(
        countries.missing_indicator_cells,
        world_bank_countries=[bank_country("A"), bank_country("A"), bank_country(None)],
        world_bank_indicators=[make_indicator("A", "GDP", *value) for value in values],
    )
    assert [row[2:] for row in rows if row[1] == "GDP"] == [
        (2020, "no_row", 2015),
        (2022, "null_value", 2021),
        (2024, "no_row", 2023),
    ]
    assert [row[3:] for row in rows if row[1] != "GDP"] == [("no_row", None)] * 20


def test_list_bridge(answer):
    array_columns = {
        "currencies": ["X", None, "Y", "X"],
        "languages": [],
        "timezones": None,
    }
    assert answer(
        countries.country_list_bridge,
        rest_countries=[make_rest_country("A", **array_columns)] * 2
        + [make_rest_country(None, **array_columns)],
    ) == [("A", "currencies", "X", 1, 0.5), ("A", "currencies", "Y", 3, 0.5)]


def test_weekly_rollup(answer):
    week, next_week = date(2025, 12, 29), day(5)
    assert answer(
        weather.region_weather_rollup,
        weather_locations=[location("A"), location("B", state=None), location(None)],
        weather_hourly=[
            make_reading(
                "A", make_timestamp(3), precipitation=0.25, temperature_2m=-999.0
            ),
            make_reading("A", make_timestamp(4, 23), precipitation=0.04),
            make_reading(
                "B", make_timestamp(4), precipitation=None, temperature_2m=None
            ),
            *(
                make_reading(city, make_timestamp(5))
                for city in ("A", "unlisted", None)
            ),
        ],
    ) == [
        (week, "all", None, None, 2, 3, 2, -999.0, 20.0, 0.15),
        (week, "region", "Norte", None, 2, 3, 2, -999.0, 20.0, 0.15),
        (week, "state", "Norte", None, 1, 1, 0, None, None, None),
        (week, "state", "Norte", "AA", 1, 2, 2, -999.0, 20.0, 0.15),
        (next_week, "all", None, None, 1, 1, 0, 20.0, 20.0, 0.0),
        (next_week, "region", "Norte", None, 1, 1, 0, 20.0, 20.0, 0.0),
        (next_week, "state", "Norte", "AA", 1, 1, 0, 20.0, 20.0, 0.0),
    ]


def test_late_arrivals(answer):
    loads = [
        ("A", make_timestamp(6)),
        ("A", make_timestamp(8)),
        ("A", make_timestamp(8)),
        ("a", make_timestamp(4)),
        ("B", make_timestamp(6)),
        ("C", make_timestamp(6, 23)),
    ]
    rows = [
        make_reading(city, make_timestamp(5, 23), ingested_at=ingested_at)
        for city, ingested_at in [*loads, (None, make_timestamp(9))]
    ]
    assert answer(
        weather.late_arrival_profile, weather_hourly=[*rows, make_reading("A", None)]
    ) == [
        (-1, 1, 1, 0.25),
        (1, 3, 2, 0.75),
        (3, 0, 1, 1.0),
    ]


def test_city_day_gaps(answer):
    partial_day = [
        make_reading("A", make_timestamp(3, hour), dt="2026-01-09")
        for hour in (10, 10, 10.5, 11)
    ]
    assert answer(
        weather.city_day_gaps,
        weather_locations=[location("A", 1), location("A", 3), location(None, 1)],
        weather_hourly=[
            *make_day_readings("A", 1),
            *partial_day,
            make_reading("a", make_timestamp(2)),
            make_reading("A", make_timestamp(4)),
        ],
    ) == [("A", day(2), 0, "absent"), ("A", day(3), 2, "incomplete")]


def test_measure_coverage(answer):
    rows = answer(
        weather.weather_measure_coverage,
        weather_locations=[
            location("A", 1, region="Sul"),
            location("A", 2),
            location(None),
        ],
        weather_hourly=[
            *(
                make_reading("A", make_timestamp(1, hour), temperature_2m=None)
                for hour in range(16)
            ),
            make_reading("A", make_timestamp(1, 0), temperature_2m=-999.0),
            make_reading("A", make_timestamp(1, 1), ingested_at=make_timestamp(1, 2)),
            *(make_reading(city, make_timestamp(1)) for city in (None, "unlisted")),
        ],
    )
    assert len(rows) == 10 and [row for row in rows if row[2] == "temperature_c"] == [
        (None, day(1), "temperature_c", 2, 2, 0, 100.0),
        ("Norte", day(1), "temperature_c", 16, 1, 15, 6.3),
    ]


def test_wet_and_dry_spells(answer):
    rain_by_day = {1: 1.0, 2: 0.01, 3: 0.0, 4: None, 5: 0.0, 7: 0.0}
    rows = [
        make_reading(city, make_timestamp(n), precipitation=mm)
        for n, mm in rain_by_day.items()
        for city in ("A", None)
    ]
    assert answer(weather.weather_spells, weather_hourly=rows) == [
        *(("A", "dry", day(n), day(n), 1, 0) for n in (3, 5, 7)),
        ("A", "wet", day(1), day(2), 2, 2),
    ]


def test_daily_rows_use_point_in_time_city_attributes(answer):
    assert answer(
        weather.weather_daily_as_listed,
        *("city", "observed_date", "version", "region"),
        weather_locations=[
            location("A", 2),
            location("A", 3),
            location("A", 5, region=None),
        ],
        weather_hourly=[
            make_reading(None, make_timestamp(2)),
            *(make_reading("A", make_timestamp(n)) for n in (1, 2, 4, 5, 9)),
        ],
    ) == [
        (None, day(2), None, None),
        ("A", day(1), None, None),
        *(("A", day(n), 1, "Norte") for n in (2, 4)),
        *(("A", day(n), 2, None) for n in (5, 9)),
    ]


def test_load_volumes(answer):
    row_counts = {1: 10, 2: 10, 3: 8, 5: 13, 6: 7, 7: 12}
    locations = [
        location("A", day_number)
        for day_number, count in row_counts.items()
        for _ in range(count)
    ]
    rows = answer(plans.source_volume_check, weather_locations=locations)
    assert [row[2:] for row in rows if row[0] == "weather_locations"] == [
        (None, 10, None, "first"),
        (1, 10, 10.0, "ok"),
        (1, 8, 10.0, "ok"),
        (2, 13, 10.0, "inflated"),
        (1, 7, 10.0, "short"),
        (1, 12, 10.0, "ok"),
    ]
