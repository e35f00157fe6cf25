"""Tests for the country models, data quality checks and jobs, using hand-written snapshots."""

from datetime import date

import pytest

from tests.datasets import (
    bank_country,
    create_df,
    make_indicator,
    make_rest_country,
    make_sources,
    collect_sorted_rows,
)
from tierforge.countries import checks, indicators, models, registries
from tierforge.countries.catalog import CoverageWindow, Indicator, IndicatorCatalog
from tierforge.plans import add_indicator, refresh_countries
from tierforge.plans.countries import replace_country_tables

WINDOW = CoverageWindow(date(2026, 2, 1))


def read_staged_registries(sources):
    return (
        models.STG_WORLD_BANK_COUNTRIES.read(sources),
        models.STG_REST_COUNTRIES.read(sources),
        sources.read("country_code_crosswalk"),
    )


def test_latest_snapshot_is_selected_before_other_filters(spark):
    sources = make_sources(
        spark,
        rest_countries=[make_rest_country("AAA", 1), make_rest_country(None, 2)],
        world_bank_countries=[
            bank_country("AAA", 1),
            bank_country("AAA", 2, is_aggregate=None),
            bank_country("OLD", 2, is_aggregate=True),
        ],
    )
    assert models.STG_REST_COUNTRIES.read(sources).isEmpty()
    assert models.STG_WORLD_BANK_INDICATORS.read(sources).isEmpty()


def test_every_crosswalk_outcome(spark):
    rules = {
        "OLD": " NEW\t",
        "NIL": "",
        "LOST": "new",
        "SAME": "SAME",
        "RIVAL": "AAA",
        "GONE": "AAA",
    }
    inputs = read_staged_registries(
        make_sources(
            spark,
            rest_countries=[
                make_rest_country(code) for code in ("AAA", "NEW", "NIL", "SAME")
            ],
            world_bank_countries=[
                bank_country(code)
                for code in ("AAA", "OLD", "NIL", "LOST", "SAME", "RIVAL", "ODD")
            ],
            country_code_crosswalk=[
                (code, target, "why") for code, target in rules.items()
            ],
        )
    )
    countries = models.int_countries(*inputs)
    columns = ("world_bank_iso3", "country_key", "match_status", "has_crosswalk_rule")
    assert collect_sorted_rows(countries, *columns) == [
        (None, "NIL", models.REST_ONLY, False),
        ("AAA", "AAA", models.IN_BOTH, False),
        ("LOST", "LOST", models.BANK_ONLY, True),
        ("NIL", "NIL", models.BANK_ONLY, True),
        ("ODD", "ODD", models.BANK_ONLY, False),
        ("OLD", "NEW", models.IN_BOTH, True),
        ("RIVAL", "AAA", models.IN_BOTH, True),
        ("SAME", "SAME", models.IN_BOTH, True),
    ]
    assert collect_sorted_rows(checks.unmatched_bank_countries(countries)) == [
        ("ODD", "Bank ODD")
    ]
    assert dict(
        collect_sorted_rows(
            registries.evaluate_crosswalk_rules(*inputs), "world_bank_iso3", "outcome"
        )
    ) == {
        "OLD": "remap",
        "NIL": "no_equivalent",
        "LOST": "dangling",
        "SAME": "redundant",
        "RIVAL": "collision",
        "GONE": "unused",
    }


def test_attributes_are_coalesced_per_column_except_regions(spark):
    sources = make_sources(
        spark,
        rest_countries=[make_rest_country("AAA", latitude=1.0)],
        world_bank_countries=[
            bank_country(
                "AAA", capital_city="Port", region="Rim", latitude=5.0, longitude=6.0
            )
        ],
    )
    columns = (
        "country_name",
        "capital",
        "region",
        "world_bank_region",
        "latitude",
        "longitude",
    )
    countries = models.int_countries(*read_staged_registries(sources))
    assert collect_sorted_rows(countries, *columns) == [
        ("Rest AAA", "Port", None, "Rim", 1.0, 6.0)
    ]


def test_yearly_panel_is_complete_and_joins_indicators_on_world_bank_code(spark):
    rows = [
        make_indicator("OLD", "GDP", 2020, 1.0),
        make_indicator("OLD", "GDP", 2020, 2.0),
        make_indicator("OLD", "POP", 2020, 0.0),
        make_indicator("AAA", "UNLISTED", 2022, 5.0),
        make_indicator("NEW", "GDP", 2023, 9.0),
    ]
    sources = make_sources(spark, world_bank_indicators=rows)
    yearly = models.fct_country_indicators_yearly(
        models.int_countries(*read_staged_registries(sources)),
        models.STG_WORLD_BANK_INDICATORS.read(sources),
        IndicatorCatalog.read(sources.read("indicator_catalog")),
    )
    columns = (
        "country_key",
        "year",
        "gdp_usd",
        "gdp_per_capita_usd",
        "indicators_available",
    )
    assert collect_sorted_rows(yearly, *columns) == [
        ("AAA", 2020, None, None, 0),
        ("AAA", 2022, None, None, 0),
        ("NEW", 2020, 2.0, None, 2),
        ("NEW", 2022, None, None, 0),
    ]


def test_coverage_status_uses_rounded_percentage_within_reference_window(spark):
    non_null_counts = {2019: 0, 2020: 2249, 2024: 2248, 2025: 0, None: 0}
    rows = [
        (year, 1.0 if n < count else None)
        for year, count in non_null_counts.items()
        for n in range(2500)
    ]
    catalog = IndicatorCatalog([Indicator("GDP", "gdp_usd", min_coverage_pct=90.0)])
    coverage = models.dq_indicator_coverage(
        create_df(spark, "year int, gdp_usd double", rows), catalog, WINDOW
    )
    assert collect_sorted_rows(
        coverage, "year", "coverage_pct", "in_reference_window", "status"
    ) == [
        (None, 0.0, None, models.BELOW_MINIMUM),
        (2019, 0.0, False, models.OUTSIDE_WINDOW),
        (2020, 90.0, True, models.COVERED),
        (2024, 89.9, True, models.BELOW_MINIMUM),
        (2025, 0.0, False, models.OUTSIDE_WINDOW),
    ]
    assert collect_sorted_rows(checks.coverage_shortfalls(coverage)) == [
        ("GDP", 2024, 89.9, 90.0, 252)
    ]


def test_population_check_tolerates_up_to_25_percent_of_world_bank_value(spark):
    populations = {
        "edge": (125, 100),
        "over": (126, 100),
        "under": (74, 100),
        "unknown": (0, 100),
    }
    populations |= {"zero": (5, 0), "negative": (5, -1)}
    dim_country = create_df(
        spark,
        "country_key string, country_name string, population_current bigint",
        [(key, key, current) for key, (current, _) in populations.items()],
    )
    yearly = create_df(
        spark,
        "country_key string, year int, population double",
        [
            row
            for key, (_, latest) in populations.items()
            for row in ((key, 2019, 1.0), (key, 2020, float(latest)), (key, 2021, None))
        ],
    )
    mismatches = checks.population_mismatches(yearly, dim_country)
    assert collect_sorted_rows(mismatches, "country_key") == [
        ("over",),
        ("under",),
        ("zero",),
    ]


def test_indicator_range_boundaries(spark):
    schema = "country_key string, year int, " + ", ".join(
        f"{n} double" for n in checks.INDICATOR_RANGES
    )
    valid_values = {
        "inflation_pct": -100.0,
        "poverty_pct": 100.0,
        "life_expectancy_years": 10.0,
    }
    rows = [
        {"country_key": "sound", **valid_values},
        {"country_key": "no output", "gdp_usd": 0.0},
    ]
    out_of_range = checks.impossible_indicators(create_df(spark, schema, rows))
    assert collect_sorted_rows(out_of_range, "country_key") == [("no output",)]


@pytest.mark.parametrize(
    "extra",
    [
        Indicator(None, "other"),
        Indicator("GDP", "other"),
        Indicator("NEW", None),
        Indicator("NEW", "GDP_USD"),
        Indicator("NEW", "year"),
        Indicator("NEW", "a.b"),
    ],
)
def test_rejects_ambiguous_catalog(extra):
    with pytest.raises(ValueError):
        IndicatorCatalog([Indicator("GDP", "gdp_usd"), extra])


def test_adding_indicator_requires_only_a_catalog_entry(spark, lake):
    sources = make_sources(
        spark, world_bank_indicators=[make_indicator("AAA", "TREE", 2022, 31.0)]
    )
    replace_country_tables(sources, lake, WINDOW)
    with pytest.raises(ValueError, match="repeats"):
        add_indicator(sources, lake, Indicator("TREE", "population"), WINDOW)
    add_indicator(
        sources, lake, Indicator("TREE", "forest_pct", min_coverage_pct=60.0), WINDOW
    )

    yearly = lake.table(models.FCT_COUNTRY_INDICATORS_YEARLY).read()
    assert yearly.columns[2:4] == ["forest_pct", "gdp_usd"]
    assert collect_sorted_rows(yearly, "forest_pct", "indicators_expected") == [
        (None, 6),
        (31.0, 6),
    ]
    coverage = (
        lake.table(models.DQ_INDICATOR_COVERAGE).read().where("indicator_id = 'TREE'")
    )
    assert collect_sorted_rows(coverage, "coverage_pct", "status") == [
        (50.0, models.BELOW_MINIMUM)
    ]


def test_refresh_reports_changes_per_country_and_preserves_array_columns(spark, lake):
    replace_country_tables(make_sources(spark), lake, WINDOW)
    updated_sources = make_sources(
        spark,
        rest_countries=[
            make_rest_country("AAA", 3, languages=["x", None]),
            make_rest_country("BBB", 3),
        ],
        world_bank_countries=[bank_country("AAA", 3)],
    )
    assert collect_sorted_rows(refresh_countries(updated_sources, lake, WINDOW)) == [
        ("AAA", "kept", 1, 1, 2, 2),
        ("BBB", "added", 0, 1, 0, 0),
        ("NEW", "removed", 1, 0, 2, 0),
    ]
    assert collect_sorted_rows(lake.table(models.DIM_COUNTRY).read(), "languages") == [
        (None,),
        (["x", None],),
    ]


def test_nowcast_extrapolates_from_last_five_values(spark):
    trend_rows = [
        make_indicator("AAA", "GDP", year, 1e12 + year)
        for year in (2016, 2018, 2019, 2021, 2024)
    ]
    ignored_rows = [
        make_indicator("AAA", "GDP", 2010, 0.0),
        make_indicator("AAA", "POP", 2020, 1.0),
    ]
    sources = make_sources(spark, world_bank_indicators=[*trend_rows, *ignored_rows])
    catalog = IndicatorCatalog.read(sources.read("indicator_catalog"))
    nowcast = indicators.trend_nowcast(
        models.STG_WORLD_BANK_INDICATORS.read(sources), catalog, 2026
    )
    assert collect_sorted_rows(nowcast, "year", "points_used", "estimate") == [
        (year, 5, pytest.approx(1e12 + year, abs=0.01, rel=0)) for year in (2025, 2026)
    ]
