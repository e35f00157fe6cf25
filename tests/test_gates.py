"""Tests for data quality checks, quality gates, source freshness, publishing and the CLI."""

import os
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests import datasets
from tests.datasets import (
    make_timestamp,
    day,
    create_df,
    make_reading,
    make_rest_country,
    make_sources,
    collect_sorted_rows,
    make_day_readings,
)
from tierforge import cli
from tierforge.countries.catalog import CoverageWindow
from tierforge.operators.incremental import LoadWindow, merge_into
from tierforge.plans import (
    Gate,
    build_domains,
    build_summary,
    build_weather,
    check_history,
    refresh_weather,
)
from tierforge.quality import (
    AcceptedValues,
    Assertion,
    NotNull,
    Relationships,
    Unique,
    quality_report,
)
from tierforge.quality.freshness import source_freshness
from tierforge.sources import Lake
from tierforge.sources.catalog import LayerCatalog
from tierforge.sources.lake import TableSpec
from tierforge.weather.models import FCT_WEATHER_DAILY, INT_WEATHER_HOURLY


def test_quality_report_counts_failures_for_each_check_type(spark):
    values = ["a", "b", "b", "b", "B", "", None, None]
    tables = {
        "child": create_df(
            spark, "x string, n int", [(value, n) for n, value in enumerate(values)]
        ),
        "parent": create_df(spark, "id string", [("a",), ("a",), (None,)]),
    }
    checks = [
        NotNull("child", "x"),
        NotNull("child", "n"),
        NotNull("parent", "id", where="id != 'a'"),
        Unique("child", "x", severity="warn"),
        AcceptedValues("child", "x", ["a"]),
        Relationships("child", "x", parent="parent", parent_column="id"),
        Assertion("child", "late", lambda df: df.where("n > 5")),
    ]
    assert collect_sorted_rows(quality_report(checks, tables)) == [
        ("child", "accepted_values", "x", 3, "error"),
        ("child", "late", "", 2, "error"),
        ("child", "not_null", "n", 0, "pass"),
        ("child", "not_null", "x", 2, "error"),
        ("child", "relationships", "x", 5, "error"),
        ("child", "unique", "x", 1, "warn"),
        ("parent", "not_null", "id", 0, "pass"),
    ]
    with pytest.raises(ValueError):
        Unique("child", "x", severity="fatal")


def test_freshness_thresholds_are_exclusive_and_empty_source_fails(spark):
    now = make_timestamp(10)
    ages = {"ahead": -1, "edge": 24, "late": 24.5, "last chance": 48, "dead": 48.5}
    schema = "ingested_at timestamp_ntz"
    tables = {
        n: create_df(spark, schema, [(now - timedelta(hours=h),), (make_timestamp(1),)])
        for n, h in ages.items()
    }
    report_df = source_freshness({**tables, "empty": create_df(spark, schema, [])}, now)
    assert collect_sorted_rows(report_df, "age_seconds", "status") == [
        (None, "error"),
        *zip(
            (hours * 3600 for hours in ages.values()),
            ["pass", "pass", "warn", "warn", "error"],
        ),
    ]


def test_errors_block_only_their_domain_and_warnings_do_not_block(spark, lake):
    sources = make_sources(
        spark,
        weather_hourly=make_day_readings("A", 1, temperature_2m=-999.0),
        rest_countries=[
            make_rest_country("AAA", population=500),
            make_rest_country("NEW"),
        ],
    )
    results = build_domains(
        sources, lake, coverage_window=CoverageWindow(date(2026, 2, 1))
    )
    assert [result.succeeded for result in results] == [False, True]
    assert collect_sorted_rows(build_summary(spark, results)) == [
        ("countries", "bronze", "pass", 19, 0, 0),
        ("countries", "gold", "warn", 13, 1, 9),
        ("countries", "silver", "pass", 15, 0, 2),
        ("weather", "bronze", "pass", 7, 0, 0),
        ("weather", "gold", "skipped", 0, 0, 0),
        ("weather", "silver", "error", 11, 1, 24),
    ]
    assert not Path(lake.table(FCT_WEATHER_DAILY).path).exists()
    history_df = check_history(lake)
    assert history_df.count() == 65
    assert collect_sorted_rows(
        history_df.where("failures > 0"), "domain", "layer", "check_name", "failures"
    ) == [
        ("countries", "gold", "population_consistent", 1),
        ("weather", "silver", "weather_ranges", 24),
    ]


def test_gate_supports_warn_only_layers_and_custom_assertions(spark, lake):
    sources = make_sources(
        spark, weather_hourly=[*make_day_readings("A", 1), make_reading("A", None)]
    )
    wind_check = Assertion(
        "fct_weather_daily", "calm", lambda df: df.where("wind_speed_max_kmh > 1")
    )
    result = build_weather(
        sources,
        lake,
        gate=Gate(warn_only=["bronze"], extra_checks={"gold": [wind_check]}),
    )
    assert result.describe().splitlines() == [
        "weather bronze: warn",
        "  warn: not_null on weather_hourly.observed_at (1)",
        "weather silver: pass",
        "weather gold: error",
        "  error: calm on fct_weather_daily (1)",
    ]


def test_invalid_historical_row_blocks_build_unless_checks_are_scoped_to_load_window(
    spark, lake
):
    sources = make_sources(
        spark,
        weather_hourly=[
            make_reading(None, make_timestamp(1)),
            *make_day_readings("A", 9),
        ],
    )
    refresh_weather(sources, lake)
    assert not build_weather(sources, lake, LoadWindow(day(9))).succeeded
    assert build_weather(
        sources, lake, LoadWindow(day(9)), check_all_days=False
    ).succeeded
    assert not build_weather(
        sources, lake, LoadWindow(day(1)), check_all_days=False
    ).succeeded


def test_catalog_table_reflects_changes_only_after_republishing(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), {"gold": str(tmp_path / "gold's own")})
    catalog = LayerCatalog(lake, "follow_")
    table = lake.table(TableSpec("gold", "facts", "day"))
    schema = "key string, day date, x int"

    def publish_and_read():
        return collect_sorted_rows(
            spark.table(catalog.publish_to_layer(table, "gold", "facts")), "day", "x"
        )

    table.replace(create_df(spark, schema, [("a", day(1), 1), ("a", day(2), 2)]))
    assert publish_and_read() == publish_and_read() == [(day(1), 1), (day(2), 2)]
    assert spark.catalog.getDatabase("follow_gold").locationUri.endswith("gold's%20own")

    merge_into(
        table,
        create_df(spark, schema, [("a", day(2), 5), ("a", day(3), 6)]),
        ["key", "day"],
    )
    assert spark.table("follow_gold.facts").count() == 2
    assert publish_and_read() == [(day(1), 1), (day(2), 5), (day(3), 6)]

    old_files = table.read().inputFiles()
    table.replace(create_df(spark, schema, [("a", day(3), 7)]))
    assert publish_and_read() == [(day(3), 7)]
    table.replace(create_df(spark, "day date, x string", [(day(4), "wider")]))
    assert publish_and_read() == [(day(4), "wider")]
    assert len(list(Path(table.path).rglob("*.parquet"))) > len(old_files) == 3


def test_model_without_layer_is_published_to_default_schema(spark, lake, tmp_path):
    catalog = LayerCatalog(lake, "unused_")
    table = lake.table(TableSpec("silver", "numbers")).replace(spark.range(3))
    catalog.publish_to_layer(table, None, "loose_numbers")
    assert spark.table("default.loose_numbers").count() == 3

    spark.range(1).write.option("path", str(tmp_path / "foreign")).saveAsTable(
        "foreign_numbers"
    )
    with pytest.raises(ValueError, match="not published by this library"):
        catalog.publish_to_layer(table, None, "foreign_numbers")


def test_cli_builds_checks_and_publishes_valid_data(spark, tmp_path, capsys):
    raw, target = map(
        os.path.relpath, (datasets.write_inputs(tmp_path / "raw"), tmp_path / "lake")
    )
    build_args = [
        "build",
        "--sources",
        raw,
        "--target",
        target,
        "--run-date",
        "2026-02-01",
    ]
    assert cli.main([*build_args, "--publish", "cli_"], spark) == 0
    assert capsys.readouterr().out.count(": pass") == 6
    table_types = [
        table.tableType
        for table in spark.catalog.listTables("cli_silver")
        if not table.isTemporary
    ]
    assert sorted(table_types) == ["EXTERNAL"] * 5 + ["VIEW"] * 5
    query = "SELECT region FROM cli_gold.fct_weather_daily NATURAL JOIN cli_silver.stg_locations"
    assert collect_sorted_rows(spark.sql(query)) == [
        ("Norte",),
        ("Norte",),
        ("Sul",),
        ("Sul",),
    ]


def test_cli_reports_failures_in_exit_code(spark, lake, tmp_path):
    source_args = [
        "--sources",
        datasets.write_inputs(
            tmp_path, weather_hourly=[make_reading(None, make_timestamp(1))]
        ),
    ]
    build_args = ["build", *source_args, "--target", lake.root, "--domain", "weather"]
    assert cli.main([*build_args, "--publish", "failed_"], spark) == 1
    assert not lake.table(INT_WEATHER_HOURLY).exists()
    assert not spark.catalog.databaseExists("failed_silver")
    assert (
        cli.main(["freshness", *source_args, "--as-of", "2026-01-03T00:00"], spark) == 0
    )
    assert (
        cli.main(["freshness", *source_args, "--as-of", "2026-01-04T00:00"], spark) == 1
    )

    output = str(tmp_path / "nulls")
    assert (
        cli.main(["query", "check_not_null", *source_args, "--output", output], spark)
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output), "null_column") == [("city",)]


def test_cli_rejects_invalid_input_and_lists_unused_paths(
    spark, lake, tmp_path, capsys
):
    args = ["--sources", datasets.write_inputs(tmp_path), "--target", lake.root]
    (tmp_path / "twice.csv").write_text("weather_code,description\n1,Fair\n1,Wet\n")
    assert (
        cli.main(["lookups", *args, "--source", "weather_codes=twice.csv"], spark) == 2
    )
    assert "weather_codes.weather_code fails unique" in capsys.readouterr().err

    assert (
        cli.main(["lookups", *args], spark) == cli.main(["lookups", *args], spark) == 0
    )
    capsys.readouterr()
    assert cli.main(["unused", "--target", lake.root], spark) == 0
    unused_paths = capsys.readouterr().out.split()
    assert len(unused_paths) == 6 and all("00000001" in path for path in unused_paths)
