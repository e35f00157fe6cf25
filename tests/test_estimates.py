"""Tests that sketch estimates match the exact results within their error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.comparison import connect
from tests.datasets import create_df, collect_sorted_rows
from tierforge.countries.duckdb_sql import COUNTRY_MODELS
from tierforge.countries.queries import approx_indicator_quantiles
from tierforge.operators import sketches
from tierforge.plans.queries import approx_source_profile
from tierforge.weather.duckdb_sql import deduplicate_sql
from tierforge.weather.queries import approx_reading_growth, approx_weather_quantiles


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_quantiles(estimated, groups, probabilities):
    values_by_group = {(key1, key2): np.array(values) for key1, key2, values in groups}
    rows = estimated.collect()
    assert sorted(row[:2] for row in rows) == sorted(values_by_group) and rows
    for key1, key2, count, *estimates in rows:
        values = values_by_group[key1, key2]
        assert count == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates, strict=True):
            assert estimate in values
            assert np.mean(values < estimate) <= probability + 0.01
            assert np.mean(values <= estimate) >= probability - 0.01


def test_column_profiles(spark, damaged_dir):
    rows = approx_source_profile(spark, damaged_dir).collect()
    connection = connect(damaged_dir)
    assert len(rows) == 21
    for table, column, *metrics in rows:
        counts_sql = (
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        )
        total, non_null, distinct = connection.sql(counts_sql).fetchall()[0]
        assert metrics == [total, total - non_null, approx_count(distinct)]


def test_reading_growth(spark, damaged_dir):
    key_count_sql = "count(DISTINCT row(city, observed_at)) FILTER (city NOTNULL AND observed_at NOTNULL)"
    exact = connect(damaged_dir).sql(
        f"""SELECT dt, count(*), {key_count_sql}, (SELECT {key_count_sql} FROM weather_hourly e WHERE e.dt <= w.dt)
            FROM weather_hourly w GROUP BY dt ORDER BY dt"""
    )
    assert sorted(map(tuple, approx_reading_growth(spark, damaged_dir).collect())) == [
        (dt, num_rows, approx_count(daily_keys), approx_count(cumulative_keys))
        for dt, num_rows, daily_keys, cumulative_keys in exact.fetchall()
    ]


def test_weather_quantiles(spark, damaged_dir):
    groups = connect(damaged_dir).sql(f"""SELECT city, measure, list(value)
            FROM (UNPIVOT ({deduplicate_sql("weather_hourly")})
                  ON temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m
                  INTO NAME measure VALUE value)
            WHERE city NOTNULL GROUP BY ALL""")
    estimated = approx_weather_quantiles(spark, damaged_dir)
    assert_quantiles(estimated, groups.fetchall(), (0.05, 0.5, 0.95))


def test_indicator_quantiles(spark, damaged_dir):
    groups = connect(damaged_dir).sql(
        f"WITH {COUNTRY_MODELS} SELECT indicator_id, year, list(value) FROM published GROUP BY ALL"
    )
    estimated = approx_indicator_quantiles(spark, damaged_dir)
    assert_quantiles(estimated, groups.fetchall(), (0.1, 0.5, 0.9))


def test_sketches_include_empty_strings_and_exclude_nulls(spark):
    rows = [
        ("1", "", 0.0, None),
        ("1", "", -0.0, None),
        ("2", None, 1.0, None),
        ("3", " ", 0.0, None),
    ]
    df = create_df(spark, "dt string, name string, x double, never double", rows)
    assert collect_sorted_rows(sketches.profile_columns(df.drop("dt"))) == [
        ("name", 4, 1, 2),
        ("never", 4, 4, 0),
        ("x", 4, 0, 2),
    ]
    growth = sketches.distinct_growth(df, "dt", ["name", "x"])
    assert collect_sorted_rows(growth) == [
        ("1", 2, 1, 1),
        ("2", 1, 0, 1),
        ("3", 1, 1, 2),
    ]
    medians = sketches.quantile_summary(df, ["name"], ["x", "never"], {"median": 0.5})
    assert collect_sorted_rows(medians) == [
        (None, "x", 1, 1.0),
        ("", "x", 2, 0.0),
        (" ", "x", 1, 0.0),
    ]


def test_quantiles_stay_within_bounds_across_group_sizes_and_sketch_merges(spark):
    sizes = [*range(1, 130), 499, 501, 999, 1001, 2500, 200_000]
    value_col = explode(sequence(lit(1), "size")).alias("x")
    df = create_df(spark, "size int", [(size,) for size in sizes]).select(
        "size", value_col
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.95}
    estimated = sketches.quantile_summary(
        df.repartition(150, "x"), ["size"], ["x"], probabilities
    )
    groups = [(size, "x", range(1, size + 1)) for size in sizes]
    assert_quantiles(estimated, groups, probabilities.values())
