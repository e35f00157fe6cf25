"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when

from tests.datasets import (
    day,
    make_rest_country,
    make_sources,
    collect_sorted_rows,
    write_rows,
)
from tierforge.countries.models import STG_REST_COUNTRIES, STG_WORLD_BANK_INDICATORS
from tierforge.countries.queries import coverage_report
from tierforge.functions.dates import seconds_past_hour
from tierforge.operators import joins, reconcile
from tierforge.operators.incremental import merge_upsert
from tierforge.operators.panel import column_coverage
from tierforge.operators.similarity import find_similar_texts
from tierforge.quality.checks import required
from tierforge.quality.report import quality_report
from tierforge.session import materialize
from tierforge.sources import Sources
from tierforge.sources.days import DayRange
from tierforge.sources.raw import write_partitioned
from tierforge.weather import models
from tierforge.weather.queries import weather_report


def get_executed_plan(df, run=False) -> str:
    if run:
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def nothing_is_small(settings):
    """Disable auto-broadcast and lower AQE thresholds so small inputs are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    return spark.range(0, 30_000, 1, 4).select(
        key.alias("key"), md5(F.bin("id")).alias("load")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_uses_skew_join_with_aggregated_dimension(
    hot, nothing_is_small, how
):
    dimension = hot.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(
        hot.join(dimension, "key", how), run=True
    )
    assert "skew=true" in get_executed_plan(
        joins.join_dimension(hot, dimension, ["key"], how), run=True
    )


def test_reconcile_sources_handles_skew_on_either_side(hot, nothing_is_small):
    distinct_keys = hot.select("key").distinct()
    for left, right in ((hot, distinct_keys), (distinct_keys, hot)):
        reconciled = reconcile.reconcile_sources(left, right, "key")
        assert get_executed_plan(reconciled, run=True).count("skew=true") == 2


def test_staging_handles_skewed_country_key(spark, hot, nothing_is_small):
    sources = make_sources(spark)
    template = sources.read("world_bank_indicators")
    skewed_df = hot.toDF("country_iso3", "country_name").withColumn(
        "dt", lit("2026-01-01")
    )
    staged = STG_WORLD_BANK_INDICATORS.read(
        sources.using(world_bank_indicators=skewed_df.to(template.schema))
    )
    assert "skew=true" in get_executed_plan(staged, run=True)


def test_not_null_join_key_filters_are_pushed_down(spark, small_dir):
    sources = Sources(spark, small_dir)
    matched = joins.semi_join(
        sources.read("weather_hourly"),
        make_sources(spark).read("weather_locations"),
        ["city"],
    )
    assert "IsNotNull(city)" in get_executed_plan(matched)
    assert "IsNotNull(country_iso3)" in get_executed_plan(
        STG_WORLD_BANK_INDICATORS.read(sources)
    )


def test_broadcast_if_small_respects_size_limit(hot, nothing_is_small):
    lookup = materialize(hot, "lookup")
    for limit, should_broadcast in ((10**8, True), (10**3, False)):
        joined = hot.join(joins.broadcast_if_small(lookup, limit), "key")
        assert ("Broadcast" in get_executed_plan(joined)) == should_broadcast


def test_exploded_signatures_are_not_broadcast(hot):
    names = materialize(hot.limit(10), "names")
    assert "Broadcast" not in get_executed_plan(
        find_similar_texts(names.select("key"), names.select("load"), 2)
    )


def test_dedup_partially_aggregates_before_single_shuffle(spark, small_dir):
    deduplicated = models.deduplicate_readings(
        models.STG_WEATHER_HOURLY.read(Sources(spark, small_dir))
    )
    post_shuffle, pre_shuffle = get_executed_plan(deduplicated).split("Exchange")
    assert "partial_max" in pre_shuffle and "Window" not in post_shuffle
    keys_only_plan = get_executed_plan(deduplicated.select("city", "observed_at"))
    assert (
        "Sort" not in keys_only_plan
        and "struct<city:string,observed_at:timestamp_ntz>" in keys_only_plan
    )


def test_dedup_by_day_partially_aggregates_and_colocates_each_city_day(
    spark, small_dir, settings
):
    settings(
        {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.enabled": "false"}
    )
    staged = models.STG_WEATHER_HOURLY.read(Sources(spark, small_dir))
    hourly = models.deduplicate_readings_by_day(staged)
    assert "partial_max" in get_executed_plan(hourly).split("Exchange")[1]
    on_the_hour = hourly.where(seconds_past_hour(col("observed_at")) == 0)
    key_partitions = collect_sorted_rows(
        on_the_hour.select(*models.DAILY_KEY, spark_partition_id())
    )
    assert (
        len(set(key_partitions))
        == len({row[:2] for row in key_partitions})
        < len(key_partitions) / 10
    )


def test_merge_upsert_uses_single_shuffle(spark):
    target, batch = (
        spark.range(0, end, 1, 2).withColumn("x", lit(end)) for end in (9, 3)
    )
    assert get_executed_plan(merge_upsert(target, batch, ["id"])).count("Exchange") == 1


def test_date_range_prunes_partitions_of_pinned_source(spark, tmp_path):
    sources = Sources(spark, str(tmp_path))
    raw = make_sources(spark).read("weather_hourly")
    write_partitioned(raw, sources.location("weather_hourly"), "dt")
    filtered = sources.pinned("weather_hourly").read("weather_hourly", DayRange(day(2)))
    assert re.search(
        r"PartitionFilters: \[[^]]*dt#\d+ >= 2026-01-02", get_executed_plan(filtered)
    )


def test_staging_reads_only_latest_non_empty_snapshot(spark, tmp_path):
    sources = Sources(spark, names={"rest_countries": str(tmp_path)})
    for day_number, codes in {1: ["OLD"], 2: ["NEW"], 3: []}.items():
        rows = [make_rest_country(code, day_number) for code in codes]
        write_rows(
            tmp_path / f"dt={day(day_number)}" / "part.parquet", "rest_countries", rows
        )
    staged = STG_REST_COUNTRIES.read(sources)
    view = spark.sql(STG_REST_COUNTRIES.view_sql(sources))
    assert (
        collect_sorted_rows(staged, "alpha_3")
        == collect_sorted_rows(view, "alpha_3")
        == [("NEW",)]
    )
    assert len(staged.inputFiles()) == 1 and "Subquery" not in get_executed_plan(staged)
    assert re.search(r"PartitionFilters: \[[^]]*= Subquery", get_executed_plan(view))


def test_coverage_and_not_null_checks_scan_table_once(spark, small_dir):
    raw = Sources(spark, small_dir).read("weather_hourly")
    coverage = column_coverage(raw, ["dt"], ["city", "latitude", "longitude"])
    assert get_executed_plan(coverage).count("FileScan") == 1
    report_plan = get_executed_plan(
        quality_report(required("raw", "city", "observed_at"), {"raw": raw})
    )
    assert (
        report_plan.count("FileScan") == 1
        and "Or(IsNull(city),IsNull(observed_at))" in report_plan
    )


@pytest.mark.parametrize("query", [weather_report, coverage_report])
def test_models_avoid_cross_joins_and_python_udfs(
    spark, small_dir, nothing_is_small, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", get_executed_plan(query(spark, small_dir))
    )
