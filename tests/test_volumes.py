"""Shuffle volume and per-task input size of the weather jobs. All readings are synthetic."""

import uuid
from collections.abc import Callable
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    floor,
    lit,
    make_dt_interval,
    nullif,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.datasets import (
    make_timestamp,
    day,
    create_df,
    location,
    make_reading,
    make_sources,
    collect_sorted_rows,
    write_inputs,
)
from tierforge import session
from tierforge.countries.models import STG_WORLD_BANK_INDICATORS
from tierforge.functions.dates import utc_timestamp
from tierforge.learning.queries import weather_feed_fault_model
from tierforge.operators import incremental
from tierforge.operators.latest import dedup_latest, dedup_latest_by_day
from tierforge.plans import StoredLake, repair, weather
from tierforge.plans import queries as builds
from tierforge.plans.publish import Published, data_dictionary
from tierforge.sources import Sources
from tierforge.sources.catalog import LayerCatalog
from tierforge.streaming import Pace, monitors
from tierforge.streaming import weather as streams
from tierforge.weather import models, queries

CITIES, DAYS = 30, 6
READING_COUNT = CITIES * DAYS * 24
COUNTRIES, YEARS = 600, 20


@pytest.fixture
def sources(spark, tmp_path):
    """Return sources with complete days of valid readings, each ingested the following day."""
    row_id, hours_per_city = col("id"), DAYS * 24
    observed_at = utc_timestamp(make_timestamp(1)) + make_dt_interval(
        hours=(row_id % hours_per_city).cast("int")
    )
    measures = (
        "temperature_2m",
        "relative_humidity_2m",
        "precipitation",
        "wind_speed_10m",
    )
    columns = {
        "city": floor(row_id / hours_per_city).cast("string"),
        "latitude": lit(-10.0),
        "longitude": lit(-50.0),
        "observed_at": observed_at,
        **{name: pmod(F.hash(row_id, lit(name)), 400) / 10 for name in measures},
        "weather_code": lit(1).cast("long"),
        "ingested_at": date_add(observed_at.cast("date"), 1).cast("timestamp_ntz"),
        "dt": observed_at.cast("date").cast("string"),
    }
    path = str(tmp_path / "raw")
    spark.range(0, READING_COUNT, 1, CITIES).withColumns(columns).drop(
        "id"
    ).write.parquet(path)
    return Sources(spark, write_inputs(tmp_path / "inputs")).using(weather_hourly=path)


@pytest.fixture
def no_table_is_small(monkeypatch):
    monkeypatch.setattr(incremental, "_WORTH_SPLITTING_BYTES", 0, raising=False)


def filter_weather_source(sources, condition: str):
    return sources.using(weather_hourly=sources.read("weather_hourly").where(condition))


def assert_all_readings_stored(lake, sources):
    expected_df = models.deduplicate_readings(models.STG_WEATHER_HOURLY.read(sources))
    stored_df = lake.table(models.INT_WEATHER_HOURLY).read()
    assert collect_sorted_rows(stored_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def run_in_job_group(spark, action: Callable[[], object]) -> str:
    """Run ``action`` in a new Spark job group and return the group ID."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return group_id


def count_shuffle_records(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records its jobs write."""
    return count_group_shuffle_records(spark, run_in_job_group(spark, action))


def count_group_shuffle_records(spark, group_id: str) -> int:
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    assert stage_ids
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def test_fault_model_avoids_shuffling_a_row_per_measure_and_hour(spark, sources):
    shuffle_records = count_shuffle_records(
        spark, lambda: weather_feed_fault_model(spark, sources).collect()
    )
    assert shuffle_records < 3 * READING_COUNT


def test_dedup_latest_by_day_matches_dedup_latest(spark):
    timestamps = [
        None,
        make_timestamp(1),
        make_timestamp(1, 0.5),
        make_timestamp(1, 23),
        make_timestamp(1, 23.5),
        make_timestamp(2),
    ]
    versions = [
        (None, None),
        (make_timestamp(3), None),
        (make_timestamp(3), 1.0),
        (make_timestamp(3), 1.0),
        (make_timestamp(4), None),
    ]
    rows = [
        (key, timestamp, *version)
        for version_count, key in enumerate([None, *"abcd"], 1)
        for timestamp in timestamps
        for version in versions[:version_count]
    ]
    df = create_df(
        spark, "key string, at timestamp_ntz, ingested_at timestamp_ntz, x double", rows
    )
    assert collect_sorted_rows(
        dedup_latest_by_day(df, ["key"], "at")
    ) == collect_sorted_rows(dedup_latest(df, ["key", "at"]))


def test_repair_shuffles_only_changed_city_days(
    spark, sources, lake, no_table_is_small
):
    weather.refresh_weather(
        filter_weather_source(sources, "city != '3' OR hour(observed_at) < 20"), lake
    )
    assert (
        count_shuffle_records(
            spark, lambda: repair.repair_weather(sources, lake).collect()
        )
        < READING_COUNT
    )
    assert_all_readings_stored(lake, sources)


def test_repair_detects_value_shifted_to_adjacent_column(spark, lake):
    old_row = make_reading(
        None, make_timestamp(1), precipitation=None, wind_speed_10m=5.0
    )
    new_row = make_reading(
        None, make_timestamp(1), precipitation=5.0, wind_speed_10m=None
    )
    weather.refresh_weather(make_sources(spark, weather_hourly=[old_row]), lake)
    report_df = repair.repair_weather(
        make_sources(spark, weather_hourly=[old_row, new_row]), lake
    )
    assert collect_sorted_rows(report_df, "observed_date", "hourly_replaced") == [
        (day(1), 1)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_split_merge_preserves_null_keys_and_new_columns(
    spark, lake, monkeypatch, no_table_is_small, broadcast_bytes
):
    monkeypatch.setattr(incremental, "_BROADCAST_GROUP_BYTES", broadcast_bytes)
    schema = "city string, observed_at timestamp_ntz, observed_date date, x int"
    old_rows = [
        (city, make_timestamp(1, hour), day(1), 1)
        for city in (None, "A")
        for hour in (0, 1)
    ]
    new_rows = [
        (None, make_timestamp(1, 1), day(1), 2, 9),
        ("B", make_timestamp(1), day(1), 2, 9),
    ]
    table = lake.table(models.INT_WEATHER_HOURLY).replace(
        create_df(spark, schema, old_rows)
    )
    incremental.merge_into(
        table, create_df(spark, f"{schema}, y int", new_rows), models.READING_KEY
    )
    padded_rows = [(*row, None) for row in old_rows]
    assert collect_sorted_rows(table.read()) == [
        padded_rows[0],
        new_rows[0],
        *padded_rows[2:],
        new_rows[1],
    ]


def count_late_data_shuffle_records(sources, lake, landing_dir, job) -> int:
    """Stream all but one city's evenings, then that city in full; count the second run's shuffle records."""
    landing_sources = sources.using(weather_hourly=str(landing_dir))
    for batch_filter in ("city != '3' OR hour(observed_at) < 20", "city = '3'"):
        sources.read("weather_hourly").where(batch_filter).write.mode("append").parquet(
            str(landing_dir)
        )
        stream = job(landing_sources, lake, Pace())
        stream.awaitTermination()
    return count_group_shuffle_records(lake.spark, stream.runId)


def test_late_batch_updates_daily_table_without_shuffling_stored_readings(
    sources, lake, tmp_path, no_table_is_small
):
    lake = replace(lake, buckets=1)
    shuffle_records = count_late_data_shuffle_records(
        sources, lake, tmp_path / "landing", streams.update_daily
    )
    assert shuffle_records < READING_COUNT / 2
    daily_df = lake.table(models.FCT_WEATHER_DAILY).read()
    assert collect_sorted_rows(daily_df, "hours_observed") == [(24,)] * CITIES * DAYS


def test_late_batch_is_upserted_without_shuffling_stored_readings(
    sources, lake, tmp_path, no_table_is_small
):
    lake = replace(lake, buckets=1)
    shuffle_records = count_late_data_shuffle_records(
        sources, lake, tmp_path / "landing", streams.update_hourly
    )
    assert shuffle_records < READING_COUNT / 2
    assert_all_readings_stored(lake, sources)


@pytest.mark.parametrize("bytes_per_task", [16 << 10, 4 << 20])
def test_full_refresh_shuffles_at_daily_grain(
    spark, sources, lake, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(
        "tierforge.sources.tables._GATHERED_BYTES", bytes_per_task, raising=False
    )
    window = incremental.LoadWindow(full_refresh=True)
    shuffle_records = count_shuffle_records(
        spark, lambda: weather.refresh_weather(sources, lake, window)
    )
    assert shuffle_records < READING_COUNT / 4
    assert_all_readings_stored(lake, sources)


def test_window_reload_shuffles_only_incoming_rows(
    spark, sources, lake, no_table_is_small
):
    lake, window = replace(lake, buckets=1), incremental.LoadWindow(day(1), day(DAYS))
    weather.load_hourly(sources, lake)
    reload_sources = filter_weather_source(sources, "city = '3'")
    assert (
        count_shuffle_records(
            spark, lambda: weather.load_hourly(reload_sources, lake, window)
        )
        < READING_COUNT / 4
    )
    assert_all_readings_stored(lake, sources)


def test_scheduled_run_with_late_readings_does_not_shuffle_old_partitions(
    spark, sources, lake, no_table_is_small
):
    lake, last_day = replace(lake, buckets=1), day(DAYS)
    partition_date = when(col("city") == "3", str(last_day)).otherwise(col("dt"))
    sources = sources.using(
        weather_hourly=sources.read("weather_hourly").withColumn("dt", partition_date)
    )
    weather.refresh_weather(filter_weather_source(sources, f"dt < '{last_day}'"), lake)
    shuffle_records = count_shuffle_records(
        spark, lambda: weather.run_weather_days(sources, lake, last_day)
    )
    assert shuffle_records < READING_COUNT / 2
    assert_all_readings_stored(lake, sources)


@pytest.fixture
def a_file_is_a_split(monkeypatch):
    monkeypatch.setattr(session, "SPLIT_BYTES", 8 << 10, raising=False)


def max_tasks_per_stage(spark, group_id: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


@pytest.mark.parametrize(
    "query",
    [
        queries.incremental_drift_audit,
        queries.weather_backfill_plan,
        queries.fct_weather_daily,
        queries.weather_measure_coverage,
        queries.weather_report,
        queries.weather_spells,
    ],
)
def test_task_count_scales_with_input_size(spark, sources, a_file_is_a_split, query):
    conf_before = spark.conf.getAll
    assert (
        max_tasks_per_stage(
            spark, run_in_job_group(spark, query(spark, sources).collect)
        )
        >= CITIES
    )
    assert spark.conf.getAll == conf_before


def test_city_activity_reads_large_batch_in_small_splits(
    spark, sources, lake, a_file_is_a_split
):
    stream = monitors.track_city_activity(sources, lake)
    stream.awaitTermination()
    assert max_tasks_per_stage(spark, stream.runId) >= CITIES
    assert (
        collect_sorted_rows(monitors.grade_city_freshness(lake), "rows_seen")
        == [(DAYS * 24,)] * CITIES
    )


def test_fault_counts_read_large_batch_in_small_splits(
    spark, sources, lake, a_file_is_a_split
):
    stream = monitors.count_faults(sources, lake)
    stream.awaitTermination()
    assert max_tasks_per_stage(spark, stream.runId) >= CITIES
    counts_df = lake.table(monitors.FAULTS_PER_HOUR).read()
    assert collect_sorted_rows(counts_df, "row_count") == [(CITIES * 24,)] * DAYS


def test_relabel_does_not_shuffle_stored_readings(spark, sources, lake):
    hourly, _ = weather.refresh_weather(sources, lake)
    codes_df = repair.apply_code_edits(sources.read("weather_codes"), {1: "Clear"})
    shuffle_records = count_shuffle_records(
        spark, lambda: repair.relabel_weather(lake, codes_df).collect()
    )
    assert shuffle_records < READING_COUNT / 10
    assert (
        collect_sorted_rows(hourly.read(), "weather_description")
        == [("Clear",)] * READING_COUNT
    )


def test_data_dictionary_does_not_shuffle_individual_readings(spark, sources):
    def build_dictionary():
        return builds.lake_data_dictionary(spark, sources, "lean_described_").collect()

    assert count_shuffle_records(spark, build_dictionary) < READING_COUNT / 2


def test_load_and_audit_do_not_shuffle_individual_readings(spark, sources, lake):
    def load_and_audit():
        weather.refresh_weather(sources, lake)
        assert StoredLake(lake, day(1), day(DAYS)).audit().succeeded

    assert count_shuffle_records(spark, load_and_audit) < READING_COUNT / 2


def test_publish_does_not_shuffle_individual_readings(spark, sources):
    def publish():
        published_df = builds.publish_layers(spark, sources, "lean_published_")
        assert (
            dict(collect_sorted_rows(published_df, "table_name", "row_count"))[
                "int_weather_hourly"
            ]
            == READING_COUNT
        )

    assert count_shuffle_records(spark, publish) < READING_COUNT / 2


def test_quarantine_load_shuffles_at_daily_grain(spark, sources):
    location_sources = make_sources(
        spark, weather_locations=[location(str(city)) for city in range(CITIES)]
    )
    sources = sources.using(
        weather_locations=location_sources.read("weather_locations")
    )

    def load():
        summary_df = builds.weather_quarantine_load(spark, sources)
        assert (
            collect_sorted_rows(summary_df, "outcome", "row_count")
            == [("loaded", CITIES * 24)] * DAYS
        )

    assert count_shuffle_records(spark, load) < READING_COUNT / 4


def test_backfill_shuffles_individual_readings_only_once(spark, sources, lake):
    weather.load_hourly(filter_weather_source(sources, f"dt = '{day(1)}'"), lake)
    window = incremental.LoadWindow(day(2), day(DAYS))
    assert (
        count_shuffle_records(spark, lambda: weather.load_hourly(sources, lake, window))
        < READING_COUNT
    )
    assert_all_readings_stored(lake, sources)


def test_stream_shuffles_new_partitions_at_daily_grain(
    spark, sources, lake, tmp_path, no_table_is_small
):
    landing_dir = str(tmp_path / "landing")
    for batch_filter in (
        f"dt = '{day(1)}' AND city != '3'",
        f"dt > '{day(1)}' OR city = '3'",
    ):
        sources.read("weather_hourly").where(batch_filter).write.mode("append").parquet(
            landing_dir
        )
        stream = streams.update_hourly(sources.using(weather_hourly=landing_dir), lake)
        stream.awaitTermination()
    assert count_group_shuffle_records(spark, stream.runId) < READING_COUNT / 3
    assert_all_readings_stored(lake, sources)
    table = lake.table(models.INT_WEATHER_HOURLY)
    assert len(table.read([day(DAYS)]).inputFiles()) == lake.buckets


@pytest.fixture
def one_partition_is_too_few(monkeypatch, settings):
    monkeypatch.setattr(session, "PARTITION_BYTES", 8 << 10, raising=False)
    settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def max_avg_shuffle_records_per_task(spark, group_id: str) -> float:
    """Return the highest per-stage average of shuffle records read per task."""
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = map(jvm_sc.statusStore().lastStageAttempt, stage_ids)
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )


def assert_city_days_distributed(spark, action: Callable[[], object]):
    conf_before = spark.conf.getAll
    assert (
        0
        < max_avg_shuffle_records_per_task(spark, run_in_job_group(spark, action))
        < CITIES * DAYS / 2
    )
    assert spark.conf.getAll == conf_before


def test_full_refresh_scales_shuffle_partitions_with_input_size(
    spark, sources, lake, one_partition_is_too_few
):
    window = incremental.LoadWindow(full_refresh=True)
    assert_city_days_distributed(
        spark, lambda: weather.refresh_weather(sources, lake, window)
    )
    assert_all_readings_stored(lake, sources)


def test_window_restart_does_not_shuffle_replaced_days(
    spark, sources, lake, no_table_is_small
):
    window = incremental.LoadWindow(day(1), day(DAYS))
    weather.load_hourly(sources, lake)
    assert (
        count_shuffle_records(spark, lambda: weather.load_hourly(sources, lake, window))
        < 1.5 * READING_COUNT
    )
    assert_all_readings_stored(lake, sources)


@pytest.mark.parametrize("arranged", [False, True])
def test_merge_replaces_only_timestamps_present_in_batch(
    spark, lake, no_table_is_small, arranged
):
    hours_by_city = {
        "whole": ([0, 23], [0, 1, 23]),
        "part": ([0, 23], [0]),
        "off the hour": ([1, 1.5], [1]),
        "as many": ([2, 3], [3, 4]),
        "untimed": ([None, 0], [0]),
        None: ([None, 5], [None, 5]),
    }
    existing, incoming = (
        {
            (city, None if hour is None else make_timestamp(1, hour), day(1)): version
            for city, hours_by_version in hours_by_city.items()
            for hour in hours_by_version[version]
        }
        for version in (0, 1)
    )

    def to_df(values_by_key: dict):
        schema = "city string, observed_at timestamp_ntz, observed_date date, x int"
        return create_df(
            spark, schema, [(*key, value) for key, value in values_by_key.items()]
        )

    table = lake.table(models.INT_WEATHER_HOURLY).replace(to_df(existing))
    incremental.merge_newer(
        table, to_df(incoming), models.READING_KEY, ["x"], arranged=arranged
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        to_df(existing | incoming)
    )


def test_scheduled_load_shuffles_new_partition_at_daily_grain(
    spark, sources, lake, no_table_is_small
):
    table = weather.load_hourly(
        filter_weather_source(sources, f"dt < '{day(DAYS)}'"), lake
    )
    window = incremental.LoadWindow(day(DAYS))
    shuffle_records = count_shuffle_records(
        spark, lambda: weather.load_hourly(sources, lake, window)
    )
    assert shuffle_records < READING_COUNT / DAYS / 3
    assert_all_readings_stored(lake, sources)
    assert len(table.read([day(DAYS)]).inputFiles()) == lake.buckets


def test_fault_counts_scale_shuffle_partitions_with_batch_size(
    spark, sources, lake, one_partition_is_too_few
):
    stream = monitors.count_faults(sources, lake)
    stream.awaitTermination()
    assert 0 < max_avg_shuffle_records_per_task(spark, stream.runId) < CITIES * DAYS / 2
    counts_df = lake.table(monitors.FAULTS_PER_HOUR).read()
    assert collect_sorted_rows(counts_df, "row_count") == [(CITIES * 24,)] * DAYS


def test_backfill_plan_scales_shuffle_partitions_with_input_size(
    spark, sources, one_partition_is_too_few
):
    group_id = run_in_job_group(
        spark, queries.weather_backfill_plan(spark, sources).collect
    )
    assert 0 < max_avg_shuffle_records_per_task(spark, group_id) < READING_COUNT / 8


def test_daily_aggregation_is_distributed_across_tasks(
    spark, sources, one_partition_is_too_few
):
    assert_city_days_distributed(
        spark, queries.fct_weather_daily(spark, sources).collect
    )


def test_measure_coverage_is_distributed_across_tasks(
    spark, sources, one_partition_is_too_few
):
    assert_city_days_distributed(
        spark, queries.weather_measure_coverage(spark, sources).collect
    )


def test_report_sort_is_distributed_across_tasks(
    spark, sources, one_partition_is_too_few
):
    assert_city_days_distributed(spark, queries.weather_report(spark, sources).collect)


def test_spell_numbering_is_distributed_across_tasks(
    spark, sources, one_partition_is_too_few
):
    assert_city_days_distributed(spark, queries.weather_spells(spark, sources).collect)


def test_data_dictionary_build_is_distributed_across_tasks(
    spark, sources, one_partition_is_too_few
):
    def build_dictionary():
        return builds.lake_data_dictionary(
            spark, sources, "spread_described_"
        ).collect()

    assert_city_days_distributed(spark, build_dictionary)


def test_audit_is_distributed_across_tasks(
    spark, sources, lake, one_partition_is_too_few
):
    def audit():
        assert StoredLake(lake, day(1), day(DAYS)).audit().succeeded

    weather.refresh_weather(sources, lake)
    assert_city_days_distributed(spark, audit)


def test_publish_is_distributed_across_tasks(spark, sources, one_partition_is_too_few):
    def publish():
        published_df = builds.publish_layers(spark, sources, "spread_published_")
        assert (
            dict(collect_sorted_rows(published_df, "table_name", "row_count"))[
                "int_weather_hourly"
            ]
            == READING_COUNT
        )

    assert_city_days_distributed(spark, publish)


def test_backfill_checks_and_merge_are_distributed_across_tasks(
    spark, sources, lake, no_table_is_small, one_partition_is_too_few
):
    weather.load_hourly(filter_weather_source(sources, f"dt != '{day(3)}'"), lake)
    window = incremental.LoadWindow(day(1), day(DAYS))
    assert_city_days_distributed(
        spark, lambda: weather.load_hourly(sources, lake, window)
    )
    assert_all_readings_stored(lake, sources)


def get_task_metrics(spark, group_id: str) -> list:
    """Return the read, memory and write metrics of each task in a job group."""
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    task_lists = (
        jvm_sc.statusStore().taskList(stage_id, 0, 10_000) for stage_id in stage_ids
    )
    return [
        tasks.apply(i).taskMetrics().get()
        for tasks in task_lists
        for i in range(tasks.size())
    ]


@pytest.fixture
def one_row_group(sources, tmp_path, monkeypatch, a_file_is_a_split):
    """Return sources with the readings in one row group too large for a task, plus their locations."""
    monkeypatch.setattr(session, "TASK_ROWS", READING_COUNT // 6, raising=False)
    path = str(tmp_path / "compacted")
    location_rows = [location(str(city)) for city in range(CITIES)]
    sources.read("weather_hourly").coalesce(1).write.parquet(path)
    locations_df = make_sources(sources.spark, weather_locations=location_rows).read(
        "weather_locations"
    )
    return sources.using(weather_hourly=path, weather_locations=locations_df)


def count_groups_per_scan_task(
    spark, action: Callable[[], object], min_rows_read: int
) -> list[int]:
    """Count the groups (shuffle records) written by each task that reads at least ``min_rows_read`` rows."""
    task_metrics = get_task_metrics(spark, run_in_job_group(spark, action))
    scan_metrics = (
        metrics
        for metrics in task_metrics
        if metrics.inputMetrics().recordsRead() >= min_rows_read
    )
    return [metrics.shuffleWriteMetrics().recordsWritten() for metrics in scan_metrics]


def assert_row_group_split_across_tasks(spark, action: Callable[[], object]):
    assert (
        1
        < max(count_groups_per_scan_task(spark, action, READING_COUNT))
        < CITIES * DAYS / 3
    )


def test_measure_coverage_splits_row_group_across_tasks(spark, one_row_group):
    coverage_df = queries.weather_measure_coverage(spark, one_row_group)
    assert_row_group_split_across_tasks(spark, coverage_df.collect)
    assert (
        collect_sorted_rows(coverage_df, "readings", "missing")
        == [(CITIES * 24, 0)] * DAYS * 5
    )


def test_limit_rows_per_task_preserves_rows_and_colocates_keys(
    spark, tmp_path, monkeypatch, a_file_is_a_split
):
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    path = str(tmp_path / "rows")
    repeating_id = col("id") % 4000
    columns = nullif(repeating_id % 50, lit(0)).alias("key"), xxhash64(
        repeating_id
    ).alias("value")
    spark.range(0, 5000, 1, 1).select(*columns).write.parquet(path)
    partitioned_df = session.limit_rows_per_task(spark.read.parquet(path), "key")
    assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(
        spark.read.parquet(path)
    )
    key_partitions = set(
        collect_sorted_rows(
            partitioned_df.select("key", spark_partition_id().alias("task"))
        )
    )
    assert (
        len(key_partitions),
        len({partition_id for _, partition_id in key_partitions}),
    ) == (50, 5)


def test_report_splits_readings_row_group_across_tasks(spark, sources, one_row_group):
    report_df = queries.weather_report(spark, one_row_group)
    assert_row_group_split_across_tasks(spark, report_df.collect)
    small_file_sources = one_row_group.using(
        weather_hourly=sources.location("weather_hourly")
    )
    assert (
        report_df.collect()
        == queries.weather_report(spark, small_file_sources).collect()
    )


def test_report_splits_locations_row_group_across_tasks(spark, one_row_group, tmp_path):
    path = str(tmp_path / "locations")
    location_count = 2 * READING_COUNT
    attributes_df = one_row_group.read("weather_locations").limit(1).drop("city")
    cities_df = spark.range(location_count).select(
        col("id").cast("string").alias("city")
    )
    cities_df.crossJoin(attributes_df).coalesce(1).write.parquet(path)
    report_df = queries.weather_report(
        spark, one_row_group.using(weather_locations=path)
    )
    assert (
        1
        < max(count_groups_per_scan_task(spark, report_df.collect, location_count))
        < location_count / 6
    )
    assert len(report_df.collect()) == CITIES * DAYS


def test_weather_spells_splits_catalog_table_scan_across_tasks(
    spark, sources, one_row_group
):
    table_name = f"readings_{uuid.uuid4().hex}"
    spark.catalog.createTable(table_name, one_row_group.location("weather_hourly"))
    spells_df = queries.weather_spells(
        spark, sources.using(weather_hourly=f"table:{table_name}")
    )
    assert_row_group_split_across_tasks(spark, spells_df.collect)
    assert collect_sorted_rows(spells_df) == collect_sorted_rows(
        queries.weather_spells(spark, sources)
    )


def test_data_dictionary_splits_row_group_across_tasks(spark, one_row_group, tmp_path):
    def build_dictionary():
        file_sources = Sources(
            spark, one_row_group.root, {"weather_hourly": str(tmp_path / "compacted")}
        )
        dictionary_df = builds.lake_data_dictionary(
            spark, file_sources, "shared_described_"
        )
        assert (
            dict(collect_sorted_rows(dictionary_df, "table_name", "row_count"))[
                "int_weather_hourly"
            ]
            == READING_COUNT
        )

    assert_row_group_split_across_tasks(spark, build_dictionary)


def test_publish_splits_row_group_across_tasks(spark, one_row_group, tmp_path):
    def publish():
        file_sources = Sources(
            spark, one_row_group.root, {"weather_hourly": str(tmp_path / "compacted")}
        )
        published_df = builds.publish_layers(spark, file_sources, "shared_published_")
        assert (
            dict(collect_sorted_rows(published_df, "table_name", "row_count"))[
                "int_weather_hourly"
            ]
            == READING_COUNT
        )

    assert_row_group_split_across_tasks(spark, publish)


@pytest.fixture
def many_countries(
    spark, tmp_path, settings, a_file_is_a_split, one_partition_is_too_few
):
    """Return sources with 16 files of synthetic indicators, simulating too many countries to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sources = Sources(spark, write_inputs(tmp_path / "inputs"))
    row_id = col("id")
    country_code = (row_id % COUNTRIES).cast("string")
    year = 2000 + floor(row_id / COUNTRIES)
    tables = {
        "world_bank_countries": spark.range(COUNTRIES).withColumns(
            {"iso3": country_code, "is_aggregate": lit(False)}
        ),
        "world_bank_indicators": spark.range(0, COUNTRIES * YEARS, 1, 16).withColumns(
            {"country_iso3": country_code, "year": year, "value": F.hash(row_id) / 7}
        ),
    }
    for name, df in tables.items():
        snapshot_df = df.withColumn("dt", lit(str(day(1)))).to(
            sources.read(name).schema
        )
        snapshot_df.write.parquet(str(tmp_path / name))
    return sources.using(**{name: str(tmp_path / name) for name in tables})


@pytest.mark.parametrize("query", [builds.lake_data_dictionary, builds.publish_layers])
def test_indicator_publish_scales_shuffle_partitions_with_input_size(
    spark, many_countries, query
):
    def publish():
        published_df = query(spark, many_countries, f"many_{query.__name__}_")
        row_counts = dict(collect_sorted_rows(published_df, "table_name", "row_count"))
        assert row_counts["stg_world_bank_indicators"] == COUNTRIES * YEARS
        assert row_counts["fct_country_indicators_yearly"] == COUNTRIES * YEARS

    conf_before = spark.conf.getAll
    task_metrics = get_task_metrics(spark, run_in_job_group(spark, publish))
    assert (
        max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics)
        < COUNTRIES * YEARS / 2
    )
    assert spark.conf.getAll == conf_before


def test_data_dictionary_reads_large_view_in_small_splits(spark, many_countries, lake):
    query = STG_WORLD_BANK_INDICATORS.view_sql(many_countries)
    view_name = LayerCatalog(lake, "split_").publish_query(
        query, "silver", "indicators"
    )
    dictionary_df = data_dictionary(
        spark, [Published("split_silver", "indicators", "view", view_name)]
    )
    assert (
        max(count_groups_per_scan_task(spark, dictionary_df.collect, 1))
        < COUNTRIES * YEARS / 8
    )
    null_counts = dict(collect_sorted_rows(dictionary_df, "column_name", "null_count"))
    assert (null_counts["value"], null_counts["obs_status"]) == (0, COUNTRIES * YEARS)
