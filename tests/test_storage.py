"""Tests for stored tables, merges, raw partitions, CSV lookups and the scratch directory."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    raise_error,
    when,
    xxhash64,
)

from tests.datasets import (
    make_timestamp,
    day,
    create_df,
    make_reading,
    make_sources,
    collect_sorted_rows,
    write_rows,
)
from tierforge.operators.incremental import (
    LoadWindow,
    DuplicateKeysError,
    merge_into,
    merge_newer,
)
from tierforge.plans.lookups import LOOKUP_TABLES, InvalidLookupError, load_lookups
from tierforge.session import materialize, run_concurrently, scratch_path
from tierforge.sources import Sources, StoredTable, files
from tierforge.sources.days import DayRange
from tierforge.sources.raw import export_seed, load_seed, write_partitioned

SCHEMA = "key string, day date, x int"
KEYS = ["key", "day"]
SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)


@pytest.fixture
def table(spark, tmp_path):
    rows = [("a", day(1), 1), ("a", day(2), 2), ("b", day(2), 3), (None, day(2), 4)]
    return StoredTable(spark, str(tmp_path / "table"), "day").replace(
        create_df(spark, SCHEMA, rows)
    )


def list_data_files(table):
    return sorted(Path(table.path).rglob("*.parquet"))


def test_merge_upserts_and_rewrites_only_affected_partitions(spark, table):
    first_day_files = table.read([day(1)]).inputFiles()
    batch = create_df(
        spark, SCHEMA, [("a", day(2), None), (None, day(2), 0), ("c", day(3), 5)]
    )
    expected = [
        (None, day(2), 0),
        ("a", day(1), 1),
        ("a", day(2), None),
        ("b", day(2), 3),
        ("c", day(3), 5),
    ]
    assert collect_sorted_rows(merge_into(table, batch, KEYS).read()) == expected
    assert collect_sorted_rows(merge_into(table, batch, KEYS).read()) == expected
    assert table.read([day(1)]).inputFiles() == first_day_files
    assert table.newest_day() == day(3)


def test_merge_rejects_duplicate_keys_before_writing(spark, table):
    files_before = list_data_files(table)
    with pytest.raises(DuplicateKeysError):
        merge_into(
            table,
            create_df(spark, SCHEMA, [(None, day(5), 1), (None, day(5), 2)]),
            KEYS,
        )
    assert list_data_files(table) == files_before


def test_merge_evolves_schema_without_dropping_columns(spark, table):
    merge_into(
        table, create_df(spark, "key string, day date, y int", [("b", day(2), 9)]), KEYS
    )
    reloaded = StoredTable(spark, table.path, "day").read()
    assert reloaded.columns == ["key", "day", "x", "y"]
    assert collect_sorted_rows(reloaded.dropna(subset=["key"]), "key", "x", "y") == [
        ("a", 1, None),
        ("a", 2, None),
        ("b", None, 9),
    ]


def test_merge_rejects_column_type_change(spark, table):
    with pytest.raises(ValueError, match="x:int"):
        merge_into(
            table,
            create_df(spark, "key string, day date, x double", [("a", day(1), 0.5)]),
            KEYS,
        )


def test_merge_handles_empty_table_empty_batch_and_null_partition(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), "day")
    with pytest.raises(FileNotFoundError):
        table.read()
    merge_into(table, create_df(spark, SCHEMA, []), KEYS)
    assert (
        table.exists()
        and table.newest_day() is None
        and collect_sorted_rows(table.read()) == []
    )
    for key in "ab":
        merge_into(table, create_df(spark, SCHEMA, [(key, None, 1)]), KEYS)
    assert collect_sorted_rows(table.read()) == [("a", None, 1), ("b", None, 1)]


def test_replace_overwrites_all_partitions_with_snapshot_isolation(spark, table):
    old_snapshot = table.read()
    old_dirs = table.folders()
    table.replace(create_df(spark, "day date, z int", [(day(2), 7)]))
    assert collect_sorted_rows(table.read()) == [(day(2), 7)]
    assert old_snapshot.count() == 4
    assert table.unused_paths() == [*old_dirs, f"{table.path}/_pointers/00000001.json"]


def test_replace_leaves_table_unchanged_on_task_failure(spark, table):
    rows_before = collect_sorted_rows(table.read())
    failing_df = table.read().withColumn(
        "x", when(col("x") < 4, 0).otherwise(raise_error("lost"))
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == rows_before


def test_task_retries_during_write_do_not_duplicate_rows(spark, tmp_path, settings):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 3 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("a lost executor, made up for the test")
            yield batch

    settings({"spark.sql.files.maxRecordsPerFile": "8000"})
    df = spark.range(0, 100_000, 1, 2).mapInArrow(fail_first_attempt, "id long")
    stored = StoredTable(spark, str(tmp_path)).replace(df).read()
    assert stored.agg(count("id"), count_distinct("id")).first() == (100_000, 100_000)


def test_uncommitted_files_are_not_visible_to_readers(spark, table, monkeypatch):
    rows_before = collect_sorted_rows(table.read())
    files_before = list_data_files(table)
    batch = create_df(spark, SCHEMA, [("c", day(2), 5)])
    with monkeypatch.context() as patch:
        patch.setattr(files, "create_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_into(table, batch, KEYS)
    assert len(list_data_files(table)) > len(files_before)
    assert (
        collect_sorted_rows(table.read()) == rows_before and table.unused_paths() == []
    )
    assert collect_sorted_rows(merge_into(table, batch, KEYS).read()) == [
        *rows_before,
        ("c", day(2), 5),
    ]


def test_conflicting_commit_is_rejected(spark, table):
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{table.path}/_pointers/00000001.json", "{}")


def test_load_window_rejects_reversed_range_and_negative_lookback():
    with pytest.raises(ValueError):
        LoadWindow(day(2), day(1))
    with pytest.raises(ValueError):
        LoadWindow(lookback_days=-1)


def test_date_range_read_opens_only_matching_partitions(spark, tmp_path):
    input_sources = make_sources(
        spark, weather_hourly=[make_reading("A", make_timestamp(n)) for n in (1, 2, 3)]
    )
    write_partitioned(
        input_sources.read("weather_hourly"), str(tmp_path / "landing"), "dt"
    )
    for file in (tmp_path / "landing" / "dt=2026-01-01").glob("*.parquet"):
        file.write_bytes(b"damaged on purpose for this test")
    landing_sources = Sources(spark, str(tmp_path), {"weather_hourly": "landing"})
    assert (
        len(landing_sources.read("weather_hourly", DayRange(day(2))).inputFiles()) == 2
    )
    assert landing_sources.read("weather_hourly", DayRange(day(4))).collect() == []
    df = landing_sources.read("weather_hourly")
    assert df.dtypes == input_sources.read("weather_hourly").dtypes
    assert len(df.where(col("dt").between("2026-01-02", "2026-01-03")).collect()) == 2
    with pytest.raises(SPARK_EXCEPTIONS):
        df.collect()


def test_pinned_sources_ignore_files_added_later(spark, tmp_path):
    unpinned = Sources(spark, names={"weather_hourly": str(tmp_path)})
    write_rows(
        tmp_path / "1.parquet", "weather_hourly", [make_reading("A", make_timestamp(1))]
    )
    pinned = unpinned.pinned("weather_hourly")
    write_rows(
        tmp_path / "2.parquet", "weather_hourly", [make_reading("B", make_timestamp(1))]
    )
    assert [
        sources.read("weather_hourly").count() for sources in (pinned, unpinned)
    ] == [1, 2]


def test_skewed_partition_is_split_into_files_sorted_by_key(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    df = (
        spark.range(0, 200_000, 1, 4)
        .select(lit(day(1)), xxhash64("id"))
        .toDF("day", "key")
    )
    table = StoredTable(spark, str(tmp_path), "day", ("key",)).replace(df)
    keys_per_file = [
        pq.read_table(file)["key"].to_pylist() for file in list_data_files(table)
    ]
    assert len(keys_per_file) >= 3 and all(
        keys == sorted(keys) for keys in keys_per_file
    )


def test_merge_newer_rewrites_only_buckets_with_newer_rows(spark, tmp_path):
    rows = [(key, day(1), 5) for key in [None, *map(str, range(40))]]
    table = StoredTable(spark, str(tmp_path), "day", ("key",), "key", buckets=4)
    files_before = list_data_files(table.replace(create_df(spark, SCHEMA, rows)))
    stale_rows = [rows[0], ("1", day(1), 4), ("2", day(1), None)]
    assert (
        list_data_files(
            merge_newer(table, create_df(spark, SCHEMA, stale_rows), KEYS, ["x"])
        )
        == files_before
    )

    # An existing table keeps the bucket count it was written with.
    table, version = replace(table, buckets=9), table.version()
    merge_newer(
        table,
        create_df(spark, SCHEMA, [*stale_rows[1:], (None, day(1), 6)]),
        KEYS,
        ["x"],
    )
    assert (len(table.parts(written_after=version)), len(table.parts())) == (1, 4)
    assert collect_sorted_rows(table.read()) == [(None, day(1), 6), *sorted(rows[1:])]


def test_bucketed_merge_supports_existing_unbucketed_table(spark, table):
    bucketed = replace(table, bucket_by="key", buckets=4)
    merge_into(bucketed, create_df(spark, SCHEMA, [("b", day(2), 0)]), KEYS)
    assert collect_sorted_rows(bucketed.read([day(2)]), "x") == [(0,), (2,), (4,)]


def test_catalog_table_source_is_cast_to_declared_schema(spark):
    spark.sql(
        "SELECT 'Fair' AS description, 1 AS weather_code"
    ).createOrReplaceTempView("wmo")
    codes = Sources(spark, names={"weather_codes": "table:wmo"}).read("weather_codes")
    assert codes.dtypes == [("weather_code", "bigint"), ("description", "string")]
    with pytest.raises(ValueError, match="wether_codes"):
        Sources(spark, names={"wether_codes": "x"})


def test_csv_round_trip_preserves_non_empty_strings(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash",
        'ends in \\"',
        "\\",
        "#hash",
        "null",
        "\\N",
        "two\nlines",
        "windows\r\nlines",
        "lone\rreturn",
        "\n",
        " padded\t",
        " ",
        "céu 😀",
        "long " * 20_000,
    ]
    schema = "text string, n int"
    rows = [(text, n) for n, text in enumerate([*texts, "", None])]
    export_seed(create_df(spark, schema, rows), str(tmp_path / "texts.csv"))
    loaded = load_seed(spark, str(tmp_path / "texts.csv"), schema)
    assert collect_sorted_rows(loaded, "n", "text") == list(
        enumerate([*texts, None, None])
    )


@pytest.mark.parametrize(
    ("content", "failure"),
    [
        ("weather_code,description\nmany,Fair\n", SPARK_EXCEPTIONS),
        ("weather_code,description\n1,Fair,extra\n", SPARK_EXCEPTIONS),
        ("description,weather_code\n1,2\n", SPARK_EXCEPTIONS),
        ("weather_code,description\n1,Fair\n1,Wet\n", InvalidLookupError),
        ("weather_code,description\n,Fair\n", InvalidLookupError),
    ],
)
def test_invalid_lookup_file_leaves_table_unchanged(
    spark, lake, tmp_path, content, failure
):
    (tmp_path / "good.csv").write_bytes(
        b'weather_code,description\r\n1,"Fair, dry"\r\n2,\r\n'
    )
    (tmp_path / "bad.csv").write_text(content)
    sources = Sources(spark, str(tmp_path))
    load_lookups(sources.using(weather_codes="good.csv"), lake, ["weather_codes"])
    with pytest.raises(failure):
        load_lookups(sources.using(weather_codes="bad.csv"), lake, ["weather_codes"])
    assert collect_sorted_rows(lake.table(LOOKUP_TABLES["weather_codes"]).read()) == [
        (1, "Fair, dry"),
        (2, None),
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_run_concurrently_finishes_other_steps_when_one_fails(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]
