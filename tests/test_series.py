"""Test the time series operators against plain Python implementations on random data."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, count, count_distinct, to_date

from tests.comparison import assert_same_rows
from tests.datasets import create_df, collect_sorted_rows
from tierforge.operators import series

HOUR = timedelta(hours=1)


@pytest.mark.parametrize("start", [datetime(2026, 3, 7), datetime(1969, 12, 30)])
def test_find_duplicate_timestamps_matches_naive_count(spark, start):
    rng = random.Random(4)
    offsets = [timedelta(0), timedelta(microseconds=1), timedelta(minutes=59)]
    timestamps = [
        None,
        *(start + hour * HOUR + offset for hour in range(72) for offset in offsets),
    ]
    rows = [(rng.choice(["a", "b", None]), rng.choice(timestamps)) for _ in range(700)]
    rows += [(None, None)] * 3
    duplicates = series.find_duplicate_timestamps(
        create_df(spark, "key string, t timestamp_ntz", rows), ["key"], "t"
    )
    assert_same_rows(
        duplicates.collect(), [(*row, n) for row, n in Counter(rows).items() if n > 1]
    )


@pytest.mark.parametrize("start", [datetime(2026, 3, 5), datetime(1969, 12, 28)])
def test_find_hourly_gaps(spark, start):
    rng = random.Random(2)
    hours_by_key = {
        density: [h for h in range(200) if rng.random() < density]
        for density in (0.02, 0.5, 0.97)
    }
    hours_by_key[1.0] = [*range(24), *range(72, 120)]
    rows = [
        (key, start + hour * HOUR + timedelta(minutes=minute))
        for key, hours in hours_by_key.items()
        for hour in hours
        for minute in (0, 59)
    ]
    df = create_df(spark, "key double, t timestamp_ntz", [*rows, (0.5, None)])
    assert_same_rows(
        series.find_hourly_gaps(df, ["key"], "t").collect(),
        [
            (key, start + (a + 1) * HOUR, start + (b - 1) * HOUR, b - a - 1)
            for key, hours in hours_by_key.items()
            for a, b in pairwise(hours)
            if b - a > 1
        ],
    )


def test_count_timestamps_per_day_has_microsecond_precision(spark):
    rng = random.Random(1)
    start = datetime(2026, 3, 7)
    offsets = [timedelta(0), timedelta(microseconds=1), timedelta(minutes=30)]
    rows = [
        (
            rng.choice(["a", None]),
            start + rng.randrange(72) * HOUR + rng.choice(offsets),
        )
        for _ in range(400)
    ]
    df = create_df(spark, "key string, t timestamp_ntz", [*rows, ("b", None)])
    daily_groups = df.dropna(subset=["t"]).groupBy("key", to_date("t"))
    expected = daily_groups.agg(count("*"), count_distinct("t"))
    assert collect_sorted_rows(
        series.count_timestamps_per_day(df, ["key"], "t")
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("max_step", [None, 1, 3])
def test_interpolate_gaps_within_and_across_blocks(spark, max_step):
    rng = random.Random(3)
    points_by_key = {
        key: [
            (pos, rng.uniform(-5, 5)) for pos in range(-400, 800) if rng.random() < 0.4
        ]
        for key in range(12)
    }
    expected = [
        (key, pos, value, False)
        for key, points in points_by_key.items()
        for pos, value in points
    ]
    df = create_df(
        spark, "key int, at int, value double", [row[:3] for row in expected]
    )
    for key, points in points_by_key.items():
        for (a, value_a), (b, value_b) in pairwise(points):
            if max_step is None or b - a <= max_step:
                slope = (value_b - value_a) / (b - a)
                expected += [
                    (key, pos, value_a + slope * (pos - a), True)
                    for pos in range(a + 1, b)
                ]
    assert_same_rows(
        series.interpolate_gaps(df, ["key"], "at", "value", max_step).collect(),
        expected,
    )


def test_version_history_starts_new_version_on_every_change(spark):
    rows = [
        ("a", 1, None),
        ("a", 2, None),
        ("a", 5, "x"),
        ("a", 9, "x"),
        ("a", 10, None),
        ("b", 3, "y"),
    ]
    df = create_df(spark, "key string, day int, state string", rows)
    assert collect_sorted_rows(
        series.build_version_history(df, ["key"], "day", ["state"])
    ) == [
        ("a", 1, None, 1, 5, 2),
        ("a", 2, "x", 5, 10, 9),
        ("a", 3, None, 10, None, 10),
        ("b", 1, "y", 3, None, 3),
    ]


def test_as_of_join_uses_effective_version_including_nulls(spark):
    facts = create_df(
        spark, "key string, day int", [("a", 1), ("a", 2), ("a", 4), ("a", 9), ("b", 9)]
    )
    versions = create_df(
        spark, "key string, day int, state string", [("a", 2, "x"), ("a", 5, None)]
    )
    joined = series.as_of_join(facts, versions, ["key"], "day")
    assert [state for _, _, state in collect_sorted_rows(joined)] == [
        None,
        "x",
        "x",
        None,
        None,
    ]


def test_new_run_starts_on_value_change_or_gap_over_max_step(spark):
    df = create_df(
        spark,
        "key int, at int, x int",
        [(0, 1, 7), (0, 3, 7), (0, 6, 7), (0, 7, 8), (0, 8, 8)],
    )
    runs = series.assign_run_ids(df, ["key"], "at", col("x"), max_step=2)
    assert collect_sorted_rows(runs, "at", "run") == [
        (1, 1),
        (3, 1),
        (6, 2),
        (7, 3),
        (8, 3),
    ]


def test_revision_summary_within_and_across_seconds(spark):
    rng = random.Random(4)
    start = datetime(2026, 1, 1)
    histories = {
        key: [
            (rng.choice([1, 2, None]), rng.choice([1, None]))
            for _ in range(key * key + 1)
        ]
        for key in range(14)
    }
    rows = [
        (key, start + timedelta(milliseconds=300 * index), *values)
        for key, history in histories.items()
        for index, values in enumerate(history)
    ]
    df = create_df(
        spark, "key int, loaded timestamp_ntz, a int, b int", rows
    ).repartition(5)
    assert collect_sorted_rows(
        series.revision_summary(df, ["key"], "loaded", ["a", "b"])
    ) == [
        (
            key,
            len(history),
            sum(before != after for before, after in pairwise(history)),
            history[0],
            history[-1],
            sum(column[-1] is None and any(column) for column in zip(*history)),
        )
        for key, history in histories.items()
    ]
