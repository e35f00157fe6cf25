import math
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when

from tests.datasets import create_df, collect_sorted_rows
from tierforge.functions import conditions, dates, geo, numeric, text


def evaluate(spark, schema, rows, expression):
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def round_to_tenths(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.1"), ROUND_HALF_UP))


def test_stable_round_rounds_half_away_from_zero(spark):
    values = [0.15, -0.15, 2.25, 0.049999, 0.0499996, -0.04, None, 5e15]
    rounded = evaluate(
        spark, "x double", [(x,) for x in values], numeric.stable_round(col("x"))
    )
    assert rounded == [0.2, -0.2, 2.3, 0.0, 0.1, 0.0, None, 5e15]
    assert math.copysign(1, rounded[5]) == 1


@pytest.mark.parametrize("partitions", [1, 7])
def test_stable_aggregates_match_decimal_arithmetic(spark, partitions):
    rng = random.Random(1)
    groups = [
        [Decimal(rng.randint(-900, 900)) / 20 for _ in range(n % 6 + 1)]
        for n in range(600)
    ]
    rows = [(key, float(value)) for key, group in enumerate(groups) for value in group]
    aggregated_df = (
        create_df(spark, "key int, x double", rows)
        .repartition(partitions)
        .groupBy("key")
        .agg(numeric.stable_sum(col("x")), numeric.stable_mean(col("x")))
    )
    assert collect_sorted_rows(aggregated_df) == [
        (key, round_to_tenths(sum(group)), round_to_tenths(sum(group) / len(group)))
        for key, group in enumerate(groups)
    ]


def test_stable_aggregates_are_exact_for_large_values_in_any_order(spark):
    rows = [
        (1, None),
        (2, 4e17),
        (2, 4e17),
        (3, 3.9e12),
        (3, 3.9e12),
        (3, 3.9e12),
        (3, None),
    ]
    orderings = [*permutations([4e12, 0.05, -4e12]), *permutations([3e17, 0.05, -3e17])]
    rows += [
        (key, value) for key, ordering in enumerate(orderings, 4) for value in ordering
    ]
    grouped = create_df(spark, "key int, x double", rows).groupBy("key")
    assert collect_sorted_rows(
        grouped.agg(numeric.stable_sum(col("x")), numeric.stable_mean(col("x")))
    ) == [
        (1, None, None),
        (2, 8e17, 4e17),
        (3, 11.7e12, 3.9e12),
        *((key, 0.1, 0.0) for key in range(4, 16)),
    ]


@pytest.mark.parametrize("values", [[1e300], [6e17, 6e17]])
def test_stable_sum_raises_on_overflow(spark, values):
    with pytest.raises(PySparkException, match="too large"):
        evaluate(
            spark, "x double", [(x,) for x in values], numeric.stable_sum(col("x"))
        )


def test_stable_mean_avoids_double_rounding(spark):
    df = spark.range(3).select(when(col("id") == 0, 0.149999).otherwise(0.0).alias("x"))
    assert df.agg(numeric.stable_mean(col("x"))).first()[0] == 0.0


def test_ratios(spark):
    schema = "a bigint, b bigint"
    a = col("a")
    b = col("b")
    rows = [(2249, 2500), (1, 16), (5, 0), (0, 0), (None, 3)]
    assert evaluate(spark, schema, rows, numeric.percentage(a, b)) == [
        90.0,
        6.3,
        None,
        None,
        None,
    ]
    assert evaluate(spark, schema, rows[1:], numeric.safe_ratio(a, b)) == [
        0.0625,
        None,
        None,
        None,
    ]
    differences = evaluate(spark, schema, rows[1:], numeric.relative_difference(a, b))
    assert differences == [0.9375, math.inf, None, None]


def test_truncate_to_hour_ignores_session_timezone_dst(spark):
    new_york_dst_gap = datetime(2026, 3, 8, 2, 30)
    timestamps = [
        new_york_dst_gap,
        datetime(1969, 12, 31, 23, 59),
        datetime(9999, 12, 31, 23, 1),
    ]
    hours = evaluate(
        spark,
        "t timestamp_ntz",
        [(t,) for t in timestamps],
        dates.truncate_to_hour(col("t")),
    )
    assert hours == [timestamp.replace(minute=0) for timestamp in timestamps]


def test_seconds_between_preserves_fractional_seconds_across_timezones(spark):
    end = datetime(2026, 3, 8, 7, tzinfo=timezone(timedelta(hours=3)))
    start = end.astimezone(UTC).replace(tzinfo=None) - timedelta(
        hours=3, microseconds=250
    )
    age = dates.seconds_between(col("t"), dates.utc_timestamp(end))
    assert evaluate(spark, "t timestamp_ntz", [(start,)], age) == [10800.00025]


def test_weeks_start_on_monday(spark):
    days = [(date(2026, 1, 4),), (date(2026, 1, 5),)]
    mondays = evaluate(spark, "d date", days, dates.week_start(col("d")))
    assert mondays == [date(2025, 12, 29), date(2026, 1, 5)]


def test_text_normalization(spark):
    def normalize(function, *values):
        return evaluate(
            spark, "s string", [(value,) for value in values], function(col("s"))
        )

    assert normalize(text.strip_to_null, " A B\t\n", " \t", "", None) == [
        "A B",
        None,
        None,
        None,
    ]
    assert normalize(text.plain_name, " ÎLE Verde , Rep.", ", Rep.", None) == [
        "île verde",
        None,
        None,
    ]
    names = "Najorovoße", "NAHJOROVOSSE, Rep.", "New Nájorovosse", "Io", None
    expected_keys = [["NJRVS"], ["NJRVS", "RP"], ["NJRVS", "NW"], ["IO"], None]
    assert normalize(text.spelling_keys, *names) == expected_keys


def test_bounds_never_flag_null(spark):
    rows = [(x,) for x in (-1.0, 0.0, 100.0, 100.5, None)]
    closed = conditions.Bounds(0, 100)
    positive = conditions.Bounds(low=0, low_included=False)
    in_bounds = evaluate(spark, "x double", rows, closed.includes(col("x")))
    out_of_bounds = evaluate(spark, "x double", rows, positive.excludes(col("x")))
    assert in_bounds == [False, True, True, False, False]
    assert out_of_bounds == [True, True, False, False, None]


def test_first_matching_label_skips_null_conditions(spark):
    label = conditions.first_matching_label(
        {"big": col("x") > 5, "some": col("x") > 0}, "none"
    )
    assert evaluate(spark, "x int", [(9,), (1,), (None,)], label) == [
        "big",
        "some",
        "none",
    ]


def test_great_circle_distance_across_antimeridian_and_pole(spark):
    rows = [(0.0, 179.5, 0.0, -179.5), (89.5, 0.0, 89.5, 180.0), (0.0, 0.0, 0.0, 180.0)]
    distance = geo.great_circle_km(
        geo.to_cartesian(col("a"), col("b")), geo.to_cartesian(col("c"), col("d"))
    )
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    actual = evaluate(spark, "a double, b double, c double, d double", rows, distance)
    assert actual == pytest.approx([km_per_degree, km_per_degree, 180 * km_per_degree])
