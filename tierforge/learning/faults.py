"""Detect sensor faults that pass range checks: stuck, drifting and misplaced readings.

A city's baseline (the ``normal`` column) is its median per measure and hour of day. Real weather
also affects neighbouring cities, so any daily deviation from the baseline that they do not explain
is treated as sensor error. Medians are used throughout, so outliers need not be dropped and large
faults cannot mask themselves.

All readings are used, whether or not they fall on the hour. They are first aggregated to one row
per city and hour, which bounds window sizes regardless of polling frequency. The hourly rows are
bucketed by city so that later per-city steps avoid shuffling them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    covar_pop,
    exists,
    floor,
    greatest,
    hypot,
    inline,
    least,
    lit,
    map_from_entries,
    percentile,
    percentile_approx,
    pmod,
    size,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tierforge.functions.conditions import first_matching_label
from tierforge.functions.dates import HOURS_PER_DAY, to_epoch_hour, seconds_past_hour
from tierforge.functions.geo import (
    to_cartesian,
    great_circle_km,
    to_grid_cell,
    is_valid_coordinate,
)
from tierforge.operators.cleaning import filter_valid_rows, union_all
from tierforge.operators.joins import broadcast_if_small, join_dimension
from tierforge.operators.latest import dedup_latest
from tierforge.operators.series import assign_run_ids
from tierforge.operators.summaries import summarize
from tierforge.session import materialize, materialize_bucketed, estimate_size_bytes
from tierforge.weather.models import MEASURES, PHYSICAL_RANGES

_LOCATION_KEY = ["city", "latitude", "longitude"]
_SERIES_KEY = ["city", "measure"]
_FAULT_RUN_KEY = [*_SERIES_KEY, "fault", "run"]

# Maximum gap between consecutive readings in the same run.
_MAX_GAP_HOURS = 6
# Scale factor from median absolute deviation to standard deviation.
_MAD_TO_STDDEV = 1.4826
# Lower bound on the expected daily error, in each measure's unit.
_MIN_STDDEV = dict(zip(MEASURES, (1.0, 3.0, 0.5, 1.5)))
# Candidate coefficients for how closely a city tracks its neighbours; each series uses the best fit.
_COUPLINGS = (0.0, 0.25, 0.5, 0.75, 1.0)
# Grid cells with fewer cities use the global median, since one faulty city could skew their own.
_MIN_NEIGHBOURHOOD = 3
# With fewer non-null measures, readings from two cities match by chance too often.
_MIN_INFORMATIVE_MEASURES = 3
# Target size of stored readings per bucket. Exploding to one row per measure expands them ~100x.
_BUCKET_BYTES = 2 << 20
# Broadcast threshold for neighbour statistics, which scale with area and days, not city count.
_BROADCAST_NEIGHBOUR_BYTES = 16 << 20


@dataclass(frozen=True)
class FaultThresholds:
    """Thresholds for classifying a run of readings as a fault.

    Each day of a drift must have a residual above ``drift_deviations`` times the expected error,
    and the cumulative excess must reach ``drift_evidence``. A small drift therefore has to last
    longer than a large one. A baseline is suspect if it differs from the neighbours' by more than
    ``normal_deviations`` times their spread.
    """

    stuck_hours: int = 6
    stuck_chance: float = 1e-7
    drift_days: int = 3
    drift_deviations: float = 2.0
    drift_evidence: float = 6.0
    normal_deviations: float = 4.0
    inverted_deviations: float = 2.0
    neighbourhood_km: float = 400.0
    misplaced_km: float = 25.0
    borrowed_readings: int = 6


def find_faults(
    readings: DataFrame,
    locations: DataFrame,
    thresholds: FaultThresholds = FaultThresholds(),
) -> DataFrame:
    """Return one row per non-null city, ``measure`` and faulty run, with its ``magnitude``.

    - 'stuck': the value stays at ``magnitude`` for too long to be explained by chance.
    - 'drifting': for several days, values are ``magnitude`` away from what the baseline and
      neighbours predict.
    - 'misplaced': readings are reported ``magnitude`` km from the city's location or copied from a
      city that far away (``measure`` is null in both cases), or the daily temperature cycle is
      inverted relative to the city's baseline, suggesting a different longitude.

    Out-of-range values are left to the range checks. A drift covering more than half of a city's
    history becomes its baseline. It is still flagged if that baseline is an outlier among the
    neighbours and the remaining days are not; otherwise the remaining days are flagged instead.
    """
    city_readings = filter_valid_rows(readings, ["city"]).select(
        *_LOCATION_KEY, "observed_at", *MEASURES
    )
    city_readings = materialize(city_readings, "named-readings", small_splits=True)
    enriched = join_dimension(
        city_readings,
        _find_off_site_locations(city_readings, locations, thresholds),
        _LOCATION_KEY,
        "left",
    )
    num_buckets = _bucket_count(city_readings)
    hourly = materialize_bucketed(
        _aggregate_city_hours(enriched, num_buckets),
        "city-hours",
        num_buckets,
        "city",
        "hour",
    )
    hourly = _flag_copied_hours(hourly, num_buckets, thresholds)

    is_off_site = col("off_site_km").isNotNull()
    off_site = hourly.where(is_off_site).select("city", "hour", "off_site_km", "away.*")
    off_site = assign_run_ids(off_site, ["city"], "hour", is_off_site, _MAX_GAP_HOURS)
    stuck_runs = _find_stuck_runs(_assign_constant_runs(hourly), thresholds)
    valid_series = _exclude_runs(hourly.where(~is_off_site), stuck_runs, num_buckets)
    daily = materialize(
        _aggregate_city_days(valid_series), "profiled-days", small_splits=True
    )

    def summarize_runs(runs: DataFrame, fault: str, magnitude: Column) -> DataFrame:
        return summarize(
            runs.withColumn("fault", lit(fault)),
            _FAULT_RUN_KEY,
            _fault_aggregations(magnitude),
        )

    return union_all(
        summarize_runs(stuck_runs, "stuck", F.max("value")),
        summarize_runs(
            off_site.withColumn("measure", lit(None)), "misplaced", avg("off_site_km")
        ),
        _merge_faulty_days(
            _correct_drifted_baseline(_with_residuals(daily, thresholds), thresholds),
            thresholds,
        ),
    ).drop("run")


def _bucket_count(readings: DataFrame) -> int:
    spark = readings.sparkSession
    target_buckets = max(
        estimate_size_bytes(readings) // _BUCKET_BYTES,
        spark.sparkContext.defaultParallelism,
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def _join_by_city(hourly: DataFrame, per_city: DataFrame, how: str) -> DataFrame:
    """Join a co-partitioned table with one row per city, avoiding a shuffle of ``hourly``."""
    return hourly.join(per_city.hint("shuffle_hash"), "city", how)


def _fault_aggregations(magnitude: Column) -> dict[str, Column]:
    return {
        "first_observed_at": F.min("first"),
        "last_observed_at": F.max("last"),
        "readings": F.sum("readings"),
        "magnitude": F.round(magnitude, 1),
    }


def _position() -> Column:
    latitude = col("latitude")
    longitude = col("longitude")
    return when(
        is_valid_coordinate(latitude, longitude), to_cartesian(latitude, longitude)
    )


def _select_by_measure(values: dict) -> Column:
    return coalesce(
        *(when(col("measure") == name, value) for name, value in values.items())
    )


def _series_median(value: Column | str) -> Column:
    """Return the median of ``value`` over a window partitioned by city and measure."""
    return percentile(value, 0.5).over(Window.partitionBy(*_SERIES_KEY))


def _find_off_site_locations(
    readings: DataFrame, locations: DataFrame, thresholds: FaultThresholds
) -> DataFrame:
    """Return reported locations far from all of a city's listed positions, with ``off_site_km``.

    Positions from every snapshot are considered, so a city that was relocated is not flagged.
    """
    snapshots = dedup_latest(locations, ["city", "dt"])
    sites = summarize(snapshots, ["city"], {"sites": collect_set(_position())})
    nearest_site_km = array_min(
        transform("sites", lambda site: great_circle_km(_position(), site))
    )
    reported_locations = join_dimension(
        readings.select(_LOCATION_KEY).distinct(), sites, ["city"]
    )
    distances = reported_locations.select(
        *_LOCATION_KEY, nearest_site_km.alias("off_site_km")
    )
    return materialize(
        distances.where(col("off_site_km") > thresholds.misplaced_km), "off-site"
    )


def _aggregate_city_hours(readings: DataFrame, num_buckets: int) -> DataFrame:
    """Aggregate to one row per city and hour, with ``measures`` and an off-site summary (``away``).

    The number of on-the-hour readings per city is bounded by the time range, so they are shuffled
    as is. Other readings are unbounded, so they are pre-aggregated by hour before repartitioning.
    """
    values = {name: PHYSICAL_RANGES[name].or_null(col(name)) for name in MEASURES}
    values["off_site_km"] = col("off_site_km")
    agg_fns = dict(
        low=F.min, high=F.max, total=F.sum, first=F.min, last=F.max, readings=F.sum
    )
    stats = col("tallies")
    observed_at = col("observed_at")

    def init_stats(name: str) -> Column:
        value = values[name]
        has_value = values[name].isNotNull()
        timestamp = when(has_value, observed_at)
        fields = zip(
            agg_fns, (value, value, value, timestamp, timestamp, has_value.cast("long"))
        )
        return struct(*(expr.alias(field) for field, expr in fields)).alias(name)

    def merge_stats(name: str) -> Column:
        fields = (
            agg_fn(stats[name][field]).alias(field) for field, agg_fn in agg_fns.items()
        )
        return struct(*fields).alias(name)

    def aggregate_by_hour(df: DataFrame, row_stats: Column) -> DataFrame:
        with_hour = df.withColumns(
            {"hour": to_epoch_hour(observed_at), "tallies": row_stats}
        )
        aggregations = {
            name: F.max(name) for name in ("latitude", "longitude", "observed_at")
        }
        aggregations["tallies"] = struct(*map(merge_stats, values))
        return summarize(with_hour, ["city", "hour"], aggregations)

    def get_coverage_columns(name: str) -> list[Column]:
        return [
            stats[name][field].alias(field) for field in ("first", "last", "readings")
        ]

    def finalize_stats(name: str) -> Column:
        measure_stats = stats[name]
        is_constant = measure_stats["low"] == measure_stats["high"]
        mean = try_divide(measure_stats["total"], measure_stats["readings"])
        hourly_value = when(is_constant, measure_stats["low"]).otherwise(
            F.round(mean, 6)
        )
        return struct(
            lit(name).alias("measure"),
            hourly_value.alias("value"),
            is_constant.alias("steady"),
            *get_coverage_columns(name),
        )

    initial_stats = struct(*map(init_stats, values))
    is_on_the_hour = seconds_past_hour(observed_at).eqNullSafe(0)
    pre_aggregated = union_all(
        readings.where(is_on_the_hour),
        aggregate_by_hour(readings.where(~is_on_the_hour), initial_stats),
    )
    return aggregate_by_hour(
        pre_aggregated.repartition(num_buckets, "city"), coalesce(stats, initial_stats)
    ).select(
        *_LOCATION_KEY,
        "hour",
        stats["off_site_km"]["high"].alias("off_site_km"),
        struct(*get_coverage_columns("off_site_km")).alias("away"),
        array(*map(finalize_stats, MEASURES)).alias("measures"),
    )


def _with_distance(
    hourly: DataFrame, flagged_hours: DataFrame, num_buckets: int, how: str
) -> DataFrame:
    """Add ``apart_km`` from ``flagged_hours``, using ``how`` as the type of the join on city.

    Joining on city and hour would shuffle all of ``hourly``, so the distances are collected into
    one lookup map per city.
    """

    def collect_map(key: str, value: str) -> dict[str, Column]:
        return {"marks": map_from_entries(collect_list(struct(key, value)))}

    day = floor(col("hour") / HOURS_PER_DAY)
    distances = (
        filter_valid_rows(flagged_hours, ["hour"])
        .repartition(num_buckets, "city")
        .withColumn("day", day)
    )
    distances = summarize(distances, ["city", "day"], collect_map("hour", "apart_km"))
    joined = _join_by_city(
        hourly, summarize(distances, ["city"], collect_map("day", "marks")), how
    )
    return joined.withColumn("apart_km", col("marks")[day][col("hour")]).drop("marks")


def _flag_copied_hours(
    hourly: DataFrame, num_buckets: int, thresholds: FaultThresholds
) -> DataFrame:
    """Flag hours in which a city reports another city's readings as off-site."""
    flagged = _with_distance(
        hourly, _find_copied_hours(hourly, num_buckets, thresholds), num_buckets, "left"
    )
    hour_coverage = struct(
        array_min("measures.first").alias("first"),
        array_max("measures.last").alias("last"),
        array_max("measures.readings").alias("readings"),
    )
    off_site_coverage = when(col("apart_km").isNull(), col("away")).otherwise(
        hour_coverage
    )
    distance = coalesce("off_site_km", "apart_km")
    return flagged.withColumns(
        {"away": off_site_coverage, "off_site_km": distance}
    ).drop("apart_km")


def _find_copied_hours(
    hourly: DataFrame, num_buckets: int, thresholds: FaultThresholds
) -> DataFrame:
    """Return the ``city`` and ``hour`` of readings copied from a city ``apart_km`` away.

    Duplicate readings are grouped by hash to avoid a pairwise join of cities. When distant cities
    share a run of varying values, it is attributed to the city whose baseline it fits better. If
    neither has other readings to compute a baseline from, both are reported.
    """
    values = col("measures.value")
    distance = col("apart_km")
    hashed = hourly.where(size(array_compact(values)) >= _MIN_INFORMATIVE_MEASURES)
    hashed = hashed.withColumn("digest", xxhash64(values))
    match_key = ["hour", "digest"]
    match_window = Window.partitionBy(*match_key)
    axes = _LOCATION_KEY[1:]
    has_position = _position().isNotNull()
    candidates = hashed.select(
        "city",
        *(when(has_position, col(axis)).alias(axis) for axis in axes),
        *match_key,
    )
    bound_fns = {"low": F.min, "high": F.max}
    candidates = candidates.withColumns(
        {
            f"{bound}_{axis}": bound_fns[bound](axis).over(match_window)
            for bound in bound_fns
            for axis in axes
        }
    )
    bbox_corners = (
        to_cartesian(*(col(f"{bound}_{axis}") for axis in axes)) for bound in bound_fns
    )
    candidates = candidates.withColumn("apart_km", great_circle_km(*bbox_corners))
    series = _with_distance(
        hashed,
        candidates.where(distance > thresholds.misplaced_km),
        num_buckets,
        "inner",
    )
    series = series.select("city", *match_key, "apart_km", inline("measures"))

    hour_of_day_window = Window.partitionBy(
        *_SERIES_KEY, pmod("hour", lit(HOURS_PER_DAY))
    )
    baseline = percentile(when(distance.isNull(), col("value")), 0.5).over(
        hour_of_day_window
    )
    scaled_error = F.abs(col("value") - baseline) / _select_by_measure(_MIN_STDDEV)
    duplicates = series.withColumn("misfit", scaled_error).where(distance.isNotNull())
    duplicates = summarize(
        duplicates, ["city", *match_key, "apart_km"], {"misfit": avg("misfit")}
    )

    runs = assign_run_ids(
        duplicates, ["city"], "hour", distance.isNotNull(), _MAX_GAP_HOURS
    )
    run_window = Window.partitionBy("city", "run")
    has_enough_variation = (
        size(collect_set("digest").over(run_window)) >= thresholds.borrowed_readings
    )
    runs = runs.withColumn("changes", has_enough_variation)
    scored = runs.withColumn("excess", col("misfit") - avg("misfit").over(match_window))
    is_source_city = (F.sum("excess").over(run_window) <= 0).eqNullSafe(True)
    copied = (
        scored.where("changes")
        .withColumn("borrowed", ~is_source_city)
        .where("borrowed")
    )
    return materialize(copied.select("city", "hour", "apart_km"), "borrowed-hours")


def _assign_constant_runs(hourly: DataFrame) -> DataFrame:
    """Return non-null values per city, measure and hour, with their constant-value run ID and length."""
    series = hourly.select(*_LOCATION_KEY, "hour", "off_site_km", inline("measures"))
    state = struct("value", when(~col("steady"), col("hour")))
    runs = assign_run_ids(
        filter_valid_rows(series, ["value"]), _SERIES_KEY, "hour", state, _MAX_GAP_HOURS
    )
    return runs.withColumn(
        "run_hours", count("*").over(Window.partitionBy(*_SERIES_KEY, "run"))
    )


def _find_stuck_runs(runs: DataFrame, thresholds: FaultThresholds) -> DataFrame:
    """Return one row per constant-value run that is improbably long given the measure's repeat rate.

    The median rate across cities is used, so a permanently stuck sensor cannot mask itself. A
    low-resolution sensor, identified by its many short runs, uses its own rate. Values at a range
    boundary, such as zero precipitation, can persist for days and need a much longer run to be
    flagged.
    """
    boundary_checks = {
        name: col("value").isin(bounds.low, bounds.high)
        for name, bounds in PHYSICAL_RANGES.items()
    }
    is_at_boundary = _select_by_measure(boundary_checks).eqNullSafe(True)
    runs = runs.withColumn("resting", is_at_boundary)
    rate_key = ["measure", "resting"]
    run_length = col("run_hours")
    is_short = col("run_hours") < thresholds.stuck_hours
    aggregations = {
        "run_hours": count("*"),
        "repeats": F.sum(1 - 1 / run_length),
        "value": F.max("value"),
        "first_hour": F.min("hour"),
        "last_hour": F.max("hour"),
        "first": F.min("first"),
        "last": F.max("last"),
        "readings": F.sum("readings"),
    }
    # Short runs only contribute to the repeat rates, so pool them per series under a null run ID.
    runs = runs.withColumn("run", when(~is_short, col("run")))
    runs = materialize(
        summarize(runs, ["city", *rate_key, "run"], aggregations), "constant-runs"
    )
    is_pooled = col("run").isNull()
    city_rates = {
        "rate": F.sum("repeats") / F.sum(run_length),
        "short_rate": F.max(when(is_pooled, col("repeats") / run_length)),
    }
    city_rates = materialize(
        summarize(runs, ["city", *rate_key], city_rates), "repeat-rates"
    )
    median_rates = summarize(
        city_rates, rate_key, {"usual_rate": percentile_approx("rate", 0.5)}
    )
    repeat_rate = greatest("usual_rate", "short_rate")
    run_probability = F.pow(
        repeat_rate,
        (run_length - 1) / when(col("resting"), HOURS_PER_DAY / 4).otherwise(1),
    )
    runs_with_rates = join_dimension(
        runs.where(~is_pooled),
        join_dimension(city_rates, median_rates, rate_key),
        ["city", *rate_key],
    )
    return materialize(
        runs_with_rates.where(run_probability < thresholds.stuck_chance), "stuck-runs"
    )


def _exclude_runs(hourly: DataFrame, runs: DataFrame, num_buckets: int) -> DataFrame:
    """Return non-null values per city, measure and hour, excluding those covered by ``runs``."""

    def covers_row(run: Column) -> Column:
        is_in_interval = col("hour").between(run["first_hour"], run["last_hour"])
        return is_in_interval & (run["measure"] == col("measure"))

    intervals = {"runs": collect_list(struct("measure", "first_hour", "last_hour"))}
    intervals = summarize(runs.repartition(num_buckets, "city"), ["city"], intervals)
    hourly = _join_by_city(hourly, intervals, "left")
    series = filter_valid_rows(
        hourly.select(*_LOCATION_KEY, "hour", "runs", inline("measures")), ["value"]
    )
    return series.where(~exists("runs", covers_row).eqNullSafe(True)).drop("runs")


def _aggregate_city_days(series: DataFrame) -> DataFrame:
    """Aggregate to one row per city, measure and day.

    ``departure`` is the median deviation from the baseline. ``follows`` is the correlation with the
    baseline daily temperature cycle, scaled for sample size.
    """
    hour = col("hour")
    hour_of_day_window = Window.partitionBy(*_SERIES_KEY, pmod(hour, HOURS_PER_DAY))
    with_baseline = series.withColumns(
        {
            "normal": percentile("value", 0.5).over(hour_of_day_window),
            "day": floor(hour / HOURS_PER_DAY),
        }
    )
    deviation = col("value") - col("normal")
    baseline_stddev = stddev_pop("normal")
    correlation = try_divide(
        covar_pop("value", "normal"), stddev_pop("value") * baseline_stddev
    )
    has_daily_cycle = (col("measure") == "temperature_c") & (
        baseline_stddev > _MIN_STDDEV["temperature_c"]
    )
    aggregations = {
        "first": F.min("first"),
        "last": F.max("last"),
        "readings": F.sum("readings"),
        "hours": count("*"),
        "level": avg("normal"),
        "departure": percentile(deviation, 0.5),
        "scatter": stddev_samp(deviation),
        "follows": when(has_daily_cycle, correlation * sqrt(count("*") - 1)),
        "latitude": F.max("latitude"),
        "longitude": F.max("longitude"),
    }
    return summarize(with_baseline, [*_SERIES_KEY, "day"], aggregations)


def _with_residuals(daily: DataFrame, thresholds: FaultThresholds) -> DataFrame:
    """Add the residual not explained by neighbours (``error``) and its expected size (``usual_error``).

    Neighbours are cities in the same grid cell, which avoids a pairwise join. The expected error is
    larger for days with few hours or high variance, since weather adds variance and drift does not.
    """
    gridded = daily.withColumn(
        "cube", to_grid_cell(_position(), thresholds.neighbourhood_km)
    )
    global_key = ["measure", "day"]
    cell_key = ["measure", "day", "cube"]
    quantiles = struct(
        percentile_approx("departure", 0.5).alias("departure"),
        percentile_approx("level", [0.25, 0.5, 0.75]).alias("levels"),
    )
    reliable_quantiles = when(count("*") >= _MIN_NEIGHBOURHOOD, quantiles)
    enriched = gridded
    for scope, keys in {"nearby": cell_key, "all": global_key}.items():
        stats = materialize(
            summarize(gridded, keys, {scope: reliable_quantiles}), f"{scope}-days"
        )
        stats = broadcast_if_small(stats, _BROADCAST_NEIGHBOUR_BYTES)
        enriched = join_dimension(enriched, stats, keys)
    enriched = enriched.withColumn("neighbours", coalesce("nearby", "all"))

    def compute_residual(coupling: Column | float) -> Column:
        return col("departure") - coupling * coalesce("neighbours.departure", lit(0.0))

    coupling_losses = (
        struct(
            F.sum(F.abs(compute_residual(coupling))).over(
                Window.partitionBy(*_SERIES_KEY)
            ),
            lit(coupling),
        )
        for coupling in _COUPLINGS
    )
    robust_stddev = greatest(
        _series_median(F.abs("error")) * _MAD_TO_STDDEV, _select_by_measure(_MIN_STDDEV)
    )
    sampling_error = coalesce(_series_median("scatter"), lit(0.0)) / sqrt("hours")
    daily_noise = greatest(sampling_error, col("scatter") - _series_median("scatter"))
    return enriched.withColumn(
        "error", compute_residual(least(*coupling_losses)["col2"])
    ).withColumn("usual_error", hypot(robust_stddev, daily_noise))


def _correct_drifted_baseline(
    daily: DataFrame, thresholds: FaultThresholds
) -> DataFrame:
    """Re-centre ``error`` on the unaffected days when a drift has become the baseline.

    A drifted baseline is far from the neighbours' baseline, while some days return to their level.
    A city with a permanent offset, such as one at high altitude, has no such days and is unchanged.
    """
    q1, median, q3 = (col("neighbours.levels")[quartile] for quartile in range(3))
    spread = greatest(
        _series_median(q3 - q1) / 2 * _MAD_TO_STDDEV, _select_by_measure(_MIN_STDDEV)
    )
    baseline_offset = _series_median(col("level") - median)
    residual = col("error")
    is_suspect = F.abs(baseline_offset) > thresholds.normal_deviations * spread
    flagged = daily.withColumn(
        "returned",
        is_suspect & (F.abs(baseline_offset + residual) < F.abs(baseline_offset) / 2),
    )
    has_enough_days = (
        count_if("returned").over(Window.partitionBy(*_SERIES_KEY))
        >= thresholds.drift_days
    )
    correction = when(
        has_enough_days, _series_median(when(col("returned"), residual))
    ).otherwise(0.0)
    return flagged.withColumn("error", residual - correction)


def _merge_faulty_days(daily: DataFrame, thresholds: FaultThresholds) -> DataFrame:
    """Merge consecutive days with the same fault type (and the same sign, for drift) into runs.

    A single day without readings does not end a run.
    """
    residual, fault = col("error"), col("fault")
    excess = F.abs(residual) / col("usual_error") - thresholds.drift_deviations
    fault_rules = {
        "misplaced": col("follows") < -thresholds.inverted_deviations,
        "drifting": excess > 0,
    }
    is_drifting = fault == "drifting"
    state = struct(fault, is_drifting & (residual > 0))
    runs = assign_run_ids(
        daily.withColumn("fault", first_matching_label(fault_rules)),
        _SERIES_KEY,
        "day",
        state,
        2,
    )
    is_confirmed = (count("*") >= thresholds.drift_days) & (
        F.sum(excess) >= thresholds.drift_evidence
    )
    aggregations = {
        **_fault_aggregations(avg(when(is_drifting, residual))),
        "proven": is_confirmed,
    }
    fault_runs = summarize(runs.where(fault.isNotNull()), _FAULT_RUN_KEY, aggregations)
    return fault_runs.where(~is_drifting | col("proven")).drop("proven")
