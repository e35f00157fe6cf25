"""Weather jobs. The hourly and daily tables are incremental: only affected days are rewritten.

All state is stored in the tables. If a run is interrupted at any point, rerunning it with the same
dates produces the same tables as an uninterrupted run. Restarting a lookback run also loses no
data, because each table's lookback is relative to its own latest day.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from tierforge.operators.incremental import (
    LoadWindow,
    changed_groups,
    filter_to_groups,
    incremental_load,
    merge_into,
    filter_newer_rows,
)
from tierforge.operators.joins import join_null_safe
from tierforge.plans.layers import BuildResult, Gate, Layer, LayerResult, PipelineRun
from tierforge.plans.lookups import LOOKUP_TABLES, store_lookups
from tierforge.quality.checks import Tables
from tierforge.quality.tallies import DailyRows
from tierforge.session import materialize, run_concurrently
from tierforge.sources import Lake, Sources, StoredTable
from tierforge.sources.days import ALL_DAYS, DayRange, select_days
from tierforge.sources.lake import BRONZE, GOLD, SILVER, TableSpec
from tierforge.sources.tables import Part
from tierforge.weather import checks, models

DOMAIN = "weather"
INPUTS = ("weather_hourly", "weather_locations", "weather_codes")
STAGING = (models.STG_WEATHER_HOURLY, models.STG_LOCATIONS)
GOLD_MODELS = (models.DIM_CITY, models.FCT_WEATHER_DAILY)
TABLES = (LOOKUP_TABLES["weather_codes"], models.INT_WEATHER_HOURLY, *GOLD_MODELS)

# Daily table metadata keys: the last aggregated hourly version, and the days that are still stale.
_SUMMARIZED = "hourly_version"
_BEHIND = "days_behind"

_log = logging.getLogger(__name__)


def load_codes(sources: Sources, lake: Lake) -> Tables:
    """Overwrite the weather code lookup table and return it keyed by table name."""
    return store_lookups(lake, {"weather_codes": sources.read("weather_codes")})


def load_hourly(
    sources: Sources, lake: Lake, window: LoadWindow = LoadWindow()
) -> StoredTable:
    """Upsert readings from the window's ``dt`` partitions into the hourly table."""
    table = lake.table(models.INT_WEATHER_HOURLY)
    is_full_refresh = window.rebuilds(table)
    target_kwargs = {"replacing" if is_full_refresh else "merging_into": table}

    def build(days: DayRange) -> DataFrame:
        raw = sources.read("weather_hourly", days)
        staged = models.STG_WEATHER_HOURLY.read(sources, weather_hourly=raw)
        return models.int_weather_hourly(
            staged, sources.read("weather_codes"), **target_kwargs
        )

    if window.repair and not is_full_refresh:
        return repair_hourly(sources, lake, window.days(table))
    return incremental_load(table, build, models.READING_KEY, window, arranged=True)


def repair_hourly(
    sources: Sources, lake: Lake, days: DayRange = ALL_DAYS
) -> StoredTable:
    """Upsert missing or newer readings from the raw ``days`` partitions into the hourly table.

    Only (city, day) groups that differ from the stored data are compared row by row.
    """
    table = lake.table(models.INT_WEATHER_HOURLY)
    raw = sources.read("weather_hourly", days)
    staged = models.STG_WEATHER_HOURLY.read(sources, weather_hourly=raw)
    existing = table.read()
    compare_columns = ["observed_at", *models.DEDUP_ORDER_COLUMNS]
    changed_keys = changed_groups(
        models.deduplicate_readings_by_day(staged),
        existing,
        models.DAILY_KEY,
        compare_columns,
    )
    staged = filter_to_groups(staged, changed_keys, ["city", to_date("observed_at")])
    existing = filter_to_groups(existing, changed_keys, models.DAILY_KEY)
    readings = models.int_weather_hourly(
        staged, sources.read("weather_codes"), carry=["dt"]
    )
    upserts = filter_newer_rows(
        readings, existing, models.READING_KEY, models.DEDUP_ORDER_COLUMNS
    )
    upserts = materialize(upserts, "missed-readings")
    raw_days = sorted(str(day) for (day,) in upserts.select("dt").distinct().collect())
    _log.info("Raw days that hold missed readings: %s", ", ".join(raw_days) or "none")
    return (
        merge_into(table, upserts.drop("dt"), models.READING_KEY) if raw_days else table
    )


def load_daily(
    sources: Sources, lake: Lake, window: LoadWindow = LoadWindow()
) -> StoredTable:
    """Aggregate the hourly table into the daily table for the days in ``window``."""
    hourly = lake.table(models.INT_WEATHER_HOURLY)
    daily = lake.table(models.FCT_WEATHER_DAILY)

    def build(days: DayRange) -> DataFrame:
        return models.fct_weather_daily(
            hourly.read(days), sources.read("weather_codes")
        )

    metadata = {_SUMMARIZED: hourly.version(), _BEHIND: []}
    if not window.rebuilds(daily):
        if window.repair or window.catch_up:
            return catch_up_daily(sources, lake)
        load_days = window.days(daily)
        stale_partitions = _find_stale_partitions(hourly, daily)
        pending_days = sorted(
            {
                str(partition.day)
                for partition in stale_partitions or ()
                if partition.day not in load_days
            }
        )
        metadata = (
            None if stale_partitions is None else {**metadata, _BEHIND: pending_days}
        )
    return incremental_load(daily, build, models.DAILY_KEY, window, metadata)


def catch_up_daily(
    sources: Sources,
    lake: Lake,
    metadata: Mapping | None = None,
    verify_all: bool = False,
) -> StoredTable:
    """Recompute stale daily aggregates from the hourly table and upsert the changed rows.

    A late-arriving reading is stored under its observation date, which may fall outside the window
    that the run aggregates. Table versions identify the candidate partitions without a scan.
    With ``verify_all``, every partition is aggregated and compared.
    """
    hourly = lake.table(models.INT_WEATHER_HOURLY)
    daily = lake.table(models.FCT_WEATHER_DAILY)
    metadata = {**(metadata or {}), _SUMMARIZED: hourly.version(), _BEHIND: []}
    codes = sources.read("weather_codes")
    if (stale_partitions := _find_stale_partitions(hourly, daily)) is None:
        return daily.replace(models.fct_weather_daily(hourly.read(), codes), metadata)
    partitions = hourly.parts() if verify_all else stale_partitions
    aggregates = models.fct_weather_daily(hourly.read_parts(partitions), codes)
    existing = daily.read({partition.day for partition in partitions})
    upserts = join_null_safe(aggregates, existing, aggregates.columns, "left_anti")
    return merge_into(daily, upserts, models.DAILY_KEY, metadata)


def _find_stale_partitions(hourly: StoredTable, daily: StoredTable) -> set[Part] | None:
    """Return hourly partitions pending aggregation, or None if ``daily`` needs a full refresh."""
    metadata = daily.notes()
    aggregated_version = metadata.get(_SUMMARIZED, 0)
    pending_days = metadata.get(_BEHIND, ())
    if not daily.exists() or hourly.replaced_after(aggregated_version):
        return None
    return hourly.parts(aggregated_version) | {
        partition for partition in hourly.parts() if str(partition.day) in pending_days
    }


def load_cities(sources: Sources, lake: Lake) -> StoredTable:
    """Overwrite the city dimension."""
    locations = models.STG_LOCATIONS.publish(sources)
    return lake.table(models.DIM_CITY).replace(models.dim_city(locations))


def refresh_weather(
    sources: Sources, lake: Lake, window: LoadWindow = LoadWindow()
) -> tuple[StoredTable, StoredTable]:
    """Load the hourly and then the daily table for ``window`` without checks, and return both."""
    return load_hourly(sources, lake, window), load_daily(sources, lake, window)


def run_weather_days(
    sources: Sources, lake: Lake, start: date, end: date | None = None
) -> LayerResult:
    """Run the scheduled load for ``start`` (through ``end``, if given) and record completeness."""
    _, daily = refresh_weather(sources, lake, LoadWindow(start, end))
    completeness = checks.build_completeness_check(start, end)
    return PipelineRun(lake, DOMAIN, start).check(
        GOLD, [completeness], {completeness.table: daily.read()}
    )


def build_weather(
    sources: Sources,
    lake: Lake,
    window: LoadWindow = LoadWindow(),
    gate: Gate = Gate(),
    check_all_days: bool = True,
) -> BuildResult:
    """Build the weather domain, recording each layer's check results before building the next.

    Results cover all days, but raw and hourly day partitions that are unchanged since their last
    check are not rescanned. If ``check_all_days`` is False, results cover only the days this run
    reads or rewrites: historical failures do not block it, and older directories are not listed.
    """
    hourly_table = lake.table(models.INT_WEATHER_HOURLY)
    raw_days = ALL_DAYS if check_all_days else window.days(hourly_table)
    # Capture signatures before listing files, so a file arriving in between is counted next run.
    raw_signatures = sources.day_signatures("weather_hourly") if check_all_days else {}
    # Pin the inputs so the build and the checks see the same data, even if files arrive mid-run.
    sources = sources.pinned("weather_hourly", days=raw_days).pinned(*INPUTS)

    def get_raw_by_day() -> dict[str, DailyRows]:
        read_days = partial(select_days, sources.read("weather_hourly"), "dt")
        return (
            {"weather_hourly": DailyRows("dt", raw_signatures, read_days)}
            if raw_signatures
            else {}
        )

    def get_hourly_by_day() -> dict[str, DailyRows]:
        signatures = hourly_table.day_signatures()
        daily_rows = DailyRows(
            "observed_date", signatures, hourly_table.read, time_column="observed_at"
        )
        return {models.INT_WEATHER_HOURLY.name: daily_rows} if check_all_days else {}

    def load_table(spec: TableSpec, loader: Callable[..., StoredTable]) -> Tables:
        baseline_version = 0 if check_all_days else lake.table(spec).version()
        table = loader(sources, lake, window)
        return {spec.name: table.read(table.days(written_after=baseline_version))}

    def read_bronze() -> Tables:
        return {name: sources.read(name) for name in INPUTS}

    def build_silver() -> Tables:
        views = {model.name: model.publish(sources) for model in STAGING}
        lookups, hourly = run_concurrently(
            lake.spark,
            partial(load_codes, sources, lake),
            partial(load_table, models.INT_WEATHER_HOURLY, load_hourly),
        )
        return {**views, **lookups, **hourly}

    def build_gold() -> Tables:
        cities, daily = run_concurrently(
            lake.spark,
            partial(load_cities, sources, lake),
            partial(load_table, models.FCT_WEATHER_DAILY, load_daily),
        )
        return {models.DIM_CITY.name: cities.read(), **daily}

    layers = (
        Layer(BRONZE, read_bronze, checks.BRONZE_CHECKS, by_day=get_raw_by_day),
        Layer(
            SILVER,
            build_silver,
            checks.SILVER_CHECKS,
            [models.INT_WEATHER_HOURLY],
            get_hourly_by_day,
        ),
        Layer(
            GOLD,
            build_gold,
            checks.build_gold_checks(window.start, window.end),
            GOLD_MODELS,
        ),
    )
    return PipelineRun(lake, DOMAIN, window.start).build(layers, gate)
