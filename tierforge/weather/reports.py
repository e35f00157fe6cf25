"""Reports built on the weather models for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    grouping,
    to_date,
    unix_date,
)

from tierforge.functions.conditions import first_matching_label
from tierforge.functions.dates import to_epoch_hour, from_epoch_hour, week_start
from tierforge.functions.numeric import safe_ratio, stable_sum
from tierforge.operators.cleaning import classify, filter_valid_rows
from tierforge.operators.joins import join_dimension
from tierforge.operators.latest import dedup_latest
from tierforge.operators.series import (
    as_of_join,
    interpolate_gaps,
    assign_run_ids,
    build_version_history,
)
from tierforge.operators.sketches import quantile_summary
from tierforge.operators.summaries import summarize
from tierforge.weather.models import (
    CITY_ATTRIBUTES,
    RAW_COLUMN_NAMES,
    get_valid_temperatures,
)


def build_daily_report(daily_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Report each listed city's daily high, precipitation and worst condition, latest day first."""
    return (
        join_dimension(daily_df, cities_df.select("city", "region"), ["city"])
        .select(
            "observed_date",
            "region",
            "city",
            "temperature_max_c",
            "precipitation_total_mm",
            "most_severe_weather_description",
        )
        .orderBy(desc("observed_date"), asc_nulls_last("region"), "city")
    )


def build_weekly_rollup(daily_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Roll up weekly weather for the listed cities by state, by region and overall.

    Daily rows are pre-aggregated to one row per city and week. This shrinks the input to the join
    and the rollup sevenfold, and replaces a distinct count of cities with a plain count.
    """
    temperature_aggs = {
        "temperature_min_c": F.min("temperature_min_c"),
        "temperature_max_c": F.max("temperature_max_c"),
    }
    city_weeks_df = summarize(
        daily_df.withColumn("week_start", week_start(col("observed_date"))),
        ["city", "week_start"],
        {
            "days": count("*"),
            "rainy_days": count_if(col("hours_with_precipitation") > 0),
            "rain_mm": stable_sum(col("precipitation_total_mm")),
            "gauged_days": count("precipitation_total_mm"),
            **temperature_aggs,
        },
    )
    enriched_df = join_dimension(
        city_weeks_df, cities_df.select("city", "region", "state"), ["city"]
    )
    grouping_sets = [
        ["week_start", "region", "state"],
        ["week_start", "region"],
        ["week_start"],
    ]
    level_conditions = {
        "all": grouping("region") == 1,
        "region": grouping("state") == 1,
    }
    level = first_matching_label(level_conditions, "state")
    aggregations = {
        "cities": count("*"),
        "city_days": F.sum("days"),
        "rainy_city_days": F.sum("rainy_days"),
        **temperature_aggs,
        "precipitation_avg_mm": safe_ratio(
            stable_sum(col("rain_mm")), F.sum("gauged_days")
        ),
    }
    return (
        enriched_df.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("level"),
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        .select("week_start", "level", "region", "state", *aggregations)
    )


def build_city_history(locations_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 attribute history of each non-null city from raw daily snapshots."""
    snapshots_df = dedup_latest(
        filter_valid_rows(locations_df, ["city"]), ["city", "dt"]
    )
    return build_version_history(snapshots_df, ["city"], "dt", CITY_ATTRIBUTES)


def join_city_history(daily_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join each daily row to the ``build_city_history`` version that was valid on its date.

    The city dimension holds only the latest state and region, so joining to it restates a city's
    entire history whenever the city is reassigned. This as-of join preserves point-in-time values.
    """
    effective_date = to_date("valid_from").alias("observed_date")
    versions_df = history_df.select(
        "city", effective_date, "version", "state", "region"
    )
    return as_of_join(daily_df, versions_df, ["city"], "observed_date")


def find_precipitation_spells(daily_df: DataFrame) -> DataFrame:
    """Find runs of consecutive 'wet' or 'dry' days per non-null city, with precipitation hours.

    A day with null precipitation cannot be classified, so it ends the current spell.
    """
    precipitation_hours = col("hours_with_precipitation")
    valid_df = filter_valid_rows(daily_df, ["city", "precipitation_total_mm"])
    classified_df = classify(valid_df, "kind", {"wet": precipitation_hours > 0}, "dry")
    indexed_df = classified_df.withColumn("day", unix_date("observed_date"))
    runs_df = assign_run_ids(indexed_df, ["city"], "day", col("kind"), max_step=1)
    aggregations = {
        "first_day": F.min("observed_date"),
        "last_day": F.max("observed_date"),
        "days": count("*"),
        "hours_with_precipitation": F.sum(precipitation_hours),
    }
    return summarize(runs_df, ["city", "run", "kind"], aggregations).drop("run")


def resample_temperatures(staged_df: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample valid temperatures hourly, interpolating gaps of up to ``max_gap_hours``."""
    temperatures_df = get_valid_temperatures(staged_df).withColumn(
        "hour", to_epoch_hour(col("observed_at"))
    )
    return interpolate_gaps(
        temperatures_df, ["city"], "hour", "temperature_c", max_gap_hours
    ).select(
        "city",
        from_epoch_hour(col("hour")).alias("observed_at"),
        "temperature_c",
        "is_filled",
    )


def estimate_measure_quantiles(hourly_df: DataFrame) -> DataFrame:
    """Estimate p05, p50 and p95 per non-null city and measure, using the raw measure names."""
    renamed_df = filter_valid_rows(hourly_df, ["city"]).withColumnsRenamed(
        RAW_COLUMN_NAMES
    )
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return quantile_summary(
        renamed_df, ["city"], list(RAW_COLUMN_NAMES.values()), quantiles
    )
