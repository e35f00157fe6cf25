"""Audits of the weather feed and its ingestion: late arrivals, revisions, gaps and drift."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collate,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    to_date,
    when,
)

from tierforge.functions.conditions import is_distinct_from, first_matching_label
from tierforge.functions.dates import HOURS_PER_DAY, utc_timestamp
from tierforge.functions.text import strip_to_null
from tierforge.operators.cleaning import classify, filter_valid_rows, union_all
from tierforge.operators.joins import join_dimension, semi_join
from tierforge.operators.latest import latest_per_key
from tierforge.operators.panel import (
    count_non_null_values,
    coverage_from_counts,
    densify,
)
from tierforge.operators.series import (
    covered_hours,
    find_hourly_gaps,
    revision_summary,
    count_timestamps_per_day,
)
from tierforge.operators.summaries import high_water_mark, summarize
from tierforge.quality.violations import check_relationships
from tierforge.session import materialize
from tierforge.weather.models import DAILY_KEY, OBSERVED_VALUES, READING_KEY

_DRIFT_KINDS = ("missing", "stale")


def summarize_arrival_delays(staged: DataFrame) -> DataFrame:
    """Count the first arrivals and last revisions of readings by delay in days.

    ``settled_share`` is the fraction of readings whose latest version a lookback that long captures.
    """

    def delay_in_days(ingested_at):
        return datediff(ingested_at.cast("date"), to_date("observed_at"))

    delays = array(
        delay_in_days(F.min("ingested_at")), delay_in_days(F.max("ingested_at"))
    )
    arrivals = summarize(
        filter_valid_rows(staged, READING_KEY), READING_KEY, {"delays": delays}
    )
    counts = summarize(
        arrivals.select(posexplode("delays").alias("is_last", "delay_days")),
        ["delay_days"],
        {
            "first_arrivals": F.sum(1 - col("is_last")),
            "last_arrivals": F.sum("is_last"),
        },
    )
    # Unpartitioned windows are safe here: there is only one row per distinct delay.
    running_window = Window.orderBy("delay_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("last_arrivals")
    return counts.withColumn(
        "settled_share", total.over(running_window) / total.over(full_window)
    )


def find_lookback_drift(
    staged: DataFrame, last_full_load: datetime, lookback_days: int = 3
) -> DataFrame:
    """Return the readings a lookback run would miss or leave stale, with the ``dt`` to backfill.

    Compares a full refresh against a full load at ``last_full_load`` followed by one lookback
    run. Neither table is built: a single aggregation per key derives both results.
    """
    ingested_at = col("ingested_at")
    in_full_load = ingested_at < utc_timestamp(last_full_load)
    max_loaded_date = high_water_mark(staged.where(in_full_load), "observed_at").cast(
        "date"
    )
    first_dt = coalesce(
        date_sub(max_loaded_date, lookback_days).cast("string"), lit("")
    )
    df = filter_valid_rows(staged, ["observed_at"]).withColumn(
        "reread", col("dt") >= first_dt
    )
    max_per_load = (
        F.max(when(cond, ingested_at)) for cond in (col("reread"), in_full_load)
    )
    latest_df = latest_per_key(
        df, READING_KEY, ["ingested_at"], stored_ingested_at=coalesce(*max_per_load)
    )
    stored_ingested_at = col("stored_ingested_at")
    return latest_df.where(is_distinct_from(stored_ingested_at, ingested_at)).select(
        *READING_KEY,
        first_matching_label({"missing": stored_ingested_at.isNull()}, "stale").alias(
            "problem"
        ),
        stored_ingested_at,
        ingested_at.alias("newest_ingested_at"),
        col("dt").alias("backfill_dt"),
    )


def compute_backfill_windows(drift: DataFrame) -> DataFrame:
    """Group the output of ``find_lookback_drift`` into the fewest contiguous ``dt`` ranges.

    Load them with ``plans.repair_weather``, in any order. An ordinary backfill would also overwrite
    revisions that came from ``dt`` partitions outside the ranges.
    """
    counts = {
        f"{kind}_readings": count_if(col("problem") == kind) for kind in _DRIFT_KINDS
    }
    days = summarize(drift.withColumn("day", to_date("backfill_dt")), ["day"], counts)
    # Gaps and islands: consecutive days share the same date minus row number.
    # The unpartitioned window is safe because there is only one row per day.
    island_key = date_sub("day", row_number().over(Window.orderBy("day")))
    aggs = {"start_date": F.min("day"), "end_date": F.max("day")}
    aggs |= {name: F.sum(name) for name in counts}
    return summarize(days.withColumn("stretch", island_key), ["stretch"], aggs).drop(
        "stretch"
    )


def find_misspelt_cities(staged: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each city name missing from ``locations``, its raw row count and its likely match.

    Matching ignores case, accents, Unicode normalization form and surrounding whitespace.
    ``listed_city`` is null unless exactly one listed name matches.
    """
    match_key = collate(strip_to_null(col("city")), "UNICODE_CI_AI")
    orphans = check_relationships(staged, "city", locations, "city")
    unmatched = orphans.withColumn("spelling", match_key)
    candidates = summarize(
        locations.select("city").distinct().withColumn("spelling", match_key),
        ["spelling"],
        {"names_alike": count("*"), "first_alike": F.min("city")},
    )
    return join_dimension(unmatched, candidates, ["spelling"], "left").select(
        "city",
        "rows_found",
        when(col("names_alike") == 1, col("first_alike")).alias("listed_city"),
        coalesce("names_alike", lit(0)).alias("names_alike"),
    )


def summarize_reingestion_changes(staged: DataFrame) -> DataFrame:
    """Summarize the changes and lost values for each reading ingested more than once.

    Most city-days are ingested once. A cheap count finds the rest, so only those need sorting.
    """
    valid_df = filter_valid_rows(staged, READING_KEY).drop("dt")
    counts = count_timestamps_per_day(valid_df, ["city"], "observed_at")
    reloaded_days = materialize(
        counts.where(col("rows") > col("times")), "reloaded-days"
    )
    dated_df = valid_df.withColumn("day", to_date("observed_at"))
    reloaded_df = semi_join(dated_df, reloaded_days, ["city", "day"]).drop("day")
    versions = latest_per_key(reloaded_df, [*READING_KEY, "ingested_at"], order_by=[])
    revisions = revision_summary(versions, READING_KEY, "ingested_at", OBSERVED_VALUES)
    return revisions.where(col("versions") > 1).select(
        *READING_KEY,
        "versions",
        "changed_versions",
        col("first.temperature_c").alias("first_temperature_c"),
        col("last.temperature_c").alias("last_temperature_c"),
        "values_lost",
    )


def find_incomplete_city_days(staged: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the days with missing hours between each city's first and last listing dates."""
    listed_days = sequence(F.min("dt").cast("date"), F.max("dt").cast("date"))
    expected = summarize(
        filter_valid_rows(locations, ["city"]), ["city"], {"days": listed_days}
    )
    city_days = densify(
        expected.select("city", explode("days").alias("day")),
        covered_hours(staged, ["city"], "observed_at"),
        ["city", "day"],
    ).select(
        "city",
        col("day").alias("observed_date"),
        coalesce(bit_count("hour_mask"), lit(0)).alias("hours_covered"),
    )
    gaps = city_days.where(col("hours_covered") < HOURS_PER_DAY)
    return classify(
        gaps, "problem", {"absent": col("hours_covered") == 0}, "incomplete"
    )


def find_outages(staged: DataFrame) -> DataFrame:
    """Return the ranges of consecutive missing hours to refetch for each non-null city."""
    return find_hourly_gaps(
        filter_valid_rows(staged, ["city"]), ["city"], "observed_at"
    )


def compute_measure_coverage(hourly: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the percentage of non-null readings per region, day and measure.

    Readings are pre-aggregated by city and day before joining to ``cities`` to avoid join skew.
    """
    keys = ["region", "observed_date"]
    city_days = count_non_null_values(hourly, DAILY_KEY, OBSERVED_VALUES)
    with_region = join_dimension(
        city_days, cities.select("city", "region"), ["city"], "left"
    )
    aggs = {name: F.sum(name) for name in ("expected", *OBSERVED_VALUES)}
    return coverage_from_counts(
        summarize(with_region, keys, aggs), keys, OBSERVED_VALUES
    ).select(
        *keys,
        col("column_name").alias("measure"),
        col("expected").alias("readings"),
        "with_value",
        "missing",
        "coverage_pct",
    )


def count_rows_per_day(**tables: DataFrame) -> DataFrame:
    """Count rows per ``observed_date``, in one column per table named by its keyword; 0 if none."""
    tagged = (
        df.select("observed_date", lit(name).alias("table"))
        for name, df in tables.items()
    )
    counts = {name: count_if(col("table") == name) for name in tables}
    return summarize(union_all(*tagged), ["observed_date"], counts)


def reconcile_layers(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare each day's row count in the hourly table with the daily table's totals.

    ``daily_hours`` differs from ``hourly_rows`` on days whose daily summary is stale.
    """
    from_hourly = col("hours_observed").isNull()
    from_daily = col("hours_observed").isNotNull()
    combined_df = union_all(
        hourly.select("observed_date", "ingested_at"),
        daily.select("observed_date", "hours_observed"),
    )
    aggs = {
        "hourly_rows": count_if(from_hourly),
        "newest_ingested_at": F.max("ingested_at"),
        "daily_rows": count_if(from_daily),
        "daily_hours": coalesce(F.sum("hours_observed"), lit(0)),
    }
    return summarize(combined_df, ["observed_date"], aggs).where(col("hourly_rows") > 0)
