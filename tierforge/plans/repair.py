"""Repair missing readings and stale labels in the weather tables without a full refresh."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from tierforge.functions.conditions import is_distinct_from
from tierforge.operators.cleaning import union_all
from tierforge.operators.incremental import changed_groups, filter_to_groups
from tierforge.operators.joins import join_null_safe, lookup_enrich
from tierforge.operators.summaries import summarize
from tierforge.plans.lookups import load_lookups
from tierforge.plans.weather import catch_up_daily, repair_hourly
from tierforge.sources import Lake, Sources, StoredTable
from tierforge.sources.days import ALL_DAYS, DayRange
from tierforge.weather.models import (
    DAILY_KEY,
    FCT_WEATHER_DAILY,
    INT_WEATHER_HOURLY,
    READING_KEY,
)

# Maps each labelled table to its (code column, description column).
_LABEL_COLUMNS = {
    INT_WEATHER_HOURLY: ("weather_code", "weather_description"),
    FCT_WEATHER_DAILY: ("most_severe_weather_code", "most_severe_weather_description"),
}


def repair_weather(
    sources: Sources, lake: Lake, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Reconcile the tables with the raw data for ``days``, and return daily row and change counts.

    Unlike a backfill, a repair replaces a stored reading only with one that ranks higher in the
    deduplication order. Correct rows therefore never regress, ranges can be repaired in any order,
    and repairing all days is equivalent to a full refresh. Unaffected partitions are not rewritten.
    """
    hourly = lake.table(INT_WEATHER_HOURLY)
    daily = lake.table(FCT_WEATHER_DAILY)
    hourly_before, daily_before = (
        (table.read(), table.version()) for table in (hourly, daily)
    )
    repair_hourly(sources, lake, days)
    catch_up_daily(sources, lake, verify_all=days == ALL_DAYS)
    flags = union_all(
        _flag_changes("hourly", hourly, READING_KEY, *hourly_before),
        _flag_changes("daily", daily, DAILY_KEY, *daily_before),
    )
    aggregations = {name: count_if(name) for name in flags.columns[1:]}
    return summarize(flags, ["observed_date"], aggregations)


def apply_code_edits(codes: DataFrame, edits: Mapping[int, str | None]) -> DataFrame:
    """Return the code lookup with ``edits`` upserted. A description of None deletes the code."""
    entries = [
        struct(lit(code), lit(label))
        for code, label in edits.items()
        if label is not None
    ]
    upserts = array(entries).cast(
        "array<struct<weather_code: bigint, description: string>>"
    )
    is_edited = col("weather_code").isin(list(edits)).eqNullSafe(True)
    return union_all(
        codes.where(~is_edited), codes.sparkSession.range(1).select(inline(upserts))
    )


def relabel_weather(lake: Lake, codes: DataFrame) -> DataFrame:
    """Overwrite the lookup table with ``codes`` and update all hourly and daily descriptions.

    Incremental runs label only the days they load. Null or duplicate codes are rejected before
    anything is written. Raw readings are not scanned, and only partitions with stale labels are
    rewritten. Returns the current label, row count and relabelled row count per table and code.
    """
    sources = Sources(lake.spark, names={"weather_codes": codes})
    codes = load_lookups(sources, lake, ["weather_codes"])["weather_codes"]
    counts = (
        _relabel(spec.name, lake.table(spec), codes, *_LABEL_COLUMNS[spec])
        for spec in _LABEL_COLUMNS
    )
    return union_all(*counts)


def _relabel(
    table_name: str,
    table: StoredTable,
    codes: DataFrame,
    code_column: str,
    label_column: str,
) -> DataFrame:
    def with_new_label(df: DataFrame) -> DataFrame:
        return lookup_enrich(
            df, codes, code_column, {"description": "_new"}, lookup_key="weather_code"
        )

    def count_by_label(df: DataFrame, *aliases: str) -> DataFrame:
        return (
            df.groupBy(code_column, label_column).count().toDF("weather_code", *aliases)
        )

    before_df = table.read()
    if stale_partitions := table.parts_of(
        with_new_label(before_df).where(
            is_distinct_from(col(label_column), col("_new"))
        )
    ):
        relabelled = with_new_label(table.read_parts(stale_partitions)).withColumn(
            label_column, col("_new")
        )
        # Rows stay in the same partitions, so no shuffle is needed before the write.
        table.replace_parts(relabelled.drop("_new"), arranged=True)
    comparison = join_null_safe(
        count_by_label(table.read(), "description", "row_count"),
        count_by_label(before_df, "old_description", "old_rows"),
        ["weather_code"],
        "inner",
    )
    changed_count = when(
        is_distinct_from(col("description"), col("old_description")), col("old_rows")
    )
    return summarize(
        comparison.withColumn("table_name", lit(table_name)),
        ["table_name", "weather_code", "description", "row_count"],
        {"rows_relabelled": F.sum(changed_count.otherwise(0))},
    )


def _flag_changes(
    prefix: str,
    table: StoredTable,
    keys: Sequence[str],
    before_df: DataFrame,
    version: int,
) -> DataFrame:
    """Return boolean flags for counting total rows and rows added or replaced since ``version``."""
    rewritten_partitions = table.parts(written_after=version)
    old_df = before_df.where(
        col("observed_date").isin(
            list({partition.day for partition in rewritten_partitions})
        )
    )
    new_df = table.read_parts(rewritten_partitions)
    changed_keys = changed_groups(new_df, old_df, DAILY_KEY, before_df.columns)
    new_df, old_df = (
        filter_to_groups(df, changed_keys, DAILY_KEY) for df in (new_df, old_df)
    )
    old_df = old_df.select(*keys, struct(*before_df.columns).alias("_old"))
    change_flags = join_null_safe(new_df, old_df, keys, "left").select(
        "observed_date",
        col("_old").isNull().alias(f"{prefix}_added"),
        (col("_old") != struct(*before_df.columns)).alias(f"{prefix}_replaced"),
    )
    row_flags = table.read().select("observed_date", lit(True).alias(f"{prefix}_rows"))
    return union_all(row_flags, change_flags)
