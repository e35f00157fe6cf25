"""Gap detection, interpolation and change history for keyed time series.

A window sorts all rows of a key in one task. To avoid skew, these operators first aggregate each
key to one row per calendar step, or split it into blocks, so that task size does not depend on the
key's row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lead,
    length,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    posexplode,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from tierforge.functions.conditions import count_true, is_distinct_from
from tierforge.functions.dates import (
    HOURS_PER_DAY,
    from_epoch_hour,
    to_epoch_seconds,
    seconds_past_hour,
)
from tierforge.operators.cleaning import union_all
from tierforge.operators.summaries import summarize

_FULL_DAY_MASK = (1 << HOURS_PER_DAY) - 1
_STEPS_PER_BLOCK = 128


def _bit(position: Column) -> Column:
    return call_function("shiftleft", lit(1), position)


def _highest_bit(mask: Column) -> Column:
    return length(F.bin(mask)) - 1


def covered_hours(df: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
    """Return ``hour_mask``, a bitmask of the hours that have data, per key and ``day``."""
    timestamp = col(time_column)
    with_day = df.where(timestamp.isNotNull()).withColumn("day", timestamp.cast("date"))
    return summarize(
        with_day, [*keys, "day"], {"hour_mask": bit_or(_bit(F.hour(timestamp)))}
    )


def count_timestamps_per_day(
    df: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return exact counts of ``rows`` and distinct timestamps (``times``) per key and ``day``.

    Timestamps with the same offset past the hour share one bitmask. Hourly data therefore shuffles
    one row per day, whereas a distinct count would shuffle every timestamp.
    """
    timestamp = col(time_column)
    with_offsets = df.where(timestamp.isNotNull()).withColumns(
        {"day": timestamp.cast("date"), "_past_the_hour": seconds_past_hour(timestamp)}
    )
    measures = {"rows": count("*"), "times": bit_count(bit_or(_bit(F.hour(timestamp))))}
    partial_counts = summarize(with_offsets, [*keys, "day", "_past_the_hour"], measures)
    return summarize(
        partial_counts, [*keys, "day"], {name: F.sum(name) for name in measures}
    )


def find_duplicate_timestamps(
    df: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return duplicate (key, timestamp) combinations with ``rows_found``. Nulls compare equal.

    A day's timestamps with the same offset past the hour share one row, with a count per hour.
    Hourly data therefore shuffles one row per key and day, whereas grouping by timestamp would
    shuffle every row.
    """
    timestamp = col(time_column)
    hour = col("_hour")
    normalized = df.withColumn("_hour", coalesce(F.hour(timestamp), lit(0))).withColumn(
        time_column, timestamp - make_dt_interval(hours=hour)
    )
    counts = array(
        *(count_if(hour == hour_of_day) for hour_of_day in range(HOURS_PER_DAY))
    )
    return (
        summarize(normalized, [*keys, time_column], {"_counts": counts})
        .where(array_max("_counts") > 1)
        .select(*keys, timestamp, posexplode("_counts").alias("_hour", "rows_found"))
        .where(col("rows_found") > 1)
        .select(
            *keys,
            (timestamp + make_dt_interval(hours=hour)).alias(time_column),
            "rows_found",
        )
    )


def find_hourly_gaps(df: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
    """Return each run of consecutive missing hours between two observed hours, per key."""
    mask, hour = col("hour_mask"), col("hour")
    day_start_hour = unix_date("day") * HOURS_PER_DAY
    window = Window.partitionBy(*keys).orderBy("day")
    candidate_days = (
        covered_hours(df, keys, time_column)
        .withColumn(
            "covered_until", lag(day_start_hour + _highest_bit(mask)).over(window)
        )
        .where((mask != _FULL_DAY_MASK) | (col("covered_until") < day_start_hour - 1))
    )
    earlier_mask = mask.bitwiseAND(_bit(hour) - 1)
    previous_hour = when(
        earlier_mask > 0, day_start_hour + _highest_bit(earlier_mask)
    ).otherwise(col("covered_until"))
    return (
        candidate_days.withColumn(
            "hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
        )
        .where(mask.bitwiseAND(_bit(hour)) > 0)
        .select(
            *keys,
            from_epoch_hour(previous_hour + 1).alias("first_missing_hour"),
            from_epoch_hour(day_start_hour + hour - 1).alias("last_missing_hour"),
            (day_start_hour + hour - previous_hour - 1)
            .cast("long")
            .alias("hours_missing"),
        )
        .where(col("hours_missing") > 0)
    )


def interpolate_gaps(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    max_step: int | None = None,
) -> DataFrame:
    """Fill missing integer positions between adjacent points by linear interpolation.

    ``df`` must have one non-null value per key and position, such as a year or an hour number.
    Points more than ``max_step`` apart are not interpolated. ``is_filled`` marks the added rows.
    """
    position_col = col(position)
    value_col = col(value)
    if max_step is None:
        primary_block = lit(0)
        blocks = array(lit(0))
    else:
        # Copy points near a block's start into the previous block to fill gaps across the boundary.
        block_size = max_step * _STEPS_PER_BLOCK
        primary_block = floor(position_col / block_size)
        first_block = floor((position_col - max_step) / block_size)
        blocks = sequence(first_block, primary_block)
    window = Window.partitionBy(*keys, "_block").orderBy(position)
    segments = (
        df.select(*keys, position, value, explode(blocks).alias("_block"))
        .withColumns(
            {
                "_step": lead(position_col).over(window) - position_col,
                "_next": lead(value_col).over(window),
            }
        )
        .where(col("_block") == primary_block)
    )
    step, offset = col("_step"), col("_offset")
    can_interpolate = step.isNotNull() if max_step is None else step <= max_step
    offsets = sequence(lit(0), when(can_interpolate, step - 1).otherwise(0))
    interpolated = value_col + (col("_next") - value_col) * offset / step
    return segments.withColumn("_offset", explode(offsets)).select(
        *keys,
        (position_col + offset).alias(position),
        when(offset > 0, interpolated).otherwise(value_col).alias(value),
        (offset > 0).alias("is_filled"),
    )


def assign_run_ids(
    df: DataFrame, keys: Sequence[str], position: str, state: Column, max_step: int
) -> DataFrame:
    """Add a per-key ``run`` id, incremented when ``state`` changes or a step exceeds ``max_step``.

    ``df`` must have one row per key and integer calendar position.
    """
    window = Window.partitionBy(*keys).orderBy(position)
    step = col(position) - lag(position).over(window)
    is_new_run = is_distinct_from(state, lag(state).over(window)) | (step > max_step)
    flagged = df.withColumn("run", is_new_run)
    return flagged.withColumn("run", count_if("run").over(window))


def build_version_history(
    df: DataFrame, keys: Sequence[str], period: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of ``attributes`` from one snapshot per key and period.

    Each numbered version is valid from its first period until the next version starts.
    ``last_seen`` is the last period in which it was observed.
    """
    state = struct(*attributes)
    window = Window.partitionBy(*keys).orderBy(period)
    version_starts = df.withColumns(
        {
            "_starts": is_distinct_from(state, lag(state).over(window)),
            "_period_before": lag(period).over(window),
            "_final_period": F.max(period).over(Window.partitionBy(*keys)),
        }
    ).where("_starts")
    return version_starts.select(
        *keys,
        row_number().over(window).alias("version"),
        *attributes,
        col(period).alias("valid_from"),
        lead(period).over(window).alias("valid_to"),
        coalesce(lead("_period_before").over(window), "_final_period").alias(
            "last_seen"
        ),
    )


def as_of_join(
    facts: DataFrame, versions: DataFrame, keys: Sequence[str], day: str
) -> DataFrame:
    """Join each fact to the latest version of its key on or before its ``day``.

    Both sides must have at most one row per key and day. They are unioned and sorted once, whereas
    a range join would compare every version with every fact. Facts that precede the first version
    get nulls.
    """
    attributes = struct(*versions.drop(*keys, day).columns).alias("_version")
    timeline = union_all(
        facts.withColumn("_is_fact", lit(True)), versions.select(*keys, day, attributes)
    )
    effective_version = F.last("_version", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(day)
    )
    enriched_facts = timeline.withColumn("_version", effective_version).where(
        "_is_fact"
    )
    return enriched_facts.select(*facts.columns, "_version.*")


def revision_summary(
    df: DataFrame,
    keys: Sequence[str],
    version_time: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Summarize changes to ``tracked_columns`` per key, given one version per ``version_time``.

    Returns ``versions``; ``changed_versions``, the number that differ from the previous version;
    the ``first`` and ``last`` values as structs; and ``values_lost``, the number of columns that
    once had a value but are null in the last version.

    A key may have any number of versions. Versions within one second (at most a million) are
    compared first; then only the boundary values of adjacent seconds are compared.
    """
    state = struct(*tracked_columns)
    seen_flags = [f"_seen_{name}" for name in tracked_columns]
    segments = df.select(
        *keys,
        to_epoch_seconds(col(version_time)).alias("_second"),
        col(version_time).alias("_from"),
        lit(1).alias("versions"),
        lit(0).alias("changed_versions"),
        state.alias("first"),
        state.alias("last"),
        *(
            col(name).isNotNull().alias(flag)
            for name, flag in zip(tracked_columns, seen_flags)
        ),
    )
    merged = _merge_version_segments(
        _merge_version_segments(segments, [*keys, "_second"], seen_flags),
        keys,
        seen_flags,
    )
    last = col("last")
    values_lost = count_true(
        col(flag) & last[name].isNull()
        for name, flag in zip(tracked_columns, seen_flags)
    )
    return merged.withColumn("values_lost", values_lost).drop("_from", *seen_flags)


def _merge_version_segments(
    segments: DataFrame, keys: Sequence[str], flags: Sequence[str]
) -> DataFrame:
    """Merge each key's consecutive version segments, counting changes at segment boundaries."""
    previous_state = lag("last").over(Window.partitionBy(*keys).orderBy("_from"))
    flagged = segments.withColumn(
        "_seam",
        previous_state.isNotNull() & is_distinct_from(col("first"), previous_state),
    )
    measures = {
        "_from": F.min("_from"),
        "versions": F.sum("versions"),
        "changed_versions": F.sum("changed_versions") + count_if("_seam"),
        "first": min_by("first", "_from"),
        "last": max_by("last", "_from"),
        **{flag: bool_or(flag) for flag in flags},
    }
    return summarize(flagged, keys, measures)
