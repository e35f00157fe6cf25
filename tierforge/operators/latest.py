"""Deduplication that keeps the latest row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    make_dt_interval,
    struct,
    transform,
    when,
)

from tierforge.functions.dates import HOURS_PER_DAY
from tierforge.session import size_shuffle_partitions, limit_rows_per_task


def _ranking_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [*order_by, *(name for name in df.columns if name not in {*keys, *order_by})]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values for each key.

    Nulls rank lowest, and null keys form their own group. Ties go to the greater values in column
    order, so results are deterministic. ``aggregates`` adds columns computed over each key's rows.

    Uses a max over structs instead of a window. Each task shuffles one row per key regardless of
    skew, and the query reduces to a distinct if the caller selects only the keys.
    """
    df = size_shuffle_partitions(df)
    latest = df.groupBy(*keys).agg(
        F.max(struct(*_ranking_columns(df, keys, order_by))).alias("_winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = (
        name if name in keys else col("_winner")[name].alias(name)
        for name in df.columns
    )
    return latest.select(*columns, *aggregates)


def dedup_latest(
    df: DataFrame, keys: Sequence[str], version_column: str = "ingested_at"
) -> DataFrame:
    """Keep the most recently loaded row per key, preserving its null values."""
    return latest_per_key(df, keys, [version_column])


def dedup_latest_by_day(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    version_column: str = "ingested_at",
    gather: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate by key and timestamp like ``dedup_latest``, co-locating hours by key and day.

    A downstream daily aggregation can then combine them locally instead of reshuffling every row.
    A day's timestamps at the same offset past the hour are packed into one row holding the latest
    record per hour, so the key is shuffled once per day. Duplicates are combined map-side, and
    timestamps at other offsets are spread across partitions.

    ``gather`` may repartition the packed rows by key and day before they are exploded. At that
    point they hold one array per column, which shuffles far fewer bytes than individual rows.
    """
    ts = col(time_column)
    hour = col("_hour")
    latest = col("_winners")
    df, rank_columns = size_shuffle_partitions(df), _ranking_columns(
        df, [*keys, time_column], [version_column]
    )
    shifted = df.withColumn("_hour", coalesce(F.hour(ts), lit(0))).withColumns(
        {time_column: ts - make_dt_interval(hours=hour), "_row": struct(*rank_columns)}
    )
    shifted = limit_rows_per_task(shifted, *keys, time_column)
    per_hour = (F.max(when(hour == h, col("_row"))) for h in range(HOURS_PER_DAY))
    packed = shifted.groupBy(*keys, time_column).agg(array(*per_hour).alias("_winners"))
    hours = transform(latest, lambda row, index: when(row.isNotNull(), index))
    packed = packed.withColumns(
        {"_hour": array_compact(hours), "_winners": array_compact(latest)}
    )
    packed = packed.select(
        *keys, ts, hour, *(latest[name].alias(name) for name in rank_columns)
    )
    packed = gather(packed) if gather else packed
    exploded = packed.select(*keys, ts, inline(arrays_zip("_hour", *rank_columns)))
    return exploded.withColumn(time_column, ts + make_dt_interval(hours=hour)).select(
        df.columns
    )


def latest_non_null(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    period_column: str,
    **aggregates: Column
) -> DataFrame:
    """Return each key's latest period with a non-null value, and that period's maximum value."""
    non_null = df.select(*keys, period_column, value_column).where(
        col(value_column).isNotNull()
    )
    return latest_per_key(non_null, keys, [period_column], **aggregates)
