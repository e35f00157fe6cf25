"""Streaming job that maintains the latest indicator snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when
from pyspark.sql.streaming import StreamingQuery

from tierforge.countries.models import STG_WORLD_BANK_INDICATORS
from tierforge.operators.summaries import summarize
from tierforge.sources import Lake, Sources
from tierforge.sources.lake import SILVER, TableSpec
from tierforge.streaming.runner import Pace, start_stream

LATEST_INDICATORS = TableSpec(SILVER, "int_indicators_newest")


def keep_newest_indicators(
    sources: Sources, lake: Lake, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that stores only the latest snapshot, excluding non-country rows.

    A newer snapshot overwrites the table, more rows of the current one are appended, and an older
    one is ignored. The date is stored in table metadata, since a snapshot may have no country rows.
    """
    table = lake.table(LATEST_INDICATORS)

    def write_batch(batch: DataFrame, notes: dict) -> None:
        stored_dt = table.notes().get("snapshot", "")
        batch_dt = batch.agg(F.max("dt")).first()[0] or ""
        if batch_dt < stored_dt:
            return
        latest_df = batch.where(col("dt") == batch_dt)
        staged_df = STG_WORLD_BANK_INDICATORS.read(
            sources, world_bank_indicators=latest_df
        )
        write_table = table.append if batch_dt == stored_dt else table.replace
        write_table(
            staged_df.withColumn("dt", lit(batch_dt)), {**notes, "snapshot": batch_dt}
        )

    stream = sources.read_stream("world_bank_indicators", pace.files_per_batch)
    return start_stream(stream, lake, LATEST_INDICATORS, write_batch, pace)


def summarize_snapshot(lake: Lake) -> DataFrame:
    """Count the stored snapshot's rows and countries with a value, per indicator and year."""
    country_with_value = when(col("value").isNotNull(), col("country_iso3"))
    return summarize(
        lake.table(LATEST_INDICATORS).read(),
        ["indicator_id", "year", "dt"],
        {
            "row_count": count("*"),
            "countries_with_value": count_distinct(country_with_value),
        },
    )
