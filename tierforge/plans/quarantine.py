"""A stricter hourly load that quarantines invalid rows instead of failing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tierforge.operators.cleaning import union_all
from tierforge.operators.summaries import summarize
from tierforge.sources import Lake, Sources
from tierforge.sources.lake import SILVER, TableSpec
from tierforge.weather.models import READING_KEY, STG_WEATHER_HOURLY, int_weather_hourly
from tierforge.weather.screening import validate_readings

SCREENED_HOURLY = TableSpec(
    SILVER, "int_weather_hourly_screened", "observed_date", READING_KEY
)
QUARANTINE = TableSpec(SILVER, "weather_hourly_quarantine", "dt")


def load_with_quarantine(sources: Sources, lake: Lake) -> DataFrame:
    """Overwrite the validated hourly and quarantine tables, and reconcile them with the raw data.

    Validation runs before deduplication, so an invalid reload never supersedes a valid reading.
    Returns raw row counts per ``dt`` and ``outcome``: a rejection reason, 'loaded' or 'superseded'.
    """
    raw_df = sources.read("weather_hourly")
    codes_df = sources.read("weather_codes")
    validated_df = validate_readings(
        raw_df, sources.read("weather_locations"), codes_df
    )
    is_invalid = col("outcome").isNotNull()
    valid_df = STG_WEATHER_HOURLY.read(
        sources, weather_hourly=validated_df.where(~is_invalid)
    )
    hourly_df = int_weather_hourly(
        valid_df, codes_df, carry=["dt"], replacing=lake.table(SCREENED_HOURLY)
    )
    loaded_df, quarantined_df = lake.replace_tables(
        {SCREENED_HOURLY: hourly_df, QUARANTINE: validated_df.where(is_invalid)},
        arranged=[SCREENED_HOURLY],
    ).values()
    return _reconcile_row_counts(
        raw_df,
        union_all(quarantined_df, loaded_df.withColumn("outcome", lit("loaded"))),
    )


def _reconcile_row_counts(raw_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count stored rows per ``dt`` and outcome, reporting the remaining raw rows as superseded."""
    outcome = col("outcome")
    row_count = col("row_count")
    combined_df = union_all(raw_df.select("dt"), stored_df.select("dt", outcome))
    stored_count = F.sum(when(outcome.isNull(), 0).otherwise(row_count)).over(
        Window.partitionBy("dt")
    )
    counts_df = summarize(
        combined_df, ["dt", "outcome"], {"row_count": count("*")}
    ).withColumn(
        "row_count",
        when(outcome.isNull(), row_count - stored_count).otherwise(row_count),
    )
    return counts_df.fillna({"outcome": "superseded"}).where(row_count > 0)
