"""Row-level validation of raw readings, shared by the quarantine load and the streaming monitor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tierforge.functions.conditions import any_of, out_of_bounds
from tierforge.functions.dates import truncate_to_hour
from tierforge.operators.cleaning import classify
from tierforge.operators.joins import flag_orphans, join_dimension, lookup_enrich
from tierforge.operators.summaries import summarize
from tierforge.quality.violations import check_relationships
from tierforge.session import materialize
from tierforge.weather.models import PHYSICAL_RANGES, RAW_COLUMN_NAMES, READING_KEY

# In order of precedence.
FAULTS = ("null_key", "unknown_city", "unknown_code", "out_of_range")
FAULT_COUNTS = ("row_count", *FAULTS)


def _flag_row_level_faults(raw_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add a flag column for each fault detectable without joining the growing locations table."""
    known_codes_df = codes_df.withColumn("known", lit(True))
    raw_bounds = {
        RAW_COLUMN_NAMES[measure]: bounds for measure, bounds in PHYSICAL_RANGES.items()
    }
    return lookup_enrich(
        raw_df, known_codes_df, "weather_code", {"known": "_known_code"}
    ).withColumns(
        {
            "null_key": any_of(col(name).isNull() for name in READING_KEY),
            "unknown_code": col("weather_code").isNotNull()
            & col("_known_code").isNull(),
            "out_of_range": out_of_bounds(raw_bounds),
        }
    )


def validate_readings(
    raw_df: DataFrame, locations_df: DataFrame, codes_df: DataFrame
) -> DataFrame:
    """Add an ``outcome`` column with each raw row's highest-precedence fault, or null if valid.

    There are far fewer unknown cities than known ones. They are materialized first so that Spark
    has their size and can broadcast them when small enough, avoiding a shuffle of the raw rows.
    """
    orphans_df = check_relationships(raw_df, "city", locations_df, "city")
    unknown_cities_df = materialize(
        orphans_df.select("city", lit(True).alias("unknown_city")), "unlisted"
    )
    flagged_df = join_dimension(
        _flag_row_level_faults(raw_df, codes_df), unknown_cities_df, ["city"], "left"
    )
    classified_df = classify(
        flagged_df, "outcome", {fault: col(fault) for fault in FAULTS}
    )
    return classified_df.select(*raw_df.columns, "outcome")


def fault_counts(
    raw_df: DataFrame, locations_df: DataFrame, codes_df: DataFrame
) -> DataFrame:
    """Count total raw rows and rows with each fault, per ingestion hour.

    Rows are pre-aggregated by hour and city, so only the counts are joined to the locations table.
    """
    row_level_faults = [fault for fault in FAULTS if fault != "unknown_city"]
    city_counts_df = summarize(
        _flag_row_level_faults(raw_df, codes_df).withColumn(
            "window_start", truncate_to_hour(col("ingested_at"))
        ),
        ["window_start", "city"],
        {
            "row_count": count("*"),
            **{fault: count_if(fault) for fault in row_level_faults},
        },
    )
    counts_df = flag_orphans(
        city_counts_df, locations_df, "city", "unlisted"
    ).withColumn("unknown_city", when(col("unlisted"), col("row_count")).otherwise(0))
    return sum_fault_counts(counts_df)


def sum_fault_counts(counts_df: DataFrame) -> DataFrame:
    """Sum partial ``fault_counts`` results by ingestion hour."""
    return summarize(
        counts_df, ["window_start"], {name: F.sum(name) for name in FAULT_COUNTS}
    )
