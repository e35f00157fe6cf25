"""Raw table monitoring: freshness, daily load volumes and column profiles."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, lit, percentile, to_date

from tierforge.operators.cleaning import classify, union_all
from tierforge.operators.sketches import profile_columns
from tierforge.operators.summaries import summarize
from tierforge.quality.checks import ERROR
from tierforge.quality.freshness import FreshnessLimits, source_freshness
from tierforge.session import materialize
from tierforge.sources import Sources
from tierforge.sources.schemas import RAW_TABLES


@dataclass(frozen=True)
class FreshnessResult:
    """One ``source_freshness`` row per raw table, and the names of tables with error status."""

    report: DataFrame
    stale_tables: list[str]

    @property
    def succeeded(self) -> bool:
        return not self.stale_tables


def check_freshness(
    sources: Sources, as_of: datetime, thresholds: FreshnessLimits = FreshnessLimits()
) -> FreshnessResult:
    """Check the age of each raw table's latest load at ``as_of`` against ``thresholds``."""
    tables = {name: sources.read(name) for name in RAW_TABLES}
    report_df = materialize(source_freshness(tables, as_of, thresholds), "freshness")
    stale_rows = report_df.where(col("status") == ERROR).collect()
    return FreshnessResult(report_df, sorted(row.table_name for row in stale_rows))


def daily_inventory(sources: Sources) -> DataFrame:
    """Return the row count, ingestion time range and ``is_newest`` per raw ``dt`` partition."""
    load_dfs = (
        sources.read(name).select(lit(name).alias("table_name"), "dt", "ingested_at")
        for name in RAW_TABLES
    )
    aggregations = {
        "row_count": count("*"),
        "first_ingested_at": F.min("ingested_at"),
        "last_ingested_at": F.max("ingested_at"),
    }
    latest_dt = F.max("dt").over(Window.partitionBy("table_name"))
    daily_df = summarize(union_all(*load_dfs), ["table_name", "dt"], aggregations)
    return daily_df.withColumn("is_newest", col("dt") == latest_dt)


def load_volumes(
    sources: Sources, lookback: int = 7, tolerance: float = 0.2
) -> DataFrame:
    """Compare each raw partition's row count to the median of the previous ``lookback`` partitions.

    Freshness checks pass as soon as one row lands, but a partially loaded latest snapshot silently
    drops countries from every model. ``status`` is 'short' or 'inflated' if the relative deviation
    exceeds ``tolerance``, 'first' if the table has no earlier partitions, and 'ok' otherwise.
    """
    window_spec = Window.partitionBy("table_name").orderBy("dt")
    row_count = col("row_count")
    baseline = col("usual_rows")
    daily_df = daily_inventory(sources).select(
        "table_name",
        "dt",
        datediff(to_date("dt"), to_date(lag("dt").over(window_spec))).alias(
            "days_since_last"
        ),
        row_count,
        percentile(row_count, 0.5)
        .over(window_spec.rowsBetween(-lookback, -1))
        .alias("usual_rows"),
    )
    status_rules = {
        "first": baseline.isNull(),
        "short": baseline - row_count > tolerance * baseline,
        "inflated": row_count - baseline > tolerance * baseline,
    }
    return classify(daily_df, "status", status_rules, "ok")


def column_profiles(sources: Sources, *table_names: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each column of the given tables."""
    profile_dfs = (
        profile_columns(sources.read(name)).select(lit(name).alias("table_name"), "*")
        for name in table_names
    )
    return union_all(*profile_dfs)
