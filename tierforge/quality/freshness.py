"""Source freshness checks based on the time since each table was last loaded."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tierforge.functions.conditions import first_matching_label
from tierforge.functions.dates import seconds_between, utc_timestamp
from tierforge.operators.cleaning import union_all
from tierforge.quality.checks import ERROR, PASS, WARN, Tables


@dataclass(frozen=True)
class FreshnessLimits:
    """Age thresholds above which a source reports a warning or an error."""

    warn_after: timedelta = timedelta(days=1)
    error_after: timedelta = timedelta(days=2)

    def grade(self, age_seconds: Column) -> Column:
        """Return the freshness status for an age. A null age (never loaded) is an error."""
        rules = {
            ERROR: age_seconds.isNull()
            | (age_seconds > self.error_after.total_seconds()),
            WARN: age_seconds > self.warn_after.total_seconds(),
        }
        return first_matching_label(rules, PASS)


def source_freshness(
    tables: Tables,
    as_of: datetime,
    thresholds: FreshnessLimits = FreshnessLimits(),
    loaded_at_column: str = "ingested_at",
) -> DataFrame:
    """Return each table's latest load timestamp, its age at ``as_of`` and its freshness status."""
    latest_loads = union_all(
        *(
            df.select(
                lit(name).alias("table_name"),
                F.max(loaded_at_column).alias("max_ingested_at"),
            )
            for name, df in tables.items()
        )
    )
    age = seconds_between(col("max_ingested_at"), utc_timestamp(as_of))
    return latest_loads.withColumns(
        {"age_seconds": age, "status": thresholds.grade(age)}
    )
