"""Entity-by-period panels, in which missing data is an explicit null instead of an absent row."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    inline,
    lit,
    struct,
    when,
)

from tierforge.functions.conditions import count_true
from tierforge.functions.numeric import percentage
from tierforge.operators.joins import join_dimension
from tierforge.operators.summaries import summarize


def date_spine(spark: SparkSession, start: date, end: date, column: str) -> DataFrame:
    """Generate one row per day from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"The range ends on {end}, before its start on {start}")
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.select(date_add(lit(start), col("id").cast("int")).alias(column))


def distinct_periods(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct periods, including null, without filling gaps."""
    return df.select(column).distinct()


def build_grid(entities: DataFrame, periods: DataFrame) -> DataFrame:
    """Build a grid with one row per entity and period.

    ``periods`` must be distinct calendar periods, which bounds their count: there are at most
    9,000 four-digit years. They are collected into one array and exploded locally for each entity.
    """
    calendar = periods.agg(collect_list(struct(*periods.columns))).scalar()
    return entities.withColumn("_periods", calendar).select(
        *entities.columns, inline("_periods")
    )


def densify(grid: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join facts onto a grid. Rows with no matching fact, or with a null key, get nulls."""
    return join_dimension(grid, facts, keys, "left")


def pivot_by_catalog(
    df: DataFrame,
    keys: Sequence[str],
    name_column: str,
    value_column: str,
    catalog: Mapping[str, str],
) -> DataFrame:
    """Pivot long to wide, taking each metric's maximum; ``catalog`` maps new columns to metrics.

    Conditional aggregation needs one shuffle, whereas ``DataFrame.pivot`` needs two.
    """
    aggregates = {
        column: F.max(when(col(name_column) == metric, col(value_column)))
        for column, metric in catalog.items()
    }
    return summarize(df, keys, aggregates)


def row_completeness(
    df: DataFrame, columns: Sequence[str], available: str, expected: str
) -> DataFrame:
    """Add each row's count of non-null ``columns`` as ``available``, out of ``expected``."""
    non_null_count = count_true(col(name).isNotNull() for name in columns)
    return df.withColumns({available: non_null_count, expected: lit(len(columns))})


def count_non_null_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count each key's rows as ``expected``, and its non-null values under each column's name."""
    return summarize(
        df, keys, {"expected": count("*"), **{c: count(c) for c in columns}}
    )


def coverage_from_counts(
    counts: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot the output of ``count_non_null_values`` to one row per key and ``column_name``.

    Adds ``with_value``, ``missing`` and ``coverage_pct`` alongside ``expected``.
    """
    expected = col("expected")
    non_null_count = col("with_value")
    unpivoted = counts.unpivot(
        [*keys, "expected"], list(columns), "column_name", "with_value"
    )
    return unpivoted.withColumns(
        {
            "missing": expected - non_null_count,
            "coverage_pct": percentage(non_null_count, expected),
        }
    )


def column_coverage(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the percentage of non-null values per key and column in a single scan."""
    return coverage_from_counts(count_non_null_values(df, keys, columns), keys, columns)
