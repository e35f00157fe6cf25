"""Aggregation helpers. Each uses map-side partial aggregation and one small shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan


def summarize(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Group by ``keys``, including null keys, and return one column per named aggregate."""
    return df.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def count_positive(value: Column) -> Column:
    """Count values above 0, excluding NaN, which Spark treats as greater than any number."""
    return count_if((value > 0) & ~isnan(value))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``rows_found``. Nulls compare equal."""
    return summarize(df, keys, {"rows_found": count("*")}).where(col("rows_found") > 1)


def high_water_mark(df: DataFrame, column: str | Column) -> Column:
    """Return the maximum of ``column`` as a scalar subquery, null if there are no values."""
    return df.agg(F.max(column)).scalar()
