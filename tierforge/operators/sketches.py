"""Estimates from mergeable sketches: one scan, fixed memory per group, no input rows shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tierforge.functions.conditions import all_of
from tierforge.operators.summaries import summarize

# 2**14 registers give a standard error of 0.8%.
_LOG_REGISTERS = 14
# A rank error of 0.1%, which leaves a margin for merging many partial summaries.
_QUANTILE_ACCURACY = 1000


def _distinct_sketch(columns: Sequence[str]) -> Column:
    """Aggregate null-free value combinations into an HLL sketch, hashed to support any type."""
    all_non_null = all_of(col(name).isNotNull() for name in columns)
    return hll_sketch_agg(when(all_non_null, xxhash64(*columns)), _LOG_REGISTERS)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact ``row_count`` and ``null_count``, and its ``approx_distinct``."""
    profiles = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            hll_sketch_estimate(_distinct_sketch([name])).alias("approx_distinct"),
        )
        for name in df.columns
    )
    return df.agg(array(*profiles).alias("_profiles")).select(inline("_profiles"))


def distinct_growth(df: DataFrame, day: str, keys: Sequence[str]) -> DataFrame:
    """Return daily row counts with approximate daily and cumulative distinct key counts."""
    daily_sketches = summarize(
        df, [day], {"row_count": count("*"), "_keys": _distinct_sketch(keys)}
    )
    # The unpartitioned window processes only one sketch per day.
    window = Window.orderBy(day).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        day,
        "row_count",
        hll_sketch_estimate("_keys").alias("approx_keys"),
        hll_sketch_estimate(hll_union_agg("_keys").over(window)).alias(
            "approx_keys_to_date"
        ),
    )


def quantile_summary(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return ``value_count`` and the named approximate quantiles per key and column (``measure``).

    Columns with no non-null values for a key are omitted.
    """
    summaries = (
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(name, list(quantiles.values()), _QUANTILE_ACCURACY).alias(
                "_at"
            ),
        )
        for name in columns
    )
    estimates = (col("_at")[index].alias(name) for index, name in enumerate(quantiles))
    return (
        summarize(df, keys, {"_summaries": array(*summaries)})
        .select(*keys, inline("_summaries"))
        .where(col("value_count") > 0)
        .select(*keys, "measure", "value_count", *estimates)
    )
