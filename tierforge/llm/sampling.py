"""Deterministic, bounded samples for model fitting: the rows with the smallest hashes per group.

Ranking a whole group would shuffle it to a single task. To avoid that, ``downsample_groups`` first
filters out most rows map-side, and ``bottom_k_per_group`` ranks the remainder.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    row_number,
)

# Oversample by this factor because group sizes are only approximate.
_OVERSAMPLING_FACTOR = 1.2


def downsample_groups(
    df: DataFrame, group_col: str, row_hash: Column, limit: int, max_groups: int
) -> DataFrame:
    """Add a ``draw`` column in [0, 1] and keep slightly over ``limit`` distinct values per group.

    ``row_hash`` is a 64-bit hash of the deduplication key. Raises ``ValueError`` if there are more
    than ``max_groups`` groups.
    """
    hashed_df = df.withColumn("draw", row_hash / 2.0**64 + 0.5)
    group_sizes = (
        hashed_df.groupBy(group_col)
        .agg(approx_count_distinct("draw"))
        .take(max_groups + 1)
    )
    if len(group_sizes) > max_groups:
        raise ValueError(f"There are more than {max_groups} values of {group_col}")
    rates = {group: _OVERSAMPLING_FACTOR * limit / size for group, size in group_sizes}
    rate_map = map_from_arrays(lit(list(rates)), lit(list(rates.values())))
    return hashed_df.where(
        col("draw") <= rate_map.cast("map<string, double>")[col(group_col)]
    )


def bottom_k_per_group(sampled_df: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Return one row, with its ``rank``, for each of a group's ``limit`` lowest ``draw`` values."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy("draw"))
    ranked_df = sampled_df.dropDuplicates([group_col, "draw"]).withColumn("rank", rank)
    return ranked_df.where(col("rank") <= limit)
