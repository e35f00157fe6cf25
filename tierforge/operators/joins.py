"""Equi-joins from fact tables to smaller tables. Null keys never match unless stated otherwise.

Lookup tables are broadcast after a size check. Dimensions grow with the data, so they get no
hint: Spark broadcasts them while they are small and splits skewed partitions otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from tierforge.operators.cleaning import filter_valid_rows
from tierforge.session import materialize, estimate_size_bytes

BROADCAST_LIMIT_BYTES = 1 << 20


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is within ``limit_bytes``."""
    return broadcast(df) if estimate_size_bytes(df) <= limit_bytes else df


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark's size estimate ignores rows added by an explode."""
    return df.hint("merge")


def lookup_enrich(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    columns: Mapping[str, str],
    lookup_key: str | None = None,
) -> DataFrame:
    """Add lookup labels for the code in ``on``; ``columns`` maps lookup columns to output names.

    Rows with a null or unknown code are kept with null labels.
    """
    labels = lookup.select(
        col(lookup_key or on).alias("_code"),
        *(col(name).alias(alias) for name, alias in columns.items()),
    )
    return df.join(broadcast_if_small(labels), col(on) == col("_code"), "left").drop(
        "_code"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension, tolerating skewed join keys in the facts.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A dimension that was just grouped by its key would reuse that partitioning and prevent the
    split. A null-safe join, with the dimension's null keys removed, returns the same rows as
    ``=`` and forces a separate shuffle on each side.
    """
    if how in ("inner", "left_semi"):
        facts = filter_valid_rows(facts, on)
    return join_null_safe(facts, filter_valid_rows(dimension, on), on, how)


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the rows whose key occurs in ``other``. Duplicates in ``other`` cause no fan-out."""
    return join_dimension(df, other.select(*on).distinct(), on, "left_semi")


def filter_groups_with_match(
    df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Keep all rows of each key, including null, for which some row satisfies ``condition``.

    Intended for highly selective conditions. The matching keys are materialized first so that
    Spark knows their actual size when it plans the join.
    """
    matching_keys = materialize(
        df.where(condition).select(*keys).distinct(), "rare-keys"
    )
    return join_null_safe(df, matching_keys, keys, "left_semi")


def find_missing_keys(
    expected: DataFrame, actual: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the rows of ``expected`` whose key does not occur in ``actual``."""
    return join_dimension(expected, actual.select(*on).distinct(), on, "left_anti")


def flag_orphans(
    df: DataFrame, parent: DataFrame, on: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true where the row's key is non-null and missing from ``parent``."""
    parent_keys = parent.select(on).distinct().withColumn(flag_column, lit(False))
    joined = join_dimension(df, parent_keys, [on], "left")
    return joined.withColumn(
        flag_column, coalesce(col(flag_column), col(on).isNotNull())
    )
