"""Projection, filtering and labeling operators. None of them shuffles its input."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col
from pyspark.sql.types import ArrayType, FractionalType

from tierforge.functions.conditions import all_of, first_matching_label

_INTEGER_TYPES = {"tinyint", "smallint", "int", "integer", "bigint", "long"}


def standardize(
    df: DataFrame,
    columns: Sequence[str],
    renames: Mapping[str, str] | None = None,
    casts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select ``columns`` in order, applying ``renames`` and ``casts``.

    Fractional values are rounded before an integer cast, as Spark would truncate 60.9999 to 60.
    """
    renames, casts = renames or {}, casts or {}

    def cast_column(name: str) -> Column:
        if name not in casts:
            return col(name)
        if casts[name] in _INTEGER_TYPES and isinstance(
            df.schema[name].dataType, FractionalType
        ):
            return F.round(name).cast(casts[name])
        return col(name).cast(casts[name])

    return df.select(
        *(cast_column(name).alias(renames.get(name, name)) for name in columns)
    )


def filter_valid_rows(
    df: DataFrame, required: Sequence[str] = (), exclude_flag: str | None = None
) -> DataFrame:
    """Keep rows where no ``required`` column is null and ``exclude_flag`` is false (not null)."""
    conditions = [col(name).isNotNull() for name in required]
    if exclude_flag is not None:
        conditions.append(~col(exclude_flag))
    return df.where(all_of(conditions))


def filter_latest_snapshot(df: DataFrame, snapshot_column: str = "dt") -> DataFrame:
    """Return all rows of the latest snapshot.

    Uses a scalar subquery for the maximum because, unlike a join, it enables partition pruning.
    """
    return df.where(col(snapshot_column) == df.agg(F.max(snapshot_column)).scalar())


def classify(
    df: DataFrame, column: str, rules: Mapping[str, Column], default: str | None = None
) -> DataFrame:
    """Add ``column`` with the label of the first matching rule, or ``default`` if none matches."""
    return df.withColumn(column, first_matching_label(rules, default))


def stringify_array_columns(df: DataFrame, separator: str = ",") -> DataFrame:
    """Convert array columns to delimited strings for flat reports, skipping null elements."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: array_join(name, separator) for name in array_columns})


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
