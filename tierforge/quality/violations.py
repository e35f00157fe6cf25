"""Operators that return data quality violations. An empty result means the check passed.

Nulls fail only not-null checks. String comparisons are exact.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, expr, lit, when

from tierforge.functions.conditions import Bounds, any_of, out_of_bounds
from tierforge.operators.cleaning import filter_valid_rows
from tierforge.operators.joins import find_missing_keys
from tierforge.operators.summaries import find_duplicate_keys, summarize


def label_failed_rows(
    df: DataFrame, conditions: Mapping[object, Column], label_column: str
) -> DataFrame:
    """Return each row once per failure condition it matches, prepending that condition's label.

    All conditions share one scan, and their disjunction is pushed down to it.
    """
    labels = array(
        *(when(condition, lit(label)) for label, condition in conditions.items())
    )
    failed_df = df.where(any_of(conditions.values()))
    return failed_df.select(explode(labels).alias(label_column), "*").where(
        col(label_column).isNotNull()
    )


def is_missing(column: str, where: str | None = None) -> Column:
    """Return a predicate for null ``column`` values, limited by the optional SQL ``where``."""
    return col(column).isNull() & expr(where or "true")


def check_not_null(
    df: DataFrame, columns: Sequence[str], where: str | None = None
) -> DataFrame:
    """Return each row once per null required column, with the column name in ``null_column``."""
    return label_failed_rows(
        df, {name: is_missing(name, where) for name in columns}, "null_column"
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate values with their row counts in ``rows_found``."""
    return find_duplicate_keys(filter_valid_rows(df, [column]), [column])


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return summarize(
        filter_valid_rows(df, [column]), [column], {"rows_found": count("*")}
    )


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return values not in ``accepted_values``, with their row counts in ``rows_found``."""
    return _value_counts(df.where(~col(column).isin(*accepted_values)), column)


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return foreign keys missing from ``parent_column``, with their row counts in ``rows_found``.

    The child is aggregated by key before the join, so hot keys do not cause skew.
    """
    parent_keys = parent.select(col(parent_column).alias(column))
    return find_missing_keys(_value_counts(child, column), parent_keys, [column])


def check_ranges(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Return rows where any column is outside its bounds."""
    return df.where(out_of_bounds(bounds))
