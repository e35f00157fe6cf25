"""Match entities across two sources and merge their attributes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tierforge.functions.text import strip_to_null
from tierforge.operators.cleaning import union_all
from tierforge.operators.joins import join_dimension, find_missing_keys


def apply_crosswalk(
    df: DataFrame, rules: DataFrame, key: str, rule_key: str, rule_target: str
) -> DataFrame:
    """Add ``sought_key`` (the join key for the other source), ``has_rule`` and the rule's columns.

    A row without a rule keeps its own key. A rule maps it to the rule's target, stripped of
    whitespace. A blank target means there is no equivalent, so ``sought_key`` is null.
    """
    extra_columns = [
        name for name in rules.columns if name not in (rule_key, rule_target)
    ]
    key_mappings = rules.select(
        col(rule_key).alias(key),
        strip_to_null(col(rule_target)).alias("sought_key"),
        lit(True).alias("has_rule"),
        *extra_columns,
    )
    has_rule = col("has_rule").isNotNull()
    return join_dimension(df, key_mappings, [key], "left").withColumns(
        {
            "sought_key": when(has_rule, col("sought_key")).otherwise(col(key)),
            "has_rule": has_rule,
        }
    )


def reconcile_sources(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Return all matching row pairs, plus the unmatched rows from both sides.

    Apart from ``on``, the sides must have different column names. The result equals a full outer
    join, which Spark can neither broadcast nor split on skew. Using an inner join and two anti
    joins instead handles hot or null keys on either side.
    """
    return union_all(
        join_dimension(left, right, [on]),
        find_missing_keys(left, right, [on]),
        find_missing_keys(right, left, [on]),
    )


def resolve_attributes(
    df: DataFrame, precedence: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Set each attribute independently to the first non-null value among its source columns."""
    return df.withColumns(
        {name: coalesce(*sources) for name, sources in precedence.items()}
    )
