"""Change detection between consecutive full snapshots of a table.

Each row is used twice: as the new side for its own snapshot and as the old side for the next.
One aggregation then compares all consecutive pairs, without a self-join or a per-key window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    explode,
    lag,
    posexplode,
    to_json,
    when,
)

from tierforge.functions.conditions import is_distinct_from
from tierforge.operators.cleaning import classify, filter_valid_rows
from tierforge.operators.joins import broadcast_if_small, semi_join
from tierforge.operators.series import as_of_join
from tierforge.operators.summaries import summarize
from tierforge.session import materialize

_SNAPSHOT_PAIR_KEYS = ["dt", "previous_dt"]


def _assign_snapshot_pairs(df: DataFrame) -> DataFrame:
    """Assign each row to its snapshot pairs (``dt``, ``previous_dt``) and add ``_is_new``."""
    # One row per snapshot date keeps this window and the table joined below small.
    dates = df.select("dt").distinct()
    date_pairs = dates.withColumn(
        "previous_dt", lag("dt").over(Window.orderBy("dt"))
    ).dropna()
    pair_lookup = materialize(
        date_pairs.withColumn("_day", explode(array(*_SNAPSHOT_PAIR_KEYS))),
        "snapshot-steps",
    )
    rows = df.withColumnRenamed("dt", "_day").join(
        broadcast_if_small(pair_lookup), "_day"
    )
    return rows.withColumn("_is_new", col("_day") == col("dt"))


def value_changes(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the non-null keys whose maximum value changed between consecutive snapshots.

    The two maximums are returned as ``old_value`` and ``new_value``.
    """
    is_new = col("_is_new")
    measures = {
        "old_value": F.max(when(~is_new, col(value))),
        "new_value": F.max(when(is_new, col(value))),
    }
    compared = summarize(
        filter_valid_rows(_assign_snapshot_pairs(df), [*keys, value]),
        [*_SNAPSHOT_PAIR_KEYS, *keys],
        measures,
    )
    return compared.where(is_distinct_from(col("old_value"), col("new_value")))


def row_changes(df: DataFrame, key: str, tracked_columns: Sequence[str]) -> DataFrame:
    """Return the non-null keys that were 'added', 'removed' or 'changed' in each snapshot pair.

    A key may repeat within a snapshot. A column counts as changed if its set of values for the key
    differs; ``changed_columns`` lists these in ``tracked_columns`` order. The sets are compared
    value by value without being collected, and only for keys whose full rows differ.
    """
    group_keys = [*_SNAPSHOT_PAIR_KEYS, key]
    in_both = col("_in_old") & col("_in_new")
    presence = {"_in_old": bool_or("_in_old"), "_in_new": bool_or("_in_new")}

    flagged = filter_valid_rows(_assign_snapshot_pairs(df), [key]).withColumns(
        {"_in_old": ~col("_is_new"), "_in_new": col("_is_new")}
    )
    distinct_rows = summarize(flagged, [*group_keys, *tracked_columns], presence)
    candidates = semi_join(distinct_rows, distinct_rows.where(~in_both), group_keys)

    json_values = array(*(to_json(array(name)) for name in tracked_columns))
    unpivoted = candidates.select(
        *group_keys, *presence, posexplode(json_values).alias("_column", "_value")
    )
    values = summarize(unpivoted, [*group_keys, "_column", "_value"], presence)
    changed_names = (
        when(bool_or(~in_both & (col("_column") == index)), name)
        for index, name in enumerate(tracked_columns)
    )
    compared = summarize(
        values, group_keys, {**presence, "_names": concat_ws(",", *changed_names)}
    )

    change_types = {"added": ~col("_in_old"), "removed": ~col("_in_new")}
    return classify(
        compared.where(col("_names") != ""), "change", change_types, "changed"
    ).select(
        *group_keys, "change", when(in_both, col("_names")).alias("changed_columns")
    )


def snapshot_as_of(df: DataFrame, other: DataFrame, output_column: str) -> DataFrame:
    """Map each ``dt`` in ``df`` to the latest ``dt`` in ``other`` on or before it.

    The result has one row per snapshot date, with the match in ``output_column``. It is
    materialized so that its size is known when planning joins.
    """
    other_dates = other.select("dt").distinct().withColumn(output_column, col("dt"))
    matched = as_of_join(df.select("dt").distinct(), other_dates, keys=[], day="dt")
    return materialize(matched.dropna(), "snapshot-days")
