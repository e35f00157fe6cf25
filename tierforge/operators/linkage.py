"""Probabilistic record linkage (Fellegi and Sunter, 1969) with exact top-k and no cross join.

Each record has a unique ``id`` and a few comparison fields: normalized strings that records of the
same entity tend to share. Known matches give each field's agreement rate (m-probability), value
frequencies give its chance agreement rate (u-probability), and the log ratio is the match weight.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    row_number,
    struct,
    when,
)

from tierforge.functions.conditions import all_of
from tierforge.operators.cleaning import union_all
from tierforge.operators.joins import join_dimension, prevent_broadcast, semi_join
from tierforge.operators.summaries import summarize

_MIN_GAIN = 1e-6


def _field_agrees(field: str) -> Column:
    return coalesce(col("left")[field] == col("right")[field], lit(False))


def pack_pair_side(records: DataFrame, side: str) -> DataFrame:
    """Pack each record into one struct column, 'left' or 'right', to form one side of a pair."""
    return records.select(struct("*").alias(side))


@dataclass(frozen=True)
class LinkageModel:
    """Log odds of a match: ``prior``, plus each field's agreement or disagreement weight."""

    prior: float
    agreeing: dict[str, float]
    differing: dict[str, float]

    def log_odds(self) -> Column:
        """Return a pair's match score. Fields that are null in the left record contribute zero."""
        weights = (
            when(col("left")[field].isNull(), 0.0)
            .when(_field_agrees(field), weight)
            .otherwise(self.differing[field])
            for field, weight in self.agreeing.items()
        )
        return sum(weights, lit(self.prior))

    def agreements(self) -> Column:
        """Return the comma-separated names of the fields on which a pair agrees."""
        return concat_ws(
            ",", *(when(_field_agrees(field), field) for field in self.agreeing)
        )


def fit_linkage(
    left: DataFrame, right: DataFrame, matches: DataFrame, fields: Sequence[str]
) -> LinkageModel:
    """Fit the field weights from ``matches``, most of which must be true matches.

    The number of pairs that share a value is the product of its counts on the two sides, so
    chance agreement is computed exactly without generating those pairs.
    """

    def unpivot_fields(records: DataFrame, side: str) -> DataFrame:
        # All records agree on "_any", so its counts are the overall totals.
        selected = records.select(lit("").alias("_any"), *fields)
        return (
            selected.unpivot([], None, "clue", "value")
            .dropna()
            .withColumn(side, lit(1.0))
        )

    def sum_by_key(df: DataFrame, keys: list[str], *columns: str) -> DataFrame:
        return summarize(df, keys, {name: F.sum(name) for name in columns}).fillna(0.0)

    combined = union_all(unpivot_fields(left, "left"), unpivot_fields(right, "right"))
    value_counts = sum_by_key(combined, ["clue", "value"], "left", "right")
    agreements = array(
        lit("_any"), *(when(_field_agrees(field), field) for field in fields)
    )
    counts = union_all(
        value_counts.select(
            "clue", "right", (col("left") * col("right")).alias("pairs")
        ),
        matches.select(explode(agreements).alias("clue"), lit(1.0).alias("matched")),
    )
    field_counts = sum_by_key(counts, ["clue"], "matched", "pairs", "right")
    totals = {field: sums for field, *sums in field_counts.collect()}

    total_matches, total_pairs, right_count = totals.get("_any", (0, 0, 0))
    agree_weights, disagree_weights = {}, {}
    for field in fields:
        n_matches, n_pairs, _ = totals.get(field, (0, 0, 0))
        m_prob = (n_matches + 1) / (total_matches + 2)
        u_prob = (n_pairs - n_matches + 1) / (total_pairs - total_matches + 2)
        disagree_weights[field] = math.log(
            (1 - m_prob) / max(1 - u_prob, math.ulp(1.0))
        )
        agree_weights[field] = max(
            math.log(m_prob / u_prob), disagree_weights[field] + _MIN_GAIN
        )
    return LinkageModel(-math.log(max(right_count, 1)), agree_weights, disagree_weights)


def find_best_matches(
    left: DataFrame, right: DataFrame, model: LinkageModel, top: int
) -> DataFrame:
    """Return each left record's ``top`` matches that agree on at least one field, with ``rank``.

    Ties go to the lower id. Agreeing on additional fields always raises the score. So within a
    block of right records with equal values on a subset of fields, a record that agrees on only
    that subset ranks below all records with lower ids. Keeping the first ``top`` of every block
    is therefore exact, regardless of block size.
    """
    fields = list(model.agreeing)
    not_null = {field: col(field).isNotNull() for field in fields}
    subsets = [
        s
        for size in range(len(fields))
        for s in itertools.combinations(fields, size + 1)
    ]
    blocking_keys = [
        when(
            all_of(not_null[field] for field in subset), array(lit(str(index)), *subset)
        )
        for index, subset in enumerate(subsets)
    ]

    def explode_blocking_keys(records: DataFrame, side: str) -> DataFrame:
        rows = records.select(
            struct("*").alias(side), explode(array(blocking_keys)).alias("key")
        )
        return prevent_broadcast(rows.dropna())

    left_keyed = explode_blocking_keys(left, "left")
    right_keyed = semi_join(explode_blocking_keys(right, "right"), left_keyed, ["key"])
    block_rank = row_number().over(Window.partitionBy("key").orderBy("right.id"))
    candidates = right_keyed.withColumn("place", block_rank).where(col("place") <= top)

    pairs = (
        join_dimension(left_keyed, candidates, ["key"])
        .select("left", "right")
        .distinct()
    )
    rank = row_number().over(
        Window.partitionBy("left.id").orderBy(-model.log_odds(), "right.id")
    )
    return pairs.withColumn("rank", rank).where(col("rank") <= top)
