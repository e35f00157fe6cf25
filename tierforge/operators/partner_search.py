"""Top-k record matching under an ``EvidenceModel``, equivalent to scoring and ranking all pairs.

Pairs that share a rare key are scored directly. All others are searched by branch and bound: the
right records are sorted into a tree of blocks, and a block is pruned only if its upper bound
proves that no member can outrank the matches already found. Block sizes and the frequency
threshold for rare keys affect performance, never the result.
"""

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    collect_set,
    dense_rank,
    explode,
    explode_outer,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
)

from tierforge.operators.cleaning import union_all
from tierforge.operators.evidence import SimilarityBound, EvidenceModel
from tierforge.operators.joins import (
    join_dimension,
    find_missing_keys,
    prevent_broadcast,
)
from tierforge.operators.linkage import pack_pair_side
from tierforge.operators.summaries import summarize
from tierforge.session import materialize

# Blocks store common keys as hash slots to bound their size. Collisions only loosen upper bounds.
_NUM_HASH_SLOTS = 4096


@dataclass(frozen=True)
class Blocking:
    """Blocking configuration: how to group records and bound their similarity to a ``left`` record.

    ``keys`` (an array of strings), ``order`` and ``measures`` are expressions over a record. For
    each measure, a ``block`` has ``low``, ``high`` and ``lacks`` (true if any member is null).
    ``ceilings`` has one upper bound per comparison, which must hold for all members that share no
    rare key with ``left``.
    """

    keys: Column
    order: Sequence[Column]
    measures: Mapping[str, Column]
    ceilings: Mapping[str, SimilarityBound]


def block_might_contain(key: Column) -> Column:
    """Test whether ``key`` is a common key in the block. False positives are possible."""
    return array_contains("block.slots", _hash_slot(key))


def find_top_matches(
    left: DataFrame,
    right: DataFrame,
    model: EvidenceModel,
    blocking: Blocking,
    top_k: int,
    max_key_frequency: int = 100,
    fan_out: int = 16,
) -> DataFrame:
    """Return each left record's ``top_k`` pairs that score above the prior, with their ``rank``.

    Ties are broken by lowest id. A key is rare if at most ``max_key_frequency`` right records have
    it. A block contains up to ``fan_out`` child blocks or records.
    """
    if fan_out < 2:
        raise ValueError("A block needs room for at least two members")

    def explode_keys(records: DataFrame, side: str) -> DataFrame:
        rows = records.select(
            struct("*").alias(side), explode(blocking.keys).alias("key")
        )
        return prevent_broadcast(rows.dropna())

    right_by_key = explode_keys(right, "right")
    common_keys = (
        right_by_key.groupBy("key")
        .count()
        .where(col("count") > max_key_frequency)
        .drop("count")
    )
    right_by_rare_key = find_missing_keys(right_by_key, common_keys, ["key"])
    rare_key_pairs = join_dimension(
        explode_keys(left, "left"), right_by_rare_key, ["key"]
    )
    members, count = _placed(
        right, join_dimension(right_by_key, common_keys, ["key"]), blocking
    )
    powers = (fan_out**power for power in itertools.count(2))
    widths = [fan_out, *itertools.takewhile(lambda width: width < count, powers)]
    blocks = _build_blocks(members, list(blocking.measures), widths)

    exceeds_prior = col("log_odds") > model.prior

    def traverse_blocks(
        queries: DataFrame, prune: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        frontier = queries.withColumn("parent", lit(0).cast("long"))
        for width in reversed(widths):
            level = blocks.where(col("width") == width).select(
                struct("*").alias("block"),
                _block_start(width * fan_out).alias("parent"),
            )
            bounds = model.ceiling(
                join_dimension(frontier, level, ["parent"]), blocking.ceilings
            )
            frontier = prune(bounds).select(
                *queries.columns, col("block.place").alias("parent")
            )
        records = members.select("right", _block_start(fan_out).alias("parent"))
        return join_dimension(frontier, records, ["parent"]).select("left", "right")

    def select_top(scored: DataFrame, side: str, limit: int) -> DataFrame:
        rank_window = Window.partitionBy("left.id").orderBy(
            *model.ranking(), f"{side}.id"
        )
        ranked = scored.where(exceeds_prior).withColumn(
            "rank", dense_rank().over(rank_window)
        )
        return ranked.where(col("rank") <= limit)

    # A greedy pass through the best block of each level sets the second pass's pruning threshold.
    queries = pack_pair_side(left, "left")
    greedy_pairs = traverse_blocks(
        queries, lambda bounds: select_top(bounds, "block", 1)
    )
    initial_scores = model.score(union_all(rare_key_pairs.drop("key"), greedy_pairs))
    initial_matches = materialize(
        select_top(initial_scores, "right", top_k).distinct(), "leading-partners"
    )

    score = struct("log_odds", *model.comparisons)
    thresholds = initial_matches.where(col("rank") == top_k).select(
        "left.id", score.alias("bar"), col("right.id").alias("bar_id")
    )
    threshold = col("bar")
    wins_ties = col("block.id") < col("bar_id")
    may_outrank = (
        threshold.isNull() | (score > threshold) | ((score >= threshold) & wins_ties)
    )
    with_thresholds = join_dimension(
        queries.select("left", "left.id"), thresholds, ["id"], "left"
    )
    candidates = model.score(
        traverse_blocks(
            with_thresholds, lambda bounds: bounds.where(exceeds_prior & may_outrank)
        )
    )
    return select_top(
        union_all(initial_matches.drop("rank"), candidates), "right", top_k
    ).distinct()


def _hash_slot(key: Column) -> Column:
    return pmod(F.hash(key), lit(_NUM_HASH_SLOTS))


def _block_start(width: Column | int) -> Column:
    return col("place") - col("place") % width


def _placed(
    right: DataFrame, common_key_rows: DataFrame, blocking: Blocking
) -> tuple[DataFrame, int]:
    """Return the records with measures, ``slots`` and a zero-based ``place``, plus their count.

    Records with the same common keys and null measures are sorted together. The ``place`` index is
    assigned within sorted partitions, so only one count per partition is collected to the driver.
    """
    slots = sort_array(collect_set(_hash_slot(col("key"))))
    slots_by_id = summarize(
        common_key_rows.select("right.id", "key"), ["id"], {"slots": slots}
    )
    null_flags = array(*(measure.isNull() for measure in blocking.measures.values()))
    records = right.select(
        "id",
        struct("*").alias("right"),
        struct(null_flags, *blocking.order).alias("order"),
        *(measure.alias(name) for name, measure in blocking.measures.items()),
    )
    ordered = join_dimension(records, slots_by_id, ["id"], "left").orderBy(
        "slots", "order", "id"
    )
    index_columns = {
        "lane": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    indexed = materialize(
        ordered.withColumns(index_columns).drop("order"), "sorted-partners"
    )
    partition_stats = summarize(
        indexed, ["lane"], {"first": F.min("serial"), "size": F.count("*")}
    ).collect()
    offsets, count = {}, 0
    for partition_id, first_id, size in sorted(partition_stats):
        offsets[partition_id], count = count - first_id, count + size
    offset_array = lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return (
        indexed.withColumn("place", col("serial") + get(offset_array, col("lane"))),
        count,
    )


def _build_blocks(
    members: DataFrame, measures: Sequence[str], widths: list[int]
) -> DataFrame:
    """Return the minimum ``id``, hash slots and measure ranges of each block.

    A block covers up to ``width`` consecutive members, starting at ``place``.
    """

    def measure_stats(name: str) -> Column:
        has_nulls = bool_or(col(name).isNull())
        return struct(
            F.min(name).alias("low"),
            F.max(name).alias("high"),
            has_nulls.alias("lacks"),
        )

    rows = (
        members.withColumn("width", explode(lit(widths)))
        .withColumn("place", _block_start(col("width")))
        .withColumn("slot", explode_outer("slots"))
    )
    aggregations = {"id": F.min("id"), "slots": collect_set("slot")}
    aggregations |= {name: measure_stats(name) for name in measures}
    return materialize(
        summarize(rows, ["width", "place"], aggregations), "partner-blocks"
    )
