"""Allocate a budget across sources: capped targets, and block quotas by the Sainte-Lague method."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from tierforge.llm.expressions import running_total


def compute_capped_targets(
    sources_df: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column, given one row per ``source`` with ``source_size`` and ``weight``.

    A budget of ``budget_ratio`` times the total size is split by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed (water-filling). With
    sources sorted by when they reach their cap, the allocation per unit of weight rises until the
    first uncapped source, so its maximum is the final value and no iteration is needed.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = when(weight > 0, max_epochs * col("source_size")).otherwise(0)
    saturation_window = Window.orderBy(try_divide(cap, weight), "source")
    global_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = budget_ratio * F.sum("source_size").over(global_window)
    remaining_budget = budget - (running_total(cap, saturation_window) - cap)
    remaining_weight = F.sum(weight).over(global_window) - (
        running_total(weight, saturation_window) - weight
    )
    rates_df = sources_df.withColumn(
        "target", try_divide(remaining_budget, remaining_weight)
    )
    allocation_rate = coalesce(F.max("target").over(global_window), lit(0.0))
    return rates_df.withColumn("target", least(cap, weight * allocation_rate))


def allocate_shard_quotas(
    targets_df: DataFrame, tokens_per_block: int, blocks_per_shard: int
) -> DataFrame:
    """Allocate shards of ``blocks_per_shard`` blocks, given one ``target`` row per ``source``.

    Returns one row per ``shard`` and ``source`` with a positive ``quota`` of blocks, plus
    ``first_block``, the source's block count in earlier shards. Each block goes to the highest
    quotient ``target / (2 * allocated blocks + 1)``, with ties broken by ascending source. Counts
    carry over between shards, so every prefix of shards is itself a Sainte-Lague apportionment,
    and a source too small for a single shard still receives blocks eventually.
    """
    eligible_df = targets_df.where(col("target") > 0).select("source", "target")
    num_sources, total_target = eligible_df.agg(count("*"), F.sum("target")).first()
    num_blocks = round(round(total_target or 0, 3) / tokens_per_block)
    shard_ids = sequence(lit(0), lit(max(num_blocks - 1, 0) // blocks_per_shard)).cast(
        "array<long>"
    )
    cumulative_blocks = least((col("shard") + 1) * blocks_per_shard, lit(num_blocks))

    # With n sources and h blocks, each source gets its rounded share of a total within h +/- n/2.
    # Most blocks are therefore guaranteed, and only a few quotients per source need ranking.
    share = col("target") / (total_target or 1)
    min_blocks = greatest(
        floor(share * (cumulative_blocks - num_sources / 2)) - 1, lit(0)
    )
    max_blocks = ceil(share * (cumulative_blocks + num_sources / 2)) + 1
    candidates_df = (
        eligible_df.withColumn("shard", explode(shard_ids))
        .repartition("shard")
        .withColumn("certain", min_blocks)
        .withColumn("held", explode(sequence("certain", max_blocks - 1)))
    )
    shard_window = Window.partitionBy("shard")
    quotient = col("target") / (2 * col("held") + 1)
    rank = row_number().over(
        shard_window.orderBy(quotient.desc(), asc_nulls_last("source"))
    )
    total_min_blocks = F.sum(when(col("held") == col("certain"), col("certain"))).over(
        shard_window
    )
    allocations_df = (
        candidates_df.withColumn("won", rank <= cumulative_blocks - total_min_blocks)
        .groupBy("shard", "source")
        .agg((F.min("certain") + count_if("won")).alias("seats"))
    )
    prior_blocks = lag("seats", 1, 0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return allocations_df.select(
        "shard",
        "source",
        (col("seats") - prior_blocks).alias("quota"),
        prior_blocks.alias("first_block"),
    ).where(col("quota") > 0)
