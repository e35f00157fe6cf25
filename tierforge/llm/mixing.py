"""Weighted source mixing using fixed-size token blocks and Sainte-Lague apportionment.

Each source's documents are shuffled with a seed and concatenated into a circular token sequence,
which is split into equal-sized blocks. Each shard gets an integer quota of blocks from each source.
Quotas consume consecutive blocks from a seeded starting block, and each full pass is one epoch. As
a result, no token repeats until all have been used, and at most two documents per source are
partially sampled.

Planning uses only built-in Spark expressions over sizes and keys. Document text is moved only in
``mix_documents``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from tierforge.llm.apportionment import compute_capped_targets, allocate_shard_quotas
from tierforge.llm.corpus import document_key, select_documents, store
from tierforge.llm.expressions import running_total, integer_divide, word_count
from tierforge.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    prevent_broadcast,
)


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Column:
    """Look up each source's weight by name. A None key matches the null source."""
    weight = when(lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(source), float(value))
    return weight.otherwise(default_weight)


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code point order, with nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit(list(map(float, weights)))[rank % len(weights)]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a source mix.

    ``documents`` has ``doc_id``, ``key``, ``source``, ``size``, ``source_size``, ``target`` (the
    source's target), ``taken`` (sampled tokens, including repeats) and ``copies`` (``taken``
    rounded to whole documents). ``quotas`` has the block allocation per shard and source.
    ``slices`` lists each shard's contents: tokens ``start .. end - 1`` of the document ``key``.
    """

    documents: DataFrame
    quotas: DataFrame
    slices: DataFrame


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    block_tokens: int = 64,
    shard_blocks: int = 1 << 16,
    seed: int = 7,
    count_tokens: Callable[[Column], Column] = word_count,
) -> MixPlan:
    """Plan a mix of ``budget_ratio`` times the corpus size, split across sources by ``weight``.

    ``weight`` is evaluated once per source and may reference ``source`` and ``source_size``.
    ``count_tokens`` returns a text's token count. No document is sampled more than ``max_epochs``
    times, and any shortfall in a source is redistributed to the others. A source's token count
    differs from its target only by rounding to blocks. The plan is deterministic for a given seed
    and input, regardless of row order or partitioning.

    Null is a valid source and a valid id. Null and empty texts have size 0 and are never sampled,
    while long texts span multiple blocks. Sources with a null or non-positive weight contribute no
    tokens. Rows are deduplicated by id, text and source. Empty input returns an empty plan. Other
    columns are ignored.
    """
    if min(max_epochs, block_tokens, shard_blocks) < 1 or budget_ratio < 0:
        raise ValueError(
            "Epochs, blocks and shards must be positive, and the budget not negative"
        )
    sizes_df = docs.select(
        document_key("source").alias("key"),
        "source",
        count_tokens(col("text")).alias("size"),
    )
    sizes_df = store(sizes_df.distinct(), "document-sizes")
    sources_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), ceil(sqrt(count("*"))).alias("lanes")
    )
    sources_df = compute_capped_targets(
        sources_df.withColumn("weight", weight), budget_ratio, max_epochs
    )
    sources_df = store(sources_df, "mix-sources")
    quotas_df = store(
        allocate_shard_quotas(sources_df, block_tokens, shard_blocks), "mix-quotas"
    )

    offsets_df = store(
        _assign_ring_offsets(sizes_df, sources_df, block_tokens, seed), "mix-places"
    )
    slices_df = _compute_shard_slices(
        offsets_df, quotas_df, sources_df, block_tokens, max_epochs
    )
    sampled_tokens_df = slices_df.groupBy("key").agg(
        F.sum(col("end") - col("start")).alias("taken")
    )
    documents_df = offsets_df.join(sampled_tokens_df, "key", "left").fillna(
        {"taken": 0}
    )
    copies = integer_divide(
        2 * col("taken") + col("size"), 2 * greatest(col("size"), lit(1))
    )
    columns = ("key.doc_id", "key", "source", "size", "source_size", "target", "taken")
    return MixPlan(
        documents_df.select(*columns, copies.alias("copies")), quotas_df, slices_df
    )


def mix_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the selected documents in full, with all columns, each repeated ``copies`` times."""
    selected_df = store(
        plan.documents.where("copies > 0").select("key", "copies"), "mix-copies"
    )
    return select_documents(docs, document_key("source"), selected_df)


def _join_sources(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    return join_null_safe(df, broadcast_if_small(sources_df), ["source"], "inner")


def _assign_ring_offsets(
    sizes_df: DataFrame, sources_df: DataFrame, block_tokens: int, seed: int
):
    """Add ``offset``, each document's token offset from its source's first selected block.

    The shuffled documents are split into about sqrt(n) buckets (``lane``) of sqrt(n) documents.
    One window computes running totals within buckets and another across them, so no window
    partition holds all of a source's documents.
    """
    sort_hash = xxhash64(lit(seed), "key")
    bucket = floor((sort_hash / 2.0**64 + 0.5) * col("lanes"))
    bucketed_df = _join_sources(sizes_df, sources_df).withColumn("lane", bucket)
    bucket_end = running_total("tokens", Window.partitionBy("source").orderBy("lane"))
    bucket_offsets_df = (
        bucketed_df.groupBy("source", "lane")
        .agg(F.sum("size").alias("tokens"))
        .select("source", "lane", (bucket_end - col("tokens")).alias("lane_start"))
    )
    end_in_bucket = running_total(
        "size", Window.partitionBy("source", "lane").orderBy(sort_hash, "key")
    )
    ring_size = greatest(col("source_size"), lit(1))
    num_blocks = integer_divide(ring_size + block_tokens - 1, block_tokens)
    first_block = pmod(xxhash64(lit(seed), "source"), num_blocks)
    doc_start = col("lane_start") + col("within") - col("size")
    return join_null_safe(
        bucketed_df.withColumn("within", end_in_bucket),
        bucket_offsets_df,
        ["source", "lane"],
        "inner",
    ).withColumn("offset", pmod(doc_start - first_block * block_tokens, ring_size))


def _compute_shard_slices(
    offsets_df: DataFrame,
    quotas_df: DataFrame,
    sources_df: DataFrame,
    block_tokens: int,
    max_epochs: int,
) -> DataFrame:
    """Intersect each document's token range in each epoch with the ranges allocated to shards.

    The range join uses bins (``cell``) of about sqrt(n) documents to avoid hot keys.
    """
    ring_size = col("source_size")

    def explode_bins(start_col: str, end_col: str) -> Column:
        bin_width = integer_divide(ring_size, col("lanes")) + 1
        first, last = (
            integer_divide(bound, bin_width)
            for bound in (col(start_col), col(end_col) - 1)
        )
        return explode(sequence(first, last))

    # The document containing the start of the first block wraps around, so it appears both at the
    # end of an epoch and in epoch (``lap``) -1.
    doc_start = col("offset") + col("lap") * ring_size
    doc_ranges_df = (
        offsets_df.withColumn("lap", explode(sequence(lit(-1), lit(max_epochs - 1))))
        .withColumn("origin", doc_start)
        .withColumn("low", greatest(doc_start, lit(0)))
        .withColumn("high", least(doc_start + col("size"), max_epochs * ring_size))
        .where(col("low") < col("high"))
        .withColumn("cell", explode_bins("low", "high"))
    )
    shard_ranges_df = (
        _join_sources(quotas_df, sources_df)
        .withColumn("from", col("first_block") * block_tokens)
        .withColumn("to", col("from") + col("quota") * block_tokens)
        .select(
            "shard", "source", "from", "to", explode_bins("from", "to").alias("cell")
        )
    )
    overlap_start = greatest("low", "from")
    overlap_end = least("high", "to")
    first_overlap_bin = integer_divide(
        overlap_start, integer_divide(ring_size, col("lanes")) + 1
    )
    return (
        join_null_safe(
            doc_ranges_df,
            prevent_broadcast(shard_ranges_df),
            ["source", "cell"],
            "inner",
        )
        .where((overlap_start < overlap_end) & (col("cell") == first_overlap_bin))
        .select(
            *("shard", "source", "key.doc_id", "key"),
            (overlap_start - col("origin")).alias("start"),
            (overlap_end - col("origin")).alias("end"),
        )
    )
