"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item: word by word up to the window length,
and then as a whole. The corpus is read once and never shuffled, so duplicates and common passages
cause no skew. For each suffix array, the benchmark is streamed from shared storage block by block.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A benchmark has
``item_id`` and ``text`` columns. Item IDs are compared as strings, with null treated as empty.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from tierforge.llm.arrays import (
    build_list_array,
    merge_intervals,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    build_span_array,
)
from tierforge.llm.batches import Columns, map_chunks
from tierforge.llm.benchmark_blocks import BenchmarkBlocks, Block
from tierforge.llm.corpus import document_key, store, unique_column_name
from tierforge.llm.phrase_chains import PhrasePositions, find_longest_chains
from tierforge.llm.suffix_array import Matches, SuffixArray
from tierforge.llm.words import Words, byte_class, split_words

SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_HITS_SCHEMA = """key struct<doc_id: long, digest: long>, n_words long, item_ids array<string>,
    spans array<struct<start: long, end: long>>, match_words long, match_start long,
    match_item string"""
_MATCH_COLUMNS = ("item_ids", "spans", "match_words", "match_start", "match_item")


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_hit_percent: int = 5,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Measure each document's exact word overlap with the benchmark items.

    A window is an n-gram of ``window`` words from an item, or the whole item if it is shorter. A
    document word is a hit if it falls within a matching window. The output columns are:

    - ``doc_id``, ``key``, ``n_words`` and ``n_hit``;
    - ``item_ids``: the sorted IDs of items with a matching window;
    - ``longest_match``: the ``words``, ``start`` and ``item_id`` of the longest exact match that
      contains a window, or null. Ties are broken by earliest start, then smallest item ID;
    - ``contaminated``: true if there are hits and they cover at least ``max_hit_percent`` of the
      words.

    Null and empty texts have no words: such documents are never contaminated, and such items match
    nothing. Long texts and items are not truncated. Duplicate rows and items are deduplicated.
    Rows with a null ``doc_id`` are kept. An empty corpus produces no rows, and an empty benchmark
    produces no hits. Extra columns are ignored.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    keyed_df = docs.select(document_key().alias("key"), "text")
    hits_df = _search_shards(
        keyed_df,
        benchmark,
        partial(_find_document_hits, window),
        _HITS_SCHEMA,
        block_bytes,
    )
    sort_key = struct(
        (-col("match_words")).alias("shorter"), "match_start", "match_item"
    )
    aggregated_df = hits_df.groupBy("key", "n_words").agg(
        _count_covered_words(flatten(collect_set("spans"))).alias("n_hit"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
        F.min(when(col("match_words") > 0, sort_key)).alias("best"),
    )
    best, n_hit = col("best"), col("n_hit")
    longest_match = struct(
        (-best["shorter"]).alias("words"),
        best["match_start"].alias("start"),
        best["match_item"].alias("item_id"),
    )
    return aggregated_df.select(
        "key.doc_id",
        "key",
        "n_words",
        "n_hit",
        "item_ids",
        when(n_hit > 0, longest_match).alias("longest_match"),
        ((n_hit > 0) & (100 * n_hit >= max_hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Remove documents flagged by ``contamination``, leaving other rows and duplicates unchanged.

    The contaminated keys are materialized first, so Spark can broadcast them based on actual size.
    """
    key_col = unique_column_name(docs, "affected")
    contaminated_df = contamination(docs, benchmark, **kwargs).where("contaminated")
    keys_df = store(contaminated_df.select(col("key").alias(key_col)), "contaminated")
    return docs.join(keys_df, document_key() == col(key_col), "left_anti")


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 5,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find the longest exact match in the corpus for each suffix of each benchmark item.

    Returns one row per ``item_id`` and ``item_start`` with a match of at least ``min_words``. Each
    row has the match length (``words``) and the ``doc_id`` and ``doc_start`` of its first
    occurrence. Positions are zero-based word offsets. Null, empty and duplicate inputs are handled
    as in ``contamination``.
    """
    if min_words < 1:
        raise ValueError("A match needs at least one word")
    schema = "item_id string, item_start long, words long, doc_id long, doc_start long"
    sorted_df = docs.select(col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id"
    )
    match_fn = partial(_find_suffix_matches, min_words)
    sort_key = struct((-col("words")).alias("shorter"), "doc_id", "doc_start")
    return (
        _search_shards(sorted_df, benchmark, match_fn, schema, block_bytes)
        .groupBy("item_id", "item_start")
        .agg(F.max("words").alias("words"), F.min(sort_key).alias("best"))
        .select("item_id", "item_start", "words", "best.doc_id", "best.doc_start")
    )


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    match_fn: Callable,
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Apply ``match_fn(shard, blocks)`` to every shard in a single pass over ``docs``."""
    blocks = BenchmarkBlocks.store(benchmark, _tokenize_words, block_bytes)

    def search(shards: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in shards:
            yield from match_fn(shard, blocks)

    return map_chunks(docs, search, schema, SHARD_BYTES)


def _tokenize_words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)


def _group_matches_by_phrase(index: SuffixArray, matches: Matches):
    """Group matches by distinct phrase and look up each phrase's positions in the shard.

    Returns the first match index per phrase, the phrase ID per match, the occurrence count per
    phrase, and the occurrence positions. Phrases never share a position, so the total number of
    positions is bounded by the shard size.
    """
    low, first_match_idx, phrase_ids = np.unique(
        matches.low, return_index=True, return_inverse=True
    )
    counts = matches.high[first_match_idx] - low
    return first_match_idx, phrase_ids, counts, index.order[concat_ranges(low, counts)]


def _locate_phrases(
    index: SuffixArray, matches: Matches, word_to_item: np.ndarray
) -> tuple[PhrasePositions, PhrasePositions]:
    """Return phrase start positions in the shard (ascending) and the items (in match order)."""
    _, phrase_ids, counts, positions = _group_matches_by_phrase(index, matches)
    sort_order = np.argsort(positions)
    shard_positions = PhrasePositions(
        positions[sort_order], lengths_to_parent_indices(counts)[sort_order]
    )
    return shard_positions, PhrasePositions(
        matches.suffixes + word_to_item[matches.suffixes], phrase_ids
    )


def _find_document_hits(
    window: int, shard: pa.RecordBatch, blocks: Iterable[Block]
) -> Iterator[Columns]:
    """Yield a row with null match columns per document, then one for each block it matches."""
    words = _tokenize_words(shard["text"])
    index = SuffixArray(words)
    null_columns = dict.fromkeys(_MATCH_COLUMNS, [None] * len(shard))
    yield {"key": shard["key"], "n_words": words.counts, **null_columns}
    for block in blocks:
        rows, match_columns = _find_block_hits(window, index, *block)
        yield {
            "key": shard["key"].take(rows),
            "n_words": words.counts[rows],
            **match_columns,
        }


def _find_block_hits(
    window: int, index: SuffixArray, item_ids: pa.Array, items: Words
) -> tuple[np.ndarray, Columns]:
    """Return the indices of shard rows that match ``items``, and their ``_MATCH_COLUMNS``."""
    word_to_item = lengths_to_parent_indices(items.counts)
    required_lengths = np.minimum(items.counts, window)[word_to_item]

    # Track the longest match starting at each shard position and the smallest item it occurs in.
    match_lengths, match_items = np.zeros((2, len(index.symbols)), np.int64)
    packed_pairs = [np.empty(0, np.int64)]
    for matches in index.search(items, window):
        matches = matches.where(required_lengths[matches.suffixes] == matches.length)
        if not len(matches.suffixes):
            continue
        first_match_idx, phrase_ids, counts, positions = _group_matches_by_phrase(
            index, matches
        )
        phrase_rows = _distinct_pairs(
            "row", lengths_to_parent_indices(counts), index.locate(positions)[0]
        )
        phrase_items = _distinct_pairs(
            "item", phrase_ids, word_to_item[matches.suffixes]
        )
        joined = phrase_rows.join(
            phrase_items, "phrase", join_type="inner", use_threads=False
        )
        packed_pairs.append(
            np.unique(joined["row"].to_numpy() << 32 | joined["item"].to_numpy())
        )
        if matches.length < window:
            match_lengths[positions] = matches.length
            match_items[positions] = np.repeat(
                word_to_item[matches.suffixes[first_match_idx]], counts
            )
        else:
            shard_positions, item_positions = _locate_phrases(
                index, matches, word_to_item
            )
            chain_lengths, match_idx = find_longest_chains(
                shard_positions, item_positions
            )
            match_lengths[shard_positions.places] = window + chain_lengths - 1
            match_items[shard_positions.places] = word_to_item[
                matches.suffixes[match_idx]
            ]

    hit_positions = np.flatnonzero(match_lengths)
    starts, ends = merge_intervals(
        hit_positions, hit_positions + match_lengths[hit_positions]
    )
    span_rows, span_starts = index.locate(starts)
    pair_rows, pair_items = np.divmod(np.unique(np.concatenate(packed_pairs)), 1 << 32)

    hit_rows, hit_starts = index.locate(hit_positions)
    sort_order = np.lexsort((-match_lengths[hit_positions], hit_rows))
    best_idx = sort_order[run_start_mask(hit_rows[sort_order])]
    rows = hit_rows[best_idx]
    pair_rows = np.searchsorted(rows, pair_rows)
    span_rows = np.searchsorted(rows, span_rows)
    return rows, {
        "item_ids": build_list_array(pair_rows, len(rows), item_ids.take(pair_items)),
        "spans": build_span_array(
            span_rows, len(rows), span_starts, span_starts + ends - starts
        ),
        "match_words": match_lengths[hit_positions[best_idx]],
        "match_start": hit_starts[best_idx],
        "match_item": item_ids.take(match_items[hit_positions[best_idx]]),
    }


def _distinct_pairs(
    value_col: str, phrase_ids: np.ndarray, values: np.ndarray
) -> pa.Table:
    phrase_ids, values = np.divmod(np.unique(phrase_ids << 32 | values), 1 << 32)
    return pa.table({"phrase": phrase_ids, value_col: values})


def _find_suffix_matches(
    min_words: int, shard: pa.RecordBatch, blocks: Iterable[Block]
) -> Iterator[Columns]:
    index = SuffixArray(_tokenize_words(shard["text"]))
    for item_ids, items in blocks:
        word_to_item = lengths_to_parent_indices(items.counts)
        for matches in index.search(items, min_words):
            if matches.length < min_words or not len(matches.suffixes):
                continue
            shard_positions, item_positions = _locate_phrases(
                index, matches, word_to_item
            )
            chain_lengths, match_idx = find_longest_chains(
                item_positions, shard_positions
            )
            rows, starts = index.locate(shard_positions.places[match_idx])
            item_idx = word_to_item[matches.suffixes]
            yield {
                "item_id": item_ids.take(item_idx),
                "item_start": matches.suffixes - items.bounds[item_idx],
                "words": min_words + chain_lengths - 1,
                "doc_id": shard["doc_id"].take(rows),
                "doc_start": starts,
            }


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``. Spans from different blocks may overlap."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        n_words = acc["words"] + max_end - greatest(acc["reach"], span["start"])
        return struct(n_words.alias("words"), max_end.alias("reach"))

    initial_value = struct(lit(0), lit(0)).cast("struct<words: long, reach: long>")
    return aggregate(sort_array(spans), initial_value, merge_span)["words"]
