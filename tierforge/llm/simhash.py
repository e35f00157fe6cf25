"""Near-duplicate detection using SimHash fingerprints and a self-join over binary tries.

Fingerprints are deduplicated first, so exact duplicates add no join cost. If the bits are split
into ``max_distance + 1`` blocks, two fingerprints within that Hamming distance match on at least
one block. Each value of each block is therefore the root of a subtree that can be self-joined
independently. A subtree too large for one task is split recursively on its remaining bits. Tasks
emit one edge per fingerprint rather than all pairs, and graph contraction merges those edges into
connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, map_from_arrays

from tierforge.llm.arrays import run_start_mask
from tierforge.llm.batches import Columns, map_batches, make_text_udf
from tierforge.llm.corpus import document_key, select_documents, store
from tierforge.llm.hamming_trie import find_component_roots
from tierforge.operators.cleaning import union_all
from tierforge.operators.graph import component_labels
from tierforge.operators.joins import join_dimension

MAX_SUBTREE_SIZE = 8192

_SUBTREE_KEYS = ["mask", "root"]
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Compute the SimHash of UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    Text with fewer than ``shingle_words`` words is one shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_subtree: int = MAX_SUBTREE_SIZE,
) -> DataFrame:
    """Transitively group documents whose fingerprints differ by at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``key``, ``fingerprint`` (64 bits in a long),
    ``component_id`` (the group's minimum id) and ``is_first`` (true for the group's minimum key).

    Null, empty and blank texts have fingerprint 0 and are grouped like any other. Long texts are
    not truncated. Duplicate rows give duplicate results. A null id sorts first, so its group's id
    is null. Empty input gives empty output. Other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    simhash_udf = make_text_udf(
        docs.sparkSession, partial(_fingerprint_batch, shingle_words), "bits long"
    )
    fingerprints = docs.select(
        document_key().alias("key"), simhash_udf("text")["bits"].alias("fingerprint")
    )
    fingerprints = store(fingerprints, "fingerprints")
    labelled_df = fingerprint_components(fingerprints, max_distance, max_subtree)
    min_keys = labelled_df.groupBy("component").agg(F.min("key").alias("first"))
    return join_dimension(labelled_df, min_keys, ["component"]).select(
        "key.doc_id",
        "key",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("key") == col("first")).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate group, with all its columns."""
    min_keys = (
        near_duplicate_groups(docs, **kwargs).where("is_first").select("key").distinct()
    )
    selected_keys = store(min_keys, "group-firsts").withColumn("copies", lit(1))
    return select_documents(docs, document_key(), selected_keys)


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int, max_subtree: int = MAX_SUBTREE_SIZE
) -> DataFrame:
    """Add ``component``, the connected component label of each row's ``fingerprint``."""
    if max_distance < 0 or max_subtree < 1 << max_distance:
        raise ValueError(
            "A subtree must be allowed at least 2 ** max_distance fingerprints"
        )
    members = _partition_into_subtrees(
        fingerprints.select("fingerprint").distinct(), max_distance + 1, max_subtree
    )
    sorted_members = members.repartition(*_SUBTREE_KEYS).sortWithinPartitions(
        *_SUBTREE_KEYS, "fingerprint"
    )
    edges = map_batches(
        sorted_members, partial(_link_subtrees, max_distance), "a long, b long"
    )
    if (labels := component_labels(edges)) is None:
        return fingerprints.withColumn("component", col("fingerprint"))
    labels = labels.select(
        col("node").alias("fingerprint"), col("label").alias("component")
    )
    labelled_df = join_dimension(fingerprints, labels, ["fingerprint"], "left")
    return labelled_df.withColumn("component", coalesce("component", "fingerprint"))


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> Columns:
    encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    bits = np.array(
        [fingerprint(text, shingle_words) for text in encoded_texts], np.uint64
    )
    return {"bits": bits.view(np.int64)}


def _partition_into_subtrees(
    fingerprints: DataFrame, num_blocks: int, max_subtree: int
) -> DataFrame:
    """Assign distinct fingerprints to size-bounded subtrees so each near-duplicate pair shares one.

    A subtree holds the fingerprints where ``fingerprint & mask == root``. Each split fixes more
    bits, and ``n`` free bits allow at most ``2 ** n`` fingerprints, so the loop terminates.
    """
    pending, masks, completed = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        {0},
        [],
    )
    while True:
        refined_masks = {mask: _refine_masks(mask, num_blocks) for mask in masks}
        mask_map = map_from_arrays(
            lit(list(refined_masks)), lit(list(refined_masks.values()))
        )
        members = pending.select(
            "fingerprint",
            explode(mask_map.cast("map<long, array<long>>")[col("mask")]).alias("mask"),
        ).withColumn("root", col("fingerprint").bitwiseAND(col("mask")))
        if completed:
            members = members.distinct()
        sizes = members.groupBy(*_SUBTREE_KEYS).count()
        oversized = store(
            sizes.where(col("count") > max_subtree).drop("count"), "large-subtrees"
        )
        masks = {row["mask"] for row in oversized.select("mask").distinct().collect()}
        if not masks:
            return union_all(*completed, members)
        completed.append(members.join(oversized, _SUBTREE_KEYS, "left_anti"))
        pending = store(members.join(oversized, _SUBTREE_KEYS, "left_semi"), "crowded")


def _refine_masks(mask: int, num_blocks: int) -> list[int]:
    """Extend ``mask`` with each of ``num_blocks`` even blocks of its free bits, as signed longs."""
    free_bits = [bit for bit in range(64) if not mask >> bit & 1]
    block_masks = (
        sum(1 << bit for bit in free_bits[block::num_blocks])
        for block in range(num_blocks)
    )
    return [
        mask | (block_mask - (block_mask >> 63 << 64)) for block_mask in block_masks
    ]


def _link_subtrees(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in _rebatch_by_subtree(batches):
        masks, roots, values = batch
        # Flipping the sign bit converts Spark's signed sort order to unsigned order.
        keys = values.view(np.uint64) ^ np.uint64(1 << 63)
        representatives = values[
            find_component_roots(
                keys, np.flatnonzero(run_start_mask(masks, roots)), max_distance
            )
        ]
        yield {
            "a": representatives[representatives != values],
            "b": values[representatives != values],
        }


def _rebatch_by_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (mask, root, fingerprint) columns so that no subtree spans two batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in (*_SUBTREE_KEYS, "fingerprint")]
        buffer = np.hstack((buffer, columns))
        if last_start := np.flatnonzero(run_start_mask(buffer[0], buffer[1]))[-1]:
            yield buffer[:, :last_start]
            buffer = buffer[:, last_start:]
    if buffer.size:
        yield buffer
