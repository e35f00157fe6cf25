"""Substring deduplication: remove passages found in earlier documents, using fixed-block anchors.

A duplicate span of ``window`` words always contains a complete aligned block of half that length
from its source document, so only those blocks need to be indexed:

1. **Anchor.** Index each document's non-overlapping blocks, then probe the index with every
   sliding window of the block length. When a probe matches a block from an earlier document, both
   the probe and the block become anchors.
2. **Extend.** Extend each anchor left and right to every full window that contains it. An
   extension is a duplicate if an anchor in an earlier document extends to the same words.
   Extensions are grouped by a 128-bit fingerprint, because joining every probe to every matching
   block would be quadratic for a frequent passage.
3. **Remove.** Merge the duplicate extensions into maximal spans and remove them from the text.

Entries are shuffled as packed records into hash buckets, whose count scales with the corpus. To
limit skew, each chunk of documents resolves its own duplicates map-side and emits each distinct
n-gram once, so an n-gram that makes up a third of the corpus costs one entry per chunk. If a bucket
still overflows, its task compacts the entries incrementally in the same way, so it never holds
them all in memory.
"""

import math
from collections.abc import Callable, Iterator
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.recfunctions import require_fields
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from tierforge.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    merge_intervals,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    build_span_array,
)
from tierforge.llm.batches import Columns, Task, map_batches, map_chunks
from tierforge.llm.corpus import document_key, store
from tierforge.llm.words import byte_class, split_words

# Bytes of input text per hash bucket. A task holds one bucket's entries in memory.
BUCKET_BYTES = 8 << 20
# A task compacts its buffer each time it receives more than this multiple of the bucket size.
_OVERFLOW = 8

_WORD_BYTES = byte_class(rb"[^\x20\x09-\x0D]")

# Odd multipliers of two independent rolling hashes.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4B)

# Collisions on the short key only add false-positive anchors, which the extend step rejects. The
# id is big-endian so that its zero bytes follow those of the start and compress as a single run.
_ANCHOR_DTYPE = np.dtype([("key", "<u4"), ("start", "<i4"), ("doc_id", ">i8")])
_EXTENSION_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("check", "<u8"),
        ("start", "<i4"),
        ("doc_id", ">i8"),
        ("digest", "<i8"),
    ]
)
_POSITION_DTYPE = np.dtype([("start", "<i4"), ("doc_id", "<i8"), ("digest", "<i8")])
_PACKED_SCHEMA = "bucket int, role byte, entries binary"


class _Role(IntEnum):
    BLOCK = 0
    PROBE = 1
    SETTLED = 2


_Entries = dict[_Role, np.ndarray]


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repetition within a single document is not removed. Returns one
    row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (the maximal removed word
    ranges, end exclusive) and ``text`` without those ranges and their trailing whitespace.

    Null text stays null and, like empty text, has no words. Long texts are not truncated. Rows with
    the same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Empty input returns no rows. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    block = (window + 1) // 2
    keyed_df = docs.select(document_key().alias("key"), "text")
    valid_df = keyed_df.select("key.*", "text").where(col("doc_id").isNotNull())
    buckets = _bucket_count(valid_df, bucket_bytes)

    probes_df = map_chunks(
        valid_df, partial(_index_and_probe, block, buckets), _PACKED_SCHEMA
    )
    anchors_df = _resolve(
        probes_df, _find_anchors, _resolve_anchors, buckets, bucket_bytes
    )
    anchored_df = valid_df.join(anchors_df.drop("digest"), "doc_id")
    extensions_df = map_chunks(
        anchored_df, partial(_extend_anchors, block, window, buckets), _PACKED_SCHEMA
    )
    duplicates_df = _resolve(
        extensions_df, _confirm_duplicates, _resolve_extensions, buckets, bucket_bytes
    )
    duplicates_df = duplicates_df.select(
        struct("doc_id", "digest").alias("key"), "starts"
    )

    return map_chunks(
        keyed_df.join(duplicates_df, "key", "left").select("key.*", "text", "starts"),
        lambda chunks: (_remove_duplicate_spans(window, chunk) for chunk in chunks),
        """doc_id long, n_words long, n_removed long,
        repeats array<struct<start: long, end: long>>, text string""",
    )


def _bucket_count(docs: DataFrame, bucket_bytes: int) -> int:
    (total_bytes,) = docs.agg(F.sum(octet_length("text"))).first()
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil((total_bytes or 0) / bucket_bytes))


def _resolve(
    packed: DataFrame,
    choose: Callable[[pa.Table], np.ndarray],
    settle: Callable[[pa.Table], tuple[np.ndarray, _Entries]],
    buckets: int,
    bucket_bytes: int,
) -> DataFrame:
    """Select entries from each bucket with ``choose`` and store their ``starts`` per document.

    ``settle`` compacts a partially received bucket, returning the resolved positions and the
    pending entries. The shuffle back to documents is also packed, because a bucket holds a few
    entries each from a large number of documents. After that shuffle, the positions of a hot id
    are deduplicated incrementally.
    """

    def select_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, received_bytes = [], 0
        for batch in batches:
            if received_bytes > _OVERFLOW * bucket_bytes:
                resolved, pending = settle(pa.Table.from_batches(buffer))
                yield _pack_resolved(resolved, buckets)
                buffer = [_repack_pending(pending, batch.schema)]
                received_bytes = 0
            buffer.append(batch)
            received_bytes += batch.nbytes
        if buffer:
            yield _pack_resolved(choose(pa.Table.from_batches(buffer)), buckets)

    def aggregate_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, received_bytes = [], 0
        for batch in batches:
            if received_bytes > _OVERFLOW * bucket_bytes:
                positions = np.unique(
                    _unpack_entries(
                        pa.Table.from_batches(buffer), _Role.SETTLED, _POSITION_DTYPE
                    )
                )
                buffer = [_repack_pending({_Role.SETTLED: positions}, batch.schema)]
                received_bytes = 0
            buffer.append(batch)
            received_bytes += batch.nbytes
        if buffer:
            yield _starts_by_document(pa.Table.from_batches(buffer))

    def map_buckets(rows: DataFrame, task: Task, schema: str) -> DataFrame:
        return map_batches(rows.repartitionById(buckets, col("bucket")), task, schema)

    schema = "doc_id long, digest long, starts array<int>"
    return store(
        map_buckets(
            map_buckets(packed, select_positions, _PACKED_SCHEMA),
            aggregate_starts,
            schema,
        ),
        "word-places",
    )


class _Chunk:
    """A batch of documents, sorted by document key and split into hashed words."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
        self.words = split_words(self.rows["text"], _WORD_BYTES)
        self.row_of = lengths_to_parent_indices(self.words.counts)
        hashes = map(xxhash.xxh3_64_intdigest, self.words.vocabulary.to_numpy(False))
        self._hashes = np.fromiter(hashes, np.uint64)[self.words.ids]

    def windows(self, length: int) -> np.ndarray:
        """Return the start position of every window of ``length`` words within a document."""
        return concat_ranges(
            self.words.bounds[:-1], np.maximum(self.words.counts - length + 1, 0)
        )

    def marked(self) -> np.ndarray:
        """Return a boolean mask of the words listed in their row's ``starts``."""
        start_lists = self.rows["starts"]
        row_indices = pc.list_parent_indices(start_lists).to_numpy()
        starts = start_lists.flatten().to_numpy()
        mask = np.zeros(len(self.row_of), bool)
        mask[
            (self.words.bounds[row_indices] + starts)[
                starts < self.words.counts[row_indices]
            ]
        ] = True
        return mask

    def fingerprints(self, positions: np.ndarray, length: int, base: int) -> np.ndarray:
        """Compute a polynomial hash of the ``length`` words at each position, using prefix sums."""
        n_words = len(self._hashes)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self._hashes * np.cumprod(np.full(n_words, base, np.uint64)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(np.full(n_words, pow(base, -1, 1 << 64), np.uint64))
        return (
            prefix_sums[positions + length] - prefix_sums[positions]
        ) * inverse_powers[positions]

    def entries(
        self, positions: np.ndarray, dtype: np.dtype, **fields: np.ndarray
    ) -> np.ndarray:
        """Build records that identify each position by its document and word offset."""
        row_indices = self.row_of[positions]
        entries = np.zeros(len(positions), dtype)
        entries["start"] = positions - self.words.bounds[row_indices]
        for name in {"doc_id", "digest"}.intersection(dtype.names):
            entries[name] = self.rows[name].to_numpy()[row_indices]
        for name, values in fields.items():
            entries[name] = values
        return entries


def _index_and_probe(block: int, buckets: int, chunks: Iterator) -> Iterator[Columns]:
    for chunk in map(_Chunk, chunks):
        positions = chunk.windows(block)
        keys = chunk.fingerprints(positions, block, _HASH_BASES[0])
        key_order = np.argsort(keys, kind="stable")
        positions = positions[key_order]
        keys = keys[key_order]
        is_first = run_start_mask(keys)
        is_last = np.roll(is_first, -1)
        aligned = np.flatnonzero(
            (positions - chunk.words.bounds[chunk.row_of[positions]]) % block == 0
        )

        # The earliest block and the latest probe are enough to represent each distinct n-gram.
        for role, selected in (_Role.BLOCK, aligned[run_start_mask(keys[aligned])]), (
            _Role.PROBE,
            is_last,
        ):
            entries = chunk.entries(
                positions[selected], _ANCHOR_DTYPE, key=keys[selected] >> 8
            )
            yield _pack_entries(entries, role, keys[selected], buckets)
        yield _pack_resolved(
            chunk.entries(positions[~(is_first & is_last)], _POSITION_DTYPE), buckets
        )


def _find_anchors(bucket: pa.Table) -> np.ndarray:
    blocks, probes = (
        _unpack_entries(bucket, role, _ANCHOR_DTYPE)
        for role in (_Role.BLOCK, _Role.PROBE)
    )
    keys, block_key_indices = np.unique(blocks["key"], return_inverse=True)
    matches = pc.index_in(np.ascontiguousarray(probes["key"]), value_set=pa.array(keys))
    probes = probes[matches.is_valid().to_numpy(False)]
    probe_key_indices = matches.drop_null().to_numpy()
    earliest_block = np.full(len(keys), np.iinfo(np.int64).max)
    latest_probe = np.full(len(keys), np.iinfo(np.int64).min)
    np.minimum.at(earliest_block, block_key_indices, blocks["doc_id"].astype(np.int64))
    np.maximum.at(latest_probe, probe_key_indices, probes["doc_id"].astype(np.int64))
    matched_probes = probes[probes["doc_id"] > earliest_block[probe_key_indices]]
    matched_blocks = blocks[blocks["doc_id"] < latest_probe[block_key_indices]]
    return _anchor_positions(bucket, matched_probes, matched_blocks)


def _resolve_anchors(bucket: pa.Table) -> tuple[np.ndarray, _Entries]:
    """Keep each key's earliest block and latest probe pending, and return the rest as anchors."""
    pending, resolved = {}, []
    for role, direction in (_Role.BLOCK, 1), (_Role.PROBE, -1):
        entries = _unpack_entries(bucket, role, _ANCHOR_DTYPE)
        entries = entries[np.lexsort((entries["doc_id"], entries["key"]))[::direction]]
        is_representative = run_start_mask(entries["key"])
        pending[role] = entries[is_representative]
        resolved.append(entries[~is_representative])
    return _anchor_positions(bucket, *resolved), pending


def _anchor_positions(bucket: pa.Table, *selected: np.ndarray) -> np.ndarray:
    anchors = _concat_positions(
        *selected, _unpack_entries(bucket, _Role.SETTLED, _POSITION_DTYPE)
    )
    # Rows with the same id share their anchors; false-positive anchors are harmless.
    anchors["digest"] = 0
    return anchors


def _extend_anchors(
    block: int, window: int, buckets: int, chunks: Iterator
) -> Iterator[Columns]:
    for chunk in map(_Chunk, chunks):
        anchors_before = lengths_to_offsets(chunk.marked())
        positions = chunk.windows(window)
        positions = positions[
            anchors_before[positions + window - block + 1] > anchors_before[positions]
        ]
        keys, check_hashes = (
            chunk.fingerprints(positions, window, base) for base in _HASH_BASES
        )
        key_order = np.argsort(keys, kind="stable")
        positions = positions[key_order]
        entries = chunk.entries(
            positions,
            _EXTENSION_DTYPE,
            key=keys[key_order],
            check=check_hashes[key_order],
        )
        is_duplicate = _has_earlier_duplicate(entries)
        pending = entries[
            ~is_duplicate
            & run_start_mask(entries["key"], entries["check"], entries["digest"])
        ]
        yield _pack_entries(pending, _Role.PROBE, pending["key"], buckets)
        yield _pack_resolved(
            chunk.entries(positions[is_duplicate], _POSITION_DTYPE), buckets
        )


def _confirm_duplicates(bucket: pa.Table) -> np.ndarray:
    return _resolve_extensions(bucket)[0]


def _resolve_extensions(bucket: pa.Table) -> tuple[np.ndarray, _Entries]:
    """Return confirmed duplicate positions, keeping each n-gram's earliest extensions pending."""
    entries = _unpack_entries(bucket, _Role.PROBE, _EXTENSION_DTYPE)
    entries = entries[np.lexsort((entries["check"], entries["key"]))]
    is_duplicate = _has_earlier_duplicate(entries)
    positions = _concat_positions(
        entries[is_duplicate], _unpack_entries(bucket, _Role.SETTLED, _POSITION_DTYPE)
    )
    return positions, {_Role.PROBE: entries[~is_duplicate]}


def _has_earlier_duplicate(entries: np.ndarray) -> np.ndarray:
    """Flag extensions also seen under a smaller ``doc_id``. Input must be sorted by fingerprint."""
    is_first = run_start_mask(entries["key"], entries["check"])
    doc_ids = entries["doc_id"].astype(np.int64)
    return (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))[
            np.cumsum(is_first) - 1
        ]
    )


def _remove_duplicate_spans(window: int, rows: pa.RecordBatch) -> Columns:
    chunk = _Chunk(rows)
    texts = chunk.rows["text"]
    bounds = chunk.words.bounds

    # Each document emitted each distinct window only once, so recover its other occurrences here.
    positions = chunk.windows(window)
    positions = positions[
        chunk.rows["starts"].is_valid().to_numpy(False)[chunk.row_of[positions]]
    ]
    keys = chunk.fingerprints(positions, window, _HASH_BASES[0]) + chunk.row_of[
        positions
    ].astype(np.uint64)
    is_duplicate = pc.is_in(keys, value_set=pa.array(keys[chunk.marked()[positions]]))
    positions = positions[is_duplicate.to_numpy(False)]

    # Shift positions by their row index so that spans never merge across document boundaries.
    shifted = positions + chunk.row_of[positions]
    starts, ends = merge_intervals(shifted, shifted + window)
    row_indices = chunk.row_of[positions[np.searchsorted(shifted, starts)]]
    starts = starts - row_indices
    ends = ends - row_indices

    data, offsets = flatten_bytes(texts)
    word_starts = np.append(chunk.words.starts, len(data))
    span_bytes = (
        np.minimum(word_starts[ends], offsets[row_indices + 1]) - word_starts[starts]
    )
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    deduplicated = build_binary_array(
        np.delete(data, concat_ranges(word_starts[starts], span_bytes)),
        offsets - lengths_to_offsets(span_bytes)[span_offsets],
    )
    return {
        "doc_id": chunk.rows["doc_id"],
        "n_words": chunk.words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "repeats": build_span_array(
            row_indices,
            len(rows),
            starts - bounds[row_indices],
            ends - bounds[row_indices],
        ),
        "text": pc.if_else(
            texts.is_valid(), deduplicated.view(pa.large_string()), None
        ),
    }


def _pack_entries(
    entries: np.ndarray, role: _Role, hashes: np.ndarray, buckets: int
) -> Columns:
    """Pack entries into one row per bucket. Input must be sorted by its 64-bit bucket ``hashes``."""
    bucket_ids = ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int32)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = np.append(bucket_starts, len(entries)) * entries.itemsize
    return {
        "bucket": bucket_ids[bucket_starts],
        "role": np.full(len(bucket_starts), role, np.int8),
        "entries": build_binary_array(entries.view(np.uint8), offsets),
    }


def _pack_resolved(positions: np.ndarray, buckets: int) -> Columns:
    """Deduplicate resolved positions and pack them into buckets by document key."""
    hashes = (positions["doc_id"] ^ positions["digest"]).astype(np.uint64) * np.uint64(
        _HASH_BASES[0]
    )
    order = np.lexsort((positions["start"], hashes))
    order = order[
        run_start_mask(*(positions[name][order] for name in _POSITION_DTYPE.names))
    ]
    return _pack_entries(positions[order], _Role.SETTLED, hashes[order], buckets)


def _repack_pending(pending: _Entries, schema: pa.Schema) -> pa.RecordBatch:
    rows = [
        {"role": role, "entries": entries.tobytes()}
        for role, entries in pending.items()
    ]
    return pa.RecordBatch.from_pylist(rows, schema)


def _unpack_entries(bucket: pa.Table, role: _Role, dtype: np.dtype) -> np.ndarray:
    packed = (
        bucket["entries"].filter(pc.equal(bucket["role"], int(role))).combine_chunks()
    )
    return flatten_bytes(packed)[0].view(dtype)


def _concat_positions(*entries: np.ndarray) -> np.ndarray:
    return np.concatenate([require_fields(part, _POSITION_DTYPE) for part in entries])


def _starts_by_document(bucket: pa.Table) -> Columns:
    positions = _unpack_entries(bucket, _Role.SETTLED, _POSITION_DTYPE)
    table = pa.table({name: positions[name].copy() for name in _POSITION_DTYPE.names})
    table = table.group_by(["doc_id", "digest"], use_threads=False).aggregate(
        [("start", "distinct")]
    )
    table = table.rename_columns({"start_distinct": "starts"})
    return {name: table[name].combine_chunks() for name in table.column_names}
