"""Read and write a corpus as binary token ids, with Elias-Fano encoded document boundaries.

A dataset is a directory of shards in ``doc_id`` order, plus a Parquet ``manifest`` that lists them.
Each shard consists of two files:

- ``NAME.bin``: the concatenated token ids, as 2-byte little-endian integers (4-byte if the
  vocabulary requires it). It has no header, so a trainer can memory-map it.
- ``NAME.idx``: a header followed by two Elias-Fano sequences: the document boundary offsets and
  the document ids. Together they take about two bytes per document.

Every task attempt writes to unique file names, and Spark commits only the manifest rows of
successful attempts, so orphaned files from a lost executor are never read. Executors access the
directory through ``pyarrow.fs``, so it can be on a shared disk, HDFS or an object store.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tierforge.llm.arrays import lengths_to_offsets, run_start_mask
from tierforge.llm.batches import Columns, map_batches, map_chunks
from tierforge.llm.corpus import document_key
from tierforge.llm.elias_fano import EliasFano
from tierforge.llm.shared_folder import resolve_filesystem
from tierforge.llm.tokenizing import TextEncoder
from tierforge.sources.files import qualify_path

DEFAULT_SHARD_TOKENS = 1 << 27

_MAGIC = b"TFTOK001"
# Magic bytes, followed by the token id width in bytes.
_HEADER = struct.Struct("<8sB")
_MANIFEST_SCHEMA = "name string, n_documents long, n_tokens long, index_bytes long"
_ENCODE_BYTES = 2 << 20
_READ_BATCH_TOKENS = 1 << 21


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = DEFAULT_SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id``, and write a new dataset in ascending ``doc_id`` order.

    Shards roll over at about ``shard_tokens`` tokens; documents are never split or truncated. Null
    and empty texts encode to just ``end_id``. Null document ids sort first. Rows with the same
    ``doc_id`` are all written, in an order determined by their text. Empty input produces an empty
    manifest. Other columns are ignored. Fails if ``folder`` already contains a dataset.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    encoder = spark.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_file).read_text("utf-8"))
    )
    keyed_df = docs.select(document_key().alias("key"), "text").select("key.*", "text")
    # Identical rows can go in any order, so salt the sort key to spread them over range partitions.
    keyed_df = keyed_df.withColumn("origin", spark_partition_id())
    sorted_df = keyed_df.orderBy("doc_id", "digest", "origin").select("doc_id", "text")
    task = partial(_write_shards, folder, encoder, end_id, shard_tokens)
    map_chunks(sorted_df, task, _MANIFEST_SCHEMA, _ENCODE_BYTES).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with its global token offset in ``start``."""
    cumulative_window = Window.orderBy("name").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest_df.withColumn(
        "start", F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
    )


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Read a tokenized dataset from its shard files, returning one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens`` (including the end
    token), ``ids_crc32`` (checksum of the token ids as little-endian 32-bit integers) and, if
    ``with_ids`` is set, ``ids``.
    """
    folder = qualify_path(spark, folder)
    manifest_df = read_manifest(spark, folder)
    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    task = partial(_read_shards, folder, with_ids)
    return map_batches(repartitioned_df, task, schema + ", ids array<int>" * with_ids)


class TokenShard:
    """Random-access reader for one shard. ``shard[i]`` returns the token ids of document ``i``."""

    def __init__(self, folder: str, name: str):
        self._files, root = resolve_filesystem(folder)
        self._ids_path = f"{root}/{name}.bin"
        with self._files.open_input_stream(f"{root}/{name}.idx") as stream:
            index = stream.read()
        magic, width = _HEADER.unpack_from(index)
        if magic != _MAGIC:
            raise ValueError(f"{name}.idx is not a token index")
        self._id_type = np.dtype(f"<u{width}")
        self.boundaries, doc_ids_offset = EliasFano.from_bytes(index, _HEADER.size)
        self._doc_ids, _ = EliasFano.from_bytes(index, doc_ids_offset)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, doc_index: int) -> np.ndarray:
        return self.read(self.boundaries[doc_index], self.boundaries[doc_index + 1])

    def doc_ids(self) -> pa.Array:
        """Return the id of each document. Null ids come first and are not stored in the index."""
        nulls = pa.nulls(len(self) - len(self._doc_ids), pa.int64())
        return pa.concat_arrays([nulls, pa.array(self._doc_ids.decode())])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in the offset range ``[start, stop)``."""
        width = self._id_type.itemsize
        with self._files.open_input_file(self._ids_path) as file:
            data = file.read_at((stop - start) * width, start * width)
        return np.frombuffer(data, self._id_type, stop - start)


def _write_shards(
    folder: str, encoder: Broadcast, end_id: int, shard_tokens: int, chunks: Iterator
) -> Iterator[Columns]:
    filesystem, root = resolve_filesystem(folder)
    partition_id = TaskContext.get().partitionId()
    shard_number = 0
    chunk = next(chunks, None)
    while chunk is not None:
        token_dtype = np.dtype(
            "<u2" if max(encoder.value.largest_id, end_id) < 1 << 16 else "<u4"
        )
        name = f"shard-{partition_id:08d}-{shard_number:06d}-{uuid.uuid4().hex[:12]}"
        doc_ids, lengths, tokens_written = [], [], 0
        filesystem.create_dir(root)
        with filesystem.open_output_stream(f"{root}/{name}.bin") as stream:
            while chunk is not None and tokens_written < shard_tokens:
                token_ids, offsets = encoder.value.encode(chunk["text"])
                stream.write(
                    np.insert(token_ids.astype(token_dtype), offsets[1:], end_id)
                )
                doc_ids.append(chunk["doc_id"].drop_null().to_numpy().copy())
                lengths.append(np.diff(offsets) + 1)
                tokens_written += len(token_ids) + len(chunk)
                chunk = next(chunks, None)
        boundaries = EliasFano.encode(lengths_to_offsets(np.concatenate(lengths)))
        index = _HEADER.pack(_MAGIC, token_dtype.itemsize) + boundaries.to_bytes()
        index += EliasFano.encode(np.concatenate(doc_ids)).to_bytes()
        with filesystem.open_output_stream(f"{root}/{name}.idx") as stream:
            stream.write(index)
        shard_number += 1
        yield {
            "name": [name],
            "n_documents": [len(boundaries) - 1],
            "n_tokens": [tokens_written],
            "index_bytes": [len(index)],
        }


def _read_shards(folder: str, with_ids: bool, batches: Iterator) -> Iterator[Columns]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        shard = TokenShard(folder, row["name"])
        boundaries = shard.boundaries.decode()
        doc_ids = shard.doc_ids()
        batch_starts = np.flatnonzero(
            run_start_mask(boundaries[:-1] // _READ_BATCH_TOKENS)
        ).tolist()
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(shard)]):
            token_ids = shard.read(
                int(boundaries[start]), int(boundaries[stop])
            ).astype("<u4")
            offsets = boundaries[start : stop + 1] - boundaries[start]
            columns = {
                "doc_id": doc_ids[start:stop],
                "start": row["start"] + boundaries[start:stop],
                "n_tokens": np.diff(offsets),
                "ids_crc32": list(map(zlib.crc32, np.split(token_ids, offsets[1:-1]))),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    offsets, token_ids.view("<i4")
                )
            yield columns
