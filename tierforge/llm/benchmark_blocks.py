"""Tokenize a benchmark of any size once and store it in blocks that fit in a task's memory.

Tasks write the blocks to the shared folder, and other tasks read them back one at a time, so the
benchmark is neither collected nor broadcast.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from tierforge.llm.batches import Columns, map_groups
from tierforge.llm.shared_folder import resolve_filesystem
from tierforge.llm.words import Words
from tierforge.session import scratch_path
from tierforge.sources.files import qualify_path, list_relative_paths

_BLOCK_SCHEMA = """block long, item_ids array<string>, vocabulary array<binary>, ids array<int>,
    starts array<long>, bounds array<long>"""

Splitter = Callable[[pa.Array], Words]


class Block(NamedTuple):
    """A subset of benchmark items, sorted by ID, with their tokenized texts."""

    item_ids: pa.Array
    words: Words


class BenchmarkBlocks:
    """A lazy iterable over stored blocks. Only the most recently read block is cached."""

    def __init__(self, folder: str, names: list[str]):
        self._folder, self._names = folder, names
        self._held: dict[str, Block] = {}

    @classmethod
    def store(
        cls, benchmark_df: DataFrame, split: Splitter, block_bytes: int
    ) -> "BenchmarkBlocks":
        """Hash-partition distinct, non-empty items into stored blocks of about ``block_bytes``."""
        spark = benchmark_df.sparkSession
        item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
        items = benchmark_df.where(col("text") != "").select(item_id, "text")
        (total_bytes,) = items.agg(
            F.sum(octet_length("item_id") + octet_length("text"))
        ).first()
        block_id = pmod(
            xxhash64("item_id", "text"), (total_bytes or 0) // block_bytes + 1
        )
        bucketed_df = items.distinct().withColumn("block", block_id)
        folder = qualify_path(spark, scratch_path(spark, "benchmark-blocks"))
        packed_df = map_groups(
            bucketed_df, "block", partial(_pack_block, split), _BLOCK_SCHEMA
        )
        packed_df.write.partitionBy("block").parquet(folder)
        names = list_relative_paths(spark, folder, depth=2)
        return cls(folder, [name for name in names if name.endswith(".parquet")])

    def __iter__(self) -> Iterator[Block]:
        for name in self._names:
            if name not in self._held:
                self._held = {name: self._read(name)}
            yield self._held[name]

    def _read(self, name: str) -> Block:
        filesystem, root = resolve_filesystem(self._folder)
        with filesystem.open_input_file(f"{root}/{name}") as file:
            table = pq.ParquetFile(file).read(use_threads=False)
        item_ids, vocabulary, *numeric_arrays = (
            column[0].values for column in table.columns
        )
        return Block(
            item_ids,
            Words(vocabulary, *(values.to_numpy() for values in numeric_arrays)),
        )


def _pack_block(split: Splitter, items: pa.Table) -> Columns:
    """Tokenize one block's items and pack them into a single row of list columns."""
    items = items.sort_by("item_id")
    words = split(items["text"].combine_chunks())
    fields = {"item_ids": items["item_id"].combine_chunks(), **vars(words)}
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in fields.items()
    }
    return {"block": [items["block"][0].as_py()], **list_columns}
