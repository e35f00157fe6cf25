"""Run NumPy code over texts on executors, in chunks of bounded size.

Python workers use memory outside the executor's heap and are reused across tasks. To limit their
footprint, this module sets a small Arrow batch size unless the session already configures one, and
workers release unused memory between batches.
"""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tierforge
from tierforge.session import scratch_path
from tierforge.sources.files import qualify_path, create_file_atomically

CHUNK_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Result columns by name: Arrow arrays, NumPy arrays or lists.
Columns = Mapping[str, object]
Task = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]


def chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    """Return the offset and length of each chunk of about ``chunk_bytes``. No text is split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    return zip(starts.tolist(), np.diff(starts, append=len(texts)).tolist())


def map_batches(df: DataFrame, task: Task, schema: str) -> DataFrame:
    """Run ``task`` on the Arrow batches of each partition."""
    build_batch = _batch_builder(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(build_batch, task(batches)), schema)


def map_chunks(
    df: DataFrame, task: Task, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Run ``task`` on each partition, in batches with about ``chunk_bytes`` of ``text``."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bounds in chunk_bounds(batch["text"], chunk_bytes):
                yield batch.slice(*bounds)
            _release_memory()

    return map_batches(df, lambda batches: task(iter_chunks(batches)), schema)


def map_groups(
    df: DataFrame, key: str, reduce_fn: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``reduce_fn`` to each ``key`` group. The caller must keep group sizes bounded."""
    build_batch = _batch_builder(df.sparkSession, schema)

    def reduce_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([build_batch(reduce_fn(group))])

    return df.groupBy(key).applyInArrow(reduce_group, schema)


def make_text_udf(
    spark: SparkSession,
    chunk_fn: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that returns a struct for each text, computed one chunk at a time."""
    build_batch = _batch_builder(spark, schema)

    def run(texts: pa.Array) -> pa.Array:
        _release_memory()
        chunks = (texts.slice(*bounds) for bounds in chunk_bounds(texts, chunk_bytes))
        return pa.concat_arrays(
            [build_batch(chunk_fn(chunk)).to_struct_array() for chunk in chunks]
        )

    return arrow_udf(run, StructType.fromDDL(schema))


def _batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(
        dict(columns), schema=arrow_schema
    )


def _release_memory() -> None:
    """Release unused memory from Arrow's pool and from the system allocator, which NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@cache
def _ship_package(context: SparkContext) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    package_dir = Path(tierforge.__file__).parent
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = qualify_path(spark, f"{scratch_path(spark, package_dir.name)}.zip")
    create_file_atomically(spark, path, archive.getvalue())
    context.addPyFile(path)
