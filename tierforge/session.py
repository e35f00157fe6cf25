"""Spark session setup, partition sizing and materialization of intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, spark_partition_id, xxhash64

# None of these affect results. Adaptive query execution (AQE) handles skewed join keys and days.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local runs read small files, which Spark's defaults would process on only one or two cores. On a
# local disk, the default streaming checkpoint manager also spawns several processes per file.
_LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# Compressed readings expand about 30x as rows, so Spark's default 128 MB split is too big to sort.
SPLIT_BYTES = 16 << 20
# Target compressed input size per shuffle partition.
PARTITION_BYTES = 4 << 20
# Maximum rows for a scan task to sort: roughly the number of readings in a full split.
TASK_ROWS = 3_000_000


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings; master and sizing come from spark-submit."""
    conf = {**_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tierforge").config(map=conf).getOrCreate()


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for local mode."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_session({**_LOCAL_SETTINGS, **local_conf, **(settings or {})})


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierforge-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` from another session so that it runs with the settings of ``spark``."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def scan_with_split_limit(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the result of ``scan`` with input splits capped at ``SPLIT_BYTES``.

    Split size is determined by the session that opens the files. Large tables and streams are
    therefore opened in a clone of ``spark``, leaving the original settings unchanged.
    """
    df = scan(spark)
    cores = spark.sparkContext.defaultParallelism
    is_small = not df.isStreaming and estimate_size_bytes(df) <= SPLIT_BYTES * cores
    if is_small or spark._jconf.filesMaxPartitionBytes() <= SPLIT_BYTES:
        return df
    scan_session = _clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": SPLIT_BYTES}
    )
    return rebind_to_session(spark, scan(scan_session))


def limit_rows_per_task(df: DataFrame, *keys: str) -> DataFrame:
    """Limit the scan ``df`` to about ``TASK_ROWS`` rows per task, regardless of file layout.

    A split is never smaller than a Parquet row group, which may hold twenty million readings, so
    large scans eagerly count the rows per split. If any split exceeds the limit, several tasks read
    each split and keep one hash shard of ``keys`` each. This needs no shuffle and keeps a key's
    rows together. A multi-table ``df`` is returned unchanged, as counting would rerun its joins.
    """
    if (
        df.isStreaming
        or _get_leaf_relations(df).size() > 1
        or estimate_scanned_bytes(df) <= SPLIT_BYTES
    ):
        return df
    (max_rows,) = (
        df.select().groupBy(spark_partition_id()).count().agg(F.max("count")).first()
    )
    if (num_shards := math.ceil((max_rows or 0) / TASK_ROWS)) <= 1:
        return df
    # The hint forces a Cartesian product, so each (split, shard) pair gets its own task.
    shards_df = (
        df.sparkSession.range(0, num_shards, 1, num_shards)
        .toDF("_share")
        .hint("shuffle_replicate_nl")
    )
    return df.join(shards_df, pmod(xxhash64(*keys), num_shards) == col("_share")).drop(
        "_share"
    )


def size_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Configure ``df`` to run with one shuffle partition per ``PARTITION_BYTES`` scanned.

    AQE never splits the partitions of an aggregation or window, so with a fixed partition count
    each task's sort grows with the input until it spills. Repartitioning first would shuffle rows
    before partial aggregation. A large ``df`` and anything derived from it are therefore bound to
    a cloned session; use ``rebind_to_session`` to move it back, e.g. to create a temporary view.
    """
    spark = df.sparkSession
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    required_partitions = (
        0 if df.isStreaming else estimate_scanned_bytes(df) // PARTITION_BYTES
    )
    current_partitions = spark._jconf.numShufflePartitions()
    if required_partitions <= min(
        current_partitions, spark.sparkContext.defaultParallelism
    ):
        return df
    advisory_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
        spark.conf.get(advisory_size_key)
    )
    if required_partitions <= current_partitions and advisory_bytes <= SPLIT_BYTES:
        return df
    settings = {
        "spark.sql.shuffle.partitions": max(required_partitions, current_partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            required_partitions, current_partitions
        ),
        advisory_size_key: min(advisory_bytes, SPLIT_BYTES),
    }
    return with_settings(df, settings)


def with_settings(df: DataFrame, settings: Mapping[str, int]) -> DataFrame:
    """Rebind ``df`` to a clone of its session with ``settings`` applied."""
    return rebind_to_session(_clone_session(df.sparkSession, settings), df)


def _clone_session(spark: SparkSession, settings: Mapping[str, int]) -> SparkSession:
    clone = spark.newSession()
    for key, value in spark.conf.getAll.items() - clone.conf.getAll.items():
        # Spark rejects application-level settings at runtime; queries do not need them.
        with suppress(AnalysisException):
            clone.conf.set(key, value)
    for key, value in settings.items():
        clone.conf.set(key, value)
    return clone


def materialize(df: DataFrame, label: str, small_splits: bool = False) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back.

    This survives executor loss, truncates the lineage and gives the optimizer an accurate size.
    Set ``small_splits`` for highly compressible data.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)

    def scan(session: SparkSession) -> DataFrame:
        return session.read.schema(df.schema).parquet(path)

    return scan_with_split_limit(spark, scan) if small_splits else scan(spark)


def materialize_bucketed(
    df: DataFrame, label: str, buckets: int, key: str, *order: str
) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so windows, groupings and joins on it skip a shuffle.

    ``df`` should already be partitioned by ``repartition(buckets, key)``, so each task writes one
    file. Bucketing requires a catalog table, which is dropped immediately; its files remain.
    """
    spark = df.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(buckets, key).sortBy(key, *order)
    writer.saveAsTable(table_name, format="parquet", path=scratch_path(spark, label))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, conservative otherwise."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_leaf_relations(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan().collectLeaves()


def estimate_scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the tables that ``df`` scans, ignoring those of unknown size."""
    relations = _get_leaf_relations(df)
    sizes = (
        int(relations.apply(i).stats().sizeInBytes()) for i in range(relations.size())
    )
    return sum(
        size for size in sizes if size < df.sparkSession._jconf.defaultSizeInBytes()
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle.

    Returns their results in order. All steps finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
