"""Helpers for reading corpus tables, keying documents and materializing intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tierforge.session import materialize, estimate_size_bytes

_ROW_GROUP_BYTES = 128 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repartition_small_corpus(docs: DataFrame) -> DataFrame:
    """Repartition a small single-file corpus so it uses more than one core. Rows are unchanged."""
    if len(docs.inputFiles()) != 1 or estimate_size_bytes(docs) > _ROW_GROUP_BYTES:
        return docs
    return docs.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, document_key()
    )


def document_key(*extra_cols: str) -> Column:
    """Build a document key from ``doc_id`` and a ``digest`` of the text and ``extra_cols``.

    Keys sort by ID and are never null, so rows with null or duplicate IDs can still be joined,
    grouped and distributed across partitions. Rows with equal keys are treated as duplicates.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text", *extra_cols).alias("digest"),
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it matches no lowercased column name in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def select_documents(
    docs: DataFrame, key: Column, selection_df: DataFrame
) -> DataFrame:
    """Return each document whose ``key`` is in ``selection_df``, replicated ``copies`` times.

    All columns are preserved. Rows are first deduplicated map-side. The text is shuffled only once
    because the join reuses the partitioning of the final deduplication step.
    """
    key_col, rank_col, copies_col = (
        unique_column_name(docs, name) for name in ("key", "rank", "copies")
    )
    non_text_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(to_json(struct(*non_text_cols)))
    # An implicit cast on the join key, even for nullability alone, would add a second shuffle.
    key = key.cast(selection_df.schema["key"].dataType)
    ranked_df = docs.select("*", key.alias(key_col)).withColumn(
        rank_col, row_number().over(dedup_window)
    )
    copies_df = selection_df.select(
        col("key").alias(key_col), col("copies").cast("int").alias(copies_col)
    )
    joined_df = ranked_df.where(col(rank_col) == 1).join(copies_df, key_col)
    return joined_df.withColumn(
        rank_col, explode(array_repeat(rank_col, copies_col))
    ).drop(key_col, rank_col, copies_col)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its shuffle files, and read it back.

    The shuffle files are no longer needed after the write. If cleanup were left to garbage
    collection, files from every pass of an operator would occupy disk at the same time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
