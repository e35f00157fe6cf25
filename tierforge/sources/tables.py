"""Parquet tables with atomic writes.

Spark's overwrite deletes the old files before the new ones are in place. Here every write is an
ordinary Parquet write into a new folder, committed by a small pointer file that lists the folders
in the new table version::

    int_weather_hourly/
        load_id=00000001_5c1e77ab/observed_date=2026-01-31/key_bucket=0/
        load_id=00000002_90d2c4f1/observed_date=2026-01-31/key_bucket=1/
        _pointers/00000002.json

A write that fails before committing leaves an unreferenced folder. Nothing is deleted, so a
DataFrame keeps reading the snapshot it was created from. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Container, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, to_date, xxhash64
from pyspark.sql.types import StructType

from tierforge.session import size_shuffle_partitions, estimate_scanned_bytes
from tierforge.sources import files
from tierforge.sources.days import day_of
from tierforge.sources.raw import cluster_for_write, read_partitions

BUCKET_COLUMN = "key_bucket"

# Target bytes of compressed input for each task to explode, sort and write.
_GATHERED_BYTES = 4 << 20


class Part(NamedTuple):
    """A table partition, the unit of overwrite: a day, or one bucket of a day."""

    day: date | None
    bucket: int | None = None

    @classmethod
    def of(cls, folder: str) -> "Part":
        day, _, bucket = folder.partition(f"/{BUCKET_COLUMN}=")
        return cls(day_of(day), int(bucket) if bucket else None)


@dataclass(frozen=True)
class _VersionPointer:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    buckets: int = 0
    replaced_at: int = 0


def _version_folder_prefix(version: int) -> str:
    """Return the folder name prefix for a version. Prefixes sort in write order."""
    return f"load_id={version:08d}"


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table at ``path``.

    With ``day_column``, it is partitioned by day and sorted by ``cluster_by`` within partitions.
    With ``bucket_by``, each day is also hash-partitioned on that column into ``buckets`` folders.
    """

    spark: SparkSession
    path: str
    day_column: str | None = None
    cluster_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    buckets: int = 1

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._pointer().version

    def replaced_after(self, version: int) -> bool:
        """Return whether a full overwrite, which may remove rows, happened after ``version``."""
        return self._pointer().replaced_at > version

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self.version() > 0

    def folders(self) -> list[str]:
        """Return the paths of the current version's data folders."""
        return [f"{self.path}/{folder}" for folder in self._pointer().folders]

    def notes(self) -> dict:
        """Return the metadata committed with the data, such as the last applied micro-batch ID."""
        return self._pointer().notes

    def parts(self, written_after: int = 0) -> set[Part]:
        """Return all partitions, or those written after the given version. Reads no data files."""
        min_prefix = _version_folder_prefix(written_after + 1)
        return {
            Part.of(folder) for folder in self._pointer().folders if folder > min_prefix
        }

    def days(self, written_after: int = 0) -> set[date | None]:
        """Return the distinct dates of the partitions returned by ``parts``."""
        return {part.day for part in self.parts(written_after)}

    def day_signatures(self) -> dict[date | None, str]:
        """Return a signature per day that changes whenever any of its partitions is rewritten."""
        folders = sorted(self._pointer().folders)
        return {Part.of(folder).day: folder.partition("/")[0] for folder in folders}

    def newest_day(self) -> date | None:
        """Return the latest partition date (the high-water mark), or None if the table is empty."""
        return max(self.days() - {None}, default=None)

    def read(self, days: Container[date | None] | None = None) -> DataFrame:
        """Read the table, or only the given days. Columns added later are null in older rows."""
        return self._read(lambda folder: days is None or Part.of(folder).day in days)

    def read_parts(self, parts: Container[Part]) -> DataFrame:
        """Read the given partitions of the current version."""
        return self._read(lambda folder: Part.of(folder) in parts)

    def folder_columns(self) -> list[str]:
        """Return the partition columns, including any bucket column added by ``placed``."""
        return self._folder_columns(self._pointer().buckets)

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the bucket column to ``df`` if the table is bucketed."""
        return self._placed(df, self._pointer().buckets)

    def parts_of(self, df: DataFrame) -> set[Part]:
        """Return the partitions that the rows of ``df`` belong to."""
        day_col, *bucket_cols = self.folder_columns()
        partitions_df = (
            self.placed(df).select(to_date(day_col), *bucket_cols).distinct()
        )
        return {Part(*row) for row in partitions_df.collect()}

    def gather(self, grouped_df: DataFrame) -> DataFrame:
        """Repartition grouped rows so that, once exploded, they are ``arranged`` for ``replace``.

        Shuffle size is a poor estimate of exploded size, so for a large input the number of tasks
        is derived from the bytes scanned.
        """
        buckets = self._empty(0, {}).buckets
        bucketed_df = self._placed(grouped_df, buckets)
        partition_cols = self._folder_columns(buckets)
        num_tasks = estimate_scanned_bytes(grouped_df) // _GATHERED_BYTES
        if num_tasks <= self.spark.sparkContext.defaultParallelism:
            return bucketed_df.hint("rebalance", *partition_cols)
        return bucketed_df.repartitionByRange(
            num_tasks, *partition_cols, *self.cluster_by
        )

    def gather_batch(self, grouped_df: DataFrame) -> DataFrame:
        """Repartition grouped rows so that, once exploded, they are ``arranged`` for a merge.

        A batch may be any fraction of the scanned input, so it is rebalanced by its own size.
        """
        return self.placed(grouped_df).hint("rebalance", *self.folder_columns())

    def replace(
        self, df: DataFrame, notes: Mapping | None = None, arranged: bool = False
    ) -> "StoredTable":
        """Overwrite the whole table, including its schema, with ``df``.

        Set ``arranged`` to skip the shuffle if ``df`` is already clustered by partition columns.
        """
        current = self._pointer()
        return self._write(
            self._empty(current.version, current.notes),
            df,
            notes,
            lambda _, new: new,
            arranged,
        )

    def replace_parts(
        self, df: DataFrame, notes: Mapping | None = None, arranged: bool = False
    ) -> "StoredTable":
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Set ``arranged`` to skip the shuffle if ``df`` is already clustered by partition columns.
        """
        if self.day_column is None:
            raise ValueError(f"{self.path} is not stored by day")

        def keep_latest_folders(old: list[str], new: list[str]) -> list[str]:
            return list({Part.of(folder): folder for folder in old + new}.values())

        return self._write(
            self._pointer_accepting(df), df, notes, keep_latest_folders, arranged
        )

    def append(self, df: DataFrame, notes: Mapping | None = None) -> "StoredTable":
        """Append the rows of ``df`` to the table."""
        return self._write(
            self._pointer_accepting(df), df, notes, lambda old, new: old + new
        )

    def unused_paths(self) -> list[str]:
        """List the paths left by superseded and failed writes, for a retention job to expire.

        Writes that may still be in progress are excluded.
        """
        pointers = self._pointer_files()
        current = self._pointer()
        names = files.list_relative_paths(self.spark, self.path)
        load_folders = [
            name
            for name in names
            if _version_folder_prefix(0)
            < name
            < _version_folder_prefix(current.version + 1)
        ]
        stored = {
            folder
            for load_folder in load_folders
            for folder in self._folders_of(load_folder)
        }
        unused = [*sorted(stored - set(current.folders)), *pointers[:-1]]
        return [f"{self.path}/{name}" for name in unused]

    def _read(self, folder_filter: Callable[[str], bool]) -> DataFrame:
        pointer = self._pointer()
        if pointer.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        folders = list(filter(folder_filter, pointer.folders))
        return read_partitions(
            self.spark, self.path, folders, StructType.fromJson(pointer.schema)
        )

    def _folder_columns(self, buckets: int) -> list[str]:
        return [name for name in (self.day_column, buckets and BUCKET_COLUMN) if name]

    def _placed(self, df: DataFrame, buckets: int) -> DataFrame:
        if not buckets:
            return df
        return df.withColumn(
            BUCKET_COLUMN, pmod(xxhash64(self.bucket_by), buckets).cast("int")
        )

    def _write(
        self,
        current: _VersionPointer,
        df: DataFrame,
        notes: Mapping | None,
        merge_folders: Callable[[list[str], list[str]], list[str]],
        arranged: bool = False,
    ) -> "StoredTable":
        """Write ``df``, then commit the old and new folders selected by ``merge_folders``."""
        version = current.version + 1
        load_folder = f"{_version_folder_prefix(version)}_{uuid.uuid4().hex[:8]}"
        df = size_shuffle_partitions(df)
        partition_cols = self._folder_columns(current.buckets)
        if self.day_column and arranged:
            bucketed_df = (
                df if BUCKET_COLUMN in df.columns else self._placed(df, current.buckets)
            )
            df = bucketed_df.sortWithinPartitions(*partition_cols, *self.cluster_by)
        elif self.day_column:
            df = cluster_for_write(
                self._placed(df, current.buckets), partition_cols, self.cluster_by
            )
        self._write_files(df, f"{self.path}/{load_folder}")
        folders = merge_folders(current.folders, self._folders_of(load_folder))
        notes = {**current.notes, **(notes or {})}
        schema = df.drop(BUCKET_COLUMN).schema.jsonValue()
        pointer = _VersionPointer(
            version, schema, folders, notes, current.buckets, current.replaced_at
        )
        pointer_path = f"{self.path}/_pointers/{version:08d}.json"
        files.create_text(self.spark, pointer_path, json.dumps(asdict(pointer)))
        return self

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(
            folder, partitionBy=self._folder_columns(BUCKET_COLUMN in df.columns)
        )

    def _folders_of(self, load_folder: str) -> list[str]:
        if self.day_column is None:
            return [load_folder]
        folder = f"{self.path}/{load_folder}"
        nested = (
            files.list_relative_paths(self.spark, folder, depth=2)
            if self.bucket_by
            else []
        )
        names = [name for name in nested if f"/{BUCKET_COLUMN}=" in name]
        names = names or files.list_relative_paths(self.spark, folder)
        return [
            f"{load_folder}/{name}"
            for name in names
            if name.startswith(f"{self.day_column}=")
        ]

    def _empty(self, version: int, notes: dict) -> _VersionPointer:
        """Return the empty pointer that an initial write or full overwrite starts from."""
        buckets = self.buckets if self.bucket_by else 0
        return _VersionPointer(
            version, notes=notes, buckets=buckets, replaced_at=version + 1
        )

    def _pointer_files(self) -> list[str]:
        names = files.list_relative_paths(self.spark, f"{self.path}/_pointers")
        return [f"_pointers/{name}" for name in names if name.endswith(".json")]

    def _pointer(self) -> _VersionPointer:
        if not (pointers := self._pointer_files()):
            return self._empty(0, {})
        return _VersionPointer(
            **json.loads(files.read_text(self.spark, f"{self.path}/{pointers[-1]}"))
        )

    def _pointer_accepting(self, df: DataFrame) -> _VersionPointer:
        """Check that ``df`` is compatible with the stored schema and return the current pointer."""
        pointer = self._pointer()
        incoming_types = dict(df.dtypes)
        for column in StructType.fromJson(pointer.schema) if pointer.schema else ():
            if incoming_types.get(column.name) != column.dataType.simpleString():
                raise ValueError(
                    f"{self.path} stores {column.simpleString()}; "
                    "only a full replacement can drop a column or change its type"
                )
        return pointer
