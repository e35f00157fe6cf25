"""Locate and read inputs from Parquet files, CSV seed files or catalog tables."""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, nullif, to_date, xxhash64
from pyspark.sql.types import StructType

from tierforge.operators.cleaning import filter_latest_snapshot
from tierforge.session import scan_with_split_limit
from tierforge.sources import files
from tierforge.sources.days import ALL_DAYS, DayRange, day_of
from tierforge.sources.schemas import INPUTS, get_schema_ddl

_CATALOG_PREFIX = "table:"

# RFC 4180, with field values preserved verbatim, including whitespace.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_partitions(
    spark: SparkSession, root: str, partition_dirs: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partitions of a Parquet table; return an empty DataFrame if there are none."""
    if not partition_dirs:
        null_columns = (
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        )
        return spark.range(0).select(*null_columns).limit(0)
    paths = [f"{root}/{partition_dir}" for partition_dir in partition_dirs]
    return _scan(spark, schema, *paths, basePath=root).select(schema.names)


def _scan(
    spark: SparkSession, schema: StructType | str, *paths: str, **options: str
) -> DataFrame:
    def scan(session: SparkSession) -> DataFrame:
        return session.read.schema(schema).options(**options).parquet(*paths)

    return scan_with_split_limit(spark, scan)


def _list_day_partitions(spark: SparkSession, location: str) -> list[str]:
    return [
        name
        for name in files.list_relative_paths(spark, location)
        if name.startswith("dt=")
    ]


def read_source(
    spark: SparkSession, location: str, schema: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Read a Parquet source, either unpartitioned or partitioned by ``dt``.

    The explicit schema keeps ``dt`` a string and avoids schema inference from footers. Partitions
    outside ``days`` are neither read nor listed, so daily runs do not slow down as history grows.
    """
    if days != ALL_DAYS and (partition_dirs := _list_day_partitions(spark, location)):
        selected_dirs = [path for path in partition_dirs if day_of(path) in days]
        return read_partitions(
            spark, location, selected_dirs, StructType.fromDDL(schema)
        )
    return days.select(_scan(spark, schema, location), "dt")


def cluster_for_write(
    df: DataFrame, partition_columns: Sequence[str], cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance ``df`` for a partitioned write and sort each partition by ``cluster_by``.

    Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    """
    return df.hint("rebalance", *partition_columns).sortWithinPartitions(
        *partition_columns, *cluster_by
    )


def write_partitioned(df: DataFrame, location: str, day_column: str) -> None:
    """Write ``df`` to a new location as Parquet partitioned by ``day_column``."""
    cluster_for_write(df, [day_column]).write.partitionBy(day_column).parquet(location)


def load_seed(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a CSV seed file. Empty strings become null; a header or type mismatch fails the read."""
    df = spark.read.csv(
        location,
        schema,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        **_CSV_DIALECT,
    )
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns({name: nullif(name, lit("")) for name in string_columns})


def export_seed(df: DataFrame, location: str) -> None:
    """Write a lookup table to a new location as editable CSV that ``load_seed`` can read."""
    df.write.csv(location, quoteAll=True, **_CSV_DIALECT)


@dataclass(frozen=True)
class Sources:
    """The input tables of a run.

    Each input defaults to ``<root>/<name>.parquet``. ``names`` can override it with a path
    (relative to ``root`` or absolute; a ``.csv`` path is read as a seed file), a catalog
    table as ``table:<schema>.<table>``, or a DataFrame.
    """

    spark: SparkSession
    root: str = ""
    names: Mapping[str, str | DataFrame] = field(default_factory=dict)
    _listed: Mapping[str, DataFrame] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if unknown := sorted(set(self.names) - set(INPUTS)):
            raise ValueError(f"Unknown inputs {unknown}; choose among {sorted(INPUTS)}")

    @classmethod
    def of(cls, spark: SparkSession, inputs: "Inputs") -> "Sources":
        """Create ``Sources`` from a root directory, or return an existing instance unchanged."""
        return inputs if isinstance(inputs, cls) else cls(spark, inputs)

    def using(self, **names: str | DataFrame) -> "Sources":
        """Return a copy with the named inputs overridden."""
        pinned_dfs = {
            name: df for name, df in self._listed.items() if name not in names
        }
        return replace(self, names={**self.names, **names}, _listed=pinned_dfs)

    def pinned(self, *names: str, days: DayRange = ALL_DAYS) -> "Sources":
        """Return a copy that pins the named inputs' file listings, ignoring files added later.

        With ``days``, those inputs are restricted to that range and no other partition is listed.
        """
        pinned_dfs = {name: self.read(name, days) for name in names}
        return replace(self, _listed={**self._listed, **pinned_dfs})

    def read(self, name: str, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read an input with its declared schema, optionally filtering a raw table to ``days``."""
        if isinstance(
            source := self._listed.get(name, self.names.get(name)), DataFrame
        ):
            return days.select(source, "dt")
        location = self.location(name)
        if location.startswith(_CATALOG_PREFIX):
            return days.select(self.spark.sql(self.as_sql(name)), "dt")
        if location.endswith(".csv"):
            return days.select(
                load_seed(self.spark, location, get_schema_ddl(name)), "dt"
            )
        return read_source(self.spark, location, get_schema_ddl(name), days)

    def read_newest(self, name: str) -> DataFrame:
        """Read a raw table's latest snapshot: the rows with the maximum ``dt``.

        For a day-partitioned table, the directory names identify it, so no older snapshot is read.
        Any other table requires a scan of its ``dt`` column.
        """
        for day in sorted(self._folder_days(name), reverse=True):
            if not (df := self.read(name, DayRange(day, day))).isEmpty():
                return df
        return filter_latest_snapshot(self.read(name))

    def day_signatures(self, name: str) -> dict[date | None, str]:
        """Return a change-detection fingerprint for each day partition of a raw table.

        It hashes file paths, sizes and modification times, so no file is opened. The result is
        empty if the table is not day-partitioned, or is pinned and so may lag behind its files.
        """
        if name in self._listed or not self._folder_days(name):
            return {}
        files_df = self.spark.read.format("binaryFile").load(self.location(name))
        signature = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        return dict(files_df.groupBy(to_date("dt")).agg(signature).collect())

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a raw table as a stream of the Parquet files arriving in its directory."""

        def scan(session: SparkSession) -> DataFrame:
            reader = session.readStream.schema(get_schema_ddl(name))
            # By default Spark skips files over a week older than the latest, even if unprocessed.
            reader = reader.option("maxFileAge", "36500d")
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            return reader.parquet(self.location(name))

        return scan_with_split_limit(self.spark, scan)

    def as_sql(self, name: str) -> str:
        """Return a SQL query for the named raw table, suitable for a persistent view."""
        location = self.location(name)
        if location.startswith(_CATALOG_PREFIX):
            relation = location.removeprefix(_CATALOG_PREFIX)
        else:
            relation = f"parquet.`{files.qualify_path(self.spark, location).replace('`', '``')}`"
        casts = (
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in INPUTS[name].items()
        )
        return f"SELECT {', '.join(casts)} FROM {relation}"

    def location(self, name: str) -> str:
        """Return the path or catalog name of an input."""
        source = self.names.get(name, f"{name}.parquet")
        if isinstance(source, DataFrame):
            raise ValueError(f"{name} was given as a DataFrame and has no location")
        return source if urlparse(source).scheme else posixpath.join(self.root, source)

    def _folder_days(self, name: str) -> set[date]:
        source = self.names.get(name, "")
        if isinstance(source, DataFrame) or source.startswith(_CATALOG_PREFIX):
            return set()
        return set(
            map(day_of, _list_day_partitions(self.spark, self.location(name)))
        ) - {None}


# A root directory of input tables, or a ``Sources`` with per-input locations.
Inputs = str | Sources
