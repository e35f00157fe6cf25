"""Data lake layout for build outputs: the storage location of each layer and table."""

from collections.abc import Container, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierforge.session import run_concurrently, scratch_path
from tierforge.sources.tables import StoredTable

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
# Not a model layer: it holds data quality check results and streaming progress.
OPERATIONS = "operations"


@dataclass(frozen=True)
class TableSpec:
    """A table's layer, name and physical layout."""

    layer: str
    name: str
    day_column: str | None = None
    cluster_by: tuple[str, ...] = ()
    bucket_by: str | None = None


@dataclass(frozen=True)
class Lake:
    """A data lake with each layer at ``<root>/<layer>``, unless overridden in ``locations``.

    A bucketed table splits each day partition into ``buckets``. Use enough that a single bucket is
    cheap to rewrite; a new count takes effect at the table's next full overwrite.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)
    buckets: int = 4

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Return a new, empty lake in the session's shared scratch directory."""
        return cls(spark, scratch_path(spark, "lake"))

    def location(self, layer: str) -> str:
        """Return the base directory for a layer's tables."""
        return self.locations.get(layer, f"{self.root.rstrip('/')}/{layer}").rstrip("/")

    def table(self, spec: TableSpec) -> StoredTable:
        """Return a handle to the table for ``spec``, which need not exist yet."""
        path = f"{self.location(spec.layer)}/{spec.name}"
        layout = spec.day_column, spec.cluster_by, spec.bucket_by, self.buckets
        return StoredTable(self.spark, path, *layout)

    def replace_tables(
        self,
        dfs_by_spec: Mapping[TableSpec, DataFrame],
        arranged: Container[TableSpec] = (),
    ) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently and return the stored data by table name.

        Tables in ``arranged`` are already partitioned for writing and skip the shuffle.
        """
        writes = (
            partial(self.table(spec).replace, df, arranged=spec in arranged)
            for spec, df in dfs_by_spec.items()
        )
        stored_tables = run_concurrently(self.spark, *writes)
        return {
            spec.name: table.read() for spec, table in zip(dfs_by_spec, stored_tables)
        }
