"""Register models in the catalog, so SQL users can query them without paths or this library."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tierforge.sources import files
from tierforge.sources.lake import Lake
from tierforge.sources.tables import Part, StoredTable

_LAYOUT_PROPERTY = "tierforge.layout"
_PUBLISHED_PROPERTY = "tierforge.published"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _quote_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _comment_clause(description: str | None) -> str:
    return f" COMMENT {_quote_literal(description)}" if description else ""


@dataclass(frozen=True)
class TableDescription:
    """Optional table and column comments for the catalog."""

    table: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class LayerCatalog:
    """One environment's catalog schemas: ``<prefix><layer>``, each at its layer's location."""

    lake: Lake
    prefix: str = ""

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def schema_name(self, layer: str | None) -> str:
        """Return the layer's schema name, or the session's current schema if ``layer`` is None."""
        if layer is None:
            return self.spark.catalog.currentDatabase()
        return f"{self.prefix}{layer}"

    def publish_query(
        self,
        query: str,
        layer: str | None,
        name: str,
        description: TableDescription = TableDescription(),
    ) -> str:
        """Create or replace a persistent view for ``query`` and return its qualified name."""
        view = self._prepare_name(layer, name)
        columns = ", ".join(
            _quote_identifier(column) + _comment_clause(description.columns.get(column))
            for column in self.spark.sql(query).columns
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} ({columns}){_comment_clause(description.table)} AS {query}"
        )
        return view

    def publish_to_layer(
        self,
        table: StoredTable,
        layer: str | None,
        name: str,
        description: TableDescription = TableDescription(),
    ) -> str:
        """Register a stored table's current directories as an external table and return its name.

        No data is copied. Republishing updates only the locations written since the last publish.
        """
        target = self._prepare_name(layer, name)
        # The catalog would resolve a relative path against its warehouse directory.
        table = replace(table, path=files.qualify_path(self.spark, table.path))
        data_dirs = table.folders()
        if table.day_column is None and len(data_dirs) > 1:
            raise ValueError(
                f"{table.path} has been appended to and has no single location"
            )
        last_published_dir = self._define(target, table, description).get(
            _PUBLISHED_PROPERTY, ""
        )
        if table.day_column is None:
            self.spark.sql(
                f"ALTER TABLE {target} SET LOCATION {_quote_literal(data_dirs[0])}"
            )
        else:
            self._point_parts(
                target, table.folder_columns(), data_dirs, last_published_dir
            )
        property_sql = f"{_quote_literal(_PUBLISHED_PROPERTY)} = {_quote_literal(max(data_dirs, default=''))}"
        self.spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ({property_sql})")
        self.spark.catalog.refreshTable(target)
        return target

    def _prepare_name(self, layer: str | None, name: str) -> str:
        schema = self.schema_name(layer)
        if layer is not None:
            location = _quote_literal(
                files.qualify_path(self.spark, self.lake.location(layer))
            )
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION {location}"
            )
        return _quote_identifier(schema, name)

    def _define(
        self, target: str, table: StoredTable, description: TableDescription
    ) -> dict[str, str]:
        """Return the properties of an unchanged catalog table, or (re)create it and return {}."""
        schema = table.read().schema
        partition_columns = table.folder_columns()
        for name in partition_columns[1:]:
            schema.add(name, "integer")
        for column in schema:
            if column.name in description.columns:
                column.metadata = {"comment": description.columns[column.name]}
        definition = (
            f"({schema.toDDL()}) USING parquet{_comment_clause(description.table)}"
        )
        layout_hash = sha256(f"{table.path} {definition}".encode()).hexdigest()
        if self.spark.catalog.tableExists(target):
            properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {target}").collect())
            if _LAYOUT_PROPERTY not in properties:
                raise ValueError(
                    f"{target} exists and was not published by this library"
                )
            if properties[_LAYOUT_PROPERTY] == layout_hash:
                return properties
            # The table is external, so dropping it removes only metadata and keeps the data files.
            self.spark.sql(f"DROP TABLE {target}")
        if partition_columns:
            definition += f" PARTITIONED BY ({', '.join(map(_quote_identifier, partition_columns))})"
        location = table.path if partition_columns else table.folders()[0]
        self.spark.sql(
            f"CREATE TABLE {target} {definition} LOCATION {_quote_literal(location)} "
            f"TBLPROPERTIES ({_quote_literal(_LAYOUT_PROPERTY)} = {_quote_literal(layout_hash)})"
        )
        return {}

    def _point_parts(
        self,
        target: str,
        columns: list[str],
        partition_dirs: list[str],
        last_published_dir: str,
    ) -> None:
        def format_partition_spec(partition: Part) -> str:
            values = (
                "null" if value is None else _quote_literal(str(value))
                for value in partition
            )
            pairs = (
                f"{_quote_identifier(column)} = {value}"
                for column, value in zip(columns, values)
            )
            return f"PARTITION ({', '.join(pairs)})"

        locations = {Part.of(path): path for path in partition_dirs}
        registered = {
            Part.of(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {target}").collect()
        }
        if added := locations.keys() - registered:
            clauses = (
                f"{format_partition_spec(partition)} LOCATION {_quote_literal(locations[partition])}"
                for partition in added
            )
            self.spark.sql(f"ALTER TABLE {target} ADD {' '.join(clauses)}")
        for partition in locations.keys() & registered:
            # Directory names sort in write order.
            if locations[partition] > last_published_dir:
                location = _quote_literal(locations[partition])
                self.spark.sql(
                    f"ALTER TABLE {target} {format_partition_spec(partition)} SET LOCATION {location}"
                )
        if removed := registered - locations.keys():
            self.spark.sql(
                f"ALTER TABLE {target} DROP {', '.join(map(format_partition_spec, removed))}"
            )
