"""Publish each model and its description to its layer's catalog schema."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tierforge.operators.cleaning import union_all
from tierforge.plans import countries, weather
from tierforge.plans.descriptions import DESCRIPTIONS
from tierforge.plans.domains import DOMAINS
from tierforge.session import size_shuffle_partitions, scan_with_split_limit
from tierforge.sources import Lake, Sources
from tierforge.sources.catalog import LayerCatalog
from tierforge.sources.lake import SILVER
from tierforge.sources.tables import BUCKET_COLUMN

_VIEWS = {weather.DOMAIN: weather.STAGING, countries.DOMAIN: countries.STAGING}
_TABLES = {weather.DOMAIN: weather.TABLES, countries.DOMAIN: countries.TABLES}


@dataclass(frozen=True)
class Published:
    """A published table or view. ``identifier`` is the name to use in SQL queries."""

    schema_name: str
    table_name: str
    kind: str
    identifier: str


def publish_lake(
    sources: Sources, lake: Lake, prefix: str = "", domains: Collection[str] = DOMAINS
) -> list[Published]:
    """Publish the domains' staging views and stored tables to the ``<prefix><layer>`` schemas.

    Views reflect raw table changes automatically. Tables stay pinned to the last published
    version, so consumers never see a failed build as long as only successful ones are published.
    """
    catalog, entries = LayerCatalog(lake, prefix), []
    for domain in domains:
        for view in _VIEWS[domain]:
            description = DESCRIPTIONS[view.name]
            name = catalog.publish_query(
                view.view_sql(sources), SILVER, view.name, description
            )
            entries.append(
                Published(catalog.schema_name(SILVER), view.name, "view", name)
            )
        for spec in _TABLES[domain]:
            description = DESCRIPTIONS[spec.name]
            name = catalog.publish_to_layer(
                lake.table(spec), spec.layer, spec.name, description
            )
            entries.append(
                Published(catalog.schema_name(spec.layer), spec.name, "table", name)
            )
    return entries


def _read(spark: SparkSession, entry: Published) -> DataFrame:
    """Read a catalog entry. Views use small input splits because they may sort the scanned rows."""
    if entry.kind == "view":
        return scan_with_split_limit(
            spark, lambda session: session.table(entry.identifier)
        )
    return spark.table(entry.identifier)


def published_row_counts(spark: SparkSession, entries: list[Published]) -> DataFrame:
    """Return the row count of each entry, queried through the catalog."""
    count_dfs = (
        _read(spark, entry).select(
            lit(entry.schema_name).alias("schema_name"),
            lit(entry.table_name).alias("table_name"),
            lit(entry.kind).alias("kind"),
            count("*").alias("row_count"),
        )
        for entry in entries
    )
    return size_shuffle_partitions(union_all(*count_dfs))


def data_dictionary(spark: SparkSession, entries: list[Published]) -> DataFrame:
    """Return the catalog descriptions, row count and null count for each published column.

    Each table is scanned once. The storage-only bucket column is excluded.
    """

    def describe_entry(entry: Published) -> DataFrame:
        table_description = spark.catalog.getTable(entry.identifier).description
        column_structs = [
            struct(
                lit(column.name).alias("column_name"),
                lit(table_description).cast("string").alias("table_description"),
                lit(column.description).cast("string").alias("column_description"),
                count("*").alias("row_count"),
                count_if(col(column.name).isNull()).alias("null_count"),
            )
            for column in spark.catalog.listColumns(entry.identifier)
            if column.name != BUCKET_COLUMN
        ]
        stats_df = _read(spark, entry).agg(array(column_structs).alias("columns"))
        return stats_df.select(
            lit(entry.schema_name).alias("schema_name"),
            lit(entry.table_name).alias("table_name"),
            inline("columns"),
        )

    return size_shuffle_partitions(union_all(*map(describe_entry, entries)))
