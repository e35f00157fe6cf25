"""Staging models: views that rename, cast and filter raw data."""

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame

from tierforge.session import limit_rows_per_task
from tierforge.sources.catalog import publish_view
from tierforge.sources.raw import Sources

# Use a scalar subquery because, unlike a join, it prunes older partitions.
_LATEST_SNAPSHOT_SQL = "(SELECT * FROM ({0}) WHERE dt = (SELECT max(dt) FROM ({0})))"


@dataclass(frozen=True)
class StagingModel:
    """A Spark SQL query in which ``{name}`` is a placeholder for the raw table of that name.

    With ``newest_only``, it resolves to the table's latest snapshot. Staging uses SQL because the
    catalog stores views as text, so builds and published views can share one definition.

    A query that uses sort-based aggregation lists its grouping keys in ``grouped_by``, so that
    a large Parquet row group can be split across tasks.
    """

    name: str
    sql: str
    newest_only: bool = False
    grouped_by: tuple[str, ...] = ()

    def read(self, sources: Sources, **overrides: DataFrame) -> DataFrame:
        """Return the model's DataFrame. Raw tables in ``overrides`` are used as is, unfiltered."""
        read_input = sources.read_newest if self.newest_only else sources.read
        source_dfs = {
            name: read_input(name) for name in self._inputs() - overrides.keys()
        }
        if self.grouped_by:
            source_dfs = {
                name: limit_rows_per_task(df, *self.grouped_by)
                for name, df in source_dfs.items()
            }
        return sources.spark.sql(self.sql, **overrides, **source_dfs)

    def publish(self, sources: Sources) -> DataFrame:
        """Register the model as a temporary view and return the view as a DataFrame."""
        return publish_view(self.read(sources), self.name)

    def view_sql(self, sources: Sources) -> str:
        """Render the model as SQL that does not depend on session state."""
        template = _LATEST_SNAPSHOT_SQL if self.newest_only else "({0})"
        relations = {
            name: template.format(sources.as_sql(name)) for name in self._inputs()
        }
        return self.sql.format(**relations)

    def _inputs(self) -> set[str]:
        return {name for _, name, _, _ in Formatter().parse(self.sql) if name}
