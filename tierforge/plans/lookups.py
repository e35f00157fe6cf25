"""Load the manually maintained lookup tables into the silver layer."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tierforge.operators.cleaning import standardize, union_all
from tierforge.quality.checks import PASS, Tables, primary_key
from tierforge.quality.report import quality_report
from tierforge.session import materialize, run_concurrently
from tierforge.sources import Lake, Sources
from tierforge.sources.lake import SILVER, TableSpec
from tierforge.sources.schemas import LOOKUPS

LOOKUP_TABLES = {name: TableSpec(SILVER, name) for name in LOOKUPS}

# Maps each lookup's columns to the common schema of the combined listing.
_LISTING_ALIASES = {
    "weather_code": "entry",
    "indicator_id": "entry",
    "world_bank_iso3": "entry",
    "description": "label",
    "reason": "label",
    "column_name": "target",
    "rest_countries_alpha_3": "target",
}


class InvalidLookupError(ValueError):
    """Raised when a lookup has a null or duplicate key, which would drop or fan out joined rows."""


def _get_key_column(name: str) -> str:
    return next(iter(LOOKUPS[name]))


def store_lookups(lake: Lake, lookups: Tables) -> Tables:
    """Overwrite the lookup tables and return the stored versions."""
    return lake.replace_tables(
        {LOOKUP_TABLES[name]: df for name, df in lookups.items()}
    )


def load_lookups(
    sources: Sources, lake: Lake, names: Sequence[str] = tuple(LOOKUPS)
) -> Tables:
    """Overwrite the lookup tables, failing if any has a type mismatch or an invalid primary key.

    All files are fully parsed and validated before any table is overwritten.
    """
    parse_tasks = (partial(materialize, sources.read(name), name) for name in names)
    lookups = dict(zip(names, run_concurrently(sources.spark, *parse_tasks)))
    checks = [
        check for name in names for check in primary_key(name, _get_key_column(name))
    ]
    if failed := quality_report(checks, lookups).where(col("status") != PASS).collect():
        errors = (
            f"{row.table_name}.{row.column_name} fails {row.check_name}"
            for row in failed
        )
        raise InvalidLookupError("; ".join(sorted(errors)))
    return store_lookups(lake, lookups)


def lookup_entries(lookups: Tables) -> DataFrame:
    """Union all three lookups into a single listing for review."""
    standardized_dfs = (
        standardize(
            df, df.columns, _LISTING_ALIASES, {_get_key_column(name): "string"}
        ).withColumn("table_name", lit(name))
        for name, df in lookups.items()
    )
    return union_all(*standardized_dfs).select(
        "table_name", "entry", "label", "target", "unit", "min_coverage_pct"
    )
