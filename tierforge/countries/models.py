"""Country models that transform three raw snapshot tables into the yearly panel and its coverage.

The REST Countries registry (*rest*) describes countries and territories; the World Bank registry
(*bank*) classifies countries and provides the join key for the indicators. Every raw ``dt`` is a
full snapshot, and only the latest is modelled, so that revisions are never mixed. Duplicate codes
are kept in the models so that the data quality checks can report them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, posexplode

from tierforge.countries.catalog import CoverageWindow, IndicatorCatalog
from tierforge.functions.numeric import safe_ratio
from tierforge.operators import panel
from tierforge.operators.cleaning import classify, filter_valid_rows, standardize
from tierforge.operators.joins import join_dimension
from tierforge.operators.reconcile import (
    apply_crosswalk,
    reconcile_sources,
    resolve_attributes,
)
from tierforge.operators.summaries import summarize
from tierforge.session import size_shuffle_partitions, materialize
from tierforge.sources.lake import GOLD, SILVER, TableSpec
from tierforge.sources.staging import StagingModel

INT_COUNTRIES = TableSpec(SILVER, "int_countries")
DIM_COUNTRY = TableSpec(GOLD, "dim_country")
FCT_COUNTRY_INDICATORS_YEARLY = TableSpec(GOLD, "fct_country_indicators_yearly")
DQ_INDICATOR_COVERAGE = TableSpec(GOLD, "dq_indicator_coverage")

# Published match_status values: in both registries, World Bank only, REST Countries only.
IN_BOTH = "ambas"
BANK_ONLY = "so_world_bank"
REST_ONLY = "so_rest_countries"
# Published coverage status values: sufficient, below the minimum, outside the window.
COVERED = "ok"
BELOW_MINIMUM = "abaixo_do_minimo"
OUTSIDE_WINDOW = "fora_da_janela"

STG_REST_COUNTRIES = StagingModel(
    "stg_rest_countries",
    "SELECT * EXCEPT (ingested_at, dt) FROM {rest_countries} WHERE alpha_3 IS NOT NULL",
    newest_only=True,
)

STG_WORLD_BANK_COUNTRIES = StagingModel(
    "stg_world_bank_countries",
    """
    SELECT * EXCEPT (is_aggregate, ingested_at, dt) FROM {world_bank_countries}
    WHERE NOT is_aggregate
    """,
    newest_only=True,
)

# The null-safe comparison lets Spark split a skewed join key; see operators.joins.join_dimension.
STG_WORLD_BANK_INDICATORS = StagingModel(
    "stg_world_bank_indicators",
    f"""
    SELECT indicator_id, indicator_name, country_iso3, country_name, int(year) AS year,
           value, obs_status, ingested_at
    FROM {{world_bank_indicators}}
    LEFT SEMI JOIN (
        SELECT DISTINCT iso3 FROM ({STG_WORLD_BANK_COUNTRIES.sql}) WHERE iso3 IS NOT NULL
    ) ON country_iso3 <=> iso3
    WHERE country_iso3 IS NOT NULL
    """,
    newest_only=True,
)

_REST_COLUMN_RENAMES = {
    "alpha_3": "rest_countries_alpha_3",
    "population": "population_current",
}
_BANK_COLUMN_RENAMES = {
    "iso3": "world_bank_iso3",
    "region": "world_bank_region",
    "latitude": "bank_latitude",
    "longitude": "bank_longitude",
    "has_rule": "has_crosswalk_rule",
    "reason": "crosswalk_reason",
}
# REST Countries takes precedence when both registries provide an attribute.
_COLUMN_PRECEDENCE = {
    "country_key": ("rest_countries_alpha_3", "world_bank_iso3"),
    "country_name": ("name_common", "name"),
    "alpha_2": ("alpha_2", "iso2"),
    "capital": ("capital", "capital_city"),
    "latitude": ("latitude", "bank_latitude"),
    "longitude": ("longitude", "bank_longitude"),
}
_MATCH_COLUMNS = (
    "rest_countries_alpha_3",
    "world_bank_iso3",
    "match_status",
    "has_crosswalk_rule",
    "crosswalk_reason",
)
_ATTRIBUTES = (
    "country_name",
    "name_official",
    "alpha_2",
    "numeric_code",
    "region",
    "subregion",
    "world_bank_region",
    "income_level",
    "lending_type",
    "population_current",
    "area_km2",
    "capital",
    "currencies",
    "languages",
    "timezones",
    "un_member",
    "sovereign",
    "latitude",
    "longitude",
)


def with_crosswalk_key(bank_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
    """Add the REST Countries join key (``sought_key``) to World Bank rows using the crosswalk."""
    return apply_crosswalk(
        bank_df, crosswalk_df, "iso3", "world_bank_iso3", "rest_countries_alpha_3"
    )


def int_countries(
    bank_df: DataFrame, rest_df: DataFrame, crosswalk_df: DataFrame
) -> DataFrame:
    """Full outer join the two staged registries on country code and merge their attributes."""
    joined_df = reconcile_sources(
        with_crosswalk_key(bank_df, crosswalk_df).withColumnsRenamed(
            _BANK_COLUMN_RENAMES
        ),
        rest_df.withColumn("sought_key", col("alpha_3")).withColumnsRenamed(
            _REST_COLUMN_RENAMES
        ),
        on="sought_key",
    ).fillna({"has_crosswalk_rule": False})
    status_conditions = {
        REST_ONLY: col("world_bank_iso3").isNull(),
        BANK_ONLY: col("rest_countries_alpha_3").isNull(),
    }
    merged_df = resolve_attributes(
        classify(joined_df, "match_status", status_conditions, IN_BOTH),
        _COLUMN_PRECEDENCE,
    )
    return merged_df.select("country_key", *_MATCH_COLUMNS, *_ATTRIBUTES)


def dim_country(countries_df: DataFrame) -> DataFrame:
    """Build the country dimension with its published attributes and a flag per source registry."""
    return countries_df.select(
        "country_key",
        *_ATTRIBUTES,
        "match_status",
        col("rest_countries_alpha_3").isNotNull().alias("in_rest_countries"),
        col("world_bank_iso3").isNotNull().alias("in_world_bank"),
    ).drop("lending_type")


def country_list_bridge(dimension_df: DataFrame) -> DataFrame:
    """Build a bridge table for joining indicators to a currency, language or time zone.

    The dimension's arrays are exploded and deduplicated, keeping the first ``position`` of each
    ``member``. The ``weight`` values sum to 1 per country and array, so that totals across members
    do not double-count a country.
    """
    array_cols = ["currencies", "languages", "timezones"]
    exploded_df = dimension_df.unpivot(
        "country_key", array_cols, "list_name", "members"
    ).select("country_key", "list_name", posexplode("members").alias("index", "member"))
    key_cols = ["country_key", "list_name"]
    members_df = summarize(
        exploded_df.dropna(), [*key_cols, "member"], {"position": F.min("index") + 1}
    )
    return join_dimension(
        members_df,
        summarize(members_df, key_cols, {"weight": 1 / count("*")}),
        key_cols,
    )


def fct_country_indicators_yearly(
    countries_df: DataFrame, indicators_df: DataFrame, catalog: IndicatorCatalog
) -> DataFrame:
    """Build a dense panel of World Bank countries by staged year, with a column per indicator.

    Indicators are joined on the World Bank code, which can differ from ``country_key`` when a
    crosswalk rule applies.
    """
    key_cols = ["country_iso3", "year"]
    bank_countries_df = standardize(
        filter_valid_rows(countries_df, ["world_bank_iso3"]),
        ["country_key", "world_bank_iso3"],
        renames={"world_bank_iso3": "country_iso3"},
    )
    pivoted_df = panel.pivot_by_catalog(
        indicators_df, key_cols, "indicator_id", "value", catalog.ids_by_column
    )
    # Both the grid and the join use the pivot; materialize it to scan the long-format table once.
    pivoted_df = materialize(size_shuffle_partitions(pivoted_df), "indicator-cells")
    grid_df = panel.build_grid(
        bank_countries_df, panel.distinct_periods(pivoted_df, "year")
    )
    yearly_df = panel.densify(grid_df, pivoted_df, key_cols).select(
        "country_key",
        "year",
        *catalog.columns,
        safe_ratio(col("gdp_usd"), col("population")).alias("gdp_per_capita_usd"),
    )
    return panel.row_completeness(
        yearly_df,
        catalog.columns,
        available="indicators_available",
        expected="indicators_expected",
    )


def grade_coverage(coverage_df: DataFrame, window: CoverageWindow) -> DataFrame:
    """Add ``in_reference_window`` and a ``status`` based on the rounded coverage percentage."""
    in_window = col("year").between(window.years[0], window.years[-1])
    status_conditions = {
        OUTSIDE_WINDOW: ~in_window,
        BELOW_MINIMUM: col("coverage_pct") < col("min_coverage_pct"),
    }
    flagged_df = coverage_df.withColumn("in_reference_window", in_window)
    return classify(flagged_df, "status", status_conditions, COVERED)


def dq_indicator_coverage(
    yearly_df: DataFrame, catalog: IndicatorCatalog, window: CoverageWindow
) -> DataFrame:
    """Compute country coverage per indicator and year, and compare it with the catalog minimum."""
    column_name = col("column_name")
    coverage_df = panel.column_coverage(yearly_df, ["year"], catalog.columns).select(
        catalog.attribute("indicator_id", column_name),
        column_name,
        catalog.attribute("description", column_name),
        "year",
        col("expected").alias("countries_expected"),
        col("with_value").alias("countries_with_value"),
        col("missing").alias("countries_missing"),
        "coverage_pct",
        catalog.attribute("min_coverage_pct", column_name),
    )
    return grade_coverage(coverage_df, window)


def coverage_report(coverage_df: DataFrame) -> DataFrame:
    """Select the main columns of ``dq_indicator_coverage``, sorted by indicator and year."""
    return coverage_df.select(
        "indicator_id",
        "year",
        "coverage_pct",
        "min_coverage_pct",
        "countries_missing",
        "status",
    ).orderBy("indicator_id", asc_nulls_last("year"))
