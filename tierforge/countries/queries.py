"""Query entry points for the country models, reports and audits.

Each query takes a Spark session and a directory of input tables. Queries that write a table use a
new lake under the session's scratch directory. Array columns are stored as arrays and returned as
comma-separated strings.
"""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tierforge.countries import checks, indicators, models, registries
from tierforge.countries.catalog import CoverageWindow, IndicatorCatalog
from tierforge.operators.cleaning import stringify_array_columns
from tierforge.quality.checks import Unique, filter_checks_by_type
from tierforge.quality.report import offending_values
from tierforge.session import materialize
from tierforge.sources import Inputs, Lake, Sources
from tierforge.sources.lake import TableSpec

RUN_DATE = date(2026, 2, 1)
GRADED_YEARS = CoverageWindow(RUN_DATE)
REPORTED_YEARS = CoverageWindow(RUN_DATE, lag_years=1, span_years=10)


@dataclass
class CountryData:
    """Lazy access to the country input tables and the models built from them."""

    spark: SparkSession
    inputs: Inputs

    @cached_property
    def sources(self) -> Sources:
        return Sources.of(self.spark, self.inputs)

    @cached_property
    def catalog(self) -> IndicatorCatalog:
        return IndicatorCatalog.read(self.sources.read("indicator_catalog"))

    @cached_property
    def crosswalk(self) -> DataFrame:
        return self.sources.read("country_code_crosswalk")

    @cached_property
    def bank(self) -> DataFrame:
        return models.STG_WORLD_BANK_COUNTRIES.read(self.sources)

    @cached_property
    def rest(self) -> DataFrame:
        return models.STG_REST_COUNTRIES.read(self.sources)

    @cached_property
    def indicators(self) -> DataFrame:
        return models.STG_WORLD_BANK_INDICATORS.read(self.sources)

    @cached_property
    def countries(self) -> DataFrame:
        return models.int_countries(self.bank, self.rest, self.crosswalk)

    @cached_property
    def yearly(self) -> DataFrame:
        return models.fct_country_indicators_yearly(
            self.countries, self.indicators, self.catalog
        )


def _round_trip_table(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return stringify_array_columns(
        Lake.scratch(rows.sparkSession).table(spec).replace(rows).read()
    )


def stg_rest_countries(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish and return a view of the latest REST Countries snapshot, excluding null codes."""
    return stringify_array_columns(
        models.STG_REST_COUNTRIES.publish(Sources.of(spark, inputs))
    )


def stg_world_bank_countries(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish and return a view of the latest World Bank countries snapshot.

    Regional and income aggregates are excluded.
    """
    return models.STG_WORLD_BANK_COUNTRIES.publish(Sources.of(spark, inputs))


def stg_world_bank_indicators(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish and return a view of the latest indicator snapshot, limited to staged countries."""
    return models.STG_WORLD_BANK_INDICATORS.publish(Sources.of(spark, inputs))


def int_countries(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile the two registries using the crosswalk, then write and return the table."""
    return _round_trip_table(CountryData(spark, inputs).countries, models.INT_COUNTRIES)


def dim_country(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write and return the country dimension."""
    return _round_trip_table(
        models.dim_country(CountryData(spark, inputs).countries), models.DIM_COUNTRY
    )


def country_list_bridge(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the weighted bridge table of each country's currencies, languages and time zones."""
    # Only REST Countries has array columns, and its code is the country_key for all its countries.
    rest_df = CountryData(spark, inputs).rest
    return models.country_list_bridge(
        rest_df.withColumnRenamed("alpha_3", "country_key")
    )


def fct_country_indicators_yearly(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write and return the dense country-by-year panel of indicators."""
    return _round_trip_table(
        CountryData(spark, inputs).yearly, models.FCT_COUNTRY_INDICATORS_YEARLY
    )


def dq_indicator_coverage(
    spark: SparkSession, inputs: Inputs, window: CoverageWindow = GRADED_YEARS
) -> DataFrame:
    """Compute coverage per indicator and year from the raw tables, without writing a table."""
    data = CountryData(spark, inputs)
    return models.dq_indicator_coverage(data.yearly, data.catalog, window)


def coverage_report(
    spark: SparkSession, inputs: Inputs, window: CoverageWindow = REPORTED_YEARS
) -> DataFrame:
    """Return coverage and its status, sorted by indicator and year."""
    return models.coverage_report(dq_indicator_coverage(spark, inputs, window))


def check_required_country_code(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return REST Countries rows in any snapshot that lack a code required by their ISO status."""
    tables = {"rest_countries": Sources.of(spark, inputs).read("rest_countries")}
    return checks.CODE_REQUIRED.violations(tables).select(
        "dt", "ingested_at", "name_common", "alpha_2", "numeric_code", "iso_status"
    )


def check_unique_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return duplicate country codes in either staged registry or in the reconciled table."""
    data = CountryData(spark, inputs)
    tables = {
        models.STG_REST_COUNTRIES.name: data.rest,
        models.STG_WORLD_BANK_COUNTRIES.name: data.bank,
        models.INT_COUNTRIES.name: data.countries,
    }
    return offending_values(
        filter_checks_by_type(Unique, checks.SILVER_CHECKS), tables, "key_value"
    )


def assert_one_row_per_country_year(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return duplicate country-year keys in the yearly table."""
    return checks.repeated_country_years(CountryData(spark, inputs).yearly)


def assert_indicator_ranges(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the country-years with an out-of-range indicator value."""
    return checks.impossible_indicators(CountryData(spark, inputs).yearly)


def assert_indicator_coverage(
    spark: SparkSession, inputs: Inputs, window: CoverageWindow = GRADED_YEARS
) -> DataFrame:
    """Return the indicator-years in ``window`` whose coverage is below the catalog minimum."""
    return checks.coverage_shortfalls(dq_indicator_coverage(spark, inputs, window))


def assert_countries_matched(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return unmatched World Bank countries with no exception documented in the crosswalk."""
    return checks.unmatched_bank_countries(CountryData(spark, inputs).countries)


def assert_population_consistent(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the countries whose population differs by more than 25% between the two sources."""
    data = CountryData(spark, inputs)
    countries_df = materialize(data.countries, "countries")
    yearly_df = models.fct_country_indicators_yearly(
        countries_df, data.indicators, data.catalog
    )
    return checks.population_mismatches(yearly_df, models.dim_country(countries_df))


def latest_indicator_values(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the latest value for each country and indicator."""
    data = CountryData(spark, inputs)
    return indicators.get_latest_values(data.indicators, data.catalog)


def indicator_gap_fill(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each country's indicator series with gaps between published values interpolated."""
    data = CountryData(spark, inputs)
    return indicators.interpolate_series(data.indicators, data.catalog)


def indicator_trend_nowcast(
    spark: SparkSession, inputs: Inputs, through_year: int = RUN_DATE.year
) -> DataFrame:
    """Estimate values for years not yet published by extrapolating each series' recent trend."""
    data = CountryData(spark, inputs)
    return indicators.trend_nowcast(data.indicators, data.catalog, through_year)


def approx_indicator_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return approximate quantiles across countries for each indicator and year."""
    data = CountryData(spark, inputs)
    return indicators.estimate_yearly_quantiles(data.indicators, data.catalog)


def missing_indicator_cells(
    spark: SparkSession, inputs: Inputs, window: CoverageWindow = GRADED_YEARS
) -> DataFrame:
    """Return each country's missing values in ``window``, with the reason: null value or no row."""
    data = CountryData(spark, inputs)
    return indicators.find_missing_values(
        data.indicators, data.bank, data.catalog, window
    )


def country_group_indicators(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return population-weighted indicators by World Bank region, income level and year."""
    data = CountryData(spark, inputs)
    latest_bank_df = data.sources.read_newest("world_bank_countries")
    return indicators.aggregate_country_groups(
        data.indicators, latest_bank_df, data.catalog
    )


def indicator_revisions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the values published, revised or withdrawn between consecutive snapshots."""
    return indicators.detect_revisions(
        Sources.of(spark, inputs).read("world_bank_indicators")
    )


def coverage_by_snapshot(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return coverage per snapshot, indicator and year, with the change from the prior snapshot."""
    data = CountryData(spark, inputs)
    raw_dfs = map(data.sources.read, ["world_bank_indicators", "world_bank_countries"])
    return indicators.coverage_history(*raw_dfs, data.catalog)


def country_registry_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return countries added, removed or changed between consecutive REST Countries snapshots."""
    return registries.detect_registry_changes(
        Sources.of(spark, inputs).read("rest_countries")
    )


def country_attribute_conflicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return name, alpha-2 code and capital conflicts between registries for matched countries."""
    data = CountryData(spark, inputs)
    return registries.find_attribute_conflicts(data.bank, data.rest, data.crosswalk)


def crosswalk_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each crosswalk rule's current outcome, flagging stale, dangling or colliding rules."""
    data = CountryData(spark, inputs)
    return registries.evaluate_crosswalk_rules(data.bank, data.rest, data.crosswalk)


def crosswalk_candidates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Suggest crosswalk rules for unmatched countries by fuzzy name match or equal alpha-2 code."""
    return registries.find_crosswalk_candidates(CountryData(spark, inputs).countries)


def country_code_families(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group the codes that have identified the same country in any snapshot."""
    table_names = ["world_bank_countries", "rest_countries", "country_code_crosswalk"]
    return registries.group_linked_codes(
        *map(Sources.of(spark, inputs).read, table_names)
    )
