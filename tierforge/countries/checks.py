"""Data quality checks for the bronze, silver and gold country tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierforge.countries import models
from tierforge.functions.conditions import Bounds
from tierforge.functions.numeric import relative_difference
from tierforge.operators.joins import join_dimension
from tierforge.operators.latest import latest_non_null
from tierforge.operators.summaries import find_duplicate_keys
from tierforge.quality.checks import (
    WARN,
    AcceptedValues,
    Assertion,
    NotNull,
    Relationships,
    primary_key,
    required,
)
from tierforge.quality.violations import check_ranges

# Assignment status of a territory's ISO code. Unassigned territories have no code.
ISO_STATUSES = ("official", "user_assigned", "unassigned")
MATCH_STATUSES = (models.IN_BOTH, models.BANK_ONLY, models.REST_ONLY)
COVERAGE_STATUSES = (models.COVERED, models.BELOW_MINIMUM, models.OUTSIDE_WINDOW)

# Valid value range for each indicator.
INDICATOR_RANGES = {
    "gdp_usd": Bounds(low=0, low_included=False),
    "population": Bounds(low=0, low_included=False),
    "life_expectancy_years": Bounds(10, 100),
    "poverty_pct": Bounds(0, 100),
    "inflation_pct": Bounds(low=-100),
}


def unmatched_bank_countries(countries: DataFrame) -> DataFrame:
    """Return World Bank countries with no REST Countries match and no crosswalk rule."""
    is_unmatched = (col("match_status") == models.BANK_ONLY) & ~col(
        "has_crosswalk_rule"
    )
    return countries.where(is_unmatched).select("world_bank_iso3", "country_name")


def repeated_country_years(yearly: DataFrame) -> DataFrame:
    """Return duplicate ``(country_key, year)`` keys."""
    return find_duplicate_keys(yearly, ["country_key", "year"])


def impossible_indicators(yearly: DataFrame) -> DataFrame:
    """Return country-years with an out-of-range indicator value."""
    return check_ranges(yearly, INDICATOR_RANGES).select(
        "country_key", "year", *INDICATOR_RANGES
    )


def coverage_shortfalls(coverage: DataFrame) -> DataFrame:
    """Return indicator-years in the reference window with coverage below the minimum."""
    is_below_minimum = col("in_reference_window") & (
        col("status") == models.BELOW_MINIMUM
    )
    return coverage.where(is_below_minimum).select(
        "indicator_id", "year", "coverage_pct", "min_coverage_pct", "countries_missing"
    )


def population_mismatches(
    yearly: DataFrame, dimension: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Return countries whose current population is inconsistent with the latest World Bank value.

    Relative differences up to ``tolerance`` are allowed because the sources use different
    reference dates and methodologies. A larger difference often means that two different
    countries were matched.
    """
    current_population = col("population_current")
    world_bank_population = col("population")
    latest_population_df = latest_non_null(
        yearly, ["country_key"], "population", "year"
    )
    return (
        join_dimension(
            dimension.where(current_population > 0),
            latest_population_df,
            ["country_key"],
        )
        .where(
            relative_difference(current_population, world_bank_population) > tolerance
        )
        .select(
            "country_key",
            "country_name",
            current_population.alias("population_rest_countries"),
            world_bank_population.alias("population_world_bank"),
            col("year").alias("world_bank_year"),
        )
    )


CODE_REQUIRED = NotNull("rest_countries", "alpha_3", where="iso_status != 'unassigned'")

BRONZE_CHECKS = (
    *required("rest_countries", "name_common", "dt"),
    CODE_REQUIRED,
    AcceptedValues("rest_countries", "iso_status", ISO_STATUSES),
    *required("world_bank_countries", "iso3", "is_aggregate", "dt"),
    *required("world_bank_indicators", "indicator_id", "country_wb_code", "year", "dt"),
    Relationships("world_bank_indicators", "indicator_id", parent="indicator_catalog"),
    *primary_key("indicator_catalog", "indicator_id"),
    *primary_key("indicator_catalog", "column_name"),
    *primary_key("country_code_crosswalk", "world_bank_iso3"),
    *required("country_code_crosswalk", "reason"),
)

SILVER_CHECKS = (
    *primary_key("stg_rest_countries", "alpha_3"),
    *required("stg_rest_countries", "name_common"),
    *primary_key("stg_world_bank_countries", "iso3"),
    *required("stg_world_bank_countries", "name"),
    *required("stg_world_bank_indicators", "indicator_id", "country_iso3", "year"),
    *primary_key("int_countries", "country_key"),
    *required("int_countries", "match_status", "country_name"),
    AcceptedValues("int_countries", "match_status", MATCH_STATUSES),
    Assertion("int_countries", "countries_matched", unmatched_bank_countries),
)

_YEARLY = models.FCT_COUNTRY_INDICATORS_YEARLY.name

GOLD_CHECKS = (
    *primary_key("dim_country", "country_key"),
    *required("dim_country", "country_name"),
    AcceptedValues("dim_country", "match_status", MATCH_STATUSES),
    *required(_YEARLY, "country_key", "year", "indicators_available"),
    Relationships(_YEARLY, "country_key", parent="dim_country"),
    Assertion(_YEARLY, "one_row_per_country_year", repeated_country_years),
    Assertion(_YEARLY, "indicator_ranges", impossible_indicators),
    Assertion(
        _YEARLY,
        "population_consistent",
        population_mismatches,
        ["dim_country"],
        severity=WARN,
    ),
    AcceptedValues("dq_indicator_coverage", "status", COVERAGE_STATUSES),
    Assertion("dq_indicator_coverage", "indicator_coverage", coverage_shortfalls),
)
