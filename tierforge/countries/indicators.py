"""Indicator time series analyses: latest values, gaps, revisions, trends and group aggregates.

Unless noted otherwise, each function takes the staged indicators. A series is one country's values
for one indicator. After deduplication it has one row per four-digit year, which bounds the size of
every window partition here regardless of how many input rows a country has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    desc,
    explode,
    inline,
    lag,
    lit,
    regr_slope,
    row_number,
    sequence,
    struct,
    when,
)

from tierforge.countries.catalog import CoverageWindow, IndicatorCatalog
from tierforge.countries.checks import INDICATOR_RANGES
from tierforge.functions.conditions import is_distinct_from, first_matching_label
from tierforge.functions.numeric import percentage, safe_ratio
from tierforge.operators.cleaning import (
    classify,
    filter_valid_rows,
    standardize,
    union_all,
)
from tierforge.operators.joins import broadcast_if_small, join_dimension, semi_join
from tierforge.operators.latest import dedup_latest, latest_non_null
from tierforge.operators.panel import column_coverage, pivot_by_catalog
from tierforge.operators.series import interpolate_gaps
from tierforge.operators.sketches import quantile_summary
from tierforge.operators.snapshots import snapshot_as_of, value_changes
from tierforge.operators.summaries import summarize

SERIES_KEY = ("country_iso3", "indicator_id")


def get_published_values(staged_df: DataFrame, catalog: IndicatorCatalog) -> DataFrame:
    """Deduplicate to the maximum non-null value per country, catalog indicator and year."""
    valid_df = filter_valid_rows(staged_df, ["year", "value"]).where(
        col("indicator_id").isin(catalog.ids)
    )
    return summarize(valid_df, [*SERIES_KEY, "year"], {"value": F.max("value")})


def pivot_country_years(staged_df: DataFrame, catalog: IndicatorCatalog) -> DataFrame:
    """Pivot the published values to one row per country and year, with a column per indicator."""
    valid_df = filter_valid_rows(staged_df, ["year", "value"])
    key_cols = ["country_iso3", "year"]
    return pivot_by_catalog(
        valid_df, key_cols, "indicator_id", "value", catalog.ids_by_column
    )


def get_latest_values(staged_df: DataFrame, catalog: IndicatorCatalog) -> DataFrame:
    """Return the latest value of each series, its year, and the number of years with a value."""
    published_df = get_published_values(staged_df, catalog)
    return latest_non_null(
        published_df, SERIES_KEY, "value", "year", years_with_value=count("*")
    )


def interpolate_series(staged_df: DataFrame, catalog: IndicatorCatalog) -> DataFrame:
    """Linearly interpolate the missing years between published values in each series."""
    return interpolate_gaps(
        get_published_values(staged_df, catalog), SERIES_KEY, "year", "value"
    )


def estimate_yearly_quantiles(
    staged_df: DataFrame, catalog: IndicatorCatalog
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles across countries per indicator and year."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    published_df = get_published_values(staged_df, catalog)
    return quantile_summary(
        published_df, ["indicator_id", "year"], ["value"], quantiles
    ).drop("measure")


def trend_nowcast(
    staged_df: DataFrame,
    catalog: IndicatorCatalog,
    through_year: int,
    max_points: int = 5,
    min_points: int = 3,
) -> DataFrame:
    """Extrapolate each series to ``through_year`` using a least-squares linear fit.

    The fit uses the latest ``max_points`` values. Series with fewer than ``min_points`` values
    are skipped.
    """
    recency_rank = row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy(desc("year"))
    )
    ranked_df = get_published_values(staged_df, catalog).withColumn(
        "recency", recency_rank
    )
    trends_df = summarize(
        ranked_df.where(col("recency") <= max_points),
        SERIES_KEY,
        {
            "last_year": F.max("year"),
            "points_used": count("*").cast("int"),
            "mean_year": avg("year"),
            "mean_value": avg("value"),
            "slope": regr_slope("value", "year"),
        },
    ).where((col("points_used") >= min_points) & (col("last_year") < through_year))
    # Center on the means: an intercept at year 0 would lose precision to catastrophic cancellation.
    estimate = col("mean_value") + col("slope") * (col("year") - col("mean_year"))
    forecast_year = explode(sequence(col("last_year") + 1, lit(through_year)))
    return trends_df.withColumn("year", forecast_year).select(
        *SERIES_KEY, "year", "last_year", "points_used", estimate.alias("estimate")
    )


def find_missing_values(
    staged_df: DataFrame,
    bank_df: DataFrame,
    catalog: IndicatorCatalog,
    window: CoverageWindow,
) -> DataFrame:
    """Return each country, indicator and year in the coverage window that has no value.

    Each row includes the reason and the latest prior year with a value. A placeholder row is added
    for every expected series, so a single aggregation also covers series with no data.
    """
    expected_df = filter_valid_rows(bank_df, ["iso3"]).select(
        col("iso3").alias("country_iso3"),
        explode(lit(catalog.ids)).alias("indicator_id"),
    )
    observed_df = staged_df.where(col("indicator_id").isin(catalog.ids))

    def build_year_status(year: int) -> Column:
        has_row = bool_or(col("year") == year)
        has_value_as_of_year = col("value").isNotNull() & (col("year") <= year)
        return struct(
            lit(year).alias("year"),
            first_matching_label({"null_value": has_row}, "no_row").alias("reason"),
            F.max(when(has_value_as_of_year, col("year"))).alias(
                "last_year_with_value"
            ),
        )

    aggregations = {"cells": array(*map(build_year_status, window.years))}
    series_df = summarize(union_all(observed_df, expected_df), SERIES_KEY, aggregations)
    year_status_df = series_df.select(*SERIES_KEY, inline("cells"))
    return year_status_df.where(
        is_distinct_from(col("last_year_with_value"), col("year"))
    )


def aggregate_country_groups(
    staged_df: DataFrame, latest_bank_df: DataFrame, catalog: IndicatorCatalog
) -> DataFrame:
    """Aggregate population and population-weighted indicators by region, income level and year.

    ``latest_bank_df`` is the latest raw World Bank countries snapshot. It supplies the groups and
    is deduplicated by ingestion time. An out-of-range value is excluded from the average along
    with its country's weight.
    """
    countries_df = filter_valid_rows(
        latest_bank_df, ["iso3"], exclude_flag="is_aggregate"
    )
    groups_df = standardize(
        dedup_latest(
            countries_df.select("iso3", "ingested_at", "region", "income_level"),
            ["iso3"],
        ),
        ["iso3", "region", "income_level"],
        renames={"iso3": "country_iso3", "region": "world_bank_region"},
    )
    population = col("population")

    def compute_per_capita(column_name: str, weight: Column | int) -> Column:
        weighted_value = (
            INDICATOR_RANGES[column_name].or_null(col(column_name)) * weight
        )
        return safe_ratio(
            F.sum(weighted_value), F.sum(when(weighted_value.isNotNull(), population))
        )

    valid_population_df = pivot_country_years(staged_df, catalog).where(population > 0)
    return summarize(
        join_dimension(valid_population_df, groups_df, ["country_iso3"]),
        ["world_bank_region", "income_level", "year"],
        {
            "countries": count("*"),
            "population": F.sum(population),
            "gdp_per_capita_usd": compute_per_capita("gdp_usd", 1),
            "life_expectancy_years": compute_per_capita(
                "life_expectancy_years", population
            ),
            "poverty_pct": compute_per_capita("poverty_pct", population),
        },
    )


def detect_revisions(raw_indicators_df: DataFrame) -> DataFrame:
    """Return the values 'published', 'revised' or 'withdrawn' between consecutive raw snapshots."""
    key_cols = ["indicator_id", "country_wb_code", "year"]
    values_df = standardize(
        raw_indicators_df, ["dt", *key_cols, "value"], casts={"year": "int"}
    )
    change_conditions = {
        "published": col("old_value").isNull(),
        "withdrawn": col("new_value").isNull(),
    }
    return classify(
        value_changes(values_df, key_cols, "value"),
        "change",
        change_conditions,
        "revised",
    )


def coverage_history(
    raw_indicators_df: DataFrame, raw_bank_df: DataFrame, catalog: IndicatorCatalog
) -> DataFrame:
    """Compute coverage per raw snapshot, indicator and year, using the registry as of that date."""
    registry_df = filter_valid_rows(
        raw_bank_df, ["iso3"], exclude_flag="is_aggregate"
    ).select(col("dt").alias("registry_dt"), col("iso3").alias("country_iso3"))
    as_of_dates_df = broadcast_if_small(
        snapshot_as_of(raw_indicators_df, raw_bank_df, "registry_dt")
    )
    countries_df = (
        registry_df.join(as_of_dates_df, "registry_dt")
        .select("dt", "country_iso3")
        .distinct()
    )
    expected_counts_df = summarize(
        countries_df, ["dt"], {"countries_expected": count("*")}
    )

    pivoted_df = pivot_by_catalog(
        filter_valid_rows(raw_indicators_df, ["year"]),
        ["dt", "country_iso3", "year"],
        "indicator_id",
        "value",
        catalog.ids_by_column,
    )
    coverage_df = column_coverage(
        semi_join(pivoted_df, countries_df, ["dt", "country_iso3"]),
        ["dt", "year"],
        catalog.columns,
    )
    non_null_count = col("with_value")
    previous_count = lag(non_null_count).over(
        Window.partitionBy("column_name", "year").orderBy("dt")
    )
    return coverage_df.join(expected_counts_df, "dt").select(
        "dt",
        catalog.attribute("indicator_id", col("column_name")),
        col("year").cast("int"),
        "countries_expected",
        non_null_count.alias("countries_with_value"),
        percentage(non_null_count, col("countries_expected")).alias("coverage_pct"),
        (non_null_count - previous_count).alias("countries_gained"),
    )
