"""Country pipelines. Inputs are full snapshots, so every table is fully overwritten."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tierforge.countries import checks, models
from tierforge.countries.catalog import CoverageWindow, Indicator, IndicatorCatalog
from tierforge.countries.models import (
    DIM_COUNTRY,
    DQ_INDICATOR_COVERAGE,
    FCT_COUNTRY_INDICATORS_YEARLY,
    INT_COUNTRIES,
)
from tierforge.operators.cleaning import classify, union_all
from tierforge.operators.summaries import summarize
from tierforge.plans.layers import BuildResult, Gate, Layer, PipelineRun
from tierforge.plans.lookups import LOOKUP_TABLES
from tierforge.quality.checks import Tables
from tierforge.session import run_concurrently
from tierforge.sources import Lake, Sources
from tierforge.sources.lake import BRONZE, GOLD, SILVER

DOMAIN = "countries"
LOOKUPS = ("indicator_catalog", "country_code_crosswalk")
INPUTS = ("rest_countries", "world_bank_countries", "world_bank_indicators", *LOOKUPS)
STAGING = (
    models.STG_WORLD_BANK_COUNTRIES,
    models.STG_REST_COUNTRIES,
    models.STG_WORLD_BANK_INDICATORS,
)
GOLD_MODELS = (DIM_COUNTRY, FCT_COUNTRY_INDICATORS_YEARLY, DQ_INDICATOR_COVERAGE)
TABLES = (*(LOOKUP_TABLES[name] for name in LOOKUPS), INT_COUNTRIES, *GOLD_MODELS)


def _write_silver(sources: Sources, lake: Lake) -> Tables:
    views = {model.name: model.publish(sources) for model in STAGING}
    world_bank_df, rest_df, _ = views.values()
    countries_df = models.int_countries(
        world_bank_df, rest_df, sources.read("country_code_crosswalk")
    )
    lookups = {LOOKUP_TABLES[name]: sources.read(name) for name in LOOKUPS}
    return {**views, **lake.replace_tables({**lookups, INT_COUNTRIES: countries_df})}


def _write_gold(sources: Sources, lake: Lake, window: CoverageWindow) -> Tables:
    dim_df = models.dim_country(lake.table(INT_COUNTRIES).read())
    country_tables, indicator_tables = run_concurrently(
        lake.spark,
        partial(lake.replace_tables, {DIM_COUNTRY: dim_df}),
        partial(_write_indicators, sources, lake, window),
    )
    return {**country_tables, **indicator_tables}


def _write_indicators(sources: Sources, lake: Lake, window: CoverageWindow) -> Tables:
    catalog = IndicatorCatalog.read(
        lake.table(LOOKUP_TABLES["indicator_catalog"]).read()
    )
    fact_df = models.fct_country_indicators_yearly(
        lake.table(INT_COUNTRIES).read(),
        models.STG_WORLD_BANK_INDICATORS.read(sources),
        catalog,
    )
    yearly_df = lake.table(FCT_COUNTRY_INDICATORS_YEARLY).replace(fact_df).read()
    dq_df = models.dq_indicator_coverage(yearly_df, catalog, window)
    coverage_df = lake.table(DQ_INDICATOR_COVERAGE).replace(dq_df).read()
    return {
        FCT_COUNTRY_INDICATORS_YEARLY.name: yearly_df,
        DQ_INDICATOR_COVERAGE.name: coverage_df,
    }


def replace_country_tables(
    sources: Sources, lake: Lake, window: CoverageWindow
) -> Tables:
    """Overwrite the lookups and four country tables without checks; return all models by name."""
    return {**_write_silver(sources, lake), **_write_gold(sources, lake, window)}


def build_countries(
    sources: Sources, lake: Lake, window: CoverageWindow, gate: Gate = Gate()
) -> BuildResult:
    """Build the countries domain, recording each layer's check results before building the next."""
    # Pin the input files so the build uses the validated data even if new files land mid-run.
    sources = sources.pinned(*INPUTS)
    build_silver = partial(_write_silver, sources, lake)
    build_gold = partial(_write_gold, sources, lake, window)
    layers = (
        Layer(
            BRONZE,
            lambda: {name: sources.read(name) for name in INPUTS},
            checks.BRONZE_CHECKS,
        ),
        Layer(SILVER, build_silver, checks.SILVER_CHECKS, [INT_COUNTRIES]),
        Layer(GOLD, build_gold, checks.GOLD_CHECKS, GOLD_MODELS),
    )
    return PipelineRun(lake, DOMAIN, window.run_date).build(layers, gate)


def refresh_countries(
    sources: Sources, lake: Lake, window: CoverageWindow
) -> DataFrame:
    """Overwrite the country tables from newer snapshots and report the changes per country.

    Each key is classified as 'added', 'removed' or 'kept', with counts of its dimension rows and
    indicator values before and after the refresh.
    """

    def read_counts(suffix: str) -> list[DataFrame]:
        dim_table = lake.table(DIM_COUNTRY)
        fact_table = lake.table(FCT_COUNTRY_INDICATORS_YEARLY)
        value_count = col("indicators_available")
        return [
            dim_table.read().select("country_key", lit(1).alias(f"rows_{suffix}")),
            fact_table.read().select(
                "country_key", value_count.alias(f"values_{suffix}")
            ),
        ]

    before_dfs = read_counts("before")
    replace_country_tables(sources, lake, window)
    count_cols = ["rows_before", "rows_after", "values_before", "values_after"]
    totals_df = summarize(
        union_all(*before_dfs, *read_counts("after")),
        ["country_key"],
        {name: coalesce(F.sum(name), lit(0)) for name in count_cols},
    )
    rules = {"added": col("rows_before") == 0, "removed": col("rows_after") == 0}
    return classify(totals_df, "change", rules, "kept").select(
        "country_key", "change", *count_cols
    )


def add_indicator(
    sources: Sources, lake: Lake, indicator: Indicator, window: CoverageWindow
) -> Tables:
    """Add an indicator to the stored catalog and return the rebuilt yearly and coverage tables.

    A null or duplicate ID or column name is rejected before any write. The next build reloads the
    manually maintained catalog, so add the indicator there too to make the change permanent.
    """
    table = lake.table(LOOKUP_TABLES["indicator_catalog"])
    catalog = IndicatorCatalog(
        [*IndicatorCatalog.read(table.read()).indicators, indicator]
    )
    table.replace(catalog.as_table(lake.spark))
    return _write_indicators(sources, lake, window)
