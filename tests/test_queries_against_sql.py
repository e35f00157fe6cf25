"""Compare every exact-result query with its reference SQL on deliberately dirty data."""

import pytest

from tests.comparison import assert_matches_sql
from tierforge.countries import duckdb_sql as country_sql
from tierforge.countries import queries as countries
from tierforge.plans import duckdb_sql as plan_sql
from tierforge.plans import queries as plans
from tierforge.weather import duckdb_sql as weather_sql
from tierforge.weather import queries as weather

EXPECTED_SQL = {
    countries.assert_countries_matched: country_sql.UNMATCHED_COUNTRIES_SQL,
    countries.assert_indicator_coverage: country_sql.COVERAGE_SHORTFALLS_SQL,
    countries.assert_indicator_ranges: country_sql.IMPOSSIBLE_INDICATORS_SQL,
    countries.assert_one_row_per_country_year: country_sql.REPEATED_COUNTRY_YEARS_SQL,
    countries.assert_population_consistent: country_sql.POPULATION_MISMATCHES_SQL,
    countries.check_required_country_code: country_sql.MISSING_COUNTRY_CODES_SQL,
    countries.check_unique_keys: country_sql.REPEATED_CODES_SQL,
    countries.country_attribute_conflicts: country_sql.ATTRIBUTE_CONFLICTS_SQL,
    countries.country_code_families: country_sql.CODE_FAMILIES_SQL,
    countries.country_group_indicators: country_sql.GROUP_TOTALS_SQL,
    countries.country_list_bridge: country_sql.LIST_BRIDGE_SQL,
    countries.country_registry_changes: country_sql.REGISTRY_CHANGES_SQL,
    countries.coverage_by_snapshot: country_sql.COVERAGE_HISTORY_SQL,
    countries.coverage_report: country_sql.COVERAGE_REPORT_SQL,
    countries.crosswalk_audit: country_sql.RULE_OUTCOMES_SQL,
    countries.crosswalk_candidates: country_sql.RULE_CANDIDATES_SQL,
    countries.dim_country: country_sql.COUNTRY_DIMENSION_SQL,
    countries.dq_indicator_coverage: country_sql.INDICATOR_COVERAGE_SQL,
    countries.fct_country_indicators_yearly: country_sql.YEARLY_INDICATORS_SQL,
    countries.indicator_gap_fill: country_sql.CONTINUOUS_SERIES_SQL,
    countries.indicator_revisions: country_sql.INDICATOR_REVISIONS_SQL,
    countries.indicator_trend_nowcast: country_sql.TREND_NOWCAST_SQL,
    countries.int_countries: country_sql.RECONCILED_COUNTRIES_SQL,
    countries.latest_indicator_values: country_sql.LATEST_VALUES_SQL,
    countries.missing_indicator_cells: country_sql.MISSING_CELLS_SQL,
    countries.stg_rest_countries: country_sql.STAGED_REST_SQL,
    countries.stg_world_bank_countries: country_sql.STAGED_BANK_SQL,
    countries.stg_world_bank_indicators: country_sql.STAGED_INDICATORS_SQL,
    plans.build_all_domains: plan_sql.GATED_BUILD_SQL,
    plans.check_accepted_values: plan_sql.UNACCEPTED_VALUES_SQL,
    plans.check_relationships: plan_sql.ORPHAN_VALUES_SQL,
    plans.countries_build: country_sql.INDICATOR_COVERAGE_SQL,
    plans.country_model_checks: plan_sql.COUNTRY_MODEL_CHECKS_SQL,
    plans.dim_city: weather_sql.CITY_DIMENSION_SQL,
    plans.int_weather_hourly: weather_sql.HOURLY_READINGS_SQL,
    plans.publish_layers: plan_sql.PUBLISHED_MODELS_SQL,
    plans.source_checks: plan_sql.SOURCE_CHECKS_SQL,
    plans.source_freshness: plan_sql.SOURCE_FRESHNESS_SQL,
    plans.source_volume_check: plan_sql.LOAD_VOLUMES_SQL,
    plans.weather_build: weather_sql.DAILY_SUMMARY_SQL,
    plans.weather_model_checks: plan_sql.WEATHER_MODEL_CHECKS_SQL,
    plans.weather_quarantine_load: plan_sql.QUARANTINE_RECONCILIATION_SQL,
    weather.assert_days_complete: weather_sql.INCOMPLETE_DAYS_SQL,
    weather.assert_newest_day_complete: weather_sql.LATEST_DAY_PROBLEMS_SQL,
    weather.assert_one_row_per_city_hour: weather_sql.DUPLICATE_CITY_HOURS_SQL,
    weather.assert_weather_ranges: weather_sql.OUT_OF_RANGE_READINGS_SQL,
    weather.check_not_null: weather_sql.MISSING_REQUIRED_VALUES_SQL,
    weather.city_day_gaps: weather_sql.INCOMPLETE_CITY_DAYS_SQL,
    weather.city_history: weather_sql.CITY_HISTORY_SQL,
    weather.city_name_variants: weather_sql.MISSPELT_CITIES_SQL,
    weather.city_site_groups: weather_sql.SITE_GROUPS_SQL,
    weather.fct_weather_daily: weather_sql.DAILY_SUMMARY_SQL,
    weather.incremental_drift_audit: weather_sql.LOOKBACK_DRIFT_SQL,
    weather.late_arrival_profile: weather_sql.ARRIVAL_DELAYS_SQL,
    weather.region_weather_rollup: weather_sql.WEEKLY_ROLLUP_SQL,
    weather.stg_locations: weather_sql.CITY_DIMENSION_SQL,
    weather.stg_weather_hourly: weather_sql.STAGED_READINGS_SQL,
    weather.weather_backfill_plan: weather_sql.BACKFILL_WINDOWS_SQL,
    weather.weather_daily_as_listed: weather_sql.DAILY_POINT_IN_TIME_SQL,
    weather.weather_hourly_gap_fill: weather_sql.RESAMPLED_TEMPERATURES_SQL,
    weather.weather_measure_coverage: weather_sql.MEASURE_COVERAGE_SQL,
    weather.weather_outages: weather_sql.OUTAGES_SQL,
    weather.weather_reingestion_changes: weather_sql.REINGESTION_CHANGES_SQL,
    weather.weather_report: weather_sql.DAILY_REPORT_SQL,
    weather.weather_spells: weather_sql.SPELLS_SQL,
}
ORDERED_QUERIES = (weather.weather_report, countries.coverage_report)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, damaged_dir, query):
    result = query(spark, damaged_dir)
    assert (
        assert_matches_sql(
            result, EXPECTED_SQL[query], damaged_dir, ordered=query in ORDERED_QUERIES
        )
        > 0
    )
