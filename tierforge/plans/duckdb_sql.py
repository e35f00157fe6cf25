"""Reference DuckDB queries that give tests the expected results of builds and check suites.

The check definitions are deliberately duplicated here so that dropping a check fails a test.
"""

from tierforge.countries.duckdb_sql import COUNTRY_MODELS
from tierforge.weather.duckdb_sql import (
    RAW_OUT_OF_RANGE_PREDICATE,
    WEATHER_MODEL_CTES,
    deduplicate_sql,
)

RAW_TABLE_NAMES = (
    "weather_hourly",
    "weather_locations",
    "rest_countries",
    "world_bank_countries",
    "world_bank_indicators",
)

# Maps each model to the CTE that holds its rows.
_RELATIONS = {
    "stg_weather_hourly": "weather_hourly",
    "stg_locations": "cities",
    "stg_rest_countries": "rest",
    "stg_world_bank_countries": "bank",
    "stg_world_bank_indicators": "staged",
    "weather_codes": "weather_codes",
    "indicator_catalog": "indicator_catalog",
    "country_code_crosswalk": "country_code_crosswalk",
    "int_weather_hourly": "hourly",
    "int_countries": "countries",
    "dim_city": "cities",
    "fct_weather_daily": "daily",
    "dim_country": "countries",
    "fct_country_indicators_yearly": "yearly",
    "dq_indicator_coverage": "coverage",
}
_MODEL_CTES = f"WITH {WEATHER_MODEL_CTES}, {COUNTRY_MODELS}"


def _check(table: str, check_name: str, column: str, failures_template: str) -> str:
    failures_sql = failures_template.replace("$rows", _RELATIONS.get(table, table))
    return f"""SELECT '{table}' AS table_name, '{check_name}' AS check_name, '{column}' AS column_name,
        count(*) AS failures FROM ({failures_sql})"""


def _not_null_sql(table: str, *columns: str, where: str = "true") -> str:
    return " UNION ALL ".join(
        _check(
            table, "not_null", column, f"FROM $rows WHERE {column} IS NULL AND {where}"
        )
        for column in columns
    )


def _primary_key_sql(table: str, column: str) -> str:
    duplicates_sql = (
        f"SELECT {column} FROM $rows GROUP BY ALL HAVING count({column}) > 1"
    )
    return f"{_not_null_sql(table, column)} UNION ALL {_check(table, 'unique', column, duplicates_sql)}"


def _accepted_values_sql(table: str, column: str, *values: str) -> str:
    invalid_values_sql = (
        f"SELECT DISTINCT {column} FROM $rows WHERE {column} NOT IN {values}"
    )
    return _check(table, "accepted_values", column, invalid_values_sql)


def _relationships_sql(table: str, column: str, parent: str) -> str:
    orphans_sql = (
        f"FROM $rows ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL"
    )
    return _check(table, "relationships", column, orphans_sql)


def _report_sql(*checks: str) -> str:
    return f"""
    SELECT *, if(failures = 0, 'pass',
                 if(check_name = 'population_consistent', 'warn', 'error')) AS status
    FROM ({" UNION ALL ".join(checks)})"""


_SOURCE_CHECKS = _report_sql(
    _not_null_sql("weather_hourly", "city", "observed_at", "dt"),
    _not_null_sql("weather_locations", "city", "dt"),
    _not_null_sql("rest_countries", "name_common", "dt"),
    _not_null_sql("rest_countries", "alpha_3", where="iso_status != 'unassigned'"),
    _not_null_sql("world_bank_countries", "iso3", "is_aggregate", "dt"),
    _not_null_sql(
        "world_bank_indicators", "indicator_id", "country_wb_code", "year", "dt"
    ),
    _not_null_sql("country_code_crosswalk", "reason"),
    _primary_key_sql("weather_codes", "weather_code"),
    _primary_key_sql("indicator_catalog", "indicator_id"),
    _primary_key_sql("indicator_catalog", "column_name"),
    _primary_key_sql("country_code_crosswalk", "world_bank_iso3"),
    _accepted_values_sql(
        "rest_countries", "iso_status", "official", "user_assigned", "unassigned"
    ),
    _relationships_sql("world_bank_indicators", "indicator_id", "indicator_catalog"),
)

_WEATHER_CHECKS = _report_sql(
    _primary_key_sql("stg_locations", "city"),
    _not_null_sql("stg_locations", "state", "region"),
    _not_null_sql("int_weather_hourly", "city", "observed_at", "observed_date"),
    _primary_key_sql("dim_city", "city"),
    _not_null_sql("fct_weather_daily", "city", "observed_date"),
    _accepted_values_sql(
        "dim_city", "region", "Norte", "Nordeste", "Centro-Oeste", "Sudeste", "Sul"
    ),
    _relationships_sql("int_weather_hourly", "city", "cities"),
    _relationships_sql("fct_weather_daily", "city", "cities"),
    _relationships_sql("int_weather_hourly", "weather_code", "weather_codes"),
    _check(
        "int_weather_hourly",
        "one_row_per_city_hour",
        "",
        "SELECT city, observed_at FROM hourly GROUP BY ALL HAVING count() > 1",
    ),
    _check("int_weather_hourly", "weather_ranges", "", "FROM impossible_readings"),
    _check("fct_weather_daily", "days_complete", "", "FROM newest_day_problems"),
)

_YEARLY_TABLE = "fct_country_indicators_yearly"

_COUNTRY_CHECKS = _report_sql(
    _primary_key_sql("stg_rest_countries", "alpha_3"),
    _not_null_sql("stg_rest_countries", "name_common"),
    _primary_key_sql("stg_world_bank_countries", "iso3"),
    _not_null_sql("stg_world_bank_countries", "name"),
    _not_null_sql("stg_world_bank_indicators", "indicator_id", "country_iso3", "year"),
    _primary_key_sql("int_countries", "country_key"),
    _not_null_sql("int_countries", "match_status", "country_name"),
    _primary_key_sql("dim_country", "country_key"),
    _not_null_sql("dim_country", "country_name"),
    _not_null_sql(_YEARLY_TABLE, "country_key", "year", "indicators_available"),
    _accepted_values_sql(
        "int_countries", "match_status", "ambas", "so_world_bank", "so_rest_countries"
    ),
    _accepted_values_sql(
        "dim_country", "match_status", "ambas", "so_world_bank", "so_rest_countries"
    ),
    _accepted_values_sql(
        "dq_indicator_coverage", "status", "ok", "abaixo_do_minimo", "fora_da_janela"
    ),
    _relationships_sql(_YEARLY_TABLE, "country_key", "countries"),
    _check("int_countries", "countries_matched", "", "FROM unmatched"),
    _check(_YEARLY_TABLE, "one_row_per_country_year", "", "FROM repeated_years"),
    _check(_YEARLY_TABLE, "indicator_ranges", "", "FROM impossible_years"),
    _check(_YEARLY_TABLE, "population_consistent", "", "FROM population_gaps"),
    _check("dq_indicator_coverage", "indicator_coverage", "", "FROM shortfalls"),
)

SOURCE_CHECKS_SQL = _SOURCE_CHECKS

WEATHER_MODEL_CHECKS_SQL = f"WITH {WEATHER_MODEL_CTES} {_WEATHER_CHECKS}"

COUNTRY_MODEL_CHECKS_SQL = f"WITH {COUNTRY_MODELS} {_COUNTRY_CHECKS}"

_MODEL_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {relation}"
    for name, relation in _RELATIONS.items()
)

_DOMAIN_AND_LAYER_COLUMNS = """
    if(regexp_matches(table_name, 'weather|locations|city'), 'weather', 'countries') AS domain,
    CASE WHEN regexp_matches(table_name, '^(dim|fct|dq)_') THEN 3
         WHEN regexp_matches(table_name, '^(stg|int)_') THEN 2 ELSE 1 END AS step"""

GATED_BUILD_SQL = f"""{_MODEL_CTES},
    results AS (
        SELECT *, {_DOMAIN_AND_LAYER_COLUMNS}
        FROM (({_SOURCE_CHECKS}) UNION ALL ({_WEATHER_CHECKS}) UNION ALL ({_COUNTRY_CHECKS}))),
    sizes AS (
        SELECT {_DOMAIN_AND_LAYER_COLUMNS}, sum(row_count)::BIGINT AS size FROM ({_MODEL_ROW_COUNTS})
        WHERE regexp_matches(table_name, '^(int|dim|fct|dq)_') GROUP BY ALL),
    layers AS (
        SELECT domain, step, count(*) AS total, count(*) FILTER (failures > 0) AS failed,
               bool_or(status = 'error' AND (domain = 'weather' OR step = 3)) AS stops
        FROM results GROUP BY domain, step),
    gated AS (
        SELECT *, EXISTS (FROM layers e WHERE e.domain = l.domain AND e.step < l.step AND e.stops)
                   AS skipped
        FROM layers l)
SELECT domain, ['bronze', 'silver', 'gold'][step] AS layer,
       if(skipped, 'skipped', if(stops, 'error', if(failed > 0, 'warn', 'pass'))) AS status,
       if(skipped, 0, total) AS checks_run, if(skipped, 0, failed) AS checks_failed,
       if(skipped, 0, ifnull(size, 0)) AS rows_written
FROM gated LEFT JOIN sizes USING (domain, step)"""

PUBLISHED_MODELS_SQL = f"""{_MODEL_CTES}
SELECT if(regexp_matches(table_name, '^(dim|fct|dq)_'), 'dev_gold', 'dev_silver') AS schema_name,
       table_name, if(starts_with(table_name, 'stg_'), 'view', 'table') AS kind, row_count
FROM ({_MODEL_ROW_COUNTS})"""

_LATEST_LOADS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, max(ingested_at) AS max_ingested_at FROM {name}"
    for name in RAW_TABLE_NAMES
)

SOURCE_FRESHNESS_SQL = f"""
SELECT *, (epoch_us(TIMESTAMP '2026-02-02 12:00:00') - epoch_us(max_ingested_at)) / 1e6
       AS age_seconds,
       if(age_seconds <= 86400, 'pass', if(age_seconds <= 172800, 'warn', 'error')) AS status
FROM ({_LATEST_LOADS})"""

_ROWS_PER_DAY = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, dt, count(*) AS row_count FROM {name} GROUP BY dt"
    for name in RAW_TABLE_NAMES
)

LOAD_VOLUMES_SQL = f"""
SELECT table_name, dt, (dt::DATE - lag(dt::DATE) OVER loads)::INT AS days_since_last, row_count,
       median(row_count) OVER (loads ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows,
       CASE WHEN usual_rows IS NULL THEN 'first'
            WHEN 5 * row_count < 4 * usual_rows THEN 'short'
            WHEN 5 * row_count > 6 * usual_rows THEN 'inflated' ELSE 'ok' END AS status
FROM ({_ROWS_PER_DAY}) WINDOW loads AS (PARTITION BY table_name ORDER BY dt)"""

UNACCEPTED_VALUES_SQL = f"""WITH {WEATHER_MODEL_CTES}
SELECT 'dim_city' AS table_name, 'region' AS column_name, region AS bad_value,
       count(*) AS rows_found
FROM cities WHERE region NOT IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul')
GROUP BY region
UNION ALL
SELECT 'rest_countries', 'iso_status', iso_status, count(*) FROM rest_countries
WHERE iso_status NOT IN ('official', 'user_assigned', 'unassigned') GROUP BY iso_status"""

ORPHAN_VALUES_SQL = f"WITH {WEATHER_MODEL_CTES} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::TEXT AS orphan_value,
               count(*) AS rows_found
        FROM {_RELATIONS.get(table, table)} ANTI JOIN {parent} USING ({column})
        WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column, parent in (
        ("int_weather_hourly", "city", "weather_locations"),
        ("int_weather_hourly", "weather_code", "weather_codes"),
        ("fct_weather_daily", "city", "weather_locations"),
        ("world_bank_indicators", "indicator_id", "indicator_catalog"),
    )
)

RAW_READING_VIOLATIONS = f"""
    SELECT *, city IS NULL OR observed_at IS NULL AS null_key,
           city NOTNULL AND NOT EXISTS (FROM weather_locations l WHERE l.city = w.city)
               AS unknown_city,
           weather_code NOTNULL AND weather_code NOT IN (SELECT weather_code FROM weather_codes)
               AS unknown_code,
           {RAW_OUT_OF_RANGE_PREDICATE} AS out_of_range
    FROM weather_hourly w"""

QUARANTINE_RECONCILIATION_SQL = f"""
WITH screened AS (
        SELECT *, CASE WHEN null_key THEN 'null_key' WHEN unknown_city THEN 'unknown_city'
                       WHEN unknown_code THEN 'unknown_code' WHEN out_of_range THEN 'out_of_range'
                  END AS outcome
        FROM ({RAW_READING_VIOLATIONS})),
    sound AS (FROM screened WHERE outcome IS NULL),
    loaded AS ({deduplicate_sql("sound")})
SELECT *, count(*) AS row_count FROM (
    SELECT dt, outcome FROM screened WHERE outcome IS NOT NULL
    UNION ALL SELECT dt, 'loaded' FROM loaded
    UNION ALL SELECT dt, 'superseded' FROM (FROM sound EXCEPT ALL FROM loaded))
GROUP BY ALL"""
