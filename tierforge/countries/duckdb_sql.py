"""DuckDB reference SQL that produces the expected results for the country query tests.

Each statement reads views named after the input tables. The statements share no logic with the
Spark code, and use cross joins where that is simplest.
"""

from tierforge.weather.duckdb_sql import percentage_sql

INDICATOR_COLUMNS = (
    "gdp_usd",
    "inflation_pct",
    "life_expectancy_years",
    "population",
    "poverty_pct",
)

_LISTS_AS_TEXT = ", ".join(
    f"if({name} IS NULL, NULL, coalesce(list_aggregate({name}, 'string_agg', ','), '')) AS {name}"
    for name in ("currencies", "languages", "timezones")
)


def country_models_sql(
    snapshot_rank: int = 1,
    catalog_table: str = "indicator_catalog",
    columns: tuple = INDICATOR_COLUMNS,
) -> str:
    """Build the model CTEs over each raw table's snapshot at ``snapshot_rank`` (1 = latest)."""
    snapshot_filter = f"QUALIFY dense_rank() OVER (ORDER BY dt DESC) = {snapshot_rank}"
    pivot_exprs = ", ".join(
        f"""(SELECT value FROM published p WHERE p.country_iso3 = g.world_bank_iso3
             AND p.year = g.year AND column_name = '{name}') AS {name}"""
        for name in columns
    )
    return rf"""
    rest AS (FROM (FROM rest_countries {snapshot_filter}) WHERE alpha_3 IS NOT NULL),
    bank AS (FROM (FROM world_bank_countries {snapshot_filter}) WHERE is_aggregate = false),
    bank_codes AS (SELECT DISTINCT iso3 FROM bank WHERE iso3 IS NOT NULL),
    staged AS (
        SELECT * REPLACE (year::INT AS year) FROM (FROM world_bank_indicators {snapshot_filter})
        WHERE country_iso3 IN (FROM bank_codes)),
    published AS (
        SELECT country_iso3, indicator_id, column_name, year, max(value) AS value
        FROM staged JOIN {catalog_table} USING (indicator_id)
        WHERE year IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
    rules AS (
        SELECT world_bank_iso3 AS iso3, reason, true AS ruled,
               nullif(regexp_replace(rest_countries_alpha_3, '^\s+|\s+$', '', 'g'), '') AS target
        FROM country_code_crosswalk),
    seekers AS (SELECT *, if(ruled, target, iso3) AS sought FROM bank LEFT JOIN rules USING (iso3)),
    pairs AS (SELECT b, r FROM seekers b FULL JOIN rest r ON b.sought = r.alpha_3),
    countries AS (
        SELECT ifnull(r.alpha_3, b.iso3) AS country_key, r.alpha_3 AS rest_countries_alpha_3,
               b.iso3 AS world_bank_iso3,
               if(b.iso3 IS NULL, 'so_rest_countries',
                  if(r.alpha_3 IS NULL, 'so_world_bank', 'ambas')) AS match_status,
               b.ruled IS TRUE AS has_crosswalk_rule, b.reason AS crosswalk_reason,
               ifnull(r.name_common, b.name) AS country_name, r.name_official,
               ifnull(r.alpha_2, b.iso2) AS alpha_2, r.numeric_code, r.region, r.subregion,
               b.region AS world_bank_region, b.income_level, b.lending_type,
               r.population AS population_current, r.area_km2,
               ifnull(r.capital, b.capital_city) AS capital, r.currencies, r.languages, r.timezones,
               r.un_member, r.sovereign, ifnull(r.latitude, b.latitude) AS latitude,
               ifnull(r.longitude, b.longitude) AS longitude
        FROM pairs),
    cells AS (
        SELECT country_key, year, {pivot_exprs}
        FROM (SELECT country_key, world_bank_iso3,
                     unnest((SELECT list(DISTINCT year) FROM staged)) AS year
              FROM countries WHERE match_status != 'so_rest_countries') g),
    yearly AS (
        SELECT *, if(population != 0, gdp_usd / population, NULL) AS gdp_per_capita_usd,
               list_count([{", ".join(columns)}])::INT AS indicators_available,
               {len(columns)} AS indicators_expected
        FROM cells)"""


def coverage_sql(first_year: int, last_year: int) -> str:
    return f"""
    SELECT indicator_id, column_name, description, year, count(*) AS countries_expected,
           count(value) AS countries_with_value, count(*) - count(value) AS countries_missing,
           {percentage_sql("count(value)", "count(*)")} AS coverage_pct, min_coverage_pct,
           year >= {first_year} AND year <= {last_year} AS in_reference_window,
           if(in_reference_window IS FALSE, 'fora_da_janela',
              if(coverage_pct < min_coverage_pct, 'abaixo_do_minimo', 'ok')) AS status
    FROM (SELECT year, unnest({list(INDICATOR_COLUMNS)}) AS column_name,
                 unnest([{", ".join(INDICATOR_COLUMNS)}]) AS value FROM yearly)
    JOIN indicator_catalog USING (column_name)
    GROUP BY indicator_id, column_name, description, year, min_coverage_pct"""


COUNTRY_MODELS = f"""{country_models_sql()},
    coverage AS ({coverage_sql(2020, 2024)}),
    shortfalls AS (
        SELECT indicator_id, year, coverage_pct, min_coverage_pct, countries_missing
        FROM coverage WHERE in_reference_window AND coverage_pct < min_coverage_pct),
    unmatched AS (
        SELECT iso3 AS world_bank_iso3, name AS country_name
        FROM bank ANTI JOIN rules USING (iso3) ANTI JOIN rest ON iso3 = alpha_3
        WHERE iso3 IS NOT NULL),
    repeated_years AS (
        FROM (SELECT country_key, year, count() AS rows_found FROM yearly GROUP BY ALL)
        WHERE rows_found > 1),
    impossible_years AS (
        SELECT country_key, year, gdp_usd, population, life_expectancy_years, poverty_pct,
               inflation_pct
        FROM yearly
        WHERE least(gdp_usd, population) <= 0 OR greatest(life_expectancy_years, poverty_pct) > 100
           OR life_expectancy_years < 10 OR poverty_pct < 0 OR inflation_pct < -100),
    population_gaps AS (
        SELECT country_key, country_name, population_current AS population_rest_countries,
               figure.population AS population_world_bank, figure.year AS world_bank_year
        FROM countries NATURAL JOIN (
            SELECT country_key, max(struct_pack(year, population)) AS figure FROM yearly
            WHERE population IS NOT NULL GROUP BY ALL)
        WHERE population_current > 0 AND figure.population >= 0
          AND 4 * abs(population_current - figure.population) > figure.population)"""

_WITH = f"WITH {COUNTRY_MODELS}"

STAGED_REST_SQL = (
    f"{_WITH} SELECT * EXCLUDE (ingested_at, dt) REPLACE ({_LISTS_AS_TEXT}) FROM rest"
)

STAGED_BANK_SQL = f"{_WITH} SELECT * EXCLUDE (is_aggregate, ingested_at, dt) FROM bank"

STAGED_INDICATORS_SQL = f"{_WITH} SELECT * EXCLUDE (country_wb_code, dt) FROM staged"

RECONCILED_COUNTRIES_SQL = f"{_WITH} SELECT * REPLACE ({_LISTS_AS_TEXT}) FROM countries"

COUNTRY_DIMENSION_SQL = f"""{_WITH}
SELECT * EXCLUDE (rest_countries_alpha_3, world_bank_iso3, has_crosswalk_rule, crosswalk_reason,
                  lending_type, match_status) REPLACE ({_LISTS_AS_TEXT}),
       match_status, rest_countries_alpha_3 NOTNULL AS in_rest_countries,
       world_bank_iso3 NOTNULL AS in_world_bank
FROM countries"""

LIST_BRIDGE_SQL = f"""{_WITH},
    lists AS (
        SELECT country_key, unnest(['currencies', 'languages', 'timezones']) AS list_name,
               unnest([currencies, languages, timezones]) AS members
        FROM countries)
SELECT country_key, list_name, member, min(list_position(members, member)) AS position,
       1 / count(*) OVER (PARTITION BY country_key, list_name) AS weight
FROM (SELECT *, unnest(members) AS member FROM lists)
WHERE member IS NOT NULL GROUP BY country_key, list_name, member"""

YEARLY_INDICATORS_SQL = f"{_WITH} FROM yearly"

INDICATOR_COVERAGE_SQL = f"{_WITH} FROM coverage"

COVERAGE_SHORTFALLS_SQL = f"{_WITH} FROM shortfalls"

UNMATCHED_COUNTRIES_SQL = f"{_WITH} FROM unmatched"

REPEATED_COUNTRY_YEARS_SQL = f"{_WITH} FROM repeated_years"

IMPOSSIBLE_INDICATORS_SQL = f"{_WITH} FROM impossible_years"

POPULATION_MISMATCHES_SQL = f"{_WITH} FROM population_gaps"

COVERAGE_REPORT_SQL = f"""{_WITH}
SELECT indicator_id, year, coverage_pct, min_coverage_pct, countries_missing, status
FROM ({coverage_sql(2016, 2025)}) ORDER BY 1, 2 NULLS LAST"""

MISSING_COUNTRY_CODES_SQL = """
SELECT dt, ingested_at, name_common, alpha_2, numeric_code, iso_status
FROM rest_countries WHERE alpha_3 IS NULL AND iso_status NOT IN ('unassigned')"""

REPEATED_CODES_SQL = f"""{_WITH}
SELECT *, count(*) AS rows_found FROM (
    SELECT 'stg_rest_countries' AS table_name, 'alpha_3' AS column_name, alpha_3 AS key_value
    FROM rest
    UNION ALL SELECT 'stg_world_bank_countries', 'iso3', iso3 FROM bank
    UNION ALL SELECT 'int_countries', 'country_key', country_key FROM countries)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING rows_found > 1"""

LATEST_VALUES_SQL = f"""{_WITH}
SELECT country_iso3, indicator_id, max(p.year) AS year, arg_max(p.value, p.year) AS value,
       count(*) AS years_with_value
FROM published p GROUP BY ALL"""

CONTINUOUS_SERIES_SQL = f"""{_WITH},
    calendar AS (
        SELECT country_iso3, indicator_id,
               unnest(generate_series(min(year), max(year)))::INT AS year
        FROM published GROUP BY country_iso3, indicator_id)
SELECT c.*,
       if(a.year = c.year, a.value,
          a.value + (b.value - a.value) * (c.year - a.year) / (b.year - a.year)) AS value,
       a.year != c.year AS is_filled
FROM calendar c
ASOF JOIN published a
    ON a.country_iso3 = c.country_iso3 AND a.indicator_id = c.indicator_id AND a.year <= c.year
ASOF JOIN published b
    ON b.country_iso3 = c.country_iso3 AND b.indicator_id = c.indicator_id AND b.year >= c.year"""

TREND_NOWCAST_SQL = f"""{_WITH},
    recent AS (
        SELECT *, max(year) OVER series AS last_year FROM published
        WINDOW series AS (PARTITION BY country_iso3, indicator_id ORDER BY year DESC)
        QUALIFY row_number() OVER series <= 5),
    lines AS (
        SELECT country_iso3, indicator_id, last_year, count(*)::INT AS points_used,
               regr_intercept(value, year - last_year) AS level,
               regr_slope(value, year - last_year) AS slope
        FROM recent GROUP BY ALL HAVING count(*) >= 3)
SELECT country_iso3, indicator_id, year::INT AS year, last_year, points_used,
       level + slope * (year - last_year) AS estimate
FROM lines JOIN range(1000, 2027) AS years(year) ON year > last_year"""

MISSING_CELLS_SQL = f"""{_WITH},
    wanted AS (
        SELECT iso3 AS country_iso3, indicator_id, unnest([2020, 2021, 2022, 2023, 2024]) AS year
        FROM (SELECT iso3,
                     unnest((SELECT list(indicator_id) FROM indicator_catalog)) AS indicator_id
              FROM bank_codes))
SELECT w.*,
       if(EXISTS (FROM staged s WHERE s.country_iso3 = w.country_iso3
                  AND s.indicator_id = w.indicator_id AND s.year = w.year),
          'null_value', 'no_row') AS reason,
       (SELECT max(p.year) FROM published p WHERE p.country_iso3 = w.country_iso3
        AND p.indicator_id = w.indicator_id AND p.year < w.year) AS last_year_with_value
FROM wanted w ANTI JOIN published USING (country_iso3, indicator_id, year)"""

GROUP_TOTALS_SQL = f"""{_WITH},
    classes AS (
        SELECT DISTINCT ON (iso3) iso3, region AS world_bank_region, income_level FROM bank
        ORDER BY ingested_at DESC, region DESC NULLS LAST, income_level DESC NULLS LAST),
    figures AS (
        SELECT country_iso3 AS iso3, year,
               max(value) FILTER (column_name = 'population') AS people,
               max(value) FILTER (column_name = 'gdp_usd' AND value > 0) AS gdp,
               max(value) FILTER (column_name = 'life_expectancy_years'
                                  AND value BETWEEN 10 AND 100) AS life,
               max(value) FILTER (column_name = 'poverty_pct' AND value BETWEEN 0 AND 100) AS poor
        FROM published GROUP BY ALL)
SELECT world_bank_region, income_level, year, count(*) AS countries, sum(people) AS population,
       sum(gdp) / sum(people) FILTER (gdp NOTNULL) AS gdp_per_capita_usd,
       sum(life * people) / sum(people) FILTER (life NOTNULL) AS life_expectancy_years,
       sum(poor * people) / sum(people) FILTER (poor NOTNULL) AS poverty_pct
FROM figures JOIN classes USING (iso3) WHERE people > 0 GROUP BY ALL"""


def _snapshot_pairs_sql(table: str) -> str:
    return f"""
    SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt FROM (SELECT DISTINCT dt FROM {table})
    QUALIFY previous_dt IS NOT NULL"""


INDICATOR_REVISIONS_SQL = f"""
WITH steps AS ({_snapshot_pairs_sql("world_bank_indicators")}),
    cells AS (
        SELECT dt AS day, indicator_id, country_wb_code, year::INT AS year, max(value) AS value
        FROM world_bank_indicators
        WHERE indicator_id NOTNULL AND country_wb_code NOTNULL AND year NOTNULL GROUP BY ALL),
    earlier AS (FROM steps JOIN cells ON day = previous_dt),
    later AS (FROM steps JOIN cells ON day = dt)
SELECT dt, previous_dt, indicator_id, country_wb_code, year,
       earlier.value AS old_value, later.value AS new_value,
       if(old_value ISNULL, 'published', if(new_value ISNULL, 'withdrawn', 'revised')) AS change
FROM earlier FULL JOIN later USING (dt, previous_dt, indicator_id, country_wb_code, year)
WHERE old_value IS DISTINCT FROM new_value"""

COVERAGE_HISTORY_SQL = f"""
WITH members AS (
        SELECT DISTINCT s.dt, iso3 AS country_iso3
        FROM (SELECT dt, (SELECT max(b.dt) FROM world_bank_countries b WHERE b.dt <= i.dt) AS listed
              FROM (SELECT DISTINCT dt FROM world_bank_indicators) i) s
        JOIN world_bank_countries b ON b.dt = s.listed
        WHERE iso3 NOTNULL AND NOT is_aggregate),
    kept AS (
        SELECT *, unnest((SELECT list(indicator_id) FROM indicator_catalog)) AS wanted
        FROM world_bank_indicators SEMI JOIN members USING (dt, country_iso3)),
    counted AS (
        SELECT dt, wanted AS indicator_id, year::INT AS year,
               (SELECT count(*) FROM members m WHERE m.dt = kept.dt) AS countries_expected,
               count(DISTINCT country_iso3) FILTER (value NOTNULL AND kept.indicator_id = wanted)
                   AS countries_with_value
        FROM kept WHERE year NOTNULL GROUP BY dt, wanted, year)
SELECT *, {percentage_sql("countries_with_value", "countries_expected")} AS coverage_pct,
       countries_with_value - lag(countries_with_value)
           OVER (PARTITION BY indicator_id, year ORDER BY dt) AS countries_gained
FROM counted"""

_TRACKED_COLUMNS = """alpha_2 numeric_code name_common name_official region subregion population area_km2
    capital currencies languages timezones un_member sovereign disputed iso_status latitude
    longitude""".split()

REGISTRY_CHANGES_SQL = f"""
WITH steps AS ({_snapshot_pairs_sql("rest_countries")}),
    sets AS (
        SELECT dt AS day, alpha_3,
               {", ".join(f"list_sort(list(DISTINCT {name})) AS {name}" for name in _TRACKED_COLUMNS)}
        FROM rest_countries WHERE alpha_3 NOTNULL GROUP BY ALL),
    compared AS (
        SELECT dt, previous_dt, alpha_3,
               if(a.day ISNULL, 'added', if(b.day ISNULL, 'removed', 'changed')) AS change,
               concat_ws(',', {
                   ", ".join(f"if(a.{n} IS DISTINCT FROM b.{n}, '{n}', NULL)" for n in _TRACKED_COLUMNS)
               }) AS differing
        FROM (FROM steps JOIN sets ON day = previous_dt) a
        FULL JOIN (FROM steps JOIN sets ON day = dt) b USING (dt, previous_dt, alpha_3))
SELECT * EXCLUDE (differing), if(change = 'changed', differing, NULL) AS changed_columns
FROM compared WHERE differing != ''"""

ATTRIBUTE_CONFLICTS_SQL = f"""{_WITH}
SELECT DISTINCT *, lower(trim(rest_value, ' ')) = lower(trim(bank_value, ' ')) AS is_cosmetic
FROM (SELECT b.iso3 AS world_bank_iso3, r.alpha_3 AS rest_countries_alpha_3,
             unnest(['name', 'alpha_2', 'capital']) AS attribute,
             unnest([r.name_common, r.alpha_2, r.capital]) AS rest_value,
             unnest([b.name, b.iso2, b.capital_city]) AS bank_value
      FROM pairs)
WHERE rest_value != bank_value"""

RULE_OUTCOMES_SQL = f"""{_WITH}
SELECT iso3 AS world_bank_iso3, target,
       CASE WHEN iso3 NOT IN (FROM bank_codes) THEN 'unused'
            WHEN target IS NULL THEN 'no_equivalent'
            WHEN target NOT IN (SELECT alpha_3 FROM rest) THEN 'dangling'
            WHEN EXISTS (FROM seekers s WHERE s.sought = rules.target AND s.iso3 != rules.iso3)
                THEN 'collision'
            WHEN target = iso3 THEN 'redundant'
            ELSE 'remap' END AS outcome
FROM rules"""

# DuckDB computes edit distance over bytes, so first map each distinct character to a single byte.
RULE_CANDIDATES_SQL = f"""{_WITH},
    open_rows AS (
        SELECT b.iso3, r.alpha_3, ifnull(b.iso2, r.alpha_2) AS short_code,
               nullif(lower(trim(split_part(ifnull(b.name, r.name_common), ',', 1), ' ')), '')
                   AS name
        FROM pairs WHERE (b.iso3 ISNULL) != (r.alpha_3 ISNULL) AND b.ruled ISNULL),
    alphabet AS (
        SELECT string_agg(letter, '' ORDER BY n) AS letters,
               string_agg(chr(n::INT), '' ORDER BY n) AS bytes
        FROM (SELECT letter, row_number() OVER (ORDER BY letter) AS n
              FROM (SELECT DISTINCT unnest(string_split(name, '')) AS letter FROM open_rows))),
    coded AS (
        SELECT * REPLACE (translate(name, (SELECT letters FROM alphabet),
                                    (SELECT bytes FROM alphabet)) AS name)
        FROM open_rows)
SELECT b.iso3 AS world_bank_iso3, r.alpha_3 AS rest_countries_alpha_3,
       min(levenshtein(b.name, r.name))::INT AS name_distance,
       bool_or(b.short_code = r.short_code) IS TRUE AS same_short_code
FROM coded b JOIN coded r ON b.iso3 NOTNULL AND r.alpha_3 NOTNULL
GROUP BY ALL HAVING name_distance <= 2 OR same_short_code"""

CODE_FAMILIES_SQL = f"""WITH RECURSIVE {COUNTRY_MODELS},
    codes AS (
        SELECT alpha_3 AS code FROM rest_countries WHERE alpha_3 NOTNULL
        UNION SELECT iso3 FROM world_bank_countries WHERE iso3 NOTNULL AND NOT is_aggregate),
    live_rules AS (FROM rules WHERE iso3 IN (FROM codes) AND target IN (FROM codes)),
    numbered AS (
        SELECT DISTINCT alpha_3, numeric_code FROM rest_countries
        WHERE alpha_3 NOTNULL AND numeric_code != ''),
    links AS (
        SELECT code, code AS other FROM codes
        UNION ALL SELECT iso3, target FROM live_rules
        UNION ALL SELECT target, iso3 FROM live_rules
        UNION ALL SELECT a.alpha_3, b.alpha_3 FROM numbered a JOIN numbered b USING (numeric_code)),
    reached AS (
        FROM links
        UNION SELECT r.code, l.other FROM reached r JOIN links l ON l.code = r.other)
SELECT code, min(other) AS family_key, count(DISTINCT other) AS family_size FROM reached
GROUP BY code"""
