"""Reference DuckDB SQL that produces the expected results for the weather query tests.

Each statement reads views named after the inputs. They share no logic with the Spark code: they
use window functions for ranking, exact decimal sums, and pairwise joins where that is simplest.
"""

_TIE_BREAK = """latitude DESC NULLS LAST, longitude DESC NULLS LAST, temperature_2m DESC NULLS LAST,
    relative_humidity_2m DESC NULLS LAST, precipitation DESC NULLS LAST,
    wind_speed_10m DESC NULLS LAST, weather_code DESC NULLS LAST, dt DESC"""

_LOCATION_TIE_BREAK = """ingested_at DESC, state DESC NULLS LAST, region DESC NULLS LAST,
    latitude DESC NULLS LAST, longitude DESC NULLS LAST"""

_MEASURE_ALIASES = """temperature_2m AS temperature_c, relative_humidity_2m AS relative_humidity_pct,
    precipitation AS precipitation_mm, wind_speed_10m AS wind_speed_kmh"""


def deduplicate_sql(relation: str) -> str:
    """Return SQL that selects the latest raw row per city and timestamp from ``relation``."""
    return f"""
    SELECT * FROM {relation} WHERE observed_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY observed_at, city
                                   ORDER BY ingested_at DESC, {_TIE_BREAK})"""


def hourly_sql(relation: str) -> str:
    """Return SQL that builds the hourly table from the raw rows in ``relation``."""
    return f"""
    SELECT city, latitude, longitude, observed_at, observed_at::DATE AS observed_date,
           {_MEASURE_ALIASES}, weather_code, description AS weather_description, ingested_at
    FROM ({deduplicate_sql(relation)}) LEFT JOIN weather_codes USING (weather_code)"""


def _rounded_aggregate_sql(aggregate: str, column: str) -> str:
    return f"round({aggregate}({column}::DECIMAL(30, 6)), 1)::DOUBLE"


def _rounded_mean_sql(column: str) -> str:
    total = f"(sum({column}::DECIMAL(30, 6)) * 1000000)::HUGEINT"
    count = f"count({column})"
    return (
        f"sign({total}) * ((abs({total}) + 50000 * {count}) // (100000 * {count})) / 10"
    )


def percentage_sql(numerator: str, denominator: str) -> str:
    """Return SQL for the exact percentage of two counts, rounded half up to one decimal place."""
    return f"((2000 * {numerator} + {denominator}) // (2 * {denominator})) / 10"


def daily_sql(hourly_table: str) -> str:
    """Return SQL that aggregates ``hourly_table`` into the daily table."""
    return f"""
    SELECT city, observed_date, count(*) AS hours_observed,
           {_rounded_aggregate_sql("min", "temperature_c")} AS temperature_min_c,
           {_rounded_aggregate_sql("max", "temperature_c")} AS temperature_max_c,
           {_rounded_mean_sql("temperature_c")} AS temperature_avg_c,
           {_rounded_aggregate_sql("sum", "precipitation_mm")} AS precipitation_total_mm,
           count(*) FILTER (precipitation_mm > 0) AS hours_with_precipitation,
           {_rounded_mean_sql("relative_humidity_pct")} AS humidity_avg_pct,
           {_rounded_aggregate_sql("max", "wind_speed_kmh")} AS wind_speed_max_kmh,
           max(weather_code) AS most_severe_weather_code,
           arg_max_null(weather_description, weather_code) AS most_severe_weather_description
    FROM {hourly_table} GROUP BY ALL"""


RAW_OUT_OF_RANGE_PREDICATE = """coalesce(abs(temperature_2m) > 60 OR relative_humidity_2m > 100
    OR least(relative_humidity_2m, precipitation, wind_speed_10m) < 0, false)"""

WEATHER_MODEL_CTES = f"""
    hourly AS ({hourly_sql("weather_hourly")}),
    daily AS ({daily_sql("hourly")}),
    cities AS (
        SELECT city, state, region, latitude, longitude FROM weather_locations
        QUALIFY 1 = row_number() OVER (PARTITION BY city ORDER BY dt DESC, {_LOCATION_TIE_BREAK})),
    impossible_readings AS (
        FROM hourly WHERE abs(temperature_c) > 60 OR relative_humidity_pct > 100
            OR least(relative_humidity_pct, precipitation_mm, wind_speed_kmh) < 0),
    uneven_days AS (
        SELECT observed_date, 'cidade sem as 24 horas' AS problem, city, hours_observed
        FROM daily WHERE hours_observed != 24),
    newest_day_problems AS (
        FROM uneven_days WHERE observed_date = (SELECT max(observed_date) FROM daily)
        UNION ALL SELECT NULL, 'dia sem dados na gold', NULL, NULL FROM daily HAVING count(*) = 0),
    covered_hours AS (
        SELECT DISTINCT city, date_trunc('hour', observed_at) AS hour FROM weather_hourly
        WHERE city IS NOT NULL AND observed_at IS NOT NULL)"""

STAGED_READINGS_SQL = f"""
SELECT city, latitude, longitude, observed_at, {_MEASURE_ALIASES}, weather_code, ingested_at, dt
FROM weather_hourly"""

HOURLY_READINGS_SQL = hourly_sql("weather_hourly")

DAILY_SUMMARY_SQL = f"WITH {WEATHER_MODEL_CTES} FROM daily"

CITY_DIMENSION_SQL = f"WITH {WEATHER_MODEL_CTES} FROM cities"

OUT_OF_RANGE_READINGS_SQL = f"WITH {WEATHER_MODEL_CTES} FROM impossible_readings"

LATEST_DAY_PROBLEMS_SQL = f"WITH {WEATHER_MODEL_CTES} FROM newest_day_problems"

INCOMPLETE_DAYS_SQL = f"""
WITH {WEATHER_MODEL_CTES},
    calendar AS (SELECT DATE '2025-12-22' + range::INT AS observed_date FROM range(42))
FROM uneven_days SEMI JOIN calendar USING (observed_date)
UNION ALL
SELECT observed_date, 'dia sem dados na gold', NULL, NULL
FROM calendar ANTI JOIN daily USING (observed_date)"""

DAILY_REPORT_SQL = f"""
WITH {WEATHER_MODEL_CTES}
SELECT observed_date, region, city, temperature_max_c, precipitation_total_mm,
       most_severe_weather_description
FROM cities NATURAL JOIN daily
ORDER BY observed_date DESC, region NULLS LAST, city"""

WEEKLY_ROLLUP_SQL = f"""
WITH {WEATHER_MODEL_CTES}
SELECT date_trunc('week', observed_date)::DATE AS week_start,
       CASE grouping(region, state) WHEN 0 THEN 'state' WHEN 1 THEN 'region'
           ELSE 'all' END AS level,
       region, state, count(DISTINCT city) AS cities, count(*) AS city_days,
       count(*) FILTER (hours_with_precipitation > 0) AS rainy_city_days,
       min(temperature_min_c) AS temperature_min_c, max(temperature_max_c) AS temperature_max_c,
       avg(precipitation_total_mm) AS precipitation_avg_mm
FROM cities NATURAL JOIN daily
GROUP BY week_start, ROLLUP (region, state)"""

CITY_HISTORY_SQL = f"""
WITH snapshots AS (
        SELECT *, row(state, region, latitude, longitude) AS place FROM weather_locations
        WHERE city IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY city, dt ORDER BY {_LOCATION_TIE_BREAK})),
    marked AS (
        SELECT *, place IS DISTINCT FROM lag(place) OVER (PARTITION BY city ORDER BY dt) AS moved
        FROM snapshots),
    numbered AS (
        SELECT *, (sum(moved::INT) OVER (PARTITION BY city ORDER BY dt))::INT AS version
        FROM marked)
SELECT city, version, state, region, latitude, longitude, min(dt) AS valid_from,
       lead(min(dt)) OVER (PARTITION BY city ORDER BY version) AS valid_to, max(dt) AS last_seen
FROM numbered GROUP BY city, version, state, region, latitude, longitude"""

DAILY_POINT_IN_TIME_SQL = f"""
WITH {WEATHER_MODEL_CTES}
SELECT d.*, version, state, region FROM daily d LEFT JOIN ({CITY_HISTORY_SQL}) h
    ON h.city = d.city AND observed_date >= valid_from::DATE
        AND (valid_to IS NULL OR observed_date < valid_to::DATE)"""

SPELLS_SQL = f"""
WITH {WEATHER_MODEL_CTES},
    days AS (
        SELECT *, if(hours_with_precipitation > 0, 'wet', 'dry') AS kind,
               observed_date - (row_number() OVER same_kind)::INT AS spell
        FROM daily WHERE city IS NOT NULL AND precipitation_total_mm IS NOT NULL
        WINDOW same_kind AS (PARTITION BY city, kind ORDER BY observed_date))
SELECT city, kind, min(observed_date) AS first_day, max(observed_date) AS last_day,
       count(*) AS days, sum(hours_with_precipitation)::BIGINT AS hours_with_precipitation
FROM days GROUP BY city, kind, spell"""

RESAMPLED_TEMPERATURES_SQL = f"""
WITH {WEATHER_MODEL_CTES},
    usable AS (
        SELECT city, observed_at, temperature_c, lead(temperature_c) OVER onward AS next_c,
               date_diff('hour', observed_at, lead(observed_at) OVER onward) AS hours
        FROM hourly
        WHERE city IS NOT NULL AND abs(temperature_c) <= 60
          AND observed_at = date_trunc('hour', observed_at)
        WINDOW onward AS (PARTITION BY city ORDER BY observed_at))
SELECT city, observed_at, temperature_c, false AS is_filled FROM usable
UNION ALL
SELECT city, observed_at + to_hours(step),
       temperature_c + (next_c - temperature_c) * step / hours, true
FROM usable JOIN range(1, 6) AS steps(step) ON step < hours WHERE hours <= 6"""

MISSING_REQUIRED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{column}' AS null_column, * FROM weather_hourly WHERE {column} IS NULL"
    for column in ("city", "observed_at", "dt")
)

DUPLICATE_CITY_HOURS_SQL = """
FROM (SELECT city, observed_at, count() AS rows_found FROM weather_hourly GROUP BY ALL)
WHERE rows_found > 1"""

LOOKBACK_DRIFT_SQL = f"""
WITH complete AS ({deduplicate_sql("weather_hourly")}),
    first_load AS ({deduplicate_sql("(FROM weather_hourly WHERE ingested_at < '2026-01-25')")}),
    reread AS (FROM weather_hourly
               WHERE dt >= (SELECT coalesce((max(observed_at)::DATE - 3)::TEXT, '')
                            FROM first_load)),
    second_load AS ({deduplicate_sql("reread")}),
    compared AS (
        SELECT c.city, c.observed_at, coalesce(s.ingested_at, f.ingested_at) AS stored,
               c.ingested_at, c.dt
        FROM complete c
        LEFT JOIN first_load f
            ON f.city IS NOT DISTINCT FROM c.city AND f.observed_at = c.observed_at
        LEFT JOIN second_load s
            ON s.city IS NOT DISTINCT FROM c.city AND s.observed_at = c.observed_at)
SELECT city, observed_at, if(stored IS NULL, 'missing', 'stale') AS problem,
       stored AS stored_ingested_at, ingested_at AS newest_ingested_at, dt AS backfill_dt
FROM compared WHERE stored IS DISTINCT FROM ingested_at"""

BACKFILL_WINDOWS_SQL = f"""
WITH drift AS (SELECT backfill_dt::DATE AS day, problem FROM ({LOOKBACK_DRIFT_SQL})),
    starts AS (
        SELECT DISTINCT day AS start_date FROM drift WHERE day - 1 NOT IN (SELECT day FROM drift))
SELECT start_date, max(day) AS end_date,
       count(*) FILTER (problem = 'missing') AS missing_readings,
       count(*) FILTER (problem = 'stale') AS stale_readings
FROM drift ASOF JOIN starts ON day >= start_date GROUP BY start_date"""

MISSPELT_CITIES_SQL = """
WITH unlisted AS (
        SELECT city, count(*) AS rows_found
        FROM weather_hourly ANTI JOIN weather_locations USING (city)
        WHERE city IS NOT NULL GROUP BY city)
SELECT u.city, rows_found, if(count(l.city) = 1, min(l.city), NULL) AS listed_city,
       count(l.city) AS names_alike
FROM unlisted u LEFT JOIN (SELECT DISTINCT city FROM weather_locations) l
    ON strip_accents(lower(trim(l.city))) = nullif(strip_accents(lower(trim(u.city))), '')
GROUP BY u.city, rows_found"""

ARRIVAL_DELAYS_SQL = """
WITH delays AS (
        SELECT min(ingested_at)::DATE - observed_at::DATE AS earliest,
               max(ingested_at)::DATE - observed_at::DATE AS latest
        FROM weather_hourly WHERE city IS NOT NULL AND observed_at IS NOT NULL
        GROUP BY city, observed_at),
    steps AS (SELECT earliest::INT AS delay_days FROM delays UNION SELECT latest::INT FROM delays)
SELECT delay_days,
       (SELECT count(*) FROM delays WHERE earliest = delay_days) AS first_arrivals,
       (SELECT count(*) FROM delays WHERE latest = delay_days) AS last_arrivals,
       (SELECT count(*) FROM delays WHERE latest <= delay_days) / (SELECT count(*) FROM delays)
           AS settled_share
FROM steps"""

REINGESTION_CHANGES_SQL = f"""
WITH loads AS (
        SELECT city, observed_at, ingested_at,
               [temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m,
                weather_code] AS v
        FROM weather_hourly WHERE city IS NOT NULL AND observed_at IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY city, observed_at, ingested_at
                                       ORDER BY {_TIE_BREAK})),
    histories AS (
        SELECT city, observed_at, list(v ORDER BY ingested_at) AS h FROM loads
        GROUP BY ALL HAVING count(*) > 1)
SELECT city, observed_at, len(h) AS versions,
       len([i FOR i IN range(1, len(h)) IF h[i] IS DISTINCT FROM h[i + 1]]) AS changed_versions,
       h[1][1] AS first_temperature_c, h[-1][1] AS last_temperature_c,
       len([c FOR c IN range(1, 6) IF h[-1][c] IS NULL AND list_count([v[c] FOR v IN h]) > 0])::INT
           AS values_lost
FROM histories"""

INCOMPLETE_CITY_DAYS_SQL = f"""
WITH {WEATHER_MODEL_CTES},
    expected AS (
        SELECT city, unnest(generate_series(min(dt)::DATE, max(dt)::DATE, INTERVAL 1 DAY))::DATE
                   AS observed_date
        FROM weather_locations WHERE city IS NOT NULL GROUP BY city)
SELECT e.city, observed_date, count(hour)::INT AS hours_covered,
       if(count(hour) = 0, 'absent', 'incomplete') AS problem
FROM expected e LEFT JOIN covered_hours c ON c.city = e.city AND hour::DATE = observed_date
GROUP BY e.city, observed_date HAVING count(hour) < 24"""

OUTAGES_SQL = f"""
WITH {WEATHER_MODEL_CTES},
    steps AS (
        SELECT *, lead(hour) OVER (PARTITION BY city ORDER BY hour) AS resumed FROM covered_hours)
SELECT city, hour + INTERVAL 1 HOUR AS first_missing_hour,
       resumed - INTERVAL 1 HOUR AS last_missing_hour,
       date_diff('hour', hour, resumed) - 1 AS hours_missing
FROM steps WHERE resumed > hour + INTERVAL 1 HOUR"""

MEASURE_COVERAGE_SQL = f"""
WITH {WEATHER_MODEL_CTES},
    cells AS (
        SELECT region, observed_date,
               unnest(['temperature_c', 'relative_humidity_pct', 'precipitation_mm',
                       'wind_speed_kmh', 'weather_code']) AS measure,
               unnest([temperature_c, relative_humidity_pct, precipitation_mm,
                       wind_speed_kmh, weather_code]) AS value
        FROM hourly LEFT JOIN cities USING (city))
SELECT region, observed_date, measure, count(*) AS readings, count(value) AS with_value,
       count(*) - count(value) AS missing,
       {percentage_sql("count(value)", "count(*)")} AS coverage_pct
FROM cells GROUP BY ALL"""

SITE_GROUPS_SQL = """
WITH RECURSIVE points AS (
        SELECT city, radians(latitude) AS north, radians(longitude) AS east
        FROM (SELECT city, latitude, longitude FROM weather_hourly
              UNION SELECT city, latitude, longitude FROM weather_locations)
        WHERE city IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180),
    links AS (
        SELECT DISTINCT a.city, b.city AS other
        FROM points a JOIN points b ON b.north BETWEEN a.north - 0.0002 AND a.north + 0.0002
        WHERE sin((a.north - b.north) / 2) ** 2
              + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2
              <= sin(1 / (2 * 6371)) ** 2),
    reached AS (
        FROM links
        UNION SELECT r.city, l.other FROM reached r JOIN links l ON l.city = r.other)
SELECT city, min(other) AS site_key, count(*) AS site_size,
       EXISTS (FROM weather_locations l WHERE l.city = reached.city) AS is_listed
FROM reached GROUP BY city"""
