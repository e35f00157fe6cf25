"""Catalog descriptions for published tables and their less obvious columns."""

from tierforge.sources.catalog import TableDescription

_COORDINATE_DESCRIPTIONS = {
    "latitude": "Degrees north of the equator.",
    "longitude": "Degrees east of Greenwich.",
}
_READING_DESCRIPTIONS = {
    **_COORDINATE_DESCRIPTIONS,
    "observed_at": "When the weather was observed, in UTC.",
    "temperature_c": "Air temperature two metres above the ground, in degrees Celsius (°C).",
    "relative_humidity_pct": "Relative humidity, in percent (%).",
    "precipitation_mm": "Precipitation during the hour, in millimetres (mm).",
    "wind_speed_kmh": "Wind speed ten metres above the ground, in kilometres per hour (km/h).",
    "weather_code": "The condition, as a key of weather_codes. A greater code is more severe.",
    "ingested_at": "When the row was loaded, in UTC.",
}
_COUNTRY_DESCRIPTIONS = {
    **_COORDINATE_DESCRIPTIONS,
    "country_key": "The rest registry's code, or the bank's where only the bank lists the country.",
    "match_status": "Which registries list it: ambas (both), so_world_bank or so_rest_countries.",
    "region": "The region according to the rest registry.",
    "world_bank_region": "The region according to the bank, which draws them differently.",
    "population_current": "Inhabitants according to the newest snapshot of the rest registry.",
}

DESCRIPTIONS = {
    "stg_weather_hourly": TableDescription(
        "Every raw weather row, repeats included, with units in the column names.",
        {
            **_READING_DESCRIPTIONS,
            "dt": "The day under which the row is filed; it may be later than observed.",
        },
    ),
    "stg_locations": TableDescription(
        "Each city as the newest snapshot that lists it has it.",
        _COORDINATE_DESCRIPTIONS,
    ),
    "weather_codes": TableDescription(
        "Hand-kept labels of the weather conditions.",
        {"weather_code": "The condition's number. A greater one is more severe."},
    ),
    "int_weather_hourly": TableDescription(
        "One reading per city and observation time: the one that was loaded last.",
        {
            **_READING_DESCRIPTIONS,
            "observed_date": "The UTC day of observed_at.",
            "weather_description": "The label of weather_code; null if the lookup lacks the code.",
            "key_bucket": "For storage only: the folder of the day in which the city's rows lie.",
        },
    ),
    "dim_city": TableDescription(
        "Every city ever monitored, also those that left the feed.",
        _COORDINATE_DESCRIPTIONS,
    ),
    "fct_weather_daily": TableDescription(
        "The weather per city and UTC day. Measures skip nulls and are rounded to one place.",
        {
            "hours_observed": "The day's readings, with or without values. A whole day has 24.",
            "precipitation_total_mm": "The day's precipitation in millimetres; null if ungauged.",
            "hours_with_precipitation": "The readings with more than 0 mm.",
            "most_severe_weather_code": "The greatest weather code among the day's readings.",
            "most_severe_weather_description": "That code's label; null if the lookup lacks it.",
        },
    ),
    "stg_rest_countries": TableDescription(
        "The newest snapshot of the rest registry, without territories that have no code.",
        _COORDINATE_DESCRIPTIONS,
    ),
    "stg_world_bank_countries": TableDescription(
        "The newest snapshot of the bank registry, without its groups of countries.",
        _COORDINATE_DESCRIPTIONS,
    ),
    "stg_world_bank_indicators": TableDescription(
        "The newest snapshot of the indicators, for countries only, a row per indicator and year.",
        {
            "value": "In the unit that indicator_catalog gives; null if it is not published."
        },
    ),
    "indicator_catalog": TableDescription(
        "The hand-kept list of modelled indicators. Each row becomes a column of the yearly table.",
        {
            "min_coverage_pct": "The percentage of countries that need a value in a graded year."
        },
    ),
    "country_code_crosswalk": TableDescription(
        "Hand-kept exceptions for countries that the two registries list under different codes.",
        {
            "rest_countries_alpha_3": "The code to match instead; blank if there is no equivalent."
        },
    ),
    "int_countries": TableDescription(
        "Both registries matched by code, losing no country and preferring the rest one's values.",
        {
            **_COUNTRY_DESCRIPTIONS,
            "has_crosswalk_rule": "Whether a hand-kept exception decided the match.",
        },
    ),
    "dim_country": TableDescription(
        "Every country and territory of either registry.", _COUNTRY_DESCRIPTIONS
    ),
    "fct_country_indicators_yearly": TableDescription(
        "Every bank country in every reported year, a column per indicator, null if unpublished.",
        {
            "gdp_per_capita_usd": "gdp_usd divided by population; null if that cannot be done.",
            "indicators_available": "How many of the catalog's indicators have a value here.",
            "indicators_expected": "How many indicators the catalog has.",
        },
    ),
    "dq_indicator_coverage": TableDescription(
        "Per indicator and year, how many countries have a value, and whether that is enough.",
        {
            "in_reference_window": "Whether the year is recent, yet old enough to be published.",
            "status": "ok, abaixo_do_minimo (below the minimum) or fora_da_janela (not graded).",
        },
    ),
}
