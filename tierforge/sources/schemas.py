"""Input schemas. All columns are nullable, so that data quality checks can detect nulls."""

# The loader appends the ingestion timestamp and partition date (YYYY-MM-DD) to every raw row.
_LOAD_COLUMNS = {"ingested_at": "timestamp_ntz", "dt": "string"}

RAW_TABLES = {
    "weather_hourly": {
        "city": "string",
        "latitude": "double",
        "longitude": "double",
        "observed_at": "timestamp_ntz",
        "temperature_2m": "double",
        "relative_humidity_2m": "double",
        "precipitation": "double",
        "wind_speed_10m": "double",
        "weather_code": "bigint",
        **_LOAD_COLUMNS,
    },
    "weather_locations": {
        "city": "string",
        "state": "string",
        "region": "string",
        "latitude": "double",
        "longitude": "double",
        **_LOAD_COLUMNS,
    },
    "rest_countries": {
        "alpha_3": "string",
        "alpha_2": "string",
        "numeric_code": "string",
        "name_common": "string",
        "name_official": "string",
        "region": "string",
        "subregion": "string",
        "population": "bigint",
        "area_km2": "double",
        "capital": "string",
        "currencies": "array<string>",
        "languages": "array<string>",
        "timezones": "array<string>",
        "un_member": "boolean",
        "sovereign": "boolean",
        "disputed": "boolean",
        "iso_status": "string",
        "latitude": "double",
        "longitude": "double",
        **_LOAD_COLUMNS,
    },
    "world_bank_countries": {
        "iso3": "string",
        "iso2": "string",
        "name": "string",
        "region": "string",
        "income_level": "string",
        "lending_type": "string",
        "capital_city": "string",
        "latitude": "double",
        "longitude": "double",
        "is_aggregate": "boolean",
        **_LOAD_COLUMNS,
    },
    "world_bank_indicators": {
        "indicator_id": "string",
        "indicator_name": "string",
        "country_wb_code": "string",
        "country_iso3": "string",
        "country_name": "string",
        "year": "bigint",
        "value": "double",
        "obs_status": "string",
        **_LOAD_COLUMNS,
    },
}

# Manually maintained lookup tables. The first column of each is its primary key.
LOOKUPS = {
    "weather_codes": {"weather_code": "bigint", "description": "string"},
    "indicator_catalog": {
        "indicator_id": "string",
        "column_name": "string",
        "description": "string",
        "unit": "string",
        "min_coverage_pct": "double",
    },
    "country_code_crosswalk": {
        "world_bank_iso3": "string",
        "rest_countries_alpha_3": "string",
        "reason": "string",
    },
}

INPUTS = {**RAW_TABLES, **LOOKUPS}


def get_schema_ddl(name: str) -> str:
    """Return the declared schema of an input as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in INPUTS[name].items()
    )
