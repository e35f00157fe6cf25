"""Test data builders. All rows are synthetic, and data quality issues are intentional."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierforge.sources import Sources
from tierforge.sources.schemas import INPUTS, RAW_TABLES, get_schema_ddl


def _to_arrow_table(rows: list, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_rows(path: Path, table_name: str, rows: list) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, get_schema_ddl(table_name)), path)


def overwrite_preserving_mtime(path: Path, content: bytes) -> None:
    """Overwrite a file, preserving its access and modification times."""
    original_stat = path.stat()
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def day(number: int) -> date:
    """Return the date of the given day in January 2026."""
    return date(2026, 1, number)


def make_timestamp(number: int, hour: float = 0) -> datetime:
    """Return the timestamp ``hour`` hours after the start of the given day in January 2026."""
    return datetime(2026, 1, number) + timedelta(hours=hour)


def make_reading(city: str | None, observed_at: datetime | None, **changes) -> dict:
    """Build a valid raw reading, partitioned by observation date and ingested the next day."""
    event_ts = observed_at or make_timestamp(1)
    return {
        "city": city,
        "latitude": -10.0,
        "longitude": -50.0,
        "observed_at": observed_at,
        "temperature_2m": 20.0,
        "relative_humidity_2m": 50.0,
        "precipitation": 0.0,
        "wind_speed_10m": 5.0,
        "weather_code": 1,
        "ingested_at": datetime.combine(event_ts.date(), datetime.min.time())
        + timedelta(hours=27),
        "dt": str(event_ts.date()),
        **changes,
    }


def make_day_readings(city: str | None, number: int, **changes) -> list[dict]:
    return [
        make_reading(city, make_timestamp(number, hour), **changes)
        for hour in range(24)
    ]


def _ingestion_metadata(number: int) -> dict:
    return {"ingested_at": make_timestamp(number, 6), "dt": str(day(number))}


def location(city: str | None, number: int = 1, **changes) -> dict:
    defaults = {"state": "AA", "region": "Norte", "latitude": -10.0, "longitude": -50.0}
    return {"city": city, **defaults, **_ingestion_metadata(number), **changes}


def make_rest_country(code: str | None, number: int = 2, **changes) -> dict:
    defaults = {
        "name_common": f"Rest {code}",
        "iso_status": "official",
        "population": 100,
    }
    return {"alpha_3": code, **defaults, **_ingestion_metadata(number), **changes}


def bank_country(code: str | None, number: int = 2, **changes) -> dict:
    return {
        "iso3": code,
        "name": f"Bank {code}",
        "is_aggregate": False,
        **_ingestion_metadata(number),
        **changes,
    }


def make_indicator(code, indicator_id, year, value, number: int = 2) -> dict:
    country = {"country_iso3": code, "country_wb_code": code}
    return {
        "indicator_id": indicator_id,
        **country,
        "year": year,
        "value": value,
        **_ingestion_metadata(number),
    }


def make_valid_inputs() -> dict[str, list]:
    """Build a minimal set of inputs that passes all data quality checks."""
    return {
        "weather_hourly": [
            row for city in "AB" for n in (1, 2) for row in make_day_readings(city, n)
        ],
        "weather_locations": [location("A"), location("B", region="Sul")],
        "weather_codes": [(1, "Fair"), (65, "Wet"), (80, "Wild")],
        "rest_countries": [make_rest_country("AAA"), make_rest_country("NEW")],
        "world_bank_countries": [bank_country("AAA"), bank_country("OLD")],
        "world_bank_indicators": [
            make_indicator(code, name, 2022, 100.0)
            for code in ("AAA", "OLD")
            for name in ("GDP", "POP")
        ],
        "country_code_crosswalk": [("OLD", "NEW", "renamed")],
        "indicator_catalog": [
            ("POP", "population", "People", "persons", 99.0),
            ("GDP", "gdp_usd", "Output", "dollars", 90.0),
            ("CPI", "inflation_pct", None, None, 0.0),
            ("AGE", "life_expectancy_years", None, None, None),
            ("POOR", "poverty_pct", None, None, 0.0),
        ],
    }


def make_sources(spark: SparkSession, **overrides: list) -> Sources:
    """Build ``Sources`` from the valid inputs, replacing the tables given in ``overrides``."""
    tables = {**make_valid_inputs(), **overrides}
    return Sources(
        spark,
        names={
            n: create_df(spark, get_schema_ddl(n), rows) for n, rows in tables.items()
        },
    )


def write_inputs(folder: Path, **overrides: list) -> str:
    """Write the same tables as ``make_sources`` to Parquet files in ``folder``."""
    for name, rows in {**make_valid_inputs(), **overrides}.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def _copy_tables(source: str, target: Path, transform) -> str:
    for name in INPUTS:
        table = pq.read_table(f"{source}/{name}.parquet")
        output_table = transform(table) if name in RAW_TABLES else table
        pq.write_table(output_table, target / f"{name}.parquet", row_group_size=30_000)
    return str(target)


def write_empty_copy(source: str, target: Path) -> str:
    """Copy a dataset, emptying the raw tables and leaving the lookup tables unchanged."""
    return _copy_tables(source, target, lambda table: table.slice(0, 0))


def write_dirty_copy(
    source: str, target: Path, seed: int = 7, null_rate: float = 0.03
) -> str:
    """Copy a dataset, shuffling raw tables and adding duplicate rows, duplicate keys and nulls."""
    rng = np.random.default_rng(seed)

    def corrupt_table(table: pa.Table) -> pa.Table:
        dup_indices = rng.integers(len(table), size=len(table) // 10)
        table = table.take(
            rng.permutation(np.concatenate([np.arange(len(table)), dup_indices]))
        )
        for index, name in enumerate(table.column_names):
            if name not in ("ingested_at", "dt"):
                null_mask = rng.random(len(table)) < null_rate
                masked_col = pc.if_else(
                    null_mask, pa.scalar(None, table[name].type), table[name]
                )
                table = table.set_column(index, name, masked_col)
        return table

    return _copy_tables(source, target, corrupt_table)
