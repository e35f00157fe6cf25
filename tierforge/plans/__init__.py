"""Batch jobs that read from ``Sources``, write to a ``Lake``, and are safe to rerun."""

from tierforge.plans.audit import StoredLake
from tierforge.plans.countries import add_indicator, build_countries, refresh_countries
from tierforge.plans.domains import build_domains
from tierforge.plans.layers import BuildResult, Gate, build_summary, check_history
from tierforge.plans.lookups import load_lookups
from tierforge.plans.monitoring import check_freshness
from tierforge.plans.publish import publish_lake
from tierforge.plans.quarantine import load_with_quarantine
from tierforge.plans.repair import relabel_weather, repair_weather
from tierforge.plans.weather import (
    build_weather,
    catch_up_daily,
    refresh_weather,
    run_weather_days,
)

__all__ = [
    "BuildResult",
    "Gate",
    "StoredLake",
    "add_indicator",
    "build_countries",
    "build_domains",
    "build_summary",
    "build_weather",
    "catch_up_daily",
    "check_freshness",
    "check_history",
    "load_lookups",
    "load_with_quarantine",
    "publish_lake",
    "refresh_countries",
    "refresh_weather",
    "relabel_weather",
    "repair_weather",
    "run_weather_days",
]
