"""Build multiple domains in a single run."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from tierforge.countries.catalog import CoverageWindow
from tierforge.operators.incremental import LoadWindow
from tierforge.plans import countries, weather
from tierforge.plans.layers import BuildResult, Gate
from tierforge.session import run_concurrently
from tierforge.sources import Lake, Sources

DOMAINS = (weather.DOMAIN, countries.DOMAIN)


def build_domains(
    sources: Sources,
    lake: Lake,
    domains: Sequence[str] = DOMAINS,
    load_window: LoadWindow = LoadWindow(),
    coverage_window: CoverageWindow | None = None,
    gates: Mapping[str, Gate] | None = None,
    check_all_days: bool = True,
) -> list[BuildResult]:
    """Build the given domains concurrently, each with its own quality gate, and return the results.

    Domains share no tables, so a failure in one does not stop the others; exceptions are raised
    only after all have finished. By default, coverage is evaluated as of the load window's start
    date, or today if it has none.
    """
    if unknown := sorted(set(domains) - set(DOMAINS)):
        raise ValueError(f"Unknown domains {unknown}; choose among {list(DOMAINS)}")
    if coverage_window is None:
        coverage_window = CoverageWindow(load_window.start or datetime.now(UTC).date())

    def build(domain: str) -> BuildResult:
        gate = (gates or {}).get(domain, Gate())
        if domain == weather.DOMAIN:
            return weather.build_weather(
                sources, lake, load_window, gate, check_all_days
            )
        return countries.build_countries(sources, lake, coverage_window, gate)

    return run_concurrently(
        lake.spark, *(partial(build, name) for name in dict.fromkeys(domains))
    )
