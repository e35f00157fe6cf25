"""The command line. It exits with 1 if a check fails, and with 2 if it refuses its input."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tierforge import plans, streaming
from tierforge.countries import queries as country_queries
from tierforge.countries.catalog import CoverageWindow
from tierforge.learning import queries as learning_queries
from tierforge.operators.incremental import LoadWindow
from tierforge.plans import countries, quarantine, weather
from tierforge.plans import queries as plan_queries
from tierforge.plans.domains import DOMAINS
from tierforge.plans.layers import tally_table
from tierforge.quality.freshness import FreshnessLimits
from tierforge.session import create_local_session, create_session
from tierforge.sources import Lake, Sources
from tierforge.sources.days import DayRange
from tierforge.sources.lake import BRONZE, GOLD, SILVER
from tierforge.weather import queries as weather_queries

_STREAMS = {
    "hourly": streaming.update_hourly,
    "daily": streaming.update_daily,
    "cities": streaming.update_cities,
    "indicators": streaming.keep_newest_indicators,
    "faults": streaming.count_faults,
    "activity": streaming.track_city_activity,
}
_QUERIES = {
    name: function
    for module in (weather_queries, country_queries, plan_queries, learning_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
_TABLES = (
    *weather.TABLES,
    *countries.TABLES,
    *streaming.TABLES,
    quarantine.SCREENED_HOURLY,
    quarantine.QUARANTINE,
    *map(tally_table, ["weather_hourly", "int_weather_hourly"]),
)
_MAX_DISPLAY_ROWS = 100


def _create_spark_session(args: argparse.Namespace) -> SparkSession:
    settings = dict(args.conf)
    return (
        create_local_session(args.local, settings)
        if args.local
        else create_session(settings)
    )


def _create_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    return Sources(spark, args.sources, dict(args.source))


def _create_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.target, dict(args.layer), args.buckets)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _get_coverage_window(args: argparse.Namespace) -> CoverageWindow | None:
    return args.run_date and CoverageWindow(
        args.run_date, args.lag_years, args.span_years
    )


def _open_stored_lake(
    spark: SparkSession, args: argparse.Namespace
) -> plans.StoredLake:
    return plans.StoredLake(
        _create_lake(spark, args),
        args.start_date,
        args.end_date,
        _get_coverage_window(args),
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build and check the silver and gold tables."""
    sources = _create_sources(spark, args)
    lake = _create_lake(spark, args)
    run_date = args.run_date or args.start_date or datetime.now(UTC).date()
    relaxed = [name.split(".") for name in args.warn_only]
    modes = args.full_refresh, args.catch_up, args.repair
    results = plans.build_domains(
        sources,
        lake,
        args.domain or DOMAINS,
        LoadWindow(args.start_date, args.end_date, args.lookback_days, *modes),
        CoverageWindow(run_date, args.lag_years, args.span_years),
        {
            name: plans.Gate(
                not args.keep_going, [layer for of, layer in relaxed if of == name]
            )
            for name in DOMAINS
        },
        check_all_days=not args.check_changed_days,
    )
    for result in results:
        print(result.describe())
    accepted = [
        result.domain for result in results if result.succeeded or args.keep_going
    ]
    if args.publish is not None:
        for entry in plans.publish_lake(sources, lake, args.publish, accepted):
            print(f"published {entry.kind} {entry.schema_name}.{entry.table_name}")
    return all(result.succeeded for result in results)


def _freshness(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Grade how long ago each raw table was last loaded."""
    limits = FreshnessLimits(
        timedelta(hours=args.warn_hours), timedelta(hours=args.error_hours)
    )
    result = plans.check_freshness(
        _create_sources(spark, args), args.as_of or datetime.now(UTC), limits
    )
    _write_or_show(result.report.orderBy("table_name"), args)
    return result.succeeded


def _lookups(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check the hand-kept lookups and replace their tables."""
    for name, rows in plans.load_lookups(
        _create_sources(spark, args), _create_lake(spark, args)
    ).items():
        print(f"{name}: {rows.count()} rows")
    return True


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load the sound readings and set the faulty ones aside."""
    outcomes = plans.load_with_quarantine(
        _create_sources(spark, args), _create_lake(spark, args)
    )
    _write_or_show(outcomes.orderBy(outcomes.dt.desc(), "outcome"), args)
    return True


def _stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Start or resume a streaming job."""
    pace = streaming.Pace(args.files_per_batch, args.interval)
    _STREAMS[args.job](
        _create_sources(spark, args), _create_lake(spark, args), pace
    ).awaitTermination()
    return True


def _repair(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load the readings that incremental runs missed, and count the changes per day."""
    days = DayRange(
        args.start_date, args.start_date and (args.end_date or args.start_date)
    )
    changes = plans.repair_weather(
        _create_sources(spark, args), _create_lake(spark, args), days
    )
    _write_or_show(changes.orderBy(changes.observed_date.desc()), args)
    return True


def _relabel(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Carry the weather_codes input into all stored hourly and daily rows."""
    labels = plans.relabel_weather(
        _create_lake(spark, args), _create_sources(spark, args).read("weather_codes")
    )
    _write_or_show(labels.orderBy("table_name", "weather_code"), args)
    return True


def _audit(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the assertions on the stored tables, and keep the rows that fail."""
    result = _open_stored_lake(spark, args).audit()
    _write_or_show(result.listing, args)
    print(f"failing rows in full: {result.folder}")
    for name in result.skipped:
        print(f"skipped {name}: its table has not been built")
    return result.succeeded


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a report, assertion or model on a stored lake, or on the input tables."""
    if bool(args.target) == bool(args.sources or args.source):
        raise ValueError("A query reads either --target, or --sources and --source")
    if args.target:
        stored = _open_stored_lake(spark, args).queries()
        if args.name not in stored:
            raise ValueError(f"A stored lake answers only {', '.join(stored)}")
        _write_or_show(stored[args.name](), args)
    elif args.name in _QUERIES:
        query = _QUERIES[args.name]
        _write_or_show(
            query(spark, _create_sources(spark, args), **_get_date_kwargs(query, args)),
            args,
        )
    else:
        raise ValueError(f"Choose a query among {', '.join(sorted(_QUERIES))}")
    return True


def _get_date_kwargs(query: Callable, args: argparse.Namespace) -> dict:
    """The dates given on the command line, under the names by which ``query`` takes them."""
    meanings = {
        "--start-date": {
            "start": args.start_date,
            "end": args.start_date and (args.end_date or args.start_date),
            "first_test_day": args.start_date,
        },
        "--run-date": {
            "window": _get_coverage_window(args),
            "through_year": args.run_date and args.run_date.year,
        },
        "--as-of": {"as_of": args.as_of, "last_full_load": args.as_of},
    }
    accepted = inspect.signature(query).parameters
    dates = {}
    for option, values in meanings.items():
        if any(values.values()):
            if not values.keys() & accepted:
                raise ValueError(f"{query.__name__} takes no {option}")
            dates |= {name: value for name, value in values.items() if name in accepted}
    return dates


def _unused(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List the folders and files that the built tables no longer need. Nothing is deleted."""
    for spec in _TABLES:
        for path in _create_lake(spark, args).table(spec).unused_paths():
            print(path)
    return True


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierforge", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    repeated = {"action": "append", "default": []}
    assignments = {**repeated, "type": _assignment, "metavar": "NAME=VALUE"}
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    inputs = {
        "--sources": {"required": True, "help": "folder of the input tables"},
        "--source": {
            **assignments,
            "help": "an input's path (from --sources), or table:NAME",
        },
    }
    lake = {
        "--target": {"required": True, "help": "folder of the lake"},
        "--layer": {**assignments, "help": "a layer's own location"},
        "--buckets": {
            "type": int,
            "default": Lake.buckets,
            "help": "folders per day of readings",
        },
    }
    days = {
        "--start-date": {**day, "help": "the first day to load or check"},
        "--end-date": {**day, "help": "default: the start date"},
    }
    years = {
        "--run-date": {**day, "help": "grade coverage as of this day"},
        "--lag-years": {"type": int, "default": CoverageWindow.lag_years},
        "--span-years": {"type": int, "default": CoverageWindow.span_years},
    }
    moment = {"--as-of": {"type": datetime.fromisoformat, "help": "a time in UTC"}}
    output = {
        "--output": {
            "help": f"write all rows to this new folder; else {_MAX_DISPLAY_ROWS} show"
        }
    }

    def command(run: Callable, *shared: dict) -> Callable:
        name = run.__name__.lstrip("_")
        summary = run.__doc__
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=run)
        add = sub.add_argument
        for options in shared:
            for option, settings in options.items():
                add(option, **settings)
        add(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine, tuned for it",
        )
        add("--conf", **assignments, help="a Spark setting")
        return add

    add = command(_build, inputs, lake, days, years)
    layers = [
        f"{domain}.{layer}" for domain in DOMAINS for layer in (BRONZE, SILVER, GOLD)
    ]
    add("--domain", **repeated, choices=DOMAINS, help="build only this domain")
    add("--lookback-days", type=int, default=LoadWindow.lookback_days)
    add("--full-refresh", action="store_true", help="rebuild the incremental tables")
    add(
        "--catch-up",
        action="store_true",
        help="also summarize older days that got late readings",
    )
    add(
        "--repair",
        action="store_true",
        help="catch up, and never overwrite a newer reading",
    )
    add(
        "--check-changed-days",
        action="store_true",
        help="do not check untouched days again",
    )
    add(
        "--keep-going", action="store_true", help="record errors, but build every layer"
    )
    add(
        "--warn-only",
        **repeated,
        choices=layers,
        help="treat a layer's errors as warnings",
    )
    add(
        "--publish",
        nargs="?",
        const="",
        metavar="PREFIX",
        help="publish what passed its gate",
    )

    add = command(_freshness, inputs, moment, output)
    add(
        "--warn-hours",
        type=float,
        default=FreshnessLimits.warn_after / timedelta(hours=1),
    )
    add(
        "--error-hours",
        type=float,
        default=FreshnessLimits.error_after / timedelta(hours=1),
    )

    command(_lookups, inputs, lake)
    command(_quarantine, inputs, lake, output)
    command(_repair, inputs, lake, days, output)
    command(_relabel, inputs, lake, output)
    command(_audit, lake, days, years, output)
    command(_unused, lake)

    add = command(_stream, inputs, lake)
    add("job", choices=_STREAMS)
    add("--files-per-batch", type=int)
    add(
        "--interval",
        help="keep running, such as every '5 minutes'; default: catch up and stop",
    )

    either = inputs | lake
    either |= {
        o: {**either[o], "required": False, "default": ""}
        for o in ("--sources", "--target")
    }
    add = command(_query, either, days, years, moment, output)
    add("name", help=f"one of: {', '.join(sorted(_QUERIES))}")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, in the given session or a new one, and return the exit code."""
    args = _build_parser().parse_args(argv)
    try:
        return 0 if args.run(spark or _create_spark_session(args), args) else 1
    except (ValueError, FileNotFoundError) as refusal:
        print(f"tierforge: {refusal}", file=sys.stderr)
        return 2
