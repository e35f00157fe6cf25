"""Quality gates: each layer is written and validated before the next one is built."""

import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, lit

from tierforge.operators.cleaning import union_all
from tierforge.quality.checks import ERROR, PASS, WARN, Check, Tables
from tierforge.quality.report import quality_report
from tierforge.quality.tallies import DailyRows, count_failures_incrementally
from tierforge.sources.lake import OPERATIONS, Lake, TableSpec

SKIPPED = "skipped"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Gate:
    """Quality gate configuration for a domain build.

    If ``stop_on_error`` is set, an error skips downstream layers; warnings never do. Checks on
    ``warn_only`` layers are downgraded to warnings. ``extra_checks`` adds custom checks per layer.
    """

    stop_on_error: bool = True
    warn_only: Collection[str] = ()
    extra_checks: Mapping[str, Sequence[Check]] = field(default_factory=dict)

    def checks_for(self, layer: "Layer") -> list[Check]:
        """Return the checks to run on a layer, with severity overrides applied."""
        checks = [*layer.checks, *self.extra_checks.get(layer.name, ())]
        if layer.name in self.warn_only:
            return [replace(check, severity=WARN) for check in checks]
        return checks


@dataclass(frozen=True)
class Layer:
    """A pipeline layer. ``build`` writes ``models`` and returns the tables to check, by name.

    ``by_day`` runs after ``build`` and returns the tables whose checks can skip unchanged days.
    """

    name: str
    build: Callable[[], Tables]
    checks: Sequence[Check]
    models: Sequence[TableSpec] = ()
    by_day: Callable[[], Mapping[str, DailyRows]] = dict


@dataclass(frozen=True)
class LayerResult:
    """A layer's status, one ``quality_report`` row per check, and its stored models."""

    layer: str
    status: str
    checks: Sequence[Row] = ()
    models: Sequence[DataFrame] = ()

    @property
    def failed_checks(self) -> list[Row]:
        return [check for check in self.checks if check.status != PASS]


@dataclass(frozen=True)
class BuildResult:
    """Per-layer results of a domain build."""

    domain: str
    layers: Sequence[LayerResult]

    @property
    def succeeded(self) -> bool:
        """True if no error-severity check failed."""
        return all(layer.status != ERROR for layer in self.layers)

    def describe(self) -> str:
        """Format each layer's status and failed checks for logging."""
        lines = []
        for layer in self.layers:
            lines.append(f"{self.domain} {layer.layer}: {layer.status}")
            for check in sorted(layer.failed_checks):
                target = f"{check.table_name}.{check.column_name}".rstrip(".")
                message = f"{check.check_name} on {target} ({check.failures})"
                lines.append(f"  {check.status}: {message}")
        return "\n".join(lines)


def new_run_id() -> str:
    """Generate a unique run ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


@dataclass(frozen=True)
class PipelineRun:
    """A single run of a domain's pipeline for ``run_date``."""

    lake: Lake
    domain: str
    run_date: date | None = None
    run_id: str = field(default_factory=new_run_id)

    def check(
        self,
        layer: str,
        checks: Sequence[Check],
        tables: Tables,
        incremental_tables: Mapping[str, DailyRows] | None = None,
    ) -> LayerResult:
        """Run checks, append the results to the check history, and report the worst status."""
        path = f"{_check_history_path(self.lake)}/domain={self.domain}/run_id={self.run_id}/layer={layer}"
        run_date = lit(self.run_date).cast("date")
        failure_counts = {}
        for name, daily_rows in (incremental_tables or {}).items():
            state_table = self.lake.table(tally_table(name))
            failure_counts |= count_failures_incrementally(
                checks, tables, name, daily_rows, state_table
            )
        report_df = quality_report(checks, tables, failure_counts).withColumn(
            "run_date", run_date
        )
        report_df.write.parquet(path)
        results = self.lake.spark.read.schema(report_df.schema).parquet(path).collect()
        worst_status = max(
            (row.status for row in results), key=[PASS, WARN, ERROR].index
        )
        _log.info("%s %s: %s", self.domain, layer, worst_status)
        return LayerResult(layer, worst_status, results)

    def build(self, layers: Iterable[Layer], gate: Gate) -> BuildResult:
        """Build and validate the layers in order, skipping any blocked by the quality gate."""
        tables, results = {}, []
        for layer in layers:
            if gate.stop_on_error and any(result.status == ERROR for result in results):
                results.append(LayerResult(layer.name, SKIPPED))
                continue
            tables |= layer.build()
            result = self.check(
                layer.name, gate.checks_for(layer), tables, layer.by_day()
            )
            results.append(
                replace(result, models=[tables[model.name] for model in layer.models])
            )
        return BuildResult(self.domain, results)


def tally_table(name: str) -> TableSpec:
    """Return the spec of the state table that stores the named table's daily check counts."""
    return TableSpec(OPERATIONS, f"{name}_tallies")


def _check_history_path(lake: Lake) -> str:
    return f"{lake.location(OPERATIONS)}/check_results"


def check_history(lake: Lake) -> DataFrame:
    """Read all recorded check results, with their ``domain``, ``run_id`` and ``layer``."""
    return lake.spark.read.parquet(_check_history_path(lake))


def build_summary(spark: SparkSession, builds: Iterable[BuildResult]) -> DataFrame:
    """Return the status, check counts and total model row count for each domain and layer."""

    def summarize_layer(domain: str, result: LayerResult) -> DataFrame:
        rows_df = union_all(
            spark.range(0).select(), *(model.select() for model in result.models)
        )
        return rows_df.select(
            lit(domain).alias("domain"),
            lit(result.layer).alias("layer"),
            lit(result.status).alias("status"),
            lit(len(result.checks)).cast("long").alias("checks_run"),
            lit(len(result.failed_checks)).cast("long").alias("checks_failed"),
            count("*").alias("rows_written"),
        )

    return union_all(
        *(
            summarize_layer(build.domain, layer)
            for build in builds
            for layer in build.layers
        )
    )
