"""Incremental checks: persist daily counts so full-history validation scans only changed days.

Row checks and timestamp uniqueness are evaluated within a day, so their failures are additive.
Referential integrity can break when the parent table changes, so relationship checks store daily
value counts instead and compare them with the parent on every run.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, to_date, when

from tierforge.operators.cleaning import union_all
from tierforge.operators.joins import find_missing_keys
from tierforge.operators.summaries import summarize
from tierforge.quality.checks import (
    ERROR,
    Check,
    Relationships,
    RowCheck,
    Tables,
    UniqueTimes,
)
from tierforge.quality.violations import label_failed_rows
from tierforge.sources.tables import StoredTable


@dataclass(frozen=True)
class DailyRows:
    """A table that can be ``read`` by day, with per-day signatures for change detection.

    ``time_column`` is the timestamp column, if any, from which ``day_column`` is derived.
    """

    day_column: str
    signatures: Mapping[date | None, str]
    read: Callable[[set[date | None]], DataFrame]
    time_column: str | None = None

    def can_tally(self, check: Check) -> bool:
        is_day_scoped = (
            isinstance(check, UniqueTimes) and check.time == self.time_column
        )
        return is_day_scoped or isinstance(check, RowCheck | Relationships)


def count_failures_incrementally(
    checks: Sequence[Check],
    tables: Tables,
    table_name: str,
    daily_rows: DailyRows,
    state_table: StoredTable,
) -> dict[int, DataFrame]:
    """Return full-history failure counts for ``table_name``, keyed by check position.

    Only checks that support incremental counting are included. Counts for new or changed days are
    written to ``state_table``. Changing the checks invalidates the counts for all days.
    """
    table_checks = {
        position: check
        for position, check in enumerate(checks)
        if check.table == table_name
    }
    table_checks = {
        position: check
        for position, check in table_checks.items()
        if daily_rows.can_tally(check)
    }
    if not table_checks:
        return {}
    daily_counts = _refresh_daily_counts(
        [replace(c, severity=ERROR) for c in table_checks.values()],
        daily_rows,
        state_table,
    )
    failures = {}
    for rule_id, (position, check) in enumerate(table_checks.items()):
        failures[position] = daily_counts.where(col("rule") == rule_id)
        if isinstance(check, Relationships):
            value_column = f"value_{rule_id}"
            counts = summarize(
                failures[position], [value_column], {"rows_found": F.sum("rows_found")}
            )
            parent_keys = (
                tables[check.parent]
                .select(check.parent_column or check.column)
                .toDF(value_column)
            )
            failures[position] = find_missing_keys(counts, parent_keys, [value_column])
    return failures


def _refresh_daily_counts(
    checks: list[Check], daily_rows: DailyRows, state_table: StoredTable
) -> DataFrame:
    """Recount new or changed days and return the current counts for all days.

    The state table's metadata records each day's signature and the ID of the write with its counts.
    """
    checks_hash = sha256(repr(checks).encode()).hexdigest()
    metadata = state_table.notes()
    write_id = state_table.version()
    previous_state = metadata["days"] if metadata.get("policy") == checks_hash else {}
    state_by_day, changed_days = {}, set()
    for day, signature in daily_rows.signatures.items():
        state_by_day[str(day)] = previous_state.get(str(day), (None, None))
        if state_by_day[str(day)][0] != signature:
            state_by_day[str(day)] = signature, write_id
            changed_days.add(day)
    if changed_days or not previous_state:
        counts = _count_violations(
            checks, daily_rows.read(changed_days), daily_rows.day_column
        )
        write_counts = (
            state_table.append
            if len(changed_days) < len(state_by_day)
            else state_table.replace
        )
        write_counts(
            counts.withColumn("write", lit(write_id)),
            {"policy": checks_hash, "days": state_by_day},
        )
    day_write_key = concat_ws(" ", coalesce("day", lit(str(None))), "write")
    return state_table.read().where(
        day_write_key.isin(
            [f"{day} {write_id}" for day, (_, write_id) in state_by_day.items()]
        )
    )


def _count_violations(checks: list[Check], df: DataFrame, day_column: str) -> DataFrame:
    """Return ``rows_found`` per day, rule and foreign key value.

    All checks except uniqueness checks share one scan.
    """
    conditions, value_columns, result_dfs = {}, [], []
    for rule_id, check in enumerate(checks):
        if isinstance(check, RowCheck):
            conditions[rule_id] = check.fails()
        elif isinstance(check, Relationships):
            conditions[rule_id] = col(check.column).isNotNull()
            value_columns.append(
                when(col("_rule") == rule_id, df[check.column]).alias(
                    f"value_{rule_id}"
                )
            )
        else:
            day = to_date(check.time).cast("string").alias("day")
            result_dfs.append(
                check.violations({check.table: df}).select(
                    day, lit(rule_id).alias("rule")
                )
            )
    if conditions:
        day = col(day_column).cast("string").alias("day")
        rule_id = col("_rule").alias("rule")
        result_dfs.append(
            label_failed_rows(df, conditions, "_rule").select(
                day, rule_id, *value_columns
            )
        )
    combined_df = union_all(*result_dfs)
    return summarize(combined_df, combined_df.columns, {"rows_found": count("*")})
