"""Data quality reports. All checks run in a single query, so one failure never masks another."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tierforge.quality.checks import PASS, Check, RowCheck, Tables
from tierforge.quality.violations import label_failed_rows


def _union_frames(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def quality_report(
    checks: Sequence[Check],
    tables: Tables,
    precomputed: Mapping[int, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per check with its table, name, column, ``failures`` and ``status``.

    ``precomputed`` maps positions in ``checks`` to known failure counts, avoiding a table scan.
    """
    if not checks:
        raise ValueError("A report needs at least one check")
    spark = tables[checks[0].table].sparkSession
    zero_counts = spark.range(len(checks), numPartitions=1).select(
        col("id").cast("int").alias("position"), lit(0).cast("long").alias("failures")
    )
    grouped = _union_frames(
        [zero_counts, *_count_failures(checks, tables, precomputed or {})]
    ).groupBy("position")
    position = col("position")
    failures = F.sum("failures")

    def get_check_attr(attribute: str):
        return lit([getattr(check, attribute) for check in checks])[position]

    return grouped.agg(
        get_check_attr("table").alias("table_name"),
        get_check_attr("name").alias("check_name"),
        get_check_attr("column").alias("column_name"),
        failures.alias("failures"),
        when(failures > 0, get_check_attr("severity")).otherwise(PASS).alias("status"),
    ).drop("position")


def _count_failures(
    checks: Sequence[Check], tables: Tables, precomputed: Mapping[int, DataFrame]
) -> Iterator[DataFrame]:
    """Yield DataFrames of (check position, failure count). A table's row checks share one scan."""
    conditions_by_table = defaultdict(dict)
    for position, check in enumerate(checks):
        if position in precomputed:
            yield precomputed[position].select(lit(position), "rows_found")
        elif isinstance(check, RowCheck):
            conditions_by_table[check.table][position] = check.fails()
        else:
            yield check.violations(tables).select(lit(position), check.weight())
    for table, conditions in conditions_by_table.items():
        yield label_failed_rows(tables[table], conditions, "_check").select(
            "_check", lit(1)
        )


def offending_values(
    checks: Sequence[Check], tables: Tables, value_column: str
) -> DataFrame:
    """Return values failing unique, accepted-values or relationship checks, with ``rows_found``."""
    violation_dfs = [
        check.violations(tables).select(
            lit(check.table).alias("table_name"),
            lit(check.column).alias("column_name"),
            col(check.column).cast("string").alias(value_column),
            "rows_found",
        )
        for check in checks
    ]
    return _union_frames(violation_dfs)
