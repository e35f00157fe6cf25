"""Incremental loads that upsert a date window into a table, leaving other partitions untouched."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    desc_nulls_last,
    isnull,
    lit,
    make_dt_interval,
    row_number,
    struct,
    xxhash64,
)

from tierforge.operators.cleaning import union_all
from tierforge.operators.joins import broadcast_if_small, join_null_safe
from tierforge.operators.series import find_duplicate_timestamps
from tierforge.operators.summaries import find_duplicate_keys, summarize
from tierforge.session import (
    size_shuffle_partitions,
    materialize,
    estimate_size_bytes,
    run_concurrently,
    estimate_scanned_bytes,
)
from tierforge.sources.days import ALL_DAYS, DayRange
from tierforge.sources.tables import Part, StoredTable

# Broadcast up to about four million group hashes; use a shuffle join above that.
_BROADCAST_GROUP_BYTES = 32 << 20
# Below this size, shuffling whole partitions is faster than separating out the unaffected rows.
_WORTH_SPLITTING_BYTES = 4 << 20


class DuplicateKeysError(ValueError):
    """Raised when a batch has multiple rows for one key, which makes the merge ambiguous."""


@dataclass(frozen=True)
class LoadWindow:
    """The date range that an incremental run reads.

    If ``start`` is set, the run reads from ``start`` to ``end``, which defaults to ``start``.
    Otherwise ``end`` is ignored and the run reads from ``lookback_days`` before the latest stored
    day onward. An initial load or a ``full_refresh`` reads everything, regardless of the dates.

    With ``catch_up``, a summary processes every day whose rows changed, even outside the window.
    ``repair`` does the same, and overwrites an existing row only with a newer one.
    """

    start: date | None = None
    end: date | None = None
    lookback_days: int = 3
    full_refresh: bool = False
    catch_up: bool = False
    repair: bool = False

    def __post_init__(self):
        if self.start and self.end and self.end < self.start:
            raise ValueError(
                f"The window ends on {self.end}, before its start on {self.start}"
            )
        if self.lookback_days < 0:
            raise ValueError(
                f"The lookback cannot be negative, got {self.lookback_days}"
            )

    def rebuilds(self, table: StoredTable) -> bool:
        """Return whether this run replaces the table instead of merging into it."""
        return self.full_refresh or not table.exists()

    def days(self, table: StoredTable) -> DayRange:
        """Return the source date range to load. A lookback on an empty table reads all days."""
        if self.rebuilds(table):
            return ALL_DAYS
        if self.start:
            return DayRange(self.start, self.end or self.start)
        watermark = table.newest_day()
        return (
            DayRange(watermark - timedelta(days=self.lookback_days))
            if watermark
            else ALL_DAYS
        )


def merge_upsert(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``batch`` into ``existing`` with null-safe key matching, and sort by key.

    Batch rows always take precedence, even if older. New batch columns are appended and are null
    in existing rows; no existing column is dropped.

    Each side must be unique by key. This rules out hot keys, so one range shuffle both matches the
    rows and partitions them for writing, whereas an anti join would need an extra shuffle.
    """
    rows = union_all(existing, batch.withColumn("_in_batch", lit(True)))
    batch_first = Window.partitionBy(*keys).orderBy(desc_nulls_last("_in_batch"))
    ranked = rows.repartitionByRange(*keys).withColumn(
        "_place", row_number().over(batch_first)
    )
    return (
        ranked.where("_place = 1")
        .drop("_in_batch", "_place")
        .sortWithinPartitions(*keys)
    )


def merge_into(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    notes: Mapping | None = None,
    arranged: bool = False,
) -> StoredTable:
    """Upsert ``batch`` into a date-partitioned table, rewriting only the affected partitions.

    Batch rows always take precedence, even if older. The key must determine the partition. A batch
    with duplicate keys is rejected before the table is written to. The merge is idempotent.
    If the batch is already partitioned for writing (``arranged``), only the rows that overlap
    existing data are shuffled.
    """
    # Materialize once so that validation and the merge see the same rows.
    batch = materialize(batch, "merge-batch", small_splits=True)
    duplicates = _find_duplicate_keys(size_shuffle_partitions(batch), keys)
    n_duplicates, partitions = run_concurrently(
        table.spark, duplicates.count, lambda: table.parts_of(batch)
    )
    if n_duplicates:
        raise DuplicateKeysError(
            f"The batch repeats {n_duplicates} values of ({', '.join(keys)})"
        )
    if not table.exists():
        return table.replace(batch, notes, arranged)
    return _rewrite_partitions(table, partitions, batch, keys, notes, arranged)


def _find_duplicate_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find duplicate keys. Keys that end in a timestamp are packed by day for the shuffle."""
    if dict(batch.dtypes).get(keys[-1]) == "timestamp_ntz":
        return find_duplicate_timestamps(batch, keys[:-1], keys[-1])
    return find_duplicate_keys(batch, keys)


def changed_groups(
    rows: DataFrame,
    existing: DataFrame,
    group_keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return hashes of the groups in ``rows`` that differ from ``existing`` on ``columns``.

    Pass the result to ``filter_to_groups``. Each side shuffles only a count and a 64-bit digest
    per group, so unchanged groups cost only a scan.
    """
    # xxhash64 skips nulls, so include a null flag for each column.
    digest = xxhash64(
        *group_keys, *columns, *(isnull(name) for name in (*group_keys, *columns))
    )
    hashes = xxhash64(*group_keys).alias("_group"), digest.alias("digest")
    combined = union_all(
        rows.select(*hashes, lit(1).alias("side")),
        existing.select(*hashes, lit(-1).alias("side")),
    )
    is_changed = (F.max("side") == 1) & (
        (F.sum("side") != 0) | (bit_xor("digest") != 0)
    )
    groups = summarize(combined, ["_group"], {"changed": is_changed}).where("changed")
    return materialize(groups.select("_group"), "changed-groups")


def filter_to_groups(
    df: DataFrame, groups: DataFrame, group_keys: Sequence[str | Column]
) -> DataFrame:
    """Filter ``df`` to the groups from ``changed_groups``. Hash collisions may keep extra rows."""
    group_hashes = broadcast_if_small(groups, _BROADCAST_GROUP_BYTES)
    return df.join(group_hashes, xxhash64(*group_keys) == col("_group"), "left_semi")


def filter_newer_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep batch rows that are new, or greater by ``order_by`` than their key's existing row.

    Nulls rank lowest, and key matching is null-safe. Existing rows are first filtered to the
    batch's keys, so for a small batch they are only scanned, never shuffled.
    """
    matched = join_null_safe(existing, batch.select(*keys), keys, "left_semi")
    matched = matched.select(
        struct(*keys).alias("_key"), struct(*order_by).alias("_rank")
    )
    same_key = [col(key).eqNullSafe(col("_key")[key]) for key in keys]
    return batch.join(
        matched, [*same_key, col("_rank") >= struct(*order_by)], "left_anti"
    )


def merge_newer(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    notes: Mapping | None = None,
    arranged: bool = False,
) -> StoredTable:
    """Upsert a batch that is unique by key, overwriting existing rows only with newer ones.

    Batches can therefore arrive out of order or be replayed. Only partitions with changed rows are
    rewritten, so a replayed batch writes no data files. If the batch is already partitioned for
    writing (``arranged``), only the rows that overlap existing data are shuffled.
    """
    if not table.exists():
        return table.replace(batch, notes, arranged)
    batch = materialize(batch, "merge-batch", small_splits=True)
    existing = table.read_parts(table.parts_of(batch))
    (overlapping, _), (candidates, inserts) = map(
        _find_overlap(existing, batch, keys).split, (existing, batch)
    )
    upserts = filter_newer_rows(candidates, overlapping, keys, order_by)
    upserts = union_all(
        materialize(upserts, "merge-winners", small_splits=True), inserts
    )
    return _rewrite_partitions(
        table, table.parts_of(upserts), upserts, keys, notes, arranged
    )


@dataclass(frozen=True)
class _Overlap:
    """The ``hashes`` of groups present in both a batch and existing data; None means all groups."""

    group: Sequence[Column] = ()
    hashes: DataFrame | None = None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split either side into overlapping and non-overlapping rows, without a shuffle."""
        if self.hashes is None:
            return df, df.limit(0)
        in_overlap = xxhash64(*self.group) == col("_group")
        hashes = broadcast(self.hashes)
        return df.join(hashes, in_overlap, "left_semi"), df.join(
            hashes, in_overlap, "left_anti"
        )


def _find_overlap(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> _Overlap:
    """Find the groups in which both sides may contain the same key.

    Keys are compared as hashes, with timestamps truncated to dates. If there are too many shared
    hashes to broadcast, all rows count as overlapping.
    """
    if (
        max(estimate_size_bytes(existing), estimate_scanned_bytes(batch))
        <= _WORTH_SPLITTING_BYTES
    ):
        return _Overlap()
    dtypes = {
        name: "date" if dtype == "timestamp_ntz" else dtype
        for name, dtype in existing.dtypes
    }
    group_keys = [col(key).try_cast(dtypes[key]) for key in keys if key in dtypes]
    group_hash = xxhash64(*group_keys)
    old, new = (
        side.select(group_hash.alias("_group")).distinct() for side in (existing, batch)
    )
    shared = materialize(
        size_shuffle_partitions(old.join(new, "_group")), "shared-groups"
    )
    return (
        _Overlap()
        if estimate_size_bytes(shared) > _BROADCAST_GROUP_BYTES
        else _Overlap(group_keys, shared)
    )


def _exclude_replaced_days(
    overlap: _Overlap, existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> _Overlap:
    """Return ``overlap`` without the days whose existing keys all appear in the batch.

    Compares exact keys, using one bitmask for a day's timestamps at the same offset past the hour.
    """
    dtypes = dict(set(existing.dtypes) & set(batch.dtypes))
    if (
        overlap.hashes is None
        or set(keys) - set(dtypes)
        or dtypes[keys[-1]] != "timestamp_ntz"
    ):
        return overlap
    old, new = (overlap.split(side.select(*keys))[0] for side in (existing, batch))
    hour = coalesce(F.hour(keys[-1]), lit(0))
    hour_bit = call_function("shiftleft", lit(1), hour)
    combined = union_all(
        old.withColumn("_old", hour_bit), new.withColumn("_new", hour_bit)
    )
    shifted = combined.withColumn(
        keys[-1], col(keys[-1]) - make_dt_interval(hours=hour)
    )
    masks = summarize(shifted, keys, {name: bit_or(name) for name in ("_old", "_new")})
    retained = masks.where("(_old & ~coalesce(_new, 0)) != 0")
    hashes = retained.select(xxhash64(*overlap.group).alias("_group")).distinct()
    return _Overlap(
        overlap.group, materialize(size_shuffle_partitions(hashes), "surviving-groups")
    )


def _rewrite_partitions(
    table: StoredTable,
    partitions: set[Part],
    batch: DataFrame,
    keys: Sequence[str],
    notes: Mapping | None,
    arranged: bool,
) -> StoredTable:
    """Upsert ``batch`` into the given partitions and overwrite them.

    Existing or ``arranged`` rows outside the overlap are written without a shuffle. Existing days
    that the batch fully replaces are filtered out on read instead of being merged.
    """
    merge_keys = list(dict.fromkeys([*table.folder_columns(), *keys]))
    existing = table.read_parts(partitions)
    overlap = _find_overlap(existing, batch, keys)
    partial_overlap = _exclude_replaced_days(overlap, existing, batch, keys)
    existing = table.placed(existing)
    batch = table.placed(batch)
    (to_merge, _), (_, passthrough) = partial_overlap.split(existing), overlap.split(
        existing
    )
    if arranged:
        batch, batch_passthrough = partial_overlap.split(batch)
        passthrough = union_all(passthrough, batch_passthrough)
    merged = merge_upsert(to_merge, batch, merge_keys)
    return table.replace_parts(union_all(merged, passthrough), notes, arranged=True)


def incremental_load(
    table: StoredTable,
    build: Callable[[DayRange], DataFrame],
    keys: Sequence[str],
    window: LoadWindow,
    notes: Mapping | None = None,
    arranged: bool = False,
) -> StoredTable:
    """Load ``table`` incrementally; ``build`` returns the model's rows for a source date range.

    An initial load or a full refresh replaces the table. Other runs build only the window's days
    and upsert the result on ``keys``. In both cases, ``notes`` is stored with the rows.
    ``arranged`` means the built rows are already partitioned for writing and need no shuffle.
    """
    batch = build(window.days(table))
    if window.rebuilds(table):
        return table.replace(batch, notes, arranged)
    return merge_into(table, batch, keys, notes, arranged)
