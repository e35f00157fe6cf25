from datetime import date

import pytest
from pyspark.sql.functions import col, count

from tests.datasets import create_df, collect_sorted_rows
from tierforge.operators import (
    cleaning,
    joins,
    latest,
    panel,
    reconcile,
    snapshots,
    summaries,
)


def test_standardize_rounds_when_casting_double_to_int(spark):
    df = create_df(spark, "code double, note string, unused int", [(60.9999, "x", 1)])
    result = cleaning.standardize(
        df, ["note", "code"], {"note": "label"}, {"code": "int"}
    )
    assert result.dtypes == [("label", "string"), ("code", "int")]
    assert collect_sorted_rows(result) == [("x", 61)]


def test_filter_valid_rows_drops_null_flags_and_keys(spark):
    rows = [("a", False), ("b", True), ("c", None), (None, False)]
    df = create_df(spark, "key string, flag boolean", rows)
    assert collect_sorted_rows(
        cleaning.filter_valid_rows(df, ["key"], exclude_flag="flag")
    ) == [("a", False)]


def test_latest_snapshot_drops_keys_that_latest_per_key_keeps(spark):
    df = create_df(
        spark,
        "key string, dt string",
        [("a", "01"), ("b", "01"), ("a", "02"), ("a", "02")],
    )
    assert collect_sorted_rows(cleaning.filter_latest_snapshot(df)) == [
        ("a", "02"),
        ("a", "02"),
    ]
    assert collect_sorted_rows(latest.latest_per_key(df, ["key"], ["dt"])) == [
        ("a", "02"),
        ("b", "01"),
    ]


def test_stringify_array_columns(spark):
    df = create_df(spark, "tags array<string>", [(["b", None, "a"],), ([],), (None,)])
    assert collect_sorted_rows(cleaning.stringify_array_columns(df)) == [
        (None,),
        ("",),
        ("b,a",),
    ]


def test_dedup_keeps_entire_latest_row_and_breaks_ties_by_greatest_values(spark):
    rows = [
        ("newer null", 9.0, 9.0, 1),
        ("newer null", None, 1.0, 2),
        ("tie", None, 9.0, 1),
        ("tie", 1.0, None, 1),
        ("tie", 1.0, 2.0, 1),
        (None, 1.0, 1.0, 1),
        (None, 1.0, 1.0, 1),
    ]
    df = create_df(
        spark, "key string, x double, y double, ingested_at int", rows
    ).repartition(3)
    assert collect_sorted_rows(latest.dedup_latest(df, ["key"])) == [
        (None, 1.0, 1.0, 1),
        ("newer null", None, 1.0, 2),
        ("tie", 1.0, 2.0, 1),
    ]


def test_latest_non_null_skips_periods_with_only_nulls(spark):
    rows = [("a", 1, 9.0), ("a", 2, 3.0), ("a", 2, 4.0), ("a", 3, None), ("b", 1, None)]
    df = create_df(spark, "key string, year int, value double", rows)
    result = latest.latest_non_null(df, ["key"], "value", "year", known=count("*"))
    assert collect_sorted_rows(result) == [("a", 2, 4.0, 3)]


def test_null_keys_never_match_and_duplicate_parent_keys_do_not_fan_out(spark):
    facts = create_df(spark, "key string", [("a",), ("a",), ("b",), ("",), (None,)])
    parent = create_df(spark, "key string", [("a",), ("a",), (None,)])
    assert collect_sorted_rows(joins.semi_join(facts, parent, ["key"])) == [
        ("a",),
        ("a",),
    ]
    assert collect_sorted_rows(joins.find_missing_keys(facts, parent, ["key"])) == [
        (None,),
        ("",),
        ("b",),
    ]
    flags = collect_sorted_rows(joins.flag_orphans(facts, parent, "key", "orphan"))
    assert flags == [(None, False), ("", True), ("a", False), ("a", False), ("b", True)]


def test_lookup_enrich_keeps_unmatched_rows(spark):
    facts = create_df(spark, "worst int", [(1,), (2,), (None,)])
    codes = create_df(spark, "code int, text string", [(1, "one")])
    enriched = joins.lookup_enrich(
        facts, codes, "worst", {"text": "label"}, lookup_key="code"
    )
    assert collect_sorted_rows(enriched) == [(None, None), (1, "one"), (2, None)]


def test_apply_crosswalk_keeps_remaps_or_nullifies_keys(spark):
    df = create_df(
        spark, "code string", [("keep",), ("move",), ("blank",), ("none",), (None,)]
    )
    rules = [("move", " new\t", "why"), ("blank", " ", "why"), ("none", None, "why")]
    rules = create_df(spark, "source string, target string, reason string", rules)
    assert collect_sorted_rows(
        reconcile.apply_crosswalk(df, rules, "code", "source", "target")
    ) == [
        (None, None, False, None),
        ("blank", None, True, "why"),
        ("keep", "keep", False, None),
        ("move", "new", True, "why"),
        ("none", None, True, "why"),
    ]


def test_reconcile_sources_matches_full_outer_join(spark):
    left = create_df(
        spark, "key string, l int", [("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 4)]
    )
    right = create_df(
        spark, "key string, r int", [("a", 5), ("a", 6), ("c", 7), (None, 8), ("", 9)]
    )
    reconciled = reconcile.reconcile_sources(left, right, "key")
    assert collect_sorted_rows(reconciled) == collect_sorted_rows(
        left.join(right, "key", "full")
    )


def test_grid_contains_only_observed_periods_including_null(spark):
    entities = create_df(spark, "key string", [("a",), ("b",)])
    facts = create_df(
        spark,
        "key string, year int, x int",
        [("a", 2020, 1), ("a", None, 2), ("z", 2022, 3)],
    )
    grid = panel.build_grid(entities, panel.distinct_periods(facts, "year"))
    assert collect_sorted_rows(panel.densify(grid, facts, ["key", "year"])) == [
        (key, year, 1 if (key, year) == ("a", 2020) else None)
        for key in "ab"
        for year in (None, 2020, 2022)
    ]
    assert panel.build_grid(entities, facts.select("year").limit(0)).isEmpty()


def test_pivot_takes_max_value_and_coverage_counts_nulls(spark):
    rows = [
        ("a", "x.1", 1.0),
        ("a", "x.1", 2.0),
        ("b", "other", 5.0),
        ("c", "x.1", None),
    ]
    long_df = create_df(spark, "key string, id string, value double", rows)
    wide_df = panel.pivot_by_catalog(
        long_df, ["key"], "id", "value", {"x": "x.1", "y": "y.1"}
    )
    assert collect_sorted_rows(
        panel.row_completeness(wide_df, ["x", "y"], "has", "of")
    ) == [
        ("a", 2.0, None, 1, 2),
        ("b", None, None, 0, 2),
        ("c", None, None, 0, 2),
    ]
    assert collect_sorted_rows(panel.column_coverage(wide_df, [], ["x", "y"])) == [
        (3, "x", 1, 2, 33.3),
        (3, "y", 0, 3, 0.0),
    ]


def test_date_spine_includes_start_and_end_dates(spark):
    start, end = date(2024, 2, 28), date(2024, 3, 1)
    assert collect_sorted_rows(panel.date_spine(spark, start, end, "day")) == [
        (start,),
        (date(2024, 2, 29),),
        (end,),
    ]
    with pytest.raises(ValueError):
        panel.date_spine(spark, end, start, "day")


def test_count_positive_excludes_nan(spark):
    df = create_df(spark, "x double", [(0.1,), (0.0,), (float("nan"),), (None,)])
    assert df.agg(summaries.count_positive(col("x"))).first()[0] == 1


def test_value_changes_includes_snapshots_without_valid_rows(spark):
    rows = [
        ("1", "a", 5.0),
        ("2", None, None),
        ("3", "a", 5.0),
        ("3", "a", 4.0),
        ("4", "a", 5.0),
    ]
    df = create_df(spark, "dt string, key string, value double", rows)
    assert collect_sorted_rows(snapshots.value_changes(df, ["key"], "value")) == [
        ("2", "1", "a", 5.0, None),
        ("3", "2", "a", None, 5.0),
    ]


def test_row_changes_compares_distinct_values_per_column(spark):
    before = {
        "repeated": [(1, ["a"])],
        "recombined": [(1, ["a"]), (2, ["b"])],
        "reordered": [(1, ["a", "b"])],
        "emptied": [(1, None)],
        "gained null": [(1, [None])],
        "gone": [(1, [])],
    }
    after = {
        "repeated": [(1, ["a"]), (1, ["a"])],
        "recombined": [(1, ["b"]), (2, ["a"])],
        "reordered": [(1, ["b", "a"])],
        "emptied": [(2, [])],
        "gained null": [(1, [None]), (None, [None])],
        "new": [(None, None)],
    }
    rows = [
        (dt, key, *values)
        for dt, snapshot in (("1", before), ("2", after))
        for key, versions in snapshot.items()
        for values in versions
    ]
    df = create_df(spark, "dt string, key string, n int, tags array<string>", rows)
    changes = snapshots.row_changes(df, "key", ["n", "tags"])
    assert collect_sorted_rows(changes, "key", "change", "changed_columns") == [
        ("emptied", "changed", "n,tags"),
        ("gained null", "changed", "n"),
        ("gone", "removed", None),
        ("new", "added", None),
        ("reordered", "changed", "tags"),
    ]


def test_snapshot_as_of_picks_latest_snapshot_on_or_before_date(spark):
    left = create_df(spark, "dt string", [("1",), ("2",), ("4",), ("4",)])
    right = create_df(spark, "dt string", [("2",), ("3",), ("5",)])
    assert collect_sorted_rows(snapshots.snapshot_as_of(left, right, "other_dt")) == [
        ("2", "2"),
        ("4", "3"),
    ]
