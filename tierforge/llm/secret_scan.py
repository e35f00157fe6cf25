"""Credential detection, including multi-part credentials that are only recognizable in context.

A username, random-looking token or address is inconclusive alone, but an identifier next to a
secret indicates a login. Regex rules find candidate matches, each with a role and an evidence
weight. A sweep-line interval join links each match to matches with other roles in the same scope
(a paragraph or config file section). A match is reported if the combined evidence is high enough.

Only built-in Spark expressions are used. A scan reads the text once, and stores or shuffles only
offsets, never secret values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrays_zip,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    explode_outer,
    format_string,
    get,
    greatest,
    inline,
    last,
    length,
    lit,
    max_by,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tierforge.llm.corpus import document_key, store, unique_column_name
from tierforge.llm.expressions import bind, running_total
from tierforge.operators.joins import join_dimension

ROLES = IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"

# Evidence threshold for reporting a match. A rule with this weight needs no supporting matches.
CONCLUSIVE_WEIGHT = 4


@dataclass(frozen=True)
class DetectionRule:
    """A rule selecting leftmost, non-overlapping ``pattern`` matches that contain ``required``."""

    name: str
    role: str | None
    evidence: int
    pattern: str
    required: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

HIGH_CONFIDENCE_RULES = (
    DetectionRule(
        "assign",
        SECRET,
        CONCLUSIVE_WEIGHT,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]++",
        required=rf"^[A-Za-z_]++{_ASSIGNMENT_PATTERN}+.{{6}}",
    ),
    DetectionRule("access", IDENTIFIER, CONCLUSIVE_WEIGHT, "AKIA[A-Z0-9]{16,}+"),
    DetectionRule("hex", SECRET, CONCLUSIVE_WEIGHT, "[0-9a-f]{24,}+"),
)
DEFAULT_RULES = (
    *HIGH_CONFIDENCE_RULES,
    DetectionRule("url_login", SECRET, CONCLUSIVE_WEIGHT, r"://[^\s:/@]++:[^\s/@]++@"),
    DetectionRule(
        "passphrase",
        SECRET,
        3,
        rf"(?<![A-Za-z])(?i:pwd|pass|passphrase|(?:access|private|secret)_?key){_ASSIGNMENT_PATTERN}"
        r"""[^\s"',;]{4,}+""",
    ),
    DetectionRule(
        "opaque",
        SECRET,
        2,
        f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{24,}}+={{0,2}}",
        required="^(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z])[^0-9]*+[0-9]",
    ),
    DetectionRule(
        "account",
        IDENTIFIER,
        2,
        rf"(?<![A-Za-z])(?:(?i:user(?:_?name)?|login|uid|(?:key|client|account|app)_?s?id)"
        rf"{_ASSIGNMENT_PATTERN}[A-Za-z0-9._@-]{{3,}}+|ASIA[A-Z0-9]{{16,}}+)",
    ),
    DetectionRule(
        "endpoint",
        ENDPOINT,
        1,
        r"""(?<![A-Za-z])(?:[a-z]{2,16}+://[^\s"'<>]++"""
        rf"|(?i:host(?:name)?|server){_ASSIGNMENT_PATTERN}[A-Za-z0-9][A-Za-z0-9.-]++(?::[0-9]++)?+(?!:))",
    ),
)

# A scope ends at a blank line or before a [section] header.
_SCOPE_END = DetectionRule(
    "scope_end", None, 0, r"\n(?=[\x20\t\r]*+\n|\[[^\]\n]++\][\x20\t\r]*+\n)"
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[DetectionRule] = DEFAULT_RULES,
    max_distance: int | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans``, sorted by start then rule, for each input row.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive), and ``partners``: the
    kind and start of the best linked match for each other role (highest weight, then nearest).
    Matches are linked if they share a scope, do not overlap and, when ``max_distance`` is set, are
    at most that many characters apart. A match is reported if its evidence plus that of its
    partners is at least ``CONCLUSIVE_WEIGHT``.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and rows
    with null ids each produce a result. Empty input gives empty output. Other columns are ignored.
    """
    keys, matches = _scan_documents(docs, rules, max_distance)
    span = struct("start", "rank", "kind", "end", "partners")
    spans_by_key = matches.groupBy("key").agg(collect_list(span).alias("spans"))
    spans = transform(
        sort_array(coalesce("spans", array())),
        lambda span: struct(
            *(span[f].alias(f) for f in ("kind", "start", "end", "partners"))
        ),
    )
    joined_df = join_dimension(keys, spans_by_key, ["key"], "left")
    return joined_df.select("key.doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[DetectionRule] = DEFAULT_RULES,
    max_distance: int | None = None,
) -> DataFrame:
    """Replace each span from ``find_secrets`` with a placeholder for its kind, e.g. ``[ACCESS]``.

    Overlapping spans merge into one placeholder, named after the first. Null texts stay null, and
    all rows, duplicates and other columns are preserved. Redactions are materialized first, so
    Spark broadcasts them if their measured size allows, and otherwise shuffles the texts once.
    """
    _, matches = _scan_documents(docs, rules, max_distance)
    edit_col = unique_column_name(docs, "edit")
    edits = store(
        _build_redactions(matches).select(struct("*").alias(edit_col)), "secret-edits"
    )
    edit = col(edit_col)

    # An array slice costs O(slice length), whereas ``substring`` scans from the start of the text.
    def apply_redactions(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        segments = transform(
            edit["cuts"],
            lambda span: concat(
                slice_text(span["kept_from"], span["start"]), span["mark"]
            ),
        )
        return concat(
            array_join(segments, ""), slice_text(edit["rest_from"], size(characters))
        )

    text = when(edit.isNull(), col("text")).otherwise(
        bind(split("text", ""), apply_redactions)
    )
    joined_df = docs.join(edits, document_key() == edit["key"], "left")
    return joined_df.withColumn("text", text).drop(edit_col)


def _scan_documents(
    docs: DataFrame, rules: Sequence[DetectionRule], max_distance: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the ``key`` of every input row and the reported matches for each distinct key."""
    if not rules or (max_distance is not None and max_distance < 1):
        raise ValueError("A scan needs a kind of part and a positive reach")
    scanned_df = docs.select(
        document_key().alias("key"), _extract_matches(col("text"), rules)
    )
    scanned_df = store(scanned_df, "secret-matches")
    matches = store(_locate_matches(scanned_df, rules), "secret-parts")
    return scanned_df.select("key"), _filter_by_evidence(matches, rules, max_distance)


def _build_redactions(matches: DataFrame) -> DataFrame:
    """Merge overlapping matches into a list of redactions (``cuts``) per ``key``.

    Each redaction records where the unredacted text before it starts. ``rest_from`` is the offset
    of the text after the last redaction.
    """
    doc_window = Window.partitionBy("key").orderBy("start", "rank")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    redaction = struct(
        "start", "kept_from", format_string("[%s]", upper("kind")).alias("mark")
    )
    redactions = sort_array(
        collect_list(when(col("start") >= col("kept_from"), redaction))
    )
    return (
        matches.withColumn("kept_from", coalesce(prev_max_end, lit(0)))
        .groupBy("key")
        .agg(redactions.alias("cuts"), F.max("end").alias("rest_from"))
    )


def _extract_matches(text: Column, rules: Sequence[DetectionRule]) -> Column:
    """Extract each match's ``length`` and its ``gap`` from the same rule's previous match."""

    def match_rule(rank: int, rule: DetectionRule) -> Column:
        def build_match(pair: Column, index: Column) -> Column:
            return struct(
                lit(rank).alias("rank"),
                index.alias("number"),
                length(pair["gap"]).alias("gap"),
                length(pair["match"]).alias("length"),
                pair["match"].rlike(rule.required).alias("valid"),
            )

        def pair_with_gaps(match_texts: Column) -> Column:
            gaps = F.slice(split(text, rule.pattern), 1, size(match_texts))
            pairs = arrays_zip(gaps, match_texts).cast(
                "array<struct<gap: string, match: string>>"
            )
            return when(size(match_texts) > 0, transform(pairs, build_match)).otherwise(
                array()
            )

        return bind(regexp_extract_all(text, lit(rule.pattern), 0), pair_with_gaps)

    def add_scope_boundaries(matches: Column) -> Column:
        return when(size(matches) > 0, concat(matches, match_rule(-1, _SCOPE_END)))

    matches = concat(*(match_rule(rank, rule) for rank, rule in enumerate(rules)))
    return bind(matches, add_scope_boundaries).alias("matches")


def _locate_matches(scanned_df: DataFrame, rules: Sequence[DetectionRule]) -> DataFrame:
    """Return one row per valid match with its offsets and scope, using per-document windows."""
    deduplicated_df = scanned_df.where(col("matches").isNotNull()).dropDuplicates(
        ["key"]
    )
    rule_window = Window.partitionBy("key", "rank").orderBy("number")
    doc_window = Window.partitionBy("key").orderBy("start", "rank")

    def get_rule_field(field: str) -> Column:
        return get(lit([getattr(rule, field) for rule in rules]), col("rank"))

    return (
        deduplicated_df.select("key", inline("matches"))
        .withColumn("end", running_total(col("gap") + col("length"), rule_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", running_total((col("rank") < 0).cast("int"), doc_window))
        .where(col("valid") & (col("rank") >= 0))
        .select(
            *("key", "scope", "start", "end", "rank"),
            get_rule_field("name").alias("kind"),
            get_rule_field("role").alias("role"),
            get_rule_field("evidence").alias("evidence"),
        )
    )


def _filter_by_evidence(
    matches: DataFrame, rules: Sequence[DetectionRule], max_distance: int | None
) -> DataFrame:
    """Interval-join the matches and keep those that meet the evidence threshold.

    Matches of one rule have equal weight and do not overlap, so only the nearest on either side can
    be a partner. A forward and a backward sweep over each scope's start and end offsets find those,
    so the join grows linearly with the text even if it consists entirely of credentials.
    """
    start = col("start")
    end = col("end")
    other = col("other")
    is_start = col("opens")
    offset = when(is_start, start).otherwise(end)

    def last_match_per_rule(condition: Column, *sort_cols: Column) -> Column:
        scope_window = Window.partitionBy("key", "scope").orderBy(*sort_cols)
        running_window = scope_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        match = struct("start", "end", "rank", "kind", "role", "evidence")
        rule_matches = (
            when(condition & (col("rank") == rank), match) for rank in range(len(rules))
        )
        return array(
            *(
                last(expr, ignorenulls=True).over(running_window)
                for expr in rule_matches
            )
        )

    neighbours = array_compact(when(is_start, col("earlier")).otherwise(col("later")))
    distance = greatest(other["start"] - end, start - other["end"])
    in_range = lit(True) if max_distance is None else distance <= max_distance
    pairs = (
        matches.withColumn("opens", explode(lit([True, False])))
        .withColumn("offset", offset)
        .withColumn(
            "earlier", last_match_per_rule(~is_start, asc("offset"), is_start.asc())
        )
        .withColumn(
            "later", last_match_per_rule(is_start, desc("offset"), is_start.desc())
        )
        .withColumn("other", explode_outer(neighbours))
        .withColumn("other", when((col("role") != other["role"]) & in_range, other))
    )
    priority = struct(other["evidence"], -distance, -other["start"], -other["rank"])
    best_per_role = [
        max_by(other, when(other["role"] == role, priority)) for role in ROLES
    ]
    linked_matches = pairs.groupBy(*matches.columns).agg(
        array_compact(array(*best_per_role)).alias("partners")
    )
    total_evidence = aggregate(
        "partners", "evidence", lambda acc, partner: acc + partner["evidence"]
    )
    return linked_matches.where(total_evidence >= CONCLUSIVE_WEIGHT).withColumn(
        "partners",
        transform(
            "partners",
            lambda partner: struct(*(partner[f].alias(f) for f in ("kind", "start"))),
        ),
    )
