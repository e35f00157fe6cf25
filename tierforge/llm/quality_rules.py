"""Quality filtering with fixed base rules and a decision list learned from labelled documents.

Statistics and filter decisions use built-in Spark expressions over full texts, with no shuffle.
Only rule learning runs on the driver, using statistics from a bounded sample of labelled documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tierforge.llm.decision_list import DecisionList, learn_decision_list
from tierforge.llm.expressions import WORD_PATTERN, bind, expand_struct
from tierforge.operators.joins import join_dimension

_REPEAT_WINDOW = 8

# Features available to rules in addition to the word count, as name -> (numerator, denominator).
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
}
FEATURES = (*_RATIOS, "n_words")


@dataclass(frozen=True)
class BaseRules:
    """Word count and repetition thresholds that every document must meet, regardless of labels."""

    min_words: int = 20
    max_repeat_percent: int = 30

    def failed(self) -> Column:
        n_words = col("n_words")
        n_repeats = col("n_repeat_words")
        return (n_words < self.min_words) | (
            100 * n_repeats > self.max_repeat_percent * n_words
        )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ratios in ``FEATURES`` and the following counts for each input row.

    - ``n_words``, split on ASCII whitespace, and ``word_chars``, their total length in code points;
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals`` and ``n_non_letters``;
    - ``n_lines``: non-blank lines, and ``n_dup_lines``: those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once;
    - ``n_stutters``: words identical to the previous word.

    All values are 0 for null or empty texts. Long texts are not truncated. Duplicate rows and null
    ids are preserved, empty input returns no rows, and other columns are ignored.
    """
    text = coalesce(col("text"), lit(""))

    def compute_counts(words: Column, lines: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        adjacent_repeats = F.filter(
            zip_with(words, next_words, lambda a, b: a == b), lambda is_equal: is_equal
        )
        values = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutters": size(adjacent_repeats),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = bind(
        all_words,
        lambda words: bind(all_lines, lambda lines: compute_counts(words, lines)),
    )
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return docs.select("doc_id", expand_struct(counts)).withColumns(ratios)


def learn_quality_rules(
    stats_df: DataFrame,
    labels_df: DataFrame,
    base_rules: BaseRules = BaseRules(),
    max_examples: int = 30_000,
    seed: int = 7,
) -> DecisionList:
    """Learn a decision list from the ``doc_id`` and ``quality`` (0 is bad) in ``labels_df``.

    The list only applies to documents that pass ``base_rules``, so it is trained on a hash-based
    sample of at most ``max_examples`` of them. Null ids and null labels are skipped, rows are
    deduplicated, and conflicting labels resolve to the lowest quality. With no labels, the list
    keeps every document.
    """
    doc_labels = labels_df.where(col("quality").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        (F.min(col("quality").cast("double")) > 0).alias("good")
    )
    candidates_df = (
        stats_df.where(~base_rules.failed()).select("doc_id", *FEATURES).distinct()
    )
    examples_df = join_dimension(candidates_df, doc_labels, ["doc_id"])
    sample_key = xxhash64(lit(seed), "doc_id", *FEATURES) / 2.0**64 + 0.5
    # Downsample first so the final task does not receive a full sample from every partition.
    sample_rate = 1.2 * max_examples / max(examples_df.count(), 1)
    sample_df = (
        examples_df.where(sample_key <= sample_rate)
        .orderBy(sample_key)
        .limit(max_examples)
    )
    rows = sample_df.select("good", *FEATURES).collect()
    return learn_decision_list(
        FEATURES, [row[1:] for row in rows], [row[0] for row in rows]
    )


def apply_quality_rules(
    stats_df: DataFrame, rules: DecisionList, base_rules: BaseRules = BaseRules()
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rule`` (the matching learned rule, or null).

    A document is kept if it passes both ``base_rules`` and the learned ``rules``. Null and empty
    documents fail the base rules. Existing columns with these names are overwritten.
    """
    failed = base_rules.failed()
    return stats_df.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & rules.verdict(),
            "rule": rules.deciding_rule(),
        }
    )


def _count_repeated_words(words: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before, after = (
                get(sorted_ngrams, index + step)["words"] for step in (-1, 1)
            )
            return (ngram["words"] == before) | (ngram["words"] == after)

        return sort_array(
            transform(
                F.filter(sorted_ngrams, is_duplicate), lambda ngram: ngram["start"]
            )
        )

    def count_covered_words(starts: Column) -> Column:
        # Count each n-gram only up to the start of the next, so overlaps are not counted twice.
        increments = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    def count_repeats(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("words"), i.alias("start"))
        )
        total = bind(
            bind(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), total).otherwise(0)

    ngrams = transform(sequence(lit(0), size(words) - _REPEAT_WINDOW), build_ngram)
    return when(size(words) > _REPEAT_WINDOW, bind(ngrams, count_repeats)).otherwise(0)
